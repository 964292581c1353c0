"""The warehouse's nineteen models and their dependency graph."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import cache
from graphlib import TopologicalSorter
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.features import cutoffs, snapshots
from tallyhouse.models import core, marts, staging
from tallyhouse.operators.partitions import estimate_partition_count
from tallyhouse.sources.readers import Export
from tallyhouse.sources.schema import TABLES, Sources

STORED_LAYERS = ("core", "marts", "ml")
TRAINING_DATASET = "ml_customer_training_dataset"
# Order history inputs of the point-in-time jobs, in argument order.
ORDER_HISTORY = ("stg_orders", "fct_order_items", "stg_payments", "stg_returns")


@dataclass(frozen=True)
class Model:
    """A relation with one row per `key`. `build` takes the `inputs` in order, and `as_of` if `dated`.

    `twin` is an upstream model with the same rows, minus the columns in `adds`. Once this model is materialized,
    the tests and downstream models of `twin` read this model's table instead of recomputing `twin`.
    `after` lists ordering-only dependencies: models that are not read, but whose tests validate this model's input data.
    """

    name: str
    layer: str
    key: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    dated: bool = False
    twin: str | None = None
    adds: tuple[str, ...] = ()
    after: tuple[str, ...] = ()

    @property
    def is_stored(self) -> bool:
        """Whether the model is materialized. Staging and intermediate models are views inlined into query plans."""
        return self.layer in STORED_LAYERS

    @property
    def table(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def description(self) -> str:
        return self.build.__doc__.partition("\n")[0]


_SNAPSHOT_INPUTS = ("ml_prediction_cutoffs", "dim_customers", *ORDER_HISTORY)
_MODELS = (
    Model(
        "stg_customers", "staging", "customer_id", staging.customers, ("raw_customers",)
    ),
    Model("stg_products", "staging", "product_id", staging.products, ("raw_products",)),
    Model("stg_orders", "staging", "order_id", staging.orders, ("raw_orders",)),
    Model(
        "stg_order_items",
        "staging",
        "order_item_id",
        staging.order_items,
        ("raw_order_items",),
    ),
    Model("stg_payments", "staging", "payment_id", staging.payments, ("raw_payments",)),
    Model("stg_returns", "staging", "return_id", staging.returns, ("raw_returns",)),
    Model(
        "int_payments_by_order",
        "intermediate",
        "order_id",
        core.payments_by_order,
        ("stg_payments",),
    ),
    Model(
        "int_returns_by_order_item",
        "intermediate",
        "order_item_id",
        core.returns_by_order_item,
        ("stg_returns",),
    ),
    Model(
        "int_order_item_financials",
        "intermediate",
        "order_item_id",
        core.order_item_financials,
        ("stg_order_items", "stg_products", "int_returns_by_order_item"),
    ),
    Model(
        "int_orders_enriched",
        "intermediate",
        "order_id",
        core.orders_enriched,
        ("stg_orders", "int_order_item_financials", "int_payments_by_order"),
    ),
    Model("dim_customers", "core", "customer_id", core.dimension, ("stg_customers",)),
    Model("dim_products", "core", "product_id", core.dimension, ("stg_products",)),
    Model(
        "fct_order_items",
        "core",
        "order_item_id",
        core.line_facts,
        ("int_order_item_financials",),
        twin="int_order_item_financials",
    ),
    Model(
        "fct_orders",
        "core",
        "order_id",
        core.order_facts,
        ("int_orders_enriched",),
        twin="int_orders_enriched",
    ),
    Model(
        "mart_daily_sales",
        "marts",
        "daily_sales_key",
        marts.daily_sales,
        ("fct_orders",),
    ),
    Model(
        "mart_customer_360",
        "marts",
        "customer_id",
        marts.customer_360,
        ("dim_customers", "fct_orders", "fct_order_items"),
        dated=True,
    ),
    Model(
        "ml_prediction_cutoffs",
        "ml",
        cutoffs.CUTOFF_COLUMN,
        cutoffs.prediction_cutoffs,
        ("stg_orders",),
    ),
    Model(
        "ml_customer_features",
        "ml",
        "customer_cutoff_key",
        snapshots.monthly_features,
        _SNAPSHOT_INPUTS,
        after=("int_orders_enriched",),
    ),
    Model(
        TRAINING_DATASET,
        "ml",
        "customer_cutoff_key",
        snapshots.training_dataset,
        _SNAPSHOT_INPUTS,
        twin="ml_customer_features",
        adds=snapshots.LABEL_COLUMNS,
    ),
)
MODELS = {model.name: model for model in _MODELS}
STORED_MODELS = tuple(model for model in _MODELS if model.is_stored)
SOURCE_TABLES = {table.raw_name: table for table in TABLES}


@cache
def upstream(name: str) -> frozenset[str]:
    """Return every source table and model that `name` depends on, directly or transitively."""
    if name in SOURCE_TABLES:
        return frozenset()
    model = MODELS[name]
    direct_deps = frozenset((*model.inputs, *model.after, model.twin)) - {None}
    return direct_deps.union(*map(upstream, direct_deps))


def tables_behind(name: str) -> frozenset[str]:
    """Return the materialized tables that back `name` in a build. A view with none is computed from the sources."""
    if name in MODELS and MODELS[name].is_stored:
        return frozenset([name])
    return tables_read_by(name)


def tables_read_by(name: str) -> frozenset[str]:
    """Return the tables that a build materializes before `name` to avoid recomputation."""
    if name in SOURCE_TABLES:
        return frozenset()
    if backing_tables := frozenset(
        model.name for model in _MODELS if model.twin == name
    ):
        return backing_tables
    model = MODELS[name]
    inputs = MODELS[model.twin].inputs if model.twin else model.inputs
    return frozenset().union(*map(tables_behind, inputs))


def topological_levels(
    models: Iterable[Model], needs: Callable[[str], frozenset[str]] = upstream
) -> list[list[Model]]:
    """Group models into dependency levels according to `needs`. Models in one level can be built in parallel."""
    names = {model.name for model in models}
    sorter = TopologicalSorter({name: needs(name) & names for name in names})
    sorter.prepare()
    levels = []
    while ready := sorter.get_ready():
        levels.append([model for model in _MODELS if model.name in ready])
        sorter.done(*ready)
    return levels


class Warehouse:
    """Provides source tables and models by name, building each DataFrame on first access.

    `as_of` is the reference date for customer recency.
    """

    def __init__(self, sources: Sources, as_of: date | None = None):
        self.sources = sources
        self.as_of = as_of
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def of_export(
        cls, spark: SparkSession, folder: str, as_of: date | None = None
    ) -> Self:
        return cls(Export(spark, folder), as_of)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames.setdefault(name, self._compose(name))
        return self._frames[name]

    def get(self, *names: str) -> list[DataFrame]:
        return [self[name] for name in names]

    def history_tasks(self) -> int | None:
        """Return the partition count for order history aggregations, or None if the session default is enough."""
        return estimate_partition_count(*self.get(*ORDER_HISTORY))

    def use_stored(
        self, name: str, stored_df: DataFrame, is_current: bool = True
    ) -> None:
        """Make downstream models and tests read `name` from its materialized table instead of recomputing it.

        An incrementally updated table may be stale, so it cannot be substituted for its `twin` model.
        """
        model = MODELS[name]
        self._frames[name] = stored_df
        if model.twin and is_current:
            self._frames[model.twin] = stored_df.drop(*model.adds)

    def _compose(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return self.sources[SOURCE_TABLES[name]]
        model = MODELS[name]
        options = {"as_of": self.as_of} if model.dated else {}
        return model.build(*self.get(*model.inputs), **options)
