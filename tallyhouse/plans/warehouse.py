"""Build and test the nine warehouse tables."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from tallyhouse.features.cutoffs import CUTOFF_COLUMN
from tallyhouse.functions.bitmaps import bit_mask, word_index
from tallyhouse.functions.money import (
    REPORT_AMOUNT_TYPE,
    from_cents,
    zero_if_null,
    to_cents,
)
from tallyhouse.incremental.order_facts import ORDER_FACTS_TABLE, update_order_facts
from tallyhouse.models.graph import (
    MODELS,
    STORED_MODELS,
    Model,
    Warehouse,
    topological_levels,
    tables_behind,
    tables_read_by,
)
from tallyhouse.operators.estimates import fits_broadcast
from tallyhouse.operators.frames import named_columns, union_all
from tallyhouse.operators.narrowing import IdSet
from tallyhouse.quality.suite import CHECKS, TEST_REPORT
from tallyhouse.quality.tally import run_checks
from tallyhouse.session import run_for_each, run_concurrently
from tallyhouse.sources.schema import LOOKBACK, TABLES, Sources
from tallyhouse.sources.stored import raw_table_name, read_raw_sources
from tallyhouse.storage.scratch import ScratchSpace, materialize
from tallyhouse.storage.store import Snapshot, Transaction

_LINE_FINANCIALS = MODELS["int_order_item_financials"]


def store_model(
    transaction: Transaction,
    warehouse: Warehouse,
    model: Model,
    incremental: bool,
    lookback: timedelta,
) -> None:
    """Write a model's table for downstream models to read. Only the order fact table can be incremental."""
    if (
        incremental
        and model.table == ORDER_FACTS_TABLE
        and ORDER_FACTS_TABLE in transaction
    ):
        update_order_facts(transaction, warehouse.sources, lookback)
        warehouse.use_stored(
            model.name, transaction.read(ORDER_FACTS_TABLE), is_current=False
        )
    else:
        warehouse.use_stored(
            model.name, transaction.replace(model.table, warehouse[model.name])
        )


def build_warehouse(
    transaction: Transaction,
    sources: Sources,
    as_of: date | None = None,
    incremental: bool = False,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Write all tables in dependency order, then write and return the test report. Failed tests are non-blocking.

    With `incremental`, an existing order fact table is updated using the `lookback` window instead of overwritten.
    The marts then read their orders from it, while features and labels are always computed from the sources.
    """
    warehouse = Warehouse(sources, as_of)

    def write_model(model: Model) -> None:
        store_model(transaction, warehouse, model, incremental, lookback)

    with ScratchSpace(transaction.spark) as scratch:
        return transaction.replace(
            TEST_REPORT,
            _build_and_test(transaction.spark, warehouse, write_model, scratch),
        )


def dry_run(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return a full build's test report without publishing tables. Expensive models are written to scratch space."""
    warehouse = Warehouse(sources)
    with ScratchSpace(spark) as scratch:

        def materialize_if_expensive(model: Model) -> None:
            if model.twin or model.name == "ml_prediction_cutoffs":
                warehouse.use_stored(model.name, scratch.table(warehouse[model.name]))

        return materialize(
            _build_and_test(spark, warehouse, materialize_if_expensive, scratch)
        )


def stored_warehouse(snapshot: Snapshot) -> Warehouse:
    """Return a warehouse backed by the published tables. Views and unbuilt tables are computed from the raw tables."""
    warehouse = Warehouse(read_raw_sources(snapshot))
    for model in STORED_MODELS:
        if model.table in snapshot:
            warehouse.use_stored(
                model.name, snapshot.read(model.table), is_current=False
            )
    return warehouse


def create_views(snapshot: Snapshot) -> None:
    """Register temp views for `spark.sql`: each model under its own name, and every other table as `layer_table`."""
    model_names = {model.table: model.name for model in STORED_MODELS}
    for table in snapshot:
        snapshot.read(table).createOrReplaceTempView(
            model_names.get(table, table.replace(".", "_"))
        )
    if all(raw_table_name(table) in snapshot for table in TABLES):
        warehouse = Warehouse(read_raw_sources(snapshot))
        for name in MODELS.keys() - model_names.values():
            warehouse[name].createOrReplaceTempView(name)


def _line_financials(warehouse: Warehouse, scratch: ScratchSpace) -> DataFrame:
    """Build `int_order_item_financials`, shuffling only the order lines that may match in the returns join.

    The other lines keep their ordering, so downstream sums and tests by order ID benefit from partial aggregation.
    """
    lines, products, item_returns = warehouse.get(*_LINE_FINANCIALS.inputs)
    item_returns = scratch.measured(item_returns)
    if fits_broadcast(item_returns):
        return _LINE_FINANCIALS.build(lines, products, item_returns)
    candidate_lines, unmatched_lines = IdSet(
        item_returns.select(_LINE_FINANCIALS.key), scratch
    ).split(lines)
    input_sets = (unmatched_lines, products, item_returns.limit(0)), (
        candidate_lines,
        products,
        item_returns,
    )
    return union_all(_LINE_FINANCIALS.build(*inputs) for inputs in input_sets)


def _build_and_test(
    spark: SparkSession,
    warehouse: Warehouse,
    store: Callable[[Model], None],
    scratch: ScratchSpace,
) -> DataFrame:
    """Call `store` on each stored model in dependency order and return the report for all tests."""

    def build_models() -> None:
        warehouse.use_stored(
            _LINE_FINANCIALS.name, _line_financials(warehouse, scratch)
        )
        for level in topological_levels(STORED_MODELS, needs=tables_read_by):
            run_for_each(spark, level, store)

    # Tests that depend only on the sources run concurrently with the build.
    source_checks = [
        check for check in CHECKS if not any(map(tables_behind, check.inputs))
    ]
    _, source_report = run_concurrently(
        spark,
        build_models,
        lambda: scratch.table(run_checks(source_checks, warehouse, scratch)),
    )
    return source_report.unionByName(
        run_checks(
            [check for check in CHECKS if check not in source_checks],
            warehouse,
            scratch,
        )
    )


def _bitmap_key_expressions(
    model: Model, rows: DataFrame
) -> tuple[dict[str, str], str]:
    """Return SQL for grouping columns and a bit index that together identify a key. A null key has a null index."""
    if isinstance(rows.schema[model.key].dataType, IntegralType):
        return {}, model.key
    if model.key == "customer_cutoff_key":
        month_index = f"year({CUTOFF_COLUMN}) * 12 + month({CUTOFF_COLUMN})"
        return (
            dict(customer="customer_id", day=f"day({CUTOFF_COLUMN})"),
            f"if(customer_id is null, null, {month_index})",
        )
    return dict(key=model.key), f"if({model.key} is null, null, 0)"


def table_summary(snapshot: Snapshot) -> DataFrame:
    """Return the row count, distinct key count and, where applicable, revenue of each stored warehouse table.

    Distinct keys are counted exactly using bitmaps, so adjacent IDs, or a customer's months, shuffle as one row.
    """

    def summarize_model(model: Model) -> DataFrame:
        df = snapshot.read(model.table)
        has_revenue = "post_refund_revenue" in df.columns
        group_exprs, bit_index = _bitmap_key_expressions(model, df)
        revenue_cents = (
            f"sum({to_cents('post_refund_revenue')})" if has_revenue else "0L"
        )
        bitmap_words = df.groupBy(
            *named_columns(**group_exprs, word=word_index(bit_index))
        ).agg(
            *named_columns(
                size="count(*)",
                bits=f"bit_or({bit_mask(bit_index)})",
                cents=revenue_cents,
            )
        )
        return bitmap_words.agg(
            *named_columns(
                model=f"'{model.name}'",
                layer=f"'{model.layer}'",
                row_count=zero_if_null("sum(size)"),
                distinct_keys=zero_if_null("sum(bit_count(bits))"),
                revenue=from_cents(
                    zero_if_null("sum(cents)") if has_revenue else "bigint(null)",
                    REPORT_AMOUNT_TYPE,
                ),
            )
        )

    return union_all(map(summarize_model, STORED_MODELS))
