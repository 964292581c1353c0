"""Incrementally update the order fact table by upserting only recently changed orders."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import datetime_from_micros, timestamp_literal
from tallyhouse.incremental.scope import (
    FACT_SOURCES,
    find_affected_orders,
    filter_sources_by_orders,
)
from tallyhouse.models.graph import MODELS, Warehouse
from tallyhouse.operators.merge import require_same_columns
from tallyhouse.sources.schema import LOOKBACK, ORDER_ITEMS, Sources
from tallyhouse.storage.scratch import ScratchSpace
from tallyhouse.storage.store import Transaction

ORDER_FACTS_TABLE = MODELS["fct_orders"].table


class IncrementalUpdate(NamedTuple):
    """The fact table's watermark before an update, and the rows the update wrote."""

    watermark: datetime | None
    rows: DataFrame


def order_facts_of(sources: Sources) -> DataFrame:
    return Warehouse(sources)["fct_orders"]


def get_watermark(facts: DataFrame) -> datetime | None:
    """Return the latest `source_updated_at`, or None if there are no facts."""
    return datetime_from_micros(
        facts.selectExpr("unix_micros(max(source_updated_at))").first()[0]
    )


def build_incremental_facts(
    sources: Sources,
    watermark: datetime | None,
    lookback: timedelta,
    scratch: ScratchSpace,
) -> DataFrame:
    """Build the facts that changed at or after `watermark` minus `lookback`, or all facts if there is no watermark."""
    if watermark is None:
        return order_facts_of(sources)
    cutoff = timestamp_literal(watermark - lookback)
    # Filter directly on the stored columns so predicate pushdown can skip older Parquet row groups.
    recent_changes = {
        table: sources[table].filter(
            f"updated_at >= {cutoff} or _loaded_at >= {cutoff}"
        )
        for table in FACT_SOURCES
    }
    filtered_sources = filter_sources_by_orders(
        sources,
        find_affected_orders(recent_changes, sources[ORDER_ITEMS], scratch),
        scratch,
    )
    return order_facts_of(filtered_sources).filter(f"source_updated_at >= {cutoff}")


def merge_order_facts(transaction: Transaction, rows: DataFrame) -> DataFrame:
    """Upsert facts by `order_id`. Raise SchemaChangeError without writing anything if the columns differ."""
    return transaction.upsert(ORDER_FACTS_TABLE, rows, ["order_id"])


def update_order_facts(
    transaction: Transaction,
    sources: Sources,
    lookback: timedelta = LOOKBACK,
    watermark: datetime | None = None,
) -> IncrementalUpdate:
    """Upsert the facts that changed at or after the stored watermark minus `lookback`.

    Run a full load if no facts are stored. Other stored rows are kept even if they are stale or their order has
    no lines left; `audits.detect_drift` finds those. Pass the stored `watermark`, if known, to avoid a table scan.
    """
    if ORDER_FACTS_TABLE in transaction:
        stored = transaction.read(ORDER_FACTS_TABLE)
        if ("source_updated_at", "timestamp") not in stored.dtypes:
            require_same_columns(
                ORDER_FACTS_TABLE, stored.schema, order_facts_of(sources).schema
            )
        watermark = watermark or get_watermark(stored)
    with ScratchSpace(transaction.spark) as scratch:
        return IncrementalUpdate(
            watermark,
            merge_order_facts(
                transaction,
                build_incremental_facts(sources, watermark, lookback, scratch),
            ),
        )
