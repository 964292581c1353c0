"""Incremental runs and their audits. The export in `data_dir` is the snapshot before its change feeds are applied."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.incremental import audits
from tallyhouse.incremental.order_facts import (
    ORDER_FACTS_TABLE,
    order_facts_of,
    update_order_facts,
)
from tallyhouse.incremental.replay import replay_batches, read_replay_log
from tallyhouse.incremental.scope import FACT_SOURCES
from tallyhouse.models.graph import Warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.sources.changes import apply_changes, stage_changes
from tallyhouse.sources.readers import Export, Feeds
from tallyhouse.sources.schema import LOOKBACK, PAYMENTS, Sources
from tallyhouse.sources.stored import bootstrap_raw_tables
from tallyhouse.storage.scratch import ScratchSpace
from tallyhouse.storage.store import TableStore


def _bootstrap_order_facts(store: TableStore, export: Export) -> None:
    if ORDER_FACTS_TABLE not in store.snapshot():
        store.replace(ORDER_FACTS_TABLE, order_facts_of(export))


def _prepare_incremental_sources(
    store: TableStore, data_dir: str, scratch: ScratchSpace | None = None
) -> Sources:
    """Return the sources with their feeds applied. Concurrently bootstrap the fact table from the export if missing."""
    export = Export(store.spark, data_dir)
    changes, _ = run_concurrently(
        store.spark,
        lambda: stage_changes(
            store.spark, Feeds(store.spark, data_dir), FACT_SOURCES, scratch
        ),
        lambda: _bootstrap_order_facts(store, export),
    )
    return apply_changes(export, changes)


def run_incremental_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    lookback: timedelta = LOOKBACK,
    scratch: ScratchSpace | None = None,
) -> tuple[DataFrame, Sources]:
    """Update the order fact table from the feeds. Return it and its sources, which are valid while `scratch` is open."""
    store = TableStore(spark, output_dir)
    sources = _prepare_incremental_sources(store, data_dir, scratch)
    with store.transaction() as transaction:
        update_order_facts(transaction, sources, lookback)
    return store.read(ORDER_FACTS_TABLE), sources


def fct_orders_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return the full order fact table after one incremental update from the feeds."""
    with ScratchSpace(spark) as scratch:
        facts, _ = run_incremental_update(
            spark, data_dir, output_dir, lookback, scratch
        )
    return facts


def fct_orders_batch_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches_per_run: int = 4,
) -> DataFrame:
    """Update the order fact table once per feed batch and return the replay log.

    The backlog is processed in runs of at most `batches_per_run` batches. Each run resumes from persisted
    state alone, just as a later call does after an interruption.
    """
    if batches_per_run < 1:
        raise ValueError("A run must take at least one batch.")
    export = Export(spark, data_dir)
    store = TableStore(spark, output_dir)
    with store.transaction() as transaction:
        bootstrap_raw_tables(transaction, export, FACT_SOURCES)
    _bootstrap_order_facts(store, export)
    while replay_batches(
        TableStore(spark, store.root), Feeds(spark, data_dir), batches_per_run
    ):
        continue
    return read_replay_log(store)


def incremental_drift_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return the orders that are stale, missing or orphaned after an incremental update."""
    facts, sources = run_incremental_update(spark, data_dir, output_dir, lookback)
    return audits.detect_drift(facts, order_facts_of(sources))


def lookback_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookback_days: Sequence[int] = (0, 1, 3, 7, 14, 30),
) -> DataFrame:
    """Report how many orders each lookback window would reprocess and how many changed orders it would miss."""
    store = TableStore(spark, output_dir)
    fresh = order_facts_of(_prepare_incremental_sources(store, data_dir))
    return audits.audit_lookback_coverage(
        store.read(ORDER_FACTS_TABLE), fresh, lookback_days
    )


def order_change_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each order's header, lines, products, returns and payments last changed."""
    input_models = (
        "stg_orders",
        "stg_order_items",
        "stg_products",
        "int_returns_by_order_item",
        "int_payments_by_order",
    )
    return audits.get_change_watermarks(
        *Warehouse.of_export(spark, data_dir).get(*input_models)
    )


def incremental_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that an incremental update from the feeds would reprocess."""
    export = Export(spark, data_dir)
    sources = apply_changes(
        export, stage_changes(spark, Feeds(spark, data_dir), FACT_SOURCES)
    )
    return audits.find_upsert_candidates(order_facts_of(export), sources)


def late_event_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late payments, late returns and corrections change previously reported orders."""
    changes = stage_changes(spark, Feeds(spark, data_dir), FACT_SOURCES)
    return audits.audit_late_events(Export(spark, data_dir), changes)


def daily_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days and channels whose sales metrics change once the feeds are loaded."""
    export = Export(spark, data_dir)
    tables = [table for table in FACT_SOURCES if table is not PAYMENTS]
    after = apply_changes(export, stage_changes(spark, Feeds(spark, data_dir), tables))
    return audits.diff_daily_sales(export, after)
