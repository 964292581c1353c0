"""Entry points for complete builds. `data_dir` contains the export and feeds; `output_dir` is the store root."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.loading.queries import FRESHNESS_AS_OF, baseline_load
from tallyhouse.models.graph import MODELS
from tallyhouse.models.queries import REPORTING_DATE
from tallyhouse.plans.catalog import profile_published_columns, publish_views
from tallyhouse.plans.gated import build_gated
from tallyhouse.plans.runs import run_from_export, run_routine_build, run_summary
from tallyhouse.plans.warehouse import build_warehouse, table_summary
from tallyhouse.sources.readers import Export, Feeds
from tallyhouse.sources.stored import bootstrap_raw_tables, read_raw_sources
from tallyhouse.storage.store import TableStore

_DAILY_SALES = MODELS["mart_daily_sales"].table


def warehouse_full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build and test the whole warehouse from the export, and return each table's size and revenue."""
    store = TableStore(spark, output_dir)
    with store.transaction() as transaction:
        build_warehouse(transaction, Export(spark, data_dir), as_of)
    return table_summary(store.snapshot())


def warehouse_incremental_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Load the feeds, update the order fact table, rebuild the other tables and return the daily sales mart.

    If the store has no warehouse yet, a full build from the export runs first.
    """
    store = _ensure_initial_build(spark, data_dir, output_dir, as_of)
    run_routine_build(store, Feeds(spark, data_dir), as_of)
    return store.read(_DAILY_SALES)


def warehouse_catalog_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    prefix: str = "analytics",
) -> DataFrame:
    """Publish catalog views before and after an incremental build, and return a profile of their columns."""
    store = _ensure_initial_build(spark, data_dir, output_dir, as_of)
    publish_views(store.snapshot(), prefix)
    run_routine_build(store, Feeds(spark, data_dir), as_of)
    publish_views(store.snapshot(), prefix)
    return profile_published_columns(spark, prefix)


def _ensure_initial_build(
    spark: SparkSession, data_dir: str, output_dir: str | None, as_of: date
) -> TableStore:
    store = TableStore(spark, output_dir)
    export = Export(spark, data_dir)
    with store.transaction() as transaction:
        bootstrap_raw_tables(transaction, export)
        if _DAILY_SALES not in transaction:
            build_warehouse(transaction, export, as_of)
    return store


def warehouse_gated_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    warn_only: Collection[str] = (),
) -> DataFrame:
    """Build from the export, skipping models blocked by failed tests, and return each model's and test's status."""
    with TableStore(spark, output_dir).transaction() as transaction:
        return build_gated(
            transaction, Export(spark, data_dir), as_of, warn_only=warn_only
        )


def validated_gated_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    warn_only: Collection[str] = (),
) -> DataFrame:
    """Run the gated build on the export's valid rows, so only issues that load validation misses block a model."""
    store = TableStore(spark, output_dir)
    baseline_load(spark, data_dir, store.root)
    with store.transaction() as transaction:
        return build_gated(
            transaction, read_raw_sources(transaction), as_of, warn_only=warn_only
        )


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    checked_at: datetime = FRESHNESS_AS_OF,
) -> DataFrame:
    """Load the export, check freshness, build and test the warehouse, train, and return row counts by stage."""
    store = TableStore(spark, output_dir)
    run_from_export(store, Export(spark, data_dir), as_of, checked_at)
    return run_summary(store.snapshot())
