"""Deduplicate change feeds and apply them to the source tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.merge import latest_per_key, upsert_rows
from tallyhouse.session import run_for_each
from tallyhouse.sources.schema import Sources, SourceTable
from tallyhouse.storage.scratch import ScratchSpace


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Drop duplicate change records. Rows that share a `load_seq` are exact copies."""
    return feed.distinct()


def latest_deliveries(feed: DataFrame, table: SourceTable) -> DataFrame:
    """Drop records with nulls and return the one with the highest `load_seq` per key, regardless of timestamps."""
    return latest_per_key(
        feed.select(*table.columns, "load_seq").dropna(), [table.key], "load_seq"
    )


def net_changes(feed: DataFrame, table: SourceTable) -> DataFrame:
    """Return the final version of each row that the feed inserts or updates."""
    return latest_deliveries(feed, table).drop("load_seq")


def stage_changes(
    spark: SparkSession,
    feeds: Sources,
    tables: Iterable[SourceTable],
    scratch: ScratchSpace | None = None,
) -> Sources:
    """Materialize each table's net changes once for reuse by downstream plans.

    They are written to `scratch` if given; otherwise they are kept until the application exits.
    """
    scratch = scratch or ScratchSpace(spark)
    return run_for_each(
        spark, tables, lambda table: scratch.table(net_changes(feeds[table], table))
    )


def apply_changes(sources: Sources, changes: Sources) -> Sources:
    """Return each changed table with its changes upserted, without persisting the result."""
    return {
        table: upsert_rows(sources[table], changes_df, [table.key])
        for table, changes_df in changes.items()
    }
