"""Quarantine tables for rejected rows, and a report of rejection reasons."""

from pyspark.sql import DataFrame

from tallyhouse.loading.screening import REASON_COLUMN, REASON_SEPARATOR, rejected_rows
from tallyhouse.operators.frames import named_columns, create_small_df, union_all
from tallyhouse.sources.schema import TABLES, SourceTable
from tallyhouse.storage.store import Snapshot, Transaction


def quarantine_table_name(input_name: str) -> str:
    """Return the quarantine table name for an exported table or a feed."""
    return f"quarantine.{input_name}"


def quarantine_deliveries(
    transaction: Transaction, table: SourceTable, validated: DataFrame
) -> DataFrame:
    """Upsert rejected deliveries and their reasons into quarantine, so reloading a feed adds no duplicates."""
    return transaction.upsert(
        quarantine_table_name(table.feed_name), rejected_rows(validated), ["load_seq"]
    )


def rejection_counts(snapshot: Snapshot) -> DataFrame:
    """Count quarantined rows per input and reason, and how many were rejected for that reason alone."""
    input_names = [
        name for table in TABLES for name in (table.raw_name, table.feed_name)
    ]
    quarantined = [
        snapshot.read(quarantine_table_name(name)).selectExpr(
            f"'{name}' as table_name", REASON_COLUMN
        )
        for name in input_names
        if quarantine_table_name(name) in snapshot
    ]
    return (
        union_all(
            [
                create_small_df(
                    snapshot.spark, [], f"table_name string, {REASON_COLUMN} string"
                ),
                *quarantined,
            ]
        )
        .selectExpr(
            "*", f"explode(split({REASON_COLUMN}, '{REASON_SEPARATOR}')) as reason"
        )
        .groupBy("table_name", "reason")
        .agg(
            *named_columns(
                rows_rejected="count(*)",
                rows_without_other_fault=f"count_if(reason = {REASON_COLUMN})",
            )
        )
    )
