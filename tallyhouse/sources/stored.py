"""Read and bootstrap the raw source tables in a table store."""

from collections.abc import Iterable

from tallyhouse.session import run_for_each
from tallyhouse.sources.readers import Export
from tallyhouse.sources.schema import TABLES, Sources, SourceTable
from tallyhouse.storage.store import Snapshot, Transaction


def raw_table_name(table: SourceTable) -> str:
    return f"raw.{table.name}"


def read_raw_sources(
    snapshot: Snapshot, tables: Iterable[SourceTable] = TABLES
) -> Sources:
    return {table: snapshot.read(raw_table_name(table)) for table in tables}


def bootstrap_raw_tables(
    transaction: Transaction, export: Export, tables: Iterable[SourceTable] = TABLES
) -> None:
    """Copy missing tables from the export without validation, so the store no longer depends on the export."""
    missing = (table for table in tables if raw_table_name(table) not in transaction)
    run_for_each(
        transaction.spark,
        missing,
        lambda table: transaction.replace(raw_table_name(table), export[table]),
    )
