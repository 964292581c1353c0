"""Replace the stored source tables with a full export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.loading.batches import BATCH_LOG
from tallyhouse.loading.delta import ledger_table_name
from tallyhouse.loading.quarantine import quarantine_table_name
from tallyhouse.loading.screening import REASON_COLUMN, RowValidator
from tallyhouse.operators.frames import count_rows_by_frame, union_all
from tallyhouse.session import run_for_each
from tallyhouse.sources.schema import LOAD_ORDER, TABLES, Sources, SourceTable
from tallyhouse.sources.stored import raw_table_name
from tallyhouse.storage.scratch import ScratchSpace
from tallyhouse.storage.store import Transaction

BASELINE_REPORT = "reports.baseline_load"


def load_baseline(transaction: Transaction, export: Sources) -> DataFrame:
    """Load the export's valid rows, quarantine the rest, and return row counts per table.

    Foreign keys are checked against the loaded parent rows, so rejections cascade to child rows.
    The batch log, feed quarantine tables and ledgers from any previous baseline are dropped.
    """
    loaded: dict[SourceTable, DataFrame] = {}

    def load_table(table: SourceTable) -> DataFrame:
        with ScratchSpace(transaction.spark) as scratch:
            validator = RowValidator.of_export(table, export[table], scratch)
            validated = (
                validator.check_values()
                .check_unique_within()
                .check_parents(loaded)
                .verdicts()
            )
            return transaction.replace_split(
                raw_table_name(table),
                quarantine_table_name(table.raw_name),
                validated,
                REASON_COLUMN,
            )

    def count_table_rows(table: SourceTable) -> DataFrame:
        quarantined = transaction.read(quarantine_table_name(table.raw_name))
        counts = count_rows_by_frame(
            rows_read=export[table],
            rows_rejected=quarantined,
            rows_loaded=loaded[table],
        )
        return counts.select(lit(table.name).alias("table_name"), "*")

    for group in LOAD_ORDER:
        loaded.update(run_for_each(transaction.spark, group, load_table))
    transaction.forget(BATCH_LOG)
    for table in TABLES:
        transaction.forget(quarantine_table_name(table.feed_name))
        transaction.forget(ledger_table_name(table))
    return transaction.replace(
        BASELINE_REPORT, union_all(map(count_table_rows, TABLES))
    )
