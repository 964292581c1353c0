"""Load change feeds one atomic batch at a time."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit

from tallyhouse.loading.screening import RowValidator, invalid_value_sql
from tallyhouse.operators.frames import count_rows_by_frame, create_small_df, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import run_for_each, run_concurrently
from tallyhouse.sources.changes import net_changes
from tallyhouse.sources.schema import TABLES, Sources, SourceTable
from tallyhouse.sources.stored import raw_table_name, read_raw_sources
from tallyhouse.storage.scratch import ScratchSpace
from tallyhouse.storage.store import Snapshot, TableStore, Transaction

BATCH_LOG = "reports.delta_batches"
_LOG_COLUMNS = "batch_no int, row_count bigint, bad_rows bigint, outcome string, stored_rows bigint"

# Delivery counts per table, keyed by batch number in ascending order.
Batches = dict[int, dict[SourceTable, int]]


class ReopenedBatchError(ValueError):
    """Raised when a batch's delivery count has changed since it was processed."""


def read_log(snapshot: Snapshot, name: str, schema: str) -> DataFrame:
    """Read a log with one row per processed batch, or return an empty DataFrame if it does not exist yet."""
    return (
        snapshot.read(name)
        if name in snapshot
        else create_small_df(snapshot.spark, [], schema)
    )


def pending_batches(
    feeds: Sources, tables: Sequence[SourceTable], log: DataFrame
) -> Batches:
    """Return the batches not yet recorded in `log`. Collects one row per batch and table to the driver.

    Raises ReopenedBatchError if a logged batch no longer matches its `row_count`, as its late rows would be lost.
    """
    deliveries = union_all(
        feeds[table].select("batch_no", lit(i).alias("place"), "load_seq")
        for i, table in enumerate(tables)
    )
    delivery_counts = deliveries.groupBy("batch_no", "place").agg(
        count_distinct("load_seq")
    )
    batches = defaultdict(dict)
    logged_counts = dict(log.select("batch_no", "row_count").collect())
    for batch_no, table_index, count in sorted(delivery_counts.collect()):
        batches[batch_no][tables[table_index]] = count
    for batch_no in sorted(batches.keys() & logged_counts.keys()):
        if (count := sum(batches.pop(batch_no).values())) != logged_counts[batch_no]:
            raise ReopenedBatchError(
                f"Batch {batch_no} was finished with {logged_counts[batch_no]} deliveries and now has {count}."
                " Send the late ones under a new batch_no instead."
            )
    return batches


def apply_batch(
    transaction: Transaction,
    feeds: Sources,
    tables: Iterable[SourceTable],
    batch_no: int,
) -> None:
    """Upsert the batch's latest complete delivery for each id into the stored source tables."""

    def upsert(table: SourceTable) -> None:
        batch = feeds[table].filter(col("batch_no") == batch_no)
        transaction.upsert(
            raw_table_name(table), net_changes(batch, table), [table.key]
        )

    run_for_each(transaction.spark, tables, upsert)


def load_batches(store: TableStore, feeds: Sources) -> DataFrame:
    """Commit each pending batch that has no invalid rows, log every outcome, and return the full log.

    A row is invalid if it contains a null, violates a value rule, or references a parent that is neither stored
    nor in the same batch, so a rollback can cascade to later batches. Each batch is committed atomically with
    its log entry, so rerunning after an interruption resumes from the first unlogged batch.
    """
    snapshot = store.snapshot()
    pending = pending_batches(
        feeds, TABLES, read_log(snapshot, BATCH_LOG, _LOG_COLUMNS)
    )
    if pending:
        sources = read_raw_sources(snapshot)
        with ScratchSpace(store.spark) as scratch:
            findings, initial_row_count = run_concurrently(
                store.spark,
                lambda: scratch.table(
                    union_all(
                        _find_unresolved_rows(table, feeds[table], sources, scratch)
                        for table in TABLES
                    )
                ),
                union_all(df.select() for df in sources.values()).count,
            )
            _load_sequentially(store, feeds, pending, findings, initial_row_count)
    return read_log(store.snapshot(), BATCH_LOG, _LOG_COLUMNS)


def _load_sequentially(
    store: TableStore,
    feeds: Sources,
    pending: Batches,
    findings: DataFrame,
    initial_row_count: int,
) -> None:
    committed = []
    stored_row_count = initial_row_count
    for batch_no, table_counts in pending.items():
        bad_row_count, new_id_count = _validate_batch(findings, batch_no, committed)
        with store.transaction() as transaction:
            if not bad_row_count:
                apply_batch(transaction, feeds, table_counts, batch_no)
                committed.append(batch_no)
                stored_row_count = initial_row_count + new_id_count
            entry = (
                batch_no,
                sum(table_counts.values()),
                bad_row_count,
                "rolled_back" if bad_row_count else "committed",
                stored_row_count,
            )
            transaction.append(
                BATCH_LOG, create_small_df(store.spark, [entry], _LOG_COLUMNS)
            )


def _find_unresolved_rows(
    table: SourceTable, feed: DataFrame, sources: Sources, scratch: ScratchSpace
) -> DataFrame:
    """Find a feed's invalid values, and the parent references and ids missing from the stored tables.

    Computing this up front reads the stored tables once for all batches. `subject` identifies the missing id.
    """
    validator = (
        RowValidator.of_feed(table, feed, scratch).check_values().check_parents(sources)
    )
    findings = validator.check_listed(table.key, sources[table], "new_id").findings()
    missing_id_sql = invalid_value_sql(
        source_table.key for source_table in (table, *table.parents)
    )
    return findings.selectExpr(
        f"'{table.name}' as table_name",
        "batch_no",
        "load_seq",
        "check_name = 'new_id' as is_new_id",
        f"concat(column_name, ' ', {missing_id_sql}) as subject",
    )


def _validate_batch(
    findings: DataFrame, batch_no: int, committed: list[int]
) -> tuple[int, int]:
    """Return the batch's invalid row count and the number of new ids across it and the committed batches."""
    batch_col = col("batch_no")
    new_ids = (
        findings.filter(col("is_new_id") & batch_col.isin(batch_no, *committed))
        .select("subject")
        .distinct()
    )
    violations = findings.filter(~col("is_new_id") & (batch_col == batch_no))
    unresolved = lookup_join(
        violations, new_ids, "subject", "left_anti", spread_by="load_seq"
    )
    return count_rows_by_frame(
        bad_rows=unresolved.select("table_name", "load_seq").distinct(), new_ids=new_ids
    ).first()
