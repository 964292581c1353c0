"""Upsert change feeds into the stored source tables and quarantine invalid deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.loading.quarantine import quarantine_table_name
from tallyhouse.loading.screening import (
    REASON_COLUMN,
    RowValidator,
    accepted_rows,
    rejected_rows,
)
from tallyhouse.operators.frames import (
    count_rows_by_frame,
    named_columns,
    create_small_df,
    with_columns,
)
from tallyhouse.operators.joins import lookup_join, prefilter_by_keys
from tallyhouse.operators.merge import latest_per_key
from tallyhouse.session import run_for_each, run_concurrently
from tallyhouse.sources.schema import LOAD_ORDER, Sources, SourceTable
from tallyhouse.sources.stored import raw_table_name, read_raw_sources
from tallyhouse.storage.scratch import ScratchSpace
from tallyhouse.storage.store import Transaction

DELTA_REPORT = "reports.delta_load"
_REPORT_COLUMNS = (
    "table_name string, rows_received bigint, rows_rejected bigint, ids_inserted bigint, ids_updated bigint, "
    "rows_after bigint, last_loaded_at timestamp"
)
_LEDGER_COLUMNS = (
    f"load_seq bigint, row_hash bigint, {REASON_COLUMN} string, was_stored boolean"
)


def ledger_table_name(table: SourceTable) -> str:
    """Return the name of the table recording each delivery's validation result and whether its id already existed."""
    return f"ledger.{table.feed_name}"


def upsert_feed(
    transaction: Transaction,
    table: SourceTable,
    feed: DataFrame,
    check_parents: bool = True,
) -> tuple:
    """Upsert one feed into its stored table and return its row for the load report.

    The latest valid delivery for each id is updated or inserted. Validation runs before deduplication, so a
    rejected delivery never supersedes a valid one. Stored rows are not revalidated.

    A delivery's first validation result is final, which makes the load idempotent. Reloading a feed changes
    nothing and returns the same report, even if an email has since been released or a parent has arrived.
    """
    target_name = raw_table_name(table)
    columns = table.feed_schema.names
    with ScratchSpace(transaction.spark) as scratch:
        validated = scratch.table(
            _validate_deliveries(transaction, table, feed, check_parents, scratch)
        )
        new_rows = validated.filter("is_unseen")
        latest = latest_per_key(
            accepted_rows(validated).select(*columns, "is_unseen"),
            [table.key],
            "load_seq",
        )
        run_concurrently(
            transaction.spark,
            lambda: transaction.upsert(
                target_name,
                latest.filter("is_unseen").select(*table.columns),
                [table.key],
            ),
            lambda: transaction.append(
                quarantine_table_name(table.feed_name),
                rejected_rows(new_rows).select(*columns, REASON_COLUMN),
            ),
            lambda: transaction.append(
                ledger_table_name(table),
                new_rows.select(StructType.fromDDL(_LEDGER_COLUMNS).names),
            ),
        )
        return (
            table.name,
            *_summarize_upsert(validated, table, transaction.read(target_name))
            .toArrow()
            .to_pylist()[0]
            .values(),
        )


def load_deltas(transaction: Transaction, feeds: Sources) -> DataFrame:
    """Upsert all six feeds, parents first, so child rows can reference parents accepted in the same load."""
    reports: dict[SourceTable, tuple] = {}
    for group in LOAD_ORDER:
        reports |= run_for_each(
            transaction.spark,
            group,
            lambda table: upsert_feed(transaction, table, feeds[table]),
        )
    return transaction.replace(
        DELTA_REPORT,
        create_small_df(transaction.spark, reports.values(), _REPORT_COLUMNS),
    )


def _validate_deliveries(
    transaction: Transaction,
    table: SourceTable,
    feed: DataFrame,
    check_parents: bool,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add the ledger columns to each delivery, reusing recorded results and flagging new rows as `is_unseen`."""
    target = transaction.read(raw_table_name(table))
    validator = (
        RowValidator.of_feed(table, feed, scratch)
        .check_values()
        .check_unique_against(target)
    )
    if check_parents:
        validator = validator.check_parents(
            read_raw_sources(transaction, table.parents)
        )
    existing_ids = prefilter_by_keys(
        target.selectExpr(table.key, "true as was_stored"), feed, table.key
    )
    validated = lookup_join(
        validator.verdicts(),
        existing_ids,
        table.key,
        "left",
        spread_by="load_seq",
        skewed_like=feed,
    )
    row_hash = f"xxhash64({', '.join(table.columns)})"
    validated = with_columns(
        validated,
        row_hash=row_hash,
        was_stored="was_stored is not null",
        is_unseen="true",
    )
    if ledger_table_name(table) not in transaction:
        return validated

    min_seq, max_seq = validator.received.selectExpr(
        "min(load_seq)", "max(load_seq)"
    ).first()
    ledger = transaction.read(ledger_table_name(table))
    prior_results = ledger.filter(ledger.load_seq.between(min_seq, max_seq))
    prior_results = prior_results.selectExpr(
        "load_seq", "row_hash", f"struct({REASON_COLUMN}, was_stored) as earlier"
    )
    overrides = {
        column: f"if(earlier is null, {column}, earlier.{column})"
        for column in (REASON_COLUMN, "was_stored")
    }
    joined = validated.join(prior_results, ["load_seq", "row_hash"], "left")
    return with_columns(joined, **overrides, is_unseen="earlier is null").drop(
        "earlier"
    )


def _summarize_upsert(
    validated: DataFrame, table: SourceTable, merged: DataFrame
) -> DataFrame:
    ids = (
        accepted_rows(validated)
        .groupBy(table.key)
        .agg(*named_columns(was_stored="bool_and(was_stored)"))
    )
    aggregates = named_columns(
        rejected=f"count({REASON_COLUMN})",
        inserted="count_if(not was_stored)",
        updated="count_if(was_stored)",
        last_loaded_at="max(_loaded_at)",
    )
    counts = count_rows_by_frame(
        *aggregates,
        received=validated.select(REASON_COLUMN),
        ids=ids.select("was_stored"),
        after=merged.select("_loaded_at"),
    )
    return counts.select(
        "received", "rejected", "inserted", "updated", "after", "last_loaded_at"
    )
