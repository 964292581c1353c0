"""Change data capture (CDC) jobs that incrementally update source tables and the tables derived from them.

A change record can supersede any earlier one, and a minimum or a latest status cannot be retracted from a
running aggregate. The current rows are therefore stored with their `load_seq`, and each micro-batch recomputes
only the affected groups. Records may arrive arbitrarily late and out of order.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.incremental.order_facts import ORDER_FACTS_TABLE, order_facts_of
from tallyhouse.incremental.scope import (
    FACT_SOURCES,
    find_affected_orders,
    filter_sources_by_orders,
)
from tallyhouse.loading.quarantine import quarantine_deliveries
from tallyhouse.loading.screening import RowValidator, accepted_rows
from tallyhouse.models import core, marts, staging
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.merge import old_and_new_rows
from tallyhouse.operators.narrowing import IdSet
from tallyhouse.session import run_for_each, run_concurrently
from tallyhouse.sources.changes import latest_deliveries
from tallyhouse.sources.readers import Export, Feeds
from tallyhouse.sources.schema import ORDER_ITEMS, ORDERS, PAYMENTS, SourceTable
from tallyhouse.storage.scratch import ScratchSpace
from tallyhouse.storage.store import TableStore, Transaction
from tallyhouse.streaming.runner import Flow


def current_table_name(table: SourceTable) -> str:
    """Return the name of a source's current-state table. Its `load_seq` is null for rows loaded from the export."""
    return f"current.{table.name}"


def _bootstrap_current_tables(
    transaction: Transaction, export: Export, tables: Sequence[SourceTable], job: str
) -> bool:
    """Load the export into the current-state tables on the job's first run. Return whether this is the first run.

    The tables are sorted by id, so that a micro-batch can skip files that do not contain its ids.
    """
    owner_job = transaction.marks.get("follows feeds")
    if owner_job is None:
        transaction.marks["follows feeds"] = job
        initial_dfs = {
            current_table_name(table): export[table].orderBy(table.key)
            for table in tables
        }
        run_for_each(
            transaction.spark,
            initial_dfs,
            lambda name: transaction.replace(
                name, initial_dfs[name].selectExpr("*", "bigint(null) as load_seq")
            ),
        )
    elif owner_job != job:
        # A second job would find the change records already merged, leaving its own derived table stale.
        raise ValueError(
            f"{transaction.root} is kept current for {owner_job}; give {job} a store of its own."
        )
    return owner_job is None


def _upsert_batch(
    transaction: Transaction,
    table: SourceTable,
    batch: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Upsert change records that are newer than the stored row, and return the old and new versions of those rows."""
    incoming_df = scratch.table(latest_deliveries(batch, table))
    if incoming_df.isEmpty():
        return incoming_df
    stored_df = scratch.table(
        IdSet(incoming_df.select(table.key), scratch).rows_of(
            transaction.read(current_table_name(table))
        )
    )
    updates_df = (
        incoming_df.join(
            stored_df.selectExpr(table.key, "load_seq as stored_seq"), table.key, "left"
        )
        .filter("stored_seq is null or load_seq > stored_seq")
        .drop("stored_seq")
    )
    return old_and_new_rows(
        stored_df,
        transaction.upsert(current_table_name(table), updates_df, [table.key]),
        [table.key],
    )


def build_upsert_flow(
    store: TableStore, export: Export, feeds: Feeds, table: SourceTable
) -> Flow:
    """Build a flow that upserts a feed's valid records and quarantines the rest.

    Foreign keys are not checked, because parent rows may arrive later.
    """
    with store.transaction() as transaction:
        _bootstrap_current_tables(transaction, export, [table], table.name)

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        with ScratchSpace(store.spark) as scratch:
            validated_df = scratch.table(
                RowValidator.of_feed(table, batch).check_values().verdicts()
            )
            run_concurrently(
                store.spark,
                lambda: _upsert_batch(
                    transaction, table, accepted_rows(validated_df), scratch
                ),
                lambda: quarantine_deliveries(transaction, table, validated_df),
            )

    return Flow(feeds.stream(table), process_batch)


class SummaryTable(NamedTuple):
    """A materialized view of `summarize(source)`, with at most one row per `group`."""

    name: str
    source: SourceTable
    group: str
    summarize: Callable[[DataFrame], DataFrame]

    def updates(self, store: TableStore, export: Export, feeds: Feeds) -> Flow:
        """Build a flow that incrementally updates the summary. Groups with no rows left to aggregate are deleted."""
        with store.transaction() as transaction:
            if _bootstrap_current_tables(transaction, export, [self.source], self.name):
                transaction.replace(self.name, self.summarize(export[self.source]))
        return Flow(feeds.stream(self.source), self._apply)

    def _apply(self, transaction: Transaction, batch: DataFrame) -> None:
        with ScratchSpace(transaction.spark) as scratch:
            affected_keys_df = scratch.table(
                _upsert_batch(transaction, self.source, batch, scratch)
                .select(self.group)
                .distinct()
            )
            source_df = IdSet(affected_keys_df, scratch).rows_of(
                transaction.read(current_table_name(self.source)), self.source.key
            )
            transaction.upsert(
                self.name,
                self.summarize(source_df),
                [self.group],
                scope=affected_keys_df,
            )


PAYMENTS_BY_ORDER = SummaryTable(
    "live.payments_by_order",
    PAYMENTS,
    "order_id",
    lambda df: core.payments_by_order(staging.payments(df)),
)
CUSTOMER_ACTIVITY = SummaryTable(
    "live.customer_activity",
    ORDERS,
    "customer_id",
    lambda df: marts.customer_activity(staging.orders(df)),
)


def order_fact_updates(store: TableStore, export: Export, feeds: Feeds) -> Flow:
    """Build a flow that updates the order fact table from five feeds, with the same result as a full refresh.

    A child row that arrives before its parent stays in its table; its order is recomputed when the parent arrives.
    """
    with store.transaction() as transaction:
        if _bootstrap_current_tables(
            transaction, export, FACT_SOURCES, ORDER_FACTS_TABLE
        ):
            transaction.replace(ORDER_FACTS_TABLE, order_facts_of(export))

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        with ScratchSpace(store.spark) as scratch:
            incoming_df = scratch.table(batch)

            def upsert_source(table: SourceTable) -> DataFrame:
                changes_df = incoming_df.filter(f"{table.name} is not null").select(
                    f"{table.name}.*"
                )
                return _upsert_batch(transaction, table, changes_df, scratch)

            row_versions = run_for_each(store.spark, FACT_SOURCES, upsert_source)
            sources = {
                table: transaction.read(current_table_name(table))
                for table in FACT_SOURCES
            }
            affected_orders = find_affected_orders(
                row_versions, sources[ORDER_ITEMS], scratch
            )
            facts_df = order_facts_of(
                filter_sources_by_orders(sources, affected_orders, scratch)
            )
            transaction.upsert(
                ORDER_FACTS_TABLE, facts_df, ["order_id"], scope=affected_orders.ids
            )

    # Union the feeds so that they share one checkpoint and one transaction. Each feed has its own struct column.
    stream_df = union_all(
        feeds.stream(table).selectExpr(f"struct(*) as {table.name}")
        for table in FACT_SOURCES
    )
    return Flow(stream_df, process_batch)
