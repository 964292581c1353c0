"""Replay the change feeds, incrementally updating the order fact table once per batch."""

from datetime import datetime
from itertools import islice

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import datetime_from_micros
from tallyhouse.functions.money import REPORT_AMOUNT_TYPE, sum_money
from tallyhouse.incremental.order_facts import (
    ORDER_FACTS_TABLE,
    IncrementalUpdate,
    update_order_facts,
)
from tallyhouse.incremental.scope import FACT_SOURCES
from tallyhouse.loading.batches import apply_batch, pending_batches, read_log
from tallyhouse.operators.frames import (
    count_rows_by_frame,
    named_columns,
    create_small_df,
)
from tallyhouse.sources.schema import Sources
from tallyhouse.sources.stored import read_raw_sources
from tallyhouse.storage.store import TableStore

REPLAY_LOG_TABLE = "reports.order_fact_runs"
_LOGGED_AMOUNTS = ("post_refund_revenue", "successful_paid_amount")
_LOG_SCHEMA = (
    "batch_no int, row_count bigint, watermark timestamp, rows_selected bigint, rows_after bigint"
    + "".join(f", {amount} {REPORT_AMOUNT_TYPE}" for amount in _LOGGED_AMOUNTS)
)


def read_replay_log(store: TableStore) -> DataFrame:
    """Return one row per completed batch with its watermark, upserted row count and resulting table totals."""
    return read_log(store.snapshot(), REPLAY_LOG_TABLE, _LOG_SCHEMA).drop("row_count")


def replay_batches(
    store: TableStore, feeds: Sources, max_batches: int | None = None
) -> int:
    """Apply pending batches to the stored sources, updating the fact table after each. Return the number remaining.

    Sources, facts and the log row are committed atomically, so no batch is applied twice if a run is interrupted.
    """
    pending = pending_batches(
        feeds, FACT_SOURCES, read_log(store.snapshot(), REPLAY_LOG_TABLE, _LOG_SCHEMA)
    )
    selected_batches = list(islice(pending, max_batches))
    watermark = None
    for batch_no in selected_batches:
        with store.transaction() as transaction:
            apply_batch(transaction, feeds, pending[batch_no], batch_no)
            update = update_order_facts(
                transaction,
                read_raw_sources(transaction, FACT_SOURCES),
                watermark=watermark,
            )
            totals, watermark = _compute_batch_metrics(
                update, transaction.read(ORDER_FACTS_TABLE)
            )
            log_row = (
                batch_no,
                sum(pending[batch_no].values()),
                update.watermark,
                *totals,
            )
            transaction.append(
                REPLAY_LOG_TABLE, create_small_df(store.spark, [log_row], _LOG_SCHEMA)
            )
    return len(pending) - len(selected_batches)


def _compute_batch_metrics(
    update: IncrementalUpdate, facts: DataFrame
) -> tuple[list, datetime | None]:
    """Compute the log's counts and sums and the next batch's watermark in a single pass over the facts."""
    aggregates = named_columns(
        **{amount: sum_money(amount, REPORT_AMOUNT_TYPE) for amount in _LOGGED_AMOUNTS},
        latest="unix_micros(max(source_updated_at))",
    )
    stored = facts.select(*_LOGGED_AMOUNTS, "source_updated_at")
    [(*totals, watermark_micros)] = count_rows_by_frame(
        *aggregates, rows_selected=update.rows.select(), rows_after=stored
    ).collect()
    return totals, datetime_from_micros(watermark_micros)
