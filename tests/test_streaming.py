import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sources.readers import MICRO_BATCH_SETTING, Export, Feeds
from tallyhouse.sources.schema import (
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
    TABLES,
)
from tallyhouse.streaming import events, queries
from tallyhouse.streaming.jobs import JOBS
from tallyhouse.streaming.runner import start_stream
from tests.comparing import assert_same_rows, run_reference_sql, rows_of, column_values
from tests.failures import crash_after_call
from tests.shops import Shop
from tests.test_sql_definitions import STREAMING_SQL_DEFINITIONS

# The exported tables that a job reads as streams. Feeds are always streams.
STREAMED_EXPORTS = {
    queries.stream_returns_by_order_item: {RETURNS},
    queries.stream_daily_sales: {ORDERS},
    queries.stream_order_payment_match: {ORDERS, PAYMENTS},
}


def run_in_increments(spark, query, whole: Shop, folder, parts: int = 3):
    """Write the shop's rows out of order in several increments, restarting the job for each increment."""
    rng = random.Random(5)
    shop = Shop(folder / "data")
    shuffled = {
        table: rng.sample(rows, len(rows)) for table, rows in whole.export.items()
    }
    for part in range(parts):
        for table in TABLES:
            is_streamed = table in STREAMED_EXPORTS.get(query, ())
            shop.export[table] = (
                shop.export[table] + shuffled[table][part::parts]
                if is_streamed
                else shuffled[table]
            )
            shop.feeds[table] += whole.feeds[table][part::parts]
        result_df = query(spark, shop.write(), str(folder / "store"))
    return result_df.toArrow()


@pytest.fixture(scope="module")
def after_increments(spark, awkward, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(
                run_in_increments,
                spark,
                query,
                awkward,
                tmp_path_factory.mktemp("stream"),
            )
            for query in STREAMING_SQL_DEFINITIONS
        }


@pytest.mark.parametrize(
    "query", STREAMING_SQL_DEFINITIONS, ids=lambda query: query.__name__
)
def test_out_of_order_increments_with_restarts_match_reference_sql(
    after_increments, awkward, query
):
    assert_same_rows(
        after_increments[query].result(),
        run_reference_sql(STREAMING_SQL_DEFINITIONS[query], awkward.folder),
    )


def test_fct_orders_handles_late_arriving_parents_and_deletes_empty_orders(
    spark, shop, store
):
    def get_units_by_order() -> list[tuple]:
        return rows_of(
            queries.stream_fct_orders(spark, shop.write(), store.root),
            "order_id",
            "units",
        )

    shop.open()
    shop.sell(1, "2024-01-05")
    shop.deliver(ORDER_ITEMS, 1, order_id=2, product_id=2, quantity=3, load_seq=9)
    assert get_units_by_order() == []

    shop.deliver(ORDERS, 2)
    shop.deliver(PRODUCTS, 2)
    shop.deliver(ORDER_ITEMS, 1, order_id=1, quantity=7, load_seq=8)
    assert get_units_by_order() == [(2, 3)]


def test_cancelled_orders_are_retracted_from_customer_activity(spark, shop):
    for order_id, customer_id, day in (
        (1, 1, "2024-01-05"),
        (2, 1, "2024-01-09"),
        (3, 2, "2024-01-09"),
    ):
        shop.add(ORDERS, order_id, day, customer_id=customer_id)
    shop.deliver(ORDERS, 2, customer_id=1, order_status="cancelled")
    shop.deliver(ORDERS, 3, customer_id=2, order_status="cancelled")

    [(customer_id, order_count, first_date, last_date)] = rows_of(
        queries.stream_customer_activity(spark, shop.write())
    )
    assert (customer_id, order_count, first_date.day, last_date.day) == (1, 1, 5, 5)


@pytest.mark.parametrize(
    "is_published", [False, True], ids=["before publishing", "after publishing"]
)
def test_crash_recovery_writes_rows_exactly_once(
    spark, shop, store, tmp_path, is_published
):
    shop.deliver(PAYMENTS, 1)
    shop.deliver(PAYMENTS, 2, amount=-3)
    if is_published:
        queries.stream_load_validation(spark, shop.write(), store.root)
        # Without its commit marker, Spark treats the micro-batch as incomplete and replays it.
        for marker in tmp_path.glob("store/_streams/*/commits/*"):
            marker.unlink()
    else:
        with crash_after_call(events, "_add_to_totals"), pytest.raises(
            StreamingQueryException
        ):
            queries.stream_load_validation(spark, shop.write(), store.root)
        assert store.read(events.LANDED_PAYMENTS).isEmpty()

    shop.deliver(PAYMENTS, 3)
    shop.feeds[PAYMENTS].append(shop.feeds[PAYMENTS][0])
    counts_df = queries.stream_load_validation(spark, shop.write(), store.root)
    assert rows_of(counts_df) == [(1, "accepted", 2, 20), (1, "negative_amount", 1, -3)]
    assert column_values(store.read(events.LANDED_PAYMENTS), "payment_id") == [1, 3]
    assert rows_of(
        store.read(events.QUARANTINED_PAYMENTS), "payment_id", "outcome"
    ) == [(2, "negative_amount")]


def test_state_is_preserved_when_batch_is_replayed(spark, shop, store, tmp_path):
    shop.add(RETURNS, 1)
    queries.stream_returns_by_order_item(spark, shop.write(), store.root)
    for marker in tmp_path.glob("store/_streams/*/commits/*"):
        marker.unlink()

    shop.add(RETURNS, 2, "2020-01-01")
    assert column_values(
        queries.stream_returns_by_order_item(spark, shop.write(), store.root),
        "refund_amount",
    ) == [20]


def test_running_stream_processes_backlog_in_bounded_micro_batches(spark, shop, store):
    for quantity in (2, 0, 3):
        shop.deliver(ORDER_ITEMS, 1, quantity=quantity)
        shop.write()
    job = JOBS["order-items"]
    spark.conf.set(MICRO_BATCH_SETTING, "1")
    try:
        flow = job.prepare(store, Export(spark, shop.folder), Feeds(spark, shop.folder))
    finally:
        spark.conf.unset(MICRO_BATCH_SETTING)

    stream = start_stream(store, job.table, flow, interval="0 seconds")
    try:
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert sum(progress.numInputRows > 0 for progress in stream.recentProgress) == 3
    assert column_values(store.read(job.table), "quantity") == [3]
    assert column_values(
        store.read("quarantine.delta_order_items"), "rejection_reason"
    ) == ["positive(quantity)"]


def test_jobs_consuming_feeds_cannot_share_a_store(spark, shop, store):
    queries.stream_upsert_order_items(spark, shop.write(), store.root)
    with pytest.raises(ValueError, match="a store of its own"):
        queries.stream_fct_orders(spark, shop.folder, store.root)


def test_stream_restart_fails_without_checkpoint(spark, shop, store):
    with store.transaction() as transaction:
        transaction.marks[f"stream {events.RETURN_TOTALS}"] = 4
    with pytest.raises(RuntimeError, match="checkpoint"):
        queries.stream_returns_by_order_item(spark, shop.write(), store.root)
