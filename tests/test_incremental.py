from datetime import timedelta

import pytest

from tallyhouse.incremental import queries, replay
from tallyhouse.incremental.order_facts import ORDER_FACTS_TABLE, update_order_facts
from tallyhouse.models.queries import fct_orders
from tallyhouse.operators.merge import SchemaChangeError
from tallyhouse.sources.readers import Export
from tallyhouse.sources.schema import (
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
    TABLES,
)
from tests.comparing import assert_same_rows, run_reference_sql, rows_of
from tests.failures import SimulatedCrash, crash_after_call
from tests.shops import Shop


@pytest.fixture
def shop(shop):
    """Return a shop with four old orders and one that sets the watermark to 10 March."""
    shop.open()
    for order_id in range(1, 5):
        shop.sell(order_id, "2024-01-05")
    shop.sell(5, "2024-03-10")
    return shop


def test_lookback_window_start_is_inclusive(spark, shop):
    shop.deliver(RETURNS, 1, "2024-03-07", order_item_id=1)
    shop.deliver(RETURNS, 2, "2024-03-06 23:59:59.999999", order_item_id=2)
    shop.deliver(PAYMENTS, 9, "2024-01-06", order_id=3, _loaded_at="2024-03-11")
    shop.deliver(ORDERS, 6, "2024-03-11")
    shop.deliver(ORDER_ITEMS, 4, "2024-03-11", order_id=6)
    shop.deliver(ORDERS, 7, "2024-02-01")
    shop.deliver(ORDER_ITEMS, 7, "2024-02-01", order_id=7)

    candidates_df = queries.incremental_candidates(spark, shop.write())
    assert rows_of(candidates_df, "order_id", "action") == [
        (1, "replace"),
        (3, "replace"),
        (5, "replace"),
        (6, "insert"),
    ]
    drift_df = queries.incremental_drift_audit(spark, shop.folder)
    assert rows_of(drift_df, "order_id", "drift") == [
        (2, "outdated"),
        (4, "leftover"),
        (7, "missing"),
    ]


def test_orders_missed_by_lookback_match_drift_audit(spark, shop):
    shop.deliver(ORDER_ITEMS, 1, "2024-03-11", order_id=2)
    shop.deliver(RETURNS, 1, "2024-03-01", order_item_id=3)

    coverage_df = queries.lookback_coverage(spark, shop.write(), lookback_days=(3, 14))
    assert rows_of(coverage_df) == [(3, 3, 2, 2), (14, 3, 3, 1)]
    for days, expected_drift in (
        (3, [(1, "leftover"), (3, "outdated")]),
        (14, [(1, "leftover")]),
    ):
        drift_df = queries.incremental_drift_audit(
            spark, shop.folder, lookback=timedelta(days)
        )
        assert rows_of(drift_df, "order_id", "drift") == expected_drift


def test_incremental_update_of_recent_changes_is_idempotent_and_matches_full_refresh(
    spark, shop, store
):
    shop.deliver(PRODUCTS, 1, "2024-03-12", unit_cost=7)
    shop.deliver(ORDERS, 2, "2024-03-12", order_status="cancelled")
    shop.deliver(RETURNS, 1, "2024-03-12", order_item_id=3, refund_amount=3)
    shop.deliver(RETURNS, 2, "2024-03-13", order_item_id=3, refund_amount=2)

    for _ in range(2):
        facts_df = queries.fct_orders_incremental(spark, shop.write(), store.root)
        assert_same_rows(
            facts_df, run_reference_sql("fct_orders_after_feeds", shop.folder)
        )


def test_foreign_key_change_affects_old_and_new_orders(spark, shop):
    shop.add(RETURNS, 1, order_item_id=3, refund_amount=4)
    shop.deliver(PAYMENTS, 1, order_id=2)
    shop.deliver(RETURNS, 1, order_item_id=4, refund_amount=4)
    shop.deliver(ORDERS, 5, "2024-03-10")

    effects_df = queries.late_event_effects(spark, shop.write())
    changes = rows_of(effects_df, "order_id", "refund_change", "paid_change")
    assert changes == [(1, 0, -10), (2, 0, 10), (3, -4, 0), (4, 4, 0)]


@pytest.mark.parametrize("column", ["margin", "source_updated_at"])
def test_incremental_update_rejects_schema_mismatch(spark, shop, store, column):
    store.replace(ORDER_FACTS_TABLE, fct_orders(spark, shop.write()).drop(column))
    with pytest.raises(
        SchemaChangeError, match=column
    ), store.transaction() as transaction:
        update_order_facts(transaction, Export(spark, shop.folder))
    assert store.snapshot().version == 1

    assert column in fct_orders(spark, shop.folder, store.root).columns


def replay_in_memory(shop: Shop, tmp_dir) -> tuple[list[tuple], dict]:
    """Return the expected replay log and final facts by recomputing every order after each batch."""
    sources = {
        table: {row[table.key]: row for row in shop.export[table]} for table in TABLES
    }

    def compute_facts(snapshot_name: str) -> dict:
        snapshot = Shop(tmp_dir / snapshot_name)
        snapshot.export = {
            table: list(rows.values()) for table, rows in sources.items()
        }
        return {
            row["order_id"]: row
            for row in run_reference_sql("fct_orders", snapshot.write()).to_pylist()
        }

    stored_facts, log = compute_facts("export"), []
    for batch_no in sorted({row["batch_no"] for row in shop.feeds[ORDERS]}):
        for table in TABLES:
            batch = (
                row
                for row in shop.feeds[table]
                if row["batch_no"] == batch_no and None not in row.values()
            )
            sources[table] |= {
                row[table.key]: row
                for row in sorted(batch, key=lambda row: row["load_seq"])
            }
        watermark = max(row["source_updated_at"] for row in stored_facts.values())
        lookback_start = watermark - timedelta(hours=72)
        upserts = {
            key: row
            for key, row in compute_facts(f"batch {batch_no}").items()
            if row["source_updated_at"] >= lookback_start
        }
        stored_facts |= upserts
        totals = (
            sum(row[column] for row in stored_facts.values())
            for column in ("post_refund_revenue", "successful_paid_amount")
        )
        log.append((batch_no, watermark, len(upserts), len(stored_facts), *totals))
    return log, stored_facts


def test_replay_applies_each_batch_exactly_once_after_mid_batch_crash(
    spark, awkward, store, tmp_path
):
    expected_log, expected_facts = replay_in_memory(awkward, tmp_path)

    with crash_after_call(replay, "update_order_facts", after_call=2), pytest.raises(
        SimulatedCrash
    ):
        queries.fct_orders_batch_replay(spark, awkward.folder, store.root)
    assert rows_of(replay.read_replay_log(store)) == expected_log[:1]

    for _ in range(2):
        assert (
            rows_of(
                queries.fct_orders_batch_replay(
                    spark, awkward.folder, store.root, batches_per_run=2
                )
            )
            == expected_log
        )
    assert {
        row["order_id"]: row
        for row in store.read(ORDER_FACTS_TABLE).toArrow().to_pylist()
    } == expected_facts
