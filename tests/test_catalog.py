from decimal import Decimal

import pytest

from tallyhouse.models.graph import STORED_MODELS
from tallyhouse.operators.frames import create_small_df
from tallyhouse.plans import queries, runs
from tallyhouse.plans.catalog import publish_views
from tallyhouse.sources.schema import ORDERS, RETURNS
from tests.comparing import assert_same_rows, rows_of, column_values
from tests.failures import SimulatedCrash, crash_after_call


def test_views_serve_previous_build_until_next_build_completes(spark, shop, store):
    shop.open(customers=2)
    shop.sell(1, "2024-01-05")
    shop.sell(2, "2024-01-06")
    shop.deliver(RETURNS, 1, order_item_id=1, refund_amount="2.50")
    shop.deliver(ORDERS, 2, order_status="cancelled")
    reader_session = spark.newSession()

    with crash_after_call(runs, "build_warehouse"), pytest.raises(SimulatedCrash):
        queries.warehouse_catalog_publish(spark, shop.write(), store.root, prefix="")
    assert column_values(reader_session.table("core.fct_orders"), "order_status") == [
        "paid",
        "paid",
    ]

    catalog_rows = rows_of(
        queries.warehouse_catalog_publish(spark, shop.folder, store.root, prefix="")
    )
    facts = rows_of(
        reader_session.table("core.fct_orders"),
        "order_id",
        "order_status",
        "refund_amount",
    )
    assert facts == [(1, "paid", Decimal("2.50")), (2, "cancelled", 0)]
    for model in STORED_MODELS:
        assert_same_rows(reader_session.table(model.table), store.read(model.table))
    assert len(catalog_rows) == sum(
        len(store.read(model.table).columns) for model in STORED_MODELS
    )
    assert {
        ("core", "fct_orders", "order_id", "bigint", 2, 0, None),
        (
            "core",
            "fct_orders",
            "post_refund_revenue",
            "decimal(14,2)",
            2,
            0,
            Decimal("17.5"),
        ),
        ("marts", "mart_customer_360", "first_order_date", "date", 2, 1, None),
        ("marts", "mart_customer_360", "total_orders", "int", 2, 0, 1),
        ("ml", "ml_customer_features", "orders_last_30d", "int", 0, 0, 0),
    } <= set(catalog_rows)


def test_view_replaces_existing_table_and_reflects_latest_upsert(spark, store):
    def make_facts_df(*rows):
        return create_small_df(spark, rows, "order_id long, order_status string")

    spark.sql("create schema earlier_core")
    spark.range(3).write.saveAsTable("earlier_core.fct_orders")
    with store.transaction() as transaction:
        transaction.replace(
            "core.fct_orders",
            make_facts_df((1, "pending"), (2, "pending"), (3, "pending")),
        )
        transaction.upsert(
            "core.fct_orders", make_facts_df((1, "paid"), (2, "paid")), ["order_id"]
        )
        scope_df = make_facts_df((1, ""), (2, "")).select("order_id")
        transaction.upsert(
            "core.fct_orders", make_facts_df((1, "completed")), ["order_id"], scope_df
        )

    assert publish_views(store.snapshot(), "earlier") == ["earlier_core.fct_orders"]
    assert rows_of(spark.table("earlier_core.fct_orders")) == [
        (1, "completed"),
        (3, "pending"),
    ]
    [backup_table] = spark.catalog.listTables("earlier_core", "fct_orders_replaced_*")
    assert spark.table(f"earlier_core.{backup_table.name}").count() == 3
