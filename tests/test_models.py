from datetime import date
from decimal import Decimal

from tallyhouse.models import queries
from tallyhouse.models.core import AMOUNTS
from tallyhouse.models.graph import (
    MODELS,
    SOURCE_TABLES,
    STORED_MODELS,
    topological_levels,
    tables_read_by,
    upstream,
)
from tallyhouse.models.reports import approximate_monthly_buyers
from tallyhouse.sources.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
)
from tests.comparing import run_reference_sql, rows_of
from tests.shops import instant


def test_models_are_built_after_upstream_dependencies():
    built = set(SOURCE_TABLES)
    for level in topological_levels(MODELS.values()):
        assert all(upstream(model.name) <= built for model in level)
        built |= {model.name for model in level}
    assert (len(built), len(STORED_MODELS)) == (6 + 19, 9)


def test_stored_models_are_written_before_downstream_readers():
    assert [
        [model.name for model in level]
        for level in topological_levels(STORED_MODELS, tables_read_by)
    ] == [
        ["dim_customers", "dim_products", "fct_order_items", "ml_prediction_cutoffs"],
        ["fct_orders", "ml_customer_training_dataset"],
        ["mart_daily_sales", "mart_customer_360", "ml_customer_features"],
    ]


def test_only_succeeded_attempts_count_as_paid(spark, shop):
    shop.add(
        PAYMENTS, 1, "2024-03-04 10:00", order_id=1, payment_status="failed", amount=125
    )
    shop.add(
        PAYMENTS,
        2,
        "2024-03-04 10:05",
        order_id=1,
        amount=125,
        _loaded_at="2024-03-04 10:06",
    )
    shop.add(PAYMENTS, 3, "2024-03-05", order_id=2, payment_status="pending")

    assert rows_of(queries.int_payments_by_order(spark, shop.write())) == [
        (1, 2, 1, 125, "succeeded", instant("2024-03-04 10:06")),
        (2, 1, 0, 0, "pending", instant("2024-03-05")),
    ]


def test_latest_payment_is_selected_by_change_timestamp_then_id(spark, shop):
    shop.add(
        PAYMENTS,
        1,
        "2024-03-01",
        order_id=1,
        payment_status="failed",
        _loaded_at="2024-03-09",
    )
    shop.add(PAYMENTS, 2, "2024-03-02", order_id=1)
    shop.add(
        PAYMENTS,
        4,
        "2024-03-02",
        order_id=2,
        payment_status="pending",
        attempted_at="2024-02-01",
    )
    shop.add(PAYMENTS, 3, "2024-03-02", order_id=2)

    summary = queries.int_payments_by_order(spark, shop.write())
    assert rows_of(summary, "order_id", "latest_payment_status") == [
        (1, "failed"),
        (2, "pending"),
    ]


def test_order_item_amounts_with_discount_and_partial_return(spark, shop):
    shop.add(PRODUCTS, 1, unit_cost=40)
    shop.add(ORDER_ITEMS, 1, quantity=2, unit_price=100, discount_amount=20)
    shop.add(RETURNS, 1, refund_amount=90)
    assert rows_of(
        queries.int_order_item_financials(spark, shop.write()), *AMOUNTS
    ) == [(200, 20, 180, 90, 90, 80, 10)]


def test_partial_returns_reduce_revenue_once_without_changing_cost(spark, shop):
    shop.add(PRODUCTS, 1, unit_cost=12)
    shop.add(ORDER_ITEMS, 1, quantity=3, unit_price=30, discount_amount=9)
    shop.add(RETURNS, 1, "2024-01-10", refund_amount=27)
    shop.add(RETURNS, 2, "2024-01-20", refund_amount=27)

    [order_item] = queries.fct_order_items(spark, shop.write()).toArrow().to_pylist()
    assert (
        order_item.items()
        >= dict(
            gross_amount=90, net_sales=81, refund_amount=54, post_refund_revenue=27
        ).items()
    )
    assert (
        order_item.items()
        >= dict(cost=36, margin=-9, returned_quantity=2, return_event_count=2).items()
    )
    assert order_item["source_updated_at"] == instant("2024-01-20")


def test_fct_orders_requires_item_with_product_but_not_payment_or_customer(spark, shop):
    shop.add(PRODUCTS, 1, _loaded_at="2024-05-05")
    for order_id in (1, 2, 3):
        shop.add(ORDERS, order_id, order_status="cancelled")
    shop.add(ORDER_ITEMS, 1, order_id=1)
    shop.add(ORDER_ITEMS, 2, order_id=1, product_id=99)
    shop.add(ORDER_ITEMS, 3, order_id=2, product_id=99)

    columns = (
        "order_id",
        "order_line_count",
        "successful_paid_amount",
        "latest_payment_status",
        "source_updated_at",
    )
    assert rows_of(queries.fct_orders(spark, shop.write()), *columns) == [
        (1, 1, 0, None, instant("2024-05-05"))
    ]


def test_customer_360_counts_only_sales_and_keeps_customers_without_purchases(
    spark, shop
):
    shop.open(customers=2)
    shop.sell(1, "2024-01-10 23:59:59.999999")
    shop.sell(2, "2024-01-20", order_status="COMPLETED ")
    shop.sell(3, "2024-01-25", customer_id=2, order_status="pending")
    shop.add(RETURNS, 1, refund_amount="17.49")

    profiles = queries.mart_customer_360(spark, shop.write(), as_of=date(2024, 2, 1))
    columns = (
        "customer_id",
        "frequency",
        "average_order_value",
        "first_order_date",
        "recency_days",
    )
    assert rows_of(
        profiles, *columns, "distinct_products_purchased", "unit_return_rate"
    ) == [
        (1, 2, Decimal("1.26"), date(2024, 1, 10), 12, 1, Decimal("0.5")),
        (2, 0, 0, None, None, 0, 0),
    ]


def test_dimensions_report_failed_checks_without_dropping_rows(spark, shop, store):
    shop.add(PRODUCTS, 1, sku="ab-1")
    shop.add(PRODUCTS, 2, sku=" AB-1", list_price=-1)
    shop.add(CUSTOMERS, 1, email=None)

    assert queries.dim_products(spark, shop.write(), store.root).count() == 2
    assert queries.dim_customers(spark, shop.folder, store.root).count() == 1
    report = store.read("reports.dim_products_tests").union(
        store.read("reports.dim_customers_tests")
    )
    assert rows_of(
        report.filter("status = 'fail'"), "column_name", "test_name", "failures"
    ) == [
        ("email", "not_null", 1),
        ("list_price", "non_negative", 1),
        ("sku", "unique", 1),
    ]


def test_monthly_buyers_are_estimated_per_channel_and_overall(spark, awkward):
    estimates = rows_of(queries.approx_unique_customers(spark, awkward.folder))
    expected = rows_of(run_reference_sql("monthly_buyers", awkward.folder))
    assert [row[:3] for row in estimates] == [row[:3] for row in expected]
    assert all(
        abs(estimate[3] - exact[3]) <= max(2, 0.05 * exact[3])
        for estimate, exact in zip(estimates, expected)
    )


def test_approx_buyers_deduplicates_across_channels_at_high_cardinality(spark):
    orders = spark.range(300_000).selectExpr(
        "id as order_id",
        "id % 200000 as customer_id",
        "if(id < 150000, 'web', 'mobile') as sales_channel",
        "'paid' as order_status",
        "timestamp '2024-01-15' as ordered_at",
    )
    order_items = orders.selectExpr(
        "order_id", "order_id as order_item_id", "0L as product_id"
    )
    buyers = approximate_monthly_buyers(
        orders, order_items, spark.range(1).toDF("product_id")
    )
    for channel, estimate in rows_of(buyers, "sales_channel", "approx_customers"):
        assert abs(estimate / (200_000 if channel == "ALL" else 150_000) - 1) < 0.05
