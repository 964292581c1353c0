"""Test reports and audits against manually calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.features import queries as features
from tallyhouse.features.labels import LABEL_COLUMN
from tallyhouse.incremental import queries as incremental
from tallyhouse.ml import metrics
from tallyhouse.ml import queries as ml
from tallyhouse.models import queries as models
from tallyhouse.operators.frames import create_small_df
from tallyhouse.sources.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
)
from tests.comparing import run_reference_sql, rows_of
from tests.shops import Shop, instant

JANUARY, FEBRUARY, MARCH, APRIL, MAY, JUNE = (
    date(2024, month, 1) for month in range(1, 7)
)


@pytest.fixture(scope="module")
def books(tmp_path_factory) -> str:
    """Write a dataset of four sales, with revenues of 29.01, 10, 5 and 10, and return its path.

    Product 1 has a unit cost of 4, product 2 has a unit cost of 1, and product 3 has no sales.
    """
    shop = Shop(tmp_path_factory.mktemp("books"))
    shop.open(customers=2)
    shop.add(CUSTOMERS, 3, country_code=" de", acquisition_channel="Organic ")
    shop.add(CUSTOMERS, 4, country_code="xx")
    shop.add(PRODUCTS, 2, category=" Books", unit_cost=1)
    shop.add(PRODUCTS, 3)

    shop.add(ORDERS, 1, "2024-01-31 23:59:59.999999")
    shop.add(ORDER_ITEMS, 11, order_id=1, quantity=2, discount_amount="0.99")
    shop.add(ORDER_ITEMS, 12, order_id=1)
    shop.add(ORDER_ITEMS, 13, order_id=1, product_id=2, quantity=2, unit_price=5)
    shop.add(ORDER_ITEMS, 14, order_id=1, product_id=99)
    shop.add(
        RETURNS,
        1,
        "2024-03-09",
        order_item_id=11,
        refund_amount=3,
        return_reason="unwanted",
    )
    shop.add(RETURNS, 2, order_item_id=11, refund_amount=2, return_reason=" Defective")
    shop.add(
        RETURNS,
        3,
        order_item_id=13,
        refund_amount=5,
        return_quantity=4,
        return_reason="wrong_item",
    )
    shop.add(RETURNS, 4, order_item_id=13, refund_amount=0)

    shop.sell(2, "2024-04-01", order_status="Completed ")
    shop.add(ORDERS, 3, "2024-01-02", customer_id=3)
    shop.add(ORDER_ITEMS, 3, order_id=3, product_id=2, unit_price=5)
    shop.sell(4, "2024-03-15", customer_id=99)
    shop.sell(5, "2024-06-20", customer_id=2, order_status="cancelled")
    shop.add(RETURNS, 5, order_item_id=5)
    shop.add(ORDERS, 6, "2024-05-02", customer_id=2)
    return shop.write()


def monthly_totals(df, date_column: str, *amount_columns: str) -> list[tuple]:
    monthly_df = (
        df.selectExpr(f"trunc({date_column}, 'month') as month", *amount_columns)
        .groupBy("month")
        .sum()
    )
    return [row for row in rows_of(monthly_df) if any(row[1:])]


def test_category_margin_counts_each_order_once_per_category(spark, books):
    report = models.category_monthly_margin(spark, books)
    assert rows_of(report) == [
        (JANUARY, "books", 2, 3, 15, 5, 10, 7),
        (
            JANUARY,
            "home",
            1,
            3,
            Decimal("29.01"),
            5,
            Decimal("24.01"),
            Decimal("12.01"),
        ),
        (MARCH, "home", 1, 1, 10, 0, 10, 6),
        (APRIL, "home", 1, 1, 10, 0, 10, 6),
    ]
    daily_sales = models.mart_daily_sales(spark, books)
    columns = ("post_refund_revenue", "margin")
    assert monthly_totals(report, "order_month", *columns) == monthly_totals(
        daily_sales, "order_date", *columns
    )


def test_channel_value_counts_only_known_customers_and_sales_with_items(
    spark, books, shop
):
    assert rows_of(models.acquisition_channel_value(spark, books)) == [
        ("DE", "organic", 3, 2, 1, 3, Decimal("44.01"), Decimal("14.67")),
        ("XX", "organic", 1, 0, 0, 0, 0, 0),
    ]
    shop.open()
    shop.sell(1, "2024-01-05")
    shop.sell(2, "2024-01-05")
    shop.add(RETURNS, 1, refund_amount="20.01")
    [(*_, average)] = rows_of(models.acquisition_channel_value(spark, shop.write()))
    assert average == Decimal("-0.01")


def test_return_rates_are_uncapped_and_reason_ties_break_by_code_point(spark, books):
    assert rows_of(models.product_return_rates(spark, books)) == [
        (1, 5, 2, 5, Decimal("0.4"), "defective"),
        (2, 3, 5, 5, Decimal("1.6667"), "wrong_item"),
        (3, 0, 0, 0, 0, None),
    ]


def test_cohort_retention_includes_inactive_months_up_to_latest_sale(spark, books):
    report = models.customer_cohort_retention(spark, books)
    assert rows_of(report) == [
        (JANUARY, JANUARY, 2, 2, 2, Decimal("34.01"), Decimal("34.01"), 1),
        (JANUARY, FEBRUARY, 2, 0, 0, 0, Decimal("34.01"), 0),
        (JANUARY, MARCH, 2, 0, 0, 0, Decimal("34.01"), 0),
        (JANUARY, APRIL, 2, 1, 1, 10, Decimal("44.01"), Decimal("0.5")),
        (MARCH, MARCH, 1, 1, 1, 10, 10, 1),
        (MARCH, APRIL, 1, 0, 0, 0, 10, 0),
    ]
    daily_sales = models.mart_daily_sales(spark, books)
    column = "post_refund_revenue"
    assert monthly_totals(report, "order_month", column) == monthly_totals(
        daily_sales, "order_date", column
    )


def test_first_payment_attempt_breaks_timestamp_ties_by_lowest_id(spark, shop):
    attempts = [
        (2, 1, "2024-01-01", "paypal", "succeeded"),
        (1, 1, "2024-01-01", " Card", "FAILED"),
        (9, 2, "2024-01-01", "card", "failed"),
        (3, 2, "2024-01-02", "paypal", "succeeded"),
        (4, 3, "2024-01-01", "card", "failed"),
        (5, 3, "2024-01-02", "card", "pending"),
        (6, 4, "2024-01-01", "voucher", "pending"),
        (7, 4, "2024-01-02", "card", "succeeded"),
    ]
    for payment_id, order_id, day, method, status in attempts:
        shop.add(
            PAYMENTS,
            payment_id,
            day,
            order_id=order_id,
            payment_method=method,
            payment_status=status,
        )

    report = rows_of(models.payment_retry_outcomes(spark, shop.write()))
    assert report == [
        ("card", 3, 6, 3, 2, Decimal("0.6667")),
        ("voucher", 1, 2, 0, 0, 0),
    ]
    assert sum(row[2] for row in report) == len(attempts)


def test_product_reload_advances_watermark_of_every_order_containing_it(spark, shop):
    shop.add(PRODUCTS, 1, "2024-01-01", _loaded_at="2024-03-01")
    shop.sell(1, "2024-01-05", paid_at="2024-01-06")
    shop.add(RETURNS, 1, "2024-02-01", updated_at="2024-04-01")
    shop.add(ORDERS, 2, "2024-01-07", order_status="cancelled")
    shop.add(ORDER_ITEMS, 2, "2024-01-08", order_id=2)
    shop.add(ORDER_ITEMS, 3, "2024-05-01", order_id=2, product_id=99)
    shop.add(ORDERS, 3)

    def to_timestamps(*days: str | None) -> list:
        return [day and instant(f"2024-{day}") for day in days]

    assert rows_of(incremental.order_change_watermark(spark, shop.write())) == [
        (1, *to_timestamps("01-05", "01-05", "03-01", "04-01", "01-06", "04-01")),
        (2, *to_timestamps("01-07", "01-08", "03-01", None, None, "03-01")),
    ]


def test_daily_sales_are_restated_regardless_of_change_age(spark, shop):
    shop.open()
    shop.add(PRODUCTS, 2)
    for day in (1, 2, 3):
        shop.sell(day, f"2024-01-0{day}")
    shop.add(ORDERS, 4, "2024-01-04")
    shop.add(ORDER_ITEMS, 4, order_id=4, product_id=2)
    shop.deliver(RETURNS, 1, "2020-01-01", order_item_id=1, refund_amount=3)
    shop.deliver(RETURNS, 1, order_item_id=1, refund_amount=None)
    shop.deliver(ORDERS, 2, "2024-01-02", sales_channel="mobile")
    shop.deliver(ORDERS, 3, "2024-01-03", order_status="completed")
    shop.deliver(PRODUCTS, 2, unit_cost=9)

    assert rows_of(incremental.daily_sales_restatement(spark, shop.write())) == [
        (date(2024, 1, 1), "web", 1, 1, 10, 7, 6, 3),
        (date(2024, 1, 2), "mobile", 0, 1, 0, 10, 0, 6),
        (date(2024, 1, 2), "web", 1, 0, 10, 0, 6, 0),
        (date(2024, 1, 4), "web", 1, 1, 10, 10, 6, 1),
    ]


def test_refund_counts_as_leakage_until_cutoff_covers_return_and_update_dates(
    spark, shop
):
    shop.open()
    shop.sell(1, "2024-01-02", customer_id=99)
    shop.sell(2, "2024-03-30", paid_at="2024-04-02")
    shop.sell(3, "2024-05-31")
    shop.add(RETURNS, 1, "2024-04-01 23:59:59", refund_amount=1)
    shop.add(RETURNS, 2, "2024-02-01", refund_amount=2, updated_at="2024-04-02")
    shop.add(RETURNS, 3, "2024-05-02", order_item_id=2, refund_amount=0)

    assert rows_of(features.refund_leakage_by_cutoff(spark, shop.write())) == [
        (APRIL, 1, 9, 2, 1),
        (MAY, 2, 17, 0, 1),
    ]


def test_dataset_refresh_distinguishes_added_removed_and_changed_rows(spark, shop):
    shop.open(customers=4)
    for customer_id in range(1, 5):
        status = "pending" if customer_id == 4 else "paid"
        shop.sell(
            customer_id, "2024-01-02", customer_id=customer_id, order_status=status
        )
    shop.sell(5, "2024-04-10", customer_id=3, order_status="pending")
    shop.add(ORDERS, 6, "2024-05-31", order_status="pending")
    shop.deliver(RETURNS, 1, "2024-04-20", order_item_id=1)
    shop.deliver(ORDERS, 2, "2024-01-02", customer_id=2, order_status="cancelled")
    shop.deliver(ORDERS, 5, "2024-04-10", customer_id=3)
    shop.deliver(ORDERS, 4, "2024-01-02", customer_id=4, updated_at="2024-04-02")
    shop.deliver(ORDERS, 7, "2024-07-01", order_status="pending")

    report = rows_of(features.training_dataset_refresh(spark, shop.write()))
    assert report == [
        (APRIL, 3, 2, 0, 1, 0, 1),
        (MAY, 3, 3, 1, 1, 2, 0),
        (JUNE, 0, 3, 3, 0, 0, 0),
    ]
    assert all(
        after == before + added - removed
        for _, before, after, added, removed, *_ in report
    )


def test_decile_lift_breaks_ties_by_id_and_handles_split_without_positives(spark):
    rows = [
        ("test", key, int(key in (0, 2, 3, 19)), 0.9 if key < 3 else 0.1)
        for key in range(20)
    ]
    rows += [("validation", key, 0, 0.5) for key in range(3)]
    scored = create_small_df(
        spark,
        rows[::-1],
        f"split string, customer_id long, {LABEL_COLUMN} int, probability double",
    )

    report = rows_of(metrics.decile_lift(scored, "split", "customer_id"))
    assert report[:3] == [
        ("test", 1, 2, 1, 0.9, 0.5, 2.5, 0.25),
        ("test", 2, 2, 2, 0.5, 1.0, 5.0, 0.75),
        ("test", 3, 2, 0, 0.1, 0.0, 0.0, 0.75),
    ]
    assert report[9] == ("test", 10, 2, 1, 0.1, 0.5, 2.5, 1.0)
    assert report[10:] == [
        ("validation", decile, 1, 0, 0.5, 0.0, 0.0, 0.0) for decile in (1, 4, 7)
    ]


def test_lift_decile_totals_match_holdout_splits(spark, sample_dir):
    report = ml.repeat_purchase_lift(spark, sample_dir).toPandas().sort_values("decile")
    summary = rows_of(
        run_reference_sql("dataset_summary", sample_dir),
        "split",
        "row_count",
        "positive_rows",
    )
    counts_by_split = {split: counts for split, *counts in summary}
    assert set(report.split) == {"validation", "test"}
    for split, deciles in report.groupby("split"):
        assert [
            deciles.row_count.sum(),
            deciles.positive_rows.sum(),
        ] == counts_by_split[split]
        assert (
            deciles.mean_probability.is_monotonic_decreasing
            and deciles.lift.iloc[0] > 1
        )
