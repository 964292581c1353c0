"""Reporting marts over the current state of paid and completed orders."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import date_literal, utc_date
from tallyhouse.functions.money import (
    MART_AMOUNT_TYPE,
    ORDER_AMOUNT_TYPE,
    average_amount,
    zero_if_null,
    rounded_ratio,
    sum_money,
    to_cents,
)
from tallyhouse.functions.text import composite_key
from tallyhouse.models.core import join_orders
from tallyhouse.models.staging import IS_SALE
from tallyhouse.operators.frames import named_columns, union_all

DAY_AND_CHANNEL = ("order_date", "sales_channel")
DAILY_AMOUNTS = ("gross_sales", "discounts", "refunds", "post_refund_revenue", "margin")
CUSTOMER_AMOUNTS = (
    "gross_sales",
    "discounts",
    "net_sales",
    "refunds",
    "post_refund_revenue",
    "margin",
)

# Maps mart amount columns to order fact columns where the names differ.
_FACT_COLUMN = {
    "gross_sales": "gross_amount",
    "discounts": "discount_amount",
    "refunds": "refund_amount",
}
_ACTIVITY = dict(
    total_orders="int(count(*))",
    first_order_date="min(order_date)",
    latest_order_date="max(order_date)",
)


def _sum_expressions(amount_columns: tuple[str, ...]) -> dict[str, str]:
    return {
        name: sum_money(_FACT_COLUMN.get(name, name), MART_AMOUNT_TYPE)
        for name in amount_columns
    }


def _zero_fill_expressions(*columns: str) -> list[str]:
    return [f"{zero_if_null(column)} as {column}" for column in columns]


def dated_sales(orders: DataFrame) -> DataFrame:
    """Filter to orders that count as revenue and add their UTC `order_date`."""
    return orders.filter(IS_SALE).selectExpr(
        "*", f"{utc_date('ordered_at')} as order_date"
    )


def daily_sales(order_facts: DataFrame) -> DataFrame:
    """Sales per day and channel. Refunds are booked on the day of their order, so past days can change."""
    metrics = named_columns(
        order_count="int(count(*))",
        unique_customers="int(count(distinct customer_id))",
        units="int(sum(units))",
        **_sum_expressions(DAILY_AMOUNTS),
    )
    daily_totals = dated_sales(order_facts).groupBy(*DAY_AND_CHANNEL).agg(*metrics)
    return daily_totals.selectExpr(
        f"{composite_key(*DAY_AND_CHANNEL)} as daily_sales_key", "*"
    )


def customer_activity(orders: DataFrame) -> DataFrame:
    """Return each buyer's order count and first and latest order dates, using only the order headers."""
    return dated_sales(orders).groupBy("customer_id").agg(*named_columns(**_ACTIVITY))


def customer_360(
    customers: DataFrame,
    order_facts: DataFrame,
    line_facts: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Build one profile per customer, with zero totals for customers without purchases.

    Recency is relative to `as_of`, which defaults to today's UTC date. Orders and lines are aggregated to one row
    per customer before joining the customer table, so high-volume customers such as resellers do not skew that join.
    """
    sold_lines = join_orders(line_facts, order_facts.filter(IS_SALE), "customer_id")
    customer_products = sold_lines.groupBy("customer_id", "product_id").agg(
        *named_columns(return_events="sum(return_event_count)")
    )
    return _build_customer_profiles(
        customers, union_all([dated_sales(order_facts), customer_products]), as_of
    )


def customer_360_from_lines(
    customers: DataFrame,
    orders: DataFrame,
    line_facts: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Build `customer_360` without a stored order fact, aggregating lines by order and by product in one pass."""
    order_keys = ["customer_id", "order_id", "order_date"]
    amount_columns = (_FACT_COLUMN.get(name, name) for name in CUSTOMER_AMOUNTS)
    sum_exprs = {name: sum_money(name, ORDER_AMOUNT_TYPE) for name in amount_columns}
    sum_exprs |= dict(units="sum(quantity)", returned_quantity="sum(returned_quantity)")
    metrics = named_columns(
        **{
            name: f"if(grouping(order_id) = 0, {expr}, null)"
            for name, expr in sum_exprs.items()
        },
        return_events="if(grouping(product_id) = 0, sum(return_event_count), null)",
    )
    sold_lines = join_orders(
        line_facts, dated_sales(orders), "customer_id", "order_date"
    )
    parts = sold_lines.groupingSets(
        [order_keys, ["customer_id", "product_id"]], *order_keys, "product_id"
    ).agg(*metrics)
    return _build_customer_profiles(customers, parts, as_of)


def _build_customer_profiles(
    customers: DataFrame, parts: DataFrame, as_of: date | None
) -> DataFrame:
    """Aggregate `parts` into customer profiles.

    `parts` mixes two grains: one row per sale and one per customer and product. The other grain's columns are null.
    """
    metrics = named_columns(
        **_ACTIVITY | dict(total_orders="int(count(order_id))"),
        **_sum_expressions(CUSTOMER_AMOUNTS),
        total_units="int(sum(units))",
        returned_quantity="int(sum(returned_quantity))",
        discounted_order_count="int(count_if(discount_amount > 0))",
        returned_order_count="int(count_if(refund_amount > 0))",
        distinct_products_purchased="int(count(product_id))",
        return_event_count="int(sum(return_events))",
    )
    reference_date = (
        utc_date("current_timestamp()") if as_of is None else date_literal(as_of)
    )
    return customers.join(
        parts.groupBy("customer_id").agg(*metrics), "customer_id", "left"
    ).selectExpr(
        *("customer_id", "email", "country_code", "acquisition_channel"),
        *_zero_fill_expressions(
            "total_orders", "total_units", "returned_quantity", *CUSTOMER_AMOUNTS
        ),
        f"{average_amount(to_cents('post_refund_revenue'), 'total_orders')} as average_order_value",
        *("first_order_date", "latest_order_date"),
        f"datediff({reference_date}, latest_order_date) as recency_days",
        f"{zero_if_null('total_orders')} as frequency",
        *_zero_fill_expressions("discounted_order_count", "returned_order_count"),
        *_zero_fill_expressions("distinct_products_purchased", "return_event_count"),
        f"{rounded_ratio('returned_quantity', 'total_units')} as unit_return_rate",
    )
