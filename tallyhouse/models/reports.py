"""Analyst reports over the dimensions and facts."""

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import utc_month
from tallyhouse.functions.money import (
    REPORT_AMOUNT_TYPE,
    average_amount,
    from_cents,
    zero_if_null,
    rounded_ratio,
    sum_money,
    to_cents,
)
from tallyhouse.models.core import order_item_financials, join_orders, join_products
from tallyhouse.models.staging import HAS_SUCCEEDED, IS_SALE
from tallyhouse.operators.frames import named_columns, with_columns
from tallyhouse.operators.joins import lookup_join

ALL_CHANNELS = "ALL"
# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
SKETCH_PRECISION = 14


def category_monthly_margin(
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    item_returns: DataFrame,
) -> DataFrame:
    """Compute revenue and margin per month and category. An order counts once in each of its categories."""
    amount_columns = ("net_sales", "refunds", "post_refund_revenue", "margin")
    order_category_totals = (
        order_item_financials(order_items, products, item_returns, "category")
        .withColumnRenamed("refund_amount", "refunds")
        .groupBy("order_id", "category")
        .agg(
            *named_columns(
                units="sum(quantity)",
                **{name: f"sum({to_cents(name)})" for name in amount_columns},
            )
        )
    )
    order_months = orders.filter(IS_SALE).selectExpr(
        "order_id", f"{utc_month('ordered_at')} as order_month"
    )
    sum_exprs = {
        name: from_cents(f"sum({name})", REPORT_AMOUNT_TYPE) for name in amount_columns
    }
    return (
        order_category_totals.join(order_months, "order_id")
        .groupBy("order_month", "category")
        .agg(*named_columns(order_count="count(*)", units="sum(units)", **sum_exprs))
    )


def acquisition_channel_value(
    customers: DataFrame, order_facts: DataFrame
) -> DataFrame:
    """Compute customers, buyers, repeat buyers and revenue per country and acquisition channel."""
    buyer_metrics = named_columns(
        orders="count(*)", cents=f"sum({to_cents('post_refund_revenue')})"
    )
    buyers = order_facts.filter(IS_SALE).groupBy("customer_id").agg(*buyer_metrics)
    metrics = named_columns(
        customers="count(*)",
        buyers="count(orders)",
        repeat_buyers="count_if(orders > 1)",
        total_orders=zero_if_null("sum(orders)"),
        post_refund_revenue=from_cents(zero_if_null("sum(cents)"), REPORT_AMOUNT_TYPE),
        average_order_value=average_amount("sum(cents)", "sum(orders)"),
    )
    return (
        customers.join(buyers, "customer_id", "left")
        .groupBy("country_code", "acquisition_channel")
        .agg(*metrics)
    )


def cohort_retention(order_facts: DataFrame) -> DataFrame:
    """Compute monthly retention per first-purchase cohort through the latest sales month, including inactive months.

    Sales are pre-aggregated by customer and month, so each customer's window has at most one row per month. All later
    steps process one row per cohort and month.
    """
    metrics = named_columns(
        orders="count(*)", cents=f"sum({to_cents('post_refund_revenue')})"
    )
    cohort_activity = (
        order_facts.filter(IS_SALE)
        .groupBy("customer_id", *named_columns(active_month=utc_month("ordered_at")))
        .agg(*metrics)
        .selectExpr(
            "*", "min(active_month) over (partition by customer_id) as cohort_month"
        )
        .groupBy("cohort_month", "active_month")
        .agg(
            *named_columns(
                customers="count(*)", orders="sum(orders)", cents="sum(cents)"
            )
        )
    )
    window = "over (partition by cohort_month order by active_month)"
    last_month = f"coalesce(add_months(lead(active_month) {window}, -1), max(active_month) over ())"
    month_ranges = with_columns(
        cohort_activity,
        cohort_customers=f"first(customers) {window}",
        running_cents=f"sum(cents) {window}",
        until=last_month,
    )
    cohort_months = month_ranges.selectExpr(
        "*", "explode(sequence(active_month, until, interval 1 month)) as order_month"
    )
    zero_fill_exprs = {
        name: f"if(order_month = active_month, {name}, 0)"
        for name in ("customers", "orders", "cents")
    }
    return with_columns(cohort_months, **zero_fill_exprs).selectExpr(
        *(
            "cohort_month",
            "order_month",
            "cohort_customers",
            "customers as active_customers",
            "orders as order_count",
        ),
        f"{from_cents('cents', REPORT_AMOUNT_TYPE)} as post_refund_revenue",
        f"{from_cents('running_cents', REPORT_AMOUNT_TYPE)} as cumulative_revenue",
        f"{rounded_ratio('customers', 'cohort_customers')} as retention_rate",
    )


def product_return_rates(
    products: DataFrame, orders: DataFrame, order_items: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute units sold and returned per product, and the top return reason by returned units."""
    sold_lines = join_orders(order_items, orders.filter(IS_SALE)).select(
        "order_item_id", "product_id", "quantity"
    )
    product_sales = sold_lines.groupBy("product_id").agg(
        *named_columns(units_sold="sum(quantity)")
    )

    return_metrics = named_columns(
        return_quantity="sum(return_quantity)",
        refund_amount=sum_money("refund_amount", REPORT_AMOUNT_TYPE),
    )
    product_returns = (
        lookup_join(
            returns, sold_lines.drop("quantity"), "order_item_id", spread_by="return_id"
        )
        .groupBy("product_id", "return_reason")
        .agg(*return_metrics)
        .groupBy("product_id")
        .agg(
            *return_metrics,
            *named_columns(
                top_return_reason="min_by(return_reason, struct(-return_quantity, return_reason))"
            ),
        )
    )
    metrics = named_columns(
        units_sold=zero_if_null("units_sold"),
        returned_quantity=zero_if_null("return_quantity"),
        refunds=zero_if_null("refund_amount"),
        unit_return_rate=rounded_ratio("return_quantity", "units_sold"),
    )
    product_totals = products.join(product_sales, "product_id", "left").join(
        product_returns, "product_id", "left"
    )
    return product_totals.select("product_id", *metrics, "top_return_reason")


def payment_retry_outcomes(payments: DataFrame) -> DataFrame:
    """Compute first-attempt failures and retry recovery rates, grouped by each order's first payment method."""
    order_payments = payments.groupBy("order_id").agg(
        *named_columns(
            opening="min(struct(attempted_at, payment_id, payment_method, payment_status))",
            attempts="count(*)",
            was_paid=f"bool_or({HAS_SUCCEEDED})",
        )
    )
    outcomes = order_payments.groupBy("opening.payment_method").agg(
        *named_columns(
            order_count="count(*)",
            attempt_count="sum(attempts)",
            first_failed="count_if(opening.payment_status = 'failed')",
            recovered="count_if(opening.payment_status = 'failed' and was_paid)",
        )
    )
    return with_columns(
        outcomes, recovery_rate=rounded_ratio("recovered", "first_failed")
    )


def approximate_monthly_buyers(
    orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate distinct buyers per month, by channel and across all channels.

    Distinct counts are not additive, but HyperLogLog sketches can be merged: one sketch is built per month and
    channel, and the monthly total comes from their union.
    """
    orders_with_lines = (
        join_products(order_items, products).select("order_id").distinct()
    )
    channel_sketches = (
        orders.filter(IS_SALE)
        .join(orders_with_lines, "order_id")
        .groupBy(*named_columns(order_month=utc_month("ordered_at")), "sales_channel")
        .agg(
            *named_columns(
                orders="count(*)",
                buyers=f"hll_sketch_agg(customer_id, {SKETCH_PRECISION})",
            )
        )
    )
    return (
        with_columns(
            channel_sketches,
            sales_channel=f"explode(array(sales_channel, '{ALL_CHANNELS}'))",
        )
        .groupBy("order_month", "sales_channel")
        .agg(
            *named_columns(
                order_count="sum(orders)",
                approx_customers="hll_sketch_estimate(hll_union_agg(buyers))",
            )
        )
    )
