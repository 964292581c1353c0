"""Cross-column and cross-table business rules, expressed as queries that return the violating rows."""

from pyspark.sql import DataFrame

from tallyhouse.features.cutoffs import CUTOFF_COLUMN
from tallyhouse.features.snapshots import AUDIT_DATE_COLUMNS, FEATURES
from tallyhouse.functions.money import (
    CENT,
    MART_AMOUNT_TYPE,
    ORDER_AMOUNT_TYPE,
    zero_if_null,
    sum_money,
)
from tallyhouse.models.core import AMOUNTS, join_products
from tallyhouse.models.staging import IS_SALE
from tallyhouse.operators.frames import named_columns, with_columns

RATE_FEATURES = tuple(name for name in FEATURES if "rate" in name.split("_"))
END_DATES = ("observation_end_date", "dataset_observation_end_date")

_HAS_FUTURE_LEAKAGE = f"greatest({', '.join(AUDIT_DATE_COLUMNS)}) > {CUTOFF_COLUMN}"
_OBSERVATION_SLACK_DAYS = "datediff(dataset_observation_end_date, observation_end_date)"


def _exceeds_cent_tolerance(left: str, right: str) -> str:
    return f"abs({left} - {right}) > {CENT}"


def order_balances(
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    order_payments: DataFrame,
) -> DataFrame:
    """Return each order's net sales and paid amount, without the returns and costs of the full order fact."""
    net_sales_agg = named_columns(
        net_sales=sum_money(
            "quantity * unit_price - discount_amount", ORDER_AMOUNT_TYPE
        )
    )
    charges = (
        join_products(order_items, products).groupBy("order_id").agg(*net_sales_agg)
    )
    balances = orders.join(charges, "order_id").join(order_payments, "order_id", "left")
    return with_columns(
        balances, successful_paid_amount=zero_if_null("successful_paid_amount")
    )


def unreconciled_payments(orders: DataFrame) -> DataFrame:
    """Return sales whose paid amount does not match their net sales. Refunds happen later and are ignored."""
    mismatched = orders.filter(IS_SALE).filter(
        _exceeds_cent_tolerance("net_sales", "successful_paid_amount")
    )
    return mismatched.select(
        "order_id", "order_status", "net_sales", "successful_paid_amount"
    )


def excess_returns(item_returns: DataFrame, order_items: DataFrame) -> DataFrame:
    """Find order lines whose returned quantity, across all return events, exceeds the purchased quantity."""
    purchased = order_items.selectExpr(
        "order_item_id", "quantity as purchased_quantity"
    )
    returned = item_returns.select("order_item_id", "returned_quantity")
    return purchased.join(returned, "order_item_id").filter(
        "returned_quantity > purchased_quantity"
    )


def unreconciled_orders(order_facts: DataFrame, line_facts: DataFrame) -> DataFrame:
    """Return order facts with an amount that differs from the sum of their line facts, added as `line_<amount>`."""
    line_totals = named_columns(
        **{f"line_{amount}": sum_money(amount, MART_AMOUNT_TYPE) for amount in AMOUNTS}
    )
    joined = order_facts.select("order_id", *AMOUNTS).join(
        line_facts.groupBy("order_id").agg(*line_totals), "order_id"
    )
    return joined.filter(
        " or ".join(
            _exceeds_cent_tolerance(amount, f"line_{amount}") for amount in AMOUNTS
        )
    )


def unreconciled_amounts(order_facts: DataFrame, line_facts: DataFrame) -> DataFrame:
    """Unpivot `unreconciled_orders` to one row per order and mismatched amount."""
    stack_args = ", ".join(
        f"'{amount}', cast({amount} as {MART_AMOUNT_TYPE}), line_{amount}"
        for amount in AMOUNTS
    )
    return (
        unreconciled_orders(order_facts, line_facts)
        .selectExpr(
            "order_id",
            f"stack({len(AMOUNTS)}, {stack_args}) as (measure, order_value, line_value)",
        )
        .filter(_exceeds_cent_tolerance("order_value", "line_value"))
    )


def impossible_rates(features: DataFrame) -> DataFrame:
    """Return feature rows with a rate below 0 or above 1."""
    rates = ", ".join(RATE_FEATURES)
    return features.filter(f"least({rates}) < 0 or greatest({rates}) > 1").select(
        "customer_id", CUTOFF_COLUMN, *RATE_FEATURES
    )


def future_events(features: DataFrame) -> DataFrame:
    """Return feature rows with data leakage: an order, return or payment known only after the cutoff."""
    return features.filter(_HAS_FUTURE_LEAKAGE).select(
        "customer_id", CUTOFF_COLUMN, *AUDIT_DATE_COLUMNS
    )


def future_events_by_cutoff(features: DataFrame) -> DataFrame:
    """Count `future_events` violations per cutoff and report the latest dates used by any row."""
    latest_dates = {name: f"max({name})" for name in AUDIT_DATE_COLUMNS}
    aggregates = named_columns(
        rows_checked="count(*)",
        rows_failing=f"count_if({_HAS_FUTURE_LEAKAGE})",
        **latest_dates,
    )
    return features.groupBy(CUTOFF_COLUMN).agg(*aggregates)


def open_label_periods(dataset: DataFrame) -> DataFrame:
    """Return training rows whose label window extends past the end of the data, so a 0 label may be censored."""
    return dataset.filter(f"{_OBSERVATION_SLACK_DAYS} < 0").select(
        "customer_id", CUTOFF_COLUMN, *END_DATES
    )


def label_periods_by_cutoff(dataset: DataFrame) -> DataFrame:
    """Count `open_label_periods` violations per cutoff and report the days of data beyond the label window."""
    aggregates = named_columns(
        spare_days=_OBSERVATION_SLACK_DAYS,
        rows_checked="count(*)",
        rows_failing=f"count_if({_OBSERVATION_SLACK_DAYS} < 0)",
    )
    return dataset.groupBy(CUTOFF_COLUMN, *END_DATES).agg(*aggregates)
