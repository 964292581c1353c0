"""Repeat-purchase labels for the 30 days after each cutoff. Only labels may use data from after the cutoff."""

from pyspark.sql import DataFrame

from tallyhouse.features.cutoffs import (
    CUTOFF_COLUMN,
    LABEL_DAYS,
    CutoffSchedule,
    explode_cutoffs,
)
from tallyhouse.features.history import get_paid_orders
from tallyhouse.operators.frames import named_columns

LABEL_COLUMN = "repeat_purchase_30d"


def label_cutoff_range(schedule: CutoffSchedule) -> tuple[str, str]:
    """Return SQL bounds [`since`, `until`) of the cutoffs in whose label window an order was placed and known to be paid.

    The range covers at most two cutoffs and is empty for an order without a `paid_date`.
    """
    settled_date = "if(paid_date < order_date, order_date, paid_date)"
    return schedule.reaching(f"{settled_date} - {LABEL_DAYS}"), schedule.reaching(
        "order_date"
    )


def find_repeat_purchases(
    schedule: CutoffSchedule, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the positive labels with the purchase count and first purchase date in each label window."""
    return (
        explode_cutoffs(
            get_paid_orders(orders, payments), *label_cutoff_range(schedule)
        )
        .groupBy(
            *named_columns(**{CUTOFF_COLUMN: schedule.date_of("cutoff")}), "customer_id"
        )
        .agg(
            *named_columns(
                purchase_count="int(count(*))", first_purchase_date="min(order_date)"
            )
        )
    )
