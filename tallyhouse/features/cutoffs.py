"""Prediction cutoff dates for point-in-time customer features."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import EPOCH, date_literal, utc_date
from tallyhouse.operators.frames import named_columns

CUTOFF_COLUMN = "prediction_cutoff_date"
RECENT_DAYS = 30
HISTORY_DAYS = 90
LABEL_DAYS = 30


def prediction_cutoffs(orders: DataFrame) -> DataFrame:
    """Return the month starts that have 90 days of order history and a fully observed label window."""
    date_bounds = named_columns(
        first_order_date=utc_date("min(ordered_at)"),
        dataset_observation_end_date=utc_date("max(ordered_at)"),
    )
    earliest = f"last_day(first_order_date + {HISTORY_DAYS - 1}) + 1"
    latest = f"dataset_observation_end_date - {LABEL_DAYS}"
    month_starts = f"if({earliest} <= {latest}, sequence({earliest}, {latest}, interval 1 month), null)"
    return (
        orders.agg(*date_bounds)
        .selectExpr(f"explode({month_starts}) as {CUTOFF_COLUMN}", "*")
        .selectExpr("*", f"{CUTOFF_COLUMN} + {LABEL_DAYS} as observation_end_date")
    )


@dataclass(frozen=True)
class CutoffSchedule:
    """A schedule of `count` cutoffs, indexed from 0: `first`, then the first day of each following month.

    An event applies to a contiguous range of cutoffs whose indexes can be computed from the event's dates,
    so events never need to be joined to a cutoff table.
    """

    first: date
    count: int
    observed_until: date

    @classmethod
    def monthly(cls, cutoffs: DataFrame) -> Self:
        """Build a schedule from the output of `prediction_cutoffs`."""
        [summary] = cutoffs.selectExpr(
            f"min({CUTOFF_COLUMN})", "count(*)", "max(dataset_observation_end_date)"
        ).collect()
        first, count, observed_until = summary
        return cls(first, count, observed_until) if count else cls.single(None)

    @classmethod
    def single(cls, cutoff_date: date | None) -> Self:
        """Build a schedule with one cutoff on any date, or an empty schedule if `cutoff_date` is None."""
        return (
            cls(cutoff_date, 1, cutoff_date)
            if cutoff_date
            else cls(EPOCH.date(), 0, EPOCH.date())
        )

    def reaching(self, date_expr: str) -> str:
        """Return SQL for the first cutoff index on or after a date, or `count` if there is none or the date is null."""
        month_offset = f"year({date_expr} - 1) * 12 + month({date_expr} - 1) - {self.first.year * 12 + self.first.month - 1}"
        return f"if({date_expr} <= {date_literal(self.first)}, 0, least({month_offset}, {self.count}))"

    def date_of(self, index_expr: str) -> str:
        """Return SQL that converts a cutoff index to its date."""
        return f"add_months({date_literal(self.first)}, {index_expr})"


def explode_cutoffs(
    df: DataFrame, since: str = "since", until: str = "until"
) -> DataFrame:
    """Explode each row into one row per `cutoff` index in [`since`, `until`), dropping rows with an empty range."""
    return df.selectExpr(
        "*",
        f"explode(if({since} < {until}, sequence({since}, {until} - 1), null)) as cutoff",
    )
