"""Point-in-time feature snapshots per buyer and cutoff, using only data known as of that cutoff."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.features import history
from tallyhouse.features.cutoffs import (
    CUTOFF_COLUMN,
    HISTORY_DAYS,
    LABEL_DAYS,
    RECENT_DAYS,
    CutoffSchedule,
    explode_cutoffs,
)
from tallyhouse.features.history import (
    PAYMENT_DATE_COLUMNS,
    PAYMENT_SUM_COLUMNS,
    RETURN_DATE_COLUMNS,
)
from tallyhouse.features.labels import LABEL_COLUMN, label_cutoff_range
from tallyhouse.functions.dates import date_literal, utc_date
from tallyhouse.functions.money import (
    MART_AMOUNT_TYPE,
    average_amount,
    from_cents,
    zero_if_null,
    rounded_ratio,
)
from tallyhouse.functions.text import composite_key
from tallyhouse.operators.frames import named_columns, with_columns
from tallyhouse.operators.partitions import repartition_by_key

# Model input columns, in the order used for storage and training.
FEATURES = (
    "customer_tenure_days",
    "days_since_last_order",
    "orders_last_30d",
    "orders_last_90d",
    "orders_lifetime_before_cutoff",
    "units_last_30d",
    "units_last_90d",
    "revenue_last_30d",
    "revenue_last_90d",
    "lifetime_revenue_before_cutoff",
    "avg_order_value_90d",
    "avg_order_value_lifetime",
    "discount_usage_rate_90d",
    "lifetime_discount_usage_rate",
    "returned_quantity_90d",
    "return_rate_90d",
    "successful_payment_rate_90d",
)

_LIFETIME_SUM_COLUMNS = ("orders", "discounted_orders", "revenue_cents")
_LIFETIME_DATE_COLUMNS = (
    "latest_order_date",
    "latest_order_updated_date",
    *RETURN_DATE_COLUMNS,
)
_LIFETIME_FEATURES = dict(
    customer_tenure_days=f"datediff({CUTOFF_COLUMN}, signup_date)",
    days_since_last_order=f"datediff({CUTOFF_COLUMN}, latest_order_date)",
    orders_lifetime_before_cutoff="int(orders)",
    lifetime_revenue_before_cutoff=from_cents("revenue_cents", MART_AMOUNT_TYPE),
    avg_order_value_lifetime=average_amount("revenue_cents", "orders"),
    lifetime_discount_usage_rate=rounded_ratio("discounted_orders", "orders"),
)

_SUM_COLUMNS_30D = ("orders", "units", "revenue_cents")
_SUM_COLUMNS_90D = (
    *_SUM_COLUMNS_30D,
    "discounted_orders",
    "returned_quantity",
    *PAYMENT_SUM_COLUMNS,
)
_TRAILING_FEATURES = dict(
    orders_last_30d="int(orders_30d)",
    orders_last_90d="int(orders_90d)",
    units_last_30d="int(units_30d)",
    units_last_90d="int(units_90d)",
    revenue_last_30d=from_cents("revenue_cents_30d", MART_AMOUNT_TYPE),
    revenue_last_90d=from_cents("revenue_cents_90d", MART_AMOUNT_TYPE),
    avg_order_value_90d=average_amount("revenue_cents_90d", "orders_90d"),
    discount_usage_rate_90d=rounded_ratio("discounted_orders_90d", "orders_90d"),
    returned_quantity_90d="int(returned_quantity_90d)",
    return_rate_90d=rounded_ratio("returned_quantity_90d", "units_90d"),
    successful_payment_rate_90d=rounded_ratio(
        "succeeded_count_90d", "attempt_count_90d"
    ),
)

# The latest source dates used in a row's features, kept to verify that none is after the cutoff.
_AUDIT_COLUMN_MAP = {
    name.replace("latest", "latest_feature"): name
    for name in (*_LIFETIME_DATE_COLUMNS, *PAYMENT_DATE_COLUMNS)
}
AUDIT_DATE_COLUMNS = tuple(_AUDIT_COLUMN_MAP)
LABEL_COLUMNS = ("observation_end_date", LABEL_COLUMN)


def training_dataset(
    cutoffs: DataFrame, customers: DataFrame, *order_history: DataFrame
) -> DataFrame:
    """Build features, audit dates and labels per customer and monthly cutoff, from the first qualifying order onward.

    `order_history` holds the staged orders, line facts, staged payments and staged returns. The label is computed
    in the same pass as the features, because joining it later would shuffle the widest table in the warehouse.
    """
    schedule = CutoffSchedule.monthly(cutoffs)
    return _build_snapshots(
        schedule, customers, history.build_all_entries(schedule, *order_history)
    ).selectExpr(
        f"{composite_key('customer_id', CUTOFF_COLUMN)} as customer_cutoff_key",
        *("customer_id", CUTOFF_COLUMN),
        f"{date_literal(schedule.observed_until)} as dataset_observation_end_date",
        *FEATURES,
        *AUDIT_DATE_COLUMNS,
        f"{CUTOFF_COLUMN} + {LABEL_DAYS} as observation_end_date",
        LABEL_COLUMN,
    )


def monthly_features(
    cutoffs: DataFrame, customers: DataFrame, *order_history: DataFrame
) -> DataFrame:
    """Build features and audit dates per customer and monthly cutoff, from the first qualifying order onward."""
    return training_dataset(cutoffs, customers, *order_history).drop(*LABEL_COLUMNS)


def build_scoring_features(
    customers: DataFrame,
    orders: DataFrame,
    line_facts: DataFrame,
    payments: DataFrame,
    returns: DataFrame,
    scoring_date: date | None = None,
) -> DataFrame:
    """Build the model features, without labels, as of `scoring_date` (default: the latest order date)."""
    schedule = CutoffSchedule.single(
        scoring_date or orders.selectExpr(utc_date("max(ordered_at)")).first()[0]
    )
    snapshots = _build_snapshots(
        schedule,
        customers,
        history.build_all_entries(schedule, orders, line_facts, payments, returns),
    )
    return snapshots.selectExpr(
        "customer_id", f"{CUTOFF_COLUMN} as scoring_date", *FEATURES
    )


def _build_snapshots(
    schedule: CutoffSchedule, customers: DataFrame, entries: DataFrame
) -> DataFrame:
    # Entries are pre-aggregated, so high-volume customers such as resellers do not skew this shuffle. It is the
    # last shuffle: all later aggregations, windows and joins are keyed by customer.
    activity = _aggregate_customer_activity(
        schedule,
        repartition_by_key(
            _aggregate_by_cutoff_range(schedule, entries), "customer_id"
        ),
    )
    running_totals = history.compute_running_totals(
        activity, schedule, "customer_id", _LIFETIME_SUM_COLUMNS, _LIFETIME_DATE_COLUMNS
    )
    signups = customers.selectExpr(
        "customer_id", f"{utc_date('created_at')} as signup_date"
    )
    buyers = explode_cutoffs(
        running_totals.filter("orders > 0").join(signups, "customer_id")
    )

    # Rows forward-filled to cutoffs after `since` have no activity in the trailing windows or the label window.
    inactive_defaults = dict.fromkeys(
        (*_TRAILING_FEATURES, LABEL_COLUMN), "0Y"
    ) | dict.fromkeys(PAYMENT_DATE_COLUMNS, "null")
    activity_exprs = {
        name: f"if(cutoff = since, {name}, {default})"
        for name, default in inactive_defaults.items()
    }
    snapshots = with_columns(
        buyers, **activity_exprs, **{CUTOFF_COLUMN: schedule.date_of("cutoff")}
    )
    return with_columns(snapshots, **_LIFETIME_FEATURES, **_AUDIT_COLUMN_MAP)


def _aggregate_by_cutoff_range(
    schedule: CutoffSchedule, entries: DataFrame
) -> DataFrame:
    """Aggregate entries by customer, start cutoff and the end cutoff of each window."""
    label_since, label_until = label_cutoff_range(schedule)
    window_ends = named_columns(
        label_until=label_until,
        until_30d=schedule.reaching(f"order_date + {RECENT_DAYS}"),
        until_90d=schedule.reaching(f"order_date + {HISTORY_DAYS}"),
    )
    return entries.groupBy("customer_id", "since", *window_ends).agg(
        *named_columns(
            **history.build_agg_exprs(
                ("orders", "units", "returned_quantity", *PAYMENT_SUM_COLUMNS),
                RETURN_DATE_COLUMNS + PAYMENT_DATE_COLUMNS,
            ),
            discounted_orders="count_if(discount_cents > 0)",
            revenue_cents="sum(coalesce(net_cents, -refund_cents))",
            latest_order_date="max(order_date) filter (where orders = 1)",
            latest_order_updated_date="max(order_updated_date) filter (where orders = 1)",
            label_since=f"min({label_since})",
        )
    )


def _aggregate_customer_activity(
    schedule: CutoffSchedule, range_totals: DataFrame
) -> DataFrame:
    """Compute newly known activity, trailing-window features and the label per customer and cutoff (`since`).

    Only cutoffs with activity get a row. Each input row expands to about four cutoffs, regardless of history length.
    """
    is_new = "cutoff = since"
    in_label_window = "cutoff >= label_since and cutoff < label_until"
    in_30d = "cutoff >= since and cutoff < until_30d"
    in_90d = "cutoff >= since and cutoff < until_90d"

    def sum_if(name: str, condition: str) -> str:
        return zero_if_null(f"sum({name}) filter (where {condition})")

    end_cutoff = f"least(greatest(since + 1, until_90d), {schedule.count})"
    totals = (
        explode_cutoffs(range_totals, "least(label_since, since)", end_cutoff)
        .filter(f"{is_new} or {in_90d} or {in_label_window}")
        .groupBy("customer_id", "cutoff")
        .agg(
            *named_columns(
                **{name: sum_if(name, is_new) for name in _LIFETIME_SUM_COLUMNS},
                **{
                    name: f"max({name}) filter (where {is_new})"
                    for name in _LIFETIME_DATE_COLUMNS
                },
                **{f"{name}_30d": sum_if(name, in_30d) for name in _SUM_COLUMNS_30D},
                **{f"{name}_90d": sum_if(name, in_90d) for name in _SUM_COLUMNS_90D},
                **{
                    name: f"max({name}) filter (where {in_90d})"
                    for name in PAYMENT_DATE_COLUMNS
                },
                **{LABEL_COLUMN: f"max(int({in_label_window}))"},
            )
        )
    )
    return with_columns(totals, **_TRAILING_FEATURES).withColumnRenamed(
        "cutoff", "since"
    )
