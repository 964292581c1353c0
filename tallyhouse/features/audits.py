"""Audits that measure the impact of data leakage and late-arriving data on the training dataset."""

from pyspark.sql import DataFrame

from tallyhouse.features.cutoffs import CUTOFF_COLUMN, CutoffSchedule, explode_cutoffs
from tallyhouse.features.history import build_agg_exprs
from tallyhouse.features.labels import LABEL_COLUMN
from tallyhouse.features.snapshots import FEATURES
from tallyhouse.functions.money import REPORT_AMOUNT_TYPE, from_cents, zero_if_null
from tallyhouse.operators.frames import named_columns, with_columns


def audit_refund_leakage(
    schedule: CutoffSchedule, order_entries: DataFrame
) -> DataFrame:
    """Report, per cutoff, the future refunds that current-state facts would leak into revenue."""
    # An order is affected at a cutoff if and only if its last entry is not yet known at that cutoff.
    is_last = "row_number() over (partition by order_id order by since desc) = 1"
    range_totals = (
        with_columns(order_entries, last_entries=f"int({is_last})")
        .groupBy("qualifies_at", "since")
        .agg(
            *named_columns(
                **build_agg_exprs(
                    ("orders", "net_cents", "refund_cents", "last_entries")
                )
            )
        )
    )
    known_refunds = zero_if_null("sum(refund_cents) filter (where since <= cutoff)")
    metrics = named_columns(
        order_count="sum(orders)",
        known_revenue=from_cents(
            f"sum(net_cents) - {known_refunds}", REPORT_AMOUNT_TYPE
        ),
        later_refunds=from_cents(
            zero_if_null("sum(refund_cents) filter (where since > cutoff)"),
            REPORT_AMOUNT_TYPE,
        ),
        affected_orders=zero_if_null("sum(last_entries) filter (where since > cutoff)"),
    )
    group_columns = named_columns(**{CUTOFF_COLUMN: schedule.date_of("cutoff")})
    return (
        explode_cutoffs(range_totals, "qualifies_at", str(schedule.count))
        .groupBy(*group_columns)
        .agg(*metrics)
    )


def diff_training_datasets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count, per cutoff, the rows a rebuild added or removed and the rows whose features or label changed."""

    def select_for_diff(df: DataFrame, prefix: str) -> DataFrame:
        features = f"struct({', '.join(FEATURES)}) as {prefix}_features"
        return df.selectExpr(
            "customer_id", CUTOFF_COLUMN, features, f"{LABEL_COLUMN} as {prefix}_label"
        )

    joined = select_for_diff(before, "old").join(
        select_for_diff(after, "new"), ["customer_id", CUTOFF_COLUMN], "full"
    )
    return joined.groupBy(CUTOFF_COLUMN).agg(
        *named_columns(
            rows_before="count(old_features)",
            rows_after="count(new_features)",
            rows_added="count_if(old_features is null)",
            rows_removed="count_if(new_features is null)",
            features_changed="count_if(old_features != new_features)",
            labels_changed="count_if(old_label != new_label)",
        )
    )
