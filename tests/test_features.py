from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.features import queries
from tallyhouse.features.cutoffs import CUTOFF_COLUMN, CutoffSchedule
from tallyhouse.features.labels import LABEL_COLUMN
from tallyhouse.features.snapshots import AUDIT_DATE_COLUMNS, FEATURES
from tallyhouse.operators.frames import create_small_df
from tallyhouse.sources.schema import ORDERS, PAYMENTS, RETURNS
from tests.comparing import assert_same_rows, column_values
from tests.shops import Shop

JUNE, JULY = date(2024, 6, 1), date(2024, 7, 1)
ORDER_DAY_OFFSETS = (-90, -89, -30, -29, 0, 1, 30, 31)
CASES = (
    "updated late",
    "confirmed late",
    "returned late",
    "no lines",
    "paid too late",
    "idle",
    *ORDER_DAY_OFFSETS,
)


def days_from_june(days: int) -> str:
    return (JUNE + timedelta(days)).isoformat()


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    """Look up training rows by case. Each case is a customer with an order on 1 January and an event near 1 June."""
    shop = Shop(tmp_path_factory.mktemp("cases"))
    shop.open(customers=len(CASES))
    customer_ids = {
        case: customer_id for customer_id, case in enumerate(CASES, start=1)
    }
    for customer_id in customer_ids.values():
        shop.sell(customer_id, "2024-01-01", customer_id=customer_id)
    for days in ORDER_DAY_OFFSETS:
        shop.sell(
            100 + customer_ids[days],
            days_from_june(days),
            customer_id=customer_ids[days],
        )

    shop.sell(
        201,
        days_from_june(-5),
        customer_id=customer_ids["updated late"],
        updated_at=days_from_june(1),
    )
    shop.sell(202, days_from_june(-5), customer_id=customer_ids["confirmed late"])
    shop.export[PAYMENTS][-1]["updated_at"] += timedelta(days=6)
    shop.sell(203, days_from_june(-5), customer_id=customer_ids["returned late"])
    shop.add(
        RETURNS,
        1,
        days_from_june(-1),
        order_item_id=203,
        refund_amount=4,
        updated_at=days_from_june(1),
    )
    shop.sell(
        204,
        days_from_june(5),
        paid_at=days_from_june(31),
        customer_id=customer_ids["paid too late"],
    )
    for key, days, status in (
        (205, -5, "failed"),
        (206, -4, "succeeded"),
        (207, -3, "failed"),
        (208, 5, "succeeded"),
    ):
        shop.add(
            ORDERS, key, days_from_june(days), customer_id=customer_ids["no lines"]
        )
        shop.add(
            PAYMENTS, key, days_from_june(days), order_id=key, payment_status=status
        )
    shop.add(ORDERS, 999, "2024-08-15", customer_id=999, order_status="pending")

    training_rows = queries.ml_customer_training_dataset(spark, shop.write()).collect()
    rows_by_key = {(row.customer_id, row[CUTOFF_COLUMN]): row for row in training_rows}
    return lambda case, cutoff=JUNE: rows_by_key[customer_ids[case], cutoff]


def test_trailing_windows_exclude_start_and_include_cutoff(snapshot):
    assert [snapshot(days).orders_last_30d for days in ORDER_DAY_OFFSETS] == [
        0,
        0,
        0,
        1,
        1,
        0,
        0,
        0,
    ]
    assert [snapshot(days).orders_last_90d for days in ORDER_DAY_OFFSETS] == [
        0,
        1,
        1,
        1,
        1,
        0,
        0,
        0,
    ]


def test_label_window_excludes_cutoff_and_includes_day_30(snapshot):
    assert [snapshot(days)[LABEL_COLUMN] for days in ORDER_DAY_OFFSETS] == [
        0,
        0,
        0,
        0,
        0,
        1,
        1,
        0,
    ]
    assert snapshot("paid too late")[LABEL_COLUMN] == 0


@pytest.mark.parametrize("case", ["updated late", "confirmed late"])
def test_late_order_or_payment_update_defers_order_to_next_cutoff(snapshot, case):
    assert (
        snapshot(case).orders_lifetime_before_cutoff,
        snapshot(case)[LABEL_COLUMN],
    ) == (1, 0)
    july_row = snapshot(case, JULY)
    assert (
        july_row.orders_lifetime_before_cutoff,
        july_row.orders_last_90d,
        july_row.orders_last_30d,
    ) == (2, 1, 0)


def test_refund_counts_only_when_known_at_cutoff(snapshot):
    june_row = snapshot("returned late")
    july_row = snapshot("returned late", JULY)
    assert (
        june_row.revenue_last_90d,
        june_row.return_rate_90d,
        june_row.latest_feature_return_date,
    ) == (10, 0, None)
    assert (
        july_row.revenue_last_90d,
        july_row.return_rate_90d,
        july_row.avg_order_value_lifetime,
    ) == (6, 1, 8)
    assert july_row.latest_feature_return_updated_date == date(2024, 6, 2)


def test_orders_without_line_items_affect_only_payment_rate_and_label(snapshot):
    row = snapshot("no lines")
    assert (
        row.orders_last_90d,
        row.successful_payment_rate_90d,
        row[LABEL_COLUMN],
    ) == (0, Decimal("0.3333"), 1)


def test_inactive_customer_keeps_lifetime_features_and_has_zero_trailing_features(
    snapshot,
):
    row = snapshot("idle")
    assert (
        row.customer_tenure_days,
        row.days_since_last_order,
        row.lifetime_revenue_before_cutoff,
    ) == (152, 152, 10)
    assert {row[name] for name in FEATURES if name.endswith("0d")} == {0}
    assert row.latest_feature_payment_attempt_date is None


@pytest.mark.parametrize(
    ("first", "last", "cutoffs"),
    [
        ("2024-01-02 23:59:59.999999", "2024-05-01", [date(2024, 4, 1)]),
        ("2024-01-03", "2024-05-01", []),
        ("2024-01-02", "2024-04-30 23:59:59.999999", []),
        ("2024-01-03", "2024-07-01", [date(2024, 5, 1), JUNE]),
    ],
)
def test_cutoffs_require_90_day_history_and_30_day_label_window(
    spark, shop, first, last, cutoffs
):
    shop.add(ORDERS, 1, first, order_status="cancelled")
    shop.add(ORDERS, 2, last, order_status="pending")
    assert (
        column_values(queries.ml_prediction_cutoffs(spark, shop.write()), CUTOFF_COLUMN)
        == cutoffs
    )


@pytest.mark.parametrize(
    "cutoffs",
    [
        [date(2023, 12, 1), date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)],
        [date(2024, 1, 17)],
    ],
)
def test_schedule_maps_dates_to_cutoff_indexes(spark, cutoffs):
    schedule = CutoffSchedule(cutoffs[0], len(cutoffs), JUNE)
    days_df = create_small_df(
        spark, [(JUNE - timedelta(offset),) for offset in range(300)], "day date"
    )
    for day, cutoff_index in days_df.selectExpr(
        "day", schedule.reaching("day")
    ).collect():
        assert cutoff_index == sum(cutoff < day for cutoff in cutoffs)


def test_features_do_not_leak_post_cutoff_events(spark, awkward, shop):
    cutoff = date(2024, 3, 1)
    event_time_columns = {
        ORDERS: "ordered_at",
        PAYMENTS: "attempted_at",
        RETURNS: "returned_at",
    }
    shop.export = awkward.export | {
        table: [
            row for row in awkward.export[table] if row[time_column].date() <= cutoff
        ]
        for table, time_column in event_time_columns.items()
    }

    full_history_df = queries.ml_customer_features(spark, awkward.folder).filter(
        f"{CUTOFF_COLUMN} = '{cutoff}'"
    )
    point_in_time_df = queries.customer_features_for_scoring(
        spark, shop.write(), scoring_date=cutoff
    )
    assert point_in_time_df.count() > 20
    assert_same_rows(
        point_in_time_df.drop("scoring_date"),
        full_history_df.select("customer_id", *FEATURES),
    )
    assert (
        full_history_df.selectExpr(
            f"max(greatest({', '.join(AUDIT_DATE_COLUMNS)}))"
        ).first()[0]
        == cutoff
    )
