from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from tallyhouse.loading import batches, queries
from tallyhouse.loading.baseline import load_baseline
from tallyhouse.loading.screening import REASON_COLUMN
from tallyhouse.sources.readers import Export
from tallyhouse.sources.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
    TABLES,
)
from tallyhouse.sources.stored import raw_table_name
from tests.comparing import assert_same_rows, run_reference_sql, rows_of, column_values
from tests.failures import SimulatedCrash, crash_after_call
from tests.shops import instant


def test_quarantine_cascades_to_child_rows(spark, shop, store):
    shop.open()
    shop.add(CUSTOMERS, 2, email="1@example.test", country_code="de")
    shop.sell(1, "2024-01-02")
    shop.sell(2, "2024-01-02", customer_id=2)
    shop.add(ORDER_ITEMS, 3, discount_amount="10.01")
    shop.add(RETURNS, 1, order_item_id=2)

    report = queries.baseline_load(spark, shop.write(), store.root)

    reasons = {
        table: rows_of(
            store.read(f"quarantine.{table.raw_name}"), table.key, REASON_COLUMN
        )
        for table in TABLES
    }
    assert reasons == {
        CUSTOMERS: [(2, "code_list(country_code), taken(email)")],
        PRODUCTS: [],
        ORDERS: [(2, "missing_parent(customer_id)")],
        ORDER_ITEMS: [
            (2, "missing_parent(order_id)"),
            (3, "upper_limit(discount_amount)"),
        ],
        PAYMENTS: [(2, "missing_parent(order_id)")],
        RETURNS: [(1, "missing_parent(order_item_id)")],
    }
    assert {("order_items", 3, 2, 1), ("returns", 1, 1, 0)} <= set(rows_of(report))
    assert store.read("raw.orders").toArrow().to_pylist() == shop.export[ORDERS][:1]


def test_baseline_load_conforms_input_dataframes_to_schema(spark, awkward, store):
    string_dfs = {
        table: df.selectExpr(
            *(f"string({name}) as {name}" for name in reversed(df.columns)),
            "1 as extra",
        )
        for table, df in Export(spark, awkward.folder).items()
    }
    with store.transaction() as transaction:
        assert_same_rows(
            load_baseline(transaction, string_dfs),
            run_reference_sql("baseline_load", awkward.folder),
        )
    assert store.read("raw.order_items").schema == ORDER_ITEMS.schema


def test_upsert_keeps_last_valid_record_regardless_of_timestamps(spark, shop, store):
    shop.add(ORDERS, 1, "2024-03-01", order_status="pending")
    shop.add(ORDERS, 2, order_status=" Paid")
    shop.deliver(ORDERS, 1, "2024-03-05", order_status="paid")
    shop.deliver(ORDERS, 1, "2024-01-01", order_status="completed")
    shop.deliver(ORDERS, 1, "2024-03-09", order_status="Cancelled")
    shop.deliver(ORDERS, None)
    shop.deliver(ORDERS, 3)
    shop.feeds[ORDERS] *= 2

    for _ in range(2):
        orders = queries.upsert_orders(spark, shop.write(), store.root)
        assert rows_of(orders, "order_id", "order_status") == [
            (1, "completed"),
            (2, " Paid"),
            (3, "paid"),
        ]
        assert rows_of(
            store.read("quarantine.delta_orders"), "load_seq", REASON_COLUMN
        ) == [
            (3, "code_list(order_status)"),
            (4, "missing_value(order_id)"),
        ]


def test_upsert_rejects_email_already_used_by_another_customer(spark, shop, store):
    shop.add(CUSTOMERS, 1, email="stored")
    incoming_emails = [
        (2, "stored"),
        (3, "Stored"),
        (4, "new"),
        (4, "new"),
        (5, "new"),
        (4, "new"),
    ]
    for customer_id, email in incoming_emails:
        shop.deliver(CUSTOMERS, customer_id, email=email)
    shop.deliver(CUSTOMERS, 6, email="after an incomplete claim", country_code=None)
    shop.deliver(CUSTOMERS, 7, email="after an incomplete claim")

    assert column_values(
        queries.upsert_customers(spark, shop.write(), store.root), "customer_id"
    ) == [1, 3, 4, 7]
    assert column_values(store.read("quarantine.delta_customers"), "load_seq") == [
        1,
        5,
        6,
        7,
    ]


def test_foreign_key_to_parent_in_same_load_requires_accepted_parent(
    spark, shop, store
):
    shop.deliver(CUSTOMERS, 1)
    shop.deliver(CUSTOMERS, 2, country_code="XX")
    shop.deliver(ORDERS, 1, customer_id=1)
    shop.deliver(ORDERS, 2, customer_id=2)

    report = rows_of(queries.delta_load(spark, shop.write(), store.root))
    assert ("orders", 2, 1, 1, 0, 1, instant("2024-02-01")) in report
    assert column_values(store.read("raw.orders"), "order_id") == [1]


def test_rejections_are_counted_once_per_reason(spark, shop):
    shop.add(CUSTOMERS, 1, country_code="de")
    shop.add(CUSTOMERS, 2, country_code="", email="1@example.test")
    shop.add(CUSTOMERS, 3)
    shop.deliver(ORDERS, 1, customer_id=1)
    shop.deliver(ORDERS, None, customer_id=2)
    shop.deliver(ORDERS, 3, customer_id=3)
    shop.feeds[ORDERS] *= 2

    assert rows_of(queries.quarantine_reasons(spark, shop.write())) == [
        ("delta_orders", "missing_parent(customer_id)", 2, 1),
        ("delta_orders", "missing_value(order_id)", 1, 0),
        ("raw_customers", "code_list(country_code)", 2, 1),
        ("raw_customers", "taken(email)", 1, 0),
    ]


def expected_batch_outcomes(data_dir: str) -> list[tuple]:
    """Return the expected batch log by applying batches sequentially to an in-memory set of keys."""
    stored_keys = set(
        rows_of(run_reference_sql("source_rows", data_dir), "table_name", "id")
    )
    invalid_records = set(rows_of(run_reference_sql("faulty_deliveries", data_dir)))
    delta_records = run_reference_sql("deliveries", data_dir).to_pylist()
    batch_log = []
    for batch_no in sorted({row["batch_no"] for row in delta_records}):
        batch = [row for row in delta_records if row["batch_no"] == batch_no]
        known_keys = stored_keys | {(row["table_name"], row["id"]) for row in batch}
        invalid_count = sum(
            (f"delta_{row['table_name']}", row["load_seq"]) in invalid_records
            or any(
                (parent["name"], parent["id"]) not in known_keys
                for parent in row["parents"]
            )
            for row in batch
        )
        stored_keys = stored_keys if invalid_count else known_keys
        batch_log.append(
            (
                batch_no,
                len(batch),
                invalid_count,
                "rolled_back" if invalid_count else "committed",
                len(stored_keys),
            )
        )
    return batch_log


def test_batch_load_is_atomic_and_resumes_after_crash(spark, awkward, store):
    expected = expected_batch_outcomes(awkward.folder)
    assert [outcome for *_, outcome, _ in expected] == [
        "committed",
        "rolled_back",
        "committed",
        "committed",
    ]

    def count_stored_rows() -> int:
        return sum(store.read(raw_table_name(table)).count() for table in TABLES)

    with crash_after_call(batches, "apply_batch", after_call=2), pytest.raises(
        SimulatedCrash
    ):
        queries.delta_load_atomic_batches(spark, awkward.folder, store.root)
    assert rows_of(store.read(batches.BATCH_LOG)) == expected[:2]
    assert count_stored_rows() == expected[1][-1]

    assert (
        rows_of(queries.delta_load_atomic_batches(spark, awkward.folder, store.root))
        == expected
    )
    assert count_stored_rows() == expected[-1][-1]


def test_sample_batch_outcomes_match_sequential_reference(spark, sample_dir):
    assert rows_of(
        queries.delta_load_atomic_batches(spark, sample_dir)
    ) == expected_batch_outcomes(sample_dir)


def test_rollback_cascades_to_batch_referencing_rolled_back_parent(spark, shop):
    shop.deliver(CUSTOMERS, 1, batch_no=1)
    shop.deliver(PRODUCTS, 1, batch_no=1, unit_cost=11)
    shop.deliver(ORDERS, 1, batch_no=2)
    shop.deliver(ORDERS, 1, batch_no=3)
    shop.deliver(CUSTOMERS, 1, batch_no=3)

    assert rows_of(queries.delta_load_atomic_batches(spark, shop.write())) == [
        (1, 2, 1, "rolled_back", 0),
        (2, 1, 1, "rolled_back", 0),
        (3, 2, 0, "committed", 2),
    ]


def test_freshness_thresholds_are_exclusive_with_microsecond_precision(spark, shop):
    now = instant("2024-06-30")
    microsecond = timedelta(microseconds=1)
    ages = {
        CUSTOMERS: timedelta(7),
        PRODUCTS: timedelta(7) + microsecond,
        ORDERS: timedelta(1),
        PAYMENTS: -microsecond,
    }
    for table, age in (ages | {ORDER_ITEMS: timedelta(1) + microsecond}).items():
        shop.add(table, 1, now - age)

    assert rows_of(
        queries.source_freshness(spark, shop.write(), as_of=now),
        "table_name",
        "age_seconds",
        "status",
    ) == [
        ("customers", 604_800, "pass"),
        ("order_items", 86_400, "error"),
        ("orders", 86_400, "warn"),
        ("payments", -1, "pass"),
        ("products", 604_800, "warn"),
        ("returns", None, "error"),
    ]


def test_load_lag_quantiles_are_within_rank_error(spark, sample_dir, shop):
    rows = rows_of(
        run_reference_sql("source_rows", sample_dir),
        "table_name",
        "updated_at",
        "_loaded_at",
    )
    for table_name, row_count, late_count, *estimates in rows_of(
        queries.approx_load_lag(spark, sample_dir)
    ):
        lags = sorted(
            (loaded - updated).total_seconds()
            for table, updated, loaded in rows
            if table == table_name
        )
        assert (row_count, late_count) == (
            len(lags),
            sum(lag > 72 * 3600 for lag in lags),
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert bisect_right(lags, estimate) >= (quantile - 0.002) * row_count
            assert bisect_left(lags, estimate) <= (quantile + 0.002) * row_count

    assert {
        row[1:] for row in rows_of(queries.approx_load_lag(spark, shop.write()))
    } == {(0, 0, None, None, None)}
