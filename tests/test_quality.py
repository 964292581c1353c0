from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.definitions import sql_definition
from tallyhouse.features.cutoffs import CUTOFF_COLUMN
from tallyhouse.features.snapshots import AUDIT_DATE_COLUMNS
from tallyhouse.models.graph import MODELS
from tallyhouse.operators.frames import create_small_df
from tallyhouse.quality import business, checks, queries, tally
from tallyhouse.quality.suite import CHECKS, TEST_REPORT
from tallyhouse.quality.tally import failing_values, run_checks
from tallyhouse.sources.schema import PAYMENTS
from tallyhouse.storage.scratch import ScratchSpace
from tests.comparing import connect, rows_of, column_values

COLUMN_TESTS = {
    "not_null": "from {model} where {column} is null",
    "non_negative": "from {model} where {column} < 0",
    "unique": "select {column} from {model} where {column} is not null group by 1 having count(*) > 1",
    "accepted_values": "select distinct {column} from {model} where {suspect}",
    "relationships": "from {model} where {column} not in (select {parent[1]} from {parent[0]})",
}
BUSINESS_RULES = {
    "payments_match_net_sales": sql_definition("dq_paid_reconcile"),
    "returns_within_purchased": sql_definition("dq_returns_within_purchased"),
    "rates_within_range": sql_definition("dq_feature_rates_valid"),
    # These three rules always pass in a full build, regardless of the source data.
    **dict.fromkeys(
        ("amounts_match_lines", "no_future_events", "label_periods_complete"),
        "select 1 where false",
    ),
}


def test_suite_has_expected_check_counts():
    assert len({check.name for check in CHECKS}) == 173
    counts_by_type = Counter(
        check.test if check.column else "business" for check in CHECKS
    )
    assert counts_by_type == dict(
        unique=26,
        not_null=54,
        accepted_values=12,
        relationships=14,
        non_negative=61,
        business=6,
    )


def test_batched_failure_counts_match_individual_check_queries(
    distant_spark, awkward, store
):
    expected = {}
    with connect(awkward.folder) as connection:
        for name in MODELS:
            model_sql = sql_definition(
                "fct_order_items" if name == "int_order_item_financials" else name
            )
            connection.execute(f"create table {name} as {model_sql}")
        for check in CHECKS:
            check_sql = (
                COLUMN_TESTS[check.test].format(**vars(check))
                if check.column
                else BUSINESS_RULES[check.test]
            )
            [(failures,)] = connection.sql(
                f"select count(*) from ({check_sql})"
            ).fetchall()
            expected[check.model, check.column, check.test] = (
                failures,
                "fail" if failures else "pass",
            )

    queries.dq_report(distant_spark, awkward.folder, store.root)
    assert {row[:3]: row[3:] for row in rows_of(store.read(TEST_REPORT))} == expected
    assert 40 < sum(status == "fail" for _, status in expected.values()) < 100


def test_failure_counts_and_null_handling_per_check_type(spark):
    rows = [
        (1, "a", 0),
        (1, "x", -1),
        (1, "x", -2),
        (9, "", 5),
        (9, None, None),
        (None, "b", 1),
        (None, "b", 1),
    ]
    relations = {
        "child": create_small_df(spark, rows, "id bigint, code string, amount int"),
        "parent": create_small_df(spark, [(1,), (1,), (2,), (None,)], "key int"),
    }
    expected = {
        checks.not_null("child", "id"): 2,
        checks.unique("child", "id"): 2,
        checks.unique("child", "code"): 2,
        checks.unique("parent", "key"): 1,
        checks.non_negative("child", "amount"): 2,
        checks.non_negative("parent", "key"): 0,
        checks.accepted_values("child", "code", ("a", "b")): 2,
        checks.relationships("child", "id", "parent", "key"): 2,
        checks.relationships("child", "amount", "parent", "key"): 4,
        checks.business_rule(
            "is_small", lambda child: child.filter("amount > 0"), "child"
        ): 3,
    }

    report = {row[:3]: row[3] for row in rows_of(run_checks(list(expected), relations))}
    assert report == {
        (check.model, check.column, check.test): failures
        for check, failures in expected.items()
    }
    assert [check.failing_rows(relations).count() for check in expected] == [
        2,
        5,
        4,
        2,
        2,
        0,
        3,
        2,
        4,
        3,
    ]
    orphan_keys = failing_values(
        [checks.relationships("child", "id", "parent", "key")], relations
    )
    assert rows_of(orphan_keys, "value", "occurrences") == [("9", 2)]


def test_view_with_transformed_column_is_checked_separately(spark):
    df = spark.range(10)
    relations = {
        "source": df,
        "same": df.selectExpr("id", "1"),
        "halved": df.selectExpr("id div 2 as id"),
    }
    report = run_checks([checks.unique(name, "id") for name in relations], relations)
    assert rows_of(report, "model", "failures") == [
        ("halved", 5),
        ("same", 0),
        ("source", 0),
    ]


def test_payment_reconciliation_has_one_cent_tolerance(spark, shop):
    shop.open()
    for order_id, paid_amount in enumerate(("9.98", "9.99", "10.01", "10.02"), start=1):
        shop.sell(order_id, "2024-01-02")
        shop.export[PAYMENTS][-1]["amount"] = Decimal(paid_amount)
    assert column_values(
        queries.dq_paid_reconcile(spark, shop.write()), "order_id"
    ) == [1, 4]


def test_any_audit_date_after_cutoff_is_flagged_as_leakage(spark):
    cutoff = date(2024, 6, 1)
    after_cutoff = date(2024, 6, 2)
    rows = [
        (
            n,
            cutoff,
            *(after_cutoff if column_index == n else None for column_index in range(6)),
        )
        for n in range(7)
    ]
    rows.append((7, *[cutoff] * 7))
    features = create_small_df(
        spark,
        rows,
        f"customer_id int, {' date, '.join((CUTOFF_COLUMN, *AUDIT_DATE_COLUMNS))} date",
    )

    assert column_values(business.future_events(features), "customer_id") == [
        0,
        1,
        2,
        3,
        4,
        5,
    ]
    assert rows_of(business.future_events_by_cutoff(features)) == [
        (cutoff, 8, 6, *[after_cutoff] * 6)
    ]


def test_label_period_ending_on_last_observed_date_is_complete(spark):
    end_date = date(2024, 7, 1)
    rows = [
        (1, date(2024, 6, 1), end_date, end_date),
        (2, date(2024, 6, 2), date(2024, 7, 2), end_date),
    ]
    dataset = create_small_df(
        spark,
        rows,
        f"customer_id int, {' date, '.join((CUTOFF_COLUMN, *business.END_DATES))} date",
    )

    assert column_values(business.open_label_periods(dataset), "customer_id") == [2]
    assert rows_of(
        business.label_periods_by_cutoff(dataset), "spare_days", "rows_failing"
    ) == [(-1, 1), (0, 0)]


@pytest.mark.parametrize("broadcast_words", [0, 100])
def test_bitmap_id_checks_return_exact_failure_counts(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(tally, "_BROADCAST_WORDS", broadcast_words)
    ids = {
        "parent": [-(2**63), -1, 0, 63, 64, 2**63 - 1],
        "child": [
            -(2**63),
            -(2**63),
            -2,
            -1,
            62,
            62,
            62,
            63,
            64,
            127,
            2**63 - 2,
            None,
            None,
        ],
    }
    relations = {
        name: create_small_df(spark, zip(values), "id bigint")
        for name, values in ids.items()
    }
    id_checks = [checks.unique(name, "id") for name in ids]
    id_checks += [
        checks.relationships("child", "id", "parent"),
        checks.relationships("parent", "id", "child"),
    ]

    with ScratchSpace(spark) as scratch:
        assert rows_of(
            run_checks(id_checks, relations, scratch), "model", "test_name", "failures"
        ) == [
            ("child", "relationships", 6),
            ("child", "unique", 2),
            ("parent", "relationships", 2),
            ("parent", "unique", 0),
        ]


def test_ids_passing_bitmap_check_are_not_rescanned(spark):
    with ScratchSpace(spark) as scratch:
        ids_df = scratch.table(spark.range(1_000))
        report = run_checks(
            [checks.unique("things", "id")], {"things": ids_df}, scratch
        )
        assert column_values(report, "status") == ["pass"]
        assert not set(ids_df.inputFiles()) & set(report.inputFiles())
