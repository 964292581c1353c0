from unittest.mock import patch

import pytest

from tallyhouse.loading.freshness import FRESHNESS_REPORT
from tallyhouse.models.graph import MODELS, STORED_MODELS
from tallyhouse.plans import queries, runs, warehouse
from tallyhouse.plans.gated import build_gated
from tallyhouse.plans.steps import run_steps
from tallyhouse.quality.suite import TEST_REPORT
from tallyhouse.sources.readers import Export
from tallyhouse.sources.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, RETURNS
from tests.comparing import assert_same_rows, run_reference_sql, rows_of, column_values
from tests.failures import SimulatedCrash, crash_after_call


@pytest.fixture
def shop(shop):
    """Return a shop with one order per month that passes all data quality tests."""
    shop.open()
    for month in range(1, 7):
        shop.sell(month, f"2024-{month:02}-02")
    return shop


def test_full_refresh_publishes_all_tables_atomically(spark, awkward, store):
    store.replace("core.dim_products", spark.range(1))
    with crash_after_call(warehouse, "store_model", after_call=4), pytest.raises(
        SimulatedCrash
    ):
        queries.warehouse_full_refresh(spark, awkward.folder, store.root)
    assert {name: rows_of(store.read(name)) for name in store.snapshot()} == {
        "core.dim_products": [(0,)]
    }

    queries.warehouse_full_refresh(spark, awkward.folder, store.root)
    for model in STORED_MODELS:
        assert_same_rows(
            store.read(model.table), run_reference_sql(model.name, awkward.folder)
        )
    assert store.read(TEST_REPORT).count() == 173


def test_stale_order_fact_affects_only_marts_and_fails_quality_test(spark, shop, store):
    shop.deliver(RETURNS, 1, "2024-01-10", order_item_id=1, refund_amount=4)
    daily_sales_df = queries.warehouse_incremental_build(
        spark, shop.write(), store.root
    )

    assert sum(column_values(daily_sales_df, "refunds")) == 0
    assert sum(column_values(store.read("core.fct_order_items"), "refund_amount")) == 4
    assert column_values(
        store.read("ml.ml_customer_features"), "lifetime_revenue_before_cutoff"
    ) == [26, 36]
    assert column_values(
        store.read(TEST_REPORT).filter("status = 'fail'"), "test_name"
    ) == ["amounts_match_lines"]


def test_interrupted_run_resumes_from_first_incomplete_stage(
    spark, sample_dir, store, tmp_path
):
    with crash_after_call(runs, "freshness"), pytest.raises(SimulatedCrash):
        queries.end_to_end_run(spark, sample_dir, store.root)
    assert "raw.orders" in store.snapshot() and FRESHNESS_REPORT not in store.snapshot()

    with patch.object(
        runs, "load_baseline", side_effect=AssertionError("loaded twice")
    ):
        summary = queries.end_to_end_run(spark, sample_dir, store.root)
    assert_same_rows(
        summary.drop("roc_auc"), run_reference_sql("stage_sizes", sample_dir)
    )
    assert column_values(summary.filter("roc_auc > 0.6"), "item") == [
        "test",
        "validation",
    ]
    assert {FRESHNESS_REPORT, TEST_REPORT, "quarantine.raw_orders"} <= set(
        store.snapshot()
    )
    assert (tmp_path / "store" / "metrics.json").exists()


def test_skips_completed_steps_only_when_resuming_same_incomplete_run(store):
    executed_steps = []

    def run(run_id: str, stop: bool = False) -> None:
        def run_second_step(_) -> None:
            if stop:
                raise SimulatedCrash
            executed_steps.append(f"{run_id}2")

        run_steps(
            store,
            run_id,
            {
                "first": lambda _: executed_steps.append(f"{run_id}1"),
                "second": run_second_step,
            },
        )

    for run_id in "ab":
        with pytest.raises(SimulatedCrash):
            run(run_id, stop=True)
    run("b")
    run("b")
    assert executed_steps == ["a1", "b1", "b2", "b1", "b2"]


def get_node_statuses(report, node_type: str) -> dict[str, str]:
    return dict(rows_of(report.filter(f"node_type = '{node_type}'"), "node", "status"))


def test_failed_quality_test_blocks_only_downstream_models(spark, shop, store):
    shop.add(CUSTOMERS, 2, country_code="XX")
    store.replace("core.dim_customers", spark.range(1))
    report = queries.warehouse_gated_build(spark, shop.write(), store.root)

    model_statuses = get_node_statuses(report, "model")
    test_statuses = get_node_statuses(report, "test")
    assert (len(model_statuses), len(test_statuses)) == (19, 173)
    assert {name for name in MODELS if model_statuses[name] == "skipped"} == {
        name for name in MODELS if "customer" in name
    }
    assert test_statuses["fct_orders.order_id.unique"] == "pass"
    assert test_statuses["fct_orders.customer_id.relationships"] == "skipped"
    assert set(column_values(report, "blocked_by")) == {
        None,
        "raw_customers.country_code.accepted_values",
    }
    assert rows_of(store.read("core.dim_customers")) == [(0,)]
    assert_same_rows(
        store.read("marts.mart_daily_sales"),
        run_reference_sql("mart_daily_sales", shop.folder),
    )


def test_warn_only_failure_does_not_block_models(spark, shop, store):
    shop.add(CUSTOMERS, 2, country_code="XX")
    report = queries.warehouse_gated_build(
        spark, shop.write(), store.root, warn_only=["raw_*.accepted_values"]
    )

    assert rows_of(report.groupBy("status").count()) == [
        ("built", 19),
        ("pass", 172),
        ("warn", 1),
    ]
    for model in STORED_MODELS:
        assert_same_rows(
            store.read(model.table), run_reference_sql(model.name, shop.folder)
        )


def test_gated_build_builds_all_models_from_clean_data(spark, sample_dir, store):
    shop_tables = (ORDERS, ORDER_ITEMS, PAYMENTS, RETURNS)
    clean_dfs = {
        table: spark.read.parquet(f"{sample_dir}/clean_{table.name}.parquet")
        for table in shop_tables
    }
    shared_table_test_patterns = ["*_customers.*", "*_products.*"]
    with store.transaction() as transaction:
        report = build_gated(
            transaction,
            {**Export(spark, sample_dir), **clean_dfs},
            warn_only=shared_table_test_patterns,
        )
    assert set(get_node_statuses(report, "model").values()) == {"built"}


def test_only_business_rules_block_models_after_validated_load(spark, shop):
    shop.add(CUSTOMERS, 2, country_code="XX")
    shop.add(PAYMENTS, 99, order_id=1)
    report = queries.validated_gated_build(spark, shop.write())

    assert column_values(report.filter("status = 'fail'"), "node") == [
        "int_orders_enriched.payments_match_net_sales"
    ]
    model_statuses = get_node_statuses(report, "model")
    assert (model_statuses["dim_customers"], model_statuses["fct_order_items"]) == (
        "built",
        "built",
    )
    assert {
        model_statuses[name]
        for name in ("fct_orders", "mart_daily_sales", "ml_customer_features")
    } == {"skipped"}
