"""Test the physical plan properties that allow jobs to scale to large tables."""

import io
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import date
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.features import queries as features
from tallyhouse.features.cutoffs import CUTOFF_COLUMN
from tallyhouse.features.labels import LABEL_COLUMN
from tallyhouse.functions.text import composite_key
from tallyhouse.incremental import order_facts
from tallyhouse.incremental.queries import fct_orders_incremental
from tallyhouse.incremental.scope import find_affected_orders, filter_sources_by_orders
from tallyhouse.loading.queries import delta_load
from tallyhouse.loading.screening import RowValidator, rejected_rows
from tallyhouse.ml import queries as ml
from tallyhouse.ml.metrics import evaluate
from tallyhouse.models import queries as models
from tallyhouse.models.graph import MODELS, STORED_MODELS, Warehouse
from tallyhouse.operators import partitions
from tallyhouse.operators.estimates import scanned_bytes
from tallyhouse.operators.frames import create_small_df, union_all
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.operators.narrowing import IdSet
from tallyhouse.operators.running import running_totals
from tallyhouse.plans.queries import warehouse_full_refresh, warehouse_gated_build
from tallyhouse.plans.warehouse import table_summary
from tallyhouse.quality import queries as quality
from tallyhouse.quality.suite import checks_matching
from tallyhouse.quality.tally import run_checks
from tallyhouse.sources.readers import Export, Feeds
from tallyhouse.sources.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
)
from tallyhouse.storage.scratch import ScratchSpace, materialize
from tallyhouse.streaming import changes
from tallyhouse.streaming import queries as streaming
from tests.comparing import assert_same_rows, run_reference_sql, rows_of, column_values
from tests.failures import SimulatedCrash


def get_query_plan(df, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def written_plans():
    """Capture the query plan of every Parquet write in the block, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path, **options):
        plans[path] = writer._spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


def count_table_scans(table: str, *plans: str) -> int:
    return sum(
        table in location
        for plan in plans
        for location in re.findall(r"Location: (.*)", plan)
    )


def get_scanned_columns(df) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(df))
    ]


def get_widened_shuffle_keys(df) -> list[str]:
    """Return the first key of each hash repartition that exceeds ``spark.sql.shuffle.partitions``."""
    shuffles = re.findall(
        r"hashpartitioning\((\w+)#.*, (\d+)\), REPARTITION", get_query_plan(df)
    )
    default_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return [key for key, count in shuffles if int(count) > default_partitions]


def get_shuffle_partition_counts(*plans: str) -> list[int]:
    return [
        int(count)
        for plan in plans
        for count in re.findall(r"hashpartitioning\(.*, (\d+)\), [A-Z]", plan)
    ]


def with_broadcast_limit(spark, threshold_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", str(threshold_bytes))
    return session


@pytest.fixture
def large_export(spark, awkward, monkeypatch):
    """Return an export path, lowering the bytes per task so it needs more than the session's eight partitions."""
    input_bytes = sum(map(scanned_bytes, Export(spark, awkward.folder).values()))
    monkeypatch.setattr(partitions, "_INPUT_BYTES_PER_TASK", input_bytes // 12)
    return awkward.folder


def test_models_require_no_broadcasts_cross_joins_or_python_udfs(
    distant_spark, awkward
):
    warehouse = Warehouse.of_export(distant_spark, awkward.folder)
    queries = (
        features.qualifying_orders_as_of,
        features.payment_success_rate_90d,
        features.repeat_purchase_labels,
    )
    for df in (
        *warehouse.get(*MODELS),
        *(query(distant_spark, awkward.folder) for query in queries),
    ):
        assert not re.search("Broadcast|Cartesian|Python|Arrow", get_query_plan(df))


def test_skewed_keys_are_salted_and_returns_are_aggregated_before_shuffle(
    distant_spark, awkward
):
    plan = get_query_plan(
        Warehouse.of_export(distant_spark, awkward.folder)["ml_customer_features"]
    )
    assert set(re.findall(r"hashpartitioning\((\w+)#\w+, _piece", plan)) == {
        "product_id",
        "order_id",
    }
    assert not any(
        "return_quantity" in columns
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    )


@pytest.mark.parametrize(
    "query", [features.ml_customer_training_dataset, models.mart_customer_360]
)
def test_order_items_are_scanned_once(distant_spark, awkward, query):
    with written_plans() as plans:
        query(distant_spark, awkward.folder)
    assert count_table_scans("raw_order_items", *plans.values()) == 1


def test_gated_build_computes_features_once(spark, shop):
    shop.open()
    for month in range(1, 7):
        shop.sell(month, f"2024-{month:02}-02")
    with written_plans() as plans:
        warehouse_gated_build(spark, shop.write())
    assert sum("until_90d" in plan for plan in plans.values()) == 1


def test_cutoffs_are_exploded_after_last_shuffle(distant_spark, awkward):
    dataset = Warehouse.of_export(distant_spark, awkward.folder)[
        "ml_customer_training_dataset"
    ]
    for df in (
        dataset,
        features.qualifying_orders_as_of(distant_spark, awkward.folder),
    ):
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(df)
        )
        assert shuffle_inputs and not any(
            "cutoff" in columns for columns in shuffle_inputs
        )


def test_codegen_methods_stay_below_jit_size_limit(spark, awkward):
    session = with_broadcast_limit(spark, -1)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    widest_models = ("fct_orders", "mart_customer_360", "ml_customer_training_dataset")
    for df in Warehouse.of_export(session, awkward.folder).get(*widest_models):
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
                    ),
                )
            )
            < 8_000
        )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    assert get_scanned_columns(
        Warehouse.of_export(spark, sample_dir)["ml_prediction_cutoffs"]
    ) == [{"ordered_at"}]
    assert {"order_id", "product_id"} in get_scanned_columns(
        models.approx_unique_customers(spark, sample_dir)
    )
    assert "LessThan(amount,0.00)" in get_query_plan(
        quality.dq_non_negative(spark, sample_dir)
    )


def test_source_and_staging_checks_share_one_scan_per_table(spark, sample_dir):
    checks = checks_matching("raw_*", "stg_*.unique", "stg_*.relationships")
    assert (
        len(
            get_scanned_columns(
                run_checks(checks, Warehouse.of_export(spark, sample_dir))
            )
        )
        == 6
    )


def test_large_table_is_prefiltered_by_broadcast_keys_before_shuffle(spark):
    session = with_broadcast_limit(spark, 20_000)
    large_df = materialize(
        session.range(200_000).selectExpr("id as key", "xxhash64(id) as value")
    )
    small_df = materialize(
        session.range(0, 9, 1, 1).selectExpr("id", "nullif(id div 2 - 1, 2) as key")
    )

    joined_df = small_df.join(
        prefilter_by_keys(large_df, small_df, "key"), "key", "left"
    )
    assert "BroadcastHashJoin Inner" in get_query_plan(joined_df)
    assert_same_rows(joined_df, small_df.join(large_df, "key", "left"))


def test_delta_load_matches_reference_when_tables_exceed_broadcast_threshold(
    spark, sample_dir
):
    limit = scanned_bytes(Export(spark, sample_dir)[CUSTOMERS]) // 10
    assert_same_rows(
        delta_load(with_broadcast_limit(spark, limit), sample_dir),
        run_reference_sql("delta_load", sample_dir),
    )


def test_sources_are_filtered_to_affected_orders_with_and_without_broadcasts(
    spark, distant_spark, shop
):
    shop.open()
    for order_id in range(1, 7):
        shop.sell(order_id, "2024-01-05")
        shop.add(RETURNS, order_id, order_item_id=order_id)
    shop.add(ORDER_ITEMS, 7, order_id=5, product_id=2)
    shop.deliver(ORDERS, 1)
    shop.deliver(ORDER_ITEMS, 2, order_id=2)
    shop.deliver(PAYMENTS, 3, order_id=3)
    shop.deliver(RETURNS, 9, order_item_id=4)
    shop.deliver(PRODUCTS, 2)

    for session in (spark, distant_spark):
        with ScratchSpace(session) as scratch:
            export = Export(session, shop.write())
            affected_orders = find_affected_orders(
                Feeds(session, shop.folder), export[ORDER_ITEMS], scratch
            )
            filtered_sources = filter_sources_by_orders(
                export, affected_orders, scratch
            )
            for table in (ORDERS, PAYMENTS, RETURNS):
                assert column_values(filtered_sources[table], table.key) == [
                    1,
                    2,
                    3,
                    4,
                    5,
                ]


@pytest.mark.parametrize(
    ("job", "module"),
    [(fct_orders_incremental, order_facts), (streaming.stream_fct_orders, changes)],
)
def test_only_changed_order_is_recomputed_and_written_without_broadcasts(
    distant_spark, shop, store, job, module
):
    shop.open()
    for order_id in range(1, 9):
        shop.sell(order_id, "2024-03-10" if order_id == 4 else "2024-01-05")
        shop.add(RETURNS, order_id, order_item_id=order_id)
    shop.deliver(ORDERS, 4, "2024-03-11", order_status="completed")

    with patch.object(
        module, "order_facts_of", wraps=module.order_facts_of
    ) as order_facts_spy:
        with patch.object(ScratchSpace, "__exit__", return_value=None):
            assert job(distant_spark, shop.write(), store.root).count() == 8
    assert {df.count() for df in order_facts_spy.call_args.args[0].values()} == {1}
    _, upsert_path = store.snapshot().folders(order_facts.ORDER_FACTS_TABLE)
    assert rows_of(
        distant_spark.read.parquet(upsert_path), "order_id", "order_status"
    ) == [(4, "completed")]


def test_id_set_pushes_down_ranges_and_filters_rows_before_shuffle(distant_spark):
    df = materialize(
        distant_spark.range(-500, 100_000).selectExpr("id div 2 as key", "id")
    )
    target_keys = [-200, 7, *range(40_000, 40_100, 3)]
    id_set = IdSet(
        materialize(df.select("key").distinct().filter(df.key.isin(target_keys)))
    )

    filtered_df = id_set.rows_of(df, spread_by="id")
    assert_same_rows(filtered_df, df.filter(df.key.isin(target_keys)))
    assert "GreaterThanOrEqual(key,40000)" in get_query_plan(
        filtered_df
    ) and "_bits" in get_query_plan(filtered_df)
    assert IdSet(id_set.ids.limit(0)).rows_of(df).isEmpty()


def test_daily_sales_micro_batch_does_not_scan_order_items_or_returns(
    spark, shop, store
):
    shop.open()
    shop.sell(1, "2024-01-05")
    shop.add(ORDER_ITEMS, 2, order_id=2)
    shop.add(RETURNS, 1, order_item_id=2, refund_amount=4)
    streaming.stream_daily_sales(spark, shop.write(), store.root)

    shop.add(ORDERS, 2, "2024-01-05")
    with written_plans() as plans:
        daily_sales = streaming.stream_daily_sales(spark, shop.write(), store.root)
    assert (
        plans
        and count_table_scans("raw_returns", *plans.values())
        == count_table_scans("raw_order_items", *plans.values())
        == 0
    )
    assert column_values(daily_sales, "post_refund_revenue") == [16]

    shop.sell(3, "2024-01-05")
    assert column_values(
        streaming.stream_daily_sales(spark, shop.write(), store.root),
        "post_refund_revenue",
    ) == [26]


def test_relationship_check_finds_orphans_with_skewed_foreign_key(
    distant_spark, awkward
):
    [check] = checks_matching("raw_payments.order_id.relationships")
    orphans = check.failing_rows(Warehouse.of_export(distant_spark, awkward.folder))
    order_ids = {order["order_id"] for order in awkward.export[ORDERS]}
    expected = [
        payment["payment_id"]
        for payment in awkward.export[PAYMENTS]
        if payment["order_id"] not in order_ids
    ]
    assert "_piece" in get_query_plan(orphans)
    assert expected and column_values(orphans, "payment_id") == expected


def test_full_refresh_does_not_shuffle_order_items_without_returns(spark, shop, store):
    shop.open()
    shop.sell(1, "2024-01-05")
    for key in range(2, 2_001):
        shop.add(ORDER_ITEMS, key)
    for key in range(1_001, 2_001):
        shop.add(RETURNS, key, order_item_id=key)
    warehouse_full_refresh(with_broadcast_limit(spark, 2_000), shop.write(), store.root)

    items = store.read("core.fct_order_items")
    assert_same_rows(items, run_reference_sql("fct_order_items", shop.folder))
    assert [
        item.order_item_id for item in items.filter("return_event_count = 0").collect()
    ] == list(range(1, 1_001))


def test_upserted_table_read_prunes_columns_from_change_files(spark, store):
    with store.transaction() as transaction:
        for version in range(3):
            df = spark.range(version, 4).selectExpr(
                "id", f"{version} as amount", "'unused' as note"
            )
            transaction.upsert("core.things", df, ["id"])
    amounts = store.read("core.things").select("amount")
    assert column_values(amounts, "amount") == [0, 1, 2, 2]
    assert not any("note" in columns for columns in get_scanned_columns(amounts))


def test_customer_partitions_scale_with_input_size(spark, awkward, monkeypatch):
    monkeypatch.setattr(partitions, "_INPUT_BYTES_PER_TASK", 1_000)
    plan = get_query_plan(
        Warehouse.of_export(spark, awkward.folder)["ml_customer_training_dataset"]
    )
    [num_partitions] = re.findall(
        r"hashpartitioning\(customer_id#\w+, (\d+)\), REPARTITION", plan
    )
    assert (
        int(num_partitions)
        > scanned_bytes(Export(spark, awkward.folder)[ORDER_ITEMS]) // 1_000
        > 8
    )


@pytest.mark.parametrize(
    "query",
    [
        ml.approx_feature_medians,
        ml.feature_ranking_metrics,
        ml.logistic_regression_fit,
        ml.logistic_regression_scores,
        ml.preprocessing_statistics,
        ml.repeat_purchase_lift,
        ml.repeat_purchase_training,
        ml.rolling_cutoff_backtest,
        ml.scaled_features,
        ml.score_current_customers,
    ],
)
def test_training_rows_are_not_sorted_after_exploding_cutoffs(spark, awkward, query):
    with patch.object(
        ScratchSpace, "table", side_effect=SimulatedCrash
    ) as mock_table, pytest.raises(SimulatedCrash):
        query(spark, awkward.folder)
    [training_df] = [
        call.args[0]
        for call in mock_table.call_args_list
        if LABEL_COLUMN in call.args[0].columns
    ]
    assert "Sort" not in get_query_plan(training_df, "simple").partition("Generate")[0]


def test_foreign_key_validation_finds_orphans_without_shuffling_every_id(distant_spark):
    known_ids = [-(2**63), -1, 0, 63, 64, 2**63 - 1, None]
    unknown_ids = [-(2**63) + 1, -65, -2, 62, 62, 127, 2**63 - 2]
    orders = create_small_df(distant_spark, zip(known_ids), "order_id bigint")
    payments = create_small_df(
        distant_spark,
        enumerate(known_ids + unknown_ids),
        "payment_id bigint, order_id bigint",
    )
    payments = union_all(
        [create_small_df(distant_spark, [], PAYMENTS.schema), payments]
    )

    with written_plans() as plans:
        validator = RowValidator.of_export(PAYMENTS, payments).check_parents(
            {ORDERS: orders}
        )
    assert column_values(rejected_rows(validator.verdicts()), "order_id") == unknown_ids
    assert plans and not any(
        "hashpartitioning(order_id" in plan for plan in plans.values()
    )


def test_table_summary_counts_distinct_keys_exactly_without_shuffling_every_key(spark):
    ids = [-(2**63), -1, -1, 0, 63, 64, 2**63 - 1, None]
    cutoffs = [
        date(2024, 1, 1),
        date(2024, 1, 1),
        date(2024, 1, 2),
        date(2024, 2, 1),
        date(2029, 5, 1),
        None,
    ]
    customer_cutoffs = [
        *((1, cutoff) for cutoff in cutoffs),
        (2, cutoffs[0]),
        (None, cutoffs[0]),
    ]
    snapshots = create_small_df(
        spark, customer_cutoffs, f"customer_id bigint, {CUTOFF_COLUMN} date"
    )
    snapshots = snapshots.selectExpr(
        "*", f"{composite_key('customer_id', CUTOFF_COLUMN)} as customer_cutoff_key"
    )
    tables = {
        model.table: (
            snapshots
            if model.layer == "ml"
            else create_small_df(spark, zip(ids), f"{model.key} bigint")
        )
        for model in STORED_MODELS
    }
    for name, row_count in (("core.fct_orders", 8), ("core.fct_order_items", 0)):
        tables[name] = (
            tables[name].limit(row_count).selectExpr("*", "1.25 as post_refund_revenue")
        )

    summary = table_summary(SimpleNamespace(read=tables.get))
    expected = {
        model.name: (8, 5 if model.layer == "ml" else 6, None)
        for model in STORED_MODELS
    }
    expected |= dict(
        ml_prediction_cutoffs=(8, 4, None),
        fct_orders=(8, 6, 10),
        fct_order_items=(0, 0, 0),
    )
    assert {row[0]: row[2:] for row in rows_of(summary)} == expected
    assert not re.search(
        r"Keys \[1\]: \[(order_id|customer_cutoff_key)#", get_query_plan(summary)
    )


def test_features_match_reference_with_more_join_partitions(
    distant_spark, awkward, monkeypatch
):
    input_bytes = sum(
        map(scanned_bytes, Export(distant_spark, awkward.folder).values())
    )
    monkeypatch.setattr(partitions, "_INPUT_BYTES_PER_TASK", input_bytes // 12)
    dataset = Warehouse.of_export(distant_spark, awkward.folder)[
        "ml_customer_training_dataset"
    ]
    orders = features.qualifying_orders_as_of(distant_spark, awkward.folder)
    for name, df in (
        ("ml_customer_training_dataset", dataset),
        ("qualifying_orders_as_of", orders),
    ):
        assert "order_id" in get_widened_shuffle_keys(df)
        assert_same_rows(df, run_reference_sql(name, awkward.folder))


@pytest.mark.parametrize(
    "query",
    [
        ml.feature_ranking_metrics,
        ml.logistic_regression_fit,
        ml.logistic_regression_scores,
        ml.preprocessing_statistics,
        ml.repeat_purchase_lift,
        ml.repeat_purchase_training,
        ml.rolling_cutoff_backtest,
        ml.scaled_features,
        ml.score_current_customers,
    ],
)
def test_training_join_partitions_scale_with_input_size(
    distant_spark, awkward, monkeypatch, query
):
    monkeypatch.setattr(partitions, "_INPUT_BYTES_PER_TASK", 1_000)
    with patch.object(
        ScratchSpace, "table", side_effect=SimulatedCrash
    ) as mock_table, pytest.raises(SimulatedCrash):
        query(distant_spark, awkward.folder)
    for call in mock_table.call_args_list:
        keys = get_widened_shuffle_keys(call.args[0])
        assert keys.count("order_item_id") == 2 and keys.count("order_id") >= 3


def test_running_total_slices_scale_with_input_size(distant_spark, monkeypatch):
    df = materialize(distant_spark.range(3_000).selectExpr("id", "1L as size"))
    monkeypatch.setattr(partitions, "_INPUT_BYTES_PER_TASK", scanned_bytes(df) // 20)
    totals = running_totals(df, [], "id", ["size"])
    assert len(totals.inputFiles()) >= 20 and get_widened_shuffle_keys(totals) == [
        "_slice",
        "_slice",
    ]
    assert rows_of(totals) == [(key, 1, key + 1, 3_000) for key in range(3_000)]


def test_training_aggregation_partitions_scale_with_input_size(
    distant_spark, large_export
):
    with written_plans() as plans:
        training_df = ml.materialize_training_rows(distant_spark, large_export)
    assert min(get_shuffle_partition_counts(*plans.values())) > 8
    assert training_df.sparkSession is distant_spark
    actual = training_df.toArrow()
    expected = run_reference_sql("ml_customer_training_dataset", large_export)
    assert_same_rows(actual, expected.select(training_df.columns).cast(actual.schema))


def test_with_shuffle_partitions_preserves_partial_aggregation_and_caller_session(
    distant_spark,
):
    original_conf = distant_spark.conf.getAll
    counts = distant_spark.range(90).selectExpr("id % 3 as key").groupBy("key").count()
    result = partitions.with_shuffle_partitions(counts, 20)

    assert rows_of(result) == [(0, 30), (1, 30), (2, 30)]
    assert re.search(
        r"hashpartitioning\(key#\w+, 20\).*\n.*partial_count",
        get_query_plan(result, "simple"),
    )
    assert (
        result.sparkSession.conf.get("spark.sql.session.timeZone") == "Pacific/Auckland"
    )
    assert distant_spark.conf.getAll == original_conf
    assert not distant_spark.catalog.listTables("global_temp", "rows_*")


def test_product_join_partitions_scale_with_order_items_size(
    distant_spark, awkward, monkeypatch
):
    input_bytes = scanned_bytes(Export(distant_spark, awkward.folder)[ORDER_ITEMS])
    monkeypatch.setattr(partitions, "_INPUT_BYTES_PER_TASK", input_bytes // 12)
    items = Warehouse.of_export(distant_spark, awkward.folder)["fct_order_items"]
    assert get_widened_shuffle_keys(items) == ["product_id", "product_id"]
    assert_same_rows(items, run_reference_sql("fct_order_items", awkward.folder))


def test_running_total_partitions_stay_balanced_when_offsets_are_broadcast(
    spark, monkeypatch
):
    df = materialize(spark.range(3_000).selectExpr("id", "1L as size"))
    monkeypatch.setattr(partitions, "_INPUT_BYTES_PER_TASK", scanned_bytes(df) // 10)
    totals = running_totals(df, [], "id", ["size"]).selectExpr(
        "*", "spark_partition_id() as task"
    )
    assert "BroadcastHashJoin" in get_query_plan(totals)
    actual = rows_of(totals)
    assert [row[:-1] for row in actual] == [
        (key, 1, key + 1, 3_000) for key in range(3_000)
    ]
    assert max(Counter(row[-1] for row in actual).values()) < 450


def test_evaluation_partitions_scale_with_input_size(distant_spark, monkeypatch):
    columns = (
        "'test' as split",
        "id / 1000 as probability",
        f"int(id >= 500) as {LABEL_COLUMN}",
    )
    scored = materialize(distant_spark.range(1_000).selectExpr(*columns))
    monkeypatch.setattr(
        partitions, "_INPUT_BYTES_PER_TASK", scanned_bytes(scored) // 10
    )
    with written_plans() as plans:
        metrics = evaluate(scored, ["split"])
    assert min(get_shuffle_partition_counts(*plans.values())) > 8
    assert rows_of(metrics, "row_count", "roc_auc", "pr_auc", "tp", "fp") == [
        (1_000, 1, 1, 500, 0)
    ]


@pytest.mark.parametrize(
    "query",
    [
        ml.scaled_features,
        features.ml_customer_features,
        features.ml_customer_training_dataset,
    ],
)
def test_feature_aggregation_partitions_scale_with_input_size(
    distant_spark, large_export, query
):
    with patch.object(
        DataFrameWriter, "parquet", side_effect=SimulatedCrash
    ), written_plans() as plans, pytest.raises(SimulatedCrash):
        query(distant_spark, large_export)
    assert min(get_shuffle_partition_counts(*plans.values())) > 8


@pytest.mark.parametrize(
    "query", [ml.score_current_customers, features.customer_features_for_scoring]
)
def test_scoring_aggregation_partitions_scale_with_input_size(
    distant_spark, large_export, query
):
    with patch.object(
        DataFrameWriter, "parquet", side_effect=SimulatedCrash
    ), written_plans() as plans, pytest.raises(SimulatedCrash):
        query(distant_spark, large_export)
    [plan] = [plan for plan in plans.values() if "scoring_date" in plan]
    assert min(get_shuffle_partition_counts(plan)) > 8
