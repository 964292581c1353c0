"""Compare every query that has an exact expected result with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.features import queries as features
from tallyhouse.incremental import queries as incremental
from tallyhouse.loading import queries as loading
from tallyhouse.ml import queries as ml
from tallyhouse.ml.split import UnusableDatasetError
from tallyhouse.models import queries as models
from tallyhouse.plans import queries as plans
from tallyhouse.quality import queries as quality
from tallyhouse.streaming import queries as streaming
from tests.comparing import assert_same_rows, run_reference_sql
from tests.shops import Shop

QUERIES_REQUIRING_TRAINING_DATA = (
    ml.temporal_split,
    ml.preprocessing_statistics,
    ml.scaled_features,
    ml.dummy_prior,
)
QUERIES_WITH_SAME_NAME_SQL = (
    *(plans.warehouse_incremental_build, plans.warehouse_full_refresh),
    *(
        loading.baseline_load,
        loading.delta_load,
        loading.upsert_orders,
        loading.upsert_customers,
    ),
    loading.source_freshness,
    *(
        models.stg_customers,
        models.stg_products,
        models.stg_orders,
        models.stg_order_items,
        models.stg_payments,
    ),
    *(
        models.stg_returns,
        models.int_returns_by_order_item,
        models.int_payments_by_order,
        models.int_orders_enriched,
    ),
    *(
        models.dim_customers,
        models.dim_products,
        models.fct_order_items,
        models.fct_orders,
    ),
    *(
        models.mart_daily_sales,
        models.mart_customer_360,
        models.category_monthly_margin,
    ),
    *(
        models.acquisition_channel_value,
        models.product_return_rates,
        models.payment_retry_outcomes,
    ),
    models.customer_cohort_retention,
    *(
        incremental.order_change_watermark,
        incremental.incremental_candidates,
        incremental.fct_orders_incremental,
    ),
    *(
        incremental.incremental_drift_audit,
        incremental.lookback_coverage,
        incremental.late_event_effects,
    ),
    incremental.daily_sales_restatement,
    *(
        quality.dq_unique,
        quality.dq_not_null,
        quality.dq_accepted_values,
        quality.dq_relationships,
    ),
    *(
        quality.dq_non_negative,
        quality.dq_raw_checks,
        quality.dq_raw_keys,
        quality.dq_source_report,
    ),
    *(
        quality.dq_core_report,
        quality.dq_paid_reconcile,
        quality.dq_returns_within_purchased,
    ),
    *(
        quality.dq_order_line_reconcile,
        quality.dq_feature_rates_valid,
        quality.dq_no_future_events,
    ),
    quality.dq_windows_complete,
    *(
        features.ml_prediction_cutoffs,
        features.ml_customer_features,
        features.ml_customer_training_dataset,
    ),
    *(
        features.qualifying_orders_as_of,
        features.returns_by_item_as_of,
        features.payment_success_rate_90d,
    ),
    *(
        features.repeat_purchase_labels,
        features.customer_features_for_scoring,
        features.refund_leakage_by_cutoff,
    ),
    features.training_dataset_refresh,
    *(
        ml.dataset_summary,
        ml.feature_ranking_metrics,
        ml.threshold_metrics_by_cutoff,
        ml.precision_recall_curve,
    ),
    *QUERIES_REQUIRING_TRAINING_DATA,
)
STREAMING_SQL_DEFINITIONS = {
    streaming.stream_upsert_order_items: "current_order_items",
    streaming.stream_load_validation: "payment_arrivals",
    streaming.stream_payments_by_order: "current_payments_by_order",
    streaming.stream_returns_by_order_item: "int_returns_by_order_item",
    streaming.stream_fct_orders: "fct_orders_after_feeds",
    streaming.stream_daily_sales: "mart_daily_sales",
    streaming.stream_order_payment_match: "order_payment_matches",
    streaming.stream_customer_activity: "current_customer_activity",
}
SQL_DEFINITIONS = {query: query.__name__ for query in QUERIES_WITH_SAME_NAME_SQL}
SQL_DEFINITIONS |= {
    models.int_order_item_financials: "fct_order_items"
} | STREAMING_SQL_DEFINITIONS


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark, distant_spark, sample_dir, awkward, tmp_path_factory):
    """Yield the dataset name, its directory and a future for each selected query.

    Queries run concurrently because small Spark jobs spend most of their time waiting.
    """
    session, data_dir = {
        "sample": (spark, sample_dir),
        "awkward": (distant_spark, awkward.folder),
        "empty": (spark, Shop(tmp_path_factory.mktemp("empty")).write()),
    }[request.param]
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    selected_queries = [
        case["query"] for case in cases if case["runs"] == request.param
    ]
    pool = ThreadPoolExecutor(6)
    futures = {
        query: pool.submit(lambda fn: fn(session, data_dir).toArrow(), query)
        for query in selected_queries
    }
    yield request.param, data_dir, futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_DEFINITIONS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(runs, query):
    dataset_name, data_dir, futures = runs
    if dataset_name == "empty" and query in QUERIES_REQUIRING_TRAINING_DATA:
        with pytest.raises(UnusableDatasetError, match="empty"):
            futures[query].result()
        return
    expected = run_reference_sql(SQL_DEFINITIONS[query], data_dir)
    assert (
        expected.num_rows or dataset_name != "awkward"
    ), "the awkward shop must give every query something to find"
    assert_same_rows(futures[query].result(), expected)
