"""Test jobs without a SQL definition on datasets that are empty or too small to train a model."""

from pathlib import Path

import pytest

from tallyhouse.incremental.queries import fct_orders_batch_replay
from tallyhouse.loading.queries import delta_load_atomic_batches
from tallyhouse.ml import queries as ml
from tallyhouse.ml.split import UnusableDatasetError
from tallyhouse.models.queries import approx_unique_customers
from tallyhouse.plans.queries import end_to_end_run
from tallyhouse.sources.schema import ORDER_ITEMS, ORDERS, PRODUCTS, TABLES
from tests.comparing import rows_of, column_values
from tests.shops import instant
from tests.test_sql_definitions import STREAMING_SQL_DEFINITIONS

QUERIES_WITH_EMPTY_RESULTS = (
    delta_load_atomic_batches,
    fct_orders_batch_replay,
    approx_unique_customers,
    ml.approx_ranking_metrics,
    ml.rolling_cutoff_backtest,
)


@pytest.mark.parametrize(
    "query", QUERIES_WITH_EMPTY_RESULTS, ids=lambda query: query.__name__
)
def test_empty_input_returns_empty_result(spark, shop, query):
    assert query(spark, shop.write()).isEmpty()


@pytest.mark.parametrize(
    "query", STREAMING_SQL_DEFINITIONS, ids=lambda query: query.__name__
)
def test_stream_starts_with_no_input_files(spark, tmp_path, query):
    for name in (
        name for table in TABLES for name in (table.raw_name, table.feed_name)
    ):
        Path(tmp_path, f"{name}.parquet").mkdir()
    assert query(spark, str(tmp_path)).isEmpty()


def test_replay_processes_all_facts_until_watermark_exists(spark, shop):
    shop.deliver(ORDERS, 1, "2024-02-01", batch_no=1)
    shop.deliver(ORDER_ITEMS, 1, "2024-01-01", batch_no=1)
    shop.deliver(PRODUCTS, 1, "2024-01-01", batch_no=5)
    shop.deliver(ORDER_ITEMS, 1, "2024-01-01", batch_no=6, quantity=2)

    assert rows_of(fct_orders_batch_replay(spark, shop.write())) == [
        (1, None, 0, 0, 0, 0),
        (5, None, 1, 1, 10, 0),
        (6, instant("2024-02-01"), 1, 1, 20, 0),
    ]


def test_warehouse_is_built_despite_insufficient_training_data(spark, shop, store):
    shop.open()
    shop.sell(1, "2024-01-05")
    with pytest.raises(UnusableDatasetError, match="empty"):
        end_to_end_run(spark, shop.write(), store.root)

    assert column_values(store.read("marts.mart_daily_sales"), "gross_sales") == [10]
    assert column_values(store.read("reports.tests"), "status") == ["pass"] * 173
