"""Test job idempotency and reruns against an existing store."""

from pathlib import Path
from unittest.mock import patch

import pytest

from tallyhouse.features.queries import training_dataset_refresh
from tallyhouse.incremental.queries import (
    fct_orders_batch_replay,
    fct_orders_incremental,
)
from tallyhouse.loading import queries as loading
from tallyhouse.loading.batches import ReopenedBatchError
from tallyhouse.ml.queries import repeat_purchase_training
from tallyhouse.plans.queries import warehouse_full_refresh
from tallyhouse.sources.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, RETURNS
from tallyhouse.storage.files import Location
from tallyhouse.storage.scratch import get_shared_folder
from tallyhouse.streaming.queries import stream_upsert_order_items
from tests.comparing import rows_of, column_values
from tests.failures import SimulatedCrash
from tests.shops import Shop


def test_rejected_record_stays_quarantined_after_email_conflict_is_resolved(
    spark, shop, store
):
    shop.add(CUSTOMERS, 1, email="x")
    shop.deliver(CUSTOMERS, 1, email="y")
    shop.deliver(CUSTOMERS, 2, email="x")

    for _ in range(2):
        assert rows_of(
            loading.upsert_customers(spark, shop.write(), store.root),
            "customer_id",
            "email",
        ) == [(1, "y")]
        assert column_values(
            store.read("quarantine.delta_customers"), "customer_id"
        ) == [2]

    shop.deliver(CUSTOMERS, 2, email="x")
    assert column_values(
        loading.upsert_customers(spark, shop.write(), store.root), "email"
    ) == ["x", "y"]


def test_delta_load_is_idempotent_and_preserves_validation_results_as_feed_grows(
    spark, shop, store
):
    shop.open()
    shop.deliver(CUSTOMERS, 1, country_code="AT")
    shop.deliver(CUSTOMERS, 2)
    shop.deliver(ORDERS, 1, customer_id=3)
    first_report = rows_of(loading.delta_load(spark, shop.write(), store.root))
    assert first_report[0][:6] == ("customers", 2, 0, 1, 1, 2)
    assert rows_of(loading.delta_load(spark, shop.folder, store.root)) == first_report

    shop.deliver(CUSTOMERS, 3)
    shop.deliver(CUSTOMERS, 1, country_code="NL", load_seq=0)
    loading.delta_load(spark, shop.write(), store.root)
    assert rows_of(store.read("raw.customers"), "customer_id", "country_code") == [
        (1, "AT"),
        (2, "DE"),
        (3, "DE"),
    ]
    assert store.read("raw.orders").isEmpty()
    assert column_values(store.read("quarantine.delta_orders"), "order_id") == [1]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loading.delta_load, "raw.order_items"),
        (stream_upsert_order_items, "current.order_items"),
    ],
)
def test_stored_tables_do_not_depend_on_export_files(spark, shop, store, job, table):
    shop.open()
    shop.sell(1, "2024-01-05")
    shop.deliver(ORDER_ITEMS, 2)
    job(spark, shop.write(), store.root)

    shop.add(ORDER_ITEMS, 3)
    shop.write()
    assert column_values(store.read(table), "order_item_id") == [1, 2]
    assert not any(
        "raw_order_items.parquet" in file for file in store.read(table).inputFiles()
    )


def test_new_baseline_clears_previous_rejections(spark, shop, store, tmp_path):
    shop.deliver(CUSTOMERS, 1, country_code="XX")
    assert loading.quarantine_reasons(spark, shop.write(), store.root).count() == 1

    valid_shop = Shop(tmp_path / "clean")
    valid_shop.deliver(CUSTOMERS, 1)
    assert loading.quarantine_reasons(spark, valid_shop.write(), store.root).isEmpty()
    assert column_values(store.read("raw.customers"), "customer_id") == [1]


@pytest.mark.parametrize(
    "job", [loading.delta_load_atomic_batches, fct_orders_batch_replay]
)
def test_late_record_in_completed_batch_raises(spark, shop, store, job):
    shop.deliver(PRODUCTS, 1, batch_no=1)
    job(spark, shop.write(), store.root)

    shop.deliver(PRODUCTS, 2, batch_no=1)
    with pytest.raises(
        ReopenedBatchError, match="Batch 1 was finished with 1 deliveries and now has 2"
    ):
        job(spark, shop.write(), store.root)


def test_dataset_refresh_compares_against_export_by_default(spark, shop, store):
    shop.open()
    for month in range(1, 7):
        shop.sell(month, f"2024-{month:02}-02")
    shop.deliver(RETURNS, 1, "2024-04-10", order_item_id=1)

    for _ in range(2):
        assert column_values(
            training_dataset_refresh(spark, shop.write(), store.root),
            "features_changed",
        ) == [0, 1]
    stored_diff = training_dataset_refresh(
        spark, shop.folder, store.root, against_stored=True
    )
    assert column_values(stored_diff, "features_changed") == [0, 0]


def test_failed_model_publish_preserves_previous_metrics(
    spark, sample_dir, store, tmp_path
):
    metrics_path = tmp_path / "store" / "metrics.json"
    metrics_path.parent.mkdir()
    metrics_path.write_text("of the earlier model")
    with patch.object(
        Location, "create_text", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        repeat_purchase_training(spark, sample_dir, store.root)
    assert metrics_path.read_text() == "of the earlier model"


@pytest.mark.parametrize(
    "job",
    [
        loading.quarantine_reasons,
        warehouse_full_refresh,
        fct_orders_incremental,
        repeat_purchase_training,
    ],
)
def test_job_cleans_up_scratch_tables_after_publishing(
    distant_spark, sample_dir, store, job
):
    def list_scratch_dirs() -> set[Path]:
        return set(Path(get_shared_folder(distant_spark)).glob("temporary-*"))

    dirs_before = list_scratch_dirs()
    result = job(distant_spark, sample_dir, store.root)
    assert list_scratch_dirs() == dirs_before and not result.isEmpty()
