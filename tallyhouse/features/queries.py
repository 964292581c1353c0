"""Cutoffs, features, labels and their audits, computed from the export in `data_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.features import audits, history, labels, snapshots
from tallyhouse.features.cutoffs import CutoffSchedule
from tallyhouse.models.graph import MODELS, ORDER_HISTORY, TRAINING_DATASET, Warehouse
from tallyhouse.models.queries import write_model
from tallyhouse.operators.partitions import with_shuffle_partitions
from tallyhouse.session import run_concurrently
from tallyhouse.sources.changes import apply_changes, stage_changes
from tallyhouse.sources.readers import Export, Feeds
from tallyhouse.sources.schema import TABLES
from tallyhouse.storage.scratch import ScratchSpace, materialize
from tallyhouse.storage.store import TableStore

SCORING_FEATURES_TABLE = "ml.customer_features_for_scoring"


def ml_prediction_cutoffs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly cutoffs that have 90 days of history and a fully observed 30-day label window."""
    return write_model(spark, data_dir, output_dir, "ml_prediction_cutoffs")


def _write_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None, model_name: str
) -> DataFrame:
    warehouse = Warehouse.of_export(spark, data_dir)
    df = with_shuffle_partitions(warehouse[model_name], warehouse.history_tasks())
    return TableStore(spark, output_dir).replace(MODELS[model_name].table, df)


def ml_customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the features and audit dates per customer and monthly cutoff."""
    return _write_snapshots(spark, data_dir, output_dir, "ml_customer_features")


def ml_customer_training_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the features with the 30-day repeat-purchase label."""
    return _write_snapshots(spark, data_dir, output_dir, TRAINING_DATASET)


def get_current_features(
    warehouse: Warehouse, scoring_date: date | None = None
) -> DataFrame:
    """Return each buyer's features as of `scoring_date` (default: the latest order date)."""
    return snapshots.build_scoring_features(
        *warehouse.get("dim_customers", *ORDER_HISTORY), scoring_date
    )


def customer_features_for_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scoring_date: date | None = None,
) -> DataFrame:
    """Write the features used for model scoring."""
    warehouse = Warehouse.of_export(spark, data_dir)
    features = with_shuffle_partitions(
        get_current_features(warehouse, scoring_date), warehouse.history_tasks()
    )
    return TableStore(spark, output_dir).replace(SCORING_FEATURES_TABLE, features)


def _load_monthly_inputs(
    spark: SparkSession, data_dir: str, *model_names: str
) -> tuple[CutoffSchedule, *tuple[DataFrame, ...]]:
    warehouse = Warehouse.of_export(spark, data_dir)
    return CutoffSchedule.monthly(warehouse["ml_prediction_cutoffs"]), *warehouse.get(
        *model_names
    )


def qualifying_orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units and revenue per paid order as of each monthly cutoff."""
    schedule, *inputs = _load_monthly_inputs(spark, data_dir, *ORDER_HISTORY)
    return history.qualifying_orders_as_of(
        schedule, history.build_order_entries(schedule, *inputs)
    )


def returns_by_item_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative returns per order line as of each monthly cutoff."""
    return history.returns_by_item_as_of(
        *_load_monthly_inputs(spark, data_dir, "stg_returns")
    )


def payment_success_rate_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's trailing 90-day payment success rate as of each monthly cutoff."""
    return history.compute_payment_success_rates(
        *_load_monthly_inputs(spark, data_dir, "stg_orders", "stg_payments")
    )


def repeat_purchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who placed and paid for an order in the 30 days after each monthly cutoff."""
    return labels.find_repeat_purchases(
        *_load_monthly_inputs(spark, data_dir, "stg_orders", "stg_payments")
    )


def refund_leakage_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much future refunds would distort each cutoff's revenue if features used current-state facts."""
    schedule, *inputs = _load_monthly_inputs(spark, data_dir, *ORDER_HISTORY)
    return audits.audit_refund_leakage(
        schedule, history.build_order_entries(schedule, *inputs)
    )


def training_dataset_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    against_stored: bool = False,
) -> DataFrame:
    """Rebuild the training table with the change feeds applied and report the differences per cutoff.

    The baseline is the stored table if `against_stored` is set, otherwise the dataset built from the export alone.
    """
    export = Export(spark, data_dir)
    table = MODELS[TRAINING_DATASET].table
    store = TableStore(spark, output_dir)
    stored_dataset = store.read(table) if against_stored else None

    def get_baseline() -> DataFrame:
        return (
            stored_dataset
            if against_stored
            else materialize(Warehouse(export)[TRAINING_DATASET])
        )

    def rebuild() -> DataFrame:
        with ScratchSpace(spark) as scratch:
            sources = apply_changes(
                export, stage_changes(spark, Feeds(spark, data_dir), TABLES, scratch)
            )
            return store.replace(table, Warehouse(sources)[TRAINING_DATASET])

    return audits.diff_training_datasets(
        *run_concurrently(spark, get_baseline, rebuild)
    )
