"""Data tests for the export and change feeds in `data_dir`. Reports are written to the store at `output_dir`."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.features.cutoffs import CUTOFF_COLUMN
from tallyhouse.features.snapshots import AUDIT_DATE_COLUMNS
from tallyhouse.incremental.queries import run_incremental_update
from tallyhouse.models.graph import SOURCE_TABLES, STORED_MODELS, Warehouse
from tallyhouse.plans.warehouse import dry_run
from tallyhouse.quality import business, findings
from tallyhouse.quality.suite import TEST_REPORT, checks_for_models
from tallyhouse.quality.tally import run_checks
from tallyhouse.sources.readers import Export, Feeds
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.store import TableStore


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate values in columns that should be unique."""
    return findings.find_duplicate_values(
        Export(spark, data_dir), Feeds(spark, data_dir)
    )


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null values in the change feeds."""
    return findings.find_missing_values(Feeds(spark, data_dir))


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported codes that are not among their column's accepted values."""
    return findings.find_unknown_codes(Export(spark, data_dir))


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported rows whose foreign key has no matching parent row."""
    return findings.find_orphan_rows(Export(spark, data_dir))


def dq_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative quantities and amounts in the export."""
    return findings.find_negative_values(Export(spark, data_dir))


def dq_raw_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change records that violate a check constraint of the source schema."""
    return findings.find_rule_violations(Feeds(spark, data_dir))


def dq_raw_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change records that would violate a primary key, unique or foreign key constraint."""
    return findings.find_key_violations(Export(spark, data_dir), Feeds(spark, data_dir))


def dq_source_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the failure count and status of the 37 source table tests."""
    report = run_checks(
        checks_for_models(*SOURCE_TABLES), Warehouse.of_export(spark, data_dir)
    )
    store = TableStore(spark, output_dir)
    return store.replace(
        "reports.source_tests", report.withColumnRenamed("model", "table_name")
    )


def dq_core_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the failure count and status of the 33 column tests on the dimension and fact tables."""
    checks = checks_for_models(
        *(model.name for model in STORED_MODELS if model.layer == "core")
    )
    report = run_checks(checks, Warehouse.of_export(spark, data_dir))
    return TableStore(spark, output_dir).replace("reports.core_tests", report)


def dq_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the failure count and status of all 173 tests. Only the report is published, not the models."""
    return TableStore(spark, output_dir).replace(
        TEST_REPORT, dry_run(spark, Export(spark, data_dir))
    )


def dq_paid_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid or completed orders whose successful payments do not match their net sales."""
    inputs = ("stg_orders", "stg_order_items", "stg_products", "int_payments_by_order")
    balances = business.order_balances(
        *Warehouse.of_export(spark, data_dir).get(*inputs)
    )
    return business.unreconciled_payments(balances)


def dq_returns_within_purchased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose returned quantity exceeds the purchased quantity."""
    warehouse = Warehouse.of_export(spark, data_dir)
    return business.excess_returns(
        *warehouse.get("int_returns_by_order_item", "stg_order_items")
    )


def dq_order_line_reconcile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return amounts that differ between the incrementally updated order fact and the rebuilt order line fact."""
    order_facts, sources = run_incremental_update(spark, data_dir, output_dir)
    return business.unreconciled_amounts(
        order_facts, Warehouse(sources)["fct_order_items"]
    )


def dq_feature_rates_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature rows with a rate outside the range 0 to 1."""
    return business.impossible_rates(
        Warehouse.of_export(spark, data_dir)["ml_customer_features"]
    )


def dq_no_future_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check features for leakage of post-cutoff data. Write failing rows and return a summary per cutoff."""
    features = Warehouse.of_export(spark, data_dir)["ml_customer_features"]
    audit_df = materialize(
        features.select("customer_id", CUTOFF_COLUMN, *AUDIT_DATE_COLUMNS)
    )
    TableStore(spark, output_dir).replace(
        "failures.future_events", business.future_events(audit_df)
    )
    return business.future_events_by_cutoff(audit_df)


def dq_windows_complete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that every 30-day label window is complete. Write failing rows and return a summary per cutoff."""
    dataset = Warehouse.of_export(spark, data_dir)["ml_customer_training_dataset"]
    audit_df = materialize(
        dataset.select("customer_id", CUTOFF_COLUMN, *business.END_DATES)
    )
    TableStore(spark, output_dir).replace(
        "failures.open_label_periods", business.open_label_periods(audit_df)
    )
    return business.label_periods_by_cutoff(audit_df)
