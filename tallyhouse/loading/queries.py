"""Entry points for the load jobs. `data_dir` contains the export and feeds; `output_dir` is the table store."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.loading.baseline import load_baseline
from tallyhouse.loading.batches import load_batches
from tallyhouse.loading.delta import load_deltas, upsert_feed
from tallyhouse.loading.freshness import FRESHNESS_REPORT, freshness, estimate_load_lag
from tallyhouse.loading.quarantine import rejection_counts
from tallyhouse.sources.readers import Export, Feeds
from tallyhouse.sources.schema import CUSTOMERS, ORDERS, SourceTable
from tallyhouse.sources.stored import bootstrap_raw_tables, raw_table_name
from tallyhouse.storage.store import TableStore

# A fixed default keeps the report reproducible. The CLI passes the current time.
FRESHNESS_AS_OF = datetime(2025, 12, 29, 12, tzinfo=UTC)


def baseline_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the six stored source tables with the export's valid rows and return the row counts."""
    with TableStore(spark, output_dir).transaction() as transaction:
        return load_baseline(transaction, Export(spark, data_dir))


def delta_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid deliveries from all feeds on top of the export and return a change summary per table."""
    with TableStore(spark, output_dir).transaction() as transaction:
        bootstrap_raw_tables(transaction, Export(spark, data_dir))
        return load_deltas(transaction, Feeds(spark, data_dir))


def delta_load_atomic_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feeds on top of the export in atomic batches and return each batch's outcome."""
    store = TableStore(spark, output_dir)
    with store.transaction() as transaction:
        bootstrap_raw_tables(transaction, Export(spark, data_dir))
    return load_batches(store, Feeds(spark, data_dir))


def quarantine_reasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the export followed by its feeds, and count the rejected rows per input and reason."""
    with TableStore(spark, output_dir).transaction() as transaction:
        load_baseline(transaction, Export(spark, data_dir))
        load_deltas(transaction, Feeds(spark, data_dir))
        return transaction.replace(
            "reports.quarantine_reasons", rejection_counts(transaction)
        )


def _upsert_single_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: SourceTable
) -> DataFrame:
    with TableStore(spark, output_dir).transaction() as transaction:
        bootstrap_raw_tables(transaction, Export(spark, data_dir), [table])
        upsert_feed(
            transaction, table, Feeds(spark, data_dir)[table], check_parents=False
        )
        return transaction.read(raw_table_name(table))


def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the order feed without checking the customer foreign key, and return the full orders table."""
    return _upsert_single_table(spark, data_dir, output_dir, ORDERS)


def upsert_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the customer feed, rejecting rows that use another customer's email, and return the full table."""
    return _upsert_single_table(spark, data_dir, output_dir, CUSTOMERS)


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = FRESHNESS_AS_OF,
) -> DataFrame:
    """Write and return the freshness report for the source tables."""
    return TableStore(spark, output_dir).replace(
        FRESHNESS_REPORT, freshness(Export(spark, data_dir), as_of)
    )


def approx_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate load lag per table, for tuning the freshness thresholds and the lookback window."""
    return estimate_load_lag(Export(spark, data_dir))
