"""Entry points for the streaming jobs.

Each function processes the files currently in `data_dir` and returns the target table. Calling it again with
the same `output_dir` resumes from the checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.store import TableStore
from tallyhouse.streaming.jobs import JOBS


def stream_upsert_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert order lines from their change feed, quarantining invalid records."""
    return (
        JOBS["order-items"]
        .run(TableStore(spark, output_dir), data_dir)
        .drop("load_seq")
    )


def stream_payments_by_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each order's payment summary as attempts arrive, settle or are reassigned to another order."""
    return JOBS["payments-by-order"].run(TableStore(spark, output_dir), data_dir)


def stream_customer_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each buyer's order count and first and latest order dates as order statuses change."""
    return JOBS["customer-activity"].run(TableStore(spark, output_dir), data_dir)


def stream_fct_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the order fact table from five change feeds, with the same result as a full refresh."""
    return JOBS["order-facts"].run(TableStore(spark, output_dir), data_dir)


def stream_load_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the incoming payment feed and return record counts and total amounts per batch and outcome."""
    return JOBS["payment-arrivals"].run(TableStore(spark, output_dir), data_dir)


def stream_returns_by_order_item(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update return totals per order line as return events arrive."""
    return JOBS["return-totals"].run(TableStore(spark, output_dir), data_dir)


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily sales per channel as orders arrive, including arbitrarily late ones."""
    return JOBS["daily-sales"].run(TableStore(spark, output_dir), data_dir)


def stream_order_payment_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the order and payment streams to find the date from which each order counts as paid."""
    return JOBS["payment-matches"].run(TableStore(spark, output_dir), data_dir)
