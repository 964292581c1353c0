"""Entry points that compute individual models and reports from the export in `data_dir`.

Dimensions, facts and marts overwrite their table in the store at `output_dir` and return its rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import core, marts, reports
from tallyhouse.models.graph import MODELS, Warehouse
from tallyhouse.quality.suite import checks_for_models
from tallyhouse.quality.tally import run_checks
from tallyhouse.storage.store import TableStore

# Default reference date for recency, fixed so that results are reproducible. The CLI
# passes the current date.
REPORTING_DATE = date(2026, 1, 5)


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with trimmed, case-normalized emails and codes."""
    return Warehouse.of_export(spark, data_dir)["stg_customers"]


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with trimmed names and normalized SKUs and categories."""
    return Warehouse.of_export(spark, data_dir)["stg_products"]


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order headers with normalized codes."""
    return Warehouse.of_export(spark, data_dir)["stg_orders"]


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines cast to their declared types."""
    return Warehouse.of_export(spark, data_dir)["stg_order_items"]


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment attempts with normalized methods and statuses."""
    return Warehouse.of_export(spark, data_dir)["stg_payments"]


def stg_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product return events with normalized reasons."""
    return Warehouse.of_export(spark, data_dir)["stg_returns"]


def int_returns_by_order_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returned units and refunds per order line."""
    return Warehouse.of_export(spark, data_dir)["int_returns_by_order_item"]


def int_payments_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment attempts, paid amount and latest payment status per order."""
    return Warehouse.of_export(spark, data_dir)["int_payments_by_order"]


def int_order_item_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, returns, cost and margin per order line, without materializing the result."""
    return Warehouse.of_export(spark, data_dir)["int_order_item_financials"]


def int_orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with line totals, payment activity, and both header-level and combined change timestamps."""
    return Warehouse.of_export(spark, data_dir)["int_orders_enriched"]


def write_model(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    """Overwrite one model's table without materializing its upstream models."""
    return TableStore(spark, output_dir).replace(
        MODELS[name].table, Warehouse.of_export(spark, data_dir)[name]
    )


def _write_tested_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    with TableStore(spark, output_dir).transaction() as transaction:
        df = transaction.replace(
            MODELS[name].table, Warehouse.of_export(spark, data_dir)[name]
        )
        transaction.replace(
            f"reports.{name}_tests", run_checks(checks_for_models(name), {name: df})
        )
    return df


def dim_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the customer dimension along with a data quality report on its keys and emails."""
    return _write_tested_dimension(spark, data_dir, output_dir, "dim_customers")


def dim_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product dimension along with a data quality report on duplicate keys and negative prices."""
    return _write_tested_dimension(spark, data_dir, output_dir, "dim_products")


def fct_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order line fact table."""
    return write_model(spark, data_dir, output_dir, "fct_order_items")


def fct_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order fact table as a full refresh."""
    return write_model(spark, data_dir, output_dir, "fct_orders")


def mart_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sales, refunds and margin per day and channel."""
    df = marts.daily_sales(_order_totals(Warehouse.of_export(spark, data_dir)))
    return TableStore(spark, output_dir).replace(MODELS["mart_daily_sales"].table, df)


def mart_customer_360(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Write one current profile per customer, with recency relative to `as_of`."""
    inputs = Warehouse.of_export(spark, data_dir).get(
        "dim_customers", "stg_orders", "fct_order_items"
    )
    df = marts.customer_360_from_lines(*inputs, as_of)
    return TableStore(spark, output_dir).replace(MODELS["mart_customer_360"].table, df)


def category_monthly_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and margin per month and product category."""
    inputs = (
        "stg_orders",
        "stg_order_items",
        "stg_products",
        "int_returns_by_order_item",
    )
    return reports.category_monthly_margin(
        *Warehouse.of_export(spark, data_dir).get(*inputs)
    )


def acquisition_channel_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyers, repeat buyers and revenue per country and acquisition channel."""
    warehouse = Warehouse.of_export(spark, data_dir)
    return reports.acquisition_channel_value(
        warehouse["dim_customers"], _order_totals(warehouse)
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each first-purchase cohort."""
    return reports.cohort_retention(_order_totals(Warehouse.of_export(spark, data_dir)))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's unit return rate, refunds and top return reason."""
    warehouse = Warehouse.of_export(spark, data_dir)
    return reports.product_return_rates(
        *warehouse.get("dim_products", "stg_orders", "stg_order_items", "stg_returns")
    )


def payment_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-attempt failures and retry recovery rates per payment method."""
    return reports.payment_retry_outcomes(stg_payments(spark, data_dir))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month, by channel and across all channels."""
    warehouse = Warehouse.of_export(spark, data_dir)
    return reports.approximate_monthly_buyers(
        *warehouse.get("stg_orders", "stg_order_items", "stg_products")
    )


def _order_totals(warehouse: Warehouse) -> DataFrame:
    """Return the order fact without its payment columns, which no mart or report needs."""
    return core.orders_with_totals(*warehouse.get("stg_orders", "fct_order_items"))
