"""Typed views of the source tables with normalized codes. Rows are not filtered or deduplicated."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.functions.text import lower_trim, trim, upper_trim
from tallyhouse.operators.frames import conform_to_schema, with_columns
from tallyhouse.sources.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
    SourceTable,
)

# Whether an order counts as revenue. Pending and cancelled orders stay in the facts only.
IS_SALE = "order_status in ('paid', 'completed')"
# Whether a payment attempt succeeded.
HAS_SUCCEEDED = "payment_status = 'succeeded'"
# When a row last changed. Includes the load time so that late-arriving rows are treated as new changes.
CHANGED_AT = "greatest(updated_at, source_loaded_at)"


def _stage_table(
    raw: DataFrame, table: SourceTable, **normalizers: Callable[[str], str]
) -> DataFrame:
    expressions = {name: normalize(name) for name, normalize in normalizers.items()}
    return with_columns(
        conform_to_schema(raw, table.schema), **expressions
    ).withColumnRenamed("_loaded_at", "source_loaded_at")


def customers(raw: DataFrame) -> DataFrame:
    """Stage customers with trimmed, case-normalized emails and codes."""
    return _stage_table(
        raw,
        CUSTOMERS,
        email=lower_trim,
        country_code=upper_trim,
        acquisition_channel=lower_trim,
    )


def products(raw: DataFrame) -> DataFrame:
    """Stage products with trimmed names and normalized SKUs and categories."""
    return _stage_table(
        raw, PRODUCTS, sku=upper_trim, product_name=trim, category=lower_trim
    )


def orders(raw: DataFrame) -> DataFrame:
    """Stage order headers with normalized codes."""
    return _stage_table(
        raw,
        ORDERS,
        order_status=lower_trim,
        sales_channel=lower_trim,
        currency=upper_trim,
    )


def order_items(raw: DataFrame) -> DataFrame:
    """Stage order lines with their declared types."""
    return _stage_table(raw, ORDER_ITEMS)


def payments(raw: DataFrame) -> DataFrame:
    """Stage payment attempts with normalized methods and statuses."""
    return _stage_table(
        raw, PAYMENTS, payment_method=lower_trim, payment_status=lower_trim
    )


def returns(raw: DataFrame) -> DataFrame:
    """Stage return events with normalized reasons."""
    return _stage_table(raw, RETURNS, return_reason=lower_trim)
