"""The source schema: columns, keys, check constraints and freshness thresholds of the six tables.

Readers, loaders and data tests are all driven by these definitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyhouse.functions.text import is_in

ID = LongType()
COUNT = IntegerType()
TEXT = StringType()
MONEY = DecimalType(12, 2)
INSTANT = TimestampType()

# Accepted values for the codes sent by the source systems.
COUNTRIES = ("DE", "AT", "CH", "NL", "FR")
ACQUISITION_CHANNELS = ("organic", "paid_search", "referral", "affiliate")
CATEGORIES = ("electronics", "home", "sports", "books", "beauty")
ORDER_STATUSES = ("pending", "paid", "completed", "cancelled")
SALES_CHANNELS = ("web", "mobile", "marketplace")
CURRENCIES = ("EUR",)
PAYMENT_METHODS = ("card", "paypal", "bank_transfer")
PAYMENT_STATUSES = ("pending", "succeeded", "failed")
RETURN_REASONS = ("damaged", "unwanted", "wrong_item", "defective", "late_delivery")

# Every table ends with the audit columns. Change feeds also append `batch_no` and `load_seq`.
AUDIT_FIELDS = (StructField("updated_at", INSTANT), StructField("_loaded_at", INSTANT))
BATCH_NO = StructField("batch_no", COUNT)
LOAD_SEQ = StructField("load_seq", ID)


class Rule(NamedTuple):
    """A row-level check constraint as a SQL expression. A null input evaluates to null, which is not a violation."""

    name: str
    column: str
    holds: str


def code_list_rule(column: str, codes: tuple[str, ...]) -> Rule:
    return Rule("code_list", column, is_in(column, codes))


def positive_rule(column: str) -> Rule:
    return Rule("positive", column, f"{column} > 0")


def non_negative(column: str) -> Rule:
    return Rule("non_negative", column, f"{column} >= 0")


def upper_limit_rule(column: str, limit: str) -> Rule:
    return Rule("upper_limit", column, f"{column} <= {limit}")


class FreshnessPolicy(NamedTuple):
    """Warning and failure thresholds for the age of a table's latest load."""

    warn_after: timedelta
    fail_after: timedelta


MASTER_DATA_FRESHNESS = FreshnessPolicy(
    warn_after=timedelta(days=7), fail_after=timedelta(days=14)
)
TRANSACTION_FRESHNESS = FreshnessPolicy(
    warn_after=timedelta(hours=12), fail_after=timedelta(hours=24)
)

# Lookback window for late-arriving changes in incremental runs. Older changes are only picked up
# by a full refresh.
LOOKBACK = timedelta(days=3)


@dataclass(frozen=True, eq=False, repr=False)
class SourceTable:
    """A source table definition. The first column is the primary key; foreign keys share the parent key's name."""

    name: str
    own_columns: Mapping[str, DataType]
    freshness: FreshnessPolicy
    codes: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    ranges: tuple[Rule, ...] = ()
    unique: str | None = None
    parents: tuple[SourceTable, ...] = ()

    def __repr__(self) -> str:
        return self.name

    @property
    def key(self) -> str:
        return next(iter(self.own_columns))

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                *(StructField(*column) for column in self.own_columns.items()),
                *AUDIT_FIELDS,
            ]
        )

    @property
    def feed_schema(self) -> StructType:
        return StructType([*self.schema, BATCH_NO, LOAD_SEQ])

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def rules(self) -> tuple[Rule, ...]:
        return (
            *(code_list_rule(column, codes) for column, codes in self.codes.items()),
            *self.ranges,
        )

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def feed_name(self) -> str:
        return f"delta_{self.name}"


CUSTOMERS = SourceTable(
    "customers",
    dict(
        customer_id=ID,
        email=TEXT,
        country_code=TEXT,
        acquisition_channel=TEXT,
        created_at=INSTANT,
    ),
    MASTER_DATA_FRESHNESS,
    codes=dict(country_code=COUNTRIES, acquisition_channel=ACQUISITION_CHANNELS),
    unique="email",
)
PRODUCTS = SourceTable(
    "products",
    dict(
        product_id=ID,
        sku=TEXT,
        product_name=TEXT,
        category=TEXT,
        list_price=MONEY,
        unit_cost=MONEY,
        is_active=BooleanType(),
        created_at=INSTANT,
    ),
    MASTER_DATA_FRESHNESS,
    codes=dict(category=CATEGORIES),
    ranges=(
        non_negative("list_price"),
        non_negative("unit_cost"),
        upper_limit_rule("unit_cost", "list_price"),
    ),
    unique="sku",
)
ORDERS = SourceTable(
    "orders",
    dict(
        order_id=ID,
        customer_id=ID,
        order_status=TEXT,
        sales_channel=TEXT,
        currency=TEXT,
        ordered_at=INSTANT,
    ),
    TRANSACTION_FRESHNESS,
    codes=dict(
        order_status=ORDER_STATUSES, sales_channel=SALES_CHANNELS, currency=CURRENCIES
    ),
    parents=(CUSTOMERS,),
)
ORDER_ITEMS = SourceTable(
    "order_items",
    dict(
        order_item_id=ID,
        order_id=ID,
        product_id=ID,
        quantity=COUNT,
        unit_price=MONEY,
        discount_amount=MONEY,
        created_at=INSTANT,
    ),
    TRANSACTION_FRESHNESS,
    ranges=(
        positive_rule("quantity"),
        non_negative("unit_price"),
        non_negative("discount_amount"),
        upper_limit_rule("discount_amount", "quantity * unit_price"),
    ),
    parents=(PRODUCTS, ORDERS),
)
PAYMENTS = SourceTable(
    "payments",
    dict(
        payment_id=ID,
        order_id=ID,
        payment_method=TEXT,
        payment_status=TEXT,
        amount=MONEY,
        attempted_at=INSTANT,
    ),
    TRANSACTION_FRESHNESS,
    codes=dict(payment_method=PAYMENT_METHODS, payment_status=PAYMENT_STATUSES),
    ranges=(non_negative("amount"),),
    parents=(ORDERS,),
)
RETURNS = SourceTable(
    "returns",
    dict(
        return_id=ID,
        order_item_id=ID,
        return_quantity=COUNT,
        refund_amount=MONEY,
        return_reason=TEXT,
        returned_at=INSTANT,
    ),
    TRANSACTION_FRESHNESS,
    codes=dict(return_reason=RETURN_REASONS),
    ranges=(positive_rule("return_quantity"), non_negative("refund_amount")),
    parents=(ORDER_ITEMS,),
)

# Groups are in dependency order, parents first. Tables within a group can be loaded concurrently.
LOAD_ORDER = ((CUSTOMERS, PRODUCTS), (ORDERS,), (ORDER_ITEMS, PAYMENTS), (RETURNS,))
TABLES = tuple(table for group in LOAD_ORDER for table in group)

# A snapshot of the source data: one DataFrame per source table, regardless of where it was read from.
Sources = Mapping[SourceTable, DataFrame]
