"""The warehouse's 173 tests. Keys, foreign keys and accepted values come from the source schema and model graph."""

from collections.abc import Iterator
from fnmatch import fnmatchcase

from tallyhouse.features.cutoffs import CUTOFF_COLUMN
from tallyhouse.features.labels import LABEL_COLUMN
from tallyhouse.features.snapshots import FEATURES
from tallyhouse.models.graph import MODELS
from tallyhouse.quality import business
from tallyhouse.quality.checks import (
    Check,
    accepted_values,
    business_rule,
    non_negative,
    not_null,
    relationships,
    unique,
)
from tallyhouse.sources.schema import PAYMENT_STATUSES, SALES_CHANNELS, TABLES

TEST_REPORT = "reports.tests"

# Revenue after refunds and margin are excluded because they can legitimately be negative.
_FACT_AMOUNTS = (
    "gross_amount",
    "discount_amount",
    "net_sales",
    "refund_amount",
    "cost",
)
_MART_AMOUNTS = ("gross_sales", "discounts", "refunds")

# Columns that must not be null, in addition to primary and foreign keys.
_REQUIRED_COLUMNS = {
    "stg_customers": ("email",),
    "int_order_item_financials": ("order_id", "product_id"),
    "int_orders_enriched": ("customer_id", "source_updated_at"),
    "dim_customers": ("email",),
    "fct_orders": ("source_updated_at",),
    "mart_daily_sales": ("order_date", "sales_channel"),
    "ml_prediction_cutoffs": ("observation_end_date",),
    "ml_customer_features": (CUTOFF_COLUMN,),
    "ml_customer_training_dataset": ("customer_id", CUTOFF_COLUMN, LABEL_COLUMN),
}

# Columns that must not be negative.
_NON_NEGATIVE_COLUMNS = {
    "raw_order_items": ("quantity", "unit_price", "discount_amount"),
    "raw_payments": ("amount",),
    "raw_returns": ("return_quantity", "refund_amount"),
    "stg_products": ("list_price", "unit_cost"),
    "int_payments_by_order": (
        "payment_attempt_count",
        "successful_payment_count",
        "successful_paid_amount",
    ),
    "int_returns_by_order_item": (
        "returned_quantity",
        "refund_amount",
        "return_event_count",
    ),
    "int_order_item_financials": _FACT_AMOUNTS,
    "dim_products": ("list_price", "unit_cost"),
    "fct_order_items": ("quantity", "returned_quantity", *_FACT_AMOUNTS),
    "fct_orders": (*_FACT_AMOUNTS, "successful_paid_amount"),
    "mart_daily_sales": ("order_count", *_MART_AMOUNTS),
    "mart_customer_360": (
        "total_orders",
        "total_units",
        "returned_quantity",
        *_MART_AMOUNTS,
    ),
    "ml_customer_features": FEATURES,
}


def _key(model: str, column: str) -> tuple[Check, ...]:
    return unique(model, column), not_null(model, column)


def _foreign_key_checks(model: str, column: str, parent: str) -> tuple[Check, ...]:
    return not_null(model, column), relationships(model, column, parent)


def _schema_checks() -> Iterator[Check]:
    for table in TABLES:
        yield from _key(table.raw_name, table.key)
        yield from (
            accepted_values(table.raw_name, column, codes)
            for column, codes in table.codes.items()
        )
        for parent in table.parents:
            yield from _foreign_key_checks(table.raw_name, parent.key, parent.raw_name)
            yield from _foreign_key_checks(
                f"stg_{table.name}", parent.key, f"stg_{parent.name}"
            )

    for model in MODELS.values():
        yield from _key(model.name, model.key)
    yield from _key("dim_products", "sku")
    yield from _foreign_key_checks("fct_order_items", "order_id", "fct_orders")
    yield from _foreign_key_checks("fct_order_items", "product_id", "dim_products")
    yield from _foreign_key_checks("fct_orders", "customer_id", "dim_customers")
    yield from _foreign_key_checks(
        "ml_customer_features", "customer_id", "dim_customers"
    )
    yield accepted_values(
        "int_payments_by_order", "latest_payment_status", PAYMENT_STATUSES
    )
    yield accepted_values("mart_daily_sales", "sales_channel", SALES_CHANNELS)
    yield accepted_values("ml_customer_training_dataset", LABEL_COLUMN, (0, 1))

    for make_check, columns_by_model in (
        (not_null, _REQUIRED_COLUMNS),
        (non_negative, _NON_NEGATIVE_COLUMNS),
    ):
        yield from (
            make_check(model, column)
            for model, columns in columns_by_model.items()
            for column in columns
        )


_BUSINESS_RULES = (
    business_rule(
        "payments_match_net_sales",
        business.unreconciled_payments,
        "int_orders_enriched",
    ),
    business_rule(
        "returns_within_purchased",
        business.excess_returns,
        "int_returns_by_order_item",
        "stg_order_items",
    ),
    business_rule(
        "amounts_match_lines",
        business.unreconciled_orders,
        "fct_orders",
        "fct_order_items",
    ),
    business_rule(
        "rates_within_range", business.impossible_rates, "ml_customer_features"
    ),
    business_rule("no_future_events", business.future_events, "ml_customer_features"),
    business_rule(
        "label_periods_complete",
        business.open_label_periods,
        "ml_customer_training_dataset",
    ),
)

CHECKS = (*_schema_checks(), *_BUSINESS_RULES)


def checks_for_models(*models: str) -> list[Check]:
    """Return the column tests for the given source tables or models."""
    return [check for check in CHECKS if check.model in models and check.column]


def checks_matching(*patterns: str) -> list[Check]:
    """Return the tests whose `model.column.test` name matches any of the glob patterns."""
    return [
        check
        for check in CHECKS
        if any(fnmatchcase(check.name, pattern) for pattern in patterns)
    ]
