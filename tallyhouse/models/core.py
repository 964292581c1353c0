"""Dimensions, facts and the intermediate models between them and the staging views.

Events are always aggregated to the grain of their parent before they are joined to it. That leaves one row per
key on both sides of the join, so multiple returns or payments cannot fan out and inflate sales.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.money import ORDER_AMOUNT_TYPE, zero_if_null, sum_money
from tallyhouse.models.staging import CHANGED_AT, HAS_SUCCEEDED
from tallyhouse.operators.frames import named_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.partitions import estimate_partition_count

# Amount columns of a line or an order. Four are summed and the other three are derived from them.
AMOUNTS = (
    "gross_amount",
    "discount_amount",
    "net_sales",
    "refund_amount",
    "post_refund_revenue",
    "cost",
    "margin",
)
_SUMMED_AMOUNTS = ("gross_amount", "discount_amount", "refund_amount", "cost")


def _amount_expressions(gross: str, discount: str, refund: str, cost: str) -> list[str]:
    """Build a SQL expression for each of `AMOUNTS`. Refunds reduce revenue but not cost, so margin can be negative."""
    net_sales = f"{gross} - {discount}"
    revenue = f"{net_sales} - {refund}"
    exprs = (gross, discount, net_sales, refund, revenue, cost, f"{revenue} - {cost}")
    return [
        f"cast({expr} as {ORDER_AMOUNT_TYPE}) as {name}"
        for name, expr in zip(AMOUNTS, exprs, strict=True)
    ]


def dimension(staged: DataFrame) -> DataFrame:
    """Return the current rows without load metadata."""
    return staged.drop("source_loaded_at")


def returns_by_order_item(returns: DataFrame) -> DataFrame:
    """Aggregate return events to one row per order line."""
    return returns.groupBy("order_item_id").agg(
        *named_columns(
            returned_quantity="int(sum(return_quantity))",
            refund_amount=sum_money("refund_amount", ORDER_AMOUNT_TYPE),
            return_event_count="int(count(*))",
            return_updated_at=f"max({CHANGED_AT})",
        )
    )


def payments_by_order(payments: DataFrame) -> DataFrame:
    """Aggregate payment attempts to one row per order. Only successful attempts count as paid."""
    return payments.groupBy("order_id").agg(
        *named_columns(
            payment_attempt_count="int(count(*))",
            successful_payment_count=f"int(count_if({HAS_SUCCEEDED}))",
            successful_paid_amount=sum_money(
                f"if({HAS_SUCCEEDED}, amount, null)", ORDER_AMOUNT_TYPE
            ),
            latest_payment_status=f"max_by(payment_status, struct({CHANGED_AT}, payment_id))",
            payment_updated_at=f"max({CHANGED_AT})",
        )
    )


def join_products(lines: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """Join the given product columns onto the order lines, dropping lines with no matching product."""
    product_lookup = products.selectExpr("product_id", *columns)
    return lookup_join(
        lines,
        product_lookup,
        "product_id",
        spread_by="order_item_id",
        tasks=estimate_partition_count(lines),
    )


def join_orders(lines: DataFrame, orders: DataFrame, *columns: str) -> DataFrame:
    """Join the given order columns onto the order lines, dropping lines with no matching order."""
    return lookup_join(
        lines,
        orders.selectExpr("order_id", *columns),
        "order_id",
        spread_by="order_item_id",
    )


def order_item_financials(
    order_items: DataFrame,
    products: DataFrame,
    item_returns: DataFrame,
    *product_columns: str,
) -> DataFrame:
    """Compute sales, returns, cost and margin for each line with a matching product, using its current unit cost."""
    lines = join_products(
        order_items,
        products,
        "unit_cost",
        f"{CHANGED_AT} as product_changed_at",
        *product_columns,
    )
    return lines.join(item_returns, "order_item_id", "left").selectExpr(
        *("order_item_id", "order_id", "product_id", "quantity"),
        *(
            f"{zero_if_null(column)} as {column}"
            for column in ("returned_quantity", "return_event_count")
        ),
        *("unit_price", "unit_cost"),
        *_amount_expressions(
            gross=f"cast(quantity * unit_price as {ORDER_AMOUNT_TYPE})",
            discount="discount_amount",
            refund=zero_if_null("refund_amount"),
            cost=f"cast(quantity * unit_cost as {ORDER_AMOUNT_TYPE})",
        ),
        f"greatest({CHANGED_AT}, product_changed_at, return_updated_at) as source_updated_at",
        *product_columns,
    )


def line_facts(financials: DataFrame) -> DataFrame:
    """Return the line financials unchanged, to be materialized as a fact table."""
    return financials


def line_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line facts to one row per order."""
    return lines.groupBy("order_id").agg(
        *named_columns(
            order_line_count="int(count(*))",
            units="int(sum(quantity))",
            returned_quantity="int(sum(returned_quantity))",
            lines_changed_at="max(source_updated_at)",
            **{
                column: sum_money(column, ORDER_AMOUNT_TYPE)
                for column in _SUMMED_AMOUNTS
            },
        )
    )


def orders_with_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Join orders to their aggregated line facts. Orders with no line facts are dropped."""
    return with_line_totals(orders, line_totals(lines))


def with_line_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Join orders to precomputed `line_totals`; see `orders_with_totals`."""
    return orders.join(totals, "order_id").selectExpr(
        *(
            "order_id",
            "customer_id",
            "order_status",
            "sales_channel",
            "currency",
            "ordered_at",
        ),
        "updated_at as order_updated_at",
        *("order_line_count", "units", "returned_quantity"),
        *_amount_expressions(*_SUMMED_AMOUNTS),
        f"greatest({CHANGED_AT}, lines_changed_at) as source_updated_at",
    )


def orders_enriched(
    orders: DataFrame, lines: DataFrame, order_payments: DataFrame
) -> DataFrame:
    """Enrich orders with line totals and payment activity.

    `source_updated_at` is the latest change timestamp across all source records that contribute to the row.
    """
    totals = orders_with_totals(orders, lines)
    zero_fill_cols = (
        "payment_attempt_count",
        "successful_payment_count",
        "successful_paid_amount",
    )
    return totals.join(order_payments, "order_id", "left").selectExpr(
        *(column for column in totals.columns if column != "source_updated_at"),
        *(f"{zero_if_null(column)} as {column}" for column in zero_fill_cols),
        "latest_payment_status",
        "greatest(source_updated_at, payment_updated_at) as source_updated_at",
    )


def order_facts(enriched: DataFrame) -> DataFrame:
    """Return the enriched orders with `source_updated_at` as the only change timestamp."""
    return enriched.drop("order_updated_at")
