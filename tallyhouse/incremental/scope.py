"""Filter the order fact table's sources to the orders affected by a change set of any size."""

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.narrowing import IdSet
from tallyhouse.session import run_for_each
from tallyhouse.sources.schema import (
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
    Sources,
    SourceTable,
)
from tallyhouse.storage.scratch import ScratchSpace

# The join key that links each source's rows to their orders. A product affects every order that contains it.
SOURCE_JOIN_KEYS = {
    PRODUCTS: "product_id",
    ORDERS: "order_id",
    ORDER_ITEMS: "order_id",
    PAYMENTS: "order_id",
    RETURNS: "order_item_id",
}
FACT_SOURCES = tuple(SOURCE_JOIN_KEYS)


def find_affected_orders(
    changes: Sources, order_items: DataFrame, scratch: ScratchSpace
) -> IdSet:
    """Return the ids of the orders affected by `changes`."""

    def get_order_ids(table: SourceTable) -> DataFrame:
        join_keys = changes[table].select(SOURCE_JOIN_KEYS[table])
        if SOURCE_JOIN_KEYS[table] == "order_id":
            return join_keys
        return (
            IdSet(scratch.table(join_keys.distinct()), scratch)
            .rows_of(order_items, ORDER_ITEMS.key)
            .select("order_id")
        )

    order_ids = run_for_each(
        order_items.sparkSession, FACT_SOURCES, get_order_ids
    ).values()
    return IdSet(scratch.table(union_all(order_ids).distinct()), scratch)


def filter_sources_by_orders(
    sources: Sources, order_ids: IdSet, scratch: ScratchSpace
) -> Sources:
    """Filter order headers, lines, payments and returns to `order_ids`. Products are not filtered."""
    order_items = scratch.table(
        order_ids.rows_of(sources[ORDER_ITEMS], ORDER_ITEMS.key)
    )
    return {
        PRODUCTS: sources[PRODUCTS],
        ORDERS: order_ids.rows_of(sources[ORDERS]),
        ORDER_ITEMS: order_items,
        PAYMENTS: order_ids.rows_of(sources[PAYMENTS], PAYMENTS.key),
        RETURNS: IdSet(order_items.select(ORDER_ITEMS.key), scratch).rows_of(
            sources[RETURNS], RETURNS.key
        ),
    }
