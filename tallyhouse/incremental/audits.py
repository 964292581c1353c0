"""Audit the impact of late-arriving data on the order fact table and previously reported metrics."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.money import MART_AMOUNT_TYPE, sum_money
from tallyhouse.incremental.order_facts import (
    order_facts_of,
    build_incremental_facts,
    get_watermark,
)
from tallyhouse.incremental.scope import find_affected_orders, filter_sources_by_orders
from tallyhouse.models.core import orders_with_totals, join_products
from tallyhouse.models.graph import Warehouse
from tallyhouse.models.marts import DAY_AND_CHANNEL, dated_sales
from tallyhouse.models.staging import CHANGED_AT
from tallyhouse.operators.frames import named_columns, union_all
from tallyhouse.operators.merge import old_and_new_rows
from tallyhouse.sources.changes import apply_changes
from tallyhouse.sources.schema import LOOKBACK, ORDER_ITEMS, PRODUCTS, Sources
from tallyhouse.storage.scratch import ScratchSpace


def get_change_watermarks(
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    item_returns: DataFrame,
    order_payments: DataFrame,
) -> DataFrame:
    """Return the five change timestamps that determine each order's `source_updated_at`, to explain reprocessing."""
    line_timestamps = (
        join_products(order_items, products, f"{CHANGED_AT} as product_changed_at")
        .join(item_returns, "order_item_id", "left")
        .groupBy("order_id")
        .agg(
            *named_columns(
                lines_changed_at=f"max({CHANGED_AT})",
                products_changed_at="max(product_changed_at)",
                returns_changed_at="max(return_updated_at)",
            )
        )
    )
    timestamps = (
        orders.selectExpr("order_id", f"{CHANGED_AT} as header_changed_at")
        .join(line_timestamps, "order_id")
        .join(
            order_payments.selectExpr(
                "order_id", "payment_updated_at as payments_changed_at"
            ),
            "order_id",
            "left",
        )
    )
    return timestamps.selectExpr(
        "*", f"greatest({', '.join(timestamps.columns[1:])}) as source_updated_at"
    )


def find_upsert_candidates(
    stored_facts: DataFrame, sources: Sources, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Dry-run an incremental update and return the orders it would `replace` or `insert`."""
    scratch = ScratchSpace(stored_facts.sparkSession)
    stored = scratch.table(stored_facts.select("order_id", "source_updated_at"))
    recent_facts = build_incremental_facts(
        sources, get_watermark(stored), lookback, scratch
    )
    existing_orders = stored.selectExpr("order_id", "'replace' as action")
    candidates = recent_facts.select("order_id", "source_updated_at").join(
        existing_orders, "order_id", "left"
    )
    return candidates.fillna({"action": "insert"})


def _join_stored_and_fresh(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Full outer join the facts on `order_id` as the structs `stored` and `fresh`, either of which may be null."""
    fact_struct = f"struct({', '.join(fresh.drop('order_id').columns)})"
    return stored.selectExpr("order_id", f"{fact_struct} as stored").join(
        fresh.selectExpr("order_id", f"{fact_struct} as fresh"), "order_id", "full"
    )


def audit_lookback_coverage(
    stored: DataFrame, fresh: DataFrame, lookback_days: Sequence[int]
) -> DataFrame:
    """For each lookback window, count the orders an update would reprocess and the changed orders it would miss.

    Missed orders are those `detect_drift` would report afterwards. An order that has no lines left is always missed.
    """
    watermark = get_watermark(stored)

    def coverage_expr(days: int) -> str:
        cutoff = watermark and timestamp_literal(watermark - timedelta(days=days))
        is_reprocessed = (
            f"coalesce(fresh.source_updated_at >= {cutoff}, false)"
            if cutoff
            else "(fresh is not null)"
        )
        return (
            f"struct({days} as lookback_days, count_if(stored is distinct from fresh) as orders_changed,"
            f" count_if({is_reprocessed}) as orders_reprocessed,"
            f" count_if(stored is distinct from fresh and not {is_reprocessed}) as orders_missed)"
        )

    coverage = _join_stored_and_fresh(stored, fresh).selectExpr(
        f"array({', '.join(map(coverage_expr, lookback_days))}) as outcomes"
    )
    return coverage.selectExpr("inline(outcomes)")


def detect_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Return the orders that differ between the incrementally maintained fact table and a full refresh."""
    mismatches = _join_stored_and_fresh(stored, fresh).filter(
        "stored is distinct from fresh"
    )
    return mismatches.selectExpr(
        "order_id",
        "case when stored is null then 'missing' when fresh is null then 'leftover' else 'outdated' end as drift",
        "stored.source_updated_at as stored_updated_at",
        "fresh.source_updated_at as fresh_updated_at",
        "stored.post_refund_revenue as stored_revenue",
        "fresh.post_refund_revenue as fresh_revenue",
    )


def audit_late_events(before: Sources, changes: Sources) -> DataFrame:
    """Return orders present in the facts before and after `changes` whose status, sales, refunds or payments changed.

    Only orders referenced by the old or new version of a changed row can differ. Product cost does not
    affect these measures, so only new products count as changes.
    """
    after = apply_changes(before, changes)
    changed_rows = {
        table: old_and_new_rows(before[table], df, [table.key])
        for table, df in changes.items()
    }
    changed_rows[PRODUCTS] = changes[PRODUCTS].join(
        before[PRODUCTS], PRODUCTS.key, "left_anti"
    )
    scratch = ScratchSpace(changed_rows[PRODUCTS].sparkSession)
    order_ids = find_affected_orders(changed_rows, after[ORDER_ITEMS], scratch)

    def select_measures(sources: Sources, alias: str) -> DataFrame:
        measures = f"struct(order_status, net_sales, refund_amount, successful_paid_amount) as {alias}"
        return order_facts_of(
            filter_sources_by_orders(sources, order_ids, scratch)
        ).selectExpr("order_id", measures)

    joined = select_measures(before, "old").join(
        select_measures(after, "new"), "order_id"
    )
    return joined.filter("old != new").selectExpr(
        "order_id",
        "old.order_status as status_before",
        "new.order_status as status_after",
        f"cast(new.net_sales - old.net_sales as {MART_AMOUNT_TYPE}) as net_sales_change",
        f"cast(new.refund_amount - old.refund_amount as {MART_AMOUNT_TYPE}) as refund_change",
        f"cast(new.successful_paid_amount - old.successful_paid_amount as {MART_AMOUNT_TYPE}) as paid_change",
    )


def diff_daily_sales(before: Sources, after: Sources) -> DataFrame:
    """Return the days and channels whose order count, revenue or margin differ between two source snapshots."""

    def build_sales(sources: Sources, state: str) -> DataFrame:
        orders = orders_with_totals(
            *Warehouse(sources).get("stg_orders", "fct_order_items")
        )
        return dated_sales(orders).selectExpr("*", f"'{state}' as state")

    states = {"before": before, "after": after}
    counts = {f"orders_{state}": f"count_if(state = '{state}')" for state in states}
    amounts = {
        f"{metric}_{state}": sum_money(
            f"if(state = '{state}', {column}, null)", MART_AMOUNT_TYPE
        )
        for metric, column in (("revenue", "post_refund_revenue"), ("margin", "margin"))
        for state in states
    }
    return (
        union_all(build_sales(sources, state) for state, sources in states.items())
        .groupBy(*DAY_AND_CHANNEL)
        .agg(*named_columns(**counts, **amounts))
        .filter(
            "orders_before != orders_after or revenue_before != revenue_after or margin_before != margin_after"
        )
    )
