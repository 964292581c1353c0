"""Streaming jobs for append-only sources.

Returns and payments can arrive months after their order and must still be counted. These jobs therefore set no
watermark and keep one small state row per key; `build_session` configures RocksDB as the state store.
"""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.features.history import known_at_expr
from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.money import REPORT_AMOUNT_TYPE, zero_if_null, sum_money
from tallyhouse.models import core, marts, staging
from tallyhouse.models.graph import Warehouse
from tallyhouse.models.marts import DAY_AND_CHANNEL
from tallyhouse.operators.estimates import scanned_bytes
from tallyhouse.operators.frames import (
    named_columns,
    create_small_df,
    union_all,
    with_columns,
)
from tallyhouse.operators.narrowing import IdSet
from tallyhouse.session import run_concurrently
from tallyhouse.sources.changes import deduplicate_deliveries
from tallyhouse.sources.schema import ORDER_ITEMS, PAYMENTS, PRODUCTS, RETURNS, Sources
from tallyhouse.storage.scratch import ScratchSpace
from tallyhouse.storage.store import TableStore, Transaction
from tallyhouse.streaming.runner import Flow

RETURN_TOTALS = "live.returns_by_order_item"
PAYMENT_MATCHES = "live.order_payment_matches"
DAILY_SALES = "live.daily_sales"
DAILY_BUYERS = "live.daily_buyers"
LINE_TOTALS = "live.order_line_totals"
LANDED_PAYMENTS = "landing.payments"
QUARANTINED_PAYMENTS = "quarantine.arriving_payments"
ARRIVAL_COUNTS = "reports.payment_arrivals"

ACCEPTED = "accepted"
# Maps each validation rule to the outcome of a record that violates it.
_OUTCOME_BY_RULE = {"code_list": "bad_code", "non_negative": "negative_amount"}


def _create_empty_tables(store: TableStore, tables: dict[str, DataFrame]) -> None:
    """Create missing tables with the given DataFrames' schemas, so that they can be read before any data arrives."""
    with store.transaction() as transaction:
        for name, df in tables.items():
            transaction.create(name, df.schema)


def _add_to_totals(
    transaction: Transaction, name: str, increments_df: DataFrame, key: list[str]
) -> None:
    """Add increments to a table of counts and sums that grows with the number of dates or batches, not input rows."""
    sum_exprs = {
        column: f"cast(sum({column}) as {dtype})"
        for column, dtype in increments_df.drop(*key).dtypes
    }
    transaction.replace(
        name,
        transaction.read(name)
        .unionByName(increments_df)
        .groupBy(*key)
        .agg(*named_columns(**sum_exprs)),
    )


def _filter_new_rows(rows: DataFrame, seen: DataFrame, range_col: str) -> DataFrame:
    """Anti-join `rows` against `seen`, reading only the files that overlap the range of `range_col` in `rows`."""
    min_value, max_value = rows.selectExpr(
        f"min({range_col})", f"max({range_col})"
    ).first()
    return rows.join(
        seen.filter(col(range_col).between(min_value, max_value)),
        seen.columns,
        "left_anti",
    ).select(*rows.columns)


def return_totals(store: TableStore, returns: DataFrame) -> Flow:
    """Build a flow that maintains running return totals per order line."""

    def process_batch(transaction: Transaction, updated_totals_df: DataFrame) -> None:
        transaction.upsert(RETURN_TOTALS, updated_totals_df, ["order_item_id"])

    totals_df = core.returns_by_order_item(staging.returns(returns))
    _create_empty_tables(store, {RETURN_TOTALS: totals_df})
    return Flow(totals_df, process_batch)


def payment_matches(store: TableStore, orders: DataFrame, payments: DataFrame) -> Flow:
    """Build a flow that matches each sale with its first confirmed payment, regardless of arrival order.

    A stream-stream join would keep every payment in state. Aggregating both streams by order keeps only the
    order header and the earliest payment so far, regardless of the number of payment attempts.
    """
    header_expr = (
        f"struct(customer_id, {known_at_expr('ordered_at')} as known_at) as header"
    )
    payment_expr = f"struct({known_at_expr('attempted_at')} as confirmed_at, payment_id) as payment"
    sales_df = (
        staging.orders(orders)
        .filter(staging.IS_SALE)
        .selectExpr("order_id", header_expr)
    )
    confirmed_payments_df = (
        staging.payments(payments)
        .filter(staging.HAS_SUCCEEDED)
        .selectExpr("order_id", payment_expr)
    )
    order_state_df = (
        union_all([sales_df, confirmed_payments_df])
        .groupBy("order_id")
        .agg(*named_columns(header="min(header)", payment="min(payment)"))
    )

    def select_matches(df: DataFrame) -> DataFrame:
        return df.dropna().selectExpr(
            *(
                "order_id",
                "header.customer_id",
                "payment.payment_id",
                "payment.confirmed_at",
            ),
            f"{utc_date('greatest(header.known_at, payment.confirmed_at)')} as qualifies_from",
        )

    def process_batch(transaction: Transaction, updated_state_df: DataFrame) -> None:
        transaction.upsert(
            PAYMENT_MATCHES, select_matches(updated_state_df), ["order_id"]
        )

    _create_empty_tables(store, {PAYMENT_MATCHES: select_matches(order_state_df)})
    return Flow(order_state_df, process_batch)


def _get_or_compute_line_totals(
    store: TableStore, static_sources: Sources
) -> DataFrame:
    """Return line totals per order, sorted by order id. A restart recomputes them only if the input files changed."""
    input_dfs = [static_sources[table] for table in (ORDER_ITEMS, PRODUCTS, RETURNS)]
    fingerprint = sha256(
        repr(
            [(sorted(df.inputFiles()), scanned_bytes(df)) for df in input_dfs]
        ).encode()
    ).hexdigest()
    if store.snapshot().marks.get(LINE_TOTALS) != fingerprint:
        with store.transaction() as transaction:
            totals_df = core.line_totals(Warehouse(static_sources)["fct_order_items"])
            transaction.replace(LINE_TOTALS, totals_df.orderBy("order_id"))
            transaction.marks[LINE_TOTALS] = fingerprint
    return store.read(LINE_TOTALS)


def daily_sales(store: TableStore, orders: DataFrame, static_sources: Sources) -> Flow:
    """Build a flow that adds incoming orders to the daily sales totals.

    Order lines, products and returns are read from `static_sources` and aggregated per order once at startup,
    so a micro-batch only needs a lookup. Distinct counts are not additive, so the distinct buyers per day and
    channel are also stored, and each micro-batch counts only the new ones.
    """
    totals_df = _get_or_compute_line_totals(store, static_sources)

    def get_distinct_buyers(facts_df: DataFrame) -> DataFrame:
        return (
            marts.dated_sales(facts_df)
            .select(*DAY_AND_CHANNEL, "customer_id")
            .distinct()
        )

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        with ScratchSpace(store.spark) as scratch:
            sales_df = scratch.table(staging.orders(batch).filter(staging.IS_SALE))
            order_ids = IdSet(sales_df.select("order_id"), scratch)
            facts_df = scratch.table(
                core.with_line_totals(sales_df, order_ids.rows_of(totals_df))
            )
            new_buyers_df = _filter_new_rows(
                get_distinct_buyers(facts_df),
                transaction.read(DAILY_BUYERS),
                "order_date",
            )
            new_buyer_counts_df = (
                transaction.append(DAILY_BUYERS, new_buyers_df)
                .groupBy(*DAY_AND_CHANNEL)
                .count()
            )
            daily_sales_df = marts.daily_sales(facts_df).join(
                new_buyer_counts_df, list(DAY_AND_CHANNEL), "left"
            )
            increments_df = with_columns(
                daily_sales_df, unique_customers=zero_if_null("int(count)")
            ).drop("count")
            _add_to_totals(
                transaction,
                DAILY_SALES,
                increments_df,
                ["daily_sales_key", *DAY_AND_CHANNEL],
            )

    empty_facts_df = core.with_line_totals(
        staging.orders(create_small_df(store.spark, [], orders.schema)), totals_df
    )
    _create_empty_tables(
        store,
        {
            DAILY_SALES: marts.daily_sales(empty_facts_df),
            DAILY_BUYERS: get_distinct_buyers(empty_facts_df),
        },
    )
    return Flow(orders, process_batch)


def payment_arrivals(store: TableStore, feed: DataFrame) -> Flow:
    """Build a flow that deduplicates payments, lands valid ones, quarantines the rest and counts both per feed batch."""
    has_null = " or ".join(f"{name} is null" for name in PAYMENTS.columns)
    violation_cases = " ".join(
        f"when not ({rule.holds}) then '{_OUTCOME_BY_RULE[rule.name]}'"
        for rule in PAYMENTS.rules
    )
    validated_df = with_columns(
        feed,
        outcome=f"case when {has_null} then 'null_value' {violation_cases} else '{ACCEPTED}' end",
    )
    is_accepted = f"outcome = '{ACCEPTED}'"

    def summarize_outcomes(df: DataFrame) -> DataFrame:
        agg_exprs = named_columns(
            deliveries="count(*)", total_amount=sum_money("amount", REPORT_AMOUNT_TYPE)
        )
        return df.groupBy("batch_no", "outcome").agg(*agg_exprs)

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        # The landing and quarantine tables serve as the deduplication state. Unlike `dropDuplicates` on the
        # stream, this combines duplicate records before the shuffle.
        seen_df = union_all(
            transaction.read(name).select("load_seq")
            for name in (LANDED_PAYMENTS, QUARANTINED_PAYMENTS)
        )
        with ScratchSpace(store.spark) as scratch:
            new_records_df = scratch.table(
                _filter_new_rows(deduplicate_deliveries(batch), seen_df, "load_seq")
            )
            run_concurrently(
                store.spark,
                lambda: transaction.append(
                    LANDED_PAYMENTS, new_records_df.filter(is_accepted).drop("outcome")
                ),
                lambda: transaction.append(
                    QUARANTINED_PAYMENTS, new_records_df.filter(f"not {is_accepted}")
                ),
                lambda: _add_to_totals(
                    transaction,
                    ARRIVAL_COUNTS,
                    summarize_outcomes(new_records_df),
                    ["batch_no", "outcome"],
                ),
            )

    _create_empty_tables(
        store,
        {
            LANDED_PAYMENTS: feed,
            QUARANTINED_PAYMENTS: validated_df,
            ARRIVAL_COUNTS: summarize_outcomes(validated_df),
        },
    )
    return Flow(validated_df, process_batch)
