"""Point-in-time history of sales, returns and payment attempts.

A row is known from the later of its event time and its last update. Instead of being duplicated for every
later cutoff, each row becomes one *entry* whose `since` is the index of the first cutoff at which it is known.
Entries are aggregated into running totals, and only the final rows are exploded across cutoffs, after the last
shuffle. Shuffle size therefore scales with the number of events, not events times cutoffs. Entries store amounts
in cents and have nulls in the columns of other event types.

A task that joins order lines or orders holds both sorted join sides and the downstream aggregation state, so the
partition count of these joins scales with the input size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.features.cutoffs import (
    CUTOFF_COLUMN,
    HISTORY_DAYS,
    CutoffSchedule,
    explode_cutoffs,
)
from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.money import (
    MART_AMOUNT_TYPE,
    ORDER_AMOUNT_TYPE,
    from_cents,
    zero_if_null,
    rounded_ratio,
    to_cents,
)
from tallyhouse.models.staging import HAS_SUCCEEDED, IS_SALE
from tallyhouse.operators.frames import named_columns, union_all, with_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.partitions import (
    estimate_partition_count,
    repartition_and_join,
)

SALE_SUM_COLUMNS = ("orders", "units", "net_cents", "discount_cents")
RETURN_SUM_COLUMNS = ("returned_quantity", "refund_cents")
RETURN_DATE_COLUMNS = ("latest_return_date", "latest_return_updated_date")
PAYMENT_SUM_COLUMNS = ("attempt_count", "succeeded_count")
PAYMENT_DATE_COLUMNS = ("latest_payment_attempt_date", "latest_payment_updated_date")

# A paid order qualifies from the first date on which both the order and a successful payment were known.
_QUALIFYING_DATE_EXPR = "greatest(order_date, order_updated_date, paid_date)"


def known_at_expr(event_time: str) -> str:
    """Return SQL for the time at which the current version of a staged row became known."""
    return f"greatest({event_time}, updated_at)"


def build_agg_exprs(
    sum_columns: Sequence[str], max_columns: Sequence[str] = ()
) -> dict[str, str]:
    """Return the sum and max expressions for aggregating entries, keyed by column name."""
    return {name: f"sum({name})" for name in sum_columns} | {
        name: f"max({name})" for name in max_columns
    }


def compute_running_totals(
    entries: DataFrame,
    schedule: CutoffSchedule,
    key: str,
    sum_columns: Sequence[str],
    max_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute running sums and maxima per key. Each output row is valid for cutoffs in [`since`, `until`).

    Each key must have at most a few entries per cutoff, so that the cutoff count bounds the window partition size.
    """
    window_spec = f"partition by {key} order by since"
    cumulative_window = f"{window_spec} rows unbounded preceding"
    running_exprs = {
        name: f"{agg_expr} over ({cumulative_window})"
        for name, agg_expr in build_agg_exprs(sum_columns, max_columns).items()
    }
    return with_columns(
        entries,
        **running_exprs,
        until=f"lead(since, 1, {schedule.count}) over ({window_spec})",
    )


def get_order_dates(
    orders: DataFrame, payments: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return each order's customer and dates. `paid_date` (sales only) is when a successful payment was first known."""
    paid_date_agg = named_columns(
        paid_date=utc_date(f"min({known_at_expr('attempted_at')})")
    )
    order_columns = named_columns(
        order_date=utc_date("ordered_at"),
        order_updated_date=utc_date("updated_at"),
        is_sale=IS_SALE,
    )
    paid_dates = payments.filter(HAS_SUCCEEDED).groupBy("order_id").agg(*paid_date_agg)
    joined = repartition_and_join(
        orders.select("order_id", "customer_id", *order_columns),
        paid_dates,
        ["order_id"],
        "left",
        num_partitions,
    )
    return with_columns(joined, paid_date="if(is_sale, paid_date, null)")


def get_paid_orders(
    orders: DataFrame, payments: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the paid or completed orders that have a successful payment."""
    return get_order_dates(orders, payments, num_partitions).filter(
        "is_sale and paid_date is not null"
    )


def _build_return_entries(schedule: CutoffSchedule, returns: DataFrame) -> DataFrame:
    """Aggregate returns by order line and the first cutoff at which they are known."""
    return returns.groupBy(
        "order_item_id",
        *named_columns(since=schedule.reaching(utc_date(known_at_expr("returned_at")))),
    ).agg(
        *named_columns(
            returned_quantity="sum(return_quantity)",
            refund_cents=f"sum({to_cents('refund_amount')})",
            latest_return_date=utc_date("max(returned_at)"),
            latest_return_updated_date=utc_date("max(updated_at)"),
        )
    )


def _build_sale_and_return_entries(
    schedule: CutoffSchedule,
    line_facts: DataFrame,
    returns: DataFrame,
    num_partitions: int | None,
) -> DataFrame:
    """Build one sale entry per order with line facts, plus one entry per cutoff at which it has new returns.

    Order lines use their current values because the sources keep no history. Refunds come from the return events,
    since the refunds in the line facts would leak future data. Each line's return entries (at most one per cutoff)
    are joined as an array, so the lines are scanned only once.
    """
    entry_fields = ("since", *RETURN_SUM_COLUMNS, *RETURN_DATE_COLUMNS)
    return_list_agg = named_columns(
        returned=f"collect_list(struct({', '.join(entry_fields)}))"
    )
    returns_by_line = (
        _build_return_entries(schedule, returns)
        .groupBy("order_item_id")
        .agg(*return_list_agg)
    )
    lines = repartition_and_join(
        line_facts, returns_by_line, ["order_item_id"], "left", num_partitions
    )
    # The prepended null entry represents the line's sale.
    entries = lines.selectExpr(
        "*", "explode(array_prepend(coalesce(returned, array()), null)) as entry"
    )
    sale_exprs = dict(
        units="quantity",
        net_cents=to_cents("net_sales"),
        discount_cents=to_cents("discount_amount"),
    )
    return entries.groupBy(
        "order_id",
        *named_columns(orders="if(entry is null, 1, null)", since="entry.since"),
    ).agg(
        *named_columns(
            **{
                name: f"sum({expr}) filter (where entry is null)"
                for name, expr in sale_exprs.items()
            },
            **{name: f"sum(entry.{name})" for name in RETURN_SUM_COLUMNS},
            **{name: f"max(entry.{name})" for name in RETURN_DATE_COLUMNS},
        )
    )


def _build_payment_entries(schedule: CutoffSchedule, payments: DataFrame) -> DataFrame:
    entry_columns = named_columns(
        since=schedule.reaching(utc_date(known_at_expr("attempted_at"))),
        attempt_count="1",
        succeeded_count=f"int({HAS_SUCCEEDED})",
        latest_payment_attempt_date=utc_date("attempted_at"),
        latest_payment_updated_date=utc_date("updated_at"),
    )
    return payments.select("order_id", "payment_id", *entry_columns)


def _clamp_start_cutoff(
    entries: DataFrame, schedule: CutoffSchedule, min_date_expr: str
) -> DataFrame:
    return with_columns(
        entries, since=f"greatest(since, {schedule.reaching(min_date_expr)})"
    )


def build_order_entries(
    schedule: CutoffSchedule,
    orders: DataFrame,
    line_facts: DataFrame,
    payments: DataFrame,
    returns: DataFrame,
) -> DataFrame:
    """Build the sale and return entries for each paid order, starting no earlier than its `qualifies_at` cutoff."""
    num_partitions = estimate_partition_count(orders, line_facts, payments, returns)
    events = _build_sale_and_return_entries(
        schedule, line_facts, returns, num_partitions
    )
    entries = repartition_and_join(
        events,
        get_paid_orders(orders, payments, num_partitions),
        ["order_id"],
        "inner",
        num_partitions,
    )
    entries_with_cutoff = with_columns(
        entries, qualifies_at=schedule.reaching(_QUALIFYING_DATE_EXPR)
    )
    return with_columns(entries_with_cutoff, since="greatest(since, qualifies_at)")


def build_all_entries(
    schedule: CutoffSchedule,
    orders: DataFrame,
    line_facts: DataFrame,
    payments: DataFrame,
    returns: DataFrame,
) -> DataFrame:
    """Build the entries of `build_order_entries` plus payment attempts, using a single join to orders.

    Attempts are included for orders of any status, since failed payments on a cancelled order are a useful signal.
    """
    num_partitions = estimate_partition_count(orders, line_facts, payments, returns)
    events = union_all(
        [
            _build_sale_and_return_entries(
                schedule, line_facts, returns, num_partitions
            ),
            _build_payment_entries(schedule, payments),
        ]
    )
    order_dates = get_order_dates(orders, payments, num_partitions)
    entries = lookup_join(
        events,
        order_dates,
        "order_id",
        spread_by="payment_id",
        skewed_like=payments,
        tasks=num_partitions,
    )
    eligible_entries = entries.filter(
        "attempt_count is not null or paid_date is not null"
    )
    return _clamp_start_cutoff(
        eligible_entries,
        schedule,
        f"if(attempt_count is null, {_QUALIFYING_DATE_EXPR}, order_date)",
    )


def returns_by_item_as_of(schedule: CutoffSchedule, returns: DataFrame) -> DataFrame:
    """Compute cumulative returns per order line as of each cutoff."""
    entries = _build_return_entries(schedule, returns)
    return explode_cutoffs(
        compute_running_totals(
            entries, schedule, "order_item_id", RETURN_SUM_COLUMNS, RETURN_DATE_COLUMNS
        )
    ).selectExpr(
        f"{schedule.date_of('cutoff')} as {CUTOFF_COLUMN}",
        "order_item_id",
        "int(returned_quantity) as returned_quantity",
        f"{from_cents('refund_cents', ORDER_AMOUNT_TYPE)} as refund_amount",
        *RETURN_DATE_COLUMNS,
    )


def qualifying_orders_as_of(schedule: CutoffSchedule, entries: DataFrame) -> DataFrame:
    """Compute units and revenue per qualifying order as of each cutoff, from the output of `build_order_entries`."""
    running_totals = compute_running_totals(
        entries, schedule, "order_id", (*SALE_SUM_COLUMNS, *RETURN_SUM_COLUMNS)
    )
    refunds = zero_if_null("refund_cents")
    return explode_cutoffs(running_totals).select(
        *named_columns(**{CUTOFF_COLUMN: schedule.date_of("cutoff")}),
        *("order_id", "customer_id", "order_date"),
        *named_columns(
            units="int(units)",
            returned_quantity=zero_if_null("int(returned_quantity)"),
            discount_amount=from_cents("discount_cents", MART_AMOUNT_TYPE),
            net_sales=from_cents("net_cents", MART_AMOUNT_TYPE),
            refund_amount=from_cents(refunds, MART_AMOUNT_TYPE),
            post_refund_revenue=from_cents(f"net_cents - {refunds}", MART_AMOUNT_TYPE),
        ),
    )


def compute_payment_success_rates(
    schedule: CutoffSchedule, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute each customer's payment success rate as of each cutoff, for orders placed in the trailing 90 days."""
    order_dates = orders.selectExpr(
        "order_id", "customer_id", f"{utc_date('ordered_at')} as order_date"
    )
    attempts = lookup_join(
        _build_payment_entries(schedule, payments),
        order_dates,
        "order_id",
        spread_by="payment_id",
    )
    agg_columns = named_columns(
        **build_agg_exprs(PAYMENT_SUM_COLUMNS, PAYMENT_DATE_COLUMNS)
    )
    range_totals = (
        _clamp_start_cutoff(attempts, schedule, "order_date")
        .groupBy(
            "customer_id",
            "since",
            *named_columns(until=schedule.reaching(f"order_date + {HISTORY_DAYS}")),
        )
        .agg(*agg_columns)
    )
    return (
        explode_cutoffs(range_totals.repartition("customer_id"))
        .groupBy("customer_id", "cutoff")
        .agg(*agg_columns)
        .selectExpr(
            f"{schedule.date_of('cutoff')} as {CUTOFF_COLUMN}",
            "customer_id",
            *(f"int({name}) as {name}" for name in PAYMENT_SUM_COLUMNS),
            f"{rounded_ratio('succeeded_count', 'attempt_count')} as successful_payment_rate_90d",
            *PAYMENT_DATE_COLUMNS,
        )
    )
