"""Registry of streaming jobs by name, with the inputs and target table of each."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.incremental.order_facts import ORDER_FACTS_TABLE
from tallyhouse.sources.readers import Export, Feeds
from tallyhouse.sources.schema import ORDER_ITEMS, ORDERS, PAYMENTS, RETURNS
from tallyhouse.storage.store import TableStore
from tallyhouse.streaming import changes, events
from tallyhouse.streaming.runner import Flow, start_stream


class Job(NamedTuple):
    """A streaming job. `prepare` creates the job's tables in a store if they do not exist and returns its flow."""

    table: str
    prepare: Callable[[TableStore, Export, Feeds], Flow]

    def run(
        self, store: TableStore, data_dir: str, interval: str | None = None
    ) -> DataFrame:
        """Process files added since the last run and return the target table. With `interval`, run indefinitely."""
        flow = self.prepare(
            store, Export(store.spark, data_dir), Feeds(store.spark, data_dir)
        )
        start_stream(store, self.table, flow, interval).awaitTermination()
        return store.read(self.table)


JOBS = {
    "order-items": Job(
        changes.current_table_name(ORDER_ITEMS),
        lambda store, export, feeds: changes.build_upsert_flow(
            store, export, feeds, ORDER_ITEMS
        ),
    ),
    "payments-by-order": Job(
        changes.PAYMENTS_BY_ORDER.name, changes.PAYMENTS_BY_ORDER.updates
    ),
    "customer-activity": Job(
        changes.CUSTOMER_ACTIVITY.name, changes.CUSTOMER_ACTIVITY.updates
    ),
    "order-facts": Job(ORDER_FACTS_TABLE, changes.order_fact_updates),
    "payment-arrivals": Job(
        events.ARRIVAL_COUNTS,
        lambda store, _, feeds: events.payment_arrivals(store, feeds.stream(PAYMENTS)),
    ),
    "return-totals": Job(
        events.RETURN_TOTALS,
        lambda store, export, _: events.return_totals(store, export.stream(RETURNS)),
    ),
    "daily-sales": Job(
        events.DAILY_SALES,
        lambda store, export, _: events.daily_sales(
            store, export.stream(ORDERS), export
        ),
    ),
    "payment-matches": Job(
        events.PAYMENT_MATCHES,
        lambda store, export, _: events.payment_matches(
            store, export.stream(ORDERS), export.stream(PAYMENTS)
        ),
    ),
}
