"""Commit each micro-batch of a stream to a store exactly once."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.storage.files import Location, join_path
from tallyhouse.storage.store import TableStore, Transaction


class Flow(NamedTuple):
    """A streaming DataFrame and the function that applies each micro-batch to the stored tables."""

    stream: DataFrame
    apply: Callable[[Transaction, DataFrame], object]


def start_stream(
    store: TableStore, name: str, flow: Flow, interval: str | None = None
) -> StreamingQuery:
    """Start a query that applies each micro-batch and records its batch id in a single transaction.

    Spark may replay the last batch after a restart; the recorded id shows whether it was already committed.
    With a trigger `interval` such as "5 minutes" the query runs indefinitely; without one it stops after
    processing all available files. The query must be the store's only writer.
    """
    progress_key = f"stream {name}"
    checkpoint_path = join_path(store.root, "_streams", name)
    if (
        progress_key in store.snapshot().marks
        and not Location(store.spark, checkpoint_path).exists()
    ):
        raise RuntimeError(
            f"The checkpoint {checkpoint_path} is gone, so it is unknown which files were applied."
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().marks.get(progress_key, -1):
            # Stateful operators only commit their state if the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with store.transaction() as transaction:
            flow.apply(transaction, batch)
            transaction.marks[progress_key] = batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = flow.stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    return writer.foreachBatch(commit_batch).trigger(**trigger).start()
