"""Scale shuffle partition counts with input size to keep the data per task constant."""

import math
from uuid import uuid4

from pyspark.sql import DataFrame

from tallyhouse.operators.estimates import fits_broadcast, scanned_bytes

_INPUT_BYTES_PER_TASK = 16 * 1024**2
# Keep adaptive query execution from coalescing the extra partitions.
_SMALL_PARTITION_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}
# Spark's default size estimate for a source that reports no size.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_partition_count(*inputs: DataFrame) -> int | None:
    """Estimate the partition count from input file sizes. Return None if unknown or the session default is enough."""
    total_bytes = sum(map(scanned_bytes, inputs))
    num_partitions = (
        math.ceil(total_bytes / _INPUT_BYTES_PER_TASK)
        if total_bytes < _UNKNOWN_BYTES
        else 0
    )
    return (
        num_partitions
        if num_partitions
        > int(inputs[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by `key`, using more partitions than the session default if the input size requires it."""
    num_partitions = estimate_partition_count(rows)
    return (
        rows.repartition(num_partitions, key)
        if num_partitions
        else rows.repartition(key)
    )


def repartition_and_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    tasks: int | None,
) -> DataFrame:
    """Join using `tasks` partitions. If `tasks` is None or `lookup_df` can be broadcast, Spark chooses the partitioning.

    Both sides are repartitioned, as Spark would otherwise reuse the partitioning of a side aggregated by the join keys.
    A side that already has the target partitioning is not shuffled again.
    """
    if tasks and not fits_broadcast(lookup_df):
        rows = rows.repartition(tasks, *join_keys)
        lookup_df = lookup_df.repartition(tasks, *join_keys)
    return rows.join(lookup_df, join_keys, how)


def with_shuffle_partitions(rows: DataFrame, tasks: int | None) -> DataFrame:
    """Return `rows` configured to execute with `tasks` shuffle partitions, or unchanged if `tasks` is None.

    Repartitioning before a `groupBy` would send a hot key's rows to one task without partial aggregation, so the count
    must be set through configuration. A separate session is used because other jobs may be running in the caller's.
    """
    if not tasks:
        return rows
    spark = rows.sparkSession
    view = f"rows_{uuid4().hex}"
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll
        | _SMALL_PARTITION_SETTINGS
        | {"spark.sql.shuffle.partitions": tasks}
    ).items():
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    rows.createGlobalTempView(view)
    try:
        return session.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)
