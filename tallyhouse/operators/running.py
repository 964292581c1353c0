"""Running totals over groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from tallyhouse.operators.frames import named_columns
from tallyhouse.operators.partitions import (
    estimate_partition_count,
    repartition_and_join,
)
from tallyhouse.storage.scratch import ScratchSpace

# Hash partitioning gives some tasks several slices, and a task buffers its rows twice: for the sort and the window.
_SLICES_PER_PARTITION = 4


def running_totals(
    rows: DataFrame,
    groups: Sequence[str],
    order: str,
    measures: Sequence[str],
    descending: bool = False,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Add `running_<measure>` (including the current row) and `total_<measure>` columns within each group.

    The `order` column must be unique within a group. A window over the whole group would sort it in one task, so
    the rows are range-partitioned into slices instead. Each slice is summed independently and offset by the total
    of the preceding slices. The number of slices scales with the input, like the number of tasks computing `rows`.

    The slices are materialized first because their boundaries are sampled and must be identical for both reads.
    They are written to `scratch`; if it is omitted, they persist for the lifetime of the application.
    """
    sort_keys = (*groups, desc(order) if descending else asc(order))
    estimated_partitions = estimate_partition_count(rows)
    num_partitions = (
        estimated_partitions * _SLICES_PER_PARTITION if estimated_partitions else None
    )
    range_partitioned = (
        rows.repartitionByRange(num_partitions, *sort_keys)
        if num_partitions
        else rows.repartitionByRange(*sort_keys)
    )
    # The constant keeps the struct non-empty when there are no grouping columns.
    group_key = f"struct({', '.join(['true', *groups])})"
    sliced = range_partitioned.selectExpr(
        "*", f"struct({group_key} as owner, spark_partition_id() as place) as _slice"
    )
    sliced = (scratch or ScratchSpace(rows.sparkSession)).table(sliced, num_partitions)

    # These windows see one row per slice, so at most one per range partition.
    group_window = "partition by _slice.owner"
    slice_sums = sliced.groupBy("_slice").agg(
        *named_columns(**{name: f"sum({name})" for name in measures})
    )
    offsets = slice_sums.selectExpr(
        "_slice",
        *(
            f"sum({name}) over ({group_window} order by _slice.place) - {name} as _before_{name}"
            for name in measures
        ),
        *(f"sum({name}) over ({group_window}) as total_{name}" for name in measures),
    )

    slice_window = f"partition by _slice order by {order} {'desc' if descending else 'asc'} rows unbounded preceding"
    # The window needs this many partitions even when the offsets are broadcast and the join does not shuffle.
    repartitioned = (
        sliced.repartition(num_partitions, "_slice") if num_partitions else sliced
    )
    return repartition_and_join(
        repartitioned, offsets, ["_slice"], "inner", num_partitions
    ).selectExpr(
        *rows.columns,
        *(
            f"_before_{name} + sum({name}) over ({slice_window}) as running_{name}"
            for name in measures
        ),
        *(f"total_{name}" for name in measures),
    )
