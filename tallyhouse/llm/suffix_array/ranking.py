"""Rank positions by a global sort, and drop those whose key is unique."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.llm.corpus import Batches, map_batches
from tallyhouse.operators.frames import create_small_df
from tallyhouse.storage.scratch import ScratchSpace

# A rank stores the partition id in its high bits and the position within the partition in this many low bits.
_POSITION_BITS = 40


def rank_duplicate_keys(
    df: DataFrame, key: Sequence[str], tiebreak: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Return the rows with a duplicate `key`, replacing the key columns with `rank`.

    Equal keys get equal ranks, and ranks preserve key order. Range partitioning includes `tiebreak`, so a hot key
    is spread across partitions to avoid skew. Only the first and last key of each partition are collected to the
    driver, to merge runs that cross partition boundaries.
    """
    schema = to_arrow_schema(df.schema)
    boundary_type = pa.struct([schema.field(name).with_nullable(True) for name in key])
    value_fields = [field for field in schema if field.name not in key]
    ranked_schema = pa.schema(
        [
            *value_fields,
            ("rank", pa.int64()),
            ("repeats", pa.bool_()),
            ("border", boundary_type),
        ]
    )

    sorted_df = df.repartitionByRange(*key, *tiebreak).sortWithinPartitions(*key)
    ranked = scratch.table(
        map_batches(sorted_df, partial(_rank_runs, key=list(key)), ranked_schema)
    )

    ranks_by_key = defaultdict(set)
    for row in ranked.where("border is not null").select("border", "rank").collect():
        ranks_by_key[
            tuple(
                bytes(part) if isinstance(part, bytearray) else part
                for part in row.border
            )
        ].add(row.rank)
    rank_mapping = [
        (rank, min(ranks))
        for ranks in ranks_by_key.values()
        if len(ranks) > 1
        for rank in ranks
    ]
    rank_lookup = broadcast(
        create_small_df(df.sparkSession, rank_mapping, "rank long, whole_run long")
    )
    duplicates = ranked.join(rank_lookup, "rank", "left").where(
        "repeats or whole_run is not null"
    )
    return duplicates.select(
        *(field.name for field in value_fields),
        coalesce("whole_run", "rank").alias("rank")
    )


def _rank_runs(batches: Batches, key: list[str]) -> Iterator[dict]:
    """Rank a sorted partition by each key's first position, keeping only duplicates and partition boundary rows."""
    first_position = position = rank = TaskContext.get().partitionId() << _POSITION_BITS
    batch, continues_previous = next(batches, None), False
    while batch is not None:
        next_batch = next(batches, None)
        keys = batch.select(key)
        continues_in_next = next_batch is not None and keys[-1:].equals(
            next_batch.select(key)[:1]
        )
        keys_equal = reduce(
            pc.and_, (pc.equal(column[1:], column[:-1]) for column in keys.columns)
        )
        equals_previous = np.concatenate(
            [
                [continues_previous],
                keys_equal.to_numpy(zero_copy_only=False),
                [continues_in_next],
            ]
        )

        positions = position + np.arange(batch.num_rows)
        ranks = np.maximum.accumulate(np.where(equals_previous[:-1], rank, positions))
        is_duplicate = equals_previous[:-1] | equals_previous[1:]
        is_boundary = positions == first_position
        is_boundary[-1] |= next_batch is None

        output_indices = np.flatnonzero(is_duplicate | is_boundary)
        boundary_keys = keys.to_struct_array().take(
            pa.array(output_indices, mask=~is_boundary[output_indices])
        )
        value_columns = {
            name: batch[name].take(output_indices)
            for name in batch.schema.names
            if name not in key
        }
        yield value_columns | {
            "rank": ranks[output_indices],
            "repeats": is_duplicate[output_indices],
            "border": boundary_keys,
        }
        batch, continues_previous, position, rank = (
            next_batch,
            continues_in_next,
            positions[-1] + 1,
            ranks[-1],
        )
