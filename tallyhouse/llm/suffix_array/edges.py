"""Resolve the exact byte boundaries of repeated spans.

Prefix doubling matches start and stop at anchors, so they can miss bytes at either end of a repeat, or an entire
repeat that barely meets the length threshold. Candidate windows overlapping these unresolved bytes are compared
directly with the other windows that have the same core.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import (
    changes,
    expand_ranges,
    lengths_to_offsets,
    position_in_run,
    run_offsets,
    slices_by_size,
    substrings,
    to_byte_buffer,
)
from tallyhouse.llm.corpus import KEY_COLUMNS, Batches, map_batches
from tallyhouse.llm.suffix_array.windows import (
    SPAN_FIELDS,
    Spans,
    group_spans_by_document,
    hash_windows,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import ScratchSpace

# Target number of windows compared per bucket.
BUCKET_WINDOWS = 2**19
# Skew threshold: a core's windows are shuffled together as text segments unless their count exceeds this.
CROWD_WINDOWS = 2**14
_COMPARISON_BATCH_BYTES = 2**22

_SPAN_SCHEMA = pa.schema(SPAN_FIELDS)
_SEGMENT_SCHEMA = pa.schema([*SPAN_FIELDS, ("text", pa.binary())])
_BUCKET_SCHEMA = pa.schema(
    [("bucket", pa.int64()), ("pieces", pa.list_(pa.struct(_SEGMENT_SCHEMA)))]
)


def find_boundary_repeats(
    texts: DataFrame,
    candidates: DataFrame,
    confirmed: DataFrame,
    length: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return spans of repeated windows, including all those not fully covered by the `confirmed` spans."""
    with ScratchSpace(texts.sparkSession) as local_scratch:
        cores = local_scratch.table(
            _find_unresolved_cores(candidates, confirmed, length)
        )
        num_buckets = (
            cores.agg(F.sum("windows")).first()[0] or 0
        ) // BUCKET_WINDOWS + 1
        skew_flags = cores.select(
            "rank", (col("windows") > CROWD_WINDOWS).alias("is_crowded")
        )
        unresolved = group_spans_by_document(
            lookup_join(
                candidates.drop("anchor"), skew_flags, "rank", spread_by="key_hash"
            )
        )
        with_spans = texts.join(unresolved, list(KEY_COLUMNS))
        bucketed = map_batches(
            with_spans,
            partial(_bucket_windows, length=length, buckets=num_buckets),
            _BUCKET_SCHEMA,
        )

        def compare_windows(bucket: pa.Table) -> pa.Table:
            return _find_repeated_spans(
                bucket["pieces"].combine_chunks().flatten(), length
            )

        return scratch.table(
            bucketed.groupBy("bucket").applyInArrow(
                compare_windows, from_arrow_schema(_SPAN_SCHEMA)
            )
        )


def _find_unresolved_cores(
    candidates: DataFrame, confirmed: DataFrame, length: int
) -> DataFrame:
    """Return the cores that have a window not covered by a confirmed span, with their total window counts."""
    # Confirmed spans have a null rank, so they sort before candidates with the same start.
    running_window = (
        Window.partitionBy(*KEY_COLUMNS)
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    confirmed_stop = F.max(when(col("rank").isNull(), col("stop")).otherwise(0)).over(
        running_window
    )
    spans = candidates.unionByName(confirmed, allowMissingColumns=True).withColumn(
        "is_open", col("stop") > confirmed_stop
    )
    window_count = F.sum(col("stop") - col("start") - length + 1)
    cores = spans.where("rank is not null").groupBy("rank")
    return (
        cores.agg(window_count.alias("windows"), bool_or("is_open").alias("is_open"))
        .where("is_open")
        .drop("is_open")
    )


def _bucket_windows(batches: Batches, length: int, buckets: int) -> Iterator[dict]:
    """Hash-partition windows so that equal windows are compared in the same bucket.

    Windows of a skewed core are partitioned individually by their own hash. Only two copies of each such window per
    chunk need further comparison. The rest are confirmed duplicates and are shuffled without their text.
    """
    for batch in batches:
        spans = Spans.of(batch)
        fields = batch["spans"].flatten()
        is_skewed = fields.field("is_crowded").to_numpy(zero_copy_only=False)
        ranks = fields.field("rank").to_numpy()
        core_hashes = hash_windows(
            ranks.view(np.uint8), ranks.itemsize * np.arange(len(ranks)), ranks.itemsize
        )
        span_hashes = batch["key_hash"].to_numpy()[spans.owners] ^ spans.starts
        counts = spans.stops - spans.starts - length + 1

        for chunk in slices_by_size(lengths_to_offsets(counts), BUCKET_WINDOWS):
            span_indices, starts = expand_ranges(spans.starts[chunk], counts[chunk])
            span_indices += chunk.start
            hashes = core_hashes[span_indices]
            is_confirmed = np.zeros(len(starts), bool)
            skewed = np.flatnonzero(is_skewed[span_indices])
            hashes[skewed] = hash_windows(spans.data, starts[skewed], length)
            is_confirmed[skewed] = _excess_duplicate_mask(
                find_representative_windows(
                    spans.data, starts[skewed], hashes[skewed], length
                )
            )
            bucket_ids = (
                np.where(is_confirmed, span_hashes[span_indices], hashes) % buckets
            )

            runs = run_offsets(changes(span_indices, bucket_ids, is_confirmed))
            bucket_order = np.argsort(bucket_ids[runs[:-1]], kind="stable")
            first_indices = runs[:-1][bucket_order]
            last_indices = runs[1:][bucket_order] - 1
            segment_starts = starts[first_indices]
            segment_stops = starts[last_indices] + length
            text = substrings(
                spans.data,
                segment_starts,
                np.where(is_confirmed[first_indices], segment_starts, segment_stops),
            )
            columns = spans.columns(
                spans.owners[span_indices[first_indices]], segment_starts, segment_stops
            ) | {"text": text}
            offsets = run_offsets(changes(bucket_ids[first_indices]))
            segments = pa.RecordBatch.from_pydict(
                columns, _SEGMENT_SCHEMA
            ).to_struct_array()
            yield {
                "bucket": bucket_ids[first_indices][offsets[:-1]],
                "pieces": pa.ListArray.from_arrays(offsets, segments),
            }


def _excess_duplicate_mask(groups: np.ndarray) -> np.ndarray:
    """Return a mask selecting every item after the first two in its group."""
    order = np.argsort(groups, kind="stable")
    is_excess = np.zeros(len(groups), bool)
    is_excess[order] = position_in_run(changes(groups[order])) >= 2
    return is_excess


def _find_repeated_spans(pieces: pa.StructArray, length: int) -> pa.Table:
    """Return spans of duplicate windows in `pieces`, plus the already confirmed segments, which have empty text."""
    data, offsets = to_byte_buffer(pieces.field("text"))
    segment_indices, starts = expand_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0)
    )
    representatives = find_representative_windows(
        data, starts, hash_windows(data, starts, length), length
    )
    is_duplicate = np.bincount(representatives)[representatives] > 1

    runs = run_offsets(changes(segment_indices, is_duplicate))
    is_duplicate_run = is_duplicate[runs[:-1]]
    run_starts = runs[:-1][is_duplicate_run]
    counts = np.diff(runs)[is_duplicate_run]
    run_segments = segment_indices[run_starts]
    span_starts = (
        pieces.field("start").to_numpy()[run_segments]
        + starts[run_starts]
        - offsets[run_segments]
    )
    columns = {name: pieces.field(name).take(run_segments) for name in KEY_COLUMNS} | {
        "start": span_starts
    }
    confirmed = (
        pa.Table.from_struct_array(pieces)
        .select(_SPAN_SCHEMA.names)
        .filter(np.diff(offsets) == 0)
    )
    return pa.concat_tables(
        [
            pa.table(
                columns | {"stop": span_starts + counts - 1 + length}, _SPAN_SCHEMA
            ),
            confirmed.cast(_SPAN_SCHEMA),
        ]
    )


def find_representative_windows(
    data: np.ndarray, starts: np.ndarray, hashes: np.ndarray, length: int
) -> np.ndarray:
    """Map identical windows to the index of one representative. Bytes are compared to rule out hash collisions."""
    representatives = np.arange(len(starts))
    pending = np.argsort(hashes)
    while len(pending):
        windows = sliding_window_view(data, length)
        candidates = pending[
            np.arange(len(pending)) - position_in_run(changes(hashes[pending]))
        ]
        pending, candidates = (
            pending[pending != candidates],
            candidates[pending != candidates],
        )
        is_equal = np.zeros(len(pending), bool)
        for chunk in slices_by_size(
            length * np.arange(len(pending) + 1), _COMPARISON_BATCH_BYTES
        ):
            is_equal[chunk] = (
                windows[starts[pending[chunk]]] == windows[starts[candidates[chunk]]]
            ).all(axis=1)
        representatives[pending[is_equal]] = candidates[is_equal]
        pending = pending[~is_equal]
    return representatives
