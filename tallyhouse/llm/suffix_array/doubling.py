"""Prefix doubling over the suffixes that start at anchors.

Candidate text is split into phrases at its anchors, so duplicates are split identically. The first sort ranks each
suffix by the bytes of its first phrase. Each later round sorts pairs of a suffix's rank and the rank 1, 2, 4, ...
phrases ahead, doubling the prefix length that a rank represents. A suffix is dropped once its rank is unique, and is
confirmed as a repeat once its prefix reaches the length threshold.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit

from tallyhouse.llm.arrays import changes, run_offsets, substrings
from tallyhouse.llm.corpus import KEY_COLUMNS, Batches, chunk_batches, map_batches
from tallyhouse.llm.suffix_array.anchors import core_length, max_anchor_gap
from tallyhouse.llm.suffix_array.ranking import rank_duplicate_keys
from tallyhouse.llm.suffix_array.windows import (
    SPAN_FIELDS,
    Spans,
    merge_spans,
    group_spans_by_document,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.storage.scratch import ScratchSpace

# An anchor too close to the previous one does not start a phrase, so this many phrases always reach the threshold.
_MAX_PHRASES = 8

# `position` is the phrase index, with a gap between contiguous text segments. The first `needed` phrases of the suffix
# reach the length threshold and end at `stop`; `needed` is null if the segment ends before the threshold.
_SUFFIX_SCHEMA = pa.schema(
    [
        *SPAN_FIELDS,
        ("position", pa.int64()),
        ("needed", pa.int32()),
        ("phrase", pa.binary()),
    ]
)


def find_repeated_prefixes(
    texts: DataFrame, candidates: DataFrame, length: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the merged spans of prefixes of at least `length` bytes shared by two or more anchored suffixes."""
    cores = candidates.select(
        *KEY_COLUMNS,
        col("anchor").alias("start"),
        (col("anchor") + core_length(length)).alias("stop")
    )
    candidate_texts = texts.join(group_spans_by_document(cores), list(KEY_COLUMNS))
    with ScratchSpace(texts.sparkSession) as local_scratch:
        suffixes = local_scratch.table(
            map_batches(
                candidate_texts,
                partial(_generate_suffixes, length=length),
                _SUFFIX_SCHEMA,
            )
        )
        ranks = rank_duplicate_keys(
            suffixes.select("position", "needed", "phrase"),
            ["phrase"],
            ["position"],
            local_scratch,
        )
        confirmed, num_phrases = [ranks.filter("needed = 1")], 1
        while num_phrases < _MAX_PHRASES:
            ranks = rank_duplicate_keys(
                _rank_pairs(ranks, num_phrases),
                ["head", "offset", "tail"],
                ["position"],
                local_scratch,
            )
            confirmed.append(ranks.filter(col("needed") <= 2 * num_phrases))
            num_phrases *= 2
        spans = suffixes.join(union_all(confirmed).select("position"), "position")
        return scratch.table(merge_spans(spans.select(*KEY_COLUMNS, "start", "stop")))


def _rank_pairs(ranks: DataFrame, num_phrases: int) -> DataFrame:
    """Pair head and tail ranks that each cover `num_phrases` phrases. They may overlap in a suffix's final round."""
    pending = ranks.filter(col("needed").isNull() | (col("needed") > num_phrases))
    offset = least(lit(num_phrases), col("needed") - num_phrases)
    heads = pending.select(
        "position", "needed", col("rank").alias("head"), offset.alias("offset")
    )
    tails = ranks.select(col("position").alias("later"), col("rank").alias("tail"))
    return heads.join(tails, col("position") + col("offset") == col("later")).drop(
        "later"
    )


def _generate_suffixes(batches: Batches, length: int) -> Iterator[dict]:
    base_position = TaskContext.get().partitionId() << 40
    for batch in chunk_batches(batches):
        cores = Spans.of(batch)
        is_segment_start = changes(cores.owners)
        is_segment_start[1:] |= np.diff(cores.starts) > max_anchor_gap(length)
        is_phrase_start = is_segment_start.copy()
        is_phrase_start[1:] |= np.diff(cores.starts) * _MAX_PHRASES >= length

        segment_ids = (np.cumsum(is_segment_start) - 1)[is_phrase_start]
        segment_stops = cores.stops[run_offsets(is_segment_start)[1:] - 1][segment_ids]
        starts = cores.starts[is_phrase_start]
        stops = np.minimum(np.append(starts[1:], len(cores.data)), segment_stops)

        phrase_indices = np.arange(len(starts))
        is_short = starts + length > segment_stops
        last_indices = np.where(
            is_short, phrase_indices, np.searchsorted(stops, starts + length)
        )
        positions = base_position + phrase_indices + segment_ids
        yield cores.columns(
            cores.owners[is_phrase_start], starts, stops[last_indices]
        ) | {
            "position": positions,
            "needed": pa.array(last_indices - phrase_indices + 1, mask=is_short),
            "phrase": substrings(cores.data, starts, stops),
        }
        base_position = positions[-1] + 2
