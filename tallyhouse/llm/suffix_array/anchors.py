"""Select which suffixes to sort, using minimizers as content-defined anchors.

A window's anchor is the position in its first half whose next eight bytes have the lowest hash. Its core is the
half-length substring starting at the anchor. Both depend only on the window's content, so equal windows have equal
cores, and a window with a unique core cannot be a duplicate. Adjacent windows usually share an anchor, giving about
four anchors per window length of text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import changes, position_in_run, run_offsets, to_byte_buffer
from tallyhouse.llm.corpus import KEY_COLUMNS, Batches, map_batches
from tallyhouse.llm.suffix_array.ranking import rank_duplicate_keys
from tallyhouse.llm.suffix_array.windows import (
    HASH_MULTIPLIER,
    SPAN_FIELDS,
    hash_windows,
    sliding_word_view,
)
from tallyhouse.storage.scratch import ScratchSpace

# Windows are scanned in blocks that fit in the CPU cache. The masked bits store a position within a block.
_WINDOWS_PER_BLOCK = 2**16
_POSITION_MASK = np.uint64(2**24 - 1)

_ANCHOR_SCHEMA = pa.schema(
    [*SPAN_FIELDS, ("anchor", pa.int32()), ("core_hash", pa.int64())]
)


def core_length(length: int) -> int:
    return length // 2


def max_anchor_gap(length: int) -> int:
    """Return the number of candidate anchor positions per window, which bounds the gap between adjacent anchors."""
    return length - core_length(length) + 1


def find_candidate_spans(
    texts: DataFrame, length: int, scratch: ScratchSpace
) -> DataFrame:
    """Return spans covering every repeated window of `length` bytes, possibly with nearby false positives.

    All windows in a span share a core hash, identified by `rank`. `anchor` is the anchor of the span's first window.
    """
    with ScratchSpace(texts.sparkSession) as local_scratch:
        anchors = local_scratch.table(
            map_batches(texts, partial(_anchor_spans, length=length), _ANCHOR_SCHEMA)
        )
        return rank_duplicate_keys(
            anchors, ["core_hash"], ["key_hash", "start"], scratch
        )


def _anchor_spans(batches: Batches, length: int) -> Iterator[dict]:
    for batch in batches:
        data, offsets = to_byte_buffer(batch["text"])
        # For each document, the start of its first window and of the first window that crosses into the next document.
        bounds = np.unique(np.concatenate([offsets, offsets[1:] - length + 1]))
        for block_start in range(0, len(data) - length + 1, _WINDOWS_PER_BLOCK):
            block_anchors = block_start + _select_anchors(
                data[block_start : block_start + _WINDOWS_PER_BLOCK + length - 1],
                length,
            )
            block_stop = block_start + len(block_anchors)
            inner_bounds = bounds[
                np.searchsorted(bounds, block_start) : np.searchsorted(
                    bounds, block_stop
                )
            ]
            splits = np.union1d(
                block_start + run_offsets(changes(block_anchors)), inner_bounds
            )
            doc_indices = np.searchsorted(offsets, splits[:-1], "right") - 1
            in_bounds = splits[:-1] + length <= offsets[doc_indices + 1]
            doc_indices, starts, stops = (
                doc_indices[in_bounds],
                splits[:-1][in_bounds],
                splits[1:][in_bounds] + length - 1,
            )
            anchors = block_anchors[starts - block_start]
            hashes = hash_windows(data, anchors, core_length(length))

            # Periodic text produces long runs of the same core. Two spans per run are enough to detect the duplicate.
            runs = run_offsets(position_in_run(changes(doc_indices, hashes)) < 2)
            run_starts, doc_offsets = runs[:-1], offsets[doc_indices[runs[:-1]]]
            yield {
                name: batch[name].take(doc_indices[run_starts]) for name in KEY_COLUMNS
            } | {
                "start": starts[run_starts] - doc_offsets,
                "stop": stops[runs[1:] - 1] - doc_offsets,
                "anchor": anchors[run_starts] - doc_offsets,
                "core_hash": hashes[run_starts],
            }


def _select_anchors(block: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor of each window contained in `block`, breaking ties by earliest position."""
    num_candidates = max_anchor_gap(length)
    min_hashes = (
        sliding_word_view(block)[: len(block) - core_length(length) + 1]
        * HASH_MULTIPLIER
    )
    min_hashes &= ~_POSITION_MASK
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    num_compared = 1
    while num_compared < num_candidates:
        step = min(num_compared, num_candidates - num_compared)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_compared += step
    return (min_hashes & _POSITION_MASK).view(np.int64)
