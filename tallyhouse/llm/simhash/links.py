"""Find fingerprints within a small Hamming distance using an inverted index on (position, byte).

Fingerprints within distance d match in at least 8 - d of their 8 byte positions. The index has one posting list per
(position, byte). Each pair is counted once per posting list that contains both fingerprints, and the exact distance
is computed only for pairs that reach the minimum count.

With a single global index, each posting list would hold 1/256 of the corpus. The index is therefore sharded by the
fingerprint bits selected by `mask`. Masks are chosen so that every near-duplicate pair shares at least one shard,
and oversized shards are split recursively by the same rule, so there are no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit

from tallyhouse.llm.arrays import (
    changes,
    expand_ranges,
    lengths_to_offsets,
    position_in_run,
    run_offsets,
    slices_by_size,
)
from tallyhouse.llm.corpus import Batches, map_batches
from tallyhouse.llm.simhash.components import EDGE_SCHEMA, local_components
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import ScratchSpace

_FINGERPRINT_BYTES = 8
_NUM_BANDS = 4
_PAIR_BATCH_SIZE = 2**19

# `shared` is the initial band mask. It selects whole bytes common to the shard; only the other bytes are indexed.
_SHARD_ENTRY_SCHEMA = pa.schema(
    [("fingerprint", pa.int64()), ("shared", pa.int64()), ("mask", pa.int64())]
)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return edges with the same connected components as all pairs of distinct `fingerprints` within `max_distance` bits."""
    band_masks = explode(
        array(*(lit(mask).cast("long") for mask in _initial_band_masks(max_distance)))
    )
    entries = fingerprints.select("fingerprint", band_masks.alias("shared")).withColumn(
        "mask", col("shared")
    )
    finalized_entries = []
    while True:
        entries = entries.withColumn(
            "shard", expr("xxhash64(shared, mask, fingerprint & mask)")
        )
        oversized_shards = scratch.table(
            entries.groupBy("shard").count().filter(col("count") > shard_size)
        )
        if oversized_shards.isEmpty():
            break
        with_counts = scratch.table(
            lookup_join(
                entries, oversized_shards, "shard", "left", spread_by="fingerprint"
            )
        )
        finalized_entries.append(with_counts.filter("count is null").drop("count"))
        split = partial(_split_shards, parts=max_distance + 1)
        entries = scratch.table(
            map_batches(
                with_counts.filter("count is not null"), split, _SHARD_ENTRY_SCHEMA
            ).distinct()
        )

    shards = (
        union_all([*finalized_entries, entries])
        .repartition("shard")
        .sortWithinPartitions("shard", "shared")
    )
    return map_batches(
        shards, partial(_find_shard_edges, max_distance=max_distance), EDGE_SCHEMA
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _initial_band_masks(max_distance: int) -> list[int]:
    """Return a mask per combination of matching 16-bit bands. Near-duplicates differ in at most `max_distance` bands."""
    band_combinations = combinations(
        range(_NUM_BANDS), max(0, _NUM_BANDS - max_distance)
    )
    return [
        _to_signed_int64(sum(0xFFFF << 16 * band for band in bands))
        for bands in band_combinations
    ]


def _split_shards(batches: Batches, parts: int) -> Iterator[dict]:
    """Split the unmasked bits into `parts` groups and emit each entry once per group, with that group added to its mask.

    `parts` must exceed the maximum distance so that every near-duplicate pair matches on at least one group.
    """
    for batch in batches:
        masks, mask_indices = np.unique(batch["mask"].to_numpy(), return_inverse=True)
        unmasked_bits = [
            [1 << bit for bit in range(64) if not mask >> bit & 1]
            for mask in masks.tolist()
        ]
        for part in range(parts):
            added_bits = np.array(
                [_to_signed_int64(sum(bits[part::parts])) for bits in unmasked_bits]
            )
            yield {
                "fingerprint": batch["fingerprint"],
                "shared": batch["shared"],
                "mask": (masks | added_bits)[mask_indices],
            }


def _find_shard_edges(batches: Batches, max_distance: int) -> Iterator[dict]:
    for shards, shared, fingerprints in _rebatch_by_shard(batches):
        bounds = run_offsets(changes(shards, shared))
        for chunk in slices_by_size(
            lengths_to_offsets(np.diff(bounds) ** 2), _PAIR_BATCH_SIZE
        ):
            rows = slice(bounds[chunk.start], bounds[chunk.stop])
            shard_ids = np.cumsum(changes(shards[rows], shared[rows]))
            nodes, roots = local_components(
                *find_near_duplicate_pairs(
                    shard_ids, shared[rows], fingerprints[rows], max_distance
                )
            )
            yield {"left": nodes[nodes != roots], "right": roots[nodes != roots]}


def _rebatch_by_shard(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch input sorted by shard so that no shard is split across batches."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                buffered,
                [batch[name].to_numpy() for name in ("shard", "shared", "fingerprint")],
            ]
        )
        complete, buffered = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield buffered


def find_near_duplicate_pairs(
    shard_ids: np.ndarray,
    shared_masks: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs of fingerprints in the same shard with a Hamming distance of at most `max_distance`."""
    shifts = 8 * np.arange(_FINGERPRINT_BYTES)
    is_indexed = (shared_masks[:, None] >> shifts) & 0xFF == 0
    rows, positions = np.nonzero(is_indexed)
    index_keys = (shard_ids[rows] * _FINGERPRINT_BYTES + positions) * 256 + (
        (fingerprints[rows] >> shifts[positions]) & 0xFF
    )
    order = np.argsort(index_keys, kind="stable")
    postings = rows[order]
    num_preceding = position_in_run(changes(index_keys[order]))

    later, earlier = expand_ranges(
        np.arange(len(postings)) - num_preceding, num_preceding
    )
    pairs, match_counts = np.unique(
        postings[earlier] * len(fingerprints) + postings[later], return_counts=True
    )
    left, right = np.divmod(pairs, len(fingerprints))
    is_candidate = (
        match_counts + (~is_indexed).sum(axis=1)[left]
        >= _FINGERPRINT_BYTES - max_distance
    )

    left = fingerprints[left[is_candidate]]
    right = fingerprints[right[is_candidate]]
    is_near_duplicate = (
        np.unpackbits((left ^ right).view(np.uint8)).reshape(-1, 64).sum(axis=1)
        <= max_distance
    )
    return left[is_near_duplicate], right[is_near_duplicate]
