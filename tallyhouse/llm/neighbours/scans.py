"""Executor-side search steps: route query blocks to shards, scan the visited leaves, and merge the top-k results."""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import changes, expand_ranges, position_in_run, run_offsets
from tallyhouse.llm.corpus import Batches
from tallyhouse.llm.neighbours.tree import KMeansTree

# Shards and query blocks are serialized as raw NumPy array bytes.
SHARD_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        *((name, pa.binary()) for name in ("leaves", "vec_ids", "vectors")),
    ]
)
REQUEST_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        *(
            (name, pa.binary())
            for name in ("query_ids", "queries", "wanted_leaves", "visits")
        ),
    ]
)
_NEIGHBOUR_TYPE = pa.struct(
    [("vec_id", pa.int64()), ("score", pa.float64()), ("leaf", pa.int32())]
)
NEAREST_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("nearest", pa.list_(_NEIGHBOUR_TYPE))]
)


class ShardLayout(NamedTuple):
    """Parallel arrays with one entry per (shard, leaf) pair that has rows, sorted by shard and leaf."""

    shards: np.ndarray
    leaves: np.ndarray


class _Candidates(NamedTuple):
    query_ids: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray
    leaves: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Candidates":
        return _Candidates(*(column[indexer] for column in self))

    def best(self, count: int) -> "_Candidates":
        order = np.lexsort((self.vec_ids, -self.scores, self.query_ids))
        return self.take(order[position_in_run(changes(self.query_ids[order])) < count])

    def by_query(self) -> dict:
        offsets = run_offsets(changes(self.query_ids))
        neighbours = pa.StructArray.from_arrays(
            list(self[1:]), fields=list(_NEIGHBOUR_TYPE)
        )
        return {
            "query_id": self.query_ids[offsets[:-1]],
            "nearest": pa.ListArray.from_arrays(offsets, neighbours),
        }


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert lists of doubles to matrix rows, zero-padded or truncated to `width`."""
    values = vectors.flatten().to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    if (lengths == width).all():
        return values.reshape(-1, width)
    rows, columns = expand_ranges(np.zeros(len(vectors), np.int64), lengths)
    matrix = np.zeros((len(vectors), width))
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def pack_shard(table: pa.Table, width: int) -> pa.Table:
    table = table.sort_by([("leaf", "ascending"), ("vec_id", "ascending")])
    arrays = (
        table["leaf"].to_numpy(),
        table["vec_id"].to_numpy(),
        as_matrix(table["vector"].combine_chunks(), width),
    )
    return pa.table(
        [table["shard"][:1], *([array.tobytes()] for array in arrays)], SHARD_SCHEMA
    )


def route_queries(
    batches: Batches,
    tree: KMeansTree,
    layout: ShardLayout,
    width: int,
    visits: int,
    block_rows: int,
) -> Iterator[dict]:
    """Yield one request per query block and visited shard, with the relevant queries and a leaf-by-query visit bitmap."""
    shard_offsets = run_offsets(changes(layout.shards))
    for block in (
        batch[start : start + block_rows]
        for batch in batches
        for start in range(0, len(batch), block_rows)
    ):
        query_ids = block["vec_id"].to_numpy()
        queries = as_matrix(block["vector"], width)
        is_visited = np.zeros((len(queries), tree.node_count), bool)
        for row, query in enumerate(queries):
            is_visited[row, list(islice(tree.best_bins_first(query), visits))] = True
        for start, stop in zip(shard_offsets[:-1], shard_offsets[1:]):
            visit_mask = is_visited[:, layout.leaves[start:stop]]
            if (query_mask := visit_mask.any(axis=1)).any():
                arrays = (
                    query_ids[query_mask],
                    queries[query_mask],
                    layout.leaves[start:stop],
                    np.packbits(visit_mask[query_mask].T),
                )
                yield dict(
                    zip(
                        REQUEST_SCHEMA.names,
                        [
                            [layout.shards[start]],
                            *([array.tobytes()] for array in arrays),
                        ],
                    )
                )


def scan_shards(batches: Batches, width: int, count: int) -> Iterator[dict]:
    """For each request, yield every query's `count` nearest neighbours among the leaves it visits in that shard."""
    for batch in batches:
        for row in range(len(batch)):
            packed = {name: batch[name][row].as_py() for name in batch.schema.names}
            yield _scan_shard(packed, width, count).best(count).by_query()


def _scan_shard(packed: dict[str, bytes], width: int, count: int) -> _Candidates:
    leaves, requested_leaves = (
        np.frombuffer(packed[name], np.int32) for name in ("leaves", "wanted_leaves")
    )
    vec_ids, query_ids = (
        np.frombuffer(packed[name], np.int64) for name in ("vec_ids", "query_ids")
    )
    vectors, queries = (
        np.frombuffer(packed[name]).reshape(-1, width)
        for name in ("vectors", "queries")
    )
    visit_mask = np.unpackbits(
        np.frombuffer(packed["visits"], np.uint8),
        count=len(requested_leaves) * len(queries),
    )

    scores = np.full((len(queries), len(vectors)), -np.inf)
    starts, stops = np.searchsorted(leaves, [requested_leaves, requested_leaves + 1])
    for start, stop, query_mask in zip(
        starts, stops, visit_mask.view(bool).reshape(len(requested_leaves), -1)
    ):
        scores[query_mask, start:stop] = queries[query_mask] @ vectors[start:stop].T
    scores[query_ids[:, None] == vec_ids] = -np.inf

    # Matrix multiplication can round identical vectors differently depending on their position. Rescore all candidates
    # within the rounding error of the top k, summing components in a fixed order so that ties are exact.
    kth = max(len(vectors) - count, 0)
    error_bounds = (
        4
        * width
        * np.finfo(float).eps
        * np.abs(queries).sum(axis=1)
        * np.abs(vectors).max()
    )
    thresholds = np.maximum(
        np.partition(scores, kth, axis=1)[:, kth] - error_bounds, np.finfo(float).min
    )
    query_indices, vector_indices = np.nonzero(scores >= thresholds[:, None])
    exact_scores = np.zeros(len(vector_indices))
    for component in range(width):
        exact_scores += (
            queries[query_indices, component] * vectors[vector_indices, component]
        )
    return _Candidates(
        query_ids[query_indices],
        vec_ids[vector_indices],
        exact_scores,
        leaves[vector_indices],
    )


def merge_nearest(batches: Batches, count: int) -> Iterator[dict]:
    """Merge partial results into the `count` nearest neighbours per query. The input must be sorted by query id."""
    pending = []
    for batch in batches:
        query_ids = batch["query_id"].to_numpy()[
            pc.list_parent_indices(batch["nearest"]).to_numpy()
        ]
        batch_candidates = _Candidates(
            query_ids,
            *(field.to_numpy() for field in batch["nearest"].flatten().flatten()),
        )
        top_k = _Candidates(*map(np.concatenate, zip(batch_candidates, *pending))).best(
            count
        )
        is_last_query = top_k.query_ids == batch["query_id"][-1].as_py()
        pending = [top_k.take(is_last_query)]
        yield top_k.take(~is_last_query).by_query()
    yield from (candidates.by_query() for candidates in pending)
