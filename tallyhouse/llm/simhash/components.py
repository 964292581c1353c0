"""Compute connected components by iterative edge contraction."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from tallyhouse.llm.corpus import Batches, map_batches
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import ScratchSpace

EDGE_SCHEMA = pa.schema([("left", pa.int64()), ("right", pa.int64())])
_ROOTS_SCHEMA = pa.schema([("node", pa.int64()), ("root", pa.int64())])


def connected_components(
    edges: DataFrame, scratch: ScratchSpace, links_at_once: int = 500_000
) -> DataFrame:
    """Return each `node` in the (`left`, `right`) edge list with a `root` that uniquely identifies its component.

    In each round, tasks contract up to `links_at_once` edges at a time, each node picks one of its candidate roots,
    and edges are relabelled with those roots. The choice uses a hash salted with the round number, so even a long
    chain shrinks by a constant factor, and no component has to fit in a single task.
    """
    edges, root_maps = scratch.table(edges), []
    while num_edges := edges.count():
        contract = partial(_contract_edges, links_at_once=links_at_once)
        candidate_roots = map_batches(
            edges.coalesce(num_edges // links_at_once + 1), contract, _ROOTS_SCHEMA
        )
        selected_root = min_by("root", xxhash64("root", lit(len(root_maps))))
        root_maps.append(
            scratch.table(
                candidate_roots.groupBy("node").agg(selected_root.alias("root"))
            )
        )
        relabelled = _replace_with_root(
            _replace_with_root(edges, "left", "right", root_maps[-1], edges),
            "right",
            "left",
            root_maps[-1],
            edges,
        )
        canonical = relabelled.select(
            least("left", "right").alias("left"),
            greatest("left", "right").alias("right"),
        )
        edges = scratch.table(canonical.filter(col("left") != col("right")).distinct())

    roots = root_maps.pop() if root_maps else edges.toDF("node", "root")
    for earlier_roots in reversed(root_maps):
        roots = scratch.table(_compose(earlier_roots, roots))
    return roots


def _replace_with_root(
    df: DataFrame,
    node_col: str,
    salt_col: str,
    roots: DataFrame,
    skew_reference: DataFrame,
) -> DataFrame:
    """Replace each node in `node_col` with its root, leaving unmatched nodes unchanged."""
    joined = lookup_join(
        df,
        roots.toDF(node_col, "followed"),
        node_col,
        "left",
        spread_by=salt_col,
        skewed_like=skew_reference,
    )
    return joined.withColumn(node_col, coalesce("followed", node_col)).drop("followed")


def _compose(earlier_roots: DataFrame, later_roots: DataFrame) -> DataFrame:
    return _replace_with_root(
        earlier_roots, "root", "node", later_roots, earlier_roots
    ).select("node", "root")


def _contract_edges(batches: Batches, links_at_once: int) -> Iterator[dict]:
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["left"].to_numpy(), batch["right"].to_numpy()]]
        )
        while buffer.shape[1] >= links_at_once:
            chunk, buffer = np.hsplit(buffer, [links_at_once])
            yield dict(zip(_ROOTS_SCHEMA.names, local_components(*chunk)))
    yield dict(zip(_ROOTS_SCHEMA.names, local_components(*buffer)))


def local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]
