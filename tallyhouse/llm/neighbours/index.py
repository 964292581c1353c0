"""An index of all vectors by leaf, and searches in it that visit as many leaves as a wanted recall takes."""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exists,
    expr,
    forall,
    lit,
    posexplode,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import expand_ranges, lengths_to_offsets
from tallyhouse.llm.corpus import Batches, bounded_sample, map_batches
from tallyhouse.llm.neighbours import scans
from tallyhouse.llm.neighbours.tree import KMeansTree
from tallyhouse.operators.frames import create_small_df
from tallyhouse.storage.scratch import ScratchSpace, materialize

_SAMPLE_BYTES = 128 * 1024**2
_QUERY_BLOCK_ROWS = 512
_GROWTH_FACTOR = 1.1

_LEAF_ASSIGNMENT_SCHEMA = pa.schema(
    [("vec_id", pa.int64()), ("vector", pa.list_(pa.float64())), ("leaf", pa.int32())]
)


class Calibration(NamedTuple):
    """How many leaves each query visits, and the recall of the probe queries with so many against brute force."""

    visits: int
    recall: float


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """`vec_id` and `vector`, in doubles, of the rows that can take part.

    Those are not rows with a null id, or whose `embedding` is null, zero, or has a null or non-finite component. Rows
    that share an id count as one, with the greatest of their vectors.
    """
    vectors = rows.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall(
        "vector", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    usable = vectors.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    return usable.groupBy("vec_id").agg(F.max("vector").alias("vector"))


class VectorIndex:
    """Every one of the `usable_vectors` under its leaf of a tree.

    The tree is fitted in memory, on at most `sample_rows` vectors and 128 MiB. The leaves are laid end to end and
    cut into shards of about `shard_rows` rows, so a leaf full of copies is spread over as many tasks as it needs.
    Vectors shorter than the longest are padded with zeros. The index lasts as long as the application.
    """

    def __init__(
        self,
        rows: DataFrame,
        sample_rows: int = 50_000,
        branching: int = 16,
        leaf_size: int = 256,
        shard_rows: int = 2048,
        seed: int = 0,
    ):
        with ScratchSpace(rows.sparkSession) as scratch:
            vectors = scratch.table(filter_valid_vectors(rows))
            self._width = width = vectors.agg(F.max(size("vector"))).first()[0] or 1
            sample = bounded_sample(
                vectors, "vec_id", min(sample_rows, _SAMPLE_BYTES // (8 * width)), seed
            ).toArrow()
            points = (
                scans.as_matrix(sample["vector"].combine_chunks(), width)
                if len(sample)
                else np.zeros((1, width))
            )
            self.tree = KMeansTree(points, branching, leaf_size, seed)

            placed = scratch.table(
                map_batches(
                    vectors,
                    partial(_assign_leaves, tree=self.tree, width=width),
                    _LEAF_ASSIGNMENT_SCHEMA,
                )
            )
            counts = placed.groupBy("leaf").count().toArrow().sort_by("leaf")
            leaves = counts["leaf"].to_numpy()
            self._sizes = counts["count"].to_numpy()
            bounds = lengths_to_offsets(self._sizes)
            firsts = bounds[:-1] // shard_rows
            lasts = (bounds[1:] - 1) // shard_rows
            owners, shards = expand_ranges(firsts, lasts - firsts + 1)
            self._layout = scans.ShardLayout(shards, leaves[owners])

            extents = zip(leaves.tolist(), bounds.tolist(), self._sizes.tolist())
            extents = broadcast(
                create_small_df(
                    rows.sparkSession, extents, "leaf int, before long, size long"
                )
            )
            shard = expr(f"(before + pmod(xxhash64(vec_id), size)) div {shard_rows}")
            sharded = (
                placed.join(extents, "leaf")
                .select(*placed.columns, shard.alias("shard"))
                .groupBy("shard")
            )
            packed = sharded.applyInArrow(
                lambda part: scans.pack_shard(part, width),
                from_arrow_schema(scans.SHARD_SCHEMA),
            )
            self._shards = materialize(packed)

    def calibrate(
        self, queries: DataFrame, count: int, recall: float = 0.95, probes: int = 256
    ) -> Calibration:
        """Widen the visits until `probes` of the queries, less two standard errors, find that share of their nearest.

        Their true nearest come from a visit to every leaf. The visits are never too few to hold `count` other rows.
        """
        sample = bounded_sample(
            filter_valid_vectors(queries), "vec_id", probes, seed=1
        ).toArrow()
        points = scans.as_matrix(sample["vector"].combine_chunks(), self._width)
        vectors = dict(zip(sample["vec_id"].to_pylist(), points))
        turns = []
        for row in self._nearest(
            queries.sparkSession.createDataFrame(sample), count, self.tree.leaf_count
        ).collect():
            turn_of = {
                leaf: turn
                for turn, leaf in enumerate(
                    self.tree.best_bins_first(vectors[row.query_id])
                )
            }
            turns.append(
                np.array([turn_of[neighbour.leaf] for neighbour in row.nearest])
            )

        visits = int(np.searchsorted(np.cumsum(np.sort(self._sizes)), count + 1)) + 1
        while turns and visits < self.tree.leaf_count:
            found = np.array([np.mean(needed < visits) for needed in turns])
            if found.mean() - 2 * found.std() / np.sqrt(len(found)) >= recall:
                return Calibration(visits, float(found.mean()))
            visits = ceil(visits * _GROWTH_FACTOR)
        return Calibration(self.tree.leaf_count, 1.0)

    def search(self, queries: DataFrame, count: int, visits: int) -> DataFrame:
        """`query_id`, `rank`, `vec_id` and `score` of the `count` nearest in each query's first `visits` leaves.

        The score is the inner product in double precision, and ties go to the smaller id. A query never finds the row
        with its own id. Without usable queries or candidates the result is empty. Other columns are not returned.
        """
        # Queries that lie together visit the same shards, so blocks of them need far fewer requests.
        placed = map_batches(
            filter_valid_vectors(queries),
            partial(_assign_leaves, tree=self.tree, width=self._width),
            _LEAF_ASSIGNMENT_SCHEMA,
        )
        nearest = self._nearest(placed.orderBy("leaf", "vec_id"), count, visits)
        ranked = nearest.select(
            "query_id", posexplode("nearest").alias("place", "found")
        )
        return ranked.select(
            "query_id", (col("place") + 1).alias("rank"), "found.vec_id", "found.score"
        )

    def _nearest(self, queries: DataFrame, count: int, visits: int) -> DataFrame:
        options = {
            "tree": self.tree,
            "layout": self._layout,
            "width": self._width,
            "block_rows": _QUERY_BLOCK_ROWS,
        }
        requests = map_batches(
            queries,
            partial(scans.route_queries, visits=visits, **options),
            scans.REQUEST_SCHEMA,
        )
        # The work is in the scans, not in the bytes, so the join is kept from being broadcast into a few tasks.
        meetings = requests.join(self._shards.hint("merge"), "shard")
        found = map_batches(
            meetings,
            partial(scans.scan_shards, width=self._width, count=count),
            scans.NEAREST_SCHEMA,
        )
        by_query = found.repartition("query_id").sortWithinPartitions("query_id")
        return map_batches(
            by_query, partial(scans.merge_nearest, count=count), scans.NEAREST_SCHEMA
        )


def find_nearest_neighbours(
    rows: DataFrame, queries: DataFrame, count: int, recall: float = 0.95
) -> DataFrame:
    """Index `rows`, calibrate for `recall` and search. Both tables have `vec_id` and `embedding`.

    The result's `probe_recall` is the recall that the calibration measured.
    """
    index = VectorIndex(rows)
    visits, measured = index.calibrate(queries, count, recall)
    return index.search(queries, count, visits).withColumn(
        "probe_recall", lit(measured)
    )


def _assign_leaves(batches: Batches, tree: KMeansTree, width: int) -> Iterator[dict]:
    for batch in batches:
        leaves = tree.leaves_of(scans.as_matrix(batch["vector"], width))
        yield {"vec_id": batch["vec_id"], "vector": batch["vector"], "leaf": leaves}
