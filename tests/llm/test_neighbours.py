import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.neighbours.index import VectorIndex, find_nearest_neighbours
from tallyhouse.llm.neighbours.tree import KMeansTree
from tallyhouse.operators.frames import create_small_df
from tests.comparing import rows_of
from tests.llm.corpora import with_clashing_columns


def make_vectors_df(spark, rows):
    return create_small_df(spark, rows, "vec_id long, embedding array<double>")


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids, count: int
) -> list[tuple]:
    neighbours = []
    for query_id in sorted(query_ids):
        scores = {
            key: float(np.cumsum(np.multiply(vectors[query_id], vector))[-1])
            for key, vector in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda key: (-scores[key], key)
        )[:count]
        neighbours += [
            (query_id, rank, key, scores[key])
            for rank, key in enumerate(top_ids, start=1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    def to_scored_pairs(rows: list[tuple]) -> set[tuple]:
        return {(query_id, key, score) for query_id, _, key, score in rows}

    return len(to_scored_pairs(actual) & to_scored_pairs(expected)) / len(expected)


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    return rng.normal(size=(40, 16))[rng.integers(40, size=count)] + 0.3 * rng.normal(
        size=(count, 16)
    )


def test_best_bin_first_visits_each_leaf_once_and_best_leaf_early():
    points = make_clustered_vectors(2000)
    tree = KMeansTree(points, branching=4, leaf_size=40, seed=0)
    leaves = tree.leaves_of(points)
    visit_order = list(tree.best_bins_first(points[0]))
    assert (
        sorted(visit_order) == sorted(set(leaves))
        and len(visit_order) == tree.leaf_count > 50
    )
    assert (
        np.bincount(leaves).max() <= 40
        and leaves[np.argmax(points @ points[0])] in visit_order[:5]
    )


def test_calibration_reaches_target_recall_with_few_leaf_visits(scattered):
    vectors = dict(enumerate(make_clustered_vectors(2000).tolist()))
    vectors_df = make_vectors_df(scattered, vectors.items())
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    index = VectorIndex(
        vectors_df, sample_rows=1000, branching=4, leaf_size=20, shard_rows=300
    )

    loose, strict = (
        index.calibrate(queries_df, 10, target_recall, probes=50)
        for target_recall in (0.5, 0.97)
    )
    assert (
        loose.visits <= strict.visits < index.tree.leaf_count / 3
        and strict.recall >= 0.97
    )
    assert (
        recall(
            rows_of(index.search(queries_df, 10, strict.visits)),
            brute_force_neighbours(vectors, range(0, 2000, 20), 10),
        )
        >= 0.9
    )


def test_exhaustive_search_is_exact_with_many_duplicate_vectors(scattered):
    points = make_clustered_vectors(600)
    points[::3] = 3 * points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_vectors_df(scattered, vectors.items())
    index = VectorIndex(vectors_df, branching=3, leaf_size=30, shard_rows=64)
    neighbours_df = index.search(
        vectors_df.filter("vec_id % 20 = 0"), 7, index.tree.leaf_count
    )
    assert rows_of(neighbours_df) == brute_force_neighbours(
        vectors, range(0, 600, 20), 7
    )


def test_handles_edge_case_rows(scattered):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [0.5, 9.0]),
        (2, [3.0]),
        (3, [-1.0, 2.0, 5.0]),
    ]
    vectors_df = with_clashing_columns(
        make_vectors_df(
            scattered,
            [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=10)],
        )
    )
    actual = rows_of(
        find_nearest_neighbours(vectors_df, vectors_df, 20).drop("probe_recall")
    )
    assert actual == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 3.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, -3.0),
        (3, 1, 1, 3.0),
        (3, 2, 2, -3.0),
    ]


def test_returns_empty_without_candidates_or_queries(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(0, [1.0])])
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert find_nearest_neighbours(vectors_df, queries_df, 3).isEmpty()


def test_recall_on_sample_embeddings(spark, corpus_dir):
    vectors = dict(
        rows_of(read_table(spark, corpus_dir, "embeddings"), "vec_id", "embedding")
    )
    expected = brute_force_neighbours(
        vectors, [key for key in vectors if key % 20 == 0], 20
    )
    result = queries.embedding_neighbours(spark, corpus_dir).toArrow()
    actual = rows_of(result.drop_columns("probe_recall"))
    assert result["probe_recall"].unique().to_pylist() == [
        pytest.approx(recall(actual, expected))
    ]
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.9
