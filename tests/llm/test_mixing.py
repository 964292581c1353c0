from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.mixing.flow import (
    STEPS_PER_EPOCH,
    compute_capped_targets,
    min_cost_max_flow,
)
from tallyhouse.llm.mixing.mixture import mix_sources, build_mixed_corpus
from tallyhouse.llm.mixing.shares import allocate_ranges
from tallyhouse.operators.frames import create_small_df
from tests.comparing import rows_of
from tests.llm.corpora import random_text, with_clashing_columns


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    weights = {"a": 5, "b": 2, "c": 1, None: 1}
    caps = {"a": 10, "b": 40, "c": 99, None: 99, "unweighted": 99}
    assert compute_capped_targets(weights, caps, 100) == {
        "a": 10,
        "b": 40,
        "c": 25,
        None: 25,
        "unweighted": 0,
    }
    assert compute_capped_targets(weights, {"a": 10, "b": 0}, 100) == {"a": 10, "b": 0}


def test_min_cost_max_flow_matches_brute_force(chance):
    patterns = [("a",), ("a", "b"), ("b", "c")]
    arcs = [(pattern, source) for pattern in patterns for source in pattern]
    for _ in range(25):
        sizes = {
            pattern: chance.randint(0, 4) for pattern in chance.sample(patterns, 3)
        }
        quotas = {source: chance.randint(0, 5) for source in "abc"}

        def score_flow(amounts: tuple[int, ...]) -> tuple[int, int]:
            outflow, inflow = Counter(), Counter()
            for (pattern, source), amount in zip(arcs, amounts):
                outflow[pattern] += amount
                inflow[source] += amount
            if any(outflow[key] > 2 * sizes[key] for key in sizes) or any(
                inflow[key] > quotas[key] for key in quotas
            ):
                return -1, 0
            negated_costs = (
                -word * STEPS_PER_EPOCH // sizes[key]
                for key in sizes
                for word in range(1, outflow[key] + 1)
            )
            return sum(amounts), sum(negated_costs)

        flow = min_cost_max_flow(sizes, quotas, max_epochs=2)
        best_score = max(
            map(score_flow, product(*(range(quotas[source] + 1) for _, source in arcs)))
        )
        assert (
            score_flow([flow[source][pattern] for pattern, source in arcs])
            == best_score
        )


def test_assigns_shared_documents_to_minimize_repetition(scattered, chance):
    source_tags = (
        [["wide"]] * 60 + [["wide", "rare"], ["rare", "wide", "rare"]] * 10 + [[], None]
    )
    rows = [
        (key, random_text(chance, 10), tags) for key, tags in enumerate(source_tags)
    ]
    docs_df = create_small_df(
        scattered, rows, "doc_id long, text string, tags array<string>"
    )
    mixture = mix_sources(
        docs_df, {"wide": 3, "rare": 1}, 80 / 82, max_epochs=3, sources=col("tags")
    )

    assert rows_of(mixture.quotas, "source", "source_size", "routed") == [
        ("rare", 200, 200),
        ("wide", 800, 600),
    ]
    assignments = rows_of(mixture.documents.selectExpr("doc_id", "inline(picks)"))
    assert assignments == [
        (key, "wide" if key < 60 else "rare", 0) for key in range(80)
    ]


def test_sampling_depends_on_seed_but_not_partitioning(spark, scattered, chance):
    rows = [
        (key, random_text(chance, chance.randint(1, 30)), "ab"[key % 2])
        for key in range(300)
    ]

    def sample_corpus(session, input_rows: list, seed: int) -> list:
        docs_df = create_small_df(
            session, input_rows, "doc_id long, text string, source string"
        )
        return rows_of(build_mixed_corpus(docs_df, [3, 1], max_epochs=2, seed=seed))

    baseline = sample_corpus(spark, rows, 1)
    assert (
        baseline
        == sample_corpus(scattered, rows[::-1], 1)
        != sample_corpus(spark, rows, 2)
    )
    total_words = sum(len(text.split()) for _, text, _ in rows)
    for source, fraction, copy_counts in (("a", 0.75, {1, 2}), ("b", 0.25, {1})):
        source_rows = [row for row in baseline if row[2] == source]
        assert (
            abs(
                sum(len(text.split()) for _, text, _ in source_rows)
                - fraction * total_words
            )
            <= 16
        )
        assert set(Counter(source_rows).values()) == copy_counts


def test_allocations_are_disjoint_within_an_epoch(chance):
    for _ in range(300):
        long_sizes = {
            draw: chance.randint(1, 50) for draw in range(chance.randint(1, 6))
        }
        short_doc_words = chance.choice([0, 10, 500])
        total_words = short_doc_words + sum(long_sizes.values())
        targets = {
            source: chance.randint(0, total_words) for source in ("a", "b", None)
        }
        position_counts, allocated = Counter(), Counter()
        for source, epoch, low, high, selected, skipped in allocate_ranges(
            targets, total_words, long_sizes
        ):
            assert 0 <= low <= high <= short_doc_words and sorted(
                selected + skipped
            ) == list(long_sizes)
            position_counts.update(
                (epoch, pos)
                for pos in (*range(low, high), *(~draw for draw in selected))
            )
            allocated[source] += high - low + sum(map(long_sizes.get, selected))
        assert set(position_counts.values()) <= {1}
        assert all(
            abs(allocated[source] - words) <= max(long_sizes.values())
            for source, words in targets.items()
        )


@pytest.mark.parametrize("seed", range(2))
def test_meets_source_targets_with_long_documents_and_duplicate_rows(
    scattered, chance, seed
):
    rows = [(key, random_text(chance, 2), "abcd"[key % 4]) for key in range(2400)]
    rows += [(-1, random_text(chance, 900), "a"), (-2, random_text(chance, 1100), "b")]
    rows += [(-3, random_text(chance, 2), "c")] * 500 + [
        (None, random_text(chance, 3), "d")
    ] * 350
    rows += [
        (-size, random_text(chance, size), "few") for size in (1000, 300, 250, 250, 200)
    ]
    docs_df = create_small_df(
        scattered, rows, "doc_id long, text string, source string"
    )
    sizes = {"a": 2100, "b": 2300, "c": 2200, "d": 2250, "few": 2000}

    mixture = mix_sources(docs_df, sizes, budget=1.5, max_epochs=2, seed=seed)
    sampled_words = dict(rows_of(mixture.documents.groupBy("source").sum("taken")))
    assert sampled_words == pytest.approx(
        {source: 1.5 * size for source, size in sizes.items()}, abs=1
    )
    assert mixture.documents.where("taken not in (size, 2 * size)").isEmpty()


def test_handles_edge_case_rows(scattered):
    rows = [
        (1, "a\tb\x0bc d", "É"),
        (2, None, "É"),
        (3, "", "empty"),
        (4, "x y", "Z"),
        (4, "x y", "Z"),
    ]
    rows += [(None, "w " * 300_000, None)]
    docs_df = with_clashing_columns(
        create_small_df(scattered, rows, "doc_id long, text string, source string")
    )
    mixture = mix_sources(docs_df, (5, 2, 1), budget=2, max_epochs=2)

    expected = [
        (None, 300_000, 600_000),
        (1, 3, 6),
        (2, 0, 0),
        (3, 0, 0),
        (4, 2, 4),
        (4, 2, 4),
    ]
    assert rows_of(mixture.documents, "doc_id", "size", "taken") == expected
    assert rows_of(mixture.quotas, "source", "target") == [
        (None, 600_000),
        ("Z", 8),
        ("empty", 0),
        ("É", 6),
    ]
    mixed_df = build_mixed_corpus(docs_df, (5, 2, 1), budget=2, max_epochs=2)
    assert mixed_df.columns == docs_df.columns
    assert rows_of(mixed_df, "doc_id", "size") == [
        (key, "mine") for key in (None, None, 1, 1, 4, 4, 4, 4)
    ]
    assert build_mixed_corpus(docs_df.limit(0), [1]).isEmpty()
    with pytest.raises(ValueError, match="patterns"):
        mix_sources(docs_df, [1], max_patterns=3)


def test_meets_source_targets_on_sample_corpus(spark, corpus_dir):
    corpus = read_table(spark, corpus_dir, "documents").toPandas()
    result = (
        queries.source_mixture(spark, corpus_dir).toPandas().merge(corpus, on="doc_id")
    )
    assert (
        len(result) == len(corpus)
        and (result["size"] == result.text.str.split().str.len()).all()
    )
    assert (result.taken <= 2 * result["size"]).all()

    sources = result.groupby("source").agg(
        words=("size", "sum"),
        longest=("size", "max"),
        target=("target", "first"),
        taken=("taken", "sum"),
    )
    assert sources.target.sum() == pytest.approx(1.5 * sources.words.sum())
    assert ((sources.taken - sources.target).abs() <= sources.longest / 2 + 1).all()
    assert sources.taken.tolist() == pytest.approx(sources.target.tolist(), rel=0.005)
    per_weight = sources.target / [(5, 2, 1)[i % 3] for i in range(len(sources))]
    is_capped = sources.target == 2 * sources.words
    assert is_capped.any() and per_weight[~is_capped].tolist() == pytest.approx(
        [per_weight.max()] * sum(~is_capped)
    )
