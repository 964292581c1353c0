import math
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decontamination.leaks import (
    drop_contaminated,
    find_leaks,
    mark_contaminated,
    split_questions_and_answers,
)
from tallyhouse.llm.decontamination.postings import InvertedIndex
from tallyhouse.operators.frames import create_small_df
from tests.comparing import rows_of, column_values
from tests.llm.corpora import documents, random_text, with_clashing_columns


def make_items_df(spark, rows):
    return create_small_df(spark, rows, "item_id long, question string, answer string")


def flatten_with_indices(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.arange(len(lists)), list(map(len, lists))), np.concatenate(
        lists
    )


@pytest.mark.parametrize(("threshold", "block_size"), [(0.05, 1), (0.35, 4), (0.6, 64)])
def test_wand_search_matches_brute_force_bm25(chance, threshold, block_size):
    def sample_terms(count: int) -> list[int]:
        return chance.choices(range(60), [1 / rank for rank in range(1, 61)], k=count)

    entries = [
        list(range(60)),
        *(sample_terms(chance.randint(3, 20)) for _ in range(150)),
    ]
    search_queries = [sample_terms(chance.randint(1, 25)) for _ in range(80)]
    doc_freq = Counter(term for entry in entries for term in set(entry))
    expected = {}
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (
            0.25 + 0.75 * len(entry) / np.mean(list(map(len, entries)))
        )
        idf = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in entry
        }
        weights = {
            term: idf[term] * term_freq * 2.2 / (term_freq + length_norm)
            for term, term_freq in Counter(entry).items()
        }
        for query_id, query_terms in enumerate(search_queries):
            if (
                score := sum(weights.get(term, 0) for term in set(query_terms))
                / sum(weights.values())
            ) >= threshold:
                expected[query_id, entry_id] = score

    hits = InvertedIndex(*flatten_with_indices(entries), block_size).search(
        *flatten_with_indices(search_queries), threshold
    )
    assert len(hits.scores) == len(expected) > 0
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in zip(*hits)
    } == pytest.approx(expected, abs=1e-5)


def test_splits_plain_text_items_into_question_and_answer(spark):
    texts = ["Which is larger? Think. Answer: the sun", "Why? How so? Because."]
    texts += ["a b c d e f", "Only a question?", None]
    items_df = split_questions_and_answers(
        create_small_df(spark, enumerate(texts), "item_id long, text string")
    )
    assert [
        (question, answer.strip()) for _, question, answer in rows_of(items_df)
    ] == [
        ("Which is larger? Think.", "the sun"),
        ("Why? How so?", "Because."),
        ("a b c d", "e f"),
        ("Only a", "question?"),
        ("", ""),
    ]


@pytest.mark.parametrize("index_bytes", [10**6, 4000], ids=["one index", "several"])
def test_detects_leaks_at_any_offset_without_false_positives(
    scattered, chance, index_bytes
):
    items = [
        (item_id, random_text(chance, 20), random_text(chance, 3))
        for item_id in range(60)
    ]
    items += [(60, random_text(chance, 150), random_text(chance, 40))]
    (_, question, answer), (_, long_question, long_answer) = items[0], items[60]
    edited_question = " ".join(
        "other" if position == 9 else word
        for position, word in enumerate(question.split())
    )
    contaminated_texts = [
        f"{random_text(chance, offset)} {question} {answer} {random_text(chance, 70)}"
        for offset in range(0, 70, 3)
    ]
    contaminated_texts += [
        f"Q: {question.upper()}?\nA: {answer}.",
        f"{edited_question} {answer}",
        question,
    ]
    contaminated_texts += [f"{random_text(chance, 500_000)} {question} {answer}"]
    shuffled_question = " ".join(chance.sample(question.split(), 20))
    clean_texts = [
        f"{shuffled_question} {answer}",
        f"{' '.join(question.split()[:7])} {answer}",
        random_text(chance, 5000),
        "",
        None,
    ]
    rows = [
        *enumerate(contaminated_texts),
        *enumerate(clean_texts, start=100),
        (200, f"{long_question} {long_answer} {question}"),
    ]
    rows += [
        (201, long_answer),
        (201, long_answer),
        (201, clean_texts[0]),
        (None, question),
    ]
    edge_case_items = [
        items[0],
        (70, None, None),
        (71, "the", ""),
        (None, random_text(chance, 9), None),
    ]
    docs_df = with_clashing_columns(documents(scattered, rows))
    benchmark_df = with_clashing_columns(
        make_items_df(scattered, items + edge_case_items)
    )

    marked_df = mark_contaminated(docs_df, benchmark_df, index_bytes=index_bytes)
    assert rows_of(marked_df, "doc_id", "contaminated", "item_ids") == [
        *((doc_id, True, [0]) for doc_id in (None, *range(len(contaminated_texts)))),
        *((doc_id, False, []) for doc_id in range(100, 105)),
        *((200, True, [0, 60]), (201, False, []), (201, True, [60]), (201, True, [60])),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df, index_bytes=index_bytes)
    assert clean_df.columns == docs_df.columns and column_values(
        clean_df, "doc_id"
    ) == [*range(100, 105), 201]


def test_scores_are_independent_of_index_shard_count(spark, chance):
    prefix = random_text(chance, 8)
    items = [
        (
            item_id,
            f"{prefix} {random_text(chance, 6 + item_id)}",
            random_text(chance, 3),
        )
        for item_id in range(30)
    ]
    docs_df = documents(
        spark,
        [
            (item_id, f"{random_text(chance, 40)} {question}")
            for item_id, question, _ in items
        ],
    )

    def compute_scores(index_bytes: int) -> dict:
        leaks_df = find_leaks(
            docs_df, make_items_df(spark, items), index_bytes=index_bytes
        )
        return {
            (doc_id, item_id): score
            for doc_id, item_id, score in rows_of(
                leaks_df, "doc_id", "item_id", "score"
            )
        }

    single_shard_scores = compute_scores(10**6)
    assert (
        len(single_shard_scores) >= len(items)
        and min(single_shard_scores.values()) < 0.9
    )
    assert compute_scores(2500) == pytest.approx(single_shard_scores, abs=1e-5)


def test_answer_matches_only_near_its_question(spark, chance):
    question = random_text(chance, 9)
    rows = [
        (1, f"{question} so seven"),
        (2, f"{question} {random_text(chance, 400)} seven"),
    ]
    leaks_df = find_leaks(
        documents(spark, rows), make_items_df(spark, [(5, question, "seven")])
    )
    assert rows_of(
        leaks_df, "doc_id", "question_overlap", "answer_overlap", "matched_words"
    ) == [(1, 1, 1, 10)]


def test_handles_empty_tables(spark):
    assert mark_contaminated(
        documents(spark, []), make_items_df(spark, [(1, "a b c d", "e")])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, "a b c d e")]), make_items_df(spark, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, "a b")]), make_items_df(spark, [(1, "a", "b")])
        ).count()
        == 1
    )


def test_sample_corpus_contamination_matches_substring_search(spark, corpus_dir):
    def read_normalized_texts(table_name: str, id_col: str) -> list[tuple[int, str]]:
        rows = rows_of(read_table(spark, corpus_dir, table_name), id_col, "text")
        return [
            (row_id, " ".join(re.findall(r"\w+", text.lower())))
            for row_id, text in rows
        ]

    items = read_normalized_texts("benchmark", "item_id")
    texts = read_normalized_texts("documents", "doc_id")
    expected_matches = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in texts
    ]
    assert rows_of(queries.benchmark_contamination(spark, corpus_dir)) == [
        (doc_id, bool(item_ids), item_ids) for doc_id, item_ids in expected_matches
    ]
