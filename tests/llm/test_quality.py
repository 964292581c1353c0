import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.quality.additive import fit_additive_model
from tallyhouse.llm.quality.classifier import fit_quality_model, score_quality
from tallyhouse.llm.quality.signals import SIGNALS, compute_signals
from tallyhouse.operators.frames import create_small_df
from tests.comparing import rows_of, column_values
from tests.llm.corpora import documents, random_text, with_clashing_columns


def test_computes_signals_independently_per_text():
    texts = ["", "Go go go!\nGo go go!\n\nthen $5", "5", ""]
    signals = compute_signals(pa.array(texts))
    expected = dict(
        words=8,
        distinct_word_share=3 / 8,
        top_word_share=6 / 8,
        doubled_word_share=5 / 8,
    )
    expected |= dict(
        distinct_pair_share=4 / 8, distinct_line_share=2 / 3, finished_line_share=2 / 3
    )
    expected |= dict(
        upper_case_share=2 / 28, symbol_share=1 / 28, doubled_byte_share=1 / 28
    )
    assert {
        name: signals[1, SIGNALS.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not signals[[0, 3]].any()
    assert np.array_equal(
        signals, np.vstack([compute_signals(pa.array([text])) for text in texts])
    )


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def accuracy(model) -> float:
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    pairwise_model = fit_additive_model(features[:3000], labels[:3000], pairs=1)
    assert (
        pairwise_model.terms[-1].features == (1, 3) and accuracy(pairwise_model) > 0.95
    )
    assert accuracy(fit_additive_model(features[:3000], labels[:3000], pairs=0)) < 0.6


def test_additive_model_learns_nonlinear_shape_function():
    features = np.column_stack([np.linspace(-3, 3, 2000), np.ones(2000)])
    model = fit_additive_model(features, (np.abs(features[:, 0]) < 1).astype(int))
    low, middle, high = model.probabilities(np.array([[-9.0, 1], [0, 1], [9, 1]]))
    assert low < 0.1 and middle > 0.9 and high < 0.1


def test_handles_edge_case_rows_and_labels(scattered, chance):
    rows = [
        (key, random_text(chance, 60) + "." if key % 2 else "BUY!! " * (10 + key))
        for key in range(60)
    ]
    labels = [(key, key % 2) for key in range(50)] * 2 + [
        (None, 1),
        (50, None),
        (51, 0),
        (51, 1),
        (999, 1),
    ]
    rows += [
        (70, None),
        (71, ""),
        (None, rows[1][1]),
        (1, rows[1][1]),
        (72, random_text(chance, 500_000)),
    ]
    docs_df = with_clashing_columns(documents(scattered, rows))

    labels_df = with_clashing_columns(
        create_small_df(scattered, labels, "doc_id long, quality int")
    )
    model = fit_quality_model(docs_df, labels_df, max_rows=40)
    scored_rows = rows_of(score_quality(docs_df, model), "doc_id", "score", "label")
    scores = {doc_id: score for doc_id, score, _ in scored_rows}
    assert len(scored_rows) == len(rows) and {label for *_, label in scored_rows} == {
        "mine"
    }
    assert [round(scores[key]) for key in range(50, 60)] == [0, 1] * 5
    assert (
        scores[70] == scores[71]
        and scores[None] == scores[1]
        and all(0 <= score <= 1 for score in scores.values())
    )


def test_handles_empty_documents_and_labels(spark):
    model = fit_quality_model(
        documents(spark, []), create_small_df(spark, [], "doc_id long, quality int")
    )
    assert column_values(
        score_quality(documents(spark, [(1, "text")]), model), "score"
    ) == [0.5]
    assert score_quality(documents(spark, []), model).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, corpus_dir, tmp_path):
    labels_df = read_table(spark, corpus_dir, "labels")
    result = rows_of(queries.quality_scores(spark, corpus_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, *_ in result
    )
    assert all(predicted == (score >= 0.7) for *_, score, predicted in result)
    labels = dict(rows_of(labels_df, "doc_id", "quality"))
    assert (
        np.mean(
            [
                labels[key] == predicted
                for key, held_out, _, predicted in result
                if held_out and key in labels
            ]
        )
        > 0.95
    )

    flipped_df = labels_df.selectExpr(
        "doc_id",
        "if(crc32(binary(string(doc_id))) % 4 = 2, 1 - quality, quality) as quality",
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, corpus_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows_of(queries.quality_scores(spark, str(tmp_path))) == result
