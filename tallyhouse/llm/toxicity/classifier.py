"""Fit the toxicity model on labelled documents, and score a corpus with it."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tallyhouse.llm.corpus import (
    map_texts,
    prompt_shuffle_cleanup,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from tallyhouse.llm.labels import (
    join_labelled_texts,
    sample_labelled_texts,
    collect_training_table,
    clean_labels,
)
from tallyhouse.llm.quality.additive import sigmoid
from tallyhouse.llm.toxicity.context import EVIDENCE_COLUMNS, compute_evidence
from tallyhouse.llm.toxicity.lexicon import (
    SEED_TERMS,
    Lexicon,
    learn_lexicon,
    count_word_usage,
)
from tallyhouse.storage.scratch import ScratchSpace

# Prior intercept and evidence weights. With these defaults, one insult is enough to classify a sentence as toxic,
# while a full page needs several.
_PRIOR_WEIGHTS = np.array([-4.0, 2.5, 2.0, 0.3])
_CALIBRATION_FOLDS = 4
_NEWTON_STEPS = 50


class ToxicityModel(NamedTuple):
    """A lexicon and the logistic regression weights that map log-transformed evidence to a toxicity probability."""

    lexicon: Lexicon
    weights: np.ndarray

    def assess(self, texts: Column) -> Column:
        """Return a struct column with the `EVIDENCE_COLUMNS` and `score` for each text."""
        field_names = (*EVIDENCE_COLUMNS, "score")

        def score_chunk(chunk: pa.Array) -> pa.Array:
            evidence = compute_evidence(chunk, self.lexicon)
            scores = sigmoid((_design(evidence) * self.weights).sum(axis=1))
            return pa.StructArray.from_arrays([*evidence.T, scores], field_names)

        return map_texts(
            texts, score_chunk, ", ".join(f"{name} double" for name in field_names)
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    seed_terms: Sequence[str] = SEED_TERMS,
    max_terms: int | None = None,
    max_rows: int = 20_000,
) -> ToxicityModel:
    """Fit a model that predicts the 0/1 column `label` of `labels` from text alone.

    The lexicon is learned from all labelled documents and includes every term indicative of toxicity. If it exceeds
    `max_terms`, a warning is issued and terms covered by a stem are dropped first. The weights are fitted on at most
    `max_rows` documents from a holdout fold, using a lexicon learned from the other folds, so they reflect performance
    on unseen text. Null and conflicting labels are ignored. Repeated labels and identical (text, label) pairs are
    deduplicated. With no labels, the model falls back to the seed terms and default weights.
    """
    spark = documents.sparkSession
    is_holdout = pmod(F.hash("doc_id"), lit(_CALIBRATION_FOLDS)) == 0
    with prompt_shuffle_cleanup(spark), ScratchSpace(spark) as scratch:
        valid_labels = scratch.table(clean_labels(labels, label))
        with ScratchSpace(spark) as text_scratch:
            grouped_texts = join_labelled_texts(
                documents, valid_labels, text_scratch
            ).groupBy("text", "label")
            examples = text_scratch.table(
                grouped_texts.agg(F.min("doc_id").alias("doc_id"))
            )
            holdout_usage, train_usage = (
                scratch.table(count_word_usage(examples.filter(split)))
                for split in (is_holdout, ~is_holdout)
            )
            calibration_model = ToxicityModel(
                learn_lexicon(train_usage, seed_terms, max_terms), _PRIOR_WEIGHTS
            )
            holdout = sample_labelled_texts(
                examples,
                examples.filter(is_holdout).select("doc_id", "label").distinct(),
                max_rows,
            )
            features = with_struct_fields(
                holdout, calibration_model.assess(col("text"))
            ).select("doc_id", "label", *EVIDENCE_COLUMNS)
            sample = collect_training_table(features, max_rows)
        lexicon = learn_lexicon(train_usage.union(holdout_usage), seed_terms, max_terms)
    evidence = np.column_stack([sample[name].to_numpy() for name in EVIDENCE_COLUMNS])
    return ToxicityModel(
        lexicon, _fit_weights(_design(evidence), sample["label"].to_numpy())
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (the probability from 0 to 1 that the document is toxic) and the underlying `EVIDENCE_COLUMNS`.

    Scores depend only on the text. Null and empty texts score the same as text with no lexicon hits. Does not shuffle.
    """
    return with_struct_fields(documents, model.assess(sanitize_text()))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with a toxicity score below `threshold`, unchanged."""
    temp_column = temp_column_name()
    return (
        documents.withColumn(temp_column, model.assess(sanitize_text()))
        .filter(col(temp_column)["score"] < threshold)
        .drop(temp_column)
    )


def _design(evidence: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(evidence)), np.log1p(evidence)])


def _fit_weights(design_matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression by damped Newton steps, with a unit-variance Gaussian prior around the default weights."""
    weights = _PRIOR_WEIGHTS
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (labels - predicted) - (weights - _PRIOR_WEIGHTS)
        neg_hessian = (
            design_matrix.T * (predicted * (1 - predicted))
        ) @ design_matrix + np.eye(len(weights))
        step = np.linalg.solve(neg_hessian, gradient)
        weights = weights + step / max(1.0, 2 * np.abs(step).max())
    return weights
