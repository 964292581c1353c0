"""Fit the quality model on labelled documents, and score a corpus with it."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.corpus import map_texts, sanitize_text
from tallyhouse.llm.labels import (
    sample_labelled_texts,
    collect_training_table,
    clean_labels,
)
from tallyhouse.llm.quality.additive import AdditiveModel, fit_additive_model
from tallyhouse.llm.quality.signals import SIGNALS, compute_signals


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 50_000,
) -> AdditiveModel:
    """Fit a model that predicts the 0/1 column `label` of `labels` from text only, using `SIGNALS` as features.

    At most `max_rows` labelled documents are sampled, and their features, not their texts, are collected. Null and
    conflicting labels are dropped, and repeated labels are deduplicated. With no labels, every score is 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(SIGNALS), compute_signals(texts).ravel()
        )

    examples = sample_labelled_texts(documents, clean_labels(labels, label), max_rows)
    features_df = examples.select(
        "doc_id",
        "label",
        map_texts(col("text"), extract_features, "array<double>").alias("signals"),
    )
    training_table = collect_training_table(features_df, max_rows)
    feature_matrix = (
        training_table["signals"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(SIGNALS))
    )
    return fit_additive_model(feature_matrix, training_table["label"].to_numpy())


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a `score` column with the probability (0 to 1) that the full text has label 1. Requires no shuffle.

    Scores depend only on the text, so identical texts get identical scores. Null text is scored as an empty string.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(compute_signals(texts)))

    return documents.withColumn(
        "score", map_texts(sanitize_text(), score_batch, "double")
    )
