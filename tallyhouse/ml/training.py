"""Train the repeat-purchase model, compare it with baselines, and report the result."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from tallyhouse.features.cutoffs import CUTOFF_COLUMN, RECENT_DAYS
from tallyhouse.features.labels import LABEL_COLUMN
from tallyhouse.features.snapshots import FEATURES
from tallyhouse.ml import metrics
from tallyhouse.ml.logistic import (
    MODEL_TABLE,
    LogisticModel,
    fit_models,
    score_by_cutoff,
)
from tallyhouse.ml.preprocessing import with_medians
from tallyhouse.ml.split import Period, summarize
from tallyhouse.operators.frames import create_small_df, unpivot_columns, union_all
from tallyhouse.operators.quantiles import exact_medians
from tallyhouse.session import run_concurrently
from tallyhouse.storage.files import Location, join_path
from tallyhouse.storage.scratch import ScratchSpace
from tallyhouse.storage.store import Transaction

PRIOR = "dummy_classifier"
LOGISTIC = "logistic_regression"
METRICS_REPORT = "reports.model_metrics"
DATASET_REPORT = "reports.training_dataset"
SCORES_TABLE = "ml.customer_scores"
METRICS_FILE = "metrics.json"

# Recorded for tools that expect a seed. Neither the split nor the fit uses randomness.
RANDOM_SEED = 42
_REPORTED_DIGITS = 10


def train_model(
    transaction: Transaction, dataset: DataFrame, period: Period
) -> LogisticModel:
    """Fit the model on the train split and save it with the preprocessing parameters needed to score new rows."""
    train_period = period.require_trainable().train
    [fitted_model], medians = run_concurrently(
        transaction.spark,
        lambda: fit_models(dataset, [train_period]),
        lambda: exact_medians(train_period.rows_of(dataset), FEATURES),
    )
    model = LogisticModel(
        with_medians(fitted_model.preprocessing, medians), fitted_model.coefficients
    )
    transaction.replace(MODEL_TABLE, model.to_table(transaction.spark))
    return model


def score_customers(transaction: Transaction, features: DataFrame) -> DataFrame:
    """Score `features` with the saved model, then write and return the scores."""
    scored_df = LogisticModel.from_table(transaction.read(MODEL_TABLE)).score(features)
    return transaction.replace(
        SCORES_TABLE,
        scored_df.select("customer_id", "scoring_date", "probability", "prediction"),
    )


def held_out_rows(dataset: DataFrame, period: Period) -> DataFrame:
    return period.with_split(period.held_out.rows_of(dataset))


def prior_scores(df: DataFrame, train_period: Period) -> DataFrame:
    """Score every row with the train split's positive rate, the baseline that any model must beat."""
    return df.withColumn("probability", lit(train_period.positive_rate))


def evaluate_prior(dataset: DataFrame, period: Period) -> DataFrame:
    """Return the prior baseline's probability and metrics for each held-out split."""
    metrics_df = metrics.evaluate(
        prior_scores(held_out_rows(dataset, period), period.train), ["split"]
    )
    metric_cols = metrics_df.drop("split", "row_count", "positive_rows").columns
    return prior_scores(metrics_df, period.train).select(
        "split", "probability", *metric_cols
    )


def recency_scores(df: DataFrame) -> DataFrame:
    """Score rows with the recency baseline, which predicts a repeat purchase if the last order was within 30 days."""
    return df.withColumn(
        "probability", RECENT_DAYS / (RECENT_DAYS + col("days_since_last_order"))
    )


def train_and_report(
    transaction: Transaction, dataset: DataFrame, metrics_path: str | None = None
) -> DataFrame:
    """Train and save the model, then write and return validation and test metrics for it and the prior baseline.

    The metrics are also written to a JSON file, by default `metrics.json` in the store's root directory, that is
    byte-identical across reruns. The file is replaced atomically, and only after the model is published.
    """
    period = Period.of(dataset)
    model = train_model(transaction, dataset, period)
    held_out_df = held_out_rows(dataset, period)
    scores_by_model = {
        PRIOR: prior_scores(held_out_df, period.train),
        LOGISTIC: model.score(held_out_df),
    }
    scored_df = union_all(
        df.withColumn("model", lit(name)) for name, df in scores_by_model.items()
    )
    with ScratchSpace(transaction.spark) as scratch:
        metrics_df, summary_df = run_concurrently(
            transaction.spark,
            lambda: transaction.replace(
                METRICS_REPORT,
                metrics.evaluate(scored_df, ["model", "split"], scratch=scratch),
            ),
            lambda: transaction.replace(DATASET_REPORT, summarize(dataset, period)),
        )
    document = _build_metrics_document(
        period,
        summary_df.filter("split = 'all'").first().customers,
        metrics_df.collect(),
    )
    metrics_json = json.dumps(document, indent=2, sort_keys=True)
    metrics_file = Location(
        transaction.spark, metrics_path or join_path(transaction.root, METRICS_FILE)
    )
    transaction.after_publishing.append(
        lambda: metrics_file.replace_text(f"{metrics_json}\n")
    )
    return metrics_df


def _build_metrics_document(
    period: Period, customer_count: int, metric_rows: Sequence[Row]
) -> dict:
    def format_cutoffs(split: Period) -> list[str]:
        return [cutoff.isoformat() for cutoff in split.cutoffs]

    def get_class_balance(split: Period) -> dict:
        return dict(
            rows=split.rows,
            positive_rows=split.positives,
            negative_rows=split.negatives,
            positive_rate=split.positive_rate,
        )

    def format_metrics(row: Row) -> dict:
        scores = {
            name: row[name]
            for name in ("roc_auc", "pr_auc", "precision", "recall", "f1")
        }
        rounded = {
            name: value and round(value, _REPORTED_DIGITS)
            for name, value in scores.items()
        }
        return dict(
            rounded,
            threshold=metrics.THRESHOLD,
            confusion_matrix=[[row.tn, row.fp], [row.fn, row.tp]],
        )

    splits = {name: get_class_balance(split) for name, split in period.splits.items()}
    splits |= {
        f"{name}_cutoffs": format_cutoffs(split)
        for name, split in period.splits.items()
    }
    return dict(
        problem=LABEL_COLUMN,
        random_seed=RANDOM_SEED,
        classification_threshold=metrics.THRESHOLD,
        features=FEATURES,
        dataset=dict(
            rows=period.rows,
            customers=customer_count,
            cutoff_count=len(period),
            cutoffs=format_cutoffs(period),
            class_balance=get_class_balance(period),
        ),
        temporal_split=splits,
        models={
            name: {
                row.split: format_metrics(row)
                for row in metric_rows
                if row.model == name
            }
            for name in (PRIOR, LOGISTIC)
        },
        limitations="Classes are weighted equally, so probabilities rank customers but are not calibrated.",
    )


def feature_rankings(dataset: DataFrame, period: Period) -> DataFrame:
    """Compute ranking metrics per split and feature. A ROC AUC below 0.5 means low values indicate repeat buyers."""
    unpivoted_df = unpivot_columns(
        period.with_split(dataset), FEATURES, "split", LABEL_COLUMN
    )
    return metrics.ranking_metrics(unpivoted_df, ["split", "place"], "value").select(
        "split", lit(list(FEATURES))[col("place")].alias("feature"), "roc_auc", "pr_auc"
    )


def backtest(dataset: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Run an expanding-window backtest, refitting with each cutoff from the third onward as the test split."""
    period = Period.of(dataset)
    folds = [period[:end] for end in range(3, len(period) + 1)]
    train_periods = {
        fold.cutoffs[-1]: fold.train for fold in folds if fold.train.has_both_classes
    }
    models = dict(
        zip(train_periods, fit_models(dataset, list(train_periods.values()), features))
    )
    metrics_df = metrics.ranking_metrics(
        score_by_cutoff(dataset, models, features), [CUTOFF_COLUMN], "probability"
    )

    fold_sizes = create_small_df(
        dataset.sparkSession,
        [
            (fold.cutoffs[-1], fold.train.rows, fold[-1:].rows, fold[-1:].positives)
            for fold in folds
        ],
        f"{CUTOFF_COLUMN} date, train_rows bigint, test_rows bigint, test_positive_rows bigint",
    )
    report = fold_sizes.join(
        metrics_df.select(CUTOFF_COLUMN, "roc_auc", "pr_auc"), CUTOFF_COLUMN, "left"
    )
    return report.withColumnRenamed(CUTOFF_COLUMN, "test_cutoff_date")
