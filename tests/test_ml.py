import json
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from tallyhouse.features.cutoffs import CUTOFF_COLUMN
from tallyhouse.features.labels import LABEL_COLUMN
from tallyhouse.features.snapshots import FEATURES
from tallyhouse.ml import metrics, preprocessing, queries, training
from tallyhouse.ml.logistic import INTERCEPT, LogisticModel, fit_models
from tallyhouse.ml.split import Period, UnusableDatasetError
from tallyhouse.operators.frames import create_small_df
from tests.comparing import run_reference_sql, rows_of

MONTHS = [date(2024, month, 1) for month in range(1, 6)]
SCHEMA = f"{CUTOFF_COLUMN} date, {LABEL_COLUMN} int, x double, y double"


def to_sorted_pandas(table) -> pd.DataFrame:
    pdf = table.to_pandas().astype(dict.fromkeys(FEATURES, float))
    return pdf.sort_values(
        [name for name in ("customer_id", CUTOFF_COLUMN) if name in pdf],
        ignore_index=True,
    )


@pytest.fixture(scope="module")
def sample(sample_dir) -> pd.DataFrame:
    return to_sorted_pandas(run_reference_sql("split_dataset", sample_dir))


class ReferenceModel:
    """Reference logistic regression, fitted in memory with accelerated gradient descent."""

    def __init__(self, train: pd.DataFrame):
        features = train[list(FEATURES)].to_numpy()
        labels = train[LABEL_COLUMN].to_numpy()
        self.mean = features.mean(0)
        self.scale = np.where(np.ptp(features, axis=0) > 0, features.std(0), 1)
        design = self._design(train)
        weights = len(labels) / (2 * np.bincount(labels)[labels])
        l2_mask = np.append(np.ones(len(FEATURES)), 0)
        lipschitz = np.linalg.norm(design.T * weights @ design, 2) / 4 + 1
        coefs = lookahead = np.zeros(len(l2_mask))
        for _ in range(3_000):
            gradient = (
                weights * (1 / (1 + np.exp(-design @ lookahead)) - labels) @ design
                + l2_mask * lookahead
            )
            prev_coefs = coefs
            coefs = lookahead - gradient / lipschitz
            lookahead = coefs + (lipschitz**0.5 - 1) / (lipschitz**0.5 + 1) * (
                coefs - prev_coefs
            )
        self.coefficients = coefs

    def probabilities(self, pdf: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-self._design(pdf) @ self.coefficients))

    def _design(self, pdf: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [
                (pdf[list(FEATURES)].to_numpy() - self.mean) / self.scale,
                np.ones(len(pdf)),
            ]
        )


def reference_ranking_metrics(scores, labels) -> tuple[float, float]:
    """Return ROC AUC, computed over all positive-negative pairs, and average precision."""
    scores, labels = np.asarray(scores), np.asarray(labels)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    roc_auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    return roc_auc, np.mean([labels[scores >= score].mean() for score in positives])


def test_fit_converges_to_reference_optimum(spark, sample_dir, sample):
    reference = ReferenceModel(sample[sample.split == "train"])
    terms = {
        term: values
        for term, *values in rows_of(queries.logistic_regression_fit(spark, sample_dir))
    }
    coefficients, means, scales = zip(*(terms[term] for term in (*FEATURES, INTERCEPT)))
    assert coefficients == pytest.approx(reference.coefficients, abs=1e-3)
    assert means == pytest.approx([*reference.mean, 0])
    assert scales == pytest.approx([*reference.scale, 1])


def test_held_out_and_current_customer_scores_match_reference(
    spark, sample_dir, sample, store
):
    reference = ReferenceModel(sample[sample.split == "train"])
    current_features = to_sorted_pandas(
        run_reference_sql("customer_features_for_scoring", sample_dir)
    )
    for scores, features in (
        (
            queries.logistic_regression_scores(spark, sample_dir),
            sample[sample.split != "train"],
        ),
        (
            queries.score_current_customers(spark, sample_dir, store.root),
            current_features,
        ),
    ):
        customer_ids, *_, probabilities, predictions = zip(*rows_of(scores))
        assert list(customer_ids) == features.customer_id.tolist()
        assert probabilities == pytest.approx(
            reference.probabilities(features), abs=1e-4
        )
        assert list(predictions) == [
            int(probability >= 0.5) for probability in probabilities
        ]
    assert store.read(training.SCORES_TABLE).count() == len(current_features)


def test_training_beats_baseline_and_writes_deterministic_metrics(
    spark, sample_dir, sample, store, tmp_path
):
    report = queries.repeat_purchase_training(spark, sample_dir, store.root).collect()
    metrics_path = tmp_path / "store" / training.METRICS_FILE
    metrics_json = metrics_path.read_text()
    saved_metrics = json.loads(metrics_json)

    reference = ReferenceModel(sample[sample.split == "train"])
    for row in report:
        held_out = sample[sample.split == row.split]
        scores = (
            reference.probabilities(held_out)
            if row.model == training.LOGISTIC
            else np.zeros(len(held_out))
        )
        assert (row.roc_auc, row.pr_auc) == pytest.approx(
            reference_ranking_metrics(scores, held_out[LABEL_COLUMN]), rel=1e-3
        )
        assert (row.roc_auc > 0.6) == (row.model == training.LOGISTIC)
        assert (row.tp + row.fn, row.tn + row.fp) == (
            held_out[LABEL_COLUMN].sum(),
            (1 - held_out[LABEL_COLUMN]).sum(),
        )
        assert saved_metrics["models"][row.model][row.split]["confusion_matrix"] == [
            [row.tn, row.fp],
            [row.fn, row.tp],
        ]
    assert len(report) == 4
    assert saved_metrics["features"] == list(FEATURES)
    assert saved_metrics["dataset"]["customers"] == sample.customer_id.nunique()
    assert metrics_json == json.dumps(saved_metrics, indent=2, sort_keys=True) + "\n"

    queries.repeat_purchase_training(spark, sample_dir, store.root)
    assert metrics_path.read_text() == metrics_json


def test_each_backtest_fold_matches_independent_fit(spark, sample_dir, sample):
    cutoffs = sorted(sample[CUTOFF_COLUMN].unique())
    folds = rows_of(queries.rolling_cutoff_backtest(spark, sample_dir))
    for fold, validation_cutoff, test_cutoff in zip(
        folds, cutoffs[1:-1], cutoffs[2:], strict=True
    ):
        train = sample[sample[CUTOFF_COLUMN] < validation_cutoff]
        test = sample[sample[CUTOFF_COLUMN] == test_cutoff]
        assert fold[:4] == (
            test_cutoff,
            len(train),
            len(test),
            test[LABEL_COLUMN].sum(),
        )
        assert fold[4:] == pytest.approx(
            reference_ranking_metrics(
                ReferenceModel(train).probabilities(test), test[LABEL_COLUMN]
            ),
            rel=2e-3,
        )


def test_single_class_backtest_fold_has_null_metrics(spark):
    labels = [(0, 0), (0, 1), (0, 1), (0, 1), (1, 1)]
    rows = [
        (month, label, float(label), 1.0)
        for month, pair in zip(MONTHS, labels)
        for label in pair
    ]
    dataset = create_small_df(spark, rows, SCHEMA)
    folds = training.backtest(dataset, ["x", "y"])
    assert rows_of(folds, "train_rows", "roc_auc") == [(2, None), (4, 1.0), (6, None)]
    assert training.backtest(
        dataset.where(f"{CUTOFF_COLUMN} < '{MONTHS[2]}'"), ["x", "y"]
    ).isEmpty()


def test_fit_matches_spark_ml_with_nulls_and_outlier(spark):
    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(2, 400))
    labels = (rng.logistic(size=400) + 2 * x - y > 2).astype(int)
    x[0] = 500
    rows = zip(
        [MONTHS[0]] * 400, labels.tolist(), x.tolist(), [None] * 30 + y[30:].tolist()
    )
    dataset = create_small_df(spark, rows, SCHEMA)
    [model] = fit_models(dataset, [Period.of(dataset)], ["x", "y"])

    weight_expr = (
        f"200 / if({LABEL_COLUMN} = 1, {labels.sum()}, {400 - labels.sum()}) as weight"
    )
    scaled_df = (
        preprocessing.standardize(dataset, model.preprocessing)
        .selectExpr("*", weight_expr)
        .coalesce(1)
    )
    estimator = LogisticRegression(
        labelCol=LABEL_COLUMN,
        weightCol="weight",
        regParam=1 / 400,
        standardization=False,
        tol=1e-12,
    )
    spark_model = estimator.fit(
        VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(scaled_df)
    )
    assert list(model.coefficients.values()) == pytest.approx(
        [*spark_model.coefficients, spark_model.intercept], abs=1e-3
    )
    assert LogisticModel.from_table(model.to_table(spark)) == model


def test_preprocessing_is_fitted_on_train_split_only(spark):
    values = [
        (0, 1.0, None),
        (0, 2.0, None),
        (0, 3.0, None),
        (0, 10.0, None),
        (0, None, None),
        (1, 1e9, 7.0),
    ]
    dataset = create_small_df(
        spark, [(MONTHS[m], 0, x, y) for m, x, y in [*values, (2, None, 7.0)]], SCHEMA
    )
    train = Period.of(dataset).train

    feature_stats = preprocessing.fit_preprocessing(
        dataset, train, ["x", "y", LABEL_COLUMN]
    )
    assert feature_stats["x"] == pytest.approx((2.5, 3.7, np.std([1, 2, 3, 10, 2.5])))
    assert (feature_stats["y"], feature_stats[LABEL_COLUMN]) == (
        (None, 0, 1),
        (0, 0, 1),
    )
    imputed = rows_of(
        preprocessing.impute_medians(dataset, train, ["x", "y"]),
        CUTOFF_COLUMN,
        "x",
        "y",
        "was_imputed",
    )
    assert imputed[2] == (MONTHS[0], 2.5, None, True)
    assert imputed[-2:] == [(MONTHS[1], 1e9, 7, False), (MONTHS[2], 2.5, 7, True)]


@pytest.mark.parametrize(
    ("labels", "complaint"),
    [([], "empty"), ([0, 1], "three cutoffs"), ([0, 0, 1, 1], "only one class")],
)
def test_unusable_dataset_raises_descriptive_error(spark, labels, complaint):
    dataset = create_small_df(
        spark,
        [(month, label, 0.0, 0.0) for month, label in zip(MONTHS, labels)],
        SCHEMA,
    )
    with pytest.raises(UnusableDatasetError, match=complaint):
        Period.of(dataset).require_trainable()


def test_metrics_with_ties_one_class_and_no_predicted_positives(spark):
    groups = {
        "mixed": [(0.9, 1), (0.5, 0), (0.5, 1), (0.5, 1), (0.49, 1), (0.1, 0)],
        "one class": [(0.2, 0), (0.7, 0)],
        "timid": [(0.1, 0), (0.2, 1)],
    }
    rows = [(name, *row) for name, group in groups.items() for row in group]
    scored_df = create_small_df(
        spark, rows, f"name string, probability double, {LABEL_COLUMN} int"
    )
    mixed, one_class, no_predicted_positives = (
        row[1:] for row in rows_of(metrics.evaluate(scored_df, ["name"]))
    )

    assert mixed == pytest.approx(
        (
            6,
            4,
            *reference_ranking_metrics(*zip(*groups["mixed"])),
            1,
            1,
            1,
            3,
            0.75,
            0.75,
            0.75,
        )
    )
    assert one_class == (2, 0, None, None, 1, 1, 0, 0, 0, 0, 0)
    assert no_predicted_positives == (2, 1, 1, 1, 1, 0, 1, 0, 0, 0, 0)


def test_approx_ranking_metrics_are_within_tolerance(spark, sample_dir):
    estimates = rows_of(queries.approx_ranking_metrics(spark, sample_dir))
    for estimate, exact in zip(
        estimates,
        rows_of(run_reference_sql("revenue_ranking_by_cutoff", sample_dir)),
        strict=True,
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3] == pytest.approx(exact[3], abs=0.005)
        assert estimate[4] == pytest.approx(exact[4], abs=0.01)


def test_scores_closer_than_histogram_resolution_are_ranked_exactly(spark):
    score_ranges = {"close": (1e6, 0.01), "wide": (-5.0, 1)}
    rows = [
        (name, start + step * n, int(n > 6))
        for name, (start, step) in score_ranges.items()
        for n in range(9)
    ]
    scored_df = create_small_df(
        spark, rows, f"name string, score double, {LABEL_COLUMN} int"
    )
    estimates = metrics.approximate_ranking_metrics(scored_df, "name", "score")
    assert rows_of(estimates) == [(name, 9, 2, 1, 1) for name in score_ranges]


def test_approx_medians_are_within_rank_error(spark, sample_dir, sample):
    train = sample[sample.split == "train"]
    estimates = rows_of(queries.approx_feature_medians(spark, sample_dir))
    assert [row[0] for row in estimates] == sorted(FEATURES)
    for feature, row_count, min_value, max_value, median in estimates:
        assert (row_count, min_value, max_value) == (
            len(train),
            train[feature].min(),
            train[feature].max(),
        )
        assert (train[feature] <= median).mean() >= 0.495 and (
            train[feature] < median
        ).mean() <= 0.505
