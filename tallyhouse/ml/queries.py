"""ML queries over the training dataset built from the export in `data_dir`. Results are stored in `output_dir`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.features.cutoffs import CUTOFF_COLUMN
from tallyhouse.features.labels import LABEL_COLUMN
from tallyhouse.features.queries import get_current_features
from tallyhouse.features.snapshots import FEATURES
from tallyhouse.ml import metrics, preprocessing, training
from tallyhouse.ml.logistic import MODEL_TABLE, fit_models
from tallyhouse.ml.preprocessing import PREPROCESSING_TABLE, FeatureProfile
from tallyhouse.ml.split import Period, summarize
from tallyhouse.models.graph import TRAINING_DATASET, Warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import ScratchSpace
from tallyhouse.storage.store import TableStore

ROW_KEY = ("customer_id", CUTOFF_COLUMN)
_LIFETIME_REVENUE = "lifetime_revenue_before_cutoff"


def materialize_training_rows(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = FEATURES,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Materialize the training dataset's keys, `features` (as doubles) and label for reuse across multiple passes.

    Rows are written unsorted: a sort would hold all of a task's customer-cutoff pairs in memory.
    They are stored in `scratch` if given, or else kept until the application ends, as a lazy result may still read them.
    """
    warehouse = Warehouse.of_export(spark, data_dir)
    dataset = warehouse[TRAINING_DATASET].selectExpr(
        *ROW_KEY, *(f"double({name}) as {name}" for name in features), LABEL_COLUMN
    )
    return (scratch or ScratchSpace(spark)).table(dataset, warehouse.history_tasks())


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to a split: test for the latest cutoff, validation for the previous one, train for the rest."""
    dataset = materialize_training_rows(spark, data_dir, features=())
    return (
        Period.of(dataset)
        .require_trainable()
        .with_split(dataset)
        .select(*ROW_KEY, "split", LABEL_COLUMN)
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, customer count, cutoffs and class balance of the training dataset and of each split."""
    dataset = materialize_training_rows(spark, data_dir, features=())
    return summarize(dataset, Period.of(dataset))


def preprocessing_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each feature's median, mean and scale on the train split."""
    with ScratchSpace(spark) as scratch:
        dataset = materialize_training_rows(spark, data_dir, scratch=scratch)
        fitted_params = preprocessing.fit_preprocessing(
            dataset, Period.of(dataset).require_train_rows().train
        )
    return TableStore(spark, output_dir).replace(
        PREPROCESSING_TABLE, preprocessing.parameter_table(spark, fitted_params)
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's exact range and approximate median on the train split."""
    dataset = materialize_training_rows(spark, data_dir)
    return preprocessing.approximate_medians(
        Period.of(dataset).require_train_rows().train.rows_of(dataset)
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input: every row's features, standardized with the statistics of the train split."""
    dataset = materialize_training_rows(spark, data_dir)
    period = Period.of(dataset).require_train_rows()
    scaled_df = preprocessing.standardize(
        period.with_split(dataset), FeatureProfile(dataset).fit(period.train)
    )
    return scaled_df.select(*ROW_KEY, "split", *FEATURES, LABEL_COLUMN)


def feature_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision of each individual feature, per split."""
    dataset = materialize_training_rows(spark, data_dir)
    return training.feature_rankings(dataset, Period.of(dataset))


def threshold_metrics_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 of the recency baseline, per cutoff."""
    dataset = Warehouse.of_export(spark, data_dir)[TRAINING_DATASET]
    return metrics.threshold_metrics(training.recency_scores(dataset), [CUTOFF_COLUMN])


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every precision-recall and ROC point across all cutoffs, using lifetime revenue as the score."""
    return metrics.curve_points(
        Warehouse.of_export(spark, data_dir)[TRAINING_DATASET], _LIFETIME_REVENUE
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision per cutoff, using lifetime revenue as the score."""
    dataset = materialize_training_rows(spark, data_dir, features=[_LIFETIME_REVENUE])
    estimates = metrics.approximate_ranking_metrics(
        dataset, CUTOFF_COLUMN, _LIFETIME_REVENUE
    )
    return estimates.withColumnsRenamed(
        {"roc_auc": "approx_roc_auc", "pr_auc": "approx_pr_auc"}
    )


def dummy_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out metrics of the baseline that always predicts the train split's positive rate."""
    dataset = materialize_training_rows(spark, data_dir, features=())
    return training.evaluate_prior(dataset, Period.of(dataset).require_trainable())


def logistic_regression_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the model, and return its coefficients with their standardization parameters."""
    with ScratchSpace(spark) as scratch, TableStore(
        spark, output_dir
    ).transaction() as transaction:
        dataset = materialize_training_rows(spark, data_dir, scratch=scratch)
        training.train_model(transaction, dataset, Period.of(dataset))
        return transaction.read(MODEL_TABLE).drop("train_median")


def logistic_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on the train split and score the validation and test rows."""
    dataset = materialize_training_rows(spark, data_dir)
    period = Period.of(dataset).require_trainable()
    [model] = fit_models(dataset, [period.train])
    scored_df = model.score(training.held_out_rows(dataset, period))
    return scored_df.select(
        *ROW_KEY, "split", LABEL_COLUMN, "probability", "prediction"
    )


def repeat_purchase_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lift, cumulative recall, and actual and predicted purchase rates per held-out split and score decile."""
    return metrics.decile_lift(
        logistic_regression_scores(spark, data_dir), "split", tiebreak="customer_id"
    )


def repeat_purchase_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and evaluate the prior and the logistic model; write the model, the metrics and `metrics.json`."""
    with ScratchSpace(spark) as scratch, TableStore(
        spark, output_dir
    ).transaction() as transaction:
        return training.train_and_report(
            transaction, materialize_training_rows(spark, data_dir, scratch=scratch)
        )


def score_current_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scoring_date: date | None = None,
) -> DataFrame:
    """Fit and save the model, score every buyer's latest features with the saved model, and write the scores."""
    store = TableStore(spark, output_dir)
    warehouse = Warehouse.of_export(spark, data_dir)
    with ScratchSpace(spark) as scratch:
        features, _ = run_concurrently(
            spark,
            lambda: scratch.table(
                get_current_features(warehouse, scoring_date), warehouse.history_tasks()
            ),
            lambda: logistic_regression_fit(spark, data_dir, store.root),
        )
        with store.transaction() as transaction:
            return training.score_customers(transaction, features)


def rolling_cutoff_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model at each cutoff, training only on cutoffs at least two months earlier."""
    return training.backtest(materialize_training_rows(spark, data_dir))
