"""The repeat-purchase model: class-balanced logistic regression with its preprocessing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from tallyhouse.features.cutoffs import CUTOFF_COLUMN
from tallyhouse.features.labels import LABEL_COLUMN
from tallyhouse.features.snapshots import FEATURES
from tallyhouse.functions.dates import EPOCH
from tallyhouse.ml import newton
from tallyhouse.ml.metrics import THRESHOLD
from tallyhouse.ml.preprocessing import FeatureProfile, Preprocessing, Scaling
from tallyhouse.ml.split import Period
from tallyhouse.operators.frames import create_small_df

MODEL_TABLE = "ml.repeat_purchase_model"
INTERCEPT = "intercept"

# Floating-point sums vary slightly with task completion order. Rounding makes refits deterministic.
_COEFFICIENT_DIGITS = 6


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression. `coefficients` apply to standardized features and include the intercept."""

    preprocessing: Preprocessing
    coefficients: Mapping[str, float]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to its storage format, a DataFrame with one row per term."""
        scalings = {**self.preprocessing, INTERCEPT: Scaling(None, 0.0, 1.0)}
        rows = [
            (term, self.coefficients[term], *scaling)
            for term, scaling in scalings.items()
        ]
        schema = "term string, coefficient double, train_median double, train_mean double, train_scale double"
        return create_small_df(spark, rows, schema)

    @classmethod
    def from_table(cls, model_df: DataFrame) -> Self:
        terms = model_df.collect()
        scalings = {
            row.term: Scaling(row.train_median, row.train_mean, row.train_scale)
            for row in terms
        }
        del scalings[INTERCEPT]
        return cls(scalings, {row.term: row.coefficient for row in terms})

    def score(self, df: DataFrame) -> DataFrame:
        """Add each row's repeat-purchase `probability` and binary `prediction` (0 or 1)."""
        return _score_rows(
            df.withColumn("_model", lit(self.parameters())), sorted(self.preprocessing)
        )

    def parameters(self) -> list[float]:
        """Return the intercept, followed by each feature's imputation value, mean and slope in name order."""
        parameters = [self.coefficients[INTERCEPT]]
        for name, scaling in sorted(self.preprocessing.items()):
            parameters += [
                scaling.filler,
                scaling.mean,
                self.coefficients[name] / scaling.scale,
            ]
        return parameters


def _score_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Score each row using the model `parameters` in its `_model` column."""
    terms = (
        f"(coalesce(double({name}), _model[{offset}]) - _model[{offset + 1}]) * _model[{offset + 2}]"
        for name, offset in zip(features, range(1, 3 * len(features), 3))
    )
    probability = expr(f"1 / (1 + exp(-(_model[0] + {' + '.join(terms)})))")
    scored = df.withColumn("probability", probability).drop("_model")
    return scored.withColumn(
        "prediction", (col("probability") >= THRESHOLD).cast("int")
    )


def score_by_cutoff(
    dataset: DataFrame,
    models: Mapping[date, LogisticModel],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Score each row with the model for its cutoff, dropping rows whose cutoff has no model."""
    rows = [(cutoff, model.parameters()) for cutoff, model in models.items()]
    models_df = create_small_df(
        dataset.sparkSession, rows, f"{CUTOFF_COLUMN} date, _model array<double>"
    )
    return _score_rows(
        dataset.join(broadcast(models_df), CUTOFF_COLUMN), sorted(features)
    )


def fit_models(
    dataset: DataFrame, periods: Sequence[Period], features: Sequence[str] = FEATURES
) -> list[LogisticModel]:
    """Fit one model per training period. Periods must start at the dataset's first cutoff and contain both classes.

    Each model minimizes the summed log loss with balanced class weights, plus an L2 penalty of half the sum of
    squared coefficients. `dataset` is scanned several times, so it should be a materialized table.
    """
    if not periods:
        return []
    profile = FeatureProfile(dataset, features)
    preprocessors = [profile.fit(period) for period in periods]
    train_df = max(periods, key=len).rows_of(dataset)
    solver_input = train_df.selectExpr(
        *(
            f"double({name})"
            for name in (f"unix_date({CUTOFF_COLUMN})", LABEL_COLUMN, *features)
        )
    )
    solutions = newton.minimize(
        solver_input, list(map(_build_problem, periods, preprocessors))
    )
    return [
        LogisticModel(
            preprocessing,
            dict(
                zip(
                    [*features, INTERCEPT], solution.round(_COEFFICIENT_DIGITS).tolist()
                )
            ),
        )
        for preprocessing, solution in zip(preprocessors, solutions)
    ]


def _build_problem(train: Period, preprocessing: Preprocessing) -> newton.Problem:
    scalings = preprocessing.values()
    return newton.Problem(
        last_day=(train.cutoffs[-1] - EPOCH.date()).days,
        fillers=np.array([scaling.filler for scaling in scalings]),
        means=np.array([scaling.mean for scaling in scalings]),
        scales=np.array([scaling.scale for scaling in scalings]),
        class_weights=train.rows / (2 * np.array([train.negatives, train.positives])),
    )
