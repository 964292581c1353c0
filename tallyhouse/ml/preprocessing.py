"""Median imputation and standardization, fitted on the train split only.

Spark ML's `Imputer` uses an approximate median and its `StandardScaler` the sample standard deviation. The model is
defined on the exact median and the population standard deviation, so both are computed here.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from tallyhouse.features.cutoffs import CUTOFF_COLUMN
from tallyhouse.features.snapshots import FEATURES
from tallyhouse.ml.split import Period
from tallyhouse.operators.frames import (
    named_columns,
    create_small_df,
    unpivot_columns,
    with_columns,
)
from tallyhouse.operators.quantiles import (
    group_by_shard,
    estimate_quantiles,
    exact_medians,
    quantile_sketch_sql,
)
from tallyhouse.session import run_concurrently

PREPROCESSING_TABLE = "ml.preprocessing"


class Scaling(NamedTuple):
    """Fitted parameters for one feature. Mean and scale are computed on the train split after imputation."""

    median: float | None
    mean: float
    scale: float

    @property
    def filler(self) -> float:
        """The imputation value: the median, falling back to the mean, which standardizes to 0."""
        return self.mean if self.median is None else self.median


Preprocessing = Mapping[str, Scaling]


class _Moments(NamedTuple):
    size: int
    mean: float
    variance: float
    least: float
    greatest: float


class FeatureProfile:
    """The moments of each feature at each cutoff, computed in one pass and pooled for any training period."""

    def __init__(self, dataset: DataFrame, features: Sequence[str] = FEATURES):
        self._dataset = dataset
        self._features = features
        aggregates = named_columns(
            moments="struct(count(value), avg(value), var_pop(value), min(value), max(value))",
            gaps="count_if(value is null)",
        )
        unpivoted_df = unpivot_columns(dataset, features, f"{CUTOFF_COLUMN} as cutoff")
        self._cells: list[Row] = (
            unpivoted_df.groupBy("cutoff", "place").agg(*aggregates).collect()
        )

    def fit(self, train_period: Period) -> Preprocessing:
        """Fit the preprocessing parameters on the rows in `train_period`.

        Exact medians require a shuffle, so they are computed only for features with nulls somewhere in the dataset.
        Applying the parameters to other data requires the remaining medians too; see `with_medians`.
        """
        features_with_nulls = sorted(
            {self._features[row.place] for row in self._cells if row.gaps}
        )
        medians = (
            exact_medians(train_period.rows_of(self._dataset), features_with_nulls)
            if features_with_nulls
            else {}
        )
        cutoffs = set(train_period.cutoffs)
        train_stats = [row for row in self._cells if row.cutoff in cutoffs]
        return {
            name: _pool_moments(
                [row for row in train_stats if row.place == index], medians.get(name)
            )
            for index, name in enumerate(self._features)
        }


def with_medians(
    preprocessing: Preprocessing, medians: Mapping[str, float | None]
) -> Preprocessing:
    return {
        name: scaling._replace(median=medians[name])
        for name, scaling in preprocessing.items()
    }


def fit_preprocessing(
    dataset: DataFrame, train_period: Period, features: Sequence[str] = FEATURES
) -> Preprocessing:
    """Compute every feature's median, mean and scale over the rows in `train_period`."""
    preprocessing, medians = run_concurrently(
        dataset.sparkSession,
        lambda: FeatureProfile(dataset, features).fit(train_period),
        lambda: exact_medians(train_period.rows_of(dataset), features),
    )
    return with_medians(preprocessing, medians)


def _pool_moments(cutoff_stats: Sequence[Row], median: float | None) -> Scaling:
    groups = [group for row in cutoff_stats if (group := _Moments(*row.moments)).size]
    if not groups:
        return Scaling(None, 0.0, 1.0)
    if null_count := sum(row.gaps for row in cutoff_stats):
        groups.append(_Moments(null_count, median, 0.0, median, median))
    min_value = min(group.least for group in groups)
    if min_value == max(group.greatest for group in groups):
        return Scaling(median, min_value, 1.0)
    row_count = sum(group.size for group in groups)
    mean = math.fsum(group.size * group.mean for group in groups) / row_count
    variance = (
        math.fsum(
            group.size * (group.variance + (group.mean - mean) ** 2) for group in groups
        )
        / row_count
    )
    return Scaling(median, mean, math.sqrt(variance))


def impute_medians(
    dataset: DataFrame, train_period: Period, features: Sequence[str]
) -> DataFrame:
    """Fill null features in all rows with the train medians, and flag rows that had nulls as `was_imputed`.

    A feature with no values in the train split keeps its nulls.
    """
    medians = exact_medians(train_period.rows_of(dataset), features)
    fill_values = {
        name: median for name, median in medians.items() if median is not None
    }
    has_null = " or ".join(f"{name} is null" for name in features)
    flagged_df = with_columns(
        dataset, **{name: f"double({name})" for name in features}, was_imputed=has_null
    )
    return flagged_df.fillna(fill_values) if fill_values else flagged_df


def standardize(df: DataFrame, preprocessing: Preprocessing) -> DataFrame:
    """Replace each feature with its imputed and standardized value."""
    scaled_exprs = {
        name: f"(coalesce(double({name}), {scaling.filler}d) - {scaling.mean}d) / {scaling.scale}d"
        for name, scaling in preprocessing.items()
    }
    return with_columns(df, **scaled_exprs)


def approximate_medians(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return each feature's exact row count and range and its approximate median, using sketches to avoid a sort."""
    summary_structs = ", ".join(
        f"struct('{name}' as feature, count(*) as seen, double(min({name})) as least,"
        f" double(max({name})) as greatest, {quantile_sketch_sql(f'double({name})')} as sketch)"
        for name in features
    )
    shard_stats = (
        group_by_shard(df)
        .agg(*named_columns(summaries=f"array({summary_structs})"))
        .selectExpr("inline(summaries)")
    )
    exact_aggregates = dict(
        train_rows="sum(seen)", min_value="min(least)", max_value="max(greatest)"
    )
    return estimate_quantiles(
        shard_stats, "feature", {"approx_median": 0.5}, **exact_aggregates
    )


def parameter_table(spark: SparkSession, preprocessing: Preprocessing) -> DataFrame:
    rows = [
        (name, index, *scaling)
        for index, (name, scaling) in enumerate(preprocessing.items(), start=1)
    ]
    schema = "feature string, feature_index int, train_median double, train_mean double, train_scale double"
    return create_small_df(spark, rows, schema)
