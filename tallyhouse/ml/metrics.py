"""Exact classification metrics per group, for any number of distinct scores.

Spark ML's evaluator handles one group at a time, bins scores by default, and interpolates the area under
the precision-recall curve. Here every distinct score is a point on the curve, and the area is a stepwise sum.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.features.labels import LABEL_COLUMN
from tallyhouse.functions.money import zero_if_null, safe_divide
from tallyhouse.operators.frames import named_columns, with_columns
from tallyhouse.operators.running import running_totals
from tallyhouse.storage.scratch import ScratchSpace, materialize

# Rows at or above this probability are predicted to be repeat purchases.
THRESHOLD = 0.5

ROC_AUC_TOLERANCE = 0.005
PR_AUC_TOLERANCE = 0.01
# Scores within about 0.1% of each other share a bin, so 16-digit amounts fill at most 70,000 bins.
_BINS_PER_LOG_UNIT = 1024

_CLASS_COUNTS = dict(
    positives=f"count_if({LABEL_COLUMN} = 1)", negatives=f"count_if({LABEL_COLUMN} = 0)"
)

# Aggregates over the points of a curve. Tied pairs count as half; both AUCs are null for single-class groups.
_HAS_BOTH_CLASSES = "sum(positives) > 0 and sum(negatives) > 0"
_RANKING_AGGREGATES = dict(
    row_count="sum(positives + negatives)",
    positive_rows="sum(positives)",
    roc_auc=f"if({_HAS_BOTH_CLASSES}, sum(negatives * (tp - positives / 2)) / sum(positives) / sum(negatives), null)",
    pr_auc=f"if({_HAS_BOTH_CLASSES}, sum(positives * (tp / (tp + fp))) / sum(positives), null)",
)


def _cumulative_class_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Count `positives` and `negatives` per group and score, with cumulative `tp` and `fp` at or above that score."""
    counts = df.groupBy(*group_cols, score_col).agg(*named_columns(**_CLASS_COUNTS))
    totals = running_totals(
        counts,
        group_cols,
        score_col,
        list(_CLASS_COUNTS),
        descending=True,
        scratch=scratch,
    )
    return totals.withColumnsRenamed(
        {"running_positives": "tp", "running_negatives": "fp"}
    )


def _confusion_aggregates(probability_col: str) -> dict[str, str]:
    """Build SQL aggregates for the threshold metrics from `positives` and `negatives`. Division by zero returns 0."""
    tn, fp, fn, tp = (
        zero_if_null(
            f"sum({count_col}) filter (where {probability_col} {comparison} {THRESHOLD})"
        )
        for count_col in ("negatives", "positives")
        for comparison in ("<", ">=")
    )
    precision = safe_divide(tp, f"{tp} + {fp}")
    recall = safe_divide(tp, f"{tp} + {fn}")
    f1 = safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}")
    return dict(tn=tn, fp=fp, fn=fn, tp=tp, precision=precision, recall=recall, f1=f1)


def ranking_metrics(
    df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Compute row counts, ROC AUC and average precision (`pr_auc`) per group."""
    return (
        _cumulative_class_counts(df, group_cols, score_col)
        .groupBy(*group_cols)
        .agg(*named_columns(**_RANKING_AGGREGATES))
    )


def threshold_metrics(
    df: DataFrame, group_cols: Sequence[str], probability_col: str = "probability"
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 per group."""
    class_counts = with_columns(
        df, positives=LABEL_COLUMN, negatives=f"1 - {LABEL_COLUMN}"
    )
    return class_counts.groupBy(*group_cols).agg(
        *named_columns(**_confusion_aggregates(probability_col))
    )


def evaluate(
    df: DataFrame,
    group_cols: Sequence[str],
    probability_col: str = "probability",
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Compute the ranking and threshold metrics in a single pass over the scores."""
    points = _cumulative_class_counts(df, group_cols, probability_col, scratch)
    return points.groupBy(*group_cols).agg(
        *named_columns(**_RANKING_AGGREGATES, **_confusion_aggregates(probability_col))
    )


def decile_lift(df: DataFrame, group_col: str, tiebreak: str) -> DataFrame:
    """Compute lift per group and decile, ranking rows by descending `probability` and then ascending `tiebreak`.

    `lift` is the decile's purchase rate divided by the group's, and `cumulative_recall` is the fraction of the
    group's buyers in this decile and all higher-ranked ones. Division by zero returns 0.
    """
    keyed_df = df.selectExpr(
        group_col,
        LABEL_COLUMN,
        "probability",
        f"struct(-probability, {tiebreak}) as standing",
        "1L as rows",
    )
    deciles = (
        running_totals(keyed_df, [group_col], "standing", ["rows"])
        .groupBy(
            group_col,
            *named_columns(decile="int(10 * (running_rows - 1) div total_rows) + 1"),
        )
        .agg(
            *named_columns(
                row_count="count(*)",
                positive_rows=f"count_if({LABEL_COLUMN} = 1)",
                mean_probability="avg(probability)",
            )
        )
    )
    # Each window partition has at most ten rows.
    group_window = f"partition by {group_col}"
    group_positives = f"sum(positive_rows) over ({group_window})"
    return with_columns(
        deciles,
        purchase_rate="positive_rows / row_count",
        lift=safe_divide(
            "positive_rows / row_count",
            f"{group_positives} / sum(row_count) over ({group_window})",
        ),
        cumulative_recall=safe_divide(
            f"sum(positive_rows) over ({group_window} order by decile)", group_positives
        ),
    )


def curve_points(df: DataFrame, score_col: str) -> DataFrame:
    """Return the precision-recall and ROC curve points, using each distinct score as a `threshold`."""
    rates = named_columns(
        precision=safe_divide("tp", "tp + fp"),
        recall=safe_divide("tp", "total_positives"),
        false_positive_rate=safe_divide("fp", "total_negatives"),
    )
    return _cumulative_class_counts(df, [], score_col).select(
        *named_columns(threshold=score_col), "tp", "fp", *rates
    )


def approximate_ranking_metrics(
    df: DataFrame, group_col: str, score_col: str
) -> DataFrame:
    """Approximate `ranking_metrics` within fixed tolerances, using a histogram of bounded size.

    Bins are logarithmic, to suit skewed amounts. The order within a bin is unknown, but its best and worst
    cases bound the error; groups whose error bound exceeds the tolerance fall back to the exact computation.
    `group_col` should have low cardinality, as the fallback groups are collected to the driver.
    """
    bins = df.groupBy(
        group_col,
        *named_columns(
            bin=f"floor(signum({score_col}) * log1p(abs({score_col})) * {_BINS_PER_LOG_UNIT})"
        ),
    )
    histogram = bins.agg(
        *named_columns(
            **_CLASS_COUNTS, is_mixed=f"int(min({score_col}) < max({score_col}))"
        )
    )
    cumulative_window = f"over (partition by {group_col} order by bin desc)"
    points = with_columns(
        histogram,
        tp=f"sum(positives) {cumulative_window}",
        fp=f"sum(negatives) {cumulative_window}",
    )

    # Upper and lower bounds on the precision at any positive row in a bin.
    max_precision = "try_divide(tp, tp + fp - negatives)"
    min_precision = "(tp - positives + 1) / (tp - positives + 1 + fp)"
    exceeds_tolerance = (
        f"sum(is_mixed * positives / 2 * negatives) > {ROC_AUC_TOLERANCE}d * sum(positives) * sum(negatives)"
        f" or sum(is_mixed * positives * ({max_precision} - {min_precision})) > {PR_AUC_TOLERANCE}d * sum(positives)"
    )
    estimates = materialize(
        points.groupBy(group_col).agg(
            *named_columns(**_RANKING_AGGREGATES, is_doubtful=exceeds_tolerance)
        )
    )
    fallback_groups = [
        row[group_col] for row in estimates.filter("is_doubtful").collect()
    ]
    estimates = estimates.drop("is_doubtful")
    if not fallback_groups:
        return estimates
    needs_fallback = col(group_col).isin(fallback_groups)
    return estimates.filter(~needs_fallback).unionByName(
        ranking_metrics(df.filter(needs_fallback), [group_col], score_col)
    )
