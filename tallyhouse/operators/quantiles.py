"""Exact and approximate quantiles, computed without a single-task bottleneck."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql.functions import col, expr, lit

from tallyhouse.operators.frames import named_columns, unpivot_columns, with_columns
from tallyhouse.operators.running import running_totals
from tallyhouse.storage.scratch import ScratchSpace

# Spark merges all sketches of a group in one task. With one sketch per input split, that task would receive
# gigabytes, so sketches are merged in this many shards, each of which emits evenly spaced quantiles.
_NUM_SHARDS = 128
_SKETCH_POINTS = 1_000
_SKETCH_ACCURACY = 2_000
# Maximum rank error of an estimate, as a fraction of the row count.
RANK_ERROR = 1 / _SKETCH_POINTS + 1 / _SKETCH_ACCURACY

# Log-scale bins are about 0.4% wide, and the full range of doubles needs fewer than 400,000 of them.
_BINS_PER_LOG_UNIT = 256
_CONTAINS_MEDIAN = "below * 2 <= total and (below + count) * 2 >= total"


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the median of each column's non-null values, averaging the two middle values for an even count.

    Spark's built-in `median` holds all distinct values of a column in one task's memory. This uses a histogram
    to find the range containing the median, then sorts only the values in that range, however many there are.
    """
    ranges = {
        columns[bounds.place]: bounds
        for bounds in _find_median_ranges(df, columns).collect()
    }
    unresolved = {
        column: bounds for column, bounds in ranges.items() if bounds.low != bounds.high
    }
    medians = dict.fromkeys(columns) | {
        column: bounds.low for column, bounds in ranges.items()
    }
    return medians | _medians_within_ranges(df, unresolved) if unresolved else medians


def _find_median_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's median range (`low` to `high`), the count of values `below` it and the `total` count."""
    # Round as a double so that infinities and NaN keep their sort order.
    bins = named_columns(
        bin=f"rint(signum(value) * log1p(abs(value)) * {_BINS_PER_LOG_UNIT})"
    )
    values = unpivot_columns(df, columns).filter("value is not null")
    histogram = values.groupBy("place", *bins).agg(
        *named_columns(count="count(*)", low="min(value)", high="max(value)")
    )
    cumulative = with_columns(
        histogram,
        below="sum(count) over (partition by place order by bin) - count",
        total="sum(count) over (partition by place)",
    )
    range_aggs = named_columns(
        low="min(low)", high="max(high)", below="min(below)", total="max(total)"
    )
    return cumulative.filter(_CONTAINS_MEDIAN).groupBy("place").agg(*range_aggs)


def _medians_within_ranges(
    df: DataFrame, ranges: Mapping[str, Row]
) -> dict[str, float]:
    def get_range_field(field: str) -> Column:
        return lit([bounds[field] for bounds in ranges.values()])[col("place")]

    columns = list(ranges)
    values = unpivot_columns(df, columns).filter(
        col("value").between(get_range_field("low"), get_range_field("high"))
    )
    counts = values.groupBy("place", "value").count()
    with ScratchSpace(df.sparkSession) as scratch:
        cumulative = running_totals(
            counts, ["place"], "value", ["count"], scratch=scratch
        ).withColumns(
            {
                "below": get_range_field("below") + expr("running_count - count"),
                "total": get_range_field("total"),
            }
        )
        medians = (
            cumulative.filter(_CONTAINS_MEDIAN).groupBy("place").avg("value").collect()
        )
    return {columns[index]: median for index, median in medians}


def group_by_shard(df: DataFrame, *group_columns: str) -> GroupedData:
    """Group by the given columns and a shard ID, for aggregation with `quantile_sketch_sql`."""
    return df.groupBy(
        *group_columns, *named_columns(shard=f"spark_partition_id() % {_NUM_SHARDS}")
    )


def quantile_sketch_sql(value_expr: str) -> str:
    """Return a SQL aggregate for a shard's non-null value count and evenly spaced quantiles."""
    # Encoded as one string, the list is a single plan node instead of thousands.
    percentiles_csv = ",".join(
        str(step / _SKETCH_POINTS) for step in range(1, _SKETCH_POINTS + 1)
    )
    percentiles = f"cast(split('{percentiles_csv}', ',') as array<double>)"
    return f"struct(count({value_expr}) as size, percentile_approx({value_expr}, {percentiles}, {_SKETCH_ACCURACY}) as points)"


def estimate_quantiles(
    shards: DataFrame, group: str, quantiles: Mapping[str, float], **aggregates: str
) -> DataFrame:
    """Compute `aggregates` over each group's shards and estimate the named quantiles from their `sketch` column."""
    points = shards.selectExpr(
        "* except (sketch)",
        "sketch.size",
        "posexplode_outer(sketch.points) as (step, point)",
    )
    cdf_sql = f"sum(size) over (partition by {group} order by point) / nullif(sum(size) over (partition by {group}), 0)"
    once_per_shard = {
        name: f"{sql} filter (where coalesce(step, 0) = 0)"
        for name, sql in aggregates.items()
    }
    estimates = {
        name: f"min(point) filter (where reached >= {probability})"
        for name, probability in quantiles.items()
    }
    return (
        points.selectExpr("*", f"{cdf_sql} as reached")
        .groupBy(group)
        .agg(*named_columns(**once_per_shard, **estimates))
    )
