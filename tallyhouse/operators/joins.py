"""Many-to-one joins that handle skewed join keys."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, when

from tallyhouse.operators.estimates import fits_broadcast, scanned_bytes
from tallyhouse.operators.partitions import repartition_and_join

# Target sample size per task for hot key detection. A key with at least half this many sampled rows is hot.
_SAMPLE_ROWS_PER_TASK = 200
_STORED_BYTES_PER_ROW = 16
# Only the most frequent keys are salted. The rest join unsalted, which does not affect the result.
_MAX_SALTED_KEYS = 256
# Use more salt buckets than tasks so that hash partitioning distributes them evenly.
_SALT_BUCKETS_PER_TASK = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: Literal["inner", "left", "left_anti"] = "inner",
    *,
    spread_by: str,
    skewed_like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join `df` to a `lookup_df` with one row per key, salting hot keys in `df` to avoid skew.

    If either side is within the broadcast threshold, no salting is applied. Otherwise both sides are shuffled:
    each hot key's rows are distributed across all tasks and its lookup row is replicated to every salt bucket.
    The salt is a hash of `spread_by`, a column that varies within a key, so it is deterministic across task
    retries. Adaptive query execution (AQE) alone is not enough: it does not split a skewed join that shares
    its shuffle with an upstream or downstream aggregation.

    Hot keys are detected by sampling `df`. If that is expensive to compute, pass the input that causes the
    skew as `skewed_like` to sample it instead. `tasks` overrides the session's shuffle partition count.
    """
    sample_source = df if skewed_like is None else skewed_like
    hot_keys = (
        []
        if fits_broadcast(lookup_df) or fits_broadcast(sample_source)
        else find_hot_keys(sample_source, key, tasks)
    )
    if not hot_keys:
        return repartition_and_join(df, lookup_df, [key], how, tasks)

    num_buckets = _SALT_BUCKETS_PER_TASK * (tasks or _task_count(df.sparkSession))
    is_hot = col(key).isNull() | col(key).isin(
        [value for value in hot_keys if value is not None]
    )
    salt = when(is_hot, pmod(F.hash(spread_by), lit(num_buckets))).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_buckets - 1).otherwise(0)))
    salted_df = df.withColumn("_piece", salt)
    return repartition_and_join(
        salted_df,
        lookup_df.withColumn("_piece", all_salts),
        [key, "_piece"],
        how,
        tasks,
    ).drop("_piece")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter `df` to the keys in `keys_df` if they can be broadcast and `df` cannot; otherwise return it unchanged.

    Spark cannot broadcast the preserved side of an outer join, so a few new rows would shuffle a whole table.
    """
    distinct_keys = keys_df.select(key).distinct()
    return (
        df.join(distinct_keys, key)
        if fits_broadcast(distinct_keys) and not fits_broadcast(df)
        else df
    )


def find_hot_keys(df: DataFrame, key: str, tasks: int | None = None) -> list:
    """Sample for keys with at least half an average task's rows. Sampling error affects balance, not correctness."""
    sample_size = _SAMPLE_ROWS_PER_TASK * (tasks or _task_count(df.sparkSession))
    fraction = sample_size / max(sample_size, scanned_bytes(df) / _STORED_BYTES_PER_ROW)
    key_counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    top_keys = (
        key_counts.filter(f"count * 2 >= {_SAMPLE_ROWS_PER_TASK}")
        .orderBy(desc("count"))
        .limit(_MAX_SALTED_KEYS)
    )
    return [row[key] for row in top_keys.collect()]


def _task_count(spark: SparkSession) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
