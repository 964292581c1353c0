"""Spark session setup and helpers for running independent jobs concurrently."""

import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

# The library's results do not depend on these settings, so it also works with any other session.
SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Use a shuffled hash join to avoid the sort when every partition of the smaller side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Spark 4.1 can rely on a union's output partitioning when planning and lose it at run time. The library's
    # plans avoid that case; this also protects ad-hoc queries over upserted tables.
    "spark.sql.unionOutputPartitioning": "false",
    # Unlike INT96, this type has min/max statistics, so lookback filters skip old row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state is never expired, so it is kept on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Defaults for a process that starts Spark itself. Under spark-submit, the cluster configuration applies instead.
STANDALONE_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "16",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and the cluster configuration override the library's defaults."""
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    defaults = (
        {}
        if is_spark_submit or SparkSession.getActiveSession()
        else STANDALONE_SETTINGS
    )
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=defaults | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in SQL_SETTINGS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently so that one job's straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish before raising the first error. The jobs inherit the caller's job group
    and scheduler pool.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def run_for_each(
    spark: SparkSession, items: Iterable[Item], job: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run `job` on all items concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(job, item) for item in items)))
    )
