"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from pathlib import Path
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.estimates import fits_broadcast
from tallyhouse.operators.partitions import with_shuffle_partitions
from tallyhouse.storage.files import TemporaryFolder, join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The library's place under `spark.checkpoint.dir`.

    Only a one-machine session may leave that unset. It then gets a folder that ends with the application.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        context.setCheckpointDir(
            TemporaryFolder(spark, Path(tempfile.gettempdir()).as_uri()).path
        )
        root = context.getCheckpointDir()
    return join_path(root, "tallyhouse")


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique output path for a job that does not specify one."""
    return join_path(get_shared_folder(spark), f"output-{uuid4().hex}")


class ScratchSpace:
    """A directory of intermediate tables, deleted at the end of its `with` block or else on application exit.

    Unlike cached DataFrames, these tables survive executor loss. Downstream reads benefit from column pruning,
    and joins are planned using the table's actual size.
    """

    def __init__(self, spark: SparkSession):
        self._folder = TemporaryFolder(spark, get_shared_folder(spark))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def table(self, df: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Write `df` to Parquet and read it back. `num_partitions` overrides the session's shuffle partition count."""
        path = join_path(self._folder.path, uuid4().hex)
        with_shuffle_partitions(df, num_partitions).write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def measured(self, df: DataFrame) -> DataFrame:
        """Materialize a typically small `df` to get its actual size if Spark estimates it is too large to broadcast."""
        return df if fits_broadcast(df) else self.table(df)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch table kept until application exit, so returned DataFrames can depend on it."""
    return ScratchSpace(df.sparkSession).table(df)
