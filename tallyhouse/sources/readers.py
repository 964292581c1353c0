"""Read a directory of source data with the declared schemas.

The directory contains a full export, `raw_<table>.parquet`, and change feeds, `delta_<table>.parquet`. Each is
a single Parquet file or a directory of Parquet files.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.schema import TABLES, SourceTable
from tallyhouse.storage.files import Location, join_path

MICRO_BATCH_SETTING = "spark.tallyhouse.maxBytesPerTrigger"
DEFAULT_MICRO_BATCH_BYTES = 64 * 1024**3


class _SourceDirectory(Mapping[SourceTable, DataFrame]):
    """A lazy mapping of source tables to DataFrames. A table's files are only listed on access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, table: SourceTable) -> str:
        raise NotImplementedError

    def schema(self, table: SourceTable) -> StructType:
        raise NotImplementedError

    def __getitem__(self, table: SourceTable) -> DataFrame:
        return self.spark.read.schema(self.schema(table)).parquet(self.path(table))

    def __iter__(self) -> Iterator[SourceTable]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    def stream(self, table: SourceTable) -> DataFrame:
        """Stream the table's files as they arrive, processing any backlog in micro-batches of bounded size."""
        max_bytes = self.spark.conf.get(
            MICRO_BATCH_SETTING, str(DEFAULT_MICRO_BATCH_BYTES)
        )
        reader = self.spark.readStream.schema(self.schema(table)).option(
            "maxBytesPerTrigger", max_bytes
        )
        path = self.path(table)
        # The file stream source requires a directory or glob, so pass a single file as a glob that matches it.
        return reader.parquet(
            f"{path[:-1]}[{path[-1]}]" if Location(self.spark, path).is_file() else path
        )


class Export(_SourceDirectory):
    """A full snapshot of the source tables, with one row per primary key."""

    def path(self, table: SourceTable) -> str:
        return join_path(self.folder, f"{table.raw_name}.parquet")

    def schema(self, table: SourceTable) -> StructType:
        return table.schema


class Feeds(_SourceDirectory):
    """Unvalidated change feeds of inserts and updates. A higher `load_seq` means the record arrived later."""

    def path(self, table: SourceTable) -> str:
        return join_path(self.folder, f"{table.feed_name}.parquet")

    def schema(self, table: SourceTable) -> StructType:
        return table.feed_schema
