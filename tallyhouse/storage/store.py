"""Parquet table store with atomic multi-table commits.

Spark's overwrite mode deletes a table before its replacement is complete, and covers only one table. Instead,
every write here goes to a new directory, and a small versioned manifest lists the directories of each table.
Writing the next manifest is the only step visible to readers: a job that fails before it has changed nothing,
and committed files are never overwritten or deleted. The manifest also stores the jobs' progress markers, so
data and progress are always consistent. A store supports a single writer at a time.

The cost of a write depends only on the rows written. Compaction is a separate job, in `maintenance`.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from tallyhouse.operators.frames import create_small_df
from tallyhouse.operators.merge import latest_per_key, require_same_columns
from tallyhouse.storage.files import Location, join_path
from tallyhouse.storage.scratch import new_output_folder

_MANIFEST_GLOB = "[0-9]*.json"
# Each change row carries its upsert sequence number and a flag that distinguishes live rows from tombstones.
_CHANGE_FIELDS = (
    StructField("_upsert", IntegerType()),
    StructField("_exists", BooleanType()),
)
# Parquet v2 pages use delta encoding for ids and prefix compression for keys.
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class MissingTableError(LookupError):
    """Raised when a job requires a table that no upstream job has committed."""


@dataclass
class Table:
    """Merge-on-read table metadata: the latest row per `key` in `changes` overrides the base data in `folders`."""

    schema: dict
    folders: list[str]
    key: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)


class Snapshot:
    """The tables and progress markers of one version of a store. Tables are named `layer.table`."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = root
        self.version: int = manifest.get("version", 0)
        self.marks: dict[str, object] = manifest.get("marks", {})
        self._tables = {
            name: Table(**entry) for name, entry in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def table(self, name: str) -> Table:
        if name not in self:
            raise MissingTableError(f"{self.root} holds no table {name}.")
        return self._tables[name]

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.table(name).schema)

    def folders(self, name: str) -> list[str]:
        """Return the directories that the table references. A retention policy must not delete them."""
        return [*self.table(name).folders, *self.table(name).changes]

    def read(self, name: str) -> DataFrame:
        table = self.table(name)
        schema = self.schema(name)
        base_df = self._read(schema, *table.folders)
        if not table.changes:
            return base_df
        changes_df = self._read(StructType([*schema, *_CHANGE_FIELDS]), *table.changes)
        unchanged_df = base_df.join(
            changes_df.select(*table.key), table.key, "left_anti"
        )
        latest_df = (
            latest_per_key(changes_df, table.key, "_upsert")
            if len(table.changes) > 1
            else changes_df
        )
        return (
            latest_df.filter("_exists")
            .selectExpr(*schema.names)
            .unionByName(unchanged_df)
        )

    def _read(self, schema: StructType, *folders: str) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_small_df(self.spark, [], schema)
        )


class Transaction(Snapshot):
    """The next, uncommitted version of a store. It reads its own writes; different tables may be written concurrently.

    `after_publishing` holds callbacks for external side effects, which run once this version is committed.
    """

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        super().__init__(spark, root, manifest)
        self.after_publishing: list[Callable[[], object]] = []

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._tables.setdefault(name, Table(schema.jsonValue(), []))

    def forget(self, name: str) -> None:
        """Drop a table from this version if it exists. Its files are retained for readers of earlier versions."""
        self._tables.pop(name, None)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        self._tables[name] = Table(df.schema.jsonValue(), [self._write(name, df)])
        return self.read(name)

    def replace_split(
        self, name: str, rejected_name: str, df: DataFrame, reason_col: str
    ) -> DataFrame:
        """Overwrite two tables in one pass, routing rows with a non-null `reason_col` to `rejected_name`."""
        folder = self._write(
            name,
            df.selectExpr("*", f"{reason_col} is not null as aside"),
            partition_by="aside",
        )
        for table_name, schema_df, partition in (
            (name, df.drop(reason_col), "aside=false"),
            (rejected_name, df, "aside=true"),
        ):
            Location(self.spark, join_path(folder, partition)).make_folder()
            self._tables[table_name] = Table(
                schema_df.schema.jsonValue(), [join_path(folder, partition)]
            )
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to the table, creating it if needed, and return the written rows."""
        table = self._accepting(name, df)
        table.folders.append(self._write(name, df))
        return self._read(self.schema(name), table.folders[-1])

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        scope: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert `df`, which must be unique on `key`, and return the written rows. Existing rows are not read.

        `scope` holds the distinct keys that `df` was recomputed for; those missing from `df` are deleted.
        """
        table = self._accepting(name, df)
        if not table.folders:
            return self.replace(name, df)
        if table.changes and table.key != list(key):
            raise ValueError(f"{name} is merged by {table.key}, not by {list(key)}.")

        changes_df = df.selectExpr("*", "true as _exists")
        if scope is not None:
            changes_df = scope.join(changes_df, list(key), "left")
        table.key = list(key)
        table.changes.append(
            self._write(
                name, changes_df.selectExpr("*", f"{len(table.changes)} as _upsert")
            )
        )
        written_df = self._read(
            StructType([*self.schema(name), *_CHANGE_FIELDS]), table.changes[-1]
        )
        return written_df.filter("_exists").selectExpr(*self.schema(name).names)

    def manifest(self) -> dict:
        tables = {name: asdict(table) for name, table in self._tables.items()}
        return {"version": self.version + 1, "marks": self.marks, "tables": tables}

    def _accepting(self, name: str, df: DataFrame) -> Table:
        """Get or create the target table for `df`. Raises SchemaChangeError if their columns differ."""
        self.create(name, df.schema)
        require_same_columns(name, self.schema(name), df.schema)
        return self._tables[name]

    def _write(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        folder = join_path(
            self.root, *name.split("."), f"v{self.version + 1}-{uuid4().hex[:12]}"
        )
        df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(
            folder, partitionBy=partition_by
        )
        return folder


class TableStore:
    """Published tables under `root`; by default a new folder under `spark.checkpoint.dir`."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, str(root or new_output_folder(spark))).absolute()
        self._manifests = Location(spark, join_path(self.root, "_manifests"))

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Reads from it are consistent and isolated from later commits."""
        return Snapshot(self.spark, self.root, self._latest_manifest())

    def last_snapshots(self, count: int) -> list[Snapshot]:
        paths = self._manifests.matching(_MANIFEST_GLOB)[-count:]
        return [Snapshot(self.spark, self.root, self._manifest(path)) for path in paths]

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table in its own transaction and return the written rows."""
        with self.transaction() as transaction:
            return transaction.replace(name, df)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically on exit. Nothing is committed if the block raises.

        Raises FileExistsError if another writer has committed in the meantime.
        """
        transaction = Transaction(self.spark, self.root, self._latest_manifest())
        yield transaction
        manifest = transaction.manifest()
        path = join_path(self._manifests.path, f"{manifest['version']:012d}.json")
        Location(self.spark, path).create_text(json.dumps(manifest, sort_keys=True))
        for callback in transaction.after_publishing:
            callback()

    def _latest_manifest(self) -> dict:
        name = self._manifests.last_name(_MANIFEST_GLOB)
        return self._manifest(join_path(self._manifests.path, name)) if name else {}

    def _manifest(self, path: str) -> dict:
        return json.loads(Location(self.spark, path).read_text())
