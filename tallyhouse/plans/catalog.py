"""Publish warehouse tables under stable names in the Spark catalog for SQL-only consumers."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.graph import STORED_MODELS, Model
from tallyhouse.operators.frames import union_all
from tallyhouse.storage.store import Snapshot

_COLUMN_SUM_TYPE = "decimal(38,4)"


def schema_name(model: Model, prefix: str) -> str:
    """Return the model's layer with an optional prefix, such as `core` or `<prefix>_core`."""
    return f"{prefix}_{model.layer}" if prefix else model.layer


def publish_views(snapshot: Snapshot, prefix: str = "") -> list[str]:
    """Create or replace a permanent view for each warehouse table in the snapshot and return the view names.

    Each view references complete, immutable files and is replaced atomically, so readers see the previous data
    until the new data is fully available. A table with a conflicting name is renamed and keeps its data.
    """
    spark, view_names = snapshot.spark, []
    for model in (model for model in STORED_MODELS if model.table in snapshot):
        schema = schema_name(model, prefix)
        view_name = f"{schema}.{model.name}"
        spark.sql("create schema if not exists identifier(?)", [schema])
        if (
            spark.catalog.tableExists(view_name)
            and spark.catalog.getTable(view_name).tableType != "VIEW"
        ):
            spark.sql(
                f"alter table {view_name} rename to {view_name}_replaced_{uuid4().hex[:12]}"
            )
        spark.sql(
            f"create or replace view {view_name} as {_snapshot_read_sql(snapshot, model.table)}"
        )
        view_names.append(view_name)
    return view_names


def _snapshot_read_sql(snapshot: Snapshot, table_name: str) -> str:
    """Return the SQL query equivalent to `Snapshot.read`."""
    table = snapshot.table(table_name)
    columns = ", ".join(snapshot.schema(table_name).names)

    def build_scan_sql(folders: list[str], select_list: str) -> str:
        return " union all ".join(
            f"select {select_list} from parquet.`{folder}`" for folder in folders
        )

    if not table.changes:
        return build_scan_sql(table.folders, columns)
    key_columns = ", ".join(table.key)
    return f"""
        with changes as ({build_scan_sql(table.changes, f"{columns}, _upsert, _exists")}),
        ranked as (select *, row_number() over (partition by {key_columns} order by _upsert desc) as _place from changes)
        select {columns} from ranked where _place = 1 and _exists
        union all
        select {columns} from ({build_scan_sql(table.folders, columns)}) stored left anti join changes using ({key_columns})
    """


def profile_published_columns(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return each published column's type, row count, null count and, for counts and amounts, its sum.

    Tables are read only through their catalog names.
    """

    def profile_model(model: Model) -> DataFrame:
        schema = schema_name(model, prefix)
        df = spark.table(f"{schema}.{model.name}")
        column_stats = ", ".join(
            _column_stats_sql(column, data_type) for column, data_type in df.dtypes
        )
        name_exprs = f"'{schema}' as schema_name", f"'{model.name}' as table_name"
        return df.selectExpr(f"array({column_stats}) as columns").selectExpr(
            *name_exprs, "inline(columns)"
        )

    return union_all(map(profile_model, STORED_MODELS))


def _column_stats_sql(column: str, data_type: str) -> str:
    """Return SQL for a struct of column statistics. `bigint` columns are IDs, so they are not summed."""
    sum_sql = (
        f"coalesce(sum({column}), 0)"
        if data_type == "int" or data_type.startswith("decimal")
        else "null"
    )
    return (
        f"struct('{column}' as column_name, '{data_type}' as data_type, count(*) as row_count,"
        f" count(*) - count({column}) as null_count, cast({sum_sql} as {_COLUMN_SUM_TYPE}) as column_sum)"
    )
