"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, so that names come first in long projections."""
    return [expr(f"{sql} as `{name}`") for name, sql in expressions.items()]


def with_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add columns from SQL expressions, replacing existing columns of the same name in place like `withColumns`."""
    columns = {name: f"`{name}`" for name in rows.columns} | expressions
    return rows.selectExpr(*(f"{sql} as `{name}`" for name, sql in columns.items()))


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select only the schema's columns, in schema order, and cast them to its types."""
    return rows.selectExpr(
        *(f"cast({field.name} as {field.dataType.simpleString()})" for field in schema)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_columns(
    rows: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot `columns` into rows, with the column's list index in `place` and its `value` cast to double."""
    values = ", ".join(f"double({column})" for column in columns)
    return rows.selectExpr(
        *id_columns, f"posexplode(array({values})) as (place, value)"
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of parameters or counts. Uses Arrow so that reading it needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def count_rows_by_frame(*aggregates: Column, **dfs: DataFrame) -> DataFrame:
    """Count each DataFrame's rows in a single job, returning one row with a column per keyword.

    Additional `aggregates` run over the union of all inputs, where the `frame` column holds each row's source keyword.
    """
    tagged_df = union_all(
        rows.selectExpr("*", f"'{name}' as frame") for name, rows in dfs.items()
    )
    return tagged_df.agg(
        *named_columns(**{name: f"count_if(frame = '{name}')" for name in dfs}),
        *aggregates,
    )
