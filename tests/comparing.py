"""Helpers for collecting results and comparing them with the library's reference SQL, run in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tallyhouse.definitions import sql_definition
from tallyhouse.sources.schema import TABLES


def connect(data_dir: str):
    """Return an in-memory DuckDB connection with a view for each export table and each feed."""
    connection = duckdb.connect()
    for name in (
        name for table in TABLES for name in (table.raw_name, table.feed_name)
    ):
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"create view {name} as from '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(sql_definition(name)).to_arrow_table()


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows, optionally only `columns`, sorted with nulls first. Timestamps keep their time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def column_values(result: DataFrame | pa.Table, column: str) -> list:
    return [value for (value,) in rows_of(result, column)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, numeric types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _kinds(actual) == _kinds(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )


def _kinds(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_").partition("[")[0])
        for field in table.schema
    ]
