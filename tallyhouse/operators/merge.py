"""Deduplication and upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType


class SchemaChangeError(ValueError):
    """Raised when the schema of incoming rows differs from the stored table's schema."""

    def __init__(self, table: str, differences: dict[str, str]):
        details = "; ".join(
            f"{column} {difference}" for column, difference in differences.items()
        )
        super().__init__(
            f"Columns differ from those stored in {table}: {details}. Replace the table in full."
        )
        self.columns = list(differences)


def require_same_columns(
    table: str, stored_schema: StructType, incoming_schema: StructType
) -> None:
    """Raise `SchemaChangeError` if column names or types differ. Column order and nullability are ignored."""
    old_types, new_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (stored_schema, incoming_schema)
    )
    differences = {
        column: f"was {old_types.get(column, 'absent')} and is {new_types.get(column, 'absent')}"
        for column in old_types | new_types
        if old_types.get(column) != new_types.get(column)
    }
    if differences:
        raise SchemaChangeError(table, differences)


def latest_per_key(df: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `version`.

    Partial aggregation leaves one row per key and task before the shuffle, regardless of the number of duplicates.
    Each column has its own aggregate, so Spark can prune unused columns from the scan and shuffle. All aggregates
    see the rows in the same order, so ties are broken consistently.
    """
    aggregates = (
        expr(f"max_by({column}, {version}) as {column}")
        for column in df.columns
        if column not in key
    )
    return df.groupBy(*key).agg(*aggregates).selectExpr(*df.columns)


def upsert_rows(base: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert `changes` into `base`, replacing rows with matching keys and inserting the rest."""
    unchanged = base.join(changes.select(*key), list(key), "left_anti")
    return unchanged.unionByName(changes).selectExpr(*base.columns)


def old_and_new_rows(
    base: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return `changes` and the `base` rows they replace, since a reassigned row affects its old and new parents."""
    return changes.unionByName(base.join(changes.select(*key), list(key)))
