"""Data quality test types. Each defines what counts as a failure; the `tally` module computes the counts."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from tallyhouse.functions.text import is_in
from tallyhouse.operators.joins import lookup_join


@dataclass(frozen=True)
class Check:
    """A data quality test on one relation. Create instances with the factory functions below."""

    model: str
    column: str | None
    test: str
    counts: Literal["rows", "values", "repeats", "orphans"] = "rows"
    suspect: str | None = None
    parent: tuple[str, str] | None = None
    query: Callable[..., DataFrame] | None = None
    other_inputs: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return ".".join(part for part in (self.model, self.column, self.test) if part)

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.model, *self.other_inputs)

    def failing_rows(self, relations: Mapping[str, DataFrame]) -> DataFrame:
        """Return the rows that fail the test, for troubleshooting. The result is empty if the test passes."""
        df, column = relations[self.model], self.column
        if self.query:
            return self.query(*(relations[name] for name in self.inputs))
        if self.suspect:
            return df.filter(self.suspect)
        if self.parent:
            parent, parent_column = self.parent
            lookup_keys = (
                relations[parent].selectExpr(f"{parent_column} as {column}").distinct()
            )
            join_type = "left_anti"
        else:
            lookup_keys = df.groupBy(column).count().filter("count > 1").select(column)
            join_type = "inner"
        non_null_df = df.filter(f"{column} is not null")
        return lookup_join(
            non_null_df, lookup_keys, column, join_type, spread_by="*"
        ).select(*df.columns)


def not_null(model: str, column: str) -> Check:
    """Create a test that counts rows with a null value. All other test types ignore nulls."""
    return Check(model, column, "not_null", suspect=f"{column} is null")


def non_negative(model: str, column: str) -> Check:
    """Create a test that counts rows with a negative value."""
    return Check(model, column, "non_negative", suspect=f"{column} < 0")


def unique(model: str, column: str) -> Check:
    """Create a test that counts distinct values occurring more than once."""
    return Check(model, column, "unique", "repeats")


def accepted_values(model: str, column: str, values: tuple[str | int, ...]) -> Check:
    """Create a test that counts distinct values outside the accepted list."""
    return Check(
        model,
        column,
        "accepted_values",
        "values",
        suspect=f"not {is_in(column, values)}",
    )


def relationships(
    model: str, column: str, parent: str, parent_column: str | None = None
) -> Check:
    """Create a referential integrity test that counts rows whose foreign key has no match in `parent`."""
    target = (parent, parent_column or column)
    return Check(
        model, column, "relationships", "orphans", parent=target, other_inputs=(parent,)
    )


def business_rule(
    test_name: str, query: Callable[..., DataFrame], model: str, *other_inputs: str
) -> Check:
    """Create a test that counts the rows `query` returns for the given relations."""
    return Check(model, None, test_name, query=query, other_inputs=other_inputs)
