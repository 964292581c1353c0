"""Validate source rows against the schema constraints, which Parquet itself does not enforce."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from tallyhouse.operators.estimates import fits_broadcast
from tallyhouse.operators.frames import conform_to_schema, named_columns
from tallyhouse.operators.joins import lookup_join, prefilter_by_keys
from tallyhouse.operators.missing import find_missing_ids
from tallyhouse.sources.changes import deduplicate_deliveries
from tallyhouse.sources.schema import Rule, Sources, SourceTable
from tallyhouse.storage.scratch import ScratchSpace

REASON_COLUMN = "rejection_reason"
REASON_SEPARATOR = ", "

_MIN_LOAD_SEQ = -(2**63)


class ValidationRule(NamedTuple):
    """A named check on one column. `found` is a SQL predicate that is true when a row violates it."""

    check: str
    column: str
    found: str


@dataclass(frozen=True)
class RowValidator:
    """Validates the rows of one table. Each `check_` method returns a validator with the added rules.

    Strings are compared exactly as received: whitespace padding and case mismatches fail validation, even though
    the staging views would normalize them. Intermediate tables go to `scratch`; if it is omitted, they persist
    for the lifetime of the application.
    """

    table: SourceTable
    received: DataFrame
    flagged: DataFrame
    row_id: str
    scratch: ScratchSpace | None = None
    faults: tuple[ValidationRule, ...] = ()

    @classmethod
    def of_export(
        cls, table: SourceTable, df: DataFrame, scratch: ScratchSpace | None = None
    ) -> Self:
        df = conform_to_schema(df, table.schema)
        return cls(table, df, df, table.key, scratch)

    @classmethod
    def of_feed(
        cls, table: SourceTable, feed: DataFrame, scratch: ScratchSpace | None = None
    ) -> Self:
        """Create a validator for a change feed, deduplicating repeated deliveries."""
        feed = conform_to_schema(feed, table.feed_schema)
        return cls(table, feed, deduplicate_deliveries(feed), "load_seq", scratch)

    def check_filled(
        self, columns: Iterable[str], check: str = "missing_value"
    ) -> Self:
        return self._adding(
            self.flagged,
            *(ValidationRule(check, name, f"{name} is null") for name in columns),
        )

    def check_rules(self, rules: Iterable[Rule]) -> Self:
        return self._adding(
            self.flagged,
            *(
                ValidationRule(name, column, f"not ({predicate})")
                for name, column, predicate in rules
            ),
        )

    def check_values(self) -> Self:
        """Add the row-level checks: not-null constraints on all columns and the table's value rules."""
        return self.check_filled(self.table.columns).check_rules(self.table.rules)

    def check_listed(self, key: str, reference_df: DataFrame, check: str) -> Self:
        """Require each non-null `key` to exist in `reference_df`, which must be unique on `key`.

        If the reference ids are too large to broadcast, the missing ids are computed first. There are usually
        few, so only id bitmaps are shuffled and rows keep their load order, which lets later runs skip old files.
        """
        ids = reference_df.select(key)
        flag_column = f"_has_{key}"
        violation_sql = f"{key} is not null and {flag_column} is null"
        if not fits_broadcast(ids):
            ids = self._measured(find_missing_ids(self.received, ids, key))
            violation_sql = flag_column
        return self._adding(
            self._looking_up(ids.selectExpr(key, f"true as {flag_column}"), key),
            ValidationRule(check, key, violation_sql),
        )

    def check_parents(self, parents: Sources) -> Self:
        validator = self
        for parent in self.table.parents:
            validator = validator.check_listed(
                parent.key, parents[parent], "missing_parent"
            )
        return validator

    def check_unique_within(self) -> Self:
        """Require a unique email or SKU within the export. Among duplicates, only the smallest id passes."""
        key = self.table.key
        unique_column = self.table.unique
        if unique_column is None:
            return self
        value_counts = self.received.groupBy(unique_column).agg(
            *named_columns(_owner=f"min({key})", _claims="count(*)")
        )
        duplicates = self._measured(value_counts.filter("_claims > 1"))
        return self._adding(
            self._looking_up(duplicates, unique_column),
            ValidationRule("taken", unique_column, f"{key} > _owner"),
        )

    def check_unique_against(self, target: DataFrame) -> Self:
        """Reject deliveries whose email or SKU is used by another id in `target` or an earlier complete delivery.

        Only the first two ids to use a value matter: the first blocks every other id, and the second blocks
        the first. Spark keeps only those top two per task before shuffling for the ranking window.
        """
        key = self.table.key
        unique_column = self.table.unique
        if unique_column is None:
            return self
        existing_values = prefilter_by_keys(
            target.selectExpr(unique_column, key, f"{_MIN_LOAD_SEQ}L as load_seq"),
            self.received,
            unique_column,
        )
        value_owners = (
            existing_values.unionByName(
                self.received.dropna().select(unique_column, key, "load_seq")
            )
            .groupBy(unique_column, key)
            .agg(*named_columns(since="min(load_seq)"))
            .selectExpr(
                "*",
                f"row_number() over (partition by {unique_column} order by since, {key}) as place",
            )
            .filter("place <= 2")
            .groupBy(unique_column)
            .agg(
                *named_columns(
                    _owner=f"min({key}) filter (where place = 1)",
                    _owned_since="min(since)",
                    _contested_since="min(since) filter (where place = 2)",
                )
            )
        )
        violation_sql = f"{key} is not null and load_seq > if({key} = _owner, _contested_since, _owned_since)"
        return self._adding(
            self._looking_up(value_owners, unique_column),
            ValidationRule("taken", unique_column, violation_sql),
        )

    def verdicts(self) -> DataFrame:
        """Every row with its `rejection_reason`, such as `positive(quantity)`; null if it has no fault."""
        labels_sql = ", ".join(
            f"if({violation_sql}, '{check}({column})', null)"
            for check, column, violation_sql in self.faults
        )
        reasons_sql = f"nullif(concat_ws('{REASON_SEPARATOR}', {labels_sql}), '')"
        return self.flagged.selectExpr(
            *self.received.columns, f"{reasons_sql} as {REASON_COLUMN}"
        )

    def findings(self) -> DataFrame:
        """Return each invalid row once per violation, identified by `check_name` and `column_name`."""
        labels_sql = ", ".join(
            f"if({violation_sql}, struct('{check}' as check_name, '{column}' as column_name), null)"
            for check, column, violation_sql in self.faults
        )
        # When no join is involved, predicate pushdown lets the Parquet reader skip row groups without violations.
        invalid_rows = self.flagged.filter(
            " or ".join(f"({rule.found})" for rule in self.faults)
        )
        return invalid_rows.selectExpr(
            *self.received.columns,
            f"{self.table.key} as row_id",
            f"inline(array_compact(array({labels_sql})))",
        )

    def _measured(self, df: DataFrame) -> DataFrame:
        return (self.scratch or ScratchSpace(df.sparkSession)).measured(df)

    def _looking_up(self, lookup_df: DataFrame, key: str) -> DataFrame:
        return lookup_join(
            self.flagged,
            lookup_df,
            key,
            "left",
            spread_by=self.row_id,
            skewed_like=self.received,
        )

    def _adding(self, flagged: DataFrame, *rules: ValidationRule) -> Self:
        return replace(self, flagged=flagged, faults=(*self.faults, *rules))


def invalid_value_sql(columns: Iterable[str]) -> str:
    """Build a SQL expression for a finding's invalid value, which is null if its column is not in `columns`."""
    return (
        "case column_name "
        + " ".join(f"when '{name}' then {name}" for name in columns)
        + " end"
    )


def accepted_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(f"{REASON_COLUMN} is null").drop(REASON_COLUMN)


def rejected_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(f"{REASON_COLUMN} is not null")
