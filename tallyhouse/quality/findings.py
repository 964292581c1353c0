"""Troubleshooting queries for the source rows and values that cause test failures."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.functions.money import ORDER_AMOUNT_TYPE
from tallyhouse.loading.screening import RowValidator, invalid_value_sql
from tallyhouse.models import staging
from tallyhouse.operators.frames import union_all
from tallyhouse.quality import checks
from tallyhouse.quality.tally import failing_values
from tallyhouse.sources.schema import (
    COUNT,
    CUSTOMERS,
    MONEY,
    PRODUCTS,
    TABLES,
    Sources,
    SourceTable,
    non_negative,
)


def find_duplicate_values(export: Sources, feeds: Sources) -> DataFrame:
    """Return duplicate IDs in the feeds, and emails and SKUs in the export that are duplicates once normalized."""
    relations = {table.feed_name: feeds[table] for table in TABLES}
    relations[CUSTOMERS.raw_name] = staging.customers(export[CUSTOMERS])
    relations[PRODUCTS.raw_name] = staging.products(export[PRODUCTS])
    tests = [checks.unique(table.feed_name, table.key) for table in TABLES]
    tests += [
        checks.unique(table.raw_name, table.unique) for table in TABLES if table.unique
    ]
    return failing_values(tests, relations).selectExpr(
        "model as table_name", "column_name", "value as repeated_value", "occurrences"
    )


def find_unknown_codes(export: Sources) -> DataFrame:
    """Return values that are not among their column's accepted codes, exactly as stored."""
    coded_tables = [table for table in TABLES if table.codes]
    tests = [
        checks.accepted_values(table.raw_name, *column_codes)
        for table in coded_tables
        for column_codes in table.codes.items()
    ]
    return failing_values(
        tests, {table.raw_name: export[table] for table in coded_tables}
    ).selectExpr(
        "model as table_name", "column_name", "value as bad_value", "occurrences"
    )


def _export_findings(validator: RowValidator, value_expr: str) -> DataFrame:
    table_name_expr = f"'{validator.table.raw_name}' as table_name"
    return validator.findings().selectExpr(
        table_name_expr, "column_name", "row_id", value_expr
    )


def find_orphan_rows(export: Sources) -> DataFrame:
    """Return one row per export record and foreign key that references a missing parent."""

    def find_in_table(table: SourceTable) -> DataFrame:
        validator = RowValidator.of_export(table, export[table]).check_parents(export)
        return _export_findings(
            validator,
            f"{invalid_value_sql(parent.key for parent in table.parents)} as missing_id",
        )

    return union_all(find_in_table(table) for table in TABLES if table.parents)


def find_negative_values(export: Sources) -> DataFrame:
    """Return one row per negative quantity or amount."""
    measures = {
        table: [
            name
            for name, data_type in table.own_columns.items()
            if data_type in (COUNT, MONEY)
        ]
        for table in TABLES
    }

    def find_in_table(table: SourceTable) -> DataFrame:
        validator = RowValidator.of_export(table, export[table]).check_rules(
            map(non_negative, measures[table])
        )
        return _export_findings(
            validator,
            f"cast({invalid_value_sql(measures[table])} as {ORDER_AMOUNT_TYPE}) as bad_value",
        )

    return union_all(find_in_table(table) for table in TABLES if measures[table])


def _feed_findings(
    feeds: Sources, apply_checks: Callable[[RowValidator], RowValidator], *columns: str
) -> DataFrame:
    def find_in_table(table: SourceTable) -> DataFrame:
        findings = apply_checks(RowValidator.of_feed(table, feeds[table])).findings()
        return findings.selectExpr(
            f"'{table.feed_name}' as table_name", "load_seq", *columns, "row_id"
        )

    return union_all(map(find_in_table, TABLES))


def find_missing_values(feeds: Sources) -> DataFrame:
    """Return one row per feed record and null column."""
    return _feed_findings(
        feeds,
        lambda validator: validator.check_filled(validator.table.columns),
        "column_name",
        "batch_no",
    )


def find_rule_violations(feeds: Sources) -> DataFrame:
    """Return one row per feed record and violated validation rule."""
    return _feed_findings(
        feeds,
        lambda validator: validator.check_rules(validator.table.rules),
        "check_name",
        "column_name",
    )


def find_key_violations(export: Sources, feeds: Sources) -> DataFrame:
    """Return feed records with a null ID, another ID's email or SKU, or a parent missing from both export and feeds."""

    def get_known_ids(table: SourceTable) -> DataFrame:
        return (
            export[table]
            .select(table.key)
            .union(feeds[table].select(table.key))
            .distinct()
        )

    def apply_key_checks(validator: RowValidator) -> RowValidator:
        validator = validator.check_filled([validator.table.key], "missing_id")
        if validator.table.unique:
            validator = validator.check_unique_against(export[validator.table])
        return validator.check_parents(
            {parent: get_known_ids(parent) for parent in validator.table.parents}
        )

    return _feed_findings(
        feeds, apply_key_checks, "column_name", "check_name as violation"
    )
