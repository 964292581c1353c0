"""A quality-gated build in which failed tests stop bad data from reaching downstream tables."""

from collections.abc import Collection, Iterable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.models.graph import (
    MODELS,
    SOURCE_TABLES,
    TRAINING_DATASET,
    Model,
    Warehouse,
    topological_levels,
    upstream,
)
from tallyhouse.operators.frames import create_small_df
from tallyhouse.plans.warehouse import store_model
from tallyhouse.quality.checks import Check
from tallyhouse.quality.suite import CHECKS, checks_matching
from tallyhouse.quality.tally import run_checks
from tallyhouse.session import run_for_each
from tallyhouse.sources.schema import LOOKBACK, Sources
from tallyhouse.storage.scratch import ScratchSpace
from tallyhouse.storage.store import Transaction

BUILD_REPORT = "reports.gated_build"
_REPORT_COLUMNS = (
    "node string, node_type string, status string, failures bigint, blocked_by string"
)


class Outcome(NamedTuple):
    """Result of one node: `built` or `skipped` for a model; `pass`, `warn`, `fail` or `skipped` for a test."""

    node: str
    node_type: str
    status: str
    failures: int | None = None
    blocked_by: str | None = None


def build_gated(
    transaction: Transaction,
    sources: Sources,
    as_of: date | None = None,
    incremental: bool = False,
    lookback: timedelta = LOOKBACK,
    warn_only: Collection[str] = (),
) -> DataFrame:
    """Build and test models in dependency order, then write and return the status of each model and test.

    A test runs as soon as all its inputs are available. If it fails, every model downstream of all of those inputs
    is skipped, along with its tests, and its existing table is left unchanged. Tests whose `model.column.test`
    name matches a glob pattern in `warn_only` are non-blocking.
    """
    warehouse = Warehouse(sources, as_of)
    available = set(SOURCE_TABLES)
    pending_checks = list(CHECKS)
    warn_only_checks = checks_matching(*warn_only)
    failed_checks: list[Check] = []
    outcomes: dict[str, Outcome] = {}

    def run_ready_tests() -> None:
        ready_checks = [
            check for check in pending_checks if available.issuperset(check.inputs)
        ]
        for check, failures in _count_failures(ready_checks, warehouse).items():
            status = (
                "pass"
                if not failures
                else "warn" if check in warn_only_checks else "fail"
            )
            outcomes[check.name] = Outcome(check.name, "test", status, failures)
            pending_checks.remove(check)
            if status == "fail":
                failed_checks.append(check)

    def write_model(model: Model) -> None:
        if model.name == MODELS[TRAINING_DATASET].twin:
            # Features and labels are computed in one pass, but labels are published only after the feature tests.
            warehouse.use_stored(
                TRAINING_DATASET, scratch.table(warehouse[TRAINING_DATASET])
            )
        store_model(transaction, warehouse, model, incremental, lookback)

    with ScratchSpace(transaction.spark) as scratch:
        run_ready_tests()
        for level in topological_levels(MODELS.values()):
            for model in level:
                blocker = _find_blocking_check(model, failed_checks)
                outcomes[model.name] = Outcome(
                    model.name,
                    "model",
                    "skipped" if blocker else "built",
                    None,
                    blocker,
                )
            unblocked_models = [
                model for model in level if outcomes[model.name].status == "built"
            ]
            run_for_each(
                transaction.spark,
                (model for model in unblocked_models if model.is_stored),
                write_model,
            )
            available.update(model.name for model in unblocked_models)
            run_ready_tests()

    for check in pending_checks:
        blocker = min(
            outcomes[name].blocked_by for name in check.inputs if name not in available
        )
        outcomes[check.name] = Outcome(check.name, "test", "skipped", None, blocker)
    return transaction.replace(
        BUILD_REPORT,
        create_small_df(transaction.spark, outcomes.values(), _REPORT_COLUMNS),
    )


def _count_failures(checks: list[Check], warehouse: Warehouse) -> dict[Check, int]:
    report = run_checks(checks, warehouse).collect() if checks else []
    counts = {
        (row.model, row.column_name, row.test_name): row.failures for row in report
    }
    return {check: counts[check.model, check.column, check.test] for check in checks}


def _find_blocking_check(model: Model, failed_checks: Iterable[Check]) -> str | None:
    """Return the name of the first failed test whose inputs are all upstream of the model, if any."""
    return next(
        (
            check.name
            for check in failed_checks
            if upstream(model.name).issuperset(check.inputs)
        ),
        None,
    )
