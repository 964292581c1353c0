"""Load, build, test and query a retail data warehouse, and train its repeat-purchase model.

Each command operates on one table store. The exit code is 1 if the report contains a failed test, a stale source
or a rolled-back batch, and 2 if the state of the store or the data prevents the command from running.
"""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tallyhouse.features.queries import SCORING_FEATURES_TABLE, get_current_features
from tallyhouse.incremental.audits import detect_drift
from tallyhouse.incremental.order_facts import ORDER_FACTS_TABLE, order_facts_of
from tallyhouse.loading.baseline import load_baseline
from tallyhouse.loading.batches import ReopenedBatchError, load_batches
from tallyhouse.loading.delta import load_deltas
from tallyhouse.loading.freshness import FRESHNESS_REPORT, freshness
from tallyhouse.loading.quarantine import rejection_counts
from tallyhouse.ml import training
from tallyhouse.ml.split import UnusableDatasetError
from tallyhouse.models.graph import MODELS, TRAINING_DATASET
from tallyhouse.operators.frames import create_small_df
from tallyhouse.operators.merge import SchemaChangeError
from tallyhouse.plans.catalog import publish_views
from tallyhouse.plans.gated import build_gated
from tallyhouse.plans.runs import run_from_export, run_summary
from tallyhouse.plans.warehouse import build_warehouse, create_views, stored_warehouse
from tallyhouse.quality.checks import Check
from tallyhouse.quality.suite import TEST_REPORT, checks_matching
from tallyhouse.quality.tally import run_checks
from tallyhouse.session import build_session
from tallyhouse.sources.readers import Export, Feeds
from tallyhouse.sources.schema import LOOKBACK
from tallyhouse.sources.stored import read_raw_sources
from tallyhouse.storage.maintenance import compact_tables, find_superseded_folders
from tallyhouse.storage.store import MissingTableError, TableStore
from tallyhouse.streaming.jobs import JOBS

# Values that indicate a failure, keyed by report column.
_FAILURE_VALUES = {"status": ("fail", "error"), "outcome": ("rolled_back",)}


def _load_baseline(store: TableStore, options: Namespace) -> DataFrame:
    """Replace the source tables with the valid rows of a full export."""
    with store.transaction() as transaction:
        return load_baseline(transaction, Export(store.spark, options.data))


def _load_deltas(store: TableStore, options: Namespace) -> DataFrame:
    """Upsert the change feeds into the source tables."""
    feeds = Feeds(store.spark, options.data)
    if options.whole_batches:
        return load_batches(store, feeds).orderBy("batch_no")
    with store.transaction() as transaction:
        return load_deltas(transaction, feeds)


def _quarantine(store: TableStore, options: Namespace) -> DataFrame:
    """Count quarantined rows by input and rejection reason."""
    return rejection_counts(store.snapshot()).orderBy("rows_rejected", ascending=False)


def _freshness(store: TableStore, options: Namespace) -> DataFrame:
    """Check the freshness of each source table."""
    return store.replace(
        FRESHNESS_REPORT, freshness(read_raw_sources(store.snapshot()), options.now)
    )


def _build(store: TableStore, options: Namespace) -> DataFrame:
    """Build and test the warehouse from the source tables, and list the results that did not pass."""
    with store.transaction() as transaction:
        build_args = (
            transaction,
            read_raw_sources(transaction),
            options.now.date(),
            not options.full_refresh,
            options.lookback,
        )
        report = (
            build_gated(*build_args, options.warn_only)
            if options.gated
            else build_warehouse(*build_args)
        )
    return report.filter("status != 'pass'")


def _publish(store: TableStore, options: Namespace) -> DataFrame:
    """Publish the current snapshot of the warehouse tables as views in the Spark catalog."""
    return create_small_df(
        store.spark, zip(publish_views(store.snapshot(), options.prefix)), "name string"
    )


def _test(store: TableStore, options: Namespace) -> DataFrame:
    """Run data quality tests on the stored warehouse without rebuilding it."""
    report = run_checks(
        checks_matching(*options.select or ["*"]), stored_warehouse(store.snapshot())
    )
    stored_report = store.replace(
        f"{TEST_REPORT}_selected" if options.select else TEST_REPORT, report
    )
    return stored_report.orderBy("status", "model", "column_name", "test_name")


def _failures(store: TableStore, options: Namespace) -> DataFrame:
    """List the rows that fail a given test."""
    return options.test.failing_rows(stored_warehouse(store.snapshot()))


def _drift(store: TableStore, options: Namespace) -> DataFrame:
    """List the stored order facts that a full refresh would change."""
    snapshot = store.snapshot()
    recomputed_facts = order_facts_of(read_raw_sources(snapshot))
    return store.replace(
        "reports.order_fact_drift",
        detect_drift(snapshot.read(ORDER_FACTS_TABLE), recomputed_facts),
    )


def _train(store: TableStore, options: Namespace) -> DataFrame:
    """Train and evaluate the model on the training table, and write metrics.json."""
    with store.transaction() as transaction:
        dataset = transaction.read(MODELS[TRAINING_DATASET].table)
        return training.train_and_report(transaction, dataset, options.metrics)


def _backtest(store: TableStore, options: Namespace) -> DataFrame:
    """Retrain and evaluate the model at each cutoff."""
    report = training.backtest(store.read(MODELS[TRAINING_DATASET].table))
    return store.replace("reports.backtest", report).orderBy("test_cutoff_date")


def _score(store: TableStore, options: Namespace) -> DataFrame:
    """Apply the saved model to every buyer's latest features."""
    with store.transaction() as transaction:
        features = get_current_features(stored_warehouse(transaction), options.date)
        return training.score_customers(
            transaction, transaction.replace(SCORING_FEATURES_TABLE, features)
        )


def _run(store: TableStore, options: Namespace) -> DataFrame:
    """Load an export, check freshness, build, test and train. Resume the run if it was interrupted."""
    run_from_export(
        store, Export(store.spark, options.data), options.now.date(), options.now
    )
    return run_summary(store.snapshot())


def _follow(store: TableStore, options: Namespace) -> DataFrame:
    """Keep a table current as files arrive. Give each job a store of its own."""
    return JOBS[options.job].run(store, options.data, options.every)


def _tables(store: TableStore, options: Namespace) -> DataFrame:
    """List the stored tables and their data folders."""
    snapshot = store.snapshot()
    folders = [(name, folder) for name in snapshot for folder in snapshot.folders(name)]
    return create_small_df(store.spark, folders, "table string, folder string")


def _merge(store: TableStore, options: Namespace) -> DataFrame:
    """Compact tables that loads or streams have appended to into one folder each, to speed up reads."""
    return create_small_df(
        store.spark, zip(compact_tables(store, options.tables or None)), "merged string"
    )


def _superseded(store: TableStore, options: Namespace) -> DataFrame:
    """List the folders referenced only by older store versions. Nothing is deleted."""
    return create_small_df(
        store.spark, zip(find_superseded_folders(store, options.keep)), "folder string"
    )


def _models(store: TableStore, options: Namespace) -> DataFrame:
    """List each model's key, inputs, test count and description."""
    rows = [
        (
            model.layer,
            name,
            model.key,
            model.inputs,
            len(checks_matching(f"{name}.*")),
            model.description,
        )
        for name, model in MODELS.items()
    ]
    schema = "layer string, model string, key string, inputs array<string>, tests int, description string"
    return create_small_df(store.spark, rows, schema)


def _sql(store: TableStore, options: Namespace) -> DataFrame:
    """Run a query over the source tables, models and reports."""
    create_views(store.snapshot())
    return store.spark.sql(options.query)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _parse_days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _parse_test_pattern(text: str) -> str:
    if not checks_matching(text):
        raise ValueError(text)
    return text


def _parse_test_name(text: str) -> Check:
    [check] = checks_matching(text)
    return check


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--store", required=True, help="the folder of the warehouse's tables"
    )
    parser.add_argument(
        "--now",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="the time that ages are counted to",
    )
    parser.add_argument(
        "--rows", type=int, default=200, help="how many rows of the result to print"
    )
    parser.add_argument(
        "--output", help="a new folder that gets all rows of the result as Parquet"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[TableStore, Namespace], DataFrame]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    data_help = "the folder of the raw_*.parquet and delta_*.parquet inputs"
    test_pattern_kwargs = dict(
        type=_parse_test_pattern, nargs="+", default=[], metavar="PATTERN"
    )

    add_command("load-baseline", _load_baseline).add_argument("data", help=data_help)
    deltas_parser = add_command("load-deltas", _load_deltas)
    deltas_parser.add_argument("data", help=data_help)
    deltas_parser.add_argument(
        "--whole-batches",
        action="store_true",
        help="refuse a whole batch if one row is bad",
    )
    add_command("quarantine", _quarantine)
    add_command("freshness", _freshness)
    build_parser = add_command("build", _build)
    build_parser.add_argument(
        "--full-refresh",
        action="store_true",
        help="replace the order fact instead of updating it",
    )
    build_parser.add_argument(
        "--lookback",
        type=_parse_days,
        default=LOOKBACK,
        metavar="DAYS",
        help="how late a change may come",
    )
    build_parser.add_argument(
        "--gated",
        action="store_true",
        help="skip every model downstream of a failed test",
    )
    build_parser.add_argument(
        "--warn-only",
        **test_pattern_kwargs,
        help="tests that do not block a gated build",
    )
    add_command("publish", _publish).add_argument(
        "--prefix", default="", help="names the schemas PREFIX_core and so on"
    )
    add_command("test", _test).add_argument(
        "--select", **test_pattern_kwargs, help="tests by name, such as 'fct_*.unique'"
    )
    add_command("failures", _failures).add_argument(
        "test", type=_parse_test_name, help="such as dim_products.sku.unique"
    )
    add_command("drift", _drift)
    add_command("train", _train).add_argument(
        "--metrics", help="another place for the metrics file"
    )
    add_command("backtest", _backtest)
    add_command("score", _score).add_argument(
        "--date", type=date.fromisoformat, help="by default the latest order's day"
    )
    add_command("run", _run).add_argument("data", help=data_help)
    follow_parser = add_command("follow", _follow)
    follow_parser.add_argument("job", choices=JOBS)
    follow_parser.add_argument("data", help=data_help)
    follow_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    add_command("tables", _tables)
    add_command("merge", _merge).add_argument(
        "tables", nargs="*", help="such as raw.orders; by default all"
    )
    add_command("superseded", _superseded).add_argument(
        "--keep", type=int, default=10, help="how many versions to spare"
    )
    add_command("models", _models)
    add_command("sql", _sql).add_argument("query")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    try:
        result = options.action(TableStore(build_session(), options.store), options)
        if options.output:
            result.write.parquet(options.output)
            result = result.sparkSession.read.parquet(options.output)
    except (
        AnalysisException,
        MissingTableError,
        ReopenedBatchError,
        SchemaChangeError,
        UnusableDatasetError,
    ) as error:
        print(error, file=sys.stderr)
        return 2
    result.show(options.rows, truncate=False)
    return int(options.action is not _sql and _has_failures(result))


def _has_failures(report: DataFrame) -> bool:
    failure_conditions = (
        report[column].isin(*values)
        for column, values in _FAILURE_VALUES.items()
        if column in report.columns
    )
    return any(
        not report.filter(condition).isEmpty() for condition in failure_conditions
    )
