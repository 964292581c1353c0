"""The two scheduled pipelines. When restarted after an interruption, each resumes at its first incomplete stage."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.loading.baseline import BASELINE_REPORT, load_baseline
from tallyhouse.loading.delta import load_deltas
from tallyhouse.loading.freshness import FRESHNESS_REPORT, freshness
from tallyhouse.ml.training import (
    DATASET_REPORT,
    LOGISTIC,
    METRICS_REPORT,
    train_and_report,
)
from tallyhouse.models.graph import MODELS, STORED_MODELS, TRAINING_DATASET
from tallyhouse.operators.frames import count_rows_by_frame, union_all
from tallyhouse.plans.steps import run_steps
from tallyhouse.plans.warehouse import build_warehouse
from tallyhouse.sources.readers import Export, Feeds
from tallyhouse.sources.stored import read_raw_sources
from tallyhouse.storage.store import Snapshot, TableStore


def run_from_export(
    store: TableStore, export: Export, as_of: date, checked_at: datetime
) -> None:
    """Run the pipeline from a full export to model metrics.

    Stale sources and failed tests are recorded but do not stop the run.
    """
    training_table = MODELS[TRAINING_DATASET].table
    stages = {
        "load": lambda txn: load_baseline(txn, export),
        "freshness": lambda txn: txn.replace(
            FRESHNESS_REPORT, freshness(read_raw_sources(txn), checked_at)
        ),
        "build": lambda txn: build_warehouse(txn, read_raw_sources(txn), as_of),
        "train": lambda txn: train_and_report(txn, txn.read(training_table)),
    }
    run_steps(store, f"export {export.folder}", stages)


def run_routine_build(store: TableStore, feeds: Feeds, as_of: date) -> None:
    """Load the feeds into the raw tables, update the order fact table and rebuild the other tables."""
    stages = {
        "load": lambda txn: load_deltas(txn, feeds),
        "build": lambda txn: build_warehouse(
            txn, read_raw_sources(txn), as_of, incremental=True
        ),
    }
    run_steps(store, f"feeds {feeds.folder}", stages)


def run_summary(snapshot: Snapshot) -> DataFrame:
    """Return row counts for each loaded table, built table and split, plus ROC AUC on the held-out splits."""
    load_counts = snapshot.read(BASELINE_REPORT).selectExpr(
        "table_name as item", "rows_loaded as row_count"
    )
    model_counts = count_rows_by_frame(
        **{model.name: snapshot.read(model.table).select() for model in STORED_MODELS}
    )
    build_counts = model_counts.unpivot([], None, "item", "row_count")
    scores = (
        snapshot.read(METRICS_REPORT)
        .filter(col("model") == LOGISTIC)
        .select("split", "roc_auc")
    )
    splits = (
        snapshot.read(DATASET_REPORT)
        .filter("split != 'all'")
        .join(scores, "split", "left")
    )
    stages = {
        "load": load_counts,
        "build": build_counts,
        "train": splits.selectExpr("split as item", "row_count", "roc_auc"),
    }
    return union_all(
        df.select(lit(stage).alias("stage"), "*") for stage, df in stages.items()
    )
