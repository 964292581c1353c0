"""Join documents to their labels for the classifiers."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tallyhouse.llm.corpus import bounded_sample, sanitize_text
from tallyhouse.operators.narrowing import IdSet
from tallyhouse.storage.scratch import ScratchSpace


def clean_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one `label` per `doc_id`, dropping null ids, labels other than 0 or 1, and ids with conflicting labels."""
    typed_labels = labels.select(
        col("doc_id").cast("long"), col(label_column).cast("int").alias("label")
    )
    valid_labels = typed_labels.filter("doc_id is not null and label in (0, 1)")
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def join_labelled_texts(
    documents: DataFrame, labels: DataFrame, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for labelled documents. `labels` is the materialized output of `clean_labels`.

    Unlabelled documents, usually the vast majority, are filtered out before the shuffle.
    """
    return (
        IdSet(labels.select("doc_id"), scratch)
        .rows_of(_select_texts(documents))
        .join(labels, "doc_id")
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Like `join_labelled_texts`, but for at most `sample_size` labels, broadcast to avoid shuffling the documents."""
    return _select_texts(documents).join(
        broadcast(bounded_sample(labels, "doc_id", sample_size)), "doc_id"
    )


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def collect_training_table(examples: DataFrame, max_rows: int) -> pa.Table:
    """Collect the features computed from `sample_labelled_texts` in a deterministic order.

    The result is capped at `max_rows` even if document ids are duplicated.
    """
    return examples.orderBy(xxhash64(*examples.columns)).limit(max_rows).toArrow()
