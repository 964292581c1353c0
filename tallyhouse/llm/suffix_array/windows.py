"""Utilities for fixed-length byte windows and byte spans within documents."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    sort_array,
    struct,
)

from tallyhouse.llm.arrays import to_byte_buffer
from tallyhouse.llm.corpus import KEY_COLUMNS

WORD_BYTES = 8
# Fibonacci hashing constant (2^64 divided by the golden ratio): odd, with well-mixed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

KEY_FIELDS = [(name, pa.int64()) for name in KEY_COLUMNS]
# A span is the half-open byte range [`start`, `stop`) within a document.
SPAN_FIELDS = [*KEY_FIELDS, ("start", pa.int32()), ("stop", pa.int32())]


def sliding_word_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the little-endian uint64 starting at each byte offset."""
    return np.ndarray(max(0, len(data) - WORD_BYTES + 1), "<u8", data, strides=(1,))


def hash_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash `length` bytes from each start, for partitioning and filtering. Equal hashes do not guarantee equal bytes."""
    words = sliding_word_view(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES):
        hashes ^= words[offset:][starts]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy(*KEY_COLUMNS).orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > previous_max_stop, lit(True))
    )
    runs = flagged.withColumn(
        "run",
        count_if("opens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return (
        runs.groupBy(*KEY_COLUMNS, "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("run")
    )


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's distinct spans into a sorted `spans` array. The document length bounds the array size."""
    span = struct("start", *spans.drop(*KEY_COLUMNS, "start").columns)
    return spans.groupBy(*KEY_COLUMNS).agg(sort_array(collect_set(span)).alias("spans"))


class Spans(NamedTuple):
    """A batch of texts and their `spans`, with positions relative to the batch's concatenated byte buffer."""

    batch: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Spans":
        data, offsets = to_byte_buffer(batch["text"])
        spans = batch["spans"].flatten()
        doc_indices = pc.list_parent_indices(batch["spans"]).to_numpy()
        starts, stops = (
            offsets[doc_indices] + spans.field(name).to_numpy()
            for name in ("start", "stop")
        )
        return cls(batch, data, offsets, doc_indices, starts, stops)

    def columns(
        self, doc_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> dict:
        """Convert ranges in the batch's byte buffer to `SPAN_FIELDS` columns with document-relative offsets."""
        keys = {name: self.batch[name].take(doc_indices) for name in KEY_COLUMNS}
        return keys | {
            "start": starts - self.offsets[doc_indices],
            "stop": stops - self.offsets[doc_indices],
        }
