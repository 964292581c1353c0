"""Remove all long repeated byte sequences from a corpus."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit

from tallyhouse.llm.arrays import text_chunks
from tallyhouse.llm.corpus import (
    KEY_COLUMNS,
    document_key,
    select_with_key,
    prompt_shuffle_cleanup,
    raw_text_bytes,
    join_results,
)
from tallyhouse.llm.suffix_array.anchors import find_candidate_spans
from tallyhouse.llm.suffix_array.doubling import find_repeated_prefixes
from tallyhouse.llm.suffix_array.edges import find_boundary_repeats
from tallyhouse.llm.suffix_array.windows import (
    WORD_BYTES,
    merge_spans,
    group_spans_by_document,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.storage.scratch import ScratchSpace, materialize

_SUPPORTED_LENGTHS = range(2 * WORD_BYTES, 2**12 + 1)


def find_repeated_spans(documents: DataFrame, length: int = 200) -> DataFrame:
    """Return the maximal byte ranges covered by substrings of `length` bytes that occur more than once.

    Sorting every suffix would shuffle on the order of 100 times the corpus size. Instead, prefix doubling ranks only
    the suffixes at content-defined anchors, and windows at the match boundaries are then compared directly. The
    result is exact because hashes are only used to eliminate candidates.
    """
    if length not in _SUPPORTED_LENGTHS:
        raise ValueError(
            f"The length must be from {_SUPPORTED_LENGTHS[0]} to {_SUPPORTED_LENGTHS[-1]} bytes."
        )
    spark = documents.sparkSession
    texts = select_with_key(documents, raw_text_bytes().alias("text"))
    with prompt_shuffle_cleanup(spark), ScratchSpace(spark) as scratch:
        row_counts = texts.groupBy(
            *KEY_COLUMNS, lit(0).alias("start"), F.length("text").alias("stop")
        ).count()
        duplicate_rows = scratch.table(
            row_counts.filter((col("count") > 1) & (col("stop") >= length)).drop(
                "count"
            )
        )
        if not duplicate_rows.isEmpty():
            # Deduplicate to avoid skew: later steps group by document and would send all copies of a row to one task.
            texts = scratch.table(texts.dropDuplicates(list(KEY_COLUMNS)))
        candidates = find_candidate_spans(texts, length, scratch)
        confirmed = find_repeated_prefixes(texts, candidates, length, scratch)
        boundary_spans = find_boundary_repeats(
            texts, candidates, confirmed, length, scratch
        )
        return materialize(
            merge_spans(union_all([confirmed, boundary_spans, duplicate_rows]))
        )


def remove_repeated_spans(documents: DataFrame, length: int = 200) -> DataFrame:
    """Add `removed_spans` (sorted byte ranges from `find_repeated_spans`) and `kept` (the remaining bytes).

    All occurrences are removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries. `kept` is binary because a span boundary can split a multibyte character. Null text is treated
    as empty, and text shorter than `length` is unchanged. Each row counts as a document regardless of its id, so
    duplicate rows count as repeats. Empty input produces empty output.
    """
    spans = group_spans_by_document(
        find_repeated_spans(documents, length)
    ).withColumnRenamed("spans", "removed_spans")
    with_spans = join_results(documents, spans, document_key())
    with_spans = with_spans.withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    return with_spans.withColumn(
        "kept", arrow_udf(_remove_spans, "binary")(raw_text_bytes(), "removed_spans")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def strip_spans(text: bytes, removed: list[dict]) -> bytes:
        starts = [0, *(span["stop"] for span in removed)]
        stops = [*(span["start"] for span in removed), len(text)]
        return b"".join(text[start:stop] for start, stop in zip(starts, stops))

    parts = (
        map(strip_spans, texts[chunk].to_pylist(), spans[chunk].to_pylist())
        for chunk in text_chunks(texts)
    )
    return pa.concat_arrays([pa.array(list(part), pa.binary()) for part in parts])
