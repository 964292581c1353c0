"""Detect benchmark contamination by querying a benchmark index with each corpus passage, then flag or drop matches."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    floor,
    greatest,
    isnotnull,
    least,
    regexp_extract,
    size,
    sort_array,
    split,
    trim,
    when,
)

from tallyhouse.llm.corpus import (
    KEY_COLUMNS,
    Batches,
    chunk_batches,
    document_key,
    select_with_key,
    map_batches,
    temp_column_name,
    sanitize_text,
    join_results,
)
from tallyhouse.llm.decontamination.entries import MIN_DISTINCTIVE_WORDS
from tallyhouse.llm.decontamination.indexing import build_item_indexes
from tallyhouse.llm.decontamination.items import ItemIndex
from tallyhouse.operators.frames import union_all
from tallyhouse.storage.scratch import ScratchSpace, materialize

_SCORE_COLUMNS = ("score", "question_overlap", "answer_overlap")
_OVERLAP_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in (*KEY_COLUMNS, "doc_id", "item_id")),
        *((name, pa.float64()) for name in _SCORE_COLUMNS),
    ]
).append(pa.field("matched_words", pa.int64()))

# Question/answer delimiters in priority order: a label such as "Answer:", then the last question mark followed by words.
_ANSWER_PATTERNS = (
    r"(?is)^(.*\S)\s+(?:answer|solution|a)\s*:(.*)$",
    r"(?s)^(.*\?)([^?]*[\p{L}\p{N}].*)$",
)


def split_questions_and_answers(items: DataFrame) -> DataFrame:
    """Split items (`item_id`, `text`) into `question` and `answer` columns.

    If no delimiter matches, the last third of the words is used as the answer.
    """
    tokenized = items.select(
        "item_id",
        sanitize_text().alias("text"),
        split(trim(sanitize_text()), r"\s+").alias("words"),
    )
    question_len = size("words") - floor(size("words") / 3).cast("int")
    parts = [
        array_join(F.slice("words", *span), " ")
        for span in ((1, question_len), (question_len + 1, size("words")))
    ]
    for pattern in reversed(_ANSWER_PATTERNS):
        matches = [regexp_extract("text", pattern, group) for group in (1, 2)]
        parts = [
            when(col("text").rlike(pattern), match).otherwise(part)
            for match, part in zip(matches, parts)
        ]
    return tokenized.select(
        "item_id", parts[0].alias("question"), parts[1].alias("answer")
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    min_score: float = 0.4,
    min_overlap: float = 0.5,
    index_bytes: int = 8 * 1024**2,
) -> DataFrame:
    """Return one row per document row and leaked benchmark item (`item_id`, `question`, `answer`).

    Each passage retrieves all items for which it scores at least `min_score` of the item's maximum BM25 score. An
    item is leaked if at least `min_overlap` of both its question and its answer appears verbatim near those passages,
    or if either reaches `min_overlap` and at least `MIN_DISTINCTIVE_WORDS` words match in total. The output contains
    the document key and id, `item_id`, the best `score`, both overlaps and `matched_words`.

    The index is shipped to the executors to avoid shuffling the documents. Each index shard holds about `index_bytes`
    of item text and requires one pass over the corpus. Term statistics are computed over all items, so sharding does
    not affect scores.

    Null texts, questions and answers are treated as empty, ids may be null, and duplicate items count once. If either
    input is empty, so is the result.
    """
    texts = select_with_key(
        documents, col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    overlaps = col("question_overlap"), col("answer_overlap")
    is_distinctive = (greatest(*overlaps) >= min_overlap) & (
        col("matched_words") >= MIN_DISTINCTIVE_WORDS
    )
    leaks = []
    with ScratchSpace(documents.sparkSession) as scratch:
        for item_ids, index in build_item_indexes(items, index_bytes, scratch):
            search = partial(
                _compute_overlaps, index=index, item_ids=item_ids, min_score=min_score
            )
            candidates = map_batches(texts, search, _OVERLAP_SCHEMA)
            leaks.append(
                materialize(
                    candidates.filter(
                        (least(*overlaps) >= min_overlap) | is_distinctive
                    )
                )
            )
    return union_all(leaks)


def mark_contaminated(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Add a `contaminated` flag and the `item_ids` that `find_leaks` reports for each row, sorted ascending."""
    leaked_item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    leaks_by_document = (
        find_leaks(documents, items, **options)
        .groupBy(*KEY_COLUMNS)
        .agg(leaked_item_ids)
    )
    joined = join_results(documents, leaks_by_document, document_key())
    return joined.withColumns(
        {
            "contaminated": isnotnull("item_ids"),
            "item_ids": coalesce("item_ids", array()),
        }
    )


def drop_contaminated(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop the documents reported by `find_leaks` and return the remaining rows unchanged."""
    key_names = [temp_column_name() for _ in KEY_COLUMNS]
    contaminated_keys = (
        find_leaks(documents, items, **options).select(*KEY_COLUMNS).toDF(*key_names)
    )
    join_conditions = [
        key_expr == col(name)
        for name, key_expr in zip(key_names, document_key().values())
    ]
    return documents.join(contaminated_keys, join_conditions, "left_anti")


def _compute_overlaps(
    batches: Batches, index: ItemIndex, item_ids: pa.Array, min_score: float
) -> Iterator[dict]:
    for batch in chunk_batches(batches):
        if matches := list(index.overlaps(batch["text"], min_score)):
            row_indices, item_indices, *metrics = map(list, zip(*matches))
            columns = [
                *(batch[name].take(row_indices) for name in (*KEY_COLUMNS, "doc_id")),
                item_ids.take(item_indices),
                *metrics,
            ]
            yield dict(zip(_OVERLAP_SCHEMA.names, columns))
