"""Index a benchmark of any size in shards of bounded size, all weighted by global collection statistics."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tallyhouse.llm.arrays import changes
from tallyhouse.llm.corpus import Batches, chunk_batches, map_batches, sanitize_text
from tallyhouse.llm.decontamination.entries import IndexEntries
from tallyhouse.llm.decontamination.items import ItemIndex
from tallyhouse.llm.decontamination.postings import CollectionStats
from tallyhouse.storage.scratch import ScratchSpace

_POSTINGS_SCHEMA = pa.schema(
    [
        ("share", pa.int64()),
        ("term", pa.string()),
        ("frequency", pa.int64()),
        ("opens", pa.bool_()),
    ]
)


def build_item_indexes(
    items: DataFrame, shard_bytes: int, scratch: ScratchSpace
) -> Iterator[tuple[pa.Array, ItemIndex]]:
    """Yield the item ids and index for each shard of the deduplicated items. A shard has about `shard_bytes` of text."""
    text_columns = [sanitize_text(name).alias(name) for name in ("question", "answer")]
    items = items.select(col("item_id").cast("long"), *text_columns)
    total_bytes = (
        items.agg(F.sum(octet_length("question") + octet_length("answer") + 8)).first()[
            0
        ]
        or 0
    )
    num_shards = total_bytes // shard_bytes + 1
    items = items.distinct().withColumn(
        "share", pmod(xxhash64(*items.columns), lit(num_shards))
    )

    term_stats = scratch.table(_count_terms(items))
    entry_count, total_length = (
        total or 1
        for total in term_stats.agg(F.sum("entries"), F.sum("frequency")).first()
    )
    for shard in range(num_shards):
        in_shard = col("share") == shard
        shard_items, shard_terms = items.filter(in_shard).drop(
            "share"
        ), term_stats.filter(in_shard).select("term", "holders")
        item_ids, questions, answers = (
            column.combine_chunks() for column in shard_items.toArrow().columns
        )
        terms, doc_freqs = shard_terms.toArrow().columns
        entries = IndexEntries(questions, answers)
        doc_freqs = doc_freqs.take(
            pc.index_in(entries.term_names(), terms.cast(pa.large_string()))
        ).fill_null(0)
        yield item_ids, ItemIndex(
            entries,
            CollectionStats(
                entry_count, total_length / entry_count, doc_freqs.to_numpy()
            ),
        )


def _count_terms(items: DataFrame) -> DataFrame:
    """Aggregate statistics per shard and term.

    `frequency` is the term's frequency in the shard and `holders` is its document frequency across all shards.
    `entries` counts the entries whose first posting is this term, so it sums to the total number of entries.
    """
    postings = map_batches(items, _postings, _POSTINGS_SCHEMA).groupBy("share", "term")
    aggregates = (
        F.sum("frequency").alias("frequency"),
        count_if("opens").alias("entries"),
        count("*").alias("holders"),
    )
    return postings.agg(*aggregates).withColumn(
        "holders", F.sum("holders").over(Window.partitionBy("term"))
    )


def _postings(batches: Batches) -> Iterator[dict]:
    for batch in chunk_batches(chunk_batches(batches, "question"), "answer"):
        entries = IndexEntries(batch["question"], batch["answer"])
        posting_keys, frequencies = np.unique(
            entries.owners << 32 | entries.terms, return_counts=True
        )
        entry_ids, term_ids = np.divmod(posting_keys, 2**32)
        shards = batch["share"].take(entries.item_of[entry_ids])
        terms = entries.term_names().take(term_ids)
        yield dict(
            zip(
                _POSTINGS_SCHEMA.names, [shards, terms, frequencies, changes(entry_ids)]
            )
        )
