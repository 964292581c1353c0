"""Find near-duplicate groups and deduplicate a corpus to one document per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from tallyhouse.llm.corpus import (
    KEY_COLUMNS,
    document_key,
    select_with_key,
    temp_column_name,
    raw_text_bytes,
)
from tallyhouse.llm.simhash.components import connected_components
from tallyhouse.llm.simhash.fingerprints import fingerprint_column
from tallyhouse.llm.simhash.links import find_near_duplicate_edges
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import ScratchSpace, materialize


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 256,
) -> DataFrame:
    """Return the document key, `doc_id`, `fingerprint`, `component_id` and `is_first` for each input row.

    Fingerprints within Hamming distance `max_distance` share an edge, and `component_id` is the smallest id in the
    connected component. `is_first` flags the document with that id. `shard_size` limits how many fingerprints are
    indexed together, and does not affect the result.

    Null and blank texts have fingerprint 0 and are matched like any other. Matching depends only on text, not on
    ids. Null ids sort last, so `component_id` is null only if every id in the group is null. Duplicate rows get the
    same result, and empty input produces empty output. Other columns are not returned.
    """
    if shingle_words < 1 or not 0 <= max_distance < 8 or shard_size < 2**max_distance:
        raise ValueError(
            "Shingles need a word, the distance must be 0 to 7, and a shard must hold 2^distance rows."
        )
    with ScratchSpace(documents.sparkSession) as scratch:
        fingerprint = fingerprint_column(raw_text_bytes(), shingle_words).alias(
            "fingerprint"
        )
        fingerprinted = scratch.table(
            select_with_key(documents, col("doc_id").cast("long"), fingerprint)
        )

        # Deduplicate identical fingerprints before comparing them.
        sort_key = struct(
            col("doc_id").isNull().alias("is_nameless"), "doc_id", "key_hash"
        )
        unique_fingerprints = scratch.table(
            fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        roots = connected_components(
            find_near_duplicate_edges(
                unique_fingerprints, max_distance, shard_size, scratch
            ),
            scratch,
        )

        components = roots.withColumnRenamed("node", "fingerprint")
        representatives = scratch.table(
            components.join(unique_fingerprints, "fingerprint")
            .groupBy("root")
            .agg(F.min("first").alias("eldest"))
        )
        assignments = unique_fingerprints.join(
            lookup_join(components, representatives, "root", spread_by="fingerprint"),
            "fingerprint",
            "left",
        )
        groups = scratch.table(
            assignments.select(
                "fingerprint", coalesce("eldest", "first").alias("first")
            )
        )
        result_cols = col("first.doc_id").alias("component_id"), (
            col("first") == sort_key
        ).alias("is_first")
        grouped = lookup_join(
            fingerprinted, groups, "fingerprint", spread_by="key_hash"
        )
        return materialize(
            grouped.select(*KEY_COLUMNS, "doc_id", "fingerprint", *result_cols)
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, preserving all columns."""
    join_keys = [temp_column_name() for _ in KEY_COLUMNS]
    representatives = (
        near_duplicate_groups(documents, shingle_words, max_distance)
        .filter("is_first")
        .select(*KEY_COLUMNS)
        .toDF(*join_keys)
    )
    deduplicated = documents.withColumns(
        dict(zip(join_keys, document_key().values()))
    ).dropDuplicates(join_keys)
    return deduplicated.join(representatives.distinct(), join_keys).drop(*join_keys)
