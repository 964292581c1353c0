"""Training corpus pipeline: remove toxic, near-duplicate and contaminated documents, mix the sources and tokenize.

Each stage takes the session, the previous stage's output and the directory with `documents`, `labels` and `benchmark`.
All stages except the last return input rows unmodified. See each stage's operator for how it handles nulls,
duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import prompt_shuffle_cleanup, read_table
from tallyhouse.llm.decontamination.leaks import drop_contaminated
from tallyhouse.llm.mixing.mixture import build_mixed_corpus
from tallyhouse.llm.simhash.dedup import drop_near_duplicates
from tallyhouse.llm.toxicity.classifier import drop_toxic
from tallyhouse.storage.scratch import ScratchSpace, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the labeled documents and drop all documents it flags."""
    return drop_toxic(
        docs, queries.train_toxicity_model(docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash cluster. Documents with no words form one cluster."""
    return drop_near_duplicates(docs, **queries.SIMHASH_OPTIONS)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with benchmark items."""
    return drop_contaminated(docs, queries.load_benchmark_items(spark, sf_dir))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the mixture weights. Copies keep the original ID."""
    return build_mixed_corpus(docs, **queries.MIX_OPTIONS)


def write_token_records(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one token record per row to `output_dir`, then read back each record's location, length and checksum."""
    return queries.write_and_audit_records(docs, output_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("token_records", write_token_records),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to `documents`. The records go to `output_dir`, or else under `spark.checkpoint.dir`.

    Each stage's result is written as Parquet to the cluster's shared folder and read back by the next, so a lost
    executor never costs an earlier stage. Those tables are removed when the last stage has ended.
    """
    *transform_stages, (_, write_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with prompt_shuffle_cleanup(spark), ScratchSpace(spark) as scratch:
        for _, stage in transform_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize(write_stage(spark, docs, sf_dir, output_dir))
