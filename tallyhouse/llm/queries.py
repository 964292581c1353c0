"""Queries that run each operator with its production parameters on a directory of tables.

The directory contains `documents`, `labels`, `benchmark`, `pages` and `embeddings`, each as `<name>.parquet`.
"""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from tallyhouse.llm.corpus import read_table, raw_text_bytes
from tallyhouse.llm.decontamination.leaks import (
    mark_contaminated,
    split_questions_and_answers,
)
from tallyhouse.llm.extraction.pages import extract_main_text
from tallyhouse.llm.mixing.mixture import mix_sources
from tallyhouse.llm.neighbours.index import find_nearest_neighbours
from tallyhouse.llm.pii.pseudonyms import pseudonymize
from tallyhouse.llm.quality.classifier import fit_quality_model, score_quality
from tallyhouse.llm.records.files import read_records, write_records
from tallyhouse.llm.simhash.dedup import near_duplicate_groups
from tallyhouse.llm.suffix_array.dedup import remove_repeated_spans
from tallyhouse.llm.toxicity.classifier import (
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from tallyhouse.storage.scratch import new_output_folder

MIN_REPEAT_BYTES = 200
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
SIMHASH_OPTIONS = {"shingle_words": 3, "max_distance": 2}
MIX_OPTIONS = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2}
TOKENIZER_NAME = "byte_bpe_50k.json"

SECRET_CONF = "spark.tallyhouse.pseudonymSecret"
_DEMO_SECRET = "not a secret"


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Rows with a null id belong to no fold."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        lit(False),
    )


def _is_quality_holdout() -> Column:
    return _in_fold(4, 2)


def _is_toxicity_holdout() -> Column:
    return _in_fold(5, 0)


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 200+ bytes and return per-document removal counts and a hash of the remaining text."""
    num_bytes = length(raw_text_bytes()).cast("long")
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents"), MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. Labels for 25% of the ids are held out for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    )
    return _select_predictions(
        score_quality(documents, model), _is_quality_holdout(), QUALITY_THRESHOLD
    )


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_questions_and_answers(read_table(spark, data_dir, "benchmark"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the ids of the benchmark items it matches."""
    flagged = mark_contaminated(
        read_table(spark, data_dir, "documents"), load_benchmark_items(spark, data_dir)
    )
    return flagged.select("doc_id", "contaminated", "item_ids")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def train_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `documents`. Labels for 20% of the ids are held out for evaluation."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_toxicity_model(documents, labels.filter(~_is_toxicity_holdout()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(documents, train_toxicity_model(documents, data_dir))
    return _select_predictions(scored, _is_toxicity_holdout(), TOXICITY_THRESHOLD)


def pseudonymized_documents(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Return each text with its PII replaced by pseudonyms, along with their positions.

    `secret` defaults to the session's `spark.tallyhouse.pseudonymSecret`. If neither is set, this warns and falls
    back to a publicly visible demo secret that is only suitable for trial runs.
    """
    secret = secret or spark.conf.get(SECRET_CONF, None)
    if not secret:
        warnings.warn(
            f"{SECRET_CONF} is not set, so anyone can reverse these pseudonyms.",
            stacklevel=2,
        )
    pseudonymized = pseudonymize(
        read_table(spark, data_dir, "documents"), (secret or _DEMO_SECRET).encode()
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        size("pseudonyms").cast("long").alias("n_replaced"),
        "pseudonyms",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), count=20
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), **SIMHASH_OPTIONS
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def write_and_audit_records(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token records, read them all back, and give each one's place, length and checksum.

    The files go to a new folder under `spark.checkpoint.dir` unless `output_dir` is given. `tokenizer_dir` defaults
    to the environment's `TOKENIZER_DIR`.
    """
    folder = output_dir or new_output_folder(documents.sparkSession)
    index = write_records(
        documents,
        folder,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME),
    )
    # The index is much smaller than the records, so partitioning by its size would give too little read parallelism.
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sorted_index = index.repartitionByRange(
        num_partitions, "record"
    ).sortWithinPartitions("record")
    records = read_records(sorted_index, folder, packed=True)
    return records.selectExpr(
        "doc_id", "start", "length(ids) div 4 as n_tokens", "crc32(ids) as ids_crc32"
    )


def token_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `write_and_audit_records` on all documents."""
    return write_and_audit_records(read_table(spark, data_dir, "documents"), output_dir)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target, for a mixture 1.5 times the corpus size."""
    mixture = mix_sources(read_table(spark, data_dir, "documents"), **MIX_OPTIONS)
    documents = mixture.documents.select("doc_id", "source", "size", "taken")
    joined = documents.join(
        broadcast(mixture.quotas), documents.source.eqNullSafe(mixture.quotas.source)
    )
    return joined.select("doc_id", "size", "source_size", "target", "taken")
