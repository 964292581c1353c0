"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.frames import create_small_df

# Names of the operators' intermediate and output columns, used to test for name collisions.
CLASHING_COLUMNS = (
    "key_id key_hash start stop rank spans fingerprint first label score word size picks draw pattern host copies"
    " kept item_ids contaminated pseudonyms record vector leaf shard col"
).split()

_SYLLABLES = [consonant + vowel for consonant in "bdfghklnprvz" for vowel in "aeiou"]
_VOCABULARY = [first + second for first in _SYLLABLES for second in _SYLLABLES]
_STOP_WORDS = ["the", "of", "and", "in", "to"]


def words(rng: random.Random, count: int) -> list[str]:
    return [
        rng.choice(_STOP_WORDS if rng.random() < 0.3 else _VOCABULARY)
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


def make_multi_partition_session(
    spark: SparkSession, arrow_batch_size: int = 50
) -> SparkSession:
    """Return a session that keeps small data in multiple partitions and Arrow batches, with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", arrow_batch_size)
    return session
