"""How the operators read documents, run NumPy code on them and add their results to them.

An operator needs `text` and a whole number as `doc_id`. It keeps whatever other columns it is given, unless it says
otherwise, and a result column replaces an input column of the same name.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import text_chunks
from tallyhouse.storage.files import join_path

Batches = Iterator[pa.RecordBatch]

# The columns of `document_key`.
KEY_COLUMNS = ("key_id", "key_hash")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def sanitize_text(column: str = "text") -> Column:
    """A text column that Python can decode: null is empty, and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def raw_text_bytes(column: str = "text") -> Column:
    """The bytes of a text column as they are stored; null is empty."""
    return coalesce(col(column), lit("")).cast("binary")


def document_key() -> dict[str, Column]:
    """What tells documents apart even where ids are null or repeated. Rows alike in id and text share it."""
    doc_id = col("doc_id").cast("long")
    return dict(
        zip(KEY_COLUMNS, (coalesce(doc_id, lit(0)), xxhash64(doc_id, raw_text_bytes())))
    )


def select_with_key(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """The documents' key, followed by `columns`."""
    return documents.select(
        *(value.alias(name) for name, value in document_key().items()), *columns
    )


def bounded_sample(rows: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """At most `size` of the rows, which have each `key` once: those whose key hashes lowest, the same in every run."""
    draw = xxhash64(lit(seed), key)
    # Without this filter, every task would send `size` rows to the one that picks the lowest.
    share = (2 * size + 100) / max(rows.count(), 1)
    return rows.where(draw / 2.0**64 + 0.5 <= share).orderBy(draw).limit(size)


def temp_column_name() -> str:
    """A column name that no input has."""
    return f"_{uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """`rows` with each field of `struct` as a column."""
    name = temp_column_name()
    return _flatten_struct(rows.withColumn(name, struct), name)


def join_results(
    rows: DataFrame, results: DataFrame, key: Mapping[str, Column]
) -> DataFrame:
    """`rows` with the other columns of the one row of `results` that has their key, or with nulls.

    `key` maps the key columns of `results` to their values in `rows`.
    """
    name = temp_column_name()
    spare = {column: temp_column_name() for column in key}
    values = F.struct(*results.drop(*key).columns).alias(name)
    packed = results.select(
        *(col(column).alias(spare[column]) for column in key), values
    )
    joined = rows.join(
        packed, [value == col(spare[column]) for column, value in key.items()], "left"
    )
    return _flatten_struct(joined.drop(*spare.values()), name)


def _flatten_struct(rows: DataFrame, name: str) -> DataFrame:
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: col(name)[field] for field in fields}).drop(name)


def map_texts(
    texts: Column, compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """One value per text, computed on chunks of bounded size."""

    @arrow_udf(result_type)
    def by_chunk(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(batch[chunk]) for chunk in text_chunks(batch)])

    # The mark keeps Catalyst from computing the value a second time for a filter on it.
    return by_chunk.asNondeterministic()(texts)


def map_batches(
    rows: DataFrame, compute: Callable[[Batches], Iterable[Mapping]], schema: pa.Schema
) -> DataFrame:
    """`mapInArrow` for a function that yields its columns by name, as NumPy arrays, Arrow arrays or lists."""

    def conforming(batches: Batches) -> Batches:
        for columns in compute(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, schema)
        # Workers outlive their tasks, and Arrow's allocator would go on holding what the largest one needed.
        pa.default_memory_pool().release_unused()

    conforming.__name__ = getattr(compute, "func", compute).__name__
    return rows.mapInArrow(conforming, from_arrow_schema(schema))


def chunk_batches(batches: Batches, column: str = "text") -> Batches:
    """The batches, cut to a bounded amount of text."""
    return (batch[chunk] for batch in batches for chunk in text_chunks(batch[column]))


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark free each step's shuffle files as it ends, so that a job of many steps needs the disk of one."""
    before = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, before)
