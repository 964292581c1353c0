"""Group pages by host into cohorts of bounded size and extract their main text."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    spark_partition_id,
    sqrt,
    xxhash64,
)

from tallyhouse.llm.corpus import sanitize_text
from tallyhouse.llm.extraction.wrapper import extract_host_texts
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import ScratchSpace, materialize

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
)


def extract_main_text(
    pages: DataFrame, cohort_pages: int = 64, cohort_bytes: int = 16 * 1024**2
) -> DataFrame:
    """Return `page_id`, `url` and the extracted `text` for each row of `pages` (`page_id`, `url`, `html`).

    The text is the article without menus, headers, footers, sidebars, notices, ads, forms, scripts and reader
    comments. It has one line per block, with character references decoded and whitespace collapsed.

    Each host's pages are hash-partitioned into cohorts of about `cohort_pages` pages, or fewer to stay near
    `cohort_bytes`. Each cohort's wrapper is induced from all its pages, so a large host is spread over many tasks,
    every page is parsed once, and the result does not depend on the input partitioning.

    Null or empty pages, and pages without an article, produce empty text. Pages whose URL has no host are grouped as
    one host. Duplicate articles do not count towards template detection. Duplicate rows are processed once but
    preserved in the output. Empty input gives empty output, and all other columns are dropped.
    """
    host = lower(regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1))
    keyed_pages = pages.select(
        "page_id", "url", sanitize_text("html").alias("html"), host.alias("host")
    )
    keyed_pages = keyed_pages.withColumn("draw", xxhash64("page_id", "url", "html"))
    with ScratchSpace(pages.sparkSession) as scratch:
        size_aggs = count("*").alias("copies"), F.max(octet_length("html")).alias(
            "bytes"
        )
        page_stats = scratch.table(keyed_pages.groupBy("host", "draw").agg(*size_aggs))
        num_cohorts = greatest(count("*") / cohort_pages, F.sum("bytes") / cohort_bytes)
        cohort_counts = materialize(
            page_stats.groupBy("host").agg(ceil(num_cohorts).alias("cohorts"))
        )
        hot_keys = page_stats.filter(col("copies") > cohort_pages).select("draw")
        if hot_keys.isEmpty():
            return _explode_copies(
                _extract_by_cohort(
                    keyed_pages.withColumn("copies", lit(1)), cohort_counts
                )
            )
        hot_keys = materialize(hot_keys.distinct())

    # Duplicates hash to the same cohort. To avoid skew, collapse hot keys to counts first and rebalance them afterwards.
    extracted = materialize(
        _extract_by_cohort(
            _collapse_hot_duplicates(keyed_pages, hot_keys), cohort_counts
        )
    )
    is_hot = col("copies") > cohort_pages
    return _explode_copies(
        extracted.filter(~is_hot).unionByName(
            _rebalance_copies(extracted.filter(is_hot))
        )
    )


def _collapse_hot_duplicates(pages: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Deduplicate rows whose `draw` hash is in `hot_keys`, counting them in `copies`. Other rows get a count of 1."""
    with_partition_id = pages.withColumn("origin", spark_partition_id())
    hot_rows, other_rows = (
        lookup_join(with_partition_id, hot_keys, "draw", how, spread_by="origin")
        for how in ("inner", "left_anti")
    )
    uncollapsed = other_rows.select(*pages.columns, lit(1).alias("copies"))
    return (
        hot_rows.groupBy(pages.columns)
        .agg(count("*").alias("copies"))
        .unionByName(uncollapsed)
    )


def _extract_by_cohort(pages: DataFrame, cohort_counts: DataFrame) -> DataFrame:
    with_cohort = lookup_join(
        pages, cohort_counts, "host", spread_by="draw"
    ).withColumn("cohort", pmod("draw", "cohorts"))
    page_columns = ["host", "cohort", "page_id", "url", "html"]
    partitioned = with_cohort.select(*page_columns, "copies").repartition(
        "host", "cohort"
    )
    deduplicated = partitioned.groupBy(page_columns).agg(
        F.sum("copies").alias("copies")
    )
    schema = deduplicated.select(
        "page_id", "url", "copies", col("html").alias("text")
    ).schema.toNullable()
    return deduplicated.groupBy("host", "cohort").applyInArrow(_extract_cohort, schema)


def _rebalance_copies(extracted: DataFrame) -> DataFrame:
    """Split each row with n `copies` into about sqrt(n) rows of sqrt(n) copies and repartition them across tasks."""
    chunk_size = ceil(sqrt("copies"))
    chunks = extracted.withColumn(
        "left", explode(sequence("copies", lit(1), -chunk_size))
    )
    num_partitions = int(
        extracted.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        chunks.repartition(num_partitions, "page_id", "left")
        .withColumn("copies", least("left", chunk_size))
        .drop("left")
    )


def _explode_copies(extracted: DataFrame) -> DataFrame:
    return extracted.select(
        "page_id", "url", "text", explode(sequence(lit(1), "copies"))
    ).drop("col")


def _extract_cohort(pages: pa.Table) -> pa.Table:
    pages = pages.sort_by("html")
    texts = pa.array(extract_host_texts(pages["html"].to_pylist()), pages["html"].type)
    return pages.select(["page_id", "url", "copies"]).append_column("text", texts)
