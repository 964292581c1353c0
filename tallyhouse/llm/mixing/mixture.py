"""Sample whole documents, with repetition, so that each source contributes its target share of words."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    regexp_count,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import document_key, temp_column_name, join_results
from tallyhouse.llm.mixing.flow import (
    Pattern,
    Source,
    compute_capped_targets,
    min_cost_max_flow,
    source_order,
)
from tallyhouse.llm.mixing.shares import allocate_ranges
from tallyhouse.operators.frames import create_small_df
from tallyhouse.operators.running import running_totals
from tallyhouse.storage.scratch import ScratchSpace, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A document is considered long if it exceeds this fraction of its pattern's word count.
_LONG_DOCUMENT_FRACTION = 1 / 256
_ALLOCATION_SCHEMA = "pattern array<string>, source string, epoch int, low long, high long, chosen array<long>, passed array<long>"
_QUOTA_SCHEMA = "source string, source_size long, target double, routed long"


class Mixture(NamedTuple):
    """Documents annotated with their sampling results, plus one quota row per source with its size and target.

    A source's `routed` word count is below its target only if it shares too many documents with other sources.
    """

    documents: DataFrame
    quotas: DataFrame


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")


def mix_sources(
    documents: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    budget: float = 1.0,
    max_epochs: int = 1,
    sources: Column | None = None,
    seed: int = 0,
    max_patterns: int = 100_000,
) -> Mixture:
    """Sample documents by source weight, adding `size` (word count), `picks` (source, epoch) and `taken` (words sampled).

    A total of `budget` times the corpus word count is split across sources by weight. Each source is capped at
    `max_epochs` times its own size, and each document is sampled at most `max_epochs` times. `weights` is either a
    mapping by source (missing sources get zero weight) or a sequence cycled over the sources in code point order,
    nulls last. `sources` is an array column of the sources a document belongs to, and defaults to its `source`.

    Within each pattern (a distinct set of sources), documents are ordered by a hash of `seed`, id and text, and each
    source is allocated a contiguous range. Long documents are allocated first, so each range boundary is off by at
    most 1/512 of the pattern's words, unless there are too few other documents to fill the remainder. The flow
    problem is solved on per-pattern totals; more than `max_patterns` patterns raises ValueError. At most
    `max_patterns` long documents are allocated separately, largest fraction of their pattern first, and the rest are
    treated as regular documents.

    A null source is treated like any other source. Documents with no words, or with a null or empty sources array,
    are never sampled. Rows with the same id and text are sampled together. Empty input produces an empty mixture.
    """
    spark = documents.sparkSession
    source_array = (array("source") if sources is None else sources).cast(
        "array<string>"
    )
    pattern = array_sort(array_distinct(coalesce(source_array, array())))
    doc_hash = xxhash64(lit(seed), *document_key().values())

    with ScratchSpace(spark) as scratch:
        doc_sizes_df = documents.select(
            pattern.alias("pattern"), doc_hash.alias("draw"), word_count().alias("size")
        )
        doc_sizes_df = scratch.table(
            doc_sizes_df.groupBy("pattern", "draw").agg(F.sum("size").alias("size"))
        )
        pattern_sizes = _collect_pattern_sizes(doc_sizes_df, max_patterns)
        source_sizes = Counter()
        for source_names, size in pattern_sizes.items():
            source_sizes.update(dict.fromkeys(source_names, size))
        if not isinstance(weights, Mapping):
            weights = dict(zip(sorted(source_sizes, key=source_order), cycle(weights)))

        caps = {source: max_epochs * size for source, size in source_sizes.items()}
        targets = compute_capped_targets(
            weights, caps, budget * sum(pattern_sizes.values())
        )
        flow = min_cost_max_flow(
            pattern_sizes,
            {source: round(target) for source, target in targets.items()},
            max_epochs,
        )

        long_doc_sizes, regular_docs_df = _separate_long_documents(
            doc_sizes_df, pattern_sizes, max_patterns
        )
        allocations = [
            (source_names, *allocation)
            for source_names, size in pattern_sizes.items()
            for allocation in allocate_ranges(
                {source: flow[source][source_names] for source in source_names},
                size,
                long_doc_sizes[source_names],
            )
        ]
        ranges_df = materialize(
            _compute_sampling_ranges(
                regular_docs_df,
                create_small_df(spark, allocations, _ALLOCATION_SCHEMA),
                scratch,
            )
        )

    quotas = [
        (source, source_sizes[source], target, flow[source].total())
        for source, target in targets.items()
    ]
    return Mixture(
        _with_picks(documents, ranges_df, pattern, doc_hash),
        create_small_df(spark, quotas, _QUOTA_SCHEMA),
    )


def build_mixed_corpus(
    documents: DataFrame, weights: Mapping[Source, float] | Sequence[float], **options
) -> DataFrame:
    """Return each row of `documents`, unchanged, once for every time `mix_sources` samples it."""
    row_col = temp_column_name()
    mixed_df = mix_sources(
        documents.withColumn(row_col, struct("*")), weights, **options
    ).documents
    return mixed_df.select(row_col, explode("picks")).select(f"{row_col}.*")


def _collect_pattern_sizes(
    doc_sizes_df: DataFrame, max_patterns: int
) -> dict[Pattern, int]:
    totals = (
        doc_sizes_df.groupBy("pattern")
        .agg(F.sum("size"))
        .orderBy("pattern")
        .limit(max_patterns + 1)
        .collect()
    )
    if len(totals) > max_patterns:
        raise ValueError(
            f"The documents have more than {max_patterns} patterns of sources. Group the sources first."
        )
    return {tuple(pattern): size for pattern, size in totals}


def _separate_long_documents(
    doc_sizes_df: DataFrame, pattern_sizes: Mapping[Pattern, int], max_long_docs: int
) -> tuple[dict[Pattern, dict[int, int]], DataFrame]:
    """Return the sizes of up to `max_long_docs` long documents by pattern and hash, and the remaining non-empty documents."""
    totals_df = broadcast(
        create_small_df(
            doc_sizes_df.sparkSession,
            pattern_sizes.items(),
            "pattern array<string>, total long",
        )
    )
    weighted_df = doc_sizes_df.join(totals_df, "pattern").withColumn(
        "weight", try_divide("size", "total")
    )
    long_docs_df = (
        weighted_df.filter(col("weight") > _LONG_DOCUMENT_FRACTION)
        .orderBy(desc("weight"), "pattern", "draw")
        .limit(max_long_docs)
    )
    rows = long_docs_df.collect()
    long_doc_sizes = defaultdict(dict)
    for row in rows:
        long_doc_sizes[tuple(row.pattern)][row.draw] = row.size
    long_keys_df = create_small_df(
        doc_sizes_df.sparkSession,
        (row[:2] for row in rows),
        "pattern array<string>, draw long",
    )
    return long_doc_sizes, doc_sizes_df.filter("size > 0").join(
        broadcast(long_keys_df), long_keys_df.columns, "left_anti"
    )


def _compute_sampling_ranges(
    doc_sizes_df: DataFrame, allocations_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Group allocations by pattern, each with the min and max hash of the documents whose midpoint is in its word range."""
    key_cols = ["pattern", "source", "epoch"]
    word_ranges_df = broadcast(allocations_df.drop("chosen", "passed"))
    cumulative_df = running_totals(
        doc_sizes_df, ["pattern"], "draw", ["size"], scratch=scratch
    ).join(word_ranges_df, "pattern")
    in_range_df = cumulative_df.filter(
        "2 * running_size - size >= 2 * low and 2 * running_size - size < 2 * high"
    )
    hash_bounds = F.min("draw").alias("first"), F.max("draw").alias("last")
    hash_ranges_df = in_range_df.groupBy(struct(*key_cols).alias("share")).agg(
        *hash_bounds
    )
    sorted_allocations = sort_array(
        collect_list(struct("epoch", "source", "first", "last", "chosen", "passed"))
    )
    joined_df = allocations_df.withColumn("share", struct(*key_cols)).join(
        hash_ranges_df, "share", "left"
    )
    return joined_df.groupBy("pattern").agg(sorted_allocations.alias("picks"))


def _with_picks(
    documents: DataFrame, ranges_df: DataFrame, pattern: Column, doc_hash: Column
) -> DataFrame:
    """Add `size`, `picks` and `taken`. `ranges_df` is bounded by the pattern count, so it is broadcast to avoid a shuffle."""
    hash_col = temp_column_name()
    joined_df = join_results(documents, broadcast(ranges_df), {"pattern": pattern})
    # Eligibility only requires matching one word, so callers that select only `picks` skip the full word count.
    joined_df = joined_df.withColumns(
        {
            hash_col: when(col("text").rlike(_WORD_PATTERN), doc_hash),
            "size": word_count(),
        }
    )
    matches = F.filter(
        "picks", lambda allocation: _is_selected(allocation, col(hash_col))
    )
    picks = transform(
        matches,
        lambda allocation: struct(
            allocation["source"].alias("source"), allocation["epoch"].alias("epoch")
        ),
    )
    result_df = joined_df.withColumn("picks", coalesce(picks, array())).drop(hash_col)
    return result_df.withColumn("taken", col("size") * F.size("picks"))


def _is_selected(allocation: Column, doc_hash: Column) -> Column:
    in_range = doc_hash.between(
        allocation["first"], allocation["last"]
    ) & ~array_contains(allocation["passed"], doc_hash)
    return in_range | array_contains(allocation["chosen"], doc_hash)
