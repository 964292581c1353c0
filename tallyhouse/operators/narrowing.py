"""Filter a large table by a set of IDs, at a cost that scales with the number of IDs rather than the table size."""

from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr, get, lit

from tallyhouse.operators.estimates import fits_broadcast
from tallyhouse.operators.frames import create_small_df
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import ScratchSpace

_MAX_PUSHDOWN_RANGES = 32
# The Bloom filter uses one 64-bit word per two IDs, up to this limit.
_MAX_BITMAP_WORDS = 2**20


class IdSet:
    """A set of distinct integer IDs, backed by the stored single-column table `ids`. Filters tables in three steps.

    Range predicates covering all IDs are pushed down to the Parquet scan to skip files and row groups. A Bloom filter
    of bounded size then drops most non-matching rows before any shuffle. Both are plain predicates, so Spark applies
    them before merging an upserted table with its changes. Finally, a join removes the false positives.

    The Bloom filter is built once and stored in `scratch`, or kept for the application's lifetime if none is given.
    """

    def __init__(self, ids: DataFrame, scratch: ScratchSpace | None = None):
        self.ids = ids
        self._scratch = scratch
        [self.key] = ids.columns

    def rows_of(self, df: DataFrame, spread_by: str | None = None) -> DataFrame:
        """Return the rows of `df` whose ID is in the set.

        If an ID can have many rows, set `spread_by` to a column that varies among them, for salting the join.
        """
        candidates = df if fits_broadcast(df) else df.filter(self._may_be_listed)
        # Avoid a semi join: Spark 4.1 pushes it into both branches of an upserted table and can then fail on the union.
        if spread_by is None:
            return candidates.join(self.ids, self.key).select(*df.columns)
        return lookup_join(candidates, self.ids, self.key, spread_by=spread_by).select(
            *df.columns
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches, without shuffling it."""
        is_candidate = self._may_be_listed
        return df.filter(is_candidate), df.filter(~is_candidate.eqNullSafe(True))

    @cached_property
    def _may_be_listed(self) -> Column:
        min_id, max_id, count = self.ids.agg(
            F.min(self.key), F.max(self.key), F.count(self.key)
        ).first()
        if not count:
            return lit(False)
        return self._within_ranges(
            (max_id - min_id) // _MAX_PUSHDOWN_RANGES + 1
        ) & self._in_filter(min(count // 2 + 1, _MAX_BITMAP_WORDS))

    def _within_ranges(self, width: int) -> Column:
        """Build a predicate with one min/max range per ID bucket of size `width`, so outliers do not widen other ranges."""
        ranges = (
            self.ids.dropna()
            .groupBy(expr(f"{self.key} div {width}"))
            .agg(F.min(self.key), F.max(self.key))
        )
        return expr(
            " or ".join(
                f"{self.key} between {low} and {high}"
                for _, low, high in sorted(ranges.collect())
            )
        )

    def _in_filter(self, num_words: int) -> Column:
        hash_expr = f"xxhash64(bigint({self.key}))"
        word_index = expr(f"pmod({hash_expr}, {num_words})")
        mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
                for shift in (40, 48, 56)
            )
        )
        word_indices, word_values = (
            self.ids.groupBy(word_index).agg(bit_or(mask)).toArrow().columns
        )
        bitmap = np.zeros(num_words, np.int64)
        bitmap[word_indices.to_numpy()] = word_values.to_numpy()
        spark = self.ids.sparkSession
        bitmap_df = (self._scratch or ScratchSpace(spark)).table(
            create_small_df(spark, [(bitmap,)], "_bits array<bigint>")
        )
        return get(bitmap_df.scalar(), word_index.cast("int")).bitwiseAND(mask) == mask
