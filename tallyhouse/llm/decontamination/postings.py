"""BM25 inverted index with threshold retrieval using block-max WAND (Ding and Suel, 2011)."""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import changes, position_in_run, run_offsets

# Standard BM25 parameters: term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75
# Impacts are quantised to integers on this scale so that sums of upper bounds and scores are exact.
_SCALE = 2**24


class RetrievalResult(NamedTuple):
    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


class CollectionStats(NamedTuple):
    """Collection-wide statistics: entry count, mean terms per entry, and per-term document frequency (`holders`)."""

    entries: int
    mean_length: float
    holders: np.ndarray


class InvertedIndex:
    """Posting lists built from parallel arrays with the entry id and term id of each term occurrence.

    Entry and term ids must be contiguous from zero. A score is the BM25 score of a query's distinct terms divided by
    the entry's maximum possible score, so one threshold works for entries of any length. Pruning is most effective
    when shorter entries have lower ids, because the cursors then move past their high impacts first. When indexing a
    shard, pass the full collection's statistics as `whole` to use them for weighting.
    """

    def __init__(
        self,
        entries: np.ndarray,
        terms: np.ndarray,
        block_size: int = 16,
        whole: CollectionStats | None = None,
    ):
        lengths = np.bincount(entries)
        self._end = len(lengths)
        keys, term_freqs = np.unique(self._key(terms, entries), return_counts=True)
        terms, entries = np.divmod(keys, self._end + 1)
        entry_count, mean_length, doc_freqs = whole or CollectionStats(
            self._end, lengths.mean(), np.bincount(terms)
        )
        idf = np.log1p((entry_count - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norms = _K1 * (1 - _B + _B * lengths / mean_length)
        impacts = (
            idf[terms] * term_freqs * (_K1 + 1) / (term_freqs + length_norms[entries])
        )
        impacts = np.ceil(
            _SCALE * impacts / np.bincount(entries, impacts)[entries]
        ).astype(np.int64)

        # Terminate each posting list with a sentinel past the last entry, in its own block.
        keys = np.append(keys, self._key(np.arange(len(doc_freqs)), self._end))
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = np.append(impacts, np.zeros(len(doc_freqs), np.int64))[order]
        terms, self._entries = np.divmod(self._keys, self._end + 1)
        self._heads = np.flatnonzero(changes(terms))
        term_offsets = 2 * _SCALE * terms
        self._highest_from = (
            np.maximum.accumulate((self._impacts - term_offsets)[::-1])[::-1]
            + term_offsets
        )

        block_offsets = run_offsets(
            (position_in_run(changes(terms)) % block_size == 0)
            | (self._entries == self._end)
        )
        self._block_highest = np.maximum.reduceat(self._impacts, block_offsets[:-1])
        self._block_keys, self._block_lasts = (
            self._keys[block_offsets[1:] - 1],
            self._entries[block_offsets[1:] - 1],
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> RetrievalResult:
        """Return all (query, entry) pairs scoring at least `threshold`, given parallel arrays of query and term ids.

        The search is vectorised across queries, each with one cursor per distinct term.
        """
        scaled_threshold = max(1, int(threshold * _SCALE))
        packed_pairs = np.sort(queries << 32 | self._heads[terms])
        packed_pairs = packed_pairs[changes(packed_pairs)]
        queries = packed_pairs >> 32
        cursors = packed_pairs & 0xFFFFFFFF
        results = [RetrievalResult(queries[:0], queries[:0], queries[:0])]
        while len(cursors):
            queries, cursors, pivots = self._find_pivots(
                queries, cursors, scaled_threshold
            )
            if len(cursors):
                results.append(
                    self._pass_pivots(queries, cursors, pivots, scaled_threshold)
                )
        queries, entries, scores = map(np.concatenate, zip(*results))
        return RetrievalResult(queries, entries, np.minimum(scores / _SCALE, 1.0))

    def _key(self, terms: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        return terms * (self._end + 1) + entries

    def _find_pivots(
        self, queries: np.ndarray, cursors: np.ndarray, scaled_threshold: int
    ) -> tuple[np.ndarray, ...]:
        """Sort each query's cursors and find its pivot: the first entry whose cumulative upper bound meets the threshold.

        Exhausted cursors and queries without a pivot are dropped.
        """
        upper_bounds = self._highest_from[cursors]
        offsets = run_offsets(changes(queries))
        is_active = np.repeat(
            np.add.reduceat(upper_bounds, offsets[:-1]) >= scaled_threshold,
            np.diff(offsets),
        ) & (upper_bounds > 0)
        queries = queries[is_active]
        cursors = cursors[is_active]
        cursors = cursors[
            np.argsort(self._key(queries, self._entries[cursors]), kind="stable")
        ]

        upper_bounds = self._highest_from[cursors]
        cumulative_bounds = np.cumsum(upper_bounds)
        starts = np.flatnonzero(changes(queries))
        pivot_indices = np.searchsorted(
            cumulative_bounds,
            cumulative_bounds[starts] - upper_bounds[starts] + scaled_threshold,
        )
        return queries, cursors, self._entries[cursors[pivot_indices]]

    def _pass_pivots(
        self,
        queries: np.ndarray,
        cursors: np.ndarray,
        pivots: np.ndarray,
        scaled_threshold: int,
    ) -> RetrievalResult:
        """Score each pivot whose block-max bound meets the threshold, otherwise skip its blocks.

        Advances `cursors` in place.
        """
        is_first = changes(queries)
        query_indices = np.cumsum(is_first) - 1
        entries = self._entries[cursors]
        is_up_to_pivot = entries <= pivots[query_indices]
        next_entries = np.minimum.reduceat(
            np.where(is_up_to_pivot, self._end, entries), np.flatnonzero(is_first)
        )

        query_indices = query_indices[is_up_to_pivot]
        base_keys = self._keys[cursors[is_up_to_pivot]] - entries[is_up_to_pivot]
        starts = np.flatnonzero(changes(query_indices))
        pivot_keys = base_keys + pivots[query_indices]
        blocks = np.searchsorted(self._block_keys, pivot_keys)
        is_candidate = (
            np.add.reduceat(self._block_highest[blocks], starts) >= scaled_threshold
        )

        should_score = is_candidate[query_indices]
        positions = np.searchsorted(self._keys, pivot_keys[should_score])
        impacts = np.where(
            self._keys[positions] == pivot_keys[should_score],
            self._impacts[positions],
            0,
        )
        scores = np.bincount(query_indices[should_score], impacts, len(pivots))

        skip_targets = np.minimum(
            np.minimum.reduceat(self._block_lasts[blocks], starts) + 1, next_entries
        )
        targets = np.where(is_candidate, pivots + 1, skip_targets)
        cursors[is_up_to_pivot] = np.searchsorted(
            self._keys, base_keys + targets[query_indices]
        )
        is_hit = scores >= scaled_threshold
        return RetrievalResult(
            queries[is_first][is_hit], pivots[is_hit], scores[is_hit]
        )
