"""Convert the word counts routed from a pattern to its sources into allocations of the pattern's documents.

Documents are ordered by hash, and each allocation is a contiguous range in that order. A long document at a range
boundary would cause a large error, so the few long documents are allocated first and the range fills the remainder.
"""

from collections.abc import Iterator, Mapping
from itertools import accumulate, product
from typing import NamedTuple

from tallyhouse.llm.mixing.flow import Source


class Allocation(NamedTuple):
    """A word range [`low`, `high`) over the regular documents, plus the hashes of included and excluded long documents."""

    source: Source
    epoch: int
    low: int
    high: int
    chosen: list[int]
    passed: list[int]


def allocate_ranges(
    words_by_source: Mapping[Source, int],
    pattern_size: int,
    long_doc_sizes: Mapping[int, int],
) -> Iterator[Allocation]:
    """Allocate consecutive word ranges to the sources, wrapping around to a new epoch every `pattern_size` words.

    `long_doc_sizes` maps the hash of each long document in the pattern to its word count.
    """
    regular_words = pattern_size - sum(long_doc_sizes.values())
    allocated_words = 0
    for source, source_words in words_by_source.items():
        end = allocated_words + source_words
        while allocated_words < end:
            epoch, offset = divmod(allocated_words, pattern_size)
            if not offset:
                unallocated, low = dict(long_doc_sizes), 0
            target_words = min(end - allocated_words, pattern_size - offset)
            if offset + target_words == pattern_size:
                selected, high = set(unallocated), regular_words
            else:
                selected = _select_long_documents(
                    unallocated, target_words, regular_words - low
                )
                high = min(
                    low + max(target_words - sum(map(unallocated.pop, selected)), 0),
                    regular_words,
                )
            yield Allocation(
                source,
                epoch,
                low,
                high,
                sorted(selected),
                sorted(long_doc_sizes.keys() - selected),
            )
            allocated_words = allocated_words + target_words
            low = high


def _select_long_documents(
    doc_sizes: Mapping[int, int], target_words: int, regular_words: int
) -> set[int]:
    """Select long documents so that the regular documents can fill the remainder of `target_words`.

    Long documents are selected in hash order, at the same sampling rate as regular ones. If the regular documents
    cannot make up the difference, a greedy local search adds, removes or swaps documents while the error decreases.
    """
    hashes = sorted(doc_sizes)
    long_words = sum(doc_sizes.values())
    midpoints = (
        end - doc_sizes[doc_hash] / 2
        for doc_hash, end in zip(hashes, accumulate(map(doc_sizes.get, hashes)))
    )
    selected = {
        doc_hash
        for doc_hash, midpoint in zip(hashes, midpoints)
        if midpoint * (long_words + regular_words) < target_words * long_words
    }

    def compute_error(removed: int | None = None, added: int | None = None) -> int:
        remainder = (
            target_words
            - selected_words
            + doc_sizes.get(removed, 0)
            - doc_sizes.get(added, 0)
        )
        return max(-remainder, remainder - regular_words, 0)

    while True:
        selected_words = sum(map(doc_sizes.get, selected))
        swaps = product(
            [None, *sorted(selected)], [None, *sorted(doc_sizes.keys() - selected)]
        )
        best_swap = (
            min(swaps, key=lambda swap: compute_error(*swap)) if compute_error() else ()
        )
        if compute_error(*best_swap) == compute_error():
            return selected
        selected ^= set(best_swap) - {None}
