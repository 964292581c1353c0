"""Retrieve candidate benchmark items for each text passage and measure their verbatim overlap."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.decontamination.entries import (
    ENTRY_WORDS,
    SHINGLE_WORDS,
    IndexEntries,
)
from tallyhouse.llm.decontamination.postings import InvertedIndex, CollectionStats
from tallyhouse.llm.words import split_words


class Overlap(NamedTuple):
    """The fractions of an item's question and answer found verbatim in a text. An empty part counts as a full match."""

    text: int
    item: int
    score: float
    question_overlap: float
    answer_overlap: float
    matched_words: int


class ItemIndex:
    """An inverted index of item entries, weighted by the benchmark-wide collection statistics in `whole`."""

    def __init__(self, entries: IndexEntries, whole: CollectionStats):
        self._entries = entries
        self._postings = (
            InvertedIndex(entries.owners, entries.terms, whole=whole)
            if len(entries.terms)
            else None
        )

    def overlaps(self, texts: pa.Array, min_score: float) -> Iterator[Overlap]:
        """Yield one overlap for each (text, item) pair with a passage scoring at least `min_score`."""
        if self._postings is None:
            return
        words = split_words(texts)
        word_ids = words.numbered_by(self._entries.vocabulary)
        text_ids = words.owners()
        positions, term_ids = self._entries.terms_in(word_ids, text_ids)

        # Split each text into strides. A passage spans two adjacent strides, or one if the text has only one.
        passage_counts = np.maximum((np.diff(words.bounds) - 1) // ENTRY_WORDS, 1)
        passage_offsets = lengths_to_offsets(passage_counts)
        term_text_ids = text_ids[positions]
        strides = (positions - words.bounds[term_text_ids]) // ENTRY_WORDS
        passage_ids = passage_offsets[term_text_ids] + strides
        in_current = strides < passage_counts[term_text_ids]
        in_previous = strides > 0
        results = self._postings.search(
            np.concatenate([passage_ids[in_current], passage_ids[in_previous] - 1]),
            np.concatenate([term_ids[in_current], term_ids[in_previous]]),
            min_score,
        )

        hits = defaultdict(list)
        hit_text_ids = np.searchsorted(passage_offsets, results.queries, "right") - 1
        columns = (
            hit_text_ids,
            results.queries,
            self._entries.item_of[results.entries],
            results.scores,
        )
        for text_id, passage_id, item_idx, score in zip(
            *(column.tolist() for column in columns)
        ):
            hits[text_id, item_idx].append(
                ((passage_id - passage_offsets[text_id]) * ENTRY_WORDS, score)
            )
        for (text_id, item_idx), passages in hits.items():
            starts, scores = zip(*passages)
            text_word_ids = word_ids[words.bounds[text_id] : words.bounds[text_id + 1]]
            yield Overlap(
                text_id,
                item_idx,
                max(scores),
                *_verify_overlap(self._entries.items[item_idx], text_word_ids, starts),
            )


def _verify_overlap(
    parts: Sequence[np.ndarray], text: np.ndarray, passage_starts: Sequence[int]
) -> tuple[float, float, int]:
    """Return the question overlap, answer overlap and matched word count within one item length of the passages."""
    item_length = sum(map(len, parts))
    spans = []
    for start in sorted(passage_starts):
        begin = (
            spans.pop()[0]
            if spans and start - item_length <= spans[-1][1]
            else max(start - item_length, 0)
        )
        spans.append((begin, start + 2 * ENTRY_WORDS + item_length))
    context = [
        word_id for begin, end in spans for word_id in (*text[begin:end].tolist(), -1)
    ]
    match_counts = [_count_matched_words(part.tolist(), context) for part in parts]
    return *(
        count / len(part) if len(part) else 1.0
        for count, part in zip(match_counts, parts)
    ), sum(match_counts)


def _count_matched_words(part: list[int], text: list[int]) -> int:
    """Count the words of `part` covered by a shingle also found in `text`. A part shorter than a shingle counts as one shingle."""
    width = min(SHINGLE_WORDS, len(part))
    text_shingles = set(zip(*(text[offset:] for offset in range(width))))
    part_shingles = enumerate(zip(*(part[offset:] for offset in range(width))))
    return len(
        {
            start + offset
            for start, shingle in part_shingles
            if shingle in text_shingles
            for offset in range(width)
        }
    )
