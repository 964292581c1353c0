"""Split benchmark items into index entries and assign term ids."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.words import split_words

# Maximum words per index entry. Passages are sliding windows with this stride and twice this length,
# so any copy of an entry in a text is fully contained in one of its passages.
ENTRY_WORDS = 32
SHINGLE_WORDS = 5
# A match of this many words is unlikely to be coincidental, even if it covers only the question or only the answer.
MIN_DISTINCTIVE_WORDS = 13


class IndexEntries:
    """Index entries for a set of items, sorted by ascending length. Terms are word unigrams and bigrams.

    `owners` and `terms` hold the entry id and term id of each occurrence. Case and punctuation are ignored. Items
    shorter than a shingle are too short to indicate contamination and are not indexed.
    """

    def __init__(self, questions: pa.Array, answers: pa.Array):
        words = split_words(pa.concat_arrays([questions, answers]))
        parts = np.split(words.codes.astype(np.int64), words.bounds[1:-1])
        self.vocabulary = words.vocabulary
        self.items = list(zip(parts[: len(questions)], parts[len(questions) :]))

        entries = [
            (item_idx, entry)
            for item_idx, parts in enumerate(self.items)
            for entry in _split_into_entries(*parts)
        ]
        entries.sort(key=lambda item_entry: len(item_entry[1]))
        self.item_of = np.array([item_idx for item_idx, _ in entries], np.int64)
        word_ids = np.concatenate(
            [np.zeros(0, np.int64), *(entry for _, entry in entries)]
        )
        entry_ids = np.repeat(
            np.arange(len(entries)), [len(entry) for _, entry in entries]
        )
        self._pairs = np.unique(self._pairs_in(word_ids, entry_ids)[1])
        positions, self.terms = self.terms_in(word_ids, entry_ids)
        self.owners = entry_ids[positions]

    def terms_in(
        self, word_ids: np.ndarray, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and ids of the indexed terms in `word_ids`: unigrams first, then bigrams."""
        word_positions = np.flatnonzero(word_ids >= 0)
        bigram_positions, bigrams = self._pairs_in(word_ids, text_ids)
        bigram_ids = np.minimum(
            np.searchsorted(self._pairs, bigrams), len(self._pairs) - 1
        )
        is_indexed = self._pairs[bigram_ids] == bigrams
        term_ids = np.concatenate(
            [word_ids[word_positions], len(self.vocabulary) + bigram_ids[is_indexed]]
        )
        return np.concatenate([word_positions, bigram_positions[is_indexed]]), term_ids

    def term_names(self) -> pa.Array:
        """Return the text of each term, which unlike its id does not depend on the other items."""
        first_words, second_words = (
            self.vocabulary.take(ids)
            for ids in np.divmod(self._pairs, len(self.vocabulary))
        )
        space = pa.scalar(" ", self.vocabulary.type)
        return pa.concat_arrays(
            [
                self.vocabulary,
                pc.binary_join_element_wise(first_words, second_words, space),
            ]
        )

    def _pairs_in(
        self, word_ids: np.ndarray, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positions = np.flatnonzero(
            (word_ids[:-1] >= 0) & (word_ids[1:] >= 0) & (text_ids[:-1] == text_ids[1:])
        )
        return (
            positions,
            word_ids[positions] * len(self.vocabulary) + word_ids[positions + 1],
        )


def _split_into_entries(question: np.ndarray, answer: np.ndarray) -> list[np.ndarray]:
    """Split an item into entries. Question and answer are indexed separately if both are long enough to be distinctive."""
    if len(question) + len(answer) < SHINGLE_WORDS:
        return []
    parts = (
        [question, answer]
        if min(len(question), len(answer)) >= MIN_DISTINCTIVE_WORDS
        else [np.append(question, answer)]
    )
    return [
        entry
        for part in parts
        for entry in np.array_split(part, -(-len(part) // ENTRY_WORDS))
    ]
