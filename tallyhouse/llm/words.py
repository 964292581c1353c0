"""Vectorized tokenization of a chunk of texts into lowercase words."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    from_byte_buffer,
    byte_mask,
    run_offsets,
    to_byte_buffer,
)

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)


class Words(NamedTuple):
    """Flattened, dictionary-encoded words of several texts. Text `i` spans `codes[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    # The lowercased byte buffer, and the start offsets of each text and each word within it.
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def numbered_by(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in the given vocabulary, or -1 if it is out of vocabulary."""
        indices = pc.index_in(
            self.vocabulary, value_set=vocabulary.cast(self.vocabulary.type)
        )
        return indices.fill_null(-1).to_numpy().astype(np.int64)[self.codes]


def split_words(texts: pa.Array, joiners: bytes = b"") -> Words:
    """Tokenize texts into lowercase runs of letters and digits, keeping `joiners` bytes only inside a word."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True

    word_mask = byte_mask(data, _WORD_BYTES)
    _exclude_unicode_punctuation(data, word_mask)
    if joiners:
        joiner_pos = np.flatnonzero(
            byte_mask(data, joiners) & ~is_text_start[:-1] & ~is_text_start[1:]
        )
        word_mask[joiner_pos] = word_mask[joiner_pos - 1] & word_mask[joiner_pos + 1]

    is_word_start = word_mask.copy()
    is_word_start[1:] &= ~word_mask[:-1] | is_text_start[1:-1]
    starts = np.flatnonzero(is_word_start)
    encoded = from_byte_buffer(
        data[word_mask], run_offsets(is_word_start[word_mask])
    ).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_string())
    return Words(
        vocabulary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        data,
        offsets,
        starts,
    )


def _exclude_unicode_punctuation(data: np.ndarray, word_mask: np.ndarray) -> None:
    """Clear `word_mask` in place for non-ASCII spaces, punctuation and symbols (U+0080-U+00BF, U+2000-U+303F)."""
    two_byte_starts = np.flatnonzero(data == 0xC2)
    cjk_starts = np.flatnonzero(data == 0xE3)
    three_byte_starts = np.concatenate(
        [np.flatnonzero(data == 0xE2), cjk_starts[data[cjk_starts + 1] == 0x80]]
    )
    word_mask[two_byte_starts[:, None] + np.arange(2)] = False
    word_mask[three_byte_starts[:, None] + np.arange(3)] = False
