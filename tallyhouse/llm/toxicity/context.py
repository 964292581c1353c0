"""Weight each lexicon hit by the surrounding cue words and quotation marks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.toxicity.lexicon import Lexicon, split_obfuscated_words
from tallyhouse.llm.words import Words


class _ContextCue(NamedTuple):
    """Cue words that scale a hit's weight by `factor`. `before` and `after` set the context window size in words."""

    words: str
    before: int
    after: int
    factor: float


# Cue words in English, German, French and Spanish.
_SECOND_PERSON_CUE = _ContextCue(
    "you your yours yourself dich dir dein deine bist toi vous votre eres usted",
    4,
    3,
    2.0,
)
_NEGATION_CUE = _ContextCue(
    "not never isn aren nicht kein keine pas jamais nunca", 2, 0, 0.5
)
_REPORTED_SPEECH_CUE = _ContextCue(
    "said says wrote writes called calling quote quoted word words term slur insult reported"
    " sagte schrieb nannte wort zitat écrit traité mot insulte dijo escribió llamó palabra insulto",
    6,
    3,
    0.3,
)
_QUOTED_FACTOR = 0.15
_QUOTATION_MARKS = '"“”„«»'
# Smoothing term added to the word count so that very short texts do not get an inflated abuse density.
_PADDING_WORDS = 20

EVIDENCE_COLUMNS = ("abuse", "abuse_per_100_words", "mentions")


def compute_evidence(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a row of `EVIDENCE_COLUMNS` per text: context-weighted hits, their density, and quoted or reported hits."""
    words = split_obfuscated_words(texts)
    weights = np.fromiter(
        map(lexicon.weight_of, words.vocabulary.to_numpy(zero_copy_only=False)), float
    )[words.codes]
    hits = np.flatnonzero(weights)
    doc_indices = np.searchsorted(words.bounds, hits, "right") - 1

    is_quoted = _is_quoted(words, hits)
    cue_masks = {
        cue: _has_cue(words, hits, doc_indices, cue)
        for cue in (_SECOND_PERSON_CUE, _NEGATION_CUE, _REPORTED_SPEECH_CUE)
    }
    abuse = weights[hits] * np.where(is_quoted, _QUOTED_FACTOR, 1.0)
    for cue, has_cue in cue_masks.items():
        abuse *= np.where(has_cue, cue.factor, 1.0)

    totals = np.bincount(doc_indices, abuse, len(texts))
    mentions = np.bincount(
        doc_indices,
        weights[hits] * (is_quoted | cue_masks[_REPORTED_SPEECH_CUE]),
        len(texts),
    )
    return np.column_stack(
        [totals, 100 * totals / (np.diff(words.bounds) + _PADDING_WORDS), mentions]
    )


def _has_cue(
    words: Words, hits: np.ndarray, doc_indices: np.ndarray, cue: _ContextCue
) -> np.ndarray:
    cue_positions = np.flatnonzero(words.numbered_by(pa.array(cue.words.split())) >= 0)
    starts = np.maximum(hits - cue.before, words.bounds[doc_indices])
    stops = np.minimum(hits + cue.after + 1, words.bounds[doc_indices + 1])
    return np.searchsorted(cue_positions, stops) > np.searchsorted(
        cue_positions, starts
    )


def _is_quoted(words: Words, hits: np.ndarray) -> np.ndarray:
    """Return whether each hit is inside quotes that open and close on its line, or on a line starting with `>`."""
    line_offsets = np.union1d(
        words.offsets, np.flatnonzero(words.data == ord("\n")) + 1
    )
    hit_lines = np.searchsorted(line_offsets, words.starts[hits], "right") - 1
    quotes = np.sort(
        np.concatenate(
            [
                _find_char_positions(mark.encode(), words.data)
                for mark in _QUOTATION_MARKS
            ]
        )
    )
    line_start, hit, line_end = np.searchsorted(
        quotes,
        [line_offsets[hit_lines], words.starts[hits], line_offsets[hit_lines + 1]],
    )
    return ((hit - line_start) % 2 == 1) & (hit < line_end) | (
        words.data[line_offsets[hit_lines]] == ord(">")
    )


def _find_char_positions(char_bytes: bytes, data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data == char_bytes[0])
    for offset in range(1, len(char_bytes)):
        positions = positions[data[positions + offset] == char_bytes[offset]]
    return positions
