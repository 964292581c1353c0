"""Document-level features that distinguish prose from low-quality text in any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import changes, byte_mask, run_offsets, to_byte_buffer
from tallyhouse.llm.words import split_words

_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "space_share": string.whitespace,
    "full_stop_share": ".",
    "comma_share": ",;:",
    "exclamation_share": "!?",
    "symbol_share": "#$%&*+/<=>@[\\]^_`{|}~",
}
SIGNALS = (
    *_BYTE_CLASSES,
    "doubled_byte_share",
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "distinct_pair_share",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
)


def compute_signals(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per `SIGNALS` entry. Empty texts get all zeros."""
    signals = _byte_signals(texts) | _word_signals(texts)
    signals |= _line_signals(texts, signals["words"])
    return np.column_stack([signals[name] for name in SIGNALS])


def _byte_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    is_repeated = np.append(~changes(data), False)
    is_repeated[offsets] = False
    masks = {
        name: byte_mask(data, chars.encode()) for name, chars in _BYTE_CLASSES.items()
    }
    masks["doubled_byte_share"] = is_repeated
    byte_counts = np.maximum(np.diff(offsets), 1)
    return {
        name: np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / byte_counts
        for name, mask in masks.items()
    }


def _word_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    doc_indices = words.owners()
    word_counts = np.diff(words.bounds)
    vocab_size = max(len(words.vocabulary), 1)
    lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]

    def average_per_word(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)) / np.maximum(word_counts, 1)

    doc_word_keys = doc_indices * vocab_size + words.codes
    sorted_keys = np.sort(doc_word_keys)
    runs = run_offsets(changes(sorted_keys))
    run_doc_indices = sorted_keys[runs[:-1]] // vocab_size
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, run_doc_indices, np.diff(runs))
    bigram_keys = np.sort(
        (doc_word_keys[:-1] * vocab_size + words.codes[1:])[
            doc_indices[:-1] == doc_indices[1:]
        ]
    )
    return {
        "words": word_counts,
        "mean_word_bytes": average_per_word(doc_indices, lengths),
        "short_word_share": average_per_word(doc_indices[lengths <= 3]),
        "long_word_share": average_per_word(doc_indices[lengths >= 20]),
        "distinct_word_share": average_per_word(run_doc_indices),
        "top_word_share": top_word_counts / np.maximum(word_counts, 1),
        "doubled_word_share": average_per_word(doc_indices[~changes(doc_word_keys)]),
        "distinct_pair_share": average_per_word(
            np.append(
                bigram_keys[changes(bigram_keys)] // vocab_size**2,
                np.flatnonzero(word_counts),
            )
        ),
    }


def _line_signals(texts: pa.Array, word_counts: np.ndarray) -> dict[str, np.ndarray]:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(lines_by_doc.flatten())
    is_non_empty = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(is_non_empty)
    doc_indices = pc.list_parent_indices(lines_by_doc).to_numpy()[is_non_empty]
    data, offsets = to_byte_buffer(lines)
    has_terminal_punct = byte_mask(data[offsets[1:] - 1], b".!?\"')")
    _, distinct_indices = np.unique(
        doc_indices * len(lines) + lines.dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    line_counts = np.maximum(np.bincount(doc_indices, minlength=len(texts)), 1)
    return {
        "words_per_line": word_counts / line_counts,
        "distinct_line_share": np.bincount(
            doc_indices[distinct_indices], minlength=len(texts)
        )
        / line_counts,
        "finished_line_share": np.bincount(
            doc_indices[has_terminal_punct], minlength=len(texts)
        )
        / line_counts,
    }
