"""Encode texts with the `tokenizers` library, caching token ids per word when that does not change the output."""

import json
import string
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    from_byte_buffer,
    byte_mask,
    lengths_to_offsets,
    to_byte_buffer,
)

# Size limit of an encoder's cache. It retains the first pieces seen, which include the frequent ones.
_CACHE_BYTES = 6 * 1024**2
_PIECES_PER_CALL = 256

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_VISIBLE_ASCII = _ALPHANUMERIC + string.punctuation.encode()
# UTF-8 lead bytes of the two-byte characters from U+00C0 onwards, none of which is whitespace.
_VISIBLE_LEAD_BYTES = bytes(range(0xC3, 0xE0))
_SPACES, _STOPS = b" \n", b".,"


class Encoder:
    """Caching wrapper for a JSON-serialized tokenizer. Ids match those of encoding full texts without special tokens.

    Byte-level BPE never merges across the start of whitespace or from a letter into punctuation, so texts are split
    at those boundaries and previously seen pieces are served from the cache. Other tokenizers encode full texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_are_safe = _supports_word_splitting(json.loads(tokenizer_json))
        self._known = self._known_ids = pa.array([], pa.large_binary())

        # A byte-level token has one character per byte of input text.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._end = np.array(
            [end_id],
            "<u2" if max(end_id + 1, len(self._token_bytes)) <= 2**16 else "<u4",
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token ids followed by `end_id`, as uint16 if every possible id fits, else uint32."""
        if self._cuts_are_safe:
            sequences = self._encode_by_pieces(texts)
        else:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            sequences = [
                np.array(encoding.ids, self._end.dtype) for encoding in encodings
            ]
        return [np.concatenate([ids, self._end]) for ids in sequences]

    def _encode_by_pieces(self, texts: pa.Array) -> list[np.ndarray]:
        data, offsets = to_byte_buffer(texts)
        is_piece_start = _is_safe_cut(data)
        is_piece_start[offsets] = True
        piece_offsets = np.flatnonzero(is_piece_start)
        pieces = pa.concat_arrays(
            [self._known, from_byte_buffer(data, piece_offsets)]
        ).dictionary_encode()
        packed_ids = pa.concat_arrays(
            [
                self._known_ids,
                self._encode_pieces(pieces.dictionary[len(self._known) :]),
            ]
        )
        ids, id_offsets = to_byte_buffer(
            packed_ids.take(pieces.indices[len(self._known) :])
        )

        num_cached = (
            np.searchsorted(to_byte_buffer(pieces.dictionary)[1], _CACHE_BYTES, "right")
            - 1
        )
        self._known, self._known_ids = (
            pieces.dictionary[:num_cached],
            packed_ids[:num_cached],
        )
        token_offsets = (
            id_offsets[np.searchsorted(piece_offsets, offsets)] // self._end.itemsize
        )
        return np.split(ids.view(self._end.dtype), token_offsets[1:-1])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as bytes. Pieces are concatenated where safe, then split again by length."""
        data, offsets = to_byte_buffer(pieces)
        batch_offsets = np.append(offsets[:-1:_PIECES_PER_CALL], len(data))
        segment_offsets = np.union1d(
            batch_offsets, offsets[~_is_safe_cut(data)[offsets]]
        )
        segments = (
            from_byte_buffer(data, segment_offsets).cast(pa.large_string()).to_pylist()
        )

        def encode_segments(batch: list[str]) -> list[int]:
            return self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids

        encoded = (
            encode_segments(segments[start:stop])
            for start, stop in pairwise(np.searchsorted(segment_offsets, batch_offsets))
        )
        ids = np.fromiter(chain.from_iterable(encoded), self._end.dtype)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return from_byte_buffer(ids.view(np.uint8), token_offsets * ids.itemsize)


def _is_safe_cut(data: np.ndarray) -> np.ndarray:
    """Return a mask over all `len(data) + 1` byte boundaries, true where the tokenizer is guaranteed to split."""
    ends_visible = byte_mask(data, _VISIBLE_ASCII)
    ends_visible[1:] |= byte_mask(data, _VISIBLE_LEAD_BYTES)[:-1]
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[1:-1] = ends_visible[:-1] & byte_mask(data, _SPACES)[1:]
    is_safe[1:-1] |= byte_mask(data, _ALPHANUMERIC)[:-1] & byte_mask(data, _STOPS)[1:]
    return is_safe


def _supports_word_splitting(config: dict) -> bool:
    """Return whether this is plain byte-level BPE with a token for every byte and no added token that could be split."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    non_delimiter_bytes = set(_VISIBLE_ASCII) - set(_STOPS)
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            set(token["content"].encode()) <= non_delimiter_bytes
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config.get("added_tokens", [])
        )
    )
