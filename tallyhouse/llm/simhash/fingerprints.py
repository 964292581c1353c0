"""64-bit SimHash fingerprints of word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from tallyhouse.llm.corpus import map_texts

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer, with each bit set if it is set in over half the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle counts. A text
    with fewer than `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = len(words) - shingle_size + 1
    for _ in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        hash_batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def fingerprint_column(texts: Column, shingle_words: int) -> Column:
    """Apply `compute_fingerprint` to each value of a binary text column."""

    def fingerprint_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text, shingle_words) for text in batch.to_pylist()],
            pa.int64(),
        )

    return map_texts(texts, fingerprint_batch, "long")
