"""The binary record format. All integers are little-endian.

    uint64  payload length
    uint32  masked CRC-32 of the length field
    payload uint8 bytes per token id, uint8 document id presence flag, int64 document id, then the token ids
    uint32  masked CRC-32 of the payload

Checksums are masked by rotating them and adding a constant, because the CRC of data that ends in its own CRC is
always the same. A file is a concatenation of records, so it can be read sequentially without its index.
"""

import struct
import zlib

import numpy as np

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_HEADER_BYTES = _LENGTH_BYTES + _CHECKSUM_BYTES
_PREAMBLE_FORMAT = "<B?q"
# The checksum masking constant used by common record and log formats.
_MASK_OFFSET = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return (((checksum >> 15 | checksum << 17) + _MASK_OFFSET) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def encode_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize one document as a record. `ids` must hold its token ids as little-endian unsigned integers."""
    payload = (
        struct.pack(_PREAMBLE_FORMAT, ids.itemsize, doc_id is not None, doc_id or 0)
        + ids.tobytes()
    )
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def decode_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Validate a record produced by `encode_record` and return its document id and token ids."""
    length = record[:_LENGTH_BYTES]
    payload = record[_HEADER_BYTES:-_CHECKSUM_BYTES]
    if masked_checksum(length) != record[_LENGTH_BYTES:_HEADER_BYTES]:
        raise CorruptRecordError("The record's length does not match its checksum.")
    if len(payload) != int.from_bytes(length, "little"):
        raise CorruptRecordError("The record is not as long as it says.")
    if masked_checksum(payload) != record[-_CHECKSUM_BYTES:]:
        raise CorruptRecordError("The record's payload does not match its checksum.")
    bytes_per_id, has_doc_id, doc_id = struct.unpack_from(_PREAMBLE_FORMAT, payload)
    return doc_id if has_doc_id else None, np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(_PREAMBLE_FORMAT)
    )
