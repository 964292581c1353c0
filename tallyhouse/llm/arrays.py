"""NumPy views of Arrow batches, and array helpers shared by the operators' tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Tasks process this much text at a time, so their memory usage does not depend on the Arrow batch size.
CHUNK_BYTES = 2 * 1024**2


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and boundary offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. This is the inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def substrings(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Copy byte ranges, which may overlap, into a binary array."""
    view = memoryview(data)
    return pa.array(
        [
            view[start:stop].tobytes()
            for start, stop in zip(starts.tolist(), stops.tolist())
        ],
        pa.binary(),
    )


def byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in `byte_values`."""
    lookup_table = bytes(value in byte_values for value in range(256))
    return np.frombuffer(bytearray(data).translate(lookup_table), bool)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slices_by_size(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items spanning at most `max_size`. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_chunks(texts: pa.Array) -> Iterator[slice]:
    return slices_by_size(to_byte_buffer(texts)[1], CHUNK_BYTES)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column. The first row is always True."""
    is_changed = np.zeros(len(columns[0]), bool)
    is_changed[:1] = True
    for column in columns:
        is_changed[1:] |= column[1:] != column[:-1]
    return is_changed


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run boundary offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def position_in_run(is_run_start: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run."""
    indices = np.arange(len(is_run_start))
    return indices - np.maximum.accumulate(np.where(is_run_start, indices, 0))
