"""Flat NumPy views of Arrow text and token id arrays, for use inside tasks.

Token id columns are `binary`, encoded as little-endian unsigned 32-bit integers. Trainers can
memory-map this format, and Spark can slice, concatenate and hash it without Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

TOKEN_ID_DTYPE = np.dtype("<u4")

# Maximum bytes of text that a task processes at a time, unless a single document is larger.
BLOCK_BYTES = 4 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def iter_bounded_spans(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Group consecutive runs into spans of at most `limit` items; a longer run gets its own."""
    start, count = 0, len(offsets) - 1
    while start < count:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        yield start, (start := max(stop, start + 1))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary array that has no nulls."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split flat data into a binary array at the given item offsets, without copying it."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat ids and row offsets of a token id column."""
    data, offsets = flatten_bytes(ids)
    return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize


def ids_to_bytes(*ids: int) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that memory use depends on `BLOCK_BYTES`, not the session's batch size."""
    for batch in batches:
        _, offsets = flatten_bytes(batch[column])
        for start, stop in iter_bounded_spans(offsets, BLOCK_BYTES):
            yield batch[start:stop]
    # Arrow's memory pool would otherwise retain this memory while the worker idles between tasks.
    pa.default_memory_pool().release_unused()
