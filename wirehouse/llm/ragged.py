"""Ragged array utilities for storing texts, words and tokens in flat NumPy arrays within tasks.

`offsets` has one more entry than there are sequences: sequence `i` is `offsets[i]:offsets[i + 1]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text a task processes at once. Bounds memory regardless of Spark batch size.
SLICE_BYTES = 512 << 10


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its sequence."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence of integers or booleans. Empty sequences sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to uint64 values, where each output bit depends on all input bits."""
    # Multipliers and shifts are from the SplitMix64 generator.
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def encode_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of `texts`. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return each sequence's raw bytes as an Arrow binary array that shares their memory."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert flat values and offsets to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(offsets).cast(pa.int32()), pa.array(values)
    )


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array to flat values and offsets."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def slice_bounds(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most `max_bytes`. An oversized text gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        limit = (end_offsets[start - 1] if start else 0) + max_bytes
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, side="right")))
        yield slice(start, stop)
        start = stop
