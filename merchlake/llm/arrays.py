"""Executor-side helpers for ragged arrays, represented as a flat numpy array plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_row_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield consecutive row slices with at most ``max_values`` values each. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of an Arrow string or binary array, which must not contain nulls."""
    binary_array = values.cast(pa.large_binary())
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array containing the raw bytes of each row."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
