"""Helpers for flat ragged arrays, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row, preserving the input dtype. Empty rows sum to 0."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row bounds of an Arrow array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert each row's raw bytes to one Arrow binary value."""
    offsets = pa.py_buffer(bounds * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read an integer of ``dtype`` at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def run_start_mask(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the values that start a row or differ from the previous value."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    is_run_start[bounds[bounds < len(values)]] = True
    return is_run_start
