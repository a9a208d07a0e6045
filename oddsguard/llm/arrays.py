"""Small NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def concat_ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after the other."""
    numbers = np.repeat(first - (np.cumsum(size) - size), size)
    numbers += np.arange(len(numbers))
    return numbers


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs in some column from the row before it."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def find_runs(opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place and the size of each run, given which places open one."""
    first = np.flatnonzero(opens)
    return first, np.diff(first, append=len(opens))


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that cover all rows. Each holds less than `limit` before its last row."""
    first = np.flatnonzero(changes((np.cumsum(sizes) - sizes) // limit)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*first, len(sizes)]))


def get_bytes_and_offsets(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values, without a copy, and the offsets between which each value lies."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray | bytes, sizes: np.ndarray) -> pa.BinaryArray:
    """Consecutive values of these sizes, without a copy."""
    offsets = pa.array(
        np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets.buffers()[1], pa.py_buffer(data)]
    )


def windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A matrix with the `width` bytes from each start in its rows."""
    every = np.ndarray(len(data) - width + 1, f"V{width}", data, strides=(1,))
    return every[starts].view(np.uint8).reshape(-1, width)


def sliding_uint64_view(data: np.ndarray, byte_order: str) -> np.ndarray:
    """A view of the eight bytes from every position as one unsigned integer."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def release_memory() -> None:
    """Hand freed pages back to the system. A Python worker outlives its task, and would keep them from later ones."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
