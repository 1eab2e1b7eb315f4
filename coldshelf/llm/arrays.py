"""NumPy and Arrow helpers for code that runs inside tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks work on this many bytes of text at a time, plus at most one document.
SLICE_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive items starts, and at last where they end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``[start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and at last the number of values."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one to one to well-mixed unsigned 64-bit values (the SplitMix64 generator)."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, with their offsets. Null counts as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The memory of ``items``, cut into values at ``offsets``, which count items."""
    offsets = offsets.astype(np.int64) * items.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(items))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut consecutive items into slices whose size exceeds ``limit`` by at most one item."""
    return pairwise(run_bounds(lengths_to_offsets(sizes)[:-1] // limit).tolist())


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut a task's batches so that each holds about ``limit`` bytes of a column."""
    for batch in batches:
        for start, end in slice_bounds(_byte_lengths(batch[column]), limit):
            yield batch[start:end]


def map_slices(
    function: Callable[[pa.Array], pa.Array], values: pa.Array, result: pa.DataType
) -> pa.Array:
    """Apply a function of arrays to about `SLICE_BYTES` of strings or binaries at a time."""
    bounds = slice_bounds(_byte_lengths(values), SLICE_BYTES)
    parts = [function(values[start:end]).cast(result) for start, end in bounds]
    return pa.chunked_array(parts, result).combine_chunks()


def split_batches_by_group(
    batches: Iterable[pa.RecordBatch], key: str, column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.Table]:
    """Like `small_batches`, for rows sorted by an integer key whose groups must stay together."""
    for table in _iter_complete_groups(batches, key):
        bounds = run_bounds(table[key].to_numpy())
        sizes = np.diff(lengths_to_offsets(_byte_lengths(table[column]))[bounds])
        for first, last in slice_bounds(sizes, limit):
            yield table[bounds[first] : bounds[last]]


def release_memory() -> None:
    """Hand back to the system what Arrow and the C library have freed but still hold."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    waiting: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group = int(run_bounds(batch[key].to_numpy())[-2])
        if waiting and waiting[-1][key][-1] != batch[key][-1]:
            yield pa.Table.from_batches([*waiting, batch[:last_group]])
            waiting, batch = [], batch[last_group:]
        waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def _byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy()
