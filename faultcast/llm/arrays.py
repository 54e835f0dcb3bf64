"""NumPy and Arrow helpers for processing batches within a Spark task."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Sized so that arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 19
_ROWS_PER_BATCH = 10_000
# SplitMix64 generator constants.
GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed unsigned 64-bit hashes."""
    values = values.astype(np.uint64, copy=False) + GOLDEN
    values ^= values >> np.uint64(30)
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    return values ^ (values >> np.uint64(31))


def combine(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine integer arrays into element-wise hashes that depend on argument order."""
    hashes = hash_integers(first)
    for other in others:
        hashes = hash_integers(hashes + other.astype(np.uint64, copy=False))
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_weight``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, array: pa.Array, dtype: type | str = np.uint8) -> RaggedArray:
        """View a string or binary array without nulls as rows of packed numbers."""
        binary = array.cast(pa.large_binary())
        _, offset_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_arrow(self, data_type: pa.DataType = pa.binary()) -> pa.Array:
        """Pack each row into a single Arrow binary or string value."""
        buffers = [
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *buffers]
        ).cast(data_type)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        return gather_slices(self.values, starts, self.offsets[indices + 1] - starts)

    def distinct(self) -> RaggedArray:
        """Return the sorted distinct values of each row."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_run_start = np.append(run_start_mask(values), True)
        is_run_start[self.offsets] = True
        distinct_indices = np.flatnonzero(is_run_start[:-1])
        return RaggedArray(
            values[distinct_indices], np.searchsorted(distinct_indices, self.offsets)
        )


def gather_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> RaggedArray:
    """Gather possibly overlapping slices of an array into the rows of a ragged array."""
    return RaggedArray(
        values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def column_to_numpy(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a numeric or boolean column without nulls to a NumPy array."""
    return batch[name].to_numpy(zero_copy_only=False)


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def rows_to_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group a stream of small rows into record batches with a bounded row count."""
    rows = iter(rows)
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch([list(values) for values in zip(*chunk)], schema=schema)


def slice_by_text_bytes(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each, without splitting any text."""
    return slice_by_weight(pc.binary_length(texts).to_numpy() + 1, target_bytes)


def rebatch_by_text_bytes(
    batches: Batches, target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds about ``target_bytes`` in its ``text`` column.

    Freed memory is returned to the OS before each input batch and after the last one.
    """
    for batch in batches:
        release_freed_memory()
        for row_slice in slice_by_text_bytes(batch["text"], target_bytes):
            yield batch[row_slice]
    release_freed_memory()


def release_freed_memory() -> None:
    """Release unused pages held by Arrow's memory pool and the C allocator that NumPy uses.

    Spark reuses Python workers, so each would otherwise retain its peak memory usage through all
    later stages and jobs, in addition to the executor heap.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the offsets of runs of rows with equal keys, using null-safe equality."""
    is_boundary = np.zeros(batch.num_rows + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        current = batch[key][1:]
        previous = batch[key][:-1]
        key_changed = pc.coalesce(
            pc.not_equal(current, previous),
            pc.xor(current.is_null(), previous.is_null()),
        )
        is_boundary[1:-1] |= key_changed.to_numpy(zero_copy_only=False)
    return np.flatnonzero(is_boundary)


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so no group spans two batches. The caller must bound the group size."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = group_offsets(batch, keys)[-2]
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending
