"""NumPy utilities for vectorized processing of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> RaggedArray:
        """Build from the bytes of a string or binary array; nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, column: pa.Array) -> RaggedArray:
        """Build from an array of numeric lists; nulls become empty rows."""
        sizes = column.value_lengths().fill_null(0).to_numpy()
        return cls(
            column.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by `mask` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.offsets[rows]
        sizes = self.offsets[rows + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts."""
        ordered = RaggedArray(self.values.copy(), self.offsets)
        for row in ordered:
            row.sort()
        is_boundary = np.ones(len(self.values) + 1, bool)
        is_boundary[1:-1] = ordered.values[1:] != ordered.values[:-1]
        is_boundary[self.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        distinct = RaggedArray(
            ordered.values[bounds[:-1]], np.searchsorted(bounds, self.offsets)
        )
        return distinct, np.diff(bounds)

    def leaders(self) -> np.ndarray:
        """Return each non-empty row's argmax as an index into `values`, using the first on ties."""
        is_nonempty = self.sizes > 0
        starts = self.offsets[:-1][is_nonempty]
        row_max = np.repeat(
            np.maximum.reduceat(self.values, starts), self.sizes[is_nonempty]
        )
        max_indices = np.flatnonzero(self.values == row_max)
        return max_indices[np.searchsorted(max_indices, starts)]

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binaries(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size)."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the total length."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def iter_chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into ranges whose total size, excluding the last row, is less than `limit`."""
    return pairwise(find_run_boundaries(sizes_to_offsets(sizes)[:-1] // limit).tolist())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective uint64 hash with full avalanche."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
