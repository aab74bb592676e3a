"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row `sizes` to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each pair of `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal consecutive values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


class RaggedArray(NamedTuple):
    """Variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build a ragged array from the Arrow data of a Spark ``array<long>`` column of hashes."""
        sizes = pc.list_value_length(lists).to_numpy()
        return cls(
            pc.list_flatten(lists).to_numpy().view(np.uint64), sizes_to_offsets(sizes)
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert rows of hashes to an Arrow list array for a Spark ``array<long>`` column."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.sizes)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean `mask`, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = RaggedArray(self.values.copy(), self.offsets)
        for index in range(self.n_rows):
            sorted_rows.row(index).sort()
        is_first = mark_run_starts(sorted_rows.values)
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return sorted_rows.where(is_first)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights`, which has one entry per value, within each row."""
        return np.bincount(self.owners, weights, self.n_rows).astype(float)
