"""Batches of sparse feature vectors and their dot products with dense weights."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from linepulse.llm.arrays import find_runs


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row i spans `offsets[i]:offsets[i + 1]` of `columns` and `values`, with no duplicate columns."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, num_rows: int, column_bits: int
    ) -> SparseRows:
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        dtype = np.uint32 if num_rows << column_bits <= 1 << 32 else np.uint64
        keys = np.sort(rows.astype(dtype) << column_bits | columns.astype(dtype))
        starts, counts = find_runs(keys)
        keys = keys[starts]
        offsets = np.searchsorted(
            keys >> column_bits, np.arange(num_rows + 1, dtype=dtype)
        )
        return cls(
            offsets,
            (keys & (1 << column_bits) - 1).astype(np.int32),
            counts.astype(np.float32),
        )

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (self.columns[start:end], self.values[start:end])
            for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum `entries` by row, given one scalar or vector per stored value."""
        sums = np.zeros((len(self.lengths), *entries.shape[1:]))
        nonempty_rows = np.flatnonzero(self.lengths)
        sums[nonempty_rows] = np.add.reduceat(
            entries, self.offsets[nonempty_rows], dtype=np.float64
        )
        return sums

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return self.row_sums(weights[self.columns] * self.values)
