"""Ragged arrays and byte strings in numpy, for the work inside one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment of the SplitMix64 generator; `mix` is its output function.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 10


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several rows starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For rows of these lengths laid end to end, the row of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges [start, start + length), laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(values))


def find_matching_indices(
    values: np.ndarray, ordered: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All index pairs at which `values` equals the sorted array `ordered`."""
    first = np.searchsorted(ordered, values)
    counts = np.searchsorted(ordered, values, "right") - first
    return parent_indices(counts), concat_ranges(first, counts)


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_list_column(table: pa.Table, name: str) -> np.ndarray:
    """The lists of a column of numbers, laid end to end."""
    return pc.list_flatten(table[name]).to_numpy()


def sliding_uint64(data: bytes, byte_order: str = "<") -> np.ndarray:
    """The eight bytes from each position of `data` and from its end, as one number; zeros follow the end."""
    return np.ndarray(len(data) + 1, f"{byte_order}u8", data + bytes(8), strides=(1,))


def hash_byte_ngrams(data: bytes, length: int) -> np.ndarray:
    """A hash of every substring of `length` bytes, which must be 8 or more. Its high bits are the well-mixed ones."""
    count = max(len(data) - length + 1, 0)
    loaded = sliding_uint64(data) * GOLDEN_RATIO_64
    loaded ^= loaded >> 29
    hashes = np.zeros(count, np.uint64)
    for shift in (*range(0, length - 8, 8), length - 8):
        hashes += loaded[shift : shift + count]
        hashes *= GOLDEN_RATIO_64
    return hashes


@dataclass(frozen=True)
class TextBuffer:
    """Byte strings laid end to end: string i is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[bytes]) -> TextBuffer:
        return cls(
            b"".join(strings),
            lengths_to_offsets(np.array([len(string) for string in strings], np.int64)),
        )

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """The bytes of a string or binary column; null is empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if len(column) == 0:
            return cls.of([])
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def iter_text_slices(
    column: pa.Array | pa.ChunkedArray,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Iterator[tuple[slice, TextBuffer]]:
    """A column in runs of whole texts, so that working memory follows `max_bytes` or the longest single text."""
    offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
    first = 0
    while first < len(column):
        fitting = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        rows = slice(first, min(max(fitting, first + 1), first + max_rows))
        yield rows, TextBuffer.from_arrow(column[rows])
        first = rows.stop
