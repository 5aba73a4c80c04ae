"""Word shingles, their SuperMinHash signatures, and band keys for locality-sensitive hashing (LSH)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from linepulse.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBuffer,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from linepulse.llm.words import Words

SIGNATURE_SIZE = 240
# Use the longest bands for which a pair at the similarity threshold shares no band with at most this probability.
MAX_FALSE_NEGATIVE_RATE = 1e-5
_ELEMENT_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in a batch, as sorted 64-bit hashes. Text i has `sizes[i]` shingles."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, width: int) -> ShingleSets:
        """Shingle each text. A text with fewer than `width` words yields one shingle, or none if it has no words."""
        words = Words.of(texts)
        rows, hashes = words.grams(range(width))
        short_rows = np.flatnonzero((words.counts > 0) & (words.counts < width))
        counts = words.counts[short_rows]
        positional_hashes = words.hashes[
            concat_ranges(lengths_to_offsets(words.counts)[short_rows], counts)
        ] + concat_ranges(0, counts).view(np.uint64)
        text_hashes = np.zeros(len(short_rows), np.uint64)
        np.add.at(text_hashes, parent_indices(counts), mix64(positional_hashes))
        insert_idx = np.searchsorted(rows, short_rows)
        rows = np.insert(rows, insert_idx, short_rows)
        hashes = np.insert(hashes, insert_idx, text_hashes)
        for start, end in pairwise(
            np.searchsorted(rows, np.arange(len(texts) + 1)).tolist()
        ):
            hashes[start:end].sort()
        is_new = np.ones(len(rows), bool)
        is_new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        return cls(hashes[is_new], np.bincount(rows[is_new], minlength=len(texts)))

    @cached_property
    def rows(self) -> np.ndarray:
        return parent_indices(self.sizes)

    def fingerprints(self) -> np.ndarray:
        """Return a fingerprint of two 64-bit integers per set. Equal sets have equal fingerprints."""
        sums = np.zeros((2, len(self.sizes)), np.uint64)
        np.add.at(sums[0], self.rows, self.hashes)
        np.add.at(sums[1], self.rows, mix64(self.hashes))
        return sums.T

    def signatures(self, size: int = SIGNATURE_SIZE) -> np.ndarray:
        """Compute one signature row per set, following Ertl, "SuperMinHash" (2017).

        Each shingle permutes the positions with a Fisher-Yates shuffle, and its candidate value for the j-th is rank j
        plus a random fraction. A single shingle is thus unlikely to be the minimum at many positions, which gives lower
        variance than MinHash. A shingle exits early once its rank can no longer lower any value in its set's signature,
        which happens immediately for large sets.
        """
        result = np.full((len(self.sizes), size), np.inf)
        for start in range(0, len(self.hashes), _ELEMENT_BATCH_SIZE):
            batch = slice(start, start + _ELEMENT_BATCH_SIZE)
            rng_state = self.hashes[batch]
            rows = self.rows[batch]
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size)), len(rng_state)
            )
            perm_offsets = np.arange(len(rng_state)) * size
            active_rows = np.unique(rows)
            for rank in range(size):
                rng_state = rng_state + GOLDEN_RATIO_64
                draws = mix64(rng_state)
                swap_idx = (
                    perm_offsets
                    + rank
                    + ((draws & 0xFFFFFF) * (size - rank) >> 24).view(np.int64)
                )
                positions = permutations[swap_idx]
                permutations[swap_idx] = permutations[perm_offsets + rank]
                np.minimum.at(
                    result.ravel(),
                    rows * size + positions,
                    rank + (draws >> 24) / float(1 << 40),
                )
                may_improve = result[active_rows].max(axis=1) >= rank + 1
                if not may_improve.all():
                    active_rows = active_rows[may_improve]
                    if not len(active_rows):
                        break
                    is_active = np.isin(rows, active_rows, kind="table")
                    rng_state = rng_state[is_active]
                    rows = rows[is_active]
                    perm_offsets = perm_offsets[is_active]
        return result


def choose_band_length(threshold: float, size: int = SIGNATURE_SIZE) -> int:
    valid_lengths = (
        length
        for length in range(1, size + 1)
        if (1 - threshold**length) ** (size // length) <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_lengths, default=1)


def compute_band_keys(signatures: np.ndarray, band_length: int) -> np.ndarray:
    """Hash each band of `band_length` signature positions to a key, salted so that different bands get different keys."""
    num_bands = signatures.shape[1] // band_length
    salted = (
        signatures[:, : num_bands * band_length].view(np.uint64)
        + np.arange(num_bands * band_length, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return (
        mix64(salted)
        .reshape(len(signatures), num_bands, band_length)
        .sum(axis=2)
        .view(np.int64)
    )
