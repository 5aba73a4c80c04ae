"""Split a batch of texts into words and hash their n-grams."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linepulse.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBuffer,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)

# A word is a run of bytes of the same class, excluding class 0 (ASCII whitespace).
_SPACES = string.whitespace.encode()
_PUNCTUATION = string.punctuation.encode()
WHITESPACE_SPLIT_TABLE = bytes(byte not in _SPACES for byte in range(256))
PUNCTUATION_SPLIT_TABLE = bytes(
    2 if byte in _PUNCTUATION else byte not in _SPACES for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, in order, with ASCII letters lowercased. Text i has `counts[i]` words."""

    stretches: TextBuffer
    is_word: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: TextBuffer, split_table: bytes = WHITESPACE_SPLIT_TABLE
    ) -> Words:
        byte_classes = np.frombuffer(texts.data.translate(split_table), np.uint8)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = byte_classes[boundaries[:-1]] != 0
        counts = np.diff(
            lengths_to_offsets(is_word)[np.searchsorted(boundaries, texts.offsets)]
        )
        return cls(TextBuffer(texts.data.lower(), boundaries), is_word, counts)

    def to_arrow(self) -> pa.LargeBinaryArray:
        return self.stretches.to_arrow().filter(self.is_word)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.counts)

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """The start offset and byte length of each word."""
        word_idx = np.flatnonzero(self.is_word)
        starts = self.stretches.offsets[word_idx]
        return starts, self.stretches.offsets[word_idx + 1] - starts

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed by summing the hashes of all its eight-byte blocks."""
        starts, lengths = self.spans
        windows = sliding_uint64(self.stretches.data)

        def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            blocks = windows[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            return mix64(blocks + bytes_left.astype(np.uint64) * GOLDEN_RATIO_64)

        hashes = hash_blocks(starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        num_extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, num_extra_blocks)
        block_offsets = 8 * concat_ranges(1, num_extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
            ),
        )
        return hashes

    def grams(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each n-gram. Word `offsets` (0, 1) give bigrams; (0, 2) skip one word."""
        max_offset = offsets[-1]
        count = max(len(self.hashes) - max_offset, 0)
        combined = np.full(count, sum(1 << offset for offset in offsets), np.uint64)
        for offset in offsets:
            combined *= GOLDEN_RATIO_64
            combined += self.hashes[offset : offset + count]
        same_text = self.rows[:count] == self.rows[max_offset : max_offset + count]
        return self.rows[:count][same_text], mix64(combined[same_text])

    def stems(self, sizes: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each prefix size (up to 8 bytes), yield the text index and prefix hash of every word at least that long."""
        starts, lengths = self.spans
        prefixes = sliding_uint64(self.stretches.data)[starts]
        for size in sizes:
            word_idx = np.flatnonzero(lengths >= size)
            yield self.rows[word_idx], mix64(prefixes[word_idx] & _LOW_BYTE_MASKS[size])


@dataclass(frozen=True)
class WordIndex:
    """A hash index over a fixed vocabulary. Arrow's `index_in` would rehash the whole vocabulary for every batch.

    Uses separate chaining on the low hash bits: `heads` holds the first entry of each bucket, `following` holds the
    next pointers, and the sentinel `len(words)` ends a chain.
    """

    words: pa.Array
    hashes: np.ndarray
    heads: np.ndarray
    following: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> WordIndex:
        """Index distinct words, already normalized as in `Words`. Earlier words are found faster; empty ones never match."""
        tokenized = Words.of(TextBuffer.from_arrow(words))
        hashes = np.zeros(len(words) + 1, np.uint64)
        hashes[tokenized.rows] = tokenized.hashes
        heads = np.full(2 << len(words).bit_length(), len(words), np.int32)
        next_idx = np.full(len(words) + 1, len(words), np.int32)
        buckets = tokenized.hashes.view(np.int64) & len(heads) - 1
        buckets, word_idx = np.divmod(
            np.sort(buckets * len(hashes) + tokenized.rows), len(hashes)
        )
        bucket_starts = find_runs(buckets)[0]
        collision_idx = np.flatnonzero(buckets[1:] == buckets[:-1])
        heads[buckets[bucket_starts]] = word_idx[bucket_starts]
        next_idx[word_idx[collision_idx]] = word_idx[collision_idx + 1]
        return cls(words, hashes, heads, next_idx)

    def find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of each word, given its hash, or the vocabulary size if it isn't found."""
        not_found = len(self.words)
        indices = self.heads.take(hashes.view(np.int64) & len(self.heads) - 1)
        pending = np.flatnonzero(self.hashes.take(indices) != hashes)
        while len(pending):
            indices[pending] = candidates = self.following.take(indices.take(pending))
            pending = pending[
                (candidates != not_found)
                & (self.hashes.take(candidates) != hashes.take(pending))
            ]
        # Hashes can collide, so verify each match by comparing bytes.
        is_mismatch = pc.not_equal(
            self.words.take(pa.array(indices, mask=indices == not_found)), words
        )
        if len(collision_idx := pc.indices_nonzero(is_mismatch).to_numpy()):
            indices[collision_idx] = (
                pc.index_in(words.take(collision_idx), self.words)
                .fill_null(not_found)
                .to_numpy()
            )
        return indices
