"""Approximate matching of short items in long texts, using locality-sensitive hashing (LSH) for edit distance.

The CGK embedding of Chakraborty, Goldenberg and Koucky ("Streaming algorithms for embedding and computing edit distance
in the low distance regime", 2016) is a random walk that emits each byte a random number of times. Two walks quickly
resynchronize after an edit, so a small edit distance becomes a small Hamming distance, and a few sampled coordinates
form a hash key (Zhang and Zhang, "EmbedJoin", 2017).

A start that is misaligned by k bytes costs as much as k edits, so windows are anchored at seed matches instead of
sliding over the text. A seed is the first few bytes of an indexed window. An item that allows k edits has k + 2
non-overlapping seeds spread over its length, so any match within the limit keeps two intact and an isolated seed hit
is a false positive. Windows extend forwards from their seed, or backwards if they would overrun the end of the item.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from linepulse.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBuffer,
    sliding_uint64,
    find_matching_indices,
    hash_byte_ngrams,
    mix64,
    parent_indices,
    concat_ranges,
)

# Seeds are shorter only when an item can't fit enough seeds of this length.
SEED_BYTES = 9
MIN_ITEM_BYTES = 16
# Each item uses the largest window size that fits on at least one side of any seed.
WINDOW_SIZES = np.array([8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256])
TABLES_PER_WALK = 8
# Eight sampled bytes are packed into one 64-bit key.
SAMPLED_COORDINATES = 8
_FILTER_BITS = 22
_WALK_BATCH_SIZE = 1 << 14
# Seeds indexed more often than this skip the two-hit filter, since finding a second hit would use too much memory.
_HIGH_FREQUENCY_THRESHOLD = 8


def count_seeds(lengths: np.ndarray | int, max_edit_rate: float) -> np.ndarray:
    """Return the number of seeds per item: its maximum edit count plus two, capped at its length."""
    return np.minimum(np.int64(max_edit_rate * lengths) + 2, lengths)


def _hash_seeds(data: bytes, width: int) -> np.ndarray:
    """Hash byte n-grams like `hash_byte_ngrams`, but also support widths below 8."""
    if width >= 8:
        return hash_byte_ngrams(data, width)
    return (
        sliding_uint64(data)[: max(len(data) - width + 1, 0)] & (1 << 8 * width) - 1
    ) * GOLDEN_RATIO_64


def embed(windows: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Compute the CGK embeddings of `windows`, returning the emitted bytes indexed by (step, walk, window).

    `moves[step, walk, byte]` is 1 if the walk advances after emitting that byte. It never advances on padding (byte 0).
    """
    num_windows, size = windows.shape
    padded = np.pad(windows, ((0, 0), (0, 1))).ravel()
    steps, walks, _ = moves.shape
    positions = np.tile(np.arange(num_windows) * (size + 1), (walks, 1))
    walk_offsets = np.arange(walks)[:, None] * 256
    embeddings = np.empty((steps, walks, num_windows), np.uint8)
    for step in range(steps):
        embeddings[step] = padded.take(positions)
        positions += moves[step].take(walk_offsets + embeddings[step])
    return embeddings


class WindowHasher:
    """LSH for fixed-size windows, using `walks` CGK embeddings and several coordinate samples from each."""

    def __init__(self, size: int, walks: int):
        rng = np.random.default_rng(size)
        # A walk takes two steps per byte on average.
        steps = 2 * size
        self.size = size
        self.moves = rng.integers(0, 2, (steps, walks, 256), np.uint8)
        self.moves[:, :, 0] = 0
        # Sample one coordinate per stratum, more densely near the start, where fewer edits have accumulated.
        strata = (
            np.arange(SAMPLED_COORDINATES)
            + rng.random((walks, TABLES_PER_WALK, SAMPLED_COORDINATES))
        ) / SAMPLED_COORDINATES
        min_step = min(2 * SEED_BYTES, steps // 4)
        self.samples = (min_step * (steps / min_step) ** strata).astype(np.intp)
        self.salts = rng.integers(0, 1 << 63, (walks, TABLES_PER_WALK), np.uint64)

    def keys(
        self, data: bytes, starts: np.ndarray, direction: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (window indices, LSH keys) for the windows at `starts`, one key per hash table.

        Windows are read forwards if `direction` is 1, and backwards if it is -1.
        """
        walks = len(self.salts)
        byte_offsets = direction * np.arange(self.size)
        batch_size = max(_WALK_BATCH_SIZE // walks, 1)
        for batch_start in range(0, len(starts), batch_size):
            windows = np.frombuffer(data, np.uint8)[
                starts[batch_start : batch_start + batch_size, None] + byte_offsets
            ]
            sampled = embed(windows, self.moves)[
                self.samples, np.arange(walks)[:, None, None]
            ]
            packed = np.ascontiguousarray(np.moveaxis(sampled, -1, 0)).view(np.uint64)[
                ..., 0
            ]
            yield np.repeat(
                batch_start + np.arange(len(windows)), self.salts.size
            ), mix64(packed + self.salts).ravel()


class _SeedIndex:
    """Index of the `width`-byte seeds at offsets `starts` in `items`. Item i allows up to `max_edits[i]` edits."""

    def __init__(
        self, items: TextBuffer, starts: np.ndarray, width: int, max_edits: np.ndarray
    ):
        hashes = _hash_seeds(items.data, width)[starts]
        order = np.argsort(hashes)
        self.width = width
        self.allowed = max_edits
        self.hashes = hashes[order]
        self.item = items.row_of(starts[order])
        self.shifts = starts[order] - items.offsets[self.item]
        self.may_open = np.zeros(1 << _FILTER_BITS, bool)
        self.may_open[hashes >> 64 - _FILTER_BITS] = True

    def find(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and hashes of seed hits that align with another hit of the same item or are high-frequency."""
        hashes = _hash_seeds(data, self.width)
        starts = np.flatnonzero(
            self.may_open.take((hashes >> 64 - _FILTER_BITS).view(np.int64))
        )
        hashes = hashes[starts]
        is_anchor = (
            np.searchsorted(self.hashes, hashes, "right")
            - np.searchsorted(self.hashes, hashes)
            > _HIGH_FREQUENCY_THRESHOLD
        )
        low_freq_idx = np.flatnonzero(~is_anchor)
        query_idx, match_idx = find_matching_indices(hashes[low_freq_idx], self.hashes)
        item_idx = self.item[match_idx]
        alignment_keys = (
            (item_idx << 34) + starts[low_freq_idx[query_idx]] - self.shifts[match_idx]
        )
        order = np.argsort(alignment_keys)
        pair_idx = np.flatnonzero(
            np.diff(alignment_keys[order]) <= self.allowed[item_idx[order[1:]]]
        )
        is_anchor[low_freq_idx[query_idx[order[np.append(pair_idx, pair_idx + 1)]]]] = (
            True
        )
        return starts[is_anchor], hashes[is_anchor]


class _WindowIndex:
    """LSH tables for all indexed windows with the same size, direction and seed width."""

    def __init__(
        self,
        data: bytes,
        starts: np.ndarray,
        width: int,
        direction: int,
        hasher: WindowHasher,
    ):
        self.width = width
        self.direction = direction
        self.hasher = hasher
        self.openings = np.unique(_hash_seeds(data, width)[starts])
        window_idx, keys = map(
            np.concatenate, zip(*self._keys_at(data, starts), strict=True)
        )
        order = np.argsort(keys)
        self.keys = keys[order]
        self.starts = starts[window_idx[order]].astype(np.uint32)

    def collisions(
        self, data: bytes, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (seed offsets in `data`, indexed seed offsets) for windows that collide in any hash table."""
        for window_idx, keys in self._keys_at(data, starts):
            order = np.argsort(keys)
            query_idx, match_idx = find_matching_indices(keys[order], self.keys)
            pairs = np.unique(
                starts[window_idx[order[query_idx]]] << 32 | self.starts[match_idx]
            )
            yield pairs >> 32, pairs & 0xFFFFFFFF

    def _keys_at(
        self, data: bytes, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Hash the windows anchored at the given seed offsets. A backward window starts at its seed's last byte."""
        return self.hasher.keys(
            data,
            starts if self.direction > 0 else starts + self.width - 1,
            self.direction,
        )


class CgkIndex:
    """LSH index of `items`, which must have at least `MIN_ITEM_BYTES` bytes and no NULs. More `walks` improve recall.

    Every match within `max_edit_rate` has an aligned window anchored at a seed, regardless of where the edits are.
    """

    def __init__(self, items: Sequence[bytes], walks: int, max_edit_rate: float):
        self.items = TextBuffer.of(items)
        seed_counts = count_seeds(self.items.lengths, max_edit_rate)
        item_idx = parent_indices(seed_counts)
        lengths = self.items.lengths[item_idx]
        widths = np.minimum(lengths // seed_counts[item_idx], SEED_BYTES)
        seed_offsets = (
            concat_ranges(0, seed_counts)
            * (lengths - widths)
            // np.maximum(seed_counts[item_idx] - 1, 1)
        )
        sizes = WINDOW_SIZES[
            np.searchsorted(WINDOW_SIZES, (lengths + widths) // 2, "right") - 1
        ]
        window_configs = np.column_stack(
            [widths, np.where(seed_offsets + sizes <= lengths, 1, -1), sizes]
        )
        starts = self.items.offsets[item_idx] + seed_offsets
        hashers = {
            size: WindowHasher(size, walks) for size in np.unique(sizes).tolist()
        }
        self._classes = []
        for width, direction, size in np.unique(window_configs, axis=0).tolist():
            group_starts = starts[
                (window_configs == (width, direction, size)).all(axis=1)
            ]
            self._classes.append(
                _WindowIndex(
                    self.items.data, group_starts, width, direction, hashers[size]
                )
            )
        max_edits = np.int64(max_edit_rate * self.items.lengths)
        self._openings = [
            _SeedIndex(self.items, starts[widths == width], width, max_edits)
            for width in np.unique(widths).tolist()
        ]

    def candidates(self, texts: TextBuffer) -> np.ndarray:
        """Return sorted, distinct candidate matches as (text index, item index, estimated start offset in the text)."""
        # Backward windows that pass the first byte wrap around into the same padding via negative indexing.
        padded = texts.data + bytes(int(WINDOW_SIZES[-1]))
        candidate_batches = [np.zeros((0, 3), np.int64)]
        for window_index, seed_starts in self._opened(texts.data):
            for text_pos, item_pos in window_index.collisions(padded, seed_starts):
                text_idx = texts.row_of(text_pos)
                item_idx = self.items.row_of(item_pos)
                match_starts = (
                    text_pos
                    - texts.offsets[text_idx]
                    - (item_pos - self.items.offsets[item_idx])
                )
                candidate_batches.append(
                    np.column_stack([text_idx, item_idx, match_starts])
                )
        return np.unique(np.concatenate(candidate_batches), axis=0)

    def _opened(self, data: bytes) -> Iterator[tuple[_WindowIndex, np.ndarray]]:
        """Yield each `_WindowIndex` with the offsets of its seed hits in `data`."""
        for seed_index in self._openings:
            starts, hashes = seed_index.find(data)
            for window_index in self._classes:
                if window_index.width == seed_index.width:
                    yield window_index, starts[np.isin(hashes, window_index.openings)]


def substring_edit_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum Levenshtein distance between `pattern` and any substring of `text`.

    Uses the bit-vector algorithm of Myers (1999), storing each column's delta vectors as Python integers.
    """
    if pattern in text:
        return 0
    match_masks = [0] * 256
    for position, byte in enumerate(pattern):
        match_masks[byte] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    v_pos, v_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for byte in text:
        match_or_neg = match_masks[byte] | v_neg
        diag_zero = ((match_or_neg & v_pos) + v_pos ^ v_pos) | match_or_neg
        h_pos = v_neg | full_mask & ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        if h_pos & high_bit:
            distance += 1
        elif h_neg & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        v_pos = full_mask & (h_neg << 1 | ~(diag_zero | h_pos << 1))
        v_neg = full_mask & diag_zero & h_pos << 1
    return min_distance
