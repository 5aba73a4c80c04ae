"""Numerical routines for a hashed maximum-entropy language model with a hierarchical softmax.

A word's probability is P(class) * P(word | class) (Goodman, "Classes for Fast Maximum Entropy Training", 2001). Classes
are nested by frequency in a Huffman tree, so each softmax has only `BRANCHING_FACTOR` outcomes and frequent words have
short paths. Each (context feature, class) pair is hashed to a row of weights (Mikolov et al., "Strategies for Training
Large Scale Neural Network Language Models", 2011). The weights are added to unigram log probabilities, so zero weights
reproduce the unigram model exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from linepulse.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

BRANCHING_FACTOR = 8
# Lookback distances for each feature: bigram, trigram and skip-bigram.
FEATURES = ((1,), (1, 2), (2,))
# A row's step size is LEARNING_RATE / (examples seen + its feature's damping term).
LEARNING_RATE = 5.0
LEARNING_RATE_DAMPING = (20.0, 400.0, 40.0)
BATCH_TOKENS = 2048
_CACHED_HASHES = 1 << 13
# A float32 counter saturates here: adding one no longer changes it.
_MAX_COUNT = 1 << 24
_ONES = np.ones(BRANCHING_FACTOR, np.float32)
_ROW_DTYPE = np.dtype((np.void, _ONES.nbytes))


@dataclass(frozen=True)
class WordClasses:
    """The class tree of the hierarchical softmax.

    The path for word w is `paths[offsets[w]:offsets[w + 1]]`. Each edge is encoded as class * BRANCHING_FACTOR + branch.
    """

    offsets: np.ndarray
    paths: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def by_frequency(cls, counts: np.ndarray) -> WordClasses:
        """Build the tree by repeatedly merging the least frequent nodes. Requires two or more `counts`, all nonzero."""
        parent_edges, child_counts = _build_huffman_tree(counts)
        depths = np.zeros(len(counts), np.int32)
        for words, _ in _iter_tree_levels(parent_edges, len(counts)):
            depths[words] += 1
        offsets = lengths_to_offsets(depths)
        paths = np.empty(offsets[-1], np.int32)
        for level, (words, edges) in enumerate(
            _iter_tree_levels(parent_edges, len(counts))
        ):
            paths[offsets[words] + level] = edges
        with np.errstate(divide="ignore"):
            log_priors = np.log(
                child_counts / child_counts.sum(axis=1, keepdims=True)
            ).astype(np.float32)
        return cls(offsets, paths, log_priors)


def _build_huffman_tree(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent edge of each node (words first, then classes) and the counts of each class's children.

    An edge is encoded as parent class * BRANCHING_FACTOR + branch. The root's parent edge is -1.
    """
    child_counts = np.zeros(
        ((len(counts) - 2) // (BRANCHING_FACTOR - 1) + 1, BRANCHING_FACTOR)
    )
    parent_edges = np.full(len(counts) + len(child_counts), -1, np.int32)
    # Classes are created in ascending count order, so the least frequent nodes are at the heads of two sorted queues.
    order = np.argsort(counts, kind="stable")
    word_queue = memoryview(np.append(counts[order], np.inf))
    class_queue = memoryview(np.full(len(child_counts), np.inf))
    next_word = next_class = 0
    for class_id, branch_counts in enumerate(child_counts):
        total = 0
        for branch in range(
            BRANCHING_FACTOR
            if class_id
            else (len(counts) - 2) % (BRANCHING_FACTOR - 1) + 2
        ):
            if word_queue[next_word] <= class_queue[next_class]:
                count = word_queue[next_word]
                child = order[next_word]
                next_word = next_word + 1
            else:
                count = class_queue[next_class]
                child = len(counts) + next_class
                next_class = next_class + 1
            branch_counts[branch], parent_edges[child] = (
                count,
                class_id * BRANCHING_FACTOR + branch,
            )
            total += count
        class_queue[class_id] = total
    return parent_edges, child_counts


def _iter_tree_levels(
    parent_edges: np.ndarray, count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk from the `count` leaves to the root, yielding the remaining words and their current edges at each level."""
    words = np.arange(count, dtype=np.int32)
    edges = parent_edges[:count]
    while len(words):
        yield words, edges
        next_edges = parent_edges[count + edges // BRANCHING_FACTOR]
        words = words[next_edges >= 0]
        edges = next_edges[next_edges >= 0]


def hash_contexts(word_hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return context hashes of shape (features, tokens), given concatenated `word_hashes` and per-text `lengths`."""
    starts = lengths_to_offsets(lengths)[:-1]
    lagged_hashes = {}
    for distance in set().union(*FEATURES):
        lagged_hashes[distance] = np.roll(word_hashes, distance).astype(
            np.uint64, copy=False
        )
        lagged_hashes[distance] += 2
        lagged_hashes[distance][
            concat_ranges(starts, np.minimum(lengths, distance))
        ] = 1
    hashes = np.zeros((len(FEATURES), len(word_hashes)), np.uint64)
    for start in range(0, len(word_hashes), _CACHED_HASHES):
        chunk = slice(start, start + _CACHED_HASHES)
        for feature_hashes, distances in zip(hashes[:, chunk], FEATURES, strict=True):
            for distance in distances:
                feature_hashes[:] = mix64(
                    feature_hashes + lagged_hashes[distance][chunk]
                )
    return hashes


def _argsort_by_word_and_context(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Return indices that sort tokens by word, then by the leading bits of their bigram and trigram context hashes."""
    # Pack each token's position into the low bits of its key, since sorting values is much faster than `argsort`.
    position_bits = len(words).bit_length()
    keys = np.arange(len(words), dtype=np.uint64)
    for start in range(0, len(words), _CACHED_HASHES):
        chunk = slice(start, start + _CACHED_HASHES)
        prefixes = (
            words[chunk].astype(np.uint64) << 44
            | contexts[0, chunk] >> 52 << 32
            | contexts[1, chunk] >> 32
        )
        keys[chunk] |= prefixes >> position_bits << position_bits
    keys.sort()
    keys &= (1 << position_bits) - 1
    return keys.view(np.int64)


def _add_at(target: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    """Apply `np.add.at` to float32 arrays. Its fast path needs the identical dtype object, which unpickled arrays lack."""
    np.add.at(target.view(np.float32), indices, values.view(np.float32))


def _add_rows_at(target: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add whole rows, like `_add_at`. Viewing them as complex64 adds two adjacent columns per operation."""
    flat_indices = np.empty((len(rows), BRANCHING_FACTOR // 2), np.int64)
    row_offsets = rows * (BRANCHING_FACTOR // 2)
    for column_offset, column in enumerate(flat_indices.T):
        np.add(row_offsets, column_offset, out=column)
    np.add.at(
        target.view(np.complex64).ravel(),
        flat_indices.ravel(),
        values.view(np.complex64).ravel(),
    )


def _move_rows(
    target: np.ndarray,
    rows: np.ndarray,
    copy: np.ndarray,
    deltas: np.ndarray,
    duplicate_idx: np.ndarray,
) -> None:
    """Add `deltas` to `target[rows]`, given a `copy` of those rows and the positions of all duplicates in `rows`.

    Only duplicates need `np.add.at`. Other rows are written directly, which is several times faster. Overwrites `deltas`.
    """
    duplicate_deltas = deltas.take(duplicate_idx, axis=0)
    deltas.view(_ROW_DTYPE).put(duplicate_idx, np.zeros(1, _ROW_DTYPE))
    deltas += copy
    target.view(_ROW_DTYPE).put(rows, deltas.view(_ROW_DTYPE))
    _add_rows_at(target, rows.take(duplicate_idx), duplicate_deltas)


def _scale_rows(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each row of `values` by its factor. Avoids NumPy broadcasting, which is slow for such short rows."""
    scaled = factors.repeat(BRANCHING_FACTOR).reshape(values.shape)
    scaled *= values
    return scaled


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy model. `weights` stacks one table of 2 ** `bits` rows per feature, with a column per branch."""

    classes: WordClasses
    bits: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, classes: WordClasses, bits: int, kind: type[np.floating] = np.float32
    ) -> MaxEnt:
        """Create a model with zero weights of dtype `kind`. Only float32 weights support `learn`."""
        return cls(
            classes, bits, np.zeros((len(FEATURES) << bits, BRANCHING_FACTOR), kind)
        )

    def log_probabilities(self, words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each word given its context."""
        # Sort for cache locality: identical words share their classes and many weight rows.
        result = np.empty(len(words))
        order = _argsort_by_word_and_context(words, contexts)
        words = words.take(order)
        contexts = contexts.take(order, axis=1)
        for start in range(0, len(words), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            is_run_start = np.arange(len(order[batch])) == 0
            for values in (words[batch], *contexts[:, batch]):
                is_run_start[1:] |= values[1:] != values[:-1]
            run_starts = start + np.flatnonzero(is_run_start)
            token_idx, rows, logits, target_idx = self._decisions(
                words.take(run_starts), contexts.take(run_starts, axis=1)
            )
            for feature_rows in rows:
                logits += self.weights.take(feature_rows, axis=0)
            exp_logits = np.exp(logits, out=logits)
            log_probs = np.bincount(
                token_idx, np.log(exp_logits.take(target_idx) / (exp_logits @ _ONES))
            )
            result[order[batch]] = log_probs.take(is_run_start.cumsum() - 1)
        return result

    def learn(self, words: np.ndarray, contexts: np.ndarray, seen: np.ndarray) -> None:
        """Run one pass of gradient descent in place. `seen` tracks per-row example counts, which decay the step size."""
        order = np.random.default_rng(len(words)).permutation(len(words))
        for start in range(0, len(words), BATCH_TOKENS):
            batch = order[start : start + BATCH_TOKENS]
            _, rows, logits, target_idx = self._decisions(
                words.take(batch), contexts.take(batch, axis=1)
            )
            batch_weights = self.weights.take(rows, axis=0)
            for weights in batch_weights:
                logits += weights
            exp_logits = np.exp(logits, out=logits)
            neg_gradient = _scale_rows(exp_logits, -1 / (exp_logits @ _ONES))
            ones = np.ones(len(target_idx), np.float32)
            neg_gradient.ravel()[target_idx] += 1
            for feature_rows, weights, damping in zip(
                rows, batch_weights, LEARNING_RATE_DAMPING, strict=True
            ):
                counts_before = seen.take(feature_rows)
                _add_at(seen, feature_rows, ones)
                counts_after = seen.take(feature_rows)
                duplicate_idx = np.flatnonzero(
                    (counts_after != counts_before + 1) | (counts_after >= _MAX_COUNT)
                )
                deltas = _scale_rows(
                    neg_gradient, LEARNING_RATE / (counts_after + damping)
                )
                _move_rows(self.weights, feature_rows, weights, deltas, duplicate_idx)

    def _decisions(
        self, words: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the token index, weight rows, log priors and flat target index of each softmax on the words' paths."""
        starts = self.classes.offsets.take(words)
        depths = self.classes.offsets.take(words + 1) - starts
        token_idx = parent_indices(depths)
        edges = self.classes.paths.take(
            (starts - lengths_to_offsets(depths)[:-1]).take(token_idx)
            + np.arange(len(token_idx))
        )
        class_ids = (edges // BRANCHING_FACTOR).astype(np.int64)
        hashes = contexts.take(token_idx, axis=1)
        hashes += class_ids.view(np.uint64) * GOLDEN_RATIO_64
        hashes >>= 64 - self.bits
        rows = hashes.view(np.int64)
        rows += np.arange(len(FEATURES))[:, None] << self.bits
        logits = self.classes.log_shares.take(class_ids, axis=0)
        return (
            token_idx,
            rows,
            logits,
            np.arange(0, logits.size, BRANCHING_FACTOR)
            + (edges & BRANCHING_FACTOR - 1),
        )
