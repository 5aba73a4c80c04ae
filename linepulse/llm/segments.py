"""Split texts into overlapping, content-defined segments, so identical passages get the same boundaries and keys.

A window's anchor is the minimum hash of its substrings of about half its length (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). It depends only on the window's bytes, and adjacent windows usually share it. A segment is a run of
windows with the same anchor, so each window of a text belongs to exactly one segment, and identical windows always
belong to segments with the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from linepulse.llm.arrays import (
    TextBuffer,
    hash_byte_ngrams,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)

_WINDOW_BATCH_SIZE = 1 << 16
_SEGMENT_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class Segments:
    """Segment i covers `windows[i]` consecutive windows, starting at byte offset `start[i]` in the text buffer."""

    anchor: np.ndarray
    start: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, window: int) -> Segments:
        ngram_size = max(window // 16 * 8, 8)
        ngrams_per_window = window - ngram_size + 1
        parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        chunk_start = 0
        while chunk_start + window <= len(texts.data):
            chunk = texts.data[
                chunk_start : chunk_start + _WINDOW_BATCH_SIZE + 2 * window
            ]
            anchors = _sliding_minimum(
                hash_byte_ngrams(chunk, ngram_size), ngrams_per_window
            )
            start, windows = _find_anchor_runs(texts, chunk_start, anchors, window)
            # The anchor never changes in text that repeats a short pattern, so split long runs.
            segment_counts = -(-windows // ngrams_per_window)
            split_offsets = concat_ranges(0, segment_counts) * ngrams_per_window
            start = np.repeat(start, segment_counts) + split_offsets
            windows = np.minimum(
                np.repeat(windows, segment_counts) - split_offsets, ngrams_per_window
            )
            # Defer the last segment to the next chunk if the chunk boundary may have truncated it.
            next_start = chunk_start + len(anchors)
            if (
                next_start + window <= len(texts.data)
                and len(start)
                and start[-1] + windows[-1] == next_start
            ):
                next_start = int(start[-1])
                start = start[:-1]
                windows = windows[:-1]
            parts.append((mix64(anchors[start - chunk_start]), start, windows))
            chunk_start = next_start
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    def where(self, selection: np.ndarray | slice) -> Segments:
        return Segments(
            self.anchor[selection], self.start[selection], self.windows[selection]
        )

    def content(self, texts: TextBuffer, window: int) -> TextBuffer:
        data = np.frombuffer(texts.data, np.uint8)
        parts = (
            data[concat_ranges(batch.start, batch.windows + window - 1)]
            for batch in self.batches(_SEGMENT_BATCH_SIZE)
        )
        return TextBuffer(
            b"".join(parts), lengths_to_offsets(self.windows + window - 1)
        )

    def single_windows(self, texts: TextBuffer, window: int) -> Segments:
        """Return one segment per window, using the hash of the whole window as its anchor."""
        content = self.content(texts, window)
        hashes = hash_byte_ngrams(content.data, window)[
            concat_ranges(content.offsets[:-1], self.windows)
        ]
        return Segments(
            mix64(hashes),
            concat_ranges(self.start, self.windows),
            np.ones(len(hashes), np.int64),
        )

    def batches(self, size: int) -> Iterator[Segments]:
        return (
            self.where(slice(batch_start, batch_start + size))
            for batch_start in range(0, len(self.start), size)
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_anchor_runs(
    texts: TextBuffer, chunk_start: int, anchors: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal `anchors`, excluding windows that cross a text boundary."""
    lo, hi = np.searchsorted(
        texts.offsets, [chunk_start, chunk_start + len(anchors) + window]
    )
    boundaries = texts.offsets[lo:hi] - chunk_start
    boundaries = np.concatenate([boundaries, boundaries - window + 1])
    is_boundary = np.zeros(len(anchors), bool)
    is_boundary[find_runs(anchors)[0]] = is_boundary[
        boundaries[(boundaries >= 0) & (boundaries < len(anchors))]
    ] = True
    start = chunk_start + np.flatnonzero(is_boundary)
    in_bounds = start + window <= texts.offsets[texts.row_of(start) + 1]
    return (
        start[in_bounds],
        np.diff(start, append=chunk_start + len(anchors))[in_bounds],
    )
