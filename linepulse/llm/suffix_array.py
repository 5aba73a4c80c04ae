"""Find the maximal repeats in a shard of strings using an enhanced suffix array.

Suffix array intervals whose suffixes share a prefix form a tree, which is traversed bottom-up in a single stack-based
scan of the longest common prefix (LCP) array (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced
suffix arrays", 2004). An interval's prefix is right-maximal: it can't be extended to the right in all its occurrences.
If it is also left-diverse (the preceding bytes differ), it is a maximal repeat and the interval lists every occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from linepulse.llm.arrays import (
    TextBuffer,
    sliding_uint64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# Suffixes are compared seven bytes at a time. The eighth byte of a sort key stores how many of the seven are valid.
_STEP_BYTES = 7
_HIGH_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * count) for count in range(_STEP_BYTES + 1)], np.uint64
)
_BYTE_LIMITS = np.array(
    [1 << 8 * count for count in range(1, _STEP_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class SuffixArray:
    """Suffix i starts at `offset[i]` in string `string[i]` and shares a prefix of `lcp[i]` bytes with suffix i - 1."""

    string: np.ndarray
    offset: np.ndarray
    lcp: np.ndarray

    @classmethod
    def of(cls, strings: TextBuffer, min_length: int) -> SuffixArray:
        """Sort suffixes of at least `min_length` bytes by progressively longer prefixes, re-sorting only ties."""
        counts = np.maximum(strings.lengths - min_length + 1, 0)
        string_ids = parent_indices(counts)
        starts = concat_ranges(strings.offsets[:-1], counts)
        lengths = strings.offsets[string_ids + 1] - starts
        windows = sliding_uint64(strings.data, ">")
        order = np.arange(len(starts))
        lcp = np.zeros(len(starts), np.int64)
        active = np.arange(len(starts))
        groups = np.zeros(len(starts), np.uint32)
        depth = 0
        while len(active):
            suffixes = order[active]
            valid_bytes = np.minimum(lengths[suffixes] - depth, _STEP_BYTES)
            keys = windows[starts[suffixes] + depth] & _HIGH_BYTE_MASKS[
                valid_bytes
            ] | valid_bytes.view(np.uint64)
            sort_idx = np.argsort(keys)
            sort_idx = sort_idx[np.argsort(groups[sort_idx], kind="stable")]
            order[active], keys, valid_bytes = (
                suffixes[sort_idx],
                keys[sort_idx],
                valid_bytes[sort_idx],
            )
            equal_bytes = _STEP_BYTES - np.searchsorted(
                _BYTE_LIMITS, keys[1:] ^ keys[:-1], "right"
            )
            key_lcp = np.minimum(equal_bytes, valid_bytes[:-1])
            same_group = groups[1:] == groups[:-1]
            lcp[active[1:][same_group]] = depth + key_lcp[same_group]
            ties = np.concatenate(
                [[False], same_group & (key_lcp == _STEP_BYTES), [False]]
            )
            is_tied = ties[:-1] | ties[1:]
            active = active[is_tied]
            groups = np.cumsum(~ties[:-1], dtype=np.uint32)[is_tied]
            depth = depth + _STEP_BYTES
        return cls(
            string_ids[order], starts[order] - strings.offsets[string_ids[order]], lcp
        )


def find_lcp_intervals(lcp: np.ndarray, min_length: int) -> np.ndarray:
    """Return (length, start, end) rows, each a maximal range [start, end) of suffixes whose LCP is exactly `length`."""
    depths = np.append(np.where(lcp >= min_length, lcp, 0), 0)
    changes = np.flatnonzero(np.diff(depths, prepend=0))
    intervals, stack = [], [(0, 0)]
    for end, depth in zip(changes.tolist(), depths[changes].tolist(), strict=True):
        start = end - 1
        while depth < stack[-1][0]:
            length, start = stack.pop()
            intervals.append((length, start, end))
        if depth > stack[-1][0]:
            stack.append((depth, start))
    return np.array(intervals, np.int64).reshape(-1, 3)


@dataclass(frozen=True)
class Repeats:
    """Repeat r is `length[r]` bytes long and has `size[r]` occurrences, stored contiguously in `string` and `offset`."""

    length: np.ndarray
    size: np.ndarray
    string: np.ndarray
    offset: np.ndarray


def maximal_repeats(
    strings: TextBuffer, frequencies: np.ndarray, min_length: int
) -> Repeats:
    """Find the maximal repeats of at least `min_length` bytes, where distinct string i occurs `frequencies[i]` times.

    String boundaries act as unique sentinels, so a string that occurs more than once is itself a repeat.
    """
    suffixes = SuffixArray.of(strings, min_length)
    at_start = suffixes.offset == 0
    string_len = strings.lengths[suffixes.string]
    max_lcp = np.maximum(suffixes.lcp, np.append(suffixes.lcp[1:], 0))
    leaves = np.flatnonzero(
        at_start & (frequencies[suffixes.string] > 1) & (string_len > max_lcp)
    )
    intervals = [
        find_lcp_intervals(suffixes.lcp, min_length),
        np.column_stack([string_len[leaves], leaves, leaves + 1]),
    ]
    lengths, starts, ends = np.concatenate(intervals).T
    prev_bytes = np.frombuffer(strings.data, np.uint8)[
        strings.offsets[suffixes.string] + suffixes.offset - 1
    ]
    cum_at_start = lengths_to_offsets(at_start)
    cum_changes = lengths_to_offsets(prev_bytes[1:] != prev_bytes[:-1])
    is_left_diverse = (cum_at_start[ends] > cum_at_start[starts]) | (
        cum_changes[ends - 1] > cum_changes[starts]
    )
    sizes = (ends - starts)[is_left_diverse]
    occurrences = concat_ranges(starts[is_left_diverse], sizes)
    return Repeats(
        lengths[is_left_diverse],
        sizes,
        suffixes.string[occurrences],
        suffixes.offset[occurrences],
    )
