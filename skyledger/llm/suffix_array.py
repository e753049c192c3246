"""Find maximal repeats in a set of strings using the LCP intervals of an enhanced suffix array.

Suffixes that share a prefix are adjacent in the suffix array, and these intervals nest to form a
tree. Each interval is a right-maximal repeat. It is maximal if it is also left-diverse, that is,
if its suffixes are not all preceded by the same byte. A single stack-based scan traverses the tree
bottom-up (Abouelhoda, Kurtz and Ohlebusch, 2004).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from skyledger.llm.segments import substring_hashes

# Sentinel for the preceding byte: either the preceding bytes differ, or a string starts here.
_LEFT_DIVERSE = -1


@dataclass(frozen=True)
class Repeats:
    """Maximal repeats, stored as suffix array intervals.

    Repeat ``r`` has length ``lengths[r]`` and occurs at ``suffixes[firsts[r]:ends[r]]``. Nested
    intervals come before the intervals that enclose them.
    """

    suffixes: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the repeat index and start position of every occurrence."""
        sizes = self.ends - self.firsts
        return (
            parent_indices(sizes_to_offsets(sizes)),
            self.suffixes[concat_ranges(self.firsts, sizes)],
        )

    def covered(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping occurrences and return the start and length of each merged span."""
        max_lengths = np.zeros(len(self.suffixes), np.int64)
        outermost_first = np.transpose([self.firsts, self.ends, self.lengths])[::-1]
        for start, end, length in outermost_first.tolist():
            max_lengths[start:end] = length
        order = np.flatnonzero(max_lengths)
        order = order[np.argsort(self.suffixes[order])]
        starts = self.suffixes[order]
        max_ends = np.maximum.accumulate(starts + max_lengths[order])
        is_span_start = starts >= np.append(0, max_ends)[:-1]
        return (
            starts[is_span_start],
            max_ends[np.roll(is_span_start, -1)] - starts[is_span_start],
        )


def find_maximal_repeats(
    data: np.ndarray, offsets: np.ndarray, is_duplicated: np.ndarray, min_length: int
) -> Repeats:
    """Find the maximal repeats of at least ``min_length`` bytes.

    Every input string must be at least that long. A string flagged in ``is_duplicated`` represents
    two or more identical strings, so its start position is listed twice.
    """
    counts = np.diff(offsets) - min_length + 1
    starts = np.concatenate(
        [concat_ranges(offsets[:-1], counts), offsets[:-1][is_duplicated]]
    )
    preceding = np.roll(data, 1).astype(np.int16)
    preceding[offsets[:-1]] = _LEFT_DIVERSE
    starts = _filter_candidate_suffixes(
        starts, substring_hashes(data, min_length), preceding
    )
    ends = offsets[np.searchsorted(offsets, starts, "right")]
    raw = data.tobytes()
    suffix_bytes = (
        raw[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    )
    order = pc.sort_indices(pa.array(suffix_bytes, pa.large_binary())).to_numpy()
    suffixes = starts[order]
    lcp = _build_lcp_array(raw, suffixes, ends[order] - suffixes)
    intervals = _iter_left_diverse_intervals(
        np.where(lcp >= min_length, lcp, 0), preceding[suffixes]
    )
    return Repeats(suffixes, *np.array(list(intervals), np.int64).reshape(-1, 3).T)


def _filter_candidate_suffixes(
    starts: np.ndarray, hashes: np.ndarray, preceding: np.ndarray
) -> np.ndarray:
    """Drop suffixes whose prefix is unique or is always preceded by the same byte.

    These cannot start a maximal repeat. Hash collisions only cause extra suffixes to be kept.
    """
    position_bits = len(preceding).bit_length()
    keys = hashes[starts] >> position_bits << position_bits | starts.astype(np.uint64)
    keys.sort()
    starts = (keys & ((1 << position_bits) - 1)).astype(np.int64)
    is_group_start = run_start_mask(keys >> position_bits)
    left_bytes = preceding[starts]
    group_ids = np.cumsum(is_group_start)
    is_left_diverse = np.zeros(len(starts) + 1, bool)
    is_left_diverse[
        group_ids[
            ~is_group_start
            & (run_start_mask(left_bytes) | (left_bytes == _LEFT_DIVERSE))
        ]
    ] = True
    return starts[is_left_diverse[group_ids]]


def _build_lcp_array(raw: bytes, suffixes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute each suffix's common prefix length with the next, comparing eight bytes at a time."""
    words = np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=1).copy()
    max_lcp = np.minimum(sizes, np.append(sizes[1:], 0))
    lcp = max_lcp.copy()
    active = np.flatnonzero(max_lcp)
    depth = 0
    while len(active):
        diff_bits = (
            words[depth:][suffixes[active]] ^ words[depth:][suffixes[active + 1]]
        )
        is_mismatch = diff_bits != 0
        lowest_bit = diff_bits[is_mismatch] & -diff_bits[is_mismatch]
        lcp[active[is_mismatch]] = (
            np.bitwise_count(lowest_bit - 1).astype(np.int64) // 8 + depth
        )
        depth += 8
        active = active[~is_mismatch & (max_lcp[active] > depth)]
    return np.minimum(lcp, max_lcp)


def _iter_left_diverse_intervals(
    lcp: np.ndarray, preceding: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(length, start, end)`` for each LCP interval whose preceding bytes differ."""
    stack = []
    length, start, left_byte = 0, 0, _LEFT_DIVERSE
    for index, (next_length, byte) in enumerate(
        np.column_stack([lcp, preceding]).tolist()
    ):
        child_start = index
        while next_length < length:
            if byte != left_byte or byte == _LEFT_DIVERSE:
                byte = _LEFT_DIVERSE
                yield length, start, index + 1
            child_start = start
            length, start, left_byte = stack.pop()
        if next_length > length:
            stack.append((length, start, left_byte))
            length = next_length
            start = child_start
            left_byte = byte
        elif byte != left_byte:
            left_byte = _LEFT_DIVERSE
