"""Vectorized exact-match lookup over the roughly one million strings held by a task.

Arrow's hash tables stall on memory access for every string and are rebuilt for every lookup. This
module hashes whole arrays into buckets at once and compares each string with the first entry in its
bucket. Only collisions fall back to Arrow, and a match is never based on the hash alone.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import strings_to_buffers

_LEADING_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)
_BLOCK_SIZE = 1 << 15


class StringIndex:
    """A reusable hash index over non-null strings."""

    def __init__(self, known: pa.Array):
        self._known = known
        self._bits = len(known).bit_length() + 2
        buckets = _hash_to_buckets(known, self._bits)
        indices = np.arange(len(known), dtype=np.int32)
        self._heads = np.full(1 << self._bits, len(known), np.int32)
        np.minimum.at(self._heads, buckets, indices)
        self._own_heads = self._heads.take(buckets)
        self._displaced = self._unequal(
            known, self._own_heads, self._own_heads != indices
        )
        self._overflow = known.take(self._displaced)

    def places_of(self, strings: pa.Array) -> np.ndarray:
        """Return the position of each string's first occurrence in the index, or -1 if absent."""
        indices = self._heads.take(_hash_to_buckets(strings, self._bits))
        is_occupied = indices < len(self._known)
        indices[~is_occupied] = -1
        collisions = self._unequal(strings, indices, is_occupied)
        indices[collisions] = self._in_overflow(strings.take(collisions))
        return indices

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct strings in first-seen order and a dictionary code for each entry."""
        indices = self._own_heads.copy()
        indices[self._displaced] = self._in_overflow(self._overflow)
        is_first = indices == np.arange(len(indices), dtype=np.int32)
        return (
            self._known.filter(is_first),
            np.cumsum(is_first, dtype=np.int32).take(indices) - 1,
        )

    def _unequal(
        self, strings: pa.Array, indices: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return the positions selected by ``mask`` that differ from their entry at ``indices``."""
        rows = np.flatnonzero(mask)
        is_mismatch = pc.not_equal(
            strings.filter(mask), self._known.take(indices[rows])
        )
        return rows[is_mismatch.to_numpy(zero_copy_only=False)]

    def _in_overflow(self, strings: pa.Array) -> np.ndarray:
        return np.append(self._displaced, -1)[find_indices(self._overflow, strings)]


def find_indices(known: pa.Array, strings: pa.Array) -> np.ndarray:
    """Return each string's first index in the small array ``known``, or -1 if absent."""
    return pc.index_in(strings, known).fill_null(-1).to_numpy()


def _hash_to_buckets(strings: pa.Array, num_bits: int) -> np.ndarray:
    """Hash each string's length and first, middle and last 8 bytes to a ``num_bits``-bit bucket."""
    buckets = np.empty(len(strings), np.int64)
    for block_start in range(0, len(strings), _BLOCK_SIZE):
        data, offsets = strings_to_buffers(
            strings[block_start : block_start + _BLOCK_SIZE]
        )
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
        starts, sizes = offsets[:-1], np.diff(offsets)
        byte_masks = _LEADING_BYTE_MASKS.take(sizes, mode="clip")
        tail_offsets = np.maximum(sizes - 8, 0)
        hashes = sizes.astype(np.uint64)
        for positions in (starts, starts + (tail_offsets >> 1), starts + tail_offsets):
            hashes += uint64_windows[positions] & byte_masks
            hashes ^= hashes >> 29
            hashes *= 0x9E3779B97F4A7C15
        buckets[block_start : block_start + _BLOCK_SIZE] = hashes >> (64 - num_bits)
    return buckets
