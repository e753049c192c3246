"""Split texts into short overlapping segments so that equal substrings share a partition key.

A window is a substring of the minimum repeat length. Its anchor is its minimizer: the smallest hash
among its shorter substrings, so equal windows have equal anchors regardless of position. A segment
is the text covered by a run of windows with the same anchor. Every window belongs to exactly one
segment, and all its occurrences are in segments with that same anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from skyledger.llm.arrays import (
    strings_to_buffers,
    run_start_mask,
    splitmix64,
    sizes_to_offsets,
    parent_indices,
    slice_by_size,
    concat_ranges,
)

SEGMENT_SCHEMA = "key BINARY, start INT, length INT, anchor LONG, digest BINARY, copies LONG, uses LONG"

# Long texts are processed in overlapping pieces of this many windows to fit in the CPU cache.
_WINDOWS_PER_PIECE = 1 << 15
_POSITION_BITS = 24
_MULTIPLIERS = splitmix64(np.arange(1, 33, dtype=np.uint64)) | 1


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes using prefix doubling."""
    hashes = data.astype(np.uint64)
    for level, shift in enumerate(_doubling_steps(length)):
        combined = hashes[:-shift] * _MULTIPLIERS[level]
        combined += hashes[shift:]
        hashes = combined
    hashes *= _MULTIPLIERS[-1]
    return hashes


def split_into_segments(
    batch: pa.RecordBatch, window: int, n_candidates: int
) -> pa.RecordBatch:
    """Segment rows of ``key``, ``text`` and ``copies``. Texts must be at least ``window`` bytes.

    Each window's anchor is selected from ``n_candidates`` substrings. ``digest`` is a 128-bit hash
    of the segment, and ``uses`` is the number of anchor positions across all its copies.
    """
    data, offsets = strings_to_buffers(batch["text"])
    counts = (np.diff(offsets) - window) // _WINDOWS_PER_PIECE + 1
    piece_rows = parent_indices(sizes_to_offsets(counts))
    piece_starts = (
        offsets[piece_rows]
        + concat_ranges(np.zeros_like(counts), counts) * _WINDOWS_PER_PIECE
    )
    sizes = np.minimum(
        offsets[piece_rows + 1] - piece_starts, _WINDOWS_PER_PIECE + window - 1
    )
    segments = [
        _segment_pieces(
            data, piece_starts[piece_slice], sizes[piece_slice], window, n_candidates
        )
        for piece_slice in slice_by_size(sizes, _WINDOWS_PER_PIECE)
    ]
    starts, lengths, anchors, anchor_counts = map(
        np.concatenate, zip(*segments, strict=True)
    )
    row_ids = np.searchsorted(offsets, starts, "right") - 1
    raw = data.tobytes()
    spans = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    copies = batch["copies"].to_numpy()[row_ids]
    return pa.record_batch(
        {
            "key": batch["key"].take(row_ids),
            "start": (starts - offsets[row_ids]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "anchor": anchors.view(np.int64),
            "digest": [xxhash.xxh3_128_digest(raw[start:end]) for start, end in spans],
            "copies": copies,
            "uses": anchor_counts * copies,
        }
    )


def _segment_pieces(
    data: np.ndarray,
    piece_starts: np.ndarray,
    sizes: np.ndarray,
    window: int,
    n_candidates: int,
) -> tuple[np.ndarray, ...]:
    """Return the offset in ``data``, length, anchor and anchor count of the pieces' segments."""
    buffer = np.concatenate(
        [data[a : a + n] for a, n in zip(piece_starts, sizes, strict=True)]
    )
    offsets = sizes_to_offsets(sizes)
    mask = np.uint64((1 << _POSITION_BITS) - 1)
    hashes = substring_hashes(buffer, window - n_candidates + 1)
    minimizers = hashes & ~mask
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    for shift in _doubling_steps(n_candidates):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
    is_boundary = run_start_mask(minimizers)
    is_boundary[offsets[:-1]] = True
    starts = np.flatnonzero(is_boundary)
    pieces = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + window <= offsets[pieces + 1]
    starts = starts[in_bounds]
    pieces = pieces[in_bounds]
    anchors = hashes[minimizers[starts] & mask]
    # In periodic text the anchor position changes every period. Merge such runs, up to a bound.
    buckets = (starts - offsets[pieces]) // n_candidates
    run_starts = np.flatnonzero(
        run_start_mask(anchors) | run_start_mask(pieces) | run_start_mask(buckets)
    )
    anchor_counts = np.diff(run_starts, append=len(starts))
    starts = starts[run_starts]
    pieces = pieces[run_starts]
    ends = np.minimum(
        np.append(starts[1:], offsets[-1]) + window - 1, offsets[pieces + 1]
    )
    return (
        starts - offsets[pieces] + piece_starts[pieces],
        ends - starts,
        anchors[run_starts],
        anchor_counts,
    )


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that double a span from 1 up to ``length``. The last step may overlap."""
    span = 1
    while span < length:
        yield min(span, length - span)
        span *= 2
