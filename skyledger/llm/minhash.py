"""Shingle sets and their b-bit MinHash sketches.

Texts are ASCII-lowercased and split on ASCII whitespace. A text's shingle set holds the 64-bit
hashes of its distinct word n-grams. A text with fewer than n words has one shingle of all its words.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    run_start_mask,
    to_list_array,
    splitmix64,
    sizes_to_offsets,
    slice_by_size,
    segment_sums,
)
from skyledger.llm.tasks import apply_to_texts
from skyledger.llm.words import split_words

NUM_PERMUTATIONS = 256
BITS_PER_MINHASH = 2
# At a Jaccard similarity of 0.8, the LSH false-negative rate is about three in a million.
BANDS, BAND_ROWS = 42, 6

_SIGNATURE_WORDS = NUM_PERMUTATIONS * BITS_PER_MINHASH // 64
# Probability that two different MinHash values have the same retained bits.
_COLLISION_PROBABILITY = 2.0**-BITS_PER_MINHASH
_MULTIPLIERS = splitmix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)) | 1
# Sized so that a batch stays in the CPU cache while all permutations are applied.
_SHINGLES_PER_BATCH = 1 << 16
_SKETCH_SCHEMA = "size LONG, set_key BINARY, signature ARRAY<LONG>, bands ARRAY<LONG>"


def shingle_set(text: Column | str, shingle_words: int) -> Column:
    """Return an array column of the text's distinct shingle hashes."""

    def build_shingle_arrays(texts: pa.Array) -> pa.Array:
        shingles, offsets = _build_shingle_sets(texts, shingle_words)
        return to_list_array(offsets, shingles.view(np.int64))

    return apply_to_texts(build_shingle_arrays, text, "ARRAY<LONG>")


def minhash_sketch(text: Column | str, shingle_words: int) -> Column:
    """Return a struct column with the MinHash sketch of the text's shingle set.

    The fields are the set's ``size``, a 128-bit fingerprint ``set_key``, a ``signature`` packing the
    low bits of each MinHash value, and ``bands``, the LSH keys computed from the full values.
    """
    return apply_to_texts(
        lambda texts: _build_sketches(*_build_shingle_sets(texts, shingle_words)),
        text,
        _SKETCH_SCHEMA,
    )


def estimated_similarity(a: Column, b: Column) -> Column:
    """Estimate Jaccard similarity from two signatures, correcting for random collisions."""
    low_bit_mask = sum(1 << shift for shift in range(0, 64, BITS_PER_MINHASH))
    num_mismatches = F.lit(0)
    for word_index in range(_SIGNATURE_WORDS):
        mismatch_bits = xor_bits = a[word_index].bitwiseXOR(b[word_index])
        for shift in range(1, BITS_PER_MINHASH):
            mismatch_bits = mismatch_bits.bitwiseOR(
                F.shiftrightunsigned(xor_bits, shift)
            )
        num_mismatches += F.bit_count(mismatch_bits.bitwiseAND(low_bit_mask))
    return (1 - num_mismatches / NUM_PERMUTATIONS - _COLLISION_PROBABILITY) / (
        1 - _COLLISION_PROBABILITY
    )


def similarity_standard_error(similarity: float) -> float:
    """Return the standard error of the estimate at the given true Jaccard similarity."""
    match_prob = _COLLISION_PROBABILITY + (1 - _COLLISION_PROBABILITY) * similarity
    return math.sqrt(match_prob * (1 - match_prob) / NUM_PERMUTATIONS) / (
        1 - _COLLISION_PROBABILITY
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = words.shingles(shingle_words, counts)
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], sizes_to_offsets(segment_sums(is_first, offsets))


def _build_sketches(shingles: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    minhashes = splitmix64(_compute_minhashes(shingles, offsets).astype(np.uint64))
    row_offsets = np.arange(len(offsets))
    low_bits = (minhashes & (2**BITS_PER_MINHASH - 1)).reshape(
        -1, 64 // BITS_PER_MINHASH
    )
    signatures = np.bitwise_or.reduce(
        low_bits << np.arange(0, 64, BITS_PER_MINHASH, dtype=np.uint64), axis=1
    )
    band_keys = (
        (minhashes * _MULTIPLIERS)[:, : BANDS * BAND_ROWS]
        .reshape(-1, BAND_ROWS)
        .sum(axis=1)
    )
    columns = {
        "size": np.diff(offsets),
        "set_key": [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ],
        "signature": to_list_array(
            row_offsets * _SIGNATURE_WORDS, signatures.view(np.int64)
        ),
        "bands": to_list_array(row_offsets * BANDS, band_keys.view(np.int64)),
    }
    return pa.record_batch(columns).to_struct_array()


def _compute_minhashes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each set's minimum under each permutation (multiplication by an odd 32-bit integer)."""
    non_empty_indices = np.flatnonzero(np.diff(offsets))
    minhashes = np.zeros((len(offsets) - 1, NUM_PERMUTATIONS), np.uint32)
    for batch_slice in slice_by_size(
        np.diff(offsets)[non_empty_indices], _SHINGLES_PER_BATCH
    ):
        set_indices = non_empty_indices[batch_slice]
        values = (
            shingles[offsets[set_indices[0]] : offsets[set_indices[-1] + 1]].astype(
                np.uint32
            )
            | 1
        )
        starts = offsets[set_indices] - offsets[set_indices[0]]
        permuted = (
            values * multiplier for multiplier in _MULTIPLIERS.astype(np.uint32)
        )
        minhashes[set_indices] = np.transpose(
            [np.minimum.reduceat(hashes, starts) for hashes in permuted]
        )
    return minhashes
