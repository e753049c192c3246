"""Benchmark decontamination using SimHash over sliding windows.

Texts are compared as multisets of word shingles, ignoring case and punctuation. Each shingle is
weighted by the character count of its words. A document matches a benchmark item if a window of the
item's length has a SimHash within ``radius`` bits of the item's and an exact weighted Jaccard
similarity of at least ``threshold``. A document shorter than the item is treated as one window.

The Hamming search has no false negatives: fingerprints within the radius differ by at most
``radius // blocks`` bits in at least one block, and all such values are probed for every block.
An exact copy has distance 0; at exactly the default threshold, over 99% of matches fall within the
radius. Windows with too little benchmark overlap to reach the threshold are not fingerprinted.

Documents are never shuffled. The benchmark is broadcast in size-limited shards, with one pass over
the documents per shard. Rows are evaluated independently, including duplicates and rows with a null
``doc_id``. Null texts and texts shorter than one shingle never match. Items are deduplicated.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    slice_by_size,
    concat_ranges,
    segment_sums,
)
from skyledger.llm.corpus import text_or_empty
from skyledger.llm.tasks import apply_to_texts, broadcast_model
from skyledger.llm.words import split_normalized_words

_MATCHES_SCHEMA = (
    "ARRAY<STRUCT<item_id LONG, first_word LONG, distance LONG, similarity DOUBLE>>"
)
_MATCH_FIELDS = dict.fromkeys(["item_id", "first_word", "distance"], pa.int64())
_MATCH_TYPE = pa.struct({**_MATCH_FIELDS, "similarity": pa.float64()})
_SHINGLES_PER_BATCH = 1 << 13
_PROBES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria and the size limit, in bytes, of each broadcast benchmark shard."""

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 19
    blocks: int = 5
    part_bytes: int = 8 << 20


DEFAULT_MATCH_CONFIG = MatchConfig()


def find_contamination(
    docs: DataFrame, benchmark_df: DataFrame, config: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Return a row with ``doc_id`` and ``item_id`` for each benchmark item found in each document.

    ``first_word``, Hamming ``distance`` and ``similarity`` describe the most similar window, with
    ties broken by earliest position. ``benchmark_df`` must have ``item_id`` and ``text`` columns.
    """
    match_dfs = (
        docs.select("doc_id", F.inline(matches))
        for matches in _iter_match_columns(benchmark_df, config)
    )
    return reduce(DataFrame.union, match_dfs)


def drop_contaminated(
    docs: DataFrame, benchmark_df: DataFrame, config: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Filter out documents that match any benchmark item, preserving all columns."""
    for matches in _iter_match_columns(benchmark_df, config):
        docs = docs.filter(F.size(matches) == 0)
    return docs


def _iter_match_columns(
    benchmark_df: DataFrame, config: MatchConfig
) -> Iterator[Column]:
    """Yield an array column of the matches found in ``text`` for each benchmark shard."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    )
    for shard_df in _parts(items_df.distinct(), config.part_bytes):
        index = broadcast_model(
            benchmark_df.sparkSession, _ItemIndex(shard_df.toArrow(), config)
        )
        yield apply_to_texts(
            lambda chunk, index=index: index.value.search(chunk),
            "text",
            _MATCHES_SCHEMA,
        )


def _parts(items_df: DataFrame, max_bytes: int, depth: int = 0) -> Iterator[DataFrame]:
    """Recursively split items by hash until each shard fits in ``max_bytes`` or has a single item."""
    count, total_bytes = items_df.selectExpr(
        "count(*)", "sum(octet_length(text) + 8)"
    ).first()
    if count <= 1 or total_bytes <= max_bytes:
        yield items_df
        return
    in_first_half = F.xxhash64(F.lit(depth), "item_id", "text") < 0
    for predicate in (in_first_half, ~in_first_half):
        yield from _parts(items_df.filter(predicate), max_bytes, depth + 1)


class HammingIndex:
    """Finds all 64-bit fingerprints within a Hamming radius using multi-index hashing."""

    def __init__(self, fingerprints: np.ndarray, radius: int, num_blocks: int):
        if not 4 <= num_blocks <= 64:
            raise ValueError("there must be 4 to 64 blocks")
        self._fingerprints = fingerprints
        self._radius = radius
        self._width = -(-64 // num_blocks)
        self._shifts = np.arange(0, 64, self._width, dtype=np.uint64)
        block_values = np.arange(1 << self._width, dtype=np.int32)
        self._flips = block_values[
            np.bitwise_count(block_values) <= radius // len(self._shifts)
        ]
        keys = self._keys(fingerprints).ravel()
        order = np.argsort(keys)
        self._sorted, self._entries = keys[order], order // len(self._shifts)

    def search(self, queries: np.ndarray) -> set[tuple[int, int, int]]:
        """Return (query index, fingerprint index, Hamming distance) for each pair within the radius."""
        matches = set()
        for query_idx, entry_idx in self._near_in_a_block(queries):
            distances = np.bitwise_count(
                queries[query_idx] ^ self._fingerprints[entry_idx]
            )
            neighbors = np.column_stack([query_idx, entry_idx, distances])[
                distances <= self._radius
            ]
            matches.update(map(tuple, neighbors.tolist()))
        return matches

    def _near_in_a_block(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query indices and their candidate fingerprint indices in bounded batches."""
        is_occupied = np.zeros(len(self._shifts) << self._width, bool)
        is_occupied[self._sorted] = True
        probes_per_query = len(self._shifts) * len(self._flips)
        for query_slice in slice_by_size(
            np.full(len(queries), probes_per_query), _PROBES_PER_BATCH
        ):
            probes = (
                self._keys(queries[query_slice])[:, :, None] ^ self._flips
            ).ravel()
            hits = np.flatnonzero(is_occupied.take(probes))
            bucket_starts = np.searchsorted(self._sorted, probes[hits])
            bucket_sizes = (
                np.searchsorted(self._sorted, probes[hits], "right") - bucket_starts
            )
            for batch in slice_by_size(bucket_sizes, _PROBES_PER_BATCH):
                query_idx = np.repeat(
                    query_slice.start + hits[batch] // probes_per_query,
                    bucket_sizes[batch],
                )
                yield query_idx, self._entries[
                    concat_ranges(bucket_starts[batch], bucket_sizes[batch])
                ]

    def _keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Build one lookup key per block: the block index in the high bits and its value in the low bits."""
        block_values = (fingerprints[:, None] >> self._shifts) & (
            (1 << self._width) - 1
        )
        block_indices = np.arange(len(self._shifts), dtype=np.int32)
        return block_values.astype(np.int32) | block_indices << self._width


@dataclass(frozen=True)
class Shingles:
    """Shingle hashes and weights for a batch of texts, with per-text offsets."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        # Sharp s (U+00DF) uppercases to SS, so fold it to "ss" for case-insensitive matching.
        words = split_normalized_words(pc.replace_substring(texts, "ß", "ss"))
        counts = np.maximum(words.counts - width + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        char_offsets = sizes_to_offsets(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        )
        weights = char_offsets[starts + width] - char_offsets[starts]
        return cls(words.shingles(width, counts), weights, sizes_to_offsets(counts))

    def take(self, text_indices: np.ndarray) -> "Shingles":
        sizes = np.diff(self.offsets)[text_indices]
        positions = concat_ranges(self.offsets[text_indices], sizes)
        return Shingles(
            self.hashes[positions], self.weights[positions], sizes_to_offsets(sizes)
        )

    def votes(self, start: int, end: int) -> np.ndarray:
        """Return per-bit prefix sums of SimHash votes: +weight if the bit is set, otherwise -weight."""
        bits = (
            np.unpackbits(self.hashes[start:end].view(np.uint8))
            .reshape(-1, 64)
            .view(np.int8)
        )
        prefix_sums = np.zeros((len(bits) + 1, 64), np.int64)
        np.cumsum(
            (2 * bits - 1) * self.weights[start:end, None], axis=0, out=prefix_sums[1:]
        )
        return prefix_sums

    def bag(self, start: int, end: int) -> Counter:
        """Return the total weight of each distinct shingle in a window."""
        weight_by_shingle = Counter()
        hashes = self.hashes[start:end].tolist()
        weights = self.weights[start:end].tolist()
        for shingle, weight in zip(hashes, weights, strict=True):
            weight_by_shingle[shingle] += weight
        return weight_by_shingle


def compute_simhashes(
    cum_votes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each window from prefix sums of per-bit votes."""
    return np.packbits(cum_votes[ends] > cum_votes[starts]).view(np.uint64)


class _ItemIndex:
    """Search index over benchmark items, with one Hamming index per distinct item length."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._matching = config
        self._ids = items["item_id"].to_pylist()
        self._items = Shingles.of(items["text"].combine_chunks(), config.shingle_words)
        self._known = pa.array(np.unique(self._items.hashes))
        offsets = self._items.offsets
        sizes = np.diff(self._items.offsets)
        fingerprints = np.zeros(len(sizes), np.uint64)
        for batch in slice_by_size(sizes, _SHINGLES_PER_BATCH):
            bounds = offsets[batch.start : batch.stop + 1]
            cum_votes = self._items.votes(bounds[0], bounds[-1])
            fingerprints[batch] = compute_simhashes(
                cum_votes, bounds[:-1] - bounds[0], bounds[1:] - bounds[0]
            )
        self._by_size = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            item_indices = np.flatnonzero(sizes == size)
            index = HammingIndex(
                fingerprints[item_indices], config.radius, config.blocks
            )
            self._by_size[size] = item_indices, index

    def search(self, chunk: pa.Array) -> pa.ListArray:
        shingles = Shingles.of(chunk, self._matching.shingle_words)
        candidate_rows = np.flatnonzero(
            segment_sums(self._is_known(shingles), shingles.offsets)
        )
        shingles = shingles.take(candidate_rows)
        best_matches = [{} for _ in range(len(chunk))]
        for text_idx, start, end, item_idx, distance in self._candidates(shingles):
            window_weights = shingles.bag(start, end)
            item_weights = self._items.bag(
                *self._items.offsets[item_idx : item_idx + 2]
            )
            intersection = (window_weights & item_weights).total()
            similarity = intersection / (
                window_weights.total() + item_weights.total() - intersection
            )
            matches = best_matches[candidate_rows[text_idx]]
            if (
                similarity >= self._matching.threshold
                and similarity > matches.get(item_idx, [0])[-1]
            ):
                matches[item_idx] = (
                    self._ids[item_idx],
                    start - shingles.offsets[text_idx],
                    distance,
                    similarity,
                )
        return pa.array(
            [list(matches.values()) for matches in best_matches], pa.list_(_MATCH_TYPE)
        )

    def _is_known(self, shingles: Shingles) -> np.ndarray:
        return np.asarray(pc.is_in(pa.array(shingles.hashes), self._known))

    def _candidates(
        self, shingles: Shingles
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield candidates as (text index, window start, window end, item index, Hamming distance)."""
        offsets = shingles.offsets
        shingle_to_text = parent_indices(shingles.offsets)
        cum_weight = sizes_to_offsets(shingles.weights)
        cum_overlap = sizes_to_offsets(shingles.weights * self._is_known(shingles))
        for batch_start in range(0, len(shingle_to_text), _SHINGLES_PER_BATCH):
            text_indices = shingle_to_text[
                batch_start : batch_start + _SHINGLES_PER_BATCH
            ]
            starts = batch_start + np.arange(len(text_indices))
            is_text_start = starts == offsets[text_indices]
            text_ends = offsets[text_indices + 1]
            cum_votes = shingles.votes(batch_start, starts[-1] + max(self._by_size))
            for size, (item_indices, index) in self._by_size.items():
                ends = np.minimum(starts + size, text_ends)
                upper_bound = (cum_overlap[ends] - cum_overlap[starts]) / (
                    cum_weight[ends] - cum_weight[starts]
                )
                is_window = is_text_start | (ends == starts + size)
                candidates = np.flatnonzero(
                    is_window & (upper_bound >= self._matching.threshold)
                )
                if not len(candidates):
                    continue
                neighbors = index.search(
                    compute_simhashes(
                        cum_votes, candidates, ends[candidates] - batch_start
                    )
                )
                for query_idx, entry_idx, distance in sorted(neighbors):
                    pos = candidates[query_idx]
                    yield text_indices[pos], starts[pos], ends[pos], item_indices[
                        entry_idx
                    ], distance
