"""Word n-gram extraction, shard assignment, and in-memory shards of a Katz backoff table.

Text is tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token. An
n-gram's string form is its tokens joined by spaces; its context is all tokens but the last.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import (
    strings_to_buffers,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    strings_from_buffers,
)
from skyledger.llm.lookup import StringIndex, find_indices
from skyledger.llm.parcels import Rows
from skyledger.llm.words import hash_strings, split_words

# Words are lowercased, so they cannot collide with these sentinel tokens.
START, END = "<S>", "</S>"

# Good-Turing discounting applies up to this count. Larger counts are treated as reliable.
MAX_DISCOUNTED_COUNT = 5
_FALLBACK_DISCOUNT = 0.5


@dataclass(frozen=True)
class Grams:
    """Dictionary-encoded n-grams, with one array of ``codes`` per token position."""

    vocabulary: pa.Array
    codes: np.ndarray

    @classmethod
    def in_texts(cls, texts: pa.Array, order: int) -> tuple["Grams", np.ndarray]:
        """Return the n-gram ending at each token, and the token count of each text."""
        words = split_words(pc.ascii_lower(texts))
        start_code = len(words.vocabulary)
        n_tokens = words.counts + 1
        offsets = sizes_to_offsets(words.counts + order)
        padded = np.full(offsets[-1], start_code, np.int32)
        padded[concat_ranges(offsets[:-1] + order - 1, words.counts)] = words.codes
        padded[offsets[1:] - 1] = start_code + 1
        codes = padded[
            concat_ranges(offsets[:-1], n_tokens) + np.arange(order)[:, None]
        ]
        return (
            cls(pa.concat_arrays([words.vocabulary, pa.array([START, END])]), codes),
            n_tokens,
        )

    @classmethod
    def parse(cls, ngrams: pa.Array, order: int) -> "Grams":
        words = split_words(ngrams)
        return cls(words.vocabulary, words.codes.reshape(len(ngrams), order).T)

    def spelled(self) -> pa.Array:
        order = len(self.codes)
        vocab_size = len(self.vocabulary)
        if order == 1:
            return self.vocabulary.take(self.codes[0])
        # Gather tokens in order, space-prefixing all but the first, to avoid a join per n-gram.
        prefixed = pc.binary_join_element_wise("", self.vocabulary, " ")
        tokens = np.stack(
            [self.codes[0], *(self.codes[1:] + vocab_size)], axis=1
        ).ravel()
        data, offsets = strings_to_buffers(
            pa.concat_arrays([self.vocabulary, prefixed]).take(tokens)
        )
        return strings_from_buffers(data, offsets[::order].astype(np.int32))

    def counted(self) -> tuple["Grams", np.ndarray]:
        """Return the distinct n-grams, grouped by context, and their counts."""
        vocab_size = len(self.vocabulary)
        if len(self.codes) == 1:
            counts = np.bincount(self.codes[0])
            return (
                Grams(self.vocabulary, np.flatnonzero(counts)[None]),
                counts[counts > 0],
            )
        prefixes = np.arange(vocab_size)[None]
        prefix_ids = self.codes[0].astype(np.int64)
        for codes in self.codes[1:-1]:
            encoded = pa.array(prefix_ids * vocab_size + codes).dictionary_encode()
            parent_ids, last_codes = np.divmod(encoded.dictionary, vocab_size)
            prefixes = np.vstack([prefixes[:, parent_ids], last_codes])
            prefix_ids = encoded.indices.to_numpy().astype(np.int64)
        distinct, counts = np.unique(
            prefix_ids * vocab_size + self.codes[-1], return_counts=True
        )
        codes = np.vstack([prefixes[:, distinct // vocab_size], distinct % vocab_size])
        return Grams(self.vocabulary, codes), counts


def drop_first_token(ngrams: pa.Array) -> pa.Array:
    """Drop the first token of each n-gram. Requires an order of at least 2."""
    data, offsets, spaces = _locate_spaces(ngrams)
    return _parts(data, spaces[:, :1].ravel() + 1, offsets[1:])


def drop_last_token(ngrams: pa.Array) -> pa.Array:
    """Drop the last token of each n-gram, returning its context."""
    data, offsets, spaces = _locate_spaces(ngrams)
    return (
        _parts(data, offsets[:-1], spaces[:, -1])
        if spaces.size
        else pa.repeat("", len(ngrams))
    )


@dataclass(frozen=True)
class Sharding:
    """Partitions n-grams of one ``order`` by context, so each shard can normalise them locally.

    ``spreads`` maps each skewed context to its number of salt buckets. The salt is derived from
    the last token.
    """

    order: int
    shards: int
    spreads: dict[str, int]

    def shard_of(self, grams: Grams) -> np.ndarray:
        skewed = Grams.parse(self.spread_contexts(), self.order - 1)
        hot_keys = pa.array(
            _combine_token_hashes(hash_strings(skewed.vocabulary), skewed.codes)
        )
        token_hashes = hash_strings(grams.vocabulary)
        context_hashes = _combine_token_hashes(token_hashes, grams.codes[:-1])
        hot_key_indices = (
            pc.index_in(pa.array(context_hashes), hot_keys).fill_null(-1).to_numpy()
        )
        salt_buckets = np.array([*self.spreads.values(), 1], np.uint32)[hot_key_indices]
        salts = token_hashes.astype(np.uint32)[grams.codes[-1]] % salt_buckets
        return (
            ((context_hashes >> 33).astype(np.uint32) + salts) % self.shards
        ).astype(np.int64)

    def spread_contexts(self) -> pa.Array:
        return pa.array(self.spreads, pa.string())


@dataclass(frozen=True)
class Shard:
    """In-memory lookup of n-gram probabilities, last-token counts and context backoff weights."""

    grams: StringIndex
    probabilities: np.ndarray
    token_counts: np.ndarray
    contexts: StringIndex
    backoffs: np.ndarray

    @classmethod
    def load(
        cls, table: pa.Table, discounted: list[float], salted_weights: dict
    ) -> "Shard":
        """Load a shard from its table row, if any. Salted contexts use their global weights."""
        if len(table):
            grams = Rows.unpack(table["grams"])
            contexts = Rows.unpack(table["contexts"])
        else:
            grams = Rows.of(None, [], [], [])
            contexts = Rows.of(None, [], [])
        counts, token_counts, context_indices = grams.numbers
        salted = pa.array(salted_weights, pa.string())
        keys = pa.concat_arrays([salted, contexts.keys])
        weights = np.reshape(list(salted_weights.values()), (-1, 2)).T
        totals, backoffs = np.hstack([weights, contexts.numbers.view(np.float64)])
        salted_indices = find_indices(salted, contexts.keys)
        totals = np.where(
            salted_indices >= 0, totals[salted_indices], totals[len(salted) :]
        )
        probabilities = discount_counts(counts, discounted) / totals[context_indices]
        return cls(
            StringIndex(grams.keys),
            probabilities,
            token_counts,
            StringIndex(keys),
            backoffs,
        )

    def backoff_of(self, contexts: pa.Array) -> np.ndarray:
        """Return the backoff weight of each context, defaulting to 1 for unseen contexts."""
        return np.append(self.backoffs, 1.0)[self.contexts.places_of(contexts)]


def good_turing_counts(count_of_counts: list[int]) -> list[float]:
    """Return the Katz-discounted values of the counts 0 to ``MAX_DISCOUNTED_COUNT``.

    ``count_of_counts[r]`` is the number of n-grams that occur ``r`` times. If these are too sparse
    or too skewed by duplicates to give a valid discount, fall back to an absolute discount of 0.5.
    """
    cutoff = MAX_DISCOUNTED_COUNT + 1
    discounted = [0.0]
    for count in range(1, cutoff):
        adjusted = 0.0
        if (
            count_of_counts[count]
            and count_of_counts[1] > cutoff * count_of_counts[cutoff]
        ):
            turing_estimate = (
                (count + 1) * count_of_counts[count + 1] / count_of_counts[count]
            )
            correction = cutoff * count_of_counts[cutoff] / count_of_counts[1]
            adjusted = (turing_estimate - count * correction) / (1 - correction)
        discounted.append(
            adjusted if 0 < adjusted < count else count - _FALLBACK_DISCOUNT
        )
    return discounted


def discount_counts(counts: np.ndarray, discounted: list[float]) -> np.ndarray:
    return np.where(
        counts > MAX_DISCOUNTED_COUNT, counts, np.take(discounted, counts, mode="clip")
    )


def context_weights(total, freed, covered) -> np.ndarray:
    """Return a context's count denominator and the backoff weight that normalises its distribution.

    ``total`` is the sum of its counts, ``freed`` the sum of their discounts, and ``covered`` the
    probability mass of its observed tokens at the next lower order. If nothing was discounted, a
    pseudocount of 1 is added for unseen tokens.
    """
    pseudo = freed == 0
    return np.array(
        [total + pseudo, (freed + pseudo) / (total + pseudo) / (1 - covered)],
        np.float64,
    )


def _locate_spaces(ngrams: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes, offsets and space positions (one row each) of same-order n-grams."""
    data, offsets = strings_to_buffers(ngrams)
    return data, offsets, np.flatnonzero(data == ord(" ")).reshape(len(ngrams) or 1, -1)


def _parts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract the substrings at the given byte ranges, which must be in ascending order."""
    bounds = np.zeros(2 * len(starts) + 1, np.int32)
    bounds[1::2], bounds[2::2] = starts, ends
    return strings_from_buffers(data, bounds).take(
        np.arange(1, len(bounds), 2, dtype=np.int32)
    )


def _combine_token_hashes(token_hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    hashes = np.zeros(codes.shape[1], np.uint64)
    for position_codes in codes:
        hashes = splitmix64(hashes + token_hashes[position_codes])
    return hashes
