"""Split texts into dictionary-encoded words, so each distinct word is processed once per chunk."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skyledger.llm.arrays import (
    concat_lists,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
)

# Matches any character except letters, combining marks, digits and ASCII whitespace.
PUNCTUATION_PATTERN = r"[^\pL\pM\pN\s]"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def total(self, word_values) -> np.ndarray:
        """Sum ``word_values`` (one per vocabulary entry) over the words of each text."""
        return segment_sums(np.asarray(word_values)[self.codes], self.offsets)

    def spelled(self, word_values: pa.ListArray) -> pa.ListArray:
        """Concatenate ``word_values`` (one list per vocabulary entry) over each text's words."""
        return concat_lists(word_values.take(self.codes), self.offsets)

    def shingles(self, width: int, counts: np.ndarray) -> np.ndarray:
        """Return 64-bit hashes of each text's first ``counts`` shingles of ``width`` words.

        Shingles are truncated at the end of their text.
        """
        starts = self.offsets[:-1] + np.arange(len(counts)) * width
        size = len(self.codes) + len(counts) * width
        padded = np.zeros(size + width, np.uint64)
        padded[concat_ranges(starts, self.counts)] = hash_strings(self.vocabulary)[
            self.codes
        ]
        hashes = np.zeros(size, np.uint64)
        for position in range(width):
            hashes *= 0x9E3779B97F4A7C15
            hashes += padded[position : position + size]
        return splitmix64(hashes[concat_ranges(starts, counts)])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten()
    offsets = sizes_to_offsets(word_lists.value_lengths())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = (
        words if is_nonempty.all() else words.filter(is_nonempty)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(segment_sums(is_nonempty, offsets)),
    )


def split_normalized_words(
    texts: pa.Array, separator: str = PUNCTUATION_PATTERN
) -> TokenizedTexts:
    """Lowercase texts and split them on whitespace and on characters matching ``separator``."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), f"{separator}+", " ")
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
