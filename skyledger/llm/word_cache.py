"""Cache token ids per word to avoid tokenizing the same word repeatedly."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import strings_to_buffers, slice_by_size, strings_from_buffers
from skyledger.llm.words import split_words

# Returns the token ids of each input string.
EncodeFn = Callable[[list[str]], pa.ListArray]

_CAPACITY_BYTES = 56 << 20
_STEP_BYTES = 1 << 16


class WordCache:
    """Per-word token id cache for one tokenizer. When full, evicts words not in the latest chunk."""

    def __init__(self):
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, chunk: pa.Array, encode_fn: EncodeFn) -> pa.ListArray:
        """Return the token ids of each text.

        If the tokenizer ignores whitespace and case and splits on punctuation, only uncached words
        are encoded. Otherwise, the cache is bypassed and the full texts are encoded.
        """
        raw_ids, normalized_ids = encode_fn(["one\n Word, Two.", " one word , two . "])
        if raw_ids != normalized_ids:
            return encode_fn(chunk.to_pylist())
        words = split_words(_normalize_ascii_text(chunk))
        return words.spelled(self._look_up(words.vocabulary, encode_fn))

    def _look_up(self, words: pa.Array, encode_fn: EncodeFn) -> pa.ListArray:
        word_indices = pc.index_in(self._words, words)
        slots = np.full(len(words), -1)
        slots[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        cache_misses = words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(cache_misses))
        batch_slices = slice_by_size(pc.binary_length(cache_misses), _STEP_BYTES)
        encoded = [
            encode_fn(np.asarray(cache_misses[batch_slice]).tolist())
            for batch_slice in batch_slices
        ]
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        ids = self._ids.take(slots)
        if self._words.nbytes + self._ids.nbytes > _CAPACITY_BYTES:
            self._words, self._ids = words, ids
        # Arrow's allocator would otherwise retain the memory of every previous copy of the cache.
        pa.default_memory_pool().release_unused()
        return ids


def _normalize_ascii_text(chunk: pa.Array) -> pa.Array:
    """Lowercase initial capitals and insert a space before trailing commas and periods.

    For example, " Word," becomes " word ,". Only applies to ASCII letters.
    """
    data, offsets = strings_to_buffers(chunk)
    data, is_lowercase = data.copy(), data - ord("a") < 26
    data[1:-1][
        (data[:-2] <= ord(" ")) & (data[1:-1] - ord("A") < 26) & is_lowercase[2:]
    ] += 32
    punct_positions = (
        np.flatnonzero(
            is_lowercase[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        )
        + 1
    )
    return strings_from_buffers(
        np.insert(data, punct_positions, ord(" ")),
        offsets + np.searchsorted(punct_positions, offsets),
    )
