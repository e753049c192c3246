"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning BPE would encode the pair's text as those same two tokens. Merges therefore do not need to
be replayed. At each position the encoder takes the longest Aho-Corasick match, falls back to
shorter tokens while the pair is incompatible, and backtracks from dead ends. Each dead end is
visited once, so encoding runs in linear time.

The vocabulary must be byte-level, with or without an end-of-word suffix. Token IDs and decoded text
match the ``tokenizers`` library without added special tokens, truncation or padding. That library
is used only for normalization and pre-tokenization, which depend on its Unicode tables.

No shuffle is required. Each input row produces one output row, including duplicates and rows with
a null ``doc_id``. Null or empty text encodes to an empty array, null or empty ``ids`` decode to an
empty string, and incomplete UTF-8 sequences decode to U+FFFD.
"""

import json
import math
import os
import re
from collections.abc import Callable, Iterator
from functools import cache, cached_property
from pathlib import Path

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from skyledger.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    slice_by_size,
    segment_sums,
)
from skyledger.llm.corpus import select_texts
from skyledger.llm.tasks import broadcast_model, text_chunks
from skyledger.llm.word_cache import WordCache

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Sentinel for the end-of-word suffix. Byte-level tokens map a literal space to a different character.
_WORD_END = " "
_NO_TOKEN = -1
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_CHUNK_IDS = 1 << 20
_TABLE_PAIRS = 1 << 17
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)

# In a byte-level vocabulary, printable Latin-1 characters represent their own byte values. The
# remaining bytes are mapped, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(b): b for b in _PRINTABLE_BYTES} | {
    chr(code): b for code, b in enumerate(_NON_PRINTABLE_BYTES, 0x100)
}


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer JSON file, defaulting to the word-level tokenizer in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


def encode(
    docs: DataFrame, tokenizer_path: str | None = None, decoded: bool = False
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, token ``ids`` and optionally the ``decoded`` text."""
    codec = broadcast_model(docs.sparkSession, Codec(read_tokenizer(tokenizer_path)))

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            ids = codec.value.encode(chunk["text"])
            extra_cols = {"decoded": codec.value.decode(ids)} if decoded else {}
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids, **extra_cols})

    schema = "doc_id LONG, ids ARRAY<INT>" + (", decoded STRING" if decoded else "")
    return select_texts(docs).mapInArrow(encode_chunks, schema)


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode token ``ids``, returning ``doc_id`` and the ``decoded`` text. Unknown IDs are skipped."""
    codec = broadcast_model(
        encoded_df.sparkSession, Codec(read_tokenizer(tokenizer_path))
    )

    def decode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(batch["ids"].value_lengths(), _CHUNK_IDS):
                texts = codec.value.decode(batch["ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "decoded": texts}
                )

    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, array()) AS ids"
    )
    return ids_df.mapInArrow(decode_chunks, "doc_id LONG, decoded STRING")


class BacktrackingEncoder:
    """BPE encoder for a single word. Every character in the word must be in the vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        vocab_size = max(vocabulary.values()) + 1
        self._pair_ranks = {}
        self._ranks = [-1] * vocab_size
        self._parts = [None] * vocab_size
        self._sizes = [0] * vocab_size
        self._shorter = [_NO_TOKEN] * vocab_size
        reachable = dict(vocabulary)
        for rank, (left, right) in enumerate(merges):
            token = vocabulary[left + right]
            pair = (vocabulary[left], vocabulary[right])
            self._pair_ranks[pair], self._ranks[token], self._parts[token] = (
                rank,
                rank,
                pair,
            )
            if not (
                left in reachable
                and right in reachable
                and self._stay_apart(*pair, rank)
            ):
                del reachable[left + right]
        self._automaton = ahocorasick.Automaton()
        for text, token in reachable.items():
            self._automaton.add_word(text, (len(text) - 1, token))
            prefixes = (
                reachable.get(text[:end]) for end in range(len(text) - 1, 0, -1)
            )
            self._shorter[token] = next(
                (p for p in prefixes if p is not None), _NO_TOKEN
            )
            self._sizes[token] = len(text)
        self._automaton.make_automaton()
        # The pair-compatibility table is far too large to precompute, so it is populated lazily.
        self._compatibility: dict[int, bool] = {}

    def encode(self, word: str) -> list[int]:
        longest_match = [_NO_TOKEN] * (len(word) + 1)
        for end_pos, (end_offset, token) in self._automaton.iter(word):
            longest_match[end_pos - end_offset] = token
        sizes = self._sizes
        next_prefix = self._shorter
        is_compatible = self._compatible
        tokens = []
        dead_ends = set()
        pos = 0
        token = longest_match[0]
        while pos < len(word):
            if token == _NO_TOKEN:
                dead_ends.add(pos)
                pos -= sizes[tokens[-1]]
                token = next_prefix[tokens.pop()]
            elif (
                pos + sizes[token] in dead_ends
                or tokens
                and not is_compatible(tokens[-1], token)
            ):
                token = next_prefix[token]
            else:
                tokens.append(token)
                pos += sizes[token]
                token = longest_match[pos]
        return tokens

    def _compatible(self, left: int, right: int) -> bool:
        cache_key = left << 32 | right
        if (is_compatible := self._compatibility.get(cache_key)) is None:
            if len(self._compatibility) >= _TABLE_PAIRS:
                self._compatibility.clear()
            is_compatible = self._compatibility[cache_key] = self._stay_apart(
                left, right
            )
        return is_compatible

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check that no merge across the token boundary applies first, undoing merges in reverse order."""
        while self._pair_ranks.get((left, right), rank_limit) >= rank_limit:
            if self._ranks[left] > self._ranks[right]:
                rank_limit = self._ranks[left]
                left = self._parts[left][1]
            elif self._ranks[right] >= 0:
                rank_limit = self._ranks[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False


class Codec:
    """Encodes and decodes chunks of texts. Lookup tables are built lazily on each worker."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _require_byte_level_bpe(spec)
        self._definition = tokenizer_json
        self._cache = WordCache()
        self._word_end = _WORD_END if spec["model"].get("end_of_word_suffix") else ""
        self._has_decoder = spec["decoder"] is not None
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        alternation = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({alternation or '(?!)'})")
        empty_model = {**spec["model"], "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(json.dumps({**spec, "model": empty_model}))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def encode(self, chunk: pa.Array) -> pa.ListArray:
        return self._cache.encode(chunk, self._encode_strings)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token IDs to text. If the tokenizer has no decoder, join the token strings with spaces."""
        flat_ids = ids.flatten().fill_null(_NO_TOKEN).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        offsets = sizes_to_offsets(
            segment_sums(in_vocab, sizes_to_offsets(ids.value_lengths()))
        )
        tokens = to_list_array(offsets, self._spellings.take(flat_ids[in_vocab]))
        if not self._has_decoder:
            return pc.binary_join(tokens, b" ").view(pa.string())
        byte_strings = pc.binary_join(tokens, b"").to_pylist()
        return pa.array(
            [data.decode(errors="replace") for data in byte_strings], pa.string()
        )

    @cached_property
    def _spellings(self) -> pa.BinaryArray:
        """Offset table for decoding: the bytes of all tokens in one buffer, indexed by token ID."""
        vocabulary = json.loads(self._definition)["model"]["vocab"] | self._special
        to_bytes = _token_to_bytes if self._has_decoder else str.encode
        bytes_by_id = {token: to_bytes(text) for text, token in vocabulary.items()}
        return pa.array(
            [bytes_by_id.get(token, b"") for token in range(max(bytes_by_id) + 1)],
            pa.binary(),
        )

    def _encode_strings(self, strings: list[str]) -> pa.ListArray:
        encode_piece = cache(self._encoder.encode)
        return pa.array(
            (self._ids_of(string, encode_piece) for string in strings), _TOKEN_IDS_TYPE
        )

    def _ids_of(
        self, string: str, encode_piece: Callable[[str], list[int]]
    ) -> list[int]:
        ids = []
        for part in self._special_pattern.split(string):
            if part in self._special:
                ids.append(self._special[part])
                continue
            normalized = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            for piece, _ in self._splitter.pre_tokenize_str(normalized):
                ids += encode_piece(piece + self._word_end)
        return ids

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        model = json.loads(self._definition)["model"]
        suffix = model.get("end_of_word_suffix") or ""

        def replace_suffix(token: str) -> str:
            return (
                token.removesuffix(suffix) + self._word_end
                if token.endswith(suffix)
                else token
            )

        # Older tokenizer files store each merge as a single space-separated string.
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return BacktrackingEncoder(
            {replace_suffix(text): token for text, token in model["vocab"].items()},
            [(replace_suffix(left), replace_suffix(right)) for left, right in merges],
        )


def _require_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    decoder = spec["decoder"]
    step_types = [
        step.get("type") for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    ]
    if "merges" not in model or "ByteLevel" not in step_types:
        raise ValueError("the tokenizer must be a byte-level BPE")
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"the decoder {decoder['type']} is not supported")
    if unsupported := [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]:
        raise ValueError(f"the BPE options {unsupported} are not supported")


def _token_to_bytes(token: str) -> bytes:
    """Convert a byte-level token to raw bytes, falling back to UTF-8 for plain-text added tokens."""
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if set(token) <= _CHAR_TO_BYTE.keys()
        else token.encode()
    )
