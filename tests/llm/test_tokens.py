"""Tests for BPE and the token store, using the ``tokenizers`` library as the reference."""

import hashlib
import json
import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import bpe
from skyledger.llm.queries import stored_tokens, token_round_trips
from skyledger.llm.re_pair import MAX_IDS_PER_BLOCK, Grammar, compress
from skyledger.llm.token_store import read_documents, read_range, write_tokens
from tests.llm.samples import EDGE_CASE_ROWS
from tests.support import assert_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(bpe.read_tokenizer())


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request) -> str:
    """Return a tokenizer path, covering vocabularies with and without end-of-word markers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def both(tokenizer) -> tuple[Tokenizer, bpe.Codec]:
    return Tokenizer.from_file(tokenizer), bpe.Codec(bpe.read_tokenizer(tokenizer))


def encode_token_ids(ref_tokenizer: Tokenizer, texts) -> list[list[int]]:
    encodings = ref_tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def reference_token_stream(ref_tokenizer: Tokenizer, rows, eos_id: int) -> list[tuple]:
    rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    )
    id_arrays = [
        np.array([*ids, eos_id], "<u4")
        for ids in encode_token_ids(ref_tokenizer, (r[1] for r in rows))
    ]
    offsets = accumulate(map(len, id_arrays), initial=0)
    return [
        (row[0], offset, ids.tobytes())
        for row, offset, ids in zip(rows, offsets, id_arrays, strict=False)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text() | st.text("aehinrst!.' ", max_size=80), min_size=1, max_size=5)
)
def test_backtracking_encoder_matches_reference(both, texts):
    ref_tokenizer, codec = both
    assert codec.encode(pa.array(texts)).to_pylist() == encode_token_ids(
        ref_tokenizer, texts
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(0, 255) | st.integers(0, 51_000)))
def test_decode_matches_reference_including_partial_utf8_sequences(both, ids):
    ref_tokenizer, codec = both
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [ref_tokenizer.decode(ids, skip_special_tokens=False)]


@pytest.mark.parametrize(
    "change",
    [
        {"pre_tokenizer": None},
        {"decoder": {"type": "Metaspace"}},
        {"model": {"type": "WordPiece"}},
        {"model": {"merges": [], "dropout": 0.1}},
    ],
)
def test_rejects_unsupported_tokenizer_config(change):
    with pytest.raises(ValueError, match="byte-level|not supported"):
        bpe.Codec(json.dumps(json.loads(bpe.read_tokenizer()) | change))


def test_merge_order_takes_precedence_over_longest_match():
    vocabulary = {
        token: token_id for token_id, token in enumerate("a b c bc ab abc".split())
    }
    encoder = bpe.BacktrackingEncoder(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")])
    assert encoder.encode("abcab") == [vocabulary[token] for token in ("a", "bc", "ab")]


def test_edge_case_encoding_and_decoding_match_reference(tokenizer, odd_docs):
    ref_tokenizer = Tokenizer.from_file(tokenizer)
    expected = [
        (doc_id, ids, ref_tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, text in EDGE_CASE_ROWS
        for ids in encode_token_ids(ref_tokenizer, [text])
    ]
    encoded_df = bpe.encode(odd_docs, tokenizer, decoded=True)
    assert_rows(encoded_df, expected)
    assert_rows(
        bpe.decode(encoded_df, tokenizer),
        [(doc_id, text) for doc_id, _, text in expected],
    )


def test_decode_skips_null_and_unknown_ids(frame):
    encoded_df = frame(
        [(1, None), (2, [None, -5, 320, 10**6])], "doc_id LONG, ids ARRAY<INT>"
    )
    assert_rows(bpe.decode(encoded_df), [(1, ""), (2, "a</w>")])


def test_corpus_round_trips_match_reference(spark, data_dir, corpus, library):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(library.decode(ids, False)),
        )
        for doc_id, ids in zip(
            corpus.index, encode_token_ids(library, corpus.text), strict=True
        )
    ]
    assert_rows(token_round_trips(spark, data_dir), expected)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 70_000])), st.integers(1, 30), st.data())
def test_grammar_extracts_original_ids_for_any_range(pattern, num_repeats, data):
    ids = pattern * num_repeats
    grammar = Grammar.from_bytes(compress(np.array(ids, int)).to_bytes())
    start, stop = (data.draw(st.integers(0, len(ids) + 3)) for _ in range(2))
    assert grammar.extract().tolist() == ids
    assert grammar.extract(start, stop).tolist() == ids[start:stop]


def test_repetitive_input_compresses_to_few_nested_rules():
    grammar = compress(np.tile(np.arange(16), 4096))
    assert len(grammar.sequence) + grammar.rules.size < 100
    assert grammar.lengths.max() >= 4096


def test_stored_corpus_tokens_match_reference(spark, data_dir, corpus, library):
    stream = reference_token_stream(library, corpus.text.items(), 2)
    expected = [
        (doc_id, offset, len(id_bytes) // 4, zlib.crc32(id_bytes))
        for doc_id, offset, id_bytes in stream
    ]
    assert_rows(stored_tokens(spark, data_dir), expected)


def test_edge_cases_are_stored_in_order_across_partitions(
    spark, odd_docs, set_conf, tmp_path, tokenizer
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_tokens(odd_docs, str(tmp_path), 7, tokenizer, shard_ids=300)
    expected = reference_token_stream(Tokenizer.from_file(tokenizer), EDGE_CASE_ROWS, 7)
    assert_rows(read_documents(spark, str(tmp_path)), expected)


def test_read_range_spans_blocks_and_shards(spark, documents, library, tmp_path):
    [[a, b]] = encode_token_ids(library, ["a b"])
    write_tokens(
        documents([(1, "a " * (MAX_IDS_PER_BLOCK + 1)), (2, "b b")]), str(tmp_path), 2
    )
    chunks = collect_sorted_tuples(
        read_range(spark, str(tmp_path), MAX_IDS_PER_BLOCK - 2, MAX_IDS_PER_BLOCK + 3)
    )
    assert chunks == [
        (MAX_IDS_PER_BLOCK - 2, [a, a]),
        (MAX_IDS_PER_BLOCK, [a, 2]),
        (MAX_IDS_PER_BLOCK + 2, [b]),
    ]


def test_empty_input_returns_no_rows(spark, documents, tmp_path):
    write_tokens(documents([]), str(tmp_path), 2)
    assert read_documents(spark, str(tmp_path)).collect() == []
    assert bpe.decode(bpe.encode(documents([]))).collect() == []
