import re

import numpy as np
import pytest

from skyledger.llm.decontamination import (
    HammingIndex,
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from skyledger.llm.queries import benchmark_leaks
from tests.llm.samples import BENCHMARK_SCHEMA, LONG_TEXT, EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows, get_physical_plan, collect_sorted_tuples


def codes(start: int, count: int) -> str:
    """Return a text of distinct, equal-length words so that all shingles have equal weight."""
    return " ".join(f"w{i:04}" for i in range(start, start + count))


@pytest.mark.parametrize(
    ("radius", "blocks"), [(3, 4), (14, 5), (19, 5), (15, 8), (20, 9)]
)
def test_hamming_index_search_matches_brute_force(radius, blocks):
    rng = np.random.default_rng(1)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    flip_mask = rng.random((300, 64)).argsort(axis=1) < rng.integers(
        radius - 1, radius + 2, (300, 1)
    )
    queries = fingerprints ^ np.packbits(flip_mask).view(np.uint64)
    distances = np.bitwise_count(queries[:, None] ^ fingerprints)
    expected = {(i, j, distances[i, j]) for i, j in np.argwhere(distances <= radius)}
    assert HammingIndex(fingerprints, radius, blocks).search(queries) == expected


def test_corpus_benchmark_leaks_match_substring_search(spark, data_dir, corpus):
    def normalize_text(text: str) -> str:
        return f" {' '.join(re.findall(r'\w+', text.casefold()))} "

    benchmark_rows = collect_sorted_tuples(
        spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    items = [(item_id, normalize_text(text)) for item_id, text in benchmark_rows]
    texts = corpus.text.map(normalize_text).items()
    expected = [
        (doc_id, i) for doc_id, text in texts for i, item in items if item in text
    ]
    assert expected
    assert_rows(benchmark_leaks(spark, data_dir).select("doc_id", "item_id"), expected)


def test_matching_tolerates_case_punctuation_and_small_edits(frame, documents):
    item = codes(0, 54)
    rows = [
        (1, f"{codes(500, 7)} {item.upper().replace(' ', '!! | ')}"),
        (2, item.replace("w0020", "other")),
        (3, item.replace("w0020", "other").replace("w0040", "other")),
        (4, codes(0, 44)),
        (5, codes(0, 43)),
        (6, codes(0, 27)),
        (7, codes(27, 27)),
    ]
    matches_df = find_contamination(
        documents(rows), frame([(8, item)], BENCHMARK_SCHEMA), MatchConfig(radius=24)
    )
    assert_rows(
        matches_df.drop("distance"),
        [(1, 8, 7, 1.0), (2, 8, 0, 45 / 55), (4, 8, 0, 0.8)],
    )
    assert "Exchange" not in get_physical_plan(matches_df)


def test_recall_is_high_at_similarity_threshold(frame, documents):
    items = [(item_id, codes(49 * item_id, 49)) for item_id in range(200)]
    # Replacing one word changes 5 of 45 shingles, giving a Jaccard similarity of exactly 0.8.
    near_duplicates = [
        (item_id * 100 + position, item.replace(item.split()[position], "other"))
        for item_id, item in items
        for position in range(4, 44, 4)
    ]
    matches = collect_sorted_tuples(
        find_contamination(documents(near_duplicates), frame(items, BENCHMARK_SCHEMA))
    )
    assert all(
        (item_id, score) == (doc_id // 100, 0.8)
        for doc_id, item_id, _, _, score in matches
    )
    assert len(matches) >= 0.995 * len(near_duplicates)


@pytest.mark.parametrize(
    "part_bytes", [1 << 20, 500], ids=["one part", "several parts"]
)
def test_handles_edge_case_documents_and_benchmark_items(frame, odd_docs, part_bytes):
    excerpt = " ".join(LONG_TEXT.split()[16_370:16_400])
    items = [
        (1, excerpt),
        (1, excerpt),
        (None, generate_text(90, 5)),
        (2, None),
        (3, "x"),
        (4, generate_text(80, 2)),
    ]
    benchmark_df = frame(items, BENCHMARK_SCHEMA)
    config = MatchConfig(part_bytes=part_bytes)
    matches_df = find_contamination(odd_docs, benchmark_df, config).select(
        "doc_id", "item_id", "first_word"
    )
    assert_rows(
        matches_df,
        [(8, 1, 16_370), (None, None, 0), (9, 4, 0), (9, 4, 0), (2**63 - 1, 4, 0)],
    )
    clean_df = drop_contaminated(odd_docs, benchmark_df, config)
    assert (clean_df.columns, clean_df.count()) == (
        odd_docs.columns,
        len(EDGE_CASE_ROWS) - 5,
    )


def test_empty_benchmark_or_documents_return_no_rows(frame, documents, odd_docs):
    assert find_contamination(odd_docs, frame([], BENCHMARK_SCHEMA)).collect() == []
    assert (
        find_contamination(
            documents([]), frame([(1, codes(0, 9))], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
