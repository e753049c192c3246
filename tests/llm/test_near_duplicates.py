import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.minhash import estimated_similarity, minhash_sketch
from skyledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from skyledger.llm.queries import near_duplicates
from skyledger.operators.components import label_local_components
from tests.llm.samples import EDGE_CASE_ROWS, replace_random_words, generate_text
from tests.support import assert_rows


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets = [shingles(text, width) for _, text in rows]
    edges = [
        (i, j)
        for i, a in enumerate(shingle_sets)
        for j, b in enumerate(shingle_sets[:i])
        if a and 0.7 < len(b) / len(a) < 1.4 and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    roots = label_local_components(*np.array(edges, int).reshape(-1, 2).T, len(rows))
    return [
        (row[0], len(shingle_set), rows[root][0], row == rows[root])
        for row, shingle_set, root in zip(rows, shingle_sets, roots, strict=True)
    ]


def numbers(start: int, count: int) -> str:
    return " ".join(map(str, range(start, start + count)))


def test_corpus_near_duplicates_match_brute_force(spark, data_dir, corpus):
    assert_rows(
        near_duplicates(spark, data_dir), brute_force(list(corpus.text.items()), 4)
    )


def test_edge_cases_chains_thresholds_and_large_clusters_match_brute_force(documents):
    transitive_chain = [numbers(1000 + 9 * step, 100) for step in range(40)]
    threshold_cases = [
        numbers(5000, 104),
        numbers(5000, 84),
        numbers(6000, 104),
        numbers(6000, 83),
    ]
    edited_copies = [
        replace_random_words(generate_text(200, 7), 1 + seed % 6, seed)
        for seed in range(400)
    ]
    normalization_cases = ["Two  WORDS\n", "two words", "words two", "É", "é"]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [*transitive_chain, *threshold_cases, *edited_copies, *normalization_cases],
            100,
        ),
    ]
    expected = brute_force(rows, 5)
    assert {(139, 96, 100, False), (141, 80, 140, False), (143, 79, 143, True)} < set(
        expected
    )
    assert_rows(near_duplicate_groups(documents(rows)).drop("row_key"), expected)


def test_deduplication_keeps_one_complete_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs, SimilarityConfig(4))
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), set(EDGE_CASE_ROWS[:-1]))


def test_empty_input_returns_no_rows(documents):
    assert near_duplicate_groups(documents([])).collect() == []


def test_minhash_signatures_estimate_jaccard_similarity(frame):
    shifts = [0, 100, 400, 1000]
    pairs_df = frame(
        [(numbers(0, 1000), numbers(s, 1000)) for s in shifts], "a STRING, b STRING"
    )
    signatures_df = pairs_df.select(
        *(minhash_sketch(column, 1)["signature"].alias(column) for column in "ab")
    )
    estimates_df = signatures_df.select(estimated_similarity(F.col("a"), F.col("b")))
    actual = [row[0] for row in estimates_df.collect()]
    assert actual == pytest.approx([(1000 - s) / (1000 + s) for s in shifts], abs=0.1)
