import hashlib
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import fingerprints as fp
from tests.llm.samples import EDGE_CASE_ROWS
from tests.support import assert_rows, get_physical_plan


def reference_fingerprint(text: str | None) -> list[int]:
    total = np.zeros(fp.NUM_DIMENSIONS, np.int64)
    for paragraph in filter(None, (text or "").split("\n")):
        digests = (
            hashlib.sha512(f"{salt}{paragraph}".encode()).digest() for salt in (0, 1)
        )
        total += struct.unpack(">64h", b"".join(digests))
    return total.astype(np.int32).tolist()


def of(text: str | None):
    return fp.fingerprint(F.lit(text))


def test_edge_cases_match_reference_without_python_udf_or_shuffle(odd_docs):
    result_df = odd_docs.select(
        "doc_id", fp.from_hex(fp.to_hex(fp.fingerprint("text")))
    )
    assert_rows(
        result_df,
        [(doc_id, reference_fingerprint(text)) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert not any(
        keyword in get_physical_plan(result_df) for keyword in ("Python", "Exchange")
    )


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    reordered_matches = of("a\nb\n\nc") == of("c\na\nb\n")
    duplicated_matches = of("a\na") == of("a")
    assert tuple(
        spark.range(1).select(reordered_matches, duplicated_matches).first()
    ) == (True, False)


def test_incremental_update_matches_full_recompute(spark):
    updated = fp.insert(fp.delete(of("a\nb\nc"), of("b")), of("d\ne"))
    assert spark.range(1).select(updated).first()[0] == reference_fingerprint(
        "a\nc\nd\ne"
    )


def test_delete_reverses_insert_after_integer_overflow(spark):
    max_vector = F.array_repeat(F.lit(2**31 - 1), fp.NUM_DIMENSIONS)
    assert (
        spark.range(1)
        .select(fp.delete(fp.insert(max_vector, of("a")), of("a")) == max_vector)
        .first()[0]
    )


@pytest.mark.parametrize(("shift", "share"), [(0, 1), (10, 0.5), (30, 0)])
def test_similarity_estimates_paragraph_overlap_within_tolerance(spark, shift, share):
    def fingerprint_sequence(start: str):
        return fp.fingerprint(
            F.expr(f"array_join(sequence({start}, {start} + 29), '\\n')")
        )

    similarity_df = spark.range(0, 20_000, 100).select(
        fp.fingerprint_similarity(
            fingerprint_sequence("id"), fingerprint_sequence(f"id + {shift}")
        )
    )
    assert np.sqrt(np.mean((np.array(similarity_df.collect()) - share) ** 2)) < 0.1


def test_empty_text_matches_null_but_not_nonempty_text(spark):
    similarity_df = spark.range(1).select(
        fp.fingerprint_similarity(of(""), of(None)),
        fp.fingerprint_similarity(of(""), of("a")),
    )
    assert tuple(similarity_df.first()) == (1, 0)


def test_collection_fingerprint_matches_concatenated_documents(odd_docs, documents):
    expected = reference_fingerprint(
        "\n".join(text or "" for _, text in EDGE_CASE_ROWS)
    )
    assert_rows(fp.collection_fingerprints(odd_docs, ["source"]), [(None, expected)])
    assert_rows(
        fp.collection_fingerprints(documents([])), [(reference_fingerprint(""),)]
    )
