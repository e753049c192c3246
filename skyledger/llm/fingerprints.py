"""Document fingerprinting with a homomorphic multiset hash, built from native Spark expressions.

Each paragraph is hashed with SHA-512 into a vector of 64 signed 16-bit integers (lanes). A
fingerprint is the element-wise sum of its paragraph vectors modulo 2**32, so it is independent of
paragraph order and can be updated incrementally: ``insert`` adds paragraphs and ``delete``
subtracts them. Document fingerprints sum in the same way to the fingerprint of a collection.

Paragraphs are compared by exact text, and every occurrence of a duplicate counts. Null, empty and
separator-only texts have an all-zero fingerprint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import text_or_empty

NUM_DIMENSIONS = 64
LINE_BREAK = "\n"

_DIMENSIONS_PER_DIGEST = 32


def fingerprint(text: Column | str, separator: str = LINE_BREAK) -> Column:
    """Compute a text's fingerprint as an integer array. ``separator`` is a regular expression."""
    paragraphs = F.array_remove(F.split(text_or_empty(text), separator), "")
    return F.aggregate(
        paragraphs,
        F.array_repeat(F.lit(0).cast("long"), NUM_DIMENSIONS),
        lambda acc, paragraph: F.zip_with(
            acc, _paragraph_vector(paragraph), lambda a, b: a + b
        ),
        lambda acc: F.transform(acc, _wrap_to_int32),
    )


def insert(base: Column | str, delta: Column | str) -> Column:
    """Return the ``base`` fingerprint after adding the paragraphs whose fingerprint is ``delta``."""
    return F.zip_with(base, delta, lambda a, b: _wrap_to_int32(a.cast("long") + b))


def delete(base: Column | str, delta: Column | str) -> Column:
    """Return the ``base`` fingerprint after removing the paragraphs whose fingerprint is ``delta``."""
    return F.zip_with(base, delta, lambda a, b: _wrap_to_int32(a.cast("long") - b))


def fingerprint_similarity(a: Column | str, b: Column | str) -> Column:
    """Estimate the fraction of shared paragraphs, from 0 to 1. Only identical fingerprints score 1.

    The lanes are random projections of the paragraph counts, so their Tanimoto coefficient
    approximates that of the counts to within about 0.1. This holds until a lane overflows, which
    requires 65,536 copies of one paragraph.
    """
    dot_product = F.greatest(
        _array_sum(F.zip_with(a, b, lambda x, y: x.cast("double") * y)), F.lit(0.0)
    )
    squared_distance = _array_sum(
        F.zip_with(a, b, lambda x, y: (x.cast("double") - y) ** 2)
    )
    return 1 - squared_distance / F.greatest(dot_product + squared_distance, F.lit(1.0))


def to_hex(vector: Column | str) -> Column:
    """Serialize a fingerprint as a 512-character hex string."""
    hex_lanes = F.transform(
        vector, lambda lane: F.hex(lane.cast("long") + 2**33).substr(-8, 8)
    )
    return F.lower(F.array_join(hex_lanes, ""))


def from_hex(hex_string: Column | str) -> Column:
    """Parse a fingerprint serialized by ``to_hex``."""
    hex_lanes = F.regexp_extract_all(hex_string, F.lit(".{8}"), 0)
    return F.transform(
        hex_lanes, lambda lane: _wrap_to_int32(F.conv(lane, 16, 10).cast("long"))
    )


def collection_fingerprints(
    docs: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the combined ``fingerprint`` of all texts, grouped by ``group_cols``.

    Use it to check whether two tables contain the same paragraphs, regardless of order or document
    boundaries. Null keys form a group. Without ``group_cols`` there is one row, even for empty input.
    """
    fingerprints_df = docs.select(*group_cols, fingerprint("text").alias("fingerprint"))
    lane_sums = (F.sum(F.col("fingerprint")[lane]) for lane in range(NUM_DIMENSIONS))
    combined = F.transform(
        F.array(*lane_sums), lambda total: _wrap_to_int32(F.coalesce(total, F.lit(0)))
    )
    return fingerprints_df.groupBy(*group_cols).agg(combined.alias("fingerprint"))


def _paragraph_vector(paragraph: Column) -> Column:
    def split_digest(digest: Column) -> Column:
        hex_chunks = (digest.substr(start, 16) for start in range(1, 128, 16))
        return F.array(*(F.conv(chunk, 16, -10).cast("long") for chunk in hex_chunks))

    def unpack_lanes(packed: Column) -> Column:
        return F.array(
            *(F.shiftright(F.shiftleft(packed, shift), 48) for shift in (0, 16, 32, 48))
        )

    salted = (
        F.concat(F.lit(str(salt)), paragraph)
        for salt in range(NUM_DIMENSIONS // _DIMENSIONS_PER_DIGEST)
    )
    digests = F.array(*(F.sha2(text, 512) for text in salted))
    return F.flatten(
        F.transform(F.flatten(F.transform(digests, split_digest)), unpack_lanes)
    )


def _wrap_to_int32(lane: Column) -> Column:
    """Wrap a long to a signed 32-bit integer, modulo 2**32."""
    return F.shiftright(F.shiftleft(lane, 32), 32).cast("int")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
