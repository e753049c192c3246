"""Tests for exact-match string lookup, using synthetic data."""

import pyarrow as pa
import pytest

from skyledger.llm.lookup import StringIndex

# These strings collide: they differ only in bytes that the bucket hash ignores.
SIMILAR_STRINGS = [f"{'a' * 10}{i:03d}{'z' * 40}" for i in range(300)]
SHORT_STRINGS = ["", "\0", "a", "a\0", "é", "12345678", "123456789"]
MANY_STRINGS = [f"word {i % 30_000}" for i in range(70_000)]


@pytest.mark.parametrize(
    "known",
    [
        [],
        [""] * 3,
        SHORT_STRINGS * 2,
        SIMILAR_STRINGS[::2] * 2,
        MANY_STRINGS + SIMILAR_STRINGS,
    ],
)
def test_lookup_and_dictionary_encoding_use_first_occurrence(known):
    index = StringIndex(pa.array(["left out", *known])[1:])
    first_positions = {
        string: position for position, string in reversed(list(enumerate(known)))
    }
    queries = ["left out", *SHORT_STRINGS, *SIMILAR_STRINGS, *MANY_STRINGS]
    assert index.places_of(pa.array(queries)).tolist() == [
        first_positions.get(s, -1) for s in queries
    ]
    assert index.places_of(pa.array([], pa.string())).tolist() == []
    distinct, codes = index.distinct()
    assert distinct.to_pylist() == list(dict.fromkeys(known))
    assert distinct.take(codes).to_pylist() == known
