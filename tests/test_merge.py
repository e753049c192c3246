from math import nan

from skyledger.operators.grouping import (
    prefilter_latest_candidates,
    find_duplicate_keys,
    latest_per_key,
    top_n_per_key,
)
from skyledger.operators.merge import (
    merge_if_newer,
    upsert_in_order,
    upsert_with_timestamp,
)
from tests.support import assert_rows, get_physical_plan

SCHEMA = "key STRING, value DOUBLE, version INT"


def test_latest_per_key_orders_by_version_then_value(frame):
    rows = [
        ("newer null", 1.0, 1),
        ("newer null", None, 2),
        ("tie", None, 1),
        ("tie", -5.0, 1),
        ("nan", nan, 1),
        ("nan", 9.0, 1),
        (None, 9.0, None),
        (None, 1.0, 0),
    ]
    assert_rows(
        latest_per_key(frame(rows, SCHEMA), ["key"], ["version"]),
        [("newer null", None, 2), ("tie", -5.0, 1), ("nan", nan, 1), (None, 1.0, 0)],
    )


def test_hot_keys_are_reduced_before_the_shuffle(spark):
    df = spark.range(10).selectExpr("id % 2 AS key", "id AS version")
    assert "partial_max" in get_physical_plan(latest_per_key(df, ["key"], ["version"]))
    assert "3, Partial" in get_physical_plan(
        top_n_per_key(df, ["key"], ["version"], 3, "place")
    )


def test_prefilter_keeps_latest_rows_per_partition_including_ties(spark):
    df = spark.range(0, 40, 1, 2).selectExpr("'a' AS key", "id DIV 2 AS version")
    assert_rows(
        prefilter_latest_candidates(df, ["key"], ["version"]), [("a", 9), ("a", 19)] * 2
    )


def test_prefilter_orders_null_lowest_and_nan_highest(frame):
    latest_rows = [
        ("a", float("nan"), 1),
        (None, -1.0, None),
        ("b", None, 2),
        ("c", None, None),
    ]
    superseded_rows = [
        ("a", 9.0, 5),
        ("a", None, 7),
        (None, None, 3),
        ("b", None, 1),
        ("b", None, None),
    ]
    df = frame(
        superseded_rows + latest_rows, "key STRING, first DOUBLE, second INT"
    ).coalesce(1)
    assert_rows(
        prefilter_latest_candidates(df, ["key"], ["first", "second"]), latest_rows
    )


def test_duplicate_keys_treat_null_as_a_value(frame):
    df = frame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "key STRING")
    assert_rows(find_duplicate_keys(df, ["key"]), [("a", 3), (None, 2)])


def test_merge_replaces_a_row_only_with_a_strictly_later_version(frame):
    # Each key maps to its (target, source, expected) rows, each given as (value, version).
    cases = {
        "inserted": (None, (2, 5), (2, 5)),
        "untouched": ((1, 5), None, (1, 5)),
        "later": ((1, 5), (2, 6), (2, 6)),
        "later null": ((1, 5), (None, 6), (None, 6)),
        "equal": ((1, 5), (2, 5), (1, 5)),
        "earlier": ((1, 5), (2, 4), (1, 5)),
        "offered without version": ((1, 5), (2, None), (1, 5)),
        "stored without version": ((1, None), (2, 6), (1, None)),
    }
    target_rows, source_rows, expected = (
        [(key, *case[i]) for key, case in cases.items() if case[i]] for i in range(3)
    )
    merged_df = merge_if_newer(
        frame(target_rows, SCHEMA), frame(source_rows, SCHEMA), ["key"], "version"
    )
    assert_rows(merged_df, expected)
    assert_rows(
        merge_if_newer(merged_df, frame(source_rows, SCHEMA), ["key"], "version"),
        expected,
    )


def test_merge_compares_each_target_duplicate_and_never_matches_null_keys(frame):
    target_df = frame(
        [("a", 1.0, 1), ("a", 1.0, 1), ("a", 3.0, 9), (None, 1.0, 1)], SCHEMA
    )
    source_df = frame([("a", 2.0, 5), (None, 2.0, 5)], SCHEMA)
    assert_rows(
        merge_if_newer(target_df, source_df, ["key"], "version"),
        [("a", 2.0, 5), ("a", 2.0, 5), ("a", 3.0, 9), (None, 1.0, 1), (None, 2.0, 5)],
    )


def test_upsert_sets_timestamp_only_on_insert_or_value_change(frame):
    target_values = {
        "kept": 1.0,
        "same": 1.0,
        "changed": 1.0,
        "nulled": 1.0,
        "still null": None,
    }
    source_values = {
        "new": None,
        "same": 1.0,
        "changed": 2.0,
        "nulled": None,
        "still null": None,
    }
    target_df = frame([(key, value, 0) for key, value in target_values.items()], SCHEMA)
    source_df = frame(source_values.items(), "key STRING, value DOUBLE")
    changed_keys = {"new", "changed", "nulled"}
    assert_rows(
        upsert_with_timestamp(
            target_df, source_df, ["key"], ["value"], "version", now="7"
        ),
        [
            (key, value, 7 if key in changed_keys else 0)
            for key, value in (target_values | source_values).items()
        ],
    )


def test_upsert_in_order_keeps_timestamp_of_last_value_change(frame):
    histories = {
        "same": [1.0, 1.0],
        "there and back": [2.0, 1.0, 1.0],
        "new": [None, None],
    }
    updates = [
        (key, value, sequence_no, sequence_no)
        for key, values in histories.items()
        for sequence_no, value in enumerate(values, 1)
    ]
    merged_df = upsert_in_order(
        frame([("same", 1.0, 50), ("there and back", 1.0, 50)], SCHEMA),
        frame(updates[::-1], f"{SCHEMA}, turn INT"),
        keys=["key"],
        values=["value"],
        order=["turn"],
    )
    assert_rows(
        merged_df, [("same", 1.0, 50), ("there and back", 1.0, 2), ("new", None, 1)]
    )
