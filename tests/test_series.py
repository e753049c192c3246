import random
from datetime import timedelta

import pytest

from skyledger.functions.times import HOUR
from skyledger.operators import series
from skyledger.operators.ordering import sort_with_row_numbers
from skyledger.operators.series import SEGMENT_ROWS_CONF_KEY, SegmentedSeries
from skyledger.operators.trailing import with_trailing_aggregates
from tests.support import assert_rows, at_hour, get_physical_plan

SCHEMA = "key STRING, place BIGINT, value BIGINT"


@pytest.fixture(params=[False, True], ids=["whole", "split"])
def split(request, set_conf) -> bool:
    if request.param:
        set_conf(SEGMENT_ROWS_CONF_KEY, 5)
    return request.param


def make_skewed_rows() -> list[tuple]:
    """Generate two long series (one with a null key) and two short ones, with runs of nulls."""
    rng = random.Random(3)
    return [
        (key, position, None if position % 100 < 40 else rng.randrange(-3, 4))
        for key, length in [("hot", 400), (None, 150), ("short", 4), ("single", 1)]
        for position in sorted(rng.sample(range(-500, 500), length))
    ]


def total(agg_func, values):
    non_null_values = [value for value in values if value is not None]
    return agg_func(non_null_values) if non_null_values else None


def test_scans_match_a_reference_loop_over_each_series(frame, split):
    rows = make_skewed_rows()
    df = frame(rows, SCHEMA)
    segmented_series = SegmentedSeries(df, ["key"], ["place"])
    scanned_df = segmented_series.scan(
        df,
        before=series.lag_row("value"),
        after=series.lead_row("value"),
        so_far=series.running_agg("sum", "value"),
        best_before=series.preceding_agg("max", "value"),
        least_after=series.following_agg("min", "value"),
        everything=series.series_agg("sum", "value"),
    )
    expected = []
    for key, position, value in rows:
        preceding = [v for k, p, v in rows if k == key and p < position]
        following = [v for k, p, v in rows if k == key and p > position]
        neighbours = {"value": preceding[-1]} if preceding else None, (
            {"value": following[0]} if following else None
        )
        aggregates = (
            total(sum, [*preceding, value]),
            total(max, preceding),
            total(min, following),
        )
        series_sum = total(sum, [*preceding, value, *following])
        expected.append((key, position, value, *neighbours, *aggregates, series_sum))
    assert segmented_series.is_split == split
    assert_rows(scanned_df, expected)


def test_preceding_agg_excludes_rows_with_the_same_sort_key(frame, split):
    df = frame(
        [("a", position, position) for position in range(100) for _ in range(3)], SCHEMA
    )
    scanned_df = SegmentedSeries(df, ["key"], ["place"]).scan(
        df, known=series.preceding_agg("max", "value")
    )
    assert scanned_df.filter("NOT (known <=> nullif(place, 0) - 1)").isEmpty()


def test_a_run_continues_across_segments(frame, split):
    df = frame([("a", position, position // 90) for position in range(200)], SCHEMA)
    runs_df = SegmentedSeries(df, ["key"], ["place"]).number_runs(
        df, ["value"], "value = before.value"
    )
    assert_rows(runs_df.groupBy("run_no").count(), [(1, 90), (2, 90), (3, 20)])


def test_order_statistics_respect_weights(frame, split):
    histogram = [("a", position, position % 3 + 1) for position in range(200)]
    values = [position for _, position, weight in histogram for _ in range(weight)]
    df = frame(histogram, SCHEMA)
    segmented_series = SegmentedSeries(df, ["key"], ["place"])
    stats_df = segmented_series.order_statistics(df, "value", mid="n DIV 2", top="n")
    assert_rows(
        stats_df.selectExpr("max(mid)", "max(top)"),
        [(values[len(values) // 2 - 1], 199)],
    )


def test_hot_key_is_split_across_partitions(spark):
    df = spark.range(1_500_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 3000) AS key", "id AS place"
    )
    scanned_df = SegmentedSeries(df, ["key"], ["place"]).scan(
        df, number=series.running_agg("sum", "1")
    )
    hot_key_df = scanned_df.selectExpr("*", "spark_partition_id() AS task").filter(
        "key = -1"
    )
    assert hot_key_df.select("task").distinct().count() >= 4
    assert hot_key_df.filter("number != place / 3 + 1").isEmpty()


def test_trailing_window_excludes_lower_bound_and_includes_current_row(frame, split):
    rng = random.Random(4)
    hours = rng.sample([step / 4 for step in range(-200, 400)], 450)
    rows = [
        (rng.choice("aaaab"), at_hour(hour), rng.choice([None, 1, 5, -2]))
        for hour in hours
    ]
    aggregates = {
        "total": ("sum", "value"),
        "least": ("min", "value"),
        "count": ("sum", "1"),
    }
    df = frame(rows, "key STRING, time TIMESTAMP, value BIGINT")
    expected = []
    for key, time, value in rows:
        window = [
            v for k, t, v in rows if k == key and time - timedelta(days=1) < t <= time
        ]
        expected.append(
            (key, time, value, total(sum, window), total(min, window), len(window))
        )
    assert_rows(
        with_trailing_aggregates(df, ["key"], "time", 24 * HOUR, aggregates), expected
    )


def test_sorted_report_numbers_rows_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    report_df = sort_with_row_numbers(
        spark.range(1000).selectExpr("id * 7 % 1000 AS key"), ["key"], "line"
    )
    assert report_df.rdd.getNumPartitions() > 1
    assert "Window" not in get_physical_plan(report_df)
    assert [tuple(row) for row in report_df.collect()] == [
        (key + 1, key) for key in range(1000)
    ]
