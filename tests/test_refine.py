from datetime import date

import pytest

from skyledger.plans import refine
from skyledger.plans.lakehouse import Lakehouse
from skyledger.plans.maintenance import backfill_days
from skyledger.plans.queries import bronze_compaction
from skyledger.plans.run import run_steps
from skyledger.readings import aggregate_daily, get_latest_readings
from skyledger.sources.inputs import read_input_table, read_input_tables
from skyledger.weather import LANDED_SCHEMA
from tests.support import assert_rows, landed_row, make_payload, collect_sorted_tuples

FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 2, 3))


def collect_daily_means(lake: Lakehouse) -> list[tuple]:
    return collect_sorted_tuples(
        lake.spark.sql(f"SELECT obs_date, avg_temp_c, readings FROM {lake.gold.name}")
    )


def test_an_unexpected_error_is_recorded_and_raised(lake):
    steps = {"first": lambda: 1, "second": lambda: 1 // 0, "third": lambda: 3}
    with pytest.raises(ZeroDivisionError):
        run_steps(steps, lake.runs)
    assert [step["outcome"] for step in lake.runs.read()["steps"]] == [
        "ok",
        "failed",
        "skipped",
    ]
    with pytest.raises(ValueError, match="unknown step"):
        run_steps(steps, lake.runs, "fourth")


def test_merge_into_silver_is_idempotent(spark, lake, odd_dir):
    landed_df, silver_df = read_input_tables(
        spark, odd_dir, "landed_readings", "silver_readings"
    )
    lake.silver.replace(silver_df)
    refine.merge_into_silver(landed_df, lake.silver)
    first_merge_rows = collect_sorted_tuples(lake.silver.read())
    refine.merge_into_silver(landed_df, lake.silver)
    assert_rows(lake.silver.read(), first_merge_rows)


def test_backfill_overwrites_newer_rows_clears_missing_days_and_propagates_to_gold(
    frame, lake
):
    manual_corrections = [
        landed_row("A", hour, make_payload(1), 900) for hour in (0, 24, 48)
    ]
    refine.merge_into_silver(frame(manual_corrections, LANDED_SCHEMA), lake.silver)
    refine.aggregate(lake)
    landed_df = frame(
        [landed_row("A", hour, make_payload(2), 50) for hour in (0, 48)], LANDED_SCHEMA
    )
    for _ in range(2):
        backfill_days(landed_df, lake.silver, FIRST, SECOND)
    assert (refine.check_silver(lake), refine.aggregate(lake)) == (2, 2)
    assert collect_daily_means(lake) == [(FIRST, 2.0, 1), (THIRD, 1.0, 1)]


def test_daily_precipitation_total_is_null_when_all_values_are_null(frame):
    rows = [landed_row("A", hour, make_payload(rain=None), 9) for hour in (0, 0.5)]
    gold_df = aggregate_daily(get_latest_readings(frame(rows, LANDED_SCHEMA)))
    assert_rows(gold_df.select("total_precip_mm", "readings"), [(None, 2)])


def test_bronze_compaction_preserves_latest_readings(spark, odd_dir):
    landed_df = read_input_table(spark, odd_dir, "landed_readings")
    compacted_df = bronze_compaction(spark, odd_dir)
    assert compacted_df.count() < landed_df.count()
    assert_rows(
        get_latest_readings(compacted_df),
        collect_sorted_tuples(get_latest_readings(landed_df)),
    )
