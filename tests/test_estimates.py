"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from skyledger.audits import queries, volume
from skyledger.audits.payloads import QUANTILES
from skyledger.definitions import expand_subqueries
from skyledger.sources.inputs import read_input_table
from skyledger.sources.tables import Table
from skyledger.weather import MEASURE_KEYS
from tests.support import run_sql, collect_sorted_tuples


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    landed_table = run_sql(
        expand_subqueries("SELECT landed_at::DATE AS day, * FROM $parsed_landed"),
        input_dir,
    )
    values_by_group = {
        (day, key): values
        for day, day_pdf in landed_table.to_pandas().groupby("day")
        for name, key in MEASURE_KEYS.items()
        if (values := sorted(day_pdf[name].dropna()))
    }
    profiles = queries.approx_measure_quantiles(spark, input_dir).collect()
    assert sorted(row[:2] for row in profiles) == sorted(values_by_group)
    for row in profiles:
        values = values_by_group[row[:2]]
        assert row[2:5] == (len(values), values[0], values[-1])
        for name, probability in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            rank_tolerance = 0.01 * len(values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= probability * len(values)
                <= max_rank + rank_tolerance
            )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_distinct_estimates_are_within_tolerance_after_incremental_writes(
    spark, request, tmp_path, tables
):
    input_dir = request.getfixturevalue(tables)
    landed_df = read_input_table(spark, input_dir, "landed_readings")
    sketch_table = Table(
        spark, str(tmp_path), volume.SKETCH_SCHEMA, volume.SKETCH_PARTITION
    )
    volume.write_daily_sketches(
        landed_df.where("landed_at < '2024-03-10'"), sketch_table
    )
    volume.write_daily_sketches(
        landed_df.where("landed_at >= '2024-03-08'"), sketch_table
    )

    rows = collect_sorted_tuples(
        landed_df.selectExpr("date(landed_at)", "city", "obs_time")
    )
    estimates = collect_sorted_tuples(
        volume.estimate_distinct_growth(sketch_table.read())
    )
    assert sorted(day for day, *_ in estimates) == sorted({day for day, *_ in rows})
    for day, row_count, daily_estimate, cumulative_estimate in estimates:
        daily_keys = [row[1:] for row in rows if row[0] == day]
        cumulative_keys = {row[1:] for row in rows if row[0] <= day}
        assert row_count == len(daily_keys)
        assert daily_estimate == pytest.approx(len(set(daily_keys)), rel=0.03)
        assert cumulative_estimate == pytest.approx(len(cumulative_keys), rel=0.03)
