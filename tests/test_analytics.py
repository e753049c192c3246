"""Boundary tests for the weather reports, using inputs small enough to verify by hand."""

import random
from datetime import date, timedelta

import pytest

from skyledger.analytics import daily, forecasts, hourly, queries, regions
from skyledger.weather import (
    CITY_SCHEMA,
    RESPONSE_SCHEMA,
    SERVING_SCHEMA,
    SILVER_SCHEMA,
)
from tests.odd_tables import write_tables
from tests.support import (
    assert_matches_definition,
    assert_rows,
    at_hour,
    response_row,
    silver_row,
)

KM_PER_DEGREE = 111.195


def day(offset: int) -> date:
    return date(2024, 3, 1) + timedelta(offset)


@pytest.fixture
def serving(frame):
    """Return a factory that builds the serving table, using each city's daily values for all six measures."""
    return lambda **values_by_city: frame(
        [
            (city, day(offset), *[float(value)] * 6, 24, at_hour(0))
            for city, values in values_by_city.items()
            for offset, value in enumerate(values)
        ],
        SERVING_SCHEMA,
    )


@pytest.fixture
def along_equator(frame):
    """Return a factory that builds cities on the equator from their eastward offsets in kilometres."""
    return lambda **offsets_km: frame(
        [
            (city, 0.0, offset_km / KM_PER_DEGREE)
            for city, offset_km in offsets_km.items()
        ],
        CITY_SCHEMA,
    )


def test_interpolates_only_gaps_up_to_six_hours(frame):
    rows = [silver_row("A", hour, float(hour)) for hour in (0, 6, 13)]
    expected = [(at_hour(hour), float(hour), "observed") for hour in (0, 6, 13)]
    expected += [(at_hour(hour), float(hour), "interpolated") for hour in range(1, 6)]
    expected += [(at_hour(hour), None, "missing") for hour in range(7, 13)]
    assert_rows(
        hourly.interpolate_hourly_temperatures(frame(rows, SILVER_SCHEMA)).drop("city"),
        expected,
    )


def test_multi_year_gap_yields_one_row_per_hour(frame):
    silver_df = frame(
        [silver_row("A", hour, 1.0) for hour in (0.5, 20_000)], SILVER_SCHEMA
    )
    hours_df = hourly.interpolate_hourly_temperatures(silver_df).select("hour_start")
    assert_rows(hours_df, [(at_hour(hour),) for hour in range(1, 20_001)])


def test_rain_event_spans_gaps_up_to_three_hours(frame):
    rows = [
        silver_row("A", hour, None, rain)
        for hour, rain in [(0, 1.0), (3, 2.0), (6.1, 4.0)]
    ]
    assert_rows(
        hourly.find_rain_events(frame(rows, SILVER_SCHEMA)),
        [
            ("A", at_hour(0), at_hour(3), 2, 3.0, 2.0, at_hour(3)),
            ("A", at_hour(6.1), at_hour(6.1), 1, 4.0, 4.0, at_hour(6.1)),
        ],
    )


def test_rolling_window_excludes_reading_exactly_24_hours_old(frame):
    silver_df = frame(
        [silver_row("A", hour, float(hour)) for hour in (0, 23, 24)], SILVER_SCHEMA
    )
    result_df = hourly.compute_rolling_weather(silver_df).select(
        "obs_time", "readings", "avg_temp_c"
    )
    assert_rows(
        result_df,
        [(at_hour(0), 1, 0.0), (at_hour(23), 2, 11.5), (at_hour(24), 2, 23.5)],
    )


def test_solar_day_offset_changes_at_seven_and_a_half_degrees_east(frame):
    cities_df = frame([("A", 0.0, 7.4), ("B", 0.0, 7.5)], CITY_SCHEMA)
    silver_df = frame([silver_row(city, 23, 1.0) for city in "AB"], SILVER_SCHEMA)
    result_df = hourly.aggregate_by_solar_day(silver_df, cities_df).select(
        "city", "local_date", "offset_hours"
    )
    assert_rows(result_df, [("A", day(0), 0), ("B", day(1), 1)])


def test_diurnal_profile_ignores_out_of_range_values(frame):
    readings = [(0, 1.0, 0.0), (24, 3.0, 0.1), (48, 60.1, -1.0)]
    silver_df = frame(
        [silver_row("A", *reading) for reading in readings], SILVER_SCHEMA
    )
    assert_rows(
        hourly.compute_diurnal_profile(silver_df), [("A", 0, 3, 2.0, 2**0.5, 0.5)]
    )


def test_forecast_error_is_measured_against_later_observation(frame):
    forecast_response = response_row(1, "A", 1, [1, 3], temperature_2m=[0, 7])
    observation_response = response_row(2, "A", 3, [1, 3], temperature_2m=[9, 9])
    result_df = forecasts.compute_error_by_lead_time(
        frame([forecast_response, observation_response], RESPONSE_SCHEMA)
    )
    assert_rows(result_df, [(2, 1, -2.0, 2.0, 2.0)])


def test_cities_within_15_km_are_clustered_transitively(along_equator):
    result_df = regions.cluster_cities(along_equator(A=0, B=14.99, C=29.98, D=44.99))
    assert_rows(
        result_df,
        [("A", "A", 3, 1), ("B", "A", 3, 2), ("C", "A", 3, 1), ("D", "D", 1, 0)],
    )


def test_rain_systems_link_only_readings_within_one_hour_and_25_km(
    frame, along_equator
):
    wet_readings = [("A", 0.5), ("B", 1.5), ("A", 2.6), ("C", 1.5)]
    silver_df = frame(
        [silver_row(city, hour, None, 1.0) for city, hour in wet_readings],
        SILVER_SCHEMA,
    )
    result_df = regions.find_rain_systems(silver_df, along_equator(A=0, B=24.99, C=50))
    assert_rows(
        result_df.select("first_city", "start_time", "wet_readings"),
        [("A", at_hour(0.5), 2), ("A", at_hour(2.6), 1), ("C", at_hour(1.5), 1)],
    )


def test_scattered_and_widespread_rain_in_dense_region_match_sql_definition(
    spark, tmp_path
):
    rng = random.Random(4)
    cities = [
        (f"c{index}", rng.uniform(0, 0.8), rng.uniform(0, 0.8)) for index in range(300)
    ]
    rows = [
        silver_row(city, hour + rng.choice([0, 0.5]), None, 1.0)
        for city, _, _ in cities
        for hour in range(20)
        if rng.random() < (0.3 if hour == 10 else 0.015)
    ]
    input_dir = write_tables(tmp_path, cities=cities, silver_readings=rows)
    assert_matches_definition(spark, queries.rain_systems, input_dir)


def test_heat_wave_requires_three_days_and_one_month_of_history(serving):
    serving_df = serving(
        A=[0] * 27 + [5, 7, 6], brief=[0] * 28 + [5, 7], young=[0] * 26 + [5, 7, 6]
    )
    assert_rows(
        daily.find_heat_waves(serving_df), [("A", day(27), day(29), 3, 0.0, 7.0)]
    )


def test_dry_spell_requires_ten_days_below_one_millimetre(serving):
    result_df = daily.find_dry_spells(serving(A=[0.9] * 10 + [1] + [0] * 9))
    assert_rows(result_df, [("A", day(0), day(9), 10, 9.0)])


def test_record_high_must_exceed_thirty_prior_days(serving):
    result_df = daily.find_record_days(serving(A=[0] * 29 + [1, 1, 2]))
    assert_rows(result_df, [("A", day(31), "high", 2.0, 1.0, day(29))])


def test_anomaly_requires_twenty_prior_days(serving):
    result_df = daily.compute_temperature_anomalies(serving(A=[0, 2] * 10 + [4]))
    assert_rows(result_df, [("A", day(20), 4.0, 20, 1.0, 3.0, 3 / (20 / 19) ** 0.5)])


def test_degree_days_use_base_temperature_of_18_degrees(serving):
    assert_rows(
        daily.compute_degree_days(serving(A=[15, 18, 20, 61])),
        [("A", day(0), 3, 3.0, 2.0)],
    )


def test_ranking_breaks_ties_by_name_and_excludes_out_of_range_values(serving):
    result_df = daily.rank_top_cities(serving(B=[60], A=[60], C=[1], D=[61]), count=2)
    hottest_df = result_df.filter("category = 'hottest'").select("place", "city")
    assert_rows(hottest_df, [(1, "A"), (2, "B")])


def test_monthly_rollup_and_grid_cell_aggregates(frame, serving):
    serving_df = serving(A=[0.5], B=[1])
    grand_total_df = daily.monthly_rollup(serving_df).filter("grain = 'all'")
    assert_rows(grand_total_df, [("all", None, None, 2, 48, 0.75, 0.5, 1.0, 1.5, 1)])
    cells_df = daily.aggregate_by_grid_cell(
        serving_df, frame([("A", -0.1, 5.0), ("B", 0.0, 4.9)], CITY_SCHEMA)
    )
    assert_rows(
        cells_df.select("cell_lat", "cell_lon", "avg_temp_c"),
        [(-5, 5, 0.5), (0, 0, 1.0)],
    )
