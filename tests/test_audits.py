"""Boundary tests for the audits, using inputs small enough to verify by hand."""

import random
from datetime import date, timedelta
from math import nan

import pytest

from skyledger.audits import layers, neighbours, quality, queries, revisions, sensors
from skyledger.weather import (
    CITY_SCHEMA,
    LANDED_SCHEMA,
    SERVING_SCHEMA,
    SILVER_SCHEMA,
)
from tests.odd_tables import write_tables
from tests.support import (
    assert_matches_definition,
    assert_rows,
    at_hour,
    landed_row,
    make_payload,
    silver_row,
)

STAGED_SCHEMA = (
    "id BIGINT, city STRING, obs_time TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ"
)


def day(offset: int) -> date:
    return date(2024, 3, 1) + timedelta(offset)


@pytest.fixture
def silver(frame):
    """Return a factory that builds the silver table from each city's (hour, temperature) pairs."""
    return lambda **readings_by_city: frame(
        [
            silver_row(city, *reading)
            for city, readings in readings_by_city.items()
            for reading in readings
        ],
        SILVER_SCHEMA,
    )


@pytest.fixture
def landed(frame):
    """Return a factory that builds landed rows from (city, hour, temperature, version hour) tuples."""
    return lambda *rows: frame(
        [
            landed_row(city, hour, make_payload(temperature), version)
            for city, hour, temperature, version in rows
        ],
        LANDED_SCHEMA,
    )


@pytest.fixture
def town(frame):
    """Return a factory that builds cities with the given names at identical coordinates."""
    return lambda names: frame([(name, 1.0, 2.0) for name in names], CITY_SCHEMA)


def make_constant_readings(hours, temperature: float = 0.0) -> list[tuple]:
    return [(hour, temperature) for hour in hours]


def test_gap_requires_full_clock_hour_without_readings(silver):
    result_df = sensors.find_gaps(silver(A=make_constant_readings([0, 1.9, 3, 6])))
    assert_rows(
        result_df, [("A", at_hour(2), at_hour(2), 1), ("A", at_hour(4), at_hour(5), 2)]
    )


@pytest.mark.parametrize(
    ("span", "requests"),
    [
        (2, [(0, 1, 25), (2, 2, 2), (4, 4, 1)]),
        (4, [(0, 2, 27), (4, 4, 1)]),
        (5, [(0, 4, 28)]),
    ],
)
def test_refetch_requests_greedily_batch_gap_days_within_span(
    silver, town, span, requests
):
    covered_hours = set(range(120)) - {*range(23, 49), 60, 100}
    result_df = sensors.plan_refetch_requests(
        silver(A=make_constant_readings(covered_hours)), town("A"), span
    )
    numbered_requests = enumerate(requests, 1)
    assert_rows(
        result_df,
        [
            ("A", n, day(start), day(end), hours, 1.0, 2.0)
            for n, (start, end, hours) in numbered_requests
        ],
    )


def test_daily_coverage_includes_full_outage_days(silver, town):
    result_df = sensors.compute_daily_coverage(
        silver(
            A=make_constant_readings([*range(24), 48]),
            B=make_constant_readings(range(23)),
        ),
        town("AB"),
    )
    outage_row = (day(1), 0, 0, 2, 0.0)
    assert_rows(
        result_df, [(day(0), 1, 1, 0, 47 / 48), outage_row, (day(2), 0, 1, 1, 1 / 48)]
    )


def test_spike_requires_change_over_ten_degrees_within_two_hours(silver):
    result_df = sensors.find_spikes(
        silver(
            exactly=[(0, 6.1), (1, 16.1), (2, 6.1)],
            over=[(0, 6.1), (2, 16.2), (4, 6.1)],
            slow=[(0, 6.1), (2, 30.0), (4.1, 6.1)],
        )
    )
    assert_rows(result_df, [("over", at_hour(2), 16.2, 6.1, 6.1)])


def test_stuck_run_requires_six_consecutive_equal_readings(silver):
    silver_df = silver(
        five=make_constant_readings(range(5)),
        six=make_constant_readings(range(6)),
        paused=make_constant_readings([0, 1, 2, 3.1, 4, 5]),
    )
    assert_rows(
        sensors.find_stuck_runs(silver_df), [("six", at_hour(0), at_hour(5), 6, 0.0)]
    )


def test_spatial_outlier_requires_three_neighbours_and_deviation_over_five_degrees(
    silver, town
):
    silver_df = silver(
        A=[(0, 6.0), (1, 6.1), (2, 30.0)],
        B=make_constant_readings([0, 1, 2], 0.0),
        C=make_constant_readings([0, 1, 2], 1.0),
        D=make_constant_readings([0, 1], 2.0),
    )
    assert_rows(
        neighbours.find_spatial_outliers(silver_df, town("ABCD")),
        [("A", at_hour(1), 6.1, 3, 1.0, 5.1)],
    )


def test_spatial_outliers_in_dense_region_match_sql_definition(spark, tmp_path):
    rng = random.Random(3)
    cities = [
        (f"c{index}", rng.uniform(0, 1.3), rng.uniform(0, 1.3)) for index in range(600)
    ]
    rows = [
        silver_row(
            city, hour, round(rng.gauss(4 * hour * (latitude > 0.6), 1 + hour), 1)
        )
        for city, latitude, _ in cities
        for hour in range(4)
        if rng.random() > hour / 4
    ]
    input_dir = write_tables(tmp_path, cities=cities, silver_readings=rows)
    assert_matches_definition(spark, queries.neighbour_temperature_check, input_dir)


def test_detects_full_day_bias_but_not_spike_or_eleven_hour_bias(silver, town):
    def make_biased_readings(biased_hours, bias: float) -> list[tuple]:
        return [(hour, bias * (hour in biased_hours)) for hour in range(240)]

    silver_df = silver(
        A=make_biased_readings(range(48, 72), 9.0),
        B=make_biased_readings([5], 20.0),
        C=make_biased_readings(range(99, 110), -9.0),
        D=make_biased_readings([], 0.0),
    )
    assert_rows(
        neighbours.find_bias_periods(silver_df, town("ABCD")),
        [("A", at_hour(48), at_hour(71), 24, 9.0)],
    )


def test_revision_history_drops_consecutive_duplicates_but_keeps_reverts(landed):
    landed_df = landed(
        *(
            ("A", 0, temperature, version)
            for version, temperature in enumerate([1, 1, 2, 1])
        )
    )
    assert_rows(
        revisions.build_revision_history(landed_df).select(
            "version_no", "valid_from", "valid_to", "temperature_c"
        ),
        [
            (1, at_hour(0), at_hour(2), 1.0),
            (2, at_hour(2), at_hour(3), 2.0),
            (3, at_hour(3), None, 1.0),
        ],
    )


def test_drift_and_lost_temperature_audits_treat_sixty_degrees_as_valid(landed):
    landed_df = landed(
        ("A", 0, 58, 1), ("A", 0, 60, 4), ("A", 1, 7, 1), ("A", 1, 60.1, 2)
    )
    assert_rows(
        revisions.compute_revision_drift(landed_df), [("A", 2, 1, 2.0, 2.0, 2.0, 3.0)]
    )
    assert_rows(
        revisions.find_lost_temperatures(landed_df),
        [("A", at_hour(1), at_hour(2), 60.1, at_hour(1), 7.0)],
    )


def test_row_landed_exactly_at_report_time_counts_as_restatement(landed):
    landed_df = landed(
        ("A", 0, 1, 1), ("A", 0, 2, 30), ("B", 0, 1, 1), ("B", 0, 2, 29.9)
    )
    assert_rows(
        revisions.find_restatements(landed_df, at_hour(30)),
        [("A", day(0), 1, 1, 1.0, 2.0, 0.0, 0.0)],
    )


def test_as_of_conditions_use_rows_landed_at_or_before_run_time(landed):
    result_df = revisions.get_conditions_as_of_runs(
        landed(("A", 5, 1, 7), ("A", 6, 2, 7.1))
    )
    assert_rows(result_df, [("A", at_hour(7), at_hour(5), at_hour(7), 1.0, 120)])


def test_quality_checks_flag_five_percent_nulls_and_25_readings_per_day(silver):
    silver_df = silver(
        A=[*make_constant_readings(range(19)), (19, None)],
        B=[*make_constant_readings(range(23)), (23, None)],
        C=make_constant_readings([*range(24), 0.5]),
    )
    scorecard_df = quality.build_city_scorecard(silver_df).select("city", "passed")
    assert_rows(scorecard_df, [("A", False), ("B", True), ("C", True)])
    assert_rows(quality.overfull_days(silver_df), [("C", day(0), 25, 25, 1)])


def test_serving_reconciliation_ignores_only_differences_within_tolerance(
    frame, silver
):
    means = {"close": 1 + 5e-10, "apart": 1 + 2e-9, "nan": nan, "extra": 1.0}
    serving_rows = [
        (city, day(0), mean, 1.0, 1.0, *[None] * 3, 1, at_hour(0))
        for city, mean in means.items()
    ]
    silver_df = silver(**dict.fromkeys(["close", "apart", "nan", "new"], [(0, 1.0)]))
    result_df = layers.reconcile_serving(silver_df, frame(serving_rows, SERVING_SCHEMA))
    expected_mismatches = [(city, "differs", "avg_temp_c") for city in ("apart", "nan")]
    assert_rows(
        result_df.select("city", "finding", "differing_columns"),
        [
            *expected_mismatches,
            ("extra", "not_in_silver", None),
            ("new", "unpublished", None),
        ],
    )
