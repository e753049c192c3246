"""Detect sensor faults that pass the range check: gaps, spikes and stuck values."""

from pyspark.sql import DataFrame

from skyledger.functions.numbers import floor_div, round_measure
from skyledger.functions.times import HOUR, epoch_micros, micros_between
from skyledger.operators.grouping import summarize
from skyledger.operators.series import lead_row, lag_row, running_agg
from skyledger.readings import (
    CITY_DAY,
    build_city_series,
    deduplicate_temperatures,
    drop_null_keys,
    get_valid_temperatures,
)
from skyledger.scratch import materialize
from skyledger.weather import READING_KEY, TEMPERATURE


def find_gaps(silver: DataFrame) -> DataFrame:
    """Return the ranges of missing clock hours between each city's first and last readings.

    Rows are first reduced to distinct hours, so the date range bounds each window partition.
    """
    hours = (
        drop_null_keys(silver)
        .selectExpr("city", f"{floor_div(epoch_micros('obs_time'), HOUR)} AS hour")
        .distinct()
        .selectExpr(
            "*", "lead(hour) OVER (PARTITION BY city ORDER BY hour) AS next_hour"
        )
    )
    return hours.filter("next_hour > hour + 1").selectExpr(
        "city",
        f"timestamp_micros((hour + 1) * {HOUR}) AS gap_start",
        f"timestamp_micros((next_hour - 1) * {HOUR}) AS gap_end",
        "next_hour - hour - 1 AS missing_hours",
    )


def plan_refetch_requests(
    silver: DataFrame, cities: DataFrame, span_days: int = 2
) -> DataFrame:
    """Plan the fewest requests of up to ``span_days`` whole days that cover each city's gaps.

    Each request greedily starts on the earliest uncovered gap day. The date range bounds the size
    of the arrays collected per city.
    """
    if span_days < 1:
        raise ValueError("a request spans at least one day")
    gaps = materialize(
        find_gaps(silver).selectExpr(
            "*", "date(gap_start) AS first_day", "date(gap_end) AS last_day"
        )
    )
    next_start = f"greatest(gap.first_day, try_element_at(starts, -1) + {span_days})"
    new_starts = f"sequence({next_start}, gap.last_day, INTERVAL {span_days} DAYS)"
    merge_lambda = f"(starts, gap) -> IF({next_start} > gap.last_day, starts, concat(starts, {new_starts}))"
    sorted_gaps = "sort_array(collect_set(struct(first_day, last_day)))"
    requested_days = (
        summarize(
            gaps,
            ["city"],
            starts=f"aggregate({sorted_gaps}, array()::ARRAY<DATE>, {merge_lambda})",
        )
        .selectExpr("city", "posexplode(starts) AS (place, start_date)")
        .selectExpr(
            "*", f"explode(sequence(start_date, start_date + {span_days - 1})) AS day"
        )
    )
    gap_days = gaps.selectExpr("*", "explode(sequence(first_day, last_day)) AS day")
    gap_hours = "IF(day = last_day, hour(gap_end), 23) - IF(day = first_day, hour(gap_start), 0) + 1"
    requests = summarize(
        requested_days.join(gap_days, ["city", "day"]),
        ["city", "place + 1L AS request_no", "start_date"],
        end_date="max(day)",
        missing_hours=f"sum({gap_hours})",
    )
    return requests.join(cities.select("city", "latitude", "longitude"), "city", "left")


def compute_daily_coverage(silver: DataFrame, cities: DataFrame) -> DataFrame:
    """Count the configured cities with complete, partial or no hourly coverage on each day.

    Every day in silver's date range has a row, including days without readings.
    """
    date_range = "sequence(date(min(obs_time)), date(max(obs_time)))"
    date_spine = drop_null_keys(silver).selectExpr(f"explode({date_range}) AS obs_date")
    # Use a bitmask with one bit per clock hour to count distinct hours in a single aggregation.
    city_days = summarize(
        drop_null_keys(silver),
        CITY_DAY,
        hours="bit_count(bit_or(shiftleft(1, hour(obs_time))))",
    )
    daily_counts = summarize(
        city_days.join(cities, "city", "left_semi"),
        ["obs_date"],
        complete_cities="count_if(hours = 24)",
        partial_cities="count_if(hours < 24)",
        hours="sum(hours)",
    )
    daily_counts = date_spine.join(daily_counts, "obs_date", "left").fillna(0)
    return daily_counts.withColumn(
        "configured", cities.selectExpr("count(*)").scalar()
    ).selectExpr(
        "* EXCEPT (hours, configured)",
        "configured - complete_cities - partial_cities AS absent_cities",
        "try_divide(hours, 24 * configured) AS hour_coverage",
    )


def find_spikes(
    silver: DataFrame, threshold_c: float = 10, max_gap_hours: int = 2
) -> DataFrame:
    """Return readings more than ``threshold_c`` above both or below both adjacent readings.

    The previous and next readings must each be within ``max_gap_hours``.
    """
    columns = ("obs_time", "temperature_c")
    with_adjacent = build_city_series(silver).scan(
        get_valid_temperatures(silver),
        before=lag_row(*columns),
        after=lead_row(*columns),
    )
    micros_since_previous = micros_between("before.obs_time", "obs_time")
    micros_until_next = micros_between("obs_time", "after.obs_time")
    delta_above = round_measure("temperature_c - greatest(previous_c, next_c)", 6)
    delta_below = round_measure("least(previous_c, next_c) - temperature_c", 6)
    return (
        with_adjacent.filter(f"{micros_since_previous} <= {max_gap_hours * HOUR}")
        .filter(f"{micros_until_next} <= {max_gap_hours * HOUR}")
        .selectExpr(
            *READING_KEY,
            "temperature_c",
            "before.temperature_c AS previous_c",
            "after.temperature_c AS next_c",
        )
        .filter(f"{delta_above} > {threshold_c} OR {delta_below} > {threshold_c}")
    )


def find_stuck_runs(silver: DataFrame, min_readings: int = 6) -> DataFrame:
    """Return runs of readings, at most an hour apart, that have the same valid temperature."""
    matches_previous = f"""
        temperature_c = before.temperature_c
        AND {micros_between("before.obs_time", "obs_time")} <= {HOUR}"""
    matches_next = f"""
        temperature_c = after.temperature_c
        AND {micros_between("obs_time", "after.obs_time")} <= {HOUR}"""
    temperatures = deduplicate_temperatures(silver).selectExpr(
        *READING_KEY, f"{TEMPERATURE.keep('temperature_c')} AS temperature_c"
    )
    series = build_city_series(silver)
    columns = ("obs_time", "temperature_c")
    with_adjacent = series.scan(
        series.segment(temperatures), before=lag_row(*columns), after=lead_row(*columns)
    )
    if min_readings > 1:
        # Drop single-reading runs early: they cover most rows, and each needs a group in memory.
        with_adjacent = with_adjacent.filter(
            f"({matches_previous}) OR ({matches_next})"
        )
    numbered = series.scan(
        with_adjacent, run_no=running_agg("sum", f"IF({matches_previous}, 0, 1)")
    )
    runs = summarize(
        numbered,
        ["city", "run_no"],
        run_start="min(obs_time)",
        run_end="max(obs_time)",
        readings="count(temperature_c)",
        temperature_c="max(temperature_c)",
    )
    return runs.filter(f"readings >= {min_readings}").drop("run_no")
