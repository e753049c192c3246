"""Metrics computed from each city's hourly time series in the silver layer."""

from pyspark.sql import DataFrame

from skyledger.functions.numbers import (
    non_negative_or_null,
    ceil_div,
    floor_div,
    is_positive,
)
from skyledger.functions.times import HOUR, epoch_micros, micros_between
from skyledger.operators.grouping import summarize
from skyledger.operators.series import lead_row
from skyledger.operators.trailing import with_trailing_aggregates
from skyledger.places import SOLAR_OFFSET
from skyledger.readings import (
    build_city_series,
    aggregate_daily,
    deduplicate_readings,
    drop_null_keys,
    get_valid_temperatures,
)
from skyledger.weather import LONGITUDE_RANGE, READING_KEY, TEMPERATURE

_BLOCK_HOURS = 4096


def interpolate_hourly_temperatures(
    silver: DataFrame, max_gap_hours: int = 6
) -> DataFrame:
    """Resample temperatures to whole hours between each city's first and last valid reading.

    ``origin`` is 'observed', 'interpolated' (between readings at most ``max_gap_hours`` apart) or
    'missing'. Each reading is exploded into the hours up to the next, avoiding a time spine join.
    """
    with_next = build_city_series(silver).scan(
        get_valid_temperatures(silver), next=lead_row("obs_time", "temperature_c")
    )
    intervals = with_next.selectExpr(
        "city",
        f"{epoch_micros('obs_time')} AS since",
        f"coalesce({epoch_micros('next.obs_time')}, {epoch_micros('obs_time')} + 1) AS until",
        "temperature_c AS since_c",
        "next.temperature_c AS until_c",
    )
    first_hour = ceil_div("since", HOUR)
    last_hour = floor_div("until - 1", HOUR)
    # An outlier date can make an interval span centuries, so explode in blocks to bound array size.
    blocks_expr = (
        f"explode(sequence({first_hour}, {last_hour}, {_BLOCK_HOURS})) AS block"
    )
    hours_expr = f"explode(sequence(block, least(block + {_BLOCK_HOURS - 1}, {last_hour}))) AS hour_no"
    hours = (
        intervals.filter(f"{first_hour} <= {last_hour}")
        .selectExpr("*", blocks_expr)
        .selectExpr("*", hours_expr)
    )
    hours = hours.selectExpr("*", f"hour_no * {HOUR} AS hour")
    within_max_gap = f"until - since <= {max_gap_hours * HOUR}"
    interpolated = "since_c + (until_c - since_c) * ((hour - since) / (until - since))"
    return hours.selectExpr(
        "city",
        "timestamp_micros(hour) AS hour_start",
        f"CASE WHEN hour = since THEN since_c WHEN {within_max_gap} THEN {interpolated} END AS temperature_c",
        f"IF(hour = since, 'observed', IF({within_max_gap}, 'interpolated', 'missing')) AS origin",
    )


def compute_rolling_weather(silver: DataFrame, window_hours: int = 24) -> DataFrame:
    """Compute per-city rolling aggregates over the ``window_hours`` ending at each reading."""
    cleaned = deduplicate_readings(silver).selectExpr(
        *READING_KEY,
        f"{TEMPERATURE.keep('temperature_c')} AS temperature",
        f"{non_negative_or_null('precipitation_mm')} AS rain",
        f"{non_negative_or_null('wind_speed_kmh')} AS wind",
    )
    rolling_stats = with_trailing_aggregates(
        cleaned,
        ["city"],
        "obs_time",
        window_hours * HOUR,
        {
            "readings": ("sum", "1"),
            "temperatures": ("sum", "int(temperature IS NOT NULL)"),
            "degrees": ("sum", "temperature"),
            "min_temp_c": ("min", "temperature"),
            "max_temp_c": ("max", "temperature"),
            "total_precip_mm": ("sum", "rain"),
            "max_wind_kmh": ("max", "wind"),
        },
        positions=drop_null_keys(silver),
    )
    return rolling_stats.selectExpr(
        *READING_KEY,
        "readings",
        "try_divide(degrees, temperatures) AS avg_temp_c",
        "min_temp_c",
        "max_temp_c",
        "total_precip_mm",
        "max_wind_kmh",
    )


def aggregate_by_solar_day(silver: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate readings by each city's solar day, so that a night is not split across two days."""
    offsets = cities.filter(LONGITUDE_RANGE.holds("longitude")).selectExpr(
        "city", f"{SOLAR_OFFSET} AS offset_hours"
    )
    local_date = (
        f"date(timestamp_micros({epoch_micros('obs_time')} + offset_hours * {HOUR}))"
    )
    readings = deduplicate_readings(silver).join(offsets, "city")
    return aggregate_daily(
        readings, ["city", f"{local_date} AS local_date", "offset_hours"]
    )


def compute_diurnal_profile(silver: DataFrame) -> DataFrame:
    """Compute temperature mean and standard deviation, and rain frequency, by city and UTC hour."""
    temperature = TEMPERATURE.keep("temperature_c")
    return summarize(
        deduplicate_readings(silver),
        ["city", "hour(obs_time) AS utc_hour"],
        readings="count(*)",
        avg_temp_c=f"avg({temperature})",
        stddev_temp_c=f"stddev_samp({temperature})",
        wet_share=f"avg(int({non_negative_or_null('precipitation_mm')} > 0))",
    )


def wet_readings(silver: DataFrame) -> DataFrame:
    """Return the key and precipitation of deduplicated readings with positive precipitation."""
    readings = deduplicate_readings(silver).select(*READING_KEY, "precipitation_mm")
    return readings.filter(is_positive("precipitation_mm"))


def find_rain_events(silver: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Sessionize each city's wet readings into events, splitting on gaps over ``max_gap_hours``."""
    within_max_gap = (
        f"{micros_between('before.obs_time', 'obs_time')} <= {max_gap_hours * HOUR}"
    )
    series = build_city_series(silver.filter(is_positive("precipitation_mm")))
    return summarize(
        series.number_runs(wet_readings(silver), ["obs_time"], within_max_gap),
        ["city", "run_no"],
        event_start="min(obs_time)",
        event_end="max(obs_time)",
        wet_readings="count(*)",
        total_mm="sum(precipitation_mm)",
        peak_mm="max(precipitation_mm)",
        peak_time="min(struct(-precipitation_mm, obs_time)).obs_time",
    ).drop("run_no")
