"""Shared transformations for parsing, deduplicating and aggregating weather readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from skyledger.functions.json import with_json_numbers
from skyledger.functions.numbers import finite_or_null
from skyledger.functions.times import observation_date
from skyledger.operators.exact import ExactAggregate, summarize_exactly
from skyledger.operators.grouping import latest_per_key
from skyledger.operators.series import SegmentedSeries
from skyledger.sources.tables import Partitioning
from skyledger.weather import (
    MEASURE_KEYS,
    MEASURES,
    READING_KEY,
    TEMPERATURE,
    VERSION_COLUMN,
)

OBSERVATION_DAY = observation_date("obs_time")
CITY_DAY = ["city", f"{OBSERVATION_DAY} AS obs_date"]
BY_OBSERVATION_DAY = Partitioning("obs_date", OBSERVATION_DAY)
BY_DATE = Partitioning("obs_date", "obs_date")

DAILY_AGGREGATES = {
    "avg_temp_c": ExactAggregate("temperature_c", 2, mean=True),
    "min_temp_c": f"min({finite_or_null('temperature_c')})",
    "max_temp_c": f"max({finite_or_null('temperature_c')})",
    "avg_humidity_pct": ExactAggregate("humidity_pct", 1, mean=True),
    "total_precip_mm": ExactAggregate("precipitation_mm", 2),
    "avg_wind_kmh": ExactAggregate("wind_speed_kmh", 2, mean=True),
    "readings": "count(*)",
}


def cast_timestamps(df: DataFrame) -> DataFrame:
    """Cast every TIMESTAMP_NTZ column to TIMESTAMP, interpreting its values as UTC."""
    return df.selectExpr(
        *(
            (
                f"CAST(`{field.name}` AS TIMESTAMP) AS `{field.name}`"
                if isinstance(field.dataType, TimestampNTZType)
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )


def parse_payload(
    df: DataFrame, measures: Sequence[str] = MEASURES, json_column: str = "payload"
) -> DataFrame:
    """Add a column per measure: null unless valid JSON has a number under its exact key."""
    return with_json_numbers(
        df, json_column, {name: MEASURE_KEYS[name] for name in measures}
    )


def project_readings(
    landed_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Project each landed row to the silver schema (key, measures, version), keeping all rows."""
    revisions_df = cast_timestamps(
        landed_df.select(*READING_KEY, "payload", VERSION_COLUMN)
    )
    return parse_payload(revisions_df, measures).select(
        *READING_KEY, *measures, VERSION_COLUMN
    )


def get_latest_readings(
    landed_df: DataFrame, measures: Sequence[str] = MEASURES, by_day: bool = False
) -> DataFrame:
    """Return the latest revision of each reading, breaking ties by the highest measure values.

    Rows are not filtered first, so a newer malformed payload supersedes an older valid one. With
    ``by_day``, the only shuffle range-partitions by day, city and time, so the result can be
    written without another shuffle.
    """
    if not by_day:
        return latest_per_key(
            project_readings(landed_df, measures), READING_KEY, [VERSION_COLUMN]
        )
    partitioned_df = cast_timestamps(landed_df).repartitionByRange(
        F.expr(OBSERVATION_DAY), *READING_KEY
    )
    dated_df = project_readings(partitioned_df, measures).selectExpr(
        "*", f"{OBSERVATION_DAY} AS obs_date"
    )
    return latest_per_key(dated_df, ["obs_date", *READING_KEY], [VERSION_COLUMN]).drop(
        "obs_date"
    )


def drop_null_keys(silver_df: DataFrame) -> DataFrame:
    """Drop silver rows with a null ``city`` or ``obs_time``."""
    return cast_timestamps(
        silver_df.filter("city IS NOT NULL AND obs_time IS NOT NULL")
    )


def deduplicate_readings(silver_df: DataFrame) -> DataFrame:
    """Return the latest row per non-null key, since silver does not enforce key constraints."""
    return latest_per_key(
        drop_null_keys(silver_df), READING_KEY, [VERSION_COLUMN, *MEASURES]
    )


def deduplicate_temperatures(silver_df: DataFrame) -> DataFrame:
    """Return each key with its latest temperature. Other measures cannot affect the result."""
    temperatures_df = drop_null_keys(silver_df).select(
        *READING_KEY, "temperature_c", VERSION_COLUMN
    )
    return latest_per_key(temperatures_df, READING_KEY, [VERSION_COLUMN]).drop(
        VERSION_COLUMN
    )


def get_valid_temperatures(silver_df: DataFrame) -> DataFrame:
    """Return the key and temperature of deduplicated readings whose temperature is in range."""
    return deduplicate_temperatures(silver_df).filter(
        TEMPERATURE.holds("temperature_c")
    )


def build_city_series(silver_df: DataFrame) -> SegmentedSeries:
    """Build a time series of readings for each city."""
    return SegmentedSeries(drop_null_keys(silver_df), ["city"], ["obs_time"])


def aggregate_daily(
    readings_df: DataFrame, keys: Sequence[str] = CITY_DAY
) -> DataFrame:
    """Compute the seven daily aggregates, grouped by ``keys`` (city and UTC day by default).

    Measure aggregates ignore null, NaN and infinite values, and are null if no values remain.
    The ``readings`` column counts all rows.
    """
    return summarize_exactly(readings_df, keys, **DAILY_AGGREGATES)
