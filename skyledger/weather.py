"""The weather data model: column names, schemas and validation limits."""

from typing import NamedTuple


class Range(NamedTuple):
    """A closed range of finite values. Null and NaN are never in range."""

    low: float
    high: float

    def holds(self, value: str) -> str:
        """Return a SQL predicate that checks ``value`` is in range. Null input yields null."""
        return f"({value} >= {self.low} AND {value} <= {self.high})"

    def keep(self, value: str) -> str:
        """Return a SQL expression that replaces an out-of-range ``value`` with null."""
        return f"IF({self.holds(value)}, {value}, NULL)"

    def clamp(self, value: str) -> str:
        """Return a SQL expression that clamps ``value``. Null stays null; NaN becomes ``high``."""
        low, high = self
        return f"IF({value} > {high}, {high}, IF({value} < {low}, {low}, {value}))"


# Readings are keyed by city and observation time; the version column orders their revisions.
READING_KEY = ["city", "obs_time"]
VERSION_COLUMN = "ingested_at"
DAY_KEY = ["city", "obs_date"]

# Maps each silver measure column to its key in API responses and payloads.
MEASURE_KEYS = {
    "temperature_c": "temperature_2m",
    "humidity_pct": "relative_humidity_2m",
    "precipitation_mm": "precipitation",
    "wind_speed_kmh": "wind_speed_10m",
}
MEASURES = list(MEASURE_KEYS)
PAYLOAD_KEYS = list(MEASURE_KEYS.values())

DAILY_MEASURES = [
    "avg_temp_c",
    "min_temp_c",
    "max_temp_c",
    "avg_humidity_pct",
    "total_precip_mm",
    "avg_wind_kmh",
]
DAILY_VALUES = [*DAILY_MEASURES, "readings"]

# Data quality thresholds and database column limits.
TEMPERATURE = Range(-90, 60)
HUMIDITY_RANGE = Range(0, 100)
LATITUDE_RANGE = Range(-90, 90)
LONGITUDE_RANGE = Range(-180, 180)
NULL_TEMPERATURE_THRESHOLD_PCT = 5
MAX_READINGS_PER_DAY = 24
MAX_CITY_LENGTH = 64

# Name of the feed that exports staged rows to the landing directory.
LANDING_FEED = "readings_to_landing"

CITY_SCHEMA = "city STRING, latitude DOUBLE, longitude DOUBLE"
RESPONSE_SCHEMA = (
    "response_id BIGINT, city STRING, latitude DOUBLE, longitude DOUBLE,"
    " fetched_at TIMESTAMP_NTZ, http_status INT, body STRING"
)
OUTCOME_SCHEMA = "response_id BIGINT, city STRING, outcome STRING, rows_loaded BIGINT, future_skipped BIGINT"
STAGING_SCHEMA = (
    "city STRING, obs_time TIMESTAMP_NTZ, payload BINARY, ingested_at TIMESTAMP_NTZ"
)
CURSOR_SCHEMA = "feed_name STRING, last_loaded_at TIMESTAMP_NTZ"
BATCH_SCHEMA = (
    "city STRING, obs_time TIMESTAMP_NTZ, payload STRING, ingested_at TIMESTAMP_NTZ"
)
LANDED_SCHEMA = f"{BATCH_SCHEMA}, batch_name STRING, landed_at TIMESTAMP_NTZ"
SILVER_SCHEMA = (
    "city STRING, obs_time TIMESTAMP, "
    + "".join(f"{measure} DOUBLE, " for measure in MEASURES)
    + "ingested_at TIMESTAMP"
)
QUARANTINE_SCHEMA = f"{SILVER_SCHEMA}, reason STRING, repair_no INT"
RESPELLING_SCHEMA = "city STRING, obs_time TIMESTAMP, former_city STRING"
_DAILY_SCHEMA = "city STRING, obs_date DATE, " + ", ".join(
    f"{m} DOUBLE" for m in DAILY_MEASURES
)
GOLD_SCHEMA = f"{_DAILY_SCHEMA}, readings BIGINT"
SERVING_SCHEMA = f"{_DAILY_SCHEMA}, readings INT, loaded_at TIMESTAMP"
