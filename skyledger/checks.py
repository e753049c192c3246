"""Data quality checks that each layer must pass."""

from skyledger.operators.quality import (
    Check,
    check_group_size,
    check_length,
    check_not_empty,
    check_not_null,
    check_null_ratio,
    check_range,
    check_unique,
)
from skyledger.weather import (
    DAY_KEY,
    MAX_CITY_LENGTH,
    MAX_READINGS_PER_DAY,
    NULL_TEMPERATURE_THRESHOLD_PCT,
    READING_KEY,
    TEMPERATURE,
)

CITY_LENGTH = check_length("city_length", "city", MAX_CITY_LENGTH)
NULL_TEMPERATURE = check_null_ratio(
    "null_temperature", "temperature_c", NULL_TEMPERATURE_THRESHOLD_PCT
)
TEMPERATURE_RANGE = check_range("temperature_range", "temperature_c", *TEMPERATURE)

BRONZE_CHECKS = [check_not_empty()]

SILVER_CHECKS = [
    check_not_empty(),
    check_unique("unique_keys", READING_KEY),
    check_not_null("null_keys", READING_KEY),
    NULL_TEMPERATURE,
    TEMPERATURE_RANGE,
]

GOLD_CHECKS = [
    check_not_empty(),
    check_group_size("overfull_days", "readings", MAX_READINGS_PER_DAY),
]

PUBLISH_CHECKS = [
    check_not_empty(),
    check_not_null("null_keys", DAY_KEY),
    CITY_LENGTH,
    Check("unconverted_text", "unconverted"),
]
