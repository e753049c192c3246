"""Coordinate helpers for the configured cities."""

from pyspark.sql import DataFrame

from skyledger.weather import LATITUDE_RANGE, LONGITUDE_RANGE

# Whole hours by which a city's solar time is ahead of UTC.
SOLAR_OFFSET = "int(floor(longitude / 15 + 0.5))"


def filter_valid_coordinates(cities: DataFrame) -> DataFrame:
    """Return the cities whose latitude and longitude are within the valid ranges."""
    return cities.filter(
        f"{LATITUDE_RANGE.holds('latitude')} AND {LONGITUDE_RANGE.holds('longitude')}"
    )


def to_city_points(cities: DataFrame) -> DataFrame:
    """Convert cities with valid coordinates to the input schema of the proximity operators."""
    return filter_valid_coordinates(cities).selectExpr(
        "city AS point", "latitude", "longitude"
    )
