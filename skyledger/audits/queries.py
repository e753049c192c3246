"""Audit query entry points, each taking a Spark session and a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.audits import (
    layers,
    neighbours,
    payloads,
    quality,
    revisions,
    sensors,
    volume,
)
from skyledger.checks import SILVER_CHECKS
from skyledger.operators.grouping import find_duplicate_keys
from skyledger.operators.quality import run_checks
from skyledger.readings import cast_timestamps
from skyledger.scratch import new_work_folder
from skyledger.sources.cursors import get_cursor
from skyledger.sources.inputs import read_input_table, read_input_tables
from skyledger.sources.tables import Table
from skyledger.weather import LANDING_FEED, READING_KEY

LAYERS = (
    "staged_readings",
    "landed_readings",
    "silver_readings",
    "gold_extract",
    "serving_daily",
)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each layer and flag empty layers."""
    return quality.count_rows_by_layer(
        {name: read_input_table(spark, data_dir, name) for name in LAYERS}
    )


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all five silver quality checks."""
    return run_checks(
        read_input_table(spark, data_dir, "silver_readings"), SILVER_CHECKS
    )


def city_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver quality check results for each city."""
    return quality.build_city_scorecard(
        read_input_table(spark, data_dir, "silver_readings")
    )


def silver_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in silver to identify the days to backfill."""
    silver = cast_timestamps(read_input_table(spark, data_dir, "silver_readings"))
    return find_duplicate_keys(silver, READING_KEY)


def overfull_city_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city-days with more than 24 readings, with counts that indicate the likely cause."""
    return quality.overfull_days(read_input_table(spark, data_dir, "silver_readings"))


def column_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each layer that violate the database's column constraints."""
    table_names = ("cities", "landed_readings", "silver_readings", "gold_extract")
    return quality.build_constraint_report(
        *read_input_tables(spark, data_dir, *table_names)
    )


def city_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names that collide under a case- and accent-insensitive collation."""
    table_names = ("cities", "landed_readings", "silver_readings")
    return quality.find_name_collisions(
        *read_input_tables(spark, data_dir, *table_names)
    )


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed rows quarantined for an invalid payload, with the rejection reason."""
    landed = read_input_table(spark, data_dir, "landed_readings")
    _, rejected = payloads.quarantine(landed, new_work_folder(spark, "quarantine"))
    return rejected.drop("landed_at")


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and their JSON types to detect schema drift."""
    return payloads.profile_payload_keys(
        read_input_table(spark, data_dir, "landed_readings")
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of each incoming measure to detect drift or unit changes."""
    return payloads.compute_measure_quantiles(
        read_input_table(spark, data_dir, "landed_readings")
    )


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct landed readings to track silver's growth."""
    landed = read_input_table(spark, data_dir, "landed_readings")
    path = new_work_folder(spark, "sketches")
    sketches = Table(spark, path, volume.SKETCH_SCHEMA, volume.SKETCH_PARTITION)
    volume.write_daily_sketches(landed, sketches)
    return volume.estimate_distinct_growth(sketches.read())


def approx_heavy_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that account for at least 1% of landed rows."""
    return volume.find_heavy_hitter_cities(
        read_input_table(spark, data_dir, "landed_readings")
    )


def gold_serving_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile serving with silver, reporting mismatches and days missing from either side."""
    tables = read_input_tables(spark, data_dir, "silver_readings", "serving_recent")
    return layers.reconcile_serving(*tables)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's change history, with the validity period of each version."""
    return revisions.build_revision_history(
        read_input_table(spark, data_dir, "landed_readings")
    )


def revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency, magnitude and delay of temperature revisions per city."""
    return revisions.compute_revision_drift(
        read_input_table(spark, data_dir, "landed_readings")
    )


def last_good_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid temperatures overwritten by a newer null or out-of-range revision."""
    return revisions.find_lost_temperatures(
        read_input_table(spark, data_dir, "landed_readings")
    )


def gold_restatements(
    spark: SparkSession, data_dir: str, reported_at: datetime = datetime(2024, 3, 8)
) -> DataFrame:
    """Find daily metrics changed by late-arriving or corrected readings after ``reported_at``."""
    return revisions.find_restatements(
        read_input_table(spark, data_dir, "landed_readings"), reported_at
    )


def conditions_known_at_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of each city's latest conditions at every daily run."""
    return revisions.get_conditions_as_of_runs(
        read_input_table(spark, data_dir, "landed_readings")
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing hours to refetch in each city's time series."""
    return sensors.find_gaps(read_input_table(spark, data_dir, "silver_readings"))


def refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the fewest API requests of up to two days that cover each city's gaps."""
    return sensors.plan_refetch_requests(
        *read_input_tables(spark, data_dir, "silver_readings", "cities")
    )


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data completeness across the configured cities."""
    return sensors.compute_daily_coverage(
        *read_input_tables(spark, data_dir, "silver_readings", "cities")
    )


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-range temperatures that spike relative to both the previous and next readings."""
    return sensors.find_spikes(read_input_table(spark, data_dir, "silver_readings"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings in which a city's temperature is constant."""
    return sensors.find_stuck_runs(read_input_table(spark, data_dir, "silver_readings"))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature outliers relative to nearby cities at the same observation time."""
    silver, cities = read_input_tables(spark, data_dir, "silver_readings", "cities")
    return neighbours.find_spatial_outliers(silver, cities)


def sensor_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of sustained warm or cold sensor bias relative to nearby cities."""
    return neighbours.find_bias_periods(
        *read_input_tables(spark, data_dir, "silver_readings", "cities")
    )
