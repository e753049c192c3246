"""Weather report entry points. Each takes a SparkSession and an input table directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import daily, forecasts, hourly, regions
from skyledger.scratch import new_work_folder
from skyledger.sources.inputs import read_input_table, read_input_tables


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature forecast error by lead time."""
    return forecasts.compute_error_by_lead_time(
        read_input_table(spark, data_dir, "api_responses")
    )


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperatures to an hourly series, interpolating short gaps."""
    return hourly.interpolate_hourly_temperatures(
        read_input_table(spark, data_dir, "silver_readings")
    )


def rolling_24h_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour temperature, rain and wind aggregates for each reading."""
    return hourly.compute_rolling_weather(
        read_input_table(spark, data_dir, "silver_readings")
    )


def local_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by each city's local solar day."""
    return hourly.aggregate_by_solar_day(
        *read_input_tables(spark, data_dir, "silver_readings", "cities")
    )


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's temperature statistics and rain frequency by hour of day."""
    return hourly.compute_diurnal_profile(
        read_input_table(spark, data_dir, "silver_readings")
    )


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's rain events, with their time span and total and peak precipitation."""
    return hourly.find_rain_events(read_input_table(spark, data_dir, "silver_readings"))


def nearest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's five nearest neighbours within 100 km."""
    return regions.find_fallback_cities(read_input_table(spark, data_dir, "cities"))


def metro_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby cities into metro areas using connected components."""
    return regions.cluster_cities(read_input_table(spark, data_dir, "cities"))


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wet readings across nearby cities and consecutive hours into rain systems."""
    return regions.find_rain_systems(
        *read_input_tables(spark, data_dir, "silver_readings", "cities")
    )


def daily_report_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full daily report with row numbers, sorted by city and date."""
    serving = read_input_table(spark, data_dir, "serving_daily")
    return daily.write_report(serving, new_work_folder(spark, "daily_report"))


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily weather by month, with subtotals."""
    return daily.monthly_rollup(read_input_table(spark, data_dir, "serving_daily"))


def daily_city_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten hottest, coldest, wettest and windiest cities."""
    return daily.rank_top_cities(read_input_table(spark, data_dir, "serving_daily"))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperature anomalies against each city's previous 30 days."""
    return daily.compute_temperature_anomalies(
        read_input_table(spark, data_dir, "serving_daily")
    )


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days with highs above the city's 90th percentile."""
    return daily.find_heat_waves(read_input_table(spark, data_dir, "serving_daily"))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least ten consecutive days, each with under 1 mm of rain."""
    return daily.find_dry_spells(read_input_table(spark, data_dir, "serving_daily"))


def monthly_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree days per city and month, for estimating energy demand."""
    return daily.compute_degree_days(read_input_table(spark, data_dir, "serving_daily"))


def record_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a city set a new record high or low."""
    return daily.find_record_days(read_input_table(spark, data_dir, "serving_daily"))


def grid_daily_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily weather on a five-degree grid, for maps."""
    return daily.aggregate_by_grid_cell(
        *read_input_tables(spark, data_dir, "serving_daily", "cities")
    )
