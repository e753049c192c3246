"""Model entry points, each taking a Spark session and a directory of input tables.

Fitted models are saved to a new directory under ``spark.checkpoint.dir``.
"""

from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import (
    baseline,
    climate,
    humidity,
    index,
    next_day,
    next_hour_rain,
    outliers,
    seasons,
)
from skyledger.models.store import ModelStore
from skyledger.scratch import materialize, new_work_folder
from skyledger.sources.inputs import read_input_table, read_input_tables
from skyledger.sources.journal import Journal
from skyledger.sources.tables import Table

# Train/test cutoff: the hourly models train on earlier readings and are evaluated on the rest.
HOURLY_TEST_FROM = datetime(2024, 2, 23)


def robust_city_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's outlier-free temperature baseline and spread for tighter range checks."""
    return baseline.compute_sigma_clipped_baselines(
        read_input_table(spark, data_dir, "silver_readings")
    )


def network_temperature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily all-city temperature index that is robust to changes in city coverage."""
    return index.compute_temperature_index(
        read_input_table(spark, data_dir, "serving_daily")
    )


def climate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into four climate groups. The saved model can assign new cities."""
    features = materialize(
        climate.compute_climate_features(
            read_input_table(spark, data_dir, "serving_daily")
        )
    )
    model = climate.fit_climate_clusters(features)
    Journal(spark, new_work_folder(spark, "climate_model")).add(asdict(model))
    return model.assign(features)


def city_seasonal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's annual temperature curve."""
    return seasons.fit_seasons(read_input_table(spark, data_dir, "serving_daily"))


def next_day_temperature_model(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Backtest the day-ahead forecast of each city's mean temperature."""
    store = ModelStore(spark, new_work_folder(spark, "next_day_model"))
    return next_day.backtest(
        read_input_table(spark, data_dir, "serving_daily"), test_from, store
    )


def tomorrow_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's mean temperature for the day after its history ends."""
    return next_day.forecast_tomorrow(
        read_input_table(spark, data_dir, "serving_daily")
    )


def rain_next_hour_model(
    spark: SparkSession, data_dir: str, test_from: datetime = HOURLY_TEST_FROM
) -> DataFrame:
    """Backtest the next-hour rain probability model."""
    store = ModelStore(spark, new_work_folder(spark, "rain_model"))
    return next_hour_rain.backtest(
        read_input_table(spark, data_dir, "silver_readings"), test_from, store
    )


def humidity_imputation(
    spark: SparkSession, data_dir: str, test_from: datetime = HOURLY_TEST_FROM
) -> DataFrame:
    """Estimate humidity from the other measures on held-out days and impute missing values."""
    store = ModelStore(spark, new_work_folder(spark, "humidity_model"))
    return humidity.backtest(
        read_input_table(spark, data_dir, "silver_readings"), test_from, store
    )


def unusual_reading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate outlier score for every reading, relative to its city's norms."""
    norms_table = Table(
        spark, new_work_folder(spark, "reading_norms"), outliers.NORMS_SCHEMA
    )
    silver, cities = read_input_tables(spark, data_dir, "silver_readings", "cities")
    return outliers.score_readings(silver, cities, norms_table)
