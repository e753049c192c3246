"""Imputation of missing or out-of-range humidity from temperature and precipitation.

Each city has its own normal (mean) humidity. A single global model predicts deviations from it:
humidity is lower in the warm hours of a day, and higher during rain and on rainy days.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.functions.numbers import non_negative_or_null
from skyledger.functions.times import timestamp_ntz_literal
from skyledger.models.store import ModelStore
from skyledger.operators.grouping import summarize
from skyledger.operators.regression import fit_linear
from skyledger.readings import CITY_DAY, deduplicate_readings
from skyledger.scratch import materialize
from skyledger.sources.tables import Table
from skyledger.weather import DAY_KEY, HUMIDITY_RANGE, READING_KEY, TEMPERATURE

NORMALS_SCHEMA = "city STRING, normal_pct DOUBLE, normal_wet DOUBLE"

# Fallback estimate when there is no training data.
DEFAULT_HUMIDITY_PCT = 50.0

# Missing inputs default to zero deviation. Temperature deviations are clipped to +/-10 degrees.
FEATURES = {
    "warmth": "least(greatest(coalesce(temperature_c - day_c, 0), -10), 10)",
    "rain_now": "coalesce(wet - normal_wet, 0)",
    "rain_today": "coalesce(day_wet - normal_wet, 0)",
}


def backtest(silver: DataFrame, test_from: datetime, store: ModelStore) -> DataFrame:
    """Train on readings before ``test_from``, save the model, and estimate humidity for the rest.

    ``filled_pct`` is the observed humidity if valid, otherwise the estimate. Per-city normals are
    saved alongside the model; the row with a null city is the fallback for unseen cities.
    """
    readings = materialize(
        deduplicate_readings(silver).selectExpr(
            *CITY_DAY,
            "obs_time",
            f"{HUMIDITY_RANGE.keep('humidity_pct')} AS observed_pct",
            f"{TEMPERATURE.keep('temperature_c')} AS temperature_c",
            f"double({non_negative_or_null('precipitation_mm')} > 0) AS wet",
        )
    )
    is_training = (
        f"obs_time < {timestamp_ntz_literal(test_from)} AND observed_pct IS NOT NULL"
    )
    normals_table = Table(silver.sparkSession, f"{store.path}/normals", NORMALS_SCHEMA)
    normals_table.replace(_compute_normals(readings.filter(is_training)))

    examples = materialize(_with_features(readings, normals_table.read()))
    model = fit_linear(
        examples.filter(is_training), list(FEATURES), "observed_pct - normal_pct", 0.0
    )
    estimate_expr = HUMIDITY_RANGE.clamp(f"normal_pct + {model.expression()}")
    estimates = examples.filter(
        f"obs_time >= {timestamp_ntz_literal(test_from)}"
    ).selectExpr("*", f"{estimate_expr} AS estimated_pct")
    store.save(model, estimates, "observed_pct", "estimated_pct", baseline="normal_pct")
    filled_expr = "coalesce(observed_pct, estimated_pct) AS filled_pct"
    return estimates.selectExpr(
        *READING_KEY, "observed_pct", "estimated_pct", filled_expr
    )


def _compute_normals(training: DataFrame) -> DataFrame:
    aggs = {
        "normal_pct": f"coalesce(avg(observed_pct), {DEFAULT_HUMIDITY_PCT})",
        "normal_wet": "coalesce(avg(wet), 0)",
    }
    per_city = summarize(training, ["city"], **aggs)
    overall = summarize(training, [], **aggs)
    return per_city.unionByName(overall, allowMissingColumns=True)


def _with_features(readings: DataFrame, normals: DataFrame) -> DataFrame:
    global_normals = normals.filter("city IS NULL").drop("city").first().asDict()
    daily_means = summarize(
        readings, DAY_KEY, day_c="avg(temperature_c)", day_wet="avg(wet)"
    )
    return (
        readings.join(materialize(daily_means), DAY_KEY)
        .join(normals, "city", "left")
        .fillna(global_normals)
        .selectExpr(
            *READING_KEY,
            "observed_pct",
            "normal_pct",
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )
