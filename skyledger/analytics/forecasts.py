"""Accuracy metrics for the hourly forecasts that are dropped during extraction."""

from pyspark.sql import DataFrame

from skyledger.functions.numbers import ceil_div
from skyledger.functions.times import HOUR, micros_between
from skyledger.operators.grouping import summarize
from skyledger.operators.reshape import drop_future, explode_series, extract_series
from skyledger.scratch import materialize
from skyledger.weather import MEASURE_KEYS, READING_KEY, TEMPERATURE


def compute_error_by_lead_time(responses: DataFrame) -> DataFrame:
    """Compute temperature forecast error by lead hour, against each hour's latest observation."""
    temp_col = MEASURE_KEYS["temperature_c"]
    series = extract_series(
        responses.filter("http_status < 400"), "body", "hourly", [temp_col]
    )
    points = materialize(
        explode_series(series, [temp_col]).filter(TEMPERATURE.holds(temp_col))
    )
    observations = summarize(
        drop_future(points, "obs_time", "fetched_at"),
        READING_KEY,
        observed=f"max_by({temp_col}, struct(fetched_at, response_id, position))",
    )
    lead_hours = ceil_div(micros_between("fetched_at", "obs_time"), HOUR)
    forecasts = summarize(
        points.filter("obs_time > fetched_at"),
        [*READING_KEY, f"{lead_hours} AS lead_hours", temp_col],
        copies="count(*)",
    )
    errors = forecasts.join(materialize(observations), READING_KEY).selectExpr(
        "lead_hours", "copies", f"{temp_col} - observed AS error"
    )
    return summarize(
        errors,
        ["lead_hours"],
        pairs="sum(copies)",
        bias_c="sum(copies * error) / sum(copies)",
        mae_c="sum(copies * abs(error)) / sum(copies)",
        rmse_c="sqrt(sum(copies * error * error) / sum(copies))",
    )
