"""Day-ahead forecast of each city's mean temperature.

Temperatures are mean-reverting, so the model predicts the day-over-day change from today's distance
to the trailing weekly and monthly means. A single model covers all cities, including new ones.
"""

from datetime import date

from pyspark.sql import DataFrame

from skyledger.models.store import ModelStore
from skyledger.operators.grouping import latest_per_key
from skyledger.operators.regression import LinearModel, fit_linear
from skyledger.scratch import materialize
from skyledger.weather import TEMPERATURE

# Each feature is the rolling mean over this many days, including today, minus today's temperature.
_LOOKBACK_DAYS = {"below_week": 7, "below_month": 30}


def build_daily_examples(serving: DataFrame) -> DataFrame:
    """Build features and the ``actual_c`` label, if known, for the day after each valid day."""
    city_window = "PARTITION BY city ORDER BY obs_date"
    features = (
        f"avg(avg_temp_c) OVER ({city_window} RANGE {days - 1} PRECEDING) - avg_temp_c AS {name}"
        for name, days in _LOOKBACK_DAYS.items()
    )
    examples = serving.filter(TEMPERATURE.holds("avg_temp_c")).selectExpr(
        "city",
        "obs_date + 1 AS target_date",
        f"max(avg_temp_c) OVER ({city_window} RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS actual_c",
        "avg_temp_c AS previous_c",
        *features,
    )
    return examples.withColumnRenamed("target_date", "obs_date")


def fit(examples: DataFrame) -> LinearModel:
    """Fit the day-over-day change. With no labelled examples, the model predicts no change."""
    labelled = examples.filter("actual_c IS NOT NULL")
    return fit_linear(
        labelled, list(_LOOKBACK_DAYS), "actual_c - previous_c", default=0.0
    )


def backtest(serving: DataFrame, test_from: date, store: ModelStore) -> DataFrame:
    """Train on the days before ``test_from``, save the model, and forecast the remaining days."""
    examples = materialize(build_daily_examples(serving).filter("actual_c IS NOT NULL"))
    model = fit(examples.filter(f"obs_date < DATE '{test_from}'"))
    forecasts = examples.filter(f"obs_date >= DATE '{test_from}'").selectExpr(
        "city", "obs_date", "actual_c", "previous_c", _prediction_expr(model)
    )
    store.save(model, forecasts, "actual_c", "predicted_c", baseline="previous_c")
    return forecasts


def forecast_tomorrow(serving: DataFrame) -> DataFrame:
    """Train on the full history and forecast the day after each city's latest valid day."""
    examples = materialize(build_daily_examples(serving))
    latest = latest_per_key(examples, ["city"], ["obs_date"])
    return latest.selectExpr(
        "city", "obs_date", "previous_c", _prediction_expr(fit(examples))
    )


def _prediction_expr(model: LinearModel) -> str:
    return f"previous_c + {model.expression()} AS predicted_c"
