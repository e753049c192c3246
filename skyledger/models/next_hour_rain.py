"""Next-hour rain probability, predicted from the current hour's precipitation and humidity.

A linear probability model directly minimizes the squared error (Brier score) used for evaluation.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.functions.numbers import non_negative_or_null
from skyledger.functions.times import timestamp_ntz_literal
from skyledger.models.store import ModelStore
from skyledger.operators.regression import LinearModel, fit_linear
from skyledger.readings import deduplicate_readings
from skyledger.scratch import materialize
from skyledger.weather import HUMIDITY_RANGE, READING_KEY

# Precipitation is capped at 20 mm. Missing or invalid humidity defaults to a typical 65%.
FEATURES = {
    "raining": "double(precipitation_mm > 0)",
    "intensity": "log1p(least(precipitation_mm, 20))",
    "dampness": f"coalesce({HUMIDITY_RANGE.keep('humidity_pct')} - 65, 0)",
}


def build_hourly_examples(silver: DataFrame) -> DataFrame:
    """Build features and ``rained_next`` for readings that have another exactly one hour later."""
    valid_readings = deduplicate_readings(silver).filter(
        f"{non_negative_or_null('precipitation_mm')} IS NOT NULL"
    )
    features = materialize(
        valid_readings.selectExpr(
            *READING_KEY, *(f"{expr} AS {name}" for name, expr in FEATURES.items())
        )
    )
    labels = features.selectExpr(
        "city", "obs_time - INTERVAL 1 HOUR AS obs_time", "raining > 0 AS rained_next"
    )
    return features.join(labels, READING_KEY)


def probability(model: LinearModel) -> str:
    """Return the prediction, clipped to [0, 1], as a SQL expression over the feature columns."""
    return f"least(greatest({model.expression()}, 0), 1)"


def backtest(silver: DataFrame, test_from: datetime, store: ModelStore) -> DataFrame:
    """Train on the hours before ``test_from``, save the model, and forecast from then on."""
    examples = materialize(build_hourly_examples(silver))
    training = examples.filter(
        f"obs_time + INTERVAL 1 HOUR < {timestamp_ntz_literal(test_from)}"
    )
    model = fit_linear(training, list(FEATURES), "double(rained_next)", default=0.5)
    forecasts = examples.filter(
        f"obs_time >= {timestamp_ntz_literal(test_from)}"
    ).selectExpr(*READING_KEY, "rained_next", f"{probability(model)} AS probability")
    store.save(
        model,
        forecasts,
        "double(rained_next)",
        "probability",
        baseline=f"{model.mean!r}D",
    )
    return forecasts
