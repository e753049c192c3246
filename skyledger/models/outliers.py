"""Outlier scores for readings, conditioned on city and time of day.

A city's four measures are modelled as a daily harmonic plus correlated noise. The score is the
Mahalanobis distance from the fitted curve, so it also detects unusual combinations of in-range
values, such as heavy rain in very dry air. Cities with little data are shrunk towards their region.
"""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import DAY, epoch_micros
from skyledger.operators.grouping import summarize
from skyledger.places import filter_valid_coordinates
from skyledger.readings import deduplicate_readings
from skyledger.scratch import materialize
from skyledger.session import register_pickle_by_value
from skyledger.sources.tables import Table
from skyledger.weather import HUMIDITY_RANGE, MEASURES, READING_KEY, TEMPERATURE, Range

# Both matrices are stored in row-major order and have one column per measure.
NORMS_SCHEMA = "city STRING, wave ARRAY<DOUBLE>, precision ARRAY<DOUBLE>"

# With Gaussian noise, about one reading in 20,000 exceeds this score.
OUTLIER_THRESHOLD = 5

# An outlier inflates the fitted variance, so in a short history it can never be flagged (masking).
# The second fit therefore excludes readings that score at or above this lower threshold.
_SUSPECT_THRESHOLD = 4

# Only readings within these ranges are used for training.
_PLAUSIBLE_RANGES = {
    "temperature_c": TEMPERATURE,
    "humidity_pct": HUMIDITY_RANGE,
    "precipitation_mm": Range(0, 150),
    "wind_speed_kmh": Range(0, 250),
}

# Minimum noise per measure, so that low variance (a stuck sensor, a desert) cannot inflate scores.
_NOISE_FLOOR = np.array([1.0, 4.0, 0.5, 2.0])

# How far past the violated bound an out-of-range value is mapped, in multiples of the noise floor.
_OUT_OF_RANGE_PENALTY = 50

# Prior over the harmonic terms and the measures, for regions with no valid readings.
_PRIOR_MEAN = np.array([1.0, 0.0, 0.0, 15.0, 65.0, 0.1, 12.0])
_PRIOR_STDDEV = np.array([0.0, 0.7, 0.7, 15.0, 20.0, 0.5, 10.0])
_PRIOR_WEIGHT = 0.01

# A region is a grid cell this many degrees wide, weighted like one day of a city's own readings.
_REGION_DEGREES = 5
_REGION_WEIGHT = 24

_PHASE = f"2 * pi() * pmod({epoch_micros('obs_time')}, {DAY}) / {DAY}"
_HARMONIC_TERMS = {
    "one": "1D",
    "day_cos": f"cos({_PHASE})",
    "day_sin": f"sin({_PHASE})",
}
_INPUTS = [*_HARMONIC_TERMS, *(f"x_{name}" for name in MEASURES)]

register_pickle_by_value(__name__)


def score_readings(
    silver: DataFrame, cities: DataFrame, norms_table: Table
) -> DataFrame:
    """Fit and save each city's norms, then compute an outlier ``score`` for every reading.

    ``odd_measure`` is the measure least consistent with the others. Null measures are treated as
    normal and NaN as extreme. Norms are fitted twice; the second pass excludes suspected outliers.
    """
    readings = materialize(deduplicate_readings(silver))
    inputs = _with_inputs(readings)
    is_plausible = " AND ".join(
        bounds.holds(name) for name, bounds in _PLAUSIBLE_RANGES.items()
    )
    initial_norms = materialize(_fit_norms(inputs, is_plausible, cities))
    is_inlier = f"{is_plausible} AND score < {_SUSPECT_THRESHOLD}"
    norms_table.replace(
        _fit_norms(_with_scores(inputs, initial_norms), is_inlier, cities)
    )
    return apply_norms(readings, norms_table.read())


def apply_norms(readings: DataFrame, norms: DataFrame) -> DataFrame:
    """Score readings against stored norms. Readings from cities without norms are dropped."""
    scored = _with_scores(_with_inputs(readings), norms)
    return scored.select(*READING_KEY, *MEASURES, "score", "odd_measure", "unusual")


def _with_inputs(readings: DataFrame) -> DataFrame:
    """Add the model inputs: the harmonic terms and measures, with precipitation log-transformed.

    A value even slightly outside its plausible range is mapped far past the violated bound.
    """
    exprs = list(_HARMONIC_TERMS.values())
    for (name, bounds), noise_floor in zip(
        _PLAUSIBLE_RANGES.items(), _NOISE_FLOOR, strict=True
    ):
        clamped = bounds.clamp(name)
        if name == "precipitation_mm":
            clamped = f"log1p({clamped})"
        penalty_sign = f"(int({name} > {bounds.high}) - int({name} < {bounds.low}))"
        exprs.append(
            f"{clamped} + {penalty_sign} * {_OUT_OF_RANGE_PENALTY * noise_floor}D"
        )
    named_exprs = zip(_INPUTS, exprs, strict=True)
    return readings.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in named_exprs)
    )


def _fit_norms(readings: DataFrame, is_training: str, cities: DataFrame) -> DataFrame:
    """Fit norms for every city in ``readings``, using only the rows that match ``is_training``.

    Spark sums the input cross-products per city; Python only inverts one small matrix for each.
    """
    pairs = combinations_with_replacement(_INPUTS, 2)
    products = {
        f"{x}_by_{y}": f"sum({x} * {y}) FILTER (WHERE is_used)" for x, y in pairs
    }
    grid_cell = f"floor(latitude / {_REGION_DEGREES}) || ':' || floor(longitude / {_REGION_DEGREES})"
    city_sums = materialize(
        summarize(
            readings.selectExpr("*", f"{is_training} AS is_used"), ["city"], **products
        )
        .join(filter_valid_coordinates(cities), "city", "left")
        .selectExpr(
            "city", f"coalesce({grid_cell}, 'only ' || city) AS region", *products
        )
    )
    region_means = summarize(
        city_sums,
        ["region"],
        **{f"near_{name}": f"sum({name}) / sum(one_by_one)" for name in products},
    )
    smoothed_sums = (
        f"coalesce({name}, 0) + {_REGION_WEIGHT} * coalesce(near_{name}, 0)"
        for name in products
    )
    moments = city_sums.join(materialize(region_means), "region").selectExpr(
        "city", f"array({', '.join(smoothed_sums)}) AS sums"
    )
    solve_udf = F.pandas_udf(
        _solve_norms, "wave ARRAY<DOUBLE>, precision ARRAY<DOUBLE>"
    )
    return moments.select("city", solve_udf("sums").alias("norms")).select(
        "city", "norms.*"
    )


def _solve_norms(sums: pd.Series) -> pd.DataFrame:
    """Regress each city's measures on the harmonic terms and invert the residual covariance."""
    n_inputs = len(_INPUTS)
    n_terms = len(_HARMONIC_TERMS)
    moments = np.zeros((len(sums), n_inputs, n_inputs))
    i, j = np.triu_indices(n_inputs)
    moments[:, i, j] = moments[:, j, i] = np.stack(sums)
    moments += _PRIOR_WEIGHT * (
        np.outer(_PRIOR_MEAN, _PRIOR_MEAN) + np.diag(_PRIOR_STDDEV**2)
    )
    moments /= moments[:, :1, :1]
    coefficients = np.linalg.solve(
        moments[:, :n_terms, :n_terms], moments[:, :n_terms, n_terms:]
    )
    residual_cov = (
        moments[:, n_terms:, n_terms:] - moments[:, n_terms:, :n_terms] @ coefficients
    )
    precision = np.linalg.inv(residual_cov + np.diag(_NOISE_FLOOR**2))
    return pd.DataFrame(
        {
            "wave": [m.ravel() for m in coefficients],
            "precision": [m.ravel() for m in precision],
        }
    )


def _with_scores(readings: DataFrame, norms: DataFrame) -> DataFrame:
    """Add ``score``, ``odd_measure`` and ``unusual``, with the matrix algebra expanded into SQL.

    The residual is gap = measures - terms @ wave, the weighted residual is pull = gap @ precision,
    and score = sqrt(gap @ pull). For measure k, surprise = abs(pull[k]) / sqrt(precision[k, k]) is
    its absolute z-score conditional on the other three measures.
    """

    def dot_column(matrix: str, vector: list[str], column: int) -> str:
        terms = (
            f"{matrix}[{row * len(MEASURES) + column}] * {x}"
            for row, x in enumerate(vector)
        )
        return f"({' + '.join(terms)})"

    indices = range(len(MEASURES))
    residual_cols = [f"gap_{k}" for k in indices]
    residuals = []
    weighted_residuals = []
    z_scores = []
    when_clauses = []
    for k, name in enumerate(MEASURES):
        expected = dot_column("wave", list(_HARMONIC_TERMS), k)
        residuals.append(f"coalesce(x_{name} - {expected}, 0) AS gap_{k}")
        weighted_residuals.append(
            f"{dot_column('precision', residual_cols, k)} AS pull_{k}"
        )
        z_score = f"abs(pull_{k}) / sqrt(precision[{k * len(MEASURES) + k}])"
        z_scores.append(f"IF({name} IS NULL, NULL, {z_score}) AS surprise_{k}")
        when_clauses.append(f"WHEN surprise_{k} THEN '{name}'")
    squared_distance = " + ".join(f"gap_{k} * pull_{k}" for k in indices)
    max_z_score = f"greatest({', '.join(f'surprise_{k}' for k in indices)})"
    return (
        readings.join(norms, "city")
        .selectExpr("*", *residuals)
        .selectExpr("*", *weighted_residuals)
        .selectExpr("*", *z_scores, f"sqrt(greatest({squared_distance}, 0)) AS score")
        .selectExpr(
            *readings.columns,
            "score",
            f"CASE {max_z_score} {' '.join(when_clauses)} END AS odd_measure",
            f"score > {OUTLIER_THRESHOLD} AS unusual",
        )
    )
