"""Linear models that are fitted in a single aggregation and applied as a SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

# Ridge penalty, scaled by each feature's variance. Keeps the fit solvable with collinear features.
_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """Predicts ``intercept`` plus the weighted features. ``mean`` is the training target mean."""

    intercept: float
    weights: dict[str, float]
    cases: int
    mean: float

    def expression(self) -> str:
        """Return the prediction as a SQL expression over the feature columns."""
        terms = (f"({weight!r}D * {name})" for name, weight in self.weights.items())
        return f"({' + '.join([f'{self.intercept!r}D', *terms])})"


def fit_linear(
    training_rows: DataFrame, features: Sequence[str], target: str, default: float
) -> LinearModel:
    """Fit least squares on finite, non-null columns. With no rows the model predicts ``default``.

    Only the row count, means and covariances are collected to the driver.
    """
    columns = [*features, target]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    count, means, moments = training_rows.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({name})' for name in columns)})",
        f"array({', '.join(f'covar_pop({columns[i]}, {columns[j]})' for i, j in index_pairs)})",
    ).first()
    if count == 0:
        return LinearModel(default, {}, 0, default)
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), moment in zip(index_pairs, moments, strict=True):
        covariance[i, j] = covariance[j, i] = moment
    feature_covariance = covariance[:-1, :-1]
    penalty = np.diag(_RIDGE_PENALTY * feature_covariance.diagonal() + 1e-9)
    weights = np.linalg.solve(feature_covariance + penalty, covariance[:-1, -1])
    intercept = float(means[-1] - weights @ means[:-1])
    feature_weights = dict(zip(features, weights.tolist(), strict=True))
    return LinearModel(intercept, feature_weights, count, means[-1])
