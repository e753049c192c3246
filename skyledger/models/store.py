"""Persistence for fitted linear models and their backtest metrics."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.regression import LinearModel
from skyledger.sources.journal import Journal

logger = logging.getLogger(__name__)


class ModelStore:
    """Stores successive versions of one model in a directory. Reads return the latest version."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._fits = Journal(spark, f"{path}/fits")

    def save(
        self,
        model: LinearModel,
        predictions: DataFrame,
        actual: str,
        predicted: str,
        baseline: str,
    ) -> None:
        """Save a model, and record and log the model and baseline MSE on held-out rows."""
        metrics = predictions.selectExpr(
            f"count({actual}) AS held_out_rows",
            f"avg(pow({predicted} - {actual}, 2)) AS model_mse",
            f"avg(pow({baseline} - {actual}, 2)) AS baseline_mse",
        ).first()
        self._fits.add({"model": asdict(model), "errors": metrics.asDict()})
        logger.info(
            "%s: %d held-out rows, mean squared error %s, baseline %s",
            self.path,
            *metrics,
        )

    def model(self) -> LinearModel:
        """Load the latest model."""
        return LinearModel(**self._fits.read()["model"])

    def errors(self) -> dict:
        """Return the latest model's ``held_out_rows``, ``model_mse`` and ``baseline_mse``."""
        return self._fits.read()["errors"]
