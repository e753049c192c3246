"""The ready-made queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import queries as analytics
from skyledger.audits import queries as audits
from skyledger.models import queries as models
from skyledger.plans import queries as plans
from skyledger.streaming import queries as streaming

# Takes a session and a folder of input tables.
Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Every public function of the packages' ``queries`` modules."""
    return {
        name: function
        for module in (plans, streaming, audits, analytics, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
