"""Estimate each city's baseline temperature mean and standard deviation by sigma clipping.

Outliers are discarded and the mean is recomputed until no outliers remain. Iterations run on counts
per distinct temperature, so their cost does not grow with a city's number of readings.
"""

from functools import reduce

from pyspark.sql import DataFrame

from skyledger.functions.numbers import is_finite
from skyledger.operators.grouping import summarize
from skyledger.readings import deduplicate_readings
from skyledger.scratch import materialize

# Prevents floating-point error from clipping values when a city's temperatures are all equal.
_TOLERANCE = 1e-9


def compute_sigma_clipped_baselines(silver: DataFrame, sigmas: float = 3) -> DataFrame:
    """Return each city's ``kept`` and ``discarded`` counts, clipped mean and standard deviation.

    Each iteration finalizes the cities with no outliers and removes the outliers from the rest.
    """
    valid_readings = deduplicate_readings(silver).filter(is_finite("temperature_c"))
    counts = materialize(
        summarize(valid_readings, ["city", "temperature_c AS value"], copies="count(*)")
    )
    totals = summarize(counts, ["city"], total="sum(copies)")
    threshold = f"{sigmas} * stddev_c + {_TOLERANCE}D"
    converged = []
    while not (converged and counts.isEmpty()):
        means = summarize(counts, ["city"], mean_c="sum(value * copies) / sum(copies)")
        stats = materialize(
            summarize(
                counts.join(materialize(means), "city"),
                ["city", "mean_c"],
                kept="sum(copies)",
                stddev_c="sqrt(sum(pow(value - mean_c, 2) * copies) / sum(copies))",
                farthest="max(abs(value - mean_c))",
            ).selectExpr(
                "*",
                f"{len(converged)} AS rounds",
                f"NOT farthest > {threshold} AS settled",
            )
        )
        converged.append(stats.filter("settled"))
        unconverged = counts.join(stats.filter("NOT settled"), "city")
        inliers = unconverged.filter(f"abs(value - mean_c) <= {threshold}")
        counts = materialize(inliers.select(*counts.columns))
    stats = reduce(DataFrame.union, converged)
    return stats.join(totals, "city").selectExpr(
        "city", "kept", "total - kept AS discarded", "rounds", "mean_c", "stddev_c"
    )
