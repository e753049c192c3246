"""A daily temperature index across all cities that is robust to changes in city coverage.

Each temperature is modelled as a daily index plus a city offset, fitted by least squares. A city's
optimal offset is its mean deviation from the index, so the offsets can be eliminated. That leaves
one equation per calendar day, regardless of the number of cities:

    sum over the day's cities of (index - the city's mean index)
        = sum over the day's cities of (temperature - the city's mean temperature)

Spark aggregates both sides over the cities, and the resulting system is solved locally.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.operators.components import label_local_components
from skyledger.operators.grouping import summarize
from skyledger.scratch import materialize
from skyledger.sources.literals import literal_rows
from skyledger.weather import TEMPERATURE

_SCHEMA = "obs_date DATE, city_count BIGINT, plain_mean_c DOUBLE, index_c DOUBLE"

# Averages a per-day vector over each city's days, then sums those means over each day's cities.
SharedMeansOperator = Callable[[np.ndarray], np.ndarray]


def compute_temperature_index(serving: DataFrame) -> DataFrame:
    """Return the daily index and unadjusted mean. City offsets sum to zero per connected component.

    Each solver iteration makes one pass over the cities and collects one value per day.
    """
    # Each city has one row per day, so the number of days bounds the collected list.
    city_histories = materialize(
        summarize(
            serving.filter(TEMPERATURE.holds("avg_temp_c")),
            ["city"],
            history="sort_array(collect_list(struct(obs_date, avg_temp_c)))",
            mean_c="avg(avg_temp_c)",
        )
    )
    daily = summarize(
        city_histories.selectExpr(
            "mean_c", "size(history) AS length", "inline(history)"
        ),
        ["obs_date"],
        cities="count(*)",
        plain_mean="avg(avg_temp_c)",
        departure="sum(avg_temp_c - mean_c)",
        weight="sum(1 / length)",
        weighted="sum(avg_temp_c / length)",
    ).toArrow()
    daily = daily.sort_by("obs_date")
    calendar, counts, means, deviations, weights, weighted_sums = (
        c.to_numpy() for c in daily.columns
    )
    city_dates = city_histories.selectExpr("history.obs_date AS dates")

    index = _solve_conjugate_gradient(
        _build_shared_means_operator(city_dates, calendar), counts, deviations
    )

    # Each connected component of days has one free constant, fixed by making its offsets sum to 0.
    labels = label_local_components(
        *_collect_day_transitions(city_dates, calendar), len(calendar)
    )
    index += (
        np.bincount(labels, weighted_sums - weights * index)[labels]
        / np.bincount(labels, weights)[labels]
    )
    columns = (calendar, counts, means, index)
    rows = zip(*(column.tolist() for column in columns), strict=True)
    return literal_rows(serving.sparkSession, rows, _SCHEMA)


def _solve_conjugate_gradient(
    shared_means: SharedMeansOperator, counts: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve ``counts * x - shared_means(x) = rhs`` by preconditioned conjugate gradients."""
    solution = np.zeros(len(counts))
    residual = rhs.copy()
    direction = residual / counts
    rho = residual @ direction
    # In exact arithmetic, this would converge in at most one iteration per day.
    for _ in range(10 * len(counts) + 1):
        if np.abs(residual / counts).max(initial=0) < 1e-10:
            return solution
        matvec = counts * direction - shared_means(direction)
        step_size = rho / (direction @ matvec)
        solution += step_size * direction
        residual -= step_size * matvec
        rho, prev_rho = residual @ (residual / counts), rho
        direction = residual / counts + rho / prev_rho * direction
    raise ArithmeticError("the index did not converge")


def _build_shared_means_operator(
    city_dates: DataFrame, calendar: np.ndarray
) -> SharedMeansOperator:
    def compute_shared_means(values: np.ndarray) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(calendar))
            for batch in batches:
                lengths = batch["dates"].value_lengths().to_numpy()
                day_indices = calendar.searchsorted(
                    np.asarray(batch["dates"].flatten())
                )
                means = (
                    np.add.reduceat(values[day_indices], lengths.cumsum() - lengths)
                    / lengths
                )
                total += np.bincount(day_indices, means.repeat(lengths), len(calendar))
            yield pa.record_batch(
                [np.arange(len(calendar)), total], names=["cell", "value"]
            )

        return _sum_sparse_vectors(
            city_dates.mapInArrow(sum_partition, "cell BIGINT, value DOUBLE"),
            len(calendar),
        )

    return compute_shared_means


def _sum_sparse_vectors(partial_sums: DataFrame, size: int) -> np.ndarray:
    """Sum the per-task sparse vectors on the executors and collect the result as a dense array."""
    sums = summarize(partial_sums, ["cell"], value="sum(value)").toArrow()
    return np.bincount(sums["cell"].to_numpy(), sums["value"].to_numpy(), size).astype(
        float
    )


def _collect_day_transitions(
    city_dates: DataFrame, calendar: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct pairs of successive dates in any city, as two calendar index arrays."""
    next_dates = "slice(dates, 2, size(dates))"
    transitions = city_dates.selectExpr(
        f"inline(arrays_zip(dates, {next_dates})) AS (day, next)"
    )
    transitions = transitions.filter("next IS NOT NULL").distinct().toArrow()
    return [calendar.searchsorted(column.to_numpy()) for column in transitions.columns]
