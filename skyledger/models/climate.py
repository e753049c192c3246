"""Cluster cities by climate using k-means on four long-term averages."""

from dataclasses import dataclass, replace
from statistics import NormalDist

from pyspark.sql import DataFrame

from skyledger.functions.numbers import is_finite
from skyledger.operators.grouping import summarize
from skyledger.weather import DAILY_MEASURES

FEATURES = {
    "mean_temp_c": "avg(avg_temp_c)",
    "mean_range_c": "avg(max_temp_c - min_temp_c)",
    "mean_humidity_pct": "avg(avg_humidity_pct)",
    "mean_precip_mm": "avg(total_precip_mm)",
}

# Fitting has converged once at most this fraction of cities would change clusters.
_CONVERGENCE_FRACTION = 0.01

# Standard deviations and distances below this are treated as floating-point error.
_EPSILON = 1e-9


@dataclass(frozen=True)
class ClimateModel:
    """Feature scaling parameters, applied as ``(value - mean) * factor``, and scaled centroids."""

    means: list[float]
    factors: list[float]
    centres: list[list[float]]

    def assign(self, features: DataFrame) -> DataFrame:
        """Assign each row of ``compute_climate_features`` to its nearest centroid.

        The resulting ``group_no`` is 1-based.
        """
        return self.scale(features).selectExpr(
            "city", f"{self.nearest()} AS group_no", *FEATURES
        )

    def scale(self, features: DataFrame) -> DataFrame:
        """Add a ``point`` column containing the array of scaled features."""
        scaled_exprs = (
            f"({name} - {mean!r}D) * {factor!r}D"
            for name, mean, factor in zip(
                FEATURES, self.means, self.factors, strict=True
            )
        )
        return features.selectExpr("*", f"array({', '.join(scaled_exprs)}) AS point")

    def nearest(self) -> str:
        """Return a SQL expression for the cluster id of the centroid nearest to ``point``."""
        distance_exprs = []
        for cluster_id, centroid in enumerate(self.centres, 1):
            squared_diffs = (
                f"pow(point[{i}] - {value!r}D, 2)" for i, value in enumerate(centroid)
            )
            distance_exprs.append(
                f"struct({' + '.join(squared_diffs)} AS distance, {cluster_id} AS number)"
            )
        return f"array_min(array({', '.join(distance_exprs)})).number"


def compute_climate_features(serving: DataFrame, min_days: int = 14) -> DataFrame:
    """Compute features for each city that has at least ``min_days`` days with all six measures."""
    complete_days = serving.filter(" AND ".join(map(is_finite, DAILY_MEASURES)))
    features = summarize(complete_days, ["city"], days="count(*)", **FEATURES)
    return features.filter(f"days >= {min_days}").drop("days")


def fit_climate_clusters(features: DataFrame, num_clusters: int = 4) -> ClimateModel:
    """Fit k-means with Lloyd's algorithm, aggregating the stored ``features`` once per iteration.

    Initial centroids are spread along the temperature axis, so the result is deterministic. An
    empty cluster is reinitialized at an extreme point of the widest cluster, so the model has fewer
    than ``num_clusters`` clusters only if there are fewer distinct points.
    """
    moments = features.selectExpr(
        *(
            f"array(coalesce(avg({name}), 0), coalesce(stddev_pop({name}), 0))"
            for name in FEATURES
        )
    ).first()
    initial_z_scores = [
        NormalDist().inv_cdf((i + 0.5) / num_clusters) for i in range(num_clusters)
    ]
    model = ClimateModel(
        means=[mean for mean, _ in moments],
        factors=[1 / stddev if stddev > _EPSILON else 0.0 for _, stddev in moments],
        centres=[
            [z_score] + [0.0] * (len(FEATURES) - 1) for z_score in initial_z_scores
        ],
    )
    points = model.scale(features)
    # Only set when the current centroids are exactly the previous model's cluster means.
    previous_model = None
    while clusters := _compute_cluster_stats(points, model, previous_model or model):
        num_reassigned = sum(cluster.moved for cluster in clusters)
        num_cities = sum(cluster.size for cluster in clusters)
        if previous_model and num_reassigned <= _CONVERGENCE_FRACTION * num_cities:
            return previous_model
        centroids = [cluster.mean for cluster in clusters]
        widest = max(clusters, key=lambda cluster: cluster.width)
        if len(clusters) < num_clusters and widest.width > _EPSILON:
            centroids.append(widest.extreme)
        previous_model = (
            model if len(centroids) == len(clusters) == len(model.centres) else None
        )
        model = replace(model, centres=centroids)
    return model


def _compute_cluster_stats(
    points: DataFrame, model: ClimateModel, previous_model: ClimateModel
) -> list:
    """Collect one row of statistics per non-empty cluster of ``model``.

    ``moved`` counts the points that ``previous_model`` assigned to a different cluster.
    """
    axes = [f"point[{i}]" for i in range(len(FEATURES))]
    extents = (
        f"struct(max({axis}) - min({axis}) AS width, max(struct({axis}, point)).point AS extreme)"
        for axis in axes
    )
    widest_axis = f"greatest({', '.join(extents)})"
    assignments = points.selectExpr(
        "point",
        f"{model.nearest()} AS group_no",
        f"{previous_model.nearest()} AS old_group",
    )
    cluster_stats = summarize(
        assignments,
        ["group_no"],
        size="count(*)",
        moved="count_if(group_no != old_group)",
        mean=f"array({', '.join(f'avg({axis})' for axis in axes)})",
        width=f"{widest_axis}.width",
        extreme=f"{widest_axis}.extreme",
    )
    return sorted(cluster_stats.collect())
