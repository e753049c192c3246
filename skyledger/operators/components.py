"""Distributed connected components for graphs of any size and diameter."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.operators.grouping import allow_skew_join, summarize
from skyledger.scratch import materialize
from skyledger.session import register_pickle_by_value

# Maximum Arrow batches buffered per task: one million edges at the default batch size.
_MAX_BUFFERED_BATCHES = 100

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` with its ``component``, identified by the component's smallest vertex.

    ``edges`` has columns ``a`` and ``b``, both strings or both numeric. Vertices with no edge to
    another vertex are omitted.

    In each round, every task contracts its local edges into star graphs. Only stars that share a
    vertex continue to the next round, so converged components add no further cost. Even a path
    spread over many tasks shrinks by about a third per round. Spark splits the skewed partitions
    caused by high-degree vertices.
    """
    return _contract_graph(edges, round_no=0)


def with_component(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``vertex``. An isolated vertex is its own component."""
    labelled = rows.join(connected_components(edges), "vertex", "left")
    return labelled.selectExpr(
        *rows.columns, "coalesce(component, vertex) AS component"
    )


def label_local_components(a: np.ndarray, b: np.ndarray, n_vertices: int) -> np.ndarray:
    """Map each of ``range(n_vertices)`` to its smallest reachable vertex via edges (a[i], b[i])."""
    roots = np.arange(n_vertices)
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_graph(edges: DataFrame, round_no: int) -> DataFrame:
    normalized = edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").filter(
        "a != b"
    )
    # Partition by the smaller endpoint hash, salted per round to avoid worst-case vertex orderings.
    partition_key = (
        f"least(xxhash64({round_no}, a), xxhash64({round_no}, b)) AS meeting"
    )
    rebalanced = (
        normalized.selectExpr("*", partition_key)
        .hint("rebalance", "meeting")
        .drop("meeting")
    )
    stars = materialize(
        rebalanced.mapInArrow(
            _build_star_edges, normalized.toDF("vertex", "root").schema
        )
    )
    roots = summarize(stars, ["vertex"], component="min(root)", highest="max(root)")
    if roots.filter("component < highest").count() == 0:
        return allow_skew_join(roots.drop("highest"))
    # Even a high-degree vertex has only one row here per buffered chunk of edges.
    root_edges = stars.selectExpr(
        "root AS a", "min(root) OVER (PARTITION BY vertex) AS b"
    )
    merged = _contract_graph(root_edges, round_no + 1).toDF("component", "merged")
    return roots.join(merged, "component", "left").selectExpr(
        "vertex", "coalesce(merged, component) AS component"
    )


def _build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _MAX_BUFFERED_BATCHES):
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("a", "b") for batch in chunk]
        )
        vertices = pc.unique(endpoints).sort()
        a, b = np.split(pc.index_in(endpoints, vertices).to_numpy(), 2)
        roots = vertices.take(label_local_components(a, b, len(vertices)))
        yield pa.record_batch({"vertex": vertices, "root": roots})
