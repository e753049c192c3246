"""Test neighbour searches and connected components against brute-force results."""

import math
import random
from collections import defaultdict

import pytest

from skyledger.operators.components import connected_components
from skyledger.operators.proximity import (
    find_nearest_neighbours,
    find_neighbours_within_radius,
)
from tests.support import assert_rows, collect_sorted_tuples

SCHEMA = "point STRING, latitude DOUBLE, longitude DOUBLE"


def haversine_km(a: tuple, b: tuple) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[1:], *b[1:]))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    """Return dense clusters (antimeridian, polar, coincident, metre-scale) and scattered points."""
    rng = random.Random(5)
    coordinates = [
        *((rng.gauss(0, 0.08), rng.gauss(0, 0.08) % 360 - 180) for _ in range(300)),
        *((90 - rng.random() / 4, rng.uniform(-180, 180)) for _ in range(60)),
        *[(0.01, 180.0)] * 300,
        *((40 + rng.random() * 1e-5, 7 + rng.random() * 1e-5) for _ in range(40)),
        *((rng.uniform(39, 41), rng.uniform(6, 8)) for _ in range(60)),
    ]
    rng.shuffle(coordinates)
    return [(f"p{i}", *lat_lon) for i, lat_lon in enumerate(coordinates)]


def test_links_compactly_cover_each_pair_within_radius_once(frame, points):
    neighbours = find_neighbours_within_radius(frame(points, SCHEMA), 15)
    members = defaultdict(list)
    for node, point in collect_sorted_tuples(
        neighbours.members.select("node", "point")
    ):
        members[node].append(point)
    links = collect_sorted_tuples(
        neighbours.links.select("node", "partner", "partner_size")
    )
    actual_pairs = [
        (a, b)
        for node, partner, _ in links
        for a in members[node]
        for b in members[partner]
    ]
    expected_pairs = [
        (a[0], b[0]) for a in points for b in points if haversine_km(a, b) <= 15
    ]
    assert sorted(actual_pairs) == sorted(expected_pairs)
    assert all(len(members[partner]) == size for _, partner, size in links)
    assert len(links) < len(expected_pairs) / 5


def test_nearest_neighbours_are_exact_and_break_ties_by_name(frame, points):
    expected = []
    for point in points:
        distances = (
            (haversine_km(point, other), other[0]) for other in points if other != point
        )
        ranked = sorted(
            (round(km * 1000), name, km) for km, name in distances if km <= 20
        )
        expected += [
            (point[0], rank, name, km)
            for rank, (_, name, km) in enumerate(ranked[:5], 1)
        ]
    assert_rows(find_nearest_neighbours(frame(points, SCHEMA), 5, 20), expected)


def test_many_coincident_points_produce_a_single_link(spark):
    coincident_df = spark.range(100_000).selectExpr(
        "string(id) AS point", "1D latitude", "2D longitude"
    )
    assert_rows(
        find_neighbours_within_radius(coincident_df, 15).links.select("partner_size"),
        [(100_000,)],
    )
    assert find_nearest_neighbours(coincident_df, 2, 100).count() == 200_000


@pytest.mark.parametrize("coalesced", ["true", "false"], ids=["one task", "many tasks"])
def test_components_of_a_long_chain_a_hub_and_small_clusters(
    frame, set_conf, coalesced
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", coalesced)
    rng = random.Random(6)
    vertices = [f"v{i}" for i in rng.sample(range(10_000), 1500)]
    chain = vertices[:700]
    spokes = vertices[700:1100]
    scattered = vertices[1100:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *(("é hub", spoke) for spoke in spokes),
        *(tuple(rng.sample(scattered, 2)) for _ in range(200)),
    ]
    components = {vertex: {vertex} for edge in edges for vertex in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    edges_df = frame([*edges, *edges[:50], ("loop", "loop")], "a STRING, b STRING")
    assert_rows(
        connected_components(edges_df),
        [(vertex, min(component)) for vertex, component in components.items()],
    )


def test_components_merge_an_ordered_chain_across_small_arrow_batches(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    chain_df = spark.range(2000).selectExpr("id * 7919 % 2000 AS a", "a + 1 AS b")
    null_endpoints_df = spark.sql(
        "SELECT * FROM VALUES (5000L, NULL), (NULL, 7L), (NULL, NULL)"
    )
    actual_df = connected_components(chain_df.union(null_endpoints_df))
    assert_rows(actual_df, [(vertex, 0) for vertex in range(2001)])
