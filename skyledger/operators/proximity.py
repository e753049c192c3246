"""Exact geospatial neighbour searches that avoid enumerating all pairs in dense clusters.

Points are converted to 3D Cartesian coordinates, so the poles and the antimeridian need no special
handling, and are bucketed into cubic grid cells. The search operates on cell pairs. A pair is
pruned if its bounding boxes are too far apart, and is resolved in bulk if all its points would get
the same result. Otherwise it is compared point by point if that is cheap, or else both cells are
subdivided. Sparse regions finish in one pass; dense clusters cost one more pass per subdivision.

Points are rows with a unique ID in ``point``, and with ``latitude`` and ``longitude`` in degrees.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from skyledger.operators.grouping import summarize, top_n_per_key
from skyledger.scratch import materialize

EARTH_RADIUS_KM = 6371.0

# A cell pair is compared point by point once it contains at most this many point pairs.
SMALL_PAIR_THRESHOLD = 256

# At this level a cell is under a micrometre wide and is not subdivided further.
_MAX_GRID_LEVEL = 36

_AXES = "xyz"
_POINT_STRUCT = "struct(point, home, x, y, z)"

# Takes pairs of cells ``a`` and ``b`` with the minimum and maximum distance between their bounding
# boxes, ``near`` and ``far``. It may prune pairs, and flags those to resolve in bulk as ``alike``.
CellPairClassifier = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Neighbourhoods:
    """The result of a radius search, represented as links between groups of points.

    ``members`` has a row per ``point`` and ``node``, a group that it belongs to. Groups are nested;
    a higher ``level`` means a smaller group. ``links`` has a row per ``node`` and ``partner`` such
    that each point of the node is within the radius of all ``partner_size`` points of the partner.
    Every ordered pair of points within the radius, including self-pairs, is covered by exactly one
    link. ``links`` is recomputed by each action, so aggregate it in a single pass.

    ``home`` and ``partner_home`` identify the root (level 0) group. Every point belongs to one, and
    all its points are within the radius of each other.
    """

    members: DataFrame
    links: DataFrame


def find_neighbours_within_radius(
    points: DataFrame, radius_km: float
) -> Neighbourhoods:
    """Link the points that are at most ``radius_km`` apart."""

    def classify_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.selectExpr("*", f"far <= {radius_km} AS alike")

    pairs, point_cells = _Grid(points, radius_km).descend(classify_pairs)
    root_cell_exprs = ["a.home AS home", "b.home AS partner_home"]
    cell_links = pairs.filter("alike").selectExpr(
        "a.cell AS node",
        "b.cell AS partner",
        *root_cell_exprs,
        "b.size AS partner_size",
    )
    # When two cells are compared point by point, each point forms a singleton group.
    point_pairs = _match_candidates_within_radius(
        _get_cell_candidates(pairs.filter("NOT alike"), point_cells),
        point_cells,
        radius_km,
    )
    point_links = point_pairs.selectExpr(
        "'=' || a.point", "'=' || b.point", *root_cell_exprs, "1L"
    )
    used_cells = pairs.selectExpr("a.cell AS cell", "alike").distinct()
    members = point_cells.join(used_cells, "cell").selectExpr(
        "point",
        "IF(alike, cell, '=' || point) AS node",
        "home",
        f"IF(alike, level, {_MAX_GRID_LEVEL + 1}) AS level",
    )
    return Neighbourhoods(
        materialize(members.distinct()), cell_links.union(point_links)
    )


def find_nearest_neighbours(points: DataFrame, k: int, radius_km: float) -> DataFrame:
    """Find the ``k`` nearest neighbours of each ``point`` within ``radius_km``.

    Neighbours are ranked by distance rounded to metres, with ties broken by ID. Returns ``point``,
    ``rank``, ``neighbour`` and the unrounded ``distance_km``.
    """

    def classify_pairs(pairs: DataFrame) -> DataFrame:
        """Prune the cells beyond the distance that is guaranteed to cover ``k`` neighbours."""
        cumulative_size = "sum(b.size) OVER (PARTITION BY cell ORDER BY far) AS sure"
        distance_bound = (
            f"min(IF(sure > {k}, far, {radius_km})) OVER (PARTITION BY cell) AS enough"
        )
        is_equidistant = f"{_km_to_metres('near')} = {_km_to_metres('far')}"
        return (
            pairs.selectExpr("*", "a.cell AS cell")
            .selectExpr("*", cumulative_size)
            .selectExpr("*", distance_bound)
            .filter(f"{_km_to_metres('near')} <= {_km_to_metres('enough')}")
            .selectExpr("a", "b", f"{is_equidistant} AND far <= {radius_km} AS alike")
        )

    pairs, point_cells = _Grid(points, radius_km).descend(classify_pairs)
    # When all points in a cell are equidistant, only the lowest IDs can rank in the top k.
    equidistant_pairs = pairs.filter("alike")
    tied_points = point_cells.join(
        equidistant_pairs.selectExpr("b.cell AS cell"), "cell", "left_semi"
    )
    top_tied_points = top_n_per_key(tied_points, ["cell"], ["point"], k + 1, "place")
    candidates = _get_cell_candidates(equidistant_pairs, top_tied_points).union(
        _get_cell_candidates(pairs.filter("NOT alike"), point_cells)
    )
    neighbours = (
        _match_candidates_within_radius(candidates, point_cells, radius_km)
        .filter("a.point != b.point")
        .selectExpr("a.point AS point", "b.point AS neighbour", "distance_km")
        .selectExpr("*", f"{_km_to_metres('distance_km')} AS metres")
    )
    nearest = top_n_per_key(neighbours, ["point"], ["metres", "neighbour"], k, "rank")
    return nearest.select("point", "rank", "neighbour", "distance_km")


class _Grid:
    """A hierarchical grid of cubic cells. The level 0 cell diagonal is just under the radius."""

    def __init__(self, points: DataFrame, radius_km: float):
        if not 0.001 <= radius_km <= math.pi * EARTH_RADIUS_KM:
            raise ValueError("the radius must lie between a metre and half the globe")
        self.radius_km = radius_km
        self.chord = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
        self.side = 0.999 * self.chord / math.sqrt(3)
        xy_radius = f"{EARTH_RADIUS_KM} * cos(radians(latitude))"
        self.points = points.selectExpr(
            "point",
            f"{xy_radius} * cos(radians(longitude)) AS x",
            f"{xy_radius} * sin(radians(longitude)) AS y",
            f"{EARTH_RADIUS_KM} * sin(radians(latitude)) AS z",
        )

    def descend(
        self, classify_pairs: CellPairClassifier
    ) -> tuple[DataFrame, DataFrame]:
        """Return the resolved cell pairs and each point's cell at every visited level."""
        resolved, level, pairs = {}, 0, self._top_pairs()
        while True:
            classified = materialize(
                self._triaged(pairs, classify_pairs, is_last=level == _MAX_GRID_LEVEL)
            )
            resolved[level], dense_pairs = classified.filter(
                "NOT crowded"
            ), classified.filter("crowded")
            widths = (
                f"{box}.max_{axis} - {box}.min_{axis}" for box in "ab" for axis in _AXES
            )
            max_width = dense_pairs.selectExpr(
                f"max(greatest({', '.join(widths)}))"
            ).first()[0]
            if max_width is None:
                break
            # Skip the levels whose cells are still too wide to split any dense cluster.
            split_level = math.ceil(math.log2(self.side / max_width))
            next_level = min(max(split_level, level + 1), _MAX_GRID_LEVEL)
            pairs = self._parts(dense_pairs, level, next_level)
            level = next_level
        cell_structs = ", ".join(
            f"struct({n} AS level, {self._cell(n)} AS cell)" for n in resolved
        )
        root_cell_expr = f"{self._cell(0)} AS home"
        point_cells = self.points.selectExpr(
            "*", root_cell_expr, f"inline(array({cell_structs}))"
        )
        return reduce(DataFrame.union, resolved.values()), point_cells

    def _triaged(
        self, pairs: DataFrame, classify_pairs: CellPairClassifier, is_last: bool
    ) -> DataFrame:
        """Prune cell pairs and flag the rest as ``alike``, ``crowded``, or neither if small."""
        with_distances = pairs.selectExpr("a", "b", *_box_distance_exprs())
        classified = classify_pairs(with_distances.filter(f"near <= {self.radius_km}"))
        needs_split = f"NOT alike AND double(a.size) * b.size > {SMALL_PAIR_THRESHOLD} AND NOT {is_last}"
        return classified.selectExpr("a", "b", "alike", f"{needs_split} AS crowded")

    def _cell(self, level: int) -> str:
        indexes = ", ".join(
            f"floor({axis} / {self.side}D * {2**level})" for axis in _AXES
        )
        return f"concat_ws(':', {level}, {indexes})"

    def _boxes(self, level: int, parent_level: int) -> DataFrame:
        """Return the non-empty cells at a level, with their point counts and bounding boxes."""
        column_levels = {"cell": level, "parent": parent_level, "home": 0}
        cell_exprs = (
            f"{self._cell(depth)} AS {name}" for name, depth in column_levels.items()
        )
        point_cells = self.points.selectExpr("*", *cell_exprs)
        bounds = {
            f"{agg}_{axis}": f"{agg}({axis})"
            for agg in ("min", "max")
            for axis in _AXES
        }
        return summarize(point_cells, list(column_levels), size="count(*)", **bounds)

    def _top_pairs(self) -> DataFrame:
        """Generate level 0 candidate pairs by joining on blocks with a bounded number of cells."""
        block_size = f"{2 * (self.chord + self.side)}D"
        boxes = self._boxes(0, 0)
        indexed_boxes = boxes.selectExpr(
            "struct(*) AS b",
            *(f"floor(min_{axis} / {block_size}) AS block_{axis}" for axis in _AXES),
        )
        probes = boxes.selectExpr("struct(*) AS a")
        for axis in _AXES:
            first_block = (
                f"floor((a.min_{axis} - {self.chord + self.side}D) / {block_size})"
            )
            last_block = f"floor((a.max_{axis} + {self.chord}D) / {block_size})"
            probes = probes.selectExpr(
                "*", f"explode(sequence({first_block}, {last_block})) AS block_{axis}"
            )
        return probes.join(indexed_boxes, [f"block_{axis}" for axis in _AXES])

    def _parts(self, pairs: DataFrame, level: int, next_level: int) -> DataFrame:
        """Expand cell pairs into pairs of child cells, with at most three children per axis."""
        expanded = pairs.selectExpr("a.cell AS a_parent", "b.cell AS b_parent")
        boxes = self._boxes(next_level, level)
        for side in "ab":
            children = boxes.selectExpr(
                f"parent AS {side}_parent", f"struct(*) AS {side}"
            )
            expanded = expanded.join(children, f"{side}_parent")
        return expanded


def _get_cell_candidates(pairs: DataFrame, point_cells: DataFrame) -> DataFrame:
    """For each cell pair, return the first cell's ID with every point ``b`` in the second."""
    points = point_cells.selectExpr("cell AS b_cell", f"{_POINT_STRUCT} AS b")
    return pairs.selectExpr("a.cell AS cell", "b.cell AS b_cell").join(points, "b_cell")


def _match_candidates_within_radius(
    candidates: DataFrame, point_cells: DataFrame, radius_km: float
) -> DataFrame:
    """Join each point ``a`` to its cell's candidate points ``b`` that are within the radius."""
    distance = _chord_to_arc_km([f"a.{axis} - b.{axis}" for axis in _AXES])
    return (
        candidates.join(point_cells.selectExpr("cell", f"{_POINT_STRUCT} AS a"), "cell")
        .selectExpr("a", "b", f"{distance} AS distance_km")
        .filter(f"distance_km <= {radius_km}")
    )


def _box_distance_exprs() -> list[str]:
    gaps = [f"greatest(a.min_{c} - b.max_{c}, b.min_{c} - a.max_{c}, 0)" for c in _AXES]
    spans = [f"greatest(a.max_{c} - b.min_{c}, b.max_{c} - a.min_{c})" for c in _AXES]
    return [f"{_chord_to_arc_km(gaps)} AS near", f"{_chord_to_arc_km(spans)} AS far"]


def _chord_to_arc_km(offsets: list[str]) -> str:
    """Build a SQL expression for the great-circle distance from a chord's x, y and z offsets."""
    chord = f"sqrt({' + '.join(f'({offset}) * ({offset})' for offset in offsets)})"
    return f"{2 * EARTH_RADIUS_KM} * asin(least({chord} / {2 * EARTH_RADIUS_KM}, 1))"


def _km_to_metres(kilometres: str) -> str:
    return f"floor({kilometres} * 1000 + 0.5)"
