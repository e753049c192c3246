"""Figures that relate cities to those around them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.hourly import wet_readings
from skyledger.functions.numbers import floor_div
from skyledger.functions.times import HOUR, epoch_micros
from skyledger.operators.components import with_component
from skyledger.operators.grouping import summarize, top_n_per_key
from skyledger.operators.proximity import (
    find_nearest_neighbours,
    find_neighbours_within_radius,
)
from skyledger.places import to_city_points
from skyledger.scratch import materialize

# So many of the links between two cells are tried before all the others.
_MAX_PROBE_LINKS = 16


def find_fallback_cities(
    cities: DataFrame, count: int = 5, radius_km: float = 100
) -> DataFrame:
    """Each city's nearest others, to stand in when its own feed fails."""
    nearest = find_nearest_neighbours(to_city_points(cities), count, radius_km)
    return nearest.withColumnsRenamed({"point": "city", "rank": "neighbour_rank"})


def cluster_cities(cities: DataFrame, link_km: float = 15) -> DataFrame:
    """Each city's area: all cities that chains of links of up to ``link_km`` connect it with.

    An area is named after its first city, and ``links`` counts a city's direct neighbours.
    """
    nearby = find_neighbours_within_radius(to_city_points(cities), link_km)
    in_reach = materialize(
        summarize(
            nearby.links, ["node", "home", "partner_home"], cities="sum(partner_size)"
        )
    )
    counted = summarize(
        nearby.members.join(in_reach, ["node", "home"]),
        ["point AS city", "home AS vertex"],
        links="sum(cities) - 1",
    )
    edges = in_reach.selectExpr("home AS a", "partner_home AS b")
    placed = materialize(with_component(counted, edges))
    named = summarize(
        placed, ["component"], area_name="min(city)", area_size="count(*)"
    )
    described = placed.join(materialize(named), "component")
    return described.select("city", "area_name", "area_size", "links")


def find_rain_systems(
    silver: DataFrame, cities: DataFrame, link_km: float = 25
) -> DataFrame:
    """Rain systems: wet readings chained by links of up to an hour and ``link_km``.

    Readings are never paired. Those of one clock hour within one group of close cities are all
    linked, so they form a single vertex. Two vertices an hour apart are linked if the last reading
    of the one and the first of the other are.
    """
    nearby = find_neighbours_within_radius(to_city_points(cities), link_km)
    wet = materialize(
        wet_readings(silver)
        .join(nearby.members.withColumnRenamed("point", "city"), "city")
        .selectExpr("*", f"{floor_div(epoch_micros('obs_time'), HOUR)} AS hour")
    )
    showers = summarize(
        wet,
        ["node", "home", "hour"],
        first=f"min({epoch_micros('obs_time')})",
        last=f"max({epoch_micros('obs_time')})",
    )
    edges = _find_wet_cell_edges(materialize(showers), materialize(nearby.links))
    readings = wet.filter("level = 0").selectExpr(
        "*", f"{_vertex_id('home', 'hour')} AS vertex"
    )
    systems = summarize(
        with_component(readings, edges),
        ["component"],
        first_city="min(struct(obs_time, city)).city",
        start_time="min(obs_time)",
        end_time="max(obs_time)",
        city_count="count(DISTINCT city)",
        wet_readings="count(*)",
        peak_mm="max(precipitation_mm)",
    )
    return systems.drop("component")


def _vertex_id(home: str, hour: str) -> str:
    return f"{home} || '@' || ({hour})"


def _find_wet_cell_edges(showers: DataFrame, links: DataFrame) -> DataFrame:
    """The pairs of wet cells ``a`` and ``b`` that a link between two of their showers joins.

    One witness is enough. In widespread rain the largest few links between two cells supply it, and
    only the pairs that they leave open are tried with the others.
    A pair is two cells, the first one's ``hour`` and a ``step`` of 0 or 1 to the hour of the other.
    Pairs come from each cell's list of wet hours, which the calendar bounds.
    """
    cells = ["home", "partner_home"]
    ends = [*cells, "hour", "step"]
    wet_hours = summarize(showers, ["home"], hours="sort_array(collect_set(hour))")
    shared_hours = (
        "array_intersect(hours, transform(partner_hours, later -> later - step))"
    )
    possible = (
        links.select(*cells)
        .distinct()
        .join(wet_hours, "home")
        .join(wet_hours.toDF("partner_home", "partner_hours"), "partner_home")
        .selectExpr(
            "*", "explode(IF(home = partner_home, array(1), array(0, 1))) AS step"
        )
        .selectExpr(*cells, "step", f"explode({shared_hours}) AS hour")
    )
    reaching = showers.select("home", "hour", "node", "last")
    reached = showers.selectExpr("node AS wet_node", "hour AS wet_hour", "first")
    in_time = F.expr(
        f"partner = wet_node AND hour + step = wet_hour AND first - last <= {HOUR}"
    )

    def witnessed(pairs: DataFrame, by: DataFrame) -> DataFrame:
        tried = pairs.join(reaching, ["home", "hour"]).join(by, ["node", *cells])
        return tried.join(reached, in_time, "left_semi").select(*ends).distinct()

    largest = [F.desc("partner_size"), F.xxhash64("node", "partner")]
    likely = top_n_per_key(links, cells, largest, _MAX_PROBE_LINKS, "place")
    found = materialize(witnessed(possible, likely))
    with_more_links = possible.join(
        likely.filter(f"place = {_MAX_PROBE_LINKS}"), cells, "left_semi"
    )
    edges = found.union(
        witnessed(with_more_links.join(found, ends, "left_anti"), links)
    )
    a = _vertex_id("home", "hour")
    b = _vertex_id("partner_home", "hour + step")
    return edges.selectExpr(f"{a} AS a", f"{b} AS b")
