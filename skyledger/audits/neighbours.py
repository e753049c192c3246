"""Spatial outlier detection: compare temperatures with nearby cities at the same timestamp.

Avoids a pairwise join of readings. A histogram of one-degree bins around each grid cell prunes most
readings at a cost independent of city density. Medians are computed for the remaining candidates.
"""

from pyspark.sql import DataFrame

from skyledger.functions.numbers import round_measure
from skyledger.functions.times import HOUR, micros_between
from skyledger.operators.grouping import summarize
from skyledger.operators.proximity import find_neighbours_within_radius
from skyledger.operators.series import SegmentedSeries
from skyledger.places import to_city_points
from skyledger.readings import OBSERVATION_DAY, get_valid_temperatures
from skyledger.scratch import materialize
from skyledger.weather import READING_KEY


def find_spatial_outliers(
    silver: DataFrame,
    cities: DataFrame,
    radius_km: float = 50,
    min_neighbours: int = 3,
    tolerance_c: float = 5,
) -> DataFrame:
    """Find valid temperatures more than ``tolerance_c`` from the median of other nearby cities."""
    proximity = find_neighbours_within_radius(to_city_points(cities), radius_km)
    members = proximity.members.withColumnRenamed("point", "city")
    links = materialize(proximity.links)
    districts, district_nodes = _assign_districts(members, links, min_neighbours + 1)
    city_cells = members.select("city", "home").distinct()
    readings = materialize(get_valid_temperatures(silver).join(city_cells, "city"))
    histograms = _build_neighbour_histograms(readings, city_cells, links)
    candidates = materialize(
        _find_outlier_candidates(
            readings, districts, histograms, min_neighbours, tolerance_c
        )
    )
    with_medians = _with_neighbour_medians(
        candidates, readings.join(members, "city"), district_nodes
    )
    return with_medians.filter(
        f"neighbours >= {min_neighbours} AND abs(deviation_c) > {tolerance_c}"
    )


def find_bias_periods(
    silver: DataFrame,
    cities: DataFrame,
    tolerance_c: float = 4,
    min_hours: int = 12,
    max_gap_hours: int = 3,
) -> DataFrame:
    """Find periods when a city stays over ``tolerance_c`` warmer, or colder, than its neighbours.

    To exclude spikes, a period needs outliers in at least ``min_hours`` distinct clock hours, with
    gaps of at most ``max_gap_hours``. ``bias_c`` is their mean deviation.
    """
    outliers = materialize(
        find_spatial_outliers(silver, cities, tolerance_c=tolerance_c)
    )
    is_same_period = f"""
        sign(deviation_c) = sign(before.deviation_c)
        AND {micros_between("before.obs_time", "obs_time")} <= {max_gap_hours * HOUR}"""
    series = SegmentedSeries(outliers, ["city"], ["obs_time"])
    periods = summarize(
        series.number_runs(outliers, ["obs_time", "deviation_c"], is_same_period),
        ["city", "run_no"],
        bias_start="min(obs_time)",
        bias_end="max(obs_time)",
        hours="count(DISTINCT date_trunc('hour', obs_time))",
        bias_c="avg(deviation_c)",
    )
    return periods.filter(f"hours >= {min_hours}").drop("run_no")


def _build_neighbour_histograms(
    readings: DataFrame, city_cells: DataFrame, links: DataFrame
) -> DataFrame:
    """Build a temperature histogram (``bins``) over all linked cells, per ``home`` cell and time.

    ``silent`` counts the cities in those cells that have no reading at that time.
    """
    cell_sizes = summarize(city_cells, ["home AS partner_home"], cities="count(*)")
    adjacency = (
        links.select("home", "partner_home").distinct().join(cell_sizes, "partner_home")
    )
    adjacency = adjacency.selectExpr(
        "*", "sum(cities) OVER (PARTITION BY home) AS capacity"
    )
    partition_keys = ["home", "obs_date"]
    partitioned = readings.selectExpr(
        "*", f"{OBSERVATION_DAY} AS obs_date"
    ).repartition(*partition_keys)
    bin_expr = "int(floor(temperature_c)) AS degree"
    cell_bins = summarize(
        partitioned, [*partition_keys, "obs_time", bin_expr], votes="count(*)"
    )
    # Pack bins into arrays to shuffle one row per cell-day and adjacent cell, not one per bin.
    packed = summarize(
        cell_bins, partition_keys, bins="collect_list(struct(obs_time, degree, votes))"
    )
    bin_arrays = packed.selectExpr(
        "home AS partner_home", "obs_date", "bins.obs_time", "bins.degree", "bins.votes"
    )
    neighbour_bins = bin_arrays.join(adjacency, "partner_home").repartition(
        *partition_keys
    )
    merged_bins = summarize(
        neighbour_bins.selectExpr(
            *partition_keys, "capacity", "inline(arrays_zip(obs_time, degree, votes))"
        ),
        [*partition_keys, "obs_time", "capacity", "degree"],
        votes="sum(votes)",
    )
    return summarize(
        merged_bins,
        [*partition_keys, "obs_time"],
        bins="collect_list(struct(degree, votes))",
        silent="max(capacity) - sum(votes)",
    ).drop("obs_date")


def _find_outlier_candidates(
    readings: DataFrame,
    districts: DataFrame,
    histograms: DataFrame,
    min_neighbours: int,
    tolerance_c: float,
) -> DataFrame:
    """Keep readings where at least half the neighbours may be beyond the tolerance on one side."""

    def build_count_expr(condition: str) -> str:
        return f"aggregate(bins, 0L, (total, bin) -> total + IF({condition}, bin.votes, 0))"

    max_colder = build_count_expr(f"bin.degree <= temperature_c - {tolerance_c}")
    max_warmer = build_count_expr(f"bin.degree + 1 >= temperature_c + {tolerance_c}")
    return (
        readings.join(districts, "city")
        .join(histograms, ["home", "obs_time"])
        .filter(
            f"2 * greatest({max_colder}, {max_warmer}) >= greatest(size - 1 - silent, {min_neighbours})"
        )
        .select(*READING_KEY, "temperature_c", "district", "size")
    )


def _with_neighbour_medians(
    candidates: DataFrame, readings_by_node: DataFrame, district_nodes: DataFrame
) -> DataFrame:
    """Add the median neighbour temperature to each outlier candidate.

    The middle order statistics are computed once per district and timestamp, from value counts.
    Excluding a city's own reading shifts the median by at most one rank.
    """
    keys = ["district", "obs_time"]
    value_cols = ["obs_time", "temperature_c"]
    # Repartition once so that the aggregation and the following join share a shuffle.
    partitioned = readings_by_node.repartition("node", "obs_time")
    node_counts = summarize(partitioned, ["node", *value_cols], votes="count(*)")
    required_nodes = (
        candidates.select(*keys).distinct().join(district_nodes, "district")
    )
    value_counts = summarize(
        required_nodes.join(node_counts, ["node", "obs_time"]),
        ["district", *value_cols],
        votes="sum(votes)",
    )
    # The two median ranks among the n - 1 other cities, and the rank after each.
    low, high = "n DIV 2", "(n + 1) DIV 2"
    ranks = {
        "low": low,
        "after_low": f"{low} + 1",
        "high": high,
        "after_high": f"{high} + 1",
    }
    max_cities = candidates.selectExpr("coalesce(max(size), 0)").first()[0]
    series = SegmentedSeries(value_counts, keys, ["temperature_c"], longest=max_cities)
    order_stats = summarize(
        series.order_statistics(value_counts, "votes", **ranks),
        keys,
        neighbours="max(n) - 1",
        **{name: f"max({name})" for name in ranks},
    )
    middle_values = (
        f"IF(temperature_c > {name}, {name}, after_{name})" for name in ("low", "high")
    )
    median = f"({' + '.join(middle_values)}) / 2"
    return (
        candidates.join(materialize(order_stats), keys)
        .selectExpr(
            *READING_KEY, "temperature_c", "neighbours", f"{median} AS median_c"
        )
        .selectExpr(
            "*", f"{round_measure('temperature_c - median_c', 6)} AS deviation_c"
        )
    )


def _assign_districts(
    members: DataFrame, links: DataFrame, min_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each city's ``district`` and neighbourhood ``size``, and each district's linked nodes.

    Cities with the same deepest node have the same partner nodes, and cities in other nodes may
    too. A district is therefore identified by a 128-bit fingerprint of its partner nodes.
    """
    deepest_nodes = materialize(
        summarize(members, ["city"], inner_node="max_by(node, level)")
    )
    enclosing_nodes = (
        deepest_nodes.join(members, "city").select("inner_node", "node").distinct()
    )
    partner_nodes = materialize(
        enclosing_nodes.join(links, "node").drop("node", "home", "partner_home")
    )
    fingerprints = summarize(
        partner_nodes,
        ["inner_node"],
        district="hex(bit_xor(xxhash64(1, partner))) || ':' || hex(bit_xor(xxhash64(2, partner)))",
        size="sum(partner_size)",
    )
    districts = materialize(fingerprints.filter(f"size >= {min_size}"))
    district_nodes = (
        partner_nodes.join(districts, "inner_node")
        .selectExpr("district", "partner AS node")
        .distinct()
    )
    return deepest_nodes.join(districts, "inner_node"), district_nodes
