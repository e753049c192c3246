"""Metrics computed from the daily serving table.

The table has one row per city and day, so per-city window partitions are bounded by the date range.
"""

from pyspark.sql import DataFrame

from skyledger.functions.numbers import ceil_div, finite_or_null, is_positive
from skyledger.operators.grouping import summarize, top_n_per_key
from skyledger.operators.ordering import sort_with_row_numbers
from skyledger.places import filter_valid_coordinates
from skyledger.weather import DAILY_VALUES, DAY_KEY, TEMPERATURE

WET_DAY_THRESHOLD_MM = 1

# Category -> (measure column, eligibility predicate, whether to sort descending).
RANKING_CATEGORIES = {
    "hottest": ("max_temp_c", TEMPERATURE.holds, True),
    "coldest": ("min_temp_c", TEMPERATURE.holds, False),
    "wettest": ("total_precip_mm", is_positive, True),
    "windiest": ("avg_wind_kmh", is_positive, True),
}

_CITY_DATE_WINDOW = "PARTITION BY city ORDER BY obs_date"

# Gaps-and-islands key: constant across a city's rows with consecutive dates.
_STREAK_KEY = f"obs_date - row_number() OVER ({_CITY_DATE_WINDOW})"


def write_report(serving: DataFrame, path: str) -> DataFrame:
    """Write the history with row numbers to a new directory, globally sorted by city and date."""
    report = sort_with_row_numbers(
        serving.select(*DAY_KEY, *DAILY_VALUES), DAY_KEY, "line_no"
    )
    report.write.parquet(path)
    return serving.sparkSession.read.schema(report.schema).parquet(path)


def monthly_rollup(serving: DataFrame) -> DataFrame:
    """Aggregate by city and month, with city, month and grand totals identified by ``grain``."""
    weight = "IF(readings > 0, readings, NULL)"
    monthly_stats = summarize(
        serving,
        ["city", "trunc(obs_date, 'month') AS month_start"],
        city_days="count(*)",
        readings=f"coalesce(sum({weight}), 0)",
        degrees=f"sum({TEMPERATURE.keep('avg_temp_c')} * {weight})",
        weights=f"sum({weight}) FILTER (WHERE {TEMPERATURE.holds('avg_temp_c')})",
        min_temp_c=f"min({TEMPERATURE.keep('min_temp_c')})",
        max_temp_c=f"max({TEMPERATURE.keep('max_temp_c')})",
        total_precip_mm=f"sum({finite_or_null('total_precip_mm')})",
        wet_days=f"count_if({finite_or_null('total_precip_mm')} >= {WET_DAY_THRESHOLD_MM})",
    )
    # CUBE expands each input row into four, so pre-aggregate the daily rows by month.
    return serving.sparkSession.sql(
        """
        SELECT elt(int(grouping_id()) + 1, 'city_month', 'city', 'month', 'all') AS grain,
               city,
               month_start,
               sum(city_days) AS city_days,
               sum(readings) AS readings,
               sum(degrees) / sum(weights) AS avg_temp_c,
               min(min_temp_c) AS min_temp_c,
               max(max_temp_c) AS max_temp_c,
               sum(total_precip_mm) AS total_precip_mm,
               sum(wet_days) AS wet_days
        FROM {months}
        GROUP BY CUBE (city, month_start)
        """,
        months=monthly_stats,
    )


def rank_top_cities(serving: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` cities per day and category, breaking ties by ascending name."""
    stack_args = ", ".join(
        f"'{category}', IF({is_eligible(measure)}, {measure}, NULL),"
        f" {'-' if descending else ''}{measure}"
        for category, (measure, is_eligible, descending) in RANKING_CATEGORIES.items()
    )
    stack_expr = f"stack({len(RANKING_CATEGORIES)}, {stack_args}) AS (category, measure_value, score)"
    candidates = serving.selectExpr(*DAY_KEY, stack_expr).filter(
        "measure_value IS NOT NULL"
    )
    ranked = top_n_per_key(
        candidates, ["obs_date", "category"], ["score", "city"], count, "place"
    )
    return ranked.select("obs_date", "category", "place", "city", "measure_value")


def compute_temperature_anomalies(
    serving: DataFrame, lookback_days: int = 30, min_days: int = 20
) -> DataFrame:
    """Compare daily mean temperatures with the city's previous ``lookback_days`` calendar days."""
    baseline_window = f"OVER ({_CITY_DATE_WINDOW} RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING)"
    with_baseline = serving.filter(TEMPERATURE.holds("avg_temp_c")).selectExpr(
        *DAY_KEY,
        "avg_temp_c",
        f"count(*) {baseline_window} AS baseline_days",
        f"avg(avg_temp_c) {baseline_window} AS baseline_c",
        f"stddev_samp(avg_temp_c) {baseline_window} AS spread",
    )
    return with_baseline.filter(f"baseline_days >= {min_days}").selectExpr(
        "* EXCEPT (spread)",
        "avg_temp_c - baseline_c AS anomaly_c",
        "try_divide(avg_temp_c - baseline_c, spread) AS z_score",
    )


def find_heat_waves(
    serving: DataFrame, percentile: int = 90, min_length: int = 3, min_history: int = 30
) -> DataFrame:
    """Find runs of consecutive days whose maximum temperature exceeds the city's ``percentile``."""
    ranked = serving.filter(TEMPERATURE.holds("max_temp_c")).selectExpr(
        *DAY_KEY,
        "max_temp_c",
        "row_number() OVER (PARTITION BY city ORDER BY max_temp_c) AS place",
        "count(*) OVER (PARTITION BY city) AS history",
    )
    percentile_expr = (
        f"IF(place = {ceil_div(f'{percentile} * history', 100)}, max_temp_c, NULL)"
    )
    hot_days = (
        ranked.selectExpr(
            "*", f"max({percentile_expr}) OVER (PARTITION BY city) AS threshold_c"
        )
        .filter(f"history >= {min_history} AND max_temp_c > threshold_c")
        .selectExpr("*", f"{_STREAK_KEY} AS wave")
    )
    waves = summarize(
        hot_days,
        ["city", "wave"],
        start_date="min(obs_date)",
        end_date="max(obs_date)",
        day_count="count(*)",
        threshold_c="max(threshold_c)",
        peak_c="max(max_temp_c)",
    )
    return waves.filter(f"day_count >= {min_length}").drop("wave")


def find_dry_spells(serving: DataFrame, min_length: int = 10) -> DataFrame:
    """Find runs of consecutive days with under 1 mm of rain. A missing daily total ends a run."""
    dry_days = serving.filter(
        f"total_precip_mm >= 0 AND total_precip_mm < {WET_DAY_THRESHOLD_MM}"
    )
    spells = summarize(
        dry_days.selectExpr("*", f"{_STREAK_KEY} AS spell"),
        ["city", "spell"],
        start_date="min(obs_date)",
        end_date="max(obs_date)",
        day_count="count(*)",
        total_precip_mm="sum(total_precip_mm)",
    )
    return spells.filter(f"day_count >= {min_length}").drop("spell")


def compute_degree_days(serving: DataFrame, base_c: float = 18) -> DataFrame:
    """Compute heating and cooling degree days per city and month, relative to ``base_c``."""
    return summarize(
        serving.filter(TEMPERATURE.holds("avg_temp_c")),
        ["city", "trunc(obs_date, 'month') AS month_start"],
        day_count="count(*)",
        heating_degree_days=f"sum(greatest({base_c} - avg_temp_c, 0))",
        cooling_degree_days=f"sum(greatest(avg_temp_c - {base_c}, 0))",
    )


def find_record_days(serving: DataFrame, min_history: int = 30) -> DataFrame:
    """Find days that set a city's record high or low, along with the previous record."""
    stack_expr = (
        "stack(2, 'high', max_temp_c, -max_temp_c, 'low', min_temp_c, min_temp_c)"
    )
    unpivoted = serving.selectExpr(
        *DAY_KEY, f"{stack_expr} AS (record_kind, temperature_c, score)"
    )
    history_window = (
        "OVER (PARTITION BY city, record_kind ORDER BY obs_date"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    with_prior_record = unpivoted.filter(TEMPERATURE.holds("temperature_c")).selectExpr(
        "*",
        f"count(*) {history_window} AS history",
        f"min(struct(score, obs_date, temperature_c)) {history_window} AS standing",
    )
    return with_prior_record.filter(
        f"history >= {min_history} AND score < standing.score"
    ).selectExpr(
        *DAY_KEY,
        "record_kind",
        "temperature_c",
        "standing.temperature_c AS previous_c",
        "standing.obs_date AS previous_date",
    )


def aggregate_by_grid_cell(
    serving: DataFrame, cities: DataFrame, cell_size_deg: int = 5
) -> DataFrame:
    """Aggregate daily weather by grid cell, keyed by the cell's south-west corner."""
    city_cells = filter_valid_coordinates(cities).selectExpr(
        "city",
        f"int(floor(floor(latitude) / {cell_size_deg})) * {cell_size_deg} AS cell_lat",
        f"int(floor(floor(longitude) / {cell_size_deg})) * {cell_size_deg} AS cell_lon",
    )
    return summarize(
        serving.join(city_cells, "city"),
        ["cell_lat", "cell_lon", "obs_date"],
        city_count="count(*)",
        avg_temp_c=f"avg({TEMPERATURE.keep('avg_temp_c')})",
        min_temp_c=f"min({TEMPERATURE.keep('min_temp_c')})",
        max_temp_c=f"max({TEMPERATURE.keep('max_temp_c')})",
        avg_precip_mm=f"avg({finite_or_null('total_precip_mm')})",
    )
