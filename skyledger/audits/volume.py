"""Lightweight ingestion volume metrics by day and city."""

from pyspark.sql import DataFrame

from skyledger.operators.grouping import summarize
from skyledger.scratch import materialize
from skyledger.sources.tables import Partitioning, Table

SKETCH_SCHEMA = "landed_date DATE, row_count BIGINT, sketch BINARY"
SKETCH_PARTITION = Partitioning("landed_month", "trunc(landed_date, 'month')")

# 2**15 registers: 16 KB per day, for a standard error of about 0.6%.
_SKETCH_BITS = 15


def write_daily_sketches(landed: DataFrame, sketch_table: Table) -> None:
    """Upsert a HyperLogLog sketch of the reading keys for each landing day in ``landed``.

    ``landed`` must contain complete days, as their sketches are overwritten. Sketches for other
    days are unchanged.
    """
    daily_sketches = materialize(
        summarize(
            landed,
            ["date(landed_at) AS landed_date"],
            row_count="count(*)",
            sketch=f"hll_sketch_agg(xxhash64(city, obs_time), {_SKETCH_BITS})",
        )
    )
    sketch_table.update(daily_sketches.select("landed_date"), lambda _: daily_sketches)


def estimate_distinct_growth(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct readings. The window holds only one row per day."""
    return sketches.selectExpr(
        "landed_date",
        "row_count",
        "hll_sketch_estimate(sketch) AS day_readings",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY landed_date)) AS total_readings",
    )


def find_heavy_hitter_cities(landed: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the cities that account for at least ``min_percent`` of all landed rows.

    Each task shuffles one partial count per city, which costs no more than a sketch and is exact.
    """
    city_counts = summarize(landed, ["city"], estimated_rows="count(*)")
    with_total = city_counts.withColumn(
        "total_rows", landed.selectExpr("count(*)").scalar()
    )
    return with_total.filter(f"estimated_rows * 100 >= total_rows * {min_percent}")
