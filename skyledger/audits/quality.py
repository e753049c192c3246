"""Data quality reports on check results and constraint violations across layers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.checks import CITY_LENGTH, SILVER_CHECKS
from skyledger.functions.json import with_json
from skyledger.functions.text import fold_name
from skyledger.functions.times import HOUR, epoch_micros
from skyledger.operators.grouping import summarize
from skyledger.operators.quality import (
    Check,
    check_not_null,
    count_violations,
    run_checks,
)
from skyledger.readings import CITY_DAY
from skyledger.scratch import materialize
from skyledger.sources.literals import literal_rows
from skyledger.weather import MAX_READINGS_PER_DAY, READING_KEY, VERSION_COLUMN


def count_rows_by_layer(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct cities and distinct non-null keys in each hourly or daily table."""
    spark = next(iter(layers.values())).sparkSession

    def select_keys(name: str, df: DataFrame) -> DataFrame:
        """Project hourly or daily keys onto a common schema, with null for the unused column."""
        is_hourly = "obs_time" in df.columns
        time, day = (
            (epoch_micros("obs_time"), "NULL") if is_hourly else ("NULL", "obs_date")
        )
        labeled = df.withColumn("table_name", F.lit(name))
        return labeled.selectExpr(
            "table_name", "city", f"{time} AS time", f"string({day}) AS day"
        )

    key_counts = summarize(
        reduce(DataFrame.union, (select_keys(name, df) for name, df in layers.items())),
        ["table_name", "city", "time", "day"],
        copies="count(*)",
    )
    city_counts = summarize(
        key_counts,
        ["table_name", "city"],
        row_count="sum(copies)",
        periods="count(time) + count(day)",
    )
    table_counts = summarize(
        city_counts,
        ["table_name"],
        row_count="sum(row_count)",
        city_count="count(city)",
        key_count="sum(periods) FILTER (WHERE city IS NOT NULL)",
    )
    table_names = literal_rows(spark, ([name] for name in layers), "table_name STRING")
    report = table_names.join(table_counts, "table_name", "left").fillna(0)
    return report.selectExpr("*", "row_count > 0 AS not_empty")


def build_city_scorecard(silver: DataFrame) -> DataFrame:
    """Run the silver checks per city to identify which cities fail validation."""
    return count_violations(silver, SILVER_CHECKS, by=["city"]).selectExpr(
        "city",
        "total AS row_count",
        "unique_keys AS repeated_keys",
        "null_keys AS null_key_rows",
        "null_temperature AS null_temperatures",
        "temperature_range AS impossible_temperatures",
        f"{' AND '.join(check.verdict() for check in SILVER_CHECKS)} AS passed",
    )


def overfull_days(silver: DataFrame) -> DataFrame:
    """Return city-days that exceed the gold check's daily reading limit, with diagnostic counts.

    Fewer ``distinct_times`` than ``readings`` indicates duplicate keys; ``off_hour_rows`` counts
    extra observations that are not on the hour.
    """
    key_counts = summarize(silver, READING_KEY, copies="count(*)")
    return summarize(
        key_counts,
        CITY_DAY,
        readings="sum(copies)",
        distinct_times="count(obs_time)",
        off_hour_rows=f"sum(IF({epoch_micros('obs_time')} % {HOUR} != 0, copies, 0))",
    ).filter(f"readings > {MAX_READINGS_PER_DAY}")


def build_constraint_report(
    cities: DataFrame, landed: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Check the database's column constraints against layers that do not enforce them."""
    not_null_checks = [
        check_not_null(f"{name}_null", [name])
        for name in (*READING_KEY, VERSION_COLUMN)
    ]
    payload_checks = [
        check_not_null("payload_null", ["payload"]),
        Check("payload_json", "payload IS NOT NULL AND parsed IS NULL"),
    ]
    checks_by_table = {
        "cities": (cities, []),
        "landed_readings": (with_json(landed, "payload", "parsed"), payload_checks),
        "silver_readings": (silver, not_null_checks),
        "gold_extract": (gold, []),
    }
    reports = (
        run_checks(df, [CITY_LENGTH, *checks]).selectExpr(
            f"'{name}' AS table_name",
            "check_name AS rule_name",
            "observed AS violations",
            "total",
            "passed",
        )
        for name, (df, checks) in checks_by_table.items()
    )
    return reduce(DataFrame.union, reports)


def find_name_collisions(
    cities: DataFrame, landed: DataFrame, silver: DataFrame
) -> DataFrame:
    """Return distinct city spellings across layers that normalize to the same name."""
    occurrences = (
        cities.selectExpr("city", "'cities' AS layer")
        .union(landed.selectExpr("city", "'landed'"))
        .union(silver.selectExpr("city", "'silver'"))
    )
    spellings = summarize(
        occurrences.filter("city IS NOT NULL"),
        ["city"],
        configured="bool_or(layer = 'cities')",
        landed_rows="count_if(layer = 'landed')",
        silver_rows="count_if(layer = 'silver')",
    )
    spellings = materialize(
        spellings.selectExpr("*", f"{fold_name('city')} AS folded_name")
    )
    collisions = summarize(spellings, ["folded_name"], spellings="count(*)").filter(
        "spellings > 1"
    )
    return spellings.join(materialize(collisions), "folded_name").select(
        "city", "folded_name", "spellings", "configured", "landed_rows", "silver_rows"
    )
