"""Audits of landed JSON payloads: schema profiling, validation and value distributions."""

from pyspark.sql import DataFrame

from skyledger.functions.json import json_member, json_type, with_json
from skyledger.operators.grouping import summarize
from skyledger.readings import cast_timestamps, parse_payload
from skyledger.weather import (
    MEASURE_KEYS,
    MEASURES,
    PAYLOAD_KEYS,
    TEMPERATURE,
    VERSION_COLUMN,
)

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Accuracy for percentile_approx: the relative rank error is about 1 / accuracy.
_QUANTILE_ACCURACY = 1000

_MEASURE_TYPES = "('number', 'null')"


def with_defect_reason(landed: DataFrame) -> DataFrame:
    """Add a ``reason`` column naming the failed schema or range check, or null if valid."""
    # A payload that parses to four numbers matches the schema; only the rest need JSON inspection.
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in MEASURES)
    with_measures = parse_payload(landed).selectExpr("*", f"{is_complete} AS is_whole")
    parsed = with_json(with_measures, "IF(is_whole, NULL, payload)", "parsed")
    type_exprs = [json_type(json_member("parsed", key)) for key in PAYLOAD_KEYS]
    out_of_range = (
        f"IF(NOT {TEMPERATURE.holds('temperature_c')}, 'impossible_temperature', NULL)"
    )
    reason = f"""
        CASE
            WHEN is_whole THEN {out_of_range}
            WHEN payload IS NULL THEN 'no_payload'
            WHEN parsed IS NULL THEN 'invalid_json'
            WHEN {json_type("parsed")} != 'object' THEN 'not_object'
            WHEN {" OR ".join(f"{expr} IS NULL" for expr in type_exprs)} THEN 'missing_key'
            WHEN {" OR ".join(f"{expr} NOT IN {_MEASURE_TYPES}" for expr in type_exprs)}
                THEN 'wrong_type'
            ELSE {out_of_range}
        END"""
    return parsed.selectExpr(*landed.columns, f"{reason} AS reason")


def quarantine(landed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write rows to accepted and rejected partitions under the new directory ``path``.

    Both are written in one pass, so every input row is in exactly one. Returns both DataFrames.
    """
    spark = landed.sparkSession
    validated = with_defect_reason(landed)
    verdict_expr = "IF(reason IS NULL, 'accepted', 'rejected') AS verdict"
    classified = validated.selectExpr("*", verdict_expr)
    classified.write.partitionBy("verdict").parquet(path)
    stored = spark.read.schema(classified.schema).parquet(path)
    accepted = stored.filter("verdict = 'accepted'").drop("verdict", "reason")
    return accepted, stored.filter("verdict = 'rejected'").drop("verdict")


def profile_payload_keys(landed: DataFrame) -> DataFrame:
    """Report row and city counts and first/last seen times per top-level key and JSON type."""
    entries = (
        with_json(landed, "payload", "parsed")
        .selectExpr(
            "city",
            VERSION_COLUMN,
            "try_cast(parsed AS MAP<STRING, VARIANT>) AS members",
        )
        .selectExpr(
            "city", VERSION_COLUMN, "explode_outer(members) AS (key_name, value)"
        )
    )
    city_stats = summarize(
        entries.filter("key_name IS NOT NULL"),
        ["key_name", f"{json_type('value')} AS json_type", "city"],
        row_count="count(*)",
        first_seen=f"min({VERSION_COLUMN})",
        last_seen=f"max({VERSION_COLUMN})",
    )
    key_stats = summarize(
        city_stats,
        ["key_name", "json_type"],
        row_count="sum(row_count)",
        city_count="count(*)",
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
    )
    is_expected = f"key_name IN {tuple(PAYLOAD_KEYS)} AND json_type IN {_MEASURE_TYPES}"
    return cast_timestamps(key_stats).selectExpr("*", f"{is_expected} AS expected")


def compute_measure_quantiles(landed: DataFrame) -> DataFrame:
    """Compute exact count, min and max and approximate quantiles per landing date and measure."""
    probabilities = f"array({', '.join(map(str, QUANTILES.values()))})"
    profile_structs = ", ".join(
        f"""struct(
            '{key}' AS measure_name,
            count({name}) AS value_count,
            min({name}) AS min_value,
            max({name}) AS max_value,
            percentile_approx({name}, {probabilities}, {_QUANTILE_ACCURACY}) AS quantiles)"""
        for name, key in MEASURE_KEYS.items()
    )
    daily_profiles = summarize(
        parse_payload(landed),
        ["date(landed_at) AS landed_date"],
        profiles=f"array({profile_structs})",
    )
    quantile_exprs = (f"quantiles[{i}] AS {name}" for i, name in enumerate(QUANTILES))
    return (
        daily_profiles.selectExpr("landed_date", "inline(profiles)")
        .filter("value_count > 0")
        .selectExpr("* EXCEPT (quantiles)", *quantile_exprs)
    )
