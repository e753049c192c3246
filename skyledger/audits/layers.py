"""Reconciliation between data layers at the city-day grain."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.readings import cast_timestamps, aggregate_daily, drop_null_keys
from skyledger.weather import DAILY_VALUES, DAY_KEY

_LAYERS_BY_DAY_SQL = """
    SELECT city, obs_date,
           coalesce(bronze_rows, 0) AS bronze_rows, coalesce(silver_rows, 0) AS silver_rows,
           silver_version, silver_max_temp_c,
           avg_temp_c AS gold_avg_temp_c, readings AS gold_readings
    FROM (
        SELECT city, date(obs_time) AS obs_date, count(*) AS bronze_rows
        FROM IDENTIFIER(:bronze)
        GROUP BY ALL
    )
    FULL JOIN (
        SELECT city, obs_date, count(*) AS silver_rows, max(ingested_at) AS silver_version,
               max(temperature_c) AS silver_max_temp_c
        FROM IDENTIFIER(:silver)
        GROUP BY ALL
    ) USING (city, obs_date)
    FULL JOIN IDENTIFIER(:gold) USING (city, obs_date)"""


def compare_layers(
    spark: SparkSession, bronze: str, silver: str, gold: str
) -> DataFrame:
    """Compare the named bronze, silver and gold catalog tables per city-day using Spark SQL."""
    return spark.sql(
        _LAYERS_BY_DAY_SQL, {"bronze": bronze, "silver": silver, "gold": gold}
    )


def reconcile_serving(
    silver: DataFrame, serving: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return city-days where serving differs from re-aggregated silver, with both sides' values.

    ``finding`` is 'differs', 'not_in_silver' or 'unpublished'. The comparison is null-safe, and NaN
    never matches any value.
    """
    values_struct = (
        f"struct({', '.join(DAILY_VALUES[:-1])}, bigint(readings) AS readings)"
    )
    actual = cast_timestamps(serving).selectExpr(
        *DAY_KEY, f"{values_struct} AS serving", "loaded_at"
    )
    expected = aggregate_daily(drop_null_keys(silver)).selectExpr(
        *DAY_KEY, f"{values_struct} AS silver"
    )

    def build_mismatch_expr(column: str) -> str:
        both_null = f"coalesce(serving.{column}, silver.{column}) IS NULL"
        within_tolerance = f"abs(serving.{column} - silver.{column}) <= {tolerance}D"
        return f"IF({both_null} OR {within_tolerance}, NULL, '{column}')"

    finding = "IF(silver IS NULL, 'not_in_silver', IF(serving IS NULL, 'unpublished', 'differs'))"
    differing_columns = (
        f"concat_ws(',', {', '.join(map(build_mismatch_expr, DAILY_VALUES))})"
    )
    value_exprs = (
        f"{layer}.{c} AS {layer}_{c}"
        for c in DAILY_VALUES
        for layer in ("serving", "silver")
    )
    return (
        actual.join(expected, DAY_KEY, "full_outer")
        .selectExpr(
            *DAY_KEY,
            f"{finding} AS finding",
            f"IF({finding} = 'differs', {differing_columns}, NULL) AS differing_columns",
            *value_exprs,
            "loaded_at",
        )
        .filter("NOT (differing_columns <=> '')")
    )
