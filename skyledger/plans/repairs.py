"""Manual repair jobs for the lakehouse layers. Each is safe to rerun after an interruption."""

from pyspark.sql import DataFrame

from skyledger.checks import SILVER_CHECKS, TEMPERATURE_RANGE
from skyledger.functions.text import fold_name
from skyledger.operators.grouping import (
    latest_per_key,
    summarize,
    with_keys,
    without_keys,
)
from skyledger.operators.quality import count_violations
from skyledger.plans.lakehouse import Lakehouse
from skyledger.readings import (
    OBSERVATION_DAY,
    cast_timestamps,
    drop_null_keys,
    get_latest_readings,
)
from skyledger.scratch import materialize, materialized, temporary_results
from skyledger.streaming.layers import summarize_again, get_affected_city_days
from skyledger.weather import MEASURES, READING_KEY, TEMPERATURE, VERSION_COLUMN

_VALUE_COLUMNS = [*MEASURES, VERSION_COLUMN]


@materialized
def withdraw_batches(lake: Lakehouse, batches: DataFrame) -> DataFrame:
    """Roll back the batches with the given ``batch_name`` values from bronze, silver and gold.

    Each affected reading is rebuilt from the remaining bronze rows, even if stale or malformed.
    Returns the affected readings with their ``withdrawn_rows``, their current silver values, and
    an ``outcome``: 'removed', 'reverted' or 'unchanged'.
    """
    withdrawn_df = cast_timestamps(lake.bronze.withdraw(batches))
    affected_df = materialize(
        summarize(withdrawn_df, READING_KEY, withdrawn_rows="count(*)")
    )
    keys_df = affected_df.select(*READING_KEY)
    values_expr = f"struct({', '.join(_VALUE_COLUMNS)})"
    # Filter bronze and silver to the few affected city-days before joining on the reading key.
    city_days_df = materialize(get_affected_city_days(keys_df))

    def read_silver_values(alias: str) -> DataFrame:
        return lake.silver.matching(city_days_df).selectExpr(
            *READING_KEY, f"{values_expr} AS {alias}"
        )

    before_df = materialize(
        affected_df.join(read_silver_values("before"), READING_KEY, "left")
    )
    bronze_df = cast_timestamps(lake.bronze.read())
    dated_df = bronze_df.selectExpr(
        *READING_KEY, "payload", VERSION_COLUMN, f"{OBSERVATION_DAY} AS obs_date"
    )
    remaining_df = get_latest_readings(
        with_keys(with_keys(dated_df, city_days_df), keys_df)
    )
    days = lake.silver.update(
        city_days_df, lambda df: without_keys(df, keys_df).unionByName(remaining_df)
    )
    summarize_again(keys_df, lake.silver.read(days), lake.gold)
    outcome_expr = (
        "IF(after IS NULL, 'removed', IF(after <=> before, 'unchanged', 'reverted'))"
    )
    return before_df.join(read_silver_values("after"), READING_KEY, "left").selectExpr(
        *READING_KEY, f"{outcome_expr} AS outcome", "withdrawn_rows", "after.*"
    )


@temporary_results()
def repair_silver(lake: Lakehouse) -> None:
    """Fix key and range violations in silver and quarantine every invalid row.

    Rows with null keys are moved to quarantine, as are all but the latest row per key. If the
    latest row has an out-of-range temperature, it is copied to quarantine and its temperature is
    set to null in silver, leaving its version unchanged.
    """
    silver = lake.silver
    state_store = lake.memory("repair")
    dated_df = silver.read().selectExpr("*", f"{silver.partition_name()} AS day")
    violations_df = count_violations(dated_df, SILVER_CHECKS, by=["day"])
    failures = violations_df.filter(
        "unique_keys + null_keys + temperature_range > 0"
    ).collect()
    # The repair number only advances on completion, so a retry finds the rows already quarantined.
    repair_number = state_store.last_number() + 1
    if days := {row.day for row in failures}:
        classified_df = materialize(_with_quarantine_reason(silver.read(days)))
        invalid_df = classified_df.filter("reason IS NOT NULL").selectExpr(
            "*", f"{repair_number} AS repair_no"
        )
        if str(repair_number) in lake.quarantine.partitions():
            quarantined_df = lake.quarantine.read([str(repair_number)])
            invalid_df = invalid_df.union(quarantined_df.exceptAll(invalid_df))
        lake.quarantine.replace(invalid_df, [str(repair_number)])
        retained_df = classified_df.filter(
            "reason IS NULL OR reason = 'impossible_temperature'"
        )
        valid_temp_expr = f"{TEMPERATURE.keep('temperature_c')} AS temperature_c"
        silver.replace(
            retained_df.selectExpr("* EXCEPT (temperature_c)", valid_temp_expr), days
        )
    state_store.add({"days": sorted(days)})


@materialized
def merge_spellings(lake: Lakehouse, cities: DataFrame) -> DataFrame:
    """Standardize unlisted city names in silver that match exactly one city after normalization.

    On a key collision the latest reading is kept; ties prefer the existing row, then the original
    name that sorts first. ``lake.respellings`` records each renamed reading's original name.
    Returns each ``former_city`` with its ``city`` and ``rows_moved``. Gold is updated by the next
    aggregate step.
    """
    readings_df = drop_null_keys(lake.silver.read())
    normalized_name = f"{fold_name('city')} AS folded"
    canonical_df = summarize(
        cities, [normalized_name], target="min(city)", listed="count(*)"
    ).filter("listed = 1")
    city_counts_df = summarize(readings_df, ["city"], rows_moved="count(*)")
    unmatched_df = city_counts_df.join(cities, "city", "left_anti")
    mapping_df = materialize(
        unmatched_df.selectExpr("*", normalized_name).join(canonical_df, "folded")
    )
    remapped_df = materialize(
        readings_df.join(mapping_df, "city").selectExpr(
            "target AS city", "obs_time", *_VALUE_COLUMNS, "city AS former_city"
        )
    )
    target_keys_df = remapped_df.select(*READING_KEY)
    existing_df = with_keys(
        lake.silver.read(lake.silver.partitions_of(remapped_df)), target_keys_df
    )
    candidates_df = summarize(
        remapped_df.unionByName(existing_df, allowMissingColumns=True),
        [*READING_KEY, *_VALUE_COLUMNS],
        former_city="min(struct(former_city)).former_city",
    )
    latest_df = materialize(
        latest_per_key(candidates_df, READING_KEY, [VERSION_COLUMN, *MEASURES])
    )
    renamed_df = latest_df.filter("former_city IS NOT NULL")
    lake.respellings.update(renamed_df.select(*READING_KEY), lambda _: renamed_df)
    lake.silver.update(
        target_keys_df.union(remapped_df.select("former_city", "obs_time")),
        lambda _: latest_df,
    )
    return mapping_df.selectExpr("city AS former_city", "target AS city", "rows_moved")


def _with_quarantine_reason(silver_df: DataFrame) -> DataFrame:
    """Add a quarantine ``reason`` column, which is null for valid rows."""
    indexed_df = materialize(
        silver_df.selectExpr("*", "monotonically_increasing_id() AS row_no")
    )
    latest_df = latest_per_key(
        drop_null_keys(indexed_df), READING_KEY, [VERSION_COLUMN, *MEASURES]
    )
    reason_expr = f"""
        CASE
            WHEN city IS NULL OR obs_time IS NULL THEN 'null_key'
            WHEN stays IS NULL THEN 'repeated_key'
            WHEN {TEMPERATURE_RANGE.counts} THEN 'impossible_temperature'
        END"""
    flagged_df = indexed_df.join(
        latest_df.selectExpr("row_no", "true AS stays"), "row_no", "left"
    )
    return flagged_df.selectExpr(*silver_df.columns, f"{reason_expr} AS reason")
