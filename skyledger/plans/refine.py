"""Medallion pipeline steps: landing files to bronze, bronze to silver, and silver to gold.

Each step writes its table and then validates it. A failed check does not roll back the write; it
raises StepFailed to block downstream steps. Each step returns its table's row count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.checks import BRONZE_CHECKS, GOLD_CHECKS, SILVER_CHECKS
from skyledger.operators.grouping import summarize, with_keys
from skyledger.operators.merge import effective_rows, merge_if_newer
from skyledger.operators.quality import (
    count_violations,
    enforce_checks,
    run_checks,
    evaluate_checks,
)
from skyledger.plans.lakehouse import Lakehouse
from skyledger.plans.progress import pending_partitions
from skyledger.readings import aggregate_daily, get_latest_readings
from skyledger.scratch import materialize, temporary_results
from skyledger.sources.literals import literal_rows
from skyledger.sources.tables import PrepartitionedRows, Table
from skyledger.streaming.layers import get_affected_city_days
from skyledger.weather import READING_KEY, VERSION_COLUMN


def ingest(lake: Lakehouse) -> int:
    """Load new landing files into bronze."""
    lake.bronze.ingest(lake.landing)
    return enforce_checks(run_checks(lake.bronze.read(), BRONZE_CHECKS))


def transform(lake: Lakehouse) -> int:
    """Incrementally merge unprocessed bronze loads into silver.

    Previously merged rows are never newer than the stored rows, so this is equivalent to merging
    all of bronze. It also makes the merge idempotent and safe to retry after an interruption.
    """
    bronze = lake.bronze.table()
    with pending_partitions(bronze, lake.memory("transform")) as pending_loads:
        if pending_loads:
            merge_into_silver(bronze.read(pending_loads), lake.silver)
    return check_silver(lake)


def aggregate(lake: Lakehouse) -> int:
    """Incrementally refresh gold, aggregating only the days that have changed in silver."""
    with pending_partitions(lake.silver, lake.memory("aggregate")) as changed_days:
        if changed_days:
            lake.gold.replace(
                aggregate_daily(lake.silver.read(changed_days)), changed_days
            )
    return enforce_checks(run_checks(lake.gold.read(), GOLD_CHECKS))


def refresh_gold(silver_name: str, gold: Table) -> int:
    """Overwrite all of ``gold`` with the daily aggregates of the table or view ``silver_name``."""
    gold.replace(aggregate_daily(gold.spark.table(silver_name)))
    return enforce_checks(run_checks(gold.read(), GOLD_CHECKS))


@temporary_results()
def check_silver(lake: Lakehouse) -> int:
    """Validate the whole silver table, scanning only the partitions changed since the last check.

    A key never spans day partitions, so every count is a sum of per-day counts. These are cached
    by partition path.
    """
    state_store = lake.memory("silver_checks")
    paths = lake.silver.locations()
    counts_by_path = state_store.read()
    changed_days = {day for day, path in paths.items() if path not in counts_by_path}
    changed_df = lake.silver.read(changed_days).selectExpr(
        "*", f"{lake.silver.partition_name()} AS day"
    )
    counts_df = _count_violations_by_day(changed_df)
    schema = counts_df.drop("day").schema
    zero_counts = [0] * len(schema)
    if changed_days:
        counts_by_path |= {paths[day]: counts for day, *counts in counts_df.collect()}
        counts_by_path = {
            path: counts_by_path.get(path, zero_counts) for path in paths.values()
        }
        state_store.add(counts_by_path)
    totals = list(map(sum, zip(zero_counts, *counts_by_path.values(), strict=True)))
    return enforce_checks(
        evaluate_checks(literal_rows(lake.spark, [totals], schema), SILVER_CHECKS)
    )


@temporary_results()
def merge_into_silver(landed: DataFrame, silver: Table) -> None:
    """Upsert the latest revision of each landed reading, replacing only older stored rows.

    Only affected day partitions are read, and only those that change are rewritten. Readings for
    a new partition cannot match an existing row, so they skip the join and the second shuffle.
    """
    latest_df = get_latest_readings(landed, by_day=True)
    existing_days = silver.partitions()
    if not existing_days:
        silver.replace(latest_df, gather=False)
        return
    latest_df = materialize(latest_df)
    is_existing_day = F.expr(silver.partition_name()).isin(sorted(existing_days))
    source_df = latest_df.filter(is_existing_day)
    new_days_df = latest_df.filter(~is_existing_day)
    target_df = silver.matching(materialize(get_affected_city_days(source_df)))
    changes_df = materialize(
        effective_rows(target_df, source_df, READING_KEY, VERSION_COLUMN)
    )

    def upsert(existing_df: DataFrame) -> PrepartitionedRows:
        merged_df = merge_if_newer(existing_df, changes_df, READING_KEY, VERSION_COLUMN)
        return PrepartitionedRows(silver.gather(merged_df).unionByName(new_days_df))

    silver.update(
        materialize(get_affected_city_days(changes_df.union(new_days_df))), upsert
    )


def _count_violations_by_day(rows: DataFrame) -> DataFrame:
    """Count violations of the silver checks per ``day``.

    Duplicate keys can only occur in a city-day with more rows than distinct hours, so only those
    city-days are grouped by key.
    """
    distinct_hours = "coalesce(bit_count(bit_or(shiftleft(1, hour(obs_time)))), 0)"
    city_days_df = summarize(
        rows, ["day", "city"], is_crowded=f"count(*) > {distinct_hours}"
    )
    candidates_df = with_keys(
        rows, materialize(city_days_df.filter("is_crowded").drop("is_crowded"))
    )
    uniqueness_checks = [check for check in SILVER_CHECKS if check.unique]
    row_checks = [check for check in SILVER_CHECKS if not check.unique]
    duplicate_counts_df = count_violations(
        candidates_df, uniqueness_checks, by=["day"]
    ).drop("total")
    return (
        count_violations(rows, row_checks, by=["day"])
        .join(duplicate_counts_df, "day", "left")
        .fillna(0)
    )
