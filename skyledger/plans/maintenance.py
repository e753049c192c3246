"""Repair and maintenance jobs that run manually or on an infrequent schedule."""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from skyledger.functions.times import timestamp_ntz_literal
from skyledger.operators.grouping import summarize
from skyledger.readings import cast_timestamps, get_latest_readings
from skyledger.scratch import materialize
from skyledger.sources.tables import Table
from skyledger.weather import BATCH_SCHEMA, READING_KEY, VERSION_COLUMN

logger = logging.getLogger(__name__)

COMPACTED_SCHEMA = f"{BATCH_SCHEMA}, first_landed_at TIMESTAMP_NTZ, deliveries BIGINT"


def rebuild_as_of(landed: DataFrame, as_of: datetime, target: Table) -> None:
    """Write a point-in-time silver snapshot from the rows that landed strictly before ``as_of``."""
    target.replace(
        get_latest_readings(
            landed.filter(f"landed_at < {timestamp_ntz_literal(as_of)}")
        )
    )


def backfill_days(
    landed: DataFrame, silver: Table, first_day: date, last_day: date
) -> None:
    """Overwrite an inclusive date range in silver with the latest readings from bronze.

    Existing rows in the range are removed regardless of version, and a day with no landed rows
    ends up empty. Other partitions are not rewritten. The overwrite is atomic.
    """
    start = str(first_day)
    end = str(last_day + timedelta(days=1))
    in_range = landed.filter(f"obs_time >= '{start}' AND obs_time < '{end}'")
    existing_partitions = {name for name in silver.partitions() if start <= name < end}
    silver.replace(
        get_latest_readings(in_range),
        existing_partitions | silver.partitions_of(in_range),
    )


def preview_merge(landed: DataFrame, silver: DataFrame) -> DataFrame:
    """Dry-run a merge of the landed rows and return the changes, with old and new temperatures.

    ``change_kind`` is 'insert', 'update', 'stale' if the existing row is newer, or 'unversioned'
    if it has no version. Existing rows that already have the landed version are omitted.
    """
    incoming = materialize(get_latest_readings(landed, ["temperature_c"])).selectExpr(
        *READING_KEY,
        "ingested_at AS new_ingested_at",
        "temperature_c AS new_temperature_c",
    )
    existing = cast_timestamps(silver).selectExpr(
        *READING_KEY,
        "ingested_at AS old_ingested_at",
        "temperature_c AS old_temperature_c",
        "true AS is_stored",
    )
    change_kind = """
        CASE
            WHEN is_stored IS NULL THEN 'insert'
            WHEN old_ingested_at IS NULL THEN 'unversioned'
            WHEN new_ingested_at > old_ingested_at THEN 'update'
            ELSE 'stale'
        END"""
    return (
        _skew_safe_left_join(incoming, existing)
        .filter("NOT (old_ingested_at <=> new_ingested_at)")
        .selectExpr(
            *READING_KEY,
            f"{change_kind} AS change_kind",
            "old_ingested_at",
            "new_ingested_at",
            "old_temperature_c",
            "new_temperature_c",
        )
    )


def compact_bronze(
    landed: DataFrame, expire_before: datetime, target: Table
) -> tuple[int, int]:
    """Write one row per unexpired revision; return the row counts before and after.

    Redeliveries are deduplicated and summarized in ``first_landed_at`` and ``deliveries``. A
    revision expires if it is older than ``expire_before`` and has been superseded, so the
    resulting silver table is unchanged.
    """
    is_past_retention = f"{VERSION_COLUMN} < {timestamp_ntz_literal(expire_before)}"
    # Deduplication, expiry and the date-partitioned write share one range shuffle on time.
    revisions = summarize(
        landed.repartitionByRange("obs_time", "city"),
        [*READING_KEY, VERSION_COLUMN, "payload"],
        first_landed_at="min(landed_at)",
        deliveries="count(*)",
    )
    latest_version = (
        f"max({VERSION_COLUMN}) OVER (PARTITION BY city, obs_time) AS newest"
    )
    is_current = (
        f"{VERSION_COLUMN} = newest AND city IS NOT NULL AND obs_time IS NOT NULL"
    )
    retained = revisions.selectExpr("*", latest_version).filter(
        f"NOT {is_past_retention} OR ({is_current})"
    )
    target.replace(retained, gather=False)
    count_before = landed.count()
    count_after = target.read().count()
    logger.info("compacted %d bronze rows to %d", count_before, count_after)
    return count_before, count_after


def _skew_safe_left_join(unique_left: DataFrame, skewed_right: DataFrame) -> DataFrame:
    """Left join via an inner join and an anti join, since only those can handle right-side skew."""
    unmatched = unique_left.join(
        skewed_right.select(*READING_KEY).distinct(), READING_KEY, "left_anti"
    )
    return unique_left.join(skewed_right, READING_KEY).unionByName(
        unmatched, allowMissingColumns=True
    )
