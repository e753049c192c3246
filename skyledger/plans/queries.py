"""Job entry points that take a Spark session and a folder of input tables.

Each job works on copies in a new folder under ``spark.checkpoint.dir`` and returns the table that
it wrote, so the inputs are never modified. Several also simulate an interruption or a rerun, which
makes them useful as pre-deployment smoke tests.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.audits.layers import compare_layers
from skyledger.errors import StepFailed
from skyledger.functions.times import timestamp_ntz_literal
from skyledger.operators.grouping import summarize
from skyledger.plans import maintenance, refine, repairs
from skyledger.plans.lakehouse import Lakehouse
from skyledger.plans.run import run_steps
from skyledger.readings import BY_OBSERVATION_DAY, cast_timestamps
from skyledger.scratch import materialize, get_checkpoint_folder, new_work_folder
from skyledger.session import configure_session
from skyledger.sources.inputs import read_input_table, read_input_tables
from skyledger.sources.literals import literal_rows
from skyledger.sources.replay import deliver_all, replay
from skyledger.sources.tables import Table, sql_name_from_path
from skyledger.streaming.layers import apply_increment, get_affected_city_days
from skyledger.weather import DAY_KEY, PAYLOAD_KEYS, READING_KEY, SILVER_SCHEMA

logger = logging.getLogger(__name__)

# Defaults: the run time of a publishing job, and the cutoff timestamp that splits the history.
RUN_TIME = datetime(2024, 3, 23, 7)
CUTOFF = datetime(2024, 3, 8)


def bronze_ingest(
    spark: SparkSession, data_dir: str, stop_at: datetime = CUTOFF
) -> DataFrame:
    """Ingest into bronze in three runs: files before ``stop_at``, the rest, then no new files."""
    lake = _create_lakehouse(spark, "ingest")
    steps = {"ingest": lambda: refine.ingest(lake)}
    for _ in replay(
        read_input_table(spark, data_dir, "landed_readings"), lake.landing, [stop_at]
    ):
        run_steps(steps, lake.runs)
    run_steps(steps, lake.runs)
    return lake.bronze.read()


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest landed revisions into silver and return the resulting table."""
    lake = _create_lakehouse(spark, "merge")
    lake.silver.replace(read_input_table(spark, data_dir, "silver_readings"))
    refine.merge_into_silver(
        read_input_table(spark, data_dir, "landed_readings"), lake.silver
    )
    run_steps({"check": lambda: refine.check_silver(lake)}, lake.runs)
    return lake.silver.read()


def gold_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold from the current silver table, with one row per city and day."""
    lake = _create_lakehouse(spark, "refresh")
    silver_view = f"{lake.namespace}_silver"
    read_input_table(spark, data_dir, "silver_readings").createTempView(silver_view)
    run_steps(
        {"aggregate": lambda: refine.refresh_gold(silver_view, lake.gold)}, lake.runs
    )
    return lake.gold.read()


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, increment_from: datetime = datetime(2024, 3, 16)
) -> DataFrame:
    """Build gold from earlier rows, then apply the increment; ``touched`` flags affected rows."""
    lake = _create_lakehouse(spark, "increment")
    landed = read_input_table(spark, data_dir, "landed_readings")
    increment = landed.filter(f"landed_at >= {timestamp_ntz_literal(increment_from)}")
    for batch in (
        landed.filter(f"landed_at < {timestamp_ntz_literal(increment_from)}"),
        increment,
    ):
        apply_increment(batch, lake.silver, lake.gold)
    affected_days = get_affected_city_days(increment).selectExpr("*", "true AS touched")
    return (
        lake.gold.read().join(affected_days, DAY_KEY, "left").fillna({"touched": False})
    )


def silver_rebuild_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = CUTOFF
) -> DataFrame:
    """Rebuild silver from bronze as of ``moment``, writing it separately from the live table."""
    landed = read_input_table(spark, data_dir, "landed_readings")
    rebuilt = Table(
        spark,
        new_work_folder(spark, "rebuilt_silver"),
        SILVER_SCHEMA,
        BY_OBSERVATION_DAY,
    )
    maintenance.rebuild_as_of(landed, moment, rebuilt)
    return rebuilt.read()


def silver_backfill_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 27),
    last_day: date = date(2024, 2, 29),
) -> DataFrame:
    """Backfill a date range in silver from bronze and return the resulting table."""
    lake = _create_lakehouse(spark, "backfill")
    lake.silver.replace(read_input_table(spark, data_dir, "silver_readings"))
    landed = read_input_table(spark, data_dir, "landed_readings")
    maintenance.backfill_days(landed, lake.silver, first_day, last_day)
    return lake.silver.read()


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that merging bronze into silver would insert, update or reject."""
    landed, silver = read_input_tables(
        spark, data_dir, "landed_readings", "silver_readings"
    )
    return maintenance.preview_merge(landed, silver)


def bronze_compaction(
    spark: SparkSession, data_dir: str, expire_before: datetime = CUTOFF
) -> DataFrame:
    """Compact bronze by deduplicating redeliveries and expiring old, superseded revisions."""
    landed = read_input_table(spark, data_dir, "landed_readings")
    path = new_work_folder(spark, "compacted_bronze")
    compacted = Table(spark, path, maintenance.COMPACTED_SCHEMA, BY_OBSERVATION_DAY)
    maintenance.compact_bronze(landed, expire_before, compacted)
    return compacted.read()


def silver_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair silver to pass its key and range checks; return it with the quarantined rows."""
    lake = _create_lakehouse(spark, "repair")
    lake.silver.replace(read_input_table(spark, data_dir, "silver_readings"))
    repairs.repair_silver(lake)
    run_steps({"check": lambda: refine.check_silver(lake)}, lake.runs)
    quarantined = lake.quarantine.read().drop("repair_no")
    return lake.silver.read().unionByName(quarantined, allowMissingColumns=True)


def merge_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge readings with variant city spellings into their configured cities; return silver."""
    lake = _create_lakehouse(spark, "spellings")
    lake.silver.replace(read_input_table(spark, data_dir, "silver_readings"))
    renames = repairs.merge_spellings(lake, read_input_table(spark, data_dir, "cities"))
    renames.write.parquet(f"{lake.root}/renames")
    logger.info(
        "the old and new names, with the rows moved, are in %s/renames", lake.root
    )
    run_steps({"aggregate": lambda: refine.aggregate(lake)}, lake.runs)
    return lake.silver.read().join(lake.respellings.read(), READING_KEY, "left")


def _create_lakehouse(spark: SparkSession, label: str) -> Lakehouse:
    return Lakehouse(spark, new_work_folder(spark, label))


@contextmanager
def _log_step_failure(step: str) -> Iterator[None]:
    try:
        yield
    except StepFailed as exc:
        logger.warning("%s: %s", step, exc)
