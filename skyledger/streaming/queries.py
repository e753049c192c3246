"""Entry points that run each streaming job given a session and a directory of input tables.

The landed history is replayed into a new landing directory in several deliveries. The job resumes
from its checkpoint for each delivery and stops in between. Its output table is then returned.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.scratch import new_work_folder
from skyledger.sources.inputs import read_input_table
from skyledger.sources.replay import compute_delivery_cutoffs, replay
from skyledger.streaming import jobs
from skyledger.streaming.runner import run_available_now, stream_new_files
from skyledger.weather import BATCH_SCHEMA

DELIVERIES = 3


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after upserting new readings and corrections as they arrive."""
    return _run_job_on_replay(spark, data_dir, jobs.silver)


def stream_gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily aggregates per city, with corrections replacing earlier values."""
    return _run_job_on_replay(spark, data_dir, jobs.gold)


def stream_redelivery_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all revisions, deduplicated across deliveries."""
    return _run_job_on_replay(spark, data_dir, jobs.revisions)


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's most recent conditions."""
    return _run_job_on_replay(spark, data_dir, jobs.conditions)


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature check results for 24-hour ingestion windows sliding every 6 hours."""
    return _run_job_on_replay(spark, data_dir, jobs.quality)


def stream_delivery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's sessions of uninterrupted delivery."""
    return _run_job_on_replay(spark, data_dir, jobs.sessions).drop("batch_no")


def stream_frost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frost alerts with coordinates, marked withdrawn if a correction retracted them."""
    cities = read_input_table(spark, data_dir, "cities")
    return _run_job_on_replay(spark, data_dir, partial(jobs.frost, cities=cities))


def stream_bad_reading_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid temperature with the correction that followed within two days, if any."""
    return _run_job_on_replay(spark, data_dir, jobs.repairs)


def _run_job_on_replay(
    spark: SparkSession, data_dir: str, build: jobs.JobBuilder
) -> DataFrame:
    history_df = read_input_table(spark, data_dir, "landed_readings")
    work_dir = new_work_folder(spark, "stream")
    landing_dir = f"{work_dir}/landing"
    context = jobs.JobContext(
        stream_new_files(spark, landing_dir, BATCH_SCHEMA), work_dir
    )
    writer, output_table = build(context)
    for _ in replay(
        history_df, landing_dir, compute_delivery_cutoffs(history_df, DELIVERIES)
    ):
        run_available_now(writer, context.checkpoint)
    return output_table.read()
