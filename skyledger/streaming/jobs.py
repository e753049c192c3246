"""Streaming job definitions. Each job stores its tables and checkpoint under one directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger.readings import BY_DATE, BY_OBSERVATION_DAY
from skyledger.sources.tables import Partitioning, Table
from skyledger.streaming import alerts, layers, monitors
from skyledger.weather import BATCH_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA


@dataclass(frozen=True)
class JobContext:
    """A job's inputs: the stream of landed rows, a base directory and a table name prefix."""

    landed: DataFrame
    folder: str
    prefix: str | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def table(
        self, name: str, schema: str, partitioning: Partitioning | None = None
    ) -> Table:
        path = f"{self.folder}/tables/{name}"
        table_name = self.prefix and self.prefix + name
        return Table(self.landed.sparkSession, path, schema, partitioning, table_name)


# A stream writer that is ready to start, and its output table.
Job = tuple[DataStreamWriter, Table]
JobBuilder = Callable[[JobContext], Job]


def silver(space: JobContext) -> Job:
    """Build the job that upserts each reading's latest revision."""
    silver_table = space.table("silver", SILVER_SCHEMA, BY_OBSERVATION_DAY)
    return layers.build_silver_writer(space.landed, silver_table), silver_table


def gold(space: JobContext) -> Job:
    """Build the job that maintains daily aggregates of the latest revisions."""
    silver_table = space.table("silver", SILVER_SCHEMA, BY_OBSERVATION_DAY)
    gold_table = space.table("gold", GOLD_SCHEMA, BY_DATE)
    return layers.build_gold_writer(space.landed, silver_table, gold_table), gold_table


def revisions(space: JobContext) -> Job:
    """Build the job that stores deduplicated revisions."""
    revisions_table = space.table("revisions", BATCH_SCHEMA, BY_OBSERVATION_DAY)
    return (
        layers.build_deduplicating_writer(space.landed, revisions_table),
        revisions_table,
    )


def conditions(space: JobContext) -> Job:
    """Build the job that tracks each city's current conditions."""
    conditions_table = space.table("board", monitors.CURRENT_CONDITIONS_SCHEMA)
    return (
        monitors.build_current_conditions_writer(space.landed, conditions_table),
        conditions_table,
    )


def quality(space: JobContext) -> Job:
    """Build the job that runs the temperature checks over sliding windows."""
    windows_table = space.table("windows", monitors.WINDOW_SCHEMA)
    return (
        monitors.build_quality_windows_writer(space.landed, windows_table),
        windows_table,
    )


def sessions(space: JobContext) -> Job:
    """Build the job that sessionizes each city's deliveries."""
    sessions_table = space.table("sessions", monitors.SESSION_SCHEMA)
    return (
        monitors.build_delivery_sessions_writer(space.landed, sessions_table),
        sessions_table,
    )


def frost(space: JobContext, cities: DataFrame) -> Job:
    """Build the job that raises frost alerts, enriched with coordinates from ``cities``."""
    history_table = space.table("record", alerts.RECORD_SCHEMA, BY_OBSERVATION_DAY)
    alerts_table = space.table("alerts", alerts.FROST_ALERT_SCHEMA, BY_OBSERVATION_DAY)
    return (
        alerts.build_frost_alerts_writer(
            space.landed, cities, history_table, alerts_table
        ),
        alerts_table,
    )


def repairs(space: JobContext) -> Job:
    """Build the job that pairs invalid temperatures with their corrections."""
    history_table = space.table("record", alerts.RECORD_SCHEMA, BY_OBSERVATION_DAY)
    repairs_table = space.table("repairs", alerts.REPAIR_SCHEMA, BY_OBSERVATION_DAY)
    return (
        alerts.build_repairs_writer(space.landed, history_table, repairs_table),
        repairs_table,
    )
