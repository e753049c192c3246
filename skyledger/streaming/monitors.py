"""Streaming monitors: current conditions, sliding-window quality checks and delivery sessions.

Their state is small, one entry per city or window, and late data is never dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.checks import NULL_TEMPERATURE, TEMPERATURE_RANGE
from skyledger.functions.numbers import floor_div
from skyledger.functions.times import HOUR, epoch_micros, micros_between
from skyledger.operators.grouping import summarize
from skyledger.operators.merge import merge_greatest
from skyledger.readings import cast_timestamps, project_readings
from skyledger.scratch import materialize, temporary_results
from skyledger.sources.tables import Table
from skyledger.weather import MEASURES, READING_KEY, SILVER_SCHEMA, VERSION_COLUMN

CURRENT_CONDITIONS_SCHEMA = f"{SILVER_SCHEMA}, rows_seen BIGINT"
WINDOW_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, row_count BIGINT, null_temperatures BIGINT,"
    " impossible_temperatures BIGINT, null_check_passed BOOLEAN, range_check_passed BOOLEAN"
)
SESSION_SCHEMA = (
    "city STRING, session_start TIMESTAMP, session_end TIMESTAMP, row_count BIGINT,"
    " first_obs_time TIMESTAMP, last_obs_time TIMESTAMP, batch_no BIGINT"
)

# Aggregate expressions for merging a city's sessions into a longer one.
_SESSION_MERGE_AGGREGATES = {
    "session_start": "min(session_start)",
    "session_end": "max(session_end)",
    "row_count": "sum(row_count)",
    "first_obs_time": "min(first_obs_time)",
    "last_obs_time": "max(last_obs_time)",
}


def build_current_conditions_writer(
    landed: DataFrame, conditions: Table
) -> DataStreamWriter:
    """Build a writer that tracks each city's row count and most recent reading.

    The reading's latest revision is stored as is.
    """
    latest_expr = f"max(struct(obs_time, {VERSION_COLUMN}, {', '.join(MEASURES)}))"
    per_city_df = summarize(
        project_readings(landed), ["city"], latest=latest_expr, rows_seen="count(*)"
    )
    conditions_df = per_city_df.select("city", "latest.*", "rows_seen")
    return _build_upsert_writer(conditions_df, conditions, ["city"], "rows_seen")


def build_quality_windows_writer(
    landed: DataFrame,
    windows: Table,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataStreamWriter:
    """Build a writer for silver's two temperature checks on sliding ``ingested_at`` windows."""
    checks = [NULL_TEMPERATURE, TEMPERATURE_RANGE]
    counts_df = summarize(
        project_readings(landed, ["temperature_c"]),
        [
            f"window({VERSION_COLUMN}, '{window_duration}', '{slide_duration}') AS period"
        ],
        total="count(*)",
        **{check.name: f"count_if({check.counts})" for check in checks},
    )
    metrics_df = counts_df.selectExpr(
        "period.start AS window_start",
        "period.end AS window_end",
        "total AS row_count",
        f"{NULL_TEMPERATURE.name} AS null_temperatures",
        f"{TEMPERATURE_RANGE.name} AS impossible_temperatures",
        f"{NULL_TEMPERATURE.verdict()} AS null_check_passed",
        f"{TEMPERATURE_RANGE.verdict()} AS range_check_passed",
    )
    return _build_upsert_writer(metrics_df, windows, ["window_start"], "row_count")


def build_delivery_sessions_writer(
    landed: DataFrame, sessions: Table, gap_hours: int = 26
) -> DataStreamWriter:
    """Build a writer that sessionizes each city's rows, splitting on gaps over ``gap_hours``.

    The default tolerates a daily fetch running two hours late, while a missed fetch ends the
    session. Only the cities in a micro-batch are recomputed. Their rows record the batch ID so that
    a batch replayed after a restart is skipped; the table must therefore use only one checkpoint.
    """

    @temporary_results()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_sessions(existing_df: DataFrame) -> DataFrame:
            merged_df = extend_sessions(
                existing_df.drop("batch_no"), batch_df, gap_hours
            )
            return merged_df.withColumn("batch_no", F.lit(batch_id))

        if sessions.read().filter(f"batch_no = {batch_id}").isEmpty():
            sessions.update(
                materialize(batch_df.select("city").distinct()), merge_sessions
            )

    return landed.select(*READING_KEY, VERSION_COLUMN).writeStream.foreachBatch(
        process_batch
    )


def extend_sessions(
    sessions: DataFrame, landed: DataFrame, gap_hours: int
) -> DataFrame:
    """Return the sessions updated with new rows, which may extend, start or merge sessions.

    Rows are pre-aggregated into time buckets as wide as the gap, so no bucket spans two sessions.
    Each city's window partition then holds about one row per day, regardless of input volume.
    """
    gap_micros = gap_hours * HOUR
    events_df = cast_timestamps(landed).selectExpr(
        "city",
        f"{VERSION_COLUMN} AS session_start",
        f"{VERSION_COLUMN} AS session_end",
        "1L AS row_count",
        "obs_time AS first_obs_time",
        "obs_time AS last_obs_time",
        f"{floor_div(epoch_micros(VERSION_COLUMN), gap_micros)} AS slot",
    )
    buckets_df = summarize(
        events_df, ["city", "slot"], **_SESSION_MERGE_AGGREGATES
    ).drop("slot")
    city_window = Window.partitionBy("city").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = f"{micros_between('reach', 'session_start')} <= {gap_micros}"
    sessionized_df = (
        sessions.unionByName(buckets_df)
        .withColumn("reach", max_previous_end)
        .withColumn(
            "session_no", F.sum(F.expr(f"IF({is_within_gap}, 0, 1)")).over(city_window)
        )
    )
    return summarize(
        sessionized_df, ["city", "session_no"], **_SESSION_MERGE_AGGREGATES
    ).drop("session_no")


def _build_upsert_writer(
    aggregated_df: DataFrame, table: Table, keys: Sequence[str], count_column: str
) -> DataStreamWriter:
    """Build a writer that upserts the updated rows of a streaming aggregation.

    ``count_column`` increases monotonically, so it serves as the version column.
    """

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        table.rewrite(
            None,
            lambda existing_df: merge_greatest(
                existing_df, updates_df, keys, [count_column]
            ),
        )

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
