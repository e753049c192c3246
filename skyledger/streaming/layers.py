"""Stream writers that incrementally update silver, gold and the deduplicated revisions table.

A correction may arrive weeks late, so no watermark could safely expire per-reading state. That
state is therefore kept in date-partitioned tables instead of the state store. Each micro-batch
reads and writes only the affected partitions, and merges only its own city-days within them.
Every update is idempotent, which makes restarts safe.

Each builder returns a stream writer; start it with one of the functions in ``runner``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger.operators.grouping import summarize, with_keys
from skyledger.operators.merge import merge_greatest
from skyledger.readings import (
    CITY_DAY,
    OBSERVATION_DAY,
    aggregate_daily,
    project_readings,
)
from skyledger.scratch import materialize, temporary_results
from skyledger.sources.tables import PrepartitionedRows, Table
from skyledger.weather import DAY_KEY, READING_KEY, VERSION_COLUMN


def build_silver_writer(landed: DataFrame, silver: Table) -> DataStreamWriter:
    """Build a writer that upserts readings into silver, ignoring stale revisions."""
    return landed.writeStream.foreachBatch(
        lambda batch_df, _: absorb_revisions(batch_df, silver)
    )


def build_gold_writer(
    landed: DataFrame, silver: Table, gold: Table
) -> DataStreamWriter:
    """Build a writer that upserts into silver and recomputes gold for the affected city-days."""
    return landed.writeStream.foreachBatch(
        lambda batch_df, _: apply_increment(batch_df, silver, gold)
    )


def build_deduplicating_writer(landed: DataFrame, revisions: Table) -> DataStreamWriter:
    """Build a writer that appends each revision once, no matter how late a duplicate arrives."""
    return landed.writeStream.foreachBatch(
        lambda batch_df, _: append_unseen(batch_df, revisions)
    )


@temporary_results()
def absorb_revisions(landed: DataFrame, silver: Table) -> set[str]:
    """Upsert landed rows into silver and return the affected date partitions.

    The result matches a full rebuild. Unlike in the daily merge, version ties are broken by the
    greater measures instead of keeping the existing row, so batch boundaries do not matter.
    """
    incoming_df = materialize(project_readings(landed))
    return _upsert_silver(
        incoming_df, materialize(get_affected_city_days(incoming_df)), silver
    )


def get_affected_city_days(landed: DataFrame) -> DataFrame:
    """Return the distinct city-day keys of the landed rows."""
    # Storing each city in only one file keeps the keys compact, so more of them can be broadcast.
    return landed.selectExpr(*CITY_DAY).distinct().repartition("city")


@temporary_results()
def apply_increment(landed: DataFrame, silver: Table, gold: Table) -> None:
    """Upsert landed rows into silver and recompute gold for the affected city-days only.

    Aggregates are recomputed from silver instead of adjusted, so a superseded value cannot remain
    in a minimum or maximum, and applying an increment is idempotent.
    """
    incoming_df = materialize(project_readings(landed))
    affected_keys_df = materialize(get_affected_city_days(incoming_df))
    existing_days = silver.partitions()
    affected_days = _upsert_silver(incoming_df, affected_keys_df, silver)
    readings = with_keys(
        _with_obs_date(silver.read(affected_days & existing_days)), affected_keys_df
    )
    # A new silver partition contains only rows from this batch, so it needs no join on the keys.
    if new_days := affected_days - existing_days:
        readings = readings.union(_with_obs_date(silver.read(new_days)))
    _update_gold(affected_keys_df, readings, gold)


@temporary_results()
def summarize_again(changed: DataFrame, silver: DataFrame, gold: Table) -> None:
    """Recompute gold for city-days with a changed reading, deleting any with no readings left."""
    affected_keys_df = materialize(get_affected_city_days(changed))
    _update_gold(
        affected_keys_df, with_keys(_with_obs_date(silver), affected_keys_df), gold
    )


@temporary_results()
def append_unseen(
    rows: DataFrame, table: Table, touched: DataFrame | None = None
) -> None:
    """Append the distinct rows not already in a revisions table, using null-safe equality.

    The table is partitioned by date. Pass the rows' city-days as ``touched`` if already computed.
    """
    if touched is None:
        touched = materialize(get_affected_city_days(rows))
    columns = table.schema.names
    incoming_df = rows.selectExpr(*columns, "false AS seen")
    existing_df = table.matching(touched).selectExpr("*", "true AS seen")
    # Range partitioning by time co-locates duplicates and clusters output by date in one shuffle.
    combined_df = incoming_df.union(existing_df).repartitionByRange(
        "obs_time", "city", VERSION_COLUMN
    )
    table.append(
        summarize(combined_df, columns, seen="max(seen)").filter("NOT seen"),
        gather=False,
    )


def _upsert_silver(
    incoming_df: DataFrame, touched: DataFrame, silver: Table
) -> set[str]:
    def merge(existing_df: DataFrame) -> PrepartitionedRows:
        # Range partitioning by date, city and time co-locates revisions and clusters files by date.
        dfs = (_with_obs_date(existing_df), _with_obs_date(incoming_df))
        keys = ["obs_date", *READING_KEY]
        return PrepartitionedRows(
            merge_greatest(*dfs, keys, [VERSION_COLUMN], in_ranges=True)
        )

    return silver.update(touched, merge)


def _with_obs_date(readings: DataFrame) -> DataFrame:
    return readings.selectExpr("*", f"{OBSERVATION_DAY} AS obs_date")


def _update_gold(touched: DataFrame, readings: DataFrame, gold: Table) -> None:
    gold.update(touched, lambda _: aggregate_daily(readings, DAY_KEY))
