"""Revision history and point-in-time reports for landed readings."""

from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.functions.numbers import ceil_div, floor_div
from skyledger.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_ntz_literal,
    epoch_micros,
    micros_between,
)
from skyledger.operators.exact import ExactAggregate, summarize_exactly
from skyledger.operators.grouping import (
    prefilter_latest_candidates,
    latest_per_key,
    summarize,
)
from skyledger.operators.merge import drop_unchanged
from skyledger.operators.series import SegmentedSeries, lead_row, running_agg
from skyledger.readings import (
    CITY_DAY,
    cast_timestamps,
    parse_payload,
    project_readings,
)
from skyledger.weather import MEASURES, READING_KEY, TEMPERATURE, VERSION_COLUMN

_IS_VALID_TEMPERATURE = TEMPERATURE.holds("temperature_c")
_REVISION_STRUCT = f"struct({VERSION_COLUMN}, temperature_c)"


def build_revision_history(landed: DataFrame) -> DataFrame:
    """Build a numbered SCD Type 2 history of each reading, skipping unchanged versions."""
    series = SegmentedSeries(cast_timestamps(landed), READING_KEY, [VERSION_COLUMN])
    versions = latest_per_key(
        project_readings(landed), [*READING_KEY, VERSION_COLUMN], MEASURES
    )
    changes = drop_unchanged(series.segment(versions), series, MEASURES)
    numbered = series.scan(
        changes, version_no=running_agg("sum", "1"), next=lead_row(VERSION_COLUMN)
    )
    validity_columns = [
        f"{VERSION_COLUMN} AS valid_from",
        f"next.{VERSION_COLUMN} AS valid_to",
    ]
    return numbered.selectExpr(*READING_KEY, "version_no", *validity_columns, *MEASURES)


def compute_revision_drift(landed: DataFrame) -> DataFrame:
    """Compute the frequency, magnitude and delay of revisions to valid temperatures per city."""
    readings = summarize(
        project_readings(landed, ["temperature_c"]).filter(_IS_VALID_TEMPERATURE),
        READING_KEY,
        # Negate so that ties on the earliest version also resolve to the higher temperature.
        first=f"min(struct({VERSION_COLUMN}, -temperature_c AS negated_c))",
        last=f"max({_REVISION_STRUCT})",
    )
    is_revised = f"last.{VERSION_COLUMN} > first.{VERSION_COLUMN}"
    delay_micros = micros_between(f"first.{VERSION_COLUMN}", f"last.{VERSION_COLUMN}")
    changes = readings.selectExpr(
        "city",
        f"IF({is_revised}, last.temperature_c + first.negated_c, NULL) AS change",
        f"IF({is_revised}, {delay_micros} / {HOUR}, NULL) AS settle_hours",
    )
    return summarize(
        changes,
        ["city"],
        readings="count(*)",
        revised_readings="count(change)",
        mean_change_c="avg(change)",
        mean_abs_change_c="avg(abs(change))",
        max_abs_change_c="max(abs(change))",
        mean_settle_hours="avg(settle_hours)",
    )


def find_lost_temperatures(landed: DataFrame) -> DataFrame:
    """Return readings whose latest temperature is null or out of range, with the last valid one."""
    readings = summarize(
        project_readings(landed, ["temperature_c"]),
        READING_KEY,
        newest=f"max({_REVISION_STRUCT})",
        good=f"max({_REVISION_STRUCT}) FILTER (WHERE {_IS_VALID_TEMPERATURE})",
    )
    return readings.filter("good != newest").selectExpr(
        *READING_KEY,
        f"newest.{VERSION_COLUMN} AS current_ingested_at",
        "newest.temperature_c AS current_temperature_c",
        f"good.{VERSION_COLUMN} AS good_ingested_at",
        "good.temperature_c AS good_temperature_c",
    )


def find_restatements(landed: DataFrame, reported_at: datetime) -> DataFrame:
    """Return city-days whose count, mean temperature or rainfall changed since ``reported_at``."""
    revision_struct = f"struct({VERSION_COLUMN}, {', '.join(MEASURES)})"
    readings = summarize(
        parse_payload(landed),
        READING_KEY,
        old=f"max({revision_struct}) FILTER (WHERE landed_at < {timestamp_ntz_literal(reported_at)})",
        new=f"max({revision_struct})",
    )
    metrics = {
        "readings": lambda snapshot: f"count({snapshot})",
        "avg_temp_c": lambda snapshot: ExactAggregate(
            f"{snapshot}.temperature_c", 2, mean=True
        ),
        "precip_mm": lambda snapshot: ExactAggregate(f"{snapshot}.precipitation_mm", 2),
    }
    aggregates = {
        f"{snapshot}_{name}": build_aggregate(snapshot)
        for name, build_aggregate in metrics.items()
        for snapshot in ("old", "new")
    }
    daily_metrics = summarize_exactly(readings, CITY_DAY, **aggregates)
    is_unchanged = " AND ".join(f"old_{name} <=> new_{name}" for name in metrics)
    return daily_metrics.filter(f"old_readings > 0 AND NOT ({is_unchanged})")


def get_conditions_as_of_runs(landed: DataFrame, run_hour: int = 7) -> DataFrame:
    """Return each city's latest conditions as of ``run_hour`` UTC on every landing day.

    To avoid joining rows to runs, rows are aggregated by the first run day on which they are
    visible. This leaves one row per city and day, and the latest reading so far is then
    forward-filled to later runs.
    """
    visible_from = (
        f"{epoch_micros('greatest(landed_at, obs_time)')} - {run_hour * HOUR}"
    )
    arrivals = cast_timestamps(landed).selectExpr(
        *READING_KEY,
        "payload",
        VERSION_COLUMN,
        f"{ceil_div(visible_from, DAY)} AS from_day",
    )
    candidates = prefilter_latest_candidates(
        arrivals, ["city", "from_day"], ["obs_time", VERSION_COLUMN]
    )
    daily_latest = summarize(
        parse_payload(candidates, ["temperature_c"]),
        ["city", "from_day"],
        best=f"max(struct(obs_time, {VERSION_COLUMN}, temperature_c))",
    )
    window = "OVER (PARTITION BY city ORDER BY from_day)"
    validity_periods = daily_latest.selectExpr(
        "city",
        "from_day",
        f"lead(from_day) {window} AS until_day",
        f"max(best) {window} AS known",
    )
    run_days = landed.selectExpr("collect_set(unix_date(date(landed_at)))").scalar()
    covered_days = "filter(run_days, day -> day >= from_day AND (day < until_day OR until_day IS NULL))"
    run_at = f"timestamp_micros(run_day * {DAY} + {run_hour * HOUR})"
    age_minutes = floor_div(micros_between("obs_time", "run_at"), MINUTE)
    return (
        validity_periods.withColumn("run_days", run_days)
        .selectExpr("city", "known", f"explode({covered_days}) AS run_day")
        .selectExpr("city", f"{run_at} AS run_at", "known.*")
        .selectExpr("*", f"{age_minutes} AS age_minutes")
    )
