"""Alerts that a later revision can retract: frost, and invalid temperatures awaiting repair.

A row's relevance can depend on a row that has not arrived yet, so each job appends every
revision's temperature to a deduplicated, date-partitioned history table. It then recomputes the
alerts for the micro-batch's city-days, which makes reprocessing a batch idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.times import HOUR, epoch_micros
from skyledger.operators.grouping import summarize, with_keys
from skyledger.operators.series import SegmentedSeries, following_agg
from skyledger.readings import project_readings
from skyledger.scratch import materialize, temporary_results
from skyledger.sources.tables import Table
from skyledger.streaming.layers import append_unseen, get_affected_city_days
from skyledger.weather import READING_KEY, TEMPERATURE, VERSION_COLUMN

RECORD_SCHEMA = (
    "city STRING, obs_time TIMESTAMP, temperature_c DOUBLE, ingested_at TIMESTAMP"
)
FROST_ALERT_SCHEMA = (
    "city STRING, obs_time TIMESTAMP, latitude DOUBLE, longitude DOUBLE, raised_at TIMESTAMP,"
    " temperature_c DOUBLE, alert_state STRING"
)
REPAIR_SCHEMA = (
    "city STRING, obs_time TIMESTAMP, bad_ingested_at TIMESTAMP, repaired_at TIMESTAMP,"
    " repaired_c DOUBLE"
)

_IS_FROST = f"temperature_c >= {TEMPERATURE.low} AND temperature_c < 0"
_VALID_TEMPERATURE = TEMPERATURE.keep("temperature_c")
_IS_INVALID = f"{_VALID_TEMPERATURE} IS NULL"


def build_frost_alerts_writer(
    landed: DataFrame, cities: DataFrame, history: Table, alerts: Table
) -> DataStreamWriter:
    """Build a writer that raises an alert for each reading with frost in any revision.

    The alert includes the city's coordinates. It is 'active' while the reading's latest revision
    shows frost, and 'withdrawn' otherwise.
    """

    def derive_alerts(revisions_df: DataFrame) -> DataFrame:
        frost_df = summarize(
            revisions_df,
            READING_KEY,
            raised_at=f"min({VERSION_COLUMN}) FILTER (WHERE {_IS_FROST})",
            temperature_c=f"max(struct({VERSION_COLUMN}, temperature_c)).temperature_c",
            ever_frost=f"bool_or({_IS_FROST})",
        ).filter("ever_frost")
        state_expr = f"IF({_IS_FROST}, 'active', 'withdrawn') AS alert_state"
        return frost_df.join(cities, "city", "left").selectExpr("*", state_expr)

    return _build_derived_table_writer(
        landed, history, alerts, _IS_FROST, derive_alerts
    )


def build_repairs_writer(
    landed: DataFrame, history: Table, repairs: Table, within_hours: int = 48
) -> DataStreamWriter:
    """Build a writer that pairs each null or out-of-range temperature with its correction.

    The correction is the first valid revision that follows within ``within_hours``, if any.
    """

    def derive_repairs(revisions_df: DataFrame) -> DataFrame:
        # Filter early: most readings on an affected day have no invalid revision to pair.
        invalid_keys_df = materialize(
            revisions_df.filter(_IS_INVALID).select(*READING_KEY).distinct()
        )
        candidates_df = materialize(with_keys(revisions_df, invalid_keys_df))
        timestamped_df = candidates_df.selectExpr(
            "*", f"{epoch_micros(VERSION_COLUMN)} AS moment"
        )
        versions_df = summarize(
            timestamped_df,
            [*READING_KEY, "moment"],
            is_bad=f"bool_or({_IS_INVALID})",
            good_c=f"max({_VALID_TEMPERATURE})",
        )
        next_valid = following_agg(
            "min", "IF(good_c IS NULL, NULL, struct(moment, good_c))"
        )
        paired_df = SegmentedSeries(timestamped_df, READING_KEY, ["moment"]).scan(
            versions_df, next_good=next_valid
        )
        repair_expr = (
            f"IF(next_good.moment - moment <= {within_hours * HOUR}, next_good, NULL)"
        )
        return paired_df.filter("is_bad").selectExpr(
            *READING_KEY,
            "timestamp_micros(moment) AS bad_ingested_at",
            f"timestamp_micros({repair_expr}.moment) AS repaired_at",
            f"{repair_expr}.good_c AS repaired_c",
        )

    return _build_derived_table_writer(
        landed, history, repairs, _IS_INVALID, derive_repairs
    )


def _build_derived_table_writer(
    landed: DataFrame,
    history: Table,
    target: Table,
    predicate: str,
    derive: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Derive ``target`` from all revisions of the city-days with any row matching ``predicate``."""

    @temporary_results()
    def process_batch(batch_df: DataFrame, _: int) -> None:
        incoming_df = materialize(project_readings(batch_df, ["temperature_c"]))
        affected_keys_df = materialize(get_affected_city_days(incoming_df))
        append_unseen(incoming_df, history, affected_keys_df)
        flagged_keys_df = materialize(
            get_affected_city_days(history.matching(affected_keys_df).filter(predicate))
        )
        target.update(
            flagged_keys_df, lambda _: derive(history.matching(flagged_keys_df))
        )

    return landed.writeStream.foreachBatch(process_batch)
