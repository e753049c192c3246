"""Test that streaming output is unaffected by out-of-order or replayed batches."""

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.readings import BY_OBSERVATION_DAY
from skyledger.sources.tables import Table
from skyledger.streaming import alerts, layers, monitors
from skyledger.streaming.runner import (
    run_available_now,
    run_continuously,
    stream_new_files,
)
from skyledger.weather import BATCH_SCHEMA, CITY_SCHEMA, LANDED_SCHEMA
from tests.support import assert_rows, at_hour, landed_row, make_payload


@pytest.fixture
def stream(spark, lake):
    return stream_new_files(spark, lake.landing, LANDED_SCHEMA)


@pytest.fixture
def table(spark, tmp_path_factory):
    """Return a factory that creates a table from a schema and optional partitioning."""
    return lambda *table_args: Table(
        spark, str(tmp_path_factory.mktemp("table")), *table_args
    )


@pytest.fixture
def feed(deliver, tmp_path, monkeypatch):
    """Return a helper that delivers rows, fails the job after its first write, then restarts it."""
    checkpoint = str(tmp_path / "checkpoint")

    def inject_failure_after(write):
        def write_and_fail(*args, **kwargs):
            write(*args, **kwargs)
            raise InterruptedError("made-up stop before the batch is committed")

        return write_and_fail

    def run_with_restart(job, *rows: tuple) -> None:
        deliver(*rows)
        with monkeypatch.context() as patch:
            for method in ("replace", "update", "append"):
                patch.setattr(
                    Table, method, inject_failure_after(getattr(Table, method))
                )
            with pytest.raises(StreamingQueryException, match="made-up stop"):
                run_available_now(job, checkpoint)
        run_available_now(job, checkpoint)

    return run_with_restart


def test_gold_writer_applies_corrections_and_ignores_stale_rows(lake, stream, feed):
    job = layers.build_gold_writer(stream, lake.silver, lake.gold)
    feed(
        job,
        landed_row("A", 0, make_payload(50), 2),
        landed_row("B", 0, make_payload(7), 2),
    )
    feed(
        job,
        landed_row("A", 0, make_payload(10), 4),
        landed_row("A", 1, make_payload(19), 4),
    )
    feed(
        job,
        landed_row("A", 0, make_payload(55), 3),
        landed_row("A", 1, make_payload(20), 4),
    )
    assert_rows(
        lake.gold.read().select("city", "avg_temp_c", "max_temp_c", "readings"),
        [("A", 15.0, 20.0, 2), ("B", 7.0, 7.0, 1)],
    )


def test_each_revision_is_appended_once(stream, table, feed):
    revisions_table = table(BATCH_SCHEMA, BY_OBSERVATION_DAY)
    job = layers.build_deduplicating_writer(stream, revisions_table)
    null_payload_row, compact_row, spaced_row = (
        landed_row("A", 0, payload, 1) for payload in (None, "{}", "{ }")
    )
    feed(job, null_payload_row, null_payload_row, compact_row)
    feed(job, null_payload_row, spaced_row)
    assert_rows(
        revisions_table.read(),
        [row[:4] for row in (null_payload_row, compact_row, spaced_row)],
    )


def test_current_conditions_keep_latest_observation_and_count_each_row_once(
    stream, table, feed
):
    conditions_table = table(monitors.CURRENT_CONDITIONS_SCHEMA)
    job = monitors.build_current_conditions_writer(stream, conditions_table)
    feed(job, landed_row("A", 5, None, 6), landed_row("B", 0, make_payload(1), 6))
    feed(job, landed_row("A", 4, make_payload(9), 8))
    assert_rows(
        conditions_table.read().select(
            "city", "obs_time", "temperature_c", "rows_seen"
        ),
        [("A", at_hour(5), None, 2), ("B", at_hour(0), 1.0, 1)],
    )


def test_row_arriving_weeks_late_counts_in_all_four_sliding_windows(
    stream, table, feed
):
    windows_table = table(monitors.WINDOW_SCHEMA)
    job = monitors.build_quality_windows_writer(stream, windows_table)
    feed(
        job,
        landed_row("A", 0, make_payload(), 6),
        landed_row("A", 0, make_payload(), 900),
    )
    feed(job, landed_row("A", 1, make_payload(99), 11))
    early_windows_df = windows_table.read().filter("row_count = 2")
    assert_rows(
        early_windows_df.select(
            "window_start", "null_check_passed", "range_check_passed"
        ),
        [(at_hour(hour), True, False) for hour in (-12, -6, 0, 6)],
    )


def test_late_row_merges_two_sessions(stream, table, feed):
    sessions_table = table(monitors.SESSION_SCHEMA)
    job = monitors.build_delivery_sessions_writer(stream, sessions_table)
    feed(job, *(landed_row("A", hour, None, hour) for hour in (0, 52, 78.001)))
    assert sessions_table.read().count() == 3
    feed(job, landed_row("A", -5, None, 26))
    merged_session = ("A", at_hour(0), at_hour(52), 3, at_hour(-5), at_hour(52), 1)
    isolated_time = at_hour(78.001)
    assert_rows(
        sessions_table.read(),
        [
            merged_session,
            ("A", isolated_time, isolated_time, 1, isolated_time, isolated_time, 1),
        ],
    )


def test_frost_reading_arriving_after_its_correction_creates_a_withdrawn_alert(
    frame, stream, table, feed
):
    history_table = table(alerts.RECORD_SCHEMA, BY_OBSERVATION_DAY)
    alerts_table = table(alerts.FROST_ALERT_SCHEMA, BY_OBSERVATION_DAY)
    job = alerts.build_frost_alerts_writer(
        stream, frame([("A", 1.0, 2.0)], CITY_SCHEMA), history_table, alerts_table
    )
    feed(
        job,
        landed_row("A", 0, make_payload(0), 5),
        landed_row("B", 0, make_payload(-1), 5),
    )
    feed(
        job,
        landed_row("A", 0, make_payload(-2), 3),
        landed_row("B", 0, make_payload(-3), 4),
    )
    assert_rows(
        alerts_table.read().drop("obs_time"),
        [
            ("A", 1.0, 2.0, at_hour(3), 0.0, "withdrawn"),
            ("B", None, None, at_hour(4), -1.0, "active"),
        ],
    )
    assert history_table.read().count() == 4


def test_repair_is_detected_regardless_of_arrival_order(stream, table, feed):
    history_table = table(alerts.RECORD_SCHEMA, BY_OBSERVATION_DAY)
    repairs_table = table(alerts.REPAIR_SCHEMA, BY_OBSERVATION_DAY)
    job = alerts.build_repairs_writer(stream, history_table, repairs_table)
    feed(
        job,
        landed_row("A", 0, make_payload(1), 49),
        *(landed_row(city, 0, None, 1) for city in "BC")
    )
    past_deadline_row = landed_row("C", 0, make_payload(3), 49.001)
    feed(
        job,
        landed_row("A", 0, make_payload(99), 1),
        landed_row("B", 0, make_payload(2), 2),
        past_deadline_row,
    )
    assert_rows(
        repairs_table.read().select("city", "repaired_at", "repaired_c"),
        [("A", at_hour(49), 1.0), ("B", at_hour(2), 2.0), ("C", None, None)],
    )


def test_running_stream_processes_backlog_in_bounded_micro_batches(
    spark, lake, deliver, tmp_path
):
    deliver(landed_row("A", 0, make_payload(1), 1))
    deliver(landed_row("A", 0, make_payload(2), 2))
    job = layers.build_silver_writer(
        stream_new_files(spark, lake.landing, LANDED_SCHEMA, 1), lake.silver
    )
    query = run_continuously(job, str(tmp_path / "checkpoint"), "100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(lake.silver.superseded()) == 1
    assert_rows(lake.silver.read().select("temperature_c"), [(2.0,)])
