"""Tests for table storage, journal state and temporary storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from skyledger.scratch import (
    materialize,
    get_checkpoint_folder,
    temporary_results,
    new_work_folder,
)
from skyledger.session import configure_session
from skyledger.sources.journal import Journal
from skyledger.sources.tables import NULL_PARTITION, Partitioning, Table
from tests.support import assert_rows, at_hour

SCHEMA = "time TIMESTAMP, value INT"
DAILY_PARTITIONING = Partitioning("day", "date(time)")
FIRST, SECOND = "2024-03-01", "2024-03-02"
ROWS = [(at_hour(0), 1), (at_hour(23), 2), (at_hour(24), 3), (None, 4)]


@pytest.fixture
def table(spark, frame, tmp_path) -> Table:
    seeded_table = Table(spark, str(tmp_path / "table"), SCHEMA, DAILY_PARTITIONING)
    seeded_table.replace(frame(ROWS, SCHEMA))
    return seeded_table


def test_ensure_creates_empty_table_with_schema_and_preserves_existing(
    spark, table, tmp_path
):
    new_table = Table(spark, str(tmp_path / "absent"), SCHEMA)
    new_table.ensure()
    table.ensure()
    assert spark.table(new_table.name).count() == 0
    assert new_table.read().dtypes == [("time", "timestamp"), ("value", "int")]
    assert_rows(table.read(), ROWS)


def test_other_sessions_see_writes_via_catalog_and_prune_partitions(frame, table):
    other_session = table.spark.newSession()
    assert other_session.table(table.name).count() == len(ROWS)
    table.replace(
        frame([(at_hour(25), 9), (None, 8)], SCHEMA), [SECOND, NULL_PARTITION]
    )
    assert_rows(
        other_session.table(table.name).select("value"), [(1,), (2,), (9,), (8,)]
    )
    [file] = other_session.table(table.name).filter(f"day = '{SECOND}'").inputFiles()
    assert f"day={SECOND}" in file


def test_missing_catalog_entry_is_recovered_from_storage(spark, frame, table):
    table.replace(frame([], SCHEMA), [FIRST])
    table.append(frame([(at_hour(25), 5), (at_hour(48), 6)], SCHEMA))
    spark.sql(f"DROP TABLE {table.name}")
    reopened = Table(spark, table.path, SCHEMA, DAILY_PARTITIONING)
    assert_rows(reopened.read(), [*ROWS[2:], (at_hour(25), 5), (at_hour(48), 6)])


def test_ensure_rejects_name_registered_at_another_location(spark, table, tmp_path):
    with pytest.raises(ValueError, match="not at"):
        Table(spark, str(tmp_path / "elsewhere"), SCHEMA, name=table.name).ensure()


def test_read_scans_only_requested_partition(table):
    assert table.partitions() == {FIRST, SECOND, NULL_PARTITION}
    assert_rows(table.read([SECOND]), [(at_hour(24), 3)])
    assert all(SECOND in file for file in table.read([SECOND]).inputFiles())


def test_replace_overwrites_or_empties_only_target_partitions(frame, table):
    untouched_files = table.read([NULL_PARTITION]).inputFiles()
    table.replace(frame([(at_hour(1), 9)], SCHEMA), [FIRST, SECOND])
    assert_rows(table.read(), [(at_hour(1), 9), (None, 4)])
    assert table.read([NULL_PARTITION]).inputFiles() == untouched_files
    assert [Path(path).name for path in table.superseded()] == [
        f"day={FIRST}",
        f"day={SECOND}",
    ]


def test_existing_reader_is_isolated_from_later_replace(frame, table):
    snapshot_df = table.read()
    rows = snapshot_df.collect()
    table.replace(frame([(at_hour(0), 9)], SCHEMA))
    assert snapshot_df.collect() == rows
    assert_rows(table.read(), [(at_hour(0), 9)])


def test_update_callback_receives_only_rows_matching_keys(frame, table):
    def multiply_by_ten(matched_df):
        assert_rows(matched_df, [(at_hour(0), 1), (None, 4)])
        return matched_df.selectExpr("time", "value * 10 AS value")

    keys_df = frame([(at_hour(0),), (None,)], "time TIMESTAMP")
    assert table.update(keys_df, multiply_by_ten) == {FIRST, NULL_PARTITION}
    assert_rows(table.read(), [(at_hour(0), 10), *ROWS[1:3], (None, 40)])


def test_failed_write_leaves_table_unchanged(frame, table):
    with pytest.raises(Exception, match="lost executor"):
        table.replace(
            table.read().selectExpr("time", "raise_error('lost executor') AS value")
        )
    with pytest.raises(ValueError, match=SECOND):
        table.replace(frame(ROWS[:3], SCHEMA), [FIRST])
    assert_rows(table.read(), ROWS)


def test_write_interrupted_between_partitions_completes_on_next_read(
    frame, table, monkeypatch
):
    original_point_at = table._point_at

    def fail_after_first_partition(locations, known):
        original_point_at(dict([min(locations.items())]), known)
        raise InterruptedError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "_point_at", fail_after_first_partition)
        table.replace(frame([(at_hour(0), 7), (at_hour(24), 8)], SCHEMA))
    assert_rows(table.read(), [(at_hour(0), 7), (at_hour(24), 8)])


def test_journal_reads_latest_entry_at_any_length(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.read() == {}
    for number in range(1, 11):
        journal.add({"number": number, "text": "é"})
        assert journal.read() == {"number": number, "text": "é"}


def test_temporary_results_use_checkpoint_dir_and_are_deleted_on_exit(
    spark, set_conf, tmp_path
):
    (tmp_path / "other").mkdir()
    set_conf("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    set_conf("spark.checkpoint.dir", tmp_path)
    assert Path(new_work_folder(spark, "job")).parent == tmp_path
    with temporary_results():
        assert all(
            str(tmp_path) in file for file in materialize(spark.range(3)).inputFiles()
        )
    assert [entry.name for entry in tmp_path.iterdir()] == ["other"]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_configure_session_enforces_utc_and_preserves_tuning_overrides(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    configure_session(session)
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.files.openCostInBytes") == "1"
