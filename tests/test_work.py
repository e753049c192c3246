"""Tests that jobs avoid unnecessary shuffles, sorts and writes. All test data is synthetic."""

import re
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from skyledger.analytics import regions
from skyledger.audits import neighbours, payloads, revisions, sensors
from skyledger.plans import maintenance, refine, repairs
from skyledger.readings import BY_OBSERVATION_DAY
from skyledger.scratch import materialize
from skyledger.sources.inputs import read_input_table
from skyledger.sources.tables import Table
from skyledger.streaming import alerts, jobs, layers
from skyledger.streaming.runner import run_available_now, stream_new_files
from skyledger.weather import BATCH_SCHEMA, CITY_SCHEMA, LANDED_SCHEMA, SILVER_SCHEMA
from tests.support import (
    assert_rows,
    at_hour,
    landed_row,
    make_payload,
    get_physical_plan,
    silver_row,
)


def get_shuffle_columns(df: DataFrame) -> list[str]:
    """Return the input columns of each shuffle in the physical plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df))


@pytest.fixture
def day_of(frame):
    """Return a factory that builds 24 hourly landed rows for one city and day."""

    def build(temperature, version: float, day: int = 0) -> DataFrame:
        hours = range(24 * day, 24 * day + 24)
        rows = [
            landed_row("A", hour, make_payload(temperature), version) for hour in hours
        ]
        return frame(rows, LANDED_SCHEMA).coalesce(1)

    return build


@pytest.fixture
def key_counts(monkeypatch) -> list[int]:
    """Record the number of join keys passed to each ``Table.update`` call."""
    counts, original_update = [], Table.update

    def spy_update(table, keys, change):
        counts.append(keys.count())
        return original_update(table, keys, change)

    monkeypatch.setattr(Table, "update", spy_update)
    return counts


def test_batch_withdrawal_looks_up_readings_by_city_day(
    frame, lake, deliver, key_counts
):
    bad_rows = [landed_row("A", hour, make_payload(50), 2) for hour in (0, 1, 2)]
    deliver(
        *bad_rows,
        landed_row("A", 0, make_payload(9), 1),
        landed_row("A", 3, make_payload(5), 1),
    )
    for step in (refine.ingest, refine.transform):
        step(lake)
    repairs.withdraw_batches(lake, frame([("batch_2",)], "batch_name STRING"))
    assert set(key_counts) == {1}
    assert_rows(
        lake.silver.read().select("obs_time", "temperature_c"),
        [(at_hour(0), 9), (at_hour(3), 5)],
    )
    [file, *_] = Path(lake.bronze.path).glob("rows/*/*/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Record every DataFrame that is written, including intermediate results."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    return written_dfs


def test_append_unseen_shuffles_payloads_once(spark, tmp_path, day_of, written):
    table = Table(spark, str(tmp_path / "revisions"), BATCH_SCHEMA, BY_OBSERVATION_DAY)
    layers.append_unseen(day_of(1, 30), table)
    layers.append_unseen(day_of(1, 30).union(day_of(2, 30)), table)
    assert (
        sum("payload" in columns for columns in get_shuffle_columns(written[-1])) == 1
    )
    assert table.read().count() == 48


def test_increment_joins_one_key_per_city_day_to_silver_and_gold(
    lake, day_of, key_counts
):
    layers.apply_increment(day_of(3, 30), lake.silver, lake.gold)
    assert key_counts == [1, 1]
    assert_rows(lake.gold.read().select("avg_temp_c", "readings"), [(3.0, 24)])


def make_incompressible_df(spark) -> DataFrame:
    """Build a DataFrame with about 50 MB of incompressible data."""
    return spark.range(800_000).selectExpr(
        *(f"xxhash64(id, {n}) AS c{n}" for n in range(8))
    )


def test_large_shuffle_keeps_multiple_partitions_with_few_cores(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    assert make_incompressible_df(spark).repartition("c0").rdd.getNumPartitions() > 1


def test_only_repeated_temperatures_are_grouped_into_runs(frame, monkeypatch):
    row_counts = []
    original_summarize = sensors.summarize

    def spy_summarize(df, keys, **aggregates):
        row_counts.append(df.count())
        return original_summarize(df, keys, **aggregates)

    monkeypatch.setattr(sensors, "summarize", spy_summarize)
    rows = [silver_row("A", hour, float(min(hour, 10))) for hour in range(16)]
    runs_df = sensors.find_stuck_runs(frame(rows, SILVER_SCHEMA))
    assert not any("humidity" in columns for columns in get_shuffle_columns(runs_df))
    assert_rows(runs_df, [("A", at_hour(10), at_hour(15), 6, 10.0)])
    assert row_counts == [6]
    assert (
        sensors.find_stuck_runs(frame(rows, SILVER_SCHEMA), min_readings=1).count()
        == 11
    )


@pytest.fixture
def space(spark, lake) -> jobs.JobContext:
    return jobs.JobContext(
        stream_new_files(spark, lake.landing, LANDED_SCHEMA), f"{lake.root}/job"
    )


def test_frost_alerts_update_by_city_day_and_exclude_mild_hours(
    frame, space, deliver, key_counts
):
    job, alerts_table = jobs.frost(space, frame([], CITY_SCHEMA))
    deliver(*(landed_row("A", hour, make_payload(hour - 2), 9) for hour in range(4)))
    run_available_now(job, space.checkpoint)
    assert key_counts == [1]
    assert_rows(alerts_table.read().select("obs_time"), [(at_hour(0),), (at_hour(1),)])


def test_repairs_update_by_city_day_and_preserve_other_pairs(
    space, deliver, key_counts
):
    job, pairs_table = jobs.repairs(space)
    deliver(*(landed_row("A", hour, None, 9) for hour in (0, 1)))
    run_available_now(job, space.checkpoint)
    deliver(*(landed_row("A", hour, make_payload(4), 10) for hour in (1, 2)))
    run_available_now(job, space.checkpoint)
    assert key_counts == [1, 1]
    assert_rows(
        pairs_table.read().select("obs_time", "repaired_c"),
        [(at_hour(0), None), (at_hour(1), 4.0)],
    )


@pytest.fixture
def warm_town(frame) -> tuple[DataFrame, DataFrame]:
    """Return silver and city DataFrames for four neighbours; A reads 10 degrees higher for 12 hours."""
    rows = [
        silver_row(c, hour, 20.0 if c == "A" else 10.0)
        for c in "ABCD"
        for hour in range(12)
    ]
    cities = [(city, 0.0, index / 10) for index, city in enumerate("ABCD")]
    return frame(rows, SILVER_SCHEMA), frame(cities, CITY_SCHEMA)


def test_histograms_are_not_partitioned_by_bin(warm_town, written):
    outliers_df = neighbours.find_spatial_outliers(*warm_town)
    assert not any(
        re.search(r"hashpartitioning\(.*degree", get_physical_plan(df))
        for df in written
    )
    assert_rows(
        outliers_df.select("city", "neighbours", "median_c"), [("A", 3, 10.0)] * 12
    )


def test_initial_silver_load_uses_one_shuffle(lake, day_of, written):
    refine.merge_into_silver(
        materialize(day_of(1, 30).union(day_of(2, 31))), lake.silver
    )
    assert len(get_shuffle_columns(written[-1])) == 1
    assert_rows(lake.silver.read().select("temperature_c"), [(2.0,)] * 24)


def is_sorted_for_writing(df: DataFrame, column: str) -> bool:
    """Return whether the DataFrame's session plans a sort for a write partitioned by ``column``."""
    spark = df.sparkSession
    name = f"parts_{uuid.uuid4().hex}"
    table_ddl = f"({df.schema.toDDL()}) USING parquet PARTITIONED BY ({column})"
    spark.sql(f"CREATE TABLE {name} {table_ddl}")
    [plan] = spark.sql(f"EXPLAIN INSERT INTO {name} SELECT * FROM {name}").first()
    assert "WriteFiles" in plan
    return "Sort " in plan


def test_mixed_schema_load_is_written_to_bronze_without_sort(lake, day_of, written):
    day_of(1, 30).write.parquet(f"{lake.landing}/replayed")
    day_of(2, 31).drop("batch_name", "landed_at").write.parquet(
        f"{lake.landing}/exported"
    )
    assert refine.ingest(lake) == 48
    assert not is_sorted_for_writing(written[-1], "load_no")


def test_readings_for_new_days_are_not_compared_with_silver(lake, day_of, monkeypatch):
    row_counts = []
    original_effective_rows = refine.effective_rows

    def spy_effective_rows(existing_df, incoming_df, *args):
        row_counts.append(incoming_df.count())
        return original_effective_rows(existing_df, incoming_df, *args)

    monkeypatch.setattr(refine, "effective_rows", spy_effective_rows)
    refine.merge_into_silver(day_of(1, 30), lake.silver)
    refine.merge_into_silver(day_of(2, 60).union(day_of(3, 60, day=1)), lake.silver)
    assert row_counts == [24]
    assert_rows(
        lake.silver.read().groupBy("temperature_c").count(), [(2.0, 24), (3.0, 24)]
    )


def test_corrections_merge_by_city_day_and_preserve_other_hours(
    lake, day_of, key_counts
):
    refine.merge_into_silver(day_of(99, 30), lake.silver)
    refine.merge_into_silver(day_of(9, 31).filter("hour(obs_time) < 20"), lake.silver)
    assert key_counts == [1]
    assert_rows(
        lake.silver.read().groupBy("temperature_c").count(), [(9.0, 20), (99.0, 4)]
    )


def test_batch_upserts_by_city_day_and_preserves_other_hours(lake, day_of, key_counts):
    layers.absorb_revisions(day_of(1, 30), lake.silver)
    layers.absorb_revisions(day_of(2, 30).filter("hour(obs_time) < 20"), lake.silver)
    assert key_counts == [1, 1]
    assert_rows(
        lake.silver.read().groupBy("temperature_c").count(), [(2.0, 20), (1.0, 4)]
    )


def test_median_calculation_shuffles_readings_once(warm_town, written):
    periods_df = neighbours.find_bias_periods(*warm_town)
    value_shuffle_pattern = r"hashpartitioning\(node.*temperature_c"
    assert not any(
        re.search(value_shuffle_pattern, get_physical_plan(df)) for df in written
    )
    assert_rows(periods_df, [("A", at_hour(0), at_hour(11), 12, 10.0)])


def test_large_scan_uses_multiple_partitions_with_few_cores(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.minPartitionNum", 1)
    make_incompressible_df(spark).write.parquet(str(tmp_path / "noise.parquet"))
    assert read_input_table(spark, str(tmp_path), "noise").rdd.getNumPartitions() > 2


def test_increment_materializes_keys_once_for_both_layers(lake, day_of, written):
    layers.apply_increment(day_of(3, 30), lake.silver, lake.gold)
    assert [df.columns for df in written if len(df.columns) == 2] == [
        ["city", "obs_date"]
    ]


def test_compaction_uses_one_shuffle(spark, tmp_path, day_of, written):
    table = Table(
        spark, str(tmp_path / "small"), maintenance.COMPACTED_SCHEMA, BY_OBSERVATION_DAY
    )
    landed_df = materialize(day_of(1, 30).union(day_of(2, 31)).union(day_of(2, 31)))
    assert maintenance.compact_bronze(landed_df, at_hour(99), table) == (72, 24)
    assert sum(len(get_shuffle_columns(df)) for df in written) == 1
    assert_rows(
        table.read().select("ingested_at", "deliveries"), [(at_hour(31), 2)] * 24
    )


def test_wet_readings_are_linked_before_long_vertex_ids_are_assigned(
    frame, warm_town, written
):
    wet_rows = [
        silver_row(city, hour, 9.0, 1.0)
        for city, hour in [("A", 0), ("C", 1), ("D", 2.5)]
    ]
    systems_df = regions.find_rain_systems(frame(wet_rows, SILVER_SCHEMA), warm_town[1])
    assert not any({"vertex", "hour"} <= set(df.columns) for df in written)
    assert_rows(systems_df.select("first_city", "wet_readings"), [("A", 2), ("D", 1)])


def test_payloads_are_quarantined_without_sort(tmp_path, day_of, written):
    result_dfs = payloads.quarantine(
        day_of(1, 30).union(day_of(99, 31)), str(tmp_path / "judged")
    )
    assert [df.count() for df in result_dfs] == [24, 24]
    assert not is_sorted_for_writing(written[-1], "verdict")


def test_repairs_pair_only_readings_with_an_invalid_revision(
    space, deliver, monkeypatch
):
    row_counts = []
    original_summarize = alerts.summarize

    def spy_summarize(df, keys, **aggregates):
        row_counts.append(df.count())
        return original_summarize(df, keys, **aggregates)

    monkeypatch.setattr(alerts, "summarize", spy_summarize)
    job, pairs_table = jobs.repairs(space)
    deliver(*(landed_row("A", hour, make_payload(hour), 31) for hour in range(24)))
    run_available_now(job, space.checkpoint)
    deliver(landed_row("A", 5, make_payload(99), 30))
    run_available_now(job, space.checkpoint)
    assert row_counts == [2]
    assert_rows(pairs_table.read(), [("A", at_hour(5), at_hour(30), at_hour(31), 5.0)])


def test_readings_for_new_days_are_written_without_second_shuffle(
    lake, day_of, set_conf
):
    refine.merge_into_silver(day_of(1, 30), lake.silver)
    # With these settings, range partitioning splits a day across tasks; a shuffle by day would use one.
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.files.openCostInBytes", "1g")
    refine.merge_into_silver(day_of(2, 60).union(day_of(3, 60, day=1)), lake.silver)
    partition_dirs = sorted(lake.silver.locations().values())
    corrected_file_count, new_file_count = (
        len(list(Path(lake.silver.path, d).glob("*.parquet"))) for d in partition_dirs
    )
    assert corrected_file_count == 1 and new_file_count > 1
    assert_rows(
        lake.silver.read().groupBy("temperature_c").count(), [(2.0, 24), (3.0, 24)]
    )


def test_batch_is_merged_and_written_with_one_shuffle(lake, day_of, written):
    layers.absorb_revisions(day_of(1, 30), lake.silver)
    layers.absorb_revisions(
        day_of(2, 31).union(day_of(3, 29)).union(day_of(4, 60, 1)), lake.silver
    )
    assert len(get_shuffle_columns(written[-1])) == 1
    assert_rows(
        lake.silver.read().groupBy("temperature_c").count(), [(2.0, 24), (4.0, 24)]
    )


def test_conditions_as_of_runs_do_not_sort_or_shuffle_payloads(day_of, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    landed_df = materialize(day_of(9, 29).union(day_of(2, 30)).union(day_of(1, 30)))
    conditions_df = revisions.get_conditions_as_of_runs(landed_df)
    operator_inputs = re.findall(
        r"\) (?:Sort|Exchange)\nInput \[\d+\]: (.*)", get_physical_plan(conditions_df)
    )
    assert operator_inputs and not any(
        "payload" in columns for columns in operator_inputs
    )
    assert_rows(conditions_df, [("A", at_hour(31), at_hour(23), at_hour(30), 2.0, 480)])


def test_new_days_are_aggregated_without_join(lake, day_of, monkeypatch):
    row_counts = []
    original_with_keys = layers.with_keys

    def spy_with_keys(df, keys):
        row_counts.append(df.count())
        return original_with_keys(df, keys)

    monkeypatch.setattr(layers, "with_keys", spy_with_keys)
    layers.apply_increment(day_of(1, 30), lake.silver, lake.gold)
    increment_df = (
        day_of(3, 60).filter("hour(obs_time) < 12").union(day_of(5, 60, day=1))
    )
    for _ in range(2):
        layers.apply_increment(increment_df, lake.silver, lake.gold)
        assert_rows(
            lake.gold.read().select("avg_temp_c", "readings"), [(2.0, 24), (5.0, 24)]
        )
    assert row_counts == [0, 24, 48]
