import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.errors import StepFailed
from skyledger.plans.lakehouse import Lakehouse
from skyledger.plans.queries import bronze_ingest
from skyledger.plans.refine import ingest
from tests.support import (
    assert_rows,
    at_hour,
    landed_row,
    run_sql,
    collect_sorted_tuples,
)


def test_ingests_each_landed_row_once_with_lineage(spark, odd_dir):
    bronze_df = bronze_ingest(spark, odd_dir)
    landed_table = run_sql("SELECT * FROM landed_readings", odd_dir)
    assert_rows(
        bronze_df.drop("_source_file", "_loaded_at"),
        collect_sorted_tuples(landed_table),
    )
    with_lineage_df = bronze_df.filter(
        "_source_file LIKE '%/landing/%.parquet' AND _loaded_at IS NOT NULL"
    )
    assert with_lineage_df.count() == landed_table.num_rows


def test_restart_loads_only_new_files_regardless_of_modification_time(
    spark, lake, deliver
):
    deliver(landed_row("A", 0, "{}", 1))
    assert ingest(lake) == 1
    assert ingest(lake) == 1
    deliver(landed_row("A", 0, "{}", 1))
    for file in Path(lake.landing, "d2").iterdir():
        os.utime(file, (1e9, 1e9))
    assert ingest(Lakehouse(spark, lake.root)) == 2


def test_empty_bronze_fails_validation_and_incomplete_batches_are_ignored(frame, lake):
    frame([("A",)], "city STRING").write.parquet(
        f"{lake.landing}/_tmp-unfinished/batch"
    )
    with pytest.raises(StepFailed, match="not_empty"):
        ingest(lake)
    frame([("B",)], "city STRING").write.parquet(f"{lake.landing}/finished")
    assert ingest(lake) == 1


def test_schema_evolution_adds_columns_and_rejects_only_conflicting_deliveries(
    frame, lake
):
    def write_delivery(name: str, row: tuple, schema: str) -> None:
        frame([row], schema).write.parquet(f"{lake.landing}/{name}", mode="append")

    write_delivery("a", ("first", 1), "city STRING, version INT")
    ingest(lake)
    write_delivery(
        "b c+%", ("refused", "2", 0.5), "city STRING, version STRING, unwanted DOUBLE"
    )
    write_delivery("d", ("second", "new"), "city STRING, note STRING")
    write_delivery("e", ("mixed", 1), "city STRING, other INT")
    write_delivery("e", ("mixed", "1"), "city STRING, other STRING")
    with pytest.raises(
        StepFailed, match="version is string instead of int; e: its files disagree"
    ):
        ingest(lake)
    write_delivery("f", ("third", 3), "city STRING, version INT")
    assert ingest(lake) == 3
    assert_rows(
        lake.bronze.read().drop("_source_file", "_loaded_at"),
        [("first", 1, None), ("second", None, "new"), ("third", 3, None)],
    )


def test_single_files_load_with_any_timestamp_unit_despite_truncated_file(lake):
    Path(lake.landing).mkdir(parents=True)
    for unit, hour in [("us", 7), ("ns", 8), ("ms", 9)]:
        file = Path(lake.landing, f"batch_20240301T0{hour}0000.parquet")
        pq.write_table(
            pa.table({"obs_time": pa.array([at_hour(0)], pa.timestamp(unit))}), file
        )
    Path(lake.landing, "cut[1].parquet").write_bytes(file.read_bytes()[:200])
    with pytest.raises(StepFailed, match=r"cut\[1\].parquet cannot be read as Parquet"):
        ingest(lake)
    assert_rows(
        lake.bronze.as_landed(),
        [
            (None, at_hour(0), None, None, f"batch_20240301T0{hour}0000", at_hour(hour))
            for hour in (7, 8, 9)
        ],
    )
    pre_epoch_table = pa.table({"obs_time": pa.array([-1], pa.timestamp("ns"))})
    pq.write_table(pre_epoch_table, Path(lake.landing, "early [*] +%.parquet"))
    assert ingest(lake) == 4
    earliest_df = lake.bronze.read().selectExpr("min(obs_time)")
    assert_rows(earliest_df, [(datetime(1969, 12, 31, 23, 59, 59, 999_999),)])
