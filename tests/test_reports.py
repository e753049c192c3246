"""Test the output file ordering and physical plans of reports."""

import pyarrow.parquet as pq
import pytest

from skyledger.analytics import queries as analytics
from skyledger.analytics.daily import write_report
from skyledger.audits import queries as audits
from skyledger.sources.inputs import read_input_table
from tests.support import get_physical_plan


def test_report_files_sorted_by_name_preserve_line_order(
    spark, data_dir, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    serving_df = read_input_table(spark, data_dir, "serving_daily")
    write_report(serving_df, str(tmp_path / "report"))
    files = sorted((tmp_path / "report").glob("*.parquet"))
    line_numbers = [
        line_no
        for file in files
        for line_no in pq.read_table(file)["line_no"].to_pylist()
    ]
    assert len(files) > 1
    assert line_numbers == list(range(1, serving_df.count() + 1))


@pytest.mark.parametrize(
    "query",
    [
        audits.approx_heavy_cities,
        audits.layer_row_counts,
    ],
)
def test_delivery_audits_never_read_payloads(spark, odd_dir, query):
    assert "payload" not in get_physical_plan(query(spark, odd_dir))


@pytest.mark.parametrize(
    "query",
    [
        analytics.hourly_gap_fill,
        analytics.nearest_cities,
        analytics.rolling_24h_weather,
        audits.conditions_known_at_runs,
        audits.daily_coverage,
        audits.revision_history,
    ],
)
def test_range_queries_avoid_cross_joins_and_python_udfs(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "Python")
        if node in plan
    ]
