"""Test that silver checks detect all duplicate keys efficiently, using synthetic data."""

import pytest

from skyledger.errors import StepFailed
from skyledger.plans import refine
from skyledger.weather import SILVER_SCHEMA
from tests.support import at_hour, silver_row


def test_uniqueness_check_groups_only_city_days_with_duplicate_hours(
    lake, frame, monkeypatch
):
    grouped_row_counts = []
    count_violations = refine.count_violations

    def spy_count_violations(df, checks, by):
        if any(check.unique for check in checks):
            grouped_row_counts.append(df.count())
        return count_violations(df, checks, by)

    monkeypatch.setattr(refine, "count_violations", spy_count_violations)
    hourly_keys = [("A", hour) for hour in range(72)]
    same_hour_keys = [("B", 1), ("B", 1.5), ("C", 47), ("C", 47), (None, 2), (None, 2)]
    rows = [silver_row(city, hour, 9.0) for city, hour in hourly_keys + same_hour_keys]
    null_time_rows = [("D", None, 9.0, None, None, None, at_hour(0))] * 2
    lake.silver.replace(frame(rows + null_time_rows, SILVER_SCHEMA))
    with pytest.raises(
        StepFailed, match=r"unique_keys \(3\), null_keys \(4\)"
    ) as exc_info:
        refine.check_silver(lake)
    assert exc_info.value.rows == 80
    assert grouped_row_counts == [8]
