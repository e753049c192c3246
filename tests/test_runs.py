"""Test that incremental pipeline runs are idempotent and independent of batch order."""

from datetime import date

import pytest

from skyledger.plans import queries
from skyledger.readings import aggregate_daily, get_latest_readings
from skyledger.sources.inputs import read_input_table
from skyledger.streaming.layers import apply_increment
from tests.support import (
    assert_rows,
    at_hour,
    landed_row,
    make_payload,
    collect_sorted_tuples,
)

SERVING_ROWS = [("A", date(2024, 3, 1), *[1.0] * 6, 24, at_hour(0))]
VALID_ROW = landed_row("A", 0, make_payload(), 1)

# Synthetic rows; the second payload is invalid UTF-8.
UNDECODABLE_ROWS = [
    (1, "A", at_hour(1), make_payload().encode(), at_hour(2)),
    (2, "B", at_hour(1), b"\xff", at_hour(2)),
]
ROWS_OVER_DAILY_LIMIT = [
    landed_row("A", half_hours / 2, make_payload(), 30) for half_hours in range(25)
]
OUT_OF_RANGE_ROWS = [VALID_ROW, landed_row("B", 0, make_payload(60.1), 1)]


def test_out_of_order_and_replayed_increments_match_a_full_rebuild(
    spark, lake, odd_dir
):
    landed_df = read_input_table(spark, odd_dir, "landed_readings").filter(
        "batch_name != 'last'"
    )
    for bucket in (2, 0, 1, 2):
        increment_df = landed_df.filter(
            f"pmod(xxhash64(payload, batch_name), 3) = {bucket}"
        )
        apply_increment(increment_df, lake.silver, lake.gold)
    assert_rows(
        lake.silver.read(), collect_sorted_tuples(get_latest_readings(landed_df))
    )
    assert_rows(
        lake.gold.read(),
        collect_sorted_tuples(aggregate_daily(get_latest_readings(landed_df))),
    )
