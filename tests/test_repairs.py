"""Test batch withdrawal, silver repair and city spelling merges, including retries and reruns."""

from datetime import date
from math import nan

import pytest

from skyledger.plans import refine, repairs
from skyledger.weather import CITY_SCHEMA, SILVER_SCHEMA
from tests.support import (
    assert_rows,
    at_hour,
    landed_row,
    make_payload,
    silver_row,
    collect_sorted_tuples,
)


def stop(*_, **__):
    raise InterruptedError("made-up stop")


def test_withdrawn_batch_is_permanently_removed_from_all_layers(
    frame, lake, deliver, monkeypatch
):
    resent_row = (*landed_row("A", 1, make_payload(5), 1)[:4], "batch_2", at_hour(2))
    bad_batch = [
        landed_row("A", 0, make_payload(50), 2),
        resent_row,
        landed_row("A", 24, make_payload(50), 2),
    ]
    deliver(
        landed_row("A", 0, make_payload(9), 1),
        landed_row("A", 1, make_payload(5), 1),
        *bad_batch,
        bad_batch[0]
    )
    for step in (refine.ingest, refine.transform, refine.aggregate):
        step(lake)
    batches_df = frame([("batch_2",)], "batch_name STRING")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lake.silver, "update", stop)
        repairs.withdraw_batches(lake, batches_df)
    report_df = repairs.withdraw_batches(lake, batches_df)
    assert_rows(
        report_df.select("obs_time", "outcome", "withdrawn_rows", "temperature_c"),
        [
            (at_hour(0), "reverted", 2, 9.0),
            (at_hour(1), "unchanged", 1, 5.0),
            (at_hour(24), "removed", 1, None),
        ],
    )
    deliver(*bad_batch)
    assert (refine.ingest(lake), lake.bronze.withdrawn().read().count()) == (2, 4)
    assert_rows(
        lake.gold.read().select("obs_date", "avg_temp_c"), [(date(2024, 3, 1), 7.0)]
    )


def test_repair_quarantines_each_invalid_row_once(frame, lake, monkeypatch):
    null_key_row = silver_row(None, 0, 1.0)
    duplicate_row = silver_row("A", 0, 60.0)
    stale_row = silver_row("A", 1, 2.0, version=1)
    nan_row = silver_row("A", 1, nan, version=2)
    rows = [
        null_key_row,
        duplicate_row,
        duplicate_row,
        duplicate_row,
        stale_row,
        nan_row,
        silver_row("A", 24, -90.0),
    ]
    lake.silver.replace(frame(rows, SILVER_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lake.silver, "replace", stop)
        repairs.repair_silver(lake)
    for _ in range(2):
        repairs.repair_silver(lake)
    assert_rows(
        lake.silver.read(),
        [duplicate_row, silver_row("A", 1, None, version=2), rows[-1]],
    )
    assert len(lake.silver.superseded()) == 1
    expected_duplicates = [
        (*row, "repeated_key") for row in (duplicate_row, duplicate_row, stale_row)
    ]
    assert_rows(
        lake.quarantine.read().drop("repair_no"),
        [
            (*null_key_row, "null_key"),
            *expected_duplicates,
            (*nan_row, "impossible_temperature"),
        ],
    )


def test_spelling_variants_merge_only_into_an_unambiguous_city(frame, lake):
    cities_df = frame(
        [(name, 0.0, 0.0) for name in ("Åre", "Nice", "NICE")], CITY_SCHEMA
    )
    unchanged_rows = [silver_row("nice", 0, 1.0), *[silver_row("Åre", 9, 1.0)] * 2]
    tied_rows = [silver_row(city, 0, 1.0) for city in ("Åre", "ARE")]
    conflicting_rows = [
        silver_row("Åre", 1, 1.0),
        silver_row("are ", 1, 2.0),
        silver_row("ARE", 1, 2.0),
    ]
    lake.silver.replace(
        frame([*unchanged_rows, *tied_rows, *conflicting_rows], SILVER_SCHEMA)
    )
    refine.aggregate(lake)
    assert_rows(
        repairs.merge_spellings(lake, cities_df),
        [("ARE", "Åre", 2), ("are ", "Åre", 1)],
    )
    assert collect_sorted_tuples(repairs.merge_spellings(lake, cities_df)) == []
    assert_rows(
        lake.silver.read(), [*unchanged_rows, tied_rows[0], silver_row("Åre", 1, 2.0)]
    )
    assert_rows(lake.respellings.read(), [("Åre", at_hour(1), "ARE")])
    refine.aggregate(lake)
    assert_rows(lake.gold.read().select("city", "readings"), [("Åre", 4), ("nice", 1)])
