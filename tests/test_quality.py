from math import nan

import pytest

from skyledger.audits.payloads import quarantine
from skyledger.checks import CITY_LENGTH, GOLD_CHECKS, SILVER_CHECKS
from skyledger.errors import StepFailed
from skyledger.operators.quality import enforce_checks, run_checks
from skyledger.weather import LANDED_SCHEMA
from tests.support import assert_rows, at_hour, landed_row, make_payload

SILVER_TEMPERATURE_SCHEMA = "city STRING, obs_time TIMESTAMP, temperature_c DOUBLE"


def make_readings(*temperatures) -> list[tuple]:
    return [("A", at_hour(hour), value) for hour, value in enumerate(temperatures)]


def get_failed_checks(df, checks) -> dict[str, int]:
    return {
        r.check_name: r.observed
        for r in run_checks(df, checks).collect()
        if not r.passed
    }


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], {"not_empty": 0, "null_temperature": 0}),
        (make_readings(1.0) * 3, {"unique_keys": 1}),
        (
            [(None, at_hour(0), 1.0), ("A", None, 1.0), (None, None, 1.0)],
            {"null_keys": 3},
        ),
        (make_readings(None, *[1.0] * 19), {"null_temperature": 1}),
        (make_readings(None, -90.0, 60.0, *[1.0] * 18), {}),
        (make_readings(-90.1, 60.1, nan), {"temperature_range": 3}),
    ],
    ids=[
        "empty",
        "one key thrice",
        "null keys",
        "exactly 5% null",
        "on the limits",
        "impossible",
    ],
)
def test_silver_checks(frame, rows, expected):
    assert (
        get_failed_checks(frame(rows, SILVER_TEMPERATURE_SCHEMA), SILVER_CHECKS)
        == expected
    )


def test_gold_checks_allow_incomplete_days_but_reject_more_than_24_readings(frame):
    assert get_failed_checks(frame([(1,), (24,)], "readings BIGINT"), GOLD_CHECKS) == {}
    assert get_failed_checks(frame([(24,), (25,)], "readings BIGINT"), GOLD_CHECKS) == {
        "overfull_days": 1
    }


def test_city_length_counts_code_points(frame):
    cities_df = frame([("𝒳" * 64,), ("x" * 64 + " ",), (None,)], "city STRING")
    assert get_failed_checks(cities_df, [CITY_LENGTH]) == {"city_length": 1}


def test_enforce_checks_reports_every_failed_check(frame):
    with pytest.raises(
        StepFailed, match=r"unique_keys \(1\), temperature_range \(2\)"
    ) as exc_info:
        enforce_checks(
            run_checks(
                frame(make_readings(99.0) * 2, SILVER_TEMPERATURE_SCHEMA), SILVER_CHECKS
            )
        )
    assert exc_info.value.rows == 2


def test_quarantine_splits_the_input_without_losing_a_row(frame, tmp_path):
    # One synthetic invalid payload per rejection reason.
    invalid_payloads = {
        "no_payload": None,
        "invalid_json": make_payload() + "}",
        "not_object": "null",
        "missing_key": make_payload(99).replace("wind", "Wind"),
        "wrong_type": make_payload(99, rain="0"),
        "impossible_temperature": make_payload(60.1),
    }
    valid_rows = [
        landed_row("A", 0, make_payload(None), 1),
        *[landed_row("A", 1, make_payload(60), 1)] * 2,
    ]
    invalid_rows = [
        (*landed_row("B", 0, payload, 1), reason)
        for reason, payload in invalid_payloads.items()
    ] * 2
    landed_df = frame(valid_rows + [row[:-1] for row in invalid_rows], LANDED_SCHEMA)
    accepted_df, rejected_df = quarantine(landed_df, str(tmp_path / "split"))
    assert_rows(accepted_df, valid_rows)
    assert_rows(rejected_df, invalid_rows)
