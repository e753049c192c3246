"""Helpers for building small tables and comparing results."""

import io
import json
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.definitions import load_sql_definition
from skyledger.weather import PAYLOAD_KEYS

TABLES = (
    "cities",
    "api_responses",
    "staged_readings",
    "export_cursors",
    "landed_readings",
    "silver_readings",
    "gold_extract",
    "serving_daily",
    "serving_recent",
)


def at_hour(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2024-03-01 00:00."""
    return datetime(2024, 3, 1) + timedelta(hours=hours)


def make_payload(temperature=20.0, humidity=50, rain=0.0, wind=10.0) -> str:
    return json.dumps(
        dict(zip(PAYLOAD_KEYS, [temperature, humidity, rain, wind], strict=True))
    )


def landed_row(city: str, hour: float, payload: str | None, version: float) -> tuple:
    """Build a landed row observed at ``hour``, and ingested and landed at hour ``version``."""
    return (
        city,
        at_hour(hour),
        payload,
        at_hour(version),
        f"batch_{version}",
        at_hour(version),
    )


def silver_row(
    city: str | None, hour: float, temperature, rain=None, version: float = 0
) -> tuple:
    """Build a silver row observed at ``hour`` and ingested at hour ``version``."""
    return city, at_hour(hour), temperature, None, rain, None, at_hour(version)


def response_row(
    response_id: int, city: str, fetch_hour: float, hours: Sequence, **overrides
) -> tuple:
    """Build a successful API response row for ``hours``. Keyword arguments override measure arrays."""
    times = [
        hour if isinstance(hour, str) else f"{at_hour(hour):%Y-%m-%dT%H:%M}"
        for hour in hours
    ]
    defaults = {
        key: [value] * len(times) for key, value in json.loads(make_payload()).items()
    }
    body = json.dumps({"hourly": {"time": times, **defaults, **overrides}})
    return response_id, city, 0.0, 0.0, at_hour(fetch_hour), 200, body


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, with timestamps as naive UTC datetimes."""
    table = _to_naive_arrow_table(data)
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance=1e-9
) -> None:
    """Assert equal rows in any order. NaN equals NaN, and floats may differ by ``tolerance``."""
    actual_rows = collect_sorted_tuples(actual)
    expected_rows = _sort_rows(map(tuple, expected))
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:10]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} != {expected_row}"


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_definition(spark, query, data_dir: str) -> None:
    """Assert that a query returns the same columns, types and rows as its SQL definition."""
    actual = _to_naive_arrow_table(query(spark, data_dir))
    expected = run_sql(load_sql_definition(query), data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, collect_sorted_tuples(expected))


def _to_naive_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    column_types = (
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    )
    return table.cast(pa.schema(zip(table.schema.names, column_types, strict=True)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so that floating-point error cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [None if isinstance(value, float) else value for value in row]
        floats = [round(value, 6) + 0.0 for value in row if isinstance(value, float)]
        return repr(non_floats), repr(floats)

    return sorted(rows, key=sort_key)


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
