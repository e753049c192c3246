"""Small input tables covering ties, boundary values and malformed data.

All names, readings and malformed strings are synthetic. Values are sampled from short lists so
that version ties, equal measures and exact boundary values occur often.
"""

import json
import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skyledger.weather import (
    DAILY_MEASURES,
    DAILY_VALUES,
    DAY_KEY,
    MEASURES,
    PAYLOAD_KEYS,
)
from tests.support import make_payload

TEXT = pa.string()
TIME = pa.timestamp("us")
REAL = pa.float64()
READING_KEY_FIELDS = {"city": TEXT, "obs_time": TIME}
SCHEMAS = {
    "cities": {"city": TEXT, "latitude": REAL, "longitude": REAL},
    "api_responses": {
        "response_id": pa.int64(),
        "city": TEXT,
        "fetched_at": TIME,
        "http_status": pa.int32(),
        "body": TEXT,
    },
    "staged_readings": {
        "id": pa.int64(),
        **READING_KEY_FIELDS,
        "payload": pa.binary(),
        "ingested_at": TIME,
    },
    "export_cursors": {"feed_name": TEXT, "last_loaded_at": TIME},
    "landed_readings": {
        **READING_KEY_FIELDS,
        "payload": TEXT,
        "ingested_at": TIME,
        "batch_name": TEXT,
        "landed_at": TIME,
    },
    "silver_readings": {
        **READING_KEY_FIELDS,
        **dict.fromkeys(MEASURES, REAL),
        "ingested_at": TIME,
    },
    "gold_extract": dict.fromkeys(DAY_KEY + DAILY_VALUES, TEXT),
    "serving_daily": {
        "city": TEXT,
        "obs_date": pa.date32(),
        **dict.fromkeys(DAILY_MEASURES, REAL),
        "readings": pa.int32(),
        "loaded_at": TIME,
    },
}
SCHEMAS["serving_recent"] = SCHEMAS["serving_daily"]

CITIES = [
    ("Ávila", 10.0, 179.95),
    ("avila", 10.05, -179.97),
    ("avila ", 10.05, -179.97),
    ('O\'Neil, "Old"', 10.2, 180.0),
    ("", 9.9, -180.0),
    ("𝒳" * 64, 10.3, 179.8),
    ("ｚ", 89.99, 0.0),
    ("Pole", 90.0, 123.0),
    ("Beyond", 90.5, 7.5),
    ("Nowhere", -0.1, 181.0),
    ("Origin", -0.1, -7.5),
]
CITY_NAMES = [name for name, _, _ in CITIES] + ["Unlisted"]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "12",
    '"text"',
    f"[{make_payload()}]",
    make_payload()[:-1],
    make_payload() + " x",
    make_payload() + make_payload(),
    make_payload()[:-1] + ",}",
    make_payload(nan),
    make_payload("7.5"),
    make_payload(True),
    make_payload(humidity=[1]),
    make_payload().upper(),
    make_payload().replace('"', "'"),
    f" {make_payload(-3)}\n",
    make_payload(1)[:-1] + ', "temperature_2m": 2e0}',
    make_payload(1)[:-1] + ', "temperature_2m": "2"}',
    make_payload("1")[:-1]
    + ', "units": {"precipitation": 9}, "temperature_2m": -4, "note": "}"}',
]

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
CURSOR = datetime(2024, 3, 18, 7, 0, 0, 250)


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table to a directory as Parquet. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "cities": [*CITIES, ("x" * 65, 10.1, 179.9)],
        "api_responses": [
            _generate_response(rng, response_id) for response_id in range(150)
        ],
        "staged_readings": _generate_staged_rows(rng),
        "export_cursors": [
            ("readings_to_landing", CURSOR),
            ("readings_to_archive ", CURSOR + DAY * 9),
            ("Readings_To_Backup", CURSOR),
        ],
        "landed_readings": _generate_landed_rows(rng),
        "silver_readings": _generate_silver_rows(rng),
        "gold_extract": _generate_extract_rows(rng),
        "serving_daily": _generate_serving_rows(rng),
        "serving_recent": [
            (
                city,
                date(2024, 2, day),
                *rng.choices([0.0, 5.0, 60.0, nan, None], k=6),
                12,
                CURSOR,
            )
            for city in CITY_NAMES
            for day in (21, 22, 23)
        ],
    }


def _generate_payload(rng: random.Random, edge_case_rate: float) -> str | None:
    if rng.random() < edge_case_rate:
        return rng.choice(
            [
                *EDGE_CASE_PAYLOADS,
                make_payload(None),
                make_payload(60.1),
                make_payload(-90.1),
            ]
        )
    temperature = rng.choice([-90, -0.1, 0, 1.005, 20, 20.0, 60])
    return make_payload(temperature, rng.choice([None, 50, 51]), rng.choice([0, 0.005]))


def _generate_response(rng: random.Random, response_id: int) -> tuple:
    times = [f"2024-03-20T{rng.randrange(12):02}:00" for _ in range(rng.randrange(7))]
    if rng.random() < 0.3:
        edge_case_times = [
            "2024-3-20T7:0",
            "2024-02-30T01:00",
            "2024-03-20T24:00",
            "2024-03-20T01:00:00",
        ]
        times.append(rng.choice([*edge_case_times, "2024-03-20 01:00", None, 5]))
    values = rng.choice([[1, 1.0, 1, 2], [1], [1], [1, None, "1", True, 99, [1]]])
    hourly = {key: [rng.choice(values) for _ in times] for key in PAYLOAD_KEYS}
    if rng.random() < 0.3:
        key = rng.choice(PAYLOAD_KEYS)
        hourly[key] = rng.choice([hourly[key][:-1], hourly[key] + [5], None, 7])
    body = json.dumps({"hourly": {"time": times, **hourly}})
    if rng.random() < 0.15:
        malformed_bodies = [
            '{"hourly": {"time": "now"}}',
            '{"hourly": []}',
            "<html>",
            None,
        ]
        body = rng.choice(
            [*malformed_bodies, body[:-1], body + "}", f"[{body}]", body.upper()]
        )
    city = rng.choice([*CITY_NAMES[:3], *CITY_NAMES[:3], "x" * 65])
    status = rng.choice([200] * 12 + [399, 400, None])
    return (
        response_id,
        city,
        datetime(2024, 3, 20, rng.choice([3, 7, 11])),
        status,
        body,
    )


def _generate_staged_rows(rng: random.Random) -> list[tuple]:
    keys = [
        (city, datetime(2024, 3, 20) + HOUR * hour)
        for city in CITY_NAMES
        for hour in range(-2, 4)
    ]
    keys += [(city, datetime(2024, 2, 27, 1)) for city in CITY_NAMES]
    versions = [
        CURSOR,
        CURSOR + TICK,
        CURSOR + DAY * 5,
        datetime(2024, 3, 5),
        datetime(2024, 3, 8),
    ]
    payloads = [
        make_payload(1, 1, 1, 1),
        make_payload(1.0, 1.0, 1.0, 1.0),
        make_payload(2, None, "1", 1),
    ]
    return [
        (3 * index, *key, rng.choice(payloads).encode(), rng.choice(versions))
        for index, key in enumerate(keys)
    ]


def _generate_landed_rows(rng: random.Random) -> list[tuple]:
    """Generate landed rows with many invalid revisions. Nearly all latest ones are valid, so runs pass."""
    start = datetime(2024, 3, 5)
    versions = [start, start + HOUR * 26, start + HOUR * 48, start + HOUR * 48 + TICK]
    versions += [datetime(2024, 3, 8), datetime(2024, 3, 9, 2) + TICK]
    landing_times = [
        datetime(2024, 2, 27, 7),
        datetime(2024, 3, 6, 7) + TICK,
        datetime(2024, 3, 8),
    ]
    landing_times += [
        datetime(2024, 3, 8),
        datetime(2024, 3, 16) - TICK,
        datetime(2024, 3, 16),
    ]
    rows = []
    for city in CITY_NAMES:
        for hour in rng.sample([-1, 0, 0.5, 1, 2, 8, 23, 24, 71, 72], 8):
            key = city, datetime(2024, 2, 27) + HOUR * hour
            for batch in rng.sample(range(len(landing_times)), rng.randrange(5)):
                row = (
                    *key,
                    _generate_payload(rng, 0.4),
                    rng.choice(versions),
                    f"b{batch}",
                    landing_times[batch],
                )
                rows += [row] * rng.choice([1, 1, 2])
            latest_payload = (
                None if city == "Pole" and hour < 1 else _generate_payload(rng, 0)
            )
            rows.append(
                (
                    *key,
                    latest_payload,
                    datetime(2024, 3, 17),
                    "last",
                    datetime(2024, 3, 18),
                )
            )
    return rows


def _generate_silver_rows(rng: random.Random) -> list[tuple]:
    versions = [None, datetime(2024, 3, 1), datetime(2024, 3, 17), datetime(2024, 4, 1)]
    rows = []
    for city in [*CITY_NAMES, None, "x" * 65]:
        temperature = 5.0
        for start in (datetime(2024, 2, 22, 12), datetime(2024, 2, 26, 20)):
            for hour in rng.sample([*range(30), 4.5, 9.25, 37, 43], 30):
                if rng.random() < 0.25:
                    temperature = rng.choice(
                        [-90, 0.0, 6.1, 16.1, 16.2, 60, 60.1, nan, inf, None]
                    )
                obs_time = None if rng.random() < 0.02 else start + HOUR * hour
                for _ in range(rng.choice([1, 1, 1, 3])):
                    humidity = rng.choice([0, 55.55, 100, 101, nan, None])
                    rain = rng.choice([0, 0, 0, 0.005, 2, 2, -1, inf, nan, None])
                    wind = rng.choice([1.005, 2.0000004, -2, 1e9, None])
                    version = rng.choice(versions)
                    rows.append(
                        (city, obs_time, temperature, humidity, rain, wind, version)
                    )
    return rows


def _generate_serving_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for city in CITY_NAMES:
        for days_ago in range(rng.choice([5, 45, 230])):
            if rng.random() < 0.03:
                continue
            avg_temp = float(
                abs(days_ago % 40 - 20) + rng.randrange(3) - days_ago // 50
            )
            values = [
                avg_temp,
                avg_temp - 5,
                avg_temp + 5,
                50.0,
                rng.choice([0.0] * 12 + [1.0]),
                3.0,
            ]
            if rng.random() < 0.15:
                values[rng.randrange(6)] = rng.choice([None, nan, inf, -90.0, 61.0])
            reading_count = rng.choice([24, 24, 7, 0, -1, None])
            rows.append(
                (
                    city,
                    date(2024, 1, 20) - DAY * days_ago,
                    *values,
                    reading_count,
                    datetime(2024, 2, 1),
                )
            )
        rows.append(
            (city, date(2024, 1, 21), 12.5, *[None] * 5, 24, datetime(2024, 2, 1))
        )
    return rows


def _generate_extract_rows(rng: random.Random) -> list[tuple]:
    return [
        (
            city,
            f"2024-01-{day}",
            rng.choice(["12.500", "1.25e1", "-3", None]),
            *[None] * 5,
            "24",
        )
        for city in CITY_NAMES
        for day in (20, 21, 22)
    ]
