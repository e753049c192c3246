import json
import random
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations
from math import inf, nan

from skyledger.functions.json import (
    pack_payload,
    with_json,
    with_json_arrays,
    with_json_numbers,
)
from skyledger.functions.numbers import ceil_div, floor_div, round_measure
from skyledger.functions.times import (
    format_batch_prefix,
    parse_obs_time,
    resolve_run_time,
)
from skyledger.operators.exact import ExactAggregate, summarize_exactly
from skyledger.weather import MEASURE_KEYS, PAYLOAD_KEYS
from tests.odd_tables import EDGE_CASE_PAYLOADS
from tests.support import (
    assert_rows,
    make_payload,
    get_physical_plan,
    collect_sorted_tuples,
)

INVALID = object()


def strict_loads(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        return INVALID


def generate_mutations(text: str, count: int) -> list[str]:
    """Generate fuzzed copies of ``text`` with one or two random insertions, replacements or deletions."""
    rng = random.Random(1)
    tokens = ["", *'{}[],:"\\ \t.-+e01x', "null", "NaN", "]]", '"temperature_2m":']

    def mutate(value: str) -> str:
        position = rng.randrange(len(value) + 1)
        return (
            value[:position] + rng.choice(tokens) + value[position + rng.randrange(2) :]
        )

    return [mutate(mutate(text) if index % 2 else text) for index in range(count)]


def float_or_none(value):
    return value if isinstance(value, float) else None


def test_json_validity_and_numbers_match_strict_parser(frame):
    escaped_key_payload = make_payload(3).replace("temperature", "\\u0074emperature")
    payloads = [
        *EDGE_CASE_PAYLOADS,
        "1,2",
        "1]",
        escaped_key_payload,
        *generate_mutations(make_payload(-1.5), 4000),
    ]
    df = with_json_numbers(
        frame([(text,) for text in payloads], "t STRING"), "t", MEASURE_KEYS
    )
    parsed_df = with_json(df, "t", "value").selectExpr(
        "* EXCEPT (value)", "value IS NOT NULL"
    )

    def build_expected_row(text):
        value = strict_loads(text)
        fields = value if isinstance(value, dict) else {}
        return (
            text,
            *(float_or_none(fields.get(key)) for key in PAYLOAD_KEYS),
            value is not INVALID,
        )

    assert_rows(parsed_df, map(build_expected_row, payloads), tolerance=0)


def test_json_arrays_match_strict_parser(frame):
    edge_cases = [
        '{"h": {"v": [1]}, "h": {}}',
        '{"h": {"v": [1], "v": 2}}',
        '{"h": [{"v": [1]}]}',
    ]
    payloads = [
        *edge_cases,
        *generate_mutations('{"u": {"v": 1}, "h": {"v": [1.5, null, 20, -3]}}', 4000),
    ]
    df = frame([(text,) for text in payloads], "t STRING")

    def build_expected_row(text):
        value = strict_loads(text)
        for key in ("h", "v"):
            value = value.get(key) if isinstance(value, dict) else None
        return text, (
            [float_or_none(item) for item in value] if isinstance(value, list) else None
        )

    assert_rows(
        with_json_arrays(df, "t", "h", {"v": "DOUBLE"}),
        map(build_expected_row, payloads),
    )


def test_filter_on_parsed_numbers_does_not_reparse_json(spark):
    df = with_json_numbers(
        spark.range(1).selectExpr("string(id) AS t"), "t", MEASURE_KEYS
    )
    plan = get_physical_plan(df.filter("temperature_c > 0 AND humidity_pct > 0"))
    assert plan.count("from_json") == 1


def test_pack_payload_preserves_null_fields_and_infinite_values(frame):
    df = frame([(0.1, None, -inf)], "a DOUBLE, b DOUBLE, c DOUBLE")
    payload = df.selectExpr(pack_payload(df.columns)).first()[0]
    assert strict_loads(payload) == {"a": 0.1, "b": None, "c": -inf}


def test_parse_obs_time_accepts_unpadded_fields_but_rejects_invalid_times_and_seconds(
    frame,
):
    expected_time = datetime(2024, 2, 29, 7, 5)
    invalid_times = [
        "2023-02-29T07:05",
        "2024-02-29T07:05:00",
        "2024-02-29T24:00",
        "2024-02-29T07:05\n",
        "",
    ]
    cases = [
        ("2024-02-29T07:05", expected_time),
        ("2024-2-29T7:5", expected_time),
        *((text, None) for text in invalid_times),
    ]
    df = frame([(text,) for text, _ in cases], "text STRING")
    assert_rows(df.selectExpr("text", parse_obs_time("text")), cases)


def test_run_time_and_batch_prefix_are_in_utc():
    local_time = datetime(2024, 3, 4, 9, 16, 40, tzinfo=timezone(timedelta(hours=2)))
    assert resolve_run_time(local_time) == datetime(2024, 3, 4, 7, 16, 40)
    assert format_batch_prefix(local_time) == "batch_20240304T071640"


def test_floor_and_ceil_division_handle_negative_values(spark):
    df = spark.range(-7, 8).selectExpr("id", floor_div("id", 3), ceil_div("id", 3))
    assert_rows(df, [(n, n // 3, -(-n // 3)) for n in range(-7, 8)])


def test_ties_round_away_from_zero(frame):
    cases = [
        (1.005, 1.01),
        (-1.005, -1.01),
        (2.5, 2.5),
        (nan, nan),
        (1e300, 1e300),
        (None, None),
    ]
    df = frame([(value,) for value, _ in cases], "value DOUBLE")
    assert_rows(df.selectExpr("value", round_measure("value", 2)), cases, tolerance=0)


def test_exact_aggregates_match_decimal_arithmetic_regardless_of_partitioning(frame):
    rng = random.Random(2)
    values = [0.1, 0.2, -0.35, 1.005, 0.0049995, -0.0000005, 19.9, 123456789.125]
    groups = {key: rng.choices(values, k=rng.randrange(1, 9)) for key in range(500)}
    data = [(key, value) for key, group in groups.items() for value in group]
    data = frame([*data, (0, None), (-1, None), (-2, 1e300)], "key INT, value DOUBLE")

    def round_half_up(value: Decimal, step: str) -> Decimal:
        return value.quantize(Decimal(step), ROUND_HALF_UP)

    expected = [(-1, None, None), (-2, 1e300, 1e300)]
    for key, group in groups.items():
        total = sum(round_half_up(Decimal(repr(value)), "1e-6") for value in group)
        aggregates = (
            round_half_up(total, "0.01"),
            round_half_up(total / len(group), "0.01"),
        )
        expected.append((key, *map(float, aggregates)))
    for num_partitions in (1, 7):
        aggregates = {
            "total": ExactAggregate("value", 2),
            "mean": ExactAggregate("value", 2, mean=True),
        }
        actual = collect_sorted_tuples(
            summarize_exactly(data.repartition(num_partitions), ["key"], **aggregates)
        )
        assert sorted(actual) == sorted(expected)


def test_exact_aggregates_preserve_precision_across_magnitudes_in_any_row_order(frame):
    cases = {
        (4e12, 0.004999): (4e12, 2e12),
        (1e16, 1.0, -1e16): (1.0, 0.33),
        (1e300, -0.015, -1e300): (-0.02, -0.01),
        (1e300, 2.0**200, -1e300, 0.0): (2.0**200, 2.0**198),
        (2.0**24, -0.5): (2.0**24 - 0.5, 2.0**23 - 0.25),
        (1.5e308, 1.5e308): (inf, 1.5e308),
        (nan, inf): (None, None),
    }
    permuted_cases = [
        (values, expected)
        for group, expected in cases.items()
        for values in permutations(group)
    ]
    rows = [
        (key, value)
        for key, (values, _) in enumerate(permuted_cases)
        for value in values
    ]
    result_df = summarize_exactly(
        frame(rows, "key INT, value DOUBLE"),
        ["key"],
        total=ExactAggregate("value", 2),
        mean=ExactAggregate("value", 2, mean=True),
    )
    assert_rows(
        result_df,
        [(key, *expected) for key, (_, expected) in enumerate(permuted_cases)],
        tolerance=0,
    )
