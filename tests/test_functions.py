"""Test column functions against Python's ``float``, ``round``, ``csv`` and ``json``. All dirty input is synthetic."""

import csv
import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ladderworks.functions import csv_text, metrics, numbers, rounding, times
from ladderworks.ingest import messages
from ladderworks.schema import METRICS
from tests.support import (
    assert_same_rows,
    at,
    create_dataframe,
    values_equal,
    to_tuples,
)

# Each Hypothesis example triggers a Spark job, so batch many cases into one example.
bulk_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)
NAN, INF = math.nan, math.inf


def evaluate(spark, data_type: str, values: list, column_fn) -> list:
    df = create_dataframe(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in to_tuples(df.select(column_fn(F.col("value"))))]


@pytest.fixture(scope="module")
def near_ties() -> list[float]:
    rng = random.Random(0)
    quotients = [
        kills / deaths
        for kills in range(-40, 900)
        for deaths in (8, 16, 40, 200, 400, 1000)
    ]
    ties = [
        (rng.randrange(10**exponent) + 0.5) / 100
        for exponent in range(1, 18)
        for _ in range(150)
    ]
    return quotients + [
        math.nextafter(tie, towards) for tie in ties for towards in (0, tie, INF)
    ]


@pytest.mark.parametrize("digits", [0, 1, 2, 6])
def test_exact_rounding_matches_python_round(spark, near_ties, digits):
    values = [*near_ties, -0.0, -0.001, 1e300, -1.7e308, 5e-324, NAN, INF, -INF]
    rounded = evaluate(
        spark, "double", values, lambda value: rounding.round_exact(value, digits)
    )
    assert list(map(repr, rounded)) == [repr(round(value, digits)) for value in values]


def test_half_up_rounding_uses_shortest_decimal_representation(spark, near_ties):
    values = [value for value in near_ties if abs(value) < 1e12]
    expected = [
        float(Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for value in values
    ]
    assert evaluate(spark, "double", values, rounding.round_half_up) == expected


def test_rounding_modes_differ_on_ties(spark):
    def apply_rounding_modes(value):
        return F.array(
            rounding.round_exact(value),
            rounding.round_half_up(value),
            rounding.round_scaled(value),
        )

    expected = [[0.12, 0.13, 0.12], [2.67, 2.68, 2.68], [0.03, 0.03, 0.02]]
    assert (
        evaluate(spark, "double", [1 / 8, 107 / 40, 1 / 40], apply_rounding_modes)
        == expected
    )


def test_rounded_mean_rounds_exact_ties_to_even(spark):
    groups = {
        "to even below": ([1.0, 1.01], 1.0),
        "to even above": ([1.01, 1.02], 1.02),
        "negative": ([-1.01, -1.02, None], -1.02),
        "thirds": ([0.01, 0.01, 0.0], 0.01),
        "more decimals": ([0.123, 0.2], 0.16),
        "huge": ([1e300, 1e300], 1e300),
        "no values": ([None], None),
    }
    rows = [(name, value) for name, (values, _) in groups.items() for value in values]
    means_df = (
        create_dataframe(spark, "name string, value double", rows)
        .groupBy("name")
        .agg(rounding.rounded_mean(F.col("value")))
    )
    assert_same_rows(means_df, [(name, mean) for name, (_, mean) in groups.items()])


def reference_parse_number(text: str) -> float | None:
    try:
        return float(text.replace(",", "").strip())
    except ValueError:
        return None


NUMBER_FRAGMENTS = [
    *"0123456789" * 2,
    *"+-.,_eEdfx% \t\n\x1c\xa0",
    "nan",
    "NaN",
    "inf",
    "Infinity",
]


@bulk_settings
@given(
    st.lists(
        st.lists(st.sampled_from(NUMBER_FRAGMENTS), max_size=5).map("".join),
        min_size=150,
    )
)
def test_dirty_number_parsing_matches_python_float(spark, texts):
    texts = [
        *texts,
        "1,155",
        "3_500",
        "1__0",
        "_1",
        "1_.5",
        ".5",
        "5.",
        ".",
        "7d",
        "0x1p3",
        "-nan",
        "1e999",
        "1\n",
    ]
    for text, number in zip(
        texts, evaluate(spark, "string", texts, numbers.read_number)
    ):
        assert values_equal(number, reference_parse_number(text)), repr(text)


def test_clean_number_distinguishes_missing_from_invalid_values(spark):
    cleaned = evaluate(
        spark, "string", [None, " ", "37%", " 1,234.5 "], numbers.clean_number
    )
    assert list(map(repr, cleaned)) == ["nan", "0.0", "0.0", "1234.5"]


def test_guarded_and_zero_safe_metrics(spark):
    cases = [
        (
            (30, 3, 10, None, 4500, 5),
            (10.0, None, 150.0, 94.0, 16.35),
            (10.0, 150.0, None),
        ),
        (
            (1155, 1000, 400, 462, 173250, 60),
            (1.16, 40.0, 150.0, -66.67, 633.98),
            (1.16, 150.0, 40.0),
        ),
        ((12, 0, 4, 6, 1800, 1), (None, 50.0, 150.0, None, 6.54), (12.0, 150.0, 50.0)),
        ((0, 9, 2, 3, 350, 1), (None, None, None, 10.0, None), (0.0, 350.0, 300.0)),
        ((1, 8, 0, 0, 150, 2), (0.12, None, 150.0, 60.0, None), (0.13, 150.0, 0.0)),
        (
            (3, 0.5, 1, 1, 400, 0.05),
            (3.0, 33.33, 133.33, 50.0, 1.62),
            (6.0, 133.33, 33.33),
        ),
        (
            (10, 25, 5, 14, 1500, 1),
            (0.4, 140.0, 150.0, -150.0, 5.95),
            (0.4, 150.0, 140.0),
        ),
        ((6, -2, 1, 2, 900, 1), (6.0, 33.33, 150.0, 120.0, 2.97), (-3.0, 150.0, 33.33)),
        ((5, None, 1, 1, 700, 1), (None, 20.0, 140.0, None, 2.51), (None, 140.0, 20.0)),
        (
            (107, 40, 10, 20, 16000, 5),
            (2.67, 18.69, 149.53, 20.0, 50.6),
            (2.68, 149.53, 18.69),
        ),
        ((4, NAN, 0, INF, 8, 1), (NAN, INF, 2.0, NAN, None), (NAN, 2.0, INF)),
    ]
    schema = "kills double, deaths double, assists double, headshots double, damage double, matches double"
    counters, expected_guarded, expected_zero_safe = map(list, zip(*cases))
    records_df = create_dataframe(spark, schema, counters)
    assert_same_rows(
        metrics.with_metrics(records_df, metrics.guarded, *METRICS).select(*METRICS),
        expected_guarded,
    )
    assert_same_rows(
        records_df.select(*map(metrics.zero_safe, metrics.ZERO_SAFE_METRICS)),
        expected_zero_safe,
    )


@bulk_settings
@given(st.lists(st.text('a,,""\\ ', min_size=1, max_size=9), min_size=150))
def test_cell_splitting_matches_python_csv(spark, lines):
    assert evaluate(spark, "string", lines, csv_text.split_cells) == [
        next(csv.reader([line])) for line in lines
    ]
    consumes_next_line = [len(list(csv.reader([line, "next"]))) == 1 for line in lines]
    assert (
        evaluate(spark, "string", lines, csv_text.has_unclosed_quote)
        == consumes_next_line
    )


def test_long_csv_cells_and_json_strings_are_not_truncated(spark):
    text = 'a"\\,' * 100_000
    escaped_text = text.replace('"', '""')
    assert evaluate(spark, "string", [f'x,"{escaped_text}"'], csv_text.split_cells) == [
        ["x", text]
    ]
    assert parse_json_objects(spark, [json.dumps({"note": text}).encode()]) == [
        {"note": text}
    ]


def parse_json_objects(spark, payloads: list[bytes | None]) -> list[dict | None]:
    """Parse payloads with the library's decoder and rebuild each object from its members' JSON text."""
    decoded_df = messages.decode(
        create_dataframe(spark, "no int, payload binary", list(enumerate(payloads)))
    )
    objects = [
        None if is_null else {}
        for (is_null,) in to_tuples(decoded_df.select(F.isnull("members")))
    ]
    for entry in messages.with_values(
        messages.explode_entries(decoded_df, "no")
    ).collect():
        assert entry.field_name not in objects[entry.no]
        objects[entry.no][entry.field_name] = json.loads(entry.value_json)
    return objects


def reference_parse_object(payload: bytes | None) -> dict | None:
    try:
        value = json.loads((payload or b"").decode())
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def assert_parsing_matches_python(spark, payloads: list[bytes | None]) -> None:
    for payload, actual in zip(payloads, parse_json_objects(spark, payloads)):
        assert json.dumps(actual, sort_keys=True) == json.dumps(
            reference_parse_object(payload), sort_keys=True
        ), payload


JSON_TEXTS = st.text('a~"\\\n\x00\xe9\U0001f3af', max_size=4) | st.sampled_from(
    ["NaN", "null", "end", "+INF", "12"]
)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | JSON_TEXTS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(JSON_TEXTS, inner, max_size=3),
    max_leaves=4,
)


@bulk_settings
@given(
    st.lists(st.dictionaries(JSON_TEXTS, JSON_VALUES, max_size=3), min_size=12),
    st.integers(),
)
def test_valid_and_corrupted_payload_parsing_matches_python_json(spark, objects, seed):
    rng = random.Random(seed)
    valid_payloads = [
        json.dumps(value, ensure_ascii=False).encode() for value in objects
    ]
    insertions = [b"", b'"', b"\\", b",", b"}", b"]", b"'", b" ", b"0", b"\xff"]
    corrupted_payloads = [
        payload[:offset] + rng.choice(insertions) + payload[offset + rng.randrange(2) :]
        for payload in valid_payloads
        for offset in range(len(payload) + 1)
    ]
    assert_parsing_matches_python(spark, valid_payloads + corrupted_payloads)


def test_payload_must_be_exactly_one_well_formed_object(spark):
    texts = [
        *(
            '{"a":1} x',
            '{"a":1}]',
            '{"a":1},{"end":0}]',
            '{"a":1},{"b":2}',
            '{"a":1}{"b":2}',
            "{'a':1}",
            '{"a":1,}',
        ),
        *(
            '{"a":+INF}',
            '{"a":-INF,"b":-INF}',
            '{"a":+Infinity}',
            '{"a":nan}',
            '{"a":-NaN}',
            '{"a":01}',
            '{"a":1.}',
        ),
        *(
            '{"a":"x\ty"}',
            '{"a":1}//',
            "\N{BYTE ORDER MARK}{}",
            '[{"a":1}]',
            '"{}"',
            "null",
            "",
            " ",
        ),
        *(
            ' \r\n{ "a" : -Infinity }\t',
            '{"a":1,"b":2,"a":null}',
            '{"a":"-INF +INF"}',
            '{"a":1e999,"b":[NaN]}',
            "{}",
        ),
    ]
    escaped_payload = json.dumps({"\xe9": "\U0001f3af"}).encode()
    assert_parsing_matches_python(
        spark, [None, b'{"a":"\xe9"}', escaped_payload, *map(str.encode, texts)]
    )


def test_lenient_and_typed_counter_parsing(spark):
    cases = {
        "12": (12.0, 0, 12.0),
        '"12"': (12.0, 0, None),
        '" 1,234.5 "': (1234.5, 0, None),
        '"1d"': (0.0, 1, None),
        '""': (0.0, 1, None),
        "null": (0.0, 1, None),
        "[1]": (0.0, 1, None),
        '{"a":1}': (0.0, 1, None),
        "true": (1.0, 0, None),
        '"true"': (0.0, 1, None),
        "false": (0.0, 0, None),
        "NaN": (NAN, 0, NAN),
        '"-Infinity"': (-INF, 0, -INF),
        '"inf"': (INF, 0, None),
        '"\\"NaN\\""': (0.0, 1, None),
    }
    rows = [(value, f'{{"kills": {value}}}'.encode()) for value in cases] + [
        ("absent", b'{"Kills": 3}')
    ]
    expected = [
        (value, *parsed)
        for value, parsed in (cases | {"absent": (None, 0, None)}).items()
    ]
    cleaned_df = messages.with_clean_counters(
        messages.decode(create_dataframe(spark, "sent string, payload binary", rows))
    )
    result_df = messages.with_typed_fields(
        cleaned_df.withColumnRenamed("kills", "cleaned")
    )
    assert_same_rows(
        result_df.select("sent", "cleaned", "unreadable", "kills"), expected
    )


def test_time_functions_use_utc_regardless_of_session_time_zone(spark):
    instants = [
        at(),
        at(microseconds=-1),
        datetime(1969, 12, 31, 23, 59, 59, 120000, UTC),
    ]
    assert evaluate(spark, "timestamp", instants, times.utc_day) == [
        instant.date() for instant in instants
    ]
    week_starts = [date(2025, 3, 3), date(2025, 2, 24), date(1969, 12, 29)]
    assert evaluate(spark, "timestamp", instants, times.utc_week) == week_starts
    iso_strings = [instant.strftime("%Y-%m-%dT%H:%M:%S.%fZ") for instant in instants]
    assert evaluate(spark, "timestamp", instants, times.iso_text) == iso_strings
    # The session time zone switches to daylight saving time during this week.
    assert evaluate(
        spark,
        "timestamp",
        [at()],
        lambda start: times.shift_timestamp(start, timedelta(days=7)),
    ) == [at(days=7)]
