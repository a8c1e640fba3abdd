"""Tests for column functions, using hand-picked cases and pure Python reference implementations."""

import hashlib
import struct
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from seismart.functions import keys, lexical, parsing, utc
from tests.awkward_data import INF, TIMESTAMPS, NAN
from tests.support import evaluate_column_function

INSTANTS = [
    datetime.fromisoformat(text).replace(tzinfo=UTC)
    for text in (*TIMESTAMPS, "1500-03-01T00:00:00.01")
]


def test_split_place_splits_on_first_comma(spark):
    cases = {
        "Centro, Natal": ["Centro", "Natal"],
        "\tSítio\xa0, Natal, Sul\n": ["Sítio", "Natal, Sul"],
        ",": ["", ""],
        " Natal ": [None, " Natal "],
        None: [None, None],
    }
    assert evaluate_column_function(
        spark, lambda column: F.array(*parsing.split_place(column)), cases
    ) == list(cases.values())


def test_float_text_returns_shortest_plain_decimal(spark):
    rng = Random(1)
    numbers = [
        612.0,
        -0.0005,
        1e7,
        2e23,
        1e22,
        5e-324,
        1.7976931348623157e308,
        *(2.0**n for n in range(-1074, 1024)),
    ]
    numbers += [
        float(f"{rng.randint(-99999, 99999)}e{rng.randint(-30, 30)}")
        for _ in range(5000)
    ]
    numbers += [rng.random() * 10 ** rng.randint(-9, 26) for _ in range(10000)]
    numbers += [
        n for (n,) in struct.iter_unpack("d", rng.randbytes(8 * 5000)) if abs(n) < INF
    ]
    decimal_strings = [format(Decimal(repr(number)), "f") for number in numbers]
    expected_strings = [
        text if "." in text else f"{text}.0" for text in decimal_strings
    ]
    actual_strings = evaluate_column_function(
        spark, lexical.float_text, numbers, "double"
    )
    assert [
        number
        for number, actual, expected in zip(numbers, actual_strings, expected_strings)
        if actual != expected
    ] == []
    assert evaluate_column_function(
        spark, lexical.float_text, [-0.0, NAN, -INF, None], "double"
    ) == ["0.0", None, None, None]


def test_timestamp_parts_and_formatting_use_utc(spark):
    timestamps = [ts + timedelta(hours=hours) for ts in INSTANTS for hours in range(24)]

    def assert_matches_reference(column_fn, reference_fn):
        assert evaluate_column_function(
            spark, column_fn, [*timestamps, None], "timestamp"
        ) == [*map(reference_fn, timestamps), None]

    assert_matches_reference(utc.utc_date, datetime.date)
    assert_matches_reference(lexical.instant_text, str)
    assert_matches_reference(
        lexical.date_time_text, lambda ts: ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    )
    for name, part in (("hora", "hour"), ("minuto", "minute"), ("segundo", "second")):
        assert_matches_reference(
            lambda column: utc.time_parts(column)[name], lambda ts: getattr(ts, part)
        )


def test_surrogate_key_treats_null_as_empty_and_is_null_when_all_empty(spark):
    def build_key(array_col):
        return keys.surrogate_key(array_col[0], array_col[1], array_col[2])

    rows = [["a", None, "é"], ["a", "", "é"], [None, "", None], ["|", None, None]]
    expected = hashlib.sha256("a||é".encode()).hexdigest()
    assert evaluate_column_function(spark, build_key, rows, "array<string>") == [
        expected,
        expected,
        None,
        hashlib.sha256(b"|||").hexdigest(),
    ]


def test_surrogate_key_accepts_custom_hasher_and_separator(spark):
    actual = evaluate_column_function(
        spark,
        lambda column: keys.surrogate_key(column, column, hasher=F.md5, separator="::"),
        ["a", None],
    )
    assert actual == [hashlib.md5(b"a::a").hexdigest(), None]


def test_surrogate_key_requires_at_least_one_column(spark):
    with pytest.raises(ValueError):
        keys.surrogate_key()
