"""Tests for the date/time, reference and numeric column functions."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chartlake.functions import documents, times
from chartlake.functions.numbers import divide_to_two_decimals, format_two_decimals
from chartlake.functions.references import reference_tail, referenced_id
from chartlake.operators.frames import literal_frame
from tests.support.awkward import INVALID_TIMESTAMPS
from tests.support.results import collect_sorted_rows, utc


def evaluate(spark, inputs, schema, expression) -> dict:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    results = collect_sorted_rows(
        literal_frame(spark, rows, schema).select("*", expression.alias("result"))
    )
    return {row[:-1] if len(row) > 2 else row[0]: row[-1] for row in results}


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_timestamp_parsing_is_independent_of_session_time_zone(spark, set_conf, zone):
    set_conf("spark.sql.session.timeZone", zone)
    expected = dict.fromkeys(INVALID_TIMESTAMPS) | {
        "2024": utc("2024-01-01"),
        "2024-05": utc("2024-05-01"),
        "2024-02-29": utc("2024-02-29"),
        "2024-03-10T02:30:00": utc("2024-03-10T02:30"),
        "2024-05-01T10:00:00.25": utc("2024-05-01T10:00:00.25"),
        "2024-05-01T23:30:00-04:00": utc("2024-05-02T03:30"),
    }
    assert evaluate(spark, expected, "t string", times.to_instant("t")) == expected

    expected_days = {
        "2024-05-01T23:30:00-04:00": "2024-05-02",
        "1969-12-31T23:59:59.5Z": "1969-12-31",
    }
    day = times.utc_day(times.to_instant("t")).cast("string")
    assert evaluate(spark, expected_days, "t string", day) == expected_days


def test_birth_date_is_not_converted_to_utc(spark):
    df = literal_frame(
        spark, [('{"born": "1990-05-01T23:30:00-04:00"}',)], "json string"
    )
    parsed_df = documents.with_fields(df, "json", born=documents.date("born"))
    assert collect_sorted_rows(parsed_df, "born") == [(datetime.date(1990, 5, 1),)]


def test_completed_years(spark):
    expected = {
        ("2000-07-01", "2018-06-30"): 17,
        ("2000-07-01", "2018-07-01"): 18,
        ("2000-02-29", "2001-02-28"): 0,
        ("2000-02-29", "2001-03-01"): 1,
        ("2000-07-01", "2000-06-30"): None,
    }
    age = times.completed_years(F.to_date("born"), F.to_date("day"))
    assert evaluate(spark, expected, "born string, day string", age) == expected


def test_referenced_id_and_reference_tail(spark):
    expected = {
        "Patient/a": ("a", "a"),
        "Patient/a/_history/2": ("a", "a/_history/2"),
        "https://host.example/Patient/a": ("", "/host.example/Patient/a"),
        "urn:uuid:a": ("", None),
        "Patient/": ("", None),
        "": ("", None),
        None: (None, None),
    }
    id_and_tail = F.array(referenced_id("r"), reference_tail("r"))
    assert evaluate(spark, expected, "r string", id_and_tail) == expected


def test_division_rounds_half_up_without_double_rounding(spark):
    expected = {
        (200_499, 100_000): Decimal("2.00"),
        (1, 8): Decimal("0.13"),
        (0, 0): None,
    }
    quotient = divide_to_two_decimals(F.col("total"), F.col("n"))
    assert evaluate(spark, expected, "total bigint, n bigint", quotient) == expected


def test_format_two_decimals_matches_python_rounding(spark):
    values = [
        0.0,
        0.125,
        0.375,
        2.675,
        1234567.891,
        *[n / 200 for n in range(1, 400, 2)],
    ]
    actual = evaluate(spark, values, "x double", format_two_decimals(F.col("x")))
    assert list(actual.values()) == [f"{value:.2f}" for value in sorted(set(values))]
