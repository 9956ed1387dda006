from __future__ import annotations

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tests.support import create_df, collect_sorted_rows
from tunemill.days import ALL_DATES, DayRange, utc
from tunemill.functions import numbers, parsing, text, times


def evaluate_expression(spark, value_type: str, values, expression) -> dict:
    df = create_df(spark, f"value {value_type}", [(value,) for value in values])
    return dict(
        collect_sorted_rows(
            df.select("value", expression(F.col("value")).alias("result"))
        )
    )


def test_trim_removes_leading_and_trailing_unicode_whitespace(spark):
    expected = {"　 a b\xa0\t\n": "a b", "  ": "", "​a": "​a", None: None}
    expected |= {"a b": "a b", "a\x85": "a", " a": "a", "é": "é", "": ""}
    assert evaluate_expression(spark, "string", expected, text.trimmed) == expected


def test_title_case_capitalizes_after_any_non_letter(spark):
    words = [
        "hip-hop",
        "R&B",
        "o'brien",
        "USA",
        "müller",
        "3step",
        "CAPE D'OR-SUD",
        "đêm mưa",
    ]
    expected = {word: word.title() for word in words} | {
        " x ": "X",
        "\t": None,
        None: None,
    }
    assert evaluate_expression(spark, "string", expected, text.title_case) == expected


def test_parse_time_accepts_only_iso_format_and_defaults_to_utc(spark):
    valid_values = [
        "2025-03-04 05:06:07+00:00",
        "2025-03-04T05:06:07.123456+07:00",
        "2025-03-04T05:06:07Z",
        "2025-03-04 05:06:07",
        "2025-03-04 05:06",
        "2025-03-04T05:06-0330",
        "2025-03-04",
    ]
    invalid_values = [
        "",
        "2025",
        "12:30",
        "now",
        "2025-02-30 00:00:00",
        "2025-03-04 25:00:00",
        None,
    ]
    expected = {value: utc(value) for value in valid_values} | dict.fromkeys(
        invalid_values
    )
    assert (
        evaluate_expression(spark, "string", expected, parsing.parse_time) == expected
    )


def test_parse_as_long_accepts_only_in_range_integers(spark):
    expected = {"12": 12, "-3": -3} | dict.fromkeys(
        ["12x", "1.5", "1e3", "", "n/a", "9" * 20]
    )
    parsed = evaluate_expression(
        spark, "string", expected, lambda value: parsing.parse_as(value, LongType())
    )
    assert parsed == expected


def test_date_parts_are_extracted_in_utc(spark):
    timestamps = [
        utc("2025-03-09 23:59:59.999999"),
        utc("2025-03-10"),
        utc("1969-12-31 23:59:59.5"),
    ]
    df = create_df(spark, "at timestamp", [(ts,) for ts in timestamps])
    extractors = (
        times.day_of,
        times.hour_of,
        times.weekday_of,
        times.week_of,
        times.month_of,
    )
    assert collect_sorted_rows(
        df.select("at", *(extract("at") for extract in extractors))
    ) == [
        (
            ts,
            ts.date(),
            ts.hour,
            ts.weekday(),
            ts.date() - timedelta(ts.weekday()),
            ts.date().replace(day=1),
        )
        for ts in sorted(timestamps)
    ]


def test_add_seconds_returns_null_on_overflow(spark):
    start = F.lit(utc("2025-03-09"))
    actual = evaluate_expression(
        spark, "long", [86400, 2**62], lambda value: times.add_seconds(start, value)
    )
    assert actual == {86400: utc("2025-03-10"), 2**62: None}


def test_percentages_round_half_to_even(spark):
    cases = [
        (numerator, denominator)
        for denominator in (3, 32, 160, 800, 4000)
        for numerator in range(denominator + 1)
    ]
    df = create_df(spark, "part long, whole long", cases)
    result_df = df.withColumn(
        "pct", numbers.rounded_percent(F.col("part"), F.col("whole"))
    )
    for numerator, denominator, pct in collect_sorted_rows(result_df):
        assert pct == round(Fraction(10_000 * numerator, denominator)) / 100


def test_mean_rate_rounds_half_to_even(spark):
    rates = [
        (1, 0.0001),
        (1, 0.0002),
        (2, 0.0002),
        (2, 0.0003),
        (3, 0.5701),
        (3, 0.5702),
    ]
    grouped = create_df(spark, "id int, rate double", rates).groupBy("id")
    rounded_df = grouped.agg(numbers.mean_rate("rate", rounded=True))
    assert collect_sorted_rows(rounded_df) == [(1, 0.0002), (2, 0.0002), (3, 0.5702)]


def test_date_range_bounds_are_inclusive(spark):
    date_range = DayRange(date(2025, 3, 1), date(2025, 3, 2))
    expected = {
        utc("2025-02-28 23:59:59.999999"): False,
        utc("2025-03-01"): True,
        utc("2025-03-02 23:59:59.999999"): True,
        utc("2025-03-03"): False,
    }
    assert (
        evaluate_expression(spark, "timestamp", expected, date_range.covers) == expected
    )
    assert {ts: ts.date() in date_range for ts in expected} == expected
    assert date.min in ALL_DATES
