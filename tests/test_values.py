"""Lenient parsing of landed text."""

import datetime as dt

from pyspark.sql import functions as F

from sparkrec.functions import values as V


def test_parse_number(spark):
    cases = [
        ("4.0", 4.0), (" 4", 4.0), ("3.5", 3.5), ("1e3", 1000.0), ("-4.99", -4.99), (".5", 0.5),
        ("abc", None), ("N/A", None), ("", None), ("NaN", None), ("12,99", None), ("Infinity", None), (None, None),
    ]
    df = spark.createDataFrame(cases, "s string, want double")
    got = df.select("want", V.parse_number("s").alias("got")).collect()
    assert all(r.got == r.want for r in got), got


def test_parse_event_time_per_row(spark):
    cases = [
        ("2026-07-01 10:21:00", dt.datetime(2026, 7, 1, 10, 21)),
        ("2026-07-01T10:21:00", dt.datetime(2026, 7, 1, 10, 21)),
        ("2026-07-01", dt.datetime(2026, 7, 1)),
        ("2026-02-30 10:00:00", None),
        ("17/07/2026 10:00", None),
        ("not-a-date", None),
        ("2026-07-01 24:00:00", None),
        ("2026-7-01", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "s string, want timestamp_ntz")
    got = df.select("s", "want", V.parse_event_time("s").alias("got")).collect()
    assert all(r.got == r.want for r in got), got


def test_parse_integer_and_missing(spark):
    df = spark.createDataFrame([(" 1",), ("0",), ("1.0",), ("x",), ("NA",), (None,)], "s string")
    got = [r[0] for r in df.select(V.parse_integer("s")).collect()]
    assert got == [1, 0, None, None, None, None]
    missing = [r[0] for r in df.select(V.is_missing_text("s")).collect()]
    assert missing == [False, False, False, False, True, True]


def test_round_half_even_to_cents(spark):
    df = spark.createDataFrame([(1.015,), (2.675,), (0.125,), (1.0,)], "x double")
    got = [r[0] for r in df.select(V.round2_half_even(F.col("x"))).collect()]
    assert got == [1.01, 2.68, 0.12, 1.0]
