"""The lenient casts on hand-built text values, including the awkward ones."""

import datetime as dt
from decimal import Decimal

import pytest

from bookwright.functions import casts as c

CASES = [
    (" 7 ", "int", 7), ("07", "int", 7), ("1.5", "int", None), ("2147483648", "int", None),
    ("", "int", None), ("12.0", "int", None), ("-3", "int", -3), (None, "int", None),
    ("1e3", "double", 1000.0), ("NaN", "double", None), ("1d", "double", None), ("", "double", None),
    ("Infinity", "double", None), ("0x1A", "double", None), (" 1.50 ", "double", 1.5),
    ("1e999", "double", None),
    ("TRUE", "boolean", True), ("2", "boolean", True), ("0", "boolean", False), ("yes", "boolean", None),
    ("", "boolean", None), ("false", "boolean", False), ("-0", "boolean", False),
    ("2023-01-09T10:00:00", "date", dt.date(2023, 1, 9)), ("20230109", "date", dt.date(2023, 1, 9)),
    ("1/9/2023", "date", dt.date(2023, 1, 9)), ("", "date", None), ("2026-02-30", "date", None),
    (" 2026-08-17 ", "date", dt.date(2026, 8, 17)), ("N/A", "date", None), ("2023-01-09 10:00", "date", dt.date(2023, 1, 9)),
    ("12/31/2024", "date", dt.date(2024, 12, 31)), ("2024-1-5", "date", None),
]


@pytest.mark.parametrize("text,kind,expected", CASES)
def test_lenient_cast(spark, text, kind, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(c.lenient_cast("t", kind).alias("v")).collect()[0]["v"]
    assert got == expected


def test_decimal_out_of_range_is_null(spark):
    df = spark.createDataFrame([("1e19",), ("1.234e+03",), ("0.000000000000000000001",)], "t string")
    got = [r["v"] for r in df.select(c.lenient_decimal("t").alias("v")).collect()]
    assert got == [None, Decimal("1234.00000000000000000000"), Decimal("0E-20")]


def test_timestamps(spark):
    rows = [("2026-06-01 09:30:00",), ("2026-06-01T16:00:00",), ("",), (None,), ("2026-06-31 09:30:00",),
            ("2026-06-01 25:00:00",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r["v"] for r in df.select(c.lenient_timestamp("t").alias("v")).collect()]
    assert got == [dt.datetime(2026, 6, 1, 9, 30), dt.datetime(2026, 6, 1, 16, 0), None, None, None, None]


def test_placeholder(spark):
    df = spark.createDataFrame([(" - ",), ("-",), (" Ann ",), (None,)], "t string")
    got = [r["v"] for r in df.select(c.placeholder_to_null("t").alias("v")).collect()]
    assert got == [None, None, " Ann ", None]
