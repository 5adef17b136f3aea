"""Parsing of delivered text: fixed cases, odd values, and the whole line
tables against the plain-Python statement of the rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from acqlens import catalog
from acqlens.functions.parsing import (clean_text, parse_date, parse_datetime,
                                       parse_integer, parse_money)
from tests import reference_parsing as ref

CASES = [
    ("2024-04-03", dt.datetime(2024, 4, 3)),
    ("4/3/2024", dt.datetime(2024, 4, 3)),
    ("04/03/2024", dt.datetime(2024, 4, 3)),
    ("2024-4-3", dt.datetime(2024, 4, 3)),
    ("4/3/2024 7:05", dt.datetime(2024, 4, 3, 7, 5)),
    ("4/3/2024 7:05 PM", dt.datetime(2024, 4, 3, 19, 5)),
    ("4/3/2024 12:05 AM", dt.datetime(2024, 4, 3, 0, 5)),
    ("2024-04-03 07:05:09.987", dt.datetime(2024, 4, 3, 7, 5, 9)),
    ("2024-04-03T07:05:09", dt.datetime(2024, 4, 3, 7, 5, 9)),
    ("2024-04-03 07:05:09 UTC", dt.datetime(2024, 4, 3, 7, 5, 9)),
    ("2024-04-03T07:05:09+02:00", dt.datetime(2024, 4, 3, 7, 5, 9)),
    ("2024-04-03+02:00", dt.datetime(2024, 4, 3)),
    ("\t2024-04-03 07:05:59 ", dt.datetime(2024, 4, 3, 7, 5, 59)),
    ("2024-04-03 07:05:60", None),
    ("4/3/2024 07:05:60", None),
    ("13/4/2024", dt.datetime(2024, 4, 13)),
    ("2/30/2024", None),
    ("0000-00-00", None),
    ("junk", None),
    ("TBD", None),
    ("N/A", None),
    ("", None),
    (None, None),
]


def test_datetime_cases(spark):
    df = spark.createDataFrame([(c,) for c, _ in CASES], "s string")
    got = [r[0] for r in df.select(parse_datetime(F.col("s"))).collect()]
    assert got == [want for _, want in CASES]


def test_timestamps_carry_no_zone(spark):
    df = spark.createDataFrame([("2024-03-10 02:30:00",)], "s string")
    out = df.select(parse_datetime(F.col("s")).alias("t"))
    assert out.schema["t"].dataType.simpleString() == "timestamp_ntz"
    assert out.collect()[0][0] == dt.datetime(2024, 3, 10, 2, 30)


def test_numbers_and_tokens(spark):
    rows = [("174",), ("174.0",), (" 12 ",), ("174.5",), ("NaN",), ("NA",), ("abc",),
            (" 0.123456",), ("-1.25",), ("1e3",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    out = df.select(parse_integer(F.col("s")), parse_money(F.col("s")),
                    clean_text(F.col("s"), keep=("NA",))).collect()
    assert [r[0] for r in out] == [174, 174, 12, None, None, None, None, None, None, None, None]
    assert out[7][1] == Decimal("0.123456") and out[8][1] == Decimal("-1.250000")
    assert out[5][2] == "NA" and out[4][2] is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_tables_match_plain_rules(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    lines = catalog.install_files(spark, folder)
    typed = lines.select(
        "install_event_date", "install_event_timestamp", "client",
        parse_date(F.col("install_event_date")).alias("d"),
        parse_datetime(F.col("install_event_timestamp")).alias("t"),
        parse_integer(F.col("client")).alias("c")).collect()
    for r in typed:
        assert r.d == ref.parse_date(r.install_event_date), r
        assert r.t == ref.parse_datetime(r.install_event_timestamp), r
        assert r.c == ref.parse_integer(r.client), r
    revenue = catalog.revenue_files(spark, folder).select(
        "money_value_usd", "event_count", "event_date",
        parse_money(F.col("money_value_usd")).alias("m"),
        parse_integer(F.col("event_count")).alias("n"),
        parse_date(F.col("event_date")).alias("d")).collect()
    for r in revenue:
        assert r.m == ref.parse_money(r.money_value_usd), r
        assert r.n == ref.parse_integer(r.event_count), r
        assert r.d == ref.parse_date(r.event_date), r


def test_numbers_that_are_almost_integers(spark):
    texts = ["174.0000001", "12345678901234567890", "9223372036854775807", "\t42", "7.", "+5", "-3.00"]
    out = spark.createDataFrame([(t,) for t in texts], "s string").select(parse_integer(F.col("s"))).collect()
    assert [r[0] for r in out] == [None, None, 9223372036854775807, 42, 7, 5, -3]
