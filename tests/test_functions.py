"""Value tests of the cleaning and parsing functions on dirty inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailstar.functions import parse as P
from retailstar.functions import text as T


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("value,expected", [
    ("toys_and games", "Toys_And Games"), (" ELECTRONICS\t", "Electronics"), ("nan", None),
    (None, None), ("non-binary", "Non-Binary"), ("", ""),
])
def test_title_case(spark, value, expected):
    assert one(spark, T.title_case("v"), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("MALE", "Male"), ("non-binary", "Non-Binary"), ("M", None), ("prefer not to say", "Prefer Not To Say"),
])
def test_gender(spark, value, expected):
    assert one(spark, T.standardize_gender("v"), value) == expected


def test_strip_removes_unicode_spaces(spark):
    assert one(spark, T.strip_text("v"), " \t PRD1 　") == "PRD1"


def test_card_token(spark):
    # A made-up card number (the well-known test number), not a real card.
    token = one(spark, T.tokenize_card("v"), "4111111111111111")
    assert token == "9bbef19476623ca56c17da75fd57734dbf82530686043a6e491c6d71befe8f6e"
    assert one(spark, T.tokenize_card("v"), "nan") is None


@pytest.mark.parametrize("value,expected", [
    ("$1,234.50", Decimal("1234.50")), ("₱99", Decimal("99.00")), ("free", None), ("nan", None),
    ("12.505", Decimal("12.51")),
])
def test_money(spark, value, expected):
    assert one(spark, P.to_money(P.parse_money("v")), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("10%", 10), ("10%%", 10), ("10pct", 0), ("-5", 0), (None, 0), ("150", 100), ("10.5%", Decimal("10.50")),
])
def test_discount(spark, value, expected):
    assert one(spark, P.parse_discount("v"), value) == Decimal(expected)


@pytest.mark.parametrize("value,strict,lenient", [
    ("4PC", 4, 4), ("4pieces", 4, 4), ("4.9", 4, 4), ("-3", -3, 3), ("x4", None, 4), ("abc", None, 1),
    (None, None, 1), ("0", 0, 0),
])
def test_quantities(spark, value, strict, lenient):
    assert one(spark, P.parse_quantity_strict("v"), value) == strict
    assert one(spark, P.parse_quantity_lenient("v"), value) == lenient


@pytest.mark.parametrize("value,delay", [("2.9", 2), ("-1", -1), ("3 days", 0), (None, 0)])
def test_delay(spark, value, delay):
    assert one(spark, P.parse_delay("v"), value) == delay


@pytest.mark.parametrize("value,lenient,strict", [
    ("1", True, True), ("1.0", True, True), ("0", False, False), ("yes", False, False), ("0.5", True, False),
])
def test_availed(spark, value, lenient, strict):
    assert one(spark, P.parse_availed_lenient("v"), value) is lenient
    assert one(spark, P.parse_availed_strict("v"), value) is strict


@pytest.mark.parametrize("value,expected", [
    ("2023-04-22T10:00:00", dt.datetime(2023, 4, 22, 10)), ("2023-04-22 10:00:00", dt.datetime(2023, 4, 22, 10)),
    ("04/22/2023", dt.datetime(2023, 4, 22)), ("Apr 22, 2023", dt.datetime(2023, 4, 22)), ("NaT", None),
    ("2024-02-30 10:00:00", None), (None, None),
])
def test_timestamps(spark, value, expected):
    assert one(spark, P.parse_timestamp("v"), value) == expected


@pytest.mark.parametrize("eta,expected", [
    ("13days", dt.datetime(2024, 3, 14)), ("1 Day", dt.datetime(2024, 3, 2)), ("2040-01-01", dt.datetime(2040, 1, 1)),
    ("12/20/2024", dt.datetime(2024, 12, 20)), ("12/20/2040", None), ("soon", None),
])
def test_estimated_arrival(spark, eta, expected):
    df = spark.createDataFrame([(eta,)], "v string").withColumn("ts", F.lit(dt.datetime(2024, 3, 1)).cast("timestamp_ntz"))
    assert df.select(P.resolve_eta("v", "ts").alias("x")).first()["x"] == expected


def test_iso_prefix(spark):
    assert one(spark, P.iso_prefix_date("v"), "2024-03-01 10:00:00") == dt.date(2024, 3, 1)
    assert one(spark, P.iso_prefix_date("v"), "03/01/2024") is None


def test_huge_day_counts_give_no_date(spark):
    from retailstar.functions.parse import add_days, resolve_eta
    df = spark.sql("SELECT timestamp_ntz'2024-01-01 10:00:00' AS t, '200000000 days' AS eta, 2000000000 AS n, 2 AS two")
    row = df.select(resolve_eta("eta", "t").alias("a"), add_days("t", "n").alias("b"), add_days("t", "two").alias("c")).first()
    assert (row.a, row.b, str(row.c)) == (None, None, "2024-01-03 10:00:00")
