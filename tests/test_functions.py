"""Column functions on hand-picked values, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxaudit.functions import (default_number, digits_only, format_ndc, normalize_bin, normalize_ndc, parse_date,
                               parse_period, parse_quantity, units_to_packs)


def one(spark, expr, *values, schema="v string"):
    df = spark.createDataFrame([values], schema)
    return df.select(expr.alias("o")).first()[0]


@pytest.mark.parametrize("raw,want", [
    ("0115-1694-49", "00115169449"), (None, "00000000000"), ("", "00000000000"), ("123456789012", "123456789012"),
    ("115169449.0", "00115169449"), ("N/A", "000000000NA"), (" 00115169449 ", "00115169449"),
])
def test_normalize_ndc(spark, raw, want):
    assert one(spark, normalize_ndc(F.col("v")), raw) == want


@pytest.mark.parametrize("raw,want", [
    ("115169449", "00115-1694-49"), ("123456789012", "12345-6789-01"), (None, None), ("00000000000", "00000-0000-00"),
])
def test_format_ndc(spark, raw, want):
    assert one(spark, format_ndc(F.col("v")), raw) == want


@pytest.mark.parametrize("raw,fmt,want", [
    ("03/04/2024", None, dt.date(2024, 3, 4)),
    ("03/04/2024", "%d/%m/%Y", dt.date(2024, 4, 3)),
    ("25/12/2024", None, dt.date(2024, 12, 25)),
    ("junk", None, dt.date(1900, 1, 1)),
    ("", None, None),
    (None, None, None),
    ("3/4/24", None, dt.date(2024, 3, 4)),
    ("12/31/99", None, dt.date(1999, 12, 31)),
    ("2024-03-04T10:11:12", None, dt.date(2024, 3, 4)),
    ("Mar 04 2024", None, dt.date(2024, 3, 4)),
    ("04 March 2024", None, dt.date(2024, 3, 4)),
    ("3042024", None, dt.date(2024, 3, 4)),
    ("20240304", None, dt.date(2024, 3, 4)),
    ("02/30/2024", None, dt.date(1900, 1, 1)),
    ("20241231", "%Y%m%d", dt.date(2024, 12, 31)),
])
def test_parse_date(spark, raw, fmt, want):
    assert one(spark, parse_date(F.col("v"), fmt), raw) == want


def test_parse_date_per_row_format(spark):
    df = spark.createDataFrame([("03/04/2024", "%d/%m/%Y"), ("03/04/2024", None)], "v string, f string")
    got = [r[0] for r in df.select(parse_date(F.col("v"), F.col("f"), ["%d/%m/%Y"])).collect()]
    assert got == [dt.date(2024, 4, 3), dt.date(2024, 3, 4)]


@pytest.mark.parametrize("raw,thousands,want", [
    ("1,200", True, 1200.0), ("-3", False, -3.0), (None, False, 0.0), ("  ", False, 0.0), ("1,200", False, None),
    ("2.5", False, 2.5), ("abc", True, None),
])
def test_parse_quantity(spark, raw, thousands, want):
    assert one(spark, parse_quantity(F.col("v"), thousands), raw) == want


@pytest.mark.parametrize("q,size,want", [(5.0, "2.5", 2.0), (7.0, "0", 7.0), (7.0, None, 7.0), (60.0, "30 ML", 60.0),
                                         (60.0, " 30.0 ", 2.0)])
def test_units_to_packs(spark, q, size, want):
    assert one(spark, units_to_packs(F.col("q"), F.col("s")), q, size, schema="q double, s string") == want


@pytest.mark.parametrize("raw,want", [("(555) 010-0199", 5550100199), ("1234.0", 1234), ("12345-6789", 123456789),
                                      (None, 0), ("n/a", 0)])
def test_digits_only(spark, raw, want):
    assert one(spark, digits_only(F.col("v")), raw) == want


@pytest.mark.parametrize("raw,want", [("-1", 0.0), ("-2", -2.0), ("", 0.0), (None, 0.0), ("#MULTIVALUE", 0.0),
                                      ("NaN", 0.0), ("12.5", 12.5), ("abc", None)])
def test_default_number(spark, raw, want):
    assert one(spark, default_number(F.col("v")), raw) == want


@pytest.mark.parametrize("raw,want", [("004336", 4336), ("", 0), (None, 0), ("610084.0", 610084), ("x1", None)])
def test_normalize_bin(spark, raw, want):
    assert one(spark, normalize_bin(F.col("v")), raw) == want


def test_parse_period(spark):
    df = spark.createDataFrame([("01/01/24 - 01/15/24", "2024-01-20_x.xlsx"), (" - ", "2024-02-03_x.xlsx")],
                               "t string, f string")
    got = [tuple(r[0]) for r in df.select(parse_period(F.col("t"), F.col("f"))).collect()]
    assert got == [(dt.date(2024, 1, 1), dt.date(2024, 1, 15)), (dt.date(2024, 2, 3), dt.date(2024, 2, 3))]
