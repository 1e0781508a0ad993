"""Cleansing functions on small made-up values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidyfeeds.functions import dates, numbers, paths, text
from tidyfeeds.functions.text import trim_java


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first().x


@pytest.mark.parametrize("raw,sep,want", [
    ("1 234", " ", 1234), ("-12.9", None, -12), ("1.5E3", None, 1500), ("", None, None),
    ("n/a", None, None), ("*****", None, None), (" 42 ", None, 42), ("1.234", ".", 1234), (None, None, None),
])
def test_parse_count(spark, raw, sep, want):
    assert one(spark, numbers.parse_count(F.col("v"), sep), raw) == want


@pytest.mark.parametrize("raw,want", [("1.234.567", 1234567), ("12,5", 125), ("-3", None), ("", None), ("x", None)])
def test_parse_grouped_count(spark, raw, want):
    assert one(spark, numbers.parse_grouped_count(F.col("v")), raw) == want


@pytest.mark.parametrize("raw,want", [("$1,234.50", 1234.5), ("0.75", 0.75), ("$", None)])
def test_parse_amount(spark, raw, want):
    assert one(spark, numbers.parse_amount(F.col("v")), raw) == want


@pytest.mark.parametrize("raw,want", [
    ("..", None), ("-", None), ("*****", None), ("0", None), ("   ", None), ("Nul", ""), (" 12 ", "12"), (None, None),
])
def test_null_sentinels(spark, raw, want):
    assert one(spark, text.null_sentinels(F.col("v")), raw) == want


@pytest.mark.parametrize("raw,want", [
    ("\t a \x1f", "a"), (" a ", " a "), ("", ""), (None, None), ("  ", ""),
])
def test_trim_java(spark, raw, want):
    assert one(spark, text.trim_java(F.col("v")), raw) == want


def test_trim_nullable(spark):
    assert one(spark, text.trim_nullable(F.col("v")), "") is None
    assert one(spark, text.trim_nullable(F.col("v")), "  ") == ""


@pytest.mark.parametrize("raw,want", [
    ("2014-07-01", dt.date(2014, 7, 1)), ("July 01, 2014", dt.date(2014, 7, 1)),
    ("Jul 1, 2014", dt.date(2014, 7, 1)), ("2013-31-12", dt.date(2013, 12, 31)), ("", None), ("junk", None),
])
def test_normalize_date(spark, raw, want):
    assert one(spark, dates.normalize_date(F.col("v")), raw) == want


def test_month_and_quarter_bounds(spark):
    df = spark.createDataFrame([(2016, 2, 5)], "y int, m int, q int")
    s, e = dates.month_bounds(F.col("y"), F.col("m"))
    qs, qe = dates.quarter_bounds(F.col("y"), F.col("q"))
    r = df.select(s.alias("s"), e.alias("e"), qs.alias("qs"), qe.alias("qe")).first()
    assert (r.s, r.e) == (dt.date(2016, 2, 1), dt.date(2016, 2, 29))
    assert (r.qs, r.qe) == (None, None)  # quarter 5 does not exist


PATH_CASES = [
    ("2014/10/ACI/2014/09/aci.csv", (True, "2014/10/ACI/2014/09/aci.csv", dt.date(2014, 10, 1), "ACI", None,
                                     dt.date(2014, 9, 1), dt.date(2014, 9, 30))),
    ("2014/10/ACI/2013/aci world.csv", (True, "2014/10/ACI/2013/aci world.csv", dt.date(2014, 10, 1), "ACI", None,
                                        dt.date(2013, 1, 1), dt.date(2013, 12, 31))),
    ("2014/02/ANAC/anac/2014/03/Mar.csv", (True, "2014/02/ANAC/anac/2014/03/Mar.csv", dt.date(2014, 2, 1), "ANAC",
                                           "anac", dt.date(2014, 3, 1), dt.date(2014, 3, 31))),
    ("2014/02/X/f_1/2012/t.csv", (True, "2014/02/X/f_1/2012/t.csv", dt.date(2014, 2, 1), "X", "f_1",
                                  dt.date(2012, 1, 1), dt.date(2012, 12, 31))),
    ("2015/01/DB1B/sub/2014/Q3/m.csv", (True, "2015/01/DB1B/sub/2014/Q3/m.csv", dt.date(2015, 1, 1), "DB1B", "sub",
                                        dt.date(2014, 7, 1), dt.date(2014, 9, 30))),
    ("2015/01/DB1B/sub/2014/Q7/m.csv", (True, "2015/01/DB1B/sub/2014/Q7/m.csv", dt.date(2015, 1, 1), "DB1B", "sub",
                                        None, None)),
    ("root/2014/10/ACI/2014/09/aci.csv", (True, "2014/10/ACI/2014/09/aci.csv", dt.date(2014, 10, 1), "ACI", None,
                                          dt.date(2014, 9, 1), dt.date(2014, 9, 30))),
    ("loose/seaport/x.csv", (False, None, None, None, None, None, None)),
    ("2014/10/ACI/2014/09/bad+name.csv", (False, None, None, None, None, None, None)),
    ("2015/01/DB1B/2014/Q3/m.csv", (False, None, None, None, None, None, None)),
]


@pytest.mark.parametrize("path,want", PATH_CASES)
def test_path_info_layouts(spark, path, want):
    info = paths.path_info(F.col("v"))
    fields = ("matched", "fullname", "capture_date", "source", "folder", "valid_from", "valid_to")
    row = spark.createDataFrame([(path,)], "v string").select(*[info[f].alias(f) for f in fields]).first()
    assert tuple(row) == want


def test_quarter_without_folder_is_an_extra_layout(spark):
    info = paths.path_info(F.col("v"), paths.ALL_LAYOUTS)
    row = spark.createDataFrame([("2015/01/DB1B/2014/Q3/m.csv",)], "v string").select(
        info["matched"].alias("m"), info["valid_from"].alias("f"), info["valid_to"].alias("t")).first()
    assert tuple(row) == (True, dt.date(2014, 7, 1), dt.date(2014, 9, 30))


def test_stem_matching_normalizes_spaces_and_plus(spark):
    df = spark.createDataFrame([("2014/10/DB1B/2014/Q3/db1b market+x.csv",)], "v string")
    assert df.select(paths.name_starts_with("v", "db1b_market_x").alias("x")).first().x is True
    assert df.select(paths.source_segment("v").alias("x")).first().x == "DB1B"


def test_trim_removes_exactly_java_whitespace(spark):
    """U+0085 and no-break spaces are none, and stop the trim where they stand."""
    spaces = [chr(i) for i in range(1, 0x3100) if chr(i).isspace() and i not in (0x85, 0xA0, 0x2007, 0x202F)]
    texts = {"a \x85": "a \x85", "\xa0 a": "\xa0 a", "".join(spaces) + "a b" + "".join(spaces): "a b", " \x1f": "", "": "", None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(trim_java("t")).collect()] == list(texts.values())
