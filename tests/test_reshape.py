"""Reshaping operators on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidyfeeds.functions.text import split_parts
from tidyfeeds.operators import reshape


def _tokens(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id int, tokens array<string>")


def test_unpivot_absent_cell_gives_no_row_and_empty_one_does(spark):
    df = _tokens(spark, [["x", "1", ""], ["y", "2"]])
    out = reshape.unpivot_columns(df, [("jan", 1), ("feb", 2)])
    got = sorted((r.id, r.pos, r.month, r.value) for r in out.collect())
    assert got == [(0, 1, "jan", "1"), (0, 2, "feb", ""), (1, 1, "jan", "2")]


def test_fan_out_emits_one_row_per_output_and_drops_single_outputs(spark):
    df = _tokens(spark, [["a", "1", "2"]])
    outputs = [
        {"metric": F.lit("pax"), "v": F.col("tokens")[1], "_keep": F.lit(True)},
        {"metric": F.lit("movs"), "v": F.col("tokens")[2], "_keep": F.lit(False)},
        {"metric": F.lit("seats"), "v": F.lit(None).cast("string"), "_keep": F.lit(True)},
    ]
    got = sorted((r.metric, r.v) for r in reshape.fan_out(df, outputs).collect())
    assert got == [("pax", "1"), ("seats", None)]


def test_pick_fields_short_row_lacks_later_fields(spark):
    df = _tokens(spark, [["a", "b"], ["c"]])
    picked = reshape.pick_fields(df, {"first": 0, "second": 1}).select("first", "second")
    got = sorted(tuple(r) for r in picked.collect())
    assert got == [("a", "b"), ("c", None)]


def test_add_defaults_present_cell_wins_even_when_empty(spark):
    df = _tokens(spark, [["a", ""], ["b"]])
    out = df.withColumns(reshape.add_defaults({"kind": (1, "dflt"), "const": (None, "k")}))
    got = sorted((r.id, r.kind, r.const) for r in out.collect())
    assert got == [(0, "", "k"), (1, "dflt", "k")]


def test_split_parts_drops_trailing_empty_parts(spark):
    df = spark.createDataFrame([("a-b--",), ("a",), ("a-b-c",)], "v string")
    parts = split_parts(F.col("v"), "-", 2)
    got = [tuple(r) for r in df.select(*[p.alias(f"p{i}") for i, p in enumerate(parts)]).collect()]
    assert got == [("a", "b"), ("a", None), ("a", "b")]


def test_concat_columns_keeps_positions(spark):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    assert df.select(reshape.concat_columns(["x", "y", "z"], "|").alias("v")).first().v == "a||c"


def test_split_name_code(spark):
    df = spark.createDataFrame([(0, "Alfa Field (AAA)"), (1, " No code "), (2, "Bravo (B) Intl ( BBB )"), (3, "()")],
                               "id int, v string")
    name, code = reshape.split_name_code(F.col("v"))
    got = [tuple(r) for r in df.orderBy("id").select(name.alias("n"), code.alias("c")).collect()]
    assert got == [("Alfa Field AAA", "AAA"), ("No code", "No code"), ("Bravo B Intl  BBB", "BBB"), (None, None)]


def test_route_by_category_is_case_insensitive(spark):
    df = spark.createDataFrame([(" Domestic ", 1.0, 2.0, 3.0), ("INTERNATIONAL", 4.0, 5.0, 6.0), ("other", 7.0, 8.0, 9.0)],
                               "c string, d double, a double, t double")
    routes = reshape.route_by_category(F.col("c"), F.col("d"), F.col("a"), F.col("t"))
    got = [tuple(r) for r in df.select(*[routes[k].alias(k) for k in ("depdom", "arrint", "totint")]).collect()]
    assert got == [(1.0, None, None), (None, 5.0, 6.0), (None, None, None)]
