"""Ordered operators against short sequential models.

Every check runs with several block widths (down to one line per block), so
the stitching of blocks inside a file is exercised, and with several files
whose values must never leak into one another.
"""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidyfeeds.operators import ordered
from tidyfeeds.sources import landing

BLOCK_WIDTHS = (1, 2, 3, 1 << 14)


@pytest.fixture(params=BLOCK_WIDTHS)
def block_width(request, monkeypatch):
    monkeypatch.setattr(landing, "BLOCK_LINES", request.param)
    return request.param


def _fill_model(values):
    """Sequential fill-down: '' and None inherit; the head keeps its own value."""
    out, last = [], None
    for v in values:
        if v not in (None, ""):
            last = v
        out.append(last if last is not None else None)
    # Before the first value a line keeps the first line's own value.
    first = values[0] if values else None
    return [o if o is not None else first for o in out]


cells = st.one_of(st.none(), st.just(""), st.just(" "), st.sampled_from(["a", "b", "ç", "X Y"]))
files = st.lists(st.lists(cells, min_size=1, max_size=9), min_size=1, max_size=4)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=files, gap=st.integers(min_value=1, max_value=5))
def test_fill_down_matches_sequential_model(spark, block_width, files, gap):
    rows = [(f"f{i}", n * gap + 1, v) for i, vals in enumerate(files) for n, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "path string, line_no long, v string")
    got = {(r.path, r.line_no): r.v for r in ordered.fill_down(df, ["v"]).collect()}
    for i, vals in enumerate(files):
        want = _fill_model(vals)
        assert [got[(f"f{i}", n * gap + 1)] for n in range(len(vals))] == want


def test_fill_down_never_crosses_files(spark, block_width):
    rows = [("a", 1, "x"), ("a", 2, None), ("b", 1, None), ("b", 2, ""), ("b", 3, "y"), ("b", 4, "")]
    df = spark.createDataFrame(rows, "path string, line_no long, v string")
    got = sorted((r.path, r.line_no, r.v) for r in ordered.fill_down(df, ["v"]).collect())
    assert got == [("a", 1, "x"), ("a", 2, "x"), ("b", 1, None), ("b", 2, None), ("b", 3, "y"), ("b", 4, "y")]


def test_number_lines_is_dense_over_gaps(spark, block_width):
    rows = [("a", n, "t") for n in (3, 7, 8, 20, 21, 40)] + [("b", n, "t") for n in (1, 100)]
    df = spark.createDataFrame(rows, "path string, line_no long, text string")
    got = sorted((r.path, r.line_no, r.seq) for r in ordered.number_lines(df).collect())
    assert got == [("a", 3, 1), ("a", 7, 2), ("a", 8, 3), ("a", 20, 4), ("a", 21, 5), ("a", 40, 6),
                   ("b", 1, 1), ("b", 100, 2)]


def test_head_per_file_takes_smallest_line_numbers(spark, block_width):
    rows = [("a", n, str(n)) for n in (9, 2, 5, 1)] + [("b", 4, "4")]
    df = spark.createDataFrame(rows, "path string, line_no long, text string")
    got = sorted((r.path, r.line_no) for r in ordered.head_per_file(df, 2).collect())
    assert got == [("a", 1), ("a", 2), ("b", 4)]


def test_stop_at_marker_drops_marker_and_rest(spark):
    rows = [("a", 1, "x"), ("a", 2, "Total domestic network"), ("a", 3, "y"), ("a", 4, "Total domestic network"),
            ("b", 1, "z"), ("b", 2, "total domestic network")]
    df = spark.createDataFrame(rows, "path string, line_no long, text string")
    got = sorted((r.path, r.line_no) for r in ordered.stop_at_marker(df, ["Total domestic network"]).collect())
    # The marker is case-sensitive, so file b keeps everything.
    assert got == [("a", 1), ("b", 1), ("b", 2)]


def test_stop_at_marker_with_no_words_keeps_all(spark):
    df = spark.createDataFrame([("a", 1, "x")], "path string, line_no long, text string")
    assert ordered.stop_at_marker(df, ["", ""]).count() == 1


def test_coalesce_by_key_takes_last_non_missing(spark):
    rows = [("p", "K1", 1, 5.0, None), ("p", "K1", 2, None, 3.0), ("p", "K1", 3, 0.0, None),
            ("p", None, 4, 1.0, None), ("p", None, 5, None, 2.0), ("q", "K1", 1, 9.0, None)]
    df = spark.createDataFrame(rows, "path string, icao string, line_no long, a double, b double")
    got = sorted(((r.path, r.icao or "", r.a, r.b) for r in
                  ordered.coalesce_by_key(df, ["path", "icao"], ["a", "b"]).collect()))
    # Zero is a value; null keys form one group; files stay apart.
    assert got == [("p", "", 1.0, 2.0), ("p", "K1", 0.0, 3.0), ("q", "K1", 9.0, None)]


def test_global_rank_is_a_total_order(spark):
    rows = [(f"f{i % 3}", i % 2, i) for i in range(50)]
    df = spark.createDataFrame(rows, "f string, o int, n long").repartition(7)
    got = [(r.f, r.o, r.n, r.rank) for r in ordered.global_rank(df, ["f", "o", "n"]).collect()]
    got.sort(key=lambda r: r[3])
    assert [r[3] for r in got] == list(range(1, 51))
    assert [r[:3] for r in got] == sorted(r[:3] for r in got)
