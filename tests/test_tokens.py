"""Splitting lines into fields, quotes honoured."""

from __future__ import annotations

import pytest

from tidyfeeds.functions.tokens import tokenize

CASES = [
    ("a,b,c", ",", ["a", "b", "c"]),
    ("a,,", ",", ["a", "", ""]),                      # trailing empty fields are kept
    ("", ",", []),                                     # the empty line has no fields
    (",", ",", ["", ""]),
    ('"x, y",z', ",", ["x, y", "z"]),                  # a quoted field keeps its separator
    ('"say ""hi""",b', ",", ['say "hi"', "b"]),        # doubled quotes stand for one
    ('a,"unclosed, rest', ",", ["a", "unclosed, rest"]),  # an unclosed quote takes the rest
    ("a^b^^", "^", ["a", "b", "", ""]),
    ("a\tb", "\t", ["a", "b"]),
    ("a\x1fb\x1f", "\x1f", ["a", "b", ""]),
    ("a;b,c", ",;", ["a;b", "c"]),                     # only the first separator character counts
    ("São Paulo^İstanbul", "^", ["São Paulo", "İstanbul"]),
]


@pytest.mark.parametrize("text,sep,want", CASES)
def test_tokenize(spark, text, sep, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(tokenize("t", sep).alias("x")).first().x == want


def test_tokenize_null_is_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(tokenize("t", ",").alias("x")).first().x is None
