"""Operators on raw report lines: dropping noise and splitting into fields."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyfeeds.functions.text import contains_any, is_blank
from tidyfeeds.functions.tokens import tokenize, tokenize_by_file


def drop_lines_containing(df: DataFrame, words: Iterable[str], text_col: str = "text") -> DataFrame:
    """Drop lines whose raw text contains any word (literal, case-sensitive)."""
    words = [w for w in words if w]
    if not words:
        return df
    return df.filter(~contains_any(text_col, words))


def keep_lines_containing(df: DataFrame, words: Iterable[str], text_col: str = "text") -> DataFrame:
    """Keep only lines whose raw text contains one of the words."""
    return df.filter(contains_any(text_col, words))


def drop_blank_lines(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop empty and whitespace-only lines (workbook rows of empty cells too)."""
    return df.filter(~F.coalesce(is_blank(text_col), F.lit(True)))


def tokenize_lines(df: DataFrame, separator: str | None = None, text_col: str = "text",
                   output: str = "tokens") -> DataFrame:
    """Add the line's fields as an array.

    With no ``separator`` each line uses its file's: U+001F for workbook rows,
    ',' for the comma-separated extracts, tab for sales reports, '^' otherwise.
    """
    if separator is None:
        tokens = tokenize_by_file(text_col, "path", "sheet")
    else:
        tokens = F.when(F.col("sheet").isNotNull(), tokenize(text_col, "\x1f")).otherwise(
            tokenize(text_col, separator)) if "sheet" in df.columns else tokenize(text_col, separator)
    return df.withColumn(output, tokens)
