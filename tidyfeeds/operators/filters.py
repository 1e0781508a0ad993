"""Row filters and predicates.

A drop rule removes a row only when it is exactly true; a null result keeps
the row (``~coalesce(rule, false)``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyfeeds.functions.dates import normalize_date
from tidyfeeds.functions.numbers import parse_count
from tidyfeeds.functions.text import as_col, contains_any, trim_java


def drop_where(df: DataFrame, rule: Column) -> DataFrame:
    return df.filter(~F.coalesce(rule, F.lit(False)))


def label_matches(label: Column | str, contains: Iterable[str] = (), equals: Iterable[str] = ()) -> Column:
    """True when a label contains one word or equals another (case-sensitive)."""
    col = as_col(label)
    equals = list(equals)
    rule = contains_any(col, contains)
    if equals:
        rule = rule | col.isin(*equals)
    return rule


def drop_rows_by_label(df: DataFrame, label: Column | str, contains: Iterable[str] = (),
                       equals: Iterable[str] = ()) -> DataFrame:
    return drop_where(df, label_matches(label, contains, equals))


MISSING_MODES = ("nil", "empty", "zero")


def is_missing(c: Column | str, mode: str, thousands: str | None = None) -> Column:
    """Mode 'nil': null; 'empty': null or ''; 'zero': null or parses to 0."""
    col = as_col(c)
    if mode == "nil":
        return col.isNull()
    if mode == "empty":
        return col.isNull() | (col == "")
    if mode == "zero":
        return col.isNull() | F.coalesce(parse_count(col, thousands) == 0, F.lit(False))
    raise ValueError(f"unknown missing mode {mode!r}; use one of {MISSING_MODES}")


def drop_rows_missing(df: DataFrame, c: Column | str, mode: str, thousands: str | None = None) -> DataFrame:
    return df.filter(~is_missing(c, mode, thousands))


def code_length_kind(c: Column | str, length: int = 3) -> Column:
    """'code' for values of exactly ``length`` characters, 'name' for other
    non-empty values, null for empty or absent values (after trimming)."""
    t = trim_java(c)
    n = F.char_length(t)
    return F.when(t.isNull() | (n == 0), F.lit(None).cast("string")).when(n == length, F.lit("code")).otherwise(F.lit("name"))


def valid_through(date_from_text: Column | str, date_to_text: Column | str,
                  period_start: Column, period_end: Column) -> Column:
    """Valid through the whole period: (empty from or from < start) and
    (empty to or to > end).  A non-empty bound that does not parse fails."""
    f_txt, t_txt = trim_java(date_from_text), trim_java(date_to_text)
    f_empty = f_txt.isNull() | (f_txt == "")
    t_empty = t_txt.isNull() | (t_txt == "")
    f_ok = f_empty | F.coalesce(normalize_date(f_txt) < period_start, F.lit(False))
    t_ok = t_empty | F.coalesce(normalize_date(t_txt) > period_end, F.lit(False))
    return f_ok & t_ok


# Feature codes of airports in the places dimension.
AIRPORT_FCODES = ("AIRP", "AIRB", "AIRS", "AIRF")


def is_airport(fclass: Column | str, fcode: Column | str, location_type: Column | str) -> Column:
    return F.coalesce(
        as_col(fcode).isin(*AIRPORT_FCODES)
        | ((as_col(fclass) == "P") & (as_col(location_type) == "CA")),
        F.lit(False),
    )


def is_city(location_type: Column | str) -> Column:
    return F.coalesce(as_col(location_type) == "C", F.lit(False))
