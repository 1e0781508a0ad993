"""Validity periods and date text.

A period is a pair of inclusive dates: the first and last day of a month,
a quarter or a year.  Invalid parts (month 13, quarter 5) give null dates
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyfeeds.functions.numbers import parse_count
from tidyfeeds.functions.text import as_col, trim_java

# English month abbreviations, January first.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def _valid_year(y: Column) -> Column:
    return y.between(1, 9999)


def month_start(year: Column, month: Column) -> Column:
    return F.when(
        _valid_year(year) & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )


def month_bounds(year: Column, month: Column) -> tuple[Column, Column]:
    start = month_start(year, month)
    return start, F.last_day(start)


def month_range_bounds(year: Column, first_month: Column, last_month: Column) -> tuple[Column, Column]:
    start = month_start(year, first_month)
    end = F.last_day(month_start(year, last_month))
    return start, end


def quarter_bounds(year: Column, quarter: Column) -> tuple[Column, Column]:
    ok = quarter.between(1, 4)
    start = F.when(ok, month_start(year, quarter * 3 - 2))
    end = F.when(ok, F.last_day(month_start(year, quarter * 3)))
    return start, end


def year_bounds(year: Column) -> tuple[Column, Column]:
    ok = _valid_year(year)
    return (
        F.when(ok, F.make_date(year, F.lit(1), F.lit(1))),
        F.when(ok, F.make_date(year, F.lit(12), F.lit(31))),
    )


def row_period(year_text: Column | str, month_text: Column | str) -> tuple[Column, Column]:
    """Month bounds from a row's year and month fields (read as counts)."""
    y = parse_count(year_text).try_cast("int")
    m = parse_count(month_text).try_cast("int")
    return month_bounds(y, m)


def month_number(name: Column | str) -> Column:
    """1-12 for an English month abbreviation (any case, trimmed); else null."""
    arr = F.array(*[F.lit(m) for m in MONTHS])
    pos = F.array_position(arr, F.lower(trim_java(name)))
    return F.nullif(pos, F.lit(0)).cast("int")


def month_name_period(name: Column | str, year: Column) -> tuple[Column, Column]:
    return month_bounds(year, month_number(name))


# Date texts accepted by ``normalize_date``: ISO, long and short English
# month names.  Two day-first literals stand for 31 December.
DAY_FIRST_LITERALS = {"1998-31-12": "1998-12-31", "2013-31-12": "2013-12-31"}
DATE_FORMATS = ("yyyy-MM-dd", "MMMM d, yyyy", "MMM d, yyyy")


def normalize_date(c: Column | str) -> Column:
    """Read ISO or 'July 01, 2014' / 'Jul 01, 2014' text as a date; else null."""
    t = trim_java(c)
    fixed = F.lit(None).cast("date")
    for raw, iso in DAY_FIRST_LITERALS.items():
        fixed = F.when(t == raw, F.lit(iso).cast("date")).otherwise(fixed)
    parsed = F.coalesce(*[F.try_to_date(t, fmt) for fmt in DATE_FORMATS])
    return F.when(t.isNull() | (t == ""), F.lit(None).cast("date")).otherwise(
        F.coalesce(fixed, parsed)
    )


def days_between(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier)


def as_col_date(c: Column | str) -> Column:
    return as_col(c).cast("date")
