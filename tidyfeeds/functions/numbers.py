"""Column expressions that read the numbers printed in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyfeeds.functions.text import as_col, trim_java

# A plain decimal number: optional sign, digits with an optional fraction,
# and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _strip(c: Column | str, separators: str | tuple[str, ...] | None) -> Column:
    col = as_col(c)
    if separators:
        if isinstance(separators, str):
            separators = (separators,)
        for sep in separators:
            col = F.replace(col, F.lit(sep), F.lit(""))
    return trim_java(col)


def parse_decimal(c: Column | str, thousands: str | tuple[str, ...] | None = None) -> Column:
    """Text to double after removing thousands separators; bad text gives null."""
    s = _strip(c, thousands)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_count(c: Column | str, thousands: str | tuple[str, ...] | None = None) -> Column:
    """A count as a long: read as a decimal number, then truncated toward zero.

    '-12.9' gives -12 and '1.5E3' gives 1500; '', 'n/a' and '*****' give null.
    """
    return parse_decimal(c, thousands).try_cast("long")


def parse_count_double(c: Column | str, thousands: str | tuple[str, ...] | None = None) -> Column:
    """``parse_count`` returned as a double, the type of fact measures."""
    return parse_count(c, thousands).cast("double")


def parse_grouped_count(c: Column | str) -> Column:
    """Remove every '.' and ',' and read a strict non-negative integer."""
    s = _strip(c, (".", ","))
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("long"))


def parse_amount(c: Column | str, thousands: str = ",", currency: str = "$") -> Column:
    """Money or ratios: remove the currency sign and thousands separator."""
    return parse_decimal(c, (currency, thousands))
