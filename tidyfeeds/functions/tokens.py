"""Splitting report lines into fields.

A field that starts with a double quote runs to the closing quote, a doubled
quote inside it stands for one quote, and the enclosing quotes are removed.
A quote that is never closed takes the rest of the line.  Records never span
lines, trailing empty fields are kept, and the empty line has no fields.

The split is one ``regexp_extract_all`` per line: each match is a separator
followed by one field, run over the line with a separator put in front, so
no match can be empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyfeeds.functions.cache import per_context
from tidyfeeds.functions.paths import source_segment
from tidyfeeds.functions.text import UNIT_SEPARATOR, as_col

_JAVA_ESCAPES = {"\x1f": r"\x1f", "\t": r"\t", "\n": r"\n", "\r": r"\r"}
_REGEX_SPECIALS = set("\\^$.|?*+()[]{}-")


def _java_char(sep: str) -> str:
    ch = sep[:1]
    if ch in _JAVA_ESCAPES:
        return _JAVA_ESCAPES[ch]
    return "\\" + ch if ch in _REGEX_SPECIALS else ch


def _field_pattern(sep: str) -> str:
    s = _java_char(sep)
    quoted = rf'"(?:[^"]++|"")*+(?:"[^{s}]*+|$)'
    plain = rf"[^{s}]*+"
    return rf"{s}({quoted}|{plain})"


def _unquote(tok: Column) -> Column:
    inner = F.regexp_replace(tok, r'^"((?:[^"]++|"")*+)"?', "$1")
    return F.when(tok.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(tok)


@per_context
def tokenize(text: Column | str, sep: str) -> Column:
    """Split a line on the first character of ``sep``, honouring quotes."""
    t = as_col(text)
    s = sep[:1]
    # Lines without a quote take the plain split (no regex backtracking);
    # only quoted lines pay for the field pattern.
    plain = F.split(t, F.lit(_java_char(s)), -1)
    raw = F.regexp_extract_all(F.concat(F.lit(s), t), F.lit(_field_pattern(s)), 1)
    fields = F.when(t.contains('"'), F.transform(raw, _unquote)).otherwise(plain)
    return F.when(t.isNull(), F.lit(None)).when(t == "", F.array().cast("array<string>")).otherwise(fields)


# Text files of these publishers are comma separated, the SEAPORT folder's
# are tab separated and every other text file uses '^'.  Workbook rows use
# U+001F.  A feed may name its own separator instead.
COMMA_SOURCES = ("BTS", "DB1B")
TAB_SOURCES = ("SEAPORT",)


def line_separator_kind(path: Column | str, sheet: Column | str) -> Column:
    p = as_col(path)
    src = source_segment(p)
    return (
        F.when(as_col(sheet).isNotNull(), F.lit("unit"))
        .when(src.isin(*COMMA_SOURCES), F.lit("comma"))
        .when(src.isin(*TAB_SOURCES), F.lit("tab"))
        .otherwise(F.lit("caret"))
    )


@per_context
def tokenize_by_file(text: Column | str, path: Column | str, sheet: Column | str) -> Column:
    """Tokens with the separator each line's file uses."""
    kind = line_separator_kind(path, sheet)
    return (
        F.when(kind == "unit", tokenize(text, UNIT_SEPARATOR))
        .when(kind == "comma", tokenize(text, ","))
        .when(kind == "tab", tokenize(text, "\t"))
        .otherwise(tokenize(text, "^"))
    )
