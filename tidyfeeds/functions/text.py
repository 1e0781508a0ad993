"""Column expressions that clean report text.

Every helper takes and returns a ``Column`` built from Spark's own functions,
so the work stays in the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java whitespace: space, tab, line breaks and the separators U+001C..U+001F.
# A no-break space is not whitespace.
JAVA_SPACE = r"\p{javaWhitespace}"
JAVA_SPACES = "".join(map(chr, (32, *range(9, 14), *range(28, 32), 0x1680, *range(0x2000, 0x2007), *range(0x2008, 0x200B), 0x2028, 0x2029, 0x205F, 0x3000)))
UNIT_SEPARATOR = "\x1f"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_java(c: Column | str) -> Column:
    """Remove leading and trailing Java whitespace; null stays null."""
    return F.btrim(as_col(c), F.lit(JAVA_SPACES))


def trim_nullable(c: Column | str) -> Column:
    """Trim after turning '' into null, so '  ' gives '' but '' gives null."""
    return trim_java(F.nullif(as_col(c), F.lit("")))


def empty_to_null(c: Column | str) -> Column:
    return F.nullif(as_col(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """Empty, or only Java whitespace (U+001F included)."""
    return as_col(c).rlike(rf"^{JAVA_SPACE}*$")


def contains_any(c: Column | str, words: Iterable[str]) -> Column:
    """Literal, case-sensitive substring match of any non-empty word.

    An empty word never matches; with no words the result is false.
    """
    words = [w for w in words if w]
    col = as_col(c)
    result = F.lit(False)
    for w in words:
        result = result | col.contains(w)
    return result


def remove_literals(c: Column | str, literals: Iterable[str]) -> Column:
    col = as_col(c)
    for lit in literals:
        col = F.replace(col, F.lit(lit), F.lit(""))
    return col


def strip_markers(c: Column | str) -> Column:
    """Remove tabs and '(*)' footnote marks, trim, and turn '' into null."""
    return empty_to_null(trim_java(remove_literals(c, ["\t", "(*)"])))


def strip_revision_marks(c: Column | str) -> Column:
    """Trim first, then remove the '(R)' and '(P)' revision marks."""
    return remove_literals(trim_java(c), ["(R)", "(P)"])


def remove_quotes(c: Column | str) -> Column:
    return F.replace(as_col(c), F.lit('"'), F.lit(""))


# Placeholder values that publishers print for "no figure".
MISSING_PLACEHOLDERS = ("..", "-", "*****", "0")


def null_sentinels(c: Column | str) -> Column:
    """Placeholders ('..', '-', '*****', '0', blank) become null; 'Nul' becomes ''.

    Other values are returned trimmed.  'Nul' turns into '' so that a later
    fill-down treats it as "inherit".
    """
    t = trim_java(c)
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t == "", F.lit(None).cast("string"))
        .when(t.isin(*MISSING_PLACEHOLDERS), F.lit(None).cast("string"))
        .when(t == "Nul", F.lit(""))
        .otherwise(t)
    )


def first_part(c: Column | str, sep: str = ",") -> Column:
    """The text before the first ``sep`` (all of it when there is none)."""
    return F.substring_index(as_col(c), sep, 1)


def split_once(c: Column | str, sep: str) -> tuple[Column, Column]:
    """Split at the first literal ``sep``: (before, after-or-null)."""
    col = as_col(c)
    pos = F.instr(col, sep)
    before = F.when(pos > 0, col.substr(F.lit(1), pos - 1)).otherwise(col)
    after = F.when(pos > 0, col.substr(pos + len(sep), F.lit(1 << 30)))
    return before, after


def split_parts(c: Column | str, pattern: str, n: int) -> list[Column]:
    """Regex-split into ``n`` parts: trailing empty parts are removed first,
    parts beyond ``n`` are dropped and missing parts are null."""
    col = as_col(c)
    parts = F.split(col, pattern, -1)
    # Drop trailing empty parts the way Java's String.split does.
    first_filled_from_end = F.array_position(
        F.reverse(F.transform(parts, lambda x: x != "")), True
    )
    trailing_empty = F.when(first_filled_from_end == 0, F.size(parts)).otherwise(
        first_filled_from_end - 1
    )
    kept = F.slice(parts, 1, F.size(parts) - trailing_empty)
    return [F.get(kept, i) for i in range(n)]
