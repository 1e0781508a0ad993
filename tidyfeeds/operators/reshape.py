"""Projections and reshaping of tokenized lines.

Fields are addressed by 0-based position in the ``tokens`` array.  A field
past the end of a short row is absent (null); an empty field is ''.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tidyfeeds.functions.cache import per_context
from tidyfeeds.functions.text import as_col, split_parts, trim_java


def field(i: int, tokens: str = "tokens") -> Column:
    """Field ``i`` of the line, null when the row is too short."""
    return F.get(F.col(tokens), i)


def has_field(i: int, tokens: str = "tokens") -> Column:
    return F.size(F.col(tokens)) > i


def pick_fields(df: DataFrame, positions: Mapping[str, int], tokens: str = "tokens") -> DataFrame:
    """Name fields by position; the other fields are not carried."""
    return df.withColumns({name: field(i, tokens) for name, i in positions.items()})


def split_field(c: Column | str, names: Sequence[str], pattern: str) -> dict[str, Column]:
    """Regex-split one value into named parts (missing parts null)."""
    parts = split_parts(c, pattern, len(names))
    return dict(zip(names, parts))


def copy_field(c: Column | str, names: Sequence[str]) -> dict[str, Column]:
    """The same value under several names."""
    col = as_col(c)
    return {n: col for n in names}


def split_name_code(c: Column | str) -> tuple[Column, Column]:
    """From 'Name (CODE)': (name without parentheses, code after the last '(').

    With no '(' the code is the whole field.  Results are trimmed and empty
    results are null.
    """
    col = as_col(c)
    code = trim_java(F.replace(F.substring_index(col, "(", -1), F.lit(")"), F.lit("")))
    name = trim_java(F.translate(col, "()", ""))
    return F.nullif(name, F.lit("")), F.nullif(code, F.lit(""))


def add_defaults(defaults: Mapping[str, tuple[int | None, object]], tokens: str = "tokens") -> dict[str, Column]:
    """Declared columns: the field when the row has it (even ''), else a default.

    ``defaults`` maps a name to ``(position or None, default value)``.
    """
    out = {}
    for name, (pos, default) in defaults.items():
        dflt = F.lit(default)
        out[name] = dflt if pos is None else F.when(has_field(pos, tokens), field(pos, tokens)).otherwise(dflt)
    return out


def concat_columns(columns: Sequence[Column | str], sep: str) -> Column:
    """Join values with ``sep``; null counts as '' so positions are kept."""
    return F.array_join(F.array(*[as_col(c).cast("string") for c in columns]), sep, "")


def transform_columns(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rewrite several columns at once; every rule sees the values from before."""
    return df.withColumns(dict(rules))


def mask_by_context(df: DataFrame, rules: Mapping[str, tuple[Column, Column | str]]) -> DataFrame:
    """Keep a value only when its condition holds: ``{name: (condition, value)}``."""
    return df.withColumns({name: F.when(cond, as_col(val)) for name, (cond, val) in rules.items()})


def project_output(df: DataFrame, outputs: Sequence[tuple[str, object]]) -> DataFrame:
    """Ordered projection.

    Each output is ``(name, spec)`` where spec is ``("const", value)``,
    ``("source", column_name)`` or ``None`` (source = the name).  A non-null
    constant wins; a source that is not a column gives null.
    """
    cols = []
    for name, spec in outputs:
        kind, value = spec if spec is not None else ("source", name)
        if kind == "const" and value is not None:
            cols.append(F.lit(value).alias(name))
        elif kind == "source" and value in df.columns:
            cols.append(F.col(value).alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return df.select(*cols)


def unpivot_columns(df: DataFrame, columns: Sequence[tuple[str, int]], name_col: str = "month",
                    value_col: str = "value", pos_col: str = "pos", tokens: str = "tokens") -> DataFrame:
    """Wide fields to rows, in listed order.

    ``columns`` is a list of ``(label, position)``.  A field the row lacks
    gives no row; an empty field gives one.  ``pos`` is 1-based.
    """
    present = _present_entries(tuple((str(label), int(pos)) for label, pos in columns), tokens)
    return (df.select("*", F.explode(present).alias("_u"))
            .withColumns({pos_col: F.col("_u.p"), name_col: F.col("_u.n"), value_col: F.col("_u.v")})
            .drop("_u"))


@per_context
def _present_entries(columns: tuple, tokens: str) -> Column:
    """(position, label, value) of the listed fields a row has, in order."""
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("p"), F.lit(label).alias("n"), field(pos, tokens).alias("v"),
                 has_field(pos, tokens).alias("present"))
        for i, (label, pos) in enumerate(columns)
    ])
    return F.filter(entries, lambda e: e["present"])


def fan_out(df: DataFrame, outputs: Sequence[Mapping[str, Column]],
            types: Mapping[str, DataType] | None = None) -> DataFrame:
    """Several projections of every row in one pass (one scan, no union).

    Each output maps column names to values; a name missing from one output
    is null there.  An output may carry ``_keep``: rows where it is false
    are dropped while their siblings stay.
    """
    types = dict(types or {})
    names: list[str] = []
    for out in outputs:
        for n in out:
            if n not in names:
                names.append(n)

    def typed(n: str, c: Column | None) -> Column:
        t = types.get(n)
        if c is None:
            return F.lit(None).cast(t or StringType())
        return c.cast(t) if t is not None else c

    structs = [F.struct(*[typed(n, out.get(n)).alias(n) for n in names]) for out in outputs]
    kept = [c for c in df.columns if c not in names]
    exploded = df.select(*kept, F.inline(F.array(*structs)))
    if "_keep" in names:
        exploded = exploded.filter(F.coalesce(F.col("_keep"), F.lit(False))).drop("_keep")
    return exploded


def route_by_category(category: Column, departures: Column, arrivals: Column, total: Column,
                      routes: Mapping[str, str] | None = None) -> dict[str, Column]:
    """Send departures, arrivals and total to the columns of a category.

    ``routes`` maps a lower-cased category to a column suffix; by default
    'domestic' goes to ``*dom`` and 'international' to ``*int``.
    """
    routes = routes or {"domestic": "dom", "international": "int"}
    cat = F.lower(trim_java(category))
    out: dict[str, Column] = {}
    for key, suffix in routes.items():
        hit = cat == F.lit(key)
        out[f"dep{suffix}"] = F.when(hit, departures)
        out[f"arr{suffix}"] = F.when(hit, arrivals)
        out[f"tot{suffix}"] = F.when(hit, total)
    return out


def directed_legs(forward: Mapping[str, Column], swapped: Mapping[str, Column],
                  value_key: str = "value") -> list[dict[str, Column]]:
    """Two outputs of a two-way route: as listed and with endpoints swapped.

    Each output keeps only legs whose value is not null.
    """
    legs = []
    for leg in (forward, swapped):
        leg = dict(leg)
        leg["_keep"] = leg[value_key].isNotNull()
        legs.append(leg)
    return legs
