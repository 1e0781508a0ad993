"""Operators whose result depends on line order within a file.

All of them are keyed by a file column (``path`` by default) and ordered by
``line_no``.  None of them orders a whole file in one task: each works on
fixed-width ``_block`` ranges of ``line_no`` (see ``sources.landing``) and
stitches blocks together with one small summary row per block.  The
summaries are tiny compared with the lines, so the joins back are broadcast
by adaptive execution when their measured size allows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidyfeeds.functions.text import contains_any, trim_java
from tidyfeeds.session import checkpoint_dir
from tidyfeeds.sources.landing import block_of

BLOCK = "_block"


def _ensure_block(df: DataFrame, order_by: str) -> DataFrame:
    if BLOCK in df.columns:
        return df
    return df.withColumn(BLOCK, block_of(order_by))


def _has_value(df: DataFrame, c: str) -> Column:
    """Null is missing; for strings '' is missing too.  Whitespace is a value."""
    col = F.col(c)
    if isinstance(df.schema[c].dataType, StringType):
        return col.isNotNull() & (col != "")
    return col.isNotNull()


def fill_down(df: DataFrame, columns: Sequence[str], partition_by: Sequence[str] = ("path",),
              order_by: str = "line_no") -> DataFrame:
    """Replace missing values (null, or '' for strings) by the previous filled value.

    Lines before the first value of a file keep the file's first line's own
    value (null or '').  Values never carry from one file to the next.
    """
    keys = list(partition_by)
    df = _ensure_block(df, order_by)
    cols = list(columns)
    tmp = {c: f"_fd_{i}" for i, c in enumerate(cols)}

    # 1. Within each block: the last value seen so far.
    w_block = (Window.partitionBy(*keys, BLOCK).orderBy(order_by)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = df.withColumns({
        tmp[c]: F.last(F.when(_has_value(df, c), F.col(c)), ignorenulls=True).over(w_block)
        for c in cols
    })

    # 2. One summary row per block: its last value and its first line.
    aggs = []
    for c in cols:
        aggs.append(F.max(F.when(_has_value(df, c), F.struct(F.col(order_by).alias("o"), F.col(c).alias("v"))))
                    .alias(f"{tmp[c]}_last"))
        aggs.append(F.min(F.struct(F.col(order_by).alias("o"), F.col(c).alias("v"))).alias(f"{tmp[c]}_first"))
    summary = df.groupBy(*keys, BLOCK).agg(*aggs)

    # 3. Carry values across the blocks of a file (a window over summaries).
    w_prev = (Window.partitionBy(*keys).orderBy(BLOCK)
              .rowsBetween(Window.unboundedPreceding, -1))
    w_file = Window.partitionBy(*keys)
    carry = summary.select(
        *keys, BLOCK,
        *[F.last(F.col(f"{tmp[c]}_last.v"), ignorenulls=True).over(w_prev).alias(f"{tmp[c]}_carry")
          for c in cols],
        *[F.min(F.col(f"{tmp[c]}_first")).over(w_file)["v"].alias(f"{tmp[c]}_head") for c in cols],
    )

    # 4. Join the carried values back and fill.
    joined = running.join(carry, [*keys, BLOCK], "left")
    filled = joined.withColumns({
        c: F.coalesce(F.col(tmp[c]), F.col(f"{tmp[c]}_carry"), F.col(f"{tmp[c]}_head"))
        for c in cols
    })
    drop = [tmp[c] for c in cols] + [f"{tmp[c]}_carry" for c in cols] + [f"{tmp[c]}_head" for c in cols]
    return filled.drop(*drop)


def number_lines(df: DataFrame, partition_by: Sequence[str] = ("path",), order_by: str = "line_no",
                 output: str = "seq") -> DataFrame:
    """Dense 1-based position of each line in its file, gaps in ``line_no`` ignored."""
    keys = list(partition_by)
    df = _ensure_block(df, order_by)
    counts = df.groupBy(*keys, BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    w_prev = (Window.partitionBy(*keys).orderBy(BLOCK)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*keys, BLOCK, F.coalesce(F.sum("_n").over(w_prev), F.lit(0)).alias("_offset"))
    w_block = Window.partitionBy(*keys, BLOCK).orderBy(order_by)
    numbered = df.withColumn("_pos", F.row_number().over(w_block))
    return (numbered.join(offsets, [*keys, BLOCK], "left")
            .withColumn(output, (F.col("_offset") + F.col("_pos")).cast("long"))
            .drop("_offset", "_pos"))


def head_per_file(df: DataFrame, n: int = 10, partition_by: Sequence[str] = ("path",),
                  order_by: str = "line_no") -> DataFrame:
    """The first ``n`` lines of each file (all of them when it has fewer)."""
    return number_lines(df, partition_by, order_by, "_seq").filter(F.col("_seq") <= n).drop("_seq")


def stop_at_marker(df: DataFrame, markers: Iterable[str], text_col: str = "text",
                   partition_by: Sequence[str] = ("path",), order_by: str = "line_no") -> DataFrame:
    """Drop the first line containing a marker and every line after it.

    Each block's first marker is carried to the later blocks of its file, so
    no file is ever ordered or gathered as a whole.
    """
    markers = [m for m in markers if m]
    if not markers:
        return df
    keys = list(partition_by)
    df = _ensure_block(df, order_by)
    first = F.min(F.when(contains_any(text_col, markers), F.col(order_by)))
    w_so_far = (Window.partitionBy(*keys).orderBy(BLOCK)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stops = (df.groupBy(*keys, BLOCK).agg(first.alias("_stop"))
             .withColumn("_stop", F.min("_stop").over(w_so_far)))
    return (df.join(stops, [*keys, BLOCK], "left")
            .filter(F.col("_stop").isNull() | (F.col(order_by) < F.col("_stop")))
            .drop("_stop"))


def coalesce_by_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                    order_by: str = "line_no") -> DataFrame:
    """One row per key; each column takes its last non-missing value in order.

    Zero is a value.  A null key is a group of its own.  The aggregate is a
    ``max`` of ``(order, value)`` structs, so it combines partially on the map
    side and a hot key does not gather its rows in one task.
    """
    aggs = [
        F.max(F.when(_has_value(df, c), F.struct(F.col(order_by).alias("o"), F.col(c).alias("v"))))["v"].alias(c)
        for c in columns
    ]
    return df.groupBy(*keys).agg(*aggs)


# Section headings of outlined airport sheets.  Words match in upper or
# title case; the first rule that matches wins and anything else inherits.
REGULAR_RULES = (
    ("not-regular", ("TRANSPORTE NÃO REGULAR", "Transporte Não Regular")),
    ("regular", ("TRANSPORTE REGULAR", "Transporte Regular")),
)
DOMESTIC_RULES = (
    ("dom", ("DOMÉSTICO", "Doméstico")),
    ("int", ("INTERNACIONAL", "Internacional")),
    ("skip", ("TRANSPORTE", "Transporte", "Cabotagem", "Aeroporto")),
)
DOMESTIC_SKIP_EQUALS = ("NACIONAL", "Nacional", "REGIONAL", "Regional")
AIRPORT_HEADING_WORD = "Aeroporto"


def classify_sections(label: Column) -> dict[str, Column]:
    """Per-line section classes of an outline label (null means "inherit")."""
    regular = F.lit(None).cast("string")
    for value, words in reversed(REGULAR_RULES):
        regular = F.when(contains_any(label, words), F.lit(value)).otherwise(regular)
    trimmed = trim_java(label)
    domestic = F.when(trimmed.isin(*DOMESTIC_SKIP_EQUALS), F.lit("skip")).otherwise(F.lit(None).cast("string"))
    for value, words in reversed(DOMESTIC_RULES):
        domestic = F.when(contains_any(label, words), F.lit(value)).otherwise(domestic)
    is_airport = F.coalesce(label.contains(AIRPORT_HEADING_WORD), F.lit(False))
    return {
        "regular": regular,
        "domestic": domestic,
        "icao": F.when(is_airport, trim_java(label).substr(1, 4)),
        "airport_name": F.when(is_airport, trim_java(label.substr(8, 1 << 30))),
    }


def flatten_sections(df: DataFrame, label_col: str, partition_by: Sequence[str] = ("path",),
                     order_by: str = "line_no", keep_all: bool = False) -> DataFrame:
    """Classify outline headings, carry them down, keep regular dom/int rows.

    Adds ``regular``, ``domestic``, ``icao`` and ``airport_name``.  With
    ``keep_all`` every line is returned with its carried classes.
    """
    classes = classify_sections(F.col(label_col))
    out = fill_down(df.withColumns(classes), list(classes), partition_by, order_by)
    if keep_all:
        return out
    return out.filter(F.col("domestic").isin("dom", "int") & (F.col("regular") == "regular"))


def global_rank(df: DataFrame, order_cols: Sequence[str], output: str = "rank") -> DataFrame:
    """1-based position of every row in a total order, computed in parallel.

    The rows are range-partitioned and sorted, then checkpointed so that the
    partitioning is fixed; the position is the row's index inside its
    partition plus the row counts of all earlier partitions (one small row
    per partition).
    """
    checkpoint_dir(df.sparkSession)
    mask = (1 << 33) - 1
    ordered = (df.orderBy(*order_cols)
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), 33)
    # One row per partition of ``ordered``: bounded by the partition count,
    # so ordering it in one task and broadcasting it is safe.
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (ordered.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(output, F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(mask)) + 1)
            .drop("_part", "_offset", "_mid"))
