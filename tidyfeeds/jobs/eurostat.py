"""European airport-pair extracts: one column for each month, named by the file's own first line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeeds.functions.dates import month_bounds
from tidyfeeds.functions.text import trim_java
from tidyfeeds.jobs.files import decode_gzip
from tidyfeeds.schema import conform_facts
from tidyfeeds.session import scratch_path
from tidyfeeds.sources.landing import block_of

MONTH = r"^([0-9]{4})M([0-9]{2})$"
MISSING = ("", ":")
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def month_cells(lines: DataFrame) -> DataFrame:
    """One row per line and month column of extracts (``path``, ``line_no``, ``text``) that is filled.

    ``cell`` is the trimmed text.  Each file's first line says which month a
    column holds, so a column may mean another month in the next file.
    Columns without a month give no row.
    """
    fields = F.transform(F.split("text", "\t", -1), trim_java)
    rows = lines.select("path", "line_no", fields.alias("fields"), block_of("line_no").alias("_block"))
    months = rows.where("line_no = 1").select("path", F.col("fields").alias("months"))
    # Months are joined to blocks of lines first, so that the lines of a large
    # file don't meet in one task.
    blocks = rows.select("path", "_block").distinct().join(months, "path")
    cells = rows.where("line_no > 1").join(blocks, ["path", "_block"])
    # A short line has fewer cells than the file has months.
    pairs = F.slice(F.arrays_zip("months", "fields"), 2, 1 << 30)
    cells = cells.select("path", "line_no", F.get("fields", 0).alias("label"), F.inline(pairs)).withColumnRenamed("fields", "cell")
    return cells.where(F.col("months").rlike(MONTH) & ~F.col("cell").isin(*MISSING))


def pair_facts(cells: DataFrame) -> DataFrame:
    """Airport-pair facts of the cells that hold a plain number, with their ``unit`` and ``measure``."""
    label, pair = F.split("label", ",", -1), F.split(F.get(F.split("label", ",", -1), 2), "_", -1)
    start, end = month_bounds(*[F.regexp_extract("months", MONTH, i).try_cast("int") for i in (1, 2)])
    unit = trim_java(F.get(label, 0))
    names = ("origin_country_iata", "origin_airport_icao", "destination_country_iata", "destination_airport_icao")
    facts = cells.where(F.col("cell").rlike(PLAIN_NUMBER)).withColumns({
        "fullname": F.col("path"), "paxtype": F.lit("airportpair"), "paxsource": F.lit("Eurostat"),
        "metric": F.when(unit == "PAS", "pax"), "unit": unit, "measure": trim_java(F.get(label, 1)),
        "valid_from": start, "valid_to": end, "tottot": F.col("cell").try_cast("double"),
        **{name: F.nullif(F.get(pair, i), F.lit("")) for i, name in enumerate(names)},
    })
    return conform_facts(facts.where("valid_from IS NOT NULL"), trailing=("unit", "measure", "line_no"))


def bad_cells(cells: DataFrame) -> DataFrame:
    """Cells that are neither a number nor a sign for a missing one."""
    return cells.where(~F.col("cell").rlike(PLAIN_NUMBER)).select("path", "line_no", F.col("months").alias("month"), F.col("cell").alias("raw"))


def feed_eurostat_pairs(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Convert the compressed airport-pair extracts to monthly airport-pair facts.

    Extracts overlap, and all their rows stay.  Files that can't be
    decompressed are listed in ``_undecodable`` under ``output``, and cells
    that are no numbers in ``_bad_cells``.
    """
    output = (output or scratch_path(spark, "eurostat")).rstrip("/")
    decoded = decode_gzip(spark, root)
    decoded.write.mode("overwrite").parquet(f"{output}/_lines")
    lines = spark.read.schema(decoded.schema).parquet(f"{output}/_lines")
    lines.where("error IS NOT NULL").select("path", "error").write.mode("overwrite").parquet(f"{output}/_undecodable")
    cells = month_cells(lines.where("error IS NULL"))
    bad_cells(cells).write.mode("overwrite").parquet(f"{output}/_bad_cells")
    return pair_facts(cells)
