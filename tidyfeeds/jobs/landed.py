"""From raw landed files to facts: texts, workbooks and archives, as the feed manifest says."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeeds.functions.paths import ALL_LAYOUTS, marked_path, normalized_file_name, source_segment
from tidyfeeds.jobs.ingest import convert_entries, run_concurrently, write_own_tables
from tidyfeeds.schema import FACT_COLUMNS, FACT_SCHEMA
from tidyfeeds.session import scratch_path
from tidyfeeds.sources.contents import list_contents, read_contents
from tidyfeeds.sources.landing import block_of, feed_manifest, landed_files, with_path_fields

def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def entries_of_contents(contents: DataFrame, manifest: DataFrame, month_patterns: DataFrame | None = None) -> DataFrame:
    """Each text and workbook with every manifest entry that takes it, and the sheet that the entry reads.

    An entry takes files by publisher folder and file stem; texts only if it
    has no sheet pattern.  Of a workbook it reads the first sheet whose name
    contains a match of the pattern (Java syntax), or the first one without a
    pattern.  ``sheet_no`` is null for a workbook without a matching sheet.

    ``month_patterns`` (``entry_no``, ``month``, ``sheet_pattern``) replace an
    entry's pattern for files whose validity period begins in that month.
    """
    entries = manifest.select("entry_no", "source_code", "file_stem", "spec", "target", "sheet_pattern")
    takes = (source_segment("name") == F.col("source_code")) & normalized_file_name("name").startswith(F.col("file_stem"))
    both = contents.where("error IS NULL").join(entries, takes)
    if month_patterns is not None:
        starts = with_path_fields(contents.select(F.col("name").alias("path")).distinct(), ALL_LAYOUTS)
        starts = starts.select(F.col("path").alias("name"), F.trunc("valid_from", "month").alias("month"))
        own = month_patterns.select("entry_no", F.trunc("month", "month").alias("month"), F.col("sheet_pattern").alias("_own"))
        both = both.join(starts, "name", "left").join(own, ["entry_no", "month"], "left")
        both = both.withColumn("sheet_pattern", F.coalesce("_own", "sheet_pattern")).drop("month", "_own")
    both = both.where("sheets IS NOT NULL OR sheet_pattern IS NULL")

    fits: Column = F.expr("transform(sheets, s -> sheet_pattern IS NULL OR regexp_like(s, sheet_pattern))")
    first = F.array_position(fits, True).cast("int") - 1
    return both.withColumn("sheet_no", F.when(first >= 0, first)).withColumn("sheet", F.get("sheets", "sheet_no"))


def tag_lines(lines: DataFrame, taken: DataFrame) -> DataFrame:
    """``lines`` with provenance and the entries that take them, as conversions read them.

    Both are found for blocks of lines, so that a large file's lines meet them
    in many tasks.  Damaged files are left out.
    """
    damaged = lines.where("error IS NOT NULL").select("path").distinct()
    entries = taken.select(F.col("read_as").alias("path"), "entry_no", "spec", "target")
    blocks = lines.where("error IS NULL").select("path", block_of("line_no").alias("_block")).distinct()
    blocks = with_path_fields(blocks.join(damaged, "path", "left_anti").join(entries, "path"))
    return lines.drop("error").withColumn("_block", block_of("line_no")).join(blocks, ["path", "_block"])


def ingest_landed_files(spark: SparkSession, root: str, output: str | None = None, month_patterns: DataFrame | None = None) -> DataFrame:
    """Convert the raw files of the landing zone straight to facts.

    Reads texts, workbooks and the members of archives, each as a file of its
    own.  Under ``output`` go the facts, one table for each target
    (``facts/target=<name>``), tables of conversions with columns of their
    own, and three lists: ``_undecodable`` files with the error,
    ``_unmatched_sheets`` (workbooks without the sheet that an entry wants,
    with their sheets) and ``_missing_inputs`` (entries that take no file).
    Returns all fact rows with ``entry_no`` and ``target``.

    ``month_patterns`` are sheet patterns for single validity months, see
    ``entries_of_contents``.
    """
    output = (output or scratch_path(spark, "landed")).rstrip("/")
    manifest, files = feed_manifest(spark, root), landed_files(spark, root)
    contents = _written(list_contents(files), f"{output}/_contents")
    mark = F.concat_ws(".", F.hex(F.xxhash64("path")), "member", "sheet_no")
    entries = _written(entries_of_contents(contents, manifest, month_patterns).withColumn("read_as", marked_path(mark, "name")), f"{output}/_entries")
    taken = entries.where("sheets IS NULL OR sheet_no IS NOT NULL")
    wanted = taken.select("path", "member", "sheet_no", "sheet", "read_as").distinct()
    lines = _written(read_contents(files, wanted), f"{output}/_lines")

    tagged = tag_lines(lines, taken)
    tagged.write.mode("overwrite").partitionBy("spec").parquet(f"{output}/_entry_lines")
    staged = spark.read.schema(tagged.schema).parquet(f"{output}/_entry_lines")
    facts = spark.createDataFrame([], "entry_no int, target string").select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA], F.lit(None).cast("long").alias("line_no"))
    for rows in convert_entries(staged, manifest).values():
        facts = facts.unionByName(rows)

    late = lines.where("error IS NOT NULL").join(wanted.select("read_as", F.col("path").alias("file"), "member"), F.col("path") == F.col("read_as"))
    undecodable = contents.where("error IS NOT NULL").select("path", "member", "error").union(late.select("file", "member", "error")).distinct()
    unmatched = entries.where("sheets IS NOT NULL AND sheet_no IS NULL").select("entry_no", "path", "member", "sheet_pattern", "sheets")
    missing = manifest.join(taken.select("entry_no").distinct(), "entry_no", "left_anti")
    run_concurrently([
        lambda: facts.write.mode("overwrite").partitionBy("target").parquet(f"{output}/facts"),
        lambda: write_own_tables(staged, manifest, output),
        lambda: undecodable.write.mode("overwrite").parquet(f"{output}/_undecodable"),
        lambda: unmatched.write.mode("overwrite").parquet(f"{output}/_unmatched_sheets"),
        lambda: missing.write.mode("overwrite").parquet(f"{output}/_missing_inputs"),
    ])
    return spark.read.schema(facts.schema).parquet(f"{output}/facts").select("entry_no", "target", *FACT_COLUMNS, "line_no")
