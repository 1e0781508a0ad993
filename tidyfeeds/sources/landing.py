"""The landing zone tables and the "current lines" of every report.

``report_lines`` holds every physical line of every delivery of every file.
A file can be delivered again under the same path, and some lines are listed
twice.  The current lines of a path are the lines of its latest delivery,
each line once, ordered by ``line_no``.

Scale notes
-----------
* A block is a fixed range of a file's line numbers.  Lines meet the latest
  delivery of their path block by block, so a file that holds a large share of
  all lines is spread over many tasks, and one plan serves every size.
* Repeated lines, the latest delivery and the ordered operators all work on
  ``(path, _block)``, so the lines are shuffled once for all three.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyfeeds.functions.paths import (
    LAYOUT_GROUPS,
    LAYOUTS,
    PATH_INFO_FIELDS,
    fields_from_groups,
    layout_group,
    layout_index,
    name_starts_with,
    normalized_file_name,
    source_segment,
)

# Lines per ordering block.  A block is the unit one task orders; blocks of
# one file are stitched together with small per-block summaries.
BLOCK_LINES = 1 << 14

# The publisher folder of a path, by which staged lines are partitioned.
SOURCE_FOLDER = "_source_folder"

LINE_KEY = ("path", "delivered_at", "line_no")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the landing tables stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def report_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_lines")


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def feed_manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_manifest")


def block_of(line_no: Column | str = "line_no") -> Column:
    c = F.col(line_no) if isinstance(line_no, str) else line_no
    return F.coalesce(F.floor(c / F.lit(BLOCK_LINES)).cast("long"), F.lit(-1).cast("long"))


def files_where(lines: DataFrame, source: str | None = None, stem: str | None = None,
                name_regex: str | None = None) -> DataFrame:
    """Keep lines of files from one publisher folder and/or with a name stem.

    A stem matches when the file name starts with it once spaces and '+'
    become '_'; ``name_regex`` is searched in that normalized file name.
    Of lines staged by publisher folder only that folder is read.
    """
    cond = F.lit(True)
    if source is not None:
        staged = SOURCE_FOLDER in lines.columns
        cond = cond & ((F.col(SOURCE_FOLDER) if staged else source_segment("path")) == F.lit(source))
    if stem is not None:
        cond = cond & name_starts_with("path", stem)
    if name_regex is not None:
        cond = cond & normalized_file_name("path").rlike(name_regex)
    return lines.filter(cond)


def latest_by_block(lines: DataFrame) -> DataFrame:
    """One row per block of a path, with the path's latest delivery as ``_latest``."""
    blocks = lines.groupBy("path", block_of("line_no").alias("_block")).agg(F.max("delivered_at").alias("_latest"))
    return blocks.withColumn("_latest", F.max("_latest").over(Window.partitionBy("path")))


def with_path_fields(df: DataFrame, layouts=LAYOUTS) -> DataFrame:
    """Add the provenance fields of ``path`` as columns (replacing any).

    The fields leave a generator of one row, below which Spark doesn't move
    filters.  Otherwise a filter on them would pass the ``distinct`` or
    grouping that made ``df`` small, and parse the path of every line.
    """
    columns = [*df.columns, *[f for f in PATH_INFO_FIELDS if f not in df.columns]]
    # The layout and its groups are columns of their own, so the optimizer
    # keeps each pattern applied once per row instead of inlining it into
    # every field that uses it.
    df = df.withColumn("_layout", layout_index("path", layouts))
    groups = [f"_g{i}" for i in range(LAYOUT_GROUPS)]
    df = df.withColumns({g: layout_group("path", F.col("_layout"), i, layouts) for i, g in enumerate(groups)})
    fields = fields_from_groups(F.col("_layout"), [F.col(g) for g in groups], layouts)
    parsed = F.struct(*[fields[f].alias(f) for f in PATH_INFO_FIELDS])
    kept = [c for c in df.columns if c not in (*PATH_INFO_FIELDS, "_layout", *groups)]
    return df.select(*kept, F.inline(F.array(parsed))).select(*columns)


def current_lines(lines: DataFrame, with_path_info: bool = False,
                  matched_only: bool = True, layouts=LAYOUTS) -> DataFrame:
    """Lines of each path's latest delivery, each line once.

    Adds ``_block`` (the ordering block of ``line_no``).  With
    ``with_path_info`` the provenance fields of the path are added as
    columns; they are computed once per path, on the small per-path table,
    and unmatched paths are dropped unless ``matched_only`` is false.
    """
    latest = latest_by_block(lines)
    if with_path_info:
        latest = with_path_fields(latest, layouts)
        if matched_only:
            latest = latest.filter(F.col("matched"))
    # Rows equal in (path, delivered_at, line_no) are whole copies, so a
    # distinct over all columns removes them without sorting the lines.
    unique = lines.withColumn("_block", block_of("line_no")).repartition("path", "_block").distinct()
    # No delivery is later than the latest.  As an inequality this stays out of
    # the join's keys, and the partitioning above serves the join too.
    return (unique.join(latest, ["path", "_block"])
            .filter(F.col("delivered_at") >= F.col("_latest")).drop("_latest"))


def of_deliveries(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The lines, or rows made from them, whose delivery is among ``deliveries``.

    Deliveries are matched to blocks first, so the lines of a large file don't
    meet in one task.
    """
    keys = ["path", "delivered_at"]
    blocks = lines.select(*keys, block_of("line_no").alias("_part")).distinct().join(deliveries.select(keys), keys, "left_semi")
    return lines.withColumn("_part", block_of("line_no")).join(blocks, [*keys, "_part"], "left_semi").drop("_part")


def of_files(lines: DataFrame, rule: Column, layouts=LAYOUTS) -> DataFrame:
    """The lines of files whose provenance, by ``layouts``, meets ``rule``.

    Paths are parsed once per block of a file, and a null result leaves the
    file out.
    """
    blocks = with_path_fields(lines.select("path", block_of("line_no").alias("_part")).distinct(), layouts)
    return (lines.withColumn("_part", block_of("line_no"))
            .join(blocks.filter(rule).select("path", "_part"), ["path", "_part"], "left_semi").drop("_part"))
