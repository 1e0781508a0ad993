"""Shared inputs of the jobs: current lines of selected files, with fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyfeeds.functions.paths import source_segment
from tidyfeeds.operators.lines import tokenize_lines
from tidyfeeds.session import scratch_path
from tidyfeeds.sources.landing import SOURCE_FOLDER, current_lines, files_where, report_lines


def current(spark: SparkSession, root: str, source: str | None = None, stem: str | None = None,
            name_regex: str | None = None, path_info: bool = False, matched_only: bool = False,
            tokens: bool = True, separator: str | None = None) -> DataFrame:
    """Current lines of the selected files (latest delivery, each line once).

    ``source`` is the exact SOURCE segment of the path, ``stem`` a file-name
    prefix, ``name_regex`` a pattern searched in the file name.  With
    ``tokens`` the line's fields are added as ``tokens`` using the file's own
    separator.
    """
    lines = files_where(report_lines(spark, root), source, stem, name_regex)
    df = current_lines(lines, with_path_info=path_info, matched_only=matched_only)
    return tokenize_lines(df, separator) if tokens else df


def staged_current_lines(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Current lines of all files with their provenance, written once.

    Jobs that run many feeds read this table instead of reducing the raw
    deliveries once per feed; it is written to the shared checkpoint folder,
    which also cuts the lineage.  It is partitioned by publisher folder, so
    each feed reads the lines of its own publisher only.
    """
    target = target or scratch_path(spark, "current-lines")
    lines = current_lines(report_lines(spark, root), with_path_info=True, matched_only=False)
    lines = lines.withColumn(SOURCE_FOLDER, source_segment("path"))
    lines.write.mode("overwrite").partitionBy(SOURCE_FOLDER).parquet(target)
    return spark.read.schema(lines.schema).parquet(target)
