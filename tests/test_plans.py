"""Plan shape of the text feeds and the batch and streaming ingest results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from tidyfeeds.jobs import feeds, lines

TEXT_FEEDS = ("feed_aci", "feed_bts_t100", "feed_bts_db1b", "feed_mx_city_pairs", "feed_kac", "feed_dhmi")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TEXT_FEEDS)
def test_text_feeds_stay_in_the_jvm(spark, data_dir, name):
    plan = plan_text(getattr(feeds, name)(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, f"{name} evaluates Python: {node}"


@pytest.mark.parametrize("name", ("fill_down", "number_lines", "stop_at_marker"))
def test_ordered_jobs_have_no_unpartitioned_window(spark, data_dir, name):
    job = getattr(lines, name, None) or getattr(__import__("tidyfeeds.jobs.cells", fromlist=[name]), name)
    plan = plan_text(job(spark, f"{data_dir}/sf0.001"))
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), "a window without partition keys gathers all rows in one task"
    assert "SinglePartition" not in plan


def test_fan_out_scans_the_lines_once(spark, data_dir):
    plan = plan_text(feeds.feed_bts_t100(spark, f"{data_dir}/sf0.001"))
    assert "Union" not in plan


def test_paths_are_parsed_once_per_delivery(spark, data_dir):
    plan = lines.late_deliveries(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    _, _, below = plan[plan.index("Aggregate") :].partition("\n")
    assert "RLIKE" in plan
    assert "RLIKE" not in below, "a filter on the path's fields runs on every line"


@pytest.fixture
def two_publishers(spark, tmp_path) -> str:
    """Landing tables with one file of each of two publishers, made up for the test."""
    paths = ["2014/02/DHMI/2014/01/yolcu.csv", "2014/02/KAC/2014/01/routes.csv"]
    rows = [(path, None, 1, "a,b,c,1,2,3,4") for path in paths]
    table = spark.createDataFrame(rows, "path string, sheet string, line_no long, text string")
    table.withColumn("delivered_at", F.timestamp_seconds(F.lit(1_400_000_000))).write.parquet(f"{tmp_path}/report_lines.parquet")
    entries = [(1, "DHMI", "yolcu", "dhmi", None, "airports"), (2, "KAC", "routes", "kac", None, "citypairs")]
    manifest = "entry_no int, source_code string, file_stem string, spec string, sheet_pattern string, target string"
    spark.createDataFrame(entries, manifest).write.parquet(f"{tmp_path}/feed_manifest.parquet")
    return str(tmp_path)
