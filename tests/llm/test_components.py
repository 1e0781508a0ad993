"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

import pytest

from tidyfeeds.llm import components


def plain_components(links: list[tuple]) -> dict:
    groups = {}
    for a, b in links:
        joined = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(joined, joined))
    return {node: min(group) for node, group in groups.items()}


@pytest.mark.parametrize("in_task", [200_000, 60])
@pytest.mark.parametrize("name", [int, "é{:03d}".format])
def test_components_of_numbers_and_names(spark, monkeypatch, in_task, name):
    monkeypatch.setattr(components, "LINKS_PER_TASK", in_task)
    rng = random.Random(8)
    links = [(name(a), name(b)) for a, b in ((rng.randrange(150), rng.randrange(150)) for _ in range(90)) if a != b]
    kind = "long" if name is int else "string"
    edges = spark.createDataFrame([*links, (links[0][0], None), (name(999), name(999))], f"a {kind}, b {kind}")
    assert {row.node: row.component for row in components.connected_components(edges).collect()} == plain_components(links)


def test_a_long_chain_needs_few_jobs(spark):
    spark.sparkContext.setJobGroup("chain", "")
    edges = spark.range(2000).selectExpr("id AS a", "id + 1 AS b")
    found = components.connected_components(edges).select("component").distinct().collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("chain")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [row.component for row in found] == [0]
    assert len(jobs) < 15
