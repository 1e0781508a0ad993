"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyfeeds.session import checkpoint_dir, scratch_path

LINKS_PER_TASK = 200_000  # small graphs are read by few tasks, which leave few shuffle files


def stored(table: DataFrame) -> DataFrame:
    """``table`` written to the shared folder and read again, for tables that every round of a loop joins anew.

    A checkpoint keeps the size that Spark estimated for its plan.  Joins
    multiply such sizes, so after some rounds the number alone fills memory.
    """
    path = scratch_path(table.sparkSession, "round")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _smallest(edges: DataFrame) -> DataFrame:
    """For each ``a``, the smallest of it and its neighbours ``b``, as ``low``."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _as_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's links as stars: every node hangs from the smallest one that these links join it to."""
    batches = list(batches)
    if not batches:
        return
    links = pa.Table.from_batches(batches)
    nodes, ends = np.unique(np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    low = np.arange(len(nodes))
    while len(apart := np.flatnonzero(low[a] != low[b])):
        one, other = low[a[apart]], low[b[apart]]
        np.minimum.at(low, np.maximum(one, other), np.minimum(one, other))
        while np.any(low[low] != low):
            low = low[low]
    hung = np.flatnonzero(low != np.arange(len(nodes)))
    yield from pa.table([pa.array(x, links["a"].type) for x in (nodes[hung], nodes[low[hung]])], ["a", "b"]).to_batches()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the edges (``a``, ``b``).

    A component is named by its smallest node.  First, every task turns its
    own links into stars, which is all that a small graph needs.  For larger
    ones follow rounds over all links.  Every round hangs each node's
    larger neighbours, and then its smaller ones, from the smallest node it
    knows, until only stars are left; the number of rounds grows with the
    logarithm of the longest path.  A node with very many neighbours is only
    ever reduced to its minimum and joined back, so Spark can split its rows.
    Neither side of these joins is broadcast, as both grow with the graph.
    Nulls and self-links join nothing.
    """
    checkpoint_dir(edges.sparkSession)
    stars = edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select("a", "b").distinct().transform(stored)
    tasks = 1 + stars.count() // LINKS_PER_TASK
    stars = stars.coalesce(tasks).mapInArrow(_as_stars, stars.schema).transform(stored)
    state = None
    while tasks > 1:
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == state or not now[0]:
            break
        state = now
        tasks = 1 + now[0] // LINKS_PER_TASK
        stars = stars.coalesce(tasks)
        both = stars.union(stars.select("b", "a"))
        larger = both.join(_smallest(both).hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").coalesce(tasks).distinct()
        low = _smallest(down)
        stars = (
            down.join(low.hint("merge"), "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low.select("a", F.col("low").alias("b")))
            .where("a <> b")
            .coalesce(tasks)
            .distinct()
            .coalesce(tasks)
            .transform(stored)
        )
    roots = stars.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
