"""Batch documents by length, so that little of a batch is padding.

The histogram of all lengths decides the length buckets: dynamic programming
finds the boundaries that pad the least.  Inside a bucket, documents form
batches that stay within a token budget when padded to the boundary.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKETS = 16
BUDGET = 65_536
#: Lengths up to this are told apart exactly, longer ones to one part in 256.
EXACT = 512
#: Documents of a bucket are dealt into groups of about this size to form batches.
GROUP_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Words of a text, as its length in tokens; 0 for a null or blank one."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed != "", F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``longest``, ``n`` and ``total`` of each class of nearly equal ``length``, over all rows.

    There are under 300 classes for each doubling of the length.
    """
    step = F.greatest(F.floor(F.log2(F.greatest("length", F.lit(1)) / EXACT)) + 1, F.lit(0))
    return (
        lengths.groupBy(step.alias("step"), F.floor(F.col("length") / F.pow(F.lit(2.0), step)).alias("part"))
        .agg(F.max("length").alias("longest"), F.count(F.lit(1)).alias("n"), F.sum("length").alias("total"))
        .select("longest", "n", "total")
        .orderBy("longest")
    )


def best_boundaries(longest: np.ndarray, n: np.ndarray, total: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """The upper lengths of at most ``buckets`` buckets that minimise padding.

    The classes of the histogram are given by length.  ``least[j]`` is the
    padding of the first ``j`` classes in the buckets so far.
    """
    rows, tokens = np.concatenate([[0], np.cumsum(n)]), np.concatenate([[0], np.cumsum(total)])
    size = len(longest)
    least, cuts = np.full(size + 1, np.inf), []
    least[0] = 0
    for _ in range(min(buckets, size)):
        cut, after = np.zeros(size + 1, int), np.full(size + 1, np.inf)
        after[0] = 0
        for end in range(1, size + 1):
            padding = least[:end] + longest[end - 1] * (rows[end] - rows[:end]) - (tokens[end] - tokens[:end])
            cut[end] = int(padding.argmin())
            after[end] = padding[cut[end]]
        least = after
        cuts.append(cut)
    ends, at = [], size
    while at:
        ends.append(int(longest[at - 1]))
        at = cuts.pop()[at]
    return ends[::-1]


def pack_documents(docs: DataFrame, length: Column | None = None, buckets: int = BUCKETS, budget: int = BUDGET) -> DataFrame:
    """The documents with ``n_tokens``, ``padded_length``, ``batch_group`` and ``batch``.

    Rows equal in the last three form one batch: at most ``budget`` tokens
    after padding, or one document that alone exceeds it.  No document is cut
    or dropped.  ``length`` gives a document's tokens; by default its words
    count.  A null or blank text has length 0 and lies in the shortest bucket.
    Columns of these names are replaced; repeated rows are packed like others.
    """
    names = ("n_tokens", "padded_length", "batch_group", "batch")
    length = word_count(F.col("text")) if length is None else length
    measured = docs.withColumn("n_tokens", length)
    classes = length_histogram(measured.select(F.col("n_tokens").alias("length"))).toPandas()  # some thousand rows at most
    if classes.empty:
        return measured.select("*", *(F.lit(0).cast("long").alias(x) for x in names[1:]))
    ends = best_boundaries(*(classes[c].to_numpy(np.int64) for c in ("longest", "n", "total")), buckets)
    held = np.bincount(np.searchsorted(ends, classes["longest"]), classes["n"], len(ends)).astype(int)
    bucket = F.array_min(F.filter(F.array(*(F.lit(e) for e in ends)), lambda e: e >= F.col("n_tokens")))
    groups = F.create_map(*(F.lit(x) for end, n in zip(ends, held, strict=True) for x in (end, 1 + int(n) // GROUP_ROWS)))
    spread = F.xxhash64(*(c for c in ("doc_id", "text") if c in docs.columns))
    placed = measured.withColumn("padded_length", bucket.cast("long")).withColumn("batch_group", F.pmod(spread, groups[bucket]).cast("long"))
    order = Window.partitionBy("padded_length", "batch_group").orderBy(F.desc("n_tokens"), spread)
    fitting = F.greatest(F.floor(F.lit(budget) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    return placed.withColumn("batch", F.floor((F.row_number().over(order) - 1) / fitting))


def packed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Length bucket and batch of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    lengths = docs.select("doc_id", word_count(F.col("text")).alias("words"))
    return pack_documents(lengths, F.col("words")).drop("words")
