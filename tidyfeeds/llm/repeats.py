"""Remove passages of 50 words or more that an earlier document already has.

Every run of 50 words is compared with those of all documents.  To keep most
runs out of the shuffle, each is first represented by one anchor: the smallest
hash among its short word groups.  Equal runs have equal anchors, so only runs
whose anchor occurs in several documents can repeat; those are then compared
whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeeds.llm.near_duplicates import text_key
from tidyfeeds.llm.packing import word_count
from tidyfeeds.llm.words import shingle_hashes, text_slices, word_hashes
from tidyfeeds.session import scratch_path

WINDOW = 50
GROUP = 12  # words of an anchor
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def window_anchors(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window of all texts, and where each text's windows begin."""
    groups, group_bounds = shingle_hashes(words, bounds, GROUP)
    window_bounds = np.concatenate([[0], np.cumsum(np.maximum(np.diff(bounds) - (WINDOW - 1), 0))])
    lows, width, wanted = groups, 1, WINDOW - GROUP + 1
    while width < wanted:  # smallest hash of 2, 4, 8, ... neighbours
        step = min(width, wanted - width)
        lows, width = np.minimum(lows[:-step], lows[step:]), width + step
    shift = np.repeat(group_bounds[:-1] - window_bounds[:-1], np.diff(window_bounds))
    return lows[np.arange(window_bounds[-1]) + shift], window_bounds


def cut_words(text: str, starts: np.ndarray) -> tuple[str, int]:
    """The text without the words that the windows at ``starts`` cover, and their number."""
    words = [m.start() for m in WORD.finditer(text)]
    change = np.zeros(len(words) + WINDOW + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    covered = np.cumsum(change)[: len(words)] > 0
    edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
    parts, done = [], 0
    for begin, end in edges.reshape(-1, 2):
        parts.append(text[done : words[begin]])
        done = words[end] if end < len(words) else len(text)
    return "".join([*parts, text[done:]]), int(covered.sum())


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, part in text_slices(batch["text"]):
            anchors, bounds = window_anchors(*word_hashes(part))
            changes = np.flatnonzero(np.diff(anchors, prepend=~anchors[:1]))
            changes = np.union1d(changes, bounds[:-1][np.diff(bounds) > 0])  # neighbours mostly share one
            lists = pa.ListArray.from_arrays(np.searchsorted(changes, bounds).astype(np.int32), anchors[changes].view(np.int64))
            own = batch.select(["id", "key"]).slice(first, len(part))
            yield pa.RecordBatch.from_arrays([*own.columns, lists], ["id", "key", "anchors"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, part in text_slices(batch["text"]):
            words, bounds = word_hashes(part)
            anchors, begins = window_anchors(words, bounds)
            shared = batch["anchors"].slice(first, len(part)).flatten().to_numpy().view(np.uint64)
            likely = np.flatnonzero(np.isin(anchors, shared))
            hashes = shingle_hashes(words, bounds, WINDOW)[0][likely].view(np.int64)
            starts = likely - np.repeat(begins[:-1], np.diff(begins))[likely]
            ends = np.searchsorted(likely, begins).astype(np.int32)
            own = batch.select(["id", "key", "text"]).slice(first, len(part))
            lists = [pa.ListArray.from_arrays(ends, values) for values in (hashes, starts.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*own.columns, *lists], ["id", "key", "text", "hashes", "starts"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cut = [cut_words(t.as_py(), s.values.to_numpy()) for t, s in zip(batch["text"], batch["starts"], strict=True)]
        texts, removed = pa.array([t for t, _ in cut], pa.string()), pa.array([n for _, n in cut], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["id"], batch["key"], texts, removed], ["id", "key", "text", "n_removed"])


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def shortened_texts(docs: DataFrame) -> DataFrame:
    """The documents that lose words: ``id``, ``key``, their new ``text`` and ``n_removed``.

    ``id`` is the ``doc_id`` and ``key`` the text's ``text_key``.  A word goes
    if a run of 50 words around it also occurs in a document with a smaller
    ``doc_id``; runs are judged on the original texts.  White space before a
    removed passage stays.  Null and short texts, and rows without ``doc_id``,
    neither lose words nor cause others to.
    """
    own = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("id"), text_key().alias("key"), "text")
    marks = _written(own.mapInArrow(_anchors, "id long, key long, anchors array<long>").where("size(anchors) > 0"), "anchors")
    copied = marks.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    marked = _written(marks.join(_written(copied, "copies"), "key", "left"), "marked")

    anchors = marked.where("first IS NULL OR id = first").select("id", "key", F.explode(F.array_distinct("anchors")).alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("anchor")
    # Tables written before a join let Spark split the rows of a very frequent passage.
    listed = anchors.join(_written(shared, "shared"), "anchor").groupBy("id", "key").agg(F.collect_set("anchor").alias("anchors"))
    schema = "id long, key long, text string, hashes array<long>, starts array<int>"
    likely = _written(own.join(listed, ["id", "key"]).select("id", "key", "text", "anchors").mapInArrow(_windows, schema), "windows")

    windows = likely.select("id", "key", F.explode(F.arrays_zip("hashes", "starts")).alias("w")).select("id", "key", "w.hashes", "w.starts")
    earliest = windows.groupBy("hashes").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").drop("high")
    repeated = windows.join(_written(earliest, "earliest"), "hashes").where("id > low")
    starts = repeated.groupBy("id", "key").agg(F.collect_set("starts").alias("starts"))
    cut = likely.select("id", "key", "text").join(starts, ["id", "key"]).mapInArrow(_cut, "id long, key long, text string, n_removed long")
    # A copy of a whole document with a smaller id keeps nothing.
    whole = own.select("id", "key", word_count(F.col("text")).alias("n_removed")).join(marked.where("id > first").select("id", "key"), ["id", "key"], "left_semi")
    return cut.unionByName(whole.withColumn("text", F.lit(""))).dropDuplicates(["id", "key"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages; rows and columns stay, only ``text`` changes.

    See ``shortened_texts`` for what is removed.
    """
    changed = shortened_texts(docs).select(F.col("id").alias("_id"), F.col("key").alias("_key"), F.col("text").alias("_text"))
    joined = docs.withColumn("_own", text_key()).join(changed, (F.col("doc_id") == F.col("_id")) & (F.col("_own") == F.col("_key")), "left")
    return joined.withColumn("text", F.coalesce("_text", "text")).select(docs.columns)


def words_digest(text: Column) -> Column:
    """SHA-256 of the words of a text, joined by one space."""
    words = F.regexp_replace(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(words, 256)


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many repeat an earlier one, and a digest of those kept."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    changed = shortened_texts(docs).select(F.col("id").alias("doc_id"), "key", "n_removed", words_digest(F.col("text")).alias("kept"))
    own = docs.select("doc_id", text_key().alias("key"), word_count(F.col("text")).alias("n_words"), words_digest(F.col("text")).alias("all"))
    return own.join(changed, ["doc_id", "key"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"), F.coalesce("kept", "all").alias("kept_sha256")
    )
