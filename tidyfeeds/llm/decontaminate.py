"""Find benchmark items inside documents, however long the documents are.

The share of an item's shingles that a document contains says whether it
leaked.  MinHash compares sets of like size, so items are partitioned by size,
and documents are cut, for each partition, into overlapping windows a little
larger than its items.  A window that shares a minimum with an item makes a
candidate; exact containment over the whole document decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeeds.llm.words import mix, shingle_hashes, text_slices, word_hashes

SHINGLE = 5
CONTAINMENT = 0.8
# An item shares at least three tenths of a window's shingles, so 24 minima
# miss it less than once in 4,000 times.
HASHES = 24
# A window is five blocks; items are longer than two blocks and at most four.
BLOCKS = 5
#: Items searched for in one pass over the documents; more take more passes.
ITEMS_PER_PASS = 50_000


class Partition(NamedTuple):
    level: int  # blocks hold 2 ** level shingles
    minima: list[np.ndarray]  # for each hash, the items' minima, sorted
    items: list[np.ndarray]  # and the items they belong to
    leading: list[np.ndarray]  # and which leading 16 bits occur among them


class Index(NamedTuple):
    ids: list
    shingles: list[np.ndarray]  # each item's distinct shingles
    partitions: list[Partition]


def _factors() -> np.ndarray:
    return mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def index_items(ids: list, texts: pa.Array) -> Index:
    """The search index of the items; one with fewer than five words is never found."""
    shingles, bounds = shingle_hashes(*word_hashes(texts, plain=True), SHINGLE)
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    level = np.array([max(0, math.ceil(math.log2(max(n, 1))) - 2) for n in np.diff(bounds)])
    partitions = []
    for size in np.unique(level[np.diff(bounds) > 0]):
        members = np.flatnonzero((level == size) & (np.diff(bounds) > 0))
        minima, items, leading = [], [], []
        for factor in _factors():
            lows = np.array([(sets[i] * factor).min() for i in members], np.uint64)
            order = np.argsort(lows)
            minima.append(lows[order])
            items.append(members[order])
            leading.append(np.bincount(lows >> np.uint64(48), minlength=1 << 16).astype(bool))
        partitions.append(Partition(int(size), minima, items, leading))
    return Index(list(ids), sets, partitions)


def _candidates(index: Index, shingles: np.ndarray) -> set[tuple[int, int, int]]:
    """(first shingle, last shingle, item) of each window that shares a minimum with an item."""
    found = set()
    top = max(p.level for p in index.partitions)
    padded = np.full(-(-len(shingles) // (1 << top)) * (1 << top), np.iinfo(np.uint64).max, np.uint64)
    for number, factor in enumerate(_factors()):
        np.multiply(shingles, factor, out=padded[: len(shingles)])
        lows, level = padded, 0
        for part in sorted(index.partitions, key=lambda p: p.level):
            while level < part.level:
                lows, level = np.minimum(lows[::2], lows[1::2]), level + 1
            count = max(len(lows) - BLOCKS + 1, 1)
            windows = reduce(np.minimum, (lows[k : k + count] for k in range(min(BLOCKS, len(lows)))))
            likely = np.flatnonzero(part.leading[number][windows >> np.uint64(48)])
            first = np.searchsorted(part.minima[number], windows[likely], side="left")
            last = np.searchsorted(part.minima[number], windows[likely], side="right")
            for window, a, b in zip(likely[last > first], first[last > first], last[last > first], strict=True):
                begin = int(window) << level
                found |= {(begin, begin + (BLOCKS << level) - 1, int(i)) for i in part.items[number][a:b]}
    return found


def search(index: Index, texts: pa.Array, least: float = CONTAINMENT) -> list[tuple[int, int, float]]:
    """(row, item, containment) of every item found in the texts; rows and items by position."""
    found = []
    for first, part in text_slices(texts):
        shingles, bounds = shingle_hashes(*word_hashes(part, plain=True), SHINGLE)
        if not len(shingles) or not index.partitions:
            continue
        pairs = set()
        for begin, end, item in _candidates(index, shingles):
            rows = np.searchsorted(bounds, [begin, min(end, len(shingles) - 1)], side="right") - 1
            pairs |= {(row, item) for row in range(rows[0], rows[1] + 1)}
        for row, item in sorted(pairs):
            share = float(np.isin(index.shingles[item], shingles[bounds[row] : bounds[row + 1]]).mean())
            if share >= least:
                found.append((first + row, item, share))
    return found


def item_blocks(benchmark: DataFrame, size: int = ITEMS_PER_PASS) -> Iterator[Index]:
    """Indexes of all items, of about ``size`` items each."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    blocks = max(1, math.ceil(items.count() / size))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        yield index_items(rows["item_id"].to_pylist(), rows["text"].combine_chunks())


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = CONTAINMENT) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` of each benchmark item found in a document.

    Letter case, punctuation and line breaks don't count.  Whole texts are
    searched.  Null texts, and items of fewer than five words, have no
    shingles and match nothing; an empty benchmark gives no rows.  Repeated
    documents give repeated rows, repeated items don't.
    """

    def scan(index: Index):
        def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = search(index, batch["text"], least)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array([row for row, _, _ in found], pa.int64())),
                        pa.array([index.ids[item] for _, item, _ in found], pa.int64()),
                        pa.array([share for _, _, share in found], pa.float64()),
                    ],
                    ["doc_id", "item_id", "containment"],
                )

        return leaks

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    items = benchmark.withColumn("item_id", F.col("item_id").cast("long"))
    passes = [texts.mapInArrow(scan(index), "doc_id long, item_id long, containment double") for index in item_blocks(items)]
    return reduce(DataFrame.union, passes)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: float = CONTAINMENT) -> DataFrame:
    """The documents that hold no benchmark item; their rows and columns are unchanged."""

    def scan(index: Index):
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, _, _ in search(index, batch["text"], least)]] = False
                yield batch.filter(pa.array(keep))

        return clean

    return reduce(lambda left, index: left.mapInArrow(scan(index), left.schema), item_blocks(benchmark), docs)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """All benchmark items found in the documents."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
