"""Trie of the opening turns that conversations share.

Conversations that begin alike need their common turns only once, in a prompt
cache or in a training batch.  The trie is kept compacted: a node stands for a
run of turns without a branch or an end, its edge.  A node is found by its
handle, the hash of the turns up to the depth in its edge that is divisible by
the largest power of two.  So a conversation finds the place where it leaves
the trie in as many look-ups as its length has binary digits.

Conversations go in by rounds.  All that leave the trie at one place by the
same turn share more than the trie knows: one of them goes in, and the others
look again in the next round.  The expected number of rounds grows with the
logarithm of the number of conversations that begin alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyfeeds.llm.components import stored
from tidyfeeds.session import checkpoint_dir

ROOT = b"\0" * 16  # the hash of no turns
NO_ID = (1 << 63) - 1  # stands for a null conv_id, and sorts last
IDS_PER_ROW = 1 << 16
STEP = "struct<key:binary,total:long>"  # hash of the turns so far, and the bytes of their texts
NODES = f"top int, depth int, edge array<{STEP}>"


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv`` and ``path`` of each conversation: a step for every depth, from 0 on."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.unhex(F.md5(F.concat_ws(" ", F.octet_length(role), role, text))).alias("hash"), F.octet_length(text).cast("long").alias("size"))
    grouped = turns.groupBy(_id("conv_id").alias("conv")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for hashes, sizes in zip(batch["hashes"].to_pylist(), batch["sizes"].to_pylist(), strict=True):
                path = [{"key": ROOT, "total": 0}]
                for turn_hash, size in zip(hashes, sizes, strict=True):
                    path.append({"key": xxhash.xxh3_128_digest(path[-1]["key"] + turn_hash), "total": path[-1]["total"] + size})
                paths.append(path)
            kind = pa.list_(pa.struct([("key", pa.binary()), ("total", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["conv"], pa.array(paths, kind)], ["conv", "path"])

    return grouped.selectExpr("conv", "turns.hash AS hashes", "turns.size AS sizes").mapInArrow(chain, f"conv long, path array<{STEP}>")


def _id(name: str) -> Column:
    return F.coalesce(F.col(name).cast("long"), F.lit(NO_ID))


def fattest(low: str, high: str) -> str:
    """The number in (low, high] that is divisible by the largest power of two."""
    digits = f"(length(bin({low} ^ {high})) - 1)"
    return f"shiftleft(shiftright({high}, {digits}), {digits})"


def _leave_trie(paths: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """The paths with the depth ``out`` at which each leaves the trie, and the ``split`` node if that is inside an edge.

    ``low`` is the depth of a node that the path is known to reach, and
    ``longest`` the largest number of steps below it.
    """
    handles = nodes.selectExpr("edge[handle - top].key AS probe", "handle AS at", "top AS above", "depth AS reached", "edge[depth - top].key AS reached_key")
    found = paths.withColumn("high", F.expr("size(path) - 1"))
    for _ in range(longest.bit_length()):
        # A path whose search is over probes depth 0, where no handle is.
        found = found.withColumn("at", F.expr(f"CASE WHEN low < high THEN {fattest('low', 'high')} ELSE 0 END"))
        found = found.withColumn("probe", F.expr("CASE WHEN at > 0 THEN path[at].key ELSE end END")).join(handles, ["probe", "at"], "left")
        # A path that doesn't reach the end of this node's edge leaves inside it.
        found = found.withColumn("passed", F.expr("reached_key <=> get(path, reached).key")).selectExpr(
            "end", "path",
            "CASE WHEN reached IS NULL THEN low WHEN passed THEN reached ELSE above END AS low",
            "CASE WHEN at = 0 THEN high WHEN reached IS NULL THEN at - 1 WHEN passed THEN high ELSE above END AS high",
        )
    # The node below the last one passed, if the path goes on into one.
    below = nodes.selectExpr("edge[1].key AS next", "edge", "edge[depth - top].key AS split")
    found = found.withColumn("next", F.expr("coalesce(get(path, low + 1).key, end)")).withColumn("ended", F.expr("low = size(path) - 1"))
    found = found.join(below.withColumn("ended", F.lit(False)), ["next", "ended"], "left")
    shared = "size(filter(zip_with(edge, slice(path, low + 1, size(edge)), (x, y) -> x.key = y.key), same -> same)) - 1"
    found = found.withColumn("shared", F.expr(f"coalesce({shared}, 0)"))
    return found.selectExpr("end", "path", "low", "low + shared AS out", "CASE WHEN shared < size(edge) - 1 THEN split END AS split")


def _with_handles(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("handle", F.expr(fattest("top", "depth")))


def build_trie(paths: DataFrame) -> DataFrame:
    """Compacted nodes (``top``, ``depth``, ``edge``, ``handle``) of distinct paths (``end``, ``path``).

    The edge holds the steps from depth ``top``, where the node above ends, to
    ``depth``.  Every path ends at the end of an edge.  The root isn't listed.
    """
    spark = paths.sparkSession
    checkpoint_dir(spark)
    nodes = _with_handles(spark.createDataFrame([], NODES))
    waiting = paths.where("size(path) > 1").selectExpr("end", "path", "0 AS low").transform(stored)
    while longest := waiting.agg(F.max(F.expr("size(path) - low"))).first()[0]:
        found = _leave_trie(waiting, nodes, longest).transform(stored)
        cuts = found.where("split IS NOT NULL").groupBy("split").agg(F.collect_set("out").alias("cuts"))  # no more than the edge has steps
        cut = nodes.withColumn("split", F.expr("edge[depth - top].key")).join(cuts, "split", "left")
        cut = cut.withColumn("ends", F.expr("array_sort(concat(coalesce(cuts, array()), array(depth)))"))
        pieces = cut.select("top", "edge", F.expr("inline(transform(ends, (x, i) -> struct(if(i = 0, top, ends[i - 1]) AS from, x AS to)))"))
        pieces = pieces.selectExpr("from AS top", "to AS depth", "slice(edge, from - top + 1, to - from + 1) AS edge")
        going_on = found.where("out < size(path) - 1").withColumn("next", F.expr("path[out + 1].key"))
        chosen = going_on.groupBy("next").agg(F.min("end").alias("end"))
        new = going_on.join(chosen, ["next", "end"], "left_semi")
        new = new.selectExpr("out AS top", "size(path) - 1 AS depth", "slice(path, out + 1, size(path) - out) AS edge")
        nodes = _with_handles(pieces.union(new)).transform(stored)
        waiting = going_on.join(chosen, ["next", "end"], "left_anti").select("end", "path", "low").transform(stored)
    return nodes


def _subtree_totals(tree: DataFrame) -> DataFrame:
    """``tree`` (``key``, ``up`` and values) with each value summed, and ``low`` minimised, over the node's subtree.

    Every round doubles the number of levels that a node has taken in.
    """
    sums = [c for c in tree.columns if c not in ("key", "up", "low")]
    tree = tree.transform(stored)
    while not tree.where("up IS NOT NULL").isEmpty():
        hanging = tree.where("up IS NOT NULL")
        below = hanging.groupBy("up").agg(F.min("low").alias("_low"), *[F.sum(c).alias(f"_{c}") for c in sums])
        higher = hanging.select("key", "up").join(tree.select(F.col("key").alias("up"), F.col("up").alias("higher")), "up").select("key", "higher")
        both = tree.drop("up").join(below.withColumnRenamed("up", "key"), "key", "left").join(higher, "key", "left")
        totals = [(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in sums]
        tree = both.select("key", F.col("higher").alias("up"), F.least("low", "_low").alias("low"), *totals).transform(stored)
    return tree.drop("up")


def digest_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids ``conv`` of each ``key``.

    Ids are joined in rows of bounded length first, and a task reads its keys'
    rows one by one, so no key has to fit in memory.
    """
    rows = ends.groupBy("key", F.shiftright("conv", IDS_PER_ROW.bit_length() - 1).alias("part")).agg(F.array_sort(F.collect_list("conv")).alias("ids"))
    texts = F.transform("ids", lambda x: F.when(x != NO_ID, x.cast("string")).otherwise("null"))
    rows = rows.select("key", "part", F.array_join(texts, ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for now, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if now != key:
                    done += [(key, state.hexdigest())] if state else []
                    key, state = now, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([s for _, s in done], pa.string())], ["key", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], ["key", "ends_sha256"])

    return rows.repartition("key").sortWithinPartitions("key", "part").mapInArrow(digest, "key binary, ends_sha256 string")


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of opening turns, the empty one included.

    Members are the conversations that begin with the sequence.

    * ``conv_id``: the smallest member; ``depth``: number of turns.
    * ``parent_conv_id``: ``conv_id`` of the sequence one turn shorter.
    * ``n_convs``, ``n_children``, ``n_leaves``: members, sequences one turn
      longer, and sequences from this one on that none continues.
    * ``saved_tokens``: bytes of text that need not be read again if every
      turn from this sequence on is kept once for all its members.
    * ``ends_sha256``: SHA-256 of the ids of members that end here.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  ``conversations`` lists ids that may have no turns.  Turns
    are ordered by ``turn``, nulls first; ties by a hash.  Null roles and texts
    count as empty, repeated rows as turns of their own, and rows with a null
    ``conv_id`` as one conversation, which sorts last.  No conversation gives
    no row.  Texts are hashed where they are read, so a conversation takes a
    few bytes a turn in one task.
    """
    checkpoint_dir(turns.sparkSession)
    all_paths = conversation_paths(turns)
    if conversations is not None:
        ids = conversations.select(_id("conv_id").alias("conv")).distinct()
        all_paths = ids.join(all_paths, "conv", "full").withColumn("path", F.coalesce("path", F.array(F.struct(F.lit(ROOT).alias("key"), F.lit(0).cast("long").alias("total")))))
    all_paths = all_paths.withColumn("end", F.expr("element_at(path, -1).key")).checkpoint()
    ends = all_paths.groupBy("end").agg(F.count(F.lit(1)).alias("n"), F.min("conv").alias("conv"))
    distinct = all_paths.join(ends.select("conv"), "conv", "left_semi").select("end", "path")  # one of each group of copies
    nodes = build_trie(distinct).drop("handle").withColumns({"key": F.expr("edge[depth - top].key"), "up": F.expr("edge[0].key")})
    root = ends.limit(1).select(F.lit(-1).alias("top"), F.lit(0).alias("depth"), F.expr(f"array(NULL, struct(X'{ROOT.hex()}' AS key, 0L AS total))").cast(f"array<{STEP}>").alias("edge"), F.lit(ROOT).alias("key"), F.lit(None).cast("binary").alias("up"))
    nodes = nodes.unionByName(root)

    children = nodes.where("up IS NOT NULL").groupBy("up").agg(F.count(F.lit(1)).alias("children")).withColumnRenamed("up", "key")
    own = nodes.join(ends.withColumnRenamed("end", "key"), "key", "left").join(children, "key", "left").selectExpr(
        "key", "up", "coalesce(conv, CAST(NULL AS long)) AS low", "coalesce(n, 0) AS n", "CAST(isnull(children) AS long) AS leaves",
        "coalesce(n, 0) * edge[depth - top].total AS read", "edge[depth - top].total - coalesce(edge[0].total, 0) AS kept",
    )
    totals = _subtree_totals(own)
    above = totals.select(F.col("key").alias("up"), F.col("low").alias("above"))
    whole = nodes.join(totals, "key").join(children, "key", "left").join(above, "up", "left").join(digest_ids(all_paths.select(F.col("end").alias("key"), "conv")), "key", "left")
    # Along an edge only the depth and the texts still to come change.
    steps = whole.select("*", F.expr("inline(transform(slice(edge, 2, size(edge) - 1), (x, i) -> struct(i AS i, coalesce(edge[i].total, 0) AS before)))"))
    return steps.selectExpr(
        f"nullif(low, {NO_ID}L) AS conv_id",
        "CAST(top + i + 1 AS long) AS depth",
        f"nullif(if(i = 0, above, low), {NO_ID}L) AS parent_conv_id",
        "n AS n_convs",
        "if(top + i + 1 = depth, coalesce(children, 0), 1) AS n_children",
        "leaves AS n_leaves",
        "read - n * before - kept + before - coalesce(edge[0].total, 0) AS saved_tokens",
        "if(top + i + 1 = depth AND ends_sha256 IS NOT NULL, ends_sha256, sha2('', 256)) AS ends_sha256",
    )
