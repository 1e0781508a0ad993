"""Trie of conversation openings against a plain version over all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tidyfeeds.llm.prefixes import shared_prefixes

TURNS = "conv_id long, turn int, role string, text string, depth int, key string"  # the last two clash with internal names


def expected(turns: list[tuple], ids: set) -> list[tuple]:
    chats = {i: [] for i in ids}
    for conv, turn, role, text, *_ in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0)):
        chats.setdefault(conv, []).append((role or "", text or ""))
    order = lambda conv: (conv is None, conv or 0)
    members, children = defaultdict(list), defaultdict(list)
    for conv, path in chats.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"")
        ends = sorted((c for c in members[node] if len(chats[c]) == len(node)), key=order)
        digest = hashlib.sha256(",".join("null" if c is None else str(c) for c in ends).encode()).hexdigest()
        parent = min(members[node[:-1]], key=order) if node else None
        rows.append((min(members[node], key=order), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], digest))
    return sorted(rows, key=str)


def test_openings_equal_all_prefixes(spark):
    """Made-up chats: long shared openings that branch at many depths, copies, and odd rows."""
    rng, turns = random.Random(3), []
    base = [("user" if k % 2 else "assistant", f"turn {k} é") for k in range(9)]
    for conv in range(16):
        path = base[: rng.choice((0, 1, 2, 5, 7, 8, 9))]
        path = path + [("user", f"own {rng.randrange(3)}") for _ in range(rng.randrange(3))]
        turns += [(conv, at, role, text, 9, "x") for at, (role, text) in enumerate(path)]
    turns += [(None, None, None, None, 9, "x"), (None, 1, "user", "y" * 100_000, 9, "x"), (70, 1, "user", "", 9, "x"), (70, 2, "user", "", 9, "x")]
    ids = {t[0] for t in turns} | {99, 98}
    given = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    found = [tuple(r) for r in shared_prefixes(spark.createDataFrame(turns, TURNS), given).collect()]
    assert sorted(found, key=str) == expected(turns, ids)


def test_no_conversation_has_no_opening(spark):
    assert shared_prefixes(spark.createDataFrame([], TURNS)).collect() == []
