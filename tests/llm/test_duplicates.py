"""Near copies, repeated passages and batches, against brute-force versions on made-up texts."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidyfeeds.llm import packing, repeats

DOCS = "doc_id long, text string, id string, node int"  # the last two clash with internal names


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Originals with exact, edited and heavily edited copies, a shared passage, and odd rows."""
    rng, rows = random.Random(5), []
    passage = _words(rng, 70)
    for group in range(12):
        base = _words(rng, 300)
        for copy, edits in enumerate((0, 0, 3, 5, 60)):
            text = list(base)
            for at in rng.sample(range(300), edits):
                text[at] = "edited" + str(rng.random())
            rows.append((group * 10 + copy, " ".join(text)))
        rows.append((group * 10 + 5, " ".join(_words(rng, 200) + passage + _words(rng, 200))))
    rows += [(900, None), (901, None), (902, ""), (903, "two words"), (904, "two words"), (None, "two words"), rows[3], rows[3]]
    return spark.createDataFrame([(*row, "x", 1) for row in rows], DOCS)


def _without_repeats(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    first: dict[tuple, int] = {}
    split = [(i, (text or "").split()) for i, text in rows]
    windows = lambda words: (tuple(words[k : k + 50]) for k in range(len(words) - 49))
    for i, words in split:
        for window in windows(words) if i is not None else ():
            first[window] = min(first.get(window, i), i)
    out = []
    for i, words in split:
        gone = {k + j for k, w in enumerate(windows(words)) if i is not None and first[w] < i for j in range(50)}
        out.append((i, tuple(w for k, w in enumerate(words) if k not in gone)))
    return out


def test_repeated_passages_go_from_later_documents(docs):
    rows = [(row["doc_id"], row["text"]) for row in docs.collect()]
    cleaned = repeats.remove_repeats(docs)
    assert cleaned.columns == docs.columns
    found = [(row["doc_id"], tuple((row["text"] or "").split())) for row in cleaned.collect()]
    assert sorted(found, key=str) == sorted(_without_repeats(rows), key=str)


def test_boundaries_pad_the_least():
    rng = np.random.default_rng(3)
    lengths = np.sort(rng.choice(100, 9, replace=False)) + 1
    n = rng.integers(1, 50, 9)
    padding = lambda ends: sum(c * (min(e for e in ends if e >= x) - x) for x, c in zip(lengths, n, strict=True))
    best = min(padding((*ends, lengths[-1])) for k in range(3) for ends in itertools.combinations(lengths[:-1], k))
    ends = packing.best_boundaries(lengths, n, lengths * n, 3)
    assert len(ends) <= 3 and padding(ends) == best


def test_batches_hold_all_documents_within_the_budget(docs):
    packed = packing.pack_documents(docs, budget=1000).cache()
    assert packed.count() == docs.count()
    batches = packed.groupBy("padded_length", "batch_group", "batch").agg(F.count("*").alias("n"), F.max("n_tokens").alias("most"))
    assert all(b["most"] <= b["padded_length"] and (b["n"] == 1 or b["n"] * b["padded_length"] <= 1000) for b in batches.collect())
