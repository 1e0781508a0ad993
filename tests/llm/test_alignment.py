"""Token alignment against a plain version that encodes whole texts with the vocabularies' own files."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidyfeeds.llm.alignment import align_documents, load_tokenizers, shared_cuts, tokenizer_paths, vocabulary_links

DOCS = "doc_id long, text string, block long, groups string"  # the last two clash with internal names
TEXTS = [
    None, "", " ", "one", "Straße  über\tden\n\n Fluß ", "a b  c   d", "tokens, tokens' end; don't", "x <|endoftext|> </s> y", "▁ isn't a space",
    "日本語のテキスト 🙂🙂", "12345 67.8", "\n lead", "ends with space ", "one two one two", "word" * 3000, "é   nbsp　wide", "one",
]


@given(st.lists(st.integers(1, 60)), st.lists(st.integers(1, 60)))
def test_cuts_are_the_common_ends(a, b):
    a, b = (np.array(sorted({*ends, 61}), np.int64) for ends in (a, b))
    assert shared_cuts(a, b).tolist() == sorted(set(a.tolist()) & set(b.tolist()))


@pytest.fixture(scope="module")
def groups() -> list[list[tuple[list[int], list[int]]]]:
    """The groups of every text, found token by token."""
    known = load_tokenizers(*tokenizer_paths())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    result = []
    for text in TEXTS:
        sides = (tokenizer.encode(" " + text, add_special_tokens=False).ids, known.pieces.encode(text)) if text else ([], [])
        a, b = ([table[i] for i in ids] for ids, table in zip(sides, (known.a_bytes, known.b_bytes), strict=True))
        found, at_a, at_b = [], 0, 0
        if b"".join(a) == b"".join(b) == (" " + (text or "")).encode():
            while at_a < len(a):
                to_a, to_b = at_a + 1, at_b + 1
                while (x := sum(map(len, a[at_a:to_a]))) != (y := sum(map(len, b[at_b:to_b]))):
                    to_a, to_b = to_a + (x < y), to_b + (y < x)
                found.append((sides[0][at_a:to_a], sides[1][at_b:to_b]))
                at_a, at_b = to_a, to_b
        result.append(found)
    return result


def test_documents_equal_a_plain_alignment(spark, groups):
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(TEXTS)], DOCS)
    links = [[(a, b) for x, y in found for a in x for b in y] for found in groups]
    count = Counter(pair for pairs in links for pair in set(pairs))
    most = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    for row in align_documents(docs).collect():
        found, own = groups[row.doc_id], links[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), len(own)), TEXTS[row.doc_id]
        assert (row.n_best, row.count_sum) == (sum(count[p] == most[p[0]] for p in own), sum(count[p] for p in own))
        assert row.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found)
    assert {(r.a, r.b): (r.n_docs, r.most) for r in vocabulary_links(docs).collect()} == {p: (n, most[p[0]]) for p, n in count.items()}


def test_null_ids_and_an_empty_table(spark):
    rows = align_documents(spark.createDataFrame([(None, "same", 1, "x"), (None, "same", 1, "x"), ((1 << 60) + 1, None, 1, "x")], DOCS)).collect()
    assert sorted((r.doc_id or 0, r.n_a) for r in rows) == [(0, 1), (0, 1), ((1 << 60) + 1, 0)]
    assert align_documents(spark.createDataFrame([], DOCS)).collect() == []
