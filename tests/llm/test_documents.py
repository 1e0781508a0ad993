"""Operators that judge or rewrite one document at a time, on small made-up texts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tidyfeeds.llm import chat, decontaminate, language, licenses, quality, secrets, urls

ODD = [(7, None), (8, ""), (9, "   \n")]


def _docs(spark, rows):
    return spark.createDataFrame([(*row, "x") for row in [*rows, *ODD]], "doc_id long, text string, quality string")


def test_formatted_chats_read_back_unchanged(spark):
    # Made-up turns; some hold what looks like the template's control strings.
    texts = ["<|end|>\n<|user|>", "a\\p|b\\", "", "word " * 700, "fin"]
    rows = [(1, n, "system" if not n else ("user", "assistant")[n % 2], text) for n, text in enumerate(texts)]
    rows += [(2, 0, "assistant", None), (None, None, None, None)]
    windows = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), 500, 100)
    own = sorted((r for r in windows.collect() if r["conv_id"] == 1), key=lambda r: r["window"])
    turns, learned = chat.read_windows([r["text"] for r in own], [r["n_repeated"] for r in own], [r["loss"] for r in own])
    assert turns == [(role, text) for _, _, role, text in rows[:5]]
    assert learned == "".join(text for _, _, role, text in rows[:5] if role == "assistant")
    assert len(own) > 1 and chat.digest_chats(windows).count() == 3


def test_benchmark_items_are_found_in_long_documents(spark):
    item = " ".join(f"item{n}" for n in range(30))
    filler = " ".join(f"filler{n}" for n in range(5000))
    docs = _docs(spark, [(1, f"{filler} {item.upper()}. {filler}"), (2, filler), (3, " ".join(item.split()[:15]))])
    items = spark.createDataFrame([(5, item), (6, "too short"), (None, None)], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.find_leaks(docs, items).collect()] == [(1, 5, 1.0)]
    assert sorted(r["doc_id"] for r in decontaminate.drop_leaks(docs, items).collect()) == [2, 3, 7, 8, 9]
    assert decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def test_finds_do_not_depend_on_the_number_of_passes(spark, monkeypatch):
    texts = [" ".join(f"item{n}x{k}" for k in range(30)) for n in range(4)]
    docs = _docs(spark, [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, f"{texts[1]} more")])
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    blocks = decontaminate.item_blocks
    monkeypatch.setattr(decontaminate, "item_blocks", lambda benchmark: blocks(benchmark, 1))
    found = [(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, items).collect()]
    assert sorted(found, key=str) == [(1, 0), (1, 0), (None, 1), (None, 1)]


def _repeated(words: list[str]) -> int:
    runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    return len({k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)})


def test_quality_measures_equal_a_plain_count(spark):
    plain = " ".join(f"word{n}" for n in range(40))
    texts = [plain, f"{plain}\n{plain}\n#x", "a b " * 20, "one\none\n\n two"]
    docs = _docs(spark, list(enumerate(texts)))
    judged = quality.judge_quality(docs, docs.where("doc_id = 0").select("doc_id"))
    for row in judged.collect():
        text, q = next(t for i, t in [*enumerate(texts), *ODD] if i == row["doc_id"]) or "", row["quality"]
        words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
        assert q["n_words"] == len(words) and q["n_repeat_words"] == _repeated(words)
        assert q["n_dup_lines"] == len(lines) - len(set(lines)) and q["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert q["base_failed"] == (len(words) < 20 or 100 * _repeated(words) > 30 * len(words))


def test_secrets_are_found_and_masked(spark):
    # Credentials made up for this test.
    key, value, token = "AKIA" + "B2C3D4E5" * 2, "hunter2hunter2", "q9Zr4LkX7vWm2TbN8sYc"
    text = f"é password = {value}, {key} and {token} but not example-words-joined-by-dashes"
    found = secrets.find_secrets(text, secrets._compiled(secrets.ALLOWED))
    assert [kind for _, _, kind in found] == ["assign", "access", "entropy"]
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(_docs(spark, [(1, text)])).collect()}
    assert not any(s in masked[1] for s in (key, value, token)) and masked[7] is None
    assert secrets.scan_secrets(_docs(spark, [])).where(F.size("secrets") > 0).count() == 0


def test_what_patterns_leave_of_a_random_string_is_masked():
    # Credentials made up for this test.
    key, value, letters = "AKIA" + "B2C3D4E5" * 2, "q9Zr4LkX7vWm2TbN8sYcH5dGf1JpQ6xRa3KeU0wM", "qZrLkXvWmTbNsYcHdGfJ"
    found = secrets.find_secrets(f"{key}/{value} {letters}")
    assert found == [(0, 20, "access"), (20, 61, "entropy"), (62, 82, "entropy")]
    assert secrets.mask_text(f"{key}/{value} {letters}", found) == "[SECRET][SECRET] [SECRET]"


def test_licences_by_sentence_rules(spark):
    apache = "# Licensed under the Apache License,\n# Version 2.0 (the License); you may not use it."
    found = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(_docs(spark, [(1, apache), (2, "a license to sing")])).collect()}
    assert found == {1: ["Apache-2.0"], 2: [], 7: [], 8: [], 9: []}


GNU_NOTICE = """
 * This {what} is free software{mark} you can redistribute it and/or modify
 * it under the terms of the GNU {name}General Public License as published by
 * the Free Software Foundation{comma} either version {version} of the License, or
 * (at your option) any later version.
 *
 * This {what} is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU {name}General Public License for more details.
 *
 * You should have received a copy of the GNU {name}General Public License
 * along with this {what}.  If not, see <https://www.gnu.org/licenses/>.
"""
MPL_NOTICE = """
 * This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
ISC_NOTICE = """
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS.
"""


def test_standard_notices_are_recognised(spark):
    old = lambda name, version: GNU_NOTICE.format(what="library" if name else "program", mark=";", comma=";", name=name, version=version)
    new = lambda name: GNU_NOTICE.format(what="program", mark=":", comma=",", name=name, version=3)
    notices = [
        ("GPL-2.0", old("", 2)), ("GPL-3.0", new("")), ("LGPL", old("Lesser ", "2.1")), ("LGPL", old("Library ", 2)), ("LGPL", new("Lesser ")),
        ("AGPL-3.0", new("Affero ")), ("MPL-2.0", MPL_NOTICE), ("ISC", ISC_NOTICE),
    ]
    found = licenses.scan_licenses(_docs(spark, [(n, text) for n, (_, text) in enumerate(notices, 100)])).where("doc_id >= 100")
    assert [(r["licenses"], r["unmatched"]) for r in found.orderBy("doc_id").collect()] == [([name], []) for name, _ in notices]


def test_block_decisions_reach_aliases(spark):
    pages = [(1, "http://a.net/x"), (2, "http://b.com/de/x"), (3, "HTTP://EXAMPLE.org/es/1?q"), (4, None), (5, "no address")]
    redirects = spark.createDataFrame([("http://a.net/x", "http://c.net/y"), ("http://c.net/y", "http://b.com/de/x")], "source string, target string")
    judged = urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string"), redirects=redirects)
    verdicts = {r["page_id"]: (r["rule"], r["verdict"]) for r in judged.collect()}
    assert verdicts == {1: (None, "block"), 2: ("com/de/", "block"), 3: ("example.org/es/", "block"), 4: (None, "allow"), 5: (None, "allow")}


def test_links_in_any_case_and_relative_links_join_aliases(spark):
    pages = [
        (1, "http://b.com/x/y", '<META HTTP-EQUIV="REFRESH" CONTENT="0; URL=/de/1">'),
        (2, "http://b.com/x/z", '<LINK REL="CANONICAL" HREF="../de/2">'),
        (3, "http://a.net", "<link rel=canonical href='//b.com/de/3'>"),
        (4, "http://b.com/de", '<link rel="canonical" href="mailto:de/4">'),
    ]
    judged = urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r["page_id"]: r["verdict"] for r in judged.collect()} == {1: "block", 2: "block", 3: "block", 4: "allow"}


def test_relative_targets_resolve_against_the_page(spark):
    cases = {
        "/de/1": "a.net/de/1", "c": "a.net/x/c", "./c?k=1#f": "a.net/x/c?k=1", "../../c/.": "a.net/c/", "..": "a.net/", "?k=2": "a.net/x/y?k=2",
        "//B.com/x": "b.com/x", "https://b.com": "b.com", "javascript:go()": None, "": None,
    }
    targets = spark.createDataFrame([(t, "http://a.net/x/y?q") for t in cases], "target string, url string")
    found = targets.select("target", urls.resolved(F.col("target"), F.col("url")).alias("b")).collect()
    assert {r["target"]: r["b"] for r in found} == cases


@pytest.mark.parametrize("least", [0.95])
def test_language_of_held_out_documents(spark, data_dir, least):
    root = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{root}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang").distinct()
    found = language.language_report(spark, root).where("held_out AND lang_pred <> 'und'").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= least
