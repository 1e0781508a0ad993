"""Predict the language of a text from its words.

A word that the model knows is scored by its frequency in each language.  For
an unknown word the model backs off to the longest character n-grams of it
that it knows, down to single letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
#: The classifier is fitted on about so many documents of each language.
DOCUMENTS_PER_LANGUAGE = 2_000
#: It keeps the most frequent words and n-grams.
WORDS, GRAMS = 60_000, 40_000
LONGEST = 5
WORD = re.compile(r"[^\W\d_]+")
CACHED = 200_000


class Model(NamedTuple):
    languages: list[str]
    known: dict[str, int]  # words, and n-grams marked by a leading blank, by row of scores
    scores: np.ndarray  # log frequency by language, less the mean over languages


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The ``most`` tokens with the largest counts, with a map of counts by language."""
    by_language = F.map_from_entries(F.collect_list(F.struct("lang", "n")))
    return counts.groupBy("token").agg(F.sum("n").alias("total"), by_language.alias("n")).orderBy(F.desc("total"), "token").limit(most)


def fit(labelled: DataFrame, documents: int = DOCUMENTS_PER_LANGUAGE) -> Model:
    """A model of ``text`` by ``lang``, from about ``documents`` rows of each language.

    A language with more rows than that is sampled by a hash of ``doc_id``, in
    proportion, so that no task ranks a whole language.  Rows without text or
    language teach nothing; without any, the model knows no language.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "text", "lang")
    held = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("held"))
    place = F.xxhash64("doc_id") / F.pow(F.lit(2.0), F.lit(64)) + 0.5
    # One row a language, as the model has one column for each.
    sample = rows.join(F.broadcast(held), "lang").where(place * F.col("held") <= documents)
    words = (
        sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("token"))
        .groupBy("token", "lang")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    padded = F.concat(F.lit("_"), "token", F.lit("_"))
    starts = F.sequence(F.lit(1), F.length(padded))
    grams = F.flatten(
        F.transform(F.sequence(F.lit(1), F.lit(LONGEST)), lambda n: F.transform(starts, lambda i: F.substring(padded, i, n)))
    )
    counted = words.select("lang", "n", F.explode(grams).alias("token")).groupBy("token", "lang").agg(F.sum("n").alias("n"))
    kept = [_most_frequent(words, WORDS).collect(), _most_frequent(counted, GRAMS).collect()]

    languages = sorted({lang for rows in kept for row in rows for lang in row["n"]})
    known: dict[str, int] = {}
    scores = [np.empty((0, len(languages)))]
    for mark, rows in zip(("", " "), kept, strict=True):
        counts = np.array([[row["n"].get(lang, 0) for lang in languages] for row in rows], float).reshape(len(rows), -1) + 0.5
        logs = np.log(counts / counts.sum(axis=0))
        scores.append(logs - logs.mean(axis=1, keepdims=True))
        known |= {mark + row["token"]: len(known) + i for i, row in enumerate(rows)}
    return Model(languages, known, np.concatenate([s for s in scores if s.size]) if languages else scores[0])


def back_off(model: Model, word: str) -> np.ndarray:
    """Mean score of the longest known n-grams of a word; zeros if none is known."""
    padded = f"_{word}_"
    for n in range(min(LONGEST, len(padded)), 0, -1):
        rows = [r for i in range(len(padded) - n + 1) if (r := model.known.get(" " + padded[i : i + n])) is not None]
        if rows:
            return model.scores[rows].mean(axis=0)
    return np.zeros(len(model.languages))


class Predictor:
    """Scores texts one after another and remembers the words it had to back off for."""

    def __init__(self, model: Model):
        self.model = model
        self.extra: dict[str, int] = {}
        self.scores = np.concatenate([model.scores, np.zeros((CACHED, len(model.languages)))])

    def row(self, word: str) -> int:
        row = self.model.known.get(word)
        if row is None and (row := self.extra.get(word)) is None:
            row = self.extra[word] = len(self.model.scores) + len(self.extra)
            self.scores[row] = back_off(self.model, word)
        return row

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability, or ``und`` and 0 for a text without letters."""
        counts = {w: n for w, n in Counter(WORD.findall((text or "").lower())).items() if any(map(str.isalpha, w))}
        if not counts or not self.model.languages:
            return UNKNOWN, 0.0
        total, words = np.zeros(len(self.model.languages)), list(counts)
        for at in range(0, len(words), CACHED // 2):
            part = words[at : at + CACHED // 2]
            if len(self.extra) + len(part) > CACHED:
                self.extra.clear()
            total += np.array([counts[w] for w in part], float) @ self.scores[[self.row(w) for w in part]]
        odds = np.exp(total - total.max())
        best = int(total.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def predict_language(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its whole text alone.

    A null text, or one without a letter, is ``und`` with score 0.  Repeated
    rows give repeated rows; other columns are ignored.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        predictor = Predictor(model)
        for batch in batches:
            found = [predictor(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from the model, to measure its accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; two thirds of the ids may teach the model."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    found = predict_language(docs, fit(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
