"""Quality rules: reject texts that repeat themselves or read unlike trusted ones.

The corpus and a trusted part of it are each described by one multinomial
over hashed words and word pairs (the last word pairs with the end).  A document's score is its log-likelihood
ratio between the two, divided by the number of its words and pairs.  Text
made of symbols, tables or capitals scores far below zero; ordinary text, in
any language that the trusted part holds, scores near zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 14
TRUSTED_DOCUMENTS = 20_000
#: Pseudo-counts that pull the trusted distribution towards the corpus, so that
#: a small trusted part says little about rare words.
PRIOR = 50.0 * BUCKETS
LEAST_SCORE = -0.03
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW = 8
BLANK = r"[\x20\x09-\x0D]"


def let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once a row."""
    return F.transform(F.array(value), body)[0]


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, in order; none for a null or blank one."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed != "", F.transform(F.split(trimmed, f"{BLANK}+"), lambda w: F.xxhash64(w))).otherwise(
        F.array().cast("array<bigint>")
    )


def joined(hashes: Column, step: int) -> Column:
    """Each hash with the one ``step`` places on: runs of words grow from 1 to 2, 4 and 8.

    Runs that would pass the end of the text hash its end too, so they equal no other run.
    """
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def repeated_words(pairs: Column) -> Column:
    """Number of words that lie in a window of eight words found twice or more.

    ``pairs`` are the hashes of neighbouring words.  Windows are sorted, so
    that equal ones meet; their positions, sorted again, give the length of
    their union.
    """

    def covered(windows: Column) -> Column:
        by_window = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(
            s,
            lambda x, i: F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False)),
        )
        places = let(by_window, lambda s: F.array_sort(F.transform(twice(s), lambda x: x["i"])))
        return let(
            places,
            lambda p: F.aggregate(
                F.transform(p, lambda at, i: F.least(F.lit(WINDOW), at - F.coalesce(F.get(p, i - 1), F.lit(-WINDOW)))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    # Most texts repeat no run of four words, and so no window.
    return let(
        joined(pairs, 2),
        lambda fours: F.when(F.size(F.array_distinct(fours)) == F.size(fours), 0).otherwise(let(joined(fours, 4), covered)),
    )


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, prior: float = PRIOR) -> DataFrame:
    """One row with ``ratios``: for each bucket, log p(trusted) - log p(corpus).

    All documents are counted.  ``trusted`` holds the ``doc_id`` values of the
    trusted ones and must be of bounded size, as it is sent to all executors.
    """
    marked = docs.join(F.broadcast(trusted.select("doc_id", F.lit(1).alias("_trusted"))), "doc_id", "left")
    hashed = marked.select("_trusted", word_hashes(F.col("text")).alias("_hashes"))
    counted = (
        hashed.select("_trusted", F.explode_outer(F.concat("_hashes", joined(F.col("_hashes"), 1))).alias("hash"))
        .groupBy(F.pmod("hash", F.lit(buckets)).cast("int").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("corpus"), F.count("_trusted").alias("trusted"))
    )
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    counted = every.join(F.broadcast(counted), "bucket", "left").na.fill(0)
    rows = F.array_sort(F.collect_list(F.struct("bucket", F.col("corpus") + 1.0, F.col("trusted").cast("double"))))
    total = counted.agg(rows.alias("rows"), (F.sum("corpus") + float(buckets)).alias("n"), F.sum("trusted").alias("t"))
    share = lambda r: r["col2"] / F.col("n")
    return total.select(
        F.transform("rows", lambda r: F.log((r["col3"] + prior * share(r)) / (F.col("t") + prior)) - F.log(share(r))).alias("ratios")
    )


def judge_quality(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The documents, all rows and columns kept, with their measures in a struct ``quality``.

    Its fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    score, base_failed and kept.  A text fails the base rules with fewer than
    20 words or with over 30 percent of them in repeated windows; a null text
    has no words, and so fails.  Every other document is kept if its score is
    ``least_score`` or more.
    """
    (model,) = likelihood_ratios(docs.select("doc_id", "text"), trusted).collect()  # BUCKETS numbers, whatever the corpus
    ratios = F.split(F.lit(",".join(map(repr, model["ratios"]))), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    total = lambda hashes: F.aggregate(
        hashes, F.lit(0.0), lambda s, h: s + F.get(ratios, F.pmod(h, F.lit(BUCKETS)).cast("int"))
    )
    hashed = docs.withColumn("_words", word_hashes(F.col("text"))).withColumn("_pairs", joined(F.col("_words"), 1))
    measured = hashed.withColumn(
        "quality",
        F.struct(
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.regexp_replace(text, f"{BLANK}+", "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("_pairs")).cast("long").alias("n_repeat_words"),
            ((total("_words") + total("_pairs")) / F.greatest(2 * F.size("_words"), F.lit(1))).alias("score"),
        ),
    ).drop("_words", "_pairs")
    q = F.col("quality")
    failed = (q["n_words"] < LEAST_WORDS) | (100 * q["n_repeat_words"] > MOST_REPEATED_PERCENT * q["n_words"])
    return measured.withColumn("quality", q.withField("base_failed", failed).withField("kept", ~failed & (q["score"] >= least_score)))


def drop_rejected(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with their columns.

    A filter would be pushed below the measures and compute them again for
    each of its terms; a generator is not.
    """
    judged = judge_quality(docs, trusted, least_score)
    return judged.select(*docs.columns, F.explode(F.filter(F.array("quality"), lambda q: q["kept"])).alias("_kept")).drop("_kept")


def trusted_documents(labels: DataFrame, most: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """``doc_id`` of documents labelled as good: all of them, or ``most`` chosen by a hash of the id."""
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document, with the labelled good ones as trusted part."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    trusted = trusted_documents(spark.read.parquet(f"{root}/labels.parquet"))
    return judge_quality(docs, trusted).select(
        "doc_id", *(f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"))
    )
