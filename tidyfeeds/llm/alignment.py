"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text into pieces of its bytes.  Where a token of each
ends at the same byte, the text can be cut; what lies between two such cuts is
a group of tokens that correspond to each other.  How many documents link two
ids shows which ids mean the same in both vocabularies, for example to carry
embeddings or token weights from one model over to another.

No token goes on from a letter or sign into a following space, so a text falls
into words that are encoded each by itself, and a word that occurs often is
encoded and aligned once.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeeds.llm.words import text_slices
from tidyfeeds.session import checkpoint_dir

BYTE_RANKS = "byte_bpe_50k.tiktoken"  # the ids and merges of byte_bpe_50k.json
PIECES = "piece_bpe_32k.model"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCK_BYTES = 16 << 20  # text that is scored with one list of link counts
SLICE_BYTES = 8 << 20  # text whose distinct words are encoded at a time
WORD_START = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
UNEVEN_SPACE = re.compile(r"\s | $")
COUNTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class Tokenizers(NamedTuple):
    bytes_bpe: tiktoken.Encoding
    pieces: sentencepiece.SentencePieceProcessor
    a_bytes: list[bytes]
    b_bytes: list[bytes]


@cache
def load_tokenizers(ranks: str, pieces: str) -> Tokenizers:
    with open(ranks, "rb") as file:
        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    processor = sentencepiece.SentencePieceProcessor(model_file=pieces)
    a_bytes = [b""] * (max(ids.values()) + 1)
    for token, rank in ids.items():
        a_bytes[rank] = token
    b_bytes = []
    for i, piece in enumerate(processor.id_to_piece(list(range(processor.vocab_size())))):
        b_bytes.append(bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode())
    return Tokenizers(tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={}), processor, a_bytes, b_bytes)


def split_words(text: str) -> list[str]:
    """The words of `` `` + text, each without the space that it begins with."""
    if UNEVEN_SPACE.search(text) or text[:1].isspace():
        return [word[1:] for word in WORD_START.split(" " + text)]
    return text.split(" ")


def _next_shared(at: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest end at or after each position that both lists hold."""
    at, going_on = at.copy(), np.arange(len(at))
    while len(going_on):
        other = b[np.searchsorted(b, at[going_on])]
        own = a[np.searchsorted(a, other)]
        at[going_on] = own
        going_on = going_on[own != other]
    return at


def shared_cuts(a: np.ndarray, b: np.ndarray, known: np.ndarray | None = None) -> np.ndarray:
    """The ends that two ascending lists of token ends share; the last ends are equal.

    From the middle token of an interval, a bisect in either list in turn
    finds the nearest common end, first to the right and then to the left.
    The interval is cut there and both halves go on; one without a common end
    inside stays whole.  All intervals of a level are searched at once.
    ``known`` are common ends to begin with, the last one included.
    """
    if not len(a):
        return a
    last = int(a[-1])
    back_a, back_b = last - np.append(0, a)[::-1], last - np.append(0, b)[::-1]  # the same, seen from the end
    high = np.array([last]) if known is None else known
    low, cuts = np.append(0, high[:-1]), [high]
    while len(low):
        first, end = np.searchsorted(a, low, side="right"), np.searchsorted(a, high)
        several = end > first
        low, high, middle = low[several], high[several], a[(first + end)[several] // 2]
        cut = _next_shared(middle, a, b)
        left = np.flatnonzero(cut == high)
        before = last - a[np.maximum(np.searchsorted(a, middle[left]) - 1, 0)]
        cut[left] = last - _next_shared(before, back_a, back_b)
        inside = (low < cut) & (cut < high)
        low, high, cut = low[inside], high[inside], cut[inside]
        cuts.append(cut)
        low, high = np.concatenate([low, cut]), np.concatenate([cut, high])
    return np.unique(np.concatenate(cuts))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.flatnonzero(np.diff(values, prepend=-1))]


def _spread(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class Words(NamedTuple):
    """Distinct words: whether both tokenizers give back their bytes, their counts, groups and links."""

    good: np.ndarray
    numbers: np.ndarray  # of A tokens, B tokens, groups and links of each word
    groups: list[str]
    owner: np.ndarray  # word of each distinct link, in order
    pair: np.ndarray
    times: np.ndarray


def align_words(words: list[str], tokenizers: Tokenizers, with_groups: bool = True) -> Words:
    """Encode and align distinct words; ``groups`` stay empty unless asked for."""
    a_lists = [tokenizers.bytes_bpe.encode_ordinary(" " + word) for word in words]
    b_lists = tokenizers.pieces.encode(words, num_threads=1)
    a_bytes, b_bytes = tokenizers.a_bytes, tokenizers.b_bytes
    good = np.array([b"".join([a_bytes[i] for i in a]) == b"".join([b_bytes[i] for i in b]) for a, b in zip(a_lists, b_lists, strict=True)], bool)
    kept = np.flatnonzero(good)
    sides, ends = [], []
    for lists, token_bytes in ((a_lists, a_bytes), (b_lists, b_bytes)):
        ids = np.array([i for k in kept for i in lists[k]], np.int64)
        ends.append(np.cumsum(np.array([len(x) for x in token_bytes], np.int64)[ids]))
        sides.append((ids, np.repeat(kept, [len(lists[k]) for k in kept])))
    owner = sides[0][1]
    cuts = shared_cuts(*ends, ends[0][np.flatnonzero(np.diff(owner, append=-1))])  # every word is cut at its end
    groups = [np.searchsorted(cuts, end) for end in ends]
    sizes = [np.bincount(group, minlength=len(cuts)) for group in groups]
    group_word = np.zeros(len(cuts), np.int64)
    group_word[groups[0]] = sides[0][1]

    numbers = np.zeros((4, len(words)), np.int64)
    numbers[0], numbers[1] = (np.bincount(owner, minlength=len(words)) for _, owner in sides)
    numbers[2] = np.bincount(group_word, minlength=len(words))
    numbers[3] = np.bincount(group_word, sizes[0] * sizes[1], len(words))

    texts = [""] * len(words)
    names = [list(map(str, ids.tolist())) for ids, _ in sides] if with_groups else []
    a_at = b_at = 0
    parts: list[str] = []
    for k, (word, n_a, n_b) in enumerate(zip(group_word.tolist(), sizes[0].tolist(), sizes[1].tolist(), strict=True) if with_groups else ()):
        parts.append(f"{','.join(names[0][a_at : a_at + n_a])}|{','.join(names[1][b_at : b_at + n_b])}")
        a_at, b_at = a_at + n_a, b_at + n_b
        if k + 1 == len(cuts) or group_word[k + 1] != word:
            texts[word], parts = ";".join(parts), []

    # Ids that repeat within a group are paired once, with the number of times.
    (a_group, a_id, a_times), (b_group, b_id, b_times) = (_counted(group, ids) for group, (ids, _) in zip(groups, sides, strict=True))
    b_first, b_size = np.searchsorted(b_group, np.arange(len(cuts))), np.bincount(b_group, minlength=len(cuts))
    repeat = b_size[a_group]
    at = np.repeat(b_first[a_group], repeat) + _spread(repeat)
    pair = np.repeat(a_id, repeat) << 32 | b_id[at]
    return Words(good, numbers, texts, np.repeat(group_word[a_group], repeat), pair, np.repeat(a_times, repeat) * b_times[at])


def _counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, times = np.unique(group << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def _aligned(texts: pa.Array, tokenizers: Tokenizers, with_groups: bool = True) -> tuple[Words, np.ndarray, np.ndarray]:
    """The distinct words of some texts, the word at every place, and the text at every place."""
    known: dict[str, int] = {}
    places, sizes = [], []
    for text in texts.to_pylist():
        words = split_words(text) if text else []
        sizes.append(len(words))
        places += [known.setdefault(word, len(known)) for word in words]
    place, text_at = np.array(places, np.int64), np.repeat(np.arange(len(sizes)), sizes)
    words = align_words(list(known), tokenizers, with_groups)
    bad = np.zeros(len(sizes), bool)
    bad[text_at[~words.good[place]]] = True  # a text with a word that doesn't come back has no tokens
    return words, place[~bad[text_at]], text_at[~bad[text_at]]


def _documents_with(words: Words, place: np.ndarray, text_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs linked in some texts, and in how many of them."""
    pairs, number = np.unique(words.pair, return_inverse=True)
    first, size = np.searchsorted(words.owner, np.arange(len(words.good))), np.bincount(words.owner, minlength=len(words.good))
    held = _distinct(text_at << 32 | place)
    text, word = held >> 32, held & 0xFFFFFFFF
    repeat = size[word]
    linked = _distinct(np.repeat(text, repeat) << 32 | number[np.repeat(first[word], repeat) + _spread(repeat)])
    return pairs, np.bincount(linked & 0xFFFFFFFF, minlength=len(pairs))


def _in_blocks(docs: DataFrame) -> DataFrame:
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // BLOCK_BYTES)).alias("block"), F.col("doc_id").cast("long").alias("doc_id"), "text")


def _block_links(blocks: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """For each block, the pairs linked in it and in how many of its documents."""

    def count(table: pa.Table) -> pa.Table:
        found = [_documents_with(*_aligned(part, load_tokenizers(*paths), with_groups=False)) for _, part in text_slices(table["text"].combine_chunks(), SLICE_BYTES)]
        pairs, at = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
        n = np.bincount(at, np.concatenate([n for _, n in found]), len(pairs)).astype(np.int64)
        keep = n > 0
        return pa.table({"block": pa.repeat(table["block"][0], int(keep.sum())), "pair": pairs[keep], "n": n[keep]})

    return blocks.groupBy("block").applyInArrow(count, "block long, pair long, n long")


def _link_counts(block_links: DataFrame) -> DataFrame:
    """Documents that hold each pair linked, and the most that any pair with the same A id has."""
    counts = block_links.groupBy("pair").agg(F.sum("n").alias("n_docs")).withColumn("a", F.shiftright("pair", 32))
    return counts.join(counts.groupBy("a").agg(F.max("n_docs").alias("most")), "a").select("pair", "n_docs", "most")


def tokenizer_paths(folder: str | None = None) -> tuple[str, str]:
    """Vocabulary files in a folder, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, BYTE_RANKS), os.path.join(folder, PIECES)


def vocabulary_links(docs: DataFrame, paths: tuple[str, str] | None = None) -> DataFrame:
    """``a``, ``b``, ``n_docs`` and ``most``: how many documents link id ``a`` of one vocabulary with ``b`` of the other,
    and the most that any id of the other vocabulary reaches with ``a``."""
    counts = _link_counts(_block_links(_in_blocks(docs), paths or tokenizer_paths()))
    return counts.selectExpr("shiftright(pair, 32) AS a", "pair & 4294967295 AS b", "n_docs", "most")


def align_documents(docs: DataFrame, paths: tuple[str, str] | None = None) -> DataFrame:
    """One row per document with the groups that its tokens of two vocabularies form.

    ``groups`` lists the ids, as in ``12,7|9;3|4,4``: groups are separated by
    semicolons, and both sides by a bar.  A link is a pair of an A token and a
    B token in one group.  ``n_best`` counts the links whose ids are linked in
    as many documents as any link of that A id, and ``count_sum`` adds up
    those numbers of documents over the links.

    Null and empty texts, and those that a vocabulary can't give back byte by
    byte, have no tokens: zeros and an empty list.  Repeated rows give
    repeated rows, a null ``doc_id`` stays null, other columns are ignored,
    and an empty table gives no rows.  ``paths`` are the ranks of a byte-level
    vocabulary and a sentencepiece model, readable on every machine.

    Texts are dealt out in blocks, and every block gets the counts of only
    those pairs that it holds.
    """
    checkpoint_dir(docs.sparkSession)
    paths = paths or tokenizer_paths()
    blocks = _in_blocks(docs)
    links = _block_links(blocks, paths).checkpoint()
    known = links.select("block", "pair").join(_link_counts(links), "pair").select("block", "pair", "n_docs", F.expr("n_docs = most").alias("best"))

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        pairs = counts["pair"].to_numpy()
        order = np.argsort(pairs)
        pairs, n_docs = pairs[order], counts["n_docs"].to_numpy()[order]
        best = counts["best"].to_numpy(zero_copy_only=False)[order].astype(np.int64)
        rows = []
        for first, part in text_slices(table["text"].combine_chunks(), SLICE_BYTES):
            words, place, text_at = _aligned(part, load_tokenizers(*paths))
            # Words only in texts without tokens hold pairs that aren't counted.
            at = np.minimum(np.searchsorted(pairs, words.pair), max(len(pairs) - 1, 0))
            sums = np.zeros((6, len(words.good)), np.int64)
            sums[:4] = words.numbers
            if len(pairs):
                sums[4] = np.bincount(words.owner, words.times * best[at], len(words.good))
                sums[5] = np.bincount(words.owner, words.times * n_docs[at], len(words.good))
            totals = [np.bincount(text_at, values[place], len(part)).astype(np.int64) for values in sums]
            bounds, names = np.searchsorted(text_at, np.arange(len(part) + 1)), words.groups
            groups = [";".join([names[w] for w in place[i:j].tolist()]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
            rows.append(pa.table([table["doc_id"].slice(first, len(part)), *totals, pa.array(groups, pa.string())], [c.split()[0] for c in COUNTS.split(", ")]))
        return pa.concat_tables(rows) if rows else table.select(["doc_id"]).slice(0, 0)

    return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score, COUNTS)


def alignment_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and a digest of the token groups of every document."""
    aligned = align_documents(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return aligned.select("*", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")).drop("groups")
