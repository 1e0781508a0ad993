"""Find credentials in texts: key patterns plus windows of high entropy.

Four kinds of span are found, all in code points with an exclusive end:

- ``assign``: a value assigned to a password, secret, token or API key;
- ``access``: an access-key id;
- ``hex``: a long run of hexadecimal digits;
- ``entropy``: part of any other long unbroken string whose characters look
  drawn at random.  A window slides over the string, and the counts of its
  characters are updated one character at a time.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_MIN, ACCESS_MIN, HEX_MIN = 6, 20, 24
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
# Any access-key id or hexadecimal run of the wanted length lies in such a run.
LONG_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# Character class of a string: its alphabet and the least entropy, in bits a
# character, at which a window of 20 looks random.
CLASSES = (
    (re.compile(r"[0-9]+"), math.inf),
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.0),
    (re.compile(r"[0-9A-Z]+|[0-9a-z]+"), 3.6),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.8),
)
# Strings that look random but are no secrets: placeholders, alphabets,
# identifiers in the 8-4-4-4-12 form, paths and joined words.
ALLOWED = (
    r"(?i)example|placeholder|changeme|xxxx|abcdefgh|12345678",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^/?([A-Za-z]+[0-9]{0,4}[/_-]+)+[A-Za-z]*[0-9]*/?$",
)

Span = tuple[int, int, str]


def random_windows(run: str, least: float, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Maximal spans of ``run`` covered by windows of at least ``least`` bits a character."""
    part = [0.0] + [c / window * math.log2(window / c) for c in range(1, window + 1)]
    counts = Counter(run[:window])
    bits = sum(part[c] for c in counts.values())
    begin = end = -1
    for at in range(len(run) - window + 1):
        if at:
            for char, step in ((run[at - 1], -1), (run[at + window - 1], 1)):
                bits -= part[counts[char]]
                counts[char] += step
                bits += part[counts[char]]
        if bits >= least - 1e-9:
            if at > end:
                if end > 0:
                    yield begin, end
                begin = at
            end = at + window
    if end > 0:
        yield begin, end


def uncovered(begin: int, end: int, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """The parts of ``begin`` to ``end`` that the sorted ``spans`` leave free."""
    for start, stop, _ in spans:
        if start >= end:
            break
        if start > begin:
            yield begin, start
        begin = max(begin, stop)
    if begin < end:
        yield begin, end


def find_secrets(text: str, allowed: Iterable[re.Pattern] = ()) -> list[Span]:
    """All spans of a text as (start, end, kind), by start and then by kind.

    Patterns are searched from the left, each kind by itself, without
    overlaps; a match that is too short is dropped with all it covers.  The
    allow list only silences ``entropy`` spans.  Those never overlap another
    kind: where they would, what the other spans leave of them is reported.
    """
    found: list[Span] = []
    if "=" in text or ":" in text:
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGN_MIN]
    runs = [(m.start(), m[0]) for m in LONG_RUN.finditer(text)]
    for at, run in runs:
        for kind, pattern, least in (("access", ACCESS, ACCESS_MIN), ("hex", HEX, HEX_MIN)):
            found += [(at + m.start(), at + m.end(), kind) for m in pattern.finditer(run) if len(m[0]) >= least]
    known = sorted(found)
    for at, run in runs:
        if any(p.search(run) for p in allowed):
            continue
        least = next(bits for alphabet, bits in CLASSES if alphabet.fullmatch(run))
        for begin, end in random_windows(run, least):
            found += [(*rest, "entropy") for rest in uncovered(at + begin, at + end, known)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _compiled(allowed: Iterable[str]) -> list[re.Pattern]:
    return [re.compile(p) for p in allowed]


def scan_secrets(docs: DataFrame, allowed: Iterable[str] = ALLOWED) -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, an array of (start, end, kind).

    Whole texts are scanned.  A null or empty text has no secrets; repeated
    rows give repeated rows; other columns are ignored.
    """
    allowed = tuple(allowed)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        patterns = _compiled(allowed)
        for batch in batches:
            spans = [[{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(t or "", patterns)] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "secrets": spans})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        scan, "doc_id long, secrets array<struct<start:long,end:long,kind:string>>"
    )


def mask_text(text: str, spans: list[Span], mask: str = "[SECRET]") -> str:
    """The text with every span, and every run of overlapping spans, replaced by ``mask``."""
    out, done = [], 0
    for start, end, _ in spans:
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]", allowed: Iterable[str] = ALLOWED) -> DataFrame:
    """The documents, all columns and rows kept, with the secrets in ``text`` masked.

    ``n_chars``, where present, is counted anew for changed texts.  Null texts
    stay null.
    """
    allowed = tuple(allowed)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        patterns = _compiled(allowed)
        return texts.map(lambda t: t if t is None else mask_text(t, find_secrets(t, patterns), mask))

    out = docs.withColumn("text", masked("text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts a kind, all spans as text, and a digest of the pattern spans."""
    found = scan_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
        count("entropy").alias("n_entropy"),
    )
