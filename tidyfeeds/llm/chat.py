"""Format conversations as training texts under a token budget.

A conversation longer than the budget becomes several windows of whole turns.
Every window opens with the system turn and repeats the last turns of the
window before, so that no answer stands without its context.  A loss mask
marks the assistant texts to learn from; repeated ones are masked out, so
each is learned once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUDGET = 1024
HISTORY = 256
OPEN, CLOSE, END = "<|", "|>", "<|end|>"
TURN = re.compile(r"<\|([^|]*)\|>\n([^|]*)<\|end\|>\n")
WINDOWS = (
    "conv_id long, window int, first_turn int, n_turns int, n_repeated int, n_tokens long, "
    "text string, loss array<struct<start:long,end:long>>"
)
DIGESTS = pa.schema({
    "conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
    "loss_sha256": pa.string(), "formatted_chars": pa.int64(), "n_windows": pa.int64(),
})


class Window(NamedTuple):
    begin: int  # first new turn
    end: int
    shown: int  # first turn shown after the system turn; from here to begin turns are repeated


def escape(text: str) -> str:
    """The text without any control string; ``unescape`` restores it."""
    return text.replace("\\", "\\\\").replace("|", "\\p")


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", lambda m: "|" if m[1] == "p" else m[1], text)


def choose_windows(tokens: list[int], budget: int, history: int, system: int) -> list[Window]:
    """Spans of whole turns within the budget, chosen on the prefix sums of the turns' tokens.

    ``system`` leading turns are part of every window.  Repeated turns take up
    to ``history`` tokens, and only what the next turn leaves free.  A turn
    that alone exceeds the budget gets a window of its own.
    """
    sums = np.concatenate([[0], np.cumsum(tokens, dtype=np.int64)])
    free = budget - int(sums[system])
    windows, begin, shown = [], 0, system
    while begin < len(tokens):
        used = int(sums[max(begin, system)] - sums[shown])
        end = int(np.searchsorted(sums, sums[max(begin, system)] + free - used, side="right")) - 1
        end = min(max(end, begin + 1, min(system + 1, len(tokens))), len(tokens))
        windows.append(Window(begin, end, shown))
        if end < len(tokens):
            room = min(history, free - int(tokens[end]))
            shown = end if room <= 0 else max(system, int(np.searchsorted(sums, sums[end] - room, side="left")))
        begin = end
    return windows


def format_conversation(roles: list[str], texts: list[str], budget: int, history: int) -> Iterator[dict]:
    """The windows of one conversation, as rows without its id."""
    system = int(bool(roles) and roles[0] == "system")
    tokens = [len(t.split()) + 1 for t in texts]
    for number, (begin, end, shown) in enumerate(choose_windows(tokens, budget, history, system)):
        turns = range(end) if not begin else [*range(system), *range(shown, end)]
        parts, loss, at = [], [], 0
        for turn in turns:
            head = f"{OPEN}{escape(roles[turn])}{CLOSE}\n"
            body = escape(texts[turn])
            if turn >= begin and roles[turn] == "assistant":
                loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts += [head, body, END, "\n"]
            at += len(head) + len(body) + len(END) + 1
        yield {
            "window": number, "first_turn": begin, "n_turns": len(turns), "n_repeated": len(turns) - (end - begin),
            "n_tokens": sum(tokens[t] for t in turns), "text": "".join(parts), "loss": loss,
        }


def format_chats(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Training windows of all conversations, one row each.

    Turns are ordered by ``turn``, nulls first, and ties by role and text.
    Null roles and texts count as empty, and repeated rows as turns of their
    own.  Rows with a null ``conv_id`` form one conversation.  Columns other
    than ``conv_id``, ``turn``, ``role`` and ``text`` are ignored.  Tokens are
    words, plus one a turn for its markers.  All turns of a conversation meet
    in one task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                {"conv_id": conv, **row}
                for conv, roles, texts in zip(batch["conv_id"], batch["roles"], batch["texts"], strict=True)
                for row in format_conversation(list(roles), list(texts), budget, history)
            ]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in WINDOWS.split(", ")])

    return grouped.select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts")).mapInPandas(windows, WINDOWS)


def read_windows(texts: list[str], repeated: list[int], losses: list[list[dict]]) -> tuple[list[tuple[str, str]], str]:
    """Turns and learned text of a conversation, read back from its formatted windows."""
    turns, learned = [], []
    for text, skip, loss in zip(texts, repeated, losses, strict=True):
        turns += [(unescape(m[1]), unescape(m[2])) for m in TURN.finditer(text)][skip:]
        learned += [unescape(text[s["start"] : s["end"]]) for s in loss]
    return turns, "".join(learned)


def digest_chats(windows: DataFrame) -> DataFrame:
    """One row per conversation with digests of its turns and of its learned text.

    Both are read back from the formatted windows, which proves that
    formatting lost nothing.
    """
    window = F.struct("window", "text", "n_repeated", "loss")
    grouped = windows.groupBy("conv_id").agg(F.array_sort(F.collect_list(window)).alias("w"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns, learned = read_windows(row["text"], row["n_repeated"], row["loss"])
                whole = "".join(f"{role}\n{text}\n" for role, text in turns)
                size = sum(map(len, row["text"]))
                rows.append((row["conv_id"], len(turns), sha(whole), len(learned), sha(learned), size, len(row["text"])))
            yield pa.RecordBatch.from_pylist([dict(zip(DIGESTS.names, row, strict=True)) for row in rows], DIGESTS)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long"
    return grouped.select("conv_id", "w.text", "w.n_repeated", "w.loss").mapInArrow(digest, schema)
