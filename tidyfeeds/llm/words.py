"""Word and shingle hashes of whole text columns, computed on Arrow buffers.

A text's words become 64-bit hashes without making one Python object per
word.  Equal words have equal hashes in every batch, task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK = 1 << 18  # bytes hashed at a time; longer words are hashed one by one
SLICE_BYTES = 4 << 20  # text per slice, so that working memory stays small
_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93
_WHITE = (32, 9, 10, 11, 12, 13)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so no two values meet)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    powers = np.full(CHUNK + 1, _BASE, np.uint64)
    powers[0] = 1
    inverse = np.full(CHUNK + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    space = np.zeros(256, bool)
    space[list(_WHITE)] = True
    return values, np.multiply.accumulate(powers), np.multiply.accumulate(inverse), space


@cache
def _plain_bytes() -> bytes:
    """ASCII punctuation read as space."""
    return bytes(32 if b < 128 and not chr(b).isalnum() else b for b in range(256))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of a text column of about ``size`` bytes each, with their first row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at, done = 0, 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield at, texts.slice(at, upto - at)
        done, at = int(ends[upto - 1]), upto


def word_hashes(texts: pa.Array, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's words begin (one more at the end).

    Words are runs of characters other than space and U+0009 to U+000D.  With
    ``plain`` letters are lower-cased and ASCII punctuation separates words.
    A null text has no words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if plain:
        texts = pc.utf8_lower(texts)
    texts = pc.binary_join_element_wise(texts.cast(pa.large_binary()), pa.scalar(b"", pa.large_binary()), pa.scalar(b" ", pa.large_binary()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first = int(offsets[0])
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[first : int(offsets[-1])]
    if plain:
        data = np.frombuffer(data.tobytes().translate(_plain_bytes()), np.uint8)
    values, powers, inverse, space = _tables()
    hashes, starts, at = [], [], 0
    while at < len(data):
        part = data[at : at + CHUNK]
        blank = space[part]
        if at + CHUNK < len(data):
            gaps = np.flatnonzero(blank[::-1][:4096])
            last = len(part) - int(gaps[0]) if len(gaps) else int(np.flatnonzero(blank)[-1]) + 1 if blank.any() else 0
            if not last:  # a word that fills the chunk
                rest = at + CHUNK
                while not len(gaps := np.flatnonzero(space[data[rest : rest + CHUNK]])):
                    rest += CHUNK
                rest += int(gaps[0])
                hashes.append(np.array([xxhash.xxh64_intdigest(data[at:rest].tobytes())], np.uint64))
                starts.append(np.array([at], np.int64))
                at = rest
                continue
            part, blank = part[:last], blank[:last]
        edges = np.flatnonzero(np.diff(blank, prepend=True, append=True))
        begin, end = edges[::2], edges[1::2]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * powers[: len(part)], out=total[1:])
        hashes.append(mix((total[end] - total[begin]) * inverse[begin]))
        starts.append(begin + at)
        at += len(part)
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets - first)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words of each text, and where each text's begin.

    A text of fewer words has no shingle.
    """
    counts = np.maximum(np.diff(bounds) - (size - 1), 0)
    where = np.concatenate([[0], np.cumsum(counts)])
    if len(words) < size:
        return np.empty(0, np.uint64), where
    n = len(words) - size + 1
    total = words[:n].copy()
    for k in range(1, size):
        total *= np.uint64(_BASE)
        total += words[k : k + n]
    keep = np.ones(n + size, bool)  # runs that begin in the last words of a text leave it
    for k in range(1, size):
        inside = bounds[1:] - k
        keep[inside[inside >= bounds[:-1]]] = False
    return mix(total[keep[:n]]), where
