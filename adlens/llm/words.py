"""Words of whole texts, as SQL expressions and as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. ``cut`` finds the words of a batch of texts in
one vectorised pass over their UTF-8 bytes and gives every word a 64-bit key:
equal words get equal keys, and different words differ but for the chance
collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 17  # texts are cut in pieces of about this size, to bound temporary arrays
PORTION = 1 << 20  # characters measured together where each word takes many bytes of temporary arrays
_STEP = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_STEP_BACK = pow(_STEP, -1, 1 << 64)


def word_count(text: Column) -> Column:
    """Number of words of a text column as bigint; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(of: int, n: int) -> np.ndarray:
    """The first ``n`` powers, modulo 2**64."""
    out = np.full(n, of, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Words(NamedTuple):
    """Words of a batch in order; ``text`` is each word's text number."""

    keys: np.ndarray
    text: np.ndarray
    n_texts: int

    def bounds(self) -> np.ndarray:
        """Text i holds the words from bounds[i] up to bounds[i + 1]."""
        return np.searchsorted(self.text, np.arange(self.n_texts + 1))


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte of every word of a UTF-8 byte array."""
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
    turns = np.diff(inside)
    return np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)


def span_keys(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit key of the bytes of each span."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[raw] * _powers(_STEP, len(raw)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_STEP_BACK, len(raw))[starts])


def pieces(texts: Iterable[str | None], lower: bool = False) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """(first text number, number of texts, joined bytes, start of each text), whole texts at a time."""
    held, first, size = [], 0, 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        held.append(data.lower() if lower else data)
        size += len(data) + 1
        if size >= CHUNK_BYTES:
            yield _joined(first, held)
            first, held, size = first + len(held), [], 0
    if held:
        yield _joined(first, held)


def portions(texts: pd.Series) -> list[slice]:
    """Consecutive parts of a batch, of about ``PORTION`` characters or one longer text each; at least one part."""
    upto = texts.str.len().fillna(0).to_numpy(np.int64).cumsum() // PORTION
    cuts = [0, *(np.flatnonzero(np.diff(upto)) + 1).tolist(), len(texts)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def _joined(first: int, held: list[bytes]) -> tuple[int, int, bytes, np.ndarray]:
    starts = np.cumsum([0] + [len(x) + 1 for x in held[:-1]])
    return first, len(held), b"\n".join(held), starts


def cut(texts: Iterable[str | None], lower: bool = False) -> Words:
    """Words of all ``texts``; ``lower`` puts A-Z in lower case first. A null text has none."""
    keys, owners, n = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for first, count, joined, at in pieces(texts, lower):
        raw = np.frombuffer(joined, np.uint8)
        starts, ends = word_spans(raw)
        keys.append(span_keys(raw, starts, ends))
        owners.append(first + np.searchsorted(at, starts, side="right") - 1)
        n = first + count
    return Words(np.concatenate(keys), np.concatenate(owners), n)


def sequences(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, key) of every run of ``length`` words that lies within one text."""
    n = len(words.keys) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    size = len(words.keys)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(words.keys * _powers(_STEP, size), out=sums[1:])
    total = (sums[length:] - sums[:-length]) * _powers(_STEP_BACK, n)
    at = np.flatnonzero(words.text[:n] == words.text[length - 1:])
    return at, mix(total[at])
