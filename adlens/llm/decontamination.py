"""Documents that contain passages of a benchmark, a few substituted words allowed.

Spaced seeds find the places to look at: under a fixed mask only some of the
words in a span count, so a substituted word under a gap doesn't hide a match.
Seeds of documents and benchmark are joined by hash, and the words around every
hit are compared: a leak is a stretch of ``WINDOW`` words (or the whole item, if
it is shorter) of which at least ``share`` are equal, place by place. Items of
fewer than ``EXACT_BELOW`` words must be equal throughout.

Most seeds of a corpus occur in no benchmark. A bitmap of fixed size drops
nearly all of them where they are read; the join decides about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from adlens.llm.words import Words, cut, mix, portions

# Words that count in a span. Together they hit every stretch and every shorter item, wherever the accepted substitutions are.
SEEDS = ("11111", "110111", "11010011")
WINDOW = 13
REACH = WINDOW - 1 + max(map(len, SEEDS))  # words after the seed's first one that a stretch can hold
EXACT_BELOW = 8
LEAST_WORDS = 5  # shorter items, such as "yes" or "in the morning", stand in any number of clean documents
BITS = 24

HITS = "row long, seed long, around array<int>"


def _seeds(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(first word, key) of every seed that lies within one text."""
    for number, seed in enumerate(SEEDS):
        n = max(0, len(words.keys) - len(seed) + 1)
        total = np.full(n, number + 1, np.uint64)
        for i, counts in enumerate(seed):
            if counts == "1":
                total = mix(total + words.keys[i:i + n])
        at = np.flatnonzero(words.text[:n] == words.text[len(seed) - 1:][:n])
        yield at, total[at]


def _slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> np.uint64(64 - BITS)).astype(np.int64), (keys & np.uint64((1 << BITS) - 1)).astype(np.int64)


def _has(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> 3] >> (7 - (slots & 7))) & 1 > 0


def _around(words: Words, at: np.ndarray) -> np.ndarray:
    """Short keys of the words near each place, 0 beyond the ends of its text."""
    places = at[:, None] + np.arange(1 - WINDOW, REACH + 1)
    inside = (places >= 0) & (places < len(words.keys))
    places = np.where(inside, places, at[:, None])
    inside &= words.text[places] == words.text[at][:, None]
    return np.where(inside, (words.keys[places] >> np.uint64(33)).astype(np.int32) | 1, 0)


def _scan(known: np.ndarray | None = None, least_words: int = 0):
    """Reader of (row, text) frames that returns their seeds, only those in the bitmap ``known`` if given."""
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (whole.iloc[part] for whole in frames for part in portions(whole["text"])):
            words, rows = cut(frame["text"], lower=True), frame["row"].to_numpy()
            long_enough = np.diff(words.bounds()) >= least_words
            for at, keys in _seeds(words):
                kept = long_enough[words.text[at]]
                if known is not None:
                    first, second = _slots(keys)
                    kept &= _has(known, first) & _has(known, second)
                at, keys = at[kept], keys[kept]
                yield pd.DataFrame({"row": rows[words.text[at]], "seed": keys.view(np.int64), "around": pd.Series(list(_around(words, at)), dtype=object)})

    return scan


@F.pandas_udf(IntegerType())
def _equal_words(ours: pd.Series, theirs: pd.Series, share: pd.Series) -> pd.Series:
    """Most equal words in any stretch, a shorter item's missing words included; null if they are too few for a leak."""
    if not len(ours):
        return pd.Series([], dtype="Int32")
    a, b = np.stack(ours.to_list()), np.stack(theirs.to_list())
    item = np.minimum((b != 0).sum(axis=1), WINDOW)
    sums = np.cumsum(np.pad((a == b) & (b != 0), ((0, 0), (1, 0))), axis=1)
    best = (sums[:, WINDOW:] - sums[:, :-WINDOW]).max(axis=1)
    enough = best >= np.where(item < EXACT_BELOW, item, np.ceil(share.iloc[0] * item))
    return pd.Series(best + WINDOW - item, dtype="Int32").where(enough)


def find_leaks(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """(doc_id, text_key, item_id, equal_words) for each document and benchmark item it contains.

    ``docs`` has doc_id and text, ``items`` item_id and text. A-Z and a-z are
    alike. Null and empty texts contain nothing; items of fewer than
    ``LEAST_WORDS`` words are not searched for. text_key tells apart documents
    of one id; repeated rows give one row, and a null id stays null. Other
    columns are ignored.
    """
    numbered = items.where("text is not null").select(F.xxhash64("item_id", "text").alias("row"), "item_id", "text").distinct()
    passages = numbered.select("row", "text").mapInPandas(_scan(least_words=LEAST_WORDS), HITS)
    slots = passages.select(F.explode(F.array(
        F.shiftrightunsigned("seed", 64 - BITS), F.col("seed").bitwiseAND(F.lit((1 << BITS) - 1)))).alias("slot")).distinct()
    known = np.zeros(1 << BITS, bool)
    known[slots.toPandas()["slot"].to_numpy(np.int64)] = True  # at most 2**BITS numbers

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    rows = keyed.select(F.xxhash64("doc_id", "text_key").alias("row"), "text")
    hits = rows.mapInPandas(_scan(np.packbits(known)), HITS)
    theirs = passages.select("seed", F.col("row").alias("item"), F.col("around").alias("passage"))
    equal = hits.join(theirs, "seed").select("row", "item", _equal_words("around", "passage", F.lit(share)).alias("equal_words"))
    found = equal.where("equal_words IS NOT NULL").groupBy("row", "item").agg(F.max("equal_words").alias("equal_words"))
    named = found.join(numbered.select(F.col("row").alias("item"), "item_id"), "item")
    ids = keyed.select("doc_id", "text_key", F.xxhash64("doc_id", "text_key").alias("row"))
    return ids.join(named, "row").select("doc_id", "text_key", "item_id", "equal_words").distinct()


def without_leaks(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """``docs`` without the documents that contain a passage of ``items``; all columns stay."""
    leaks = find_leaks(docs, items, share).select(F.col("doc_id").alias("leaked id"), F.col("text_key").alias("leaked text")).distinct()
    same = docs["doc_id"].eqNullSafe(leaks["leaked id"]) & (F.xxhash64(docs["text"]) == leaks["leaked text"])
    return docs.join(leaks, same, "left_anti")
