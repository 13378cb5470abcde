"""Corpus-wide facts about the keys of each batch of documents.

Many steps need, for every word or phrase of a document, something that only
the whole corpus knows: how often it occurs, or whether an earlier document has
it. Collecting these facts in one place does not work at scale. Here the
documents are dealt into batches of bounded size, and

1. each batch lists its distinct keys once, so a key that fills the corpus is
   sent once per batch and not once per occurrence;
2. the keys are dealt by value into ranges, each of which merges what all
   batches say about its keys and answers every batch;
3. each batch meets its answers again and finishes its documents.

A task holds one batch, or one range of keys, and nothing goes to the driver.
Keys and answers travel as packed arrays, a row for each batch and range.

A key needs no more bits than tell it from the corpus's other keys: see
``key_bits``. What is packed takes about as many bits as it has information.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_ID = (1 << 63) - 1  # stands for a null doc_id inside the steps
BATCH_BYTES = 8 << 20
RANGE_KEYS = 1 << 22
BYTES_PER_KEY = 6  # of text: about one word
ROW_BYTES = 16  # that a row counts for besides its text, so that empty texts are dealt out too


def _deflate(numbers: np.ndarray) -> bytes:
    """The numbers' bytes, first all lowest ones and so on, each such plane with a Huffman code of its own."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -zlib.MAX_WBITS, zlib.DEF_MEM_LEVEL, zlib.Z_RLE)
    planes = numbers.view(np.uint8).reshape(len(numbers), -1).T if len(numbers) else ()
    parts = [packer.compress(plane.tobytes()) + packer.flush(zlib.Z_BLOCK) for plane in planes]
    return b"".join(parts) + packer.flush()


def _inflate(data: bytes, kind: np.dtype) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data, -zlib.MAX_WBITS), np.uint8).reshape(kind.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys, as the gaps between them."""
    return _deflate(np.diff(keys, prepend=np.uint64(0)))


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(_inflate(data, np.dtype(np.uint64)), dtype=np.uint64)


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """The distinct ones of any whole numbers, and for each number its place among them."""
    values, places = np.unique(numbers.astype(np.int64), return_inverse=True)
    return pack(values.view(np.uint64)), _deflate(places.astype(np.min_scalar_type(len(values))))


def unpack_numbers(values: bytes, places: bytes) -> np.ndarray:
    found = unpack(values).view(np.int64)
    return found[_inflate(places, np.min_scalar_type(len(found)))]


def text_bytes(docs: DataFrame, text: str) -> int:
    """Size of a document table: bytes of its texts and a few for every row."""
    return docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES)).first()[0] or 0


def key_bits(size: int, keys_per_word: float) -> int:
    """Bits of a key with which a new one meets any key of the corpus by chance less than once in a million times."""
    return min(64, int(size * keys_per_word / BYTES_PER_KEY).bit_length() + 20)


@dataclass(frozen=True)
class Lookup:
    """What a step asks and answers.

    keys: documents of a batch -> (sorted distinct keys, a whole number for each).
    merge: (distinct keys, which of them each entry has, its number)
        -> (an answer for each entry, facts of this range for every batch).
    finish: (documents, answers in the order of ``keys``, facts summed over all
        ranges) -> result rows.
    """

    keys: Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray]]
    merge: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    finish: Callable[[pd.DataFrame, np.ndarray, np.ndarray], pd.DataFrame]


def look_up(docs: DataFrame, size: int, spread: list[str], step: Lookup, schema: str, keys_per_word: float = 1.0) -> DataFrame:
    """Run ``step`` over all ``docs``, ``size`` bytes by ``text_bytes``; ``spread`` are the columns that decide a row's batch."""
    batches = size // BATCH_BYTES + 1
    ranges = int(size * keys_per_word // BYTES_PER_KEY // RANGE_KEYS) + 1
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    dealt = docs.withColumn("batch", F.pmod(F.xxhash64(*spread), F.lit(batches)))

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        keys, numbers = step.keys(rows)
        cuts = np.searchsorted(_range_of(keys, ranges), np.arange(ranges + 1))
        packed = [pack_numbers(numbers[a:b]) for a, b in zip(cuts, cuts[1:])]
        return pd.DataFrame({
            "part": np.arange(ranges),
            "batch": rows["batch"].iloc[0],
            "keys": [pack(keys[a:b]) for a, b in zip(cuts, cuts[1:])],
            "values": [values for values, _ in packed],
            "places": [places for _, places in packed],
        })

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        held = [unpack(x) for x in rows["keys"]]
        numbers = np.concatenate([unpack_numbers(*x) for x in zip(rows["values"], rows["places"])])
        cuts = np.cumsum([len(x) for x in held])[:-1]
        distinct, which = np.unique(np.concatenate(held), return_inverse=True)
        answers, facts = step.merge(distinct, which, numbers)
        packed = [pack_numbers(x) for x in np.split(answers, cuts)]
        return pd.DataFrame({
            "batch": rows["batch"],
            "part": rows["part"],
            "values": [values for values, _ in packed],
            "places": [places for _, places in packed],
            "facts": [facts.astype(np.int64)] * len(rows),
        })

    def finish(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        replies = replies.sort_values("part")
        answers = np.concatenate([unpack_numbers(*x) for x in zip(replies["values"], replies["places"])])
        return step.finish(rows, answers, np.sum(np.stack(replies["facts"].to_list()), axis=0))

    asked = dealt.groupBy("batch").applyInPandas(ask, "part long, batch long, keys binary, values binary, places binary")
    answered = asked.groupBy("part").applyInPandas(answer, "batch long, part long, values binary, places binary, facts array<long>")
    done = dealt.groupBy("batch").cogroup(answered.groupBy("batch")).applyInPandas(finish, schema)
    return done.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def _range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    return (((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int64)
