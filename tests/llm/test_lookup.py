"""The corpus-wide look-up with many small batches and ranges of keys, on small made-up texts."""

import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from adlens.llm import language_model, lookup, repeated_passages


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{i}" for i in rng.zipf(1.3, 200) % 500) for _ in range(30)]
    texts += [texts[3], texts[7] + " more", "again " * 300, "again " * 200, "", None]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _rows(docs):
    scores = language_model.score_texts(docs, F.col("doc_id") % 5 == 1).collect()
    kept = repeated_passages.remove_repeats(docs).collect()
    return sorted((r.doc_id, r.n_known, r.train_tokens, round(r.score, 6)) for r in scores), sorted(map(tuple, kept))


def test_results_do_not_depend_on_batches_and_ranges(docs, monkeypatch):
    whole = _rows(docs)
    monkeypatch.setattr(lookup, "BATCH_BYTES", 4000)
    monkeypatch.setattr(lookup, "RANGE_KEYS", 2000)
    assert _rows(docs) == whole


def test_numbers_return_as_they_were():
    rng = np.random.default_rng(1)
    for n in (0, 1, 300, 70_000):
        keys = np.unique(rng.integers(0, 1 << 64, n, dtype=np.uint64))
        assert (lookup.unpack(lookup.pack(keys)) == keys).all()
        numbers = rng.integers(-(1 << 63), (1 << 63) - 1, n)
        assert (lookup.unpack_numbers(*lookup.pack_numbers(numbers)) == numbers).all()


def test_keys_take_as_much_room_in_ten_times_as_many_ranges():
    step = np.uint64(1 << 15)
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 64, 1 << 20, dtype=np.uint64) // step * step)

    def size(ranges):
        return sum(len(lookup.pack(part)) for part in np.array_split(keys, ranges))

    assert size(1000) < 1.05 * size(100) < 1.05 * 4.2 * len(keys)


def test_megabytes_of_one_repeated_word_take_seconds():
    n = 4 << 20
    texts = pd.Series(["so " * (n // 24)] * 3 + ["so " * (n // 3 - n // 8)])
    batch = pd.DataFrame({"doc_id": range(4), "text": texts})
    started = time.process_time()
    got = repeated_passages.without_passages(batch, np.zeros(1, np.int64), 13)
    assert got["n_removed"].tolist() == [0, *got["n_words"][1:]]
    assert time.process_time() - started < 20
