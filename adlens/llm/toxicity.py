"""Toxicity scores from subword embeddings.

A text is the bag of its words' character sequences, word ends included. Their
embeddings are averaged and fed to a linear softmax; embeddings and softmax are
trained together. A misspelt insult still shares most of its sequences, and so
their vectors, with the spellings seen in training.

Most sequences say nothing about toxicity, and their many small errors would
hide the few that do. So only those are learned that toxic texts hold clearly
more or less often than others. What the rest adds to an average by chance
shrinks with the root of a text's length, so the average is multiplied by that
root: a long text needs more insults than a short one, but not as great a share.

Since the softmax is linear, each sequence's part in the score is one number.
Scoring a text is then an average of table look-ups, whatever its length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.words import mix, pieces

TRAINING_TEXTS = 2_000  # labelled texts that training takes at most, as many of each label as there are
BUCKETS = 1 << 17
LENGTHS = (3, 4, 5)
DIMENSIONS = 8
EPOCHS = 8
LEAST_DEVIATIONS = 4  # between a sequence's share of toxic and of other texts; of all buckets, chance alone takes about eight so far
SCALE = 1.8  # of the averaged vector: a few words decide, so averages are small
RATE = 0.3


def _subwords(raw: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(first byte, bucket) of all sequences; white space may stand only at their ends."""
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    letters = np.where(space, 32, raw).astype(np.uint64) + np.uint64(1)
    found, code = [], letters
    blocked = np.zeros(len(raw), bool)
    for length in range(2, max(LENGTHS) + 1):
        n = max(0, len(raw) - length + 1)
        code = code[:n] * np.uint64(0x100000001B3) + letters[length - 1:]
        blocked = blocked[:n] | space[length - 2:][:n] if length > 2 else blocked[:n]
        if length in LENGTHS:
            at = np.flatnonzero(~blocked)
            found.append((at, (mix(code[at]) >> np.uint64(47)).astype(np.int64)))
    return found


class Bag(NamedTuple):
    """Distinct buckets of a text and their shares, times the root of its length."""

    buckets: np.ndarray
    shares: np.ndarray


def bag(text: str | None) -> Bag:
    raw = np.frombuffer(b" " + (text or "").encode().lower() + b" ", np.uint8)
    all_buckets = np.concatenate([buckets for _, buckets in _subwords(raw)])
    buckets, times = np.unique(all_buckets, return_counts=True)
    return Bag(buckets.astype(np.int32), (times / np.sqrt(max(1, len(all_buckets)))).astype(np.float32))


class Model(NamedTuple):
    """Score of a text: logistic of ``bias`` plus the mean of its sequences' ``parts``, times the root of their number."""

    parts: np.ndarray
    bias: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        sums, times = np.zeros(len(texts)), np.zeros(len(texts))
        for first, n, joined, starts in pieces(texts, lower=True):
            for at, buckets in _subwords(np.frombuffer(b" " + joined + b" ", np.uint8)):
                owner = np.searchsorted(starts, at, side="right") - 1
                sums[first:first + n] += np.bincount(owner, self.parts[buckets], n)
                times[first:first + n] += np.bincount(owner, minlength=n)
        return 1 / (1 + np.exp(-np.clip(sums / np.sqrt(np.maximum(times, 1)) + self.bias, -50, 50)))


def _telling(bags: list[Bag], toxic: np.ndarray) -> np.ndarray:
    """Which buckets toxic texts hold clearly more or less often than others."""
    def texts_with(label: bool) -> np.ndarray:
        return np.bincount(np.concatenate([x.buckets for x, y in zip(bags, toxic) if y == label]), minlength=BUCKETS)

    with_label, without = texts_with(True), texts_with(False)
    n, m = np.count_nonzero(toxic), np.count_nonzero(~toxic)
    everywhere = (with_label + without) / (n + m)
    deviation = np.sqrt(everywhere * (1 - everywhere) * (1 / n + 1 / m))
    return np.abs(with_label / n - without / m) > LEAST_DEVIATIONS * deviation


def train(bags: list[Bag], toxic: np.ndarray, share: float, seed: int = 7) -> Model:
    """Fit embeddings and softmax together by adaptive gradient steps, text by text.

    ``share`` of all labelled texts are toxic; the bias allows for the
    training texts having another share. With one label alone every text gets
    that label's prior.
    """
    prior = np.log((share + 1e-3) / (1 - share + 1e-3))
    if toxic.all() or not toxic.any():
        return Model(np.zeros(BUCKETS, np.float32), float(prior))
    telling = _telling(bags, toxic)
    bags = [Bag(x.buckets[telling[x.buckets]], x.shares[telling[x.buckets]]) for x in bags]
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (2, DIMENSIONS)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    vector_steps, softmax_steps = np.full(BUCKETS, 1e-4, np.float32), 1.0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(bags)).tolist():
            buckets, shares = bags[i]
            mean = SCALE * (shares @ vectors[buckets])
            odds = softmax @ mean + bias
            chance = np.exp(odds - odds.max())
            error = chance / chance.sum()
            error[int(toxic[i])] -= 1
            back = error @ softmax
            pull = SCALE * shares
            vector_steps[buckets] += pull**2 * float(back @ back)
            vectors[buckets] -= (RATE * pull / np.sqrt(vector_steps[buckets]))[:, None] * back
            slope = np.outer(error, mean)
            softmax_steps += float((slope**2).sum())
            softmax -= RATE / np.sqrt(softmax_steps) * slope
            bias -= RATE / np.sqrt(softmax_steps) * error
    sampled = np.log(toxic.mean() / (1 - toxic.mean()))
    vectors[~telling] = 0
    return Model((SCALE * vectors @ (softmax[1] - softmax[0])).astype(np.float32), float(bias[1] - bias[0] - sampled + prior))


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model to the texts of ``docs`` that ``labels`` (doc_id, toxic) covers.

    At most ``TRAINING_TEXTS`` are used, half of each label where there are
    enough, chosen by hashed id, so reruns agree. Without labels every text
    scores close to 0.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")  # labels of other documents say nothing here
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    halves = [known.where(which).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS // 2) for which in ("toxic > 0", "toxic <= 0")]
    chosen = halves[0].union(halves[1])

    @F.pandas_udf("buckets binary, shares binary")
    def bags(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[x.tobytes() for x in bag(text)] for text in texts], columns=["buckets", "shares"])

    rows = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", bags("text").alias("bag")).select("doc_id", "toxic", "bag.*").toPandas()
    rows = rows.sort_values(["doc_id", "buckets"])
    found = [Bag(np.frombuffer(a, np.int32), np.frombuffer(b, np.float32)) for a, b in zip(rows["buckets"], rows["shares"])]
    return train(found, rows["toxic"].to_numpy() > 0, share)


def score_texts(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, score) of every row of ``docs`` (doc_id, text).

    Nothing is learned from the rows held out. The score is the probability
    that a text is toxic. Null and empty texts get that of a text without
    words. Repeated rows are scored alike; other columns are ignored; no rows
    give none.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = learn(rows.where("not held_out"), labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return rows.select("doc_id", "held_out", score("text").alias("score"))
