"""Accuracy of label sources without a known truth: planted error rates, the likelihood, and odd votes."""

import datetime as dt
import json

import numpy as np
import pytest

from adlens.operators.label_accuracy import label_accuracy_by_source, likeliest
from adlens.sources.schemas import MODEL_REPLIES, REVIEW_LABELS, REVIEWS

RATES = {"rating": (0.9, 0.8), "stored": (0.75, 0.95), "a": (0.85, 0.6), "b": (0.95, 0.9)}
COVER = {"rating": 0.95, "stored": 0.6, "a": 0.5, "b": 0.4}
DAY, TIME = dt.date(2026, 1, 1), dt.datetime(2026, 7, 1)


def _votes(n, seed=1):
    """Made-up votes of sources that err at the planted rates."""
    rng = np.random.default_rng(seed)
    truth = rng.random(n) < 0.7
    votes = {}
    for source, (positive, negative) in RATES.items():
        right = rng.random(n) < np.where(truth, positive, negative)
        votes[source] = np.where(rng.random(n) < COVER[source], np.where(right == truth, 1, -1), 0)
    return votes


def test_planted_rates_are_recovered(spark):
    votes = _votes(30_000)
    word = {1: "positive", -1: "negative"}
    rows = list(zip(*[votes[s].tolist() for s in RATES]))
    reviews = [(i, DAY, "p", {1: 4, -1: 2, 0: 3}[r[0]], "t") for i, r in enumerate(rows)]
    labels = [(i, word[r[1]], "other") for i, r in enumerate(rows) if r[1]]
    replies = [
        (2 * i + k, i, 1, model, json.dumps({"sentiment": word[r[2 + k]], "topic": "other"}), TIME)
        for i, r in enumerate(rows) for k, model in enumerate("ab") if r[2 + k]
    ]
    # Repeats, unknown reviews, later replies and words that are no vote must not count.
    reviews += reviews[:50]
    labels += labels[:50] + [(10**6, "negative", "other")]
    replies += [(10**6 + i, i, 2, "a", json.dumps({"sentiment": "mixed", "topic": "other"}), TIME + dt.timedelta(1)) for i in range(200) if rows[i][2]]
    found = label_accuracy_by_source(
        spark.createDataFrame(reviews, REVIEWS), spark.createDataFrame(labels, REVIEW_LABELS), spark.createDataFrame(replies, MODEL_REPLIES)).collect()
    assert {(r.source, r.model) for r in found} == {("rating", None), ("stored", None), ("model", "a"), ("model", "b")}
    for r in found:
        name = r.model or r.source
        assert r.votes == np.count_nonzero(votes[name])
        assert (r.positive_accuracy, r.negative_accuracy) == pytest.approx(RATES[name], abs=0.03)


def test_no_neighbouring_rates_are_likelier():
    votes, counts = np.unique(np.stack(list(_votes(5000).values()), axis=1), axis=0, return_counts=True)
    chance, level = likeliest(votes, counts.astype(float))

    def log_likelihood(chance, share):
        total = 0.0
        for vote, n in zip(votes, counts):
            positive, negative = share, 1 - share
            for v, (p, q) in zip(vote, chance):
                if v:
                    positive *= p if v == 1 else 1 - p
                    negative *= q if v == -1 else 1 - q
            total += n * np.log(positive + negative)
        return total

    shares = np.linspace(0.01, 0.99, 393)
    assert max(log_likelihood(chance, s) for s in shares) == pytest.approx(level, abs=0.1)
    for source in range(4):
        for truth in range(2):
            for step in (-0.02, 0.02):
                moved = chance.copy()
                moved[source, truth] = np.clip(moved[source, truth] + step, 0.001, 0.999)
                assert max(log_likelihood(moved, s) for s in shares[::8]) < level


def test_no_votes(spark):
    nothing = [spark.createDataFrame([], schema) for schema in (REVIEWS, REVIEW_LABELS, MODEL_REPLIES)]
    assert label_accuracy_by_source(*nothing).isEmpty()
