"""Scores of texts under a smoothed n-gram model, run as a weighted backoff automaton.

Every n-gram counted in the training texts is an arc: it leads from the state
of its context to the state of its longest suffix that is a context, and weighs
the smoothed log10 probability of its last word. A state without an arc for the
next word passes on along its failure arc to the state of the shorter context,
at the price of the weight it keeps back. One walk over a text from left to
right thus gives its log probability.

The model may be far larger than a task: each batch of documents gets, through
``lookup``, the corpus counts of exactly the n-grams it holds, and builds only
the part of the automaton that its own texts can reach.

Probabilities: the unigram level is (c + 1/2) / (N + (V + 1) / 2), for N
training tokens, V distinct ones and one class of unknown words. A longer
context seen c times gives its own relative frequencies the weight
``trust(c)`` and the shorter context the rest, so each level sums to one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.lookup import Lookup, key_bits, look_up, text_bytes
from adlens.llm.words import Words, cut, sequences

END = np.uint64(0x5DEECE66D)  # stands for the end of a text
STRETCH = 1 << 16  # tokens of a text that the walk holds as Python numbers at a time

SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def trust(seen: np.ndarray) -> np.ndarray:
    """Weight of the relative frequencies after a context seen so many times.

    New words keep turning up after a context, ever more slowly; the weight
    grows with the count accordingly.
    """
    return 1 / (1 + 9 * np.maximum(seen, 1).astype(float) ** -0.3)


def _tokens(texts: pd.Series) -> Words:
    """Words with A-Z in lower case, and an end after each text."""
    words = cut(texts, lower=True)
    last = words.bounds()[1:] + np.arange(words.n_texts)
    keys = np.full(len(words.keys) + words.n_texts, END, np.uint64)
    text = np.zeros(len(keys), np.int64)
    at = np.arange(len(words.keys)) + words.text
    keys[at], text[at], text[last] = words.keys, words.text, np.arange(words.n_texts)
    return Words(keys, text, words.n_texts)


def _single(bits: int) -> np.uint64:
    """The lowest of a key's ``bits``: it tells single words from longer n-grams."""
    return np.uint64(1 << (64 - bits))


def _sequence_keys(tokens: Words, order: int, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(last token, key of so many bits) of every n-gram, for each length up to ``order``."""
    single = _single(bits)
    rest = ~(single | (single - np.uint64(1)))
    found = [sequences(tokens, n) for n in range(1, order + 1)]
    return [(at + n, keys & rest | (np.uint64(0) if n else single)) for n, (at, keys) in enumerate(found)]


def _grams(tokens: Words, order: int, bits: int) -> np.ndarray:
    """For each length and token the place of the n-gram that ends there among the distinct keys, or -1."""
    found = _sequence_keys(tokens, order, bits)
    which = np.unique(np.concatenate([keys for _, keys in found]), return_inverse=True)[1]
    grams = np.full((order, len(tokens.keys)), -1)
    for n, part in enumerate(np.split(which, np.cumsum([len(at) for at, _ in found])[:-1])):
        grams[n, found[n][0]] = part
    return grams


def _weights(grams: np.ndarray, totals: np.ndarray, floor: float) -> np.ndarray:
    """Smoothed probability of the last word of each n-gram given the words before it."""
    chance = np.zeros(len(totals))
    single = grams[0]
    chance[single] = (totals[single] + 0.5) / floor
    for n in range(1, len(grams)):
        ends = np.flatnonzero(grams[n] >= 0)
        gram, context, shorter = grams[n, ends], grams[n - 1, ends - 1], grams[n - 1, ends]
        seen = totals[context]
        own = np.where(seen > 0, trust(seen), 0)
        chance[gram] = own * totals[gram] / np.maximum(seen, 1) + (1 - own) * chance[shorter]
    return chance


def _walk(arcs: list[list], failure: list[list], known: list[list], length: int) -> tuple[float, int]:
    """Log10 probability of some tokens after a state of ``length`` words, and the length of the last state.

    For each such length and token: ``known`` says whether the state has an arc
    for the token, ``arcs`` what the arc weighs, ``failure`` what the failure arc weighs.
    """
    total, longest = 0.0, len(arcs) - 1
    for t in range(len(arcs[0])):
        while length and not known[length][t]:
            total += failure[length][t]
            length -= 1
        total += arcs[length][t]
        length = min(length + 1, longest) if known[length][t] else 0
    return total, length


def _score(automaton: tuple[np.ndarray, np.ndarray, np.ndarray], first: int, end: int) -> float:
    """Log10 probability of the text of tokens ``first`` to ``end``: one pass that carries the state."""
    total, length = 0.0, 0
    for at in range(first, end, STRETCH):
        part = slice(at, min(end, at + STRETCH))
        added, length = _walk(*(weights[:, part].tolist() for weights in automaton), length)
        total += added
    return total


def score_texts(docs: DataFrame, held_out: Column, order: int = 3) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with what the texts not held out say.

    n_known counts tokens seen in training; base_score uses single words alone.
    A null text counts as empty: its one token is the end. Repeated rows are
    scored and counted each. Other columns are ignored; no rows give no rows.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = text_bytes(rows, "text")
    bits = key_bits(size, order) + 1  # one more tells single words from longer n-grams

    def keys(batch: pd.DataFrame):
        tokens = _tokens(batch["text"])
        in_training = ~batch["held_out"].to_numpy(bool)[tokens.text]
        found = _sequence_keys(tokens, order, bits)
        # With counts numpy sorts the keys; without, it hashes them, which takes far longer for so many.
        distinct, _ = np.unique(np.concatenate([keys for _, keys in found]), return_counts=True)
        trained, times = np.unique(np.concatenate([keys[in_training[at]] for at, keys in found]), return_counts=True)
        counts = np.zeros(len(distinct), np.int64)
        counts[np.searchsorted(distinct, trained)] = times
        return distinct, counts

    def merge(distinct: np.ndarray, which: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        totals = np.bincount(which, counts, len(distinct)).astype(np.int64)
        words = totals[(distinct & _single(bits)) > 0]
        return totals[which], np.array([words.sum(), np.count_nonzero(words)])

    def finish(batch: pd.DataFrame, totals: np.ndarray, facts: np.ndarray) -> pd.DataFrame:
        tokens = _tokens(batch["text"])
        grams = _grams(tokens, order, bits)
        n, v = int(facts[0]), int(facts[1])
        chance = np.log10(_weights(grams, totals, n + 0.5 * (v + 1)))
        kept_back, known, arcs = np.log10(1 - trust(totals)), (totals > 0)[grams], chance[grams]
        failure = np.roll(np.vstack([grams[:1], grams[:-1]]), 1, axis=1)  # the state before each token
        automaton = arcs, kept_back[failure], known
        at = tokens.bounds()
        return pd.DataFrame({
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_tokens": np.diff(at),
            "n_known": np.bincount(tokens.text, known[0], tokens.n_texts).astype(np.int64),
            "train_tokens": n,
            "base_score": np.bincount(tokens.text, arcs[0], tokens.n_texts),
            "score": [_score(automaton, a, b) for a, b in zip(at, at[1:])],
        })

    return look_up(rows, size, ["doc_id", "text"], Lookup(keys, merge, finish), SCHEMA, keys_per_word=order)
