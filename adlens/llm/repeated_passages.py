"""Removal of passages that an earlier document already has.

A passage counts when ``window`` consecutive words of it also start in a
document with a smaller doc_id. The corpus-wide lookup confirms which windows
recur. Runs of windows that always follow one another are passages: each batch
of documents compiles its recurring passages, each once, into automata of
bounded size and streams its documents through them to find every occurrence.
No window is in two passages, so at most one passage ends at any word, however
repetitive the text. A word is spelled with three letters there, so that no
state has more than a few arcs to search.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from adlens.llm.lookup import Lookup, look_up, text_bytes
from adlens.llm.words import Words, cut, sequences

SHARD_WORDS = 500_000  # of the passages in one automaton: some 60 MB
DIGITS, DIGIT_BITS = 3, 8  # letters per word: enough for 2**24 different words in a batch

NEVER = 1 << 62  # stands for no document after which a window repeats

SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string"


def _letters(which: np.ndarray) -> str:
    """``DIGITS`` characters per word, equal for equal words; each place has letters of its own."""
    places = np.arange(DIGITS)
    digits = (which[:, None] >> (DIGIT_BITS * places)) & ((1 << DIGIT_BITS) - 1)
    return (digits + ((places + 2) << DIGIT_BITS)).astype("<u2").tobytes().decode("utf-16-le")


def _automata(passages: dict[str, int]) -> Iterator[ahocorasick.Automaton]:
    """Automata over all passages, each with about ``SHARD_WORDS`` at most."""
    automaton, size = ahocorasick.Automaton(), 0
    for passage, since in passages.items():
        automaton.add_word(passage, (len(passage) // DIGITS, since))
        size += len(passage) // DIGITS
        if size >= SHARD_WORDS:
            automaton.make_automaton()
            yield automaton
            automaton, size = ahocorasick.Automaton(), 0
    if size:
        automaton.make_automaton()
        yield automaton


def _always_same(neighbour: np.ndarray, which: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each distinct window: whether it has the same neighbour wherever it is."""
    same = np.ones(len(first), bool)
    same[which[neighbour != neighbour[first][which]]] = False
    return same


def _passages(text: np.ndarray, at: np.ndarray, which: np.ndarray, first: np.ndarray, since: np.ndarray,
              window: int) -> Iterator[tuple[int, int, int]]:
    """(first word, past the last, since) of every passage, where it is first.

    ``at`` and ``which`` give the first word and the number of the window at each
    place, ``first`` and ``since`` the first place of each distinct window and the
    document after which it repeats, or ``NEVER``.
    """
    joined = (np.diff(at) == 1) & (np.diff(text[at]) == 0)
    after, before = np.full(len(at), -1), np.full(len(at), -1)
    after[:-1][joined], before[1:][joined] = which[1:][joined], which[:-1][joined]
    leads, follows = _always_same(after, which, first), _always_same(before, which, first)
    places = np.sort(first[since < NEVER])
    if len(places):
        a, b = places[:-1], places[1:]
        one = (b == a + 1) & (after[a] == which[b]) & leads[which[a]] & follows[which[b]] & (since[which[a]] == since[which[b]])
        new = np.flatnonzero(~one) + 1
        starts, ends = places[np.concatenate([[0], new])], places[np.concatenate([new - 1, [len(places) - 1]])]
        yield from zip(at[starts].tolist(), (at[ends] + window).tolist(), since[which[starts]].tolist())


def _merge(distinct: np.ndarray, which: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a smaller doc_id than the batch's own smallest has the window."""
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, which, owner)
    return (least[which] < owner).astype(np.uint8), np.zeros(1)


def _sorted_batch(batch: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Rows by doc_id, the distinct ids, and each row's place among them."""
    batch = batch.sort_values("doc_id", kind="stable")
    return batch, *np.unique(batch["doc_id"].to_numpy(), return_inverse=True)


def without_passages(batch: pd.DataFrame, earlier: np.ndarray, window: int) -> pd.DataFrame:
    """The batch's texts without repeats; ``earlier`` tells of each distinct window whether another batch has it earlier."""
    batch, _, owners = _sorted_batch(batch)
    words = cut(batch["text"])
    at, found = sequences(words, window)
    _, first, which = np.unique(found, return_index=True, return_inverse=True)
    owner = owners[words.text[at]]
    # A window repeats in every document after the one named here; -1: in all, another batch has an earlier one.
    since = np.where(earlier > 0, -1, owner[first])
    recurs = np.zeros(len(first), bool)
    recurs[which[owner > since[which]]] = True
    since[~recurs] = NEVER
    letters = _letters(np.unique(words.keys, return_inverse=True)[1])
    passages = {letters[a * DIGITS:b * DIGITS]: s for a, b, s in _passages(words.text, at, which, first, since, window)}
    bounds, edges = words.bounds().tolist(), np.zeros(len(words.keys) + 1, np.int64)
    for automaton in _automata(passages):
        for owner, a, b in zip(owners.tolist(), bounds, bounds[1:]):
            for last, (length, holder) in automaton.iter(letters[a * DIGITS:b * DIGITS]):
                if holder < owner:
                    end = a + (last + 1) // DIGITS
                    edges[end - length] += 1
                    edges[end] -= 1
    stays = np.cumsum(edges[:-1]) == 0
    texts = ((text or "").encode().split() for text in batch["text"])
    return pd.DataFrame({
        "doc_id": batch["doc_id"],
        "n_words": np.diff(bounds),
        "n_removed": [b - a - int(stays[a:b].sum()) for a, b in zip(bounds, bounds[1:])],
        "kept_text": [b" ".join(compress(text, stays[a:b])).decode() for text, a, b in zip(texts, bounds, bounds[1:])],
    })


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): its words but those of repeated passages.

    A word goes when a window that covers it also starts in a document with a
    smaller doc_id; windows are those of the input, not of what is left. Rows
    with the same doc_id are parts of one document and leave each other's words
    alone. A null doc_id comes after all others. A null text has no words. Kept
    words are joined by one space. Other columns are ignored; no rows give none.
    """

    def keys(batch: pd.DataFrame):
        batch, ids, owners = _sorted_batch(batch)
        words = cut(batch["text"])
        at, found = sequences(words, window)
        distinct, first = np.unique(found, return_index=True)
        return distinct, ids[owners[words.text[at[first]]]]

    def finish(batch: pd.DataFrame, earlier: np.ndarray, _: np.ndarray) -> pd.DataFrame:
        return without_passages(batch, earlier, window)

    docs = docs.select("doc_id", "text")
    return look_up(docs, text_bytes(docs, "text"), ["doc_id", "text"], Lookup(keys, _merge, finish), SCHEMA)
