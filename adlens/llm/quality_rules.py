"""Learned quality rules: an ordered list of threshold conditions on text statistics.

The list is learned by sequential covering. A rule grows condition by condition
towards documents of one label, is pruned on rows it has not seen, and the rows
it covers leave the pool before the next rule is sought. The result is one Spark
expression, so every later document is judged by comparisons alone and each
verdict can be traced to the rule that gave it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.words import Words, cut, mix, portions, sequences

LABELLED_ROWS = 20_000  # the rules are learned from at most so many labelled documents
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_lines", "n_runs", "n_marks")
COUNTED = "quality rules: counts"
SCHEMA = ", ".join(f"{name} long" for name in COUNTS)


def _repeated_words(words: Words, window: int) -> np.ndarray:
    """Words of each text within windows that occur twice or more in it."""
    at, keys = sequences(words, window)
    _, which, times = np.unique(keys + mix(words.text[at].astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    edges = np.zeros(len(words.keys) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + window, -1)
    return np.bincount(words.text, np.cumsum(edges[:-1]) > 0, words.n_texts).astype(np.int64)


def _repeated_lines(text: str) -> tuple[int, int]:
    """(lines with a word that equal an earlier line, lines with a word)."""
    lines = [line for line in text.encode().split(b"\n") if line.split(None, 1)]
    return len(lines) - len(set(lines)), len(lines)


def measure(texts: pd.Series) -> pd.DataFrame:
    """Counts for each text: one row of ``COUNTS``. A null text has none of anything."""
    texts = texts.astype(object).fillna("")
    return pd.concat([_measure(texts.iloc[part]) for part in portions(texts)], ignore_index=True)


def _measure(texts: pd.Series) -> pd.DataFrame:
    words = cut(texts)
    same = np.flatnonzero((words.keys[1:] == words.keys[:-1]) & (words.text[1:] == words.text[:-1]))
    lines = np.array([_repeated_lines(text) for text in texts], np.int64).reshape(-1, 2)
    codes = [np.frombuffer(text.encode(), np.uint8) for text in texts]
    table = np.zeros((5, 256), np.int64)
    table[0, [c for c in range(256) if c != 32 and not 9 <= c <= 13 and c & 0xC0 != 0x80]] = 1  # first bytes of word characters
    table[1, [ord(c) for c in SYMBOLS]] = 1
    table[2, ord("A"):ord("Z") + 1] = 1
    table[3, ord("0"):ord("9") + 1] = 1
    table[4, [ord(c) for c in "!?"]] = 1
    of_text = np.array([table @ np.bincount(code, minlength=256) for code in codes]).reshape(-1, 5)
    return pd.DataFrame(dict(zip(COUNTS, (
        np.diff(words.bounds()), of_text[:, 0], of_text[:, 1], lines[:, 0], _repeated_words(words, REPEAT_WINDOW),
        of_text[:, 2], of_text[:, 3], lines[:, 1], np.bincount(words.text[same], minlength=words.n_texts), of_text[:, 4]))))


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct of ``COUNTS`` of each text in the column ``COUNTED``."""
    @F.pandas_udf(SCHEMA)
    def counts(texts: pd.Series) -> pd.DataFrame:
        return measure(texts)

    return docs.withColumn(COUNTED, counts("text"))


def _count(name: str) -> Column:
    return F.col(f"`{COUNTED}`.{name}")


def features() -> dict[str, Column]:
    """Statistics that conditions compare, free of the text's length but for n_words."""
    def per(name: str, whole: str) -> Column:
        return _count(name) / F.greatest(_count(whole), F.lit(1))

    return {
        "n_words": _count("n_words").cast("double"),
        "word_length": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "marks_per_word": per("n_marks", "n_words"),
        "upper_share": per("n_upper", "word_chars"),
        "digit_share": per("n_digits", "word_chars"),
        "repeated_lines": per("n_dup_lines", "n_lines"),
        "repeated_words": per("n_repeat_words", "n_words"),
        "runs_per_word": per("n_runs", "n_words"),
        "words_per_line": per("n_words", "n_lines"),
    }


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return (rows[self.feature] > self.threshold) == self.above


class Rule(NamedTuple):
    conditions: tuple[Condition, ...]
    good: bool


def _covers(conditions, rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    found = np.ones(n, bool)
    for condition in conditions:
        found &= condition.holds(rows)
    return found


def _worth(hits: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """How pure a cover is, less for small covers."""
    return (hits + 0.5) / (hits + rest + 5)


def _grow(rows: dict[str, np.ndarray], wanted: np.ndarray, most: int) -> list[Condition]:
    """Add the condition that gains most purity over the most wanted rows, until none gains."""
    conditions, inside = [], np.ones(len(wanted), bool)
    while len(conditions) < most:
        before, options = np.log2(wanted[inside].mean()), []
        for name, values in rows.items():
            for threshold in np.unique(np.quantile(values[inside], np.linspace(0, 1, 65)[:-1])).tolist():
                for above in (True, False):
                    cover = inside & ((values > threshold) == above)
                    hits = np.count_nonzero(cover & wanted)
                    if hits:
                        gain = hits * (np.log2(hits / np.count_nonzero(cover)) - before)
                        options.append((gain, Condition(name, above, threshold)))
        gain, condition = max(options, default=(0.0, None))
        if gain <= 1e-6:
            break
        conditions.append(condition)
        inside &= condition.holds(rows)
    return conditions


def _prune(conditions: list[Condition], rows: dict[str, np.ndarray], wanted: np.ndarray) -> tuple[list[Condition], float, int]:
    """Drop last conditions while unseen rows don't mind; purity and size of what the rest covers."""
    def value(kept: list[Condition]) -> tuple[float, int, int]:
        cover = _covers(kept, rows, len(wanted))
        hits = np.count_nonzero(cover & wanted)
        return _worth(hits, np.count_nonzero(cover) - hits), -len(kept), hits

    kept = max((conditions[:n] for n in range(1, len(conditions) + 1)), key=value)
    return kept, value(kept)[0], value(kept)[2]


def learn_rules(rows: dict[str, np.ndarray], good: np.ndarray, purity: float = 0.8, most_conditions: int = 3, most_rules: int = 24) -> list[Rule]:
    """Rules that reject documents labelled bad, in the order found; all others are kept.

    Every third row is set aside for pruning. A rule joins the list if
    ``purity`` of the unseen rows that it covers are bad.
    """
    rules, left = [], np.ones(len(good), bool)
    aside = np.arange(len(good)) % 3 == 0
    while len(rules) < most_rules:
        seen, unseen = left & ~aside, left & aside
        if not (~good[seen]).any():
            break
        conditions = _grow({k: v[seen] for k, v in rows.items()}, ~good[seen], most_conditions)
        if not conditions:
            break
        conditions, worth, hits = _prune(conditions, {k: v[unseen] for k, v in rows.items()}, ~good[unseen])
        if worth < purity or not hits:
            break
        rules.append(Rule(tuple(conditions), False))
        left &= ~_covers(conditions, rows, len(good))
    return rules


def verdict(rules: list[Rule], stats: dict[str, Column]) -> Column:
    """The rules as one conditional expression: that of the first rule that applies, else keep."""
    found = F.lit(True)
    for rule in reversed(rules):
        applies = F.lit(True)
        for name, above, threshold in rule.conditions:
            applies &= stats[name] > threshold if above else stats[name] <= threshold
        found = F.when(applies, F.lit(rule.good)).otherwise(found)
    return found


def rules_from_labels(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn from the documents that ``labels`` (doc_id, quality) covers, ``LABELLED_ROWS`` at most.

    The rows are those whose ids have the smallest hashes, so reruns agree.
    Without labels there are no rules, and everything is kept.
    """
    chosen = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    sample = with_counts(docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"))
    stats = features()
    rows = sample.join(chosen, "doc_id").select(F.xxhash64("doc_id").alias("order"), "quality", *[c.alias(n) for n, c in stats.items()]).toPandas()
    rows = rows.sort_values(["order", *stats])
    return learn_rules({n: rows[n].to_numpy(float) for n in stats}, rows["quality"].to_numpy() > 0)


def _judged(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, Column, Column]:
    rules = rules_from_labels(docs, labels)
    failed = (_count("n_words") < 20) | (100 * _count("n_repeat_words") > 30 * _count("n_words"))
    return with_counts(docs), failed, ~failed & verdict(rules, features())


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, counts ..., base_failed, kept) of every row of ``docs`` (doc_id, text).

    base_failed: fewer than 20 words, or over 30 % of the words in repeated
    windows; such documents go whatever the rules say. Null and empty texts
    have no words and go. Repeated rows are judged alike; other columns are
    ignored; no rows give none.
    """
    counted, failed, kept = _judged(docs.select("doc_id", "text"), labels)
    return counted.select("doc_id", f"`{COUNTED}`.*", failed.alias("base_failed"), kept.alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``judge`` rejects; all columns stay."""
    counted, _, kept = _judged(docs, labels)
    return counted.where(kept).select(docs.columns)
