"""Near-duplicate documents by 64-bit similarity fingerprints.

A fingerprint bit is set when it is set in more than half of the XXH64 hashes
(seed 42) of the text's word shingles. Documents are linked when few bits of
their fingerprints differ.

The index is a hierarchy. Its upper nodes hold fingerprints that agree under a
mask: the 64 bits are cut into blocks, and two fingerprints that differ in at
most d bits agree in all but d of them, so they meet in the node of some choice
of blocks. Within a node fingerprints are sorted by Gray rank, which puts those
that differ in few bits side by side, and every ``FAN`` neighbours form a group
that keeps the bits they share. A search accumulates the differences in shared
bits and drops a pair of groups as soon as they are too many. Groups that
already hang together aren't compared again, so a node full of near copies
yields a tree of links and not all its pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.components import roots
from adlens.llm.row_copies import repeat_rows, row_key
from adlens.llm.storage import stored

BLOCKS_BEYOND = 2  # blocks besides the bits allowed to differ: more make smaller nodes and more of them
FAN = 16
PAIRS_AT_ONCE = 1 << 20
TASK_ROWS = 1 << 19


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit fingerprint of a text; 0 without words, one shingle if there are fewer words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    span = min(shingle, len(words)) - 1
    hash64 = xxhash.xxh64_intdigest
    hashes = [hash64(line[a:b], 42) for a, b in zip(starts.tolist(), (ends[span:] - 1).tolist())]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of every text as bigint; a null text counts as empty."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle) for x in texts], dtype=np.int64)

    return of(text)


def masks(distance: int) -> list[int]:
    """Masks of which one at least hides every difference of up to ``distance`` bits."""
    cuts = np.linspace(0, 64, distance + BLOCKS_BEYOND + 1).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, BLOCKS_BEYOND)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in the order in which neighbours differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


class _Forest:
    """Components found so far within a task; ``root`` is flat after every ``link``."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


def _levels(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(shared bit values, mask of shared bits) of the fingerprints, their groups, groups of groups ..."""
    levels = [(prints, np.full(len(prints), ~np.uint64(0)))]
    while len(levels[-1][0]) > FAN:
        value, mask = levels[-1]
        at = np.arange(0, len(value), FAN)
        shared = np.bitwise_and.reduceat(mask, at)
        shared &= ~(np.bitwise_or.reduceat(value, at) ^ np.bitwise_and.reduceat(value, at))
        levels.append((value[at] & shared, shared))
    return levels


def _search(prints: np.ndarray, first: int, forest: _Forest, distance: int) -> None:
    """Link all fingerprints of a node, sorted by Gray rank, that differ in few bits."""
    levels = _levels(prints)
    top = np.arange(len(levels[-1][0]))
    open_pairs = [(len(levels) - 1, *(x.ravel() for x in np.meshgrid(top, top)))]
    while open_pairs:
        level, a, b = open_pairs.pop()
        if len(a) > PAIRS_AT_ONCE:
            open_pairs += [(level, a[i:i + PAIRS_AT_ONCE], b[i:i + PAIRS_AT_ONCE]) for i in range(0, len(a), PAIRS_AT_ONCE)]
            continue
        value, mask = levels[level]
        near = (a <= b) & (np.bitwise_count((value[a] ^ value[b]) & mask[a] & mask[b]) <= distance)
        a, b = a[near], b[near]
        if not level:
            forest.link(a + first, b + first)
            continue
        step = FAN ** level
        at = np.arange(0, len(prints), step)
        own = forest.root[first:first + len(prints)]
        low, high = np.minimum.reduceat(own, at), np.maximum.reduceat(own, at)
        loose = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
        below, fan = len(levels[level - 1][0]), np.arange(FAN)
        for i in range(0, len(a), PAIRS_AT_ONCE // FAN**2):
            part = slice(i, i + PAIRS_AT_ONCE // FAN**2)
            x, y = a[part][loose[part]], b[part][loose[part]]
            x = (x[:, None, None] * FAN + fan[None, :, None] + 0 * fan[None, None, :]).ravel()
            y = (y[:, None, None] * FAN + fan[None, None, :] + 0 * fan[None, :, None]).ravel()
            real = (x < below) & (y < below)
            if real.any():
                open_pairs.append((level - 1, x[real], y[real]))


def link_nodes(node: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (fingerprint, root) that join all near fingerprints that share a node."""
    order = np.lexsort((gray_rank(prints), node))
    node, prints = node[order], prints[order]
    forest = _Forest(len(prints))
    for step in range(1, FAN):
        a = np.flatnonzero(node[step:] == node[:-step])
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= distance]
        forest.link(a, a + step)
    starts = np.flatnonzero(np.diff(node, prepend=node[:1] - 1))
    sizes = np.diff(np.append(starts, len(node)))
    for first, size in zip(starts[sizes > FAN].tolist(), sizes[sizes > FAN].tolist()):
        _search(prints[first:first + size], first, forest, distance)
    first, same = np.unique(prints, return_index=True, return_inverse=True)[1:]
    forest.link(np.arange(len(prints)), first[same])  # a fingerprint's places in several nodes are one
    linked = np.flatnonzero(prints[forest.root] != prints)
    return prints[linked], prints[forest.root[linked]]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join the distinct fingerprints (column fingerprint) within ``distance`` bits."""
    nodes = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(masks(distance))]
    tasks = prints.count() * len(nodes) // TASK_ROWS + 1
    placed = prints.withColumn("node", F.explode(F.array(*nodes)))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = link_nodes(rows["node"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)}).drop_duplicates()

    dealt = placed.groupBy(F.pmod("node", F.lit(tasks)).alias("task"))
    return dealt.applyInPandas(search, "a long, b long")


def _rooted(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """doc_id, fingerprint, key of the row and root fingerprint of each row's component."""
    prints = fingerprints(F.col("text"), shingle).alias("fingerprint")
    printed = stored(docs.select("doc_id", prints, row_key().alias("row_key")), "fingerprints")
    found = roots(near_links(printed.select("fingerprint").distinct(), distance))
    joined = printed.join(found, printed["fingerprint"] == found["item"], "left")
    return joined.select("doc_id", "fingerprint", "row_key", F.coalesce("root", "fingerprint").alias("root"))


def group_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that chains of links reach. Texts
    without words have fingerprint 0 and are linked like any other. A component
    whose ids are all null has a null component_id. Repeated rows stay; other
    columns are ignored; no rows give none.
    """
    rooted = _rooted(docs, shingle, distance)
    components = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(components, "root").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near copies: that of the smallest doc_id.

    A null doc_id comes last; among rows of one id a hash of the text
    decides, and of wholly repeated rows one stays. All columns are kept.
    """
    order = F.struct(F.isnull("doc_id"), "doc_id", "row_key")
    kept = _rooted(docs, shingle, distance).groupBy("root").agg(F.min_by("row_key", order).alias("row_key"))
    return repeat_rows(docs, kept.withColumn("times", F.lit(1)))
