"""Hard negatives: for an anchor and a row of its label, rows of other labels that score almost as high.

Rows are scored by their inner product with the anchor. The best ones are found
by the threshold algorithm. Every component has a list of the rows sorted by
it. For an anchor all lists are read step by step, from the top where the
anchor's component is positive and from the bottom where it is negative, and
each row met is scored. The values reached so far, weighed by the anchor, bound
the score of every row not met yet. The search ends once this threshold is
below what a further row would need, so ties are never missed.

The rows are dealt into tiles, each with lists of its own, and so are the
anchors; a task takes one tile of each. A search in all tiles gives the best
rows overall, since each tile returns its own best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.storage import stored
from adlens.llm.vectors import exact, matrix

TILE_ROWS, TILE_ANCHORS = 1 << 16, 1 << 16
LEAST_ROWS = 1 << 12  # smaller tiles would only add overhead
FIRST_STEP = 16  # entries of each list; every further step reads twice as many

POSITIVES = "anchor_id long, positive_id long, score long"
NEGATIVES = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"


class Best(NamedTuple):
    """The best rows found for one window, best first."""

    scores: np.ndarray
    ids: np.ndarray


class SortedLists:
    """Rows of a tile with a list for every component, sorted by its value."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.lists = np.ascontiguousarray(rows.argsort(axis=0, kind="stable").T.astype(np.int32))

    def scan(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows newly met in each step, their scores, and the threshold that no row left exceeds."""
        n, at, step = len(self.ids), 0, FIRST_STEP
        top, bottom = np.flatnonzero(anchor >= 0), np.flatnonzero(anchor < 0)
        met = np.zeros(n, bool)
        left = n
        while left:
            to = min(n, at + step)
            read = np.zeros(n, bool)
            read[self.lists[top, n - to:n - at]] = True
            read[self.lists[bottom, at:to]] = True
            new = np.flatnonzero(read & ~met)
            met |= read
            left -= len(new)
            reached = np.empty_like(anchor)
            reached[top] = self.rows[self.lists[top, n - to], top]
            reached[bottom] = self.rows[self.lists[bottom, to - 1], bottom]
            yield new, self.rows[new] @ anchor, anchor @ reached
            at, step = to, 2 * step

    def search(self, anchor: np.ndarray, windows: list[tuple[float, float]], k: int, allowed: Callable[[np.ndarray], np.ndarray]) -> list[Best]:
        """For each window of scores, both ends included, its best ``k`` allowed rows; equal scores by id."""
        found = [Best(np.zeros(0, self.rows.dtype), np.zeros(0, np.int64))] * len(windows)
        for new, scores, threshold in self.scan(anchor):
            fits = allowed(new)
            new, scores = new[fits], scores[fits]
            for w, (low, high) in enumerate(windows):
                inside = (scores >= low) & (scores <= high)
                if inside.any():
                    found[w] = best(np.append(found[w].scores, scores[inside]), np.append(found[w].ids, self.ids[new[inside]]), k)
            if all(threshold < (held.scores[-1] if len(held.ids) == k else low) for held, (low, _) in zip(found, windows)):
                break
        return found


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> Best:
    if len(scores) > 4 * k:
        near = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[near], ids[near]
    order = np.lexsort((ids, -scores))[:k]
    return Best(scores[order], ids[order])


def _tiles(rows: DataFrame, anchors: DataFrame) -> tuple[int, int]:
    """Number of tiles of rows and of anchors: of bounded size, and enough to keep the cluster busy."""
    n, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    return max(-(-n // TILE_ROWS), min(cores, -(-n // LEAST_ROWS)), 1), max(-(-anchors.count() // TILE_ANCHORS), 1)


def _meet(rows: DataFrame, anchors: DataFrame, tiles: tuple[int, int], step: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``step`` on every tile of rows with every tile of anchors."""
    def dealt(df: DataFrame, key: str, own: int, other_key: str, other: int) -> DataFrame:
        numbers = F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))
        each = df.withColumn(key, F.pmod(F.xxhash64("vec_id"), F.lit(own))).withColumn(other_key, F.explode(numbers))
        return each.repartition(own * other, "tile", "part").groupBy("tile", "part")

    return dealt(rows, "tile", tiles[0], "part", tiles[1]).cogroup(dealt(anchors, "part", tiles[1], "tile", tiles[0])).applyInArrow(step, schema)


def _matrices(rows: pa.Table, anchors: pa.Table) -> list[np.ndarray]:
    """Vectors of both; a shorter vector counts as filled up with zeros."""
    width = max([1, *(int(np.max(table["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False), initial=0)) for table in (rows, anchors))])
    return exact(matrix(rows["vector"], width), matrix(anchors["vector"], width))


def _columns(found: list[tuple], schema: str) -> pa.Table:
    names = [field.split()[0] for field in schema.split(", ")]
    return pa.table({name: pa.array([int(row[i]) for row in found], pa.int64()) for i, name in enumerate(names)})


def find_positives(rows: DataFrame, anchors: DataFrame, tiles: tuple[int, int], k: int) -> DataFrame:
    """(anchor_id, positive_id, score): the best ``k`` other rows of each anchor's label."""
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        vectors, wanted = _matrices(rows, anchors)
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        found = []
        for label in np.intersect1d(labels, anchor_labels):
            same = labels == label
            lists = SortedLists(ids[same], vectors[same])
            for a in np.flatnonzero(anchor_labels == label):
                near = lists.search(wanted[a], [(-np.inf, np.inf)], k, lambda new: lists.ids[new] != anchor_ids[a])[0]
                found += [(anchor_ids[a], row, score) for score, row in zip(*near)]
        return _columns(found, POSITIVES)

    each = _meet(rows, anchors, tiles, search, POSITIVES)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    return each.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def find_negatives(rows: DataFrame, anchors: DataFrame, tiles: tuple[int, int], k: int, least_percent: int) -> DataFrame:
    """Best ``k`` rows of other labels for every positive of ``anchors``, within its window of scores."""
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        vectors, wanted = _matrices(rows, anchors)
        labels = rows["label"].to_numpy()
        lists = SortedLists(rows["vec_id"].to_numpy(), vectors)
        found = []
        for anchor, vector, label, positives in zip(anchors["vec_id"].to_pylist(), wanted, anchors["label"].to_pylist(), anchors["positives"].to_pylist()):
            windows = [(-(-least_percent * p["score"] // 100), p["score"]) for p in positives]
            open_ = [i for i, (low, high) in enumerate(windows) if low <= high]
            if open_:
                near = lists.search(vector, [windows[i] for i in open_], k, lambda new: labels[new] != label)
                found += [(anchor, positives[i]["positive_id"], row, positives[i]["score"], score) for i, held in zip(open_, near) for score, row in zip(*held)]
        return _columns(found, NEGATIVES)

    each = _meet(rows, anchors, tiles, search, NEGATIVES)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives for the anchors among ``vectors`` (vec_id, vector array<long>, label).

    An anchor's positives are its best other rows of the same label. For each
    positive, the negatives are the best rows of other labels that score at most
    as high as the positive and at least ``least_percent`` of it. Returns
    anchor_id, positive_id, rank, negative_id and both scores.

    Rows with a null in any of the three columns take no part. Of rows that
    share a vec_id, the one with the smallest label, then vector, counts. Equal
    scores are taken by smaller vec_id. Shorter vectors count as filled up with
    zeros. Other columns are ignored; no rows give no rows.
    """
    known = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    one = known.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    rows = stored(one.select("vec_id", F.col("row.label").cast("long").alias("label"), "row.vector"), "vectors")
    anchors = stored(rows.where(is_anchor), "anchors")
    tiles = _tiles(rows, anchors)
    near = stored(find_positives(rows, anchors, tiles, positives), "positives")
    held = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    found = find_negatives(rows, anchors.join(held, "vec_id"), tiles, negatives, least_percent)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
