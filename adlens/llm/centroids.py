"""Clusters around centroids, over blocks of neighbouring vectors with zone maps.

Vectors are sorted along a Hilbert curve, so that close ones mostly come
together, and stored in blocks with the least and greatest value of every
component: the block's box. For each centroid the box bounds the distance of
any vector of the block from below and above. A centroid whose least distance
exceeds another's greatest is nearest to none of them, so only the remaining
candidates are compared with the block's vectors. A block with one candidate
goes to it as a whole, by its stored sum.

All values are whole numbers, so results don't depend on how rows are dealt
out. Between rounds the driver holds the centroids alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.storage import stored
from adlens.llm.vectors import as_lists, exact, matrix

BLOCK_ROWS = 1024
CURVE_BITS = 4  # of each component: the curve visits a grid of 16 cells each way

BLOCKS = "vec_ids array<long>, vectors array<int>, low array<int>, high array<int>, total array<long>"
RESULT = "vec_id long, cluster int, distance long"


def curve_place(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Place of each row of cell numbers along the Hilbert curve, as bytes that sort alike.

    Turns coordinates into the curve's transposed index by exchanging and
    inverting low bits, then into Gray order; the bits are read across columns.
    """
    x = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for column in x:
            inverted = (column >> bit) & 1 == 1
            swap = np.where(inverted, 0, (x[0] ^ column) & low)
            x[0] ^= np.where(inverted, low, swap)
            column ^= swap
    for before, column in zip(x, x[1:]):
        column ^= before
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    planes = [(x >> bit) & 1 for bit in range(bits - 1, -1, -1)]
    packed = np.packbits(np.concatenate(planes).astype(np.uint8), axis=0).T
    return [row.tobytes() for row in packed]


def _on_curve(vectors: DataFrame, width: int) -> DataFrame:
    """``vectors`` with their place on the curve, over a grid that spans all values."""
    span = vectors.agg(F.min(F.array_min("vector")).alias("low"), F.max(F.array_max("vector")).alias("high")).first()
    low = span["low"] or 0
    cells = (span["high"] or 0) - low + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = (matrix(batch["vector"], width) - low) * (1 << CURVE_BITS) // cells
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(curve_place(grid), pa.binary())], ["vec_id", "vector", "place"])

    return vectors.mapInArrow(place, "vec_id long, vector array<int>, place binary")


def blocks_of(vectors: DataFrame, width: int) -> DataFrame:
    """``vectors`` (vec_id, vector) in blocks along the curve, with their boxes and sums.

    Equal vectors are dealt out by vec_id, so many copies fill many blocks.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                rows = matrix(part["vector"], width).astype(np.int32)
                one = [rows.reshape(1, -1), rows.min(axis=0, keepdims=True), rows.max(axis=0, keepdims=True), rows.sum(axis=0, dtype=np.int64)[None]]
                ids = pa.array([part["vec_id"].to_pylist()], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, *map(as_lists, one)], ["vec_ids", "vectors", "low", "high", "total"])

    spread = _on_curve(vectors, width).repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    return spread.select("vec_id", "vector").mapInArrow(build, BLOCKS)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a vector within the box, in order."""
    outside = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(abs(centroids - low), abs(centroids - high))
    return np.flatnonzero((outside ** 2).sum(axis=1) <= (farthest ** 2).sum(axis=1).min())


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the place of the nearest centroid, the first of equally near ones, and its squared distance."""
    rows, centroids = exact(rows.astype(np.int64), centroids)
    apart = (rows * rows).sum(axis=1)[:, None] - 2 * (rows @ centroids.T) + (centroids * centroids).sum(axis=1)
    best = apart.argmin(axis=1)
    return best, apart[np.arange(len(rows)), best].astype(np.int64)


def _each_block(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.Scalar, pa.Scalar, np.ndarray, np.ndarray, np.ndarray]]:
    boxes = (matrix(batch[name], width) for name in ("low", "high", "total"))
    yield from zip(batch["vec_ids"], batch["vectors"], *boxes)


def _sums(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(cluster, place, total): sum of each component over each cluster; at place -1 the number of vectors."""
    k, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            for ids, vectors, low, high, total in _each_block(batch, width):
                near = candidates(low, high, centroids)
                if len(near) == 1:
                    totals[near[0]] += np.append(total, len(ids))
                    continue
                rows = vectors.values.to_numpy().reshape(-1, width)
                best, _ = nearest(rows, centroids[near])
                for place, cluster in enumerate(near):
                    mine = rows[best == place]
                    totals[cluster] += np.append(mine.sum(axis=0, dtype=np.int64), len(mine))
        cluster, place = np.divmod(np.arange(totals.size), width + 1)
        place = np.where(place == width, -1, place)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(totals.ravel())], ["cluster", "place", "total"])

    each = blocks.mapInArrow(add, "cluster long, place long, total long")
    return each.groupBy("cluster", "place").agg(F.sum("total").alias("total"))


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of its vectors, rounded down; those without vectors stay."""
    totals = {(row["cluster"], row["place"]): row["total"] for row in _sums(blocks, centroids).collect()}
    return np.array([
        [totals[k, i] // totals[k, -1] if totals.get((k, -1)) else value for i, value in enumerate(centroid)]
        for k, centroid in enumerate(centroids.tolist())
    ], np.int64)


def assigned(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance): the nearest centroid of every vector and the squared distance to it."""
    width = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors, low, high, _ in _each_block(batch, width):
                near = candidates(low, high, centroids)
                best, distance = nearest(vectors.values.to_numpy().reshape(-1, width), centroids[near])
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(near[best].astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return blocks.mapInArrow(assign, RESULT)


def cluster(vectors: DataFrame, first: list[list[int]], rounds: int) -> tuple[DataFrame, list[list[int]]]:
    """Cluster ``vectors`` (vec_id, vector array<int>) around centroids that start at ``first``.

    Each round assigns every vector to the nearest centroid, the first of
    equally near ones, then moves every centroid to the mean of its vectors,
    rounded down; one without vectors stays. Returns (vec_id, cluster, distance)
    under the final centroids, and those centroids. Vectors must have all
    components and be as long as the first centroids. Repeated rows and null ids
    are kept, other columns ignored; no rows or no centroids give no rows.
    """
    if not first:
        return vectors.sparkSession.createDataFrame([], RESULT), first
    blocks = stored(blocks_of(vectors.select("vec_id", "vector"), len(first[0])), "vector-blocks")
    centroids = np.array(first, np.int64)
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)
    return assigned(blocks, centroids), centroids.tolist()
