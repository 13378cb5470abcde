"""Operations on vectors against plain versions, on made-up vectors with odd rows among them."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm import centroids, hard_negatives, queries

NAN, INFINITE = float("nan"), float("inf")
# "cluster", "distance" and "place" clash with names that the operations use.
COLUMNS = "vec_id long, embedding array<float>, label int, cluster string, distance int, place binary"


def _vectors(n=900, seed=3):
    """Made-up vectors around a few middles, many equal ones, and rows that take no part."""
    rng = np.random.default_rng(seed)
    middles = rng.normal(0, 0.5, (12, 64))
    rows = [(middles[rng.integers(12)] + rng.normal(0, 0.1, 64)).astype(np.float32).tolist() for _ in range(n)]
    rows[100:400] = [rows[0]] * 300
    table = [(i, row, random.Random(i).randrange(10), "x", 1, b"") for i, row in enumerate(rows)]
    odd = [None, [], [0.1] * 63, [0.1] * 63 + [None], [0.1] * 63 + [NAN], [-INFINITE] + [0.1] * 63]
    return table + [(n + i, row, 1, None, None, None) for i, row in enumerate(odd)] + [(n + 50, rows[1], None, "x", 1, b"")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(_vectors(), COLUMNS).repartition(4).write.parquet(f"{path}/embeddings.parquet")
    return path


def whole(row):
    return row is not None and all(x is not None and abs(x) < INFINITE for x in row)


def test_curve_visits_neighbouring_cells():
    for width, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * width), -1).reshape(-1, width)
        places = centroids.curve_place(cells, bits)
        along = cells[np.array(sorted(range(len(cells)), key=places.__getitem__))]
        assert len(set(places)) == len(cells) and (abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_boxes_keep_every_nearest_centroid():
    rng = np.random.default_rng(1)
    dropped = 0
    for _ in range(200):
        points = rng.integers(-50, 50, (8, 5))
        rows = rng.integers(-50, 50, 5) + rng.integers(-9, 9, (30, 5))
        near = centroids.candidates(rows.min(axis=0), rows.max(axis=0), points)
        best, _ = centroids.nearest(rows, points)
        assert set(best) <= set(near)
        dropped += len(points) - len(near)
    assert dropped


def test_large_values_stay_exact():
    rows = np.array([[1 << 27, 5], [-(1 << 27), 0]])
    best, distance = centroids.nearest(rows, np.array([[0, 0], [1, 0]]))
    assert best.tolist() == [1, 0] and distance.tolist() == [((1 << 27) - 1) ** 2 + 25, 1 << 54]


def test_clusters(spark, folder):
    from hashlib import sha256

    kept = {i: np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int) for i, v, *_ in _vectors() if whole(v) and len(v) == 64}
    ids = sorted(kept, key=lambda i: sha256(f"3:{i}".encode()).hexdigest())[:8]
    points, rows = np.array([kept[i] for i in ids]), np.array(list(kept.values()))
    for turn in range(11):
        apart = ((rows[:, None] - points) ** 2).sum(axis=2)
        best = apart.argmin(axis=1)
        if turn < 10:
            points = np.array([rows[best == k].sum(axis=0) // (best == k).sum() if (best == k).any() else points[k] for k in range(8)])
    found = {r.vec_id: r for r in queries.vector_clusters(spark, folder).collect()}
    assert set(found) == set(kept)
    for i, k, distance in zip(kept, best.tolist(), apart.min(axis=1).tolist()):
        assert (found[i].cluster, found[i].distance) == (k, distance)
        assert found[i].cluster_inertia == apart.min(axis=1)[best == k].sum() and found[i].inertia == apart.min(axis=1).sum()
        assert found[i].centroid_sha256 == sha256(",".join(map(str, points[k].tolist())).encode()).hexdigest()


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None, 1, "", 1, b"")], COLUMNS).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.vector_clusters(spark, str(tmp_path)).isEmpty()


def test_hard_negatives(spark, folder):
    rows = {}
    for i, v, label, *_ in _vectors():
        if whole(v) and label is not None:
            rows[i] = (np.floor(np.array(v, np.float32).astype(float) * 256).astype(int), (label + 1) % 10 if i % 7 == 0 else label)
    expected = set()
    for a, (vector, label) in rows.items():
        if a % 100 == 0:
            score = {i: int(sum(x * y for x, y in zip(vector.tolist(), v.tolist()))) for i, (v, _) in rows.items()}
            order = sorted(rows, key=lambda i: (-score[i], i))
            for p in [i for i in order if i != a and rows[i][1] == label][:5]:
                near = [i for i in order if rows[i][1] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
                expected |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(near, 1)}
    found = [tuple(r) for r in queries.hard_negative_rows(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_search_stops_early_and_finds_all_ties():
    rng = np.random.default_rng(2)
    rows = rng.integers(-20, 20, (3000, 4)).astype(float)
    ids = rng.permutation(3000)
    lists, anchor = hard_negatives.SortedLists(ids, rows), np.array([5.0, -3.0, 0.0, 1.0])
    scores = rows @ anchor
    scanned = []
    scan = lists.scan
    lists.scan = lambda anchor: (scanned.append(len(step[0])) or step for step in scan(anchor))
    windows = [(-np.inf, np.inf), (20, 60), (10_000, 20_000)]
    for (low, high), near in zip(windows, lists.search(anchor, windows, 5, lambda new: new % 2 == 0)):
        order = sorted((-s, i) for place, (s, i) in enumerate(zip(scores, ids)) if place % 2 == 0 and low <= s <= high)[:5]
        assert [(-s, i) for s, i in zip(*near)] == order
    lists.search(anchor, [(-np.inf, np.inf)], 5, lambda new: new >= 0)
    assert 0 < scanned[-1] and sum(scanned[-3:]) < 3000


def test_tiles_do_not_change_hard_negatives(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-9, 9, 3 + i % 3).tolist(), int(rng.integers(3))) for i in range(300)]
    table = spark.createDataFrame(rows + rows[:20] + [(None, [1], 1)], "vec_id long, vector array<long>, label int")
    found = []
    for size in (1 << 16, 25):
        monkeypatch.setattr(hard_negatives, "TILE_ROWS", size)
        monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", size)
        found.append(sorted(hard_negatives.mine(table, F.col("vec_id") % 5 == 0).collect()))
    assert found[0] == found[1] and found[0]


def test_no_rows_for_hard_negatives(spark):
    nothing = spark.createDataFrame([], "vec_id long, vector array<long>, label int")
    assert hard_negatives.mine(nothing, F.col("vec_id") > 0).isEmpty()
