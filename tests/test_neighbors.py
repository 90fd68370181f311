"""The neighbour join against brute force, in one cell and in many."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import neighbors
from tessera.operators.box_tree import BoxTree
from tessera.operators.neighbors import knn_join


def _brute(points, ids, queries, k):
    dist = ((queries[:, None] - points[None]) ** 2).sum(axis=-1)
    return [[ids[j] for j in sorted(range(len(ids)), key=lambda j: (round(row[j], 9), ids[j]))[:k]] for row in dist]


def _points(n, d, seed):
    """Clustered points with repeats, ties on a lattice and far outliers."""
    rng = np.random.default_rng(seed)
    points = np.concatenate([rng.normal(size=(n // 2, d)), rng.integers(0, 4, (n - n // 2, d)).astype(float)])
    points[:3] *= 1e6
    return points


@pytest.mark.parametrize("d", [1, 2, 4, 10])
@pytest.mark.parametrize("cell_rows", [100, 50_000])
def test_neighbours_equal_brute_force(spark, monkeypatch, d, cell_rows):
    monkeypatch.setattr(neighbors, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(neighbors, "PART_QUERIES", 70)
    features = [f"f{i}" for i in range(d)]
    points, queries = _points(900, d, 1), _points(200, d, 2)
    schema = "id bigint, label string, " + ", ".join(f"{f} double" for f in features)
    train = spark.createDataFrame([(i * 7 % 901, str(i), *map(float, p)) for i, p in enumerate(points)], schema)
    asked = spark.createDataFrame([(i, "", *map(float, p)) for i, p in enumerate(queries)], schema)
    odd = spark.createDataFrame([(5000, "", *[None] * d), (5001, "", *[float("nan")] * d)], schema)
    got = {}
    for r in knn_join(train.union(odd), asked.union(odd), features, 6, "id", "id", ["label"]).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.train_id
        assert r.train_id == int(r.label) * 7 % 901
    wanted = _brute(points, [i * 7 % 901 for i in range(900)], queries, 6)
    assert got == {i: dict(enumerate(w, 1)) for i, w in enumerate(wanted)}


def test_few_or_no_rows(spark):
    train = spark.createDataFrame([(1, 0.0), (2, -0.0), (3, 5.0)], "id bigint, x double")
    got = knn_join(train, train, ["x"], 4, "id", "id", exclude_self=True).collect()
    assert sorted((r.query_id, r.rank, r.train_id) for r in got) == [
        (1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]
    none = train.where("id > 9")
    assert knn_join(none, train, ["x"], 2, "id", "id").count() == 0
    assert knn_join(train, none, ["x"], 2, "id", "id").count() == 0


@pytest.mark.parametrize("d", [2, 10])
def test_compared_leaves_grow_slower_than_the_points(monkeypatch, d):
    visited = []
    visit = BoxTree._visit
    monkeypatch.setattr(BoxTree, "_visit", lambda self, q, *rest: (visited.append(len(q)), visit(self, q, *rest))[1])
    per_query = []
    for n in (4_000, 40_000):
        visited.clear()
        rng = np.random.default_rng(3)
        # Ten features that depend on two, as measurements of one thing do.
        points = rng.normal(size=(n, 2)) @ rng.normal(size=(2, d))
        points[:20] *= 1e5
        BoxTree(points, 32).nearest(points[:1000], 5, np.full(1000, np.inf))
        per_query.append(sum(visited) / 1000)
    assert per_query[1] < 2 * per_query[0]
