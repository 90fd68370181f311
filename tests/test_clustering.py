"""k-means, assignment and silhouette against worked examples and brute force."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import data_dir
from tessera.operators import clustering as C
from tessera.plans import clusters as P


def test_worked_example_two_clusters(spark):
    # Four points made up for the test: two pairs five units apart.
    df = spark.createDataFrame([(1, 0.0, 5.0), (2, 2.0, 5.0), (3, 10.0, 5.0), (4, 12.0, 5.0)],
                               "id long, x double, y double")
    model = C.fit_kmeans(df, ["x", "y"], "id", 2, 100, 42)
    assert sorted(model.centroids) == [(1.0, 5.0), (11.0, 5.0)]
    assert model.inertia == pytest.approx(4.0)
    assert all(a >= b - 1e-9 for a, b in zip(model.inertia_history, model.inertia_history[1:]))
    labelled = model.assign(df, ["id", "x", "y"])
    sil = {r["cluster"]: r["mean_s"] for r in C.silhouette_by_cluster(labelled, ["x", "y"], "cluster").collect()}
    assert sil[None] == pytest.approx(0.7980, abs=0.01)


def test_elbow_shares_scans_and_matches_single_fits(spark):
    pts = P.shape_points(spark, data_dir("sf0.01"), "blobs").persist()
    many = C.fit_kmeans_many(pts, ["x", "y"], "point_id", [2, 4], 30, 42)
    single = C.fit_kmeans(pts, ["x", "y"], "point_id", 4, 30, 42)
    assert many[4].centroids == single.centroids and many[4].inertia_history == single.inertia_history


def test_assign_matches_numpy(spark):
    base = data_dir("sf0.01")
    got = {r["point_id"]: (r["cluster"], r["d2"]) for r in P.assigned_blobs(spark, base).collect()}
    pts = P.shape_points(spark, base, "blobs").toPandas()
    cent = np.array(P.GIVEN_CENTROIDS)
    d2 = ((pts[["x", "y"]].to_numpy()[:, None, :] - cent[None]) ** 2).sum(-1)
    for pid, row, best in zip(pts["point_id"], d2, d2.argmin(1)):
        assert got[pid][0] == best and got[pid][1] == pytest.approx(row[best])


def all_pairs_silhouette(X, lab):
    """Mean silhouette per label, and under None that of all points."""
    D = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    labels = np.unique(lab)
    s = np.zeros(len(X))
    for i in range(len(X)):
        own = lab == lab[i]
        a = D[i, own].sum() / (own.sum() - 1) if own.sum() > 1 else 0.0
        others = [D[i, lab == o].mean() for o in labels if o != lab[i]]
        b = min(others) if others else 0.0
        s[i] = (b - a) / max(a, b) if max(a, b) > 0 else 0.0
    return {int(o): s[lab == o].mean() for o in labels} | {None: s.mean()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_label_silhouette_close_to_all_pairs(spark, scale):
    base = data_dir(scale)
    pts = P.shape_points(spark, base, "blobs").select("x", "y", "label").toPandas()
    got = {r["label"]: (r["n"], r["mean_s"]) for r in P.blob_label_silhouette(spark, base).collect()}
    for k, v in all_pairs_silhouette(pts[["x", "y"]].to_numpy(), pts["label"].to_numpy()).items():
        assert got[k][1] == pytest.approx(v, abs=0.01)
    assert got[None][0] == len(pts)


@pytest.mark.parametrize("share", [0.004, 0.05])
def test_silhouette_with_many_far_outliers(spark, share):
    rng = np.random.default_rng(8)
    lab = rng.integers(0, 3, 3000)
    X = np.array([[0, 0], [6, 1], [2, 7]])[lab] + rng.normal(size=(3000, 2))
    far = rng.random(3000) < share
    X[far] *= 10 ** rng.uniform(0, 4, (far.sum(), 1))
    df = spark.createDataFrame([(i, *map(float, p), int(k)) for i, (p, k) in enumerate(zip(X, lab))],
                               "id long, x double, y double, label int")
    got = {r["label"]: r["mean_s"] for r in C.silhouette_by_cluster(df, ["x", "y"], "label").collect()}
    assert got == pytest.approx(all_pairs_silhouette(X, lab), abs=0.01)


def test_moons_leave_one_out_brute_force(spark):
    base = data_dir("odd")
    pts = P.shape_points(spark, base, "moons").select("point_id", "x", "y", "label").toPandas()
    pts = pts.sort_values("point_id").reset_index(drop=True)
    X = pts[["x", "y"]].to_numpy()
    ids = pts["point_id"].to_numpy()
    lab = pts["label"].to_numpy()
    correct = {}
    for i in range(len(X)):
        d = np.sqrt(((X - X[i]) ** 2).sum(1))
        order = sorted((round(d[j] ** 2, 9), ids[j], j) for j in range(len(X)) if j != i)[:5]
        votes = {}
        for rank, (_, _, j) in enumerate(order):
            n, first = votes.get(lab[j], (0, rank))
            votes[lab[j]] = (n + 1, first)
        pred = min(votes, key=lambda c: (-votes[c][0], votes[c][1]))
        correct.setdefault(int(lab[i]), []).append(pred == lab[i])
    got = {r["label"]: (r["n"], r["n_correct"]) for r in P.moons_vote_accuracy(spark, base).collect()}
    for c, flags in correct.items():
        assert got[c] == (len(flags), sum(flags))
    assert got[None] == (len(X), sum(sum(f) for f in correct.values()))


def test_kmeans_jobs_properties(spark):
    import tempfile

    base = data_dir("sf0.01")
    n = P.shape_points(spark, base, "blobs").count()
    fit = P.kmeans_centroids(spark, base).collect()
    assert sum(r["n_points"] for r in fit) == n and len(fit) == 4
    elbow = sorted(P.kmeans_elbow(spark, base).collect(), key=lambda r: r["k"])
    assert [r["k"] for r in elbow] == list(range(2, 9))
    assert all(a["inertia"] >= b["inertia"] * 0.98 for a, b in zip(elbow, elbow[1:]))
    assert all(-1 <= r["silhouette"] <= 1 and r["iterations"] <= 30 for r in elbow)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    points = P.kmeans_job(spark, base, out_dir=out)
    assert points.count() == n
    history = [r["inertia"] for r in sorted(spark.read.parquet(f"{out}/inertia").collect(), key=lambda r: r[0])]
    assert all(a >= b - 1e-9 for a, b in zip(history, history[1:]))
    sizes = spark.read.parquet(f"{out}/sizes").collect()
    assert sum(r["n_points"] for r in sizes) == n


def test_cluster_sums_match_numpy(spark):
    x = np.random.default_rng(1).normal(size=(500, 2))
    centres, before = [(0.0, 0.0), (1.0, 1.0), (-1.0, 0.5)], [(0.2, 0.0), (1.0, -1.0), (-1.0, 0.5)]
    near, old = (((x[:, None] - np.array(c)) ** 2).sum(-1) for c in (centres, before))
    points = spark.createDataFrame(x.tolist(), "x double, y double")
    got = {r["cluster"]: r for r in C._cluster_sums(points, {3: (centres, before)}).collect()}
    for j in range(3):
        own = near.argmin(1) == j
        assert got[j]["n"] == own.sum() and got[j]["moved"] == (own & (old.argmin(1) != j)).sum()
        assert got[j]["sse"] == pytest.approx(near[own].min(1).sum())
        assert got[j]["sums"] == pytest.approx(x[own].sum(0).tolist())


def test_fit_runs_few_tasks_over_many_small_partitions(spark):
    context = spark.sparkContext
    df = (spark.range(900).selectExpr("id", "double(id % 30) x", "double(id % 7) y").repartition(300).persist())
    df.count()
    context.setJobGroup("fit", "k-means over many partitions")
    try:
        C.fit_kmeans(df, ["x", "y"], "id", 3, 5)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("fit") for s in status.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) <= 2 * context.defaultParallelism


def test_seeds_are_weighted_draws(spark):
    points = [(i, float(i % 13), float(i % 5)) for i in range(200)]
    df = spark.createDataFrame(points, "id long, x double, y double")
    seeds = C.kmeans_pp_seed(df, ["x", "y"], "id", 4, 7)
    for step in range(1, 4):
        draws = df.select("x", "y", C.uniform(7, f"kpp{step}", "id").alias("u")).toPandas().to_numpy()
        d2 = ((draws[:, None, :2] - np.array(seeds[:step])) ** 2).sum(-1).min(1)
        score = np.where(d2 > 0, -np.log(draws[:, 2]) / np.where(d2 > 0, d2, 1), np.inf)
        assert seeds[step] == tuple(draws[score.argmin(), :2])
    same = spark.createDataFrame([(1, 2.0, 3.0), (2, 2.0, 3.0)], "id long, x double, y double")
    assert C.kmeans_pp_seed(same, ["x", "y"], "id", 2) == [(2.0, 3.0)] * 2
