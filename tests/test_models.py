"""Regression, PCA and the three classifiers against NumPy and plain-Python brute force."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from tessera.operators import evaluate
from tessera.operators.tree import best_splits, fit_tree
from tessera.plans import demand, flowers, samples

FEATURES = flowers.FEATURES


@pytest.fixture(scope="module")
def usable(spark):
    return flowers.usable_flowers(spark, data_dir("odd")).toPandas().sort_values("flower_id").reset_index(drop=True)


def test_ols_matches_lstsq(spark):
    base = data_dir("sf0.01")
    got = {r["term"]: r["coefficient"] for r in demand.demand_coefficients(spark, base).collect()}
    d = demand.complete_demand(spark, base).toPandas()
    a = np.column_stack([np.ones(len(d))] + [d[t].to_numpy(float) for t in demand.TERMS])
    sol = np.linalg.lstsq(a, d["demand"].to_numpy(float), rcond=None)[0]
    for term, want in zip(["intercept"] + demand.TERMS, sol):
        assert got[term] == pytest.approx(want, rel=1e-6, abs=1e-6)


@pytest.mark.parametrize("degree", [1, 2, 5])
def test_polynomial_matches_lstsq(spark, degree):
    base = data_dir("sf0.01")
    got = {r["power"]: r["coefficient"] for r in samples.polynomial_coefficients(spark, base, degree).collect()}
    d = samples.complete_samples(spark, base).toPandas()
    x = d["x"].to_numpy(float)
    sol = np.polynomial.polynomial.polyfit(x, d["y"].to_numpy(float), degree)
    fitted = np.polynomial.polynomial.polyval(x, sol)
    mine = np.polynomial.polynomial.polyval(x, [got[p] for p in range(degree + 1)])
    assert np.max(np.abs(fitted - mine)) < 1e-6 * max(1.0, np.max(np.abs(fitted)))


def test_worked_regression_and_qq(spark):
    from tessera.operators import regression as reg

    # Five points made up for the test.
    df = spark.createDataFrame([(i, float(i), y) for i, y in zip(range(1, 6), [2.0, 4.0, 5.0, 4.0, 5.0])],
                               "sample_id long, x double, y double")
    model = reg.fit_polynomial(df, "x", "y", 1)
    assert model.coefs[0] == pytest.approx(2.2) and model.coefs[1] == pytest.approx(0.6)
    scored = reg.predict_residuals(df, model.predict(), "y")
    m = reg.regression_metrics(scored, "y").first()
    assert (m["r2"], m["rmse"], m["mae"]) == pytest.approx((0.6, 0.69282, 0.64), abs=1e-4)
    qq = sorted(reg.residual_ranks(scored, "sample_id").collect(), key=lambda r: r["rank"])
    assert [round(r["tail_score"], 4) for r in qq] == [-2.146, -1.5518, 1.1774, 1.5518, 2.146]


def test_pca_matches_eigh(spark, usable):
    base = data_dir("odd")
    x = usable[FEATURES].to_numpy(float)
    z = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1.0)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1][:2]
    loadings = {(r["component"], r["feature"]): (r["loading"], r["eigenvalue"])
                for r in flowers.flower_components(spark, base).collect()}
    for c, j in enumerate(order, start=1):
        v = vecs[:, j]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        for f, want in zip(FEATURES, v):
            assert loadings[(c, f)][0] == pytest.approx(want, abs=1e-6)
            assert loadings[(c, f)][1] == pytest.approx(vals[j], rel=1e-6)
    var = {r["component"]: r for r in flowers.flower_explained_variance(spark, base).collect()}
    assert var[2]["cumulative_retained"] == pytest.approx(1.0)
    assert var[1]["total_ratio"] == pytest.approx(vals[order[0]] / vals.sum(), rel=1e-6)
    proj = flowers.flower_projection(spark, base).toPandas()
    assert proj["pc1"].mean() == pytest.approx(0, abs=1e-9)
    assert proj["pc1"].var(ddof=1) == pytest.approx(vals[order[0]], rel=1e-6)


def test_naive_bayes_matches_formula(spark, usable):
    base = data_dir("odd")
    classes = sorted(usable["species"].unique())
    params = {}
    for c in classes:
        part = usable[usable["species"] == c]
        params[c] = (len(part) / len(usable), part[FEATURES].mean().to_numpy(),
                     part[FEATURES].var(ddof=0).to_numpy() + 1e-9)
    x = usable[FEATURES].to_numpy(float)
    scores = np.column_stack([math.log(p) - (0.5 * np.log(2 * math.pi * v) + (x - m) ** 2 / (2 * v)).sum(1)
                              for p, m, v in (params[c] for c in classes)])
    prob = np.exp(scores - scores.max(1, keepdims=True))
    prob /= prob.sum(1, keepdims=True)
    got = {(r["flower_id"], r["species"]): r["prob"] for r in flowers.nb_probabilities(spark, base).collect()}
    for i, fid in enumerate(usable["flower_id"]):
        for j, c in enumerate(classes):
            assert got[(fid, c)] == pytest.approx(prob[i, j], abs=1e-9)
    pred = {r["flower_id"]: r["predicted"] for r in flowers.nb_predictions(spark, base).collect()}
    for i, fid in enumerate(usable["flower_id"]):
        best = max(range(len(classes)), key=lambda j: (scores[i, j], -j))
        assert pred[fid] == classes[best]


def _py_best_split(rows, labels):
    def h(counts):
        n = sum(counts.values())
        return -sum(c / n * math.log2(c / n) for c in counts.values() if c) if n else 0.0
    total = Counter(labels)
    base = h(total)
    best = None
    for fi, f in enumerate(FEATURES):
        vals = sorted(set(r[fi] for r in rows))
        for a, b in list(zip(vals, vals[1:]))[:20]:
            t = (a + b) / 2
            left = Counter(l for r, l in zip(rows, labels) if r[fi] <= t)
            right = total - left
            nl, nr = sum(left.values()), sum(right.values())
            gain = base - (nl * h(left) + nr * h(right)) / len(rows)
            if gain > 1e-12 and (best is None or gain > best[2] + 1e-12):
                best = (f, t, gain, nl, nr)
    return best


def test_best_split_and_tree_match_brute_force(spark, usable):
    base = data_dir("odd")
    rows = usable[FEATURES].to_numpy(float).tolist()
    labels = usable["species"].tolist()
    got = flowers.root_split(spark, base).first()
    want = _py_best_split(rows, labels)
    assert (got["feature"], got["n_left"], got["n_right"]) == (want[0], want[3], want[4])
    assert got["threshold"] == pytest.approx(want[1]) and got["gain"] == pytest.approx(want[2], abs=1e-9)
    nodes = {r["node_id"]: r for r in flowers.tree_nodes(spark, base).collect()}

    def grow(idx, node, depth):
        r = nodes[node]
        sub_labels = [labels[i] for i in idx]
        assert r["n_rows"] == len(idx) and r["depth"] == depth
        split = None
        if len(set(sub_labels)) > 1 and depth < 4 and len(idx) >= 5:
            split = _py_best_split([rows[i] for i in idx], sub_labels)
        if split is None:
            counts = Counter(sub_labels)
            assert r["feature"] is None and r["label"] == min(counts, key=lambda c: (-counts[c], c))
            return
        fi = FEATURES.index(split[0])
        assert r["feature"] == split[0] and r["threshold"] == pytest.approx(split[1])
        grow([i for i in idx if rows[i][fi] <= r["threshold"]], 2 * node, depth + 1)
        grow([i for i in idx if rows[i][fi] > r["threshold"]], 2 * node + 1, depth + 1)

    grow(list(range(len(rows))), 1, 0)


def test_worked_split_lowest_candidates(spark):
    # Fifty rows made up for the test: class a up to 40, b above.
    df = spark.createDataFrame([(1, float(x), "a" if x <= 40 else "b") for x in range(1, 51)],
                               "node int, x double, label string")
    model = fit_tree(df.withColumnRenamed("x", "sepal_length"), ["sepal_length"], "label", 4)
    assert model.nodes[1].threshold == pytest.approx(20.5) and model.nodes[1].gain == pytest.approx(0.1710, abs=1e-4)
    assert model.nodes[3].threshold == pytest.approx(40.5) and model.nodes[3].gain == pytest.approx(0.9183, abs=1e-4)
    assert best_splits(df, "node", ["x"], "label", ["a", "b"]).count() == 1


def test_knn_matches_brute_force(spark, usable):
    base = data_dir("odd")
    cutoff = pd.Timestamp("2026-05-01")
    train = usable[usable["measured_at"] < cutoff]
    test = usable[usable["measured_at"] >= cutoff]
    m, s = train[FEATURES].mean().to_numpy(), train[FEATURES].std(ddof=0).to_numpy()
    s = np.where(s > 0, s, 1.0)
    tx = (train[FEATURES].to_numpy(float) - m) / s
    qx = (test[FEATURES].to_numpy(float) - m) / s
    tid = train["flower_id"].to_numpy()
    tlab = train["species"].to_numpy()
    got = {}
    for r in flowers.knn_neighbours(spark, base).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["train_id"], r["distance"]))
    want_pred = {}
    for q, fid in zip(qx, test["flower_id"]):
        d = np.sqrt(((tx - q) ** 2).sum(1))
        order = sorted(range(len(tid)), key=lambda j: (round(d[j] ** 2, 9), tid[j]))[:11]
        mine = sorted(got[fid])
        assert [t for _, t, _ in mine] == [tid[j] for j in order]
        assert [x for _, _, x in mine] == pytest.approx([d[j] for j in order], abs=1e-9)
        votes = {}
        for rank, j in enumerate(order[:5]):
            n, first = votes.get(tlab[j], (0, rank))
            votes[tlab[j]] = (n + 1, first)
        want_pred[fid] = min(votes, key=lambda c: (-votes[c][0], votes[c][1]))
    pred = {r["flower_id"]: r["predicted"] for r in flowers.knn_predictions(spark, base).collect()}
    assert pred == want_pred


def test_evaluation_worked_example(spark):
    # Labels made up for the test.
    pairs = spark.createDataFrame(list(zip("aaabbc", "aabbba")), "species string, predicted string")
    rep = {r["species"]: r for r in evaluate.classification_report(pairs).collect()}
    assert (rep["a"]["precision"], rep["a"]["recall"]) == pytest.approx((2 / 3, 2 / 3))
    assert (rep["b"]["precision"], rep["b"]["recall"], rep["b"]["f1"]) == pytest.approx((2 / 3, 1, 0.8))
    assert (rep["c"]["precision"], rep["c"]["f1"], rep["c"]["support"]) == (0, 0, 1)
    assert evaluate.accuracy(pairs).first()["accuracy"] == pytest.approx(4 / 6)
    cm = {(r["actual"], r["predicted"]): r["n"] for r in evaluate.confusion_matrix(pairs).collect()}
    assert len(cm) == 9 and cm[("c", "a")] == 1 and cm[("c", "c")] == 0 and sum(cm.values()) == 6


def test_split_is_exact_and_stable(spark):
    base = data_dir("sf0.01")
    a = {r["flower_id"]: r["is_train"] for r in flowers.flower_split(spark, base).collect()}
    n = len(a)
    assert sum(a.values()) == math.floor(0.8 * n)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r["flower_id"]: r["is_train"] for r in flowers.flower_split(spark, base).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_holdout_jobs_write_their_tables(spark):
    base = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rep = flowers.knn_job(spark, base, out_dir=out).collect()
    written = spark.read.parquet(f"{out}/predictions")
    again = {r["species"]: tuple(r) for r in evaluate.classification_report(written).collect()}
    assert {r["species"]: tuple(r) for r in rep} == again
    for part in ("split", "confusion", "accuracy", "k_sweep"):
        assert os.path.isdir(f"{out}/{part}")
    out2 = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rep2 = flowers.naive_bayes_job(spark, base, out_dir=out2).collect()
    n = spark.read.parquet(f"{out2}/split").count()
    assert sum(r["support"] for r in rep2) == n - math.floor(0.8 * n)


def test_quantile_candidates_split_far_from_the_lowest_values(spark):
    # Rows made up for the test: the classes change at 700 of 1000 distinct values.
    df = spark.createDataFrame([(1, float(x), "a" if x <= 700 else "b") for x in range(1, 1001)],
                               "node int, x double, label string")
    low = best_splits(df, "node", ["x"], "label", ["a", "b"], mode="lowest").first()
    assert low["threshold"] <= 20.5
    q = best_splits(df, "node", ["x"], "label", ["a", "b"], mode="quantile").first()
    assert 600 <= q["threshold"] <= 800 and q["n_left"] + q["n_right"] == 1000
    model = fit_tree(df.withColumnRenamed("x", "sepal_length"), ["sepal_length"], "label", 4, mode="quantile")
    pred = model.predict(df.withColumnRenamed("x", "sepal_length"))
    assert pred.where("predicted = label").count() >= 950


def test_tree_predictions_follow_the_node_table(spark, usable):
    base = data_dir("odd")
    nodes = {r["node_id"]: r for r in flowers.tree_nodes(spark, base).collect()}
    got = {r["flower_id"]: (r["leaf"], r["predicted"]) for r in flowers.tree_predictions(spark, base).collect()}
    for _, row in usable.iterrows():
        node = 1
        while nodes[node]["feature"] is not None:
            node = 2 * node if row[nodes[node]["feature"]] <= nodes[node]["threshold"] else 2 * node + 1
        assert got[row["flower_id"]] == (node, nodes[node]["label"])
