"""Series operators against a brute-force pandas version and worked examples.

Block and bucket sizes are shrunk so that the split paths (rank buckets, running-sum
blocks, lag halos) are exercised on small data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tessera.functions import ranking
from tessera.operators import series as S
from tessera.plans import readings as R


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(S, "BLOCK", 64)
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 50)
    orig = ranking.rank_within

    def fine(*a, **k):
        k.setdefault("rows_per_bucket", 50)
        return orig(*a, **k)

    monkeypatch.setattr(S, "rank_within", fine)


def _brute(base):
    raw = pd.read_parquet(f"{base}/readings.parquet")
    raw = raw[np.isfinite(raw["value"].astype(float))]
    raw = raw.sort_values(["series_id", "ts", "received_at"])
    clean = raw.groupby(["series_id", "ts"], as_index=False).last()
    clean = clean.sort_values(["series_id", "ts"]).reset_index(drop=True)
    clean["i"] = clean.groupby("series_id").cumcount()
    out = {}
    for sid, g in clean.groupby("series_id"):
        x = g["value"].to_numpy(float)
        n = len(x)
        if n < 10:
            continue
        m, v = x.mean(), x.var()
        w = max(3, n // 20)
        ma = np.array([x[max(0, i - w): min(n - 1, i + w) + 1].mean() for i in range(n)])
        slope, intercept = np.polyfit(np.arange(n), x, 1)
        acf = {}
        for L in range(1, min(20, n // 4 - 1) + 1):
            acf[L] = (np.sum((x[L:] - m) * (x[:-L] - m)) / (n - L)) / v if v > 0 else 0.0
        sd = np.sqrt(v) if v > 0 else 1.0
        z = (x - m) / sd
        out[sid] = dict(n=n, ma=ma, slope=slope, intercept=intercept, acf=acf,
                        anomalies=set(np.nonzero(np.abs(z) > 2.5)[0].tolist()))
    return clean, out


def test_series_ops_match_brute_force(spark, small_blocks):
    base = data_dir("sf0.001")
    clean, want = _brute(base)
    idx = R.indexed_series(spark, base).toPandas()
    merged = idx.merge(clean[["series_id", "ts", "i", "value"]], on=["series_id", "ts"], suffixes=("", "_w"))
    assert len(idx) == len(clean) == len(merged)
    assert (merged["i"] == merged["i_w"]).all()

    ma = R.series_moving_average(spark, base).toPandas()
    for sid, g in ma.groupby("series_id"):
        got = g.sort_values("i")["moving_avg"].to_numpy()
        np.testing.assert_allclose(got, want[sid]["ma"], rtol=1e-9, atol=1e-9)
    assert set(ma["series_id"]) == set(want)

    tr = R.series_trend(spark, base).collect()
    for r in tr:
        assert r["slope"] == pytest.approx(want[r["series_id"]]["slope"], rel=1e-7, abs=1e-9)
        assert r["intercept"] == pytest.approx(want[r["series_id"]]["intercept"], rel=1e-7)

    acf = R.series_autocorrelation(spark, base).collect()
    assert len(acf) == sum(len(w["acf"]) for w in want.values())
    for r in acf:
        assert r["acf"] == pytest.approx(want[r["series_id"]]["acf"][r["lag"]], abs=1e-9)

    an = R.series_anomalies(spark, base).collect()
    got = {}
    for r in an:
        got.setdefault(r["series_id"], set()).add(r["i"])
    assert got == {k: v["anomalies"] for k, v in want.items() if v["anomalies"]}


def test_worked_example(spark):
    rows = [(1, i, float(12 if i == 11 else 0)) for i in range(12)]
    df = spark.createDataFrame(rows, "series_id long, i long, value double").withColumn(
        "ts", F.timestamp_seconds(F.col("i")))
    stats = S.series_stats(df, ["series_id"])
    ma = sorted(S.moving_average(df, stats, ["series_id"]).collect(), key=lambda r: r["i"])
    assert [round(r["moving_avg"], 4) for r in ma[-4:]] == [1.7143, 2.0, 2.4, 3.0]
    tr = S.linear_trend(df, stats, ["series_id"]).first()
    assert round(tr["slope"], 6) == 0.461538
    acf = sorted(S.autocorrelation(df, stats, ["series_id"]).collect(), key=lambda r: r["lag"])
    assert [round(r["acf"], 4) for r in acf] == [-0.0083, -0.0182]
    an = S.zscore_anomalies(df, stats, ["series_id"]).collect()
    assert [(r["i"], round(r["z"], 2)) for r in an] == [(11, 3.32)]


def test_late_arrivals_brute_force(spark):
    base = data_dir("sf0.001")
    raw = pd.read_parquet(f"{base}/readings.parquet").drop_duplicates(["series_id", "ts", "received_at", "value"])
    raw["lag"] = (raw["received_at"] - raw["ts"]).dt.total_seconds()
    got = {r["series_id"]: r for r in R.late_arrivals(spark, base).collect()}
    for sid, g in raw.groupby("series_id"):
        r = got[sid]
        assert r["n_rows"] == len(g)
        assert r["n_late"] == int((g["lag"] > 3600).sum())
        assert r["max_lag_seconds"] == pytest.approx(g["lag"].max())
        assert r["n_corrections"] == len(g) - g["ts"].nunique()


def test_quantiles_within_rank_error(spark):
    base = data_dir("sf0.001")
    clean = R.clean_points(spark, base).toPandas()
    got = R.series_quantiles(spark, base).collect()
    for r in got:
        x = np.sort(clean.loc[clean["series_id"] == r["series_id"], "value"].to_numpy())
        n = len(x)
        rank = int(np.sum(x <= r["q"]))
        assert r["q"] in set(x)
        assert abs(rank - int(np.ceil(r["p"] * n))) <= 0.01 * n + 1


def test_approx_quantiles_within_rank_error(spark):
    import math as _m

    from tessera.plans import readings as R

    base = data_dir("sf0.01")
    clean = R.clean_points(spark, base).select("series_id", "value").toPandas()
    got = R.series_quantiles(spark, base).toPandas()
    for (sid, p), q in zip(zip(got["series_id"], got["p"]), got["q"]):
        vals = sorted(clean.loc[clean["series_id"] == sid, "value"])
        n = len(vals)
        assert q in vals
        rank = sum(1 for v in vals if v <= q)
        assert abs(rank - _m.ceil(p * n)) <= 0.01 * n + 1


def test_series_analysis_agrees_with_the_parts(spark):
    base = data_dir("sf0.01")
    whole = {(r["series_id"], r["i"]): r for r in R.series_analysis(spark, base).collect()}
    for r in R.series_moving_average(spark, base).collect():
        assert whole[(r["series_id"], r["i"])]["moving_avg"] == pytest.approx(r["moving_avg"])
    for r in R.series_detrended(spark, base).collect():
        assert whole[(r["series_id"], r["i"])]["detrended"] == pytest.approx(r["detrended"], abs=1e-9)
    flagged = {k for k, r in whole.items() if r["is_anomaly"]}
    assert flagged == {(r["series_id"], r["i"]) for r in R.series_anomalies(spark, base).collect()}
    acf = {(r["series_id"], r["lag"]): r["acf"] for r in R.series_autocorrelation(spark, base).collect()}
    for r in whole.values():
        for item in r["acf"]:
            assert acf[(r["series_id"], item["lag"])] == pytest.approx(item["acf"])


def test_smoothing_shuffles_no_values_of_short_series(spark):
    indexed = R.indexed_series(spark, data_dir("sf0.001"))
    stats = S.series_stats(indexed, ["series_id"]).persist()
    stats.count()
    short, _ = S._smoothed(indexed, stats, ["series_id"], "i", "value")
    plan = short._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    assert "Window" in plan and "Exchange hashpartitioning" not in plan.split("Join")[0]
