"""Order, customer, vector and upload regression jobs against plain NumPy and pandas."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from tessera.operators.pca import fit_array_pca, fit_pca
from tessera.operators.regression import fit_curves
from tessera.plans import orders, uploads, vectors


def _counted(base: str) -> pd.DataFrame:
    table = {t: pd.read_parquet(f"{base}/{t}.parquet") for t in ("orders", "customer", "nation")}
    rows = table["orders"][np.isfinite(table["orders"]["o_totalprice"]) & table["orders"]["o_orderdate"].notna()]
    return rows.merge(table["customer"].dropna(subset=["c_custkey"]), left_on="o_custkey", right_on="c_custkey")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nation_revenue(spark, scale):
    base = data_dir(scale)
    got = orders.nation_revenue(spark, base).toPandas()
    rows = _counted(base).merge(pd.read_parquet(f"{base}/nation.parquet").drop_duplicates(),
                                left_on="c_nationkey", right_on="n_nationkey")
    rows["month"] = rows["o_orderdate"].dt.to_period("M")
    months = pd.period_range(rows["month"].min(), rows["month"].max(), freq="M")
    wide = rows.pivot_table(index="n_nationkey", columns="month", values="o_totalprice", aggfunc="sum")
    wide = wide.reindex(columns=months).fillna(0.0)
    assert len(got) == wide.size
    for nation, mine in got.groupby("n_nationkey"):
        mine = mine.sort_values("month")
        v, i = wide.loc[nation].to_numpy(), np.arange(len(months))
        w = max(3, len(v) // 20)
        trend = np.polyval(np.polyfit(i, v, 1), i)
        z = (v - v.mean()) / (v.std() or 1.0)
        wanted = {"revenue": v, "trend": trend, "detrended": v - trend, "z": z,
                  "moving_avg": [v[max(0, j - w):j + w + 1].mean() for j in i]}
        for name, values in wanted.items():
            assert mine[name].to_numpy() == pytest.approx(np.array(values), rel=1e-6, abs=1e-5 if name != "z" else 1e-9)
        assert (mine["is_anomaly"].to_numpy() == (abs(z) > 2.5)).all()
        assert [str(m)[:7] for m in mine["month"]] == [str(m) for m in months]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_segments(spark, tmp_path, scale):
    got = orders.customer_segments(spark, data_dir(scale), str(tmp_path / "out")).toPandas().set_index("c_custkey")
    rows = _counted(data_dir(scale))
    each = rows.groupby("c_custkey").agg(n_orders=("o_totalprice", "size"), spend=("o_totalprice", "sum"),
                                         last=("o_orderdate", "max"))
    each["days_since"] = (each["last"].max() - each["last"]).dt.total_seconds() / 86400
    each = each.reset_index().sort_values(["spend", "c_custkey"])
    x = each[orders.FIGURES].to_numpy(float)
    z = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1.0)
    centres, before = z[[len(z) // 6, 3 * len(z) // 6, 5 * len(z) // 6]], None
    while True:
        labels = ((z[:, None] - centres) ** 2).sum(2).argmin(1)
        if before is not None and (labels == before).all():
            break
        centres, before = np.array([z[labels == j].mean(0) for j in range(3)]), labels
    got = got.loc[each["c_custkey"]]
    assert got[orders.FIGURES].to_numpy(float) == pytest.approx(x)
    assert (got["segment"].to_numpy() == labels).all()
    sizes = spark.read.parquet(str(tmp_path / "out/segments")).toPandas().set_index("segment")["n_customers"]
    assert sizes.to_dict() == dict(enumerate(np.bincount(labels, minlength=3)))


def test_segments_of_few_customers(spark, tmp_path):
    nobody = "c_custkey bigint, c_nationkey int"
    spark.createDataFrame([(1, 1), (2, None)], nobody).write.parquet(f"{tmp_path}/customer.parquet")
    bought = spark.sql("select * from values (1L, 5d, timestamp_ntz'2026-01-02'), (2L, 9d, timestamp_ntz'2026-01-01'),"
                       "(7L, 9d, timestamp_ntz'2026-01-09') t(o_custkey, o_totalprice, o_orderdate)")
    bought.write.parquet(f"{tmp_path}/orders.parquet")
    got = {r.c_custkey: (r.days_since, r.segment) for r in orders.customer_segments(spark, str(tmp_path)).collect()}
    assert got == {1: (0.0, 0), 2: (1.0, 1)}
    (tmp_path / "none").mkdir()
    spark.createDataFrame([], nobody).write.parquet(f"{tmp_path}/none/customer.parquet")
    bought.write.parquet(f"{tmp_path}/none/orders.parquet")
    assert orders.customer_segments(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_embedding_map(spark, tmp_path, scale):
    got = vectors.embedding_map(spark, data_dir(scale), str(tmp_path / "out")).toPandas().set_index("vec_id")
    rows = pd.read_parquet(f"{data_dir(scale)}/embeddings.parquet")
    whole = [v is not None and len(v) == 64 and np.isfinite(np.array(v, float)).all() for v in rows["embedding"]]
    rows = rows[whole]
    x = np.stack(rows["embedding"]).astype(float)
    z = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1.0)
    values, axes = np.linalg.eigh(np.cov(z.T))
    axes = axes[:, ::-1][:, :2]
    axes = axes * np.sign(axes[abs(axes).argmax(0), [0, 1]])
    assert got.loc[rows["vec_id"], ["pc1", "pc2"]].to_numpy() == pytest.approx(z @ axes, abs=1e-6)
    assert spark.read.parquet(str(tmp_path / "out/components")).count() == 128
    assert spark.read.parquet(str(tmp_path / "out/explained_variance")).toPandas().sort_values("component")[
        "eigenvalue"].to_numpy() == pytest.approx(values[::-1][:2])


def test_array_components_equal_those_of_columns(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(300, 3)) * [1, 1e3, 0] + [1e6, 0, 0.1]  # the last one is constant
    df = spark.createDataFrame([(p.tolist(), *p.tolist()) for p in points], "v array<double>, a double, b double, c double")
    one, other = fit_array_pca(df.repartition(7), "v", 3), fit_pca(df, ["a", "b", "c"])
    assert np.array(one.components) == pytest.approx(np.array(other.components), abs=1e-9)
    assert one.scaler.scales == pytest.approx(other.scaler.scales) and one.scaler.scales[2] == 1.0
    with pytest.raises(ValueError):
        fit_array_pca(df.limit(2), "v", 3)


def test_curves_of_groups(spark):
    rng = np.random.default_rng(2)
    rows = [("two", float(i % 2), 1.0) for i in range(9)] + [("one", 4.0, 2.0)]
    for name, x in {"far": 1e5 + rng.normal(size=50), "rare": np.array([0.0] * 40 + [1.0] * 40 + [0.5])}.items():
        rows += [(name, float(v), float(rng.normal() + v)) for v in x]
    got = {r.g: r for r in fit_curves(spark.createDataFrame(rows, "g string, x double, y double"), ["g"], "x", "y").collect()}
    assert set(got) == {"far", "rare"}
    for name, r in got.items():
        x, y = np.array([(a, b) for g, a, b in rows if g == name]).T
        centre = x.mean()
        wanted = np.polyval(np.polyfit(x - centre, y, 2), x - centre)
        assert r.c0 + r.c1 * x + r.c2 * x * x == pytest.approx(wanted, abs=1e-4)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upload_regressions(spark, tmp_path, scale):
    base = data_dir(scale)
    got = {r.upload_id: r for r in uploads.upload_regressions(spark, base, out_dir=str(tmp_path / "out")).collect()}
    cells = uploads.upload_cells(spark, base).where("col_name in ('temperature', 'demand')").collect()
    records = defaultdict(dict)
    for c in sorted(cells, key=lambda c: -c.col_index):  # the first column of a name is written last
        records[c.upload_id, c.line_no][c.col_name] = c.cell
    pairs = defaultdict(list)
    for (upload, _), r in records.items():
        try:
            pair = float(r["temperature"]), float(r["demand"])
        except (KeyError, TypeError, ValueError):
            continue
        if np.isfinite(pair).all():
            pairs[upload].append(pair)
    known = set(pd.read_parquet(f"{base}/uploads.parquet")["upload_id"])
    fitted = {u: np.array(p) for u, p in pairs.items() if u in known and len({x for x, _ in p}) > 2}
    assert got.keys() == fitted.keys() and got
    for upload, p in fitted.items():
        coefs = np.polyfit(p[:, 0], p[:, 1], 2)
        residual = p[:, 1] - np.polyval(coefs, p[:, 0])
        r = got[upload]
        spread = ((p[:, 1] - p[:, 1].mean()) ** 2).sum()
        assert r.n == len(p) and [r.c2, r.c1, r.c0] == pytest.approx(coefs, rel=1e-6, abs=1e-6)
        assert [r.r2, r.rmse, r.mae] == pytest.approx(
            [1 - (residual ** 2).sum() / spread if spread else 0, (residual ** 2).mean() ** 0.5, abs(residual).mean()],
            rel=1e-6, abs=1e-6)
    left = spark.read.parquet(str(tmp_path / "out/left_out")).toPandas()
    assert set(left["upload_id"]) == known - fitted.keys()
    assert spark.read.parquet(str(tmp_path / "out/fitted")).count() == sum(map(len, fitted.values()))
