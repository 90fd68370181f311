"""Flower groups, quantile trees, version changes, driver correlations and profiles against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from test_clustering import all_pairs_silhouette

from conftest import data_dir
from tessera.operators.series import detrend, driver_correlation, linear_trend, series_stats
from tessera.operators import series as series_module
from tessera.plans import flowers, readings, tables, uploads
from tessera.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flower_groups(spark, tmp_path, scale):
    got = flowers.flower_groups(spark, data_dir(scale), out_dir=str(tmp_path)).toPandas().sort_values("cluster")
    rows = pd.read_parquet(f"{data_dir(scale)}/flowers.parquet").drop_duplicates("flower_id")
    rows = rows[np.isfinite(rows[flowers.FEATURES].astype(float)).all(axis=1)]
    x = rows[flowers.FEATURES].to_numpy(float)
    mean, sd = x.mean(0), x.std(0)
    z, centres, before = (x - mean) / sd, (np.array(flowers.STARTING_CENTRES) - mean) / sd, None
    while True:
        d2 = ((z[:, None] - centres) ** 2).sum(2)
        labels = d2.argmin(1)
        if before is not None and (labels == before).all():
            break
        centres, before = np.array([z[labels == j].mean(0) for j in range(3)]), labels
    exact = all_pairs_silhouette(z, labels)
    for j, row in enumerate(got.itertuples()):
        species = Counter(s for s in rows["species"][labels == j] if isinstance(s, str))
        top = min(species.items(), key=lambda item: (-item[1], item[0]))
        assert (row.cluster, row.n_points, row.top_species, row.n_top) == (j, (labels == j).sum(), *top)
        assert [row.sepal_length, row.sepal_width, row.petal_length, row.petal_width] == pytest.approx(centres[j] * sd + mean)
        assert row.inertia == pytest.approx(d2[labels == j, j].sum())
        assert row.mean_s == pytest.approx(exact[j], abs=0.01)
    assert spark.read.parquet(f"{tmp_path}/clusters").count() == len(rows)


def _entropy(labels):
    return -sum(n / len(labels) * math.log2(n / len(labels)) for n in Counter(labels).values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantile_tree_follows_from_its_candidates(spark, tmp_path, scale):
    nodes = {r.node_id: r for r in flowers.quantile_tree_nodes(spark, data_dir(scale), out_dir=str(tmp_path)).collect()}
    written = defaultdict(list)
    for r in spark.read.parquet(f"{tmp_path}/candidates").collect():
        written[r["_node"], r.feature].append((r.value, r.threshold))
    rows = flowers.usable_flowers(spark, data_dir(scale)).toPandas()
    members = {1: rows}
    for node_id in sorted(nodes):
        node, part = nodes[node_id], members[node_id]
        assert node.n_rows == len(part)
        options = []
        for place, feature in enumerate(flowers.FEATURES):
            values = np.sort(part[feature].to_numpy())
            found = sorted(written.get((node_id, feature), []))
            if (node_id, feature) in written:
                n, reached = len(values), set()
                for value, threshold in found:
                    assert threshold == (value + values[values > value][0]) / 2
                    low, high = np.searchsorted(values, value) + 1, np.searchsorted(values, value, "right")
                    reached |= {j for j in range(1, 21) if low - 0.01 * n - 1 <= j * n / 21 <= high + 0.01 * n + 1}
                top = np.searchsorted(values, values[-1]) + 1
                assert reached | {j for j in range(1, 21) if j * n / 21 >= top - 0.01 * n - 1} == set(range(1, 21))
            for _, threshold in found:
                left = part[part[feature] <= threshold]["species"]
                right = part[part[feature] > threshold]["species"]
                gain = _entropy(part["species"]) - (len(left) * _entropy(left) + len(right) * _entropy(right)) / len(part)
                options.append((gain, -place, -threshold, feature, threshold))
        if node.feature is None:
            counts = Counter(part["species"])
            assert node.label == min(counts, key=lambda c: (-counts[c], c))
            assert node.depth == 4 or len(part) < 5 or len(counts) == 1 or max(options, default=(0,))[0] <= 1e-9
            continue
        best = max(options)[0]
        chosen = max(o[1:] for o in options if o[0] >= best - 1e-12)
        assert (node.feature, node.threshold) == chosen[2:] and node.gain == pytest.approx(best, abs=1e-9)
        members[2 * node_id] = part[part[node.feature] <= node.threshold]
        members[2 * node_id + 1] = part[part[node.feature] > node.threshold]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_version_changes(spark, scale):
    kinds = defaultdict(dict)
    for r in sorted(uploads.upload_column_kinds(spark, data_dir(scale)).collect(), key=lambda r: r.col_index):
        kinds[r.upload_id].setdefault(r.col_name, r.kind)
    files = defaultdict(list)
    for r in read_table(spark, data_dir(scale), "uploads").collect():
        if r.upload_id in kinds:
            files[r.file_name].append((r.uploaded_at, r.upload_id))
    wanted = set()
    for versions in files.values():
        ids = [upload_id for _, upload_id in sorted(versions)]
        for old, new in zip(ids, ids[1:]):
            for name in kinds[old].keys() | kinds[new].keys():
                a, b = kinds[old].get(name), kinds[new].get(name)
                if a != b:
                    wanted.add((new, old, name, "added" if a is None else "removed" if b is None else "kind_changed", a, b))
    got = [tuple(r) for r in uploads.upload_version_changes(spark, data_dir(scale)).collect()]
    assert len(got) == len(set(got)) and set(got) == wanted


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_driver_correlation_of_stored_series(spark, scale):
    points = readings.clean_points(spark, data_dir(scale)).toPandas()
    sizes = points.groupby("series_id").size()
    driver = sizes[sizes == sizes.max()].index.min()
    points["hour"] = points["ts"].dt.floor("h")
    means = points.groupby(["series_id", "hour"])["value"].mean()
    got = {r.series_id: r for r in readings.series_driver_correlation(spark, data_dir(scale)).collect()}
    assert set(got) == set(sizes.index) - {driver}
    for series_id, row in got.items():
        both = pd.concat([means[series_id], means[driver]], axis=1, join="inner").to_numpy()
        assert (row.driver_id, row.n_hours) == (driver, len(both))
        varied = len(both) > 1 and (np.ptp(both, axis=0) > 1e-9).all()
        assert row.r == pytest.approx(np.corrcoef(both.T)[0, 1] if varied else 0.0, abs=1e-6)


def test_driver_correlation_of_made_up_series(spark):
    start = datetime(1969, 12, 31, 22, 30)
    rows = [(1, start + timedelta(minutes=20 * i), float(i)) for i in range(30)]
    rows += [(2, t, 7 - 2 * v) for _, t, v in rows[:29]] + [(3, t, 0.1) for _, t, _ in rows[:20]]
    rows += [(4, start + timedelta(days=9), 1.0)]
    df = spark.createDataFrame(rows, "s bigint, ts timestamp_ntz, value double")
    got = {r.s: (r.driver_id, r.n_hours, r.r) for r in driver_correlation(df, "s").collect()}
    assert got == {2: (1, 10, pytest.approx(-1.0, abs=0.01)), 3: (1, 7, 0.0), 4: (1, 0, 0.0)}
    assert driver_correlation(df.limit(0), "s").collect() == []


def test_long_series_with_missing_values_keep_their_rows(spark, monkeypatch):
    monkeypatch.setattr(series_module, "BLOCK", 10)
    df = spark.createDataFrame([(1, i, None if i < 15 else float(i)) for i in range(40)], "s int, i bigint, value double")
    rows = detrend(df, linear_trend(df, series_stats(df, ["s"]), ["s"]), ["s"]).collect()
    assert len(rows) == 40


def test_table_profiles_match_plain_figures(spark):
    base = data_dir("sf0.001")
    got = {(r.table_name, r.section, r.col_a, r.col_b, r.stat, r.category): r.value
           for r in tables.table_profiles(spark, base).collect()}
    for table, columns in tables.ORDER_COLUMNS.items():
        df = pd.read_parquet(f"{base}/{table}.parquet", columns=columns)
        numeric = [c for c in columns if not df[c].map(lambda v: isinstance(v, str)).any()]
        assert got[table, "shape", None, None, "rows", None] == len(df)
        assert got[table, "shape", None, None, "columns", None] == len(columns)
        assert got[table, "shape", None, None, "numeric_columns", None] == len(numeric)
        numbers = df[numeric].astype(float).replace([np.inf, -np.inf], np.nan)
        for a in numeric:
            assert got[table, "describe", a, None, "n", None] == numbers[a].count()
            assert got[table, "describe", a, None, "mean", None] == pytest.approx(numbers[a].mean())
            for b in numeric:
                assert got[table, "correlation", a, b, "r", None] == pytest.approx(numbers[a].corr(numbers[b]), abs=1e-9)
        for c in set(columns) - set(numeric):
            counts = Counter(v if isinstance(v, str) else None for v in df[c])
            top = sorted(counts.items(), key=lambda item: (-item[1], item[0] is None, item[0] or ""))[:10]
            assert {k[5]: v for k, v in got.items() if k[:3] == (table, "category", c)} == dict(top)
