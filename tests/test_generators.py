"""Synthetic sources: stable under repartitioning and drawn from the stated distributions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.sources import generators as G


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_same_rows_whatever_the_partitioning(spark):
    a = G.generate_blobs(G.row_ids(spark, 500, 1), k=4)
    b = G.generate_blobs(G.row_ids(spark, 500, 7).repartition(5), k=4)
    assert _rows(a) == _rows(b)
    s1 = G.generate_series(G.row_ids(spark, 300, 2), length=300)
    s2 = G.generate_series(G.row_ids(spark, 300, 9), length=300)
    assert _rows(s1) == _rows(s2)


def test_blobs_gather_round_their_centres(spark):
    df = G.generate_blobs(G.row_ids(spark, 40_000), k=4, noise=0.8)
    stats = df.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.stddev("x").alias("sx"),
                                    F.stddev("y").alias("sy"), F.avg("x").alias("mx")).collect()
    assert sorted(r["label"] for r in stats) == [0, 1, 2, 3]
    for r in stats:
        assert r["n"] == 10_000
        assert r["sx"] == pytest.approx(0.8, rel=0.05) and r["sy"] == pytest.approx(0.8, rel=0.05)
        assert -5.2 < r["mx"] < 5.2


def test_moons_split_in_two_arcs(spark):
    df = G.generate_moons(G.row_ids(spark, 2001), 2001, noise=0.0)
    counts = {r["label"]: r["count"] for r in df.groupBy("label").count().collect()}
    assert counts == {0: 1000, 1: 1001}
    upper = df.where("label = 0").select((F.col("x") ** 2 + F.col("y") ** 2).alias("r2")).collect()
    assert all(r["r2"] == pytest.approx(1.0) for r in upper)


def test_linear_slope_and_noise(spark):
    df = G.generate_linear(G.row_ids(spark, 50_000))
    r = df.agg(F.regr_slope("y", "x").alias("b"), F.regr_intercept("y", "x").alias("a"),
               F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    assert r["b"] == pytest.approx(2.5, abs=0.02) and r["a"] == pytest.approx(10, abs=1.0)
    assert 0 <= r["lo"] and r["hi"] <= 100


def test_sales_ranges_and_promotion_rate(spark):
    df = G.generate_sales(G.row_ids(spark, 24_000))
    r = df.agg(F.min("month").alias("m0"), F.max("month").alias("m1"), F.avg("promotion").alias("p"),
               F.min("price").alias("lo"), F.max("price").alias("hi"), F.min("sales").alias("s0")).first()
    assert (r["m0"], r["m1"]) == (1, 12)
    assert r["p"] == pytest.approx(0.25, abs=0.015)
    assert 50 <= r["lo"] and r["hi"] <= 200 and r["s0"] >= 0


def test_iris_class_means(spark):
    df = G.generate_iris(G.row_ids(spark, 30_000))
    got = {r["species"]: r for r in df.groupBy("species").agg(
        *[F.avg(c).alias(c) for c in G.IRIS_FEATURES], F.count(F.lit(1)).alias("n")).collect()}
    for name, params in G.IRIS_CLASSES:
        assert got[name]["n"] == 10_000
        for feature, (mu, _) in zip(G.IRIS_FEATURES, params):
            assert got[name][feature] == pytest.approx(mu, abs=0.02)


def test_series_trend_and_spikes(spark):
    n = 20_000
    df = G.generate_series(G.row_ids(spark, n), length=n)
    r = df.agg(F.avg(F.col("is_spike").cast("int")).alias("rate"),
               F.regr_slope("value", F.col("row_id").cast("double")).alias("slope")).first()
    assert r["rate"] == pytest.approx(0.03, abs=0.005)
    assert r["slope"] * n == pytest.approx(30, abs=2)
    many = G.generate_series(spark.range(0, 3).withColumnRenamed("id", "s").crossJoin(
        G.row_ids(spark, 100)).withColumn("n", F.lit(100)), ["s"], "row_id", "n")
    per = many.groupBy("s").agg(F.collect_list("value").alias("v")).collect()
    assert len({tuple(sorted(r["v"])) for r in per}) == 3
    assert not math.isnan(per[0]["v"][0])
