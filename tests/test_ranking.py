"""Exact positions and order statistics from parallel buckets, with far outliers present."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions import ranking


def test_positions_exact_with_outliers_and_ties(spark):
    # Values made up for the test: repeated values plus two outliers a million times wider.
    rows = [(g, i, float((i * 37) % 101)) for g in (1, 2) for i in range(3000)]
    rows += [(1, 5000, 1e8), (1, 5001, -1e8), (2, 5002, 1e9)]
    df = spark.createDataFrame(rows, "g long, id long, v double")
    got = {(r.g, r.id): r.pos for r in ranking.rank_within(df, ["g"], "v", ["id"], rows_per_bucket=97).collect()}
    for g in (1, 2):
        ordered = sorted((v, i) for gg, i, v in rows if gg == g)
        for pos, (_, i) in enumerate(ordered):
            assert got[(g, i)] == pos


def test_values_at_ranks_exact_with_outliers(spark):
    vals = [float(v) for v in range(2000)] + [1e12, -1e12]
    df = spark.createDataFrame([(1, v) for v in vals], "g long, v double")
    targets = spark.createDataFrame([(1, f"r{r}", r) for r in (0, 1, 500, 1000, 2001)], "g long, _name string, _rank long")
    got = {r._name: r._value for r in ranking.values_at_ranks(df, ["g"], "v", targets, rows_per_bucket=50).collect()}
    s = sorted(vals)
    assert got == {f"r{r}": s[r] for r in (0, 1, 500, 1000, 2001)}


def test_buckets_stay_balanced_with_outliers(spark):
    df = spark.range(0, 10_000).select(F.lit(1).alias("g"), F.col("id").cast("double").alias("_k"))
    df = df.union(spark.createDataFrame([(1, 1e15)], "g int, _k double"))
    sizes = ranking._with_bucket(df, ["g"], 1000).groupBy("_b").count().collect()
    assert max(r["count"] for r in sizes) < 2000
