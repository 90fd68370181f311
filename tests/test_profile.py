"""Profiling operators against worked examples and DuckDB over the stored tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duckdb_rows
from tessera.functions.moments import describe_values
from tessera.operators import profile
from tessera.plans import demand

SQL_DIR = Path(demand.__file__).parent


def test_describe_worked_example(spark):
    df = spark.createDataFrame([(float(v),) for v in [2, 4, 4, 4, 5, 5, 7, 9]], "value double")
    r = describe_values(df, []).first()
    assert r["n"] == 8 and r["mean"] == 5 and r["q1"] == 4 and r["median"] == 4.5 and r["q3"] == 7
    assert r["std"] == pytest.approx(2.1381, abs=1e-4)
    assert r["skew"] == pytest.approx(0.5371, abs=1e-4)
    assert r["kurt"] == pytest.approx(-0.8706, abs=1e-4)
    assert r["range"] == 7 and r["iqr"] == 3


def test_describe_constant_and_single(spark):
    df = spark.createDataFrame([("a", 5.0), ("a", 5.0), ("a", 5.0), ("b", 1.0)], "g string, value double")
    rows = {r["g"]: r for r in describe_values(df, ["g"]).collect()}
    assert rows["a"]["std"] == 0 and rows["a"]["skew"] == 0 and rows["a"]["kurt"] == 0
    assert rows["b"]["n"] == 1 and rows["b"]["std"] == 0 and rows["b"]["median"] == 1.0


def test_describe_many_buckets_matches_single_bucket(spark):
    """Splitting a group into many rank buckets must not change any quartile."""
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"),
                                     ((F.col("id") * 7919) % 1013 / 10.0).alias("value"))
    from tessera.functions import ranking
    small = describe_values(df, ["g"]).collect()
    old = ranking.ROWS_PER_BUCKET
    try:
        import tessera.functions.moments as moments
        fine = moments.values_at_ranks
        moments.values_at_ranks = lambda *a, **k: fine(*a, rows_per_bucket=37)
        split = describe_values(df, ["g"]).collect()
    finally:
        moments.values_at_ranks = fine
        ranking.ROWS_PER_BUCKET = old
    assert_same_rows(split, small, 1)


def test_demand_summary_matches_sql(spark):
    base = data_dir()
    got = demand.demand_summary(spark, base).collect()
    want = duckdb_rows((SQL_DIR / "demand_summary.sql").read_text(), base, ["monthly_demand"])
    assert_same_rows(got, want, 1, digits=6, rel=1e-7)


def test_demand_correlations_matches_sql(spark):
    base = data_dir()
    got = demand.demand_correlations(spark, base).collect()
    want = duckdb_rows((SQL_DIR / "demand_correlations.sql").read_text(), base, ["monthly_demand"])
    assert_same_rows(got, want, 2, digits=9)


def test_correlation_pairwise_complete(spark):
    df = spark.createDataFrame([(1.0, 1.0), (None, 100.0), (3.0, 3.0), (4.0, 4.0)], "a double, b double")
    rows = {(r["col_a"], r["col_b"]): r for r in profile.correlation_matrix(df, ["a", "b"]).collect()}
    assert rows[("a", "b")]["r"] == pytest.approx(1.0)
    assert rows[("a", "b")]["n_pairs"] == 3


def test_constant_column_correlation_is_zero(spark):
    df = spark.createDataFrame([(5.0, 1.0), (5.0, 2.0), (5.0, 3.0)], "a double, b double")
    rows = {(r["col_a"], r["col_b"]): r["r"] for r in profile.correlation_matrix(df, ["a", "b"]).collect()}
    assert rows[("a", "a")] == 0 and rows[("a", "b")] == 0 and rows[("b", "b")] == 1


def test_histogram_worked_example(spark):
    df = spark.createDataFrame([(float(v),) for v in range(23)], "x double").withColumn("g", F.lit(1))
    rows = sorted(profile.histogram(df, ["g"], "x").collect(), key=lambda r: r["bin"])
    assert [r["n"] for r in rows] == [1] * 21 + [2]


def test_histogram_constant_keeps_empty_bins(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double").withColumn("g", F.lit(1))
    rows = sorted(profile.histogram(df, ["g"], "x").collect(), key=lambda r: r["bin"])
    assert len(rows) == 22 and rows[0]["n"] == 2 and rows[1]["lower"] == 4.0


def test_top_values_ties_and_null(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("c",)], "v string")
    rows = profile.top_categories(df, ["v"], top=3).orderBy("rank").collect()
    assert [(r["value"], r["n"]) for r in rows] == [("c", 2), ("a", 1), ("b", 1)]
