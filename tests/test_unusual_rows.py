"""Made-up rows on which a plausible shortcut gives a wrong result."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tessera.functions.ranking import rank_within
from tessera.functions.times import seconds_between
from tessera.operators.csv_text import parse_lines, split_cells
from tessera.operators.neighbors import knn_join
from tessera.operators.regression import fit_polynomial
from tessera.plans.readings import late_arrivals
from tessera.plans.uploads import ingest_uploads, pair_correlations


def test_positions_ignore_clock_changes(spark):
    times = [datetime(2026, 3, 8, 1, 30) + timedelta(minutes=10 * i) for i in range(12)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1, str(t)) for t in times], "s int, t string").selectExpr("s", "t", "cast(t as timestamp_ntz) ts")
        rows = rank_within(df, ["s"], "ts").orderBy("t").collect()
        assert [r.pos for r in rows] == list(range(12))
        gap = df.selectExpr("min(ts) a", "max(ts) b").select(seconds_between(F.col("a"), F.col("b"))).first()[0]
        assert gap == 6600.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_large_groups_are_ranked_in_buckets(spark):
    df = spark.range(5000).selectExpr("if(id < 2500, 0, id) g", "(id * 7919) % 5000 v")
    ranked = rank_within(df, ["g"], "v", rows_per_bucket=100, count_col="n")
    big = ranked.where("g = 0").orderBy("v").collect()
    assert [r.pos for r in big] == list(range(2500)) and {r.n for r in big} == {2500}
    assert ranked.where("g > 0 and (pos != 0 or n != 1)").count() == 0


def test_spaces_around_quotes(spark):
    line = spark.createDataFrame([('1, "a, b",2,"x""y" ,',)], "line string")
    assert [c.strip() for c in line.select(split_cells(line.line)).first()[0]] == ["1", "a, b", "2", 'x"y', ""]


def test_white_space_keeps_a_record(spark):
    rows = [(1, i, line) for i, line in enumerate(["a,b", " ,", ",", "", '"",""', '""""', '" "', ",,x", "\t", ' ""', "\r"])]
    _, records = parse_lines(spark.createDataFrame(rows, "upload_id bigint, line_no bigint, line string"))
    got = {r.line_no: r.cells for r in records.collect()}
    assert got == {1: [None, None], 5: ['"', None], 6: [None, None], 7: [None, None], 8: [None, None], 9: [None, None]}


def test_uploads_without_a_header_are_rejected(spark, tmp_path):
    lines = spark.createDataFrame([(1, 0, "a,b"), (1, 1, "1,2"), (2, 1, "3,4"), (3, 0, "a")],
                                  "upload_id bigint, line_no bigint, line string")
    ingest_uploads(spark, lines, str(tmp_path / "out"))
    rejected = spark.read.parquet(str(tmp_path / "out/rejected")).collect()
    assert {(r.upload_id, r.n_columns) for r in rejected} == {(2, 0), (3, 1)}


def test_columns_that_never_meet_are_pairs(spark):
    rows = [(1, 0, "a,b"), (1, 1, "1,"), (1, 2, "2,"), (1, 3, ",5"), (1, 4, ",7")]
    _, records = parse_lines(spark.createDataFrame(rows, "upload_id bigint, line_no bigint, line string"))
    got = {(r.col_a, r.col_b, r.n_pairs, r.r) for r in pair_correlations(records).collect()}
    assert got == {(0, 0, 2, 1.0), (1, 1, 2, 1.0), (0, 1, 0, 0.0), (1, 0, 0, 0.0)}


def test_polynomial_of_a_constant_has_least_norm(spark):
    df = spark.createDataFrame([(2.0, 5.0)] * 4, "x double, y double")
    assert fit_polynomial(df, "x", "y", 2).coefs == pytest.approx((5 / 21, 10 / 21, 20 / 21))


def test_rows_that_differ_only_in_value_count_apart(spark, tmp_path):
    at = datetime(2026, 1, 1)
    rows = [(1, at, 1.0, at + timedelta(hours=2)), (1, at, 2.0, at + timedelta(hours=2)), (1, at, 2.0, at + timedelta(hours=2))]
    (spark.createDataFrame(rows, "series_id bigint, ts timestamp_ntz, value double, received_at timestamp_ntz")
     .write.parquet(str(tmp_path / "readings.parquet")))
    row = late_arrivals(spark, str(tmp_path)).first()
    assert (row.n_rows, row.n_late, row.n_corrections, row.max_lag_seconds) == (2, 2, 1, 7200.0)


def test_far_queries_find_their_neighbours(spark):
    train = spark.createDataFrame([(i, float(i)) for i in range(50)], "k bigint, x double")
    far = spark.createDataFrame([(1, 1e12), (2, -1e12)], "k bigint, x double")
    got = {(r.query_id, r.train_id) for r in knn_join(train, far, ["x"], 1, "k", "k").collect()}
    assert {q for q, _ in got} == {1, 2}
