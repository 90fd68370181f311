"""Streaming upsert and running statistics over made-up arrival files, with restarts."""

from __future__ import annotations

import math
import tempfile
from datetime import datetime, timedelta

import pytest

from tessera.streaming import points as P

T0 = datetime(2026, 1, 1)


def _r(series, minute, value, arrive_minute):
    return (series, T0 + timedelta(minutes=minute), value, T0 + timedelta(minutes=arrive_minute))


# Readings made up for the test, one list per arriving file: a correction that takes back
# series 1's maximum, an exact resend, a late point, a bad value, and a second series.
WAVES = [
    [_r(1, 0, 10.0, 1), _r(1, 1, 50.0, 2), _r(1, 2, 20.0, 3), _r(2, 0, 5.0, 1)],
    [_r(1, 1, 15.0, 9), _r(1, 2, 20.0, 3), _r(2, 1, float("nan"), 4), _r(2, 2, 7.0, 5)],
    [_r(1, 3, 12.0, 10), _r(2, 0, 6.0, 30), _r(1, 0, 1.0, 11)],
]


def _expected(rows):
    best = {}
    for s, ts, v, a in rows:
        if not math.isfinite(v):
            continue
        key = (s, ts)
        if key not in best or (a, v) > best[key][:2]:
            best[key] = (a, v)
    out = {}
    for (s, ts), (_, v) in best.items():
        out.setdefault(s, []).append((ts, v))
    return out


def _land(spark, folder, rows):
    spark.createDataFrame(rows, P.READING_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_stats_follow_corrections_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = P.PointLog(spark, f"{root}/table")
    seen = []
    for wave in WAVES:
        _land(spark, f"{root}/landing", wave)
        seen += wave
        q = P.start_point_stream(spark, P.read_arrivals(spark, f"{root}/landing", 1), log, f"{root}/ckpt",
                                 P.reading_problem(check_arrival=False))
        q.awaitTermination()
        got = {r["series_id"]: r for r in P.series_stats(log.points()).collect()}
        for s, pts in _expected(seen).items():
            vals = [v for _, v in pts]
            mean = sum(vals) / len(vals)
            r = got[s]
            assert r["n"] == len(vals) and r["min"] == min(vals) and r["max"] == max(vals)
            assert r["mean"] == pytest.approx(mean)
            assert r["std"] == pytest.approx(math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals)), abs=1e-9)
            assert r["first_ts"] == min(t for t, _ in pts) and r["last_ts"] == max(t for t, _ in pts)


def test_point_upsert_same_with_any_batching(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    one = P.PointLog(spark, f"{root}/one")
    for wave in WAVES:
        _land(spark, f"{root}/landing", wave)
        q = P.start_point_stream(spark, P.read_arrivals(spark, f"{root}/landing", 1), one, f"{root}/ckpt",
                                 P.reading_problem(check_arrival=True))
        q.awaitTermination()
    rows = [r for w in WAVES for r in w]
    whole = P.current_points_of(spark.createDataFrame(rows, P.READING_SCHEMA))
    assert sorted(map(tuple, one.points().collect())) == sorted(map(tuple, whole.collect()))
    bad = spark.read.parquet(one.quarantine).collect()
    assert [r["reason"] for r in bad] == ["bad_value"]


def test_scale_conf_sizes_partitions():
    from tessera.session import PARTITION_BYTES, scale_conf

    conf = scale_conf(100 * 10 ** 12, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == -(-100 * 10 ** 12 // PARTITION_BYTES)
    assert int(scale_conf(10 ** 6, 16)["spark.sql.shuffle.partitions"]) == 32
