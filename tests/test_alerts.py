"""Alerts on readings, on rows made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tessera.streaming.alerts import current_alerts, is_watched, usual_ranges
from tessera.streaming.points import PointLog, read_arrivals, start_point_stream

SCHEMA = "series_id bigint, ts timestamp_ntz, value double, received_at timestamp_ntz"
START = datetime(2026, 5, 1)


def _row(series: int, hour: int, value: float | None, arrival: int) -> tuple:
    return series, START + timedelta(hours=hour), value, START + timedelta(hours=arrival)


@pytest.mark.parametrize("backwards", [False, True])
def test_corrections_raise_change_and_withdraw_alerts(spark, tmp_path, backwards):
    usual = [_row(1, -i, float(i % 2), -i) for i in range(1, 11)] + [_row(2, -i, 0.0, -i) for i in range(1, 10)]
    usual += [_row(1, -1, 1.0, -1), _row(1, -20, float("nan"), -1), _row(3, -1, 7.0, -1)]
    usual += [_row(3, -i, 5.0, -i) for i in range(2, 11)] + [_row(3, -1, 5.0, 0 - 0.5)]
    ranges = usual_ranges(spark.createDataFrame(usual, SCHEMA))
    assert sorted(map(tuple, ranges.collect())) == [(1, 0.5, 0.5), (3, 5.0, 1.0)]
    arrivals = [
        [_row(1, 0, 9.0, 0), _row(1, 1, 0.0, 1), _row(1, 2, 9.0, 2), _row(2, 0, 99.0, 0), _row(1, 9, 50.0, -1)],
        [_row(1, 0, 1.0, 3), _row(1, 1, -4.0, 3), _row(1, 2, 8.0, 3), _row(1, 2, None, 4), _row(3, -5, 8.0, 4), _row(1, 2, 8.0, 3)],
    ]
    log = PointLog(spark, str(tmp_path / "points"))
    for wave in arrivals[::-1] if backwards else arrivals:
        spark.createDataFrame(wave, SCHEMA).repartition(2).write.mode("append").parquet(str(tmp_path / "landing"))
        source = read_arrivals(spark, str(tmp_path / "landing"), 1).where(is_watched("2026-05-01"))
        start_point_stream(spark, source, log, str(tmp_path / "progress")).awaitTermination()
    got = {(r.series_id, (r.ts - START) / timedelta(hours=1)): (r.value, r.z) for r in current_alerts(log.points(), ranges).collect()}
    assert got == {(1, 1): (-4.0, -9.0), (1, 2): (8.0, 15.0), (3, -5): (8.0, 3.0)}
