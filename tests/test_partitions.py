"""Tasks hold a bounded number of rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions import partitions
from tessera.operators import series as S
from tessera.streaming import points as P


def _largest(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("in_order", [False, True])
def test_points_are_spread_by_their_number(spark, monkeypatch, in_order):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    rows = spark.range(5000).select((F.col("id") % 7).alias("series_id"), F.timestamp_seconds("id").alias("ts"),
                                    F.col("id").cast("double").alias("value"), F.timestamp_seconds("id").alias("received_at"))
    latest = S.latest_version(rows, ["series_id", "ts"], "received_at", "value", versions="n_versions", in_order=in_order)
    assert latest.count() == 5000 and _largest(latest) < 200


def test_merged_batches_are_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    parts = spark.range(5000).select((F.col("id") % 7).alias("series_id"), F.timestamp_seconds("id").alias("ts"),
                                     F.col("id").cast("double").alias("value"),
                                     F.timestamp_seconds("id").alias("received_at"), F.lit(1).alias("n_versions"))
    merged = P.merge_points(parts)
    assert merged.count() == 5000 and _largest(merged) < 200
