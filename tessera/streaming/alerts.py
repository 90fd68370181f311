"""Alerts on arriving readings that lie far outside the usual range of their series.

The usual ranges are computed once, from earlier readings, and stored. The stream keeps the
latest version of every watched point (see ``tessera.streaming.points``), and the alerts are
those among them that are far outside. A correction can therefore raise, change or withdraw an
alert, and neither the order of arrival nor a restart makes a difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import is_finite
from tessera.operators.series import latest_version
from tessera.operators.series import series_stats as length_and_spread
from tessera.streaming.points import POINT

THRESHOLD = 2.5
MIN_LENGTH = 10


def usual_ranges(readings: DataFrame) -> DataFrame:
    """Mean and population deviation (1 if 0) of the current finite values of every series.

    Series with fewer than 10 of them have no range. Output: series_id, mean, std.
    """
    values = latest_version(readings.where(is_finite(F.col("value"))), POINT, "received_at", "value")
    deviation = F.sqrt("var_pop")
    return length_and_spread(values, ["series_id"], min_length=MIN_LENGTH).select(
        "series_id", "mean", F.when(deviation > 0, deviation).otherwise(1.0).alias("std"))


def is_watched(since: str) -> Column:
    """Whether a reading was received at or after ``since`` and has a finite value."""
    return (F.col("received_at") >= F.lit(since).cast("timestamp_ntz")) & is_finite(F.col("value"))


def current_alerts(points: DataFrame, ranges: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The points over ``threshold`` deviations from the mean: series_id, ts, value, received_at, z.

    Points of series without a range raise no alert.
    """
    z = (F.col("value") - F.col("mean")) / F.col("std")
    return (points.join(ranges, "series_id").select(*POINT, "value", "received_at", z.alias("z"))
            .where(F.abs("z") > threshold))
