"""Descriptive statistics of grouped values: moments and exact quartiles.

Conventions: ``std`` is the sample deviation (0 for one value); ``q1 = s[n div 4]`` and
``q3 = s[3n div 4]`` on the sorted values ``s`` without interpolation; the median
averages the two middle values; ``skew = sum((x - mean)^3) / (n std^3)`` and
``kurt = sum((x - mean)^4) / (n std^4) - 3``, both with the sample deviation and 0 when
it is 0. Spark's ``skewness`` and ``kurtosis`` use the population deviation, so they are
rescaled by ``f = (n - 1) / n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.ranking import values_at_ranks

STAT_COLUMNS = ["n", "mean", "std", "min", "q1", "median", "q3", "max",
                "skew", "kurt", "range", "iqr"]


def describe_values(values: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """One row per group of ``keys`` with the statistics in ``STAT_COLUMNS``.

    ``values`` holds the group keys and a non-NULL double column ``value``. Moments come
    from one partial-then-final aggregation; quartiles from :func:`values_at_ranks`,
    which never sorts a whole group inside one task.
    """
    if not keys:
        one = "_all_rows"
        out = describe_values(values.withColumn(one, F.lit(0)), [one], value)
        return out.drop(one)
    v = F.col(value)
    moments = values.groupBy(*keys).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("_sd"),
        F.min(v).alias("min"), F.max(v).alias("max"),
        F.skewness(v).alias("_skew_pop"), F.kurtosis(v).alias("_kurt_pop"))
    n = F.col("n")
    targets = moments.select(*keys, F.explode(F.array(
        F.struct(F.lit("q1").alias("_name"), F.floor(n / 4).alias("_rank")),
        F.struct(F.lit("q3").alias("_name"), F.floor(3 * n / 4).alias("_rank")),
        F.struct(F.lit("m_lo").alias("_name"), F.floor((n - 1) / 2).alias("_rank")),
        F.struct(F.lit("m_hi").alias("_name"), F.floor(n / 2).alias("_rank")),
    )).alias("_t")).select(*keys, "_t._name", "_t._rank")
    picked = values_at_ranks(values, keys, value, targets)
    quart = picked.groupBy(*keys).pivot("_name", ["q1", "q3", "m_lo", "m_hi"]).agg(F.first("_value"))
    joined = moments.join(quart, keys)
    std = F.coalesce(F.col("_sd"), F.lit(0.0))
    f = (n - 1) / n
    skew = F.when(std == 0, 0.0).otherwise(F.coalesce(F.col("_skew_pop") * F.pow(f, 1.5), F.lit(0.0)))
    kurt = F.when(std == 0, 0.0).otherwise(
        F.coalesce((F.col("_kurt_pop") + 3) * F.pow(f, 2) - 3, F.lit(0.0)))
    return joined.select(
        *keys, n.cast("long").alias("n"), F.col("mean"), std.alias("std"), F.col("min"),
        F.col("q1"), ((F.col("m_lo") + F.col("m_hi")) / 2).alias("median"), F.col("q3"),
        F.col("max"), skew.alias("skew"), kurt.alias("kurt"),
        (F.col("max") - F.col("min")).alias("range"), (F.col("q3") - F.col("q1")).alias("iqr"))
