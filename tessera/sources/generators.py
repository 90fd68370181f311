"""Synthetic table sources with known structure, of any size.

Each source maps a table of row numbers to generated rows with plain column
expressions, so it is one narrow stage over however many partitions the row table has.
Every random draw is a keyed hash of (seed, purpose, row), so a row's values do not
depend on partitioning, task retries or lost executors. ``row_ids(spark, n)`` gives
the row numbers 0..n-1; any table with a dense ``row_id`` column works as well.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keyed_random import normal, uniform

ROW = "row_id"

# Iris-like classes: name, then (mean, std) of sepal_length, sepal_width, petal_length,
# petal_width; row i belongs to class i mod 3.
IRIS_CLASSES = [
    ("setosa", [(5.0, 0.3), (3.4, 0.3), (1.5, 0.2), (0.2, 0.1)]),
    ("versicolor", [(5.9, 0.4), (2.8, 0.3), (4.3, 0.5), (1.3, 0.2)]),
    ("virginica", [(6.6, 0.5), (3.0, 0.3), (5.6, 0.5), (2.0, 0.3)]),
]
IRIS_FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def row_ids(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Row numbers 0..n-1 in ``row_id``."""
    return spark.range(0, int(n), 1, partitions).withColumnRenamed("id", ROW)


def _row() -> Column:
    return F.col(ROW)


def generate_blobs(rows: DataFrame, k: int = 3, noise: float = 0.8, seed: int = 42) -> DataFrame:
    """Points around k centres drawn from U(-5, 5)^2; row i belongs to centre i mod k.

    The centres are keyed draws of the label itself, so no table of centres is joined.
    Output: row_id, x, y, label.
    """
    label = F.pmod(_row(), F.lit(int(k))).cast("int")
    cx = -5.0 + 10.0 * uniform(seed, "blob-centre-x", label)
    cy = -5.0 + 10.0 * uniform(seed, "blob-centre-y", label)
    return rows.select(ROW, (cx + noise * normal(seed, "blob-x", _row())).alias("x"),
                       (cy + noise * normal(seed, "blob-y", _row())).alias("y"), label.alias("label"))


def generate_moons(rows: DataFrame, n: int, noise: float = 0.15, seed: int = 42) -> DataFrame:
    """Two interleaved half circles: the first n div 2 rows on the upper arc, the rest on the lower.

    With h = n div 2 and j the position within the arc, a = pi j / h; upper points are
    (cos a, sin a) and lower ones (1 - cos a, 0.5 - sin a), plus N(0, noise) on each axis.
    Output: row_id, x, y, label.
    """
    h = max(int(n) // 2, 1)
    upper = _row() < F.lit(h)
    j = F.when(upper, _row()).otherwise(_row() - F.lit(h))
    a = F.lit(math.pi) * j / F.lit(float(h))
    x = F.when(upper, F.cos(a)).otherwise(1 - F.cos(a))
    y = F.when(upper, F.sin(a)).otherwise(0.5 - F.sin(a))
    return rows.select(ROW, (x + noise * normal(seed, "moon-x", _row())).alias("x"),
                       (y + noise * normal(seed, "moon-y", _row())).alias("y"),
                       F.when(upper, 0).otherwise(1).cast("int").alias("label"))


def generate_linear(rows: DataFrame, noise: float = 15.0, slope: float = 2.5, intercept: float = 10.0,
                    seed: int = 42) -> DataFrame:
    """x from U(0, 100) and y = slope x + intercept + N(0, noise). Output: row_id, x, y."""
    x = 100.0 * uniform(seed, "linear-x", _row())
    return rows.select(ROW, x.alias("x"), (slope * x + intercept + noise * normal(seed, "linear-e", _row())).alias("y"))


def generate_sales(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Monthly sales driven by season, promotion and price.

    month = i mod 12 + 1 and s = sin(2 pi month / 12); temperature = 25 + 10 s + N(0, 2)
    (1 decimal); promotion is 1 with probability 1/4; price from U(50, 200) (2 decimals);
    sales = max(0, 300 + 80 s + 150 promotion - 0.5 price + N(0, 20)) with the unrounded
    price (1 decimal). Output: row_id, month, temperature, promotion, price, sales.
    """
    month = (F.pmod(_row(), F.lit(12)) + 1).cast("int")
    s = F.sin(2 * math.pi * month / 12.0)
    promo = F.when(uniform(seed, "sales-promo", _row()) < 0.25, 1).otherwise(0).cast("int")
    price = 50.0 + 150.0 * uniform(seed, "sales-price", _row())
    temp = 25.0 + 10.0 * s + 2.0 * normal(seed, "sales-temp", _row())
    sales = 300.0 + 80.0 * s + 150.0 * promo - 0.5 * price + 20.0 * normal(seed, "sales-e", _row())
    return rows.select(ROW, month.alias("month"), F.round(temp, 1).alias("temperature"), promo.alias("promotion"),
                       F.round(price, 2).alias("price"), F.round(F.greatest(F.lit(0.0), sales), 1).alias("sales"))


def generate_iris(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Three species in rotation with independent normal measurements (1 decimal).

    Output: row_id, sepal_length, sepal_width, petal_length, petal_width, species.
    """
    ci = F.pmod(_row(), F.lit(3)).cast("int") + 1
    names = F.array(*[F.lit(name) for name, _ in IRIS_CLASSES])
    cols = []
    for j, feature in enumerate(IRIS_FEATURES):
        mu = F.element_at(F.array(*[F.lit(p[j][0]) for _, p in IRIS_CLASSES]), ci)
        sd = F.element_at(F.array(*[F.lit(p[j][1]) for _, p in IRIS_CLASSES]), ci)
        cols.append(F.round(mu + sd * normal(seed, f"iris-{feature}", _row()), 1).alias(feature))
    return rows.select(ROW, *cols, F.element_at(names, ci).alias("species"))


def generate_series(rows: DataFrame, keys: list[str] = (), pos: str = ROW, length: str | int = "n",
                    spike_rate: float = 0.03, seed: int = 42) -> DataFrame:
    """Trend, two seasonal waves, noise and rare spikes, for one series or many.

    value_i = 50 + 30 i / n + 15 sin(2 pi i / 52) + 8 sin(2 pi i / 12) + N(0, 3), plus 25
    with probability ``spike_rate``, rounded to 2 decimals; i is ``pos`` and n is
    ``length`` (a column of series lengths, or one number). With ``keys`` each series
    gets its own draws. Output: keys..., pos, value, is_spike.
    """
    keys = list(keys)
    i = F.col(pos).cast("double")
    n = F.col(length).cast("double") if isinstance(length, str) else F.lit(float(length))
    key_cols = [F.col(k) for k in keys] + [F.col(pos)]
    spike = uniform(seed, "series-spike", *key_cols) < spike_rate
    value = (50.0 + 30.0 * i / n + 15.0 * F.sin(2 * math.pi * i / 52.0) + 8.0 * F.sin(2 * math.pi * i / 12.0)
             + 3.0 * normal(seed, "series-e", *key_cols) + F.when(spike, 25.0).otherwise(0.0))
    return rows.select(*keys, pos, F.round(value, 2).alias("value"), spike.alias("is_spike"))
