"""Feature preparation: complete rows, scaling, powers and an exact random split."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.keyed_random import uniform
from tessera.functions.numeric import is_finite
from tessera.functions.ranking import rank_within


def complete_cases(df: DataFrame, features: list[str], target: str | None = None) -> DataFrame:
    """Rows whose features are all finite numbers and whose target, if any, is present."""
    cond = F.lit(True)
    for c in features:
        cond = cond & is_finite(F.col(c))
    if target is not None:
        cond = cond & F.col(target).isNotNull()
    return df.where(cond)


@dataclass(frozen=True)
class Scaler:
    """Per-feature affine scaling ``(x - shift) / scale`` with fitted literals."""

    features: tuple[str, ...]
    shifts: tuple[float, ...]
    scales: tuple[float, ...]

    def column(self, name: str):
        i = self.features.index(name)
        return (F.col(name) - F.lit(self.shifts[i])) / F.lit(self.scales[i])

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature column by its scaled value; other columns pass through."""
        return df.withColumns({c: self.column(c) for c in self.features})


def fit_zscore(df: DataFrame, features: list[str]) -> Scaler:
    """Means and population deviations; a zero (or undefined) deviation becomes 1.

    One aggregation; only 2 x d numbers reach the driver.
    """
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    means = tuple(float(row[f"m_{c}"]) if row[f"m_{c}"] is not None else 0.0 for c in features)
    stds = tuple(float(row[f"s_{c}"]) if row[f"s_{c}"] else 1.0 for c in features)
    return Scaler(tuple(features), means, stds)


def fit_minmax(df: DataFrame, features: list[str]) -> Scaler:
    """Shift by the minimum and divide by the range over non-NULL values.

    A constant column maps to 0 (its scale becomes 1), which differs from MLlib's
    ``MinMaxScaler`` giving 0.5.
    """
    aggs = []
    for c in features:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    row = df.agg(*aggs).first()
    shifts, scales = [], []
    for c in features:
        lo, hi = row[f"lo_{c}"], row[f"hi_{c}"]
        shifts.append(float(lo) if lo is not None else 0.0)
        span = (float(hi) - float(lo)) if lo is not None else 0.0
        scales.append(span if span > 0 else 1.0)
    return Scaler(tuple(features), tuple(shifts), tuple(scales))


def polynomial_features(df: DataFrame, x: str, degree: int = 2, prefix: str = "x_") -> DataFrame:
    """Add ``x_1 .. x_degree`` holding the powers of ``x``; no constant term."""
    return df.withColumns({f"{prefix}{p}": F.pow(F.col(x), float(p)) for p in range(1, degree + 1)})


def train_test_split(df: DataFrame, key: str, share: float = 0.8, seed: int = 42,
                     out: str = "is_train") -> DataFrame:
    """Mark exactly ``floor(share * n)`` rows as training rows.

    Rows are ordered by a keyed hash of their key, so the split is the same for the same
    seed and input however the data is partitioned, and it follows neither labels, time
    nor key order. The ranking is spread over tasks (see ``rank_within``).
    """
    with_u = df.withColumn("_u", uniform(seed, "split", F.col(key)))
    ranked = rank_within(with_u, [], "_u", [key], out="_pos", count_col="_n_all")
    cut = F.floor(F.col("_n_all") * F.lit(share))
    return ranked.withColumn(out, F.col("_pos") < cut).drop("_u", "_pos", "_n_all")
