"""Least squares: linear and polynomial fits, predictions, metrics, bands and Q-Q ranks.

Fitting is one aggregation of centred (co)variances on Spark; the d x d system is solved
on the driver, which only ever sees model-sized numbers. The minimiser is the one of
least norm when it is not unique, and the rank of the system is reported.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.ranking import rank_within


@dataclass(frozen=True)
class LinearModel:
    """y = intercept + sum(coef_j * x_j)."""

    features: tuple[str, ...]
    intercept: float
    coefs: tuple[float, ...]
    n: int
    rank: int

    def predict(self) -> Column:
        expr = F.lit(self.intercept)
        for name, c in zip(self.features, self.coefs):
            expr = expr + F.lit(c) * F.col(name)
        return expr


def _least_norm(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, int]:
    sol, _, rank, _ = np.linalg.lstsq(a, b, rcond=1e-12)
    return sol, int(rank)


def fit_ols(df: DataFrame, features: list[str], target: str) -> LinearModel:
    """Unregularised least squares with an intercept, from one aggregation.

    The centred system C b = c is solved in standardised units, which keeps it well
    conditioned; if it is rank deficient the raw normal equations are solved for the
    least-norm coefficient vector instead.
    """
    cols = list(features) + [target]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    for i, j in combinations_with_replacement(range(len(cols)), 2):
        aggs.append(F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first()
    n = int(row["n"])
    if n == 0:
        raise ValueError("no complete rows to fit")
    d = len(features)
    cov = np.zeros((d + 1, d + 1))
    for i, j in combinations_with_replacement(range(d + 1), 2):
        cov[i, j] = cov[j, i] = float(row[f"c{i}_{j}"] or 0.0)
    means = np.array([float(row[f"m{i}"]) for i in range(d + 1)])
    sx = np.sqrt(np.maximum(np.diag(cov)[:d], 0.0))
    live = sx > 0
    scale = np.where(live, sx, 1.0)
    cxx = cov[:d, :d] / np.outer(scale, scale)
    cxy = cov[:d, d] / scale
    sol, rank = _least_norm(cxx, cxy)
    if rank == int(live.sum()) and live.all():
        b = sol / scale
        b0 = means[d] - float(b @ means[:d])
        return LinearModel(tuple(features), float(b0), tuple(float(v) for v in b), n, rank + 1)
    # Rank deficient: least-norm solution of the raw normal equations with intercept.
    gram = np.zeros((d + 1, d + 1))
    gram[0, 0] = 1.0
    gram[0, 1:] = gram[1:, 0] = means[:d]
    gram[1:, 1:] = cov[:d, :d] + np.outer(means[:d], means[:d])
    rhs = np.concatenate([[means[d]], cov[:d, d] + means[:d] * means[d]])
    sol, rank = _least_norm(gram, rhs)
    return LinearModel(tuple(features), float(sol[0]), tuple(float(v) for v in sol[1:]), n, rank)


@dataclass(frozen=True)
class PolynomialModel:
    """y = sum(coefs[p] * x^p) for p = 0..degree, in raw powers of x."""

    x: str
    coefs: tuple[float, ...]
    n: int
    rank: int

    def predict(self) -> Column:
        # Horner's rule keeps the expression small and avoids raw high powers.
        expr = F.lit(self.coefs[-1])
        for c in reversed(self.coefs[:-1]):
            expr = expr * F.col(self.x) + F.lit(c)
        return expr


def fit_polynomial(df: DataFrame, x: str, y: str, degree: int = 2) -> PolynomialModel:
    """Least-squares polynomial of ``y`` in ``x``; coefficients in raw powers.

    x is standardised first, the moments sum(z^k) and sum(z^k y) come from one
    aggregation, and the fitted polynomial in z is expanded back into powers of x.
    """
    if degree < 1:
        raise ValueError("degree must be at least 1")
    st = df.agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mu"), F.stddev_pop(x).alias("sd")).first()
    n = int(st["n"])
    if n == 0:
        raise ValueError("no complete rows to fit")
    mu = float(st["mu"])
    sd = float(st["sd"]) if st["sd"] else 1.0
    z = (F.col(x) - F.lit(mu)) / F.lit(sd)
    aggs = [F.sum(F.pow(z, float(k))).alias(f"z{k}") for k in range(1, 2 * degree + 1)]
    aggs += [F.sum(F.pow(z, float(k)) * F.col(y)).alias(f"zy{k}") for k in range(degree + 1)]
    m = df.agg(*aggs).first()
    zk = [float(n)] + [float(m[f"z{k}"]) for k in range(1, 2 * degree + 1)]
    gram = np.array([[zk[i + j] for j in range(degree + 1)] for i in range(degree + 1)]) / n
    rhs = np.array([float(m[f"zy{k}"]) for k in range(degree + 1)]) / n
    a, rank = _least_norm(gram, rhs)
    if rank <= degree:  # not unique: the least norm is wanted in raw powers
        powers = df.select(y, *[F.pow(F.col(x), F.lit(float(k))).alias(f"_p{k}") for k in range(1, degree + 1)])
        line = fit_ols(powers, [f"_p{k}" for k in range(1, degree + 1)], y)
        return PolynomialModel(x, (line.intercept, *line.coefs), n, rank)
    raw = np.zeros(degree + 1)
    for k in range(degree + 1):
        for j in range(k + 1):
            raw[j] += a[k] * math.comb(k, j) * (-mu) ** (k - j) / sd ** k
    return PolynomialModel(x, tuple(float(c) for c in raw), n, rank)


def fit_curves(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Least-squares c0 + c1 x + c2 x^2 of every group with at least 3 different x: keys, c0, c1, c2.

    x is standardised and its square made uncorrelated with it, so each coefficient is a ratio of
    two averages, whatever the scale of x. ``df`` is read three times and should be persisted.
    """
    stats = df.groupBy(*keys).agg(F.avg(x).alias("_m"), F.stddev_pop(x).alias("_s"), F.avg(y).alias("_my"),
                                  F.min(x).alias("_lo"), F.max(x).alias("_hi")).where("_lo < _hi and _s > 0")
    u, dy = (F.col(x) - F.col("_m")) / F.col("_s"), F.col(y) - F.col("_my")
    between = F.count_if((F.col(x) > F.col("_lo")) & (F.col(x) < F.col("_hi")))
    line = (df.join(stats, keys).groupBy(*keys, "_m", "_s", "_my")
            .agg(F.avg(u * dy).alias("_b1"), F.avg(u * u * u).alias("_a"), between.alias("_n")).where("_n > 0"))
    bend = u * u - F.col("_a") * u - 1
    curve = (df.join(line, keys).groupBy(*keys, "_m", "_s", "_my", "_b1", "_a")
             .agg((F.avg(bend * dy) / F.avg(bend * bend)).alias("_b2")))
    slope, c2 = (F.col("_b1") - F.col("_a") * F.col("_b2")) / F.col("_s"), F.col("_b2") / F.col("_s") / F.col("_s")
    m = F.col("_m")
    return curve.select(*keys, (F.col("_my") - F.col("_b2") - slope * m + c2 * m * m).alias("c0"),
                        (slope - 2 * c2 * m).alias("c1"), c2.alias("c2"))


def predict_residuals(df: DataFrame, prediction: Column, y: str, pred: str = "y_pred",
                      resid: str = "residual") -> DataFrame:
    """Add the fitted value and the residual y - fitted."""
    return df.withColumn(pred, prediction).withColumn(resid, F.col(y) - F.col(pred))


def regression_metrics(scored: DataFrame, y: str, resid: str = "residual", by: list[str] = ()) -> DataFrame:
    """n, r2 (0 when y is constant), rmse and mae from one aggregation, for each group of ``by``."""
    agg = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(resid) * F.col(resid)).alias("ss_res"),
                     F.avg(F.abs(resid)).alias("mae"), F.var_pop(y).alias("var_y"))
    n = F.col("n")
    ss_tot = F.col("var_y") * n
    r2 = F.when(ss_tot > 0, 1 - F.col("ss_res") / ss_tot).otherwise(F.lit(0.0))
    return agg.select(*by, n.cast("long").alias("n"), r2.alias("r2"),
                      F.sqrt(F.col("ss_res") / n).alias("rmse"), F.col("mae"))


def with_bands(scored: DataFrame, rmse: float, pred: str = "y_pred", width: float = 1.96) -> DataFrame:
    """Add y_lower and y_upper at ``width`` RMSE around the fitted value."""
    half = F.lit(width * rmse)
    return scored.withColumn("y_lower", F.col(pred) - half).withColumn("y_upper", F.col(pred) + half)


def residual_ranks(scored: DataFrame, key: str, resid: str = "residual") -> DataFrame:
    """Residuals ranked ascending (ties by key) with plotting position and tail score.

    p = (rank + 0.5) / n; tail_score = -sqrt(-2 ln p) below the median and
    sqrt(-2 ln(1 - p)) from it on. The score is not a normal quantile: it jumps at the
    median. Output: key, residual, rank, p, tail_score.
    """
    ranked = rank_within(scored.select(key, resid), [], resid, [key], out="rank", count_col="_n")
    p = (F.col("rank") + 0.5) / F.col("_n")
    score = F.when(p < 0.5, -F.sqrt(-2 * F.log(p))).otherwise(F.sqrt(-2 * F.log(1 - p)))
    return ranked.select(key, resid, F.col("rank").cast("long"), p.alias("p"), score.alias("tail_score"))
