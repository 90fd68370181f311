"""Principal components of standardised features.

The covariance of the standardised features is one Spark aggregation; the d x d
eigenproblem is solved on the driver. Components get a fixed sign (largest loading
positive) so results do not depend on the solver's start. Vectors stored as arrays are
summed as matrices, one for each task, as expressions for each pair of their elements
would take too long to compile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.prepare import Scaler


# Tasks that merge the partial sums of all others before the driver adds up theirs.
MERGERS = 32


@dataclass(frozen=True)
class PcaModel:
    features: tuple[str, ...]
    scaler: Scaler
    components: tuple[tuple[float, ...], ...]
    eigenvalues: tuple[float, ...]
    trace: float
    n: int

    def project(self, df: DataFrame, prefix: str = "pc") -> DataFrame:
        """Add pc1.. as dot products of the standardised features with each component."""
        cols = {}
        for j, comp in enumerate(self.components, start=1):
            expr = F.lit(0.0)
            for name, w in zip(self.features, comp):
                expr = expr + self.scaler.column(name) * F.lit(w)
            cols[f"{prefix}{j}"] = expr
        return df.withColumns(cols)

    def coordinates(self, vector: str) -> list[Column]:
        """The coordinates pc1.. of vectors in an array column that holds all features."""
        shifts = F.lit(list(self.scaler.shifts))
        found = []
        for j, comp in enumerate(self.components, start=1):
            weights = F.lit([w / s for w, s in zip(comp, self.scaler.scales)])
            parts = F.zip_with(F.zip_with(vector, shifts, lambda x, m: x - m), weights, lambda x, w: x * w)
            found.append(F.aggregate(parts, F.lit(0.0), lambda total, x: total + x).alias(f"pc{j}"))
        return found

    def loadings(self, spark: SparkSession) -> DataFrame:
        rows = [(j + 1, f, float(w), float(self.eigenvalues[j]))
                for j, comp in enumerate(self.components) for f, w in zip(self.features, comp)]
        return spark.createDataFrame(rows, "component int, feature string, loading double, eigenvalue double")

    def variance(self, spark: SparkSession) -> DataFrame:
        lam = np.array(self.eigenvalues)
        kept = lam.sum()
        rows, cr, ct = [], 0.0, 0.0
        for j, v in enumerate(lam):
            r = float(v / kept) if kept > 0 else 0.0
            t = float(v / self.trace) if self.trace > 0 else 0.0
            cr, ct = cr + r, ct + t
            rows.append((j + 1, float(v), r, cr, t, ct))
        return spark.createDataFrame(rows, "component int, eigenvalue double, retained_ratio double, "
                                           "cumulative_retained double, total_ratio double, cumulative_total double")


def fit_pca(df: DataFrame, features: list[str], n_components: int = 2) -> PcaModel:
    """Leading unit eigenvectors of the sample covariance of z-scored features.

    Features are scaled by their mean and population deviation (0 becomes 1), so the
    matrix is covar_samp(a, b) / (sd_a sd_b). At least 3 rows are required.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(features):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
    for i, j in combinations_with_replacement(range(len(features)), 2):
        aggs.append(F.covar_samp(features[i], features[j]).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first()
    d = len(features)
    cov = np.zeros((d, d))
    for i, j in combinations_with_replacement(range(d), 2):
        cov[i, j] = cov[j, i] = float(row[f"c{i}_{j}"] or 0.0)
    return _decompose(features, int(row["n"]), np.array([row[f"m{i}"] or 0.0 for i in range(d)]),
                      np.array([row[f"s{i}"] or 0.0 for i in range(d)]), cov, n_components)


def _decompose(features: list[str], n: int, means: np.ndarray, sds: np.ndarray, cov: np.ndarray,
               n_components: int) -> PcaModel:
    """The model for features with these means, population deviations and sample covariances."""
    if n < 3:
        raise ValueError(f"PCA needs at least 3 complete rows, got {n}")
    sds = np.where(sds > 0, sds, 1.0)
    cov = cov / np.outer(sds, sds)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    comps, lams = [], []
    for idx in order[:min(n_components, len(features), n)]:
        v = vecs[:, idx]
        mags = np.abs(v)
        lead = int(np.flatnonzero(mags >= mags.max() - 1e-9)[0])
        if v[lead] < 0:
            v = -v
        comps.append(tuple(float(x) for x in v))
        lams.append(float(vals[idx]))
    scaler = Scaler(tuple(features), tuple(float(m) for m in means), tuple(float(s) for s in sds))
    return PcaModel(tuple(features), scaler, tuple(comps), tuple(lams), float(np.trace(cov)), n)


Moments = tuple[int, np.ndarray, np.ndarray]


def _merged(parts: Iterable[Moments], d: int) -> Moments:
    """Count, means and centred products of all parts together."""
    n, mean, products = 0, np.zeros(d), np.zeros((d, d))
    for more, more_mean, more_products in parts:
        if more:
            gap = more_mean - mean if n else np.zeros(d)
            mean = mean + gap * (more / (n + more)) if n else more_mean
            products = products + more_products + np.outer(gap, gap) * (n * more / (n + more))
            n += more
    return n, mean, products


def array_moments(df: DataFrame, vector: str, d: int) -> Moments:
    """Count, means and centred sums of products of the elements of an array column.

    Every array has ``d`` finite numbers. One pass over the table; each task returns one matrix.
    """
    schema = "n bigint, mean array<double>, products array<double>"

    def of_points(batches: Iterator[pa.RecordBatch]) -> Iterator[Moments]:
        for batch in batches:
            if batch.num_rows:
                points = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, d).astype(float)
                # Measured from the first point, so that equal values have no spread at all.
                apart = points - points[0]
                centred = apart - apart.mean(axis=0)
                yield len(points), points[0] + apart.mean(axis=0), centred.T @ centred

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[Moments]:
        for batch in batches:
            for row in batch.to_pylist():
                yield row["n"], np.array(row["mean"]), np.array(row["products"]).reshape(d, d)

    def merge(read):
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, mean, products = _merged(read(batches), d)
            yield pa.RecordBatch.from_pydict({"n": [n], "mean": [mean], "products": [products.ravel()]})
        return task

    partial = df.select(vector).mapInArrow(merge(of_points), schema)
    rows = partial.repartition(MERGERS).mapInArrow(merge(stored), schema).collect()
    return _merged(((r["n"], np.array(r["mean"]), np.array(r["products"]).reshape(d, d)) for r in rows), d)


def fit_array_pca(df: DataFrame, vector: str, d: int, n_components: int = 2) -> PcaModel:
    """``fit_pca`` for arrays of ``d`` finite numbers; features are named by position from 0."""
    n, means, products = array_moments(df, vector, d)
    return _decompose([str(i) for i in range(d)], n, means, np.sqrt(products.diagonal() / max(n, 1)),
                      products / max(n - 1, 1), n_components)
