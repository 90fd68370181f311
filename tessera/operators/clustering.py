"""k-means with k-means++ seeding, cluster summaries and the silhouette.

The features are persisted once; every Lloyd iteration is one pass over them, in which each
task sums up its clusters in NumPy, so only k rows reach the driver and the lineage never
grows. Assignment is a column expression (no join, no shuffle).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.keyed_random import uniform

# Cells that summarise the points for the silhouette.
SILHOUETTE_CELLS = 1 << 12


def _d2(features: list[str], centre: tuple[float, ...]) -> Column:
    expr = F.lit(0.0)
    for f, c in zip(features, centre):
        diff = F.col(f) - F.lit(float(c))
        expr = expr + diff * diff
    return expr


def nearest(features: list[str], centroids: list[tuple[float, ...]]) -> Column:
    """struct(d2, cluster) of the nearest centroid; a tie goes to the lowest index."""
    return F.array_min(F.array(*[F.struct(_d2(features, c).alias("d2"), F.lit(j).alias("cluster"))
                                 for j, c in enumerate(centroids)]))


def assign(df: DataFrame, features: list[str], centroids: list[tuple[float, ...]],
           keep: list[str]) -> DataFrame:
    """keep..., cluster, d2 (squared distance to the nearest centroid)."""
    return (df.select(*keep, nearest(features, centroids).alias("_m"))
            .select(*keep, F.col("_m.cluster").cast("int").alias("cluster"), F.col("_m.d2").alias("d2")))


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    """cluster, n_points, inertia for every cluster that received a point."""
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_points"), F.sum("d2").alias("inertia"))


def total_inertia(assigned: DataFrame) -> DataFrame:
    """n and the sum of squared distances over all assigned points."""
    return assigned.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("d2"), F.lit(0.0)).alias("inertia"))


def _in_few_tasks(df: DataFrame) -> DataFrame:
    """``df`` in at most two tasks per core.

    A fit passes over its points dozens of times, and with many small partitions most of that time
    would go into starting tasks. Tasks read their points in batches, so long ones need no more memory.
    """
    return df.coalesce(2 * df.sparkSession.sparkContext.defaultParallelism)


def _least_draw(centres: list[tuple[float, ...]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from batches of (draw u, features...) to the row with the least -ln(u) / d2, if d2 > 0 for any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, point = np.inf, None
        for batch in batches:
            u, *x = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            if not len(u):
                continue
            d2 = _nearest_centre(np.array(x), centres)[1]
            score = np.divide(-np.log(u), d2, out=np.full(len(u), np.inf), where=d2 > 0)
            at = score.argmin()
            if score[at] < least:
                least, point = score[at], [float(column[at]) for column in x]
        if point:
            yield pa.RecordBatch.from_arrays([pa.array([least]), pa.array([point])], ["score", "point"])

    return run


def kmeans_pp_seed(df: DataFrame, features: list[str], key: str, k: int, seed: int = 42) -> list[tuple]:
    """k-means++ centres: a uniform first row, then rows drawn with weight d2.

    Weighted sampling without collecting: the row minimising -ln(u) / d2 is a draw in
    proportion to d2 (Efraimidis and Spirakis, 2006), so each centre is the least of the
    rows that every task found. When every row already coincides with a centre, a centre is repeated.
    """
    df = _in_few_tasks(df)
    point = F.struct(*[F.col(f) for f in features])
    first = df.agg(F.min_by(point, uniform(seed, "kpp0", F.col(key))).alias("c")).first()["c"]
    if first is None:
        raise ValueError("no rows to seed from")
    centres = [tuple(float(v) for v in first)]
    columns = [F.col(f).cast("double") for f in features]
    for step in range(1, k):
        drawn = df.select(uniform(seed, f"kpp{step}", F.col(key)).alias("u"), *columns).mapInArrow(
            _least_draw(centres), "score double, point array<double>")
        pick = drawn.agg(F.min_by("point", "score").alias("c")).first()["c"]
        centres.append(tuple(pick) if pick is not None else centres[-1])
    return centres


@dataclass
class KMeansModel:
    features: tuple[str, ...]
    centroids: list[tuple[float, ...]]
    inertia_history: list[float] = field(default_factory=list)
    iterations: int = 0
    sizes: dict[int, int] = field(default_factory=dict)

    @property
    def inertia(self) -> float:
        return self.inertia_history[-1] if self.inertia_history else 0.0

    def assign(self, df: DataFrame, keep: list[str]) -> DataFrame:
        return assign(df, list(self.features), self.centroids, keep)


def _nearest_centre(points: np.ndarray, centres: list[tuple[float, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """Cluster and squared distance of the nearest centre for points in columns; ties to the lowest index."""
    cluster, best = np.zeros(points.shape[1], np.int64), None
    for j, centre in enumerate(centres):
        d2 = sum((column - c) ** 2 for column, c in zip(points, centre))
        if best is None:
            best = d2
        else:
            nearer = (d2 < best) | (np.isnan(best) > np.isnan(d2))
            cluster[nearer], best = j, np.where(nearer, d2, best)
    return cluster, best


def assign_many(df: DataFrame, features: list[str], centroids: dict[int, list[tuple[float, ...]]]) -> DataFrame:
    """Every point once for each k, with its cluster among that k's centroids: k, features..., cluster."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([column.to_numpy(zero_copy_only=False) for column in batch.columns])
            for k, centres in centroids.items():
                cluster = _nearest_centre(x, centres)[0].astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cluster), k, np.int32)), *batch.columns,
                                                  pa.array(cluster)], ["k", *features, "cluster"])

    fields = "".join(f"`{f}` double, " for f in features)
    points = _in_few_tasks(df).select(*(F.col(f).cast("double") for f in features))
    return points.mapInArrow(run, f"k int, {fields}cluster int")


def _cluster_sums(points: DataFrame, fits: dict[int, tuple[list, list | None]]) -> DataFrame:
    """Sums of every cluster for several k at once, from one pass over ``points`` (features only).

    ``fits`` holds the centroids of each k and those of the iteration before, if any. Output: k,
    cluster, n, sse (squared distances), moved (points that changed cluster), sums (per feature).
    """
    d = len(points.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {k: np.zeros((3 + d, k)) for k in fits}
        for batch in batches:
            x = np.array([column.to_numpy(zero_copy_only=False) for column in batch.columns])
            for k, (centres, before) in fits.items():
                cluster, d2 = _nearest_centre(x, centres)
                moved = np.ones(len(d2)) if before is None else cluster != _nearest_centre(x, before)[0]
                for total, values in zip(totals[k], (None, d2, moved, *x)):
                    total += np.bincount(cluster, values, minlength=k)
        rows = [(k, j, int(total[0]), total[1], int(total[2]), total[3:].tolist())
                for k, part in totals.items() for j, total in enumerate(part.T) if total[0]]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.int64(), pa.float64(),
                                                             pa.int64(), pa.list_(pa.float64())))],
                ["k", "cluster", "n", "sse", "moved", "sums"])

    per_task = points.mapInArrow(run, "k int, cluster int, n long, sse double, moved long, sums array<double>")
    return per_task.groupBy("k", "cluster").agg(
        *(F.sum(c).alias(c) for c in ("n", "sse", "moved")),
        F.array(*(F.sum(F.col("sums")[i]) for i in range(d))).alias("sums"))


def fit_kmeans_many(df: DataFrame, features: list[str], key: str, ks: list[int], max_iter: int = 100,
                    seed: int = 42, centres: list[tuple[float, ...]] | None = None) -> dict[int, KMeansModel]:
    """Fit k-means for several k at once, sharing every scan of ``df``.

    k-means++ draws centres one after another, so the centres for a smaller k are a
    prefix of those for the largest k: one seeding serves all. Each iteration is one pass
    over the points, in which every task sums up the clusters of each k still running.
    Per k, Lloyd iterations stop when no label changes or at ``max_iter``; the inertia
    of an iteration is measured before its update, and an empty cluster restarts at a
    keyed-random row. ``centres`` replace the drawn ones. ``df`` should be persisted.
    """
    df = _in_few_tasks(df)
    n = df.count()
    ks = sorted({min(k, n) for k in ks})
    seeds = centres or kmeans_pp_seed(df, features, key, max(ks), seed)
    models = {k: KMeansModel(tuple(features), list(seeds[:k])) for k in ks}
    previous: dict[int, list | None] = {k: None for k in ks}
    active = list(ks)
    points = df.select(*(F.col(f).cast("double") for f in features))
    for it in range(max_iter):
        if not active:
            break
        rows = _cluster_sums(points, {k: (models[k].centroids, previous[k]) for k in active}).collect()
        still = []
        for k in active:
            stats = [r for r in rows if r["k"] == k]
            model = models[k]
            model.inertia_history.append(float(sum(r["sse"] for r in stats)))
            model.iterations = it + 1
            model.sizes = {int(r["cluster"]): int(r["n"]) for r in stats}
            if previous[k] is not None and sum(r["moved"] for r in stats) == 0:
                continue
            by_cluster = {int(r["cluster"]): tuple(v / r["n"] for v in r["sums"]) for r in stats}
            updated = []
            for j in range(k):
                if j in by_cluster:
                    updated.append(by_cluster[j])
                else:
                    u = uniform(seed, f"restart{k}:{it}:{j}", F.col(key))
                    row = df.agg(F.min_by(F.struct(*[F.col(f) for f in features]), u).alias("c")).first()["c"]
                    updated.append(tuple(float(v) for v in row))
            previous[k], model.centroids = model.centroids, updated
            still.append(k)
        active = still
    return models


def fit_kmeans(df: DataFrame, features: list[str], key: str, k: int, max_iter: int = 100,
               seed: int = 42, centres: list[tuple[float, ...]] | None = None) -> KMeansModel:
    """Lloyd iterations for one k, from given or k-means++ centres (see ``fit_kmeans_many``)."""
    return next(iter(fit_kmeans_many(df, features, key, [k], max_iter, seed, centres).values()))


def _cell(value: Column, middle: float, half: float, cells: int) -> Column:
    """Number of the value's cell on one axis of a grid.

    From ``middle - half`` to ``middle + half`` lie 2 * ``cells`` cells of equal width. Outside,
    cells widen in proportion to the distance, so far values add few cells, however many there are.
    """
    u = (value - F.lit(middle)) / F.lit(half)
    far = F.abs(u)
    return F.floor(cells * F.when(far <= 1, u).otherwise(F.signum(u) * (1 + F.log(far))))


def _mean_distances(cells: dict[str, np.ndarray], rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Mean distance between a point of each cell in ``rows`` and one of each in ``others``.

    The squared distance of two such points has a known mean m and variance v (as of normal
    distributions with the cells' means and covariances), and its root is about sqrt(m) (1 - v / 8 m**2).
    """
    p, c, sp, sc = cells["mean"][rows], cells["mean"][others], cells["cov"][rows], cells["cov"][others]
    flat_p, flat_c = sp.reshape(len(rows), -1), sc.reshape(len(others), -1)

    def spread(x, s, y):  # (x - y)' s (x - y) for each x with its s and each y
        sx = np.einsum("nij,nj->ni", s, x)
        return np.einsum("ni,ni->n", x, sx)[:, None] - 2 * sx @ y.T + s.reshape(len(s), -1) @ np.einsum(
            "ni,nj->nij", y, y).reshape(len(y), -1).T

    trace_p, trace_c = (np.trace(s, axis1=1, axis2=2) for s in (sp, sc))
    m = (p * p).sum(1)[:, None] + (c * c).sum(1) - 2 * p @ c.T + trace_p[:, None] + trace_c
    v = 4 * (spread(p, sp, c) + spread(c, sc, p).T) + 2 * (
        (flat_p ** 2).sum(1)[:, None] + (flat_c ** 2).sum(1) + 2 * flat_p @ flat_c.T)
    m, v = np.maximum(m, 0), np.maximum(v, 0)
    return np.sqrt(m) * (1 - np.divide(v, 8 * m * m, out=np.zeros_like(m), where=m > 1e-12).clip(0, 0.5))


def _silhouettes(cells: dict[str, np.ndarray], rows: np.ndarray, others: np.ndarray, k: int) -> np.ndarray:
    """The silhouette of each cell in ``rows`` against the points of all cells in ``others``."""
    cluster, n = cells["cluster"], cells["n"]
    members = np.zeros((len(others), k))
    members[np.arange(len(others)), cluster[others]] = n[others]
    sizes = members.sum(0)
    distance = _mean_distances(cells, rows, others)
    sums = distance @ members
    # A point has no distance to itself: in its own cell it meets one point less, and those are further apart.
    own = distance[np.arange(len(rows)), np.searchsorted(others, rows)]
    at = np.arange(len(rows)), cluster[rows]
    sums[at] += own * (np.sqrt(n[rows] * np.maximum(n[rows] - 1, 0)) - n[rows])
    a = sums[at] / np.maximum(sizes[cluster[rows]] - 1, 1)
    means = np.divide(sums, sizes, out=np.full_like(sums, np.inf), where=sizes > 0)
    means[at] = np.inf
    b = means.min(1)
    b[np.isinf(b)] = 0.0
    top = np.maximum(a, b)
    return np.divide(b - a, top, out=np.zeros_like(a), where=top > 0)


def silhouette_by_cluster(points: DataFrame, features: list[str], cluster: str, by: list[str] = (),
                          cells: int = SILHOUETTE_CELLS) -> DataFrame:
    """Mean silhouette per cluster and overall, in any number of dimensions.

    a(p) is the mean distance to the other points of p's cluster, b(p) the least mean
    distance to another cluster, s = (b - a) / max(a, b) (0 when both are 0). Comparing every
    point with every point is quadratic, so the points are first summarised on a grid: each cell of
    each cluster keeps its size, mean and covariance, which give the mean distance between the points
    of two cells up to terms of third order in the cells' side. The grid has about ``cells`` cells
    where 99 % of the points lie, and they widen with the distance outside. So the number of cells,
    which is what reaches the driver and what the tasks compare, does not grow with the points. With
    ``by`` keys (such as k of an elbow sweep) every clustering is scored in the same job.
    Output: by..., cluster (NULL for all points), n, mean_s.
    """
    spark, by, d = points.sparkSession, list(by), len(features)
    kinds = dict(points.dtypes)
    schema = "".join(f"{b} {kinds[b]}, " for b in by) + f"{cluster} {kinds[cluster]}, n long, mean_s double"
    ranges = points.agg(*(F.percentile_approx(f, [0.005, 0.995], 1000) for f in features)).first()
    if ranges[0] is None:
        return spark.createDataFrame([], schema)
    half = max(*(high - low for low, high in ranges), 1e-12) / 2
    middle = [(low + high) / 2 for low, high in ranges]
    axis = max(1, round(min(cells, 256 ** d) ** (1 / d) / 2))
    upper = list(combinations_with_replacement(range(d), 2))
    found = (points.groupBy(*by, cluster, *(_cell(F.col(f), m, half, axis).alias(f"_g{i}")
                                            for i, (f, m) in enumerate(zip(features, middle))))
             .agg(F.count("*").alias("_n"), F.array(*map(F.avg, features)).alias("_mean"),
                  F.array(*(F.covar_pop(features[i], features[j]) for i, j in upper)).alias("_cov")).toPandas())
    numbers = found.groupby(by or (lambda _: 0), sort=True).ngroup().to_numpy()
    names, codes = np.unique(found[cluster], return_inverse=True)
    cov = np.zeros((len(found), d, d))
    for position, (i, j) in enumerate(upper):
        cov[:, i, j] = cov[:, j, i] = [c[position] for c in found["_cov"]]
    summary = {"mean": np.array(found["_mean"].tolist()) - middle, "cov": cov, "n": found["_n"].to_numpy(float),
               "cluster": codes, "part": numbers}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for part in np.unique(summary["part"][ids]):
                others = np.flatnonzero(summary["part"] == part)
                wanted = ids[summary["part"][ids] == part]
                for start in range(0, len(wanted), 256):
                    rows = wanted[start:start + 256]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows), pa.array(_silhouettes(summary, rows, others, len(names)))], ["id", "s"])

    tasks = min(len(found) // 256 + 1, 8 * spark.sparkContext.defaultParallelism)
    scored = spark.range(0, len(found), 1, tasks).mapInArrow(run, "id long, s double").toPandas().set_index("id")["s"]
    found["_s"] = scored.reindex(range(len(found))).to_numpy() * summary["n"]
    result = []
    for keys, part in found.groupby(by, sort=True) if by else [((), found)]:
        groups = [(name, rows) for name, rows in part.groupby(cluster, sort=True)] + [(None, part)]
        result += [(*map(_python, keys), _python(name), int(rows["_n"].sum()), float(rows["_s"].sum() / rows["_n"].sum()))
                   for name, rows in groups]
    return spark.createDataFrame(result, schema)


def _python(value):
    return value.item() if isinstance(value, np.generic) else value
