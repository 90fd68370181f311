"""Jobs on ``cluster_points``: k-means on the blobs, silhouettes, moon votes and a scatter sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import clustering as C
from tessera.operators.neighbors import knn_join, vote
from tessera.operators.prepare import fit_zscore
from tessera.operators.profile import scatter_sample
from tessera.session import run_dir
from tessera.sources.tables import distinct_by_key, present, read_table

KEY = "point_id"
XY = ["x", "y"]
GIVEN_CENTROIDS = [(-4.0, 0.0), (0.0, 4.0), (4.0, 0.0), (0.0, -4.0)]
ELBOW_KS = list(range(2, 9))


def shape_points(spark: SparkSession, base_dir: str, shape: str | None) -> DataFrame:
    """Distinct points with x and y present, of one shape or of all."""
    raw = read_table(spark, base_dir, "cluster_points", [KEY, "shape", "x", "y", "label"]).where(present(*XY))
    if shape is not None:
        raw = raw.where(F.col("shape") == shape)
    return distinct_by_key(raw, KEY)


def assigned_blobs(spark: SparkSession, base_dir: str, centroids=GIVEN_CENTROIDS) -> DataFrame:
    """Nearest given centroid of every blob point: point_id, cluster, d2."""
    return C.assign(shape_points(spark, base_dir, "blobs"), XY, list(centroids), [KEY])


def blob_inertia(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points assigned and their summed squared distance to the nearest given centroid."""
    return C.total_inertia(assigned_blobs(spark, base_dir))


def blob_cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points and summed squared distance per nearest given centroid."""
    return C.cluster_sizes(assigned_blobs(spark, base_dir))


def blob_label_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean silhouette of the blob points grouped by their stored label, raw x and y."""
    pts = shape_points(spark, base_dir, "blobs").persist()
    return C.silhouette_by_cluster(pts, XY, "label")


def _scaled_blobs(spark: SparkSession, base_dir: str):
    pts = shape_points(spark, base_dir, "blobs").persist()
    scaler = fit_zscore(pts, XY)
    return scaler.transform(pts).persist(), scaler


def kmeans_seeds(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    """k-means++ centres of the standardised blob points, in both scaled and raw units."""
    scaled, scaler = _scaled_blobs(spark, base_dir)
    centres = C.kmeans_pp_seed(scaled, XY, KEY, k, seed)
    rows = [(j, cx, cy, cx * scaler.scales[0] + scaler.shifts[0], cy * scaler.scales[1] + scaler.shifts[1])
            for j, (cx, cy) in enumerate(centres)]
    return spark.createDataFrame(rows, "centre int, x_scaled double, y_scaled double, x double, y double")


def _centroid_rows(model: C.KMeansModel, scaler) -> list[tuple]:
    return [(j, cx, cy, cx * scaler.scales[0] + scaler.shifts[0], cy * scaler.scales[1] + scaler.shifts[1],
             model.sizes.get(j, 0)) for j, (cx, cy) in enumerate(model.centroids)]


def kmeans_centroids(spark: SparkSession, base_dir: str, k: int = 4, max_iter: int = 100,
                     seed: int = 42) -> DataFrame:
    """Lloyd iterations from k-means++ centres on standardised blob points.

    One row per cluster: cluster, centroid in scaled and raw units, size, and the run's
    iteration count and final inertia.
    """
    scaled, scaler = _scaled_blobs(spark, base_dir)
    model = C.fit_kmeans(scaled, XY, KEY, k, max_iter, seed)
    rows = [r + (model.iterations, model.inertia) for r in _centroid_rows(model, scaler)]
    return spark.createDataFrame(rows, "cluster int, x_scaled double, y_scaled double, x double, y double, "
                                       "n_points long, iterations int, inertia double")


def kmeans_elbow(spark: SparkSession, base_dir: str, max_iter: int = 30, seed: int = 42) -> DataFrame:
    """Inertia and silhouette of refits for k = 2..8 (at most 30 iterations each)."""
    return _elbow(spark, _scaled_blobs(spark, base_dir)[0], max_iter, seed)


def _elbow(spark: SparkSession, scaled: DataFrame, max_iter: int = 30, seed: int = 42) -> DataFrame:
    """The sweep over persisted points: all k are fitted together and scored in one silhouette job."""
    n = scaled.count()
    ks = [kk for kk in ELBOW_KS if kk <= n - 1]
    models = C.fit_kmeans_many(scaled, XY, KEY, ks, max_iter, seed)
    labelled = C.assign_many(scaled, XY, {k: m.centroids for k, m in models.items()})
    sil = (C.silhouette_by_cluster(labelled, XY, "cluster", by=["k"])
           .where(F.col("cluster").isNull()).select("k", F.col("mean_s").alias("silhouette")))
    summary = spark.createDataFrame([(k, m.inertia, m.iterations) for k, m in models.items()],
                                    "k int, inertia double, iterations int")
    return summary.join(sil, "k", "left").select("k", "inertia", "iterations",
                                                 F.coalesce("silhouette", F.lit(0.0)).alias("silhouette"))


def kmeans_job(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 42,
               out_dir: str | None = None) -> DataFrame:
    """Cluster the blob points end to end and return every point with its cluster.

    Complete rows, standardisation, k-means++ seeding, Lloyd iterations; writes the
    centroids (scaled and raw), the inertia history, the cluster sizes, the silhouette
    and the elbow sweep below ``out_dir``. Output: point_id, x, y, cluster, d2.
    """
    out_dir = out_dir or run_dir(spark, "kmeans")
    scaled, scaler = _scaled_blobs(spark, base_dir)
    model = C.fit_kmeans(scaled, XY, KEY, k, 100, seed)
    spark.createDataFrame(_centroid_rows(model, scaler), "cluster int, x_scaled double, y_scaled double, "
                          "x double, y double, n_points long").write.parquet(f"{out_dir}/centroids")
    spark.createDataFrame([(i + 1, v) for i, v in enumerate(model.inertia_history)],
                          "iteration int, inertia double").write.parquet(f"{out_dir}/inertia")
    labelled = model.assign(scaled, [KEY, *XY]).persist()
    C.cluster_sizes(labelled).write.parquet(f"{out_dir}/sizes")
    C.silhouette_by_cluster(labelled, XY, "cluster").write.parquet(f"{out_dir}/silhouette")
    _elbow(spark, scaled, seed=seed).write.parquet(f"{out_dir}/elbow")
    raw = shape_points(spark, base_dir, "blobs").select(KEY, "x", "y")
    return raw.join(labelled.select(KEY, "cluster", "d2"), KEY)


def moons_vote_accuracy(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Leave-one-out k-NN accuracy on the moon points: per label and overall (label NULL)."""
    pts = shape_points(spark, base_dir, "moons").persist()
    nb = knn_join(pts, pts, XY, k, KEY, KEY, carry=["label"], exclude_self=True)
    voted = vote(nb, "label").withColumnRenamed("query_id", KEY)
    scored = pts.select(KEY, "label").join(voted, KEY, "left").persist()
    ok = F.count_if(F.col("label") == F.col("predicted"))
    per = scored.groupBy("label").agg(F.count(F.lit(1)).alias("n"), ok.alias("n_correct"))
    allrow = scored.agg(F.count(F.lit(1)).alias("n"), ok.alias("n_correct")).select(
        F.lit(None).cast("int").alias("label"), "n", "n_correct")
    return per.unionByName(allrow).select(F.col("label").cast("int"), F.col("n").cast("long"),
                                          F.col("n_correct").cast("long"))


def point_scatter(spark: SparkSession, base_dir: str, m: int = 800, seed: int = 42) -> DataFrame:
    """At most m distinct points drawn by keyed hash, with the extents of all points."""
    return scatter_sample(shape_points(spark, base_dir, None), KEY, "x", "y", ["label"], m, seed)
