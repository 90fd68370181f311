"""Jobs on the ``flowers`` table: preparation, profiling, and the three classifiers.

Usable rows are distinct flowers with all four measurements finite and a species. The
time-based holdout trains on flowers measured before ``CUTOFF`` and scores the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.clustering import cluster_sizes, fit_kmeans, silhouette_by_cluster
from tessera.operators.evaluate import accuracy, classification_report, confusion_matrix
from tessera.operators.holdout import holdout_predictions, knn_predict, scaled_neighbours
from tessera.operators.naive_bayes import fit_naive_bayes
from tessera.operators.neighbors import sweep_accuracy, vote
from tessera.operators.pca import fit_pca
from tessera.operators.prepare import complete_cases, fit_zscore, train_test_split
from tessera.operators.profile import column_means, covariance_matrix, label_entropy, profile_table, top_values
from tessera.operators.tree import best_splits, fit_tree
from tessera.session import run_dir
from tessera.sources.tables import distinct_by_key, read_table

FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
LABEL = "species"
KEY = "flower_id"
CUTOFF = "2026-05-01 00:00:00"
COLUMNS = [KEY, "measured_at", *FEATURES, LABEL]


def flowers(spark: SparkSession, base_dir: str) -> DataFrame:
    """All distinct flower rows."""
    return distinct_by_key(read_table(spark, base_dir, "flowers", COLUMNS), KEY)


def usable_flowers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct flowers with four finite measurements and a species, unchanged.

    The filter runs before the de-duplicating shuffle (copies are identical, so the
    order does not matter) and is pushed into the Parquet scan where it can be.
    """
    raw = read_table(spark, base_dir, "flowers", COLUMNS)
    return distinct_by_key(complete_cases(raw, FEATURES, LABEL), KEY)


def is_early() -> F.Column:
    return F.col("measured_at") < F.lit(CUTOFF).cast("timestamp_ntz")


def standardised_flowers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Z-scores of the four measurements with population statistics."""
    rows = usable_flowers(spark, base_dir).persist()
    scaler = fit_zscore(rows, FEATURES)
    return scaler.transform(rows).select(KEY, *FEATURES)


def later_flowers_scaled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flowers measured from the cutoff on, scaled with the earlier flowers' statistics."""
    rows = usable_flowers(spark, base_dir).persist()
    scaler = fit_zscore(rows.where(is_early()), FEATURES)
    return scaler.transform(rows.where(~is_early())).select(KEY, *FEATURES)


def species_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and mean measurements per species."""
    return column_means(usable_flowers(spark, base_dir), LABEL, FEATURES).withColumnRenamed(LABEL, "species")


def measurement_covariance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample covariance of the four measurements (species ignored)."""
    return covariance_matrix(flowers(spark, base_dir), FEATURES)


def species_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entropy in bits of the species of distinct flowers with a species."""
    rows = flowers(spark, base_dir).where(F.col(LABEL).isNotNull())
    return label_entropy(rows, LABEL)


def flower_split(spark: SparkSession, base_dir: str, share: float = 0.8, seed: int = 42) -> DataFrame:
    """Random exact 80/20 split of the usable flowers: flower_id, is_train."""
    return train_test_split(usable_flowers(spark, base_dir), KEY, share, seed).select(KEY, "is_train")


def flower_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole profile of the table as long rows.

    (section, col_a, col_b, stat, category, value): the table's shape, the statistics
    of each measurement, the correlation of each ordered pair of measurements, and the
    ten most frequent species values with NULL as a value of its own.
    """
    return profile_table(flowers(spark, base_dir).persist(), FEATURES, [LABEL], n_columns=len(COLUMNS))


def _pca(spark: SparkSession, base_dir: str, n_components: int = 2):
    rows = usable_flowers(spark, base_dir).persist()
    return rows, fit_pca(rows, FEATURES, n_components)


def flower_components(spark: SparkSession, base_dir: str, n_components: int = 2) -> DataFrame:
    """Loadings and eigenvalues of the leading components of the standardised measurements."""
    _, model = _pca(spark, base_dir, n_components)
    return model.loadings(spark)


def flower_explained_variance(spark: SparkSession, base_dir: str, n_components: int = 2) -> DataFrame:
    """Each retained component's share of the retained and of the total variance."""
    _, model = _pca(spark, base_dir, n_components)
    return model.variance(spark)


def flower_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinates of every usable flower on the two leading components."""
    rows, model = _pca(spark, base_dir, 2)
    return model.project(rows).select(KEY, "pc1", "pc2")


def pca_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole PCA: writes loadings and explained variance, returns projections with species."""
    out_dir = out_dir or run_dir(spark, "pca")
    rows, model = _pca(spark, base_dir, 2)
    model.loadings(spark).write.parquet(f"{out_dir}/components")
    model.variance(spark).write.parquet(f"{out_dir}/explained_variance")
    return model.project(rows).select(KEY, LABEL, "pc1", "pc2")


# Grouping without species ----------------------------------------------------------------

# Typical measurements, in cm, that the groups start from.
STARTING_CENTRES = [(5.0, 3.4, 1.5, 0.2), (5.9, 2.8, 4.3, 1.3), (6.6, 3.0, 5.6, 2.0)]


def flower_groups(spark: SparkSession, base_dir: str, centres: list[tuple[float, ...]] = STARTING_CENTRES,
                  out_dir: str | None = None) -> DataFrame:
    """k-means groups of all measured flowers, with or without a species, and how sound they are.

    Measurements are standardised first. Writes the cluster of every flower below ``out_dir``.
    Output per cluster: its final centre in cm, size, inertia (in standard deviations), mean
    silhouette, its most frequent species and how many flowers have it.
    """
    out_dir = out_dir or run_dir(spark, "flower-groups")
    rows = complete_cases(flowers(spark, base_dir), FEATURES).persist()
    scaler = fit_zscore(rows, FEATURES)
    scaled = scaler.transform(rows).persist()
    start = [tuple((x - m) / s for x, m, s in zip(c, scaler.shifts, scaler.scales)) for c in centres]
    model = fit_kmeans(scaled, FEATURES, KEY, len(centres), centres=start)
    model.assign(scaled, [KEY, LABEL, *FEATURES]).write.parquet(f"{out_dir}/clusters")
    found = spark.read.parquet(f"{out_dir}/clusters")
    final = [(j, *(x * s + m for x, m, s in zip(c, scaler.shifts, scaler.scales))) for j, c in enumerate(model.centroids)]
    species = top_values(found.where(F.col(LABEL).isNotNull()), ["cluster"], LABEL, 1)
    silhouettes = silhouette_by_cluster(found, FEATURES, "cluster").where("cluster is not null")
    return (spark.createDataFrame(final, "cluster int, " + ", ".join(f"{f} double" for f in FEATURES))
            .join(cluster_sizes(found), "cluster", "left").join(silhouettes.select("cluster", "mean_s"), "cluster", "left")
            .join(species.select("cluster", F.col(LABEL).alias("top_species"), F.col("n").alias("n_top")), "cluster", "left")
            .select("cluster", *FEATURES, F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
                    F.coalesce("inertia", F.lit(0.0)).alias("inertia"), F.coalesce("mean_s", F.lit(0.0)).alias("mean_s"),
                    "top_species", F.coalesce("n_top", F.lit(0)).cast("long").alias("n_top")))


# Classifiers ---------------------------------------------------------------------------

KNN_SWEEP = [1, 3, 5, 7, 9, 11]


def nb_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian naive Bayes parameters per species and measurement."""
    return fit_naive_bayes(usable_flowers(spark, base_dir), FEATURES, LABEL).parameters(spark)


def nb_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of every species for every usable flower, the model fitted on all of them."""
    rows = usable_flowers(spark, base_dir).persist()
    return fit_naive_bayes(rows, FEATURES, LABEL).probabilities(rows, [KEY])


def nb_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most probable species of every usable flower: flower_id, species, predicted."""
    rows = usable_flowers(spark, base_dir).persist()
    model = fit_naive_bayes(rows, FEATURES, LABEL)
    return rows.select(KEY, LABEL, model.predict().alias("predicted"))


def root_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best threshold test on all usable flowers as one node."""
    rows = usable_flowers(spark, base_dir).withColumn("_node", F.lit(1))
    classes = sorted(r[0] for r in rows.select(LABEL).distinct().collect())
    return best_splits(rows, "_node", FEATURES, LABEL, classes).drop("_node")


def _tree(spark: SparkSession, rows: DataFrame, max_depth: int = 4):
    return fit_tree(rows, FEATURES, LABEL, max_depth)


def tree_nodes(spark: SparkSession, base_dir: str, max_depth: int = 4) -> DataFrame:
    """Node table of the entropy tree fitted on all usable flowers."""
    rows = usable_flowers(spark, base_dir).persist()
    return _tree(spark, rows, max_depth).table(spark)


def quantile_tree_nodes(spark: SparkSession, base_dir: str, max_depth: int = 4, out_dir: str | None = None) -> DataFrame:
    """Node table of a tree whose thresholds lie between values spread by rank over each node.

    Writes the candidate thresholds of every node and feature below ``out_dir``.
    """
    rows = usable_flowers(spark, base_dir).persist()
    written = f"{out_dir or run_dir(spark, 'quantile-tree')}/candidates"
    return fit_tree(rows, FEATURES, LABEL, max_depth, mode="quantile", candidates_path=written).table(spark)


def tree_predictions(spark: SparkSession, base_dir: str, max_depth: int = 4) -> DataFrame:
    """Leaf and predicted species of every usable flower under the fitted tree."""
    rows = usable_flowers(spark, base_dir).persist()
    model = _tree(spark, rows, max_depth)
    return model.predict(rows).select(KEY, LABEL, "predicted", "leaf")


def _time_split(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = usable_flowers(spark, base_dir).persist()
    return rows.where(is_early()), rows.where(~is_early())


def _neighbours(train: DataFrame, test: DataFrame, k: int) -> DataFrame:
    return scaled_neighbours(train, test, FEATURES, LABEL, k, KEY, KEY)


def knn_neighbours(spark: SparkSession, base_dir: str, k: int = 11) -> DataFrame:
    """The k nearest earlier flowers of every later flower in standardised space."""
    train, test = _time_split(spark, base_dir)
    nb = _neighbours(train, test, k)
    return nb.select("query_id", "rank", "train_id", "distance", F.col(LABEL).alias("train_species"))


def knn_predictions(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Species of later flowers by vote of their k nearest earlier flowers."""
    train, test = _time_split(spark, base_dir)
    return knn_predict(train, test, FEATURES, LABEL, k, KEY, KEY)


def knn_k_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout accuracy of the vote for k = 1, 3, ..., 11 from one neighbour join."""
    train, test = _time_split(spark, base_dir)
    nb = _neighbours(train, test, max(KNN_SWEEP))
    return sweep_accuracy(nb, test.select(F.col(KEY).alias("query_id"), LABEL), LABEL, KNN_SWEEP, train.count())


def knn_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    return confusion_matrix(knn_predictions(spark, base_dir))


def knn_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return classification_report(knn_predictions(spark, base_dir))


def knn_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return accuracy(knn_predictions(spark, base_dir))


def holdout_evaluate(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train naive Bayes, the depth-4 tree and 5-NN on earlier flowers; score later ones.

    Writes each classifier's test predictions and confusion matrix below ``out_dir``.
    Output: classifier, n_train, n_test, n_correct, accuracy.
    """
    out_dir = out_dir or run_dir(spark, "holdout")
    train, test = _time_split(spark, base_dir)
    n_train, n_test = train.count(), test.count()
    preds = holdout_predictions(train, test, FEATURES, LABEL, KEY, KEY)
    parts = []
    for name, p in preds.items():
        p.write.parquet(f"{out_dir}/{name}/predictions")
        written = spark.read.parquet(f"{out_dir}/{name}/predictions")
        confusion_matrix(written).write.parquet(f"{out_dir}/{name}/confusion")
        parts.append(accuracy(written).select(
            F.lit(name).alias("classifier"), F.lit(n_train).cast("long").alias("n_train"),
            F.lit(n_test).cast("long").alias("n_test"), "n_correct", "accuracy"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _random_holdout(spark: SparkSession, base_dir: str, out_dir: str, seed: int):
    rows = usable_flowers(spark, base_dir)
    split = train_test_split(rows, KEY, 0.8, seed).persist()
    split.select(KEY, "is_train").write.parquet(f"{out_dir}/split")
    written = spark.read.parquet(f"{out_dir}/split")
    rows = rows.join(written, KEY).persist()
    return rows.where(F.col("is_train")).drop("is_train"), rows.where(~F.col("is_train")).drop("is_train")


def _write_evaluation(spark: SparkSession, preds: DataFrame, out_dir: str) -> DataFrame:
    preds.write.parquet(f"{out_dir}/predictions")
    written = spark.read.parquet(f"{out_dir}/predictions")
    confusion_matrix(written).write.parquet(f"{out_dir}/confusion")
    accuracy(written).write.parquet(f"{out_dir}/accuracy")
    return classification_report(written)


def naive_bayes_job(spark: SparkSession, base_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Random 80/20 holdout of naive Bayes; returns the per-species report of the test rows.

    Writes the split, test predictions, confusion matrix, accuracy, and split sizes.
    Fails with fewer than two species.
    """
    out_dir = out_dir or run_dir(spark, "naive-bayes")
    train, test = _random_holdout(spark, base_dir, out_dir, seed)
    model = fit_naive_bayes(train, FEATURES, LABEL, min_classes=2)
    spark.createDataFrame([(train.count(), test.count(), list(model.classes))],
                          "n_train long, n_test long, classes array<string>").write.mode(
        "overwrite").parquet(f"{out_dir}/sizes")
    return _write_evaluation(spark, test.select(KEY, LABEL, model.predict().alias("predicted")), out_dir)


def decision_tree_job(spark: SparkSession, base_dir: str, seed: int = 42, max_depth: int = 4,
                      out_dir: str | None = None) -> DataFrame:
    """Random 80/20 holdout of the entropy tree; returns the per-species test report.

    Writes the split, the node table, test predictions, confusion matrix and accuracy.
    """
    out_dir = out_dir or run_dir(spark, "decision-tree")
    train, test = _random_holdout(spark, base_dir, out_dir, seed)
    model = _tree(spark, train, max_depth)
    model.table(spark).write.parquet(f"{out_dir}/tree")
    return _write_evaluation(spark, model.predict(test).select(KEY, LABEL, "predicted"), out_dir)


def knn_job(spark: SparkSession, base_dir: str, seed: int = 42, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Random 80/20 holdout of 5-NN voting with training-set scaling; per-species test report.

    Writes the split, test predictions, confusion matrix, accuracy and the k sweep.
    """
    out_dir = out_dir or run_dir(spark, "knn")
    train, test = _random_holdout(spark, base_dir, out_dir, seed)
    nb = _neighbours(train, test, max(KNN_SWEEP + [k])).persist()
    sweep_accuracy(nb, test.select(F.col(KEY).alias("query_id"), LABEL), LABEL, KNN_SWEEP,
                   train.count()).write.parquet(f"{out_dir}/k_sweep")
    voted = vote(nb.where(F.col("rank") <= k), LABEL).withColumnRenamed("query_id", KEY)
    return _write_evaluation(spark, test.select(KEY, LABEL).join(voted, KEY), out_dir)
