"""Classifier evaluation from (actual, predicted) pairs: confusion matrix, report, accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _labels(pairs: DataFrame, actual: str, predicted: str) -> DataFrame:
    return (pairs.select(F.col(actual).alias("label"))
            .unionByName(pairs.select(F.col(predicted).alias("label"))).distinct())


def confusion_matrix(pairs: DataFrame, actual: str = "species", predicted: str = "predicted") -> DataFrame:
    """Counts for every ordered pair of labels in the union of both columns, zeros included.

    The label set is gathered into one array (its size is the number of classes) and
    exploded twice to form the grid, which is then left-joined to the pair counts.
    """
    counts = pairs.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    labels = _labels(pairs, actual, predicted).agg(F.sort_array(F.collect_list("label")).alias("ls"))
    grid = (labels.select(F.explode("ls").alias("actual"), "ls")
            .select("actual", F.explode("ls").alias("predicted")))
    return (grid.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def classification_report(pairs: DataFrame, actual: str = "species", predicted: str = "predicted",
                          label_out: str = "species") -> DataFrame:
    """Precision, recall, F1 (0 on a zero denominator) and support per label; no averages."""
    a = pairs.groupBy(F.col(actual).alias("label")).agg(
        F.count(F.lit(1)).alias("support"), F.count_if(F.col(actual) == F.col(predicted)).alias("tp"))
    p = pairs.groupBy(F.col(predicted).alias("label")).agg(F.count(F.lit(1)).alias("n_pred"))
    rows = _labels(pairs, actual, predicted).join(a, "label", "left").join(p, "label", "left").fillna(
        0, ["support", "tp", "n_pred"])
    prec = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(F.lit(0.0))
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    out = rows.select(F.col("label").alias(label_out), prec.alias("precision"), rec.alias("recall"),
                      F.col("support").cast("long").alias("support"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return out.select(label_out, "precision", "recall", f1.alias("f1"), "support")


def accuracy(pairs: DataFrame, actual: str = "species", predicted: str = "predicted") -> DataFrame:
    """n, n_correct and their ratio (0 with no pairs)."""
    agg = pairs.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(actual) == F.col(predicted)).alias("c"))
    n = F.col("n").cast("long")
    return agg.select(n.alias("n"), F.col("c").cast("long").alias("n_correct"),
                      F.when(n > 0, F.col("c") / n).otherwise(F.lit(0.0)).alias("accuracy"))
