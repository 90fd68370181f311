"""Evaluating classifiers on a folder of CSV files, with columns picked by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.evaluate import classification_report, confusion_matrix
from tessera.operators.holdout import holdout_predictions
from tessera.operators.prepare import complete_cases
from tessera.sources.csv_folder import load_csv_folder

CONFUSION = "classifier string, actual string, predicted string, n bigint"


def csv_folder_holdout(spark: SparkSession, folder: str, files: DataFrame, features: list[str], target: str,
                       out_dir: str) -> DataFrame:
    """Train each classifier on the records of some CSV files and test it on those of the others.

    ``files`` says which files are for training: ``is_train`` for the values of columns that are
    part of the folder names, such as ``upload_id``. Files that lack one of the named columns are
    left out; records need a number for every feature and a target. Writes the typed table
    (``records``), the files left out (``left_out``) and each classifier's predictions and report
    below ``out_dir``. Returns the confusion matrix of every classifier: classifier, actual,
    predicted, n; no rows if the training records have fewer than two labels.
    """
    table, left_out = load_csv_folder(spark, folder, features, [target])
    left_out.write.parquet(f"{out_dir}/left_out")
    keys = [c for c in files.columns if c != "is_train"]
    table.join(files, keys).withColumn("record", F.monotonically_increasing_id()).write.parquet(f"{out_dir}/records")
    # Read again, so that every record keeps its number.
    rows = complete_cases(spark.read.parquet(f"{out_dir}/records"), features, target).select(
        "record", F.struct(target, "record").alias("neighbour"), *features, target, "is_train").persist()
    train, test = rows.where("is_train"), rows.where("not is_train")
    if train.select(target).distinct().limit(2).count() < 2:
        return spark.createDataFrame([], CONFUSION)
    parts = []
    for name, found in holdout_predictions(train, test, features, target, "neighbour", "record").items():
        found.write.parquet(f"{out_dir}/{name}/predictions")
        written = spark.read.parquet(f"{out_dir}/{name}/predictions")
        classification_report(written, target, label_out=target).write.parquet(f"{out_dir}/{name}/report")
        parts.append(confusion_matrix(written, target).select(F.lit(name).alias("classifier"), "actual", "predicted", "n"))
    return reduce(DataFrame.unionByName, parts)
