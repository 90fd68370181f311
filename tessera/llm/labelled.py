"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

# Columns that spread less aren't scaled up further, so one value far off can't decide alone.
LEAST_SPREAD = 0.03


def labelled_sample(docs: DataFrame, labels: DataFrame, grade: Column, grades: int, per_grade: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts and grades (``text``, ``grade``) of at most ``per_grade`` documents of each grade.

    ``grade`` is a column of ``labels`` from 0 to ``grades`` - 1; rows where it is null are
    skipped. The rows with the smallest hashes of their id are taken, so the sample doesn't
    depend on partitioning. Only the ids and grades chosen are broadcast.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rated = labels.select(F.col(id_col).alias("id"), grade.cast("int").alias("grade")).where("id is not null")
    order = F.xxhash64(F.col("id").cast("string"))
    chosen = reduce(DataFrame.unionAll, (rated.where(F.col("grade") == g).orderBy(order, "id").limit(per_grade)
                                         for g in range(grades)))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("text", "grade").checkpoint()


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ordinal(x: np.ndarray, y: np.ndarray, grades: int, penalty: float = 1e-3,
                steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds t with P(grade > k) = sigmoid(x @ weights - t[k]).

    With two grades this is logistic regression. Columns are scaled by their spread while
    fitting; Adam minimises the mean loss over all thresholds plus the squared weights.
    Grades that never occur leave their thresholds at the edge of the others.
    """
    mean, spread = x.mean(axis=0), x.std(axis=0)
    scale = np.where(spread > 0, 1 / np.maximum(spread, LEAST_SPREAD), 0).astype(np.float32)
    z = ((x - mean) * scale).astype(np.float32)
    above = (y[:, None] > np.arange(grades - 1)).astype(np.float32)
    share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    params = np.concatenate([np.zeros(z.shape[1]), -np.log(share / (1 - share))]).astype(np.float32)
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, thresholds = params[:z.shape[1]], params[z.shape[1]:]
        error = (sigmoid((z @ weights)[:, None] - thresholds) - above) / len(z)
        slope = np.concatenate([z.T @ error.sum(axis=1) + penalty * weights, -error.sum(axis=0)])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        params = params - 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights = params[:z.shape[1]].astype(float) * scale
    return weights, np.sort(params[z.shape[1]:].astype(float)) + weights @ mean
