"""Gaussian naive Bayes: per-class priors, means and variances, scored as column expressions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VAR_EPSILON = 1e-9


@dataclass(frozen=True)
class NaiveBayesModel:
    features: tuple[str, ...]
    classes: tuple[str, ...]
    priors: tuple[float, ...]
    means: tuple[tuple[float, ...], ...]
    variances: tuple[tuple[float, ...], ...]

    def scores(self) -> list[Column]:
        """ln prior - sum[0.5 ln(2 pi var) + (x - mean)^2 / (2 var)] per class, in class order."""
        out = []
        for c in range(len(self.classes)):
            const = math.log(self.priors[c]) - sum(0.5 * math.log(2 * math.pi * v) for v in self.variances[c])
            expr = F.lit(const)
            for f, mu, var in zip(self.features, self.means[c], self.variances[c]):
                expr = expr - F.pow(F.col(f) - F.lit(mu), 2.0) / F.lit(2 * var)
            out.append(expr)
        return out

    def probabilities(self, df: DataFrame, keep: list[str], label_out: str = "species") -> DataFrame:
        """One row per input row and class: keep..., label_out, prob (softmax of the scores)."""
        s = F.array(*self.scores())
        top = F.array_max(F.col("_s"))
        exps = F.transform(F.col("_s"), lambda v: F.exp(v - top))
        total = F.aggregate(F.col("_e"), F.lit(0.0), lambda acc, v: acc + v)
        names = F.array(*[F.lit(c) for c in self.classes])
        return (df.select(*keep, s.alias("_s")).withColumn("_e", exps)
                .select(*keep, F.posexplode("_e").alias("_j", "_v"), total.alias("_t"))
                .select(*keep, F.element_at(names, F.col("_j") + 1).alias(label_out),
                        (F.col("_v") / F.col("_t")).alias("prob")))

    def predict(self) -> Column:
        """The class of largest score; a tie goes to the smaller class name."""
        order = sorted(range(len(self.classes)), key=lambda c: self.classes[c])
        rank_of = {c: r for r, c in enumerate(order)}
        scored = [F.struct(sc.alias("s"), F.lit(-rank_of[c]).alias("r"), F.lit(self.classes[c]).alias("c"))
                  for c, sc in enumerate(self.scores())]
        return F.array_max(F.array(*scored)).getField("c")

    def most_probable(self) -> Column:
        """struct(label, prob) of the most probable class; a tie goes to the smaller class name."""
        scores = F.array(*self.scores())
        total = F.aggregate(scores, F.lit(0.0), lambda sum_, score: sum_ + F.exp(score - F.array_max(scores)))
        return F.struct(self.predict().alias("label"), (1 / total).alias("prob"))

    def parameters(self, spark: SparkSession, label_out: str = "species") -> DataFrame:
        rows = [(cls, f, self.priors[c], self.means[c][j], self.variances[c][j])
                for c, cls in enumerate(self.classes) for j, f in enumerate(self.features)]
        return spark.createDataFrame(rows, f"{label_out} string, feature string, prior double, "
                                           "mean double, var double")


def fit_naive_bayes(df: DataFrame, features: list[str], label: str,
                    min_classes: int = 1) -> NaiveBayesModel:
    """Unsmoothed priors, means and population variances + 1e-9 per class.

    One grouped aggregation; only classes x features numbers reach the driver.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(features):
        aggs += [F.avg(f).alias(f"m{i}"), F.var_pop(f).alias(f"v{i}")]
    rows = sorted(df.groupBy(label).agg(*aggs).collect(), key=lambda r: r[label])
    if len(rows) < min_classes:
        raise ValueError(f"need at least {min_classes} classes, got {len(rows)}")
    total = sum(r["_n"] for r in rows)
    return NaiveBayesModel(
        tuple(features), tuple(str(r[label]) for r in rows), tuple(r["_n"] / total for r in rows),
        tuple(tuple(float(r[f"m{i}"]) for i in range(len(features))) for r in rows),
        tuple(tuple(float(r[f"v{i}"] or 0.0) + VAR_EPSILON for i in range(len(features))) for r in rows))
