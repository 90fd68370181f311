"""Regression jobs on ``xy_samples``: powers, polynomial fit, residuals, metrics, bands, Q-Q."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import regression as reg
from tessera.operators.prepare import polynomial_features
from tessera.session import run_dir
from tessera.sources.tables import distinct_by_key, present, read_table

KEY = "sample_id"


def complete_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct samples with x and y present."""
    raw = read_table(spark, base_dir, "xy_samples", [KEY, "x", "y"]).where(present("x", "y"))
    return distinct_by_key(raw, KEY)


def sample_powers(spark: SparkSession, base_dir: str, degree: int = 2) -> DataFrame:
    """Powers x_1..x_degree of every distinct sample with x present."""
    raw = read_table(spark, base_dir, "xy_samples", [KEY, "x"]).where(present("x"))
    rows = distinct_by_key(raw, KEY)
    return polynomial_features(rows, "x", degree).select(KEY, *[f"x_{p}" for p in range(1, degree + 1)])


def polynomial_coefficients(spark: SparkSession, base_dir: str, degree: int = 2) -> DataFrame:
    """Least-squares polynomial coefficients of y in x: power, coefficient, n_samples."""
    model = reg.fit_polynomial(complete_samples(spark, base_dir).persist(), "x", "y", degree)
    rows = [(p, c, model.n) for p, c in enumerate(model.coefs)]
    return spark.createDataFrame(rows, "power int, coefficient double, n_samples long")


def _scored(spark: SparkSession, base_dir: str, degree: int = 1) -> tuple[DataFrame, reg.PolynomialModel]:
    rows = complete_samples(spark, base_dir).persist()
    model = reg.fit_polynomial(rows, "x", "y", degree)
    return reg.predict_residuals(rows, model.predict(), "y"), model


def line_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted value and residual of every sample under the least-squares line."""
    scored, _ = _scored(spark, base_dir)
    return scored.select(KEY, "x", "y_pred", "residual")


def line_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """n, r2, rmse and mae of the least-squares line."""
    scored, _ = _scored(spark, base_dir)
    return reg.regression_metrics(scored, "y")


def line_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted value with a band of 1.96 RMSE on either side."""
    scored, _ = _scored(spark, base_dir)
    rmse = reg.regression_metrics(scored, "y").first()["rmse"]
    return reg.with_bands(scored, rmse).select(KEY, "y_pred", "y_lower", "y_upper")


def residual_qq(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked residuals of the line with plotting positions and tail scores."""
    scored, _ = _scored(spark, base_dir)
    return reg.residual_ranks(scored, KEY)


def regression_job(spark: SparkSession, base_dir: str, degree: int = 1, out_dir: str | None = None) -> DataFrame:
    """Fit, score and band every sample; write the coefficients and the metrics row.

    Fails with fewer than 3 complete rows. Writes ``out_dir/coefficients`` and
    ``out_dir/metrics``; returns sample_id, x, y, y_pred, residual, y_lower, y_upper.
    """
    if not 1 <= degree <= 5:
        raise ValueError("degree must be between 1 and 5")
    out_dir = out_dir or run_dir(spark, "regression")
    rows = complete_samples(spark, base_dir).persist()
    n = rows.count()
    if n < 3:
        raise ValueError(f"regression needs at least 3 complete rows, got {n}")
    model = reg.fit_polynomial(rows, "x", "y", degree)
    scored = reg.predict_residuals(rows, model.predict(), "y").persist()
    metrics = reg.regression_metrics(scored, "y").persist()
    rmse = metrics.first()["rmse"]
    metrics.write.parquet(f"{out_dir}/metrics")
    coefs = spark.createDataFrame([(p, c, model.n) for p, c in enumerate(model.coefs)],
                                  "power int, coefficient double, n_samples long")
    coefs.write.parquet(f"{out_dir}/coefficients")
    return reg.with_bands(scored, rmse).select(KEY, "x", "y", "y_pred", "residual", "y_lower", "y_upper")
