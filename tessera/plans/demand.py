"""Jobs on the ``monthly_demand`` table: profiles, scaling and the design-matrix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.prepare import fit_minmax
from tessera.operators.profile import correlation_matrix, describe_columns, gram_matrix
from tessera.operators.regression import fit_ols
from tessera.sources.tables import distinct_by_key, present, read_table

KEY = "record_id"
NUMERIC = ["month", "temperature", "promotion", "price", "demand"]
TERMS = ["temperature", "promotion", "price"]
TARGET = "demand"


def demand_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct demand records."""
    return distinct_by_key(read_table(spark, base_dir, "monthly_demand"), KEY)


def complete_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct records with every design term and the target present."""
    raw = read_table(spark, base_dir, "monthly_demand", [KEY, *TERMS, TARGET]).where(
        present(*TERMS, TARGET))
    return distinct_by_key(raw, KEY)


def demand_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Descriptive statistics of each numeric column."""
    return describe_columns(demand_rows(spark, base_dir), NUMERIC)


def demand_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns."""
    return correlation_matrix(demand_rows(spark, base_dir), NUMERIC)


def demand_minmax(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature, price and demand rescaled to [0, 1]; NULL stays NULL."""
    rows = demand_rows(spark, base_dir).persist()
    cols = ["temperature", "price", "demand"]
    return fit_minmax(rows, cols).transform(rows).select(KEY, *cols)


def demand_gram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal-equation sums of the design (1, temperature, promotion, price) and demand."""
    return gram_matrix(complete_demand(spark, base_dir), TERMS, TARGET)


def demand_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares coefficients of demand on temperature, promotion and price.

    One row per term (intercept first): term, coefficient, n_samples, n_features.
    """
    model = fit_ols(complete_demand(spark, base_dir), TERMS, TARGET)
    rows = [("intercept", model.intercept)] + list(zip(TERMS, model.coefs))
    return spark.createDataFrame([(t, float(c), model.n, len(TERMS)) for t, c in rows],
                                 "term string, coefficient double, n_samples long, n_features int")
