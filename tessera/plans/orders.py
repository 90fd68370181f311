"""Jobs on orders and the customers who placed them.

An order counts if its price is finite, it has a date, and its customer is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import is_finite
from tessera.functions.ranking import rank_within
from tessera.functions.times import seconds_between
from tessera.operators import series as S
from tessera.operators.clustering import fit_kmeans
from tessera.operators.prepare import fit_zscore
from tessera.session import run_dir
from tessera.sources.tables import present, read_table

NATION = "n_nationkey"
CUSTOMER = "c_custkey"
FIGURES = ["n_orders", "spend", "days_since"]


def counted_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer, nation, price and date of every order that counts."""
    orders = (read_table(spark, base_dir, "orders", ["o_custkey", "o_totalprice", "o_orderdate"])
              .where(present("o_custkey", "o_orderdate") & is_finite(F.col("o_totalprice"))))
    customers = read_table(spark, base_dir, "customer", [CUSTOMER, "c_nationkey"])
    return orders.join(customers, F.col("o_custkey") == F.col(CUSTOMER)).drop("o_custkey")


def nation_revenue(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly order revenue of every nation, with its moving average, trend and unusual months.

    A nation with orders has all months in which any nation could have some, at 0 if it had none;
    below ``out_dir`` their revenues are written. With fewer than 10 months there is no result.
    """
    folder = f"{out_dir or run_dir(spark, 'nation-revenue')}/months"
    nations = read_table(spark, base_dir, "nation", [NATION, "n_name"]).distinct()
    month = F.trunc(F.col("o_orderdate").cast("date"), "month")
    sums = (counted_orders(spark, base_dir).groupBy(F.col("c_nationkey").alias(NATION), month.alias("month"))
            .agg(F.sum("o_totalprice").alias("revenue")).join(nations, NATION, "left_semi").persist())
    first, last = sums.agg(F.min("month"), F.max("month")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    (sums.select(NATION).distinct().select(NATION, F.posexplode(months).alias("i", "month"))
     .join(sums, [NATION, "month"], "left")
     .select(NATION, F.col("i").cast("long"), "month", F.coalesce("revenue", F.lit(0.0)).alias("value"))
     .write.parquet(folder))
    sums.unpersist()
    values = spark.read.parquet(folder)
    found = S.analyse(values, S.series_stats(values, [NATION]), [NATION], "month")
    return found.join(nations, NATION).select(NATION, "n_name", "month", F.col("value").alias("revenue"), "moving_avg",
                                              "trend", "detrended", "z", "is_anomaly")


def customer_segments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three groups of customers by how often, how much and how recently they ordered.

    The figures are standardised. The groups start at the customers in the middle of the lower,
    middle and upper third by spend. Writes each group's size and mean figures below ``out_dir``.
    Output per customer with orders: c_custkey, n_orders, spend, days_since, segment.
    """
    out_dir = out_dir or run_dir(spark, "customer-segments")
    # Written once, as sums of prices can differ in their last digits when they are taken again.
    (counted_orders(spark, base_dir).groupBy(CUSTOMER)
     .agg(F.count("*").alias("n_orders"), F.sum("o_totalprice").alias("spend"), F.max("o_orderdate").alias("last"))
     .write.parquet(f"{out_dir}/customers"))
    customers = spark.read.parquet(f"{out_dir}/customers")
    latest = customers.agg(F.max("last").cast("string")).first()[0]
    seconds = seconds_between(F.col("last"), F.lit(latest).cast(customers.schema["last"].dataType))
    scaled = [f"{c}_scaled" for c in FIGURES]
    customers = (customers.withColumn("days_since", seconds / 86400)
                 .select(CUSTOMER, *FIGURES, *(F.col(c).cast("double").alias(s) for c, s in zip(FIGURES, scaled))))
    points = fit_zscore(customers, scaled).transform(customers).persist()
    n = points.count()
    starts = [n // 6, 3 * n // 6, 5 * n // 6]
    placed = rank_within(points, [], "spend", [CUSTOMER]).where(F.col("pos").isin(starts)).collect() if n else []
    centres = {r["pos"]: tuple(r[s] for s in scaled) for r in placed}
    if n:
        model = fit_kmeans(points, scaled, CUSTOMER, 3, centres=[centres[p] for p in starts])
        found = model.assign(points, [CUSTOMER, *FIGURES]).withColumn("segment", F.col("cluster").cast("int"))
    else:
        found = points.withColumn("segment", F.lit(None).cast("int"))
    found = found.select(CUSTOMER, *FIGURES, "segment")
    (found.groupBy("segment").agg(F.count("*").alias("n_customers"), *(F.avg(c).alias(c) for c in FIGURES))
     .write.parquet(f"{out_dir}/segments"))
    return found
