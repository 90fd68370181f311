"""Jobs on sensor ``readings``: the clean series, their analysis, and the validated load.

The clean series drops values that are NULL or not finite and keeps, for each point
(series_id, ts), the version that arrived last. Positions i = 0..n-1 follow ts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.times import seconds_between
from tessera.functions.moments import describe_values
from tessera.functions.numeric import is_finite
from tessera.operators import series as S
from tessera.operators.profile import histogram
from tessera.session import run_dir
from tessera.sources.tables import read_table

KEYS = ["series_id"]
POINT = ["series_id", "ts"]
QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
LATE_AFTER_SECONDS = 3600


def clean_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finite values, one per point: the version with the latest ``received_at``."""
    raw = read_table(spark, base_dir, "readings", ["series_id", "ts", "value", "received_at"])
    return S.latest_version(raw.where(is_finite(F.col("value"))), POINT, "received_at", "value")


def indexed_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean value with its position and part in its series: series_id, i, ts, value, ``PART``.

    Persisted, since every series job reads it several times, and computed here: only then does
    Spark know how the stored rows are partitioned, which saves those jobs a shuffle each.
    """
    points = clean_points(spark, base_dir).select(*POINT, "value").persist()
    indexed = S.index_series(points, KEYS, "ts").persist()
    indexed.count()
    points.unpersist()
    return indexed


def _kept(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    idx = indexed_series(spark, base_dir)
    stats = S.series_stats(idx, KEYS).persist()
    return idx, stats


def series_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return indexed_series(spark, base_dir).drop(S.PART)


def series_moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centred moving average of every series of at least 10 values."""
    idx, stats = _kept(spark, base_dir)
    return S.moving_average(idx, stats, KEYS)


def series_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of value on position per series of at least 10 values."""
    idx, stats = _kept(spark, base_dir)
    return S.linear_trend(idx, stats, KEYS)


def series_detrended(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each value of a kept series minus its linear trend."""
    idx, stats = _kept(spark, base_dir)
    return S.detrend(idx, S.linear_trend(idx, stats, KEYS), KEYS)


def series_driver_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely every series moves with the longest one, hour by hour."""
    return S.driver_correlation(clean_points(spark, base_dir).persist(), "series_id")


def series_autocorrelation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Autocorrelation at lags 1..20 per series of at least 10 values."""
    idx, stats = _kept(spark, base_dir)
    return S.autocorrelation(idx, stats, KEYS)


def series_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values more than 2.5 population deviations from their series' mean."""
    idx, stats = _kept(spark, base_dir)
    return S.zscore_anomalies(idx, stats, KEYS)


def series_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Descriptive statistics of every clean series."""
    return describe_values(clean_points(spark, base_dir).select("series_id", "value"), KEYS)


def series_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate percentiles of every clean series within 1e-4 n ranks."""
    return S.approx_quantiles(clean_points(spark, base_dir), KEYS, "value", QUANTILE_PROBS)


def series_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty-two equal-width bins of every clean series, empty bins included."""
    return histogram(clean_points(spark, base_dir), KEYS, "value", 22)


def late_arrivals(spark: SparkSession, base_dir: str, delay_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per series: rows, late rows, the largest delay in seconds, and corrections.

    Exact copies count once. A correction is a later version of an existing point, so
    corrections = rows - distinct points. Rows are first reduced per point, which
    spreads a hot series over the shuffle, then per series.
    """
    raw = read_table(spark, base_dir, "readings", ["series_id", "ts", "received_at", "value"])
    rows = raw.distinct()
    lag = seconds_between(F.col("ts"), F.col("received_at"))
    per_point = rows.groupBy(*POINT).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(lag > delay_seconds).alias("late"),
        F.max(lag).alias("max_lag"))
    return per_point.groupBy(*KEYS).agg(
        F.sum("rows").cast("long").alias("n_rows"), F.sum("late").cast("long").alias("n_late"),
        F.max("max_lag").cast("double").alias("max_lag_seconds"),
        (F.sum("rows") - F.count(F.lit(1))).cast("long").alias("n_corrections"))


def validate_readings(readings: DataFrame, meta: DataFrame) -> DataFrame:
    """Add ``reason``: why a reading is bad, or NULL for a good one.

    Bad: a value that is NULL, NaN or infinite; arrival before the measurement time;
    a series unknown to ``meta``. The series list is joined as a small table.
    """
    known = meta.select("series_id").distinct().withColumn("_known", F.lit(True))
    tagged = readings.join(known, "series_id", "left")
    reason = (F.when(~is_finite(F.col("value")), F.lit("bad_value"))
              .when(F.col("received_at") < F.col("ts"), F.lit("received_before_ts"))
              .when(F.col("_known").isNull(), F.lit("unknown_series")))
    return tagged.withColumn("reason", reason).drop("_known")


def current_points(good: DataFrame, in_order: bool = False) -> DataFrame:
    """The latest good version of every point and the number of good versions.

    Versions with equal arrival go to the larger value; exact copies are counted in
    n_versions but cannot change the choice.
    """
    return S.latest_version(good, POINT, "received_at", "value", versions="n_versions", in_order=in_order).select(
        *POINT, "value", "received_at", "n_versions")


def load_readings(spark: SparkSession, readings: DataFrame, meta: DataFrame, out_dir: str) -> DataFrame:
    """Validate, quarantine and write the current points; return the written table.

    Writes ``out_dir/current`` (one row per point, clustered by series and time through
    range partitioning, which also splits a very large series over several files) and
    ``out_dir/quarantine`` (bad rows with their reason).
    """
    tagged = validate_readings(readings, meta).persist()
    tagged.where(F.col("reason").isNotNull()).write.parquet(f"{out_dir}/quarantine")
    current = current_points(tagged.where(F.col("reason").isNull()), in_order=True)
    current.sortWithinPartitions(*POINT).write.parquet(f"{out_dir}/current")
    tagged.unpersist()
    return spark.read.parquet(f"{out_dir}/current")


def readings_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The validated load of the stored readings into a fresh folder of the work folder."""
    readings = read_table(spark, base_dir, "readings", ["series_id", "ts", "value", "received_at"])
    meta = read_table(spark, base_dir, "series_meta", ["series_id"])
    return load_readings(spark, readings, meta, run_dir(spark, "readings-load"))


def series_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole analysis of every kept series as one row per value.

    Columns: series_id, i, ts, value, moving_avg, trend, detrended, z, is_anomaly,
    plus the series' n, mean, slope, intercept and its autocorrelations as an array
    of (lag, acf) structs.
    """
    idx, stats = _kept(spark, base_dir)
    return S.analyse(idx, stats, KEYS)
