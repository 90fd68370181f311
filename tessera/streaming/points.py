"""Streaming upsert of the latest version of every (series, time) point.

A reading may arrive late, be sent again, or be corrected by a later version of the same
point. The stream keeps no state of its own: every micro-batch is reduced to one row per
point (the version with the latest arrival, a tie going to the larger value, and the
number of versions) and written as the Parquet partition of its batch id. Writing a
partition replaces it, so a batch that is replayed after a restart overwrites its own
earlier output and is never counted twice; the checkpoint's offsets make the restart
resume where the last finished batch ended.

The current points are an aggregation over these partitions: ``max`` of (arrival, value)
and the sum of versions per point, which is the same whatever the batching. Statistics per
series are an aggregation over the current points, so a correction takes the earlier value
back out.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.numeric import is_finite
from tessera.functions.partitions import gather
from tessera.operators.series import latest_version

POINT = ["series_id", "ts"]
READING_SCHEMA = "series_id long, ts timestamp_ntz, value double, received_at timestamp_ntz"
CURRENT_COLUMNS = ["series_id", "ts", "value", "received_at", "n_versions"]
POINT_SCHEMA = "series_id long, ts timestamp_ntz, value double, received_at timestamp_ntz, n_versions long"


def reduce_points(rows: DataFrame) -> DataFrame:
    """One row per point: its latest version and how many versions the rows hold."""
    return latest_version(rows, POINT, "received_at", "value", versions="n_versions").select(*CURRENT_COLUMNS)


def merge_points(parts: DataFrame) -> DataFrame:
    """Fold partial point rows (from any number of batches) into the current points."""
    by_arrival = (gather(parts, POINT).groupBy(*POINT, "received_at")
                  .agg(F.max("value").alias("value"), F.sum("n_versions").alias("_rows")))
    return (by_arrival.groupBy(*POINT)
            .agg(F.max_by("value", "received_at").alias("value"), F.max("received_at").alias("received_at"),
                 F.sum("_rows").cast("long").alias("n_versions"))
            .select(*CURRENT_COLUMNS))


def current_points_of(readings: DataFrame, problem=None) -> DataFrame:
    """The current points of a finished table of readings, by the same rules as the stream."""
    problem = problem or reading_problem()
    good = problem(readings).where(F.col("reason").isNull()).drop("reason")
    return reduce_points(good)


def reading_problem(known_series: DataFrame | None = None, check_arrival: bool = True):
    """A function that adds ``reason`` to readings: why a row is bad, NULL when it is good.

    Bad: a value that is NULL, NaN or infinite; with ``check_arrival``, an arrival
    before the measurement time; with ``known_series``, a series not listed there
    (joined as a small table of series ids).
    """
    def tag(df: DataFrame) -> DataFrame:
        tagged = df
        reason = F.when(~is_finite(F.col("value")), F.lit("bad_value"))
        if check_arrival:
            reason = reason.when(F.col("received_at") < F.col("ts"), F.lit("received_before_ts"))
        if known_series is not None:
            known = known_series.select("series_id").distinct().withColumn("_known", F.lit(True))
            tagged = df.join(known, "series_id", "left")
            reason = reason.when(F.col("_known").isNull(), F.lit("unknown_series"))
        return tagged.withColumn("reason", reason).drop("_known")
    return tag


class PointLog:
    """The points of every batch below ``root``, and the bad rows that were kept out."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/log"
        self.quarantine = f"{self.root}/quarantine"

    def write_partition(self, df: DataFrame, path: str, batch_id: int) -> None:
        """Write ``df`` as the partition ``batch_id`` of the table at ``path``.

        Only that partition is replaced, and only the stream writes it: a batch replayed
        after a restart rewrites its own earlier output and nothing else.
        """
        (df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))

    def write_batch(self, rows: DataFrame, batch_id: int, problem=None) -> None:
        """Quarantine the bad rows of one micro-batch and log its reduced good rows."""
        if problem is not None:
            tagged = problem(rows).persist()
            self.write_partition(tagged.where(F.col("reason").isNotNull()), self.quarantine, batch_id)
            good = tagged.where(F.col("reason").isNull()).drop("reason")
        else:
            tagged, good = None, rows
        self.write_partition(reduce_points(good), self.log, batch_id)
        if tagged is not None:
            tagged.unpersist()

    def _read(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as exc:
            if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return self.spark.createDataFrame([], schema)

    def points(self) -> DataFrame:
        """The current points over all batches."""
        return merge_points(self._read(self.log, POINT_SCHEMA + ", batch_id long").select(*CURRENT_COLUMNS))


def start_point_stream(spark: SparkSession, source: DataFrame, log: PointLog, checkpoint: str,
                       problem=None, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the streaming upsert of ``source`` (a streaming DataFrame of readings).

    ``problem`` tags bad rows (see ``reading_problem``); without it every row is kept.
    With ``available_now`` the query processes what has arrived and then stops.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch, batch_id, problem)

    writer = source.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_arrivals(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet reading files landing in ``folder``."""
    reader = spark.readStream.schema(READING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def series_stats(points: DataFrame) -> DataFrame:
    """Count, mean, population std, range and time span of the current points per series.

    A corrected point contributes only its current value, so the statistics are an
    aggregate over the current points (one partial-then-final aggregation).
    """
    v = F.col("value")
    return points.groupBy("series_id").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.coalesce(F.stddev_pop(v), F.lit(0.0)).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts")).select("series_id", F.col("n").cast("long"), "mean", "std", "min", "max",
                                             "first_ts", "last_ts")
