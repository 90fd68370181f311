"""Scoring rows as they arrive with a stored classifier, each row once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.models import load_model
from tessera.operators.prepare import complete_cases


def start_scoring_stream(spark: SparkSession, source: DataFrame, model_path: str, key: str, table: str,
                         checkpoint: str, wanted: Column | None = None) -> StreamingQuery:
    """Predict the class of every row of the stream ``source`` and append it to the table at ``table``.

    The model is a naive Bayes model stored by ``save_model``. Rows need finite features and, if
    given, to be ``wanted``; a label plays no part. Rows that repeat a ``key`` are scored once,
    however far apart they arrive: the keys seen are the state of the stream. Progress is kept at
    ``checkpoint``, and files that a stopped run left unfinished are not part of the table, so it is
    the same after any stop and restart. Read it with ``spark.read.parquet``. The query ends when
    it has read all that has arrived. Output: key, predicted, prob.
    """
    model = load_model(spark, model_path)
    rows = complete_cases(source, list(model.features))
    if wanted is not None:
        rows = rows.where(wanted)
    best = model.most_probable()
    scored = rows.select(key, *model.features).dropDuplicates([key]).select(
        key, best.getField("label").alias("predicted"), best.getField("prob").alias("prob"))
    return (scored.writeStream.format("parquet").outputMode("append").option("path", table)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_rows(spark: SparkSession, folder: str, schema: StructType | str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files that land in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
