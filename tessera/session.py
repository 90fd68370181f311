"""Spark session construction and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (the keys of rows already scored) lives in RocksDB on local disk of each
    # executor rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Target bytes per shuffle partition and per file split when sizing a large run.
PARTITION_BYTES = 256 << 20


def scale_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of Parquet on ``total_cores`` executor cores.

    Shuffle partitions are sized so that each holds about PARTITION_BYTES of input (at
    least two waves of tasks), and adaptive execution merges small ones and splits skewed
    ones at run time, so a key holding a third of the rows is spread over many tasks.
    """
    partitions = max(2 * total_cores, -(-int(input_bytes) // PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.rebalancePartitionsSmallPartitionFactor": "0.2",
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tessera", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and a UTC clock."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def arrow_batch_bytes(spark: SparkSession, size: int) -> Iterator[None]:
    """Jobs that run inside exchange rows with Python workers in Arrow batches of at most ``size`` bytes.

    A task holds several batches at once, in the executor and in its worker, so long rows need small ones.
    """
    before = spark.conf.get(BATCH_BYTES_CONF)
    spark.conf.set(BATCH_BYTES_CONF, size)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_CONF, before)


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints below it, so on a cluster it must be a
    shared file system path. It is never chosen here: set it on the session.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A local session runs on one machine, so a private folder is shared by all tasks.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-work-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError(f"set {CHECKPOINT_CONF} on the session to a shared folder")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the work folder."""
    path = work_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{path}/checkpoints")
    return path
