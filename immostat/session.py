"""Spark session settings and the shared storage folder used by jobs."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC clock, ANSI casts that raise on bad text,
# adaptive execution for partition coalescing and skewed joins.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # let adaptive execution coalesce the partitions of persisted frames too
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # streaming state (seen request ids, running sums) kept on local disk, not the heap
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    app_name: str = "immostat",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's settings.

    On a cluster, leave ``master`` unset so that spark-submit decides it, and
    size ``shuffle_partitions`` to the data (about 128 MB per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Falls back to the checkpoint folder set on the context and, in a local
    session only, to the SQL warehouse. Every executor must be able to read and write it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder, unique to one run of a job."""
    return f"{shared_folder(spark)}/immostat/{label}-{uuid.uuid4().hex[:12]}"


def sized_for(input_bytes: int, partition_bytes: int = 256 << 20, min_partitions: int = 200) -> dict[str, str]:
    """Settings for jobs reading about ``input_bytes`` of Parquet.

    Scan splits and the first shuffle both target ``partition_bytes`` per
    task, so a wide shuffle (de-duplication, the per-sale aggregate) fits in
    executor memory; adaptive execution then coalesces the small shuffles of
    aggregates. Pass the result as ``extra`` to :func:`build_session`.
    """
    partitions = max(min_partitions, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
    }
