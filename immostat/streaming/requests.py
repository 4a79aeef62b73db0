"""Streaming jobs over valuation requests arriving as files.

Retried submissions are exact copies of an earlier request and may arrive in
a later micro-batch. The jobs look ids up in a table that holds each one once,
within the range of the arriving ids, and need no streaming state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from immostat.operators.requests import distinct_requests, stored_requests
from immostat.operators.valuation import baseline_estimate
from immostat.plans.jobs import append_new_ids
from immostat.schemas import STORED_REQUEST_SCHEMA, SUBMITTED_REQUEST_SCHEMA
from immostat.sources.retention import expire_versions, tidy_shared
from immostat.sources.shared import read_shared
from immostat.sources.store import upsert

# The table of streamed baseline estimates.
ESTIMATE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("prix_m2_moyen", T.DoubleType()),
        T.StructField("estimated_price_baseline", T.DoubleType()),
    ]
)

# Files older than this, relative to the newest one seen, would be ignored by
# the file source; a century means none ever is.
NEVER_TOO_OLD = "36500d"


def read_request_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Requests arriving as Parquet files in ``folder``, with the submitted schema.

    Files must appear complete (renamed into the folder); each is read once,
    whatever its modification time, and none is ever removed.
    """
    reader = spark.readStream.schema(SUBMITTED_REQUEST_SCHEMA).option("pathGlobFilter", file_glob)
    # a late file keeps its old modification time when copied; never skip it for its age
    reader = reader.option("maxFileAge", NEVER_TOO_OLD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _finish(writer, available_now: bool, wait: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if wait and available_now:
        query.awaitTermination()
    return query


def start_process_requests(
    requests: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    now: dt.datetime,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Bucket arriving requests and append each id once to the stored request table, which batch jobs may share."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_new_ids(stored_requests(distinct_requests(batch), now), batch, table_dir)
        tidy_shared(batch.sparkSession, table_dir, STORED_REQUEST_SCHEMA, None, batch_id)

    writer = requests.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _finish(writer, available_now, wait)


def start_daily_request_volume(
    requests: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Running count of distinct requests per calendar day of ``created_at``.

    Each micro-batch stores the ids that are new, with their days, and counts
    the days between its oldest and newest again from these ids. A late
    request counts on its own day, and a NULL time forms the day NULL.
    """
    ids_dir = f"{table_dir.rstrip('/')}_ids"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ids = distinct_requests(batch).select(F.col("request_id").alias("id"), F.to_date("created_at").alias("day"))
        append_new_ids(ids, batch, ids_dir)
        tidy_shared(spark, ids_dir, ids.schema, None, batch_id)
        first, last = batch.agg(F.min(F.to_date("created_at")), F.max(F.to_date("created_at"))).first()
        touched = F.col("day").isNull() | F.col("day").between(F.lit(first), F.lit(last))
        counts = read_shared(spark, ids_dir, ids.schema).where(touched).groupBy("day").agg(F.count(F.lit(1)).alias("n_requests"))
        upsert(spark, table_dir, counts, ["day"], null_safe=True)
        expire_versions(spark, table_dir)

    writer = requests.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _finish(writer, available_now, wait)


def start_baseline_estimate(
    requests: DataFrame,
    market: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Value arriving requests against a static market table; each id once.

    The market side is read once per batch and small enough for adaptive
    execution to broadcast.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        append_new_ids(baseline_estimate(distinct_requests(batch), market), batch, table_dir)
        tidy_shared(batch.sparkSession, table_dir, ESTIMATE_SCHEMA, None, batch_id)

    writer = requests.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _finish(writer, available_now, wait)
