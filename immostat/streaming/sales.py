"""Streaming jobs over sale lines arriving as files.

The file source records which files each micro-batch read in the checkpoint,
so a batch sent again holds the same lines. Sale lines are added once per
batch number, and keyed results go through an idempotent upsert. A query stopped at any point and
started again on the same checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from immostat.functions.predicates import eligible_line, in_year, unit_price_outlier
from immostat.operators.market import finish_market, market_aggregates
from immostat.plans.jobs import typed_sales
from immostat.schemas import SALES_SCHEMA, STORED_SALES_SCHEMA
from immostat.sources.retention import expire_versions, tidy_shared
from immostat.sources.shared import append_shared
from immostat.sources.store import upsert


# Files older than this, relative to the newest one seen, would be ignored by
# the file source; a century means none ever is.
NEVER_TOO_OLD = "36500d"


def read_sales_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Sale lines arriving as files in ``folder``, with the fixed 40-column schema.

    Files must appear complete (written elsewhere, then renamed into the
    folder); each is read once, whatever its modification time, and none is
    ever removed. CSV files are read FAILFAST, so a value of the wrong type
    stops the query before its batch is written.
    """
    reader = spark.readStream.schema(SALES_SCHEMA).option("pathGlobFilter", file_glob)
    # a late file keeps its old modification time when copied; never skip it for its age
    reader = reader.option("maxFileAge", NEVER_TOO_OLD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False).option("escape", '"').option("mode", "FAILFAST")
    return reader.format(fmt).load(folder)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def start_sales_ingest(
    lines: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Append arriving lines to a year-partitioned sales table, each line exactly once.

    A late line lands in the partition of its own year. Batch loads may write
    to the same table before, between and after runs of the stream: they
    replace the years they hold, and lines that arrive later are added.
    Each micro-batch is one commit that also records its number, so a batch
    sent again after a stop is not added twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        append_shared(typed_sales(batch), table_dir, "annee", stream=checkpoint_dir, batch=batch_id)
        tidy_shared(batch.sparkSession, table_dir, STORED_SALES_SCHEMA, "annee", batch_id)

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait and available_now)


def start_commune_market(
    lines: DataFrame,
    market_dir: str,
    checkpoint_dir: str,
    year: int = 2024,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Keep the year's market table current as lines arrive.

    The running sums and counts per municipality live in the state store;
    each micro-batch upserts only the municipalities it changed. Replaying a
    batch upserts the same rows again, so the table stays right.
    """
    agg = (
        lines.where(eligible_line(year))
        .groupBy(F.col("code_commune").alias("insee_commune"))
        .agg(*market_aggregates())
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, market_dir, batch.select(*finish_market([F.col("insee_commune")])), ["insee_commune"])
        expire_versions(batch.sparkSession, market_dir)

    writer = agg.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait and available_now)


def start_raw_outlier_count(
    lines: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    year: int = 2024,
    lo: float = 330,
    hi: float = 15_000,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Count implausible price-per-m² lines of ``year`` per sale date as they arrive.

    Keys are the dates of one year, so the state holds at most 366 counts.
    """
    counts = (
        lines.where(in_year("date_mutation", year) & unit_price_outlier(lo, hi))
        .groupBy(F.col("date_mutation").alias("day"))
        .agg(F.count(F.lit(1)).alias("outliers"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, table_dir, batch, ["day"])
        expire_versions(batch.sparkSession, table_dir)

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait and available_now)
