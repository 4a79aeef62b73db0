"""Runs of the streaming jobs over a source root, each into a fresh folder.

Each function takes (spark, source root), streams the source table's file
through the job until all available input is processed (``availableNow``),
and returns the table the job keeps, read back from storage. Checkpoints
live beside the tables, under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from immostat.plans import jobs
from immostat.plans.warehouse import Warehouse
from immostat.session import new_run_folder
from immostat.sources.shared import read_shared
from immostat.sources.store import read_versioned
from immostat.sources.tables import REQUESTS, SALES, files_of, read_requests, read_sales
from immostat.streaming import requests as RS
from immostat.streaming import sales as SS
from immostat.streaming.supervisor import Deliveries
from immostat.streaming.supervisor import run_streaming_jobs as run_all

YEAR = 2024


def _sales_stream(spark: SparkSession, root: str) -> DataFrame:
    return SS.read_sales_stream(spark, *files_of(spark, root, SALES))


def _request_stream(spark: SparkSession, root: str) -> DataFrame:
    return RS.read_request_stream(spark, *files_of(spark, root, REQUESTS))


def stream_sales_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The year-partitioned sales table after streaming every sale line."""
    run = new_run_folder(spark, "stream-sales-ingest")
    SS.start_sales_ingest(_sales_stream(spark, root), f"{run}/sales", f"{run}/checkpoints/sales")
    return Warehouse(run).read_sales(spark)


def stream_commune_market(spark: SparkSession, root: str) -> DataFrame:
    """The 2024 market table kept current by the stream of sale lines."""
    run = new_run_folder(spark, "stream-market")
    SS.start_commune_market(_sales_stream(spark, root), f"{run}/market_{YEAR}", f"{run}/checkpoints/market", YEAR)
    return read_versioned(spark, f"{run}/market_{YEAR}")


def stream_raw_outlier_count(spark: SparkSession, root: str) -> DataFrame:
    """Implausible 2024 price-per-m² lines per sale date, counted as lines stream in."""
    run = new_run_folder(spark, "stream-outliers")
    SS.start_raw_outlier_count(_sales_stream(spark, root), f"{run}/outliers", f"{run}/checkpoints/outliers", YEAR)
    return read_versioned(spark, f"{run}/outliers")


def stream_process_requests(spark: SparkSession, root: str) -> DataFrame:
    """The stored request table after streaming every request.

    Requests without a creation time get the newest submission time of the
    source table, so the result is reproducible.
    """
    run = new_run_folder(spark, "stream-requests")
    now = jobs.batch_time(read_requests(spark, root))
    RS.start_process_requests(_request_stream(spark, root), f"{run}/requests", f"{run}/checkpoints/requests", now)
    return Warehouse(run).read_requests(spark)


def stream_daily_request_volume(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests per day, counted as requests stream in."""
    run = new_run_folder(spark, "stream-volume")
    RS.start_daily_request_volume(_request_stream(spark, root), f"{run}/volume", f"{run}/checkpoints/volume")
    return read_versioned(spark, f"{run}/volume").select("day", "n_requests")


def stream_baseline_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Baseline estimates of streamed requests against the stored 2024 market."""
    run = new_run_folder(spark, "stream-baseline")
    wh = Warehouse(run)
    market = spark.read.parquet(jobs.build_commune_market(spark, read_sales(spark, root), wh, YEAR))
    RS.start_baseline_estimate(_request_stream(spark, root), market, f"{run}/estimates", f"{run}/checkpoints/estimates")
    return read_shared(spark, f"{run}/estimates", RS.ESTIMATE_SCHEMA)


def run_streaming_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Rows that each of the six streaming jobs has stored after all input, run together."""
    wh = Warehouse(new_run_folder(spark, "streaming-jobs"))
    return run_all(spark, deliveries_of(spark, root, wh), wh)


def deliveries_of(spark: SparkSession, root: str, warehouse: Warehouse) -> Deliveries:
    """The sales and requests of a source root as streams, valued against the 2024 market of its sales."""

    def market() -> DataFrame:
        return spark.read.parquet(jobs.build_commune_market(spark, read_sales(spark, root), warehouse, YEAR))

    now = jobs.batch_time(read_requests(spark, root))
    return Deliveries(lambda: _sales_stream(spark, root), lambda: _request_stream(spark, root), market, now, YEAR)
