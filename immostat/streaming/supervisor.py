"""Several streaming jobs in one session, started and watched together.

Every job has its own folder in the warehouse, with its table and its
checkpoint, so jobs don't disturb each other and each resumes by itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from immostat.plans.warehouse import Warehouse
from immostat.schemas import STORED_REQUEST_SCHEMA, STORED_SALES_SCHEMA
from immostat.sources.shared import read_shared
from immostat.sources.store import read_versioned
from immostat.streaming import requests as RS
from immostat.streaming import sales as SS


class StreamingJobFailed(RuntimeError):
    """A streaming job ended with an error; the message names it."""


@dataclass(frozen=True)
class Deliveries:
    """The arriving sale lines and requests, and what the request jobs need to know beforehand."""

    sales: Callable[[], DataFrame]
    requests: Callable[[], DataFrame]
    market: Callable[[], DataFrame]
    now: dt.datetime
    year: int = 2024


def _start_ingest(given: Deliveries, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    return SS.start_sales_ingest(given.sales(), table, checkpoint, available_now, wait=False)


def _start_market(given: Deliveries, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    return SS.start_commune_market(given.sales(), table, checkpoint, given.year, available_now, wait=False)


def _start_outliers(given: Deliveries, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    return SS.start_raw_outlier_count(
        given.sales(), table, checkpoint, given.year, available_now=available_now, wait=False
    )


def _start_requests(given: Deliveries, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    return RS.start_process_requests(given.requests(), table, checkpoint, given.now, available_now, wait=False)


def _start_volume(given: Deliveries, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    return RS.start_daily_request_volume(given.requests(), table, checkpoint, available_now, wait=False)


def _start_estimates(given: Deliveries, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    return RS.start_baseline_estimate(given.requests(), given.market(), table, checkpoint, available_now, wait=False)


@dataclass(frozen=True)
class StreamingJob:
    """How to start a job, and how to read the table it keeps."""

    start: Callable[[Deliveries, str, str, bool], StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame | None]


JOBS = {
    "stream_sales_ingest": StreamingJob(_start_ingest, lambda s, t: read_shared(s, t, STORED_SALES_SCHEMA)),
    "stream_process_requests": StreamingJob(_start_requests, lambda s, t: read_shared(s, t, STORED_REQUEST_SCHEMA)),
    "stream_daily_request_volume": StreamingJob(_start_volume, read_versioned),
    "stream_commune_market": StreamingJob(_start_market, read_versioned),
    "stream_baseline_estimate": StreamingJob(_start_estimates, lambda s, t: read_shared(s, t, RS.ESTIMATE_SCHEMA)),
    "stream_raw_outlier_count": StreamingJob(_start_outliers, read_versioned),
}


def table_of(warehouse: Warehouse, job: str) -> str:
    return f"{warehouse.root.rstrip('/')}/streams/{job}/table"


def watch(spark: SparkSession, running: dict[str, StreamingQuery]) -> None:
    """Wait until every query has ended by itself. When one fails, stop the others and name it."""
    try:
        while active := [query for query in running.values() if query.isActive]:
            failed = [job for job, query in running.items() if not query.isActive and query.exception()]
            if failed:
                break
            active[0].awaitTermination(1)
    except Exception:  # awaitTermination raises what ended its query; the check below names the job
        pass
    finally:
        for query in running.values():
            if query.isActive:
                query.stop()
    for job, query in running.items():
        if query.exception():
            raise StreamingJobFailed(f"{job} failed: {query.exception()}") from query.exception()


def run_streaming_jobs(
    spark: SparkSession, given: Deliveries, warehouse: Warehouse, names: Iterable[str] | None = None, available_now: bool = True
) -> DataFrame:
    """Start the named jobs (all by default) together and wait for them; returns (job, row_count) of their tables.

    With ``available_now`` each job ends once it has read all input; else they
    run until one fails or the process is stopped. A run on the same warehouse
    resumes every job where it left off. An unknown name raises before any job starts.
    """
    names = list(dict.fromkeys(names)) if names is not None else list(JOBS)
    unknown = [name for name in names if name not in JOBS]
    if unknown:
        raise ValueError(f"unknown streaming job(s): {', '.join(unknown)}; known are {', '.join(JOBS)}")
    running: dict[str, StreamingQuery] = {}
    try:
        for name in names:
            table = table_of(warehouse, name)
            running[name] = JOBS[name].start(given, table, f"{table.removesuffix('table')}checkpoint", available_now)
    except BaseException:
        for query in running.values():
            query.stop()
        raise
    watch(spark, running)
    return stored_rows(spark, warehouse, names)


def stored_rows(spark: SparkSession, warehouse: Warehouse, names: Iterable[str]) -> DataFrame:
    """(job, row_count): the rows of each job's table, 0 when it has none yet."""
    counts = spark.createDataFrame([], "job string, row_count bigint")
    for name in names:
        table = JOBS[name].read(spark, table_of(warehouse, name))
        rows = spark.range(0) if table is None else table
        counts = counts.unionByName(rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("job"), "row_count"))
    return counts
