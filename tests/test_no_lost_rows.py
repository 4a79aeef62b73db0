"""Stored tables keep all rows, and jobs that must fail do so after they have logged why."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from immostat.functions.casts import strict_cast
from immostat.operators.market import commune_market
from immostat.operators.quality import QualityGateFailed
from immostat.plans import job_runs, jobs, request_reports
from immostat.plans.warehouse import Warehouse
from immostat.sources.csv import read_sales_csv
from immostat.sources.tables import read_requests, read_sales
from immostat.streaming import requests as RS
from immostat.streaming import runs
from immostat.streaming import sales as SS

from .conftest import data_dir
from .rows import golden_sales


@pytest.fixture()
def folder_tables(spark, scratch):
    """The smallest sales and requests, each stored as a folder of three files."""
    read_sales(spark, data_dir("sf0.001")).repartition(3).write.parquet(f"{scratch}/mutations.parquet")
    read_requests(spark, data_dir("sf0.001")).repartition(3).write.parquet(f"{scratch}/estimation_requests.parquet")
    return scratch


@pytest.mark.parametrize("query", [runs.stream_process_requests, runs.stream_commune_market, runs.stream_sales_ingest])
def test_streams_read_tables_stored_as_folders(spark, folder_tables, query):
    got, expected = query(spark, folder_tables), query(spark, data_dir("sf0.001"))
    assert got.count() == expected.count() > 0


def test_purge_keeps_all_requests_when_none_has_a_time(spark, scratch):
    requests = read_requests(spark, data_dir("sf0.001"))
    ageless = requests.withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    ageless.write.parquet(f"{scratch}/estimation_requests.parquet")
    assert request_reports.purge_old_requests(spark, scratch).count() == requests.count()


def test_batch_loads_and_streams_share_the_sales_table(spark, scratch):
    """Lines of one year come from both sides; a reload replaces them all, and the stream goes on after it."""
    sales, wh = read_sales(spark, data_dir("sf0.001")), Warehouse(f"{scratch}/wh")
    late = F.col("date_mutation") >= "2022-07-01"

    def stream(name, lines):
        lines.coalesce(1).write.parquet(f"{scratch}/{name}")
        shutil.copytree(f"{scratch}/{name}", f"{scratch}/inbox/{name}")
        SS.start_sales_ingest(SS.read_sales_stream(spark, f"{scratch}/inbox/*"), wh.sales, f"{scratch}/c")

    def stored():
        return sorted(map(str, wh.read_sales(spark).drop("annee").collect()))

    everything = sorted(map(str, sales.collect()))
    jobs.ingest_sales(sales.where(~late), wh)
    stream("first", sales.where(late))
    assert stored() == everything
    jobs.ingest_sales(sales, wh)
    assert stored() == everything
    stream("second", sales.limit(5))
    assert len(stored()) == len(everything) + 5


@pytest.mark.parametrize("stream_first", [True, False])
def test_streams_and_batch_jobs_share_the_request_table(spark, scratch, stream_first):
    requests, now = read_requests(spark, data_dir("sf0.001")), dt.datetime(2025, 1, 1)
    requests.where("request_id % 3 = 0").write.parquet(f"{scratch}/inbox")
    warehouse = Warehouse(f"{scratch}/warehouse")
    sales = golden_sales(spark)

    def stream():
        RS.start_process_requests(RS.read_request_stream(spark, f"{scratch}/inbox"), warehouse.requests, f"{scratch}/c", now)

    def batch():
        jobs.process_requests(spark, requests, warehouse, sales, commune_market(sales, 2024), now)

    for step in (stream, batch) if stream_first else (batch, stream):
        step()
    ids = sorted(r.id for r in warehouse.read_requests(spark).select("id").collect())
    assert ids == sorted({r.request_id for r in requests.collect()})


def test_one_large_file_is_written_by_several_tasks(spark, scratch):
    sales, warehouse = read_sales(spark, data_dir("sf0.01")), Warehouse(f"{scratch}/warehouse")
    sales.coalesce(1).write.option("header", True).csv(f"{scratch}/csv", compression="gzip")
    lines = read_sales_csv(spark, f"{scratch}/csv")
    assert lines.rdd.getNumPartitions() == 1
    # small test data would be merged into one partition; keep the shares apart
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.ingest_sales(lines, warehouse)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = warehouse.read_sales(spark)
    assert stored.count() == sales.count()
    assert len(stored.inputFiles()) > 2 * stored.select("annee").distinct().count()


def test_many_small_inputs_leave_few_files(spark, scratch):
    sales, warehouse = read_sales(spark, data_dir("sf0.001")), Warehouse(scratch)
    jobs.ingest_sales(sales.repartition(40), warehouse)
    stored = warehouse.read_sales(spark)
    years, files = stored.select("annee").distinct().count(), len(stored.inputFiles())
    assert stored.count() == sales.count() and files <= 2 * years


@pytest.mark.parametrize("query", [job_runs.refresh_market, job_runs.quality_gate_market])
def test_a_failed_check_fails_the_run(spark, scratch, query):
    read_sales(spark, data_dir("sf0.001")).where("date_mutation < '2020-01-01'").write.parquet(f"{scratch}/mutations.parquet")
    with pytest.raises(QualityGateFailed):
        query(spark, scratch)


@pytest.mark.parametrize("text", ["1d", "12f", "NaN", "Infinity", "1e3", "1.234.5"])
def test_only_plain_numbers_parse(spark, text):
    with pytest.raises(Exception, match="cannot read"):
        spark.createDataFrame([(text,)], "x string").select(strict_cast(F.col("x"), "double", "x")).collect()


def test_refresh_marker_is_utc(spark, scratch):
    warehouse = Warehouse(scratch)
    for hour in (11, 12):
        jobs.mark_refresh(spark, warehouse, dt.datetime(2025, 3, 1, hour))
    from immostat.sources.store import read_versioned

    rows = read_versioned(spark, warehouse.refresh_marker).select(F.unix_timestamp("last_refreshed").alias("t")).collect()
    assert [r.t for r in rows] == [int(dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc).timestamp())]
