"""The production day and the streaming jobs as a whole: failures, stops and reruns."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from immostat.plans import jobs, valuation_reports
from immostat.plans.warehouse import Warehouse
from immostat.sources.store import read_versioned
from immostat.sources.tables import read_indicator_staging, read_requests, read_sales
from immostat.streaming import runs, supervisor

from .compare import compare
from .conftest import data_dir

FIRST, SECOND = dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2)
STAGES = ["refresh_market", "import_indicators", "store_requests", "inline_checks", "value_requests"]


@pytest.fixture(scope="module")
def good_day(spark, tmp_path_factory):
    """A warehouse after one good day."""
    wh = Warehouse(f"{tmp_path_factory.mktemp('run')}/wh")
    _run(spark, wh, FIRST)
    return wh


def _run(spark, wh, now):
    root = data_dir("sf0.01")
    return jobs.daily_production(
        spark, read_sales(spark, root), read_indicator_staging(spark, root), read_requests(spark, root), wh, 2024, now
    )


def _marker(spark, wh):
    row = read_versioned(spark, wh.refresh_marker).select(F.unix_timestamp("last_refreshed").alias("t"), "status").first()
    return dt.datetime.fromtimestamp(row.t, dt.UTC).replace(tzinfo=None), row.status


def _valuations(spark, wh):
    return read_versioned(spark, wh.valuations(2024)).toPandas()


def test_a_good_day_stores_the_valuation_report(spark, good_day):
    expected = valuation_reports.valuation_report(spark, data_dir("sf0.01")).toPandas()
    assert compare(_valuations(spark, good_day), expected) == "OK"
    assert _marker(spark, good_day) == (FIRST, "ok")


@pytest.mark.parametrize("stage", STAGES)
def test_a_failed_stage_keeps_the_last_valuations_and_a_rerun_mends_the_day(spark, good_day, monkeypatch, stage):
    before, called = _valuations(spark, good_day), []

    def fail(*args, **kwargs):
        raise OSError("disk full")

    with monkeypatch.context() as patch:
        for later in STAGES[STAGES.index(stage) + 1 :]:
            patch.setattr(jobs, later, lambda *a, later=later, **k: called.append(later))
        patch.setattr(jobs, stage, fail)
        with pytest.raises(OSError, match="disk full"):
            _run(spark, good_day, SECOND)
    assert not called
    assert _marker(spark, good_day) == (FIRST, "error")
    assert compare(_valuations(spark, good_day), before) == "OK"
    _run(spark, good_day, FIRST)
    assert _marker(spark, good_day) == (FIRST, "ok")
    assert compare(_valuations(spark, good_day), before) == "OK"


def test_streaming_jobs_resume_together(spark, scratch):
    root, wh = f"{scratch}/in", Warehouse(f"{scratch}/wh")
    for table in ("mutations", "estimation_requests"):
        os.makedirs(f"{root}/{table}.parquet")
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").repartition(2).write.parquet(f"{scratch}/{table}")
        files = sorted(f for f in os.listdir(f"{scratch}/{table}") if f.endswith(".parquet"))
        shutil.copy(f"{scratch}/{table}/{files[0]}", f"{root}/{table}.parquet/{files[0]}")
    given = runs.deliveries_of(spark, data_dir("sf0.001"), wh)
    given = supervisor.Deliveries(
        lambda: runs.SS.read_sales_stream(spark, f"{root}/mutations.parquet"),
        lambda: runs.RS.read_request_stream(spark, f"{root}/estimation_requests.parquet"),
        given.market,
        given.now,
    )
    half = {r.job: r.row_count for r in supervisor.run_streaming_jobs(spark, given, wh).collect()}
    assert {r.job: r.row_count for r in supervisor.run_streaming_jobs(spark, given, wh).collect()} == half
    for table in ("mutations", "estimation_requests"):
        shutil.copytree(f"{scratch}/{table}", f"{root}/{table}.parquet", dirs_exist_ok=True)
    both = {r.job: r.row_count for r in supervisor.run_streaming_jobs(spark, given, wh).collect()}
    alone = {name: getattr(runs, name)(spark, data_dir("sf0.001")).count() for name in supervisor.JOBS}
    assert both == alone and half["stream_sales_ingest"] < both["stream_sales_ingest"]


def test_a_failing_job_is_named_and_an_unknown_one_starts_nothing(spark, scratch):
    wh = Warehouse(f"{scratch}/wh")
    given = runs.deliveries_of(spark, data_dir("sf0.001"), wh)
    broken = supervisor.Deliveries(
        lambda: given.sales().withColumn("valeur_fonciere", F.raise_error(F.lit("no such price")).cast("decimal(14,2)")),
        given.requests,
        given.market,
        given.now,
    )
    names = ["stream_process_requests", "stream_sales_ingest"]
    with pytest.raises(supervisor.StreamingJobFailed, match="stream_sales_ingest failed"):
        supervisor.run_streaming_jobs(spark, broken, wh, names)
    assert not spark.streams.active
    with pytest.raises(ValueError, match="unknown streaming job"):
        supervisor.run_streaming_jobs(spark, given, Warehouse(f"{scratch}/other"), ["stream_process_requests", "nope"])
    assert not os.path.exists(f"{scratch}/other")
