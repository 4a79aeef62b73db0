"""Removal of old versions and old requests: what stays is whole, at every moment."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from immostat.plans import job_runs, jobs
from immostat.plans.warehouse import Warehouse
from immostat.sources.tables import read_requests
from immostat.streaming import requests as RS

from .conftest import data_dir

AS_OF = dt.datetime(2025, 3, 2)
IDS = "request_id long, created_at timestamp_ntz"


def _requests(spark, rows):
    """Requests made up for the test, all other columns NULL."""
    given = spark.createDataFrame(rows, IDS)
    schema = read_requests(spark, data_dir("sf0.001")).schema
    return given.select(*[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def _ids(spark, wh):
    return sorted(r.id for r in wh.read_requests(spark).select("id").collect())


@pytest.fixture()
def stored(spark, scratch):
    """Two loads: one with requests before, on and after the cut-off, one with new requests only."""
    wh = Warehouse(f"{scratch}/wh")
    cut = AS_OF - dt.timedelta(days=30)
    first = [(1, cut - dt.timedelta(seconds=1)), (2, cut), (3, None), (4, AS_OF)]
    jobs.store_requests(_requests(spark, first), wh, AS_OF)
    jobs.store_requests(_requests(spark, [(10, AS_OF)]), wh, AS_OF)
    return wh


def test_old_requests_leave_the_table_for_every_later_reader_and_writer(spark, scratch, stored):
    assert jobs.retain_recent_requests(spark, stored, AS_OF) == 1  # the part without old requests is not written again
    assert _ids(spark, stored) == [2, 3, 4, 10]
    assert jobs.retain_recent_requests(spark, stored, AS_OF) == 0
    jobs.store_requests(_requests(spark, [(4, AS_OF), (5, AS_OF)]), stored, AS_OF)
    _requests(spark, [(5, AS_OF), (6, AS_OF)]).write.parquet(f"{scratch}/inbox")
    RS.start_process_requests(RS.read_request_stream(spark, f"{scratch}/inbox"), stored.requests, f"{scratch}/c", AS_OF)
    assert _ids(spark, stored) == [2, 3, 4, 5, 6, 10]


@pytest.mark.parametrize("stopped_step", ["write_part", "swap_parts"])
def test_a_stopped_purge_leaves_the_full_table(spark, stored, monkeypatch, stopped_step):
    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(jobs, stopped_step, stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.retain_recent_requests(spark, stored, AS_OF)
    assert _ids(spark, stored) == [1, 2, 3, 4, 10]


def test_each_remaining_market_version_holds_its_years(spark):
    got = job_runs.expire_table_versions(spark, data_dir("sf0.001")).collect()
    markets = {y: {r.insee_commune: r for r in _market(spark, y)} for y in (2022, 2023, 2024)}
    second = markets[2022] | markets[2023]
    expected = {(2, k): r for k, r in second.items()} | {(3, k): r for k, r in (second | markets[2024]).items()}
    assert {(r.version, r.insee_commune): r.nb_mutations for r in got} == {k: r.nb_mutations for k, r in expected.items()}


def _market(spark, year):
    from immostat.operators.market import commune_market
    from immostat.sources.tables import read_sales

    return commune_market(read_sales(spark, data_dir("sf0.001")), year).collect()
