"""Registered queries without reference SQL, checked against brute force on the test tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pyarrow.parquet as pq
import pytest

from immostat.plans import job_runs, quality_reports, request_reports, sales_reports, valuation_reports
from immostat.sources.tables import table_path
from immostat.streaming import runs as stream_runs

from .conftest import data_dir
from .test_functions import _bisection_geohash


def _rows(scale, table):
    return pq.read_table(table_path(data_dir(scale), table)).to_pylist()


def _distinct_requests(scale):
    seen = {}
    for r in _rows(scale, "estimation_requests"):
        seen.setdefault(r["request_id"], r)
    return seen


def _zone(r):
    if r["lat"] is None or r["lon"] is None:
        return r["insee_commune"]
    return _bisection_geohash(r["lat"], r["lon"], 5)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_geohash_zone_query(spark, scale):
    expected = {rid: _zone(r) for rid, r in _distinct_requests(scale).items()}
    got = {r.request_id: r.zone_key for r in request_reports.geohash_zone(spark, data_dir(scale)).collect()}
    assert got == expected


def test_anonymize_query_keeps_everything_but_coordinates(spark):
    expected = _distinct_requests("odd")
    rows = request_reports.anonymize_requests(spark, data_dir("odd")).collect()
    assert len(rows) == len(expected)
    for r in rows:
        source = expected[r.request_id]
        assert r.zone_key == _zone(source)
        assert all(r[c] == source[c] for c in r.asDict() if c != "zone_key")


def test_segment_stats_geohash_query_keys(spark):
    sales = [s for s in _rows("sf0.001", "mutations")]
    got = sales_reports.segment_stats_geohash(spark, data_dir("sf0.001")).collect()
    cells = {_bisection_geohash(s["latitude"], s["longitude"], 5) for s in sales if s["latitude"] is not None and s["longitude"] is not None}
    codes = {s["code_commune"] for s in sales}
    assert got and all(r.zone_key in cells or r.zone_key in codes for r in got)
    total = sum(r.nb_mutations for r in got)
    assert total == sum(r.nb_mutations for r in sales_reports.segment_stats(spark, data_dir("sf0.001")).collect())


def test_segment_estimate_geohash_query(spark):
    requests = _distinct_requests("sf0.01")
    got = valuation_reports.segment_estimate_geohash(spark, data_dir("sf0.01")).collect()
    assert len(got) == len(requests)
    assert all(r.zone_key == _zone(requests[r.id]) for r in got)
    assert any(r.segment_sales is not None for r in got)


def _duck(scale):
    con = duckdb.connect()
    for name in ("mutations", "estimation_requests", "check_log"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir(scale), name)}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quality_gate_market_query(spark, scale):
    got = {r.check_name: (r.id, r.observed, r.status, r.details) for r in job_runs.quality_gate_market(spark, data_dir(scale)).collect()}
    con = _duck(scale)
    market = sales_reports.commune_market(spark, data_dir(scale)).toPandas()
    rows = con.sql("SELECT count(*) FROM mutations").fetchall()[0][0]
    n = len(market)
    prix = int(((market.prix_m2_moyen < 330) | (market.prix_m2_moyen > 20000) | market.prix_m2_moyen.isna()).sum())
    surface = int(((market.surface_moy_m2 < 10) | (market.surface_moy_m2 > 500) | market.surface_moy_m2.isna()).sum())
    expected = {
        "dvf_full_raw_exists": (1, float(rows), "PASS" if rows > 0 else "FAIL", '{"cmp": "gt"}'),
        "communes_market_2024_exists": (2, float(n), "PASS" if n > 0 else "FAIL", '{"cmp": "gt"}'),
        "communes_market_2024_not_nulls": (3, float(market.insee_commune.isna().sum()), "PASS", '{"cmp": "eq"}'),
        "prix_m2_range": (4, float(prix), "PASS" if prix == 0 else "FAIL", '{"cmp": "eq"}'),
        "surface_moy_range": (5, float(surface), "PASS" if surface == 0 else "FAIL", '{"cmp": "eq"}'),
        "props_range": (6, 0.0, "PASS", '{"cmp": "eq"}'),
    }
    assert got == expected


def test_daily_inline_checks_query(spark):
    got = {r.check_name: (r.observed, r.details) for r in job_runs.daily_inline_checks(spark, data_dir("odd")).collect()}
    outliers = len(sales_reports.raw_price_outliers(spark, data_dir("odd")).collect())
    assert got["prix_m2_range"] == (float(outliers), None)
    assert got["dvf_full_raw_exists"] == (float(len(_rows("odd", "mutations"))), None)


def test_refresh_status_query(spark):
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    got = {r.table_name: r for r in quality_reports.refresh_status(spark, data_dir("odd")).collect()}
    sales, requests, log = _rows("odd", "mutations"), _rows("odd", "estimation_requests"), _rows("odd", "check_log")
    assert got["mutations"].row_count == len(sales)
    newest_sale = max(s["date_mutation"] for s in sales)
    assert got["mutations"].newest_ts == dt.datetime(newest_sale.year, newest_sale.month, newest_sale.day)
    assert got["estimation_requests"].newest_ts == max(r["created_at"] for r in requests if r["created_at"] is not None)
    assert got["check_log"].row_count == len(log)
    assert all(r.status == "ok" and r.last_refreshed >= before - dt.timedelta(seconds=1) for r in got.values())


def test_purge_query_keeps_last_thirty_days(spark):
    requests = _rows("odd", "estimation_requests")
    newest = max(r["created_at"] for r in requests if r["created_at"] is not None)
    cutoff = newest - dt.timedelta(days=30)
    expected = sorted(r["request_id"] for r in requests if r["created_at"] is None or r["created_at"] >= cutoff)
    got = sorted(r.request_id for r in request_reports.purge_old_requests(spark, data_dir("odd")).collect())
    assert got == expected


@pytest.mark.parametrize("query", [job_runs.process_requests, stream_runs.stream_process_requests])
def test_request_table_queries(spark, query):
    expected = _distinct_requests("odd")
    rows = query(spark, data_dir("odd")).collect()
    assert sorted(r.id for r in rows) == sorted(expected)
    for r in rows:
        source = expected[r.id]
        assert r.zone_key == source["insee_commune"]
        assert r.created_at is not None and (source["created_at"] is None or r.created_at == source["created_at"])
        assert all(r[c] == source[c] for c in source if c not in ("request_id", "created_at"))


def test_logged_details_use_the_stored_format(spark):
    stored = {r["details"] for r in _rows("sf0.01", "check_log")} - {None}
    logged = {r.details for r in job_runs.quality_gate_market(spark, data_dir("sf0.001")).collect()}
    assert logged <= stored and stored == {'{"cmp": "gt"}', '{"cmp": "eq"}'}
