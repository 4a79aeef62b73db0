"""Report values worked out by hand on small tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from immostat.operators import monitoring as M
from immostat.operators import requests as R
from immostat.operators import valuation as V
from immostat.operators.market import commune_market, outlier_rate_by_department, sales_volume_by_year, segment_stats
from immostat.operators.quality import check_failure_streaks
from immostat.schemas import SUBMITTED_REQUEST_SCHEMA

from .rows import golden_sales, sales_frame


def _requests(spark, rows):
    names = SUBMITTED_REQUEST_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], SUBMITTED_REQUEST_SCHEMA)


def test_request_distribution(spark):
    rows = [dict(request_id=i, property_type_code=code, rooms=2) for i, code in enumerate(["APT", "APT", "HOUSE", None])]
    got = M.request_distribution(_requests(spark, rows), ["property_type_code", "rooms_bucket"]).collect()
    assert {(r.feature, r.value, r.n, r.share) for r in got} == {
        ("property_type_code", "APT", 2, 0.5),
        ("property_type_code", "HOUSE", 1, 0.25),
        ("property_type_code", None, 1, 0.25),
        ("rooms_bucket", "2", 4, 1.0),
    }


def test_daily_request_volume(spark):
    times = [dt.datetime(2025, 1, 1, 0, 0), dt.datetime(2025, 1, 1, 23, 59), dt.datetime(2025, 1, 2), None]
    got = M.daily_request_volume(_requests(spark, [dict(request_id=i, created_at=t) for i, t in enumerate(times)])).collect()
    assert {(r.day, r.n_requests) for r in got} == {(dt.date(2025, 1, 1), 2), (dt.date(2025, 1, 2), 1), (None, 1)}


def test_table_volumes(spark):
    twice = spark.range(3).union(spark.range(3))
    got = M.table_volumes({"a": twice, "none": spark.range(0)}).collect()
    assert {(r.table_name, r.row_count) for r in got} == {("a", 6), ("none", 0)}


def test_indicator_coverage(spark):
    keys = "insee_commune string, annee int"
    computed = spark.createDataFrame([("a", 2023), ("b", 2023), ("a", 2024)], keys)
    published = spark.createDataFrame([("b", 2023), ("c", 2023), ("d", 2023)], keys)
    got = M.indicator_coverage(computed, published).collect()
    assert {tuple(r) for r in got} == {(2023, 2, 3, 1, 1, 2), (2024, 1, 0, 0, 1, 0)}


def test_segment_estimate(spark):
    # two flats of 60 m² and two rooms at 3,000 and 4,000 a square metre: 3,500 on average
    sales = sales_frame(spark, [("s1", "2024-02-01", "01001", "Appartement", 180000, 60, 2), ("s2", "2024-02-02", "01001", "Appartement", 240000, 60, 2)])
    asked = dict(insee_commune="01001", property_type_code="APT", surface_habitable=55.0, rooms=2)
    requests = _requests(spark, [dict(asked, request_id=1), dict(asked, request_id=2, rooms=5)])
    got = V.segment_estimate(requests, segment_stats(sales, 2024)).collect()
    assert {(r.id, r.segment_sales, r.segment_prix_m2, r.estimated_price) for r in got} == {(1, 2, 3500.0, 192500.0), (2, None, None, None)}


def test_zone_draw_from_an_empty_market_fails(spark):
    market = commune_market(golden_sales(spark).where(F.lit(False)), 2024)
    with pytest.raises(Exception, match="market table is empty"):
        R.sample_request_zones(_requests(spark, [dict(request_id=1)]), market).collect()


MARKET = "insee_commune string, nb_mutations long, prix_m2_moyen double"
SEGMENT = "zone_key string, property_type_code string, surface_bucket string, rooms_bucket string, nb_mutations long, prix_m2_moyen double"
HOME = dict(property_type_code="APT", surface_habitable=50.0, rooms=2)


def test_request_market_coherence(spark):
    market = spark.createDataFrame([("a", 9, 2000.0), ("b", 9, None)], MARKET)
    asked = [("a", 50.0, 110000.0), ("a", 50.0, 90000.0), ("a", 50.0, None), ("a", 0.0, 1000.0), ("b", 50.0, 100.0), ("c", 50.0, 100.0)]
    rows = [dict(request_id=k, insee_commune=c, surface_habitable=s, listing_price_eur=p) for k, (c, s, p) in enumerate(asked)]
    got = {tuple(r) for r in V.request_market_coherence(_requests(spark, rows), market).collect()}
    # at 2,000 a square metre, 50 m² are worth 100,000: asked 1.1 and 0.9 times that
    assert got == {("a", 4, 0, 2, 1.0), ("b", 1, 0, 1, None), ("c", 1, 1, 0, None)}


def test_valuation_report_takes_the_best_source(spark):
    segments = spark.createDataFrame([("a", "APT", "50-70", "2", 5, 3000.0), ("b", "APT", "50-70", "2", 4, 9000.0)], SEGMENT)
    market = spark.createDataFrame([("a", 50, 2500.0), ("b", 5, 2000.0), ("c", 4, 9000.0)], MARKET)
    yearly = spark.createDataFrame([("c", 2022, 1000.0), ("c", 2023, 1500.0), ("c", 2025, 9000.0)], "insee_commune string, annee int, prix_m2_moyen double")
    rows = [dict(HOME, request_id=k, insee_commune=c, listing_price_eur=p) for k, (c, p) in enumerate([("a", 164999.0), ("b", 111000.0), ("c", 67000.0), ("d", 1.0)])]
    got = {(r.id, r.price_source, r.prix_m2, r.estimated_price, r.position) for r in V.valuation_report(_requests(spark, rows), segments, market, yearly).collect()}
    assert got == {
        (0, "segment", 3000.0, 150000.0, "Dans"),
        (1, "local", 2000.0, 100000.0, "Au-dessus"),
        (2, "published", 1500.0, 75000.0, "Sous"),
        (3, "none", None, None, None),
    }


def test_position_summary_and_segment_coverage(spark):
    segments = spark.createDataFrame([("a", "APT", "50-70", "2", 5, 2000.0), ("b", "APT", "50-70", "2", 4, 2000.0)], SEGMENT)
    asked = [("a", 80000.0), ("a", 100000.0), ("a", 120000.0), ("a", 120000.0), ("a", None), ("b", 100000.0)]
    requests = _requests(spark, [dict(HOME, request_id=k, insee_commune=c, listing_price_eur=p) for k, (c, p) in enumerate(asked)])
    summary = {tuple(r) for r in V.position_summary(V.segment_estimate(requests, segments)).collect()}
    assert summary == {("a", "APT", 5, 4, 0.25, 0.25, 0.5), ("b", "APT", 1, 1, 0.0, 1.0, 0.0)}
    coverage = {tuple(r) for r in V.request_segment_coverage(requests, segments).collect()}
    assert coverage == {("a", 5, 5, 1.0), ("b", 1, 0, 0.0)}


def test_sales_volume_and_outlier_rate(spark):
    sales = sales_frame(
        spark,
        [
            ("s1", "2024-01-01", "01001", "Maison", 100000, 50),
            ("s1", "2024-01-01", "01001", "Dépendance", 100000, 5),  # 20,000 a square metre
            ("s2", "2024-06-01", "01001", "Maison", None, 50),
            ("s3", "2023-06-01", "01001", None, 1000, 50),  # 20 a square metre
        ],
    )
    assert {tuple(r) for r in sales_volume_by_year(sales).collect()} == {(2024, 3, 2, 2, 2), (2023, 1, 1, 0, 1)}
    assert {tuple(r) for r in outlier_rate_by_department(sales).collect()} == {("01", 2024, 2, 1, 0.5), ("01", 2023, 1, 1, 1.0)}


def test_failure_streaks(spark):
    log = [(1, "a", "FAIL", "{}"), (2, "a", "PASS", "{}"), (3, "a", "FAIL", "{}"), (4, "a", "FAIL", "{}"), (5, "a", "PASS", None), (6, "b", "FAIL", None)]
    got = check_failure_streaks(spark.createDataFrame(log, "id long, check_name string, status string, details string")).collect()
    assert {tuple(r) for r in got} == {("a", "gate", 2, 2, 4, "FAIL"), ("a", "inline", 0, 5, 5, "PASS"), ("b", "inline", 1, None, 6, "FAIL")}
