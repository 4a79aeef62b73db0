"""Request features, zone sampling, the request generator and valuation."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from immostat.operators import requests as R
from immostat.operators import valuation as V
from immostat.operators.market import commune_market, segment_stats
from immostat.schemas import SUBMITTED_REQUEST_SCHEMA
from immostat.sources.tables import read_requests, read_sales

from .conftest import data_dir
from .rows import golden_sales

FIELDS = SUBMITTED_REQUEST_SCHEMA.fieldNames()


def _requests(spark, rows):
    base = {c: None for c in FIELDS}
    return spark.createDataFrame([tuple(dict(base, **r)[c] for c in FIELDS) for r in rows], SUBMITTED_REQUEST_SCHEMA)


# The one documented example request: a 52 m² two-room flat in 75111, built in 1998, label C, offered at 315,000.
EXAMPLE = dict(request_id=1, insee_commune="75111", property_type_code="APT", surface_habitable=52.0, rooms=2,
               year_built=1998, energy_label_code="C", listing_price_eur=315000.0)


def test_example_request_buckets_and_baseline(spark):
    requests = _requests(spark, [EXAMPLE, dict(EXAMPLE, request_id=2, insee_commune="99999")])
    enriched = R.enrich_requests(requests).where("request_id = 1").first()
    assert (enriched.zone_key, enriched.surface_bucket, enriched.rooms_bucket, enriched.built_period, enriched.energy_bucket) == (
        "75111", "50-70", "2", "1975-2000", "C-D")
    market = commune_market(golden_sales(spark), 2024)
    rows = V.baseline_estimate(requests, market).collect()
    assert [(r.id, r.prix_m2_moyen, r.estimated_price_baseline) for r in rows] == [(1, 11000.0, 572000.0)]
    pos = requests.select(V.position(F.col("listing_price_eur"), F.lit(572000.0)).alias("p")).first().p
    assert pos == "Sous"


def test_position_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(90.0,), (110.0,), (89.99,), (110.01,), (None,)], "lp double")
    got = [r.p for r in df.select(V.position(F.col("lp"), F.lit(100.0)).alias("p")).collect()]
    assert got == ["Dans", "Dans", "Sous", "Au-dessus", None]


def test_fallback_sources(spark):
    market = spark.createDataFrame([("a", 10, 3000.0), ("b", 2, 2000.0)], "insee_commune string, nb_mutations long, prix_m2_moyen double")
    yearly = spark.createDataFrame(
        [("b", 2022, 1500.0), ("b", 2023, 1600.0), ("b", 2024, None), ("c", 2025, 9.0), ("c", 2020, 1000.0)],
        "insee_commune string, annee int, prix_m2_moyen double",
    )
    requests = _requests(spark, [dict(request_id=i, insee_commune=c, surface_habitable=10.0) for i, c in enumerate("abcd")])
    got = {r.id: (r.price_source, r.prix_m2, r.estimated_price) for r in V.fallback_estimate(requests, market, yearly).collect()}
    assert got == {0: ("local", 3000.0, 30000.0), 1: ("published", 1600.0, 16000.0), 2: ("published", 1000.0, 10000.0), 3: ("none", None, None)}


def test_reconcile_statuses(spark):
    computed = spark.createDataFrame([("a", 5, 1050.0, 50.0), ("b", 5, 1200.0, 50.0), ("c", 1, 1.0, 1.0), ("e", 3, 100.0, 10.0)],
                                     "insee_commune string, nb_mutations long, prix_m2_moyen double, surface_moy_m2 double")
    published = spark.createDataFrame([("a", 4, 1000.0, 0.0), ("b", 4, 1000.0, 40.0), ("d", 1, 1.0, 1.0), ("e", 2, None, 10.0)],
                                      "insee_commune string, nb_mutations int, prix_m2_moyen double, surface_moy_m2 double")
    got = {r.insee_commune: (r.status, r.surface_gap) for r in V.reconcile(computed, published, ["insee_commune"]).collect()}
    assert got["a"] == ("match", None) and got["b"][0] == "differs" and math.isclose(got["b"][1], 0.25)
    assert got["c"][0] == "computed_only" and got["d"][0] == "published_only" and got["e"][0] == "differs"


def test_segment_estimate_keeps_unmatched(spark):
    sales = read_sales(spark, data_dir("sf0.01"))
    requests = R.distinct_requests(read_requests(spark, data_dir("sf0.01")))
    est = V.segment_estimate(requests, segment_stats(sales, 2024))
    assert est.count() == requests.count()
    assert est.where(F.col("segment_sales").isNull() != F.col("estimated_price").isNull()).count() == 0


def test_sample_request_zones_properties(spark):
    sales = read_sales(spark, data_dir("sf0.01"))
    market = commune_market(sales, 2024)
    requests = R.distinct_requests(read_requests(spark, data_dir("sf0.01")))
    drawn = R.sample_request_zones(requests, market, seed=3)
    rows = drawn.collect()
    codes = {r.insee_commune for r in market.collect()}
    assert len(rows) == requests.count() and all(r.insee_commune in codes and r.zone_key == r.insee_commune for r in rows)
    again = R.sample_request_zones(requests.repartition(3), market.repartition(5), seed=3).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    n, k = len(rows), len(codes)
    counts = Counter(r.insee_commune for r in rows)
    sd = math.sqrt(n * (1 / k) * (1 - 1 / k))
    assert all(abs(counts.get(c, 0) - n / k) <= 5 * sd for c in codes)


def test_anonymize_drops_coordinates(spark):
    requests = R.distinct_requests(read_requests(spark, data_dir("odd")))
    anon = R.anonymize_requests(requests)
    assert "lat" not in anon.columns and "lon" not in anon.columns
    assert anon.count() == requests.count()
    with_position = requests.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).count()
    assert anon.where(F.length("zone_key") == 5).count() >= with_position


def test_number_rows_is_dense_and_stable(spark):
    df = spark.createDataFrame([(f"c{i % 700}",) for i in range(2000)], "insee_commune string")
    numbered, k = R.number_rows(df, "insee_commune", buckets=16)
    rows = {r.insee_commune: r._number for r in numbered.collect()}
    assert spark.range(1).select(k).first()[0] == 700 and sorted(rows.values()) == list(range(700))
    again, _ = R.number_rows(df.repartition(7), "insee_commune", buckets=16)
    assert {r.insee_commune: r._number for r in again.collect()} == rows
