"""Column functions: buckets, property codes, predicates and geohash."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from immostat.functions import (
    built_period,
    energy_bucket,
    eligible_line,
    geohash,
    property_type_code,
    rooms_bucket,
    surface_bucket,
    unit_price_outlier,
)


def _values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_surface_bucket_edges_go_up(spark):
    got = _values(spark, [(29.9,), (30.0,), (50.0,), (70.0,), (100.0,), (150.0,), (None,)], "x double", surface_bucket("x"))
    assert got == ["0-30", "30-50", "50-70", "70-100", "100-150", "150+", "150+"]


def test_rooms_bucket(spark):
    got = _values(spark, [(0,), (1,), (2,), (3,), (4,), (5,), (None,)], "x int", rooms_bucket("x"))
    assert got == ["1", "1", "2", "3", "4", "5+", "5+"]


def test_built_period_1948_and_null(spark):
    rows = [(1947,), (1948,), (1974,), (1975,), (2000,), (2001,), (None,)]
    assert _values(spark, rows, "y int", built_period("y")) == [
        "<1948", "1949-1974", "1949-1974", "1975-2000", "1975-2000", "2001+", "2001+",
    ]
    assert _values(spark, rows, "y int", built_period("y", keep_null=True))[-1] is None


def test_energy_bucket_exact_codes(spark):
    rows = [("B",), ("C",), ("G",), ("a",), ("NC",), (None,)]
    assert _values(spark, rows, "e string", energy_bucket("e")) == ["A-B", "C-D", "E-G", "E-G", "E-G", "E-G"]
    assert _values(spark, rows, "e string", energy_bucket("e", keep_null=True))[-1] is None


def test_property_type_code(spark):
    rows = [("Maison", 3), ("Appartement", 1), ("Appartement", 0), ("Appartement", None), ("Appartement", 4),
            ("maison", 3), ("Appartement ", 2), ("Dépendance", 0), (None, None)]
    got = _values(spark, rows, "t string, r int", property_type_code("t", "r"))
    assert got == ["HSE", "STD", "STD", "APT", "APT", "OTH", "OTH", "OTH", None]


def test_eligibility_bounds(spark):
    # price, area: exact bounds are kept, zero and NULL areas are not
    rows = [
        ("Maison", 200000, 100, True), ("Appartement", 300000, 20, True), ("Maison", 33000, 100, True),
        ("Appartement", 15000, 10, True), ("Appartement", 14999, 10, False), ("Maison", 100000, 0, False),
        ("Maison", 100000, None, False), ("Dépendance", 20000, 100, False), ("Appartement", 400000, 20, False),
        ("Maison", None, 90, False), ("maison", 200000, 100, False),
    ]
    df = spark.createDataFrame(
        [(t, None if p is None else float(p), None if a is None else float(a), e) for t, p, a, e in rows],
        "type_local string, p double, a double, expected boolean",
    ).select(
        "type_local",
        F.col("p").cast("decimal(14,2)").alias("valeur_fonciere"),
        F.col("a").cast("decimal(10,2)").alias("surface_reelle_bati"),
        F.lit("2024-06-01").cast("date").alias("date_mutation"),
        "expected",
    )
    got = df.select(F.coalesce(eligible_line(2024), F.lit(False)).alias("ok"), "expected").collect()
    assert [r.ok for r in got] == [r.expected for r in got]


def test_outlier_ignores_null_ratio(spark):
    df = spark.createDataFrame(
        [(20000.0, 100.0), (400000.0, 20.0), (None, 20.0), (1000.0, 0.0), (5000.0, 10.0)], "p double, a double"
    ).select(F.col("p").cast("decimal(14,2)").alias("valeur_fonciere"), F.col("a").cast("decimal(10,2)").alias("surface_reelle_bati"))
    got = [r[0] for r in df.select(F.coalesce(unit_price_outlier(), F.lit(False))).collect()]
    assert got == [True, True, False, False, False]


def _bisection_geohash(lat: float, lon: float, precision: int) -> str:
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits = []
    while len(bits) < 5 * precision:
        if len(bits) % 2 == 0:
            mid = (lon_lo + lon_hi) / 2
            bits.append(1 if lon >= mid else 0)
            lon_lo, lon_hi = (mid, lon_hi) if lon >= mid else (lon_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bits.append(1 if lat >= mid else 0)
            lat_lo, lat_hi = (mid, lat_hi) if lat >= mid else (lat_lo, mid)
    return "".join(alphabet[int("".join(map(str, bits[i : i + 5])), 2)] for i in range(0, len(bits), 5))


def test_geohash_matches_bisection(spark):
    rng = random.Random(7)
    # edges of cells, poles, the antimeridian and positions outside the valid range
    points = [(48.8566, 2.3522), (45.0, 0.0), (-90.0, -180.0), (90.0, 180.0), (45.703125, 2.8125), (95.0, 200.0), (-100.0, -181.0)]
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(500)]
    points += [(round(rng.uniform(41, 51), 6), round(rng.uniform(-5, 9), 6)) for _ in range(500)]
    df = spark.createDataFrame(points, "lat double, lon double")
    for precision in (1, 5, 8):
        got = df.select("lat", "lon", geohash("lat", "lon", precision).alias("g")).collect()
        assert all(r.g == _bisection_geohash(r.lat, r.lon, precision) for r in got)
    assert df.limit(1).select(geohash(F.lit(48.8566), F.lit(2.3522))).first()[0] == "u09tv"


def test_geohash_null_position(spark):
    df = spark.createDataFrame([(None, 2.0), (48.0, None)], "lat double, lon double")
    assert [r[0] for r in df.select(geohash("lat", "lon")).collect()] == [None, None]


def test_utc_instants_ignore_the_session_zone(spark):
    import datetime as dt

    from immostat.functions.time import as_utc_instant

    df = spark.createDataFrame([(dt.date(2024, 3, 1), dt.datetime(2025, 1, 2, 3, 4, 5, 678901))], "d date, t timestamp_ntz")
    for zone in ("UTC", "Europe/Paris", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        row = df.select(
            F.unix_micros(as_utc_instant(F.col("d"), "date")).alias("d"),
            F.unix_micros(as_utc_instant(F.col("t"), "timestamp_ntz")).alias("t"),
        ).first()
        assert row.d == int(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
        assert row.t == int(dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + 678901
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sizing_targets_partition_bytes():
    from immostat.session import sized_for

    settings = sized_for(100 * 2**40)
    assert settings["spark.sql.shuffle.partitions"] == str(100 * 2**40 // (256 << 20))
    assert settings["spark.sql.files.maxPartitionBytes"] == str(256 << 20)
    assert sized_for(1)["spark.sql.shuffle.partitions"] == "200"
