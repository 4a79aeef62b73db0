"""Nearby sales against a comparison of every request with every sale."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from immostat.operators import nearby
from immostat.operators.nearby import nearby_sales_estimate
from immostat.plans import valuation_reports
from immostat.sources.tables import read_requests, read_sales

from .conftest import data_dir
from .rows import sales_frame

REQUEST = "request_id long, property_type_code string, surface_habitable double, lat double, lon double"


def _km(lat, lon, other_lat, other_lon):
    a, b, c, d = map(math.radians, (lat, lon, other_lat, other_lon))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def _expected(requests, sales):
    """``sales`` are (code, lat, lon, price per m²)."""
    found = {}
    for key, code, area, lat, lon in requests:
        valid = lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180
        near = [s[3] for s in sales if valid and s[0] == code and _km(lat, lon, s[1], s[2]) <= 2]
        median = statistics.median(near) if near else None
        found[key] = (len(near), median and pytest.approx(median), median and pytest.approx(area * median))
    return found


def _got(df):
    return {r.id: (r.nearby_sales, r.median_prix_m2, r.estimated_price) for r in df.collect()}


@pytest.mark.parametrize("place", [(48.85, 2.35), (0.0, 179.995), (-21.1, -179.999), (89.99, 10.0), (-89.995, -170.0), (70.0, 0.0)])
def test_neighbours_across_all_borders(spark, monkeypatch, place):
    monkeypatch.setattr(nearby, "REQUESTS_PER_SHARE", 40)
    draw = random.Random(str(place))

    def near(lat, lon):
        lat = max(-90.0, min(90.0, lat + draw.uniform(-0.06, 0.06)))
        width = min(180.0, 0.06 / max(math.cos(math.radians(lat)), 1e-4))
        return lat, (lon + draw.uniform(-width, width) + 180) % 360 - 180

    lines = [(f"s{k}", "2024-03-01", "01001", draw.choice(["Maison", "Appartement"]), 1000 * draw.randrange(50, 400), 100, 3, *near(*place)) for k in range(250)]
    sales = [("HSE" if s[3] == "Maison" else "APT", s[7], s[8], s[4] / 100) for s in lines]
    requests = [(k, draw.choice(["HSE", "APT", "apt"]), 50.0, *near(*place)) for k in range(150)]
    got = _got(nearby_sales_estimate(spark.createDataFrame(requests, REQUEST), sales_frame(spark, lines)))
    assert got == _expected(requests, sales) and sum(n > 1 for n, *_ in got.values()) > 10


def test_missing_positions(spark):
    lines = [("s1", "2024-03-01", "01001", "Maison", 200000, 100, 3, 48.0, 2.0), ("s2", "2024-03-01", "01001", "Maison", 200000, 100, 3, None, 2.0)]
    lines += [("s3", "2024-03-01", "01001", "Maison", 200000, 100, 3, 48.0, math.nan), ("s4", "2023-03-01", "01001", "Maison", 200000, 100, 3, 48.0, 2.0)]
    requests = [(1, "HSE", 10.0, 48.0, 2.0), (2, "HSE", 10.0, None, 2.0), (3, "HSE", 10.0, 91.0, 2.0), (4, "HSE", 10.0, math.nan, 2.0), (5, "HSE", 10.0, 2.0, 48.0)]
    got = _got(nearby_sales_estimate(spark.createDataFrame(requests, REQUEST), sales_frame(spark, lines)))
    assert got == {1: (1, 2000.0, 20000.0)} | {k: (0, None, None) for k in (2, 3, 4, 5)}


def test_nearby_query_on_the_given_tables(spark):
    from immostat.operators.market import published_method_lines

    root = data_dir("odd")
    kept = published_method_lines(read_sales(spark, root), also=("latitude", "longitude")).where("year(date_mutation) = 2024").collect()
    code = lambda s: "HSE" if s.type_local == "Maison" else "STD" if s.nombre_pieces_principales is not None and s.nombre_pieces_principales <= 1 else "APT"
    sales = [(code(s), s.latitude, s.longitude, float(s.valeur_fonciere) / float(s.surface_reelle_bati)) for s in kept if s.latitude is not None and s.longitude is not None]
    rows = {r.request_id: (r.request_id, r.property_type_code, r.surface_habitable, r.lat, r.lon) for r in read_requests(spark, root).collect()}
    assert _got(valuation_reports.nearby_sales_estimate(spark, root)) == _expected(rows.values(), sales)
