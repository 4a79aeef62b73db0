"""Property tests: random inputs, including odd values, against plain-Python models."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from immostat.operators.market import commune_market, single_sale_mutations
from immostat.sources.store import read_versioned, upsert

from .rows import sales_frame

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))

types = st.sampled_from(["Maison", "Appartement", "maison", "Appartement ", "Dépendance", None])
prices = st.one_of(
    st.none(),
    st.sampled_from([14999, 15000, 10_000_000, 10_000_001, 330, 0]),
    st.integers(min_value=1, max_value=20_000_000),
)
areas = st.one_of(st.none(), st.sampled_from([0, 1, 10, 1000]), st.integers(min_value=-5, max_value=2000))
dates = st.sampled_from(["2023-12-31", "2024-01-01", "2024-07-14", "2024-12-31", "2025-01-01"])
communes = st.sampled_from(["01001", "2A004", "75111", "97411"])
lines = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d"]), dates, communes, types, prices, areas), min_size=0, max_size=30
)


def _eligible(kind, price, area, date):
    if kind not in ("Maison", "Appartement") or price is None or area is None or area == 0:
        return False
    if not (dt.date(2024, 1, 1) <= dt.date.fromisoformat(date) < dt.date(2025, 1, 1)):
        return False
    return 15000 <= price <= 10_000_000 and 330 <= Decimal(price) / Decimal(area) <= 15000


@SETTINGS
@given(lines)
def test_commune_market_matches_python(spark, rows):
    got = {r.insee_commune: r for r in commune_market(sales_frame(spark, rows), 2024).collect()}
    groups = {}
    for _, date, commune, kind, price, area in rows:
        if _eligible(kind, price, area, date):
            groups.setdefault(commune, []).append((kind, price, area))
    assert set(got) == set(groups)
    for commune, members in groups.items():
        r, n = got[commune], len(members)
        assert r.nb_mutations == n
        assert r.nb_maisons == sum(k == "Maison" for k, _, _ in members)
        assert math.isclose(r.prix_moyen_eur, sum(p for _, p, _ in members) / n, rel_tol=1e-12)
        assert math.isclose(r.prix_m2_moyen, sum(p / a for _, p, a in members) / n, rel_tol=1e-12)
        assert math.isclose(r.surface_moy_m2, sum(a for _, _, a in members) / n, rel_tol=1e-12)


@SETTINGS
@given(lines)
def test_single_sales_match_python(spark, rows):
    got = sorted(r.id_mutation for r in single_sale_mutations(sales_frame(spark, rows)).collect())
    counts = {}
    for sale, _, _, kind, _, _ in rows:
        if kind in ("Maison", "Appartement"):
            counts[sale] = counts.get(sale, 0) + 1
    assert got == sorted(s for s, n in counts.items() if n == 1)


batches = st.lists(
    st.dictionaries(st.sampled_from(["k1", "k2", "k3", "k4"]), st.one_of(st.none(), st.integers(-3, 3)), min_size=1),
    min_size=1,
    max_size=4,
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(batches)
def test_upserts_match_a_dict(spark, tmp_path_factory, sequence):
    target = str(tmp_path_factory.mktemp("upsert") / "t")
    model = {}
    for batch in sequence:
        upsert(spark, target, spark.createDataFrame(sorted(batch.items()), "k string, v int"), ["k"])
        model.update(batch)
    assert {r.k: r.v for r in read_versioned(spark, target).collect()} == model
