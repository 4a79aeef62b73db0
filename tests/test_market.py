"""Market statistics on hand-built sale lines and on the shared tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from immostat.operators import market as M
from immostat.sources.tables import read_sales

from .conftest import data_dir
from .rows import golden_sales, sales_frame


def _by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_commune_market_golden(spark):
    got = _by_key(M.commune_market(golden_sales(spark), 2024), "insee_commune")
    expected = {
        "01001": (3, 1, 2, 1 / 3, 2 / 3, 650000 / 3, 20000 / 3, 170 / 3),
        "2A004": (2, 1, 1, 0.5, 0.5, 24000, 915, 55),
        "33063": (1, 1, 0, 1.0, 0.0, 10000000, 12500, 800),
        "75111": (2, 0, 2, 0.0, 1.0, 600000, 11000, 55),
    }
    assert set(got) == set(expected)
    cols = ["nb_mutations", "nb_maisons", "nb_apparts", "prop_maison", "prop_appart", "prix_moyen_eur", "prix_m2_moyen", "surface_moy_m2"]
    for code, values in expected.items():
        for col, value in zip(cols, values):
            assert math.isclose(got[code][col], value, rel_tol=1e-12), (code, col)
    # the wrong formula (total price over total area) would give 3823.53 for 01001
    assert abs(got["01001"]["prix_m2_moyen"] - 6666.67) < 0.01


def test_commune_market_properties(spark):
    df = M.commune_market(read_sales(spark, data_dir("odd")), 2024)
    bad = df.where(
        (F.col("nb_maisons") + F.col("nb_apparts") != F.col("nb_mutations"))
        | (F.abs(F.col("prop_maison") + F.col("prop_appart") - 1) > 1e-12)
        | ~F.col("prop_maison").between(0, 1)
    )
    assert bad.count() == 0


def _close_tables(a, b, key="insee_commune"):
    left, right = {r[key]: r for r in a.collect()}, {r[key]: r for r in b.collect()}
    assert set(left) == set(right)
    for k, row in left.items():
        for col, value in row.asDict().items():
            other = right[k][col]
            if isinstance(value, float):
                assert math.isclose(value, other, rel_tol=1e-12), (k, col)
            else:
                assert value == other, (k, col)


def test_by_year_equals_single_year(spark):
    sales = read_sales(spark, data_dir("sf0.001"))
    by_year = M.commune_market_by_year(sales).where(F.col("annee") == 2022).drop("annee")
    _close_tables(by_year, M.commune_market(sales, 2022))


def test_single_sale_mutations_golden(spark):
    got = sorted(r.id_mutation for r in M.single_sale_mutations(golden_sales(spark)).collect())
    assert got == sorted(["m1", "m2", "m3", "m4", "m5", "m6", "m7", "m8", "m9", "m10", "m13", "m14", "m15"])


def test_repeated_residential_line_drops_the_sale(spark):
    line = ("d1", "2024-02-02", "01001", "Maison", 200000, 100)
    sales = sales_frame(spark, [line, line, ("d2", "2024-02-02", "01001", "Maison", 200000, 100), ("d2", "2024-02-02", "01001", "Dépendance", 1, 1)])
    assert [r.id_mutation for r in M.single_sale_mutations(sales).collect()] == ["d2"]


def test_commune_market_yearly_golden(spark):
    got = {(r.insee_commune, r.annee): r.nb_mutations for r in M.commune_market_yearly(golden_sales(spark)).collect()}
    assert got == {("01001", 2024): 3, ("01001", 2025): 1, ("01001", 2023): 1, ("2A004", 2024): 2}


def test_deduplicate_keeps_case_and_space_differences(spark):
    a = ("x", "2024-01-01", "01001", "Maison", 1, 1)
    sales = sales_frame(spark, [a, a, ("x", "2024-01-01", "01001", "maison", 1, 1), ("x", "2024-01-01", "01001", "Maison ", 1, 1)])
    assert M.deduplicate_sales(sales).count() == 3


def test_map_property_type_keeps_every_line(spark):
    sales = read_sales(spark, data_dir("odd"))
    assert M.map_property_type(sales).count() == sales.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unit_price_quantiles_rank_error(spark, scale):
    sales = read_sales(spark, data_dir(scale))
    got = {r.insee_commune: r for r in M.unit_price_quantiles(sales, 2024).collect()}
    ratios = {}
    for r in M.eligible_sales(sales, 2024).select("code_commune", "prix_m2").collect():
        ratios.setdefault(r.code_commune, []).append(r.prix_m2)
    assert set(got) == set(ratios)
    for code, values in ratios.items():
        values.sort()
        n = len(values)
        row = got[code]
        assert row.lines == n
        assert row.p25 <= row.p50 <= row.p75
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert v in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_sales_exact_and_sketch(spark):
    sales = read_sales(spark, data_dir("sf0.01"))
    exact = {r.insee_commune: (r.lines, r.sales_estimate) for r in M.distinct_sales_per_commune(sales).collect()}
    truth = {
        r.code_commune: (r.lines, r.sales)
        for r in M.eligible_sales(sales).groupBy("code_commune")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("id_mutation").alias("sales"))
        .collect()
    }
    assert exact == truth
    sketch = {r.insee_commune: r.sales_estimate for r in M.distinct_sales_per_commune(sales, method="sketch").collect()}
    errors = [abs(sketch[c] - truth[c][1]) / truth[c][1] for c in truth]
    assert max(errors) <= 0.10 and sum(e <= 0.03 for e in errors) >= 0.95 * len(errors)


def test_segment_stats_geohash_same_total(spark):
    sales = read_sales(spark, data_dir("sf0.01"))
    by_commune = M.segment_stats(sales, 2024).agg(F.sum("nb_mutations")).first()[0]
    by_cell = M.segment_stats(sales, 2024, zone="geohash")
    assert by_cell.agg(F.sum("nb_mutations")).first()[0] == by_commune
    assert by_cell.where(F.length("zone_key") != 5).count() == 0


def test_sales_volume_counts_every_line(spark):
    sales = read_sales(spark, data_dir("odd"))
    assert M.sales_volume_by_year(sales).agg(F.sum("lines")).first()[0] == sales.count()


def test_rollup_of_segments_equals_commune_market(spark):
    sales = read_sales(spark, data_dir("odd"))
    _close_tables(M.rollup_to_communes(M.segment_partials(sales, 2024)), M.commune_market(sales, 2024))


def test_market_layouts(spark):
    from immostat.schemas import MARKET_COLUMNS, MARKET_YEARLY_COLUMNS

    sales = golden_sales(spark)
    assert M.commune_market(sales).columns == MARKET_COLUMNS
    assert M.commune_market_by_year(sales).columns == MARKET_YEARLY_COLUMNS
    assert M.commune_market_yearly(sales).columns == MARKET_YEARLY_COLUMNS


def test_segment_price_dispersion_ranks(spark):
    sales = read_sales(spark, data_dir("sf0.01"))
    got = {(r.zone_key, r.property_type_code, r.surface_bucket, r.rooms_bucket): r for r in M.segment_price_dispersion(sales).collect()}
    ratios = {}
    for r in M.segment_lines(sales).select(*M.SEGMENT_KEYS, M.unit_price().alias("prix_m2")).collect():
        ratios.setdefault(tuple(r[:4]), []).append(r.prix_m2)
    assert set(got) == set(ratios)
    for key, values in ratios.items():
        values.sort()
        row, n = got[key], len(values)
        assert row.lines == n and row.p25 <= row.p50 <= row.p75
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= max(1, 0.01 * n)
