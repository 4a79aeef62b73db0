"""Comparable sales, exact medians, the backtest, the price model and the price forecast."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from immostat.operators.backtest import valuation_backtest
from immostat.operators.comparables import comparable_sales
from immostat.operators.medians import exact_medians
from immostat.operators.price_model import forecast_prices
from immostat.plans import indicator_reports, job_runs, sales_reports
from immostat.sources.tables import read_sales

from .conftest import data_dir
from .rows import sales_frame

REQUEST = "request_id long, insee_commune string, property_type_code string, surface_habitable double"


def test_comparable_sales_worked_by_hand(spark):
    sales = [
        ("a", "2024-01-05", "01001", "Maison", 200000, 100),
        ("b", "2024-02-05", "01001", "Maison", 210000, 104),  # 4 m² away, as c, but newer
        ("c", "2024-01-05", "01001", "Maison", 190000, 96),
        ("d", "2024-01-05", "01001", "Appartement", 190000, 100),  # another type
        ("e", "2023-12-31", "01001", "Maison", 190000, 100),  # another year
        ("f", "2024-01-05", "01002", "Maison", 190000, 100),  # another municipality
        ("g", "2024-01-05", "01001", "Maison", 190000, 100),
        ("g", "2024-01-05", "01001", "Appartement", 190000, 40),  # g has two homes
    ]
    asked = [(1, "01001", "HSE", 100.0), (2, "01001", "APT", 55.5), (3, "99999", "HSE", 100.0), (4, "01001", "HSE", None)]
    got = comparable_sales(spark.createDataFrame(asked, REQUEST), sales_frame(spark, sales), k=2).collect()
    assert sorted((r.id, r["rank"], r.id_mutation, r.surface_gap, r.prix_m2) for r in got) == [
        (1, 1, "a", 0.0, 2000.0),
        (1, 2, "b", 4.0, pytest.approx(210000 / 104)),
        (2, 1, "d", 44.5, 1900.0),
    ]


def test_one_very_large_municipality_against_brute_force(spark):
    draw = random.Random(3)
    areas = [draw.choice([50, 50, 50, 61.25, draw.randrange(20, 240)]) for _ in range(1500)]
    sales = [(f"s{k:05d}", f"2024-0{draw.randrange(1, 4)}-0{draw.randrange(1, 9)}", "75056", "Appartement", 4000 * a, a) for k, a in enumerate(areas)]
    asked = [(k, "75056", "APT", draw.choice([50.0, 49.9, 61.3, 15.0, 5000.0, draw.randrange(10, 260) / 1.0])) for k in range(400)]
    got = {}
    for r in comparable_sales(spark.createDataFrame(asked, REQUEST), sales_frame(spark, sales)).orderBy("id", "rank").collect():
        got.setdefault(r.id, []).append(r.id_mutation)
    newest = lambda day: -dt.date.fromisoformat(day).toordinal()
    for key, _, _, area in asked:
        order = sorted(sales, key=lambda s: (round(abs(float(s[5]) - area), 2), newest(s[1]), s[0]))
        assert got[key] == [s[0] for s in order[:5]]


def test_comparing_sorts_areas_not_sales(spark):
    """No join pairs requests with sales directly: each one is by shelf number, or by equal area."""
    requests = spark.createDataFrame([(1, "01001", "HSE", 100.0)], REQUEST)
    plan = comparable_sales(requests, read_sales(spark, data_dir("sf0.001")))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.split("\n") if "Join Inner" in line]
    assert len(joins) == 2 and all("shelf" in j or "surface_habitable" in j for j in joins)


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_exact_medians_match_sorting(spark, accuracy):
    draw, rows = random.Random(1), [("empty", None), (None, 3.0), (None, 4.0)]
    for size in (1, 2, 3, 10, 999, 3000):
        rows += [(f"g{size}", draw.choice([draw.random(), 0.5, round(draw.random(), 1)])) for _ in range(size)]
    got = {r.k: (r.n, r.median) for r in exact_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", accuracy=accuracy).collect()}
    groups = {k: [v for key, v in rows if key == k and v is not None] for k, _ in rows}
    assert got == {k: (len(v), pytest.approx(statistics.median(v)) if v else None) for k, v in groups.items()}


def test_backtest_worked_by_hand(spark):
    past = [(f"p{k}", "2023-03-01", "01001", "Maison", 200000, 100, 4) for k in range(5)]  # a segment at 2,000 €/m²
    sold = [("x", "2024-05-01", "01001", "Maison", 210000, 100, 4), ("y", "2024-05-01", "01001", "Maison", 160000, 100, 4)]
    sold += [("z", "2024-05-01", "01001", "Appartement", 100000, 40, 2), ("w", "2024-05-01", "02002", "Maison", 100000, 50, 2)]
    sold += [("v", "2024-05-01", "03003", "Maison", 100000, 50, 2)]
    yearly = spark.createDataFrame(
        [("02002", 2022, 1000.0), ("02002", 2024, 9.0), ("03003", 2024, 2000.0)], "insee_commune string, annee int, prix_m2_moyen double"
    )
    got = {(r.insee_commune, r.price_source): tuple(r)[2:] for r in valuation_backtest(sales_frame(spark, past + sold), yearly).collect()}
    x, y = 200 / 210 - 1, 200 / 160 - 1
    assert got == {
        ("01001", "segment"): (2, pytest.approx((x + y) / 2), pytest.approx((abs(x) + y) / 2), 0.5),
        ("01001", "local"): (1, pytest.approx(-0.2), pytest.approx(0.2), 0.0),
        ("02002", "published"): (1, pytest.approx(-0.5), pytest.approx(0.5), 0.0),
        ("03003", "none"): (1, None, None, None),
    }


def test_backtest_covers_every_single_sale(spark):
    from immostat.plans import valuation_reports

    got = valuation_reports.valuation_backtest(spark, data_dir("sf0.01")).agg(F.sum("n_sales")).first()[0]
    market = sales_reports.commune_market_yearly(spark, data_dir("sf0.01")).where("annee = 2024")
    assert got == market.agg(F.sum("nb_mutations")).first()[0]


def test_learned_prices_beat_the_municipality_mean_and_never_look_ahead(spark, scratch):
    root = data_dir("sf0.01")
    found = job_runs.learn_sale_prices(spark, root)
    market = sales_reports.commune_market(spark, root).limit(0).unionByName(_market_before(spark, root))
    sales = read_sales(spark, root).select("id_mutation", "surface_reelle_bati", "type_local").where("type_local in ('Maison', 'Appartement')")
    both = found.join(market, "insee_commune").join(sales, "id_mutation")
    error = lambda price: F.percentile(F.abs(price / F.col("valeur_fonciere").cast("double") - 1), 0.5)
    baseline = F.col("surface_reelle_bati").cast("double") * F.col("prix_m2_moyen")
    n, model, mean = both.agg(F.count(F.lit(1)), error(F.col("predicted_price")), error(baseline)).first()
    assert n >= 200 and model <= 0.9 * mean
    assert found.where(~(F.col("predicted_price") > 0) | (F.col("predicted_price") == float("inf"))).isEmpty()

    # other prices from 2024 on change no prediction
    changed = F.when(F.col("date_mutation") >= "2024-01-01", F.col("valeur_fonciere") * F.lit(1.3)).otherwise(F.col("valeur_fonciere"))
    read_sales(spark, root).withColumn("valeur_fonciere", changed.cast("decimal(14,2)")).write.parquet(f"{scratch}/mutations.parquet")
    spark.read.parquet(f"{root}/estimation_requests.parquet").write.parquet(f"{scratch}/estimation_requests.parquet")
    other = {r.id_mutation: r.predicted_price for r in job_runs.learn_sale_prices(spark, scratch).collect()}
    same = {r.id_mutation: r.predicted_price for r in found.collect() if r.id_mutation in other}
    assert len(same) > 200 and all(other[k] == pytest.approx(v, rel=1e-9) for k, v in same.items())


def _market_before(spark, root):
    from immostat.operators.market import commune_market

    return commune_market(read_sales(spark, root), 2023)


def test_forecast_beats_the_last_price_and_never_looks_ahead(spark):
    yearly = indicator_reports.published_yearly(spark, data_dir("sf0.1")).select("insee_commune", "annee", "prix_m2_moyen")
    found = forecast_prices(yearly)
    actual = yearly.where("annee = 2024 and prix_m2_moyen > 0")
    error = lambda c: F.avg(F.abs(F.col(c) / F.col("prix_m2_moyen") - 1))
    n, forecast, carried = found.join(actual, ["insee_commune", "annee"]).agg(F.count(F.lit(1)), error("forecast_prix_m2"), error("last_prix_m2")).first()
    assert n > 1000 and forecast < 0.8 * carried
    test_year = lambda df: {r.insee_commune: r.forecast_prix_m2 for r in df.where("annee = 2024").collect()}
    assert test_year(forecast_prices(yearly.where("annee < 2024"))) == pytest.approx(test_year(found), rel=1e-9)


def test_forecast_of_short_and_broken_histories(spark):
    rows = [("a", 2023, 1000.0), ("b", 2020, 2000.0), ("b", 2021, 0.0), ("c", 2024, 500.0), ("d", 2022, None)]
    got = {(r.insee_commune, r.annee): r for r in forecast_prices(spark.createDataFrame(rows, "insee_commune string, annee int, prix_m2_moyen double")).collect()}
    assert set(got) == {("a", 2024), ("a", 2025), ("b", 2024), ("b", 2025), ("c", 2025)}
    assert got["b", 2024].last_annee == 2020 and got["b", 2024].last_prix_m2 == 2000.0
    assert all(r.forecast_prix_m2 > 0 for r in got.values())
