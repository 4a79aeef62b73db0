"""Cleaning of the published indicator lines, and their yearly reports."""

from __future__ import annotations

import pytest

from immostat.operators import indicators as I
from immostat.schemas import STAGING_SCHEMA


def _staging(spark, rows):
    full = [(c, a, "10", "5", "5", "0,5", "0.5", "100000", p, "50,25") for c, a, p in rows]
    return spark.createDataFrame(full, STAGING_SCHEMA)


def test_keys_are_trimmed_and_blanks_dropped(spark):
    staging = _staging(
        spark,
        [(" 01001 ", "2024", "2500,5"), ("2A004", " 2023 ", ""), (" na ", "2024", "1"), ("", "2024", "1"),
         (None, "2024", "1"), ("33063", " ", "1"), ("33063", None, "1")],
    )
    got = sorted((r.insee_commune, r.annee, r.prix_m2_moyen) for r in I.normalize_indicators(staging).collect())
    assert got == [("01001", 2024, 2500.5), ("2A004", 2023, None)]
    reasons = [r.reason for r in I.dropped_indicator_lines(staging).collect()]
    assert sorted(reasons) == ["missing_commune"] * 3 + ["missing_year"] * 2
    assert I.dropped_indicator_lines(staging).count() + I.filter_valid_keys(staging).count() == staging.count()


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("annee, price", [("2024.0", "1"), ("2024", "1.234,5"), ("20l9", "1"), ("2024", "#VALEUR!"), ("2024", "n/a")])
def test_unparsable_kept_value_fails(spark, annee, price, ansi):
    staging = _staging(spark, [("33063", annee, price)])
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="cannot read"):
            I.normalize_indicators(staging).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_yearly_price_summary_rounds_half_away_and_orders(spark):
    yearly = spark.createDataFrame(
        [("a", 2023, 1000.5), ("b", 2023, None), ("a", 2024, 2.5), ("b", 2024, 3.5)],
        "insee_commune string, annee int, prix_m2_moyen double",
    )
    got = [tuple(r) for r in I.yearly_price_summary(yearly).collect()]
    assert got == [(2024, 2, 3.0, 4.0, 3.0), (2023, 2, 1001.0, 1001.0, 1001.0)]


def test_price_trend_skips_unpriced_years(spark):
    yearly = spark.createDataFrame(
        [("a", 2014, 100.0), ("a", 2015, None), ("a", 2016, 110.0), ("a", 2017, 110.0), ("a", 2018, 99.0)],
        "insee_commune string, annee int, prix_m2_moyen double",
    )
    got = [r.asDict() for r in I.price_trend(yearly).orderBy("annee").collect()]
    assert [r["annee"] for r in got] == [2014, 2016, 2017, 2018]
    assert got[0]["prev_annee"] is None and got[0]["direction"] is None and got[0]["change_since_first"] == 0
    assert got[1]["years_gap"] == 2 and got[1]["direction"] == "up"
    assert got[2]["direction"] == "flat" and got[3]["direction"] == "down"
    assert abs(got[3]["change_since_first"] - (-0.01)) < 1e-12
