"""Successive releases of the published indicators, and requests brought to the documented codes."""

from __future__ import annotations

import datetime as dt

import pytest

from immostat.operators.requests import distinct_requests, standardize_requests
from immostat.plans import jobs
from immostat.plans.warehouse import Warehouse
from immostat.schemas import RELEASES_SCHEMA
from immostat.sources.store import read_versioned
from immostat.sources.tables import read_indicator_releases, read_requests, read_sales

from .conftest import data_dir


def _line(number, day, commune, price, count="10"):
    """One line of a delivery made up for the test."""
    return (number, dt.date(2025, 1, day), commune, "2024", count, None, None, None, None, None, price, None)


def _import(spark, wh, lines):
    jobs.import_indicator_releases(spark, spark.createDataFrame(lines, RELEASES_SCHEMA), wh)
    history = read_versioned(spark, wh.indicator_history).collect()
    return sorted((r.insee_commune, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.prix_m2_moyen) for r in history)


LINES = [
    _line(1, 1, "01001", "1000,50"),
    _line(2, 2, "01001 ", "1000.5"),  # the same number written otherwise
    _line(4, 3, "01001", "2000"),
    _line(3, 3, "01001", "9999"),  # corrected by the line after it
    _line(5, 4, "01001", "1000,5"),  # back to the first value
    _line(6, 2, "01002", None),
    _line(7, 3, " na ", "junk"),
]
EXPECTED = [
    ("01001", 1, 1, 3, 1000.5),
    ("01001", 2, 3, 4, 2000.0),
    ("01001", 3, 4, None, 1000.5),
    ("01002", 1, 2, None, None),
]


def test_history_worked_by_hand_at_once_one_by_one_and_again(spark, scratch):
    together, singly = Warehouse(f"{scratch}/a"), Warehouse(f"{scratch}/b")
    assert _import(spark, together, LINES) == EXPECTED
    for day in (1, 2, 3, 4, 4, 2):
        got = _import(spark, singly, [line for line in LINES if line[1].day == day])
    assert got == EXPECTED
    tables = [sorted(map(str, read_versioned(spark, wh.market_yearly).collect())) for wh in (together, singly)]
    assert tables[0] == tables[1] and len(tables[0]) == 2


def test_a_value_that_does_not_parse_writes_nothing(spark, scratch):
    wh = Warehouse(scratch)
    with pytest.raises(Exception, match="cannot read"):
        _import(spark, wh, [*LINES, _line(9, 4, "01003", "#VALEUR!")])
    assert read_versioned(spark, wh.indicator_history) is None and read_versioned(spark, wh.market_yearly) is None


def test_releases_one_by_one_on_the_given_deliveries(spark, scratch):
    releases = read_indicator_releases(spark, data_dir("sf0.001"))
    wh, single = Warehouse(f"{scratch}/a"), Warehouse(f"{scratch}/b")
    jobs.import_indicator_releases(spark, releases, wh)
    for row in releases.select("released_on").distinct().orderBy("released_on").collect():
        jobs.import_indicator_releases(spark, releases.where(releases.released_on == row.released_on), single)
    for table in ("indicator_history", "market_yearly"):
        one, other = (sorted(map(str, read_versioned(spark, getattr(w, table)).collect())) for w in (wh, single))
        assert one == other


def test_standard_codes_are_stable(spark):
    sales = read_sales(spark, data_dir("odd"))
    once = standardize_requests(distinct_requests(read_requests(spark, data_dir("odd"))), sales)
    again = standardize_requests(once, sales)
    assert sorted(map(str, once.drop("commune_source").collect())) == sorted(map(str, again.drop("commune_source").collect()))
    assert {r.property_type_code for r in once.collect()} == {"APT", "HSE", "STD", "OTH"}
    assert {r.commune_source for r in once.collect()} >= {"submitted", "postal_code"}
