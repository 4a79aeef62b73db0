"""Check suites, the log, the gate and the table audits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from immostat.operators import quality as Q
from immostat.operators.market import commune_market
from immostat.plans import jobs
from immostat.schemas import SALES_SCHEMA, SUBMITTED_REQUEST_SCHEMA

from .rows import golden_sales

NOW = dt.datetime(2025, 3, 1, 12, 0, 0)


def _observed(results):
    return {r.check_name: (r.observed, r.status, r.details) for r in results.collect()}


def test_gating_suite_golden(spark):
    sales = golden_sales(spark)
    tables = {jobs.SALES_TABLE: sales, jobs.MARKET_TABLE: commune_market(sales, 2024)}
    got = _observed(Q.evaluate_checks(tables, jobs.gating_checks(2024), NOW, 1))
    assert got == {
        "dvf_full_raw_exists": (17.0, "PASS", '{"cmp": "gt"}'),
        "communes_market_2024_exists": (4.0, "PASS", '{"cmp": "gt"}'),
        "communes_market_2024_not_nulls": (0.0, "PASS", '{"cmp": "eq"}'),
        "prix_m2_range": (0.0, "PASS", '{"cmp": "eq"}'),
        "surface_moy_range": (1.0, "FAIL", '{"cmp": "eq"}'),
        "props_range": (0.0, "PASS", '{"cmp": "eq"}'),
    }


def test_inline_suite_golden(spark):
    sales = golden_sales(spark)
    tables = jobs.check_tables(sales, commune_market(sales, 2024), 2024)
    results = Q.evaluate_checks(tables, jobs.inline_checks(2024), NOW, 41)
    got = {r.check_name: (r.id, r.observed, r.status, r.details) for r in results.collect()}
    assert got == {
        "dvf_full_raw_exists": (41, 17.0, "PASS", None),
        "communes_market_2024_exists": (42, 4.0, "PASS", None),
        "prix_m2_range": (43, 2.0, "FAIL", None),
    }


def test_empty_tables_fail_only_the_presence_checks(spark):
    sales = spark.createDataFrame([], SALES_SCHEMA)
    tables = {jobs.SALES_TABLE: sales, jobs.MARKET_TABLE: commune_market(sales, 2024)}
    got = _observed(Q.evaluate_checks(tables, jobs.gating_checks(2024), NOW, 1))
    failing = sorted(name for name, (_, status, _) in got.items() if status == "FAIL")
    assert failing == ["communes_market_2024_exists", "dvf_full_raw_exists"]


def test_range_check_and_outlier_check_null_rules(spark):
    df = spark.createDataFrame([(1.0,), (5.0,), (None,)], "x double")
    check = Q.check_ranges("r", "t", ["x"], 1, 2)
    assert Q.evaluate_checks({"t": df}, [check], NOW, 1).first().observed == 2.0


def test_gate_lists_failures_in_suite_order(spark):
    logged = spark.createDataFrame(
        [(2, "b", "FAIL", 3.0, 0.0, None, NOW), (1, "a", "FAIL", 1.0, 0.0, None, NOW), (3, "c", "PASS", 0.0, 0.0, None, NOW)],
        "id long, check_name string, status string, observed double, threshold double, details string, ts timestamp",
    )
    with pytest.raises(Q.QualityGateFailed) as err:
        Q.quality_gate(logged)
    assert str(err.value).splitlines()[1:] == ["a: 1.0 vs 0.0", "b: 3.0 vs 0.0"]


def test_check_history_and_latest(spark):
    log = spark.createDataFrame(
        [(i, name, status, 1.0, 0.0, details, NOW + dt.timedelta(minutes=i)) for i, name, status, details in [
            (1, "prix_m2_range", "PASS", '{"cmp": "eq"}'), (2, "prix_m2_range", "FAIL", None),
            (3, "prix_m2_range", "FAIL", '{"cmp": "eq"}'), (4, None, "PASS", None), (5, "prix_m2_range", "PASS", None)]],
        "id long, check_name string, status string, observed double, threshold double, details string, ts timestamp",
    )
    got = {(r.check_name, r.suite): (r.runs, r.failures, r.last_status) for r in Q.check_history_summary(log).collect()}
    assert got == {("prix_m2_range", "gate"): (2, 1, "FAIL"), ("prix_m2_range", "inline"): (2, 1, "PASS"), (None, "inline"): (1, 0, "PASS")}
    assert [r.id for r in Q.latest_check_results(log, 3).collect()] == [5, 4, 3]
    assert [r.id for r in Q.failed_checks(log, since=NOW + dt.timedelta(minutes=3)).collect()] == [3]


def test_constraint_violations_count_every_rule(spark):
    requests = spark.createDataFrame(
        [(1, None, "01001", "APT", 50.0), (1, None, "01001", "APT", 50.0), (2, NOW, None, "HSE", 70.0), (3, NOW, "x", None, None)],
        "request_id long, created_at timestamp_ntz, insee_commune string, property_type_code string, surface_habitable double",
    )
    got = {r.rule: r.violations for r in Q.constraint_violations(
        requests, "estimation_requests", ["request_id"], ["created_at", "insee_commune", "property_type_code", "surface_habitable"]
    ).collect()}
    assert got == {"duplicate_key": 1, "not_null:created_at": 2, "not_null:insee_commune": 1,
                   "not_null:property_type_code": 1, "not_null:surface_habitable": 1}


def test_domain_violations(spark):
    base = {c: None for c in SUBMITTED_REQUEST_SCHEMA.fieldNames()}
    rows = [
        dict(base, request_id=1, property_type_code="APT", surface_habitable=50.0, energy_label_code="c", ges_label_code="NC", condition_score=6),
        dict(base, request_id=2, property_type_code=" APT", surface_habitable=50.0, energy_label_code="A", condition_score=0),
        dict(base, request_id=3, property_type_code="MAISON", surface_habitable=50.0, condition_score=3),
    ]
    df = spark.createDataFrame([tuple(r[c] for c in SUBMITTED_REQUEST_SCHEMA.fieldNames()) for r in rows], SUBMITTED_REQUEST_SCHEMA)
    got = {r.column_name: r.violations for r in Q.domain_violations(df).collect()}
    assert got == {"property_type_code": 2, "energy_label_code": 1, "ges_label_code": 1, "condition_score": 2,
                   "surface_bucket": 0, "rooms_bucket": 0, "built_period": 0, "energy_bucket": 0}
    assert df.select(F.lit(1)).count() == 3


def test_check_results_have_the_log_layout(spark):
    from immostat.schemas import CHECK_LOG_SCHEMA

    sales = golden_sales(spark)
    results = Q.evaluate_checks({jobs.SALES_TABLE: sales, jobs.MARKET_TABLE: commune_market(sales)}, jobs.gating_checks(), NOW, 1)
    assert [(f.name, f.dataType) for f in results.schema.fields] == [(f.name, f.dataType) for f in CHECK_LOG_SCHEMA.fields]
