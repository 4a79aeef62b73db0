"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from immostat.plans import indicator_reports as IR
from immostat.plans import job_runs as J
from immostat.plans import quality_reports as QR
from immostat.plans import request_reports as RR
from immostat.plans import sales_reports as SR
from immostat.plans import valuation_reports as VR
from immostat.sources.tables import SOURCE_TABLES
from immostat.streaming import runs as ST

from immostat.sources.store import KeyViolation

from .compare import compare
from .conftest import data_dir

CASES = {
    "commune_market": (SR.commune_market, SR.COMMUNE_MARKET_SQL),
    "eligible_sales": (SR.eligible_sales, SR.ELIGIBLE_SALES_SQL),
    "commune_market_by_year": (SR.commune_market_by_year, SR.COMMUNE_MARKET_BY_YEAR_SQL),
    "raw_price_outliers": (SR.raw_price_outliers, SR.RAW_PRICE_OUTLIERS_SQL),
    "map_property_type": (SR.map_property_type, SR.MAP_PROPERTY_TYPE_SQL),
    "single_sale_mutations": (SR.single_sale_mutations, SR.SINGLE_SALE_MUTATIONS_SQL),
    "deduplicate_sales": (SR.deduplicate_sales, SR.DEDUPLICATE_SALES_SQL),
    "commune_market_yearly": (SR.commune_market_yearly, SR.COMMUNE_MARKET_YEARLY_SQL),
    "computed_price_trend": (SR.computed_price_trend, SR.COMPUTED_PRICE_TREND_SQL),
    "sales_volume_by_year": (SR.sales_volume_by_year, SR.SALES_VOLUME_BY_YEAR_SQL),
    "segment_stats": (SR.segment_stats, SR.SEGMENT_STATS_SQL),
    "segment_stats_geohash": (SR.segment_stats_geohash, SR.SEGMENT_STATS_GEOHASH_SQL),
    "approx_distinct_sales": (SR.approx_distinct_sales, SR.APPROX_DISTINCT_SALES_SQL),
    "dropped_indicator_lines": (IR.dropped_indicator_lines, IR.DROPPED_INDICATOR_LINES_SQL),
    "yearly_price_summary": (IR.yearly_price_summary, IR.YEARLY_PRICE_SUMMARY_SQL),
    "price_trend": (IR.price_trend, IR.PRICE_TREND_SQL),
    "reconcile_market": (IR.reconcile_market, IR.RECONCILE_MARKET_SQL),
    "reconcile_yearly": (IR.reconcile_yearly, IR.RECONCILE_YEARLY_SQL),
    "enrich_requests": (RR.enrich_requests, RR.ENRICH_REQUESTS_SQL),
    "geohash_zone": (RR.geohash_zone, RR.GEOHASH_ZONE_SQL),
    "anonymize_requests": (RR.anonymize_requests, RR.ANONYMIZE_REQUESTS_SQL),
    "daily_request_volume": (RR.daily_request_volume, RR.DAILY_REQUEST_VOLUME_SQL),
    "request_distribution": (RR.request_distribution, RR.REQUEST_DISTRIBUTION_SQL),
    "domain_violations": (RR.domain_violations, RR.DOMAIN_VIOLATIONS_SQL),
    "constraint_violations": (RR.constraint_violations, RR.CONSTRAINT_VIOLATIONS_SQL),
    "baseline_estimate": (VR.baseline_estimate, VR.BASELINE_ESTIMATE_SQL),
    "segment_estimate": (VR.segment_estimate, VR.SEGMENT_ESTIMATE_SQL),
    "segment_estimate_geohash": (VR.segment_estimate_geohash, VR.SEGMENT_ESTIMATE_GEOHASH_SQL),
    "market_position": (VR.market_position, VR.MARKET_POSITION_SQL),
    "fallback_estimate": (VR.fallback_estimate, VR.FALLBACK_ESTIMATE_SQL),
    "valuation_report": (VR.valuation_report, VR.VALUATION_REPORT_SQL),
    "request_market_coherence": (VR.request_market_coherence, VR.REQUEST_MARKET_COHERENCE_SQL),
    "failed_checks": (QR.failed_checks, QR.FAILED_CHECKS_SQL),
    "latest_check_results": (QR.latest_check_results, QR.LATEST_CHECK_RESULTS_SQL),
    "check_history_summary": (QR.check_history_summary, QR.CHECK_HISTORY_SUMMARY_SQL),
    "table_volumes": (QR.table_volumes, QR.TABLE_VOLUMES_SQL),
    "indicator_coverage": (IR.indicator_coverage, IR.INDICATOR_COVERAGE_SQL),
    "request_segment_coverage": (VR.request_segment_coverage, VR.REQUEST_SEGMENT_COVERAGE_SQL),
    "check_failure_streaks": (QR.check_failure_streaks, QR.CHECK_FAILURE_STREAKS_SQL),
    "standardize_requests": (RR.standardize_requests, RR.STANDARDIZE_REQUESTS_SQL),
    "import_indicator_releases": (J.import_indicator_releases, IR.INDICATOR_HISTORY_SQL),
    "comparable_sales": (VR.comparable_sales, VR.COMPARABLE_SALES_SQL),
    "valuation_backtest": (VR.valuation_backtest, VR.VALUATION_BACKTEST_SQL),
    "request_flow_by_hour": (RR.request_flow_by_hour, RR.REQUEST_FLOW_BY_HOUR_SQL),
    "market_position_summary": (VR.market_position_summary, VR.MARKET_POSITION_SUMMARY_SQL),
    "raw_outlier_rate_by_department": (SR.raw_outlier_rate_by_department, SR.RAW_OUTLIER_RATE_BY_DEPARTMENT_SQL),
    "build_commune_market": (J.build_commune_market, SR.COMMUNE_MARKET_SQL),
    "refresh_market": (J.refresh_market, SR.COMMUNE_MARKET_SQL),
    "import_indicators": (J.import_indicators, IR.IMPORT_INDICATORS_SQL),
    "process_requests": (J.process_requests, RR.STORED_REQUESTS_SQL),
    "purge_old_requests": (RR.purge_old_requests, RR.PURGE_OLD_REQUESTS_SQL),
    "stream_process_requests": (ST.stream_process_requests, RR.STORED_REQUESTS_SQL),
    "ingest_sales": (J.ingest_sales, SR.STORED_SALES_SQL),
    "stream_sales_ingest": (ST.stream_sales_ingest, SR.STORED_SALES_SQL),
    "stream_commune_market": (ST.stream_commune_market, SR.COMMUNE_MARKET_SQL),
    "stream_raw_outlier_count": (ST.stream_raw_outlier_count, SR.RAW_OUTLIERS_PER_DAY_SQL),
    "stream_daily_request_volume": (ST.stream_daily_request_volume, RR.DAILY_REQUEST_VOLUME_SQL),
    "stream_baseline_estimate": (ST.stream_baseline_estimate, VR.BASELINE_ESTIMATE_SQL),
}

# The odd tables repeat (municipality, year) keys of the published indicators,
# which the import rightly refuses, and with it every report on its table.
NEED_UNIQUE_INDICATORS = {
    "fallback_estimate",
    "import_indicators",
    "indicator_coverage",
    "price_trend",
    "reconcile_market",
    "reconcile_yearly",
    "valuation_backtest",
    "valuation_report",
    "yearly_price_summary",
}


def _duckdb(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir(scale)}/{name}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, scale):
    query, sql = CASES[name]
    if scale == "odd" and name in NEED_UNIQUE_INDICATORS:
        with pytest.raises(KeyViolation, match="repeated"):
            query(spark, data_dir(scale))
        return
    got = query(spark, data_dir(scale)).toPandas()
    expected = _duckdb(scale).sql(sql).df()
    assert compare(got, expected, ordered=(name == "yearly_price_summary")) == "OK"
