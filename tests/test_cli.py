"""The command line runs jobs and writes reports."""

from __future__ import annotations

import pyarrow.csv as pc
import pyarrow.parquet as pq

from immostat.__main__ import main
from immostat.sources.tables import table_path

from .conftest import data_dir


def test_report_command_writes_parquet(spark, scratch):
    assert main(["report", "commune_market", "--root", data_dir("sf0.001"), "--out", f"{scratch}/cm"]) == 0
    assert spark.read.parquet(f"{scratch}/cm").columns[0] == "insee_commune"


def test_refresh_then_requests_from_files(spark, scratch):
    pc.write_csv(pq.read_table(table_path(data_dir("sf0.001"), "mutations")), f"{scratch}/sales.csv")
    assert main(["refresh-market", "--sales", f"{scratch}/sales.csv", "--warehouse", f"{scratch}/wh"]) == 0
    requests = table_path(data_dir("sf0.001"), "estimation_requests")
    assert main(["process-requests", "--requests", requests, "--warehouse", f"{scratch}/wh"]) == 0
    stored = spark.read.parquet(f"{scratch}/wh/requests")
    assert stored.count() == stored.select("id").distinct().count() > 0
    assert spark.read.parquet(f"{scratch}/wh/check_log").count() == 6 + 3


def test_value_requests_and_freshness(spark, scratch):
    pc.write_csv(pq.read_table(table_path(data_dir("sf0.01"), "mutations")), f"{scratch}/sales.csv")
    wh = f"{scratch}/wh"
    assert main(["refresh-market", "--sales", f"{scratch}/sales.csv", "--warehouse", wh]) == 0
    assert main(["process-requests", "--requests", table_path(data_dir("sf0.01"), "estimation_requests"), "--warehouse", wh]) == 0
    assert main(["value-requests", "--warehouse", wh]) == 0
    assert main(["record-freshness", "--warehouse", wh]) == 0
    from immostat.plans import valuation_reports
    from immostat.sources.store import read_versioned

    stored = read_versioned(spark, f"{wh}/valuations_2024")
    expected = valuation_reports.valuation_report(spark, data_dir("sf0.01"))
    # without an imported yearly table the published fallback is absent
    keep = ["id", "zone_key", "property_type_code", "surface_bucket", "rooms_bucket"]
    assert sorted(map(tuple, stored.select(*keep).collect())) == sorted(map(tuple, expected.select(*keep).collect()))
    got = {r.id: r.price_source for r in stored.collect()}
    assert set(got.values()) <= {"segment", "local", "none"}
    assert any(v == "segment" for v in got.values())
    freshness = {r.table_name: r for r in read_versioned(spark, f"{wh}/refresh_status").collect()}
    assert set(freshness) == {"sales", "check_log", "requests"} and freshness["requests"].row_count == stored.count()


def test_production_day_streams_and_retention(spark, scratch):
    root, wh = data_dir("sf0.001"), f"{scratch}/wh"
    for table, name in (("mutations", "sales"), ("indicator_staging", "indicators")):
        pc.write_csv(pq.read_table(table_path(root, table)), f"{scratch}/{name}.csv")
    inputs = ["--sales", f"{scratch}/sales.csv", "--indicators", f"{scratch}/indicators.csv"]
    requests = table_path(root, "estimation_requests")
    assert main(["daily-production", *inputs, "--requests", requests, "--warehouse", wh]) == 0
    from immostat.plans.warehouse import Warehouse
    from immostat.sources.store import read_versioned

    stored = Warehouse(wh).read_requests(spark).count()
    assert read_versioned(spark, f"{wh}/valuations_2024").count() == stored > 0
    assert main(["run-streams", "--root", root, "--warehouse", wh, "--jobs", "stream_process_requests"]) == 0
    # all requests are older than a day by now; those without a time were stored with the clock's
    assert main(["retain-requests", "--warehouse", wh, "--days", "1"]) == 0
    assert Warehouse(wh).read_requests(spark).count() < stored
