"""Runs of the end-to-end jobs on a source root, each into a fresh warehouse.

Each function takes (spark, source root), runs a job against a new, empty
warehouse folder under the session's shared folder and returns the table the
job leaves behind, read back from storage.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.functions.predicates import in_year
from immostat.operators.market import commune_market, published_method_lines
from immostat.operators.price_model import sold_homes
from immostat.plans import jobs
from immostat.plans.warehouse import Warehouse
from immostat.session import new_run_folder
from immostat.sources.retention import expire_versions
from immostat.sources.store import upsert, version_path
from immostat.sources.tables import SALES, files_of, read_indicator_releases, read_indicator_staging, read_requests, read_sales
from immostat.streaming.sales import read_sales_stream, start_sales_ingest

YEAR = 2024


def _fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(new_run_folder(spark, label))


def ingest_sales(spark: SparkSession, root: str) -> DataFrame:
    """The stored sales table after loading every sale line."""
    wh = _fresh_warehouse(spark, "ingest-sales")
    jobs.ingest_sales(read_sales(spark, root), wh)
    return wh.read_sales(spark)


def build_commune_market(spark: SparkSession, root: str) -> DataFrame:
    """The 2024 market table after an upsert into an empty table."""
    wh = _fresh_warehouse(spark, "build-market")
    return spark.read.parquet(jobs.build_commune_market(spark, read_sales(spark, root), wh, YEAR))


def refresh_market(spark: SparkSession, root: str) -> DataFrame:
    """The 2024 market table after a daily refresh from an empty warehouse.

    The market and the check log are written before the gate fails the run.
    """
    wh = _fresh_warehouse(spark, "refresh-market")
    jobs.refresh_market(spark, read_sales(spark, root), wh, YEAR)
    return wh.read_market(spark, YEAR)


def quality_gate_market(spark: SparkSession, root: str) -> DataFrame:
    """The six gating check rows as logged for the 2024 market; fails if one of them does."""
    wh = _fresh_warehouse(spark, "quality-gate")
    sales = read_sales(spark, root)
    market = spark.read.parquet(jobs.build_commune_market(spark, sales, wh, YEAR))
    return jobs.run_gating_checks(spark, sales, market, wh, jobs.utc_now(), YEAR)


def daily_inline_checks(spark: SparkSession, root: str) -> DataFrame:
    """The three inline check rows the request job logs."""
    wh = _fresh_warehouse(spark, "inline-checks")
    sales = read_sales(spark, root)
    market = commune_market(sales, YEAR)
    return jobs.log_checks(spark, jobs.check_tables(sales, market, YEAR), jobs.inline_checks(YEAR), wh, jobs.utc_now())


def import_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The yearly indicator table after importing the staging lines into an empty table."""
    wh = _fresh_warehouse(spark, "import-indicators")
    return spark.read.parquet(jobs.import_indicators(spark, read_indicator_staging(spark, root), wh))


def import_indicator_releases(spark: SparkSession, root: str) -> DataFrame:
    """Every version of the published figures after importing all releases into an empty warehouse."""
    wh = _fresh_warehouse(spark, "indicator-releases")
    return spark.read.parquet(jobs.import_indicator_releases(spark, read_indicator_releases(spark, root), wh))


def process_requests(spark: SparkSession, root: str) -> DataFrame:
    """The stored request table after processing all requests as one batch.

    The batch is processed as of its newest submission, so a request without
    a creation time gets a reproducible one.
    """
    wh = _fresh_warehouse(spark, "process-requests")
    sales = read_sales(spark, root)
    market = spark.read.parquet(jobs.build_commune_market(spark, sales, wh, YEAR))
    batch = read_requests(spark, root)
    jobs.process_requests(spark, batch, wh, sales, market, jobs.batch_time(batch), YEAR)
    return wh.read_requests(spark)


def daily_production(spark: SparkSession, root: str) -> DataFrame:
    """The stored valuations after a whole production day on an empty warehouse."""
    wh = _fresh_warehouse(spark, "daily-production")
    batch = read_requests(spark, root)
    staging = read_indicator_staging(spark, root)
    return spark.read.parquet(
        jobs.daily_production(spark, read_sales(spark, root), staging, batch, wh, YEAR, jobs.batch_time(batch))
    )


def retain_recent_requests(spark: SparkSession, root: str) -> DataFrame:
    """The stored request table, reduced in place to the 30 days before its newest request."""
    wh = _fresh_warehouse(spark, "retain-requests")
    batch = read_requests(spark, root)
    as_of = jobs.batch_time(batch)
    jobs.store_requests(batch, wh, as_of)
    jobs.retain_recent_requests(spark, wh, as_of, days=30)
    return wh.read_requests(spark)


def learn_sale_prices(spark: SparkSession, root: str) -> DataFrame:
    """Predicted and paid prices of the 2024 sales, by a model of the earlier ones that also values the requests."""
    wh = _fresh_warehouse(spark, "sale-prices")
    sales = read_sales(spark, root)
    model = jobs.learn_sale_prices(spark, sales, wh, YEAR)
    jobs.price_requests(spark, read_requests(spark, root), wh, YEAR)
    sold = sold_homes(published_method_lines(sales).where(in_year("date_mutation", YEAR)))
    columns = ["id_mutation", F.col("commune").alias("insee_commune"), "valeur_fonciere", "predicted_price"]
    return model.predict(sold).select(*columns)


def combined_sales_ingest(spark: SparkSession, root: str, split: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """The one stored sales table, filled by a batch load up to ``split`` and by a stream from then on."""
    wh = _fresh_warehouse(spark, "combined-ingest")
    jobs.ingest_sales(read_sales(spark, root).where(F.col("date_mutation") < F.lit(split)), wh)
    arriving = read_sales_stream(spark, *files_of(spark, root, SALES)).where(F.col("date_mutation") >= F.lit(split))
    start_sales_ingest(arriving, wh.sales, f"{wh.root}/checkpoints/sales")
    return wh.read_sales(spark)


def expire_table_versions(spark: SparkSession, root: str, years: tuple[int, ...] = (2022, 2023, 2024), keep: int = 2) -> DataFrame:
    """The versions that remain of a market table after one upsert per year and the removal of old ones."""
    table = f"{_fresh_warehouse(spark, 'expire-versions').root}/market"
    sales = read_sales(spark, root)
    for year in years:
        upsert(spark, table, commune_market(sales, year), ["insee_commune"])
    remaining = expire_versions(spark, table, keep)
    versions = [
        spark.read.parquet(version_path(table, n)).select(F.lit(n).alias("version"), "*") for n in remaining
    ]
    return reduce(DataFrame.unionByName, versions)
