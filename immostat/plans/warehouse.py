"""Where the jobs keep their tables: one root folder on shared storage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from immostat.schemas import CHECK_LOG_SCHEMA, STORED_REQUEST_SCHEMA, STORED_SALES_SCHEMA
from immostat.sources.shared import read_shared
from immostat.sources.store import path_exists, read_versioned


@dataclass(frozen=True)
class Warehouse:
    """Paths of the stored tables under ``root``.

    ``sales``, partitioned by year of sale, and ``requests`` are shared by
    batch jobs and streams (see :mod:`immostat.sources.shared`); ``check_log``
    is append-only; the market tables and the refresh marker are versioned
    (see :mod:`immostat.sources.store`).
    """

    root: str

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def sales(self) -> str:
        return self._path("sales")

    def market(self, year: int) -> str:
        return self._path(f"market_{year}")

    @property
    def market_yearly(self) -> str:
        return self._path("market_yearly")

    @property
    def indicator_history(self) -> str:
        return self._path("indicator_history")

    @property
    def requests(self) -> str:
        return self._path("requests")

    @property
    def check_log(self) -> str:
        return self._path("check_log")

    @property
    def refresh_marker(self) -> str:
        return self._path("refresh_marker")

    @property
    def refresh_status(self) -> str:
        return self._path("refresh_status")

    def valuations(self, year: int) -> str:
        return self._path(f"valuations_{year}")

    def price_model(self, year: int) -> str:
        return self._path(f"price_model_{year}")

    def request_prices(self, year: int) -> str:
        return self._path(f"request_prices_{year}")

    def read_sales(self, spark: SparkSession) -> DataFrame:
        stored = read_shared(spark, self.sales, STORED_SALES_SCHEMA)
        return spark.createDataFrame([], STORED_SALES_SCHEMA) if stored is None else stored

    def read_market(self, spark: SparkSession, year: int) -> DataFrame | None:
        return read_versioned(spark, self.market(year))

    def read_market_yearly(self, spark: SparkSession) -> DataFrame | None:
        return read_versioned(spark, self.market_yearly)

    def read_requests(self, spark: SparkSession) -> DataFrame | None:
        return read_shared(spark, self.requests, STORED_REQUEST_SCHEMA)

    def read_check_log(self, spark: SparkSession) -> DataFrame:
        if path_exists(spark, self.check_log):
            return spark.read.schema(CHECK_LOG_SCHEMA).parquet(self.check_log)
        return spark.createDataFrame([], CHECK_LOG_SCHEMA)
