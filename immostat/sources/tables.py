"""Readers of the stored source tables, one Parquet folder or file per table.

A source root holds ``mutations``, ``indicator_staging``,
``estimation_requests`` and ``check_log`` as ``<root>/<name>.parquet``.
Each reader applies the table's fixed schema, so a type drift in the files
fails the read instead of changing the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from immostat.schemas import (
    CHECK_LOG_SCHEMA,
    RELEASES_SCHEMA,
    SALES_SCHEMA,
    STAGING_SCHEMA,
    SUBMITTED_REQUEST_SCHEMA,
)
from immostat.sources.store import filesystem

SALES = "mutations"
INDICATOR_STAGING = "indicator_staging"
INDICATOR_RELEASES = "indicator_releases"
REQUESTS = "estimation_requests"
CHECK_LOG = "check_log"
SOURCE_TABLES = (SALES, INDICATOR_STAGING, INDICATOR_RELEASES, REQUESTS, CHECK_LOG)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def files_of(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Folder and name pattern of a table's files, whether it is one file or a folder of them."""
    fs, path = filesystem(spark, table_path(root, name))
    return (table_path(root, name), "*.parquet") if fs.getFileStatus(path).isDirectory() else (root, f"{name}.parquet")


class MissingColumns(ValueError):
    """A stored table lacks columns of its schema, or holds them with another type."""


_CHECKED: set[tuple[str, int, str]] = set()


def read_checked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with ``schema``, refusing files that lack a column or hold it with another type.

    Reading with a given schema would let Spark fill a missing column with
    NULLs, so the files' own schema is compared first. Inferring it costs a
    small job, so it is done once per path, modification time and schema in
    this process; the read itself uses the given schema.
    """
    fs, hpath = filesystem(spark, path)
    key = (path, int(fs.getFileStatus(hpath).getModificationTime()), schema.json())
    if key not in _CHECKED:
        found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
        missing = [f.name for f in schema.fields if f.name not in found]
        retyped = [
            f"{f.name} ({found[f.name].simpleString()})"
            for f in schema.fields
            if f.name in found and found[f.name] != f.dataType
        ]
        if missing or retyped:
            raise MissingColumns(f"{path}: missing {missing or 'none'}; other type {retyped or 'none'}")
        _CHECKED.add(key)
    return spark.read.schema(schema).parquet(path)


def read_sales(spark: SparkSession, root: str) -> DataFrame:
    """Raw sale lines (40 columns)."""
    return read_checked(spark, table_path(root, SALES), SALES_SCHEMA)


def read_indicator_staging(spark: SparkSession, root: str) -> DataFrame:
    """Published yearly indicators, ten text columns as loaded."""
    return read_checked(spark, table_path(root, INDICATOR_STAGING), STAGING_SCHEMA)


def read_indicator_releases(spark: SparkSession, root: str) -> DataFrame:
    """All deliveries of the published indicators, text columns as loaded."""
    return read_checked(spark, table_path(root, INDICATOR_RELEASES), RELEASES_SCHEMA)


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    """Valuation requests as submitted, retried copies included."""
    return read_checked(spark, table_path(root, REQUESTS), SUBMITTED_REQUEST_SCHEMA)


def read_check_log(spark: SparkSession, root: str) -> DataFrame:
    """History of data-quality check results."""
    return read_checked(spark, table_path(root, CHECK_LOG), CHECK_LOG_SCHEMA)


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    readers = {
        SALES: read_sales,
        INDICATOR_STAGING: read_indicator_staging,
        INDICATOR_RELEASES: read_indicator_releases,
        REQUESTS: read_requests,
        CHECK_LOG: read_check_log,
    }
    return readers[name](spark, root)
