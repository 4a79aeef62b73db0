"""Readers of the two raw CSV deliveries: sale lines and published indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from immostat.schemas import SALES_SCHEMA, STAGING_SCHEMA


def read_sales_csv(
    spark: SparkSession, path: str | list[str], check_header: bool = True, multi_line: bool = False
) -> DataFrame:
    """Sale lines from UTF-8, comma-separated CSV with a header.

    Columns bind to the documented 40-column schema; by default the header
    must name them in that order, so a file with moved columns fails instead
    of loading shifted values. ``check_header=False`` binds by position only,
    for files whose header uses other names. An empty field
    is NULL, quotes are doubled to escape, and any value that does not fit its
    type fails the whole read. Gzip files are decoded from their extension;
    one gzip file is one task, so deliver a large year as several files.
    ``multi_line`` accepts quoted fields that span lines, at the price of
    reading each file in a single task.
    """
    return (
        spark.read.schema(SALES_SCHEMA)
        .option("header", True)
        .option("enforceSchema", not check_header)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_indicator_csv(
    spark: SparkSession, path: str | list[str], check_header: bool = True, multi_line: bool = False
) -> DataFrame:
    """Published yearly indicators as ten text columns, ``NA`` read as NULL.

    The header must name the ten columns in order (``check_header=False``
    binds by position only). Everything stays text; cleaning and typing
    happen in :func:`immostat.operators.indicators.normalize_indicators`.
    """
    return (
        spark.read.schema(STAGING_SCHEMA)
        .option("header", True)
        .option("enforceSchema", not check_header)
        .option("multiLine", multi_line)
        .option("nullValue", "NA")
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .csv(path)
    )
