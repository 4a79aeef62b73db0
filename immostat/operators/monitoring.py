"""Monitoring reports: request volumes and distributions, table volumes, freshness."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostat.functions.time import as_utc_instant, utc_instant
from immostat.operators.requests import request_buckets
from immostat.schemas import REFRESH_STATUS_SCHEMA
from immostat.sources.store import with_defaults

FAIL = "FAIL"


def daily_request_volume(requests: DataFrame) -> DataFrame:
    """Requests per calendar date of ``created_at`` (no time-zone shift); NULL dates form one row."""
    return requests.groupBy(F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("n_requests"))


def request_flow_by_hour(requests: DataFrame) -> DataFrame:
    """Requests per clock hour of ``created_at`` (no time-zone shift), for sizing the schedule of the request job.

    A late arrival counts on the hour it was submitted; NULL times form one
    row; hours without requests have none.
    """
    hour = F.date_trunc("hour", "created_at").cast("timestamp_ntz")
    return requests.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("n_requests"))


DISTRIBUTION_FEATURES = ["property_type_code", "surface_bucket", "rooms_bucket", "built_period", "energy_bucket"]


def request_distribution(requests: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Share of each value of each feature; NULL is a value of its own.

    One pass: the features are unpivoted to (feature, value) and counted
    together. Each feature's total is the sum of its counts, which reuses
    their shuffle; no task has to gather all the values of a feature.
    """
    features = features or DISTRIBUTION_FEATURES
    with_buckets = requests.select("*", *request_buckets(keep_null=True))
    long = with_buckets.select(*[F.col(f).cast("string").alias(f) for f in features]).unpivot(
        ids=[], values=features, variableColumnName="feature", valueColumnName="value"
    )
    counted = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counted.groupBy("feature").agg(F.sum("n").alias("total"))
    return counted.join(totals, "feature").select("feature", "value", "n", (F.col("n") / F.col("total")).alias("share"))


def table_volumes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, repeated rows included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def refresh_report(
    tables: dict[str, tuple[DataFrame, Column]], now: dt.datetime, results: DataFrame | None = None
) -> DataFrame:
    """Freshness of each table: rows, newest record time, this refresh's time and a status.

    ``tables`` maps a name to its frame and the expression of its record
    time (a date, a wall-clock time read as UTC, or a timestamp). The status
    is ``error`` when ``results`` (check results of this run) hold a FAIL,
    else ``ok``.
    """
    # the results hold one row per check, so their FAIL count is a bounded action
    failing = results is not None and results.where(F.col("status") == FAIL).limit(1).count() > 0
    status = F.lit("error" if failing else "ok")
    parts = []
    for name, (df, ts) in tables.items():
        kind = df.select(ts).schema.fields[0].dataType.typeName()
        kind = {"timestamp_ntz": "timestamp_ntz", "date": "date"}.get(kind, "timestamp")
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), F.max(ts).alias("_newest")).select(
                F.lit(name).alias("table_name"), "row_count", as_utc_instant(F.col("_newest"), kind).alias("newest_ts")
            )
        )
    report = reduce(lambda a, b: a.unionByName(b), parts)
    return with_defaults(report, REFRESH_STATUS_SCHEMA, {"last_refreshed": utc_instant(now), "status": status})


def indicator_coverage(computed: DataFrame, published: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per year, how computed and published indicator rows overlap.

    ``communes_with_sales`` counts municipalities with a computed row,
    ``communes_published`` those with a published row, ``both`` those with
    both; ``sales_only`` and ``published_only`` are the gaps a reconciliation
    cannot compare. Only the (municipality, year) keys are joined.
    """
    keys = keys or ["insee_commune", "annee"]
    c = computed.select(*keys).distinct().withColumn("_c", F.lit(True))
    p = published.select(*keys).distinct().withColumn("_p", F.lit(True))
    both = F.col("_c").isNotNull() & F.col("_p").isNotNull()
    return (
        c.join(p, keys, "full_outer")
        .groupBy("annee")
        .agg(
            F.count_if(F.col("_c").isNotNull()).alias("communes_with_sales"),
            F.count_if(F.col("_p").isNotNull()).alias("communes_published"),
            F.count_if(both).alias("both"),
            F.count_if(F.col("_p").isNull()).alias("sales_only"),
            F.count_if(F.col("_c").isNull()).alias("published_only"),
        )
    )
