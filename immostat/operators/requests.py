"""Valuation requests: de-duplication, features, zones, and retention."""

from __future__ import annotations

import datetime as dt
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immostat.functions.buckets import built_period, energy_bucket, rooms_bucket, surface_bucket
from immostat.functions.geohash import zone_key as geohash_zone_key
from immostat.functions.time import wall_clock
from immostat.schemas import STORED_REQUEST_COLUMNS, STORED_REQUEST_SCHEMA, SUBMITTED_REQUEST_COLUMNS
from immostat.sources.store import with_defaults

BUCKET_COLUMNS = ["surface_bucket", "rooms_bucket", "built_period", "energy_bucket"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; retried submissions are identical copies.

    Planned as an aggregate with a partial step, so many copies of one id
    collapse inside each task before the shuffle.
    """
    return requests.dropDuplicates(["request_id"])


# Labels of the request form and the codes they stand for.
PROPERTY_LABELS = {"APPARTEMENT": "APT", "MAISON": "HSE", "STUDIO/T1": "STD", "AUTRE": "OTH"}
ENERGY_LABELS = ("A", "B", "C", "D", "E", "F", "G")


def _plain_upper(text: str) -> Column:
    """Text without outer spaces, a-z as A-Z and all other characters as they are."""
    return F.translate(F.trim(F.col(text)), string.ascii_lowercase, string.ascii_uppercase)


def standardize_requests(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Requests with the documented codes, and with a municipality where they gave a postal code.

    A property type that is a code or a label in any writing becomes the code;
    others stay. An energy or emission label outside A to G becomes NULL. A
    municipality that no sale has, but that is a postal code of sales, becomes
    the municipality with most sale lines there (ties: the smallest code).
    ``commune_source`` says which it was: ``submitted``, ``postal_code`` or
    ``unknown``. Standardising the result again changes nothing.
    """
    kind = _plain_upper("property_type_code")
    code = F.when(kind.isin(*PROPERTY_LABELS.values()), kind)
    for label, value in PROPERTY_LABELS.items():
        code = code.when(kind == label, value)
    changed = {"property_type_code": code.otherwise(F.col("property_type_code"))}
    for name in ("energy_label_code", "ges_label_code"):
        changed[name] = F.when(_plain_upper(name).isin(*ENERGY_LABELS), _plain_upper(name))

    lines = sales.groupBy("code_postal", "code_commune").agg(F.count(F.lit(1)).alias("n"))
    known = lines.select(F.col("code_commune").alias("insee_commune"), F.lit(True).alias("_known")).distinct()
    most = F.min(F.struct(-F.col("n"), "code_commune"))["code_commune"]
    postal = lines.groupBy(F.col("code_postal").alias("insee_commune")).agg(most.alias("_by_postal_code"))
    source = F.when(F.col("_known"), "submitted").when(F.col("_by_postal_code").isNotNull(), "postal_code").otherwise("unknown")
    repaired = F.when(source == "postal_code", F.col("_by_postal_code")).otherwise(F.col("insee_commune"))
    changed |= {"insee_commune": repaired, "commune_source": source}
    joined = requests.select(*SUBMITTED_REQUEST_COLUMNS).join(known, "insee_commune", "left").join(postal, "insee_commune", "left")
    return joined.select(*[changed.get(c, F.col(c)).alias(c) for c in (*SUBMITTED_REQUEST_COLUMNS, "commune_source")])


def request_buckets(keep_null: bool = True) -> list[Column]:
    """The four buckets of a request. With ``keep_null`` an unknown
    construction year or energy label stays NULL; surface and rooms always
    get a bucket."""
    return [
        surface_bucket("surface_habitable").alias("surface_bucket"),
        rooms_bucket("rooms").alias("rooms_bucket"),
        built_period("year_built", keep_null=keep_null).alias("built_period"),
        energy_bucket("energy_label_code", keep_null=keep_null).alias("energy_bucket"),
    ]


def enrich_requests(requests: DataFrame, keep_null: bool = True) -> DataFrame:
    """All request columns plus ``zone_key`` (the municipality) and the four buckets."""
    return requests.select("*", F.col("insee_commune").alias("zone_key"), *request_buckets(keep_null))


def stored_requests(requests: DataFrame, now: dt.datetime, keep_null: bool = True) -> DataFrame:
    """Requests in the stored-table layout: ``id``, a creation time (``now``
    when missing), the submitted columns, the zone key and the buckets."""
    return enrich_requests(requests, keep_null).select(
        *[
            F.col("request_id").alias("id")
            if c == "id"
            else F.coalesce(F.col("created_at"), wall_clock(now)).alias("created_at")
            if c == "created_at"
            else F.col(c)
            for c in STORED_REQUEST_COLUMNS
        ]
    )


def geohash_zones(requests: DataFrame, precision: int = 5) -> DataFrame:
    """Each request keyed by the geohash cell of its position, else its municipality."""
    return requests.select("request_id", geohash_zone_key("lat", "lon", "insee_commune", precision).alias("zone_key"))


def anonymize_requests(requests: DataFrame, precision: int = 5) -> DataFrame:
    """Requests without coordinates: the zone key is derived, then ``lat`` and ``lon`` go."""
    kept = [c for c in SUBMITTED_REQUEST_COLUMNS if c not in ("lat", "lon")]
    return requests.select(*kept, geohash_zone_key("lat", "lon", "insee_commune", precision).alias("zone_key"))


def purge_older_than(requests: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Rows created at or after ``as_of - days``, and rows of unknown age.

    A bare range on ``created_at``, so the scan skips row groups entirely
    older than the cut-off.
    """
    cutoff = as_of - dt.timedelta(days=days)
    created = F.col("created_at")
    return requests.where((created >= wall_clock(cutoff)) | created.isNull())


def _uniform(seed: int, name: str, key: str | Column) -> Column:
    """A uniform draw in [0, 1) from the hash of (seed, column name, key).

    Unlike ``rand``, it does not depend on partitioning, so a rerun on other
    hardware gives the same rows.
    """
    k = F.col(key) if isinstance(key, str) else key
    bits = F.xxhash64(F.lit(seed), F.lit(name), k).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def number_rows(df: DataFrame, key: str, buckets: int = 1024) -> tuple[DataFrame, Column]:
    """Number the distinct values of ``key`` 0..K-1, the same way whatever the partitioning.

    Values are spread over ``buckets`` hash buckets; each bucket is numbered
    by ``row_number`` in value order, after the offset of all smaller
    buckets. The offsets are one row per bucket, so broadcasting them is
    bounded, and no task sees more than its bucket. Returns the numbered
    values and K as a scalar (NULL without values).
    """
    values = df.select(key).distinct().withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    counts = values.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("_bucket")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    # a left join adds no filter to the values, so both uses of them share one scan
    numbered = values.join(F.broadcast(counts.select("_bucket", before.alias("_offset"))), "_bucket", "left")
    return numbered.select((F.col("_offset") + within).alias("_number"), key), counts.agg(F.sum("n")).scalar()


def sample_request_zones(requests: DataFrame, market: DataFrame, seed: int = 0) -> DataFrame:
    """Give each request a municipality of ``market`` drawn uniformly with replacement.

    The municipalities are numbered 0..K-1 (see :func:`number_rows`); each
    request draws ``floor(u * K)`` from its own hashed uniform and joins on
    that number. The same seed and input give the same rows whatever the
    partitioning. An empty market fails the query, as there is nothing to draw from.
    """
    numbered, k = number_rows(market, "insee_commune")
    draws = requests.select(
        "request_id", F.floor(_uniform(seed, "insee_commune", "request_id") * k).cast("long").alias("_number")
    )
    drawn = F.coalesce("insee_commune", F.raise_error(F.lit("the market table is empty; there is nothing to draw from")))
    found = draws.join(numbered, "_number", "left").select("request_id", drawn.alias("insee_commune"))
    return found.withColumn("zone_key", F.col("insee_commune"))
