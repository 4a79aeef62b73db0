"""Reports over valuation requests, each a function of (spark, source root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.operators import monitoring as MON
from immostat.operators import quality as Q
from immostat.operators import requests as R
from immostat.operators.indicators import filter_valid_keys
from immostat.operators.market import commune_market
from immostat.plans.jobs import purge_old_requests as write_purged
from immostat.plans.sales_reports import geohash_sql
from immostat.schemas import SUBMITTED_REQUEST_COLUMNS
from immostat.session import new_run_folder
from immostat.sources.tables import read_indicator_staging, read_requests, read_sales

YEAR = 2024

BUILT_PERIOD_SQL = """CASE WHEN year_built < 1948 THEN '<1948' WHEN year_built <= 1974 THEN '1949-1974'
        WHEN year_built <= 2000 THEN '1975-2000' WHEN year_built IS NOT NULL THEN '2001+' END"""
ENERGY_BUCKET_SQL = """CASE WHEN energy_label_code IN ('A', 'B') THEN 'A-B' WHEN energy_label_code IN ('C', 'D') THEN 'C-D'
        WHEN energy_label_code IS NOT NULL THEN 'E-G' END"""
REQUEST_SURFACE_BUCKET_SQL = """CASE WHEN surface_habitable < 30 THEN '0-30' WHEN surface_habitable < 50 THEN '30-50'
        WHEN surface_habitable < 70 THEN '50-70' WHEN surface_habitable < 100 THEN '70-100'
        WHEN surface_habitable < 150 THEN '100-150' ELSE '150+' END"""
REQUEST_ROOMS_BUCKET_SQL = """CASE WHEN rooms <= 1 THEN '1' WHEN rooms = 2 THEN '2' WHEN rooms = 3 THEN '3'
        WHEN rooms = 4 THEN '4' ELSE '5+' END"""

# One row per request id (retries are identical copies), DuckDB dialect.
DISTINCT_REQUESTS_CTE_SQL = """
distinct_requests AS (
    SELECT * FROM estimation_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1
)"""


STORED_REQUESTS_SQL = f"""
WITH {DISTINCT_REQUESTS_CTE_SQL}
SELECT request_id AS id, coalesce(created_at, (SELECT max(created_at) FROM estimation_requests)) AS created_at,
       postal_code, insee_commune, lat, lon, insee_commune AS zone_key, property_type_code, surface_habitable,
       rooms, bedrooms, bathrooms, toilets, floor_level, has_elevator, parking_spaces, balcony_area, terrace_area,
       garden_area, year_built, energy_label_code, ges_label_code, condition_score, listing_price_eur,
       {{surface}} AS surface_bucket, {{rooms}} AS rooms_bucket, {{period}} AS built_period, {{energy}} AS energy_bucket,
       extras_json
FROM distinct_requests"""


def distinct_requests(spark: SparkSession, root: str) -> DataFrame:
    return R.distinct_requests(read_requests(spark, root))


STORED_REQUESTS_SQL = STORED_REQUESTS_SQL.format(
    surface=REQUEST_SURFACE_BUCKET_SQL, rooms=REQUEST_ROOMS_BUCKET_SQL, period=BUILT_PERIOD_SQL, energy=ENERGY_BUCKET_SQL
)

ENRICH_REQUESTS_SQL = f"""
WITH {DISTINCT_REQUESTS_CTE_SQL}
SELECT request_id, insee_commune AS zone_key,
       {REQUEST_SURFACE_BUCKET_SQL} AS surface_bucket, {REQUEST_ROOMS_BUCKET_SQL} AS rooms_bucket,
       {BUILT_PERIOD_SQL} AS built_period, {ENERGY_BUCKET_SQL} AS energy_bucket
FROM distinct_requests"""


def enrich_requests(spark: SparkSession, root: str) -> DataFrame:
    """Zone key and the four buckets of each distinct request."""
    return R.enrich_requests(distinct_requests(spark, root)).select(
        "request_id", "zone_key", *R.BUCKET_COLUMNS
    )


GEOHASH_ZONE_SQL = f"""
WITH {DISTINCT_REQUESTS_CTE_SQL}
SELECT request_id, coalesce({geohash_sql("lat", "lon")}, insee_commune) AS zone_key FROM distinct_requests"""


def geohash_zone(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct request keyed by its geohash cell, else its municipality."""
    return R.geohash_zones(distinct_requests(spark, root))


ANONYMIZE_REQUESTS_SQL = f"""
WITH {DISTINCT_REQUESTS_CTE_SQL}
SELECT {", ".join(c for c in SUBMITTED_REQUEST_COLUMNS if c not in ("lat", "lon"))},
       coalesce({geohash_sql("lat", "lon")}, insee_commune) AS zone_key
FROM distinct_requests"""


def anonymize_requests(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests without coordinates, keyed by zone."""
    return R.anonymize_requests(distinct_requests(spark, root))


STANDARDIZE_REQUESTS_SQL = f"""
WITH {DISTINCT_REQUESTS_CTE_SQL},
communes AS (SELECT DISTINCT code_commune FROM mutations),
postal AS (
    SELECT code_postal, code_commune FROM mutations WHERE code_postal IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY code_postal ORDER BY count(*) DESC, code_commune) = 1
)
SELECT r.* REPLACE (
           CASE WHEN upper(trim(property_type_code)) IN ('APT', 'HSE', 'STD', 'OTH') THEN upper(trim(property_type_code))
                WHEN upper(trim(property_type_code)) = 'APPARTEMENT' THEN 'APT'
                WHEN upper(trim(property_type_code)) = 'MAISON' THEN 'HSE'
                WHEN upper(trim(property_type_code)) = 'STUDIO/T1' THEN 'STD'
                WHEN upper(trim(property_type_code)) = 'AUTRE' THEN 'OTH' ELSE property_type_code END AS property_type_code,
           CASE WHEN upper(trim(energy_label_code)) BETWEEN 'A' AND 'G' AND length(trim(energy_label_code)) = 1
                THEN upper(trim(energy_label_code)) END AS energy_label_code,
           CASE WHEN upper(trim(ges_label_code)) BETWEEN 'A' AND 'G' AND length(trim(ges_label_code)) = 1
                THEN upper(trim(ges_label_code)) END AS ges_label_code,
           CASE WHEN c.code_commune IS NULL AND p.code_postal IS NOT NULL THEN p.code_commune ELSE insee_commune END AS insee_commune
       ),
       CASE WHEN c.code_commune IS NOT NULL THEN 'submitted' WHEN p.code_postal IS NOT NULL THEN 'postal_code'
            ELSE 'unknown' END AS commune_source
FROM distinct_requests r
LEFT JOIN communes c ON c.code_commune = r.insee_commune
LEFT JOIN postal p ON p.code_postal = r.insee_commune"""


def standardize_requests(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests with the documented codes and repaired municipalities."""
    return R.standardize_requests(distinct_requests(spark, root), read_sales(spark, root))


DAILY_REQUEST_VOLUME_SQL = f"""
WITH {DISTINCT_REQUESTS_CTE_SQL}
SELECT CAST(created_at AS DATE) AS day, count(*) AS n_requests FROM distinct_requests GROUP BY 1"""


def daily_request_volume(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests per calendar day."""
    return MON.daily_request_volume(distinct_requests(spark, root))


REQUEST_FLOW_BY_HOUR_SQL = f"""
WITH {DISTINCT_REQUESTS_CTE_SQL}
SELECT date_trunc('hour', created_at) AS hour, count(*) AS n_requests FROM distinct_requests GROUP BY 1"""


def request_flow_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests per clock hour of submission."""
    return MON.request_flow_by_hour(distinct_requests(spark, root))


REQUEST_DISTRIBUTION_SQL = f"""
WITH {DISTINCT_REQUESTS_CTE_SQL},
features AS (
    SELECT property_type_code, {REQUEST_SURFACE_BUCKET_SQL} AS surface_bucket,
           {REQUEST_ROOMS_BUCKET_SQL} AS rooms_bucket, {BUILT_PERIOD_SQL} AS built_period,
           {ENERGY_BUCKET_SQL} AS energy_bucket
    FROM distinct_requests
),
long AS (
    SELECT 'property_type_code' AS feature, property_type_code AS value FROM features
    UNION ALL SELECT 'surface_bucket', surface_bucket FROM features
    UNION ALL SELECT 'rooms_bucket', rooms_bucket FROM features
    UNION ALL SELECT 'built_period', built_period FROM features
    UNION ALL SELECT 'energy_bucket', energy_bucket FROM features
)
SELECT feature, value, count(*) AS n,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY feature) AS share
FROM long GROUP BY feature, value"""


def request_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Share of each value of type, surface, rooms, period and energy buckets."""
    return MON.request_distribution(distinct_requests(spark, root))


DOMAIN_VIOLATIONS_SQL = f"""
WITH {DISTINCT_REQUESTS_CTE_SQL},
b AS (
    SELECT *, {REQUEST_SURFACE_BUCKET_SQL} AS surface_bucket, {REQUEST_ROOMS_BUCKET_SQL} AS rooms_bucket,
           {BUILT_PERIOD_SQL} AS built_period, {ENERGY_BUCKET_SQL} AS energy_bucket
    FROM distinct_requests
)
SELECT column_name, violations FROM (
    SELECT
      count(*) FILTER (WHERE property_type_code NOT IN ('APT', 'HSE', 'STD', 'OTH')) AS property_type_code,
      count(*) FILTER (WHERE energy_label_code NOT IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')) AS energy_label_code,
      count(*) FILTER (WHERE ges_label_code NOT IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')) AS ges_label_code,
      count(*) FILTER (WHERE condition_score NOT BETWEEN 1 AND 5) AS condition_score,
      count(*) FILTER (WHERE surface_bucket NOT IN ('0-30', '30-50', '50-70', '70-100', '100-150', '150+')) AS surface_bucket,
      count(*) FILTER (WHERE rooms_bucket NOT IN ('1', '2', '3', '4', '5+')) AS rooms_bucket,
      count(*) FILTER (WHERE built_period NOT IN ('<1948', '1949-1974', '1975-2000', '2001+')) AS built_period,
      count(*) FILTER (WHERE energy_bucket NOT IN ('A-B', 'C-D', 'E-G')) AS energy_bucket
    FROM b
) UNPIVOT (violations FOR column_name IN (property_type_code, energy_label_code, ges_label_code, condition_score,
                                          surface_bucket, rooms_bucket, built_period, energy_bucket))"""


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct-request values outside the code lists and ranges, per column."""
    return Q.domain_violations(distinct_requests(spark, root))


CONSTRAINT_VIOLATIONS_SQL = """
WITH r AS (
    SELECT request_id, count(*) AS n, count(*) FILTER (WHERE created_at IS NULL) AS null_created_at,
           count(*) FILTER (WHERE insee_commune IS NULL) AS null_insee_commune,
           count(*) FILTER (WHERE property_type_code IS NULL) AS null_property_type_code,
           count(*) FILTER (WHERE surface_habitable IS NULL) AS null_surface_habitable
    FROM estimation_requests GROUP BY request_id
),
k AS (
    SELECT trim(INSEE_COM) AS insee_commune, CAST(trim(annee) AS INTEGER) AS annee
    FROM indicator_staging
    WHERE INSEE_COM IS NOT NULL AND trim(INSEE_COM) <> '' AND upper(trim(INSEE_COM)) <> 'NA'
      AND annee IS NOT NULL AND trim(annee) <> ''
),
y AS (
    SELECT insee_commune, annee, count(*) AS n,
           count(*) FILTER (WHERE insee_commune IS NULL) AS null_insee_commune,
           count(*) FILTER (WHERE annee IS NULL) AS null_annee
    FROM k GROUP BY insee_commune, annee
)
SELECT 'estimation_requests' AS table_name, 'duplicate_key' AS rule, count(*) FILTER (WHERE n > 1) AS violations FROM r
UNION ALL SELECT 'estimation_requests', 'not_null:created_at', coalesce(sum(null_created_at), 0) FROM r
UNION ALL SELECT 'estimation_requests', 'not_null:insee_commune', coalesce(sum(null_insee_commune), 0) FROM r
UNION ALL SELECT 'estimation_requests', 'not_null:property_type_code', coalesce(sum(null_property_type_code), 0) FROM r
UNION ALL SELECT 'estimation_requests', 'not_null:surface_habitable', coalesce(sum(null_surface_habitable), 0) FROM r
UNION ALL SELECT 'market_yearly', 'duplicate_key', count(*) FILTER (WHERE n > 1) FROM y
UNION ALL SELECT 'market_yearly', 'not_null:insee_commune', coalesce(sum(null_insee_commune), 0) FROM y
UNION ALL SELECT 'market_yearly', 'not_null:annee', coalesce(sum(null_annee), 0) FROM y"""


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key and NOT NULL audit of the request table and of the kept indicator lines."""
    requests = Q.constraint_violations(
        read_requests(spark, root),
        "estimation_requests",
        ["request_id"],
        ["created_at", "insee_commune", "property_type_code", "surface_habitable"],
    )
    kept = filter_valid_keys(read_indicator_staging(spark, root)).select(
        F.trim("INSEE_COM").alias("insee_commune"), F.trim("annee").cast("int").alias("annee")
    )
    yearly = Q.constraint_violations(kept, "market_yearly", ["insee_commune", "annee"], ["insee_commune", "annee"])
    return requests.unionByName(yearly)


PURGE_OLD_REQUESTS_SQL = """
SELECT * FROM estimation_requests
WHERE created_at IS NULL OR created_at >= (SELECT max(created_at) FROM estimation_requests) - INTERVAL 30 DAY"""


def purge_old_requests(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Requests of the last ``days`` days before the newest one (and those of
    unknown age), written to a new folder and read back."""
    requests = read_requests(spark, root)
    # the cut-off is relative to the newest request: one bounded aggregate
    as_of = requests.agg(F.max("created_at")).first()[0]
    target = new_run_folder(spark, "purged-requests")
    if as_of is None:  # no request has an age, so none is old
        requests.write.parquet(target)
        return spark.read.parquet(target)
    return spark.read.parquet(write_purged(requests, as_of, days, target))


def sample_request_zones(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Each distinct request with a municipality of the 2024 market drawn at random."""
    market = commune_market(read_sales(spark, root), YEAR)
    return R.sample_request_zones(distinct_requests(spark, root), market, seed)
