"""Valuation of the stored requests against market references, each a
function of (spark, source root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from immostat.operators import valuation as V
from immostat.operators.backtest import valuation_backtest as backtest
from immostat.operators.comparables import comparable_sales as find_comparables
from immostat.operators.market import commune_market, finish_segments, rollup_to_communes, segment_partials, segment_stats
from immostat.operators.nearby import nearby_sales_estimate as estimate_from_nearby_sales
from immostat.plans.indicator_reports import YEARLY_INDICATORS_CTE_SQL, published_yearly
from immostat.plans.request_reports import (
    DISTINCT_REQUESTS_CTE_SQL,
    REQUEST_ROOMS_BUCKET_SQL,
    REQUEST_SURFACE_BUCKET_SQL,
    distinct_requests,
)
from immostat.plans.sales_reports import (
    COMMUNE_MARKET_SQL,
    IN_YEAR_SQL,
    PROPERTY_TYPE_SQL,
    PUBLISHED_METHOD_CTE_SQL,
    ROOMS_BUCKET_SQL,
    SEGMENT_STATS_GEOHASH_SQL,
    SEGMENT_STATS_SQL,
    SURFACE_BUCKET_SQL,
    geohash_sql,
)
from immostat.sources.tables import read_sales

YEAR = 2024
MIN_SALES = 5

BASELINE_ESTIMATE_SQL = f"""
WITH {DISTINCT_REQUESTS_CTE_SQL},
market AS ({COMMUNE_MARKET_SQL})
SELECT r.request_id AS id, m.prix_m2_moyen, r.surface_habitable * m.prix_m2_moyen AS estimated_price_baseline
FROM distinct_requests r JOIN market m ON r.insee_commune = m.insee_commune"""


def baseline_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Requests valued at area × their municipality's 2024 mean price per m²."""
    market = commune_market(read_sales(spark, root), YEAR)
    return V.baseline_estimate(distinct_requests(spark, root), market)


SEGMENT_ESTIMATE_CTE_SQL = f"""{DISTINCT_REQUESTS_CTE_SQL},
segments AS ({SEGMENT_STATS_SQL}),
request_keys AS (
    SELECT request_id, insee_commune AS zone_key, property_type_code,
           {REQUEST_SURFACE_BUCKET_SQL} AS surface_bucket, {REQUEST_ROOMS_BUCKET_SQL} AS rooms_bucket,
           surface_habitable, listing_price_eur, insee_commune
    FROM distinct_requests
),
segment_estimates AS (
    SELECT r.request_id AS id, r.zone_key, r.property_type_code, r.surface_bucket, r.rooms_bucket,
           s.nb_mutations AS segment_sales, s.prix_m2_moyen AS segment_prix_m2,
           r.surface_habitable * s.prix_m2_moyen AS estimated_price, r.listing_price_eur
    FROM request_keys r LEFT JOIN segments s
      ON r.zone_key = s.zone_key AND r.property_type_code = s.property_type_code
     AND r.surface_bucket = s.surface_bucket AND r.rooms_bucket = s.rooms_bucket
)"""

SEGMENT_ESTIMATE_SQL = f"""
WITH {SEGMENT_ESTIMATE_CTE_SQL}
SELECT id, zone_key, property_type_code, surface_bucket, rooms_bucket, segment_sales, segment_prix_m2, estimated_price
FROM segment_estimates"""

ESTIMATE_COLUMNS = [
    "id",
    "zone_key",
    "property_type_code",
    "surface_bucket",
    "rooms_bucket",
    "segment_sales",
    "segment_prix_m2",
    "estimated_price",
]


SEGMENT_ESTIMATE_GEOHASH_SQL = SEGMENT_ESTIMATE_SQL.replace(
    "segments AS (" + SEGMENT_STATS_SQL + ")", "segments AS (" + SEGMENT_STATS_GEOHASH_SQL + ")", 1
).replace(
    "SELECT request_id, insee_commune AS zone_key,",
    f"SELECT request_id, coalesce({geohash_sql('lat', 'lon')}, insee_commune) AS zone_key,",
    1,
)


def _segment_estimates(spark: SparkSession, root: str, zone: str) -> DataFrame:
    segments = segment_stats(read_sales(spark, root), YEAR, zone=zone)
    return V.segment_estimate(distinct_requests(spark, root), segments, zone=zone)


def segment_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Requests valued from the 2024 sales of their segment (municipality zones)."""
    return _segment_estimates(spark, root, "commune").select(*ESTIMATE_COLUMNS)


def segment_estimate_geohash(spark: SparkSession, root: str) -> DataFrame:
    """Requests valued from the 2024 sales of their segment (geohash zones on both sides)."""
    return _segment_estimates(spark, root, "geohash").select(*ESTIMATE_COLUMNS)


POSITION_SQL = """CASE WHEN {lp} IS NULL OR {est} IS NULL THEN NULL
            WHEN {lp} < 0.9 * {est} THEN 'Sous' WHEN {lp} > 1.1 * {est} THEN 'Au-dessus' ELSE 'Dans' END"""

MARKET_POSITION_SQL = f"""
WITH {SEGMENT_ESTIMATE_CTE_SQL}
SELECT id, listing_price_eur, estimated_price,
       {POSITION_SQL.format(lp="listing_price_eur", est="estimated_price")} AS position
FROM segment_estimates"""


def market_position(spark: SparkSession, root: str) -> DataFrame:
    """Asking price of each request against its segment estimate."""
    return V.market_position(_segment_estimates(spark, root, "commune"))


LATEST_PUBLISHED_CTE_SQL = """
latest_published AS (
    SELECT insee_commune, max_by(prix_m2_moyen, struct_pack(a := annee, p := prix_m2_moyen)) AS published_prix_m2
    FROM yearly WHERE prix_m2_moyen IS NOT NULL AND annee <= 2024 GROUP BY insee_commune
)"""

FALLBACK_ESTIMATE_SQL = f"""
WITH {DISTINCT_REQUESTS_CTE_SQL},
{YEARLY_INDICATORS_CTE_SQL},
{LATEST_PUBLISHED_CTE_SQL},
market AS ({COMMUNE_MARKET_SQL}),
local AS (SELECT insee_commune, prix_m2_moyen AS local_prix_m2 FROM market WHERE nb_mutations >= 5)
SELECT r.request_id AS id,
       CASE WHEN l.local_prix_m2 IS NOT NULL THEN 'local'
            WHEN p.published_prix_m2 IS NOT NULL THEN 'published' ELSE 'none' END AS price_source,
       coalesce(l.local_prix_m2, p.published_prix_m2) AS prix_m2,
       r.surface_habitable * coalesce(l.local_prix_m2, p.published_prix_m2) AS estimated_price
FROM distinct_requests r
LEFT JOIN local l ON r.insee_commune = l.insee_commune
LEFT JOIN latest_published p ON r.insee_commune = p.insee_commune"""


def fallback_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Local 2024 price when the sample is large enough, else the latest published one."""
    market = commune_market(read_sales(spark, root), YEAR)
    return V.fallback_estimate(distinct_requests(spark, root), market, published_yearly(spark, root), YEAR, MIN_SALES)


VALUATION_REPORT_SQL = f"""
WITH {SEGMENT_ESTIMATE_CTE_SQL},
{YEARLY_INDICATORS_CTE_SQL},
{LATEST_PUBLISHED_CTE_SQL},
market AS ({COMMUNE_MARKET_SQL}),
local AS (SELECT insee_commune, prix_m2_moyen AS local_prix_m2 FROM market WHERE nb_mutations >= 5),
picked AS (
    SELECT r.request_id AS id, r.zone_key, r.property_type_code, r.surface_bucket, r.rooms_bucket,
           CASE WHEN s.prix_m2_moyen IS NOT NULL THEN 'segment' WHEN l.local_prix_m2 IS NOT NULL THEN 'local'
                WHEN p.published_prix_m2 IS NOT NULL THEN 'published' ELSE 'none' END AS price_source,
           coalesce(s.prix_m2_moyen, l.local_prix_m2, p.published_prix_m2) AS prix_m2,
           r.surface_habitable, r.listing_price_eur
    FROM request_keys r
    LEFT JOIN (SELECT * FROM segments WHERE nb_mutations >= 5) s
      ON r.zone_key = s.zone_key AND r.property_type_code = s.property_type_code
     AND r.surface_bucket = s.surface_bucket AND r.rooms_bucket = s.rooms_bucket
    LEFT JOIN local l ON r.insee_commune = l.insee_commune
    LEFT JOIN latest_published p ON r.insee_commune = p.insee_commune
)
SELECT id, zone_key, property_type_code, surface_bucket, rooms_bucket, price_source, prix_m2,
       surface_habitable * prix_m2 AS estimated_price, listing_price_eur,
       {POSITION_SQL.format(lp="listing_price_eur", est="surface_habitable * prix_m2")} AS position
FROM picked"""


def valuation_report(spark: SparkSession, root: str) -> DataFrame:
    """Best available price reference, estimate, source and position of each request."""
    partials = segment_partials(read_sales(spark, root), YEAR)
    return V.valuation_report(
        distinct_requests(spark, root),
        finish_segments(partials),
        rollup_to_communes(partials),
        published_yearly(spark, root),
        YEAR,
        MIN_SALES,
    )


REQUEST_MARKET_COHERENCE_SQL = f"""
WITH {DISTINCT_REQUESTS_CTE_SQL},
market AS ({COMMUNE_MARKET_SQL})
SELECT r.insee_commune, count(*) AS n_requests,
       count(*) FILTER (WHERE m.insee_commune IS NULL) AS n_unmatched,
       count(*) FILTER (WHERE m.insee_commune IS NOT NULL AND r.listing_price_eur IS NOT NULL
                        AND r.surface_habitable <> 0) AS n_priced,
       avg(r.listing_price_eur / (r.surface_habitable * m.prix_m2_moyen))
           FILTER (WHERE m.insee_commune IS NOT NULL AND r.listing_price_eur IS NOT NULL
                   AND r.surface_habitable <> 0) AS mean_price_ratio
FROM distinct_requests r LEFT JOIN market m ON r.insee_commune = m.insee_commune
GROUP BY r.insee_commune"""


def request_market_coherence(spark: SparkSession, root: str) -> DataFrame:
    """Per request municipality: requests, unmatched, priced and mean asking ÷ estimate."""
    market = commune_market(read_sales(spark, root), YEAR)
    return V.request_market_coherence(distinct_requests(spark, root), market)


REQUEST_SEGMENT_COVERAGE_SQL = f"""
WITH {SEGMENT_ESTIMATE_CTE_SQL}
SELECT zone_key AS insee_commune, count(*) AS n_requests,
       count(*) FILTER (WHERE segment_sales >= 5) AS n_segment_backed,
       (count(*) FILTER (WHERE segment_sales >= 5))::DOUBLE / count(*) AS segment_share
FROM segment_estimates GROUP BY 1"""


def request_segment_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per municipality, the share of requests whose 2024 segment has at least five sales."""
    segments = segment_stats(read_sales(spark, root), YEAR)
    return V.request_segment_coverage(distinct_requests(spark, root), segments, MIN_SALES)


MARKET_POSITION_SUMMARY_SQL = f"""
WITH {SEGMENT_ESTIMATE_CTE_SQL},
positions AS (
    SELECT r.insee_commune, r.property_type_code,
           {POSITION_SQL.format(lp="e.listing_price_eur", est="e.estimated_price")} AS position
    FROM segment_estimates e JOIN distinct_requests r ON e.id = r.request_id
)
SELECT insee_commune, property_type_code, count(*) AS n_requests, count(position) AS n_positioned,
       (count(*) FILTER (WHERE position = 'Sous'))::DOUBLE / nullif(count(position), 0) AS share_below,
       (count(*) FILTER (WHERE position = 'Dans'))::DOUBLE / nullif(count(position), 0) AS share_within,
       (count(*) FILTER (WHERE position = 'Au-dessus'))::DOUBLE / nullif(count(position), 0) AS share_above
FROM positions GROUP BY 1, 2"""


def market_position_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per municipality and property code, the shares of asking prices below, within and above the segment estimate."""
    return V.position_summary(_segment_estimates(spark, root, "commune"))


COMPARABLE_SALES_SQL = f"""
WITH {DISTINCT_REQUESTS_CTE_SQL},
{PUBLISHED_METHOD_CTE_SQL},
candidates AS (
    SELECT *, {PROPERTY_TYPE_SQL} AS code FROM published_method WHERE {IN_YEAR_SQL}
),
gaps AS (
    SELECT r.request_id AS id, s.*, round(abs(s.surface_reelle_bati::DOUBLE - r.surface_habitable), 2) AS surface_gap
    FROM distinct_requests r JOIN candidates s ON s.code_commune = r.insee_commune AND s.code = r.property_type_code
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY surface_gap, date_mutation DESC, id_mutation)::INTEGER AS rank,
       id_mutation, date_mutation, valeur_fonciere, surface_reelle_bati,
       valeur_fonciere::DOUBLE / surface_reelle_bati::DOUBLE AS prix_m2, surface_gap
FROM gaps QUALIFY rank <= 5"""


def comparable_sales(spark: SparkSession, root: str) -> DataFrame:
    """The five 2024 sales closest in size to each request, in its municipality and of its type."""
    return find_comparables(distinct_requests(spark, root), read_sales(spark, root), YEAR, k=5)


IN_YEAR_BEFORE_SQL = "date_mutation >= DATE '2023-01-01' AND date_mutation < DATE '2024-01-01'"

VALUATION_BACKTEST_SQL = f"""
WITH {PUBLISHED_METHOD_CTE_SQL},
{YEARLY_INDICATORS_CTE_SQL},
sold AS (
    SELECT code_commune AS insee_commune, {PROPERTY_TYPE_SQL} AS property_type_code,
           {SURFACE_BUCKET_SQL.format(c="surface_reelle_bati")} AS surface_bucket,
           {ROOMS_BUCKET_SQL.format(c="nombre_pieces_principales")} AS rooms_bucket,
           surface_reelle_bati::DOUBLE AS area, valeur_fonciere::DOUBLE AS price
    FROM published_method WHERE {IN_YEAR_SQL}
),
segments AS ({SEGMENT_STATS_SQL.replace(IN_YEAR_SQL, IN_YEAR_BEFORE_SQL)}),
market AS ({COMMUNE_MARKET_SQL.replace(IN_YEAR_SQL, IN_YEAR_BEFORE_SQL)}),
published AS (
    SELECT insee_commune, max_by(prix_m2_moyen, annee) AS prix_m2
    FROM yearly WHERE prix_m2_moyen IS NOT NULL AND annee <= 2023 GROUP BY 1
),
valued AS (
    SELECT t.insee_commune, price,
           CASE WHEN s.prix_m2_moyen IS NOT NULL THEN 'segment' WHEN m.prix_m2_moyen IS NOT NULL THEN 'local'
                WHEN p.prix_m2 IS NOT NULL THEN 'published' ELSE 'none' END AS price_source,
           area * coalesce(s.prix_m2_moyen, m.prix_m2_moyen, p.prix_m2) / price - 1 AS error
    FROM sold t
    LEFT JOIN segments s ON s.nb_mutations >= 5 AND s.zone_key = t.insee_commune
         AND s.property_type_code = t.property_type_code AND s.surface_bucket = t.surface_bucket AND s.rooms_bucket = t.rooms_bucket
    LEFT JOIN market m ON m.nb_mutations >= 5 AND m.insee_commune = t.insee_commune
    LEFT JOIN published p ON p.insee_commune = t.insee_commune
)
SELECT insee_commune, price_source, count(*) AS n_sales, avg(error) AS mean_error, median(abs(error)) AS median_abs_error,
       (count(*) FILTER (WHERE abs(error) <= 0.10))::DOUBLE / nullif(count(error), 0) AS share_within_10pct
FROM valued GROUP BY 1, 2"""


def valuation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The 2024 single sales valued from 2023, against the prices paid."""
    return backtest(read_sales(spark, root), published_yearly(spark, root), YEAR, MIN_SALES)


def nearby_sales_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Each request valued from the 2024 sales within two kilometres."""
    return estimate_from_nearby_sales(distinct_requests(spark, root), read_sales(spark, root), YEAR, radius_km=2.0)
