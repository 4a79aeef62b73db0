"""Reports over the published yearly indicators, and their reconciliation with
indicators computed from sale lines. Each is a function of (spark, source root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.operators import indicators as I
from immostat.operators.market import commune_market as compute_commune_market
from immostat.operators.market import commune_market_yearly as compute_market_yearly
from immostat.operators.monitoring import indicator_coverage as indicator_coverage_of
from immostat.operators.price_model import forecast_prices
from immostat.operators.valuation import reconcile
from immostat.plans.sales_reports import (
    COMMUNE_MARKET_SQL,
    PUBLISHED_METHOD_CTE_SQL,
    TREND_SQL,
)
from immostat.sources.store import assert_valid_keys
from immostat.sources.tables import read_indicator_staging, read_sales

YEAR = 2024

# The yearly indicator table as the import builds it (DuckDB dialect).
YEARLY_INDICATORS_CTE_SQL = """
yearly AS (
    SELECT trim(INSEE_COM) AS insee_commune,
           CAST(nullif(trim(annee), '') AS INTEGER) AS annee,
           CAST(nullif(trim(nb_mutations), '') AS INTEGER) AS nb_mutations,
           CAST(nullif(trim(NbMaisons), '') AS INTEGER) AS nb_maisons,
           CAST(nullif(trim(NbApparts), '') AS INTEGER) AS nb_apparts,
           CAST(replace(nullif(trim(PropMaison), ''), ',', '.') AS DOUBLE) AS prop_maison,
           CAST(replace(nullif(trim(PropAppart), ''), ',', '.') AS DOUBLE) AS prop_appart,
           CAST(replace(nullif(trim(PrixMoyen), ''), ',', '.') AS DOUBLE) AS prix_moyen_eur,
           CAST(replace(nullif(trim(Prixm2Moyen), ''), ',', '.') AS DOUBLE) AS prix_m2_moyen,
           CAST(replace(nullif(trim(SurfaceMoy), ''), ',', '.') AS DOUBLE) AS surface_moy_m2
    FROM indicator_staging
    WHERE INSEE_COM IS NOT NULL AND trim(INSEE_COM) <> '' AND upper(trim(INSEE_COM)) <> 'NA'
      AND annee IS NOT NULL AND trim(annee) <> ''
)"""


def published_yearly(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the yearly indicator table that the import builds, without storing them; fails where the import does."""
    typed = I.normalize_indicators(read_indicator_staging(spark, root))
    assert_valid_keys(typed, I.YEARLY_KEYS)
    return typed


DROPPED_INDICATOR_LINES_SQL = """
SELECT *, CASE WHEN INSEE_COM IS NULL OR trim(INSEE_COM) = '' OR upper(trim(INSEE_COM)) = 'NA'
               THEN 'missing_commune' ELSE 'missing_year' END AS reason
FROM indicator_staging
WHERE INSEE_COM IS NULL OR trim(INSEE_COM) = '' OR upper(trim(INSEE_COM)) = 'NA'
   OR annee IS NULL OR trim(annee) = ''"""


def dropped_indicator_lines(spark: SparkSession, root: str) -> DataFrame:
    """Staging lines the import drops, with the reason."""
    return I.dropped_indicator_lines(read_indicator_staging(spark, root))


YEARLY_PRICE_SUMMARY_SQL = f"""
WITH {YEARLY_INDICATORS_CTE_SQL}
SELECT annee, count(*) AS communes,
       round(avg(prix_m2_moyen), 0) AS prix_m2_moyen_moyen,
       round(max(prix_m2_moyen), 0) AS prix_m2_max,
       round(min(prix_m2_moyen), 0) AS prix_m2_min
FROM yearly GROUP BY annee ORDER BY annee DESC NULLS FIRST"""


def yearly_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per year, municipalities and unweighted mean, max and min published price per m²."""
    return I.yearly_price_summary(published_yearly(spark, root))


PRICE_TREND_SQL = f"""
WITH {YEARLY_INDICATORS_CTE_SQL}
{TREND_SQL.format(source="yearly")}"""


def price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-year change of each municipality's published price per m²."""
    return I.price_trend(published_yearly(spark, root))


RECONCILE_COLUMNS_SQL = """
       c.nb_mutations AS nb_mutations_computed, p.nb_mutations AS nb_mutations_published,
       c.prix_m2_moyen AS prix_m2_computed, p.prix_m2_moyen AS prix_m2_published,
       c.prix_m2_moyen / nullif(p.prix_m2_moyen, 0) - 1 AS prix_m2_gap,
       c.surface_moy_m2 / nullif(p.surface_moy_m2, 0) - 1 AS surface_gap,
       CASE WHEN p.{key} IS NULL THEN 'computed_only'
            WHEN c.{key} IS NULL THEN 'published_only'
            WHEN abs(c.prix_m2_moyen / nullif(p.prix_m2_moyen, 0) - 1) <= 0.10 THEN 'match'
            ELSE 'differs' END AS status"""

RECONCILE_MARKET_SQL = f"""
WITH {YEARLY_INDICATORS_CTE_SQL},
computed AS ({COMMUNE_MARKET_SQL}),
published AS (SELECT * FROM yearly WHERE annee = 2024)
SELECT coalesce(c.insee_commune, p.insee_commune) AS insee_commune,
{RECONCILE_COLUMNS_SQL.format(key="insee_commune")}
FROM computed c FULL OUTER JOIN published p ON c.insee_commune = p.insee_commune"""


def reconcile_market(spark: SparkSession, root: str) -> DataFrame:
    """Computed 2024 municipality indicators against the published 2024 ones."""
    computed = compute_commune_market(read_sales(spark, root), YEAR)
    published = published_yearly(spark, root).where(F.col("annee") == YEAR)
    return reconcile(computed, published, ["insee_commune"])


RECONCILE_YEARLY_SQL = f"""
WITH {YEARLY_INDICATORS_CTE_SQL},
{PUBLISHED_METHOD_CTE_SQL}
SELECT coalesce(c.insee_commune, p.insee_commune) AS insee_commune, coalesce(c.annee, p.annee) AS annee,
{RECONCILE_COLUMNS_SQL.format(key="insee_commune")}
FROM yearly_computed c FULL OUTER JOIN yearly p ON c.insee_commune = p.insee_commune AND c.annee = p.annee"""


def reconcile_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Indicators rebuilt by the published method against the published ones, every year."""
    computed = compute_market_yearly(read_sales(spark, root))
    return reconcile(computed, published_yearly(spark, root), ["insee_commune", "annee"])


IMPORT_INDICATORS_SQL = f"""
WITH {YEARLY_INDICATORS_CTE_SQL}
SELECT * FROM yearly"""


INDICATOR_HISTORY_SQL = f"""
WITH {YEARLY_INDICATORS_CTE_SQL.replace("indicator_staging", "indicator_releases").replace("SELECT trim", "SELECT line_id, released_on, trim", 1)},
last_lines AS (
    SELECT * FROM yearly QUALIFY row_number() OVER (PARTITION BY insee_commune, annee, released_on ORDER BY line_id DESC) = 1
),
compared AS (
    SELECT *, row(nb_mutations, nb_maisons, nb_apparts, prop_maison, prop_appart, prix_moyen_eur, prix_m2_moyen, surface_moy_m2) AS line,
           lag(line) OVER releases AS previous, row_number() OVER releases AS place
    FROM last_lines WINDOW releases AS (PARTITION BY insee_commune, annee ORDER BY released_on)
)
SELECT insee_commune, annee, (row_number() OVER versions)::INTEGER AS version, released_on AS valid_from,
       lead(released_on) OVER versions AS valid_to, nb_mutations, nb_maisons, nb_apparts, prop_maison, prop_appart,
       prix_moyen_eur, prix_m2_moyen, surface_moy_m2
FROM compared WHERE place = 1 OR line IS DISTINCT FROM previous
WINDOW versions AS (PARTITION BY insee_commune, annee ORDER BY released_on)"""


INDICATOR_COVERAGE_SQL = f"""
WITH {YEARLY_INDICATORS_CTE_SQL},
{PUBLISHED_METHOD_CTE_SQL},
c AS (SELECT DISTINCT insee_commune, annee, true AS in_c FROM yearly_computed),
p AS (SELECT DISTINCT insee_commune, annee, true AS in_p FROM yearly)
SELECT coalesce(c.annee, p.annee) AS annee,
       count(*) FILTER (WHERE in_c) AS communes_with_sales,
       count(*) FILTER (WHERE in_p) AS communes_published,
       count(*) FILTER (WHERE in_c AND in_p) AS both,
       count(*) FILTER (WHERE in_p IS NULL) AS sales_only,
       count(*) FILTER (WHERE in_c IS NULL) AS published_only
FROM c FULL OUTER JOIN p ON c.insee_commune = p.insee_commune AND c.annee = p.annee
GROUP BY 1"""


def indicator_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per year, municipalities with rebuilt indicators, with published ones, and the gaps between them."""
    return indicator_coverage_of(compute_market_yearly(read_sales(spark, root)), published_yearly(spark, root))


def forecast_commune_prices(spark: SparkSession, root: str) -> DataFrame:
    """Forecast price per m² of each municipality for 2025, and for 2024 as a test."""
    return forecast_prices(published_yearly(spark, root), targets=(YEAR, YEAR + 1))
