"""Reports over the stored sale lines, each a function of (spark, source root).

The ``*_SQL`` constants state the same results in plain SQL over tables
named as in the source root; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from immostat.functions.geohash import char_tables
from immostat.operators import market as M
from immostat.operators.indicators import price_trend
from immostat.sources.tables import read_sales

YEAR = 2024

# --- SQL building blocks (DuckDB dialect) -----------------------------------

ELIGIBLE_WHERE_SQL = """
    type_local IN ('Maison', 'Appartement')
    AND valeur_fonciere BETWEEN 15000 AND 10000000
    AND surface_reelle_bati <> 0
    AND valeur_fonciere::DOUBLE / surface_reelle_bati::DOUBLE BETWEEN 330 AND 15000"""

IN_YEAR_SQL = "date_mutation >= DATE '2024-01-01' AND date_mutation < DATE '2025-01-01'"

MARKET_MEASURES_SQL = """
    count(*) AS nb_mutations,
    count(*) FILTER (WHERE type_local = 'Maison') AS nb_maisons,
    count(*) FILTER (WHERE type_local = 'Appartement') AS nb_apparts,
    (count(*) FILTER (WHERE type_local = 'Maison'))::DOUBLE / count(*) AS prop_maison,
    (count(*) FILTER (WHERE type_local = 'Appartement'))::DOUBLE / count(*) AS prop_appart,
    avg(valeur_fonciere::DOUBLE) AS prix_moyen_eur,
    avg(valeur_fonciere::DOUBLE / surface_reelle_bati::DOUBLE) AS prix_m2_moyen,
    avg(nullif(surface_reelle_bati, 0)::DOUBLE) AS surface_moy_m2"""

SURFACE_BUCKET_SQL = """CASE WHEN {c} < 30 THEN '0-30' WHEN {c} < 50 THEN '30-50' WHEN {c} < 70 THEN '50-70'
        WHEN {c} < 100 THEN '70-100' WHEN {c} < 150 THEN '100-150' ELSE '150+' END"""
ROOMS_BUCKET_SQL = """CASE WHEN {c} <= 1 THEN '1' WHEN {c} = 2 THEN '2' WHEN {c} = 3 THEN '3'
        WHEN {c} = 4 THEN '4' ELSE '5+' END"""
PROPERTY_TYPE_SQL = """CASE WHEN type_local = 'Maison' THEN 'HSE'
        WHEN type_local = 'Appartement' AND nombre_pieces_principales <= 1 THEN 'STD'
        WHEN type_local = 'Appartement' THEN 'APT'
        WHEN type_local IS NOT NULL THEN 'OTH' END"""

SINGLE_SALE_CTE_SQL = """
single_sale AS (
    SELECT id_mutation, any_value(date_mutation) AS date_mutation, any_value(code_commune) AS code_commune,
           any_value(type_local) AS type_local, any_value(valeur_fonciere) AS valeur_fonciere,
           any_value(surface_reelle_bati) AS surface_reelle_bati,
           any_value(nombre_pieces_principales) AS nombre_pieces_principales
    FROM mutations WHERE type_local IN ('Maison', 'Appartement')
    GROUP BY id_mutation HAVING count(*) = 1
)"""

PUBLISHED_METHOD_CTE_SQL = f"""{SINGLE_SALE_CTE_SQL},
published_method AS (
    SELECT * FROM single_sale
    WHERE valeur_fonciere BETWEEN 15000 AND 10000000
      AND ((type_local = 'Appartement' AND surface_reelle_bati BETWEEN 10 AND 250)
        OR (type_local = 'Maison' AND surface_reelle_bati BETWEEN 10 AND 400))
      AND valeur_fonciere::DOUBLE / surface_reelle_bati::DOUBLE BETWEEN 330 AND 15000
),
yearly_computed AS (
    SELECT code_commune AS insee_commune, year(date_mutation)::INTEGER AS annee, {MARKET_MEASURES_SQL}
    FROM published_method GROUP BY 1, 2
)"""

TREND_SQL = """
SELECT insee_commune, annee, prix_m2_moyen, prev_annee, prev_prix_m2,
       annee - prev_annee AS years_gap,
       prix_m2_moyen / prev_prix_m2 - 1 AS change,
       CASE WHEN prix_m2_moyen / prev_prix_m2 - 1 > 0 THEN 'up'
            WHEN prix_m2_moyen / prev_prix_m2 - 1 < 0 THEN 'down'
            WHEN prix_m2_moyen / prev_prix_m2 - 1 = 0 THEN 'flat' END AS direction,
       prix_m2_moyen / first_prix - 1 AS change_since_first
FROM (
    SELECT insee_commune, annee, prix_m2_moyen,
           lag(annee) OVER w AS prev_annee,
           lag(prix_m2_moyen) OVER w AS prev_prix_m2,
           first_value(prix_m2_moyen) OVER w AS first_prix
    FROM {source} WHERE prix_m2_moyen IS NOT NULL
    WINDOW w AS (PARTITION BY insee_commune ORDER BY annee, prix_m2_moyen)
)"""



def _cell_index_sql(x: str, lo: float, span: float, bits: int) -> str:
    """SQL of the geohash cell index of ``x`` (same rule as the Spark expression)."""
    n = 1 << bits
    cell = span / n
    c = f"least(greatest({x}, {lo!r}), {lo + span!r})"
    guess = f"CAST(floor(({c} - ({lo!r})) / {span!r} * {n}) AS BIGINT)"
    lower = f"(({lo!r}) + {guess} * {cell!r})"
    fixed = f"(CASE WHEN {lower} > {c} THEN {guess} - 1 WHEN {lower} + {cell!r} <= {c} THEN {guess} + 1 ELSE {guess} END)"
    return f"least(greatest({fixed}, 0), {n - 1})"


def geohash_sql(lat: str, lon: str, precision: int = 5) -> str:
    """SQL of the ``precision``-character geohash of (lat, lon); NULL when either is NULL."""
    total = 5 * precision
    lon_total, lat_total = (total + 1) // 2, total // 2
    lon_idx, lat_idx = _cell_index_sql(lon, -180.0, 360.0, lon_total), _cell_index_sql(lat, -90.0, 180.0, lat_total)
    tables = char_tables()
    chars, lon_used, lat_used = [], 0, 0
    for i in range(precision):
        lon_bits = 3 if i % 2 == 0 else 2
        lat_bits = 5 - lon_bits
        a = f"(({lon_idx}) >> {lon_total - lon_used - lon_bits}) & {(1 << lon_bits) - 1}"
        b = f"(({lat_idx}) >> {lat_total - lat_used - lat_bits}) & {(1 << lat_bits) - 1}"
        lon_used, lat_used = lon_used + lon_bits, lat_used + lat_bits
        chars.append(f"substr('{tables[i % 2 == 0]}', CAST(({a}) * {1 << lat_bits} + ({b}) + 1 AS INTEGER), 1)")
    return f"(CASE WHEN {lat} IS NOT NULL AND {lon} IS NOT NULL THEN {' || '.join(chars)} END)"


# --- Queries ------------------------------------------------------------------

COMMUNE_MARKET_SQL = f"""
SELECT code_commune AS insee_commune, {MARKET_MEASURES_SQL}
FROM mutations
WHERE {IN_YEAR_SQL} AND {ELIGIBLE_WHERE_SQL}
GROUP BY code_commune"""


def commune_market(spark: SparkSession, root: str) -> DataFrame:
    """The flagship: 2024 market indicators of every municipality."""
    return M.commune_market(read_sales(spark, root), YEAR)


ELIGIBLE_SALES_SQL = f"""
SELECT id_mutation, date_mutation, code_commune, type_local, valeur_fonciere, surface_reelle_bati,
       valeur_fonciere::DOUBLE / surface_reelle_bati::DOUBLE AS prix_m2
FROM mutations WHERE {IN_YEAR_SQL} AND {ELIGIBLE_WHERE_SQL}"""


def eligible_sales(spark: SparkSession, root: str) -> DataFrame:
    """The 2024 sale lines that enter the market statistics."""
    return M.eligible_sales(read_sales(spark, root), YEAR)


COMMUNE_MARKET_BY_YEAR_SQL = f"""
SELECT code_commune AS insee_commune, year(date_mutation)::INTEGER AS annee, {MARKET_MEASURES_SQL}
FROM mutations WHERE {ELIGIBLE_WHERE_SQL}
GROUP BY 1, 2"""


def commune_market_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Market indicators per municipality for every year present."""
    return M.commune_market_by_year(read_sales(spark, root))


RAW_PRICE_OUTLIERS_SQL = f"""
SELECT id_mutation, date_mutation, code_commune, type_local, valeur_fonciere, surface_reelle_bati,
       valeur_fonciere::DOUBLE / surface_reelle_bati::DOUBLE AS prix_m2
FROM mutations
WHERE {IN_YEAR_SQL} AND valeur_fonciere IS NOT NULL AND surface_reelle_bati IS NOT NULL
  AND surface_reelle_bati <> 0
  AND NOT (valeur_fonciere::DOUBLE / surface_reelle_bati::DOUBLE BETWEEN 330 AND 15000)"""


def raw_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """2024 lines of any type with a defined, implausible price per m²."""
    return M.raw_price_outliers(read_sales(spark, root), YEAR)


MAP_PROPERTY_TYPE_SQL = f"""
SELECT id_mutation, type_local, nombre_pieces_principales, {PROPERTY_TYPE_SQL} AS property_type_code
FROM mutations"""


def map_property_type(spark: SparkSession, root: str) -> DataFrame:
    """Every sale line with its request property code."""
    return M.map_property_type(read_sales(spark, root))


SINGLE_SALE_MUTATIONS_SQL = f"""
WITH {SINGLE_SALE_CTE_SQL}
SELECT * FROM single_sale"""


def single_sale_mutations(spark: SparkSession, root: str) -> DataFrame:
    """Sales with exactly one residential line, and that line."""
    return M.single_sale_mutations(read_sales(spark, root))


DEDUPLICATE_SALES_SQL = """
SELECT DISTINCT * FROM mutations"""


def deduplicate_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw line once."""
    return M.deduplicate_sales(read_sales(spark, root))


COMMUNE_MARKET_YEARLY_SQL = f"""
WITH {PUBLISHED_METHOD_CTE_SQL}
SELECT * FROM yearly_computed"""


def commune_market_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Municipality × year indicators by the published method."""
    return M.commune_market_yearly(read_sales(spark, root))


COMPUTED_PRICE_TREND_SQL = f"""
WITH {PUBLISHED_METHOD_CTE_SQL}
{TREND_SQL.format(source="yearly_computed")}"""


def computed_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-year price-per-m² trend of indicators rebuilt from sale lines."""
    return price_trend(M.commune_market_yearly(read_sales(spark, root)))


SALES_VOLUME_BY_YEAR_SQL = """
SELECT year(date_mutation)::INTEGER AS annee, count(*) AS lines, count(DISTINCT id_mutation) AS sales,
       count(*) FILTER (WHERE type_local IN ('Maison', 'Appartement')) AS residential_lines,
       count(valeur_fonciere) AS priced_lines
FROM mutations GROUP BY 1"""


def sales_volume_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Lines, distinct sales, residential and priced lines per year."""
    return M.sales_volume_by_year(read_sales(spark, root))


SEGMENT_STATS_SQL = f"""
SELECT code_commune AS zone_key, {PROPERTY_TYPE_SQL} AS property_type_code,
       {SURFACE_BUCKET_SQL.format(c="surface_reelle_bati")} AS surface_bucket,
       {ROOMS_BUCKET_SQL.format(c="nombre_pieces_principales")} AS rooms_bucket,
       count(*) AS nb_mutations,
       avg(valeur_fonciere::DOUBLE) AS prix_moyen_eur,
       avg(valeur_fonciere::DOUBLE / surface_reelle_bati::DOUBLE) AS prix_m2_moyen,
       avg(surface_reelle_bati::DOUBLE) AS surface_moy_m2
FROM mutations WHERE {IN_YEAR_SQL} AND {ELIGIBLE_WHERE_SQL}
GROUP BY 1, 2, 3, 4"""


def segment_stats(spark: SparkSession, root: str) -> DataFrame:
    """2024 market references per municipality, type, surface and rooms bucket."""
    return M.segment_stats(read_sales(spark, root), YEAR, zone="commune")


def segment_stats_geohash(spark: SparkSession, root: str) -> DataFrame:
    """2024 market references keyed by a five-character geohash cell."""
    return M.segment_stats(read_sales(spark, root), YEAR, zone="geohash")


APPROX_DISTINCT_SALES_SQL = f"""
SELECT code_commune AS insee_commune, count(*) AS lines, count(DISTINCT id_mutation) AS sales_estimate
FROM mutations WHERE {IN_YEAR_SQL} AND {ELIGIBLE_WHERE_SQL}
GROUP BY 1"""


def approx_distinct_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per municipality, 2024 eligible lines and the number of distinct sales among them."""
    return M.distinct_sales_per_commune(read_sales(spark, root), YEAR)


def approx_unit_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per municipality, approximate quartiles of the 2024 eligible price per m²."""
    return M.unit_price_quantiles(read_sales(spark, root), YEAR)


STORED_SALES_SQL = """
SELECT *, year(date_mutation)::INTEGER AS annee FROM mutations"""

RAW_OUTLIERS_PER_DAY_SQL = f"""
SELECT date_mutation AS day, count(*) AS outliers
FROM ({RAW_PRICE_OUTLIERS_SQL}) GROUP BY date_mutation"""


RAW_OUTLIER_RATE_BY_DEPARTMENT_SQL = """
SELECT code_departement, year(date_mutation)::INTEGER AS annee,
       count(*) FILTER (WHERE valeur_fonciere IS NOT NULL AND surface_reelle_bati IS NOT NULL AND surface_reelle_bati <> 0) AS priced_lines,
       count(*) FILTER (WHERE valeur_fonciere IS NOT NULL AND surface_reelle_bati IS NOT NULL AND surface_reelle_bati <> 0
                        AND NOT (valeur_fonciere::DOUBLE / surface_reelle_bati::DOUBLE BETWEEN 330 AND 15000)) AS outliers,
       (count(*) FILTER (WHERE valeur_fonciere IS NOT NULL AND surface_reelle_bati IS NOT NULL AND surface_reelle_bati <> 0
                         AND NOT (valeur_fonciere::DOUBLE / surface_reelle_bati::DOUBLE BETWEEN 330 AND 15000)))::DOUBLE
       / count(*) FILTER (WHERE valeur_fonciere IS NOT NULL AND surface_reelle_bati IS NOT NULL AND surface_reelle_bati <> 0) AS outlier_rate
FROM mutations GROUP BY 1, 2
HAVING count(*) FILTER (WHERE valeur_fonciere IS NOT NULL AND surface_reelle_bati IS NOT NULL AND surface_reelle_bati <> 0) > 0"""


def raw_outlier_rate_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Per department and year, the share of priced lines with an implausible price per m²."""
    return M.outlier_rate_by_department(read_sales(spark, root))


def segment_price_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """Per 2024 segment, approximate quartiles of the price per m² and their relative spread."""
    return M.segment_price_dispersion(read_sales(spark, root), YEAR)


SEGMENT_STATS_GEOHASH_SQL = SEGMENT_STATS_SQL.replace(
    "SELECT code_commune AS zone_key", f"SELECT coalesce({geohash_sql('latitude', 'longitude')}, code_commune) AS zone_key", 1
)
