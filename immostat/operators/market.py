"""Market statistics from raw sale lines.

Every aggregate here is a plain ``groupBy().agg()`` of mergeable measures
(counts and sums), so Spark runs a partial aggregate before the shuffle: a
municipality holding a large share of all lines costs one partial row per
task, not one task holding all its lines. Prices and areas are summed as
exact decimals and divided once at the end; the mean price per m² sums the
per-line ratios as doubles, which is several times cheaper than decimal
division at scale and can differ between partitionings only in the last
bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostat.functions.buckets import rooms_bucket, surface_bucket
from immostat.functions.geohash import zone_key as geohash_zone_key
from immostat.functions.predicates import (
    FLAT,
    HOUSE,
    area_fits_type,
    eligible_line,
    in_year,
    is_residential,
    price_in_range,
    unit_price,
    unit_price_in_range,
    unit_price_outlier,
)
from immostat.functions.property_type import property_type_code, residential_property_code
from immostat.schemas import MARKET_MEASURES, SALES_COLUMNS

LINE_COLUMNS = ["id_mutation", "date_mutation", "code_commune", "type_local", "valeur_fonciere", "surface_reelle_bati"]


def _mean_parts(value: Column, name: str) -> list[Column]:
    """Sum and count of ``value``; the mean is taken at the end.

    For decimals the sum is exact: Spark's decimal ``avg`` would round to four
    more decimals than its input, so the division is done once, in double.
    """
    return [F.sum(value).alias(f"_sum_{name}"), F.count(value).alias(f"_n_{name}")]


def _mean(name: str) -> Column:
    return F.try_divide(F.col(f"_sum_{name}").cast("double"), F.col(f"_n_{name}").cast("double"))


def market_aggregates() -> list[Column]:
    """Partial-aggregatable measures; finished by :func:`finish_market`."""
    return [
        F.count(F.lit(1)).alias("nb_mutations"),
        F.count_if(F.col("type_local") == HOUSE).alias("nb_maisons"),
        F.count_if(F.col("type_local") == FLAT).alias("nb_apparts"),
        *_mean_parts(F.col("valeur_fonciere"), "prix"),
        *_mean_parts(unit_price(), "prix_m2"),
        *_mean_parts(F.nullif(F.col("surface_reelle_bati"), F.lit(0)), "surface"),
    ]


def finish_market(keys: list[Column]) -> list[Column]:
    n = F.col("nb_mutations")
    return [
        *keys,
        n,
        F.col("nb_maisons"),
        F.col("nb_apparts"),
        (F.col("nb_maisons").cast("double") / n).alias("prop_maison"),
        (F.col("nb_apparts").cast("double") / n).alias("prop_appart"),
        *_means(),
    ]


def _means() -> list[Column]:
    return [
        _mean("prix").alias("prix_moyen_eur"),
        _mean("prix_m2").alias("prix_m2_moyen"),
        _mean("surface").alias("surface_moy_m2"),
    ]


def eligible_sales(sales: DataFrame, year: int = 2024) -> DataFrame:
    """Sale lines of ``year`` that enter the market statistics, repeats kept.

    Residential (exact labels), price 15,000–10,000,000 and price per m²
    330–15,000, bounds inclusive; a NULL price or a NULL or zero area drops
    the line. Adds ``prix_m2`` as a double.
    """
    return sales.where(eligible_line(year)).select(*LINE_COLUMNS, unit_price().alias("prix_m2"))


def commune_market(sales: DataFrame, year: int = 2024) -> DataFrame:
    """Market indicators of every municipality for one year.

    Counts are of lines, not distinct sales. ``prix_m2_moyen`` is the mean of
    per-line ratios, not total price over total area. Codes are grouped
    exactly as stored, so a NULL code forms its own row.
    """
    return (
        sales.where(eligible_line(year))
        .groupBy(F.col("code_commune").alias("insee_commune"))
        .agg(*market_aggregates())
        .select(*finish_market([F.col("insee_commune")]))
    )


def commune_market_by_year(sales: DataFrame) -> DataFrame:
    """:func:`commune_market` for every year present, keyed by (municipality, year)."""
    return (
        sales.where(eligible_line(None))
        .groupBy(F.col("code_commune").alias("insee_commune"), F.year("date_mutation").alias("annee"))
        .agg(*market_aggregates())
        .select(*finish_market([F.col("insee_commune"), F.col("annee")]))
    )


SINGLE_SALE_COLUMNS = [*LINE_COLUMNS, "nombre_pieces_principales"]


def single_sale_mutations(sales: DataFrame, keep: Column | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """Sales with exactly one residential line, returning that line.

    Lines are counted as stored, before any price or area filter, so a sale
    whose residential line was loaded twice is dropped. Runs as one
    aggregation per sale with a partial aggregate, so even a sale with a very
    large number of lines never lands whole in one task.

    With ``keep``, only single lines that also satisfy it are returned; the
    others still count, but carry no columns through the shuffle. ``also``
    names further columns to return.
    """
    line = F.struct(*[F.col(c) for c in (*SINGLE_SALE_COLUMNS, *also) if c != "id_mutation"])
    payload = line if keep is None else F.when(keep, line)
    return (
        sales.where(is_residential())
        .groupBy("id_mutation")
        .agg(F.count(F.lit(1)).alias("_lines"), F.any_value(payload).alias("_line"))
        .where((F.col("_lines") == 1) & F.col("_line").isNotNull())
        .select("id_mutation", "_line.*")
    )


def published_method_lines(sales: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Single-sale lines kept by the published method: plausible price, area by type and price per m²."""
    return single_sale_mutations(sales, price_in_range() & area_fits_type() & unit_price_in_range(), also)


def commune_market_yearly(sales: DataFrame) -> DataFrame:
    """Municipality × year indicators rebuilt by the published method."""
    return (
        published_method_lines(sales)
        .groupBy(F.col("code_commune").alias("insee_commune"), F.year("date_mutation").alias("annee"))
        .agg(*market_aggregates())
        .select(*finish_market([F.col("insee_commune"), F.col("annee")]))
    )


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Each distinct line once; lines equal in all 40 columns (NULL equal to NULL) collapse.

    Planned as an aggregate on all columns, so copies collapse inside each
    task before the shuffle.
    """
    return sales.select(*SALES_COLUMNS).dropDuplicates()


def map_property_type(sales: DataFrame) -> DataFrame:
    """Sale lines with the request property code (HSE, STD, APT, OTH or NULL)."""
    return sales.select(
        "id_mutation",
        "type_local",
        "nombre_pieces_principales",
        property_type_code("type_local", "nombre_pieces_principales").alias("property_type_code"),
    )


def raw_price_outliers(sales: DataFrame, year: int = 2024, lo: float = 330, hi: float = 15_000) -> DataFrame:
    """Lines of ``year``, of any type, whose price per m² is defined and outside [lo, hi]."""
    return sales.where(in_year("date_mutation", year) & unit_price_outlier(lo, hi)).select(
        *LINE_COLUMNS, unit_price().alias("prix_m2")
    )


def sales_volume_by_year(sales: DataFrame) -> DataFrame:
    """Per year of sale: lines, distinct sales, residential lines and priced lines.

    The one distinct count is planned by Spark as a two-step aggregate on
    (year, sale), which needs no sketch and no single hot task.
    """
    return (
        sales.groupBy(F.year("date_mutation").alias("annee"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("id_mutation").alias("sales"),
            F.count_if(is_residential()).alias("residential_lines"),
            F.count("valeur_fonciere").alias("priced_lines"),
        )
    )


def segment_lines(sales: DataFrame, year: int = 2024, zone: str = "commune", precision: int = 5) -> DataFrame:
    """Eligible lines with their segment keys: zone, property code, surface and rooms buckets."""
    if zone == "commune":
        zone_col = F.col("code_commune")
    elif zone == "geohash":
        zone_col = geohash_zone_key("latitude", "longitude", "code_commune", precision)
    else:
        raise ValueError("zone must be 'commune' or 'geohash'")
    # eligible lines are all houses or flats, so their code is never NULL
    return sales.where(eligible_line(year)).select(
        zone_col.alias("zone_key"),
        residential_property_code("type_local", "nombre_pieces_principales").alias("property_type_code"),
        surface_bucket("surface_reelle_bati").alias("surface_bucket"),
        rooms_bucket("nombre_pieces_principales").alias("rooms_bucket"),
        "type_local",
        "valeur_fonciere",
        "surface_reelle_bati",
    )


SEGMENT_KEYS = ["zone_key", "property_type_code", "surface_bucket", "rooms_bucket"]


def segment_partials(sales: DataFrame, year: int = 2024, zone: str = "commune", precision: int = 5) -> DataFrame:
    """Per segment, the unfinished market measures: counts and sums.

    Finished by :func:`segment_stats`, or rolled up to municipalities by
    :func:`rollup_to_communes`. Both can share this one aggregate.
    """
    return segment_lines(sales, year, zone, precision).groupBy(*SEGMENT_KEYS).agg(*market_aggregates())


def segment_stats(sales: DataFrame, year: int = 2024, zone: str = "commune", precision: int = 5) -> DataFrame:
    """Market references per (zone, property code, surface bucket, rooms bucket).

    ``zone`` is ``commune`` (the municipality code) or ``geohash`` (the cell
    of the line's position, the municipality when it has none).
    """
    return finish_segments(segment_partials(sales, year, zone, precision))


def finish_segments(partials: DataFrame) -> DataFrame:
    """Segment references from :func:`segment_partials`: sales count and the three means."""
    return partials.select(*SEGMENT_KEYS, "nb_mutations", *_means())


PARTIAL_COLUMNS = [
    "nb_mutations",
    "nb_maisons",
    "nb_apparts",
    *[f"_{part}_{name}" for name in ("prix", "prix_m2", "surface") for part in ("sum", "n")],
]


def rollup_to_communes(partials: DataFrame) -> DataFrame:
    """Municipality market indicators from municipality-zoned segment partials.

    Counts and sums add up, so this equals :func:`commune_market` of the
    same year (the mean price per m² up to the last bits of its double sum);
    a valuation that needs both tables scans and shuffles the sales once,
    and Spark reuses the shared exchange.
    """
    return (
        partials.groupBy(F.col("zone_key").alias("insee_commune"))
        .agg(*[F.sum(c).alias(c) for c in PARTIAL_COLUMNS])
        .select(*finish_market([F.col("insee_commune")]))
    )


def distinct_sales_per_commune(sales: DataFrame, year: int = 2024, method: str = "exact", rsd: float = 0.01) -> DataFrame:
    """Per municipality: eligible lines and the number of distinct sales among them.

    ``exact`` (the default) counts in two aggregation steps, first per
    (municipality, sale) then per municipality. Each step combines map-side,
    and the shuffled volume is one small row per distinct pair. ``sketch``
    uses HyperLogLog++ (``approx_count_distinct`` with relative error
    ``rsd``). Its dense 13 KB buffer per group and task, with tasks that see
    most municipalities, makes it cost more than the exact count here.
    """
    eligible = sales.where(eligible_line(year)).select(F.col("code_commune").alias("insee_commune"), "id_mutation")
    if method == "sketch":
        return eligible.groupBy("insee_commune").agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("id_mutation", rsd).alias("sales_estimate"),
        )
    if method != "exact":
        raise ValueError("method must be 'exact' or 'sketch'")
    return (
        eligible.groupBy("insee_commune", "id_mutation")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .groupBy("insee_commune")
        .agg(F.sum("_lines").alias("lines"), F.count(F.lit(1)).alias("sales_estimate"))
    )


def unit_price_quantiles(
    sales: DataFrame, year: int = 2024, quantiles: tuple[float, ...] = (0.25, 0.5, 0.75), accuracy: int = 1000
) -> DataFrame:
    """Per municipality: eligible lines and approximate quantiles of the price per m².

    ``percentile_approx`` merges Greenwald-Khanna summaries map-side, so a
    very large municipality never sorts in one task. Each returned value is an
    observed ratio whose rank is off by at most ``lines / accuracy``.
    """
    names = [f"p{round(q * 100)}" for q in quantiles]
    qs = F.percentile_approx("prix_m2", list(quantiles), accuracy)
    return (
        sales.where(eligible_line(year))
        .select(F.col("code_commune").alias("insee_commune"), unit_price().alias("prix_m2"))
        .groupBy("insee_commune")
        .agg(F.count(F.lit(1)).alias("lines"), qs.alias("_q"))
        .select("insee_commune", "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )


__all__ = [
    "MARKET_MEASURES",
    "SEGMENT_KEYS",
    "commune_market",
    "commune_market_by_year",
    "commune_market_yearly",
    "deduplicate_sales",
    "distinct_sales_per_commune",
    "eligible_sales",
    "finish_market",
    "finish_segments",
    "map_property_type",
    "market_aggregates",
    "outlier_rate_by_department",
    "published_method_lines",
    "raw_price_outliers",
    "sales_volume_by_year",
    "rollup_to_communes",
    "segment_lines",
    "segment_partials",
    "segment_price_dispersion",
    "segment_stats",
    "single_sale_mutations",
    "unit_price_quantiles",
]


def outlier_rate_by_department(sales: DataFrame, lo: float = 330, hi: float = 15_000) -> DataFrame:
    """Per department and year: lines with a defined price per m², those outside
    [lo, hi], and their share, the inline outlier check broken down for monitoring."""
    price, area = F.col("valeur_fonciere"), F.col("surface_reelle_bati")
    defined = price.isNotNull() & area.isNotNull() & (area != 0)
    return (
        sales.groupBy("code_departement", F.year("date_mutation").alias("annee"))
        .agg(F.count_if(defined).alias("priced_lines"), F.count_if(unit_price_outlier(lo, hi)).alias("outliers"))
        .where(F.col("priced_lines") > 0)
        .select("*", (F.col("outliers").cast("double") / F.col("priced_lines")).alias("outlier_rate"))
    )


def segment_price_dispersion(
    sales: DataFrame, year: int = 2024, zone: str = "commune", accuracy: int = 1000
) -> DataFrame:
    """Per segment: eligible lines and approximate quartiles of the price per m²,
    with the interquartile range relative to the median, a measure of how far a
    segment estimate can be trusted. Summaries merge map-side, as in
    :func:`unit_price_quantiles`."""
    qs = F.percentile_approx("prix_m2", [0.25, 0.5, 0.75], accuracy)
    lines = segment_lines(sales, year, zone).select(*SEGMENT_KEYS, unit_price().alias("prix_m2"))
    return (
        lines.groupBy(*SEGMENT_KEYS)
        .agg(F.count(F.lit(1)).alias("lines"), qs.alias("_q"))
        .select(
            *SEGMENT_KEYS,
            "lines",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
            F.try_divide(F.col("_q")[2] - F.col("_q")[0], F.col("_q")[1]).alias("relative_iqr"),
        )
    )
