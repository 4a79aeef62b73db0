"""Valuation of requests against market references, and reconciliation.

Joins carry no broadcast hint: the market sides are aggregates whose size is
only known at run time, so adaptive execution measures them when their stage
finishes and switches to a broadcast hash join when they fit under
``spark.sql.adaptive.autoBroadcastJoinThreshold``, keeping the shuffled join
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostat.functions.buckets import rooms_bucket, surface_bucket
from immostat.functions.geohash import zone_key as geohash_zone_key
from immostat.operators.market import SEGMENT_KEYS

# Position labels: below, within and above the market estimate.
BELOW, WITHIN, ABOVE = "Sous", "Dans", "Au-dessus"
POSITIONS = (("below", BELOW), ("within", WITHIN), ("above", ABOVE))


def baseline_estimate(requests: DataFrame, market: DataFrame) -> DataFrame:
    """Requests whose municipality has a market row, valued at area × mean price per m².

    Inner join: requests without a market row are absent. The estimate is
    not rounded.
    """
    m = market.select("insee_commune", "prix_m2_moyen")
    return requests.join(m, "insee_commune", "inner").select(
        F.col("request_id").alias("id"),
        "prix_m2_moyen",
        (F.col("surface_habitable") * F.col("prix_m2_moyen")).alias("estimated_price_baseline"),
    )


def request_segments(requests: DataFrame, zone: str = "commune", precision: int = 5) -> DataFrame:
    """Requests with the four segment keys of the sale side."""
    if zone == "commune":
        zone_col = F.col("insee_commune")
    elif zone == "geohash":
        zone_col = geohash_zone_key("lat", "lon", "insee_commune", precision)
    else:
        raise ValueError("zone must be 'commune' or 'geohash'")
    return requests.select(
        "*",
        zone_col.alias("zone_key"),
        surface_bucket("surface_habitable").alias("surface_bucket"),
        rooms_bucket("rooms").alias("rooms_bucket"),
    )


def segment_estimate(requests: DataFrame, segments: DataFrame, zone: str = "commune", precision: int = 5) -> DataFrame:
    """Each request with its segment's sales count, mean price per m² and estimate.

    Left join on the four keys, so unmatched requests stay with NULLs. Both
    sides must use the same ``zone`` rule, or nothing matches.
    """
    s = segments.select(
        *SEGMENT_KEYS, F.col("nb_mutations").alias("segment_sales"), F.col("prix_m2_moyen").alias("segment_prix_m2")
    )
    return (
        request_segments(requests, zone, precision)
        .join(s, SEGMENT_KEYS, "left")
        .select(
            F.col("request_id").alias("id"),
            *SEGMENT_KEYS,
            "segment_sales",
            "segment_prix_m2",
            (F.col("surface_habitable") * F.col("segment_prix_m2")).alias("estimated_price"),
            "listing_price_eur",
        )
    )


def position(listing: str | Column, estimate: str | Column, tolerance: float = 0.10) -> Column:
    """``Sous`` below (1 - tolerance) × estimate, ``Au-dessus`` above (1 + tolerance) ×,
    ``Dans`` in between, bounds included; NULL when either price is NULL."""
    lp = F.col(listing) if isinstance(listing, str) else listing
    est = F.col(estimate) if isinstance(estimate, str) else estimate
    return (
        F.when(lp.isNull() | est.isNull(), F.lit(None).cast("string"))
        .when(lp < est * F.lit(1 - tolerance), BELOW)
        .when(lp > est * F.lit(1 + tolerance), ABOVE)
        .otherwise(WITHIN)
    )


def market_position(estimates: DataFrame, tolerance: float = 0.10) -> DataFrame:
    """Class each asking price against ``estimated_price``."""
    label = position("listing_price_eur", "estimated_price", tolerance)
    return estimates.select("id", "listing_price_eur", "estimated_price", label.alias("position"))


def latest_published_price(yearly: DataFrame, year: int = 2024) -> DataFrame:
    """Per municipality, the price per m² of its latest priced year up to ``year``."""
    return (
        yearly.where(F.col("prix_m2_moyen").isNotNull() & (F.col("annee") <= year))
        .groupBy("insee_commune")
        .agg(F.max_by("prix_m2_moyen", "annee").alias("published_prix_m2"))
    )


def _local_price(market: DataFrame, min_sales: int) -> DataFrame:
    return market.where(F.col("nb_mutations") >= min_sales).select(
        "insee_commune", F.col("prix_m2_moyen").alias("local_prix_m2")
    )


def fallback_estimate(
    requests: DataFrame, market: DataFrame, yearly: DataFrame, year: int = 2024, min_sales: int = 5
) -> DataFrame:
    """Local market price when its sample has ``min_sales`` lines, else the
    latest published price, else none; with the source and the estimate."""
    joined = requests.join(_local_price(market, min_sales), "insee_commune", "left").join(
        latest_published_price(yearly, year), "insee_commune", "left"
    )
    source = (
        F.when(F.col("local_prix_m2").isNotNull(), "local")
        .when(F.col("published_prix_m2").isNotNull(), "published")
        .otherwise("none")
    )
    price = F.coalesce("local_prix_m2", "published_prix_m2")
    return joined.select(
        F.col("request_id").alias("id"),
        source.alias("price_source"),
        price.alias("prix_m2"),
        (F.col("surface_habitable") * price).alias("estimated_price"),
    )


def valuation_report(
    requests: DataFrame,
    segments: DataFrame,
    market: DataFrame,
    yearly: DataFrame,
    year: int = 2024,
    min_sales: int = 5,
    tolerance: float = 0.10,
) -> DataFrame:
    """Best available price per m² (segment, then local market, then published),
    estimate, source and market position of each request."""
    seg = segments.where(F.col("nb_mutations") >= min_sales).select(
        *SEGMENT_KEYS, F.col("prix_m2_moyen").alias("segment_prix_m2")
    )
    joined = (
        request_segments(requests)
        .join(seg, SEGMENT_KEYS, "left")
        .join(_local_price(market, min_sales), "insee_commune", "left")
        .join(latest_published_price(yearly, year), "insee_commune", "left")
    )
    source = (
        F.when(F.col("segment_prix_m2").isNotNull(), "segment")
        .when(F.col("local_prix_m2").isNotNull(), "local")
        .when(F.col("published_prix_m2").isNotNull(), "published")
        .otherwise("none")
    )
    price = F.coalesce("segment_prix_m2", "local_prix_m2", "published_prix_m2")
    estimate = F.col("surface_habitable") * price
    return joined.select(
        F.col("request_id").alias("id"),
        *SEGMENT_KEYS,
        source.alias("price_source"),
        price.alias("prix_m2"),
        estimate.alias("estimated_price"),
        "listing_price_eur",
        position(F.col("listing_price_eur"), estimate, tolerance).alias("position"),
    )


def reconcile(computed: DataFrame, published: DataFrame, keys: list[str], tolerance: float = 0.10) -> DataFrame:
    """Computed against published indicators, one row per key present on either side.

    Gaps are computed ÷ published − 1, NULL when either side is NULL or the
    published value is 0. Status: ``computed_only``, ``published_only``,
    ``match`` when the price gap is within ``tolerance``, else ``differs``.
    """
    c = computed.select(
        *keys,
        F.col("nb_mutations").alias("nb_mutations_computed"),
        F.col("prix_m2_moyen").alias("prix_m2_computed"),
        F.col("surface_moy_m2").alias("_surface_c"),
        F.lit(True).alias("_in_c"),
    )
    p = published.select(
        *keys,
        F.col("nb_mutations").alias("nb_mutations_published"),
        F.col("prix_m2_moyen").alias("prix_m2_published"),
        F.col("surface_moy_m2").alias("_surface_p"),
        F.lit(True).alias("_in_p"),
    )
    gap = F.try_divide(F.col("prix_m2_computed"), F.nullif(F.col("prix_m2_published"), F.lit(0.0))) - 1
    surface_gap = F.try_divide(F.col("_surface_c"), F.nullif(F.col("_surface_p"), F.lit(0.0))) - 1
    status = (
        F.when(F.col("_in_p").isNull(), "computed_only")
        .when(F.col("_in_c").isNull(), "published_only")
        .when(gap.isNotNull() & (F.abs(gap) <= tolerance), "match")
        .otherwise("differs")
    )
    return c.join(p, keys, "full_outer").select(
        *keys,
        "nb_mutations_computed",
        "nb_mutations_published",
        "prix_m2_computed",
        "prix_m2_published",
        gap.alias("prix_m2_gap"),
        surface_gap.alias("surface_gap"),
        status.alias("status"),
    )


def request_market_coherence(requests: DataFrame, market: DataFrame) -> DataFrame:
    """Per request municipality: requests, those without a market row, those
    priced, and the mean of asking price ÷ (area × market price per m²)."""
    m = market.select("insee_commune", "prix_m2_moyen", F.lit(True).alias("_matched"))
    joined = requests.join(m, "insee_commune", "left")
    priced = (
        F.col("_matched").isNotNull()
        & F.col("listing_price_eur").isNotNull()
        & F.col("surface_habitable").isNotNull()
        & (F.col("surface_habitable") != 0)
    )
    ratio = F.try_divide(F.col("listing_price_eur"), F.col("surface_habitable") * F.col("prix_m2_moyen"))
    return joined.groupBy("insee_commune").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("_matched").isNull()).alias("n_unmatched"),
        F.count_if(priced).alias("n_priced"),
        F.avg(F.when(priced, ratio)).alias("mean_price_ratio"),
    )


def request_segment_coverage(requests: DataFrame, segments: DataFrame, min_sales: int = 5) -> DataFrame:
    """Per request municipality: requests, those whose segment has ``min_sales``
    sales or more, and their share, to tune the segment threshold."""
    est = segment_estimate(requests, segments)
    backed = F.coalesce(F.col("segment_sales") >= min_sales, F.lit(False))
    return (
        est.groupBy(F.col("zone_key").alias("insee_commune"))
        .agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(backed).alias("n_segment_backed"))
        .select("*", (F.col("n_segment_backed").cast("double") / F.col("n_requests")).alias("segment_share"))
    )


def position_summary(estimates: DataFrame, tolerance: float = 0.10) -> DataFrame:
    """Per municipality and property code: requests, those with a position,
    and the shares below, within and above the market estimate (of those with one).

    ``estimates`` is a :func:`segment_estimate` result with municipality zones,
    whose ``zone_key`` is the request's municipality.
    """
    label = position("listing_price_eur", "estimated_price", tolerance)
    counts = estimates.groupBy(F.col("zone_key").alias("insee_commune"), "property_type_code").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(label.isNotNull()).alias("n_positioned"),
        *[F.count_if(label == value).alias(f"_{name}") for name, value in POSITIONS],
    )
    return counts.select(
        "insee_commune",
        "property_type_code",
        "n_requests",
        "n_positioned",
        *[
            F.try_divide(F.col(f"_{name}").cast("double"), F.col("n_positioned").cast("double")).alias(f"share_{name}")
            for name, _ in POSITIONS
        ],
    )
