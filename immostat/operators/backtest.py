"""How good the valuation rule is, measured on real sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat.functions.predicates import in_year
from immostat.functions.property_type import residential_property_code
from immostat.operators.market import finish_segments, published_method_lines, rollup_to_communes, segment_partials
from immostat.operators.medians import exact_medians
from immostat.operators.valuation import valuation_report

RESULT_KEYS = ["insee_commune", "price_source"]


def sales_as_requests(sales: DataFrame, year: int) -> DataFrame:
    """The single-property sales of ``year`` in the form of requests, the price paid as asking price."""
    return (
        published_method_lines(sales)
        .where(in_year("date_mutation", year))
        .select(
            F.col("id_mutation").alias("request_id"),
            F.col("code_commune").alias("insee_commune"),
            residential_property_code().alias("property_type_code"),
            F.col("surface_reelle_bati").cast("double").alias("surface_habitable"),
            F.col("nombre_pieces_principales").alias("rooms"),
            F.col("valeur_fonciere").cast("double").alias("listing_price_eur"),
        )
    )


def valuation_backtest(sales: DataFrame, yearly: DataFrame, year: int = 2024, min_sales: int = 5) -> DataFrame:
    """Value each single sale of ``year`` from the year before and compare with the price paid.

    Every reference is as of ``year - 1``: segments and municipality prices
    of that year's sales, published prices up to it. One row per municipality
    and price source with the number of sales, the mean relative error, the
    exact median of its size and the share of estimates within 10%. Sales
    without any reference count under ``none``, with NULL errors.
    """
    before = year - 1
    partials = segment_partials(sales, before)
    valued = valuation_report(
        sales_as_requests(sales, year), finish_segments(partials), rollup_to_communes(partials), yearly, before, min_sales
    )
    error = F.col("estimated_price") / F.col("listing_price_eur") - 1
    errors = valued.select(
        F.col("zone_key").alias("insee_commune"), "price_source", error.alias("error"), F.abs(error).alias("size")
    )
    within = F.count_if(F.col("size") <= 0.10) / F.nullif(F.count("size"), F.lit(0))
    measures = [
        F.count(F.lit(1)).alias("n_sales"), F.avg("error").alias("mean_error"), within.alias("share_within_10pct")
    ]
    return exact_medians(errors, RESULT_KEYS, "size", *measures).select(
        *RESULT_KEYS, "n_sales", "mean_error", F.col("median").alias("median_abs_error"), "share_within_10pct"
    )
