"""Cleaning and typing of the published yearly indicators, and their summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immostat.functions.casts import strict_cast
from immostat.schemas import STAGING_COLUMNS

# Typed name of each staging column, with its type.
INTEGER_FIELDS = [("annee", "annee"), ("nb_mutations", "nb_mutations"), ("NbMaisons", "nb_maisons"), ("NbApparts", "nb_apparts")]
DECIMAL_FIELDS = [
    ("PropMaison", "prop_maison"),
    ("PropAppart", "prop_appart"),
    ("PrixMoyen", "prix_moyen_eur"),
    ("Prixm2Moyen", "prix_m2_moyen"),
    ("SurfaceMoy", "surface_moy_m2"),
]
YEARLY_KEYS = ["insee_commune", "annee"]
MEASURES = [typed for _, typed in (*INTEGER_FIELDS, *DECIMAL_FIELDS) if typed not in YEARLY_KEYS]


def _blank(c: Column) -> Column:
    return F.trim(c) == ""


def commune_is_missing(code: str | Column = "INSEE_COM") -> Column:
    """NULL, blank, or ``NA`` in any case once spaces are trimmed."""
    c = F.col(code) if isinstance(code, str) else code
    return c.isNull() | _blank(c) | (F.upper(F.trim(c)) == "NA")


def year_is_missing(year: str | Column = "annee") -> Column:
    y = F.col(year) if isinstance(year, str) else year
    return y.isNull() | _blank(y)


def filter_valid_keys(staging: DataFrame) -> DataFrame:
    """Lines with a usable municipality and year."""
    return staging.where(~commune_is_missing() & ~year_is_missing())


def dropped_indicator_lines(staging: DataFrame) -> DataFrame:
    """Lines the import drops, with the reason: ``missing_commune`` first, else ``missing_year``."""
    return staging.where(commune_is_missing() | year_is_missing()).select(
        *STAGING_COLUMNS,
        F.when(commune_is_missing(), "missing_commune").otherwise("missing_year").alias("reason"),
    )


def _text(c: str) -> Column:
    """Trimmed text, empty as NULL."""
    return F.nullif(F.trim(F.col(c)), F.lit(""))


def normalize_indicators(staging: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Kept lines, typed: trimmed key, integer counts and year, decimal-comma numbers as doubles.

    A value that does not parse fails the job instead of turning into NULL.
    Columns named in ``keep`` come first, as they are.
    """
    ints = [strict_cast(_text(src), "int", src).alias(dst) for src, dst in INTEGER_FIELDS]
    dbls = [
        strict_cast(F.replace(_text(src), F.lit(","), F.lit(".")), "double", src).alias(dst)
        for src, dst in DECIMAL_FIELDS
    ]
    return filter_valid_keys(staging).select(*keep, F.trim(F.col("INSEE_COM")).alias("insee_commune"), *ints, *dbls)


def indicator_history(observed: DataFrame) -> DataFrame:
    """Versions of each (municipality, year) from what successive releases said.

    ``observed`` has ``released_on``, the key and the eight measures, once per
    key and release. A version begins with the release that first has the key
    or changes a measure, and ends when the next one begins; a return to an
    older value is a change too. Measures compare as numbers, NULL equal to NULL.
    """
    in_order = Window.partitionBy(*YEARLY_KEYS).orderBy("released_on")
    measures = F.struct(*MEASURES)
    changed = F.row_number().over(in_order).eqNullSafe(1) | ~measures.eqNullSafe(F.lag(measures).over(in_order))
    return (
        observed.withColumn("_changed", changed)
        .where("_changed")
        .select(
            *YEARLY_KEYS,
            F.row_number().over(in_order).alias("version"),
            F.col("released_on").alias("valid_from"),
            F.lead("released_on").over(in_order).alias("valid_to"),
            *MEASURES,
        )
    )


def latest_lines(releases: DataFrame) -> DataFrame:
    """Typed lines of all releases; of lines that repeat a key within a release, the last one loaded."""
    typed = normalize_indicators(releases, keep=("line_id", "released_on"))
    last = F.max_by(F.struct(*MEASURES), "line_id").alias("line")
    return typed.groupBy("released_on", *YEARLY_KEYS).agg(last).select("released_on", *YEARLY_KEYS, "line.*")


def yearly_price_summary(yearly: DataFrame) -> DataFrame:
    """Per year: municipalities, and the unweighted mean, max and min price per m², newest year first.

    Means are rounded half away from zero, to whole euros.
    """
    price = F.col("prix_m2_moyen")
    return (
        yearly.groupBy("annee")
        .agg(
            F.count(F.lit(1)).alias("communes"),
            F.avg(price).alias("_mean"),
            F.max(price).alias("_max"),
            F.min(price).alias("_min"),
        )
        .select(
            "annee",
            "communes",
            F.round("_mean", 0).alias("prix_m2_moyen_moyen"),
            F.round("_max", 0).alias("prix_m2_max"),
            F.round("_min", 0).alias("prix_m2_min"),
        )
        .orderBy(F.desc_nulls_first("annee"))
    )


def price_trend(yearly: DataFrame, key: str = "insee_commune") -> DataFrame:
    """Change of the price per m² from each priced year to the next and since the first.

    Years without a price are skipped. The window holds one municipality's
    years, so no partition grows beyond the number of years.
    """
    priced = yearly.where(F.col("prix_m2_moyen").isNotNull()).select(key, "annee", "prix_m2_moyen")
    w = Window.partitionBy(key).orderBy("annee")
    first_w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_price = F.lag("prix_m2_moyen").over(w)
    change = F.try_divide(F.col("prix_m2_moyen"), F.col("prev_prix_m2")) - 1
    return (
        priced.select(
            key,
            "annee",
            "prix_m2_moyen",
            F.lag("annee").over(w).alias("prev_annee"),
            prev_price.alias("prev_prix_m2"),
            F.first("prix_m2_moyen").over(first_w).alias("_first"),
        )
        .select(
            key,
            "annee",
            "prix_m2_moyen",
            "prev_annee",
            "prev_prix_m2",
            (F.col("annee") - F.col("prev_annee")).alias("years_gap"),
            change.alias("change"),
            F.when(change > 0, "up").when(change < 0, "down").when(change == 0, "flat").alias("direction"),
            F.when(F.col("prev_annee").isNull(), F.lit(0.0))
            .otherwise(F.try_divide(F.col("prix_m2_moyen"), F.col("_first")) - 1)
            .alias("change_since_first"),
        )
    )
