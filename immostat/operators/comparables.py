"""Comparable sales: for each request, the past sales closest to it in size.

Comparing every request of a municipality with every sale there would cost
the product of both, which one very large city makes unaffordable. Two
reductions keep the result exact and the work small:

* sales of the same municipality, code and area are equally close to any
  request, so each such *shelf* keeps only the ``k`` that would win the ties;
* requests of the same municipality, code and area share their answer, and it
  lies on the ``k`` nearest shelves on either side of that area.

Shelves are numbered by area, so a request finds its own by equality on that
number. The largest group a task ever sorts has one row per distinct area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immostat.functions.predicates import in_year
from immostat.functions.property_type import residential_property_code
from immostat.operators.market import published_method_lines

GROUP = ["insee_commune", "property_type_code"]


def _first_sales(k: int) -> Column:
    """The place of a sale among equally close ones: newest first, then by id."""
    order = Window.partitionBy(*GROUP, "surface_reelle_bati").orderBy(F.desc("date_mutation"), "id_mutation")
    return F.row_number().over(order) <= k


def _shelves(sales: DataFrame, year: int, k: int) -> DataFrame:
    """Per municipality, code and area: its number in order of area, and up to ``k`` sales."""
    lines = published_method_lines(sales).where(in_year("date_mutation", year))
    candidates = lines.select(
        F.col("code_commune").alias("insee_commune"),
        residential_property_code().alias("property_type_code"),
        "surface_reelle_bati",
        "date_mutation",
        "id_mutation",
        "valeur_fonciere",
    )
    sale = F.struct("id_mutation", "date_mutation", "valeur_fonciere")
    shelves = (
        candidates.withColumn("_kept", _first_sales(k))
        .where("_kept")
        .groupBy(*GROUP, "surface_reelle_bati")
        .agg(F.collect_list(sale).alias("sales"))
    )
    return shelves.withColumn("shelf", F.row_number().over(Window.partitionBy(*GROUP).orderBy("surface_reelle_bati")))


def comparable_sales(requests: DataFrame, sales: DataFrame, year: int = 2024, k: int = 5) -> DataFrame:
    """The ``k`` sales of ``year`` nearest in area to each request, ranked from 1.

    Candidates are single-property sales that pass the published method's
    filters, in the request's municipality and with its property code, both
    compared exactly. The area gap is rounded to hundredths; ties go to the
    newest sale, then to the smallest id. A request with fewer candidates has
    fewer rows; one without, or without an area, has none. ``requests`` holds each id once.
    """
    shelves = _shelves(sales, year, k)
    wanted = requests.where(F.col("surface_habitable").isNotNull()).select(*GROUP, "surface_habitable").distinct()

    # how many shelves lie at or below each wanted area: one running count over both kinds of rows
    area = F.col("surface_reelle_bati").cast("double")
    marks = wanted.select(*GROUP, F.col("surface_habitable").alias("area"), F.lit(0).alias("is_shelf")).unionByName(
        shelves.select(*GROUP, area.alias("area"), F.lit(1).alias("is_shelf"))
    )
    upto = Window.partitionBy(*GROUP).orderBy("area").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = marks.withColumn("below", F.sum("is_shelf").over(upto)).where("is_shelf = 0")
    near = placed.select(
        *GROUP,
        F.col("area").alias("surface_habitable"),
        F.explode(F.sequence((F.col("below") - (k - 1)).cast("int"), (F.col("below") + k).cast("int"))).alias("shelf"),
    )

    found = near.join(shelves, [*GROUP, "shelf"]).select(
        *GROUP, "surface_habitable", "surface_reelle_bati", F.explode("sales").alias("sale")
    )
    gap = F.round(F.abs(area - F.col("surface_habitable")), 2)
    ranked = F.struct(
        gap.alias("surface_gap"),
        (-F.unix_date("sale.date_mutation")).alias("_newest"),
        F.col("sale.id_mutation"),
        F.col("sale.date_mutation"),
        F.col("sale.valeur_fonciere"),
        "surface_reelle_bati",
    )
    nearest = found.groupBy(*GROUP, "surface_habitable").agg(
        F.slice(F.sort_array(F.collect_list(ranked)), 1, k).alias("nearest")  # of at most 2k shelves, k sales each
    )
    return (
        requests.select("request_id", *GROUP, "surface_habitable")
        .join(nearest, [*GROUP, "surface_habitable"])
        .select(F.col("request_id").alias("id"), F.posexplode("nearest").alias("place", "sale"))
        .select(
            "id",
            (F.col("place") + 1).alias("rank"),
            "sale.id_mutation",
            "sale.date_mutation",
            "sale.valeur_fonciere",
            "sale.surface_reelle_bati",
            (F.col("sale.valeur_fonciere").cast("double") / F.col("sale.surface_reelle_bati").cast("double")).alias("prix_m2"),
            "sale.surface_gap",
        )
    )
