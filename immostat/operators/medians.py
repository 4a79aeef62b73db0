"""Exact medians per group, without bringing a group together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(
    rows: DataFrame, keys: list[str], value: str, *measures: Column, accuracy: int = 10_000
) -> DataFrame:
    """Per group, ``n`` non-NULL values and their exact ``median`` (the mean of the two middle ones when even).

    Approximate quantiles just below and above the middle, which merge
    map-side, bracket the median. Only values inside the bracket, about
    ``6 / accuracy`` of a group, are then put in order, each distinct value
    once; everything below is a count. NULL keys form a group of their own; a
    group without values has ``n`` 0 and a NULL median. ``measures`` are further
    aggregates to return, computed in the first pass.
    """
    margin = 2.0 / accuracy
    bracket = rows.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy).alias("_bracket"),
        *measures,
    )
    known = bracket.select(*[F.col(k).alias(f"_{k}") for k in keys], "n", "_bracket")
    same: Column = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    inside = F.when(F.col(value) >= F.col("_bracket")[0], F.col(value))  # NULL: below the bracket
    counts = (
        rows.where(F.col(value).isNotNull())
        .join(known, same)
        .where(F.col(value) <= F.col("_bracket")[1])
        .groupBy(*keys, "n", inside.alias("_value"))
        .agg(F.count(F.lit(1)).alias("_count"))
    )
    upto = F.sum("_count").over(
        Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_value")).rowsBetween(Window.unboundedPreceding, 0)
    )

    def holds(rank: Column) -> Column:
        return ((F.col("_upto") >= rank) & (F.col("_upto") - F.col("_count") < rank)).cast("int")

    n = F.col("n")
    middles = holds(F.floor((n + 1) / 2)) + holds(F.floor((n + 2) / 2))
    medians = (
        counts.withColumn("_upto", upto)
        .withColumn("_middles", middles)
        .where("_middles > 0")
        .groupBy(*[F.col(k).alias(f"_{k}") for k in keys])
        .agg((F.sum(F.col("_value") * F.col("_middles")) / 2).alias("median"))
    )
    return bracket.join(medians, same, "left").drop("_bracket", *[f"_{k}" for k in keys])
