"""Running totals over a whole table in order, without bringing it into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immostat.llm.components import stored


def with_total_before(rows: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Adds ``name``, the sum of ``value`` over all earlier rows in ``order``.

    The rows are dealt by range and stored with the number of their range, so
    a task that is run again finds the same ranges. Each range then adds the
    totals of the ranges before it, one number per range. ``order`` should
    tell all rows apart, or a run of equal ones stays in one range.
    """
    dealt = stored(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    totals = dealt.groupBy("_range").agg(F.sum(value).alias("_total"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.join(F.broadcast(offsets), "_range")  # one row per shuffle partition
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_range", "_offset")
    )
