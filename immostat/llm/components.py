"""Connected components of a link table, and the storage that cuts long plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat.session import shared_folder


def stored(df: DataFrame, rows: int | None = None) -> DataFrame:
    """The rows written to the cluster's checkpoint folder, so that later steps neither repeat nor lose them.

    Give about how many short ``rows`` there are to keep them in few files.
    """
    if rows is not None:
        df = df.coalesce(1 + rows // 50_000)
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node it can reach.

    Alternates large-star and small-star steps until every node hangs on its
    root: each step replaces links by links to the smallest known neighbour,
    so a long chain takes few steps. Links are joined by node; where one node
    has very many, adaptive execution splits that join. The joins are merge
    joins, since broadcasts of so many small tables would pile up in the driver.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    size = links.count()
    links = links.coalesce(1 + size // 50_000)
    while not _all_stars(links):
        least = links.union(links.select("b", "a")).groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m"))
        large = links.join(least.hint("merge"), "b").select("a", F.least("m", "b").alias("b"))
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        child = F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
        small = large.join(down.hint("merge"), "a").select(child.alias("a"), F.col("m").alias("b"))
        links = stored(small.distinct(), size)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def _all_stars(links: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has no other link, so that it hangs on its root."""
    ends = links.select("a", F.lit(1).alias("hangs")).union(links.select("b", F.lit(0)))
    return ends.groupBy("a").agg(F.sum("hangs").alias("hangs"), F.count("*").alias("n")).where("hangs > 0 and n > 1").isEmpty()
