"""Mixing sources to target weights by entropy balancing.

Each source gets a token target. Document rates stay as close as possible to
one in relative entropy while they meet the targets, which makes them
exponentials of the documents' size, tilted by one multiplier per source and
held at most at ``most`` copies. Newton iterations find the multipliers from
sums that Spark adds up per source. Rates are then rounded into whole copies,
and the small remainder is evened out with documents that fit into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immostat.llm.components import stored


def share_targets(totals: DataFrame, weights: list[int], most: int) -> DataFrame:
    """Sources (source, words) with their target, by weights that repeat in the order of the names, null last.

    Targets share the sum of all words. None exceeds ``most`` times its source;
    what is above is shared again by weight among the others.
    """
    ordered = stored(
        totals.repartitionByRange(F.col("source").isNull(), F.col("source"))
        .sortWithinPartitions(F.col("source").isNull(), F.col("source"))
        .withColumn("place", F.monotonically_increasing_id())
    )
    part = F.shiftright("place", 33)
    before = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = before.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(rank, F.lit(len(weights))) + 1).cast("int"))
    shared = stored(ordered.withColumn("part", part).join(before, "part").select("source", "words", weight.alias("weight")))
    left = total = shared.agg(F.sum("words")).first()[0] or 0
    level, full = 0.0, -1
    while total:
        # the level rises until the sources that it leaves below their limit take up the rest
        above = F.col("weight") * level >= most * F.col("words")
        n, taken, weight_left = shared.agg(
            F.count_if(above), F.sum(F.when(above, most * F.col("words")).otherwise(0)), F.sum(F.when(~above, F.col("weight")))
        ).first()
        if n == full or not weight_left:
            break
        full, left = n, total - taken
        level = left / weight_left
    return shared.select("source", "words", F.least(F.col("weight") * F.lit(float(level)), most * F.col("words")).alias("target"))


def balance(sizes: DataFrame, targets: DataFrame, most: int, rounds: int = 60) -> DataFrame:
    """Targets with ``tilt``: a document of size x gets the rate min(most, exp(tilt * x))."""
    positive = sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    unit = positive.groupBy("source").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("unit"), F.min("size").alias("least"))
    positive = stored(positive)
    least = F.col("least") / F.col("unit")
    # at the ends of this range all rates are too low, and too high
    low = F.least(F.lit(0.0), F.log(F.greatest("target", F.lit(1e-9)) / F.col("words"))) / least
    state = stored(
        targets.join(unit, "source", "left")
        .select("source", "target", "unit", low.alias("low"), (F.log(F.lit(float(most))) / least).alias("high"), F.lit(0.0).alias("tilt"))
    )
    for _ in range(rounds):
        x = F.col("size") / F.col("unit")
        rate = F.exp(F.least(F.col("tilt") * x, F.log(F.lit(float(most)))))
        slope = F.when(F.col("tilt") * x < F.log(F.lit(float(most))), rate * x).otherwise(0.0)
        sums = positive.join(state, "source").groupBy("source").agg(
            F.sum(F.col("n") * F.col("size") * rate).alias("words"), F.sum(F.col("n") * F.col("size") * slope).alias("slope")
        )
        gap = F.col("words") - F.col("target")
        low, high = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")), F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.try_divide(gap, F.col("slope"))
        tilt = F.when((step > low) & (step < high), step).otherwise((low + high) / 2)
        close = F.abs(gap) <= 1e-6 * F.col("target") + 1e-6
        state = stored(
            state.join(sums, "source").select(
                "source", "target", "unit", low.alias("low"), high.alias("high"), F.when(close, F.col("tilt")).otherwise(tilt).alias("tilt"), close.alias("close")
            )
        )
        if state.where(~F.col("close")).isEmpty():
            break
    return state.select("source", "target", "unit", "tilt")


def _even_out(mixed: DataFrame, most: int) -> DataFrame:
    """One copy more, or less, of documents that fit into what their source lacks, or has too much.

    Documents are only ever gathered by source and part, so a source with most of the rows is spread over all parts.
    """
    taken = mixed.groupBy("source", "part").agg(F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("n"))
    gap = F.col("target") - F.sum("n").over(Window.partitionBy("source"))
    rows = mixed.join(taken.select("source", "part", gap.alias("gap")), ["source", "part"])
    step = F.when(F.col("gap") > 0, 1).otherwise(-1)
    fits = (F.col("size") > 0) & (F.col("size") <= F.abs("gap")) & (F.col("copies") + step).between(0, most)
    rows = stored(rows.withColumn("step", F.when(fits, step).otherwise(0)))
    size = F.abs("step") * F.col("size")
    before = rows.groupBy("source", "part").agg(F.sum(size).alias("n"))
    before = before.select("source", "part", (F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n")).alias("before"))
    order = Window.partitionBy("source", "part").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("before") + F.sum(size).over(order)
    return rows.join(before, ["source", "part"]).select(
        *[c for c in mixed.columns if c != "copies"],
        (F.col("copies") + F.when(reached <= F.abs("gap"), F.col("step")).otherwise(0)).alias("copies"),
    )


def mix_sources(docs: DataFrame, weights: list[int] | None = None, most: int = 3) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies.

    ``docs`` has doc_id, source and text. Size is the number of words. Sources
    in the order of their names, null last, weigh ``weights`` (5, 2, 1) in turn
    and share as many words as there are; a source gives at most ``most`` times
    its words. Null and empty texts have size 0 and are not taken. Copies are
    drawn by a hash of the document, so reruns agree.
    """
    weights = weights or [5, 2, 1]
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    # names get a prefix so that a null source is a name too
    name = F.when(F.col("source").isNotNull(), F.concat(F.lit("="), F.col("source"))).otherwise("")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = docs.select("doc_id", name.alias("source"), words.alias("size"))
    sizes = sizes.withColumn("draw", F.pmod(F.xxhash64("doc_id", "source", "size"), F.lit(1 << 40)) / float(1 << 40))
    sizes = stored(sizes.withColumn("part", F.pmod(F.xxhash64("draw"), F.lit(parts))))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("words"))
    plain = F.when(F.col("source") != "", F.col("source"))
    targets = share_targets(totals.select(plain.alias("source"), "words"), weights, most)
    targets = stored(targets.withColumn("source", F.coalesce("source", F.lit(""))))
    tilts = balance(sizes, targets, most).select("source", "unit", "tilt")
    rate = F.coalesce(F.exp(F.least(F.col("tilt") * F.col("size") / F.col("unit"), F.log(F.lit(float(most))))), F.lit(0.0))
    copies = F.when(F.col("size") > 0, F.least(F.floor(rate + 1e-9 + F.col("draw")), F.lit(most))).otherwise(0).cast("int")
    known = targets.withColumnRenamed("words", "source_size").join(tilts, "source", "left")
    known = sizes.select("source", "part").distinct().join(known, "source")
    mixed = sizes.join(known, ["source", "part"]).select(
        "doc_id", "source", "part", "size", "source_size", "target", "draw", copies.alias("copies")
    )
    for _ in range(3):
        mixed = _even_out(mixed, most)
    return mixed.select(
        "doc_id", F.when(F.col("source") != "", F.substring("source", 2, 1 << 30)).alias("source"), "size", "source_size", "target", "copies"
    )
