"""Credentials in texts, told apart by who owns the places where they occur.

Candidates are found by pattern. A value that many owners hold, or very many
repositories of few owners, is a copied example; others look live. Ownership is counted
over the whole corpus by the values' hashes, first per owner and then per
value, so a value that stands everywhere never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostat.llm.components import stored

ASSIGNED = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX_KEY = r"[0-9a-f]{24,}"
# any other long string of mixed characters
OPAQUE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}={0,2}"
KINDS = ["assign", "access", "hex", "opaque"]


def find_spans(text: Column, kind: str, pattern: str, group: int = 0) -> Column:
    """All matches as an array of (start, rank, kind, end, value); the end is exclusive, in code points."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string>>")
    steps = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("found"), values.alias("value"))

    def add(done: Column, step: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + F.length(step["gap"])
        span = F.struct(
            start.alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            F.lit(kind).alias("kind"),
            (start + F.length(step["found"])).alias("end"),
            step["value"].alias("value"),
        )
        return F.concat(done, F.array(span))

    return F.when(text.rlike(pattern), F.aggregate(steps, none, add)).otherwise(none)


def describe(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas in the order of their start, then of their kind."""
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", example_owners: int = 3) -> DataFrame:
    """One row per document with the credentials in it.

    ``docs`` has doc_id, text, and the columns that name the repository and its
    owner. Returns doc_id, ``base`` and ``spans`` (arrays of start, rank, kind,
    end, value), ``live`` (the values that are no copied examples) and
    ``examples`` (the spans of those that are). An example weighs
    ``example_owners`` or more: each owner weighs one, and ten times as many
    repositories per owner weigh as much as one owner more. ``base`` holds assigned values of six or more characters,
    access keys of 20 and hexadecimal keys of 24. ``spans`` adds other opaque
    strings of 24 or more mixed characters outside these. A null text has none; a null owner counts as one owner.
    """
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(find_spans(text, "assign", ASSIGNED, 2), lambda s: F.length(s["value"]) >= 6)
    access = F.filter(find_spans(text, "access", ACCESS_KEY), lambda s: F.length(s["value"]) >= 20)
    is_mixed = lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]")
    mixed = F.filter(find_spans(text, "opaque", OPAQUE), is_mixed)
    found = stored(
        docs.select(
            "doc_id",
            F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
            F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
            F.monotonically_increasing_id().alias("row"),
            F.concat(assigned, access, find_spans(text, "hex", HEX_KEY)).alias("base"),
            mixed.alias("mixed"),
        )
    )
    inside = lambda s: F.exists("base", lambda b: (s["start"] < b["end"]) & (b["start"] < s["end"]))
    spans = F.concat("base", F.filter("mixed", lambda s: ~inside(s)))
    candidates = found.select("row", "repository", "owner", F.explode(spans).alias("span")).withColumn("value", F.xxhash64("span.value"))
    owners = (
        candidates.select("value", "owner", "repository").distinct()
        .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    example = F.col("owners") + F.log10(F.col("repositories") / F.col("owners")) >= example_owners
    held = candidates.join(owners, "value").groupBy("row").agg(
        F.collect_set(F.when(~example, F.col("span.value"))).alias("live"),
        F.collect_list(F.when(example, F.col("span"))).alias("examples"),
        F.max("owners").alias("most_owners"),
    )
    return found.join(held, "row", "left").select(
        "doc_id",
        "base",
        spans.alias("spans"),
        F.coalesce("live", F.array().cast("array<string>")).alias("live"),
        F.coalesce("examples", F.array().cast(found.schema["base"].dataType)).alias("examples"),
        F.coalesce("most_owners", F.lit(0)).alias("most_owners"),
    )
