"""Repeated multi-line passages, found as content-defined chunks of lines.

A hash that rolls over the hashes of neighbouring lines decides where a text
may be cut. From every line a chunk runs forward, and another one backward, to
the first cut that leaves enough words in it. The two directions leave
out different values of the hash, so each place is a cut for one of them. Where a chunk ends thus depends on
its own lines alone: a passage is cut alike wherever it stands, and lines added
around it shift nothing. Chunks whose digest occurs again are compared byte by
byte before any of their lines goes.

Short chunks are never formed, so lines that are common in unrelated texts, such
as the last two of many functions, stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostat.llm.components import stored

WORD = r"[^\x20\x09-\x0D]"
SPAN = 1 << 32  # a chunk's first and last line are one number: first * SPAN + last


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, also inside the lambdas of ``use``."""
    return F.element_at(F.transform(F.array(value), use), 1)


def first_line(span: Column) -> Column:
    return F.shiftright(span, 32).cast("int")


def last_line(span: Column) -> Column:
    return span.bitwiseAND(F.lit(SPAN - 1)).cast("int")


def passage(lines: Column, span: Column) -> Column:
    """The chunk's text."""
    return F.array_join(F.slice(lines, first_line(span) + 1, last_line(span) - first_line(span) + 1), "\n")


def digest(passage: Column) -> Column:
    return F.xxhash64(passage)


def chunk_spans(lines: Column, min_words: int, max_lines: int) -> Column:
    """The chunks that run forward and backward from each line with a word, as an array of distinct spans.

    Of the eight values that the lowest bits of the rolling hash of two lines
    take, each direction has one at which it may not cut.
    """
    measured = F.transform(
        lines, lambda line, at: F.struct(at.alias("at"), F.regexp_count(line, F.lit(WORD + "+")).alias("words"), F.xxhash64(line).alias("hash"))
    )

    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("words"), F.lit(0).cast("long").alias("hash"), F.lit(-1).alias("end"))

    def spans(filled: Column, uncut: int) -> Column:
        def grow(chunk: Column, line: Column) -> Column:
            n, words = chunk["n"] + 1, chunk["words"] + line["words"]
            cut = (n > 1) & (chunk["hash"].bitwiseXOR(line["hash"]).bitwiseAND(F.lit(7)) != uncut)
            end = F.when((cut & (words >= min_words)) | (n == max_lines), line["at"]).otherwise(-1)
            longer = F.struct(n.alias("n"), words.alias("words"), line["hash"].alias("hash"), end.alias("end"))
            return F.when(chunk["end"] >= 0, chunk).otherwise(longer)

        def ends(line: Column, k: Column) -> Column:
            end = F.aggregate(F.slice(filled, k + 1, max_lines), none, grow, lambda chunk: chunk["end"])
            span = lambda e: F.least(line["at"], e).cast("long") * SPAN + F.greatest(line["at"], e)
            return let(end, lambda e: F.when(e >= 0, span(e)))

        return F.transform(filled, ends)

    def both(filled: Column) -> Column:
        return F.array_union(spans(filled, 0), let(F.reverse(filled), lambda backward: spans(backward, 1)))

    return F.array_compact(let(F.filter(measured, lambda line: line["words"] > 0), both))


def remove_repeated_chunks(docs: DataFrame, min_words: int = 13, max_lines: int = 16) -> DataFrame:
    """The documents with repeated passages removed from all but their first occurrence.

    ``docs`` has doc_id and text; all its columns come back, with the kept
    lines joined by newlines as text, and ``n_removed_lines`` (long) beside
    them. The first occurrence is that in the smallest doc_id. A chunk has two
    lines with a word in them at least, and ``min_words`` words or ``max_lines``
    such lines; repeats below that stay. A passage in which every two lines in
    a row have ``min_words`` words goes whole. One with shorter lines can keep some
    at its ends, or all if it has hardly more than ``min_words`` words.
    Where no word is left, the text is empty. A null text stays null;
    rows that are equal in doc_id and text keep or lose the same lines. Chunks
    that share a digest but not their bytes stay.
    """
    key = F.xxhash64("doc_id", "text").alias("key")

    def digests(lines: Column) -> Column:
        return F.transform(
            chunk_spans(lines, min_words, max_lines),
            lambda span: F.struct(digest(passage(lines, span)).alias("digest"), span.alias("span")),
        )

    chunks = docs.select(F.col("doc_id").alias("id"), key, F.explode(let(F.split("text", "\n"), digests)).alias("chunk"))
    chunks = chunks.select("chunk.digest", F.struct("id", "key", "chunk.span").alias("place"))
    repeated = chunks.groupBy("digest").agg(F.count("*").alias("n"), F.min("place").alias("first")).where("n > 1")
    # a chunk that shares a line with its own first occurrence would take that line away
    own = F.col("place.id").eqNullSafe(F.col("first.id")) & (F.col("place.key") == F.col("first.key"))
    later = ~(own & (first_line(F.col("place.span")) <= last_line(F.col("first.span"))))
    found = stored(chunks.join(repeated, "digest").select("place.key", "place.span", "digest", later.alias("later")).distinct())

    listed = found.groupBy("key").agg(F.collect_list(F.struct("digest", "span")).alias("chunks"))
    read = let(F.split("text", "\n"), lambda lines: F.transform("chunks", lambda c: F.struct(c["digest"], passage(lines, c["span"]).alias("bytes"))))
    differing = (
        docs.select(key, "text").join(listed, "key").select(F.inline(read)).toDF("digest", "bytes")
        .groupBy("digest").agg(F.min("bytes").alias("least"), F.max("bytes").alias("most"))
        .where("least <> most")
    )
    gone = F.flatten(F.collect_list(F.sequence(first_line(F.col("span")), last_line(F.col("span"))))).alias("gone")
    gone = found.where("later").join(differing, "digest", "left_anti").groupBy("key").agg(gone)
    marked = docs.select(F.struct("*").alias("row"), key).join(gone, "key", "left")

    def keep(lines: Column) -> Column:
        left = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone"), lambda i: F.get(lines, i))
        some = lambda kept: F.when(F.exists(kept, lambda line: line.rlike(WORD)), kept).otherwise(F.slice(kept, 1, 0))
        return let(left, lambda kept: let(some(kept), lambda k: F.struct(F.array_join(k, "\n").alias("text"), (F.size(lines) - F.size(k)).alias("n"))))

    kept = F.when(F.col("gone").isNotNull(), let(F.split("row.text", "\n"), keep))
    columns = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("text", "n_removed_lines")]
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.col("kept.text"))
    removed = F.coalesce("kept.n", F.lit(0)).cast("long")
    return marked.withColumn("kept", kept).select(*columns, text.alias("text"), removed.alias("n_removed_lines"))
