"""Each text operator applied to its whole table; every function takes (spark, source root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.llm.benchmark_leaks import find_leaks
from immostat.llm.chat_tree import format_conversations, read_conversations
from immostat.llm.copied_passages import copied_passages
from immostat.llm.importance_resampling import resample_to_target
from immostat.llm.jaccard_regions import similar_documents
from immostat.llm.language_mixture import identify_languages
from immostat.llm.license_scan import scan_licenses
from immostat.llm.line_chunks import remove_repeated_chunks
from immostat.llm.page_templates import extract_main_text
from immostat.llm.quality_rules import judge_quality
from immostat.llm.secret_ownership import describe, find_secrets
from immostat.llm.source_divergence import source_divergence as compare_sources
from immostat.llm.source_mixing import mix_sources


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, root, "pages"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the multi-line chunks that an earlier document has."""
    docs = table(spark, root, "documents")
    return remove_repeated_chunks(docs.select("doc_id", "text")).select("doc_id", "n_removed_lines", "text")


def copied_words(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document are copied from earlier ones, and a digest of the others."""
    found = copied_passages(table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "factors")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, also with other values in their slots."""
    return find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by kind, their places, and how many look live."""
    found = find_secrets(table(spark, root, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    count = {kind: F.size(kinds) - F.size(F.array_remove(kinds, kind)) for kind in ("assign", "access", "hex")}
    return found.select(
        "doc_id",
        *[n.cast("long").alias(f"n_{kind}") for kind, n in count.items()],
        F.sha2(describe(F.col("base")), 256).alias("base_sha256"),
        describe(F.col("spans")).alias("spans"),
        describe(F.col("examples")).alias("examples"),
        F.size("live").cast("long").alias("n_live"),
    )


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; ``held_out`` marks the rest."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return similar_documents(table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mixture of the sources takes from every document."""
    mixed = mix_sources(table(spark, root, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    judged = judge_quality(table(spark, root, "documents"), table(spark, root, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document states."""
    return scan_licenses(table(spark, root, "documents"))


def target_sample(spark: SparkSession, root: str) -> DataFrame:
    """The tenth of the documents that follows the benchmark texts, by rank, and the weight of every document."""
    return resample_to_target(table(spark, root, "documents"), table(spark, root, "benchmark"), percent=10)


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the typical words of each."""
    return compare_sources(table(spark, root, "documents"), min_docs=30)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of every conversation, as read back from the prefix forest of all of them."""
    found = read_conversations(format_conversations(conversations))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
