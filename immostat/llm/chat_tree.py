"""Conversations as a prefix tree of formatted turns, for training on shared beginnings once.

Conversations that begin with the same turns share these turns' tokens. The
trees of all conversations are laid out depth-first in one sequence: each
conversation adds a branch, the tokens of its turns that no earlier one has. A
branch starts at a place in that sequence, continues the position ids of its
conversation, and attends to itself and to the intervals of its ancestors.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Where a role
or a text holds a control string itself, a backslash after its first character
breaks it, and reading takes the backslash away again. Tokens are the UTF-8
bytes of the formatted text, as byte-level models read them.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immostat.llm.components import stored
from immostat.llm.global_order import with_total_before

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings with a meaning of their own in this or another common template.
CONTROLS = (START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_FIRST = "([" + re.escape("".join(sorted({c[0] for c in CONTROLS}))) + "])"
_REST = r"(?=\\*(?:" + "|".join(re.escape(c[1:]) for c in CONTROLS) + "))"


def escape(text: Column) -> Column:
    """One more backslash after the first character of every control string, broken or not."""
    return F.regexp_replace(text, _FIRST + _REST, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _FIRST + r"\\" + _REST, "$1")


_STEP = T.StructType([T.StructField("node", T.StringType()), *[T.StructField(n, T.LongType()) for n in ("position", "size")]])


@F.pandas_udf(T.ArrayType(_STEP))
def _path(turns: pd.Series) -> pd.Series:
    """Every turn with a digest of the conversation up to it, and the tokens before it."""
    paths = []
    for conversation in turns:
        digest, position, path = hashlib.md5(), 0, []
        for turn in conversation:
            digest.update(turn["digest"].encode())
            path.append({"node": digest.hexdigest(), "position": position, "size": turn["size"]})
            position += turn["size"]
        paths.append(path)
    return pd.Series(paths)


def _formatted(conversations: DataFrame) -> DataFrame:
    """(branch, conv_id, turn, role, digest, segment, learn_from, learn_to) of every row.

    The bytes of a segment from ``learn_from`` up to ``learn_to`` are what a
    model learns to write: the text of an assistant.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(START), escape(role), F.lit(SEPARATOR))
    rows = conversations.select(
        F.coalesce(F.concat(F.lit("c"), F.col("conv_id").cast("string")), F.lit("")).alias("branch"),
        "conv_id",
        "turn",
        role.alias("role"),
        head.alias("head"),
        escape(text).alias("body"),
    )
    begin = F.when(F.col("role") == "assistant", F.octet_length("head")).otherwise(0)
    return rows.select(
        "branch",
        "conv_id",
        "turn",
        "role",
        F.concat("head", "body", F.lit(END)).alias("segment"),
        begin.alias("learn_from"),
        (begin + F.when(F.col("role") == "assistant", F.octet_length("body")).otherwise(0)).alias("learn_to"),
    ).withColumn("digest", F.md5("segment"))


def _layout(turns: DataFrame) -> DataFrame:
    """Where each conversation's branch lies in the forest; works on digests and lengths only."""
    turn = F.struct("turn", "role", "digest", F.octet_length("segment").cast("long").alias("size"))
    paths = turns.groupBy("branch").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    paths = paths.select("branch", _path("turns").alias("path"), F.lit(1).alias("one"))

    # in order of their paths, conversations with a common beginning are neighbours
    placed = with_total_before(paths, [F.col("path.node"), F.col("branch")], "one", "place")
    before = placed.select((F.col("place") + 1).alias("place"), F.col("path.node").alias("before"))
    shared = F.size(F.array_intersect(F.col("path.node"), F.coalesce("before", F.array().cast("array<string>"))))
    joined = placed.join(before, "place", "left").select("branch", "place", "path", shared.alias("n_shared"))
    own = F.expr("slice(path, n_shared + 1, size(path) - n_shared)")
    length = F.aggregate(own, F.lit(0).cast("long"), lambda total, t: total + t["size"])
    position = F.aggregate(F.slice("path", 1, F.col("n_shared")), F.lit(0).cast("long"), lambda total, t: total + t["size"])
    branches = with_total_before(
        joined.select("*", length.alias("length"), position.alias("position")), [F.col("place")], "length", "start"
    )

    # the turns that a conversation shares lie in the branches of earlier ones
    nodes = branches.select("branch", (F.col("start") - F.col("position")).alias("shift"), F.explode(own).alias("t")).select(
        "t.node", F.col("branch").alias("ancestor"), (F.col("shift") + F.col("t.position")).alias("start"), "t.size"
    )
    used = branches.select("branch", F.explode(F.slice("path.node", 1, F.col("n_shared"))).alias("node"))
    intervals = stored(
        used.join(nodes, "node")
        .groupBy("branch", "ancestor")
        .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("size")).alias("stop"), F.count(F.lit(1)).alias("turns"))
    )
    attends = intervals.groupBy("branch").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop", "ancestor", "turns"))).alias("attends")
    )
    attended = intervals.select(F.col("ancestor").alias("branch"), F.lit(True).alias("has_children")).distinct()
    return (
        branches.join(attends, "branch", "left")
        .join(attended, "branch", "left")
        .select(
            "branch",
            F.col("path")[0]["node"].alias("tree"),
            "start",
            "length",
            "position",
            "n_shared",
            F.coalesce("attends", F.array().cast(attends.schema["attends"].dataType)).alias("attends"),
            F.coalesce("has_children", F.lit(False)).alias("has_children"),
        )
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """The prefix forest of all conversations (conv_id, turn, role, text), one branch per conversation.

    Returns conv_id, branch (its key), tree (conversations with the same first
    turn have the same), start and length (the branch's tokens in the forest's
    depth-first sequence), position (the position id of its first token),
    attends (the intervals of its ancestors in that sequence, with their
    branches and numbers of turns), has_children, and segments, the formatted
    turns that the branch adds, with the bytes to learn of each.

    A conversation that an earlier one contains adds no tokens. Turns are read
    in order of turn, then role, then digest; nulls come first, and a null role
    or text is empty. Repeated rows are turns of their own. Rows without conv_id
    form one conversation. Other columns are not read, and an empty table gives an empty forest.
    """
    turns = _formatted(conversations)
    # all columns in one struct, so that each reader of the forest needs the same shuffle and Spark runs it once
    segment = F.struct("turn", "role", "digest", "conv_id", "segment", "learn_from", "learn_to")
    texts = turns.groupBy("branch").agg(F.sort_array(F.collect_list(segment)).alias("all"))
    own = F.transform(
        F.expr("slice(all, n_shared + 1, size(all) - n_shared)"),
        lambda t: F.struct(t["segment"].alias("segment"), t["learn_from"].alias("learn_from"), t["learn_to"].alias("learn_to")),
    )
    placement = ["tree", "start", "length", "position", "attends", "has_children"]
    conv_id = F.col("all")[0]["conv_id"].alias("conv_id")
    return texts.join(_layout(turns), "branch").select("branch", conv_id, *placement, own.alias("segments"))


def read_conversations(forest: DataFrame) -> DataFrame:
    """Conversations as the forest holds them: conv_id, formatted, turns (role, text) and learned.

    ``formatted`` is what a model reads for the conversation, ancestors first;
    ``learned`` are the texts that it learns to write. Only branches that
    others attend to are moved.
    """
    wanted = forest.where(F.size("attends") > 0).select("branch", F.explode("attends").alias("a"))
    ancestors = forest.where("has_children").select(F.col("branch").alias("ancestor"), F.col("segments").alias("text"))
    earlier = (
        wanted.select("branch", "a.*")
        .join(ancestors, "ancestor")
        .groupBy("branch")
        .agg(F.sort_array(F.collect_list(F.struct("start", F.slice("text", 1, F.col("turns").cast("int")).alias("text")))).alias("earlier"))
    )
    whole = F.when(F.col("earlier").isNull(), F.col("segments")).otherwise(F.concat(F.flatten("earlier.text"), "segments"))
    found = forest.select("branch", "conv_id", "segments").join(earlier, "branch", "left").select("conv_id", whole.alias("whole"))

    def between(segment: Column, first: str, last: str) -> Column:
        begin = F.instr(segment, first) + len(first)
        return unescape(F.substring(segment, begin, F.instr(segment, last) - begin))

    def learned(part: Column) -> Column:
        size = part["learn_to"] - part["learn_from"]
        return unescape(F.substring(part["segment"].cast("binary"), part["learn_from"] + 1, size).cast("string"))

    return found.select(
        "conv_id",
        F.array_join("whole.segment", "").alias("formatted"),
        F.transform(
            "whole.segment",
            lambda s: F.struct(between(s, START, SEPARATOR).alias("role"), between(s, SEPARATOR, END).alias("text")),
        ).alias("turns"),
        F.transform(F.filter("whole", lambda p: p["learn_to"] > 0), learned).alias("learned"),
    )
