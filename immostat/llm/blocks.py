"""Blocks of documents that exchange 64-bit keys by hash range.

Corpus-wide questions about n-grams ("who has this one first?", "does another
document have it?") are asked block by block: a block sends each of its
distinct keys once to the part that owns the key, and the part answers in the
order in which the keys came. A key that a third of all documents share thus
costs one entry per block, and no task holds more than a block or a part.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 12 << 20


def count_blocks(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> int:
    """Blocks for about ``block_bytes`` of text each, and no fewer than the session's shuffle partitions."""
    total = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / block_bytes))


def into_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """Documents (doc_id, text) with their block, each block in one partition."""
    key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    return docs.select("doc_id", "text", key.alias("block")).repartition(blocks, "block")


def by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Order that groups keys by the part that owns them, and the parts + 1 bounds in it."""
    part = (keys % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    return order, np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])
