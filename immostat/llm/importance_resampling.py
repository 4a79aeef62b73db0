"""Draws the documents that look most like a target collection.

Every run of words is a feature, and features fall into buckets by their
CRC-32. A bucket that the target uses more than the corpus has a positive
gain, and a document's weight is the sum of its features' gains: the logarithm
of how much likelier the target is to have produced it. Adding Gumbel noise and
taking the highest scores draws without replacement in proportion to the weights.

CRC-32 goes byte by byte, which is slow for one feature at a time. So the
distinct features of a piece of the table are grouped by length into matrices
of bytes, and one step per column moves the CRCs of a whole matrix on.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immostat.llm.byte_words import byte_class, code_words
from immostat.llm.global_order import with_total_before
from immostat.llm.word_arrays import in_pieces

# digits, letters (A-Z are read as a-z) and everything beyond ASCII
WORD_BYTES = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
MATRIX_BYTES = 1 << 20
LONG_FEATURE = 256


def _crc_steps() -> np.ndarray:
    """What one byte does to a CRC-32, for each of its 256 values."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


CRC_STEPS = _crc_steps()


def crc32_of_all(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each byte range of ``data``.

    Ranges of equal length form a matrix with a row each. The few that are
    longer than ``LONG_FEATURE`` would make matrices of many columns and hardly
    any rows; they are done one by one.
    """
    found = np.zeros(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    bounds = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        length = int(lengths[order[low]])
        if length > LONG_FEATURE:
            for k in order[low:high]:
                found[k] = zlib.crc32(data[starts[k] : starts[k] + length])
            continue
        step = max(1, MATRIX_BYTES // max(length, 1))
        for first in range(low, high, step):
            rows = order[first : min(first + step, high)]
            matrix = data[starts[rows] + np.arange(length)[:, None]]  # one line per column, to read them in order
            crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
            for column in matrix:
                crc = CRC_STEPS[(crc ^ column) & 0xFF] ^ (crc >> 8)
            found[rows] = ~crc
    return found


def feature_buckets(texts: pa.Array | pa.ChunkedArray, max_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and row of every feature of the texts, and the number of words of each row.

    Features are the runs of 1 to ``max_words`` consecutive words of a text,
    joined by one space. Each distinct one is hashed once per piece.
    """
    words = code_words(texts, WORD_BYTES)
    row_of, n = words.row_of, len(words.codes)
    lengths = np.diff(np.frombuffer(words.distinct.buffers()[1], np.int64)[: len(words.distinct) + 1]) if n else np.zeros(0, np.int64)
    spelled = np.frombuffer(words.distinct.buffers()[2], np.uint8) if n else np.zeros(0, np.uint8)
    found, rows = [], []
    codes = words.codes
    for size in range(1, max_words + 1):
        at = np.arange(max(n - size + 1, 0))
        at = at[row_of[at] == row_of[at + size - 1]]
        if size > 1:
            # a run is told by the run without its last word, and that word
            pairs = codes[at] * len(words.distinct) + words.codes[at + size - 1]
            codes = np.zeros(n, np.int64)
            distinct, first, codes[at] = np.unique(pairs, return_index=True, return_inverse=True)
            data, starts, sizes = _spell(spelled, lengths, words.codes[at[first, None] + np.arange(size)])
        else:
            data, starts, sizes = spelled, np.cumsum(lengths) - lengths, lengths
        bucket = crc32_of_all(data, starts, sizes) % np.uint32(buckets)
        found.append(bucket[codes[at]])
        rows.append(row_of[at])
    return np.concatenate(found).astype(np.int64), np.concatenate(rows), np.diff(words.rows)


def _spell(spelled: np.ndarray, lengths: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of runs of word numbers, joined by one space, with the start and length of each."""
    starts = np.cumsum(lengths) - lengths
    flat = runs.ravel()
    size = lengths[flat] + 1
    ends = np.cumsum(size)
    data = np.full(ends[-1] if len(ends) else 0, 32, np.uint8)
    place = np.arange(len(data)) - np.repeat(ends - size, size)
    letter = place < np.repeat(size - 1, size)
    data[letter] = spelled[(np.repeat(starts[flat], size) + place)[letter]]
    total = size.reshape(runs.shape).sum(axis=1)
    return data, np.cumsum(total) - total, total - 1


def bucket_counts(docs: DataFrame, max_words: int, buckets: int) -> np.ndarray:
    """How often the texts use each bucket. Every task adds up its own texts, so ``buckets`` rows come back."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for piece in in_pieces(batches, "text"):
            totals += np.bincount(feature_buckets(piece.column("text"), max_words, buckets)[0], minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    counted = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, np.int64)
    for row in counted.collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the corpus, one added to each count."""
    size, goal = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log(float((t + 1) * size) / float((s + 1) * goal))) for s, t in pairs], np.int64)


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel draw that depends on the seed and the id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    max_words: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents so that they follow the texts of ``target``.

    Returns one row per row of ``docs`` (doc_id, text; other columns are not
    read): doc_id, n_features, weight, score, and rank, which counts from 1 in
    order of score and is NULL for documents not drawn. Only texts of
    ``min_words`` words take part; ties go to the smaller id. Null and empty
    texts have no features and weight 0. Repeated rows take part each by
    itself, with equal scores. Without target texts all buckets still get a
    gain, from the corpus alone. An empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, max_words, buckets), bucket_counts(target, max_words, buckets))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in in_pieces(batches, "text"):
            bucket, row, words = feature_buckets(piece.column("text"), max_words, buckets)
            order = np.argsort(row, kind="stable")
            total = np.concatenate([[0], np.cumsum(gains[bucket[order]])])
            ends = np.searchsorted(row[order], np.arange(piece.num_rows + 1))
            columns = [piece.column("doc_id"), np.diff(ends), words, total[ends[1:]] - total[ends[:-1]]]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], weighed.names)

    weighed = T.StructType([docs.schema["doc_id"], *[T.StructField(n, T.LongType()) for n in ("n_features", "n_words", "weight")]])
    scored = docs.select("doc_id", "text").mapInArrow(weigh, weighed)
    takes_part = (F.col("n_words") >= min_words).cast("long")
    scored = scored.withColumn("score", F.col("weight") + _gumbel_noise(F.col("doc_id"), seed)).withColumn("_in", takes_part)
    order = [F.desc("_in"), F.desc("score"), F.asc_nulls_last("doc_id")]
    placed = with_total_before(scored, order, "_in", "_before")
    drawn = F.floor(percent * placed.agg(F.sum("_in")).scalar() / 100)
    rank = F.when((F.col("_in") == 1) & (F.col("_before") < drawn), F.col("_before") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
