"""Languages of a document as a mixture, by expectation-maximisation.

Each language is a table of letter n-gram frequencies learned from labelled
texts. The words of a document are draws from a mixture of languages;
expectation-maximisation finds the proportions. Among nested sets of the
strongest languages, the one with the best likelihood after a penalty for its
size wins, so a stray loanword adds no language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat.llm.word_arrays import in_pieces

TABLE_BITS = 16
# bytes of lower-case words; all others separate words
IS_LETTER = np.zeros(256, bool)
IS_LETTER[97:123] = True
IS_LETTER[128:] = True


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Table places of all four-byte n-grams, which of them count, where words begin, and each text's words."""
    encoded = [text.lower().encode() for text in texts]
    data = np.frombuffer(b" " + b" ".join(encoded) + b"    ", np.uint8)
    data = np.where(IS_LETTER[data], data, 0).astype(np.uint32)
    code = data[:-3] * np.uint32(0x9E3779B1)
    for k, factor in enumerate((0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F), 1):
        code += data[k : len(data) - 3 + k] * np.uint32(factor)
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - TABLE_BITS)
    inside = data[:-3] > 0
    begins = np.flatnonzero(~inside[:-1] & inside[1:])  # the separator before a word belongs to it
    counts = inside.copy()
    counts[begins] = True
    offsets = np.cumsum([0] + [len(x) + 1 for x in encoded])
    return code, counts, begins, np.searchsorted(begins, offsets)


def learn_languages(labelled: DataFrame, sample: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Languages and their log-frequencies per n-gram place, from at most about ``sample`` labelled texts.

    ``labelled`` has doc_id, text and lang. Each language gives as many texts
    as the others, or all if it has fewer. They are drawn by a hash, so reruns
    agree.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = labelled.groupBy(F.col("lang").alias("language")).agg(F.count("*").alias("size"))
    left, most = sample, 0.0
    counts = sorted(row["size"] for row in sizes.collect())
    for k, size in enumerate(counts):
        most = left / (len(counts) - k)
        if size > most:
            break
        left, most = left - size, float(size)
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) < F.lit(most) / F.col("size") * (1 << 40)
    chosen = labelled.join(F.broadcast(sizes), F.col("lang") == F.col("language")).where(drawn)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in in_pieces(batches, "text"):
            names = np.array(batch.column("lang").to_pylist(), object)
            texts = np.array(batch.column("text").to_pylist() + [None], object)[:-1]
            for name in set(names):
                code, counts, _, _ = _grams(list(texts[names == name]))
                found = np.bincount(code[counts], minlength=1 << TABLE_BITS)
                totals[name] = totals.get(name, 0) + found
        for name, found in totals.items():
            at = np.flatnonzero(found)
            yield pa.record_batch([pa.array([name] * len(at)), pa.array(at), pa.array(found[at])], ["lang", "place", "n"])

    rows = (
        chosen.select("text", "lang").repartition(8).mapInArrow(count, "lang string, place long, n long")
        .groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas()
    )
    names = sorted(set(rows["lang"]))
    table = np.full((len(names), 1 << TABLE_BITS), 0.5)
    table[np.searchsorted(names, rows["lang"]), rows["place"]] += rows["n"]
    return names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _mixture(chance: np.ndarray, rows: np.ndarray, begins: np.ndarray, allowed: np.ndarray, rounds: int):
    """Proportions per text by expectation-maximisation, and the log-likelihood they reach."""
    share = allowed / allowed.sum(axis=1, keepdims=True)
    length = np.diff(np.append(begins, len(rows)))[:, None]
    for _ in range(rounds):
        weighed = chance * share[rows]
        weighed /= weighed.sum(axis=1, keepdims=True)
        share = np.add.reduceat(weighed, begins) / length
    return share, np.add.reduceat(np.log((chance * share[rows]).sum(axis=1)), begins)


def infer_mixtures(texts: list[str], table: np.ndarray, rounds: int = 8, penalty: float = 1.0) -> np.ndarray:
    """Proportion of each language in each text; all zero where a text has no word."""
    code, counts, begins, bounds = _grams(texts)
    shares = np.zeros((len(texts), len(table)))
    filled = np.flatnonzero(np.diff(bounds))
    if not len(filled) or not len(table):
        return shares
    likelihood = np.stack([np.add.reduceat(np.where(counts, row[code], np.float32(0)), begins) for row in table], axis=1)
    # a floor keeps a misspelt word from ruling a language out
    chance = np.exp(likelihood - likelihood.max(axis=1, keepdims=True)).astype(np.float64) + 1e-4
    rows = np.repeat(np.arange(len(filled)), np.diff(bounds)[filled])
    first = bounds[:-1][filled]
    share, _ = _mixture(chance, rows, first, np.ones((len(filled), len(table))), rounds)
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    length = np.diff(bounds)[filled]
    best = np.full(len(filled), -np.inf)
    for size in range(1, len(table) + 1):
        cost = penalty * (size - 1) * np.log(length + 1)
        # no word is likelier than in its best language, so the other texts cannot gain by a larger set
        gain = length * np.log(1 + 1e-4) - cost > best
        if not gain.any():
            break
        n = length[gain]
        start = np.where(rank[gain] < size, share[gain] + 1e-6, 0.0)
        found, reached = _mixture(
            chance[gain[rows]], np.repeat(np.arange(len(n)), n), np.cumsum(n) - n, start, rounds if size > 1 else 1
        )
        reached = reached - cost[gain]
        better = reached > best[gain]
        at = np.flatnonzero(gain)[better]
        best[at] = reached[better]
        shares[filled[at]] = found[better]
    return shares


def identify_languages(docs: DataFrame, labelled: DataFrame, sample: int = 20_000) -> DataFrame:
    """One row per document: doc_id, lang_pred, score, and the mixture of languages in its text.

    ``score`` is the proportion of the predicted language. A null text, or one
    without a letter, is ``und`` with score 0, as is every text when nothing
    is labelled. Only the text of a document decides.
    """
    names, table = learn_languages(labelled, sample)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text", 2 << 20):
            texts = [text if text and any(map(str.isalpha, text)) else "" for text in batch.column("text").to_pylist()]
            shares = infer_mixtures(texts, table)
            found = shares.sum(axis=1) > 0 if names else np.zeros(len(texts), bool)
            top = shares.argmax(axis=1) if names else np.zeros(len(texts), int)
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array([names[k] if ok else "und" for k, ok in zip(top, found)], pa.string()),
                    pa.array([min(float(s[k]), 1.0) if ok else 0.0 for s, k, ok in zip(shares, top, found)], pa.float64()),
                    pa.array(
                        [[(names[k], float(s[k])) for k in np.flatnonzero(s > 0.01)] for s in shares],
                        pa.map_(pa.string(), pa.float64()),
                    ),
                ],
                ["doc_id", "lang_pred", "score", "mixture"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, mixture map<string, double>"
    )
