"""Quality rules whose cutoffs carry a guarantee against rejecting good documents.

Every document gets plain text measures and fixed base rules. Further rules
compare a ratio of these measures with a cutoff. Cutoffs are chosen on a
labelled holdout, per stratum and rule: from the loosest to the tightest, a
cutoff counts as safe while an exact binomial test shows that it rejects fewer
good documents than allowed; the sequence ends at the first failure. The
allowed share and the error probability are split over all rules and strata
(Bonferroni), so all guarantees hold together. Of the safe cutoffs the rule
takes the one that rejects most bad documents beyond the good ones it costs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostat.llm.components import stored
from immostat.llm.word_arrays import find_words, in_pieces, per_row, text_bytes

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

# cutoffs of the ratios, from the loosest to the tightest; a document is rejected above its cutoff
SHARES = [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01]
CUTOFFS = {
    "symbols": SHARES,
    "dup_lines": SHARES,
    "repeat_words": SHARES,
    "long_words": [40.0, 30.0, 25.0, 20.0, 17.0, 15.0, 13.0, 12.0, 11.0, 10.0, 9.0],
    "short_words": [-1.2, -1.5, -1.8, -2.0, -2.3, -2.6, -3.0, -3.3, -3.6],
}


def _ratios() -> dict[str, Column]:
    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbols": F.col("n_symbols") / letters,
        "dup_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_words": F.col("n_repeat_words") / words,
        "long_words": F.col("word_chars") / words,
        "short_words": -F.col("word_chars") / words,
    }


def _duplicate_lines(text: str | None) -> tuple[int, int]:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    return len(lines), len(lines) - len(set(lines))


def measure_texts(docs: DataFrame, *keep: str) -> DataFrame:
    """The text measures of every document, with the columns named in ``keep``.

    n_words; word_chars (code points in words); n_symbols (characters of
    ``#*$%&|<>``); n_lines (lines with a word); n_dup_lines (those equal to an
    earlier one); n_repeat_words (words in three-word windows that stand twice
    or more in the text). A null text measures as an empty one.
    """
    source = docs.select(*keep, "text")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[: len(keep)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            words = find_words(data, offsets)
            grams, at = words.ngrams(3)
            row = words.row_of[at]
            _, code, count = np.unique(
                grams + row.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03), return_inverse=True, return_counts=True
            )
            again = at[count[code] > 1]
            repeated = np.zeros(len(words.hashes), bool)
            for k in range(3):
                repeated[again + k] = True
            # continuation bytes start no character
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            length = characters[words.stops] - characters[words.starts]
            lines = np.array([_duplicate_lines(t) for t in batch.column("text").to_pylist()], np.int64).reshape(-1, 2)
            values = [
                words.counts,
                per_row(length, words.rows),
                per_row(np.asarray(IS_SYMBOL[data]), offsets),
                lines[:, 0],
                lines[:, 1],
                per_row(repeated, words.rows),
            ]
            columns = [batch.column(k) for k in range(len(keep))]
            yield pa.record_batch(columns + [pa.array(v, pa.int64()) for v in values], list(keep) + MEASURES)

    schema = ", ".join(([kept] if keep else []) + [f"{name} long" for name in MEASURES])
    return source.mapInArrow(measure, schema)


def binomial_tail(successes: int, trials: int, p: float) -> float:
    """Probability of at most ``successes`` in ``trials`` draws with chance ``p``."""
    if successes >= trials:
        return 1.0
    log = [
        math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1) + k * math.log(p) + (trials - k) * math.log1p(-p)
        for k in range(successes + 1)
    ]
    top = max(log)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in log))


def safe_cutoff(cutoffs: list[float], good: int, lost: list[int], caught: list[int], risk: float, error: float) -> float:
    """The chosen cutoff of one rule, infinite if none is safe or useful (see the module's text)."""
    best, gain = math.inf, 0
    for cutoff, bad_out, good_out in zip(cutoffs, caught, lost):
        if good_out > risk * good or binomial_tail(good_out, good, risk) > error:
            break
        if bad_out - good_out > gain:
            best, gain = cutoff, bad_out - good_out
    return best


def choose_cutoffs(measured: DataFrame, labels: DataFrame, risk: float, error: float) -> DataFrame:
    """One row per stratum with the cutoff of each rule, from labels (doc_id, quality 0 or 1)."""
    verdict = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = measured.where(~F.col("base_failed")).join(verdict, "doc_id")
    ratios = _ratios()
    good = F.col("quality") == 1
    sums = [F.count_if(good).alias("good")]
    for rule, cutoffs in CUTOFFS.items():
        sums.append(F.array(*[F.count_if(good & (ratios[rule] > c)) for c in cutoffs]).alias(f"{rule}_lost"))
        sums.append(F.array(*[F.count_if(~good & (ratios[rule] > c)) for c in cutoffs]).alias(f"{rule}_caught"))
    counted = stored(known.groupBy("stratum").agg(*sums))
    tests = max(counted.count(), 1) * len(CUTOFFS)

    def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame(
                {"stratum": frame["stratum"]}
                | {
                    f"{rule}_cutoff": [
                        safe_cutoff(cutoffs, int(n), list(lost), list(caught), risk / len(CUTOFFS), error / tests)
                        for n, lost, caught in zip(frame["good"], frame[f"{rule}_lost"], frame[f"{rule}_caught"])
                    ]
                    for rule, cutoffs in CUTOFFS.items()
                }
            )

    return counted.mapInPandas(choose, "stratum string, " + ", ".join(f"{rule}_cutoff double" for rule in CUTOFFS))


def judge_quality(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05, error: float = 0.05
) -> DataFrame:
    """One row per document: doc_id, the measures, base_failed, and kept.

    The base rules reject under 50 words, or more than half of the words in
    repeated windows. The other rules reject at most ``risk`` of a stratum's
    good documents, with probability ``1 - error`` for all strata together.
    Documents of a stratum without enough labels only face the base rules; a
    null stratum is one of its own. A document with several labels counts as
    bad if one says so; labels that are null are passed over.
    """
    named = docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(measure_texts(named, "doc_id", "stratum").withColumn("base_failed", failed))
    cutoffs = choose_cutoffs(measured, labels, risk, error)
    passed = ~F.col("base_failed")
    for rule, ratio in _ratios().items():
        passed &= F.coalesce(ratio <= F.col(f"{rule}_cutoff"), F.lit(True))
    return measured.join(cutoffs, "stratum", "left").select("doc_id", *MEASURES, "base_failed", passed.alias("kept"))
