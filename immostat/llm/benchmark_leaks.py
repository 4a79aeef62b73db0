"""Benchmark questions in a corpus, also those asked again with other numbers, names or units.

Texts are canonicalised to templates: every number, name and unit becomes a
placeholder of its type. Windows of template words are hash-joined between
documents and benchmark items, and so are windows of the words themselves,
which find copies whose windows hold too few literal words for a template.
Windows at the same distance from their place in the item are one occurrence
of it. In each, the slots are compared: a question that was asked again
replaces a value by the same other value throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat.llm.word_arrays import (
    LOWER_BYTE_VALUES,
    Words,
    find_words,
    hash_words,
    in_pieces,
    text_bytes,
    without_punctuation,
)

# words read as units of measure or money
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms pound pounds ounce "
    "ounces ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days "
    "week weeks month months year years meter meters metre metres kmh mph percent euro euros eur dollar dollars usd "
    "cent cents degree degrees celsius fahrenheit watt watts kw kwh volt volts"
).split()
NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
WINDOW = 8
FILTER_BITS = 20


def template_words(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words in lower case and without punctuation, their placeholders (0 for literal words), and which may be names.

    A word with a digit is a number. One capital letter at its start marks a
    name. Where the word opens a text, a line or a sentence, it may be a name
    or not; it has no placeholder then and is marked in the last array.
    """
    data, offsets = text_bytes(column)
    # accented capitals of western Europe are two bytes, of which the second differs by 32
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    capitals = accented | ((data >= 65) & (data <= 90))
    data = np.where(accented, data + np.uint8(32), data)
    bare, offsets, places = without_punctuation(data, offsets)
    words = find_words(bare, offsets, LOWER_BYTE_VALUES)
    plain = words.hashes
    if not len(plain):
        return words, plain, np.zeros(0, bool)
    stops = np.concatenate([[0], np.cumsum(np.isin(data, list(b".!?:\n")))])[places[words.starts]]
    opens = np.ones(len(plain), bool)
    opens[1:] = np.diff(stops) > 0
    opens[words.rows[:-1][words.counts > 0]] = True
    digits = np.concatenate([[0], np.cumsum((bare >= 48) & (bare <= 57))])
    number = digits[words.stops] > digits[words.starts]
    up = np.concatenate([[0], np.cumsum(capitals[places])])
    first_letter = np.minimum(words.starts + 1 + (bare[words.starts] == 0xC3), words.stops)
    capital = (up[first_letter] > up[words.starts]) & (up[words.stops] == up[first_letter])
    text = " ".join(UNITS).encode()
    spans = find_words(*text_bytes(pa.array([text.decode()])))
    unit = np.isin(plain, hash_words(np.frombuffer(text, np.uint8), spans.starts, spans.stops, LOWER_BYTE_VALUES))
    kind = np.select([number, unit, capital & ~opens], [NUMBER, UNIT, NAME], np.uint64(0))
    return words, kind, capital & opens & (kind == 0)


def _windows(texts: DataFrame, key: str, sizes: list[int] | None, filled: np.ndarray | None) -> DataFrame:
    """Windows with their first word and the words in them, once for each way to read them.

    A window is read word by word, and as a template in which words that open
    a sentence are literal or names. ``sizes`` None takes windows of WINDOW
    words, or the whole text if it is shorter, and as templates only those with
    literal words in half of their places; ``slots`` is 0 in literal places
    then, and the bits of ``opens`` mark the places that open a sentence.
    ``filled`` marks the filter places that hold a wanted window.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            words, kind, opening = template_words(batch.column("text"))
            plain, row_of = words.hashes, words.row_of
            named = np.where(opening, NAME, kind)
            slot, opener = (np.concatenate([[0], np.cumsum(x)]) for x in (kind > 0, opening))
            for size in sizes or range(1, WINDOW + 1):
                for reading in (None, kind, named):
                    words.hashes = plain if reading is None else np.where(reading > 0, reading, plain)
                    grams, at = words.ngrams(size)
                    keep = np.ones(len(at), bool)
                    if reading is not None:  # only where it differs from the reading before
                        count = slot if reading is kind else opener
                        keep = count[at + size] > count[at]
                    if filled is not None:
                        keep &= filled[(grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
                    else:
                        if size < WINDOW:
                            keep &= words.counts[row_of[at]] == size
                        if reading is not None:
                            keep &= slot[at + size] - slot[at] <= size // 2
                    grams, at = grams[keep], at[keep]
                    rows, places = row_of[at], at[:, None] + np.arange(size)
                    values = plain[places]
                    if filled is None:
                        values = np.where((kind if reading is None else reading)[places] > 0, values, np.uint64(0))
                    light = slot[at + size] - slot[at] <= size // 2
                    yield pa.record_batch(
                        [
                            batch.column(key).take(pa.array(rows)),
                            pa.array(grams.view(np.int64)),
                            pa.array(at - words.rows[rows], pa.int64()),
                            pa.array(words.counts[rows], pa.int64()),
                            pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * size, pa.int32()), pa.array(values.view(np.int64).ravel())),
                            pa.array((opening[places] << np.arange(size)).sum(axis=1), pa.int64()),
                            pa.array(light),
                            pa.array(np.full(len(at), size), pa.int32()),
                        ],
                        [key, "hash", "at", "n_words", "slots", "opens", "light", "size"],
                    )

    schema = f"{key} long, hash long, at long, n_words long, slots array<long>, opens long, light boolean, size int"
    return texts.select(key, "text").mapInArrow(cut, schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, run: int = 13) -> DataFrame:
    """One row per document and benchmark item that it contains.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are not read. A document contains an item when it has ``coverage`` of the
    item's windows, or of those that can be found with other values, or as many
    as a run of ``run`` words has. Only occurrences count in which every value
    of the item became one value, or some slot kept its own. Returns doc_id,
    item_id, n_windows (of the item, found in the document), coverage, n_slots
    and same_values (all slots hold the item's own values). Windows with
    literal words in fewer than half of their places are found with their own
    values only. Null and empty texts contain nothing and are in nothing;
    repeated rows count once.
    """
    wanted = _windows(benchmark, "item_id", None, None).distinct()
    # a fixed number of places, so what the driver sees and sends is bounded whatever the benchmark's size
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    present = wanted.select(place.alias("place"), "size").distinct().toPandas()
    filled = np.zeros(1 << FILTER_BITS, bool)
    filled[present["place"].to_numpy(np.int64)] = True
    sizes = sorted(int(s) for s in present["size"].unique())
    found = _windows(docs, "doc_id", sizes or [WINDOW], filled).select("doc_id", "hash", "at", "slots")
    n_light = wanted.where("light").groupBy(F.col("item_id").alias("light_id")).agg(F.countDistinct("at").alias("n_light"))
    items = wanted.join(n_light, F.col("item_id").eqNullSafe(F.col("light_id")), "left").select(
        "item_id",
        "hash",
        F.struct("at", "light").alias("item_at"),
        F.greatest(F.col("n_words") - WINDOW + 1, F.lit(1)).alias("windows"),
        F.coalesce("n_light", F.lit(0)).alias("n_light"),
        F.col("slots").alias("item_slots"),
        "opens",
    )
    same = lambda p: p["item_slots"] == p["slots"]
    # a word that opens a sentence and stayed the same is no slot
    slots = F.filter(
        F.arrays_zip("item_slots", "slots"), lambda p, k: (p["item_slots"] != 0) & ~(same(p) & (F.getbit("opens", k) == 1))
    )
    occurrences = (
        found.join(items, "hash")
        .groupBy("doc_id", "item_id", F.col("at") - F.col("item_at.at"))
        .agg(
            F.collect_set("item_at").alias("found"),
            F.max("windows").alias("windows"),
            F.max("n_light").alias("n_light"),
            F.array_distinct(F.flatten(F.collect_set(slots))).alias("pairs"),
        )
        .where((F.size(F.array_distinct(F.transform("pairs", lambda p: p["item_slots"]))) == F.size("pairs")) | F.exists("pairs", same))
    )
    met = occurrences.groupBy("doc_id", "item_id").agg(
        F.array_distinct(F.flatten(F.collect_set("found"))).alias("found"),
        F.max("windows").alias("windows"),
        F.max("n_light").alias("n_light"),
        F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"),
    )
    n_windows = F.size("found").cast("long")
    light = F.size(F.filter("found", lambda w: w["light"]))
    share = F.greatest(n_windows / F.col("windows"), F.when(F.col("n_light") > 0, light / F.col("n_light")))
    return met.where((share >= coverage) | (n_windows >= run - WINDOW + 1)).select(
        "doc_id",
        "item_id",
        n_windows.alias("n_windows"),
        share.alias("coverage"),
        F.size("pairs").cast("long").alias("n_slots"),
        F.forall("pairs", same).alias("same_values"),
    )
