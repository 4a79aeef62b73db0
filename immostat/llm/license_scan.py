"""Licence texts inside documents, by MinHash bands over overlapping windows.

Templates are sorted by length into classes. For each class the text is cut
into windows that overlap so far that a licence text of the class always lies
whole in one of them. The number of MinHash bands follows from the smallest
similarity that such a window can have with the template, so that a template
is retrieved with the wanted probability. Retrieved pairs are then verified:
the share of the template's word n-grams that the window holds. Where licences
share most of their wording, the one that fits a place best is taken.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from immostat.llm.word_arrays import (
    LOWER_BYTE_VALUES,
    find_words,
    in_pieces,
    mix,
    text_bytes,
    without_punctuation,
)

# full texts of common licences, one file each
TEXTS = Path(__file__).with_name("license_texts")
# notices and standard headers by which texts and programs state their licence
NOTICES = {
    "AGPL-header": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0-header": "you may not use this file except in compliance with the License",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-3.0-name": "Creative Commons Attribution 3.0 Unported",
    "CC-BY-4.0-name": "Creative Commons Attribution 4.0 International",
    "CC-BY-NC-4.0-name": "Creative Commons Attribution-NonCommercial 4.0 International",
    "CC-BY-NC-ND-4.0-name": "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
    "CC-BY-NC-SA-4.0-name": "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    "CC-BY-ND-4.0-name": "Creative Commons Attribution-NoDerivatives 4.0 International",
    "CC-BY-SA-3.0-name": "Creative Commons Attribution-ShareAlike 3.0 Unported",
    "CC-BY-SA-4.0-name": "Creative Commons Attribution-ShareAlike 4.0 International",
    "CC0-1.0-name": "CC0 1.0 Universal Public Domain Dedication",
    "EPL-1.0-header": "made available under the terms of the Eclipse Public License v1.0",
    "EPL-2.0-header": "made available under the terms of the Eclipse Public License 2.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-header": "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "LGPL-header": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    "MIT": "Released under the MIT License.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
SHINGLE = 5


def common_licenses() -> dict[str, str]:
    """The notices, and the full texts under the licence's name with ``-full``."""
    return NOTICES | {f"{path.stem}-full": path.read_text("utf-8") for path in sorted(TEXTS.glob("*.txt"))}


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the word n-grams without punctuation and case, their rows, and their first words."""
    data, offsets, _ = without_punctuation(*text_bytes(column))
    words = find_words(data, offsets, LOWER_BYTE_VALUES)
    grams, at = words.ngrams(SHINGLE)
    row = words.row_of[at]
    return grams, row, at - words.rows[row]


def bands_for(smallest_similarity: float, miss: float) -> int:
    """Bands of one MinHash each, so that a pair of that similarity is missed with at most that probability."""
    return math.ceil(math.log(miss) / math.log(1 - smallest_similarity))


def scan_licenses(
    docs: DataFrame, notices: dict[str, str] | None = None, containment: float = 0.8, miss: float = 1e-4
) -> DataFrame:
    """One row per document: doc_id, licenses (names, sorted), and where each was found.

    ``notices`` maps names to texts of at least five words; without it, those
    of ``common_licenses`` are searched. A licence is found
    where a window holds ``containment`` of its five-word n-grams; ``miss``
    bounds the probability to overlook one. Null and empty texts have none.
    """
    notices = common_licenses() if notices is None else notices
    names = list(notices)
    grams, rows, _ = shingles(pa.array([notices[n] for n in names], pa.string()))
    templates = [np.unique(grams[rows == k]) for k in range(len(names))]
    if any(not len(t) for t in templates):
        raise ValueError(f"a licence notice needs {SHINGLE} words or more")
    # the sizes of a class are at most twice its step, so three steps hold any such run
    classes: dict[int, list[int]] = {}
    for k, template in enumerate(templates):
        classes.setdefault(max(1, 1 << (len(template) - 1).bit_length() >> 1), []).append(k)
    needed = [math.ceil(containment * len(t)) for t in templates]
    bands = {
        step: bands_for(min(needed[k] / (3 * step + len(templates[k]) - needed[k]) for k in own), miss) for step, own in classes.items()
    }
    # n-gram hashes are random already, so an odd factor is enough to order them anew
    seeds = mix(np.arange(1, max(bands.values()) + 1, dtype=np.uint64)) | np.uint64(1)
    marks = {step: [np.array([(templates[k] * s).min() for k in own]) for s in seeds[: bands[step]]] for step, own in classes.items()}
    # licences that share half of their n-grams or more
    variants = {
        names[j]: [names[k] for k, b in enumerate(templates) if k != j and 3 * len(np.intersect1d(a, b)) >= len(a) + len(b)]
        for j, a in enumerate(templates)
    }

    def best(found: dict[str, tuple[int, float, int]]) -> dict[str, tuple[int, float, int]]:
        """Without licences of which a variant fits the same place better."""
        worse = lambda a, b: a[1] < b[1] and a[0] <= b[2] and b[0] <= a[2]
        return {n: f for n, f in found.items() if not any(v in found and worse(f, found[v]) for v in variants[n])}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text", 2 << 20):
            grams, row, at = shingles(batch.column("text"))
            found: list[dict[str, tuple[int, float, int]]] = [{} for _ in range(batch.num_rows)]
            if len(grams):
                counts = np.bincount(row, minlength=batch.num_rows)
                first = np.cumsum(counts) - counts
                cuts = {step: np.flatnonzero((np.arange(len(grams)) - first[row]) % step == 0) for step in classes}
                hits: dict[int, set[tuple[int, int]]] = {step: set() for step in classes}
                for band, seed in enumerate(seeds):
                    values = grams * seed
                    for step, cut in cuts.items():
                        if band >= bands[step]:
                            continue
                        by_step = np.minimum.reduceat(values, cut)
                        least = by_step.copy()
                        for k in (1, 2):  # a window is a step with the next two of its text
                            same = row[cut[:-k]] == row[cut[k:]]
                            least[:-k][same] = np.minimum(least[:-k][same], by_step[k:][same])
                        near = np.zeros(1 << 12, bool)
                        near[marks[step][band] >> np.uint64(52)] = True
                        near_at = np.flatnonzero(near[least >> np.uint64(52)])
                        for k, mark in enumerate(marks[step][band]):
                            hits[step].update((int(j), k) for j in near_at[least[near_at] == mark])
                for step, cut in cuts.items():
                    for j, k in hits[step]:
                        text = row[cut[j]]
                        low, high = cut[j], min(first[text] + counts[text], cut[j] + 3 * step)
                        template = templates[classes[step][k]]
                        inside = np.isin(grams[low:high], template)
                        share = len(np.unique(grams[low:high][inside])) / len(template)
                        name = names[classes[step][k]]
                        if share >= containment and share > found[text].get(name, (0, 0.0, 0))[1]:
                            places = at[low:high][inside]
                            found[text][name] = (int(places[0]), share, int(places[-1]))
            found = [best(f) for f in found]
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array([sorted(f) for f in found], pa.list_(pa.string())),
                    pa.array(
                        [[{"license": n, "start": f[n][0], "containment": f[n][1]} for n in sorted(f)] for f in found],
                        pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("containment", pa.float64())])),
                    ),
                ],
                ["doc_id", "licenses", "matches"],
            )

    schema = "doc_id long, licenses array<string>, matches array<struct<license: string, start: long, containment: double>>"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)
