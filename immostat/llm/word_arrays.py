"""Words, hashes and n-grams of whole text columns as numpy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Texts are read in their UTF-8 form, so an Arrow
column is hashed without making a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BYTES_AT_ONCE = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(b" \t\n\x0b\x0c\r")] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
BYTE_VALUES[IS_SPACE] = 0
# the same with A-Z read as a-z
LOWER_BYTE_VALUES = BYTE_VALUES.copy()
LOWER_BYTE_VALUES[65:91] = BYTE_VALUES[97:123]

_powers = np.ones(1, np.uint64)


def _powers_up_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 2 * len(_powers)), _BASE)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the n + 1 offsets of the rows; null reads as empty."""
    column = column.cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a column: byte ranges, hashes, and the n + 1 offsets of each row's words."""

    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    @property
    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of n consecutive words of one row, and the word that each begins at."""
        size = max(len(self.hashes) - n + 1, 0)
        grams = np.zeros(size, np.uint64)
        for k in range(n):
            grams *= _BASE
            grams += self.hashes[k : k + size]
        row_end = np.repeat(self.rows[1:], self.counts)[:size]
        at = np.flatnonzero(np.arange(n, size + n) <= row_end)
        return mix(grams[at] + np.uint64(n)), at


def hash_words(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """64-bit hash of each byte range; bytes whose value is 0 are passed over but keep their place."""
    out = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + BYTES_AT_ONCE)))
        first, last = starts[low], stops[high - 1]
        begins = starts[low:high] - first
        place = np.arange(last - first) - np.repeat(begins, np.diff(np.append(begins, last - first)))
        part = values[data[first:last]]
        part *= _powers_up_to(int(place.max()) + 1)[place]
        out[low:high] = np.add.reduceat(part, begins)
        low = high
    return mix(out + (stops - starts).astype(np.uint64))


def find_words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = BYTE_VALUES, space: np.ndarray = IS_SPACE) -> Words:
    """Words of the rows that ``text_bytes`` returned."""
    inside = ~space[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[:-1][offsets[:-1] < len(data)]
    begins[edge] = inside[edge]
    edge = offsets[1:][offsets[1:] > 0] - 1
    ends[edge] = inside[edge]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(starts, stops, hash_words(data, starts, stops, values), np.searchsorted(starts, offsets))


def per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` within each row."""
    total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def in_pieces(batches: Iterable[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text, so that memory stays bounded."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
            yield batch.slice(low, high - low)
            low = high


IS_PUNCTUATION = np.zeros(256, bool)
IS_PUNCTUATION[list(rb"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~""")] = True


def without_punctuation(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts without ASCII punctuation, their offsets, and the places of the kept bytes."""
    kept = ~IS_PUNCTUATION[data]
    before = np.concatenate([[0], np.cumsum(kept)])
    return data[kept], before[offsets], np.flatnonzero(kept)
