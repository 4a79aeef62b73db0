"""Distinct words of many texts, found on their UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from immostat.llm.word_arrays import text_bytes

# A-Z read as a-z, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Which byte values lie in the given ranges, bounds included."""
    found = np.zeros(256, bool)
    for low, high in ranges:
        found[low : high + 1] = True
    return found


@dataclass
class CodedWords:
    """The words of a text column in order: their numbers in ``distinct``, and the n + 1 offsets of each row's words."""

    codes: np.ndarray
    distinct: pa.Array
    rows: np.ndarray

    @property
    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def code_words(column: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray) -> CodedWords:
    """Lower-case A-Z and number the runs of ``word_bytes``; a null text has no words.

    A class that holds all bytes from 0x80 on never cuts a character in two.
    """
    data, offsets = text_bytes(column)
    data = LOWER[data]
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]  # a row's first word begins there, whatever the row before ends with
    starts = np.flatnonzero(begins)
    # without the bytes in between, each word begins where the one before ends
    packed, before = data[inside], np.cumsum(inside)
    bounds = np.append(before[starts] - 1, len(packed)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(packed))
    coded = words.dictionary_encode()
    return CodedWords(coded.indices.to_numpy().astype(np.int64), coded.dictionary, np.searchsorted(starts, offsets))
