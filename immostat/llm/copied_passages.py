"""Passages copied from other documents, found by an index of all their windows.

Every window of ``window`` words is looked up in an index over all document
blocks, which knows the smallest id that has it. Neighbouring windows that come
first from the same earlier document form a factor, and the words that
factors cover are duplicates. A copied stretch that changes its source stays
whole, since the windows across the change are looked up like all others.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from immostat.llm.blocks import by_part, count_blocks, into_blocks
from immostat.llm.word_arrays import Words, find_words, in_pieces, text_bytes

NO_ID = np.iinfo(np.int64).max
# An executor runs several tasks at once, and each holds about 30 bytes per byte of its block.
BLOCK_BYTES = 5 << 20

RESULT = (
    "doc_id long, text string, n_words long, n_removed long, "
    "factors array<struct<start: int, words: int, source: long>>"
)
_FACTORS = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32()), ("source", pa.int64())]))
_RESULT = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("factors", _FACTORS)]
)


class _Index:
    """Distinct windows of a block with the smallest id that has each, ordered by owning part."""

    def __init__(self, table: pa.Table, window: int, parts: int):
        self.table = table.take(pc.sort_indices(table, sort_keys=[("doc_id", "ascending"), ("text", "ascending")]))
        self.ids = self.table["doc_id"].fill_null(NO_ID).to_numpy()
        hashes, at, rows, base = [], [], [np.zeros(1, np.int64)], 0
        for batch in in_pieces(self.table.select(["text"]).to_batches(), "text", 2 << 20):
            words: Words = find_words(*text_bytes(batch.column("text")))
            grams, begins = words.ngrams(window)
            hashes.append(grams)
            at.append(begins + base)
            rows.append(words.rows[1:] + base)
            base += len(words.hashes)
        self.rows = np.concatenate(rows)
        self.at = np.concatenate([np.zeros(0, np.int64), *at])
        self.row_of = (np.searchsorted(self.rows, self.at, side="right") - 1).astype(np.int32)
        hashes = np.concatenate([np.zeros(0, np.uint64), *hashes])
        keys, first, key_of = np.unique(hashes, return_index=True, return_inverse=True)
        self.key_of = key_of.astype(np.int32)
        del hashes, at, key_of
        # in the order of the text, where neighbours share their owner, the entries compress well
        order = np.argsort(first).astype(np.int32)
        grouped, self.bounds = by_part(keys[order], parts)
        self.order = order[grouped]
        self.keys = keys[self.order]
        self.owners = self.ids[self.row_of[first[self.order]]]


def copied_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """One row per document: the text without words copied from documents with a smaller id.

    ``docs`` has doc_id (long) and text; other columns are not read. Returns
    doc_id, text (kept words joined by one space), n_words, n_removed and the
    factors (first word, number of words, source document). A word goes when a
    window of ``window`` words that covers it also stands in a document with a
    smaller doc_id. A null or empty text gives an empty text and no factors.
    Rows that repeat a doc_id never count as each other's source; a null
    doc_id counts as larger than all others. Windows are compared by 64-bit
    hashes.
    """
    docs = docs.select("doc_id", "text")
    n = count_blocks(docs, block_bytes=BLOCK_BYTES)
    blocks = into_blocks(docs, n)

    def send(table: pa.Table) -> pa.Table:
        index = _Index(table, window, n)
        cut = [slice(a, b) for a, b in zip(index.bounds, index.bounds[1:])]
        filled = [k for k, s in enumerate(cut) if s.stop > s.start]
        return pa.table(
            {
                "part": pa.array(filled, pa.int32()),
                "block": pa.array([table["block"][0].as_py()] * len(filled), pa.int32()),
                "keys": pa.array([index.keys[cut[k]].tobytes() for k in filled], pa.binary()),
                "owners": pa.array([index.owners[cut[k]].tobytes() for k in filled], pa.binary()),
            }
        )

    def answer(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table["keys"]])
        owners = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table["owners"]])
        order = np.argsort(keys).astype(np.int32)
        keys = keys[order]
        begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        del keys
        least = np.minimum.reduceat(owners[order], begins)
        first = np.empty_like(owners)
        first[order] = np.repeat(least, np.diff(np.append(begins, len(owners))))
        bounds = np.cumsum([0] + [len(x.as_buffer()) // 8 for x in table["keys"]])
        earlier = [(first[a:b] < owners[a:b], first[a:b]) for a, b in zip(bounds, bounds[1:])]
        return pa.table(
            {
                "part": table["part"],
                "block": table["block"],
                "found": pa.array([np.packbits(found).tobytes() for found, _ in earlier], pa.binary()),
                "sources": pa.array([source[found].tobytes() for found, source in earlier], pa.binary()),
            }
        )

    def parse(table: pa.Table, answers: pa.Table) -> pa.Table:
        index = _Index(table, window, n)
        sources = index.owners.copy()
        for part, found, source in zip(answers["part"].to_pylist(), answers["found"], answers["sources"]):
            a, b = index.bounds[part], index.bounds[part + 1]
            hit = np.unpackbits(np.frombuffer(found.as_buffer(), np.uint8), count=b - a).astype(bool)
            sources[a:b][hit] = np.frombuffer(source.as_buffer(), np.int64)
        by_key = np.empty_like(sources)
        by_key[index.order] = sources
        source = by_key[index.key_of]
        copied = source < index.ids[index.row_of]
        at, row, source = index.at[copied], index.row_of[copied], source[copied]
        # a factor goes on while the next window is copied from the same source
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(row) != 0) | (np.diff(source) != 0)
        begins = np.flatnonzero(new)
        last = np.append(begins[1:], len(at)) - 1 if len(at) else begins
        starts, stops, row, source = at[begins], at[last] + window, row[begins], source[begins]
        depth = np.zeros(index.rows[-1] + 1, np.int32)
        np.add.at(depth, starts, 1)
        np.add.at(depth, stops, -1)
        kept = np.cumsum(depth)[:-1] == 0
        bounds = np.searchsorted(row, np.arange(len(index.ids) + 1))
        texts, removed = [], []
        for k, text in enumerate(index.table["text"]):
            words = (text.as_py() or "").encode().split()
            keep = kept[index.rows[k] : index.rows[k + 1]]
            removed.append(len(words) - int(keep.sum()))
            texts.append(b" ".join(compress(words, keep.tolist()) if removed[-1] else words).decode())
        factors = pa.StructArray.from_arrays(
            [
                pa.array(starts - index.rows[row], pa.int32()),
                pa.array(stops - starts, pa.int32()),
                pa.array(source, pa.int64()),
            ],
            ["start", "words", "source"],
        )
        return pa.table(
            [
                index.table["doc_id"],
                pa.array(texts, pa.string()),
                pa.array(np.diff(index.rows), pa.int64()),
                pa.array(removed, pa.int64()),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), factors).cast(_FACTORS),
            ],
            schema=_RESULT,
        )

    sent = blocks.groupBy("block").applyInArrow(send, "part int, block int, keys binary, owners binary")
    answers = sent.groupBy("part").applyInArrow(answer, "part int, block int, found binary, sources binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(parse, RESULT)
