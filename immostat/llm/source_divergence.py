"""How the sources of each language differ in their words.

Word counts are kept as stripes: one row per language and term that holds the
term's counts in all sources. A task folds whole documents into a hash table of
stripes and spills it when it grows large, so a frequent word costs a row per
spill, however many documents have it. Equal terms then meet by a shuffle in
order and are merged as they pass. A merged stripe has everything that its term
adds to the divergence of any two sources.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immostat.llm.byte_words import byte_class, code_words
from immostat.llm.components import stored
from immostat.llm.word_arrays import in_pieces

# letters (A-Z are read as a-z) and everything beyond ASCII
WORD_BYTES = byte_class((0x61, 0x7A), (0x80, 0xFF))
ROWS_IN_MEMORY = 1_000_000
CELLS_AT_ONCE = 1 << 20
SCALE = 1_000_000_000

STRIPES = "lang string, term string, docs bigint, sources array<string>, counts array<bigint>"
FOUND = "lang string, source string, part string, item string, value bigint"


def _count_terms(piece: pa.RecordBatch) -> pa.Table:
    """(lang, source, term, docs, n) of one piece; the empty term stands for the documents of a group themselves."""
    groups = pa.table({"lang": piece.column("lang"), "source": piece.column("source")})
    words = code_words(piece.column("text"), WORD_BYTES)
    langs, sources = (groups.column(c).combine_chunks().dictionary_encode() for c in ("lang", "source"))
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    size = max(len(words.distinct), 1)
    # how often each document has each of its terms, then the same by group
    in_doc, n = np.unique(words.row_of * size + words.codes, return_counts=True)
    keys, at = np.unique(group[in_doc // size] * size + in_doc % size, return_inverse=True)
    of_group = keys // size
    terms = pa.table(
        {
            "lang": langs.dictionary.take(pa.array(of_group // len(sources.dictionary))),
            "source": sources.dictionary.take(pa.array(of_group % len(sources.dictionary))),
            "term": words.distinct.take(pa.array(keys % size)).cast(pa.string()),
            "docs": np.bincount(at, minlength=len(keys)),
            "n": np.bincount(at, weights=n, minlength=len(keys)).astype(np.int64),
        }
    )
    documents = groups.group_by(["lang", "source"]).aggregate([([], "count_all")]).rename_columns(["lang", "source", "docs"])
    none, zero = pa.array([""] * len(documents)), pa.array(np.zeros(len(documents), np.int64))
    return pa.concat_tables([terms, documents.append_column("term", none).append_column("n", zero).select(terms.column_names)])


def _fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of all documents of a task, spilled whenever ``ROWS_IN_MEMORY`` different terms have come together."""
    held: list[pa.Table] = []
    for piece in in_pieces(batches, "text"):
        held.append(_count_terms(piece))
        if sum(len(t) for t in held) > ROWS_IN_MEMORY:
            held = [_add_up(held)]
            if len(held[0]) > ROWS_IN_MEMORY // 2:
                yield from _as_stripes(held[0])
                held = []
    if held:
        yield from _as_stripes(_add_up(held))


def _add_up(tables: list[pa.Table]) -> pa.Table:
    summed = pa.concat_tables(tables).group_by(["lang", "source", "term"]).aggregate([("docs", "sum"), ("n", "sum")])
    return summed.rename_columns(["lang", "source", "term", "docs", "n"])


def _as_stripes(counts: pa.Table) -> Iterator[pa.RecordBatch]:
    stripes = counts.group_by(["lang", "term"]).aggregate([("docs", "sum"), ("source", "list"), ("n", "list")])
    yield from stripes.rename_columns(["lang", "term", "docs", "sources", "counts"]).to_batches(max_chunksize=50_000)


def _merge(min_docs: int):
    """Merges stripes that arrive in order of (lang, term), and keeps terms of ``min_docs`` documents and the empty one."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            last = _first_of_run(rows)[-1] if len(rows) else 0  # more of the last term may follow
            yield from merged(rows.slice(0, last))
            held = rows.slice(last)
        if held is not None:
            yield from merged(held)

    def merged(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(rows):
            return
        first = _first_of_run(rows)
        docs = np.add.reduceat(rows.column("docs").to_numpy(), first)
        empty = pc.equal(rows.column("term").take(pa.array(first)), "").to_numpy(zero_copy_only=False)
        run = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(rows))))
        keep = (docs >= min_docs) | empty
        rows, run, docs, first = rows.filter(pa.array(keep[run])), run[keep[run]], docs[keep], first[keep]
        if not len(rows):
            return
        new_run = np.cumsum(np.diff(run, prepend=run[0]) > 0)
        sources, counts = rows.column("sources").combine_chunks(), rows.column("counts").combine_chunks()
        entry = new_run[pc.list_parent_indices(sources).to_numpy()]
        long = pa.table({"run": entry, "source": pc.list_flatten(sources), "n": pc.list_flatten(counts)})
        stripes = long.group_by(["run", "source"]).aggregate([("n", "sum")]).group_by(["run"]).aggregate([("source", "list"), ("n_sum", "list")])
        stripes = stripes.sort_by("run")
        heads = rows.take(pa.array(np.flatnonzero(np.diff(new_run, prepend=-1))))
        columns = [heads.column("lang"), heads.column("term"), pa.chunked_array([docs]), stripes.column("source_list"), stripes.column("n_sum_list")]
        yield from pa.table(columns, names=["lang", "term", "docs", "sources", "counts"]).combine_chunks().to_batches()

    return merge


def _first_of_run(rows: pa.Table) -> np.ndarray:
    """Where a new (lang, term) begins in ordered rows."""
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for name in ("lang", "term"):
        codes = rows.column(name).combine_chunks().dictionary_encode().indices.to_numpy()
        new[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(new)


def scaled_share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``floor(SCALE * count / total)`` for counts up to their total, exact for totals below 9e15.

    Three digits at a time, since the whole product would not fit 64 bits.
    """
    share, rest = np.zeros_like(count), count
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // total, rest % total
    return share


def _differ(vocabulary: dict[str, int], totals: dict[str, dict[str, int]], smoothing: int, top: int):
    """Turns merged stripes into what their terms add to the divergences."""

    def differ(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                rows = batch.filter(pc.equal(langs.indices, k))
                names = sorted(totals[lang])
                step = max(1, CELLS_AT_ONCE // len(names))
                for low in range(0, len(rows), step):
                    yield from of_lang(lang, names, rows.slice(low, step))

    def of_lang(lang: str, names: list[str], rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        empty = pc.equal(rows.column("term"), "")
        if pc.any(empty).as_py():  # every pair of sources occurs, with or without terms
            for source in names:
                yield found(lang, source, "pair", [n for n in names if n != source], 0)
        rows = rows.filter(pc.invert(empty))
        if not len(rows):
            return
        counts = np.zeros((len(names) + 1, len(rows)), np.int64)
        source = pc.index_in(pc.list_flatten(rows.column("sources")), pa.array(names)).to_numpy()
        term = pc.list_parent_indices(rows.column("sources")).to_numpy()
        counts[source, term] = pc.list_flatten(rows.column("counts")).to_numpy()
        counts[-1] = counts.sum(axis=0)  # the language as a whole
        size = np.array([*(totals[lang][n] for n in names), sum(totals[lang].values())], np.int64)
        share = 1 + scaled_share(counts + smoothing, (size + smoothing * vocabulary[lang])[:, None])
        for k, name in enumerate(names):
            apart = np.abs(share[:-1] - share[k]).sum(axis=1)
            others = np.arange(len(names)) != k
            yield found(lang, name, "pair", [n for n in names if n != name], apart[others])
            above = share[k] - share[-1]
            typical = np.flatnonzero((counts[k] > 0) & (above > 0))
            if len(typical) > top:  # the others can't be among the first ones of the whole source either
                typical = typical[above[typical] >= np.partition(above[typical], -top)[-top]]
            yield found(lang, name, "term", rows.column("term").take(pa.array(typical)), above[typical])

    def found(lang: str, source: str, part: str, items: list[str] | pa.Array, values: np.ndarray | int) -> pa.RecordBatch:
        n = len(items)
        fixed = [pa.array([v] * n, pa.string()) for v in (lang, source, part)]
        values = np.broadcast_to(np.asarray(values, np.int64), n)
        return pa.RecordBatch.from_arrays([*fixed, pa.array(items, pa.string()), pa.array(values)], ["lang", "source", "part", "item", "value"])

    return differ


def source_divergence(docs: DataFrame, min_docs: int = 30, smoothing: int = 5, top: int = 50) -> DataFrame:
    """Compare the word use of every source with the other sources of its language, and name its typical terms.

    A term is a run of letters, A-Z read as a-z. Each language keeps the terms
    of at least ``min_docs`` of its documents. A source's share of a term is
    its smoothed relative frequency in billionths, rounded down, plus one.

    Returns (lang, source, part, item, value, rank). Part ``pair``: for every
    other source of the language, the sum of the differences of shares over all
    kept terms, 0 without any. Part ``term``: the ``top`` terms that the source
    has and uses more than its language as a whole, with that difference.
    Ranks count from 1 by value, ties by item.

    ``docs`` needs text, lang and source; other columns are not read. A null
    in any of them reads as empty, and the empty language and source are groups
    like others. Repeated rows count each; an empty table gives an empty result.
    """
    read = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    folded = read.mapInArrow(_fold, STRIPES).repartition("lang", "term").sortWithinPartitions("lang", "term")
    stripes = stored(folded.mapInArrow(_merge(min_docs), STRIPES))

    # one row per source and language; the result has one per pair of them
    of_source = stripes.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("s"))
    sizes = of_source.groupBy("lang", F.col("s.sources").alias("source")).agg(F.sum("s.counts").alias("size"))
    totals: dict[str, dict[str, int]] = {}
    for row in sizes.collect():
        totals.setdefault(row.lang, {})[row.source] = row["size"]
    kept = stripes.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("terms"))
    vocabulary = {row.lang: row.terms for row in kept.collect()}

    found = stripes.mapInArrow(_differ(vocabulary, totals, smoothing, top), FOUND)
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    terms = found.where("part = 'term'").select("*", ranked).where(F.col("rank") <= top)
    return pairs.select("*", ranked).unionByName(terms)
