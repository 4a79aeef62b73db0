"""Exact n-gram Jaccard join by pivots, regions and triangle-inequality windows.

Documents are sets of word n-grams; their distance is one minus the Jaccard
similarity, which is a metric. The join works on regions that shrink:

1. Every single n-gram is a first pivot. A document is nearest to the n-grams
   it holds; its region is that of its rarest one. A partner within the radius
   can miss only a few of its n-grams, so copying a document to the regions of
   its first few rarest n-grams (its window) makes every linked pair meet.
   N-grams that no other document has lead to no region, and regions that
   share a document are joined as one.
2. In each region some documents become pivots, and all others are compared
   with them. Documents within the radius join the pivot's component, and pairs
   inside one component need no comparison. The region then falls into a
   ball around a pivot and the rest. By the triangle inequality, a linked pair
   can only be parted within a band as wide as the radius; the documents in that
   band are copied to both sides. Regions are joined again
   until one component is left in each.

Pairs are thus compared through pivots, never all within a group, and no link
between different components is missed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat.llm.blocks import by_part, count_blocks, into_blocks
from immostat.llm.components import connected_components, stored
from immostat.llm.word_arrays import LOWER_BYTE_VALUES, find_words, in_pieces, mix, text_bytes

_SETS = pa.schema(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("window", pa.int32()), ("shared", pa.list_(pa.int64()))]
)
_MET = pa.schema(
    [("region", pa.int64()), ("node", pa.int64()), ("root", pa.int64()), ("linked", pa.list_(pa.int64())), ("distance", pa.float64())]
)
SETS = "doc_id long, n_shingles long, node long, window int, shared array<long>"


class _Sets:
    """Distinct shingles of each document of a block, and of the whole block."""

    def __init__(self, table: pa.Table, shingle: int, parts: int):
        self.table = table
        hashes, rows, base = [], [], 0
        for batch in in_pieces(table.select(["text"]).to_batches(), "text", 2 << 20):
            words = find_words(*text_bytes(batch.column("text")), LOWER_BYTE_VALUES)
            grams, at = words.ngrams(shingle)
            hashes.append(grams)
            rows.append(words.row_of[at] + base)
            for n in range(1, shingle):  # shorter texts are one shingle
                short = np.flatnonzero(words.counts == n)
                if len(short):
                    grams, at = words.ngrams(n)
                    hashes.append(grams[np.searchsorted(at, words.rows[short])])
                    rows.append(short + base)
            base += batch.num_rows
        hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        rows = np.concatenate(rows) if rows else np.zeros(0, np.int64)
        keys, code = np.unique(hashes, return_inverse=True)
        members = np.unique(rows * max(len(keys), 1) + code)
        self.keys = keys
        self.row_of, self.code = members // max(len(keys), 1), members % max(len(keys), 1)
        self.documents = np.bincount(self.code, minlength=len(keys))
        self.order, self.bounds = by_part(keys, parts)


def _shingle_sets(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Per document its set size and, where a partner is possible, what it shares with others, rarest first.

    ``node`` names the set: documents with equal sets have the same. ``window``
    is how many of the shared n-grams lead to regions. Only one document of a
    block carries the n-grams of an equal set.
    """
    n = count_blocks(docs)
    blocks = into_blocks(docs, n)

    def send(table: pa.Table) -> pa.Table:
        sets = _Sets(table, shingle, n)
        # five bytes, besides the part itself, tell keys apart well enough to count them
        keys = (sets.keys[sets.order] // np.uint64(n)).view(np.uint8).reshape(-1, 8)[:, :5]
        counts = np.minimum(sets.documents[sets.order], 255).astype(np.uint8)
        cut = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(sets.bounds, sets.bounds[1:])) if b > a]
        return pa.table(
            {
                "part": pa.array([k for k, _ in cut], pa.int32()),
                "block": pa.array([table["block"][0].as_py()] * len(cut), pa.int32()),
                "keys": pa.array([keys[s].tobytes() for _, s in cut], pa.binary()),
                "counts": pa.array([counts[s].tobytes() for _, s in cut], pa.binary()),
            }
        )

    def answer(table: pa.Table) -> pa.Table:
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in table["counts"]])
        keys = np.zeros((len(counts), 8), np.uint8)
        keys[:, :5] = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in table["keys"]]).reshape(-1, 5)
        _, code = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
        total = np.bincount(code, weights=counts)
        rank = np.where(total > 1, np.minimum(1 + 8 * np.log2(np.maximum(total, 1)), 255), 0).astype(np.uint8)[code]
        bounds = np.cumsum([0] + [len(x.as_buffer()) for x in table["counts"]])
        ranks = [rank[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        return pa.table({"part": table["part"], "block": table["block"], "ranks": pa.array(ranks, pa.binary())})

    def choose(table: pa.Table, answers: pa.Table) -> pa.Table:
        sets = _Sets(table, shingle, n)
        rank = np.zeros(len(sets.keys), np.uint8)
        for part, ranks in zip(answers["part"].to_pylist(), answers["ranks"]):
            rank[sets.order[sets.bounds[part] : sets.bounds[part + 1]]] = np.frombuffer(ranks.as_buffer(), np.uint8)
        size = np.bincount(sets.row_of, minlength=table.num_rows)
        common = rank[sets.code] > 0
        row, code = sets.row_of[common], sets.code[common]
        order = np.lexsort((sets.keys[code], rank[code], row))
        keys, row = sets.keys[code[order]], row[order]
        n_shared = np.bincount(row, minlength=table.num_rows)
        needed = -(-percent * size // 100)
        window = size - needed + 1 - (size - n_shared)
        possible = (window > 0) & (size > 0)
        ends = np.cumsum(size)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets.keys)[sets.code], dtype=np.uint64)])
        node = mix(total[ends] - total[ends - size] + size.astype(np.uint64)).view(np.int64)
        carries = np.zeros(table.num_rows, bool)
        carries[np.unique(np.where(possible, node, 0), return_index=True)[1]] = True
        carries &= possible
        keep = carries[row]
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(np.where(carries, n_shared, 0))]), pa.int32()),
            pa.array(keys[keep].view(np.int64)),
        )
        return pa.table(
            [
                table["doc_id"],
                pa.array(size, pa.int64()),
                pa.array(node, pa.int64(), mask=~possible),
                pa.array(np.where(carries, window, 0), pa.int32()),
                pc.if_else(pa.array(carries), lists, pa.scalar(None, lists.type)).cast(_SETS.field("shared").type),
            ],
            schema=_SETS,
        )

    sent = blocks.groupBy("block").applyInArrow(send, "part int, block int, keys binary, counts binary")
    answers = sent.groupBy("part").applyInArrow(answer, "part int, block int, ranks binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(choose, SETS)


def _first_regions(sets: DataFrame) -> DataFrame:
    """(region, node): sets whose windows lead to common n-grams, directly or through others."""
    placed = stored(sets.select(F.explode(F.slice("shared", F.lit(1), F.col("window"))).alias("gram"), "node"))
    least = placed.groupBy("gram").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1")
    links = placed.join(least.hint("merge"), "gram").select(F.col("node").alias("a"), F.col("least").alias("b"))
    return connected_components(links).select(F.col("root").alias("region"), "node")


def _measure(percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Compares the members of a region with its pivots: the roots they link to, and the centre's distance."""

    def measure(members: pa.Table, pivots: pa.Table) -> pa.Table:
        if not members.num_rows or not pivots.num_rows:  # regions are judged by members that meet a pivot
            return _MET.empty_table()
        grams = members["shared"].combine_chunks()
        flat, begins = grams.flatten().to_numpy(), grams.offsets.to_numpy()[:-1] - grams.offsets[0].as_py()
        size = members["n"].to_numpy()
        known = np.unique(pivots["pivot_shared"].combine_chunks().flatten().to_numpy())
        code = np.minimum(np.searchsorted(known, flat), len(known) - 1)
        code = np.where(known[code] == flat, code, len(known))
        linked: list[list[int]] = [[] for _ in size]
        distance = np.zeros(len(size))
        for n, root, shared, is_centre in zip(*(pivots[f"pivot_{c}"] for c in ("n", "root", "shared", "is_centre"))):
            held = np.zeros(len(known) + 1, np.int64)
            held[np.searchsorted(known, shared.values.to_numpy())] = 1
            both = np.add.reduceat(held[code], begins)
            union = size + n.as_py() - both
            for k in np.flatnonzero(100 * both >= percent * union):
                linked[k].append(root.as_py())
            if is_centre.as_py():
                distance = 1 - both / union
        return pa.table(
            [members["region"], members["node"], members["root"], pa.array(linked, pa.list_(pa.int64())), pa.array(distance)],
            schema=_MET,
        )

    return measure


def _join_regions(sets: DataFrame, percent: int, pivot_bytes: int = 2 << 20) -> DataFrame:
    """(node, root): the component of every set, by pivots (see the module's text).

    A region's pivots of one round have about ``pivot_bytes`` at most. Joins by
    node are merge joins: every round has several small tables, and a broadcast
    of each would pile up in the driver. Joins by region or root are left to
    adaptive execution, since one of them can hold most documents.
    """
    regions = _first_regions(sets)
    size = sets.count()
    roots = stored(sets.select("node", "n", F.col("node").alias("root")), size)
    radius = 1 - percent / 100
    wanted = 32
    while True:
        placed = stored(regions.join(roots.hint("merge"), "node"), size)
        counts = placed.groupBy("region", "root").agg(F.count("*").alias("members"), F.max("n").alias("largest"))
        # pairs inside the region's largest component are settled, so its members need not be pivots
        unsettled = stored(
            counts.groupBy("region")
            .agg(
                F.max_by("root", F.struct("members", "root")).alias("home"),
                F.count("*").alias("components"),
                (F.sum("members") - F.max("members")).alias("outside"),
                F.max("largest").alias("largest"),
                # a large region is dealt out in shares, each of which meets all pivots
                F.ceil(F.sum("members") / 128).cast("int").alias("shares"),
            )
            .where("components > 1"),
            size,
        )
        if unsettled.isEmpty():
            return roots.select("node", "root")
        draw = F.xxhash64("node", F.lit(wanted))
        most = F.greatest(F.lit(1), F.least(F.lit(wanted), F.floor(pivot_bytes / 8 / F.col("largest"))))
        drawn = F.pmod(draw, F.lit(1 << 30)) * F.col("outside") < most * F.lit(1 << 30)
        outside = placed.join(unsettled, "region").where("root <> home").withColumn("drawn", drawn)
        one = outside.groupBy("region").agg(F.min("node").alias("one"))
        chosen = stored(
            outside.join(one, "region")
            .where("drawn or node = one")
            .select("region", "shares", "node", "root", (F.col("node") == F.col("one")).alias("is_centre")),
            size,
        )
        members = placed.join(unsettled.select("region", "shares"), "region").withColumn("share", F.pmod(F.hash("node"), "shares"))
        pivots = chosen.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        pivots = pivots.hint("merge").join(sets.select("node", "n", "shared"), "node")
        pivots = pivots.select(*[F.col(c).alias(f"pivot_{c}") for c in ("region", "share", "n", "root", "shared", "is_centre")])
        members = members.select("region", "share", "node", "root").hint("merge").join(sets.select("node", "n", "shared"), "node")
        compared = stored(
            members.groupBy("region", "share")
            .cogroup(pivots.groupBy("pivot_region", "pivot_share"))
            .applyInArrow(_measure(percent), "region long, node long, root long, linked array<long>, distance double")
        )
        links = compared.select(F.col("root").alias("a"), F.explode("linked").alias("b"))
        merged = connected_components(links)
        merged = merged.select(F.col("node").alias("root"), F.col("root").alias("new_root"))
        roots = stored(roots.join(merged, "root", "left").select("node", "n", F.coalesce("new_root", "root").alias("root")), size)
        # a pair within the radius lies in the ball of 3 radii around the centre, or beyond 2 radii, or both;
        # a region is parted where this takes a fair share away and copies few documents
        in_ball, beyond = F.col("distance") <= 3 * radius + 1e-9, F.col("distance") > 2 * radius - 1e-9
        pays = compared.groupBy("region").agg(
            ((4 * F.count_if(~in_ball) >= F.count("*")) & (8 * F.count_if(in_ball & beyond) <= F.count("*"))).alias("parted")
        )
        sides = F.array(F.when(in_ball, F.xxhash64("region", F.lit(1))), F.when(beyond, F.xxhash64("region", F.lit(2))))
        regions = (
            compared.join(chosen.select("region", "node").hint("merge"), ["region", "node"], "left_anti")
            .join(pays, "region")
            .select(F.explode(F.when(F.col("parted"), F.array_compact(sides)).otherwise(F.array("region"))).alias("region"), "node")
        )
        wanted = min(4 * wanted, 1024)


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with its set size and the component of linked documents it belongs to.

    ``docs`` has doc_id (long) and text; other columns are not read. Words are
    compared with A-Z in lower case. Two documents link when their sets of
    ``shingle``-word n-grams have a Jaccard similarity of ``percent`` or more;
    a shorter text is one n-gram. Returns doc_id, n_shingles and component_id,
    the smallest doc_id that links lead to. Null and empty texts have no
    n-grams and stay alone, as do documents without partner. Repeated rows
    come back as often as they came. N-grams are compared by 64-bit hashes.
    """
    sized = stored(_shingle_sets(docs.select("doc_id", "text"), shingle, percent))
    carried = sized.where("shared is not null")
    sets = stored(
        carried.groupBy("node").agg(
            F.first("n_shingles").alias("n"), F.first("window").alias("window"), F.first("shared").alias("shared")
        )
    )
    placed = sized.select("doc_id", "n_shingles", "node").join(_join_regions(sets, percent), "node", "left")
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )
