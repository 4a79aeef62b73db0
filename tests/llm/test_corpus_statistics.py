"""Target resampling and source divergence against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from immostat.llm import importance_resampling, source_divergence
from immostat.llm.importance_resampling import crc32_of_all, feature_buckets, resample_to_target

SCHEMA = "doc_id long, text string, lang string, source string, rank int, part string, bucket int, _range int, n int"


def frame(spark, rows):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(*r, 7, "x", 7, 7, 7) for r in rows], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs():
    draw, rows = random.Random(2), []
    alphabet = ["Été", "ÉTÉ", "the", "The", "x1", "1", "naïve", "ß", "中文", "a-b", "it's", "[x]", "🙂", "w" * 300]
    for k in range(300):
        words = [draw.choice(alphabet) if draw.random() < 0.3 else f"w{draw.randrange(60)}q" for _ in range(draw.randrange(0, 60))]
        rows.append((k, draw.choice([" ", "\n", ", "]).join(words), draw.choice(["en", "fr", "", None]), draw.choice(["a", "b", "b", "b", "é", None])))
    rows += [(300, None, "en", "a"), (301, "", "en", "a"), (302, "?!", "de", "z"), (303, "solo", "de", "y"), (304, "w1q " * 9000, "en", "b")]
    return rows + [rows[5], rows[5], (None, rows[7][1], "fr", "a")]


def test_crcs_of_ranges_of_all_lengths():
    data = np.frombuffer(random.Random(1).randbytes(5000), np.uint8)
    starts, lengths = np.arange(600) * 3, np.arange(600) % 290
    assert crc32_of_all(data, starts, lengths).tolist() == [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, lengths)]


@pytest.mark.parametrize("max_words", [1, 3])
def test_features_are_runs_of_words(docs, max_words):
    texts = [d[1] for d in docs]
    bucket, row, _ = feature_buckets(pa.array(texts), max_words, 997)
    expected = []
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        for size in range(1, max_words + 1):
            expected += [(k, zlib.crc32(" ".join(words[i : i + size]).encode()) % 997) for i in range(len(words) - size + 1)]
    assert Counter(zip(row.tolist(), bucket.tolist())) == Counter(expected)


def test_draw_matches_brute_force(spark, docs):
    target = [(1, "w1q w2q w3q THE"), (2, None), (3, "naïve w1q")]
    size, words = 10_000, lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    count = lambda texts: Counter(zlib.crc32(w.encode()) % size for t in texts for w in words(t))
    s, t = count(d[1] for d in docs), count(x[1] for x in target)
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = lambda w: (lambda b: math.floor(1000 * math.log((t[b] + 1) * (n_s + size) / ((s[b] + 1) * (n_t + size)))))(zlib.crc32(w.encode()) % size)
    rows = []
    for key, text, *_ in docs:
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, words(text)))
        rows.append((key, len(words(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = {k: r for k, r in enumerate(able[: 10 * len(able) // 100], 1)}
    got = resample_to_target(frame(spark, docs), spark.createDataFrame(target, "item_id long, text string")).collect()
    assert sorted(map(str, (tuple(r)[:4] for r in got))) == sorted(map(str, rows))
    assert {r["rank"]: tuple(r)[:4] for r in got if r["rank"]} == drawn and len(drawn) > 5


def _divergence(docs, min_docs, top):
    """The definition, one term and one pair at a time."""
    counts, holders, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in docs:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        sources[lang].add(source)
        counts[lang, source].update(terms)
        holders[lang].update(set(terms))
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in holders[lang].items() if n >= min_docs]
        whole = sum((counts[lang, s] for s in names), Counter())
        size = lambda c: sum(c[t] for t in kept)
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (size(c) + 5 * len(kept)) for t in kept}
        p, q = {s: share(counts[lang, s]) for s in names}, share(whole)
        for s in names:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in names - {s}]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("in_memory", [1_000_000, 40])
def test_divergence_matches_brute_force(spark, docs, monkeypatch, in_memory):
    # small limits make the tasks spill and cut their matrices
    fold = source_divergence._fold
    if in_memory == 40:
        monkeypatch.setattr(source_divergence, "_fold", lambda batches: _fold_in_small_steps(fold, batches))
    for min_docs, top in ((5, 50), (5, 3), (10**6, 50)):
        got = source_divergence.source_divergence(frame(spark, docs).repartition(5), min_docs=min_docs, top=top)
        assert sorted(tuple(r) for r in got.collect()) == _divergence(docs, min_docs, top)


def _fold_in_small_steps(fold, batches):
    for batch in batches:
        for k in range(0, batch.num_rows, 7):
            yield from fold([batch.slice(k, 7)])


def test_shares_are_exact_for_very_large_counts():
    counts, total = np.array([7 * 10**14 + 3, 5, 8_999_999_999_999_999]), np.int64(8_999_999_999_999_999)
    assert source_divergence.scaled_share(counts, total).tolist() == [10**9 * int(c) // int(total) for c in counts]


def test_empty_tables(spark, docs):
    empty, bench = frame(spark, docs).limit(0), spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert resample_to_target(empty, bench).count() == source_divergence.source_divergence(empty).count() == 0
    assert resample_to_target(frame(spark, docs), bench.limit(0)).count() == len(docs)
    assert importance_resampling.bucket_counts(bench, 1, 10).sum() == 1
