"""Text measures and source targets against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from immostat.llm.quality_rules import measure_texts
from immostat.llm.source_mixing import mix_sources, share_targets


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {j for k, window in enumerate(windows) if often[window] > 1 for j in range(k, k + 3)}
    earlier = sum(line in lines[:k] for k, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), earlier, len(repeated)


def test_measures_match_plain_counts(spark):
    draw = random.Random(4)
    alphabet = ["a", "b", "É", "中文", "🙂#", "x*y", " ", " ", "<p>", "100%"]
    spaces = [" ", "  ", "\t", "\n", "\n\n", "\r\n", "\x0b", "\x0c"]
    texts = ["".join(draw.choice(alphabet) + draw.choice(spaces) for _ in range(draw.randrange(60))) for _ in range(200)]
    texts += [None, "", " \n ", "a", "a a", "a a a", "a a a a", "b\nb\nb", " b\nb", "a b " * 20000, texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in measure_texts(docs, "doc_id").collect()}
    assert got == {k: measures(text) for k, text in enumerate(texts)}


def targets(words, weights, most):
    """Shares by weight; what lies above a limit is shared again among the others until nothing does."""
    order = sorted(words, key=lambda s: (s is None, (s or "").encode()))
    weight = {source: weights[k % len(weights)] for k, source in enumerate(order)}
    full: set = set()
    while True:
        left = sum(words.values()) - sum(most * words[s] for s in full)
        open_weight = sum(w for s, w in weight.items() if s not in full)
        share = {s: most * words[s] if s in full else left * weight[s] / open_weight for s in words}
        above = {s for s in words if s not in full and share[s] > most * words[s]}
        if not above:
            return share
        full |= above


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_repeated_sharing(spark, seed):
    draw = random.Random(seed)
    names = ["a", "B", "é", "z", "", "source 10", "source 9", None][: 3 + 2 * seed]
    words = {name: draw.choice([10, 200, 5000, 40000]) + draw.randrange(10) for name in names}
    rows = spark.createDataFrame(list(words.items()), "source string, words long")
    got = {r.source: r.target for r in share_targets(rows, [5, 2, 1], 3).collect()}
    assert got == pytest.approx(targets(words, [5, 2, 1], 3))


def test_taken_words_come_near_their_targets(spark):
    draw = random.Random(7)
    rows = [(k, "w " * draw.randrange(1, 80), draw.choice(["a", "b", "b", "b", None])) for k in range(1500)]
    words = Counter()
    for _, text, source in rows:
        words[source] += len(text.split())
    expected = targets(words, [5, 2, 1], 3)
    taken = Counter()
    for r in mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        assert r.source_size == words[r.source] and r.target == pytest.approx(expected[r.source]) and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - expected[s]) <= 0.01 * expected[s] for s in words)
