"""Text operators against brute force on small rows, with nulls, empty texts, ties, repeats and clashing columns.

All texts, credentials and web pages here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from immostat.llm import components, line_chunks
from immostat.llm.benchmark_leaks import find_leaks
from immostat.llm.components import connected_components
from immostat.llm.copied_passages import copied_passages
from immostat.llm.jaccard_regions import similar_documents
from immostat.llm.language_mixture import identify_languages
from immostat.llm.license_scan import bands_for, common_licenses, scan_licenses
from immostat.llm.line_chunks import remove_repeated_chunks
from immostat.llm.page_templates import extract_main_text
from immostat.llm.quality_rules import binomial_tail, judge_quality
from immostat.llm.secret_ownership import describe, find_secrets
from immostat.llm.source_mixing import mix_sources

# block, hash, row and region clash with names that the operators use inside
SCHEMA = "doc_id long, text string, lang string, source string, block int, hash string, row int, key int, region int"


def frame(spark, rows):
    """Documents (doc_id, text, lang, source) with extra columns of clashing names."""
    return spark.createDataFrame([(*r, *[None] * (4 - len(r)), 7, "x", 7, 7, 7) for r in rows], SCHEMA)


def words(n, seed, size=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Base texts, copies with a few changed words, shared passages, and odd rows."""
    rows, draw = [], random.Random(5)
    passage = words(40, 99)
    for k in range(12):
        base = words(draw.randrange(60, 200), k)
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.randrange(0, 5)):
                copy[draw.randrange(len(copy))] = f"W{draw.randrange(400)}"
            rows.append(" ".join(copy + passage if draw.random() < 0.3 else copy))
    rows += [None, "", " \n\t ", "one", "one", "One two", "a b c d e", "A b c d e", "é x y", rows[0], " ".join(words(30000, 3, 50))]
    return [(k, t) for k, t in enumerate(rows)] + [(3, rows[3]), (None, rows[5]), (None, None)]


OPERATORS = {
    "copied": copied_passages,
    "similar": similar_documents,
    "lines": remove_repeated_chunks,
    "secrets": find_secrets,
    "mix": mix_sources,
    "licenses": scan_licenses,
    "quality": lambda d: judge_quality(d, d.select("doc_id", F.lit(1).alias("quality"), "hash")),
    "languages": lambda d: identify_languages(d, d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_document_and_none_for_an_empty_table(spark, texts, name):
    assert OPERATORS[name](frame(spark, texts)).count() == len(texts)
    assert OPERATORS[name](frame(spark, [(1, "x")]).limit(0)).count() == 0


def test_copied_words_match_brute_force(spark, texts):
    order = sorted(texts, key=lambda r: (r[0] is None, r[0]))
    first, expected = {}, []
    for key, text in order:
        parts = (text or "").encode().split()
        for k in range(len(parts) - 12):
            first.setdefault(tuple(parts[k : k + 13]), key)
    for key, text in order:
        parts = (text or "").encode().split()
        gone = {j for k in range(len(parts) - 12) if first[tuple(parts[k : k + 13])] != key for j in range(k, k + 13)}
        expected.append((str(key), " ".join(p.decode() for k, p in enumerate(parts) if k not in gone), len(gone)))
    got = copied_passages(frame(spark, texts)).collect()
    assert sorted((str(r.doc_id), r.text, r.n_removed) for r in got) == sorted(expected)
    covered = lambda r: len({k for f in r.factors for k in range(f.start, f.start + f.words)})
    assert all(covered(r) == r.n_removed for r in got)


def test_groups_match_brute_force(spark, texts):
    rows = [r for r in texts if r[0] is not None]
    sets = {}
    for key, text in rows:
        parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(parts[k : k + 5]) for k in range(max(len(parts) - 4, 1))} if parts else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in group):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(frame(spark, rows)).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in sets}


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    roots = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert roots == {k: 0 for k in range(31)} | {k: 100 for k in range(100, 140)}


def test_components_send_no_link_table_through_the_driver(spark, monkeypatch):
    plans, stored = [], components.stored

    def watched(df, rows=None):
        df = df if rows is None else df.coalesce(1)
        out = stored(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(components, "stored", watched)
    roots = dict(connected_components(spark.createDataFrame([(k, k + 1) for k in range(9)], "a long, b long")).collect())
    assert set(roots.values()) == {0} and len(roots) == 10
    assert any("SortMergeJoin" in plan for plan in plans) and not any("BroadcastExchange" in plan for plan in plans)


def test_repeated_chunks_go_and_first_ones_stay(spark):
    shared = [f"shared line {k}" for k in range(12)]
    rows = [(2, "\n".join(["a", "b"] + shared + ["c"])), (1, "\n".join(["x"] + shared)), (5, "solo\nshared line 3"), (6, None), (7, "\n\n")]
    got = {r.doc_id: r for r in remove_repeated_chunks(frame(spark, rows)).collect()}
    assert got[1].text == dict(rows)[1] and got[5].text == dict(rows)[5] and got[6].text is None and got[7].text == "\n\n"
    kept = got[2].text.split("\n")
    assert got[2].n_removed_lines >= 6 and len(kept) + got[2].n_removed_lines == 15 and {"a", "b"} <= set(kept)
    assert got[2].hash == "x" and got[2].row == 7


def test_short_passages_go_from_otherwise_different_texts(spark):
    draw = random.Random(8)
    own = lambda: [f"own line {draw.random()}" for _ in range(draw.randrange(1, 6))]
    passages = [[f"passage {p} line {k} has seven words" for k in range(2 + p % 5)] for p in range(40)]
    rows = [(2 * p + k, "\n".join(own() + passage + own())) for p, passage in enumerate(passages) for k in range(2)]
    once = "this line of eight words stands here twice"
    rows += [(100, "x\nx\nx"), (101, "\n\n" + "\n\n".join([once, once.upper()]) + "\n\n"), (102, "\n\n" + "\n\n".join([once, once.upper()]) + "\n\n\n")]
    got = {r.doc_id: r for r in remove_repeated_chunks(frame(spark, rows)).collect()}
    for p, passage in enumerate(passages):
        assert got[2 * p].text == rows[2 * p][1] and got[2 * p + 1].n_removed_lines == len(passage)
        assert got[2 * p + 1].text == "\n".join(line for line in rows[2 * p + 1][1].split("\n") if line not in passage)
    assert got[100].text == "x\nx\nx" and got[101].n_removed_lines == 0 and got[102].text == ""


def test_common_line_pairs_stay_in_unrelated_code(spark):
    function = "def f{0}(a{0}, b{0}):\n    if a{0} > b{0}:\n        return b{0}\n    else:\n        return None\n\nuse(\n    [\n        f{0}\n    ]\n)"
    rows = [(k, function.format(k)) for k in range(5)]
    assert {(r.doc_id, r.text, r.n_removed_lines) for r in remove_repeated_chunks(frame(spark, rows)).collect()} == {(*r, 0) for r in rows}


def test_chunks_of_one_digest_go_only_if_their_bytes_agree(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "digest", lambda passage: F.length(passage).cast("long"))
    lines = lambda word: "\n".join([" ".join([word] * 8)] * 2)
    rows = [(1, lines("same")), (2, lines("same")), (3, lines("some"))]
    assert {r.n_removed_lines for r in remove_repeated_chunks(frame(spark, rows)).collect()} == {0}
    assert {r.doc_id: r.n_removed_lines for r in remove_repeated_chunks(frame(spark, rows[:2])).collect()} == {1: 0, 2: 2}


def test_leaks_are_found_with_other_values_but_not_with_mixed_ones(spark):
    item = "A farmer sells 12 boxes of ripe apples to Anna and then 7 boxes to Peter before he counts the 12 boxes again"
    other = item.replace("12", "35").replace("Anna", "Maria").replace("7", "9")
    mixed = "A farmer sells 31 boxes of ripe apples to Bill and then 8 boxes to Bill before he counts the 44 boxes again"
    rows = [(1, f"Intro words here. {item} The end."), (2, other), (3, mixed), (4, " ".join(words(100, 1))), (5, None), (1, item)]
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (1, item)], "item_id long, text string")
    got = {r.doc_id: r.same_values for r in find_leaks(frame(spark, rows), bench).collect()}
    assert got == {1: True, 2: False}
    assert find_leaks(frame(spark, rows), bench.limit(0)).count() == 0


def test_short_questions_full_of_values_are_found_word_for_word(spark):
    items = ["Convert 5 miles to feet.", "What is 12 + 30 + 45?", "What is 3 percent of 250 dollars?"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = [(k, f"Some words before. {item} And some after.") for k, item in enumerate(items)]
    rows += [(10, "Convert 7 miles to feet."), (11, "What is 12 + 30 + 46?")]
    assert {(r.doc_id, r.item_id) for r in find_leaks(frame(spark, rows), bench).collect()} == {(0, 0), (1, 1), (2, 2)}


def test_questions_are_found_with_other_names_and_when_asked_twice(spark):
    ask = "{0} has {2} apples. {0} gives {3} to {1}. {0} then buys {4} more. How many apples does {0} have now?"
    bench = spark.createDataFrame([(1, ask.format("Tom", "Ann", 5, 2, 7))], "item_id long, text string")
    rows = [(1, ask.format("Sam", "Eve", 9, 3, 4)), (2, ask.format("Sam", "Eve", 6, 6, 6))]
    rows += [(3, ask.format("Sam", "Eve", 9, 3, 4) + "\n" + ask.format("Kim", "Lea", 8, 1, 3))]
    rows += [(4, "Sam has 9 apples. Kim gives 3 to Eve. Lea then buys 4 more. How many apples does Joe have now?")]
    assert {r.doc_id for r in find_leaks(frame(spark, rows), bench).collect()} == {1, 2, 3}


def test_secrets_match_the_patterns_and_know_their_owners(spark):
    key, copied = "Zx81kLmN0pQr", "EXAMPLEKEY1234"
    rows = [(1, f'é password = "{key}" token=abc token: token=abcdefgh', None, "a"), (2, "AKIA" + "Q" * 16 + " AKIAQ", None, "a"), (3, "f" * 24 + " " + "0" * 23, None, "b")]
    rows += [(10 + k, f"API_KEY: {copied}", None, f"s{k}") for k in range(4)] + [(20, None), (21, "My opaque aB3dEfGh1jKlMn0pQrStUvWxYz", None, "c")]
    found = find_secrets(frame(spark, rows)).select("doc_id", "live", describe(F.col("base")).alias("base"), describe(F.col("spans")).alias("spans"))
    got = {r.doc_id: r for r in found.collect()}
    pattern = r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    expected = ",".join(f"assign:{m.start()}:{m.end()}" for m in re.finditer(pattern, rows[0][1]) if len(m[2]) >= 6)
    assert got[1].base == expected and key in got[1].live
    assert got[2].base == "access:0:20" and got[3].base == "hex:0:24" and got[20].spans == ""
    assert got[10].base and got[10].live == [] and got[21].base == "" and got[21].spans == "opaque:10:36"


def test_mixture_meets_targets(spark):
    rows = [(k, " ".join(words(5 + k % 40, k)), None, ["a", "b", "c", None][k % 4]) for k in range(400)]
    got = mix_sources(frame(spark, rows)).collect()
    assert sorted(got) == sorted(mix_sources(frame(spark, rows[::-1])).collect())
    total = sum(r["size"] for r in got)
    goals = {r.source: r.target for r in got}
    assert abs(sum(goals.values()) - total) < 1 and all(0 <= r.copies <= 3 for r in got)
    for source, goal in goals.items():
        assert abs(sum(r.copies * r["size"] for r in got if r.source == source) - goal) <= 0.02 * goal
        assert goal <= 3 * sum(r["size"] for r in got if r.source == source) + 1e-6


def test_languages_of_held_out_texts(spark):
    syllables = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ung", "ber", "ein"], "zz": ["eau", "oi", "ment", "que"]}
    draw = random.Random(1)
    text = lambda lang, n: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(k, text(lang, 30), lang) for k, lang in enumerate(list(syllables) * 20)]
    new = [(100 + k, text(lang, 12), None) for k, lang in enumerate(syllables)]
    new += [(200, None), (201, "123 !?"), (202, text("xx", 40) + " " + text("yy", 20))]
    got = {r.doc_id: r for r in identify_languages(frame(spark, new), frame(spark, rows)).collect()}
    assert [got[100 + k].lang_pred for k in range(3)] == ["xx", "yy", "zz"]
    assert got[200].lang_pred == got[201].lang_pred == "und" and got[201].score == 0
    assert set(got[202].mixture) == {"xx", "yy"} and 0.55 < got[202].score < 0.8


def test_quality_cutoffs_spare_good_documents(spark):
    assert binomial_tail(0, 10, 0.5) == pytest.approx(0.5**10) and binomial_tail(3, 3, 0.2) == 1
    good = [(k, " ".join(words(80, k)), "en") for k in range(900)]
    bad = [(1000 + k, " ".join(w + "###" for w in words(80, k)), "en") for k in range(100)]
    labels = spark.createDataFrame([(r[0], int(r[0] < 1000)) for r in good + bad] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in judge_quality(frame(spark, good + bad + [(2000, None), (2001, "short text")]), labels).collect()}
    assert all(got[k].kept for k, *_ in good) and not any(got[k].kept for k, *_ in bad)
    assert got[2000].base_failed and got[2001].base_failed and got[1000].n_symbols == 240


def test_licences_are_found_inside_texts(spark):
    notice = "Released under the MIT License."
    rows = [(1, " ".join(words(300, 1) + [notice] + words(300, 2))), (2, notice.upper()), (3, "the MIT License"), (4, None)]
    got = {r.doc_id: r for r in scan_licenses(frame(spark, rows)).collect()}
    assert got[1].licenses == got[2].licenses == ["MIT"] and got[1].matches[0].start == 300
    assert got[3].licenses == got[4].licenses == []
    assert (1 - 0.3) ** bands_for(0.3, 1e-4) <= 1e-4
    with pytest.raises(ValueError, match="words"):
        scan_licenses(frame(spark, rows), {"short": "too short"})


def test_full_licence_texts_and_headers_are_told_apart(spark):
    texts = {n: t for n, t in common_licenses().items() if n.endswith("-full")}
    assert {"ISC-full", "Zlib-full", "Unlicense-full", "CC0-1.0-full", "EPL-1.0-full", "BSD-2-Clause-full"} <= set(texts)
    rows = [(k, " ".join(words(50, k)) + "\n" + text + "\n" + " ".join(words(70, k + 1))) for k, text in enumerate(texts.values())]
    header = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published"
    rows += [(100, header.format("Lesser")), (101, header.format("Affero"))]
    rows += [(102, "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.")]
    got = {r.doc_id: r.licenses for r in scan_licenses(frame(spark, rows)).collect()}
    assert [[n for n in got[k] if n.endswith("-full")] for k in range(len(texts))] == [[n] for n in texts]
    assert got[100] == ["LGPL-header"] and got[101] == ["AGPL-header"] and got[102] == ["CC-BY-SA-4.0-name"]


def test_main_text_leaves_out_page_furniture(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><header>Site</header><nav><ul><li>Menu</ul></nav>"
        "<div class='cookie-notice'>Accept</div>{}<section id=comments><p>First!</section><footer>&copy; me</footer>"
    )
    article = "<article><h1>Title &amp; more</h1><p>Some <b>bo</b>ld\n text {}<br>next<p>End<aside>Buy</aside><p class=fixed>Share this page</p></article>"
    rows = [(k, f"http://h.example/{k}", page.format(article.format(k))) for k in range(12)]
    plain = "<div><p>Text number {} of this host</p><p>goes on</p><p>Share this page</p></div>"
    rows += [(40 + k, f"http://plain.example/{k}", page.format(plain.format(k).replace("goes on", f"goes on {k}"))) for k in range(12)]
    rows += [(20, "http://one.example/", page.format("<div><p>Alone here</p><p>and there</p></div>")), (21, None, None), (22, "x", ""), (23, None, "bare &am")]
    got = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3].text == "Title & more Some bold text 3 next End Share this page" and got[3].n_chars == len(got[3].text)
    assert got[45].text == "Text number 5 of this host goes on 5"
    assert got[20].text == "Alone here and there" and got[21].text == got[22].text == "" and got[23].text.startswith("bare")
    assert len(got) == len(rows)
