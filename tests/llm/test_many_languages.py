"""Texts in many languages, and languages with few labelled texts; all words are made up."""

from __future__ import annotations

import random

from immostat.llm.language_mixture import identify_languages, learn_languages

SYLLABLES = {"vv": "ka to mi ru", "ww": "sch ung ber ein", "xx": "eau oi ment que", "yy": "dzy prz cja szc", "zz": "hla fjo gvu dnn"}


def text(draw, lang, n):
    return " ".join("".join(draw.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n))


def test_a_text_in_five_languages_has_five(spark):
    draw = random.Random(2)
    labelled = spark.createDataFrame([(k, text(draw, lang, 30), lang) for k, lang in enumerate(list(SYLLABLES) * 20)], "doc_id long, text string, lang string")
    new = spark.createDataFrame([(1, " ".join(text(draw, lang, 60) for lang in SYLLABLES))], "doc_id long, text string")
    got = identify_languages(new, labelled).first()
    assert set(got.mixture) == set(SYLLABLES) and abs(got.score - 0.2) < 0.03


def test_a_rare_language_is_in_a_small_sample(spark):
    draw = random.Random(3)
    rows = [(k, text(draw, "ww", 3), "ww") for k in range(3000)] + [(5000 + k, text(draw, "xx", 3), "xx") for k in range(2)]
    names, _ = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=20)
    assert names == ["ww", "xx"]
