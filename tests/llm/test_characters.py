"""Which characters count: letters of a language, and digits of opaque credentials. All texts are made up for the tests."""

from __future__ import annotations

from immostat.llm.language_mixture import identify_languages
from immostat.llm.secret_ownership import find_secrets


def test_numbers_of_any_form_are_no_letters(spark):
    rows = [(k, "una casa con dos patios y una fuente", "es") for k in range(5)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "5 ½ ²"), (2, "① Ⅳ ٣"), (3, "½ casa"), (4, "_")], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score > 0) for r in identify_languages(asked, labelled).collect()}
    assert got == {1: ("und", False), 2: ("und", False), 3: ("es", True), 4: ("und", False)}


def test_an_opaque_credential_may_have_its_digit_anywhere(spark):
    keys = ["aB" * n + "7" + "cD" * 10 for n in (5, 20, 60, 400)]
    letters = "aB" * 40
    rows = [(k, f"see {key} here", "s") for k, key in enumerate([*keys, letters])]
    got = {r.doc_id: [s.value for s in r.spans] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {k: [key] for k, key in enumerate(keys)} | {len(keys): []}
