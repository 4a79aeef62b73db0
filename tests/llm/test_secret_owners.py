"""Copied credentials stay in the result and are told apart by owners and repositories; all credentials are made up."""

from __future__ import annotations

from immostat.llm.secret_ownership import find_secrets


def test_copied_credentials_are_kept_and_marked(spark):
    moved, example, spread = "aB3dEfGh1jKlMn0pQrStUvWxYz", "zY9xWvUt8sRqPo7nMlKjIhGfEd", "Qw3rTyUi0pAsDfGh1jKlZxCvBn"
    rows = [(k, f"text {moved}", f"s{k}") for k in range(2)]
    rows += [(100 + k, f"text {example}", "hot") for k in range(150)]
    rows += [(300 + k, f"text {spread}", f"s{k}") for k in range(3)]
    got = {r.doc_id: r for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all([s.value for s in got[k].spans] == [text.split()[1]] for k, text, _ in rows)
    assert got[0].live == got[1].live == [moved] and got[0].examples == []
    assert got[100].live == got[300].live == [] and got[100].examples[0].value == example and got[300].examples[0].value == spread
