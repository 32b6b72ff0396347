"""The Merkle manifest against a plain recursion over lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from seekframe.llm import merkle

SCHEMA = "doc_id bigint, lang string, text string, hash string, tree int"
# Made up for the test: nulls, repeated rows and ids, and columns named like inner ones.
ROWS = [(i, ("en", "fr", "en", None, "EN", "é")[i % 6], f"text {i}é", None, i) for i in range(40)] + [
    (None, "en", "x", "h", 1), (3, None, None, "h", 1), (3, None, None, "h", 1), (900, "xx", "", None, None)]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]]
    return sha("".join(values))


def climb(nodes: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of the nodes, and for each node what stands before and after it on every level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            first = at - at % arity
            paths[i].append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + arity])))
        nodes = [sha("".join(nodes[i : i + arity])) for i in range(0, len(nodes), arity)]
        places = [at // arity for at in places]
    return nodes[0], paths


@pytest.mark.parametrize("arity, small", [(2, 4096), (3, 4096), (2, 1)])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, arity, small):
    monkeypatch.setattr(merkle, "SMALL", small)
    trees = {}
    for row in ROWS:
        trees.setdefault(row[1], []).append(row)
    langs = sorted(trees, key=lambda v: (v is not None, (v or "").encode()))
    below = {}
    for lang in langs:
        rows = sorted(trees[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        below[lang] = (rows, *climb([leaf(r) for r in rows], arity))
    root, tops = climb([below[lang][1] for lang in langs], arity)
    want = [(r[0], leaf(r), sub, root, tuple(path + top), root)
            for (rows, sub, paths), top in zip((below[lang] for lang in langs), tops, strict=True) for r, path in zip(rows, paths, strict=True)]

    docs = spark.createDataFrame(ROWS, SCHEMA)
    got = [(r["id"], r["leaf"], r["subroot"], r["root"], tuple((s["left"], s["right"]) for s in r["steps"]), r["folded_root"])
           for r in merkle.manifest(docs, "lang", "doc_id", ["doc_id", "lang", "text"], arity=arity).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_changed_rows_do_not_lead_to_the_root(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    other = F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = merkle.manifest(docs, "lang", "doc_id", ["doc_id", "lang", "text"], {"text": other}).collect()
    assert {r["id"] for r in found if r["folded_root"] != r["root"]} == {r[0] for r in ROWS if r[0] is not None and r[0] % 5 == 0}


def test_small_tables(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA), "lang", "doc_id", ["text"]).count() == 0
    alone = merkle.manifest(spark.createDataFrame(ROWS[:1], SCHEMA), "lang", "doc_id", ["doc_id", "lang", "text"]).first()
    assert alone["leaf"] == alone["root"] == alone["folded_root"] == leaf(ROWS[0]) and alone["steps"] == []
