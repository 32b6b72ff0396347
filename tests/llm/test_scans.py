"""The scans for secrets and personal data against plain patterns, with odd and very long texts.

All credentials, addresses and numbers are made up for the tests.
"""

import re
import time

import numpy as np
import pytest

from seekframe.llm import pii, secrets
from seekframe.llm.tagger import Tagger

ASSIGN = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def plain_secrets(text: str) -> list[tuple]:
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def random_texts(parts: list[str], n: int, seed: int) -> list[str]:
    draw = np.random.default_rng(seed)
    return ["".join(draw.choice(parts, draw.integers(1, 12))) for _ in range(n)]


def test_known_secrets_match_plain_patterns(spark):
    parts = ["password", "Token", "api_key", "=", ": ", '"', " ", "AKIA", "ABCDEFGH12345678", "deadbeef01234567", "é", "😀", "hunter2", "\n", "/", "example"]
    texts = [None, "", *random_texts(parts, 400, 1)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(3, texts[3], None, None)] * 2
    found = secrets.scan(spark.createDataFrame(rows, "doc_id int, text string, value string, at int")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert [(s["kind"], s["start"], s["end"]) for s in r["known"]] == plain_secrets(r["text"] or "")
    assert secrets.scan(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_ordinary_paths_are_no_secrets(spark):
    texts = ["/usr/local/lib/python3/site-packages/numpy", "see /home/user2/documents/letters/final-version", "k /srv/9Zr7TbW2kLx0PmVc8NdYh3Es"]
    found = secrets.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert [len(r["random"]) for r in sorted(found, key=lambda r: r["doc_id"])] == [0, 0, 1]


def test_very_long_texts_take_seconds(spark):
    draw = np.random.default_rng(3)
    base64 = "".join(draw.choice(list(secrets.LETTERS + "0123456789+"), 300_000))
    texts = [base64, "ab/" * 100_000 + "example", "7" * 300_000, "example" + "a" * 300_000 + "1"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4, "doc_id")
    start = time.time()
    found = {r["doc_id"]: r for r in secrets.scan(frame).collect()}
    assert time.time() - start < 60
    assert len(found[0]["random"]) == 1 and not found[1]["random"]
    assert [(s["start"], s["end"]) for s in found[2]["known"]] == [(0, 300_000)]


def test_known_personal_data_matches_plain_patterns():
    for text in random_texts(["a", ".", "@", "-", "1", "255", "300", " ", "+", "é", "b.c", "@d.e"], 5000, 2):
        found = pii.pattern_spans(text)
        assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in EMAIL.finditer(text)]
        assert [s[1:] for s in found if s[0] == "ip"] == [
            m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]


@pytest.mark.parametrize("text", ["a" * 400_000 + "@b.c", "@1" + "7" * 400_000, "1.2.3.4 " * 40_000])
def test_long_texts_are_read_once(spark, text):
    rows = [(1, text, "k"), (1, text, "k"), (2, None, None)]
    start = time.time()
    found = pii.scan(spark.createDataFrame(rows, "doc_id int, text string, known string"), Tagger(len(pii.SYMBOLS) + 4, 2 * len(pii.KINDS) + 1)).collect()
    assert time.time() - start < 60 and len(found) == 3
    known = [len(r["known"]) for r in found if r["id"] == 1]
    assert known == [len(pii.pattern_spans(text))] * 2
