"""Collocations against plain counting over lists."""

import re
from collections import Counter

import numpy as np
import pytest

from seekframe.llm import collocations
from seekframe.llm.rows import FILTER_BITS

SCHEMA = "doc_id bigint, text string, lang string, phrase string, n int"


def plain(rows, least: int, top: int) -> list[tuple]:
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("burst, most, words", [(20_000, 1_000_000, 500_000), (5, 60, 500_000), (50, 1_000_000, 20)])
def test_phrases_match_plain_counts(spark, monkeypatch, burst, most, words):
    # Small limits make containers burst, subtrees spill and word ids start anew.
    monkeypatch.setattr(collocations, "BURST", burst)
    monkeypatch.setattr(collocations, "MOST_PHRASES", most)
    monkeypatch.setattr(collocations, "MOST_WORDS", words)
    monkeypatch.setattr(collocations, "CHUNK", 2000)
    draw = np.random.default_rng(4)
    vocabulary = ["New", "york", "city", "hall", "of", "the", "é", "x\x00y", "a", "b", "Übung", "z z"]
    rows = []
    for i in range(60):
        parts = []
        for _ in range(40):
            parts.append(("New York City hall", "of the", "Of\tThe", *vocabulary)[draw.integers(15)] + (" ", "  ", ". ", ",\n", "\t")[min(4, draw.integers(20))])
        rows.append((i, "".join(parts), ("en", "fr", None, "und", "en")[i % 5], "k", 1))
    rows += [(1, None, "en", None, None), (2, "", "xx", None, None), rows[0], rows[0], (None, " ".join(["new york"] * 3000), "en", None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in collocations.collocations(frame, least=8, top=25).collect())
    assert got == plain(rows, 8, 25)


def test_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations.collocations(spark.createDataFrame([(1, "a b c", "en", None, None)], SCHEMA)).count() == 0


def test_phrases_are_written_once_a_core(spark):
    texts = spark.createDataFrame([("en", "new york city")] * 64, "lang string, text string").repartition(32)
    everything = np.full(FILTER_BITS // 8, 255, dtype=np.uint8)
    runs = collocations.sorted_runs(collocations.encoded(texts).drop("n"), 2, everything).collect()
    assert len(runs) <= 2 * spark.sparkContext.defaultParallelism
    assert sum(r["n"] for r in runs) == 128


def test_dealt_hashes_keep_their_place_in_the_filter():
    hashes = np.random.default_rng(1).integers(0, 1 << 64, 1000, dtype=np.uint64)
    shards, rest = collocations.dealt(hashes, 51)
    back = [int(collocations.undealt(s, rest[i : i + 1], 51)[0]) for i, s in enumerate(shards.tolist())]
    assert back == [int(h) % (1 << 32) for h in hashes]
