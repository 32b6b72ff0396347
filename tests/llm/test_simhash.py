"""SimHash components against a plain comparison of all pairs."""

import re

import numpy as np
import pytest
import xxhash

from seekframe.llm import simhash

# Made up for the test: nulls, empty and very long texts, repeated rows, and columns named like inner ones.
SCHEMA = "doc_id bigint, text string, key string, fingerprint int, first int"
LONG = " ".join(f"w{i % 977}x{i % 31}" for i in range(70_000))


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    k = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + k]).encode(), 42) for i in range(len(words) - k + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(values: list[int], radius: int) -> list[int]:
    """The place of the first value that links lead to, for each value."""
    found = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            least = min(found[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= radius)
            if least < found[i]:
                found[i], changed = least, True
    return found


def test_components_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    texts = [None, "", " \n", "One", "one", "É one two", "é one two", "a b c", "a b c d", LONG, LONG + " end"]
    for i in range(25):
        words = [f"t{i}w{j}" for j in range(120)]
        for _ in range(3):
            texts.append(" ".join(words))
            words[draw.integers(120)] = "new"
    rows = [(i, text, "k", 1, 2) for i, text in enumerate(texts)] + [(3, "One", None, None, None), (None, "One", None, None, None)]
    got = simhash.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    values = [plain_fingerprint(row[1]) for row in rows]
    roots = plain_components(values, 4)
    want = sorted((str(row[0]), value, rows[root][0]) for row, value, root in zip(rows, values, roots, strict=True))
    assert sorted((str(r["id"]), r["fingerprint"] % (1 << 64), r["first"]) for r in got) == want
    assert simhash.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("tile, block", [(64, 16), (37, 8)])
def test_tiles_lose_no_link(spark, monkeypatch, tile, block):
    monkeypatch.setattr(simhash, "TILE", tile)
    monkeypatch.setattr(simhash, "BLOCK", block)
    draw = np.random.default_rng(tile)
    values = {0, (1 << 64) - 1}
    for _ in range(40):  # chains of close values, and one large group around a single value
        value = int(draw.integers(0, 1 << 63)) * 2
        for _ in range(8):
            values.add(value)
            for bit in draw.integers(0, 64, draw.integers(1, 7)):
                value ^= 1 << int(bit)
    values |= {0x00FF00FF00FF00FF ^ (1 << i) ^ (1 << j) for i in range(0, 64, 3) for j in range(0, 64, 5)}
    values = sorted(values)
    frame = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint bigint")
    root = np.arange(len(values))
    place = {v: i for i, v in enumerate(values)}
    for r in simhash.links(frame).collect():
        a, b = (np.array([place[r[side] % (1 << 64)]]) for side in "ab")
        root = simhash.joined(root, a, b)
    assert root.tolist() == plain_components(values, 4)
