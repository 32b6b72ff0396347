"""Finding personal data: addresses of mail and network, card and phone numbers.

Well-formed data is found by pattern. A character-level tagger, trained here on
labelled spans, finds what the patterns miss, such as phone numbers without a
country code. It reads the text around every digit and at sign in overlapping
windows; where windows overlap, their scores are averaged, and one decoding over
the whole stretch settles the tags. A span always holds a digit or an at sign,
so the rest of the text cannot hold any.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.llm.rows import map_batches, table
from seekframe.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
#: A mail address is found by its host; its name goes left from there, so that long texts are read once.
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NAME = frozenset(string.ascii_letters + string.digits + "._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
MARK = re.compile(r"[0-9@]+")

#: Characters in a window, from one window to the next, and kept around each digit or at sign.
WINDOW, STEP, AROUND = 64, 32, 24
#: Passages with labelled spans that the tagger learns from, at most.
LESSONS = 3000
#: Least characters, and digits or at signs, of a span that the tagger adds.
LEAST_LENGTH, LEAST_DIGITS = 7, 6

SYMBOLS = " @.-+()_%\n"
Span = tuple[str, int, int]


def digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def passes_luhn(number: str) -> bool:
    """Whether the last digit is the number's check digit."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in number[-2::-2]]
    return (sum(doubled) + sum(int(d) for d in number[::-2])) % 10 == 0


def addresses(text: str) -> list[Span]:
    """All mail addresses; a name does not reach into the address before it."""
    found, last = [], 0
    for host in HOST.finditer(text):
        start = host.start()
        while start > last and text[start - 1] in NAME:
            start -= 1
        if start < host.start():
            found.append(("email", start, host.end()))
            last = host.end()
    return found


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of well-formed data, by kind and start; matches that fail a kind's rule are dropped."""
    found: list[Span] = []
    if "@" in text:
        found += addresses(text)
    if DIGIT.search(text):
        found += [("ip", m.start(), m.end()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        found += [("card", m.start(), m.end()) for m in CARD.finditer(text)
                  if 13 <= len(n := digits(m[0])) <= 19 and passes_luhn(n)]
        found += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return found


def symbols(text: str) -> np.ndarray:
    """Characters as the tagger reads them: digits, marks, letters by case, and the rest."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    fold = np.full(128, len(SYMBOLS) + 3)
    fold[ord("0") : ord("9") + 1] = len(SYMBOLS)
    fold[ord("a") : ord("z") + 1] = len(SYMBOLS) + 1
    fold[ord("A") : ord("Z") + 1] = len(SYMBOLS) + 2
    for i, c in enumerate(SYMBOLS):
        fold[ord(c)] = i
    return np.where(points < 128, fold[np.minimum(points, 127)], len(SYMBOLS) + 1)


def lessons(texts: list[str], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows of symbols and tags around labelled spans and other numbers.

    Tag 0 is no data; a kind has one tag for its first character and one for the
    others. Half of the phone numbers lose their country code, and some cards are
    written in groups, so that the tagger also learns looser forms.
    """
    draw, x, y = np.random.default_rng(seed), [], []
    for text in texts:
        spans = pattern_spans(text)
        taken = [(a, b) for _, a, b in spans]
        spans += [("", m.start(), m.end()) for m in MARK.finditer(text) if not any(a <= m.start() < b for a, b in taken)]
        for kind, start, end in spans:
            value = text[start:end]
            if kind == "phone" and draw.random() < 0.5 and " " in value:
                value = value.split(" ", 1)[1]
            if kind == "card" and draw.random() < 0.3 and value.isdigit():
                value = " ".join(value[i : i + 4] for i in range(0, len(value), 4))
            lead = int(draw.integers(0, AROUND))
            head = text[max(0, start - lead) : start]
            window = (head + value + text[end : end + WINDOW])[:WINDOW].ljust(WINDOW, "\n")
            tags = np.zeros(WINDOW, dtype=np.int64)
            parts = [(k, a - start + len(head), b - start + len(head)) for k, a, b in pattern_spans(text) if b <= start]
            after = len(head) + len(value) - end
            parts += [(k, a + after, b + after) for k, a, b in pattern_spans(text) if a >= end]
            if kind:
                parts.append((kind, len(head), len(head) + len(value)))
            for k, a, b in parts:
                if b > 0 and a < WINDOW:
                    tags[max(a, 0) : b] = 2 * KINDS.index(k) + 2
                    if a >= 0:
                        tags[a] -= 1
            x.append(symbols(window))
            y.append(tags)
    return np.array(x), np.array(y)


def stretches(text: str) -> list[tuple[int, int]]:
    """The parts of the text near a digit or an at sign."""
    found: list[list[int]] = []
    for m in MARK.finditer(text):
        start, end = max(0, m.start() - AROUND), min(len(text), m.end() + AROUND)
        if found and start <= found[-1][1]:
            found[-1][1] = end
        else:
            found.append([start, end])
    return [(a, b) for a, b in found]


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """For each text, the spans that the tagger sees."""
    parts = [(i, a, b) for i, text in enumerate(texts) for a, b in stretches(text)]
    windows = [(p, at) for p, (_, a, b) in enumerate(parts) for at in range(a, max(a + 1, b - WINDOW + STEP), STEP)]
    sums = [np.zeros((b - a, 2 * len(KINDS) + 1), dtype=np.float32) for _, a, b in parts]
    read = [np.zeros((b - a, 1), dtype=np.float32) for _, a, b in parts]
    for first in range(0, len(windows), 1024):
        some = windows[first : first + 1024]
        x = np.array([symbols(texts[parts[p][0]][at : min(at + WINDOW, parts[p][2])].ljust(WINDOW, "\n")) for p, at in some])
        for (p, at), score in zip(some, tagger.scores(x), strict=True):
            place = slice(at - parts[p][1], min(at - parts[p][1] + WINDOW, len(sums[p])))
            sums[p][place] += score[: place.stop - place.start]
            read[p][place] += 1
    found: list[list[Span]] = [[] for _ in texts]
    for (i, a, _), total, n in zip(parts, sums, read, strict=True):
        tags = tagger.best(total / n)
        kinds = (tags + 1) // 2
        new = np.flatnonzero((np.diff(kinds, prepend=0) != 0) | (tags % 2 == 1))
        for start, end in zip(new, np.append(new, len(tags))[1:], strict=True):
            if kinds[start]:
                found[i].append((KINDS[kinds[start] - 1], a + int(start), a + int(end)))
    return found


def train(docs: DataFrame, text_col: str = "text", most: int = LESSONS) -> Tagger:
    """A tagger from at most ``most`` passages around digits and at signs, chosen by a hash of their words."""
    passage = r"(?s).{0,64}[0-9@](?:.{0,32}[0-9@]){0,64}.{0,64}"
    marked = docs.where(F.col(text_col).rlike("[0-9@]")).select(
        F.explode(F.regexp_extract_all(F.col(text_col), F.lit(passage), F.lit(0))).alias("passage"))
    sample = [r["passage"] for r in marked.orderBy(F.xxhash64("passage"), "passage").limit(most).collect()]
    tagger = Tagger(len(SYMBOLS) + 4, 2 * len(KINDS) + 1)
    x, y = lessons(sample)
    if len(x):
        tagger.train(x, y)
    return tagger


def scan(docs: DataFrame, tagger: Tagger, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(id, known, likely): spans found by pattern, and those that the tagger adds beside them.

    Spans are (kind, start, end) in code points, ends exclusive, by kind and start. Null texts count as empty.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch.pop("text")]
            known = [pattern_spans(t) for t in texts]
            likely = []
            for text, have, seen in zip(texts, known, tagged_spans(texts, tagger), strict=True):
                taken = np.zeros(len(text) + 1, dtype=np.int64)
                for _, a, b in have:
                    taken[a:b] = 1
                before = np.concatenate([[0], np.cumsum(taken)])
                likely.append(sorted(
                    ((k, a, b) for k, a, b in seen
                     if b - a >= LEAST_LENGTH and len(digits(text[a:b])) + 6 * text.count("@", a, b) >= LEAST_DIGITS
                     and before[a] == before[b]), key=lambda s: (KINDS.index(s[0]), s[1])))
            yield batch.assign(known=known, likely=likely)

    kind, spans = docs.schema[id_col].dataType.simpleString(), "array<struct<kind:string,start:bigint,end:bigint>>"
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), find,
                       f"id {kind}, known {spans}, likely {spans}")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data: counts by kind, a digest of the well-formed spans, and all spans."""
    docs = table(spark, folder, "documents")
    found = scan(docs, train(docs))

    def listed(spans, prefix: str = ""):
        return F.transform(spans, lambda s: F.concat(F.lit(prefix), F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str):
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"), *[count(k) for k in KINDS],
        F.sha2(F.array_join(listed(F.col("known")), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(listed(F.col("known")), listed(F.col("likely"), "likely_")), ",").alias("spans"))
