"""Which licence each file is under.

What stands around words on licensing, in file headers and licence files alike, is compared
with templates by the cosine of sparse TF-IDF vectors; line breaks count as spaces. A
term's weight falls with the number of files that hold it, counted over all files. These
counts are a table, which is joined to the terms that each block of files asks for. A file
without a licence of its own takes that of the licence file in its nearest directory above.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.llm.rows import map_batches, saved

FREE = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} Public License "
        "as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version")
#: Names of licences, the sentences by which files refer to them, and how their full texts begin.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "dedicated to the public domain under CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("GPL-2.0", FREE.format("program", "General", 2)),
    ("GPL-3.0", FREE.format("program", "General", 3)),
    ("LGPL-3.0", FREE.format("library", "Lesser General", 3)),
    ("AGPL-3.0", FREE.format("program", "Affero General", 3)),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
)
#: Licences that are another one with a further clause.
FURTHER = {"BSD-2-Clause": ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to "
                            "endorse or promote products derived from this software without specific prior written permission")}
SPEAKS = re.compile(r"licen[cs]e|copyright|permission|permitted|public domain|CC BY", re.I)
TERM = re.compile(r"[a-z]+|[0-9]+")
LEAST_COSINE = 0.6
#: Characters compared on each side of a word on licensing; more than the longest template has.
AROUND = 600
#: Terms that a task counts before it passes them on.
COUNTED = 1_000_000
LICENCE_FILES = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"


def terms(text: str) -> list[str]:
    return TERM.findall(text.lower())


def passages(text: str | None) -> list[str]:
    """The parts of a text around its words on licensing."""
    spans: list[list[int]] = []
    for m in SPEAKS.finditer(text or ""):
        start, end = max(0, m.start() - AROUND), m.end() + AROUND
        if spans and start <= spans[-1][1]:
            spans[-1][1] = end
        else:
            spans.append([start, end])
    return [text[start:end] for start, end in spans]


def term_files(files: DataFrame) -> DataFrame:
    """(term, n): how many files hold each term."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = Counter()
        for batch in batches:
            for text in batch["text"]:
                n.update(set(terms(text or "")))
            if len(n) > COUNTED:
                yield pd.DataFrame(list(n.items()), columns=["term", "n"])
                n.clear()
        if n:
            yield pd.DataFrame(list(n.items()), columns=["term", "n"])

    return map_batches(files.select("text"), count, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))


class Matcher:
    """The best template for a text's passages, by TF-IDF cosine with any stretch of about the template's length."""

    def __init__(self, files: int, with_term: dict[str, int]):
        self.weight = lambda t: float(np.log((1 + files) / (1 + with_term.get(t, 0)))) + 0.1
        self.templates = [(name, *self.vector(sentence)) for name, sentence in TEMPLATES]
        self.further = {name: (longer, *self.vector(sentence)) for name, (longer, sentence) in FURTHER.items()}

    def vector(self, sentence: str) -> tuple[dict[str, float], int]:
        """The sentence's weights, of length one together, and its number of terms."""
        found = terms(sentence)
        v = {t: n * self.weight(t) for t, n in Counter(found).items()}
        norm = sum(x * x for x in v.values()) ** 0.5
        return {t: x / norm for t, x in v.items()}, len(found)

    def cosine(self, found: list[str], weights: dict[str, float], template: dict[str, float], length: int) -> float:
        """The greatest cosine of the template with a stretch of the terms."""
        best = 0.0
        for size in {min(len(found), length), min(len(found), length * 3 // 2)}:
            n, dot, square = Counter(), 0.0, 0.0
            for i, t in enumerate(found):
                w = weights[t]
                dot += w * template.get(t, 0.0)
                square += w * w * (2 * n[t] + 1)
                n[t] += 1
                if i >= size:
                    t = found[i - size]
                    w = weights[t]
                    n[t] -= 1
                    dot -= w * template.get(t, 0.0)
                    square -= w * w * (2 * n[t] + 1)
                if i >= size - 1 and dot > 0:
                    best = max(best, dot / max(square, 1e-9) ** 0.5)
        return min(best, 1.0)

    def __call__(self, said: list[str]) -> tuple[str | None, float]:
        best: tuple[str | None, float] = (None, 0.0)
        read = [terms(passage) for passage in said]
        for found in read:
            weights = {t: self.weight(t) for t in set(found)}
            # No stretch comes nearer to a template than the template's terms that occur at all.
            reach = [sum(x * x for t, x in template.items() if t in weights) ** 0.5 for _, template, _ in self.templates]
            for i in sorted(range(len(reach)), key=lambda i: -reach[i]):
                if reach[i] <= best[1]:
                    break
                name, template, length = self.templates[i]
                cosine = self.cosine(found, weights, template, length)
                if cosine > best[1]:
                    best = (name, cosine)
        if best[1] < LEAST_COSINE:
            return None, best[1]
        if best[0] in self.further:
            longer, template, length = self.further[best[0]]
            if any(self.cosine(found, {t: self.weight(t) for t in found}, template, length) >= LEAST_COSINE for found in read):
                return longer, best[1]
        return best


def own_licences(files: DataFrame) -> DataFrame:
    """(path, licence, cosine) from (path, text): what each file says itself; null if nothing."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        for i, batch in enumerate(batches):
            yield pd.DataFrame({"block": first + i, "path": batch["path"], "said": [passages(text) for text in batch["text"]]})

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = {t for _, sentence in (*TEMPLATES, *FURTHER.values()) for t in terms(sentence)}
        for batch in batches:
            for block, rows in batch.groupby("block"):
                yield pd.DataFrame({"block": block, "term": list(known.union(*(terms(p) for said in rows["said"] for p in said)))})

    read = saved(map_batches(files.select("path", "text"), find, "block bigint, path string, said array<string>"), "passages")
    n_files, speaks = read.count(), F.size("said") > 0

    def match(rows: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        matcher = Matcher(n_files, dict(zip(counts["term"], counts["n"], strict=True)))
        found = [(path, *matcher(list(said))) for path, said in zip(rows["path"], rows["said"], strict=True)]
        return pd.DataFrame(found, columns=["path", "licence", "cosine"], dtype=object)

    speaking = read.where(speaks)
    counts = map_batches(speaking.select("block", "said"), ask, "block bigint, term string").join(term_files(files), "term")
    matched = speaking.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(match, "path string, licence string, cosine double")
    return matched.unionByName(read.where(~speaks).select(
        "path", F.lit(None).cast("string").alias("licence"), F.lit(0.0).alias("cosine")))


def scan(files: DataFrame) -> DataFrame:
    """(path, licence, cosine, source) from (path, text); ``source`` is the file that states the licence.

    Of several licence files in a directory the first by name counts. Files whose
    path is null inherit nothing; null texts count as empty; repeated rows each get a row.
    """
    own = saved(own_licences(files), "licences")
    parts = F.split("path", "/")
    name, folder = F.element_at(parts, -1), F.slice(parts, 1, F.size(parts) - 1)
    placed = own.withColumn("folder", F.when(F.col("path").isNotNull(), F.array_join(folder, "/")))
    stated = placed.where(name.rlike(LICENCE_FILES) & F.col("licence").isNotNull()).groupBy("folder").agg(
        F.min(F.struct("path", "licence")).alias("stated"))
    # Each directory looks upwards once, however many files it holds.
    steps = F.split("folder", "/")
    above = placed.where("folder is not null").select("folder").distinct().select(
        "folder", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth")).select(
        F.col("folder").alias("of"), "depth", F.array_join(F.slice(steps, 1, F.col("depth")), "/").alias("folder"))
    nearest = above.join(stated, "folder").groupBy("of").agg(F.max_by("stated", "depth").alias("stated"))
    return placed.join(nearest, F.col("folder") == F.col("of"), "left").select(
        "path", F.coalesce("licence", "stated.licence").alias("licence"), "cosine",
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("stated.path")).alias("source"))
