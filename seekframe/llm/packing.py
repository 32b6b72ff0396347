"""Packing tokenised documents into windows of fixed length.

Documents are tokenised once. Whole windows are cut off long documents; what
remains of every document is counted in a histogram of lengths. Combinations of
up to three lengths that fill a window are enumerated, and non-negative least
squares gives how often each should be used to meet the histogram. The counts are
rounded down to what is there, and pieces take their places by rank. What is left
over is packed greedily in order, cut where a window is full.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seekframe.llm.rows import keyed, map_batches, running_sums, saved, table

WINDOW, END = 4096, 2
#: Lengths are counted in steps of so many tokens.
STEP = 16
#: New words after which a worker forgets those that it has not met since it last did so; the ids do not depend on it.
REMEMBERED = 100_000
#: Letters whose small forms and bytes are plain, and marks that the tokenizer keeps together; not the apostrophe.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
WORD = re.compile(rf"(?P<letters>[{LETTERS}]+)(?P<marks>[!-&(-/:-@\[-`{{-~]*)")
TOKEN_ID = attrgetter("id")


class Words(dict):
    """The ids of text between spaces, as bytes, from the tokenizer when first met.

    Most text is a word and some marks. The tokenizer lowers such a word and reads it and the
    marks as one piece each, so they go straight to its model; all other text takes the whole way.
    ``older`` holds words from before the last :meth:`forget`; those that are met again come back.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        letters = re.findall(f"[{LETTERS}]", "".join(map(chr, range(256))))
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.bytes = str.maketrans({c: as_bytes.pre_tokenize_str(c)[0][0] for c in letters})
        self.older = {}

    def forget(self) -> None:
        """Drop the older words and count all others as older."""
        self.older = dict(self)
        self.clear()

    def __missing__(self, text: str) -> bytes:
        if (ids := self.older.get(text)) is not None:
            self[text] = ids
            return ids
        found = WORD.fullmatch(text)
        if not found:
            ids = array("H", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        elif found[2]:
            ids = self[found[1]] + self[found[2]]
        elif (small := text.lower()) != text:
            ids = self[small]
        else:
            ids = self.small(text)
        self[text] = ids
        return ids

    def small(self, letters: str) -> bytes:
        """The ids of small ``LETTERS`` alone."""
        plain = letters if letters.isascii() else letters.translate(self.bytes)
        return array("H", map(TOKEN_ID, self.model.tokenize(plain))).tobytes()

    def of_small(self, column: list[str]) -> list[bytes]:
        """The ids of many words of small ``LETTERS``."""
        found = list(map(self.get, column))
        for i in [i for i, ids in enumerate(found) if ids is None]:
            text = column[i]
            found[i] = self[text] = self.older.get(text) or self.small(text)
        return found


_words: dict[str, Words] = {}


def remembered(path: str) -> Words:
    """The worker's own ids by word; it forgets rare words when it holds too many."""
    if path not in _words:
        _words[path] = Words(path)
    if len(_words[path]) > REMEMBERED:
        _words[path].forget()
    return _words[path]


def encoded(texts: pd.Series, words: Words) -> list[bytes]:
    """The ids of each text, as bytes; null is empty.

    Most words come again soon, with other marks or a capital. So the different words of all
    texts are found first, then the different letters and marks of those, and only these are looked up.
    """

    def each(column: pa.Array, read: Callable) -> np.ndarray:
        column = column.dictionary_encode()
        ids = read(column.dictionary.to_numpy(zero_copy_only=False).tolist())
        return np.array([*ids, b""], dtype=object)[column.indices.fill_null(-1).to_numpy()]

    def one_by_one(column: list[str]) -> list[bytes]:
        return [words[text] for text in column]

    lines = pc.replace_substring(pa.array(texts, pa.large_string(), from_pandas=True).fill_null(""), "\n", " ")
    parts = pc.split_pattern(lines, " ")
    different = parts.flatten().dictionary_encode()
    split = pc.extract_regex(different.dictionary, f"^{WORD.pattern}$")
    letters, marks = pc.struct_field(split, "letters"), pc.struct_field(split, "marks")
    other = pc.if_else(split.is_null(), different.dictionary, None)
    ids = each(pc.utf8_lower(letters), words.of_small) + each(marks, one_by_one) + each(other, one_by_one)
    in_order, ends = ids[different.indices.to_numpy()].tolist(), parts.offsets.to_numpy().tolist()
    return [b"".join(in_order[start:end]) for start, end in zip(ends, ends[1:])]


def tokenised(docs: DataFrame, tokenizer: str, end: int = END) -> DataFrame:
    """(key, id, tokens, ids) from (key, id, text): ids are compressed little-endian 16-bit numbers."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = np.array([end], dtype="<u2").tobytes()
        for batch in batches:
            ids = [x + last for x in encoded(batch.pop("text"), remembered(tokenizer))]
            yield batch.assign(tokens=[len(x) // 2 for x in ids], ids=[zlib.compress(x, 1) for x in ids])

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in ("key", "id"))
    return map_batches(docs.select("key", "id", "text"), encode, f"{kinds}, tokens bigint, ids binary")


def fillings(steps: int) -> np.ndarray:
    """All ways to fill ``steps`` with one to three lengths, one row each, zeros last."""
    a, b = np.meshgrid(np.arange(1, steps + 1), np.arange(0, steps + 1), indexing="ij")
    c = steps - a - b
    return np.stack([x[(a >= b) & (b >= c) & (c >= 0)] for x in (a, b, c)], axis=1)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by active sets."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    enough = 1e-7 * max(1.0, np.abs(b).max(initial=0))
    for _ in range(3 * a.shape[0]):
        gain = np.where(free, 0, a.T @ (b - a @ x))
        if gain.max(initial=0) <= enough:
            break
        free[gain.argmax()] = True
        while True:
            used = a[:, free]
            best = np.zeros_like(x)
            best[free] = np.linalg.solve(used.T @ used + 1e-9 * np.eye(used.shape[1]), used.T @ b)
            low = free & (best <= 1e-12)
            if not low.any():
                break
            x += np.min(x[low] / np.maximum(x[low] - best[low], 1e-300)) * (best - x)
            free &= x > 1e-12
            x[~free] = 0
        x = best
    return x


def plan(histogram: np.ndarray) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Places for the pieces, as (length, first rank, rank after, first window, place), and the windows used.

    ``histogram[i]`` pieces have length i, in steps; the last index is the
    window. Pieces of one length take the places by rank.
    """
    ways = fillings(len(histogram) - 1)
    ways = ways[((ways == 0) | (histogram[ways] > 0)).all(axis=1)]
    uses = np.stack([(ways == length).sum(axis=1) for length in range(1, len(histogram))]).astype(float)
    wanted = non_negative_least_squares(uses, histogram[1:].astype(float))
    left, rank, windows, places = histogram.copy(), np.zeros(len(histogram), dtype=int), 0, []
    for i in np.argsort(-wanted, kind="stable"):
        way = ways[i][ways[i] > 0]
        lengths, need = np.unique(way, return_counts=True)
        times = int(min(round(wanted[i]), (left[lengths] // need).min()))
        if times > 0:
            for place, length in enumerate(way):
                places.append((int(length), int(rank[length]), int(rank[length]) + times, windows, place))
                rank[length] += times
                left[length] -= times
            windows += times
    return places, windows


def assigned(documents: DataFrame) -> DataFrame:
    """(key, pieces) from (key, id, tokens): the parts of each document with their sequence and offset there."""
    spark = documents.sparkSession
    rest = F.col("tokens") % WINDOW
    rows = documents.select(
        "key", (F.col("tokens") - rest).alias("whole_tokens"), rest.alias("rest"),
        F.floor(F.col("tokens") / WINDOW).alias("whole"), F.ceil(rest / STEP).cast("int").alias("step"),
        F.xxhash64("id").alias("draw"), F.lit(1).alias("one"), F.lit(0).alias("all"))
    ranked = running_sums(rows, ["all"], ["step", "draw", "key"], ["one", "rest", "whole"])
    # One row for each of a few hundred lengths reaches the driver, and as many places are broadcast.
    lengths = ranked.groupBy("step").agg(
        F.count(F.lit(1)).alias("n"), F.min("one_before").alias("first"), F.sum("whole").alias("whole")).collect()
    histogram = np.zeros(WINDOW // STEP + 1, dtype=int)
    first = {r["step"]: r["first"] for r in lengths}
    for r in lengths:
        histogram[r["step"]] = r["n"] if r["step"] else 0
    whole = sum(r["whole"] for r in lengths)
    places, windows = plan(histogram)
    slots = F.broadcast(spark.createDataFrame(
        [(step, first[step] + low, first[step] + high, whole + window, place) for step, low, high, window, place in places],
        "at int, low bigint, high bigint, window bigint, place int"))
    here = (F.col("at") == F.col("step")) & (F.col("one_before") >= F.col("low")) & (F.col("one_before") < F.col("high"))
    parts = saved(ranked.join(slots, here, "left"), "places")

    number = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("whole") - 1)).alias("i")
    full = parts.where("whole > 0").select("key", "whole_before", number).select(
        "key", (F.col("i") * WINDOW).alias("start"), F.lit(WINDOW).cast("bigint").alias("length"),
        (F.col("whole_before") + F.col("i")).alias("sequence"), F.lit(0).cast("bigint").alias("offset"))

    sequence = F.col("window") + F.col("one_before") - F.col("low")
    before = Window.partitionBy("sequence").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    combined = parts.where("window is not null").select(
        "key", F.col("whole_tokens").alias("start"), F.col("rest").alias("length"), sequence.alias("sequence"), "place"
    ).withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("place")

    # What is left over of each length is its last ranks. It is laid end to end and cut at every full window.
    loose = parts.where("window is null and rest > 0")
    sums = loose.groupBy("step").agg(F.min("rest_before").alias("low"), F.sum("rest").alias("tokens")).collect()
    shifts, total = [], 0
    for r in sorted(sums):
        shifts.append((r["step"], total - r["low"]))
        total += r["tokens"]
    shift = F.broadcast(spark.createDataFrame(shifts, "step int, shift bigint"))
    laid = loose.join(shift, "step").withColumn("from", F.col("rest_before") + F.col("shift")).withColumn(
        "to", F.col("from") + F.col("rest")).withColumn(
        "w", F.explode(F.sequence(F.floor(F.col("from") / WINDOW), F.floor((F.col("to") - 1) / WINDOW))))
    begin, end = F.greatest("from", F.col("w") * WINDOW), F.least("to", (F.col("w") + 1) * WINDOW)
    greedy = laid.select(
        "key", (F.col("whole_tokens") + begin - F.col("from")).alias("start"), (end - begin).alias("length"),
        (F.col("w") + whole + windows).alias("sequence"), (begin % WINDOW).alias("offset"))

    piece = F.struct("start", "length", "sequence", "offset")
    return full.unionByName(combined).unionByName(greedy).groupBy("key").agg(F.collect_list(piece).alias("pieces"))


def pack(docs: DataFrame, tokenizer: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The pieces of all documents: id, start, length, doc_tokens, sequence_id, offset, ids.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit numbers.
    Every document ends with one end token; null and empty texts have that alone.
    A sequence holds ``WINDOW`` tokens at most, and its pieces follow each other from 0.
    """
    texts = keyed(docs).select("key", F.col(f"row.`{id_col}`").alias("id"), F.col(f"row.`{text_col}`").alias("text"))
    documents = saved(tokenised(texts, tokenizer), "tokens")
    placed = documents.join(assigned(documents.select("key", "id", "tokens")), "key").drop("key")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                ids = np.frombuffer(zlib.decompress(row.ids), dtype="<u2").astype("<u4")
                for p in row.pieces:
                    start, length = p["start"], p["length"]
                    rows.append((row.id, start, length, row.tokens, p["sequence"], p["offset"], ids[start : start + length].tobytes()))
            yield pd.DataFrame(rows, columns=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(placed, cut, f"id {kind}, start bigint, length bigint, doc_tokens bigint, "
                                    "sequence_id bigint, offset bigint, ids binary")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every piece of every document with a checksum of its tokens and its place in a sequence."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(table(spark, folder, "documents"), tokenizer).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
