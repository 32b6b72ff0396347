"""Fingerprints whose likeness follows edit distance: Order MinHash.

A text is read as overlapping runs of characters (k-mers). Repeats of a k-mer
are numbered, so that every occurrence counts as its own element. For each of
the fingerprint's positions, the elements with the least values under one random
order are chosen, put back into text order, and hashed together. Two texts agree
at a position when they share the chosen k-mers in the same order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.llm.hashing import MinHash, mixed, runs
from seekframe.llm.rows import map_batches, table

#: Characters in a k-mer, k-mers chosen for a position, positions of a fingerprint.
K, CHOSEN, POSITIONS = 8, 2, 32
#: K-mers drawn at once, which keeps them in the processor's cache.
PART = 1000


def numbered(values: np.ndarray) -> np.ndarray:
    """Values in which each repeat differs from the earlier ones.

    Value and place share one number while it is sorted, which brings repeats together in text order.
    """
    places = np.uint64((1 << values.size.bit_length()) - 1)
    ordered = np.sort((values & ~places) | np.arange(values.size, dtype=np.uint64))
    new = np.diff(ordered & ~places, prepend=np.uint64(1)) != 0
    new[:1] = True
    first = np.flatnonzero(new)
    repeat = np.empty(values.size, dtype=np.uint64)
    repeat[(ordered & places).astype(np.int64)] = np.arange(values.size) - np.repeat(first, np.diff(first, append=values.size))
    return mixed(values + repeat * np.uint64(0x9E3779B97F4A7C15))


def fingerprint(points: np.ndarray, orders: MinHash) -> np.ndarray:
    """The fingerprint of a text given as code points; the empty text has zeros."""
    found = numbered(runs(points.astype(np.uint64), K)) if points.size else points
    if not found.size:
        return np.zeros(len(orders.factors), dtype=np.uint32)
    high = (found >> np.uint64(32)).astype(np.uint32)
    rows, least, places = np.arange(len(orders.factors)), [], []
    for start in range(0, high.size, PART):
        drawn = high[start : start + PART] * orders.factors + orders.offsets
        for _ in range(min(CHOSEN, drawn.shape[1])):
            at = drawn.argmin(axis=1)
            least.append(drawn[rows, at])
            places.append(at + start)
            drawn[rows, at] = 0xFFFFFFFF
    if len(least) > CHOSEN:  # a long text: the least of what its parts gave
        best = np.argsort(np.array(least), axis=0, kind="stable")[:CHOSEN]
        places = np.take_along_axis(np.array(places), best, axis=0)
    places = np.sort(np.array(places), axis=0)
    value = np.zeros(len(rows), dtype=np.uint64)
    for column in places:
        value = mixed(value * np.uint64(31) + found[column])
    return (value >> np.uint64(32)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of positions at which two fingerprints agree."""
    return float((a == b).mean())


def code_points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4")


def with_next(docs: DataFrame) -> DataFrame:
    """(range, id, borrowed, text) from (id, text), so that a range holds each document's successor.

    Ids are cut into ranges of about as many documents each. The first document
    of a range is also lent to the range before it, and the very first to the last.
    """
    spark = docs.sparkSession
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    marks = docs.select(F.percentile_approx("id", [i / n for i in range(1, n)], 10 * n)).first()[0] or []
    bounds = np.unique(np.array(marks, dtype=np.int64))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), side="right"))

    ranged = docs.select(range_of("id").alias("range"), "id", "text")
    # One row for each range: its first id, to be lent to the range before it.
    heads = sorted((r["id"], r["range"]) for r in ranged.groupBy("range").agg(F.min("id").alias("id")).collect())
    lent = F.broadcast(spark.createDataFrame([(head, heads[i - 1][1]) for i, (head, _) in enumerate(heads)], "head bigint, lent int"))
    own = F.struct("range", F.lit(False).alias("borrowed"))
    copies = F.when(F.col("lent").isNull(), F.array(own)).otherwise(
        F.array(own, F.struct(F.col("lent").alias("range"), F.lit(True).alias("borrowed"))))
    return ranged.join(lent, F.col("id") == F.col("head"), "left").select("id", "text", F.explode(copies).alias("copy")).select(
        "copy.range", "copy.borrowed", "id", "text")


RESULT = ("id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def compare_with_next(docs: DataFrame, edit: Callable[[np.ndarray, np.ndarray], np.ndarray], text_col: str = "text",
                      id_col: str = "doc_id") -> DataFrame:
    """Each document's fingerprint, and its likeness to an edited text and to the next document.

    ``edit`` makes the edited text from a document's code points and the next
    one's; documents follow each other by id, the last one by the first. Rows
    without an id have no place in that order and are left out; of rows with one id, any comes first.
    Null texts count as empty.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        orders, last = MinHash(POSITIONS), None
        for batch in batches:
            rows = []
            for range_, borrowed, doc_id, text in batch.itertuples(index=False):
                points = code_points(text)
                own = fingerprint(points, orders)
                if last is not None and last[0] == range_:
                    _, last_id, last_points, last_own = last
                    edited = edit(last_points, points)
                    other = fingerprint(edited, orders)
                    digest = hashlib.sha256(edited.tobytes().decode("utf-32-le").encode()).hexdigest()
                    rows.append((last_id, last_points.size, digest, last_own.astype(">u4").tobytes().hex(),
                                 other.astype(">u4").tobytes().hex(), likeness(last_own, other), likeness(last_own, own)))
                last = None if borrowed else (range_, doc_id, points, own)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])

    ranges = with_next(texts.where("id is not null")).repartition("range").sortWithinPartitions("range", "borrowed", "id")
    return map_batches(ranges, fingerprints, RESULT)


def tail_from_next(points: np.ndarray, following: np.ndarray) -> np.ndarray:
    """A text whose last quarter is replaced by as much of the next document's start."""
    n = points.size // 4
    return np.concatenate([points[: points.size - n], following[:n]])


def order_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, compared with its text after an edit and with the next document."""
    return compare_with_next(table(spark, folder, "documents"), tail_from_next).withColumnRenamed("id", "doc_id")
