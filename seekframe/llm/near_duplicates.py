"""Documents whose word shingles are alike: MinHash LSH bands with exact verification.

Each distinct set of shingles gets one series of MinHash values per band. Sets whose
series agree in a band meet there. All bands have one length, the longest at which two
sets at the threshold meet in some band with the wanted recall. Sets that meet,
directly or through others, are then compared exactly, all with all.

A large group of candidates is split into blocks, and each task compares two
blocks; it returns one row per set, never a row per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.llm.graph import components
from seekframe.llm.hashing import MinHash, mixed, shingles
from seekframe.llm.rows import keyed, likely_rows, map_batches, on_files, saved, select_rows, table

WORDS, THRESHOLD = 5, 0.8
TREES, LABEL = 32, 8
RECALL = 0.9999
#: Sets that a task compares with as many others.
BLOCK = 512


def prefix_length(threshold: float, recall: float, trees: int = TREES, label: int = LABEL) -> int:
    """The greatest length of bands at which sets at ``threshold`` meet in one of them with ``recall``."""
    length = label
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def label_sets(docs: DataFrame, words: int, threshold: float, recall: float) -> DataFrame:
    """(key, id, set, nodes) from (key, id, text): a digest of the shingle set and its bucket in each band."""
    length = prefix_length(threshold, recall)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least = MinHash(TREES * length)
        trees = np.arange(TREES, dtype=np.uint64)
        for batch in batches:
            digests, nodes = [], []
            for text in batch.pop("text"):
                found = shingles(text or "", words)
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                node = trees
                for value in least(found).reshape(TREES, length).T:
                    node = mixed(node * np.uint64(31) + value)
                nodes.append(node.view(np.int64))
            yield batch.assign(set=digests, nodes=nodes)

    fields = docs.schema
    kinds = ", ".join(f"{c} {fields[c].dataType.simpleString()}" for c in ("key", "id"))
    return map_batches(docs.select("key", "id", "text"), label, f"{kinds}, set binary, nodes array<bigint>")


def alike(group: list[np.ndarray], sizes: np.ndarray, block: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each set of a group: the least member it is linked to, through others too, and its documents' links.

    ``block`` parts the group in two; if both parts occur, only sets of
    different parts are compared.
    """
    n = len(group)
    lengths = np.array([len(s) for s in group])
    owner = np.repeat(np.arange(n), lengths)
    _, column, uses = np.unique(np.concatenate(group), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), dtype=np.float32)
    width = max(1, (1 << 22) // n)
    names = np.cumsum(np.diff(column, prepend=-1) != 0) - 1
    for start in range(0, int(names[-1]) + 1 if names.size else 0, width):
        a, b = np.searchsorted(names, [start, start + width])
        part = np.zeros((n, width), dtype=np.float32)
        part[owner[a:b], names[a:b] - start] = 1
        common += part @ part.T
    either = lengths[:, None] + lengths[None, :] - common
    linked = common >= threshold * either - 1e-6
    np.fill_diagonal(linked, False)
    if block.min() != block.max():
        linked &= block[:, None] != block[None, :]
    root = np.arange(n)
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], n).min(axis=1))
        least = least[least]
        if (least == root).all():
            return root, linked @ sizes
        root = least


def compare(sets: DataFrame, words: int, threshold: float) -> DataFrame:
    """(rep, root, links) from rows (group, one, two, rep, size, block, text), by group and pair of blocks."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def result(rows: list) -> pd.DataFrame:
            reps = np.array([r.rep for r in rows])
            root, links = alike([shingles(r.text or "", words) for r in rows], np.array([r.size_ for r in rows]),
                                np.array([r.block for r in rows]), threshold)
            return pd.DataFrame({"rep": reps, "root": reps[root], "links": links})

        now, rows = None, []
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if (row.group, row.one, row.two) != now:
                    if rows:
                        done.append(result(rows))
                    now, rows = (row.group, row.one, row.two), []
                rows.append(row)
            if done:
                yield pd.concat(done)
        if rows:
            yield result(rows)

    sets = sets.withColumnRenamed("size", "size_").repartition("group", "one", "two")
    return map_batches(sets.sortWithinPartitions("group", "one", "two"), verify, "rep bigint, root bigint, links bigint")


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", words: int = WORDS,
                    threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per document: key, id, first (the document its class is named by), links.

    Documents are alike if the Jaccard similarity of their sets of ``words``
    consecutive words is at least ``threshold``; a text of fewer words is one
    shingle, and texts without words (null too) are alike. ``links`` counts the
    other documents that are alike; a class joins all that links connect.
    ``first`` is a struct (no_id, id, key), the least of the class.
    """
    texts = keyed(docs).select(
        "key", F.col(f"row.`{id_col}`").alias("id"), F.coalesce(F.col(f"row.`{text_col}`"), F.lit("")).alias("text"))
    labelled = saved(label_sets(texts, words, threshold, recall).withColumn("rep", F.monotonically_increasing_id()), "labels")
    document = F.struct(F.col("id").isNull().alias("no_id"), "id", "key")
    classes = saved(
        labelled.groupBy("set").agg(
            F.min("rep").alias("rep"), F.count(F.lit(1)).alias("size"), F.min(document).alias("first")), "classes")
    reps = labelled.join(classes.select("rep", "size"), "rep")

    visits = reps.select("rep", F.explode("nodes").alias("node"))
    nodes = visits.groupBy("node").agg(F.min("rep").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = components(visits.join(nodes, "node").select(F.col("rep").alias("a"), F.col("hub").alias("b")))
    blocks = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = saved(
        groups.join(blocks, "root").join(reps.select(F.col("rep").alias("node"), "key", "size"), "node").select(
            "key", F.col("node").alias("rep"), "size", F.col("root").alias("group"), "blocks",
            F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")), "candidates")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = likely_rows(texts.select("key", "text"), members).join(members, "key").select("*", other).select(
        "group", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
        "rep", "size", "block", "text")
    verified = saved(compare(pairs, words, threshold), "verified")
    joined = components(verified.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy("rep").agg(F.sum("links").alias("links"))
    found = classes.join(joined.withColumnRenamed("node", "rep"), "rep", "left").join(links, "rep", "left").select(
        "set", "first", F.coalesce("root", "rep").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("links"))
    found = saved(found, "links")
    names = found.groupBy("root").agg(F.min("first").alias("first"))
    return labelled.select("key", "id", "set").join(found.drop("first").join(names, "root"), "set").select(
        "key", "id", "first", "links")


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", **options) -> DataFrame:
    """The documents with one of each class of near duplicates; columns as given."""
    docs = on_files(docs)
    dropped = near_duplicates(docs, text_col, id_col, **options).where("first.key != key").select("key")
    return select_rows(keyed(docs), saved(dropped, "dropped"), keep=False).select("row.*")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of its class of near duplicates and its number of links."""
    return near_duplicates(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), F.col("first.id").alias("class_id"), "links")
