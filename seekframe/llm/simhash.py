"""Near duplicates by SimHash fingerprints, compared exactly in tiles.

A text's fingerprint has a bit set where most hashes of its word shingles have it. Two
fingerprints can only be close if they have about as many bits set, in all and in each
byte. The distinct fingerprints are therefore range-sorted by their population counts and
cut into tiles of equal size. Tiles meet by an equijoin on the number of bits set, and a
pair is skipped if its counts by byte lie too far apart; so are blocks within a pair. What
is left is compared with numpy, by exclusive-or and bit counts.

Each tile first joins what is linked inside it. Pairs of tiles then link these components
only, so that a large group of near copies gives one link per pair and not one per member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.llm.graph import components
from seekframe.llm.rows import keyed, map_batches, saved, table

WORDS, SEED, RADIUS = 4, 42, 4
#: Fingerprints in a tile, and in the blocks that are compared within a pair of tiles.
TILE, BLOCK = 8192, 32
BITS, BYTES = 64, 8


def simhash(text: str | None, words: int = WORDS) -> int:
    """The majority of the shingles' hashes, bit by bit; 0 for a text without words."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes know ASCII letters and spaces only
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(words, len(found))
    spans = zip(starts[: len(found) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for i in range(0, hashes.size, 1 << 16):
        part = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
        votes += part.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > hashes.size, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", words: int = WORDS) -> DataFrame:
    """(key, id, fingerprint) of every document; the 64 bits are held as a signed number."""
    texts = keyed(docs).select("key", F.col(f"row.`{id_col}`").alias("id"), F.col(f"row.`{text_col}`").alias("text"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([simhash(text, words) for text in batch.pop("text")], dtype=np.uint64)
            yield batch.assign(fingerprint=found.view(np.int64))

    kinds = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in ("key", "id"))
    return map_batches(texts, read, f"{kinds}, fingerprint bigint")


def counts(values: np.ndarray) -> np.ndarray:
    """The bits set in each value and in each of its bytes, one row a value."""
    by_byte = np.bitwise_count(values.view(np.uint8).reshape(-1, BYTES))
    return np.column_stack([by_byte.sum(axis=1, dtype=np.int16), by_byte.astype(np.int16)])


def boxes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest counts in each block of the values."""
    found, starts = counts(values), np.arange(0, values.size, BLOCK)
    return np.minimum.reduceat(found, starts), np.maximum.reduceat(found, starts)


def distances(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many bits the values of two blocks differ in at least, for all pairs of blocks."""
    gaps = np.maximum(0, np.maximum(one[0][:, None] - two[1][None], two[0][None] - one[1][:, None]))
    return np.maximum(gaps[..., 0], gaps[..., 1:].sum(axis=-1))


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after linking the components of ``a[i]`` and ``b[i]`` for every i."""
    while a.size:
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        root[np.maximum(a, b)] = np.minimum(a, b)
        while (root[root] != root).any():
            root = root[root]
    return root


def linked(one: np.ndarray, two: np.ndarray, root: np.ndarray, offset: int, radius: int) -> np.ndarray:
    """``root`` after linking all of ``one`` with all close ones of ``two``, whose places start at ``offset``."""
    near = distances(boxes(one), boxes(two)) <= radius
    for i, blocks in enumerate(near):
        columns = (np.flatnonzero(blocks)[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        columns = columns[columns < two.size]
        if columns.size:
            rows = one[i * BLOCK : (i + 1) * BLOCK]
            apart = np.bitwise_count(rows[:, None] ^ two[columns][None])
            if apart.min() <= radius:
                a, b = np.nonzero(apart <= radius)
                root = joined(root, i * BLOCK + a, offset + columns[b])
    return root


def tiles(distinct: DataFrame, radius: int) -> DataFrame:
    """(tile, low, high, least, most, values, roots) from distinct (fingerprint): each tile's values and components.

    ``low`` and ``high`` bound the bits set in a value, ``least`` and ``most`` those in each
    byte. A value's root is the first value of its component in the tile. A tile is named by its first value.
    """
    by_byte = [F.bit_count(F.shiftrightunsigned("fingerprint", 8 * i).bitwiseAND(F.lit(255))).cast("bigint") for i in range(BYTES)]
    order = F.shiftleft(F.bit_count("fingerprint").cast("bigint"), 32)
    for i, count in enumerate(by_byte):
        order = order + F.shiftleft(count, 28 - 4 * i)
    ranges = max(1, -(-distinct.count() // TILE))
    ranged = distinct.withColumn("order", order).repartitionByRange(ranges, "order", "fingerprint").sortWithinPartitions("order", "fingerprint")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def tile(values: np.ndarray) -> pd.DataFrame:
            bits = counts(values)
            root = linked(values, values, np.arange(values.size), 0, radius)
            least, most = bits.min(axis=0).tolist(), bits.max(axis=0).tolist()
            return pd.DataFrame({
                "tile": values[:1].view(np.int64), "low": least[0], "high": most[0], "least": [least[1:]], "most": [most[1:]],
                "values": [values.tobytes()], "roots": [values[root].tobytes()]})

        rest = np.zeros(0, dtype=np.uint64)
        for batch in batches:
            rest = np.concatenate([rest, batch["fingerprint"].to_numpy().view(np.uint64)])
            while rest.size >= TILE:
                yield tile(rest[:TILE].copy())
                rest = rest[TILE:]
        if rest.size:
            yield tile(rest)

    return map_batches(ranged.select("fingerprint"), cut, "tile bigint, low int, high int, least array<int>, most array<int>, "
                                                          "values binary, roots binary")


def tile_pairs(found: DataFrame, radius: int) -> DataFrame:
    """(one, two): the pairs of tiles that may hold close values, each once."""
    one = found.select(F.col("tile").alias("one"), F.col("low").alias("low1"), F.col("high").alias("high1"),
                       F.col("least").alias("least1"), F.col("most").alias("most1"),
                       F.explode(F.sequence("low", F.col("high") + radius)).alias("bits"))
    two = found.select(F.col("tile").alias("two"), F.col("low").alias("low2"), F.col("high").alias("high2"),
                       F.col("least").alias("least2"), F.col("most").alias("most2"),
                       F.explode(F.sequence("low", F.col("high") + radius)).alias("bits"))
    gap = F.aggregate(
        F.sequence(F.lit(0), F.lit(BYTES - 1)), F.lit(0), lambda total, i: total + F.greatest(
            F.lit(0), F.get("least1", i) - F.get("most2", i), F.get("least2", i) - F.get("most1", i)))
    # Both ranges reach beyond their tile by the radius; the first number that they share names the pair.
    return one.join(two, "bits").where(
        (F.col("one") < F.col("two")) & (F.col("bits") == F.greatest("low1", "low2")) & (gap <= radius)).select("one", "two")


def links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(a, b): links that connect all distinct values (fingerprint) at most ``radius`` bits apart, directly or through others."""
    found = saved(tiles(distinct, radius), "tiles")
    n = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = saved(tile_pairs(found.drop("values", "roots"), radius), "tile-pairs").repartition(n)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                one, two = (np.frombuffer(x, dtype=np.uint64) for x in (row.values1, row.values2))
                names, start = np.unique(np.frombuffer(row.roots1 + row.roots2, dtype=np.uint64), return_inverse=True)
                # Components are numbered by their first place, so that the places can serve as their own roots.
                first = np.full(names.size, start.size)
                np.minimum.at(first, start, np.arange(start.size))
                root = linked(one, two, first[start], one.size, row.radius)
                new = np.flatnonzero(root[first] != first)
                yield pd.DataFrame({"a": names[new].view(np.int64), "b": names[start[root[first[new]]]].view(np.int64)})

    def side(i: int, name: str) -> DataFrame:
        return found.select(F.col("tile").alias(name), F.col("values").alias(f"values{i}"), F.col("roots").alias(f"roots{i}"))

    across = map_batches(pairs.join(side(1, "one"), "one").join(side(2, "two"), "two").withColumn("radius", F.lit(radius)),
                         compare, "a bigint, b bigint")

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for values, roots in zip(batch["values"], batch["roots"], strict=True):
                a, b = np.frombuffer(values, dtype=np.int64), np.frombuffer(roots, dtype=np.int64)
                yield pd.DataFrame({"a": a[a != b], "b": b[a != b]})

    return across.unionByName(map_batches(found.select("values", "roots"), unpack, "a bigint, b bigint"))


def near_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", words: int = WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document: key, id, fingerprint, first (the least id of its component).

    Documents are linked if their fingerprints differ in at most ``radius`` bits; a component
    joins all that links connect. A text of fewer words than a shingle is one shingle; texts
    without words (null too) have fingerprint 0, which is linked like any other. Repeated rows
    stay apart and are linked. Null ids are never the least unless a component has no other.
    An empty table gives no rows.
    """
    found = saved(fingerprints(docs, text_col, id_col, words), "fingerprints")
    distinct = saved(found.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct")
    roots = components(links(distinct.select("fingerprint"), radius))
    named = saved(distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "components")
    least = named.groupBy("root").agg(F.min("first").alias("first"))
    return found.join(named.drop("first").join(least, "root").drop("root"), "fingerprint").select("key", "id", "fingerprint", "first")


def fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the least id that links lead to."""
    return near_copies(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))
