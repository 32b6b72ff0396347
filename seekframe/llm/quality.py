"""A quality classifier from an interpolated modified Kneser-Ney n-gram model.

The model reads texts as characters, folded into a few dozen symbols, and is
trained on all trusted texts. Its n-gram counts are a sharded table that grows with
them: an n-gram's shard follows from the symbols before its last, so that a shard
holds all that longer and shorter contexts need. Documents ask in blocks. Each block
sends its distinct n-grams to the shards, which join them with the counts and
send back what they cost, and the block's documents add up the costs.

Every document then gets its bits per character. How far that lies from the
usual value of its language, in proportion to what chance allows a text of that
length, is held against a high quantile of the distances of trusted texts. Text that is
too surprising fails, and so does text that repeats itself. All texts are dealt into two
halves by what they say, so that copies stay together. The trusted texts of each half
teach a model that reads the other half only: no text is judged by a model that knows it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.llm.rows import keyed, map_batches, on_files, saved, select_rows, table

ORDER, SYMBOLS = 5, 40
#: Shorter n-grams than this and of this length are few; their table goes to every task.
SHORT = 3
#: Characters whose n-grams are asked for together, and those that a task reads at once.
BLOCK, SLICE = 8_000_000, 500_000
#: Share of trusted texts within the quantile of their language, and the room beyond it.
QUANTILE, MARGIN = 0.995, 1.25
#: Trusted texts from which a language has a limit of its own.
ENOUGH = 200
#: Characters of the shortest sentence that tells texts apart.
SENTENCE = 20


def symbol_table() -> np.ndarray:
    """The symbol of each code point below 65536; higher ones share the last entry's."""

    def symbol(c: str) -> int:
        if "a" <= c <= "z":
            return 1 + ord(c) - ord("a")
        if c.isspace():
            return 0
        if c.isdigit():
            return 33
        if c in ".,;:":
            return 34
        if c.isalpha():
            return 36 + ord(c) % 4 if c.isupper() else 27 + ord(c) % 6
        return 35

    return np.array([symbol(chr(i)) for i in range(1 << 16)], dtype=np.uint8)


def folded(texts: list[str | None], symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts, each after ``ORDER - 1`` spaces, and the texts' lengths."""
    points = [np.frombuffer((t or "").encode("utf-32-le", "surrogatepass"), dtype="<u4") for t in texts]
    start = np.zeros(ORDER - 1, dtype=np.uint8)
    read = [part for p in points for part in (start, symbols[np.minimum(p, 0xFFFF)])]
    return np.concatenate([*read, start[:0]]), np.array([p.size for p in points], dtype=np.int64)


def grams(read: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each character of the folded texts, as one number."""
    size = max(0, read.size - ORDER + 1)
    found = np.zeros(size, dtype=np.uint32)
    for i in range(ORDER):
        found = found * np.uint32(SYMBOLS) + read[i : i + size]
    return found[np.arange(lengths.sum()) + np.repeat((ORDER - 1) * np.arange(lengths.size), lengths)]


def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each block in turn, cut where they hold ``SLICE`` characters."""
    now, rows, size = None, [], 0
    for batch in batches:
        for row in batch.itertuples(index=False):
            if rows and (row.block != now or size >= SLICE):
                yield pd.DataFrame(rows)
                rows, size = [], 0
            now = row.block
            rows.append(row)
            size += len(row.text or "")
    if rows:
        yield pd.DataFrame(rows)


def asked(texts: DataFrame, shards: int) -> DataFrame:
    """(shard, block, grams, n) from (block, text): the block's distinct n-grams in order, and how often they occur.

    A block of more than ``BLOCK`` characters asks in parts.
    """

    def sent(block: int, found: np.ndarray, n: np.ndarray) -> pd.DataFrame:
        shard = found // SYMBOLS % SYMBOLS**SHORT % shards
        order = np.argsort(shard, kind="stable")
        there, first = np.unique(shard[order], return_index=True)
        return pd.DataFrame({
            "shard": there, "block": block,
            "grams": [x.tobytes() for x in np.split(found[order], first[1:])][: there.size],
            "n": [x.tobytes() for x in np.split(n[order], first[1:])][: there.size]})

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbols, now, size, found = symbol_table(), None, 0, (np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64))
        for run in runs(batches):
            block = run["block"].iloc[0]
            if size and (block != now or size >= BLOCK):
                yield sent(now, *found)
                size, found = 0, (found[0][:0], found[1][:0])
            read, lengths = folded(list(run["text"]), symbols)
            new = np.unique(grams(read, lengths), return_counts=True)
            found = summed(np.concatenate([found[0], new[0]]), np.concatenate([found[1], new[1]]))
            now, size = block, size + int(lengths.sum())
        if size:
            yield sent(now, *found)

    return map_batches(texts.select("block", "text"), ask, "shard int, block bigint, grams binary, n binary")


def summed(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams in order and the sums of their counts."""
    found, at = np.unique(grams, return_inverse=True)
    return found, np.bincount(at, n, found.size).astype(np.int64)


def levels(found: np.ndarray, n: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """N-grams and counts for each length from ``SHORT`` to ``ORDER``; the shorter count what comes before them."""
    result = [(found, n)]
    for order in range(ORDER - 1, SHORT - 1, -1):
        shorter = result[0][0] % np.uint32(SYMBOLS**order)
        result.insert(0, summed(shorter, np.ones(shorter.size)))
    return result


def unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(rows["grams"]), dtype=np.uint32), np.frombuffer(b"".join(rows["n"]), dtype=np.int64)


def count_grams(texts: DataFrame, shards: int) -> DataFrame:
    """(shard, grams, n): the n-grams of all rows (text) and their counts, one row for each shard."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def total(shard: int, found: np.ndarray, n: np.ndarray) -> pd.DataFrame:
            return pd.DataFrame({"shard": [shard], "grams": [found.tobytes()], "n": [n.tobytes()]})

        now, found = None, None
        for batch in batches:
            for shard, rows in batch.groupby("shard"):
                more = unpacked(rows)
                if shard == now:
                    more = (np.concatenate([a, b]) for a, b in zip(found, more, strict=True))
                elif found:
                    yield total(now, *found)
                now, found = shard, summed(*more)
        if found:
            yield total(now, *found)

    partial = asked(texts.select(F.lit(0).cast("bigint").alias("block"), "text"), shards)
    return map_batches(partial.drop("block").repartition("shard").sortWithinPartitions("shard"), add, "shard int, grams binary, n binary")


def discounts(seen: np.ndarray) -> np.ndarray:
    """What is taken off a count of 0, 1, 2, and 3 or more, if ``seen[k]`` n-grams have count k."""
    n1, n2, n3, n4 = np.maximum(1, seen[1:5])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 1, 2, 3])


def short_model(counts: DataFrame) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """The probabilities of all n-grams of length ``SHORT``, and the discounts of the longer ones."""

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(len(batch)):
                short, *longer = levels(*unpacked(batch.iloc[i : i + 1]))
                yield pd.DataFrame({"length": SHORT, "cell": short[0].astype(np.int64), "n": short[1]})
                for length, (_, n) in enumerate(longer, SHORT + 1):
                    yield pd.DataFrame({"length": length, "cell": range(5), "n": np.bincount(np.minimum(n, 5), minlength=6)[:5]})

    # SYMBOLS ** SHORT rows at most, and five for each longer length.
    found = map_batches(counts, reduce, "length int, cell bigint, n bigint").groupBy("length", "cell").agg(F.sum("n").alias("n")).toPandas()
    seen = {length: np.zeros(5) for length in range(SHORT + 1, ORDER + 1)}
    cells = np.zeros(SYMBOLS**SHORT)
    for length, rows in found.groupby("length"):
        (cells if length == SHORT else seen[length])[rows["cell"]] = rows["n"]
    tables = [cells.reshape((SYMBOLS,) * SHORT)]
    while tables[-1].ndim > 1:
        tables.append((tables[-1] > 0).sum(axis=0).astype(np.float64))
    p = np.full(SYMBOLS, 1 / SYMBOLS)
    for n in reversed(tables):
        taken = discounts(np.bincount(np.minimum(n, 5).astype(int).ravel(), minlength=6))[np.minimum(n, 3).astype(int)]
        total = n.sum(axis=-1, keepdims=True)
        p = np.where(total > 0, (n - taken + taken.sum(axis=-1, keepdims=True) * p) / np.maximum(total, 1), p)
    return p.reshape(-1), {length: discounts(n) for length, n in seen.items()}


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 where it is not among the sorted ``keys``."""
    if not keys.size:
        return np.zeros(wanted.size)
    at = np.minimum(np.searchsorted(keys, wanted), keys.size - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def priced(asks: DataFrame, counts: DataFrame) -> DataFrame:
    """(block, grams, bits) for all that is asked: -log2 of each n-gram's last symbol given those before it."""
    short, off = short_model(counts)

    def longer(known: tuple[np.ndarray, np.ndarray]) -> list[tuple]:
        """What a shard knows of n-grams beyond the short ones, by length."""
        tables = []
        for length, (found, n) in enumerate(levels(*known)[1:], SHORT + 1):
            taken = off[length][np.minimum(n, 3)]
            contexts, at = np.unique(found // SYMBOLS, return_inverse=True)
            tables.append((length, found, n - taken, contexts, np.bincount(at, n, contexts.size), np.bincount(at, taken, contexts.size)))
        return tables

    def bits(wanted: np.ndarray, tables: list[tuple]) -> bytes:
        p = short[wanted % SYMBOLS**SHORT]
        for length, found, left, contexts, total, spared in tables:
            gram = wanted % np.uint32(SYMBOLS**length) if length < ORDER else wanted
            all_ = looked_up(contexts, total, gram // SYMBOLS)
            share = looked_up(found, left, gram) + looked_up(contexts, spared, gram // SYMBOLS) * p
            p = np.where(all_ > 0, share / np.maximum(all_, 1), p)
        return (-np.log2(np.maximum(p, 1e-12))).astype(np.float16).tobytes()

    def price(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, tables = None, []
        for batch in batches:
            done = []
            for shard, block, packed, n in batch.itertuples(index=False):
                if shard != now:
                    now, tables = shard, []
                if n is not None:
                    tables = longer((np.frombuffer(packed, dtype=np.uint32), np.frombuffer(n, dtype=np.int64)))
                else:
                    done.append((block, packed, bits(np.frombuffer(packed, dtype=np.uint32), tables)))
            yield pd.DataFrame(done, columns=["block", "grams", "bits"])

    # A shard's counts come first. What is asked of it then passes by, so that a task holds one shard and no group.
    rows = counts.select("shard", F.lit(0).cast("bigint").alias("block"), "grams", "n").unionByName(
        asks.select("shard", "block", "grams", F.lit(None).cast("binary").alias("n")))
    return map_batches(rows.repartition("shard").sortWithinPartitions("shard", F.col("n").isNull()), price,
                       "block bigint, grams binary, bits binary")


def half(text: Column) -> Column:
    """0 or 1 for each text, by the least hash of its sentences: copies get the same, and most texts with a few edits too."""
    sentences = F.filter(F.split(text, r"[.!?\n]+"), lambda s: F.length(s) >= SENTENCE)
    least = F.array_min(F.transform(sentences, lambda s: F.xxhash64(F.trim(s))))
    return F.pmod(F.xxhash64(F.coalesce(least, F.xxhash64(text))), F.lit(2)).cast("int")


def scored(texts: DataFrame, lessons: DataFrame, one_in: int = 1) -> DataFrame:
    """(key, n_chars, bits) from (key, text) by a model of ``lessons`` (text); a text without characters has null bits.

    ``texts`` are about one in ``one_in`` rows of their files.
    """
    shards = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    length = texts.agg(F.avg(F.char_length("text")).alias("mean")).first()["mean"] or 0
    rows = max(1, int(one_in * BLOCK / max(1, length)))
    texts = texts.select(F.xxhash64("key.file", F.floor(F.col("key.row") / rows)).alias("block"), "key.file", "key.row", "text")

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbols = symbol_table()
        for run in runs(batches):
            read, lengths = folded(list(run["text"]), symbols)
            yield pd.DataFrame({
                "block": run["block"][:1], "file": run["file"][:1], "rows": [run["row"].to_numpy(dtype=np.int64).tobytes()],
                "lengths": [lengths.tobytes()], "read": [zlib.compress(read.tobytes(), 1)]})

    def add(parts: pd.DataFrame, prices: pd.DataFrame) -> pd.DataFrame:
        known = np.frombuffer(b"".join(prices["grams"]), dtype=np.uint32)
        order = np.argsort(known)
        known, cost = known[order], np.frombuffer(b"".join(prices["bits"]), dtype=np.float16)[order].astype(np.float64)
        done = []
        for part in parts.itertuples(index=False):
            lengths = np.frombuffer(part.lengths, dtype=np.int64)
            found = grams(np.frombuffer(zlib.decompress(part.read), dtype=np.uint8), lengths)
            sums = np.concatenate([[0.0], np.cumsum(cost[np.searchsorted(known, found)])])
            ends = np.cumsum(lengths)
            bits = np.where(lengths > 0, (sums[ends] - sums[ends - lengths]) / np.maximum(lengths, 1), np.nan)
            done.append(pd.DataFrame({"file": part.file, "row": np.frombuffer(part.rows, dtype=np.int64), "n_chars": lengths, "bits": bits}))
        return pd.concat(done)

    counts = saved(count_grams(lessons, shards), "counts")
    prices = priced(asked(texts, shards).drop("n"), counts)
    parts = map_batches(texts, fold, "block bigint, file bigint, rows binary, lengths binary, read binary")
    sums = parts.groupBy("block").cogroup(prices.groupBy("block")).applyInPandas(add, "file bigint, row bigint, n_chars bigint, bits double")
    return sums.select(F.struct("file", "row").alias("key"), "n_chars", F.when(F.col("n_chars") > 0, F.col("bits")).alias("bits"))


def classify(docs: DataFrame, trusted: DataFrame, text_col: str = "text", id_col: str = "doc_id",
             lang_col: str = "lang", quantile: float = QUANTILE) -> DataFrame:
    """One row per document: key, id, lang, n_chars, bits, distance, limit, good.

    ``trusted`` holds the ids of trusted documents in column ``id``. A language's limit comes
    from its own trusted texts; where they are fewer than ``ENOUGH``, it is at least that of all
    texts. Texts without characters, and all texts if none is trusted, are good.
    """
    texts = keyed(docs).select(
        "key", F.col(f"row.`{id_col}`").alias("id"), F.col(f"row.`{lang_col}`").alias("lang"), F.col(f"row.`{text_col}`").alias("text"))
    trusted = trusted.where("id is not null").select("id").distinct()
    parted = texts.withColumn("half", half(F.col("text")))
    lessons = select_rows(parted.select(F.col("id").alias("key"), "half", "text"), trusted.select(F.col("id").alias("key")), keep=True)
    first, second = (
        scored(parted.where(F.col("half") == h).select("key", "text"), lessons.where(F.col("half") != h).select("text"), one_in=2).withColumn("half", F.lit(h))
        for h in (0, 1))
    scores = saved(texts.drop("text").join(first.unionByName(second), "key"), "scores")

    known = scores.where("bits is not null").join(trusted, "id", "left_semi")
    usual = known.groupBy("lang", "half").agg(F.percentile_approx("bits", 0.5).alias("usual"))
    every = known.groupBy("half").agg(F.percentile_approx("bits", 0.5).alias("usual_of_all"))
    distance = F.abs(F.col("bits") - F.coalesce("usual", "usual_of_all")) * F.sqrt("n_chars")

    def measured(rows: DataFrame) -> DataFrame:
        of = usual.select(F.col("lang").alias("of"), F.col("half").alias("in"), "usual")
        here = F.col("lang").eqNullSafe(F.col("of")) & (F.col("half") == F.col("in"))
        return rows.join(F.broadcast(every), "half", "left").join(F.broadcast(of), here, "left").withColumn(
            "distance", distance).drop("of", "in", "usual", "usual_of_all")

    far = saved(measured(known), "trusted")
    limits = far.groupBy("lang").agg(
        F.percentile_approx("distance", quantile, 100_000).alias("own"), F.count(F.lit(1)).alias("texts")).withColumnRenamed("lang", "of")
    limit_of_all = far.agg(F.percentile_approx("distance", quantile, 100_000).alias("common"))
    return measured(scores).join(F.broadcast(limit_of_all)).join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").withColumn(
        "limit", MARGIN * F.when(F.col("texts") >= ENOUGH, F.col("own")).otherwise(F.greatest("own", "common"))).withColumn(
        "good", F.coalesce(F.col("distance") <= F.col("limit"), F.lit(True))).drop("of", "own", "texts", "common", "half")


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that people labelled as good text."""
    return table(spark, folder, "labels").where("quality = 1").select(F.col("doc_id").alias("id"))


def keep_good(docs: DataFrame, trusted: DataFrame, **options) -> DataFrame:
    """The documents that the classifier does not reject; columns as given."""
    docs = on_files(docs)
    rejected = classify(docs, trusted, **options).where("not good").select("key")
    return select_rows(keyed(docs), saved(rejected, "rejected"), keep=False).select("row.*")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its perplexity by character, and whether it passes as good text of its language."""
    found = classify(table(spark, folder, "documents"), trusted_ids(spark, folder))
    return found.select(
        F.col("id").alias("doc_id"), "lang", "n_chars", F.pow(F.lit(2.0), "bits").alias("perplexity"), "distance", "limit", "good")
