"""Phrases whose words occur together more often than apart.

Phrases are counted length by length. Each core counts its share of the texts in a trie: under the ids of the first
words hang hash containers of phrase endings, and a container that grows too full bursts
into one for each next word. When the trie holds too much, its largest subtrees are written
out whole, as sorted runs. The runs of all tasks are dealt into ranges of phrases, so that
each range holds the phrases of some prefixes, and merged there; a frequent prefix spreads
over several ranges.

Most phrases are rare and need no place in a trie. A phrase can only be frequent if the
shorter phrases in it are, and if its hash is: hashes are counted first, as plain sorted
numbers. Filters of fixed size hold what may be frequent. They only ever let
too much through, so every count stays exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seekframe.llm.hashing import mixed
from seekframe.llm.rows import BITMAP_BITS, FILTER_BITS, map_batches, saved, table

LONGEST, LEAST, TOP = 4, 30, 2000
#: A phrase is dropped if a longer one that holds it occurs at least so often, in hundredths.
COVERED = 80
#: What a phrase scores if its parts never occur apart is half of this.
SCALE = 2_000_000
#: Endings in a hash container, phrases in a task's trie and in the runs it writes, words that a task knows, and bytes read together.
BURST, MOST_PHRASES, RUN, MOST_WORDS, CHUNK = 20_000, 400_000, 100_000, 200_000, 4_000_000

#: Capitals become small, tabs spaces, and all that ends a piece a line end.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
NOTHING, END = 0, 1


class Ids(dict):
    """The number of each word, from 2, in the order that words are met."""

    def __init__(self):
        super().__init__({b"": NOTHING, b"\n": END})

    def __missing__(self, word: bytes) -> int:
        self[word] = found = len(self)
        return found


class Node:
    """A hash container of phrase endings, or, once it has burst, one node for each next word."""

    __slots__ = ("counts", "children")

    def __init__(self):
        self.counts, self.children = Counter(), None

    def add(self, endings: np.ndarray, times: list[int] | None = None) -> None:
        """Count the rows of word ids, each once or as often as ``times`` says."""
        if self.children is None:
            self.count(packed(endings), times)
            if len(self.counts) > BURST and endings.shape[1] > 1:
                held, self.counts, self.children = self.counts, None, {}
                self.add(unpacked(list(held), endings.shape[1]), list(held.values()))
            return
        order = np.argsort(endings[:, 0], kind="stable")
        first, rest = endings[order, 0], np.ascontiguousarray(endings[order, 1:])
        starts = np.flatnonzero(np.diff(first, prepend=-1)).tolist()
        keys, times = packed(rest), [times[i] for i in order] if times else None
        for word, a, b in zip(first[starts].tolist(), starts, [*starts[1:], len(first)], strict=True):
            child = self.children.get(word) or self.children.setdefault(word, Node())
            if child.children is None and len(child.counts) + b - a <= BURST:
                child.count(keys[a:b], times[a:b] if times else None)
            else:
                child.add(rest[a:b], times[a:b] if times else None)

    def count(self, keys: list[bytes], times: list[int] | None) -> None:
        self.counts.update(keys if times is None else dict(zip(keys, times, strict=True)))

    def __len__(self) -> int:
        return len(self.counts) if self.children is None else sum(map(len, self.children.values()))

    def __bool__(self) -> bool:
        return True

    def containers(self, *prefix: int) -> Iterator[tuple[tuple[int, ...], Counter]]:
        """All containers below this node, each with the words before its endings."""
        if self.children is None:
            yield prefix, self.counts
        else:
            for word, child in self.children.items():
                yield from child.containers(*prefix, word)


def phrases(containers: list[tuple[tuple[int, ...], Counter]], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of the containers as rows of ``length`` word ids, and their counts."""
    rows, times = [np.zeros((0, length), dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for depth in {len(prefix) for prefix, _ in containers}:
        level = [(prefix, counts) for prefix, counts in containers if len(prefix) == depth]
        before = np.array([prefix for prefix, _ in level], dtype=np.int64).reshape(len(level), depth)
        endings = unpacked([key for _, counts in level for key in counts], length - depth)
        rows.append(np.column_stack([np.repeat(before, [len(counts) for _, counts in level], axis=0), endings]))
        times.append(np.fromiter((n for _, counts in level for n in counts.values()), dtype=np.int64))
    return np.concatenate(rows), np.concatenate(times)


def packed(endings: np.ndarray) -> list[bytes]:
    """Each row of word ids as one key."""
    width = 4 * endings.shape[1]
    return np.ascontiguousarray(endings, dtype=">u4").view(f"V{width}").ravel().tolist() if width else [b""] * len(endings)


def unpacked(keys: list[bytes], words: int) -> np.ndarray:
    return np.frombuffer(b"".join(keys), dtype=">u4").reshape(len(keys), words).astype(np.int64)


def phrase_hashes(words: list[np.ndarray], lang: str) -> np.ndarray:
    """A hash of each phrase from the hashes of its words, given by place."""
    found = np.full(words[0].shape, xxhash.xxh64_intdigest(lang), dtype=np.uint64)
    for word in words:
        found = mixed(found * np.uint64(31) + word)
    return found


def known(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter lets each hash through."""
    places = hashes % np.uint64(FILTER_BITS)
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """One bit set for each row (hash), in ``FILTER_BITS`` bits: 8 MB, however many there are."""
    place = F.pmod(F.col("hash"), F.lit(FILTER_BITS))  # the number of bits is a power of two, so the sign does not matter
    bitmaps = hashes.groupBy(F.floor(place / BITMAP_BITS).alias("bitmap")).agg(F.bitmap_construct_agg(place % BITMAP_BITS).alias("bits"))
    found = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in bitmaps.collect():
        start = row["bitmap"] * BITMAP_BITS // 8
        found[start : start + BITMAP_BITS // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return found


def windows(lang: str, words: list[bytes], ids: np.ndarray, length: int, shorter: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The place and hash of every phrase of ``length`` words in an encoded text.

    With the filter ``shorter``, only those whose phrases of one word less both pass it.
    """
    places = max(0, ids.size - length + 1)
    inside = np.ones(places, dtype=bool)
    for i in range(length):
        inside &= ids[i : i + places] != END
    at = np.flatnonzero(inside)
    hashes = np.array([0, 0, *map(xxhash.xxh64_intdigest, words)], dtype=np.uint64)
    if shorter is not None:
        for start in (0, 1):
            at = at[known(shorter, phrase_hashes([hashes[ids[at + start + i]] for i in range(length - 1)], lang))]
    return at, phrase_hashes([hashes[ids[at + i]] for i in range(length)], lang)


def dealt(hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each hash and 32 more of its bits, which tell hashes of one shard apart well enough for a filter."""
    return (hashes % np.uint64(shards)).astype(np.int32), (hashes // np.uint64(shards)).astype(np.uint32)


def undealt(shard: int, rest: np.ndarray, shards: int) -> np.ndarray:
    """The last 32 bits of the hashes that :func:`dealt` took apart."""
    return (rest.astype(np.uint64) * np.uint64(shards) + np.uint64(shard)) & np.uint64(0xFFFFFFFF)


def likely_phrases(texts: DataFrame, length: int, least: int, shorter: np.ndarray | None) -> np.ndarray:
    """The filter of the phrases in encoded texts whose hashes occur ``least`` times.

    Hashes are counted in shards, each held by one task at a time as sorted numbers. Hashes that
    agree in all that is sent of them count together, which only lets more through. ``shorter`` is
    the same filter for phrases of one word less.
    """
    shards = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    allowed = None if shorter is None else texts.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, words, ids in batch.itertuples(index=False):
                hashes = windows(lang, words.split(b" "), np.frombuffer(ids, dtype=np.uint32), length, allowed and allowed.value)[1]
                shard, rest = dealt(hashes, shards)
                found, n = np.unique(shard.astype(np.uint64) << np.uint64(32) | rest, return_counts=True)
                there, first = np.unique(found >> np.uint64(32), return_index=True)
                yield pd.DataFrame({
                    "shard": there.astype(np.int32), "hashes": [x.tobytes() for x in np.split(found.astype(np.uint32), first[1:])][: there.size],
                    "n": [x.tobytes() for x in np.split(n.astype(np.uint32), first[1:])][: there.size]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def total(parts: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
            found, at = np.unique(np.frombuffer(b"".join(p[0] for p in parts), dtype=np.uint32), return_inverse=True)
            return found, np.bincount(at, np.frombuffer(b"".join(p[1] for p in parts), dtype=np.uint32), found.size).astype(np.uint32)

        def frequent(shard: int, parts: list[tuple[bytes, bytes]]) -> pd.DataFrame:
            found, n = total(parts)
            return pd.DataFrame({"hash": undealt(shard, found[n >= least], shards).view(np.int64)})

        now, parts, size = None, [], 0
        for batch in batches:
            for shard, hashes, n in batch.itertuples(index=False):
                if shard != now and parts:
                    yield frequent(now, parts)
                    parts, size = [], 0
                now, size = shard, size + len(hashes)
                parts.append((hashes, n))
                if size > 2 * len(parts[0][0]) + CHUNK:  # what is held at most doubles before equal hashes are joined
                    parts = [tuple(x.tobytes() for x in total(parts))]
                    size = len(parts[0][0])
        if parts:
            yield frequent(now, parts)

    partial = map_batches(texts, count, "shard int, hashes binary, n binary")
    return hash_filter(map_batches(partial.repartition("shard").sortWithinPartitions("shard"), add, "hash bigint"))


def encoded(texts: DataFrame) -> DataFrame:
    """(lang, words, ids, n) from (lang, text): chunks of text as their distinct words and each word's number, from 2, in order.

    Texts are split once; every length of phrases is then counted from the numbers.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, text in chunks(batches):
            numbers, words = Ids(), text.translate(FOLD).replace(b"\n", b" \n ").split(b" ")
            ids = np.fromiter(map(numbers.__getitem__, words), dtype=np.uint32, count=len(words))
            yield pd.DataFrame({
                "lang": [lang], "words": [b" ".join(list(numbers)[END + 1 :])], "ids": [ids[ids != NOTHING].tobytes()], "n": [int((ids > END).sum())]})

    return map_batches(texts, encode, "lang string, words binary, ids binary, n bigint")


def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
    """The texts of each language, joined up to ``CHUNK`` bytes; a longer text comes whole."""
    held, sizes = {}, Counter()
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            some = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
            held.setdefault(lang, []).extend(some)
            sizes[lang] += sum(map(len, some))
        while sizes and (max(sizes.values()) >= CHUNK or sizes.total() >= 4 * CHUNK):
            lang = max(sizes, key=sizes.get)
            del sizes[lang]
            yield lang, b"\n".join(held.pop(lang))
    for lang, some in held.items():
        yield lang, b"\n".join(some)


def sorted_runs(texts: DataFrame, length: int, likely: np.ndarray) -> DataFrame:
    """(lang, phrase, n): the phrases of ``length`` words in encoded texts, counted in part by each task.

    Only phrases that pass the filter ``likely`` are counted. There is one task for each core at most: a
    frequent phrase is written once by every task that meets it, so smaller tasks would write it more often.
    """
    context = texts.sparkSession.sparkContext
    allowed = context.broadcast(likely)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, tries = Ids(), {}

        def spilled(keep: int) -> Iterator[pd.DataFrame]:
            """Take out the largest subtrees until ``keep`` phrases are left, as rows in the order of their phrases."""
            subtrees = [(len(child), lang, word) for lang, root in tries.items()
                        for word, child in ((root.children or {None: root}).items())]
            left, held, size, names = sum(n for n, _, _ in subtrees), {}, 0, list(numbers)
            for n, lang, word in sorted(subtrees, key=lambda s: -s[0]):
                if left <= keep:
                    break
                left -= n
                size += n
                taken = tries.pop(lang).containers() if word is None else tries[lang].children.pop(word).containers(word)
                held.setdefault(lang, []).extend(taken)
                if size >= RUN:
                    yield from runs(held, names)
                    held, size = {}, 0
            yield from runs(held, names)

        def runs(held: dict[str, list], names: list[bytes]) -> Iterator[pd.DataFrame]:
            for lang, containers in held.items():
                rows, times = phrases(containers, length)
                found = [b" ".join([names[i] for i in row]) for row in rows.tolist()]
                yield pd.DataFrame({"lang": lang, "phrase": found, "n": times}).sort_values("phrase")

        for batch in batches:
            for lang, words, ids in batch.itertuples(index=False):
                words, ids = words.split(b" "), np.frombuffer(ids, dtype=np.uint32)
                at, hashes = windows(lang, words, ids, length)
                at = at[known(allowed.value, hashes)]
                if not at.size:
                    continue
                found = np.column_stack([ids[at + i] for i in range(length)])
                used = np.zeros(len(words) + END + 1, dtype=bool)
                used[found] = True
                own = np.zeros(used.size, dtype=np.int64)
                own[used] = [numbers[words[i]] for i in (np.flatnonzero(used) - END - 1).tolist()]
                tries.setdefault(lang, Node()).add(own[found])
                if len(numbers) > MOST_WORDS:
                    yield from spilled(0)
                    numbers, tries = Ids(), {}
                elif sum(map(len, tries.values())) > MOST_PHRASES:
                    yield from spilled(MOST_PHRASES // 2)
        yield from spilled(0)

    return map_batches(texts.coalesce(context.defaultParallelism), count, "lang string, phrase binary, n bigint").withColumn("phrase", F.col("phrase").cast("string"))


def merged(runs: DataFrame) -> DataFrame:
    """(lang, phrase, n) of all tasks: ranges of phrases are merged, each where its prefixes are."""
    ranges = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return runs.repartitionByRange(ranges, "lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(texts: DataFrame, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """(lang, words, phrase, a) for all phrases that occur ``least`` times, single words too, and (lang, n), the words of each language."""
    texts = saved(encoded(texts), "words", "zstd")
    found, likely = [], None
    for length in range(1, longest + 1):
        likely = likely_phrases(texts.drop("n"), length, least, likely)
        runs = saved(sorted_runs(texts.drop("n"), length, likely), f"runs-{length}", "zstd")
        frequent = saved(merged(runs).where(F.col("n") >= least), f"phrases-{length}")
        found.append(frequent.select("lang", F.lit(length).alias("words"), "phrase", F.col("n").alias("a")))
    totals = texts.groupBy("lang").agg(F.sum("n").alias("n"))
    return reduce(DataFrame.unionByName, found), totals


def exact(count: str) -> Column:
    """A count as a decimal, whose products do not overflow."""
    return F.col(count).cast("decimal(20,0)")


def loosest_cuts(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of all phrases of several words, at the cut where the parts hold together least.

    A cut scores ``SCALE`` * a / (l + r), rounded down, for parts that occur l and r times; of equal cuts the first counts.
    """
    cuts = phrases.where("words > 1").select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "rest", F.expr("substring(phrase, length(first) + 2)"))
    left = phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumns({"whole": exact("a"), "parts": exact("l") + exact("r")})
    return scored.withColumn("score", F.expr(f"{SCALE} * whole div parts")).groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def uncovered(candidates: DataFrame, phrases: DataFrame, share: int = COVERED) -> DataFrame:
    """The candidates that do not mostly occur inside one longer phrase."""
    longer = phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = longer.withColumn("from", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1))).select(
        "lang", F.array_join(F.slice(F.split("phrase", " "), F.col("from"), F.col("size")), " ").alias("phrase"), F.col("a").alias("longer"))
    most = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return candidates.join(most, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * share)).drop("longer")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, least: int = LEAST,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its parts do, and ``n``
    the number of words in the language. Null languages count as ``und``, null texts as
    empty. Repeated rows count each time, other columns do not matter, ties go by count and
    then by the phrase's bytes. Tables without frequent phrases give no rows.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text_col}`").alias("text"))
    phrases, totals = frequent_phrases(texts, longest, least)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = uncovered(loosest_cuts(phrases), phrases).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(table(spark, folder, "documents"))
