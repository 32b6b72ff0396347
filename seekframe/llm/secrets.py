"""Scanning texts for secrets.

Known forms (assignments, access keys, long hexadecimal strings) are found by
pattern. Random-looking strings are found by Shannon entropy: a window slides over
each candidate string of a character class, its character counts are updated
as one character enters and one leaves, and the windows that reach the class's
entropy make a span. Candidates of harmless characters are left out, and so are the
parts of a path or query string that hold a harmless word, but not the parts beside them.
Everything is a column expression over one pass of the table.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.llm.rows import table

ASSIGN = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, group whose length counts, and its least length.
FORMS = (("assign", ASSIGN, 1, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]{24,}", 0, 24))


class CharClass(NamedTuple):
    """A character class whose strings are weighed by entropy, in bits a character."""

    kind: str
    pattern: str
    alphabet: str
    least_bits: float


LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
CLASSES = (
    CharClass("entropy_hex", "[0-9a-fA-F]{20,}", "0123456789abcdefABCDEF", 3.0),
    CharClass("entropy_base64", "[A-Za-z0-9+/_=-]{20,}", LETTERS + "0123456789+/_=-", 3.9),
)
WINDOW = 20
#: Candidates that are no secrets: words, numbers and rules of one sign.
ALLOWED = (r"^[A-Za-z_=/+-]+$", r"^[0-9_=/+-]+$")
#: Words of placeholders; each clears the part of a candidate between the nearest / or = on both sides.
HARMLESS = r"(?i:example|sample|placeholder|dummy|changeme|x{6,})"
#: What words in a path leave nothing of: letters with a digit or two behind them, and the signs between.
PATH_WORDS = r"[A-Za-z]+[0-9]{0,2}(?![A-Za-z0-9])|[/_=+-]+"

SPAN = "struct<start:bigint,rank:int,kind:string,end:bigint,value:string>"


def pattern_spans(text: Column, pattern: str, group: int, least: int, kind: str, rank: int) -> Column:
    """Spans of the leftmost non-overlapping matches, in code points; matches that are too short are dropped.

    The text between matches and the matches themselves give the offsets.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.cast("bigint").alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        end.cast("bigint").alias("end"), piece["value"].alias("value"))
        found = F.when(F.length(piece["value"]) >= least, F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.cast("bigint").alias("at"), found.alias("found"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(pieces, start, step, lambda s: s["found"])).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def repeats(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)


def dense_range(value: Column, cls: CharClass, window: int = WINDOW) -> Column:
    """struct(first, last) of the windows in ``value`` that reach the class's entropy, by start; null if none does.

    With counts c of a window's w characters, its entropy is log2 w - sum(c log2 c) / w.
    Each step adds one character and removes one, and changes that sum by their terms alone.
    """
    least_repeats = window * (F.log2(F.lit(float(window))) - cls.least_bits)
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(cls.alphabet), c))
    moves = bound(codes, lambda c: F.transform(c, lambda code, i: F.struct(
        (i + 1).alias("end"), code.alias("enters"), F.get(c, i - window).alias("leaves"))))

    def changed(state: Column, code: Column, by: int) -> Column:
        """The counts, and the sum of c log2 c, with one character more or less."""
        return bound(F.get(state["counts"], code - 1), lambda count: F.struct(
            F.transform(state["counts"], lambda c, j: F.when(j == code - 1, c + by).otherwise(c)).alias("counts"),
            (state["sum"] - repeats(count) + repeats(count + by)).alias("sum")))

    def step(state: Column, move: Column) -> Column:
        entered = changed(state["window"], move["enters"], 1)
        moved = bound(entered, lambda w: F.when(move["end"] > window, changed(w, move["leaves"], -1)).otherwise(w))

        def noted(w: Column) -> Column:
            dense = (move["end"] >= window) & (w["sum"] <= least_repeats)
            return F.struct(
                w.alias("window"),
                F.when(dense & state["first"].isNull(), move["end"] - window).otherwise(state["first"]).alias("first"),
                F.when(dense, move["end"]).otherwise(state["last"]).alias("last"))

        return bound(moved, noted)

    start = F.struct(
        F.struct(F.array_repeat(F.lit(0), len(cls.alphabet)).alias("counts"), F.lit(0.0).alias("sum")).alias("window"),
        F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))
    return F.aggregate(moves, start, step, lambda s: F.when(
        s["last"].isNotNull(), F.struct(s["first"].alias("first"), s["last"].alias("last"))))


def beside_harmless(span: Column) -> Column:
    """The span as an array of what is left of it without the parts that hold a harmless word."""
    value = span["value"]

    def between(harmless: Column) -> Column:
        starts = F.concat(F.array(F.lit(0).cast("bigint")), F.transform(harmless, lambda s: s["end"] + 1))
        ends = F.concat(F.transform(harmless, lambda s: s["start"]), F.array(F.length(value).cast("bigint")))
        return F.filter(F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda s: F.struct(
            (span["start"] + s["a"]).alias("start"), span["rank"].alias("rank"), span["kind"].alias("kind"),
            (span["start"] + s["b"]).alias("end"),
            F.substr(value, (s["a"] + 1).cast("int"), F.greatest(s["b"] - s["a"], F.lit(0)).cast("int")).alias("value"))),
            lambda s: F.length(s["value"]) >= WINDOW)

    parts = pattern_spans(value, f"(?<![^/=])[^/=]*?{HARMLESS}[^/=]*", 0, 0, "", 0)
    return F.when(F.regexp_like(value, F.lit(HARMLESS)), bound(parts, between)).otherwise(F.array(span))


def entropy_spans(text: Column, cls: CharClass, rank: int, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Spans of the class's strings whose windows reach its entropy and that the allow-list lets through."""
    candidates = F.flatten(F.transform(pattern_spans(text, cls.pattern, 0, WINDOW, cls.kind, rank), beside_harmless))
    harmless = "|".join(f"(?:{pattern})" for pattern in allowed)
    if harmless:
        candidates = F.filter(candidates, lambda s: ~F.regexp_like(s["value"], F.lit(harmless)))

    candidates = F.filter(candidates, lambda s: F.regexp_replace(s["value"], PATH_WORDS, "") != "")

    def narrowed(span: Column) -> Column:
        return bound(dense_range(span["value"], cls), lambda dense: F.when(dense.isNotNull(), F.struct(
            (span["start"] + dense["first"]).alias("start"), span["rank"].alias("rank"), span["kind"].alias("kind"),
            (span["start"] + dense["last"]).alias("end"), span["value"].alias("value"))))

    return F.filter(F.transform(candidates, narrowed), lambda s: s.isNotNull())


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``known`` and ``random``: the spans found by form and by entropy.

    Spans are sorted by start and then by kind as listed; offsets are code
    points, ends exclusive. A random string inside a known span is not repeated.
    Null texts count as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.concat(*[pattern_spans(text, p, g, n, kind, i) for i, (kind, p, g, n) in enumerate(FORMS)])
    random = F.concat(*[entropy_spans(text, c, len(FORMS) + i) for i, c in enumerate(CLASSES)])
    found = docs.withColumn("known", F.array_sort(known)).withColumn("random", random)
    new = F.filter("random", lambda r: ~F.exists("known", lambda k: (k["start"] <= r["start"]) & (k["end"] >= r["end"])))
    return found.withColumn("random", F.array_sort(new))


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its secrets: counts of the known forms, a digest of their spans, and all spans."""
    found = scan(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *[count(F.col("known"), kind) for kind, *_ in FORMS], F.sha2(listed(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("known", "random"))).alias("spans"))
