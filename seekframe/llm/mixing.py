"""Mixing sources to target weights.

Every document gets a hash-random key. Within a source the documents are
range-sorted by that key and their word counts are summed in that order, over
as many tasks as the source needs. A source's budget is then a number of whole
passes over its documents and one cut: documents before the cut are taken once
more, and the document at the cut gives just the words that are missing. Few
numbers per source describe the mix, so no text is shuffled to apply it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.llm.rows import SPACES, keyed, running_sums, saved, table

#: Weights of the sources in name order, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix, as a share of all words.
TOTAL = 1.5
#: A source is passed over so many times at most.
MOST_EPOCHS = 2


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACES}]+")), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL,
            most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Words to take from each source, from rows (source, source_size).

    Sources take ``weights`` in name order, null last. A target stops at
    ``most_epochs`` times its source; what that leaves over is shared among the
    others by weight. That gives each source ``min(limit, level * weight)`` for one
    level, which is found from running sums in order of limit / weight.
    """
    named = sizes.withColumns({"_no_source": F.col("source").isNull(), "_all": F.lit(1), "_one": F.lit(1)})
    ranked = running_sums(named, ["_all"], ["_no_source", "source"], ["_one"])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_one_before") % len(weights) + 1).cast("int"))
    limits = ranked.withColumns({"weight": weight, "limit": F.col("source_size") * float(most_epochs)}).withColumn(
        "ratio", F.col("limit") / F.col("weight"))
    summed = running_sums(limits, ["_all"], ["ratio", "_no_source", "source"], ["limit", "weight"])
    whole = sizes.agg(F.sum("source_size").alias("words")).first()["words"] or 0
    weighed = limits.agg(F.sum("weight").alias("weight")).first()["weight"] or 1.0
    level = (F.lit(total * whole) - F.col("limit_before")) / (F.lit(weighed) - F.col("weight_before"))
    # The level computed at the first source that it leaves under its limit is the largest such level.
    found = summed.select(F.max(F.when(F.col("ratio") >= level * (1 - 1e-12), level)).alias("level")).first()["level"]
    return limits.select(
        "source", "source_size", F.least("limit", F.col("weight") * F.lit(float(found or 0.0))).alias("target"))


def plan(docs: DataFrame, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id", seed: int = 7,
         weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL, most_epochs: float = MOST_EPOCHS,
         ) -> tuple[DataFrame, DataFrame]:
    """The documents' (key, row, place, source, size) and the cut of each source.

    A cut says how often each document of the source is taken (``epochs``), up
    to which place in random order it is taken once more, and how many words
    the document at that place gives. Null texts have no words. The order depends
    on the ids alone, so that another run takes the same documents.
    """
    rows = keyed(docs).select(
        "key", "row", F.struct(F.xxhash64(F.lit(seed), F.col(f"row.`{id_col}`")).alias("draw"), "key").alias("place"),
        F.col(f"row.`{source_col}`").alias("source"), n_words(F.col(f"row.`{text_col}`")).alias("size"))
    small = saved(rows.select("place", "source", "size"), "sizes")
    aims = saved(targets(small.groupBy("source").agg(F.sum("size").alias("source_size")),
                         weights, total, most_epochs), "targets")
    words = F.round("target").cast("bigint")
    aims = aims.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0))
    aims = aims.withColumn("rest", words - F.col("epochs") * F.col("source_size"))
    placed = running_sums(small, ["source"], ["place"], ["size"])
    same = F.col("placed.source").eqNullSafe(F.col("aims.source"))
    at_cut = placed.alias("placed").join(aims.alias("aims"), same).where(
        "size_before < rest and size_before + size >= rest")
    cuts = at_cut.select(F.col("placed.source").alias("at"), "place", (F.col("rest") - F.col("size_before")).alias("part"))
    return rows, saved(aims.join(cuts, F.col("source").eqNullSafe(F.col("at")), "left").select(
        F.struct("source").alias("of"), "source_size", "target", "epochs", F.col("place").alias("cut"), "part"), "cuts")


def taken(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add source_size, target, epochs and ``part``: the words taken beyond whole epochs."""
    part = F.when(F.col("place") < F.col("cut"), F.col("size")).when(
        F.col("place") == F.col("cut"), F.col("part")).otherwise(0)
    return rows.join(cuts, F.struct("source").eqNullSafe(F.col("of"))).withColumn("part", part)


def mix(docs: DataFrame, text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mixed documents, with the columns of ``docs``.

    A document is repeated once per epoch; the one at its source's cut also
    gives its first words. Documents without words are not taken.
    """
    rows, cuts = plan(docs, text_col, source_col, **options)
    mixed = taken(rows, cuts)
    repeats = F.concat(
        F.array_repeat(F.col("size"), F.col("epochs").cast("int")),
        F.when(F.col("part") > 0, F.array(F.col("part"))).otherwise(F.array().cast("array<bigint>")))
    drawn = mixed.where("size > 0").select("row", "size", F.explode(repeats).alias("words"))
    text = F.col(f"row.`{text_col}`")
    pieces = F.regexp_extract_all(text, F.lit(f"[{SPACES}]*[^{SPACES}]+"), F.lit(0))
    first_words = F.array_join(F.slice(pieces, 1, F.col("words").cast("int")), "")
    cut = F.when(F.col("words") < F.col("size"), first_words).otherwise(text)
    return drawn.select(*[cut.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words, its source's words and target, and the words the mix takes of it."""
    rows, cuts = plan(table(spark, folder, "documents"))
    return taken(rows, cuts).select(
        "row.doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"))
