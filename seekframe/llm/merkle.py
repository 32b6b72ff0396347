"""A Merkle manifest of a table: one root digest, and for each row the siblings that prove it.

Rows are the leaves of one tree per partition of the table, and the partitions' roots are
the leaves of a last tree. Every level is a table of nodes. It is joined with itself on
computed sibling places, so that each node meets the others of its run, and the nodes in
the first slot of their run emit the parents. Going back down, each node puts its own
siblings before those of its parent. Node places are unique, so no join has a hot key,
however many rows a partition holds.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.llm.rows import running_sums, saved, table

#: Nodes whose parents become one node.
ARITY = 2
#: Levels of at most so many nodes are broadcast to their joins: some 5 MB with their siblings.
SMALL = 4096
#: The siblings before and after a node in its run, for each level upwards.
STEPS = "array<struct<left:string,right:string>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def encoded(value: Column) -> Column:
    """A value as its length in bytes, a colon and its text; null as a hyphen. No two lists of values look alike."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(columns: list[Column]) -> Column:
    return digest(F.concat(*[encoded(c) for c in columns]))


class Level(NamedTuple):
    """One level of all trees: (tree, at, n, slot, hash, left, right), and the most nodes it can have."""

    nodes: DataFrame
    most: int

    def hinted(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.most <= SMALL else df


def beside(nodes: DataFrame, most: int, arity: int) -> DataFrame:
    """Add each node's slot in its run, and the joined hashes of the siblings before (left) and after it (right)."""
    nodes = nodes.withColumn("slot", F.col("at") % arity)
    found, left, right = nodes, [], []
    for step in range(1, arity):
        if arity == 2:
            place = F.col("at").bitwiseXOR(F.lit(1))
        else:
            place = F.col("at") - F.col("slot") + (F.col("slot") + step) % arity
        others = Level(nodes, most).hinted(nodes.select(
            F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("hash").alias(f"_hash{step}")))
        found = found.withColumn("_place", place).join(
            others, (F.col("tree") == F.col("_tree")) & (F.col("_place") == F.col("_at")), "left").drop("_tree", "_at", "_place")
        after = F.col("slot") + step < arity
        right.append(F.when(after, F.col(f"_hash{step}")))
        left.append(F.when(~after, F.col(f"_hash{step}")))
    return found.withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)}).drop(
        *[f"_hash{step}" for step in range(1, arity)])


def levels(leaves: DataFrame, arity: int = ARITY) -> list[Level]:
    """All levels from the leaves (tree, at, n, hash, ...) up to the roots; ``at`` counts from 0 to ``n`` - 1 in each tree.

    Each level is a saved table, so a lost executor costs one level's share at most.
    """
    size = leaves.agg(F.count(F.lit(1)).alias("rows"), F.max("n").alias("n"), F.count(F.when(F.col("at") == 0, 1)).alias("trees")).first()
    most, longest, nodes, found = size["rows"], size["n"] or 0, leaves, []
    while longest:
        found.append(Level(saved(beside(nodes, most, arity), "level"), most))
        if longest == 1:
            break
        nodes = found[-1].nodes.where("n > 1 and slot = 0").select(
            "tree", F.floor(F.col("at") / arity).alias("at"), F.ceil(F.col("n") / arity).alias("n"),
            digest(F.concat("left", "hash", "right")).alias("hash"))
        longest, most = -(-longest // arity), most // arity + size["trees"]
    return found


def roots(found: list[Level]) -> DataFrame:
    """(level, tree, hash) of every tree's last node."""
    spark = found[0].nodes.sparkSession
    ends = [level.nodes.where("n = 1").select(F.lit(i).alias("level"), "tree", "hash") for i, level in enumerate(found)]
    result = spark.createDataFrame([], ends[0].schema)
    for end in ends:
        result = result.unionByName(end)
    return saved(result, "roots")


def with_steps(found: list[Level], ends: DataFrame, arity: int = ARITY) -> DataFrame:
    """The leaves with ``steps``, their siblings level by level, and ``subroot``, the root of their tree.

    ``ends`` (level, tree, subroot, steps) says how the path goes on from each tree's root.
    """
    above, result = None, None
    for i, level in reversed(list(enumerate(found))):
        here = ends.where(F.col("level") == i).select(F.col("tree").alias("_tree"), "subroot", "steps")
        result = level.nodes.where("n = 1").join(here, F.col("tree") == F.col("_tree")).drop("_tree")
        if above is not None:
            upper = found[i + 1].hinted(above.select(
                F.col("tree").alias("_tree"), F.col("at").alias("_at"), "subroot", F.col("steps").alias("_steps")))
            parent = F.floor(F.col("at") / arity)
            result = result.unionByName(
                level.nodes.where("n > 1").join(upper, (F.col("tree") == F.col("_tree")) & (parent == F.col("_at")))
                .withColumn("steps", F.concat(F.array(F.struct("left", "right")), "_steps")).drop("_tree", "_at", "_steps"))
        above = result
    return result


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(steps, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def manifest(docs: DataFrame, partition_col: str, id_col: str, value_cols: list[str], changed: dict[str, Column] | None = None,
             arity: int = ARITY) -> DataFrame:
    """One row per row of ``docs``: id, leaf, subroot, root, steps, folded_root.

    A leaf is the digest of the row's ``value_cols``. Within each value of ``partition_col``
    (null first, then in byte order) leaves follow each other by id, null ids first and equal
    ids by their digest; equal rows are leaves of their own. ``folded_root`` is computed from
    the row's siblings and its leaf as ``changed`` would make it: the given expressions take
    the place of columns, and the row is intact if it equals ``root``. Other columns do not
    count. An empty table gives no rows.
    """
    changed = changed or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{partition_col}`").cast("string")), F.lit(""))
    leaves = docs.select(
        tree.alias("tree"), F.col(f"`{id_col}`").alias("id"), row_digest([F.col(f"`{c}`") for c in value_cols]).alias("hash"),
        row_digest([changed.get(c, F.col(f"`{c}`")) for c in value_cols]).alias("shown"), F.lit(1).alias("one"))
    placed = saved(running_sums(leaves, ["tree"], ["id", "hash"], ["one"]), "leaves")
    sizes = placed.groupBy("tree").agg(F.count(F.lit(1)).alias("n"))
    found = levels(placed.join(sizes, "tree").select("tree", F.col("one_before").alias("at"), "n", "hash", "id", "shown"), arity)
    kind = docs.schema[id_col].dataType.simpleString()
    if not found:
        return docs.sparkSession.createDataFrame(
            [], f"id {kind}, leaf string, subroot string, root string, steps {STEPS}, folded_root string")

    subroots = roots(found)
    ordered = running_sums(subroots.withColumns({"one": F.lit(1), "all": F.lit("")}), ["all"], ["tree"], ["one"])
    last = levels(ordered.select(F.col("all").alias("tree"), F.col("one_before").alias("at"), F.lit(subroots.count()).alias("n"),
                                 "hash", F.col("tree").alias("of"), "level"), arity)
    root = last[-1].nodes.where("n = 1").first()["hash"]
    start = docs.sparkSession.createDataFrame([(len(last) - 1, "", "", [])], f"level int, tree string, subroot string, steps {STEPS}")
    ends = saved(with_steps(last, start, arity).select("level", F.col("of").alias("tree"), F.col("hash").alias("subroot"), "steps"), "ends")
    return with_steps(found, ends, arity).select(
        "id", F.col("hash").alias("leaf"), "subroot", F.lit(root).alias("root"), "steps", folded(F.col("shown"), F.col("steps")).alias("folded_root"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its place in the manifest, checked after some documents' lengths were tampered with."""
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    found = manifest(
        table(spark, folder, "documents"), "lang", "doc_id", ["doc_id", "source", "lang", "n_chars", "text"],
        {"n_chars": F.col("n_chars") + F.when(tampered, 1).otherwise(0)})
    siblings = F.aggregate("steps", F.lit(""), lambda all_, step: F.concat(all_, step["left"], step["right"]))
    return found.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
