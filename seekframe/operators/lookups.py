"""Lookups by key: one id, many ids, and a whole log of lookups.

Ids that a caller lists become a filter on the scan. A log of lookups is an
equi-join of the requested (index, type, id) positions with the collection:
the requests are exploded with their 0-based positions, so request order and
repeated ids survive the join, and misses simply find no partner. Both sides
are shuffled on the id (or the smaller one broadcast by AQE when its measured
size allows), so a log with as many ids as the collection has documents still
runs as one distributed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_by_id(docs: DataFrame, index_name: str, doc_type: str | None, doc_id: int) -> DataFrame:
    """The document with exactly this key; a miss is zero rows.

    The equality filters are pushed to the Parquet scan, where row-group
    statistics skip most of the file.
    """
    cond = (F.col("index_name") == F.lit(index_name)) & (F.col("doc_id") == F.lit(doc_id).cast("bigint"))
    if doc_type is not None:
        cond = cond & (F.col("doc_type") == F.lit(doc_type))
    return docs.filter(cond)


def multi_get(docs: DataFrame, index_name: str, doc_type: str | None, ids: list[int | None]) -> DataFrame:
    """Documents for each requested id, with its 0-based ``position`` in the request.

    Misses and null ids give no row and a repeated id gives a row at each
    position. The ids are pushed to the scan as a filter, so nothing is joined.
    """
    wanted = sorted({int(i) for i in ids if i is not None})
    target = docs.filter((F.col("index_name") == F.lit(index_name)) & F.col("doc_id").isin(wanted))
    if doc_type is not None:
        target = target.filter(F.col("doc_type") == F.lit(doc_type))
    asked = F.array(*[F.lit(i).cast("bigint") for i in ids]).cast("array<bigint>")
    places = F.transform(asked, lambda i, at: F.when(i == F.col("doc_id"), at))
    return target.select(F.explode(F.filter(places, lambda at: at.isNotNull())).alias("position"), *docs.columns)


def explode_lookup_log(log: DataFrame) -> DataFrame:
    """One row per (request, position) of a lookup log; null or empty lists give none."""
    return log.select(
        "request_id", "index_name", F.col("doc_type").alias("req_type"),
        F.posexplode("ids").alias("position", "doc_id"),
    ).withColumn("position", F.col("position").cast("int"))


def _resolve(log: DataFrame, docs: DataFrame, how: str) -> DataFrame:
    wanted = explode_lookup_log(log)
    found = docs.select("doc_id", "index_name", F.col("doc_type").alias("found_type"), "title", "status")
    cond = (
        (wanted["doc_id"] == found["doc_id"])
        & (wanted["index_name"] == found["index_name"])
        & (wanted["req_type"].isNull() | (wanted["req_type"] == found["found_type"]))
    )
    if how == "left_anti":
        return wanted.join(found, cond, "left_anti")
    return wanted.join(found, cond, "inner").select(
        wanted["request_id"], wanted["position"], wanted["doc_id"],
        found["found_type"].alias("doc_type"), found["title"], found["status"],
    )


def resolve_lookup_log(log: DataFrame, docs: DataFrame) -> DataFrame:
    """Every logged lookup resolved against the collection: one row per found position.

    A request with a null type matches any type. The join is on
    (doc_id, index_name); the type test is a residual condition.
    """
    return _resolve(log, docs, "inner")


def lookup_log_misses(log: DataFrame, docs: DataFrame) -> DataFrame:
    """Every logged lookup position that found no document (an anti-join)."""
    return _resolve(log, docs, "left_anti").select("request_id", "position", "doc_id")
