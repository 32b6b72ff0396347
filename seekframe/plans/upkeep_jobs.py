"""Jobs that keep what is derived from a collection in step with its write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.operators import corpus, versions
from seekframe.operators import writelog as W
from seekframe.plans.writelog_jobs import APPLY_WRITE_LOG_SQL, save_state
from seekframe.session import new_location
from seekframe.sources import tables


def compact_collection(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Save the snapshot as a base and each month of the log as changes beside it, fold them, and read the new base."""
    folder = folder or new_location(spark, "layered")
    docs, ops = tables.documents(spark, base_dir), tables.write_log(spark, base_dir)
    month = F.date_trunc("month", F.to_utc_timestamp("issued_at", F.current_timezone()))
    versions.create(docs, folder)
    # One row per month of the log: bounded by the time span, not the volume.
    for row in ops.select(month.alias("month")).distinct().orderBy("month").collect():
        versions.add_changes(ops.where(month == F.lit(row["month"])), folder)
    versions.compact(spark, folder)
    return versions.read(spark, folder)


def refresh_token_index(spark: SparkSession, base_dir: str, saved: str | None = None) -> DataFrame:
    """Save the snapshot's token table (or take a saved one), then save it anew as the write log leaves it."""
    docs, ops = tables.documents(spark, base_dir), tables.write_log(spark, base_dir)
    tokens = spark.read.parquet(saved) if saved else save_state(spark, corpus.token_table(docs), "tokens", partition_by=("field",))
    refreshed = corpus.refresh_tokens(tokens, W.merge_events(W.line_events(ops)))
    return save_state(spark, refreshed, "tokens", partition_by=("field",))


# The tokens of every title and body that the log leaves.
REFRESH_TOKEN_INDEX_SQL = f"""
WITH d AS ({APPLY_WRITE_LOG_SQL}),
f AS (SELECT index_name, doc_type, doc_id, 'title' AS field, title AS t FROM d
      UNION ALL SELECT index_name, doc_type, doc_id, 'body', body FROM d)
SELECT index_name, doc_type, doc_id, field, regexp_extract_all(lower(coalesce(t, '')), '[\\p{{L}}\\p{{N}}]+') AS tokens,
       CAST(len(regexp_extract_all(lower(coalesce(t, '')), '[\\p{{L}}\\p{{N}}]+')) AS INTEGER) AS n_tokens
FROM f
"""


def collection_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that the write log added, removed or changed, with the changed fields."""
    return W.log_differences(tables.documents(spark, base_dir), tables.write_log(spark, base_dir))


_FIELDS = ("author", "body", "created_at", "lang", "price", "status", "tags", "title", "views")
_DIFFERS = {f: f"d.{f} IS DISTINCT FROM s.{f}" for f in _FIELDS} | {
    "author": "d.author.name IS DISTINCT FROM s.author.name OR d.author.country IS DISTINCT FROM s.author.country"}

# Snapshot and final state side by side.
COLLECTION_CHANGES_SQL = f"""
WITH d AS ({APPLY_WRITE_LOG_SQL}),
c AS (SELECT coalesce(d.index_name, s.index_name) AS index_name, coalesce(d.doc_type, s.doc_type) AS doc_type,
        coalesce(d.doc_id, s.doc_id) AS doc_id,
        CASE WHEN s.doc_id IS NULL THEN 'added' WHEN d.doc_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
        list_filter([{", ".join(f"CASE WHEN {e} THEN '{f}' END" for f, e in _DIFFERS.items())}], lambda x: x IS NOT NULL) AS fields
      FROM d FULL JOIN doc_snapshot s
        ON d.index_name = s.index_name AND d.doc_type = s.doc_type AND d.doc_id = s.doc_id)
SELECT index_name, doc_type, doc_id, change, CASE WHEN change = 'changed' THEN fields ELSE [] END AS changed_fields
FROM c WHERE change <> 'changed' OR len(fields) > 0
"""
