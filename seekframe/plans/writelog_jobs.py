"""Jobs that maintain the collection from the bulk write log.

Every job that produces a new collection state writes it to a new folder
under the shared work folder (Parquet cannot be changed in place safely) and
returns the written rows read back, which also cuts the lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.operators import conditions as C
from seekframe.operators import writelog as W
from seekframe.operators.ranks import global_rank
from seekframe.session import is_written, new_location, path_exists
from seekframe.sources import tables
from seekframe.sources.collections import Collection
from seekframe.sources.tables import DOC_COLUMNS, DOC_KEY


def save_state(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None = None,
               partition_by=("index_name",)) -> DataFrame:
    """Write a collection state to a new folder and read it back."""
    out = out_dir or new_location(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(out)
    return spark.read.schema(df.schema).parquet(out).select(*df.columns)


def quarantine(spark: SparkSession, ops: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write each distinct failing line with its reason to a quarantine folder."""
    return save_state(spark, W.failing_lines(ops), "quarantine", out_dir, partition_by=("reason",))


def validate_write_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct log line that cannot be applied, with the first rule it breaks."""
    return quarantine(spark, tables.write_log(spark, base_dir))


_VALID_SOURCE_SQL = "(CASE WHEN json_valid(source) THEN json_type(source) END) = 'OBJECT'"

# Failing lines with the first broken rule.
VALIDATE_WRITE_LOG_SQL = f"""
WITH l AS (SELECT DISTINCT ON (batch_id, seq) * FROM doc_ops),
r AS (SELECT batch_id, seq, action, doc_id,
        CASE WHEN action IS NULL OR action NOT IN ('index', 'update', 'delete') THEN 'bad_action'
             WHEN doc_id IS NULL THEN 'no_id'
             WHEN action IN ('index', 'update') AND NOT coalesce({_VALID_SOURCE_SQL}, false) THEN 'bad_source'
        END AS reason FROM l)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def write_log_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every line of the write log did to the collection."""
    return W.line_outcomes(tables.documents(spark, base_dir), tables.write_log(spark, base_dir))


# Each line judged by the last index or delete of its document before it.
WRITE_LOG_OUTCOMES_SQL = f"""
WITH bad AS ({VALIDATE_WRITE_LOG_SQL}),
l AS (SELECT DISTINCT ON (batch_id, seq) * FROM doc_ops),
v AS (SELECT *, last_value(CASE action WHEN 'index' THEN true WHEN 'delete' THEN false END IGNORE NULLS) OVER (
        PARTITION BY index_name, doc_type, doc_id ORDER BY issued_at, batch_id, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS kept
      FROM l ANTI JOIN bad USING (batch_id, seq)),
j AS (SELECT batch_id, seq, action, coalesce(kept, EXISTS (SELECT 1 FROM doc_snapshot s WHERE s.index_name = v.index_name
        AND s.doc_type = v.doc_type AND s.doc_id = v.doc_id)) AS live FROM v)
SELECT batch_id, seq, CASE WHEN action = 'index' THEN CASE WHEN live THEN 'replaced' ELSE 'created' END
                           WHEN NOT live THEN 'missing' WHEN action = 'update' THEN 'updated' ELSE 'deleted' END AS outcome FROM j
UNION ALL SELECT batch_id, seq, reason FROM bad
"""


def dedupe_write_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log with each (batch_id, seq) line once, written to a new folder."""
    return save_state(spark, W.dedupe(tables.write_log(spark, base_dir)), "write_log_dedup", partition_by=None)


# One row per distinct line.
DEDUPE_WRITE_LOG_SQL = "SELECT DISTINCT ON (batch_id, seq) * FROM doc_ops"


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct lines that reached the log more than an hour after their batch was issued."""
    return W.late_lines(tables.write_log(spark, base_dir), 3600)


# Lines received more than an hour after issue.
LATE_ARRIVALS_SQL = """
SELECT DISTINCT ON (batch_id, seq) batch_id, seq, index_name, doc_id, issued_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(issued_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM doc_ops WHERE epoch_us(received_at) - epoch_us(issued_at) > 3600000000
"""


def hot_documents(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most valid writes (ties: doc_id, index, type)."""
    counts = W.write_counts(tables.write_log(spark, base_dir))
    order = [F.desc("n_writes"), F.asc("doc_id"), F.asc("index_name"), F.asc("doc_type")]
    top = counts.orderBy(*order).limit(k)
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "index_name", "doc_type", "doc_id", "n_writes", "n_updates",
    )


_ADDRESSED_LINES_SQL = """
SELECT DISTINCT ON (batch_id, seq) * FROM doc_ops
WHERE action IN ('index', 'update', 'delete') AND doc_id IS NOT NULL
"""
_VALID_LINES_SQL = f"""
SELECT * FROM ({_ADDRESSED_LINES_SQL})
WHERE action = 'delete' OR coalesce({_VALID_SOURCE_SQL}, false)
"""

# Top ten keys by valid distinct writes.
HOT_DOCUMENTS_SQL = f"""
WITH l AS ({_ADDRESSED_LINES_SQL}),
c AS (SELECT index_name, doc_type, doc_id, count(*) AS n_writes, count(*) FILTER (WHERE action = 'update') AS n_updates
      FROM l GROUP BY ALL),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_writes DESC, doc_id, index_name, doc_type) AS INTEGER) AS rank, *
      FROM c)
SELECT rank, index_name, doc_type, doc_id, n_writes, n_updates FROM r WHERE rank <= 10
"""


# ---------------------------------------------------------------------------
# Replay


def apply_write_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the whole log onto the start snapshot; invalid lines go to quarantine."""
    docs, ops = tables.documents(spark, base_dir), tables.write_log(spark, base_dir)
    quarantine(spark, ops)
    return save_state(spark, W.apply_log(docs, ops), "collection")


# The instant the past state is rebuilt for.
AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def collection_state_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collection as it stood at 2026-04-01 00:00 UTC."""
    docs, ops = tables.documents(spark, base_dir), tables.write_log(spark, base_dir)
    return W.state_as_of(docs, ops, AS_OF)


def bulk_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save all whole documents of the log's index lines; the last line per key wins."""
    docs, ops = tables.documents(spark, base_dir), tables.write_log(spark, base_dir)
    return save_state(spark, W.upsert_documents(docs, ops), "upserted")


def partial_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the log's update lines to the stored documents; no document is created."""
    docs, ops = tables.documents(spark, base_dir), tables.write_log(spark, base_dir)
    return save_state(spark, W.patch_documents(docs, ops), "patched")


def _fold_sql(line_filter: str) -> str:
    """A DuckDB replay: per field, the value of the last event touching it."""
    scalar = {
        "title": "json_extract_string(source, '$.title')",
        "body": "json_extract_string(source, '$.body')",
        "lang": "json_extract_string(source, '$.lang')",
        "status": "json_extract_string(source, '$.status')",
        "tags": "CAST(json_extract(source, '$.tags') AS VARCHAR[])",
        "views": "TRY_CAST(json_extract_string(source, '$.views') AS BIGINT)",
        "price": "TRY_CAST(json_extract_string(source, '$.price') AS DOUBLE)",
        "created_at": "TRY_CAST(json_extract_string(source, '$.created_at') AS TIMESTAMPTZ)",
    }
    op_cols = []
    for f, e in scalar.items():
        op_cols.append(f"CASE WHEN action = 'delete' THEN NULL ELSE {e} END AS {f}")
        op_cols.append(f"action <> 'update' OR list_contains(json_keys(source), '{f}') AS t_{f}")
    a_given = "list_contains(json_keys(source), 'author')"
    a_null = f"({a_given} AND json_type(source, '$.author') = 'NULL')"
    op_cols.append(f"CASE WHEN action = 'delete' THEN true ELSE NOT {a_given} OR {a_null} END AS author_null")
    op_cols.append(f"action <> 'update' OR {a_given} AS t_author_null")
    for p in ("name", "country"):
        op_cols.append(f"CASE WHEN action = 'delete' THEN NULL ELSE json_extract_string(source, '$.author.{p}') END AS author_{p}")
        op_cols.append(f"action <> 'update' OR {a_null} OR coalesce(json_exists(source, '$.author.{p}'), false) AS t_author_{p}")
    snap_cols = []
    for f in scalar:
        snap_cols.append(f"{f}, true AS t_{f}")
    snap_cols.append("author IS NULL AS author_null, true AS t_author_null")
    for p in ("name", "country"):
        snap_cols.append(f"author.{p} AS author_{p}, true AS t_author_{p}")
    fields = list(scalar) + ["author_null", "author_name", "author_country"]
    aggs = ",\n  ".join(f"arg_max_null({f}, o) FILTER (WHERE t_{f}) AS {f}" for f in fields)
    return f"""
WITH l AS ({_VALID_LINES_SQL}),
ops AS (SELECT * FROM l WHERE {line_filter}),
ev AS (
  SELECT index_name, doc_type, doc_id, {{'p': 1, 'i': issued_at, 'b': batch_id, 's': seq}} AS o, action,
  {", ".join(op_cols)}
  FROM ops
  UNION ALL BY NAME
  SELECT index_name, doc_type, doc_id,
         {{'p': 0, 'i': NULL::TIMESTAMPTZ, 'b': NULL::BIGINT, 's': NULL::INTEGER}} AS o, 'index' AS action,
  {", ".join(snap_cols)}
  FROM doc_snapshot
),
m AS (
  SELECT index_name, doc_type, doc_id,
  arg_max_null(action = 'index', o) FILTER (WHERE action IN ('index', 'delete')) AS live,
  {aggs}
  FROM ev GROUP BY ALL
)
SELECT doc_id, index_name, doc_type, title, body, lang, status, tags, views, price,
  CASE WHEN author_null THEN NULL ELSE {{'name': author_name, 'country': author_country}} END AS author,
  created_at
FROM m WHERE coalesce(live, false)
"""


# The collection after the whole log.
APPLY_WRITE_LOG_SQL = _fold_sql("TRUE")
# The collection at 2026-04-01 00:00 UTC.
COLLECTION_STATE_AS_OF_SQL = _fold_sql("issued_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'")
# The collection after its index lines only.
BULK_UPSERT_SQL = _fold_sql("action = 'index'")
# The collection after its update lines only.
PARTIAL_UPDATE_SQL = _fold_sql("action = 'update'")


def delete_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove the documents named by the log's delete lines."""
    docs, ops = tables.documents(spark, base_dir), tables.write_log(spark, base_dir)
    keys = ops.filter((F.col("action") == "delete") & F.col("doc_id").isNotNull())
    return save_state(spark, W.delete_keys(docs, keys).select(*DOC_COLUMNS), "deleted")


# Snapshot rows not named by a delete line.
DELETE_BY_ID_SQL = """
SELECT * FROM doc_snapshot d WHERE NOT EXISTS (
  SELECT 1 FROM doc_ops o WHERE o.action = 'delete' AND o.doc_id IS NOT NULL
   AND o.doc_id = d.doc_id AND o.index_name = d.index_name AND o.doc_type = d.doc_type)
"""


def delete_by_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove forum threads whose body has the token 'lill'; undecidable rows stay."""
    docs = tables.documents(spark, base_dir)
    coll = Collection(docs)
    query = C.BoolQuery(must=(C.term("index_name", "forum"), C.term("doc_type", "thread"), C.match("body", "lill")))
    pred = (F.col("index_name") == "forum") & (F.col("doc_type") == "thread") & C.filter_predicate(coll, query)
    return save_state(spark, docs.filter(~F.coalesce(pred, F.lit(False))), "deleted_by_query")


# Everything except forum threads with lill in the body.
DELETE_BY_QUERY_SQL = """
SELECT * FROM doc_snapshot
WHERE NOT (index_name = 'forum' AND doc_type = 'thread'
           AND list_contains(regexp_extract_all(lower(coalesce(body, '')), '[\\p{L}\\p{N}]+'), 'lill'))
"""


def save_doc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save one whole document under (wiki, page, 7000000000001), replacing the stored one."""
    docs = tables.documents(spark, base_dir)
    doc = {"index_name": "wiki", "doc_type": "page", "doc_id": 7000000000001,
           "title": "Front page", "body": "Welcome back", "status": "published", "views": 0}
    return save_state(spark, W.save_document(docs, doc), "saved")


# The snapshot with (wiki, page, 7000000000001) replaced by the new document.
SAVE_DOC_SQL = """
SELECT * FROM doc_snapshot WHERE NOT (index_name = 'wiki' AND doc_type = 'page' AND doc_id = 7000000000001)
UNION ALL
SELECT 7000000000001, 'wiki', 'page', 'Front page', 'Welcome back', NULL, 'published', NULL, 0, NULL, NULL, NULL
"""


def save_auto_id(spark: SparkSession, base_dir: str, collection_dir: str | None = None) -> DataFrame:
    """Append the log's id-less index lines under generated, rerun-stable ids.

    Ids are the largest stored id plus the line's rank in (batch_id, seq)
    order: distinct, absent from the snapshot and the same on every run
    over the same input. The new documents are appended to the collection
    folder (a copy of the snapshot when none is given); those that an earlier
    run appended are not appended again.
    """
    docs, ops = tables.documents(spark, base_dir), tables.write_log(spark, base_dir)
    lines = W.dedupe(
        ops.filter((F.col("action") == "index") & F.col("doc_id").isNull() & W.source_is_object(F.col("source")))
    )
    top = docs.agg(F.max("doc_id").alias("m")).first()["m"] or 0
    ranked = global_rank(lines.select("batch_id", "seq", "index_name", "doc_type", "source"),
                         [F.col("batch_id").asc(), F.col("seq").asc()])
    with_ids = ranked.withColumn("doc_id", F.lit(top).cast("bigint") + F.col("rank"))
    new_docs = W.documents_from_sources(with_ids)
    target = collection_dir or new_location(spark, "collection")
    if collection_dir is None:
        docs.write.mode("errorifexists").partitionBy("index_name").parquet(target)
    missing = new_docs
    if path_exists(spark, target):
        there = spark.read.schema(docs.schema).parquet(target).where(F.col("doc_id") > top).select("doc_id")
        missing = new_docs.join(there, "doc_id", "left_anti").select(*DOC_COLUMNS)
    missing.write.mode("append").partitionBy("index_name").parquet(target)
    return new_docs


def mapping_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source fields sent to an index that never declared them."""
    ops = tables.write_log(spark, base_dir)
    mappings = tables.read_table(spark, base_dir, "field_mappings")
    return W.unmapped_source_fields(ops, mappings)


# Undeclared top-level source keys per index.
MAPPING_DRIFT_REPORT_SQL = f"""
WITH l AS (SELECT DISTINCT ON (batch_id, seq) * FROM doc_ops
           WHERE action IN ('index', 'update') AND coalesce({_VALID_SOURCE_SQL}, false)),
k AS (SELECT batch_id, seq, index_name, issued_at, unnest(list_distinct(json_keys(source))) AS field_name FROM l)
SELECT index_name, field_name, count(*) AS n_lines, min(issued_at) AS first_issued FROM k
WHERE NOT EXISTS (SELECT 1 FROM field_mappings m WHERE m.index_name = k.index_name AND m.field_name = k.field_name)
GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Resumable replay


def resume_bulk_apply(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                      stop_after: int | None = None) -> DataFrame:
    """Apply the log month by month, recording progress after each round.

    Round k covers the lines issued in the k-th calendar month present in
    the log (a contiguous range of the (issued_at, batch_id) order). It reads
    that month alone and writes what the month changes to ``changes/round_k``, then
    a progress record to ``progress/round_k``; a restart with the same
    ``work_dir`` continues with the next round. After the last round, all
    changes are merged into the collection once. ``stop_after`` stops after that
    many rounds of this run (as an interruption would).
    """
    work = work_dir or new_location(spark, "bulk_apply")
    docs, ops = tables.documents(spark, base_dir), tables.write_log(spark, base_dir)
    issued = F.col("issued_at")
    # One row per month of the log: bounded by the time span, not the volume.
    months = [r["m"] for r in ops.where(issued.isNotNull()).select(F.date_trunc("month", issued).alias("m")).distinct().orderBy("m").collect()]
    done = 0
    if path_exists(spark, f"{work}/progress"):
        done = spark.read.schema("round int").json(f"{work}/progress/*").agg(F.max("round")).first()[0] or 0
    changes = [f"{work}/changes/round_{k:05d}" for k in range(1, len(months) + 1)]
    for ran, k in enumerate(range(done + 1, len(months) + 1)):
        if stop_after is not None and ran >= stop_after:
            return spark.createDataFrame([], tables.DOC_SCHEMA_DDL)
        lo, hi = months[k - 1], months[k] if k < len(months) else None
        lines = ops.where(issued >= F.lit(lo))
        if hi is not None:
            lines = lines.where(issued < F.lit(hi))
        W.merge_events(W.line_events(lines)).write.mode("overwrite").parquet(changes[k - 1])
        record = spark.createDataFrame([(k, str(lo), str(hi), changes[k - 1])], "round int, lo string, hi string, changes string")
        record.coalesce(1).write.mode("overwrite").json(f"{work}/progress/round_{k:05d}")
    final = f"{work}/final"
    if not is_written(spark, final):
        events = W.document_events(docs)
        if changes:
            events = events.unionByName(spark.read.parquet(*changes))
        W.materialize(W.merge_events(events)).write.mode("overwrite").partitionBy("index_name").parquet(final)
    return spark.read.schema(tables.DOC_SCHEMA_DDL).parquet(final).select(*DOC_COLUMNS)
