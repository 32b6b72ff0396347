"""Structured Streaming over the bulk write log.

All three streams read the log's Parquet files with the declared schema and
keep their progress in a checkpoint under the shared work folder, so a
stopped query restarts where it left off. Sinks are written per micro-batch
into folders named by the micro-batch id with overwrite, so a micro-batch
that is re-run after a failure replaces its own output instead of adding to
it.

* :func:`start_apply` keeps the collection current. Each micro-batch's lines
  are merged per key (see :mod:`seekframe.operators.writelog`) and appended
  as a *delta*; the collection is the merge of the base state and all
  deltas. Because that merge orders effects by (issued_at, batch_id, seq)
  and is idempotent, late lines and replayed copies land exactly as in an
  ordered replay. :func:`compact` folds the deltas into a new base.
* :func:`start_quarantine` appends failing lines, skipping lines already in
  the quarantine from earlier micro-batches.
* :func:`start_hourly_counts` counts lines per hour of issue, and counts an
  hour anew whenever late lines touch it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from seekframe.functions.documents import allow_repeated_keys
from seekframe.operators import writelog as W
from seekframe.session import is_folder, is_written, path_exists
from seekframe.sources.tables import WRITE_LOG_SCHEMA_DDL


def read_log_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The write log's Parquet files as a stream, in file order.

    ``path`` is a folder (or a glob of folders) of log files, or
    ``folder/name.parquet`` to take only that file of a folder. A folder may
    be named ``name.parquet`` too, as Spark's own writers name a table.
    """
    reader = spark.readStream.schema(StructType.fromDDL(WRITE_LOG_SCHEMA_DDL))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    folder, _, name = path.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and not is_folder(spark, path):
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)


def _written(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows that a stream has written; none before its first micro-batch."""
    return spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    allow_repeated_keys(df.sparkSession)
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")


# ---------------------------------------------------------------------------
# Keeping the collection current


def init_base(docs: DataFrame, work_dir: str) -> None:
    """Write the start state once (it is kept across restarts)."""
    base = f"{work_dir}/base"
    if not is_written(docs.sparkSession, base):
        W.merge_events(W.document_events(docs)).write.mode("overwrite").parquet(base)


def start_apply(spark: SparkSession, docs: DataFrame, log_path: str, work_dir: str,
                available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Start applying the write log stream to the collection kept in ``work_dir``."""
    init_base(docs, work_dir)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        W.failing_lines(batch).write.mode("overwrite").parquet(f"{work_dir}/quarantine/mb={batch_id}")
        delta = W.merge_events(W.line_events(batch))
        delta.write.mode("overwrite").parquet(f"{work_dir}/deltas/mb={batch_id}")

    stream = read_log_stream(spark, log_path, files_per_trigger)
    return _writer(stream, f"{work_dir}/checkpoint", available_now).foreachBatch(apply_batch).start()


def current_state(spark: SparkSession, work_dir: str) -> DataFrame:
    """The merged per-key state: base plus every delta."""
    state = spark.read.parquet(f"{work_dir}/base")
    if path_exists(spark, f"{work_dir}/deltas"):
        deltas = spark.read.parquet(f"{work_dir}/deltas").drop("mb")
        state = state.unionByName(deltas)
    return W.merge_events(state)


def current_collection(spark: SparkSession, work_dir: str) -> DataFrame:
    """The live documents as of the last completed micro-batch."""
    return W.materialize(current_state(spark, work_dir))


def compact(spark: SparkSession, work_dir: str, version: int) -> str:
    """Fold base and deltas into a new collection folder (for readers that want one table)."""
    out = f"{work_dir}/compacted/v={version}"
    current_collection(spark, work_dir).write.mode("overwrite").partitionBy("index_name").parquet(out)
    return out


# ---------------------------------------------------------------------------
# Quarantine


QUARANTINE_DDL = "batch_id bigint, seq int, action string, doc_id bigint, reason string, mb bigint"


def start_quarantine(spark: SparkSession, log_path: str, work_dir: str, available_now: bool = True,
                     files_per_trigger: int | None = None) -> StreamingQuery:
    """Divert failing lines to ``work_dir/quarantine``, each distinct line once."""
    qdir = f"{work_dir}/quarantine"

    def divert(batch: DataFrame, batch_id: int) -> None:
        failing = W.failing_lines(batch)
        if path_exists(spark, qdir):
            seen = spark.read.schema(QUARANTINE_DDL).parquet(qdir).filter(F.col("mb") != batch_id).select(*W.LINE_KEY)
            failing = failing.join(seen, W.LINE_KEY, "left_anti")
        failing.write.mode("overwrite").parquet(f"{qdir}/mb={batch_id}")

    stream = read_log_stream(spark, log_path, files_per_trigger)
    return _writer(stream, f"{work_dir}/checkpoint", available_now).foreachBatch(divert).start()


def quarantined(spark: SparkSession, work_dir: str) -> DataFrame:
    return _written(spark, f"{work_dir}/quarantine", QUARANTINE_DDL).select("batch_id", "seq", "action", "doc_id", "reason")


# ---------------------------------------------------------------------------
# Hourly counts


COUNTS_DDL = "window_start timestamp, index_name string, action string, n_lines bigint, mb bigint"
SEEN_DDL = "batch_id bigint, seq int, index_name string, action string, window_start timestamp, day date, mb bigint"


def start_hourly_counts(spark: SparkSession, log_path: str, work_dir: str, available_now: bool = True,
                        files_per_trigger: int | None = None) -> StreamingQuery:
    """Count distinct lines per hour of issue, index and action under ``work_dir/counts``.

    Each micro-batch saves the keys of its lines by day of issue, then counts
    anew the hours that it touched, from the keys of all micro-batches. A line
    therefore counts once, however late it or a copy of it arrives.
    """
    seen, out = f"{work_dir}/seen", f"{work_dir}/counts"

    def count(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", F.col("issued_at"))
        lines = batch.select(*W.LINE_KEY, "index_name", "action", hour.alias("window_start"), F.to_date(hour).alias("day"))
        lines.dropDuplicates(W.LINE_KEY).write.mode("overwrite").partitionBy("day").parquet(f"{seen}/mb={batch_id}")
        known = batch.sparkSession.read.schema(SEEN_DDL).parquet(seen)
        touched = known.where(F.col("mb") == batch_id).select("window_start").distinct()
        days = [r["day"] for r in known.where(F.col("mb") == batch_id).select("day").distinct().collect()]
        lines = known.where(F.col("day").isin(days) & (F.col("mb") <= batch_id)).join(touched, "window_start", "left_semi")
        counts = lines.dropDuplicates(W.LINE_KEY).groupBy("window_start", "index_name", "action")
        counts.agg(F.count(F.lit(1)).alias("n_lines")).write.mode("overwrite").parquet(f"{out}/mb={batch_id}")

    stream = read_log_stream(spark, log_path, files_per_trigger)
    return _writer(stream, f"{work_dir}/checkpoint", available_now).foreachBatch(count).start()


def latest_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Each group's latest count (from the last micro-batch that touched its hour)."""
    rows = _written(spark, f"{work_dir}/counts", COUNTS_DDL)
    return rows.groupBy("window_start", "index_name", "action").agg(F.max_by("n_lines", "mb").alias("n_lines"))
