"""Streaming jobs over the write log, run until the available input is consumed.

Each job starts its stream with an ``availableNow`` trigger, waits for it to
finish and returns the sink's content. Run again with the same work folder,
a job resumes from its checkpoint and processes only new log files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seekframe.session import new_location
from seekframe.sources import tables
from seekframe.streaming import write_log as S


def _log_path(base_dir: str) -> str:
    return tables.table_path(base_dir, "doc_ops")


def stream_apply_write_log(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply the write log as a stream onto the snapshot; return the current collection."""
    work = work_dir or new_location(spark, "stream_apply")
    q = S.start_apply(spark, tables.documents(spark, base_dir), _log_path(base_dir), work)
    q.awaitTermination()
    return S.current_collection(spark, work)


def stream_quarantine_bad_ops(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Validate the write log as a stream; return the quarantined lines."""
    work = work_dir or new_location(spark, "stream_quarantine")
    q = S.start_quarantine(spark, _log_path(base_dir), work)
    q.awaitTermination()
    return S.quarantined(spark, work)


def stream_write_counts_hourly(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Count distinct log lines per hour of issue, index and action as a stream."""
    work = work_dir or new_location(spark, "stream_counts")
    q = S.start_hourly_counts(spark, _log_path(base_dir), work)
    q.awaitTermination()
    return S.latest_counts(spark, work)


# Distinct lines per hour of issue, index and action.
STREAM_WRITE_COUNTS_HOURLY_SQL = """
WITH l AS (SELECT DISTINCT ON (batch_id, seq) * FROM doc_ops)
SELECT date_trunc('hour', issued_at) AS window_start, index_name, action, count(*) AS n_lines FROM l GROUP BY ALL
"""
