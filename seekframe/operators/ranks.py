"""Distributed ranks in a total order.

``row_number()`` over a window with no partitioning moves every row into one
task. For results that may be as large as the collection (a sorted export,
a deep scroll) the rank is built instead from a range-partitioned sort:
each task's rows are consecutive in the order, so a row's rank is the number
of rows in earlier tasks (a prefix sum over one count per task) plus its
position inside its own task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.session import shared_dir


def global_rank(df: DataFrame, order, rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` following ``order`` (which must be total).

    The range-sorted rows are checkpointed to the shared folder, which fixes
    their partitioning and order, so the per-task counts and the positions
    read afterwards agree. The offsets table has one row per task and is
    broadcast.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    with_pos = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    # One count per task: bounded by the number of partitions.
    counts = sorted((r["_part"], r["count"]) for r in ranged.groupBy(F.spark_partition_id().alias("_part")).count().collect())
    offsets, running = [], 0
    for part, cnt in counts:
        offsets.append((part, running))
        running += cnt
    if not offsets:
        return df.withColumn(rank_col, F.lit(None).cast("bigint")).limit(0)
    off_df = spark.createDataFrame(offsets, "_part int, _offset bigint")
    return (
        with_pos.join(F.broadcast(off_df), "_part")
        .withColumn(rank_col, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )
