"""Helpers shared by the operators: row keys, saved tables, selective joins, running sums."""

from __future__ import annotations

import ctypes
import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seekframe.session import new_location

#: Characters that separate words, as a character class body.
SPACES = r"\x20\x09-\x0D"
#: Bits in the filter that :func:`select_rows` broadcasts: 8 MB however many rows there are.
FILTER_BITS = 1 << 26
BITMAP_BITS = 1 << 15
#: Bytes of rows that a Python worker reads at once; a longer row comes alone.
BATCH_BYTES = 4 << 20

_made: list[str] = []


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared work folder; :func:`made_since` lists those of this process."""
    _made.append(new_location(spark, f"llm/{name}"))
    return _made[-1]


def made_since(start: int = 0) -> list[str]:
    return _made[start:]


def remove(spark: SparkSession, folders: list[str]) -> None:
    """Delete work folders that this process made, once nothing reads them any more."""
    for folder in folders:
        if folder in _made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def saved(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    This cuts the lineage: later steps survive lost executors without
    repeating the work, and non-deterministic partitioning is fixed.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def on_files(docs: DataFrame) -> DataFrame:
    """``docs`` if its rows come from files, else a saved copy, so that :func:`keyed` gives the same keys each time."""
    try:
        docs.metadataColumn("_metadata")
        return docs
    except AnalysisException:
        return saved(docs, "rows")


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` as two columns: ``key``, the place of the row in its file, and ``row``, its columns.

    The key tells apart rows whose ids are null or repeated, and it is the
    same in every pass. Save a table first if its rows were multiplied after they were read.
    """
    docs = on_files(docs)
    place = docs.metadataColumn("_metadata")
    return docs.select(
        F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("row")).alias("key"),
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
    )


def marked_rows(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with column ``_hit``: true where ``key`` is in ``keys``, and for a few others.

    The filter is broadcast and has a fixed size. When the keys outgrow it, more of the others are marked.
    """
    place = F.pmod(F.xxhash64("key"), F.lit(FILTER_BITS))
    bitmaps = (
        keys.select(place.alias("_place"))
        .groupBy(F.floor(F.col("_place") / BITMAP_BITS).alias("_bitmap"))
        .agg(F.bitmap_construct_agg(F.col("_place") % BITMAP_BITS).alias("_bits"))
    )
    bit = place % BITMAP_BITS
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        rows.withColumn("_bitmap", F.floor(place / BITMAP_BITS))
        .join(F.broadcast(bitmaps), "_bitmap", "left")
        .withColumns({"_byte": byte, "_shift": (bit % 8).cast("int")})
        .select(*rows.columns, F.coalesce(F.expr("_byte >> _shift") % 2 == 1, F.lit(False)).alias("_hit"))
    )


def likely_rows(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """All rows whose ``key`` is in ``keys`` and a few others, without a shuffle; for use before an exact join."""
    return marked_rows(rows, keys).where("_hit").drop("_hit")


def select_rows(rows: DataFrame, keys: DataFrame, keep: bool) -> DataFrame:
    """The rows whose ``key`` is in ``keys`` (or, with ``keep=False``, the others).

    Only rows that hit the filter of :func:`marked_rows` are shuffled for the exact join.
    """
    if keep:
        return likely_rows(rows, keys).join(keys.select("key"), "key", "left_semi")
    marked = marked_rows(rows, keys)
    return marked.where("not _hit").drop("_hit").unionByName(
        marked.where("_hit").drop("_hit").join(keys.select("key"), "key", "left_anti"))


def running_sums(df: DataFrame, group: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Add ``<value>_before``: the sum of each value over earlier rows of the row's group.

    ``order`` must be total within a group. Rows are range-sorted by group and
    order, so a large group spans many tasks: sums are taken inside each range,
    and a range's start is the sum of the group's totals in earlier ranges.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = saved(
        df.repartitionByRange(n, *group, *order).withColumn("_range", F.spark_partition_id()), "ranges"
    )
    totals = ranged.groupBy("_range", *group).agg(*[F.sum(v).alias(f"_{v}") for v in values])
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col("_range").alias("_at"),
        F.struct(*group).alias("_group"),
        *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values],
    )
    inside = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns({f"{v}_before": F.coalesce(F.sum(v).over(inside), F.lit(0)) for v in values})
    joined = local.join(
        starts, (F.col("_range") == F.col("_at")) & F.struct(*group).eqNullSafe(F.col("_group"))
    )
    return joined.withColumns({f"{v}_before": F.col(f"{v}_before") + F.col(f"_{v}") for v in values}).select(
        *df.columns, *[f"{v}_before" for v in values]
    )


def release_memory() -> None:
    """Give memory that this process has freed back to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def map_batches(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``df.mapInPandas`` with this package sent to the executors, which may not have it installed.

    Texts differ in length by orders of magnitude, so the session's batches are bounded by bytes and not by rows alone.
    Workers wait for further tasks beside those of other steps, so each gives back what it has freed when a task ends.
    """

    def and_release(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from function(batches)
        release_memory()

    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    context = df.sparkSession.sparkContext
    if not getattr(context, "_seekframe_sent", False):
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        archive = os.path.join(tempfile.mkdtemp(prefix="seekframe-"), "seekframe-package.zip")
        with zipfile.ZipFile(archive, "w") as out:
            for folder, _, names in os.walk(package):
                for name in names:
                    if name.endswith(".py"):
                        path = os.path.join(folder, name)
                        out.write(path, os.path.relpath(path, os.path.dirname(package)))
        context.addPyFile(archive)
        context._seekframe_sent = True
    return df.mapInPandas(and_release, schema)
