"""Exact deduplication with streaming state.

Digests of the documents stream into a keyed state that RocksDB keeps on disk
and that never expires. It retains, for each digest, the smallest id seen, the
place of that document's content, and the number of documents. Where a digest
was hit more than once, the full texts are compared before anything counts as
a copy, so two texts that share a digest both stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.llm.rows import SPACES, keyed, likely_rows, on_files, saved, select_rows, table, work_folder

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Many small stores: without this, each reserves some megabytes of disk that it never uses.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """Runs of white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACES}]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def update_state(spark: SparkSession, arrivals: str, state_dir: str) -> DataFrame:
    """Take in the digests that arrived in folder ``arrivals`` and return the state they changed.

    A later call with the same ``state_dir`` continues: it takes only new
    files, and compares them with every digest retained before.
    """
    session = spark.newSession()  # the settings below are for this stream alone
    for name, value in STATE_CONF.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    schema = spark.read.parquet(arrivals).schema

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/changes/batch={number}")

    retained = session.readStream.schema(schema).parquet(arrivals).groupBy("digest").agg(
        F.min("document").alias("first"), F.count(F.lit(1)).alias("n")
    )
    query = (
        retained.writeStream.outputMode("update").option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True).foreachBatch(save).start()
    )
    query.awaitTermination()
    changes = spark.read.parquet(f"{state_dir}/changes")
    return changes.groupBy("digest").agg(F.min("first").alias("first"), F.max("n").alias("n"))


def copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
           digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: key, id, digest, first (the document that stays), group_size.

    ``first`` is a struct (no_id, id, key); the smallest id stays, null ids come
    last, and equal ids are told apart by the place of the row. Null texts count
    as empty. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = normalised(F.col(f"row.`{text_col}`"))
    doc_id = F.col(f"row.`{id_col}`")
    document = F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("id"), F.col("key"))
    rows = keyed(docs)
    arrivals = work_folder(spark, "digests")
    rows.select(digest(text).alias("digest"), document.alias("document")).write.parquet(arrivals)
    state = update_state(spark, arrivals, work_folder(spark, "dedup-state"))

    arrived = spark.read.parquet(arrivals)
    hits = saved(arrived.join(state.where("n > 1"), "digest").select("digest", "document.key"), "hits")
    # A few texts without a copy may come along; they make groups of one.
    texts = likely_rows(rows.select("key", text.alias("text"), document.alias("document")), hits)
    texts = texts.withColumn("digest", digest(F.col("text")))
    groups = saved(
        texts.groupBy("digest", "text").agg(F.min("document").alias("first"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", "first", "group_size"), "groups",
    )
    shared = groups.groupBy("digest").count().where("count > 1").select("digest")
    plain = arrived.join(groups, "digest", "left")
    if not shared.isEmpty():  # different texts with one digest: only their texts can tell the rows apart
        split = texts.join(shared, "digest", "left_semi")
        sizes = split.groupBy("digest", "text").agg(
            F.min("document").alias("first"), F.count(F.lit(1)).alias("group_size"))
        plain = arrived.join(shared, "digest", "left_anti").join(groups, "digest", "left").unionByName(
            split.join(sizes, ["digest", "text"]).select("digest", "document", "first", "group_size"))
    return plain.select(
        "document.key", "document.id", "digest",
        F.coalesce("first", "document").alias("first"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def deduplicate(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The documents without their exact copies; columns as given."""
    docs = on_files(docs)
    dropped = copies(docs, text_col, id_col).where("first.key != key").select("key")
    return select_rows(keyed(docs), saved(dropped, "dropped"), keep=False).select("row.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id that stays for its text, the size of its group and its text's digest."""
    found = copies(table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("first.key") == F.col("key")).alias("kept"), F.col("digest").alias("text_sha256"),
    )
