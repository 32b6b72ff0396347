"""Corpus jobs: token tables, token statistics and counts.

These jobs read every document once. Token arrays are built with one regular
expression per text; per-token counts explode each document's *distinct*
tokens and aggregate with map-side partial counts, so a very common token
(the word "the") is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.functions import text as T
from seekframe.sources.tables import DOC_KEY

TEXT_FIELDS = ("title", "body")


def analyze_text(docs: DataFrame, field: str = "body", first: int = 5) -> DataFrame:
    """Token count and first tokens of one text field, per document."""
    toks = T.tokens(F.col(field))
    return docs.select(
        "doc_id",
        F.size(toks).cast("int").alias("n_tokens"),
        F.slice(toks, 1, first).alias("first_tokens"),
    )


def token_table(docs: DataFrame, fields=TEXT_FIELDS, keep=("index_name", "doc_type")) -> DataFrame:
    """One row per (document, text field): tokens in text order and their number."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), T.tokens(F.col(f)).alias("tokens")) for f in fields])
    return (
        docs.select("doc_id", *keep, F.inline(pairs))
        .withColumn("n_tokens", F.size("tokens").cast("int"))
    )


def token_frequencies(tokens: DataFrame) -> DataFrame:
    """How many documents hold each token, per text field, over all collections."""
    return tokens.select("field", F.explode(F.array_distinct("tokens")).alias("token")).groupBy("field", "token").agg(
        F.count(F.lit(1)).alias("df"))


def token_lengths(tokens: DataFrame) -> DataFrame:
    """Number and mean length of the texts with at least one token, per text field."""
    return tokens.where("n_tokens > 0").groupBy("field").agg(F.count(F.lit(1)).alias("n_docs"), F.avg("n_tokens").alias("avg_len"))


def refresh_tokens(tokens: DataFrame, changes: DataFrame, fields=TEXT_FIELDS) -> DataFrame:
    """A token table after the merged ``changes`` of a write log, equal to one built anew.

    Only texts that the log wrote are tokenised. Rows of removed documents and of written
    texts go; an update of a document that the table does not know adds nothing. Doing it again changes nothing.
    """
    written = F.explode(F.array(*[F.struct(
        F.lit(f).alias("field"), F.col(f).isNotNull().alias("written"), F.col(f"{f}.val").alias("text")) for f in fields])).alias("w")
    key = [*DOC_KEY, "field"]
    touched = changes.select(*DOC_KEY, F.col("live.val").alias("live"), written).select(*DOC_KEY, "live", "w.*").where("written or not live")
    made = touched.where("live").unionByName(touched.where("live is null").join(tokens.select(*key), key, "left_semi"))
    new = made.withColumn("tokens", T.tokens(F.col("text"))).withColumn("n_tokens", F.size("tokens").cast("int"))
    return tokens.join(touched.select(*key), key, "left_anti").select(*key, "tokens", "n_tokens").unionByName(
        new.select(*key, "tokens", "n_tokens"))


def count_by_index_and_type(docs: DataFrame) -> DataFrame:
    """Documents per (collection, document type)."""
    return docs.groupBy("index_name", "doc_type").agg(F.count(F.lit(1)).alias("n_docs"))


def corpus_term_stats(tokens: DataFrame) -> DataFrame:
    """Per (index, field): df of every token, document count and mean length.

    ``tokens`` is a token table (see :func:`token_table`). Only documents
    with at least one token in the field count. The per-(index, field)
    totals are one row per collection and field, a side whose size is bounded
    by the catalog, so it is broadcast to the per-token counts.
    """
    nonempty = tokens.filter(F.col("n_tokens") > 0)
    totals = nonempty.groupBy("index_name", "field").agg(
        F.count(F.lit(1)).alias("n_docs"), F.avg("n_tokens").alias("avg_len")
    )
    df = (
        nonempty.select("index_name", "field", F.explode(F.array_distinct("tokens")).alias("token"))
        .groupBy("index_name", "field", "token")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    return df.join(F.broadcast(totals), ["index_name", "field"]).select(
        "index_name", "field", "token", "df", "n_docs", "avg_len"
    )


def hit_count(docs: DataFrame, predicate) -> DataFrame:
    """Number of documents matching a predicate, as a one-row frame.

    Counting needs one pass whether exact or estimated, so the count is
    exact: its error bound is zero, within any bound a caller asks for.
    """
    return docs.agg(F.count(F.when(F.coalesce(predicate, F.lit(False)), F.lit(1))).cast("double").alias("n_hits_estimate"))


def frequent_tokens(docs: DataFrame, field: str, min_share: float) -> DataFrame:
    """Tokens found in at least ``min_share`` of the documents, with their document frequency.

    Every document is counted. Tasks count their own tokens first, so the
    shuffle carries one row per task and token.
    """
    counted = docs.select(F.explode(F.array_distinct(T.tokens(F.col(field)))).alias("token")).groupBy("token").count()
    n_docs = docs.agg(F.count(F.lit(1)).alias("n_docs"))
    return counted.join(F.broadcast(n_docs)).where(F.col("count") >= F.col("n_docs") * F.lit(min_share)).select(
        "token", F.col("count").cast("double").alias("df_estimate"))
