"""From raw documents to packed training sequences.

Each stage reads what the one before it kept and wrote. The first four return
documents with their columns; the last returns the pieces of the sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from seekframe.llm.exact_dedup import deduplicate
from seekframe.llm.mixing import mix
from seekframe.llm.near_duplicates import drop_near_duplicates
from seekframe.llm.packing import pack
from seekframe.llm.quality import keep_good, trusted_ids
from seekframe.llm.rows import made_since, remove, saved, table

_work: list[str] = []


def stage(function: Callable) -> Callable:
    """A stage that first deletes the work tables of the stage before it.

    Its ``docs`` are that stage's saved result, so nothing reads those tables any more.
    """

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        remove(spark, _work)
        start = len(made_since())
        result = function(spark, docs, folder)
        _work[:] = made_since(start)
        return result

    return run_stage


@stage
def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, trusted_ids(spark, folder))


@stage
def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return deduplicate(docs)


@stage
def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


@stage
def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of each source up to its share of the mix, some of them twice."""
    return mix(docs)


@stage
def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_text),
    ("exact deduplication", without_copies),
    ("near-duplicate join", without_near_duplicates),
    ("source mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's result is saved and read again."""
    docs = table(spark, folder, "documents")
    for name, apply in STAGES:
        docs = saved(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
