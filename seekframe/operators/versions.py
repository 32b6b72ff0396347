"""Collections that keep their changes beside a base, and fold them into it from time to time.

A collection is a folder of merged states (see :mod:`seekframe.operators.writelog`) and of
small pointers. The newest pointer names the base and the changes that make up the
collection; readers follow it. Every step first writes its data to a new folder and then
the next pointer, so a step that stops midway leaves the collection as it was and is
simply run again. Nothing is overwritten: readers of an older pointer finish in peace, and
folders that no pointer in use names can be deleted at leisure.

States merge in any order and any number of times, so changes that arrive late take their
right place, before or after a base was made. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.operators import writelog as W
from seekframe.session import path_exists

POINTER_DDL = "version bigint, base string, changes array<string>"


class Pointer(NamedTuple):
    """What a collection consists of: names of state folders."""

    version: int
    base: str
    changes: list[str]


def current(spark: SparkSession, folder: str) -> Pointer | None:
    """The newest complete pointer; None if there is no collection yet."""
    if not path_exists(spark, f"{folder}/pointers"):
        return None
    newest = spark.read.schema(POINTER_DDL).json(f"{folder}/pointers/*").orderBy(F.desc("version")).first()
    return newest and Pointer(newest["version"], newest["base"], list(newest["changes"]))


def publish(spark: SparkSession, folder: str, pointer: Pointer) -> None:
    """Let readers follow ``pointer`` from now on."""
    one = spark.createDataFrame([tuple(pointer)], POINTER_DDL).coalesce(1)
    one.write.mode("overwrite").json(f"{folder}/pointers/{pointer.version:012d}")


def save_state(state: DataFrame, folder: str) -> str:
    """Write a merged state to a new folder and return its name."""
    name = uuid.uuid4().hex
    state.write.parquet(f"{folder}/states/{name}")
    return name


def create(docs: DataFrame, folder: str) -> None:
    """Save ``docs`` as the base of a new collection; an existing collection stays as it is."""
    spark = docs.sparkSession
    if current(spark, folder) is None:
        publish(spark, folder, Pointer(1, save_state(W.merge_events(W.document_events(docs)), folder), []))


def add_changes(lines: DataFrame, folder: str) -> None:
    """Save what some lines of a write log change, beside the base."""
    spark = lines.sparkSession
    now = current(spark, folder)
    name = save_state(W.merge_events(W.line_events(lines)), folder)
    publish(spark, folder, Pointer(now.version + 1, now.base, [*now.changes, name]))


def merged_state(spark: SparkSession, folder: str, now: Pointer) -> DataFrame:
    states = spark.read.parquet(*[f"{folder}/states/{name}" for name in (now.base, *now.changes)])
    return W.merge_events(states) if now.changes else states


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The collection's documents; with no changes beside the base, nothing is merged."""
    return W.materialize(merged_state(spark, folder, current(spark, folder)))


def compact(spark: SparkSession, folder: str) -> bool:
    """Fold all changes into a new base; False if there are none."""
    now = current(spark, folder)
    if not now.changes:
        return False
    publish(spark, folder, Pointer(now.version + 1, save_state(merged_state(spark, folder, now), folder), []))
    return True
