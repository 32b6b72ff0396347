"""Collections: DataFrames with a key and declared text fields.

A collection may be one named set of documents or the union of several.
Filtering by collection name or document type is a plain column filter, so
it is pushed to the Parquet scan and, for tables partitioned by
``index_name`` / ``doc_type``, prunes whole folders.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from seekframe.sources.tables import DOC_KEY, DOC_TEXT_FIELDS


@dataclass(frozen=True)
class Collection:
    """A DataFrame of documents, its key columns and its full-text fields.

    String fields that are not listed in ``text_fields`` are keywords: the
    whole value is their only token.
    """

    df: DataFrame
    key: tuple = tuple(DOC_KEY)
    text_fields: frozenset = field(default_factory=lambda: frozenset(DOC_TEXT_FIELDS))
    index_column: str = "index_name"
    type_column: str = "doc_type"

    def with_df(self, df: DataFrame) -> "Collection":
        return Collection(df, self.key, self.text_fields, self.index_column, self.type_column)

    def is_text(self, name: str) -> bool:
        return name in self.text_fields

    def data_type(self, name: str) -> DataType:
        return self.df.select(F.col(name)).schema.fields[0].dataType


def scan_collections(coll: Collection, names: list[str] | None) -> Collection:
    """Keep the documents of the named collections; an empty list keeps all.

    Names compare exactly. A name listed twice does not repeat rows.
    """
    if not names:
        return coll
    wanted = sorted(set(names))
    return coll.with_df(coll.df.filter(F.col(coll.index_column).isin(wanted)))


def scan_doc_types(coll: Collection, types: list[str] | None) -> Collection:
    """Keep the documents of the listed document types; an empty list keeps all."""
    if not types:
        return coll
    wanted = sorted(set(types))
    return coll.with_df(coll.df.filter(F.col(coll.type_column).isin(wanted)))


def union_collections(frames: dict[str, DataFrame], tag: str = "index_name") -> DataFrame:
    """Read several separately stored collections as one input, tagged by name.

    Columns absent from one collection are null there; incompatible types
    for the same column name fail with Spark's analysis error.
    """
    out = None
    for name, df in frames.items():
        tagged = df.withColumn(tag, F.lit(name)) if tag not in df.columns else df
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no collections to read")
    return out
