"""Reading JSON objects from text, strictly and once."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def allow_repeated_keys(session: SparkSession) -> None:
    """Let the session read JSON objects that name a key twice. A stream reads in a copy of its session, made when it starts."""
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_object(text: Column) -> Column:
    """The JSON object that ``text`` holds, as a variant; null for any other text.

    The text is read as the only element of an array, so that anything before or
    after the object makes it invalid. Of a repeated key the last value counts.
    """
    session = SparkSession.getActiveSession()
    if session is not None:
        allow_repeated_keys(session)
    read = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    is_object = F.btrim(text, F.lit(" \t\r\n")).startswith("{") & F.variant_get(read, "$[1]", "variant").isNull()
    return F.when(is_object, F.variant_get(read, "$[0]", "variant"))
