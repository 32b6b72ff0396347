"""Shaping hits: typed records and JSON documents."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

# Timestamps in JSON documents: ISO-8601 in UTC, to the microsecond.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def utc_date(c: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(c, F.current_timezone()))


def typed_projection(df: DataFrame, target: StructType) -> DataFrame:
    """Bind rows to a record type: fields are cast to the target types in the
    target order, unknown fields are dropped and absent ones are null.

    A timestamp bound to a date field becomes its UTC calendar date.
    """
    cols = []
    present = {f.name: f for f in df.schema.fields}
    for f in target.fields:
        if f.name in present:
            c = F.col(f.name)
            if isinstance(f.dataType, DateType) and present[f.name].dataType.typeName() == "timestamp":
                c = utc_date(c)
            cols.append(c.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def number_json(c: Column) -> Column:
    """A double as the text of a JSON number: whole values of any size as integers (900.0 as 900), null if it is none."""
    finite = ~F.isnan(c) & (F.abs(c) != float("inf"))
    return F.when(finite & (c % 1 == 0), F.format_string("%.0f", c)).when(finite, c.cast("string"))


def json_document(fields: dict[str, Column], numbers: dict[str, Column] | None = None) -> Column:
    """Render named columns as one JSON object string; nulls are left out.

    ``numbers`` are doubles, written by :func:`number_json`.
    """
    text = F.to_json(F.struct(*[c.alias(n) for n, c in fields.items()]), JSON_OPTIONS)
    for name, c in (numbers or {}).items():
        start = F.substring(text, F.lit(1), F.length(text) - 1)
        entry = F.concat(F.when(text != "{}", ",").otherwise(""), F.lit(f"{json.dumps(name)}:"), number_json(c))
        text = F.coalesce(F.concat(start, entry, F.lit("}")), text)
    return text
