"""The bulk write log: validation, de-duplication and replay onto a collection.

Replaying a log in order is, per key, a fold; this module turns it into an
aggregation instead. Each action line becomes an *event* that touches some
fields of one key at a position ``ord = (phase, issued_at, batch_id, seq)``:

* ``index`` touches every field (absent ones with null) and makes the key live;
* ``delete`` touches every field with null and makes the key dead;
* ``update`` touches only the fields present in its source; inside
  ``author``, only the sub-fields present (a null author touches both);
* a stored document is an ``index`` at phase 0, before any log line.

A field's final value is the value of the last event that touched it, and a
key is live when its last ``index``/``delete`` was an ``index``. This is
right because every update after the last reset applies to the live
document, and any update before it was overwritten by the reset. So the
whole replay is ``groupBy(key).agg(max(struct(ord, value)))`` per field:
an associative, commutative and idempotent merge. Consequences:

* map-side partial aggregation collapses a key that receives a third of all
  lines inside each task before the shuffle, so hot keys do not skew;
* exact copies of a line have no extra effect, so no de-duplication pass is
  needed before replay;
* lines may be applied in any grouping and order (rounds, micro-batches,
  late arrivals) and give the same state as an ordered replay, which is what
  makes the resumable and streaming appliers exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seekframe.functions.documents import json_object
from seekframe.sources.tables import DOC_COLUMNS, DOC_FIELDS, DOC_KEY

VALID_ACTIONS = ("index", "update", "delete")
# Scalar fields of a document and their Spark types.
SCALAR_FIELDS = {
    "title": "string",
    "body": "string",
    "lang": "string",
    "status": "string",
    "tags": "array<string>",
    "views": "bigint",
    "price": "double",
    "created_at": "timestamp",
}
AUTHOR_PARTS = ("name", "country")
# Per-field state columns of the merge.
STATE_FIELDS = list(SCALAR_FIELDS) + ["author_null"] + [f"author_{p}" for p in AUTHOR_PARTS]
LINE_KEY = ["batch_id", "seq"]


# ---------------------------------------------------------------------------
# Validation


def source_is_object(source: Column) -> Column:
    """True when the text parses as a JSON object (null for anything else)."""
    return json_object(source).isNotNull()


def line_reason(ops: DataFrame) -> Column:
    """The first rule a line breaks, or null for an applicable line.

    bad_action: action is not exactly index, update or delete;
    no_id: doc_id is null; bad_source: an index or update line whose
    source is null or not a JSON object (delete lines carry no source).
    """
    action = F.col("action")
    return (
        F.when(action.isNull() | ~action.isin(*VALID_ACTIONS), F.lit("bad_action"))
        .when(F.col("doc_id").isNull(), F.lit("no_id"))
        .when(action.isin("index", "update") & ~F.coalesce(source_is_object(F.col("source")), F.lit(False)),
              F.lit("bad_source"))
    )


def addressed() -> Column:
    """Whether a line names a known action and a document."""
    return F.col("action").isin(*VALID_ACTIONS) & F.col("doc_id").isNotNull()


def valid_lines(ops: DataFrame) -> DataFrame:
    return ops.filter(line_reason(ops).isNull())


def dedupe(ops: DataFrame) -> DataFrame:
    """One copy of each line: rows equal in (batch_id, seq) are exact copies."""
    return ops.dropDuplicates(LINE_KEY)


def failing_lines(ops: DataFrame) -> DataFrame:
    """Each distinct line that cannot be applied, with its first failing rule.

    Copies are exact, so a copy fails exactly when its original does: the
    rule is checked first and only failing lines are shuffled for the
    de-duplication.
    """
    return (
        ops.withColumn("reason", line_reason(ops))
        .filter(F.col("reason").isNotNull())
        .select("batch_id", "seq", "action", "doc_id", "reason")
        .dropDuplicates(LINE_KEY)
    )


def line_outcomes(docs: DataFrame, ops: DataFrame) -> DataFrame:
    """What each distinct line did to the stored documents: the rule it breaks, or
    created, replaced, updated, deleted or missing.

    Whether a document lives depends on its last index or delete before the line. That is found per day
    first and then within the day, so the lines of one busy document are spread over tasks.
    """
    lines = ops.withColumn("reason", line_reason(ops)).select(
        *DOC_KEY, *LINE_KEY, "issued_at", "action", "reason", F.date_trunc("day", "issued_at").alias("day")).dropDuplicates(LINE_KEY)
    sets = F.when(F.col("action") != "update", F.col("action") == "index")
    order = ["issued_at", *LINE_KEY]
    days = lines.where("reason is null").groupBy(*DOC_KEY, "day").agg(
        F.max(F.when(sets.isNotNull(), F.struct(*order, sets.alias("live"))))["live"].alias("left"))
    stored = docs.select(*DOC_KEY).distinct().withColumn("stored", F.lit(True))
    earlier_days = Window.partitionBy(*DOC_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    mornings = days.join(stored, DOC_KEY, "left").select(
        *DOC_KEY, "day", F.coalesce(F.last("left", True).over(earlier_days), "stored", F.lit(False)).alias("morning"))
    earlier = Window.partitionBy(*DOC_KEY, "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    live = F.coalesce(F.last(sets, True).over(earlier), F.col("morning"))
    done = F.when(F.col("action") == "index", F.when(live, "replaced").otherwise("created")).when(
        ~live, "missing").when(F.col("action") == "update", "updated").otherwise("deleted")
    judged = lines.where("reason is null").join(mornings, [*DOC_KEY, "day"]).select(*LINE_KEY, done.alias("outcome"))
    return judged.unionByName(lines.where("reason is not null").select(*LINE_KEY, F.col("reason").alias("outcome")))


# ---------------------------------------------------------------------------
# Events


def _ord(phase: int) -> Column:
    if phase == 0:
        return F.struct(
            F.lit(0).alias("phase"),
            F.lit(None).cast("timestamp").alias("issued_at"),
            F.lit(None).cast("bigint").alias("batch_id"),
            F.lit(None).cast("int").alias("seq"),
        )
    return F.struct(
        F.lit(phase).alias("phase"), F.col("issued_at"), F.col("batch_id"), F.col("seq")
    )


def _touch(touched: Column, ord_: Column, value: Column) -> Column:
    return F.when(touched, F.struct(ord_.alias("ord"), value.alias("val")))


def document_events(docs: DataFrame) -> DataFrame:
    """Stored documents as phase-0 ``index`` events."""
    o = _ord(0)
    cols = [F.col(k) for k in DOC_KEY]
    cols.append(F.struct(o.alias("ord"), F.lit(True).alias("val")).alias("live"))
    for f, t in SCALAR_FIELDS.items():
        cols.append(F.struct(o.alias("ord"), F.col(f).cast(t).alias("val")).alias(f))
    cols.append(F.struct(o.alias("ord"), F.col("author").isNull().alias("val")).alias("author_null"))
    for p in AUTHOR_PARTS:
        cols.append(F.struct(o.alias("ord"), F.col(f"author.{p}").alias("val")).alias(f"author_{p}"))
    return docs.select(*cols)


def _json_value(v: Column, path: str, t: str) -> Column:
    if t == "timestamp":
        return F.try_to_timestamp(F.try_variant_get(v, path, "string"))
    return F.try_variant_get(v, path, t)


def _present(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant").isNotNull()


def line_events(ops: DataFrame, phase: int = 1) -> DataFrame:
    """Applicable log lines as events (invalid lines are dropped here).

    Source fields that are not document fields are ignored; ``views`` sent
    as a digit string is read as that number; ``created_at`` is read from
    its ISO-8601 text.
    """
    # Each source is read once; what makes it valid is what its fields are read from.
    ops = ops.withColumn("_source_v", json_object(F.col("source")))
    ops = ops.filter(addressed() & ((F.col("action") == "delete") | F.col("_source_v").isNotNull()))
    v = F.col("_source_v")
    action = F.col("action")
    is_reset = action.isin("index", "delete")
    is_index = action == "index"
    is_update = action == "update"
    o = _ord(phase)

    def from_source(path: str, t: str) -> Column:
        # delete lines carry no values: every field becomes null.
        return F.when(is_index | is_update, _json_value(v, path, t)).otherwise(F.lit(None).cast(t))

    cols = [F.col(k) for k in DOC_KEY]
    cols.append(_touch(is_reset, o, is_index).alias("live"))
    for f, t in SCALAR_FIELDS.items():
        path = f"$.{f}"
        cols.append(_touch(is_reset | (is_update & _present(v, path)), o, from_source(path, t)).alias(f))
    author = F.variant_get(v, "$.author", "variant")
    author_given = author.isNotNull()
    author_json_null = F.coalesce(F.is_variant_null(author), F.lit(False))
    author_is_null = ~author_given | author_json_null
    cols.append(_touch(is_reset | (is_update & author_given), o, is_reset & ~is_index | author_is_null)
                .alias("author_null"))
    for p in AUTHOR_PARTS:
        path = f"$.author.{p}"
        touched = is_reset | (is_update & (author_json_null | _present(v, path)))
        cols.append(_touch(touched, o, from_source(path, "string")).alias(f"author_{p}"))
    return ops.select(*cols)


# ---------------------------------------------------------------------------
# Merge and materialisation


def merge_events(events: DataFrame) -> DataFrame:
    """Merge events (or earlier merged states) into one state row per key."""
    return events.groupBy(*DOC_KEY).agg(
        F.max("live").alias("live"), *[F.max(f).alias(f) for f in STATE_FIELDS]
    )


def materialize(state: DataFrame) -> DataFrame:
    """The live documents of a merged state, with the collection's columns."""
    author = F.when(
        F.coalesce(F.col("author_null.val"), F.lit(True)), F.lit(None).cast("struct<name:string,country:string>")
    ).otherwise(F.struct(*[F.col(f"author_{p}.val").alias(p) for p in AUTHOR_PARTS]))
    cols = {k: F.col(k) for k in DOC_KEY}
    for f, t in SCALAR_FIELDS.items():
        cols[f] = F.col(f"{f}.val").cast(t)
    cols["author"] = author
    return state.filter(F.coalesce(F.col("live.val"), F.lit(False))).select(
        *[cols[c].alias(c) for c in DOC_COLUMNS]
    )


def apply_changes(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """The collection after merged ``changes``, one state row per key that a log touches.

    Only the changes were aggregated. Stored documents are joined to them once and keep every
    field that no change touched; created documents have all their fields from the changes.
    """
    both = docs.select(*DOC_KEY, F.struct(*DOC_FIELDS).alias("_doc")).join(changes, DOC_KEY, "full")

    def field(name: str, old: Column) -> Column:
        return F.when(F.col(name).isNotNull(), F.col(f"{name}.val")).otherwise(old)

    author = F.when(~field("author_null", F.col("_doc.author").isNull()), F.struct(
        *[field(f"author_{p}", F.col(f"_doc.author.{p}")).alias(p) for p in AUTHOR_PARTS]))
    values = {k: F.col(k) for k in DOC_KEY} | {f: field(f, F.col(f"_doc.{f}")) for f in SCALAR_FIELDS} | {"author": author}
    return both.where(F.coalesce(F.col("live.val"), F.col("_doc").isNotNull())).select(*[values[c].alias(c) for c in DOC_COLUMNS])


def apply_log(docs: DataFrame, ops: DataFrame) -> DataFrame:
    """The collection after replaying the log onto ``docs`` in issue order."""
    return apply_changes(docs, merge_events(line_events(ops)))


def differences(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """(key, change, changed_fields) for every document that differs between two states of a collection.

    ``change`` is added, removed or changed. Values compare exactly, and two nulls are equal;
    an author without a name and a country counts as none.
    """
    def side(docs: DataFrame, name: str) -> DataFrame:
        author = F.when(F.coalesce(*[F.col(f"author.{p}") for p in AUTHOR_PARTS]).isNotNull(), F.col("author"))
        return docs.withColumn("author", author).select(*DOC_KEY, F.struct(*DOC_FIELDS).alias(name))

    both = side(earlier, "old").join(side(later, "new"), DOC_KEY, "full")
    fields = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}")), F.lit(f)) for f in sorted(DOC_FIELDS)]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(fields) > 0, "changed")
    return both.withColumn("change", change).where("change is not null").select(
        *DOC_KEY, "change", F.when(F.col("change") == "changed", fields).otherwise(F.array().cast("array<string>")).alias("changed_fields"))


def log_differences(docs: DataFrame, ops: DataFrame) -> DataFrame:
    """What a log adds to, removes from and changes in a collection; only documents that it names are compared."""
    changes = merge_events(line_events(ops))
    named = docs.join(changes.select(*DOC_KEY), DOC_KEY, "left_semi")
    return differences(named, apply_changes(named, changes))


def state_as_of(docs: DataFrame, ops: DataFrame, instant) -> DataFrame:
    """The collection as it stood at ``instant``: only lines issued before it apply."""
    return apply_log(docs, ops.filter(F.col("issued_at") < F.lit(instant).cast("timestamp")))


# ---------------------------------------------------------------------------
# Batches of one kind of change


def upsert_documents(docs: DataFrame, ops: DataFrame) -> DataFrame:
    """Bulk upsert: whole documents from ``index`` lines; per key the last line wins.

    Lines without an id or with an unreadable source are skipped. Running it
    again on its own output changes nothing; an empty batch returns ``docs``.
    """
    return apply_log(docs, ops.filter(F.col("action") == "index"))


def patch_documents(docs: DataFrame, ops: DataFrame) -> DataFrame:
    """Partial update from ``update`` lines; patches of absent keys do nothing."""
    return apply_log(docs, ops.filter(F.col("action") == "update"))


def delete_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Documents whose key is not among ``keys`` (distinct first, then an anti-join)."""
    return docs.join(keys.select(*DOC_KEY).dropDuplicates(), DOC_KEY, "left_anti")


def save_document(docs: DataFrame, values: dict) -> DataFrame:
    """Insert one document, or replace the stored one with its key as a whole.

    Fields missing from ``values`` are null. The key is compared where the
    collection is read, so saving a document shuffles nothing.
    """
    same = F.lit(True)
    for k in DOC_KEY:
        same &= F.col(k).eqNullSafe(F.lit(values[k]))
    schema = docs.select(*DOC_COLUMNS).schema
    doc = docs.sparkSession.createDataFrame([tuple(values.get(c) for c in DOC_COLUMNS)], schema)
    return docs.where(~same).select(*DOC_COLUMNS).unionByName(doc)


def documents_from_sources(lines: DataFrame) -> DataFrame:
    """Build documents from ``index`` lines' JSON sources (key columns kept as is)."""
    lines = lines.withColumn("_source_v", F.try_parse_json(F.col("source")))
    v = F.col("_source_v")
    cols = [F.col("doc_id"), F.col("index_name"), F.col("doc_type")]
    for f, t in SCALAR_FIELDS.items():
        cols.append(_json_value(v, f"$.{f}", t).alias(f))
    author = F.variant_get(v, "$.author", "variant")
    author_null = author.isNull() | F.coalesce(F.is_variant_null(author), F.lit(False))
    cols.append(
        F.when(author_null, F.lit(None).cast("struct<name:string,country:string>"))
        .otherwise(F.struct(*[_json_value(v, f"$.author.{p}", "string").alias(p) for p in AUTHOR_PARTS]))
        .alias("author")
    )
    return lines.select(*cols).select(*DOC_COLUMNS)


# ---------------------------------------------------------------------------
# Reports


def late_lines(ops: DataFrame, lag_seconds: int = 3600) -> DataFrame:
    """Distinct lines that reached the log more than ``lag_seconds`` after issue."""
    lag_us = F.unix_micros("received_at") - F.unix_micros("issued_at")
    return (
        ops.filter(lag_us > F.lit(lag_seconds * 1_000_000))
        .select("batch_id", "seq", "index_name", "doc_id", "issued_at", "received_at",
                F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"))
        .dropDuplicates(LINE_KEY)
    )


def write_counts(ops: DataFrame) -> DataFrame:
    """Writes and updates per key, each distinct line once, whether or not its source can be read.

    Lines are de-duplicated on (batch_id, seq) first (an even shuffle), then
    counted per key with map-side partial counts, so a hot key costs one
    partial row per task.
    """
    lines = dedupe(ops.filter(addressed()).select("batch_id", "seq", "action", *DOC_KEY))
    return lines.groupBy(*DOC_KEY).agg(
        F.count(F.lit(1)).alias("n_writes"),
        F.count(F.when(F.col("action") == "update", F.lit(1))).alias("n_updates"),
    )


def unmapped_source_fields(ops: DataFrame, mappings: DataFrame) -> DataFrame:
    """Top-level source fields that the target index never declared.

    One row per (index_name, field_name) with the number of distinct lines
    sending it and the earliest issue time. The declared-name side has one
    row per declared (index, field), bounded by the catalog, and is broadcast.
    """
    lines = dedupe(
        ops.filter(F.col("action").isin("index", "update") & source_is_object(F.col("source")))
        .select("batch_id", "seq", "index_name", "issued_at",
                F.array_distinct(F.json_object_keys("source")).alias("names"))
    )
    fields = lines.select("index_name", "issued_at", F.explode("names").alias("field_name"))
    declared = mappings.select("index_name", "field_name").dropDuplicates()
    return (
        fields.join(F.broadcast(declared), ["index_name", "field_name"], "left_anti")
        .groupBy("index_name", "field_name")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.min("issued_at").alias("first_issued"))
    )
