"""Replay of the write log: batch, resumable and streaming, against a plain
sequential fold written in Python over small rows that include odd cases."""

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from seekframe.operators import writelog as W
from seekframe.plans import stream_jobs as SJ
from seekframe.plans import writelog_jobs as WL
from seekframe.sources.tables import DOC_COLUMNS, DOC_SCHEMA_DDL, WRITE_LOG_SCHEMA_DDL
from seekframe.streaming import write_log as S

UTC = dt.timezone.utc


def ts(day, hour=0):
    return dt.datetime(2026, 1 + (day // 28), 1 + (day % 28), hour, tzinfo=UTC)


SNAPSHOT = [
    (1, "wiki", "page", "A", "body a", "en", "published", ["a"], 5, None, ("X", "us"), ts(0)),
    (2, "forum", "thread", "B", "body b", "fr", "Draft", None, 1, 9.5, None, ts(0)),
    (3, "forum", "reply", "C", None, "de", None, [], None, None, ("Z", None), ts(0)),
]


def line(batch, seq, day, action, index, dtype, doc_id, source, late_hours=0):
    src = source if source is None or isinstance(source, str) else json.dumps(source)
    issued = ts(day, 1)
    return (batch, seq, issued, issued + dt.timedelta(hours=late_hours, seconds=seq), action, index, dtype, doc_id, src)


# A made-up write log for the test, including deliberately broken lines (an
# unknown action, cut-off JSON, a missing id, a non-object source). File order
# follows arrival; batch 10 was issued first but arrives last.
LOG = [
    line(11, 0, 2, "update", "wiki", "page", 1, {"views": "12"}),
    line(11, 1, 2, "update", "forum", "thread", 2, {"author": {"name": "Y"}}),
    line(11, 2, 2, "delete", "forum", "reply", 3, None),
    line(11, 3, 2, "update", "forum", "reply", 3, {"title": "gone"}),
    line(12, 0, 30, "index", "newsroom", "story", 4,
         {"title": "D", "created_at": "2026-01-02T03:04:05.123456Z", "price": 900.0, "legacy_rank": 3}),
    line(12, 1, 30, "update", "newsroom", "story", 5, {"title": "E"}),
    line(13, 0, 31, "index", "newsroom", "story", 5, {"title": "F", "tags": ["t", "t"]}),
    line(11, 0, 2, "update", "wiki", "page", 1, {"views": "12"}),
    line(14, 0, 33, "update", "wiki", "page", 1, {"author": None}),
    line(14, 1, 33, "update", "wiki", "page", 1, {"author": {"country": "fr"}}),
    line(15, 0, 34, "upsert", "wiki", "page", 1, {"title": "no"}),
    line(15, 1, 34, "index", "wiki", "page", 6, '{"title": "cut'),
    line(15, 2, 34, "index", "wiki", "page", None, {"title": "no id"}),
    line(15, 3, 34, "update", "wiki", "page", 1, "[1, 2]"),
    line(16, 0, 35, "update", "forum", "thread", 2, {"tags": ["x", "y"], "body": None, "views": 7}),
    line(10, 0, 1, "update", "wiki", "page", 1, {"views": 1, "title": "old"}, late_hours=24 * 40),
    line(17, 0, 57, "delete", "newsroom", "story", 4, None),
    line(17, 1, 57, "index", "newsroom", "story", 4, {"title": "again"}),
]

FIELDS = ["title", "body", "lang", "status", "tags", "views", "price", "created_at"]


def parse_time(text):
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")) if text else None


def brute_force(snapshot, log):
    """Apply valid distinct lines one by one in (issued_at, batch_id, seq) order."""
    state = {}
    for r in snapshot:
        d = dict(zip(DOC_COLUMNS, r))
        d["author"] = None if d["author"] is None else {"name": d["author"][0], "country": d["author"][1]}
        state[(d["index_name"], d["doc_type"], d["doc_id"])] = d
    lines = {}
    for r in log:
        lines.setdefault((r[0], r[1]), r)
    for batch, seq, issued, _, action, index, dtype, doc_id, source in sorted(
            lines.values(), key=lambda r: (r[2], r[0], r[1])):
        if action not in ("index", "update", "delete") or doc_id is None:
            continue
        src = None
        if action != "delete":
            try:
                src = json.loads(source) if source is not None else None
            except ValueError:
                src = None
            if not isinstance(src, dict):
                continue
        key = (index, dtype, doc_id)
        if action == "delete":
            state.pop(key, None)
        elif action == "index":
            d = {"doc_id": doc_id, "index_name": index, "doc_type": dtype}
            for f in FIELDS:
                d[f] = src.get(f)
            a = src.get("author")
            d["author"] = None if a is None else {"name": a.get("name"), "country": a.get("country")}
            state[key] = d
        elif key in state:
            d = state[key]
            for f in FIELDS:
                if f in src:
                    d[f] = src[f]
            if "author" in src:
                a = src["author"]
                if a is None:
                    d["author"] = None
                else:
                    cur = dict(d["author"] or {"name": None, "country": None})
                    cur.update({k: v for k, v in a.items() if k in ("name", "country")})
                    d["author"] = cur
    out = set()
    for d in state.values():
        views = d["views"]
        views = int(views) if views is not None else None
        created = d["created_at"]
        created = parse_time(created) if isinstance(created, str) else created
        author = None if d["author"] is None else (d["author"]["name"], d["author"]["country"])
        price = float(d["price"]) if d["price"] is not None else None
        out.add((d["doc_id"], d["index_name"], d["doc_type"], d["title"], d["body"], d["lang"], d["status"],
                 tuple(d["tags"]) if d["tags"] is not None else None, views, price, author,
                 created.astimezone(UTC) if created else None))
    return out


def as_set(df):
    out = set()
    for r in df.select(*DOC_COLUMNS).collect():
        author = None if r["author"] is None else (r["author"]["name"], r["author"]["country"])
        created = r["created_at"].replace(tzinfo=UTC) if r["created_at"] else None
        out.add((r["doc_id"], r["index_name"], r["doc_type"], r["title"], r["body"], r["lang"], r["status"],
                 tuple(r["tags"]) if r["tags"] is not None else None, r["views"], r["price"], author, created))
    return out


@pytest.fixture(scope="module")
def frames(spark):
    docs = spark.createDataFrame(SNAPSHOT, DOC_SCHEMA_DDL)
    ops = spark.createDataFrame(LOG, WRITE_LOG_SCHEMA_DDL)
    return docs, ops


def test_apply_matches_sequential_replay(frames):
    docs, ops = frames
    got = as_set(W.apply_log(docs, ops))
    assert got == brute_force(SNAPSHOT, LOG)
    by_key = {(r[1], r[2], r[0]): r for r in got}
    page = by_key[("wiki", "page", 1)]
    # The late line sets the title; the later update keeps its views; the
    # author was nulled and then restarted empty with a country.
    assert page[3] == "old" and page[8] == 12 and page[10] == (None, "fr")
    assert ("forum", "reply", 3) not in by_key
    assert by_key[("newsroom", "story", 5)][3] == "F"
    assert by_key[("newsroom", "story", 4)][3] == "again"


def test_state_as_of_uses_issue_time(frames):
    docs, ops = frames
    cut = ts(30, 0)
    early = [r for r in LOG if r[2] < cut]
    assert as_set(W.state_as_of(docs, ops, cut)) == brute_force(SNAPSHOT, early)
    assert as_set(W.state_as_of(docs, ops, ts(0, 0))) == as_set(docs)


def test_merge_order_does_not_matter(frames):
    docs, ops = frames
    first = ops.filter(F.col("batch_id") >= 13)
    second = ops.filter(F.col("batch_id") < 13)
    stepwise = W.merge_events(W.merge_events(W.document_events(docs).unionByName(W.line_events(first)))
                              .unionByName(W.line_events(second)))
    assert as_set(W.materialize(stepwise)) == as_set(W.apply_log(docs, ops))


def test_upsert_is_idempotent_and_empty_batch_keeps_base(frames):
    docs, ops = frames
    once = W.upsert_documents(docs, ops)
    assert as_set(W.upsert_documents(once, ops)) == as_set(once)
    assert as_set(W.upsert_documents(docs, ops.limit(0))) == as_set(docs)


def test_patches_never_insert(frames):
    docs, ops = frames
    assert W.patch_documents(docs, ops).count() == docs.count()


def test_failing_lines_and_passing_lines_cover_distinct_lines(frames):
    _, ops = frames
    failing = {(r["batch_id"], r["seq"]): r["reason"] for r in W.failing_lines(ops).collect()}
    assert failing == {(15, 0): "bad_action", (15, 1): "bad_source", (15, 2): "no_id", (15, 3): "bad_source"}
    passing = W.valid_lines(ops).select("batch_id", "seq").distinct().count()
    assert passing + len(failing) == ops.select("batch_id", "seq").distinct().count()


def _write_tables(spark, base, docs, ops):
    docs.write.parquet(f"{base}/doc_snapshot.parquet")
    ops.write.parquet(f"{base}/doc_ops.parquet")


def test_resume_after_stop_gives_full_replay(spark, frames):
    docs, ops = frames
    base = tempfile.mkdtemp(prefix="store-")
    _write_tables(spark, base, docs, ops)
    work = tempfile.mkdtemp(prefix="resume-")
    WL.resume_bulk_apply(spark, base, work_dir=work, stop_after=1)
    assert spark.read.json(f"{work}/progress/*").count() == 1
    final = WL.resume_bulk_apply(spark, base, work_dir=work)
    assert as_set(final) == brute_force(SNAPSHOT, LOG)
    rounds = sorted(r["round"] for r in spark.read.json(f"{work}/progress/*").collect())
    assert rounds == list(range(1, len(rounds) + 1))


def test_resume_repeats_a_round_that_left_half_its_files(spark, frames):
    docs, ops = frames
    base, work = tempfile.mkdtemp(prefix="store-"), tempfile.mkdtemp(prefix="resume-")
    _write_tables(spark, base, docs, ops)
    WL.resume_bulk_apply(spark, base, work_dir=work, stop_after=1)
    # Made up: what a stop during the second round and during the final write leaves behind.
    for half in ("changes/round_00002", "final"):
        os.makedirs(f"{work}/{half}/_temporary/0")
    assert as_set(WL.resume_bulk_apply(spark, base, work_dir=work)) == brute_force(SNAPSHOT, LOG)


def test_stream_apply_survives_restart(spark, frames):
    docs, _ = frames
    log_dir = tempfile.mkdtemp(prefix="log-")
    work = tempfile.mkdtemp(prefix="stream-")
    schema = WRITE_LOG_SCHEMA_DDL
    parts = [LOG[:6], LOG[6:12], LOG[12:]]
    for i, part in enumerate(parts[:2]):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{log_dir}/part{i}")
    q = S.start_apply(spark, docs, f"{log_dir}/*", work, files_per_trigger=1)
    q.awaitTermination()
    # The stream stops; a new file arrives; the stream restarts from its checkpoint.
    spark.createDataFrame(parts[2], schema).coalesce(1).write.parquet(f"{log_dir}/part2")
    q = S.start_apply(spark, docs, f"{log_dir}/*", work, files_per_trigger=1)
    q.awaitTermination()
    assert as_set(S.current_collection(spark, work)) == brute_force(SNAPSHOT, LOG)


def test_stream_quarantine_adds_no_duplicates(spark):
    log_dir = tempfile.mkdtemp(prefix="log-")
    work = tempfile.mkdtemp(prefix="quarantine-")
    bad = line(20, 0, 3, "upsert", "wiki", "page", 1, {"a": 1})
    good = line(20, 1, 3, "delete", "wiki", "page", 1, None)
    for i, part in enumerate([[bad, good], [bad], [good, bad]]):
        spark.createDataFrame(part, WRITE_LOG_SCHEMA_DDL).coalesce(1).write.parquet(f"{log_dir}/part{i}")
    S.start_quarantine(spark, f"{log_dir}/*", work, files_per_trigger=1).awaitTermination()
    rows = S.quarantined(spark, work).collect()
    assert [(r["batch_id"], r["seq"], r["reason"]) for r in rows] == [(20, 0, "bad_action")]


def test_stream_reads_a_log_saved_as_a_folder_of_parts(spark, frames, tmp_path):
    _, ops = frames
    ops.repartition(3).write.parquet(f"{tmp_path}/doc_ops.parquet")
    got, want = (sorted(map(tuple, df.collect())) for df in (SJ.stream_quarantine_bad_ops(spark, str(tmp_path)), W.failing_lines(ops)))
    assert got == want != []


def test_hourly_counts_count_distinct_lines(spark, frames):
    _, ops = frames
    log_dir = tempfile.mkdtemp(prefix="log-")
    work = tempfile.mkdtemp(prefix="counts-")
    ops.coalesce(1).write.parquet(f"{log_dir}/p")
    S.start_hourly_counts(spark, f"{log_dir}/*", work).awaitTermination()
    counts = S.latest_counts(spark, work)
    total = counts.agg(F.sum("n_lines")).first()[0]
    assert total == len({(r[0], r[1]) for r in LOG})


def test_hours_of_a_log_saved_as_a_folder_are_counted(spark, frames, tmp_path):
    _, ops = frames
    ops.repartition(3).write.parquet(f"{tmp_path}/doc_ops.parquet")
    got = SJ.stream_write_counts_hourly(spark, str(tmp_path)).collect()
    want = Counter((r[2].replace(minute=0, second=0, tzinfo=None), r[5], r[4]) for r in {r[:2]: r for r in LOG}.values())
    assert {(r["window_start"].astimezone(UTC).replace(tzinfo=None), r["index_name"], r["action"]): r["n_lines"] for r in got} == want


def test_a_log_without_files_yet_gives_no_rows(spark, tmp_path):
    (tmp_path / "doc_ops.parquet").mkdir()
    assert SJ.stream_quarantine_bad_ops(spark, str(tmp_path)).collect() == []
    assert SJ.stream_write_counts_hourly(spark, str(tmp_path)).collect() == []


def test_late_files_count_in_full(spark):
    """Three files; the last one holds the oldest line and a copy of the first."""
    log_dir, work = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="counts-")
    newest = line(3, 0, 20, "delete", "wiki", "page", 1, None)
    parts = [[newest], [line(2, 0, 10, "delete", "wiki", "page", 1, None)], [line(1, 0, 1, "delete", "wiki", "page", 1, None), newest]]
    for i, part in enumerate(parts):
        spark.createDataFrame(part, WRITE_LOG_SCHEMA_DDL).coalesce(1).write.parquet(f"{log_dir}/part{i}")
    S.start_hourly_counts(spark, f"{log_dir}/*", work, files_per_trigger=1).awaitTermination()
    assert S.latest_counts(spark, work).agg(F.sum("n_lines")).first()[0] == 3


def test_sources_are_valid_exactly_when_they_can_be_read(spark):
    """Sources made up for the test: only the first two are one JSON object each."""
    sources = ['{"title":"a","title":"b"}', ' {"title":"c"} ', "{'title':'a'}", '{"title":"a"} junk', '{"title":"a"},{"title":"b"}', '["a"]', "7", "", None]
    frame = spark.createDataFrame([(i, s) for i, s in enumerate(sources)], "n int, source string")
    valid = {r["n"] for r in frame.where(W.source_is_object(F.col("source"))).collect()}
    assert valid == {0, 1}
    rows = [(1, i, None, None, "index", "wiki", "page", i, s) for i, s in enumerate(sources)]
    events = W.line_events(spark.createDataFrame(rows, WRITE_LOG_SCHEMA_DDL))
    assert {r["doc_id"]: r["title"]["val"] for r in events.collect()} == {0: "b", 1: "c"}


def test_an_unfinished_base_is_written_again(spark, frames):
    docs, ops = frames
    log_dir, work = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="apply-")
    ops.coalesce(1).write.parquet(f"{log_dir}/p")
    os.makedirs(f"{work}/base/_temporary")  # what a crash during the first write leaves
    S.start_apply(spark, docs, f"{log_dir}/*", work).awaitTermination()
    assert as_set(S.current_collection(spark, work)) == brute_force(SNAPSHOT, LOG)


def test_writes_count_even_if_their_source_is_cut_off(spark):
    rows = [(1, 0, None, None, "index", "wiki", "page", 5, '{"title": "cut'), (1, 1, None, None, "update", "wiki", "page", 5, '{"views": 1}')]
    counts = W.write_counts(spark.createDataFrame(rows, WRITE_LOG_SCHEMA_DDL)).collect()
    assert [(r["doc_id"], r["n_writes"], r["n_updates"]) for r in counts] == [(5, 2, 1)]
