"""Compaction that stops midway, repeated runs, and logs with repeated JSON keys. All rows are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

import oracle
from seekframe.operators import corpus, results, versions
from seekframe.operators import writelog as W
from seekframe.plans import writelog_jobs as WL
from seekframe.sources.tables import DOC_SCHEMA_DDL, WRITE_LOG_SCHEMA_DDL
from seekframe.streaming import write_log as S

DOCS = [(i, "wiki", "page", f"title {i}", "old text", "en", None, ["a"], i, 1.5, ("ann", None), None) for i in range(6)]


def line(batch, action, doc_id, source=None):
    return (batch, 0, f"2026-01-{batch:02d} 00:00:00", "2026-03-01 00:00:00", action, "wiki", "page", doc_id, source)


LINES = [
    line(1, "update", 1, '{"title": "new"}'), line(2, "delete", 2), line(3, "index", 9, '{"body": "made"}'), line(4, "update", 77, '{"body": "x"}'),
    line(5, "index", 2, '{"title": "back", "title": "again"}'), line(6, "update", 3, '{"title": "title 3", "author": null}'), line(7, "delete", 9)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, DOC_SCHEMA_DDL)


@pytest.fixture(scope="module")
def lines(spark):
    names = WRITE_LOG_SCHEMA_DDL.replace("timestamp", "string")
    return spark.createDataFrame(LINES, names).withColumns({c: F.col(c).cast("timestamp") for c in ("issued_at", "received_at")})


def test_collection_reads_right_wherever_compaction_stops(spark, docs, lines, tmp_path, monkeypatch):
    folder, want = str(tmp_path), oracle.spark_rows(W.apply_log(docs, lines))
    versions.create(docs, folder)
    # The later half is saved first: late lines take their place all the same.
    versions.add_changes(lines.where("batch_id > 3"), folder)
    versions.add_changes(lines.where("batch_id <= 3"), folder)
    publish, save = versions.publish, versions.save_state

    def stop(*_):
        raise KeyboardInterrupt

    for step in ("save_state", "publish"):
        monkeypatch.setattr(versions, step, stop)
        with pytest.raises(KeyboardInterrupt):
            versions.compact(spark, folder)
        assert oracle.spark_rows(versions.read(spark, folder)) == want
        monkeypatch.setattr(versions, "publish", publish)
        monkeypatch.setattr(versions, "save_state", save)
    assert versions.compact(spark, folder)
    assert versions.current(spark, folder).changes == [] and oracle.spark_rows(versions.read(spark, folder)) == want
    assert not versions.compact(spark, folder)
    versions.create(docs.limit(0), folder)
    versions.add_changes(lines.where("batch_id = 1"), folder)
    assert oracle.spark_rows(versions.read(spark, folder)) == want


def test_refreshed_tokens_equal_new_ones(docs, lines):
    changes, tokens = W.merge_events(W.line_events(lines)), corpus.token_table(docs)
    want = oracle.spark_rows(corpus.token_table(W.apply_log(docs, lines)).select("index_name", "doc_type", "doc_id", "field", "tokens", "n_tokens"))
    once = corpus.refresh_tokens(tokens, changes)
    assert oracle.spark_rows(once) == want and oracle.spark_rows(corpus.refresh_tokens(once, changes)) == want


def test_differences_lead_from_one_state_to_the_other(docs, lines):
    found = {r["doc_id"]: (r["change"], r["changed_fields"]) for r in W.log_differences(docs, lines).collect()}
    changed = ["author", "body", "price", "tags", "title", "views"]
    assert found == {1: ("changed", ["title"]), 2: ("changed", sorted([*changed, "lang"])), 3: ("changed", ["author"])}


def test_stream_keeps_documents_with_repeated_keys(spark, docs, lines, tmp_path):
    fresh = spark.newSession()
    fresh.conf.set("spark.sql.session.timeZone", "UTC")
    lines.write.parquet(f"{tmp_path}/log")
    S.start_apply(fresh, fresh.createDataFrame(DOCS, DOC_SCHEMA_DDL), f"{tmp_path}/log", f"{tmp_path}/work").awaitTermination()
    assert oracle.spark_rows(S.current_collection(spark, f"{tmp_path}/work")) == oracle.spark_rows(W.apply_log(docs, lines))


def test_documents_without_ids_are_appended_once(spark, data_dir, tmp_path):
    folder = f"{tmp_path}/collection"
    new = WL.save_auto_id(spark, f"{data_dir}/sf0.001", folder).count()
    first = spark.read.parquet(folder).count()
    WL.save_auto_id(spark, f"{data_dir}/sf0.001", folder)
    assert new > 0 and first == new and spark.read.parquet(folder).count() == first


def test_numbers_in_json_read_back(spark):
    values = [900.0, 0.1, 1e19, 2.0**63, 1e40, -5.0, 1e-7, 12345678.5, None, float("nan")]
    frame = spark.createDataFrame([(v, "a}") for v in values], "price double, title string")
    for value, row in zip(values, frame.select(results.json_document({"title": F.col("title")}, {"price": F.col("price")}).alias("j")).collect(), strict=True):
        price = json.loads(row["j"]).get("price")
        assert json.loads(row["j"])["title"] == "a}"
        if value is None or value != value:
            assert price is None
        else:
            assert float(price) == value and isinstance(price, int) == value.is_integer()
    assert frame.select(results.json_document({"x": F.lit(None)}, {"price": F.lit(2.0)})).first()[0] == '{"price":2}'
