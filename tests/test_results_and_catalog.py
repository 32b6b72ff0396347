"""Jobs without a DuckDB statement: checked by their laws on the odd tables."""

import json

import pytest
from pyspark.sql import functions as F
from seekframe.operators.lookups import multi_get
from seekframe.plans import search_jobs as S
from seekframe.plans import writelog_jobs as WL
from seekframe.sources import tables


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_highlight_removing_tags_restores_titles(spark, odd):
    out = S.highlight(spark, odd)
    docs = tables.documents(spark, odd).select("doc_id", "title")
    rows = out.join(docs, "doc_id").collect()
    assert rows
    for r in rows:
        assert r["title_hl"].replace("<em>", "").replace("</em>", "") == r["title"]
        assert "<em>" in r["title_hl"]


def test_highlighted_page_is_sorted_by_views(spark, odd):
    rows = S.highlighted_result_page(spark, odd).orderBy("rank").collect()
    views = [r["views"] for r in rows]
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    nonnull = [v for v in views if v is not None]
    assert nonnull == sorted(nonnull, reverse=True)
    assert all("<b>" in r["title_hl"] for r in rows)


def test_json_results_write_whole_prices_as_integers(spark, odd):
    rows = S.json_results(spark, odd).collect()
    docs = {r["doc_id"]: r for r in tables.documents(spark, odd).filter("index_name = 'catalog'").collect()}
    assert len(rows) == len(docs)
    for r in rows:
        parsed = json.loads(r["json"])
        price = docs[r["doc_id"]]["price"]
        if price is None:
            assert parsed.get("price") is None
        elif price == int(price):
            assert isinstance(parsed["price"], int) and parsed["price"] == int(price)
            assert f'"price":{int(price)}' in r["json"].replace(" ", "")
        else:
            assert parsed["price"] == price


def test_export_round_trips_stored_values(spark, odd):
    rows = {r["doc_id"]: json.loads(r["json"]) for r in S.export_collection_json(spark, odd).collect()}
    docs = tables.documents(spark, odd).collect()
    assert len(rows) == len(docs)
    for d in docs:
        j = rows[d["doc_id"]]
        assert j.get("title") == d["title"] and j.get("body") == d["body"]
        assert j.get("tags") == (list(d["tags"]) if d["tags"] is not None else None)


def _doc_key(r):
    return (r["index_name"], r["doc_type"], r["title"] or "", r["body"] or "")


def test_save_auto_id_gives_stable_distinct_new_ids(spark, odd):
    a = WL.save_auto_id(spark, odd).collect()
    b = WL.save_auto_id(spark, odd).collect()
    existing = {r["doc_id"] for r in tables.documents(spark, odd).select("doc_id").collect()}
    ids_a = [r["doc_id"] for r in a]
    assert len(ids_a) == len(set(ids_a)) and None not in ids_a
    assert not set(ids_a) & existing
    assert sorted((_doc_key(r), r["doc_id"]) for r in a) == sorted((_doc_key(r), r["doc_id"]) for r in b)


def test_deleted_plus_kept_rows_are_the_snapshot(spark, odd):
    kept = WL.delete_by_id(spark, odd).count()
    ops = tables.write_log(spark, odd).filter((F.col("action") == "delete") & F.col("doc_id").isNotNull())
    docs = tables.documents(spark, odd)
    deleted = docs.join(ops.select("index_name", "doc_type", "doc_id").distinct(),
                        ["index_name", "doc_type", "doc_id"], "left_semi").count()
    assert kept + deleted == docs.count()


def test_listed_ids_are_found_at_each_position(spark):
    docs = spark.createDataFrame([(1, "wiki", "a"), (2, "wiki", "b"), (1, "forum", "a")], "doc_id long, index_name string, doc_type string")

    def found(ids, doc_type=None):
        return sorted((r["position"], r["doc_id"]) for r in multi_get(docs, "wiki", doc_type, ids).collect())

    assert found([2, None, 1, 7, 2]) == [(0, 2), (2, 1), (4, 2)]
    assert found([2, 1], "a") == [(1, 1)]
    assert found([]) == []
