"""Plan checks: no Python in the hot path, top-k without a full sort, pushed filters."""

import tempfile

from pyspark.sql import functions as F

from seekframe.functions import text as T
from seekframe.operators import conditions as C
from seekframe.operators.search import SearchRequest, search
from seekframe.plans import search_jobs as S
from seekframe.plans import writelog_jobs as WL
from seekframe.operators import writelog as W
from seekframe.sources import tables
from seekframe.sources.collections import Collection


def plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_search_plans_use_top_k_and_no_python(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    for job in (S.flagship_search, S.relevance_top_k, S.custom_query, S.paginate, S.hits_with_total):
        p = plan(job(spark, base))
        assert "TakeOrderedAndProject" in p, job.__name__
        assert "Python" not in p, job.__name__


def test_key_lookup_is_pushed_to_the_scan(spark, data_dir):
    p = plan(S.get_by_id(spark, f"{data_dir}/sf0.01"))
    assert "EqualTo(doc_id,7000000000001)" in p and "EqualTo(index_name,wiki)" in p


def test_scan_reads_only_needed_columns(spark, data_dir):
    p = plan(S.scan_two_collections(spark, f"{data_dir}/sf0.01"))
    assert "body" not in p.split("ReadSchema:")[1].split("\n")[0]
    assert "index_name" in p.split("PushedFilters:")[1].split("\n")[0]


def test_replay_moves_documents_and_log_once_each(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    df = W.apply_log(tables.documents(spark, base), tables.write_log(spark, base))
    p = plan(df)
    assert "Python" not in p
    assert p.count("hashpartitioning(index_name") == 2
    # Bodies of stored documents are joined, not aggregated: the aggregates stand above the log's scan alone.
    assert p.count("Aggregate (") == 2


def test_job_outputs_have_documented_columns(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    assert S.flagship_search(spark, base).columns == ["rank", "doc_id", "score", "total_hits"]
    assert WL.hot_documents(spark, base).columns == ["rank", "index_name", "doc_type", "doc_id", "n_writes", "n_updates"]


def test_saved_tokens_answer_searches_without_the_texts(spark, data_dir):
    docs = tables.documents(spark, f"{data_dir}/sf0.01")
    saved = tempfile.mkdtemp(prefix="tokens-") + "/docs"
    T.with_tokens(docs, ["title", "body"]).write.parquet(saved)
    common = docs.select(F.explode(T.tokens(F.col("body"))).alias("t")).groupBy("t").count().orderBy(F.desc("count"), "t").first()["t"]
    request = SearchRequest(query=C.BoolQuery(must=(C.match("body", f"{common} lill"),), should=(C.match("title", "lill"),)))
    found = [search(Collection(df), request) for df in (docs, spark.read.parquet(saved))]
    pages = [r.page_rows().select("rank", "doc_id", F.round("_score", 6)) for r in found]
    assert pages[0].collect() == pages[1].collect() and pages[0].count() == 10
    assert found[0].total() == found[1].total()
    assert found[0].hits.columns == found[1].hits.columns
    read = plan(pages[1]).split("ReadSchema:")[1].split("\n")[0]
    assert "_tokens_body" in read and ",body:" not in read and "<body:" not in read


def test_saving_a_document_moves_no_others(spark, data_dir):
    docs = tables.documents(spark, f"{data_dir}/sf0.01")
    key = {"index_name": "wiki", "doc_type": "page", "doc_id": 7000000000001}
    changed = W.save_document(docs, key | {"title": "New"})
    assert "Exchange" not in plan(changed)
    assert [r["title"] for r in changed.where("doc_id = 7000000000001 and index_name = 'wiki' and doc_type = 'page'").collect()] == ["New"]
