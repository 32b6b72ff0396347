"""Pages that go on from the last hit, many searches in one scan, and collections split by name. All rows are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import oracle
from seekframe.operators import conditions as C
from seekframe.operators.search import Highlight, Page, SearchRequest, SortKey, multi_search, search
from seekframe.sources.collections import Collection
from seekframe.sources.tables import DOC_SCHEMA_DDL
from test_plans import plan

ALL = C.BoolQuery(must=(C.match_all(),))


@pytest.fixture(scope="module")
def coll(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["wiki", "forum"]), "page", rng.choice([None, "Red fox", "red hen", "blue"]), "a fox", rng.choice([None, "de", "en"]),
             None, rng.choice([None, [], ["b", "a"], ["c"]]), rng.choice([None, 1, 2]), None, None, None) for i in range(60)]
    return Collection(spark.createDataFrame(rows, DOC_SCHEMA_DDL).repartition(5))


def test_pages_join_without_gaps_or_repeats(coll):
    order = (SortKey("lang"), SortKey("tags", True), SortKey("views", True))
    whole = [r["doc_id"] for r in search(coll, SearchRequest(query=ALL, orders=order, page=Page(1, 100))).page_rows().orderBy("rank").collect()]
    seen, last = [], None
    while True:
        rows = search(coll, SearchRequest(query=ALL, orders=order, page=Page(1, 17), after=last)).page_rows().orderBy("rank").collect()
        if not rows:
            break
        seen += [r["doc_id"] for r in rows]
        last = rows[-1].asDict()
    assert seen == whole and len(seen) == 60


def test_reading_on_needs_a_sort(coll):
    with pytest.raises(C.RequestError):
        search(coll, SearchRequest(query=ALL, after={"doc_id": 1}))


REQUESTS = [
    SearchRequest(query=C.BoolQuery(must=(C.match("title", "red"),)), orders=(SortKey("views", True),), page=Page(2, 7), index_names=("wiki",)),
    SearchRequest(query=C.BoolQuery(must_not=(C.term("lang", "en"),)), orders=(SortKey("tags"),), page=Page(1, 9)),
    SearchRequest(query=C.BoolQuery(must=(C.match("title", "fox red"),)), highlight=Highlight("title")),
]


def test_many_searches_give_the_pages_of_single_ones(coll):
    columns = ("rank", "doc_id", "title", "_score")
    together = multi_search(coll, REQUESTS)
    for number, request in enumerate(REQUESTS, start=1):
        alone = oracle.spark_rows(search(coll, request).page_rows().select(*columns))
        assert alone and oracle.spark_rows(together.where(F.col("request") == number).select(*columns)) == alone


def test_many_sorted_searches_share_one_scan(coll, spark, tmp_path):
    coll.df.write.parquet(f"{tmp_path}/docs")
    stored = Collection(spark.read.parquet(f"{tmp_path}/docs"))
    text = plan(multi_search(stored, REQUESTS[:2]).select("request", "rank", "doc_id"))
    assert text.count("Scan parquet") == 2  # named once in the tree and once in its details
    assert "WindowGroupLimit" in text


def test_page_and_total_from_one_pass(coll):
    result = search(coll, SearchRequest(query=ALL, orders=(SortKey("views"),), page=Page(3, 8)))
    rows = result.page_with_total().select("rank", "doc_id", "total_hits")
    assert oracle.spark_rows(rows) == oracle.spark_rows(result.page_rows().select("rank", "doc_id", F.lit(60)))
