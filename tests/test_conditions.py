"""Condition semantics on a small collection with odd rows (nulls, empty lists, case)."""

import pytest
from pyspark.sql import functions as F

from seekframe.functions import text as T
from seekframe.operators import conditions as C
from seekframe.operators.search import Highlight, Page, SearchRequest, SortKey, search
from seekframe.sources.collections import Collection

# Made-up articles for the test, with a null status, views and tags, an empty
# tag list, a null body and mixed letter case.
ARTICLES = [
    (1, "post", "Quick brown fox", "The quick brown fox jumps", "Live", 10, ["pets", "wild"]),
    (2, "post", "Lazy dog", "A brown, quick dog. Quick!", "live", 20, ["pets"]),
    (3, "note", "Fox news", "Foxes and a fox", "draft", 15, []),
    (4, "note", "Café", 'Say "quick brown" twice', None, None, None),
    (5, "post", "Empty", None, "draft", 30, ["misc"]),
]
SCHEMA = "id long, _type string, title string, body string, status string, views int, tags array<string>"


@pytest.fixture(scope="module")
def articles(spark):
    df = spark.createDataFrame(ARTICLES, SCHEMA)
    return Collection(df, key=("id",), text_fields=frozenset({"title", "body"}), type_column="_type")


def ids(coll, query):
    return sorted(r["id"] for r in coll.df.filter(C.filter_predicate(coll, query)).select("id").collect())


@pytest.mark.parametrize("cond,expected", [
    (C.term("body", "fox"), [1, 3]),
    (C.term("status", "LIVE"), [1, 2]),
    (C.term("tags", "pets"), [1, 2]),
    (C.prefix("body", "ju"), [1]),
    (C.wildcard("body", "f?x*"), [1, 3]),
    (C.regexp("status", "L.*"), [1]),
    (C.range_("views", "10#30"), [2, 3]),
    (C.range_("views", "#15"), [1]),
    (C.range_("views", "15#"), [2, 5]),
    (C.range_("status", "KITE#Lot"), [1, 2]),
    (C.Condition("status", "live", "term", case_sensitive=True), [2]),
    (C.Condition("status", "L", "prefix", case_sensitive=True), [1]),
    (C.Condition("status", "A#Z", "range", case_sensitive=True), [1]),
    (C.BoolQuery(should=(C.term("views", 30), C.BoolQuery(must=(C.term("body", "fox"),), must_not=(C.term("tags", "wild"),)))), [3, 5]),
    (C.match("body", "dog fox"), [1, 2, 3]),
    (C.match("body", "DOG"), [2]),
    (C.match("body", "..."), []),
    (C.match_phrase("body", "quick brown"), [1, 4]),
    (C.multi_match("title,body", "lazy twice"), [2, 4]),
    (C.multi_match(" body ", "jumps"), [1]),
    (C.query_string("body", "+quick -dog"), [1, 4]),
    (C.query_string("body", "jumps foxes"), [1, 3]),
    (C.query_string("body", 'title:lazy "brown fox"'), [1, 2]),
])
def test_single_condition(articles, cond, expected):
    assert ids(articles, C.BoolQuery(must=(cond,))) == expected


def test_must_not_keeps_null_fields(articles):
    assert ids(articles, C.BoolQuery(must_not=(C.term("status", "draft"),))) == [1, 2, 4]


def test_should_is_optional_beside_must(articles):
    q = C.BoolQuery(must=(C.term("body", "quick"),), should=(C.term("body", "fox"),))
    assert ids(articles, q) == [1, 2, 4]


def test_should_alone_needs_one(articles):
    q = C.BoolQuery(should=(C.term("body", "fox"), C.term("title", "lazy")))
    assert ids(articles, q) == [1, 2, 3]


def test_must_and_must_not_partition(articles):
    cond = C.term("body", "quick")
    a = ids(articles, C.BoolQuery(must=(cond,)))
    b = ids(articles, C.BoolQuery(must_not=(cond,)))
    assert sorted(a + b) == [1, 2, 3, 4, 5] and not set(a) & set(b)


def test_bm25_ranking(articles):
    res = search(articles, SearchRequest(query=C.BoolQuery(must=(C.match("body", "quick"),))))
    rows = [(r["id"], round(r["_score"], 6)) for r in res.page_rows().orderBy("rank").collect()]
    assert rows == [(2, 0.475567), (4, 0.373659), (1, 0.341167)]


def test_match_all_overrides_everything(articles):
    q = C.BoolQuery(must=(C.term("body", "nothing"),), must_not=(C.match_all(),))
    res = search(articles, SearchRequest(query=q))
    assert res.total() == 5


def test_shared_value_fills_only_missing_values(articles):
    q = C.fill_shared_value(C.BoolQuery(should=(C.term("body"), C.term("title", "lazy"))), "fox")
    assert [c.value for c in q.should] == ["fox", "lazy"]
    with pytest.raises(C.RequestError):
        C.fill_shared_value(C.BoolQuery(must=(C.term("body"),)), None)


@pytest.mark.parametrize("bad", ["5", "1#2#3", None])
def test_range_needs_two_parts(articles, bad):
    with pytest.raises(C.RequestError):
        C.filter_predicate(articles, C.BoolQuery(must=(C.range_("views", bad),)))


def test_unknown_query_type_refused():
    with pytest.raises(C.RequestError):
        C.Condition("body", "x", "fuzzy")


def test_no_conditions_refused(articles):
    with pytest.raises(C.RequestError):
        C.filter_predicate(articles, C.BoolQuery())


def test_page_defaults_and_refusals():
    assert (Page(None, None).number(), Page(None, None).size()) == (1, 20)
    assert (Page(0, -3).offset(), Page(3, 7).offset()) == (0, 14)
    with pytest.raises(C.RequestError):
        Page(-1, 10).number()


def test_sort_direction_parsing():
    assert SortKey.parse("v", "DESC").descending and not SortKey.parse("v", None).descending
    with pytest.raises(C.RequestError):
        SortKey.parse("v", "down")


def test_pages_partition_sorted_hits(articles):
    orders = (SortKey("views", True),)
    q = C.BoolQuery(must=(C.match_all(),))
    seen = []
    for n in (1, 2, 3):
        page = search(articles, SearchRequest(query=q, orders=orders, page=Page(n, 2))).page_rows()
        seen += [r["id"] for r in page.orderBy("rank").collect()]
    # views desc, nulls last, id breaking ties.
    assert seen == [5, 2, 3, 1, 4]


def test_array_sort_uses_min_ascending_and_max_descending(articles):
    q = C.BoolQuery(must=(C.match_all(),))
    asc = search(articles, SearchRequest(query=q, orders=(SortKey("tags"),), page=Page(1, 10))).page_rows()
    desc = search(articles, SearchRequest(query=q, orders=(SortKey("tags", True),), page=Page(1, 10))).page_rows()
    assert [r["id"] for r in asc.orderBy("rank").collect()] == [5, 1, 2, 3, 4]
    assert [r["id"] for r in desc.orderBy("rank").collect()] == [1, 2, 5, 3, 4]


def test_highlight_keeps_text_and_tags_matches(spark):
    df = spark.createDataFrame([("Track, TRACK-side track's",), (None,), ("no match",)], "t string")
    out = [r[0] for r in df.select(T.highlight(F.col("t"), ["track"], "<em>", "</em>")).collect()]
    assert out == ["<em>Track</em>, <em>TRACK</em>-side <em>track</em>'s", None, "no match"]
    assert out[0].replace("<em>", "").replace("</em>", "") == "Track, TRACK-side track's"


def test_tokens_split_on_combining_marks_and_punctuation(spark):
    # "e" followed by a combining acute accent, and a number with a dot.
    text = "Café don't 3.14 ÉTÉ"
    row = spark.createDataFrame([(text,)], "t string").select(T.tokens(F.col("t"))).first()[0]
    assert row == ["cafe", "don", "t", "3", "14", "\u00e9t\u00e9"]
    assert T.query_tokens(text) == row


def test_wildcard_escapes_like_characters():
    assert T.wildcard_to_like("a%b_c*d?") == "a\\%b\\_c%d_"


def test_query_string_treats_and_or_not_as_words():
    bq = C.query_string_to_bool("body", "quick AND fox")
    assert [c.value for c in bq.should] == ["quick", "AND", "fox"] and not bq.must


def test_union_of_stored_collections_tags_rows(spark):
    from seekframe.sources.collections import union_collections

    a = spark.createDataFrame([(1, "x")], "id long, title string")
    b = spark.createDataFrame([(2, 5)], "id long, views int")
    out = union_collections({"first": a, "second": b})
    rows = sorted((r["id"], r["index_name"], r["title"], r["views"]) for r in out.collect())
    assert rows == [(1, "first", "x", None), (2, "second", None, 5)]


@pytest.fixture(scope="module")
def scores(spark):
    df = spark.createDataFrame([(1, "Red fox", [1, 9]), (2, "red", [4]), (3, None, None)], "id long, Title string, marks array<int>")
    return Collection(df, key=("id",), text_fields=frozenset({"Title"}))


@pytest.mark.parametrize("cond,expected", [
    (C.term("marks", 4), [2]),
    (C.range_("marks", "3#8"), [2]),  # one element must lie between both bounds
    (C.query_string("marks", "Title:FOX"), [1]),
])
def test_arrays_of_numbers_and_field_names_in_capitals(scores, cond, expected):
    assert ids(scores, C.BoolQuery(must=(cond,))) == expected


@pytest.mark.parametrize("cond", [
    C.term("id", "abc"), C.range_("marks", "low#3"), C.query_string("Title", "fox~2"), C.query_string("Title", "(red fox"),
    C.query_string("Title", 'red "fox'), C.Condition("Title", "Red", "term", case_sensitive=True),
])
def test_bad_values_and_syntax_are_refused_when_planned(scores, cond):
    with pytest.raises(C.RequestError):
        C.filter_predicate(scores, C.BoolQuery(must=(cond,)))


def test_search_highlights_what_its_conditions_match(articles):
    request = SearchRequest(
        query=C.BoolQuery(must=(C.match("body", "quick"),), should=(C.prefix("body", "fo"), C.term("title", "dog")),
                          must_not=(C.term("body", "jumped"),)),
        orders=(SortKey("id"),), highlight=Highlight("body"))
    assert [(r["id"], r["body"]) for r in search(articles, request).page_rows().collect()] == [
        (1, "The <b>quick</b> brown <b>fox</b> jumps"),
        (2, "A brown, <b>quick</b> dog. <b>Quick</b>!"),
        (4, 'Say "<b>quick</b> brown" twice'),
    ]
    with pytest.raises(C.RequestError):
        search(articles, SearchRequest(query=request.query, highlight=Highlight("status")))
