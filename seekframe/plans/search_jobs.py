"""Search jobs over the document store's snapshot.

Each job takes a SparkSession and the folder holding the store's tables and
returns a DataFrame. The SQL constants beside them state the same results in
DuckDB's dialect (over views named like the tables) and are used by the
tests as independent oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from seekframe.functions import text as T
from seekframe.operators import conditions as C
from seekframe.operators import corpus, lookups, results
from seekframe.operators.ranking import saved_stats
from seekframe.operators.ranks import global_rank
from seekframe.operators.search import (
    Highlight,
    Page,
    SearchRequest,
    SortKey,
    multi_search,
    search,
    sort_columns,
)
from seekframe.session import is_written, new_location
from seekframe.sources import tables
from seekframe.sources.collections import Collection, scan_collections, scan_doc_types

# DuckDB spelling of the analyser: lower-case, then runs of letters or digits.
TOKENS_BODY = "regexp_extract_all(lower(coalesce(body, '')), '[\\p{L}\\p{N}]+')"
TOKENS_TITLE = "regexp_extract_all(lower(coalesce(title, '')), '[\\p{L}\\p{N}]+')"


def doc_collection(spark: SparkSession, base_dir: str) -> Collection:
    return Collection(tables.documents(spark, base_dir))


def _ids(coll: Collection, cond) -> DataFrame:
    return coll.df.filter(C.filter_predicate(coll, C.BoolQuery(must=(cond,)))).select("doc_id")


# ---------------------------------------------------------------------------
# Ranked search


FLAGSHIP_WORDS = "haith loost"
FLAGSHIP_REQUEST = SearchRequest(
    query=C.BoolQuery(must=(C.match("body", FLAGSHIP_WORDS),), must_not=(C.term("status", "draft"),)),
    page=Page(1, 5),
)


def flagship_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five bodies most relevant to 'haith loost' that are not drafts, with the hit total."""
    res = search(doc_collection(spark, base_dir), FLAGSHIP_REQUEST)
    total = res.total()
    return res.page_rows().select(
        "rank", "doc_id", F.col("_score").alias("score"), F.lit(total).cast("bigint").alias("total_hits")
    )


def search_with_token_index(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The flagship search on saved tokens: one pass over them, and no text is read.

    The tokens are saved in ``folder`` with the frequency of each, unless an earlier search left them there.
    """
    folder = folder or new_location(spark, "searchable")
    tokens, frequencies, lengths = (f"{folder}/{part}" for part in ("tokens", "frequencies", "lengths"))
    if not is_written(spark, tokens):
        table = corpus.token_table(tables.documents(spark, base_dir), keep=("index_name", "doc_type", "status"))
        table.write.mode("overwrite").partitionBy("field").parquet(tokens)
    saved = spark.read.parquet(tokens)
    for part, made in ((frequencies, corpus.token_frequencies), (lengths, corpus.token_lengths)):
        if not is_written(spark, part):
            made(saved).write.mode("overwrite").parquet(part)
    bodies = saved.where("field = 'body'").withColumnRenamed("tokens", T.token_column("body"))
    needs = C.ScoreNeeds({("body", word) for word in T.query_tokens(FLAGSHIP_WORDS)})
    stats = saved_stats(spark.read.parquet(frequencies), spark.read.parquet(lengths), needs)
    res = search(Collection(bodies), FLAGSHIP_REQUEST, stats=stats)
    return res.page_with_total().select("rank", "doc_id", F.col("_score").alias("score"), "total_hits")


def _bm25_sql(tokens: list[str], where: str) -> str:
    dfs = ", ".join(f"count(*) FILTER (WHERE list_contains(toks, '{t}')) AS df_{i}" for i, t in enumerate(tokens))
    terms = " + ".join(
        f"ln(1 + (s.n - s.df_{i} + 0.5) / (s.df_{i} + 0.5)) * len(list_filter(toks, lambda x: x = '{t}')) * 2.2"
        f" / (len(list_filter(toks, lambda x: x = '{t}')) + 1.2 * (0.25 + 0.75 * len(toks) / s.avgdl))"
        for i, t in enumerate(tokens)
    )
    any_tok = " OR ".join(f"list_contains(toks, '{t}')" for t in tokens)
    return f"""
WITH d AS (SELECT doc_id, status, {TOKENS_BODY} AS toks FROM doc_snapshot),
s AS (SELECT count(*) FILTER (WHERE len(toks) > 0) AS n,
             avg(len(toks)) FILTER (WHERE len(toks) > 0) AS avgdl, {dfs} FROM d),
h AS (SELECT d.doc_id, {terms} AS score FROM d, s WHERE ({any_tok}) AND {where}),
r AS (SELECT row_number() OVER (ORDER BY round(score, 6) DESC, doc_id) AS rank, doc_id, score FROM h)
"""


# Top five by BM25 for 'haith loost', drafts excluded, with the number of hits.
FLAGSHIP_SEARCH_SQL = _bm25_sql(["haith", "loost"], "(status IS NULL OR lower(status) <> 'draft')") + """
SELECT CAST(rank AS INTEGER) AS rank, doc_id, score, (SELECT count(*) FROM h) AS total_hits
FROM r WHERE rank <= 5
"""


def relevance_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents most relevant to 'lill track' by BM25 (no sort, no page)."""
    req = SearchRequest(query=C.BoolQuery(must=(C.match("body", "lill track"),)))
    res = search(doc_collection(spark, base_dir), req)
    return res.page_rows().select("rank", "doc_id", F.col("_score").alias("score"))


# Ten best documents by BM25 for 'lill track'.
RELEVANCE_TOP_K_SQL = _bm25_sql(["lill", "track"], "TRUE") + """
SELECT CAST(rank AS INTEGER) AS rank, doc_id, score FROM r WHERE rank <= 10
"""


# ---------------------------------------------------------------------------
# Single conditions


def term_body(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose body holds the token 'boot' (value 'Boot' lower-cased, not split)."""
    return _ids(doc_collection(spark, base_dir), C.term("body", "Boot"))


# Documents whose body has the token 'boot'.
TERM_BODY_SQL = f"SELECT doc_id FROM doc_snapshot WHERE list_contains({TOKENS_BODY}, 'boot')"


def term_keyword(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose status equals 'PUBLISHED' with case folded on both sides, untrimmed."""
    coll = doc_collection(spark, base_dir)
    return coll.df.filter(C.filter_predicate(coll, C.BoolQuery(must=(C.term("status", "PUBLISHED"),)))).select(
        "doc_id", "status"
    )


# Documents whose lower-cased status is exactly 'published'.
TERM_KEYWORD_SQL = "SELECT doc_id, status FROM doc_snapshot WHERE lower(status) = 'published'"


def most_common_tag(docs: DataFrame) -> str | None:
    """The lower-cased tag held by the most documents (ties: the smaller string)."""
    row = (
        docs.select("doc_id", F.explode(F.array_distinct(F.transform("tags", lambda t: F.lower(t)))).alias("tag"))
        .filter(F.col("tag").isNotNull())
        .groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("tag"))
        .limit(1)
        .first()
    )
    return row["tag"] if row else None


def term_array(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with a tag equal (case folded) to the most widely held tag."""
    coll = doc_collection(spark, base_dir)
    tag = most_common_tag(coll.df)
    if tag is None:
        return coll.df.limit(0).select("doc_id", F.lit(None).cast("string").alias("tag"))
    pred = C.filter_predicate(coll, C.BoolQuery(must=(C.term("tags", tag),)))
    return coll.df.filter(pred).select("doc_id", F.lit(tag).alias("tag"))


# Documents holding the most common lower-cased tag.
TERM_ARRAY_SQL = """
WITH t AS (SELECT DISTINCT doc_id, lower(unnest(tags)) AS tag FROM doc_snapshot),
top AS (SELECT tag FROM t WHERE tag IS NOT NULL GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 1)
SELECT DISTINCT t.doc_id, top.tag FROM t JOIN top ON t.tag = top.tag
"""


def prefix_body(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with a body token starting with 'tau'."""
    return _ids(doc_collection(spark, base_dir), C.prefix("body", "tau"))


# Documents with a body token starting with 'tau'.
PREFIX_BODY_SQL = f"SELECT doc_id FROM doc_snapshot WHERE len(list_filter({TOKENS_BODY}, lambda x: starts_with(x, 'tau'))) > 0"


def wildcard_body(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with a whole body token matching 't?a*'."""
    return _ids(doc_collection(spark, base_dir), C.wildcard("body", "t?a*"))


# Documents with a body token matching t?a* as a whole.
WILDCARD_BODY_SQL = f"SELECT doc_id FROM doc_snapshot WHERE len(list_filter({TOKENS_BODY}, lambda x: x LIKE 't_a%')) > 0"


def regexp_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose status matches 'pub.*' as a whole, case kept."""
    return _ids(doc_collection(spark, base_dir), C.regexp("status", "pub.*"))


# Documents whose status fully matches pub.*
REGEXP_STATUS_SQL = "SELECT doc_id FROM doc_snapshot WHERE regexp_full_match(status, 'pub.*')"


def range_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with 100 < views < 1000."""
    coll = doc_collection(spark, base_dir)
    pred = C.filter_predicate(coll, C.BoolQuery(must=(C.range_("views", "100#1000"),)))
    return coll.df.filter(pred).select("doc_id", "views")


# Documents with views strictly between 100 and 1000.
RANGE_VIEWS_SQL = "SELECT doc_id, views FROM doc_snapshot WHERE views > 100 AND views < 1000"


def range_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents created strictly between 2024-01-01 and 2025-01-01 (UTC)."""
    coll = doc_collection(spark, base_dir)
    pred = C.filter_predicate(coll, C.BoolQuery(must=(C.range_("created_at", "2024-01-01#2025-01-01"),)))
    return coll.df.filter(pred).select("doc_id", "created_at")


# Documents created strictly inside 2024 (UTC).
RANGE_DATES_SQL = """
SELECT doc_id, created_at FROM doc_snapshot
WHERE created_at > TIMESTAMPTZ '2024-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""


def match_body(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose body shares a token with 'lill Track'."""
    return _ids(doc_collection(spark, base_dir), C.match("body", "lill Track"))


# Documents whose body has token lill or track.
MATCH_BODY_SQL = f"SELECT doc_id FROM doc_snapshot WHERE list_has_any({TOKENS_BODY}, ['lill', 'track'])"


def match_phrase_body(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose body has the tokens 'lill track' adjacent and in order."""
    return _ids(doc_collection(spark, base_dir), C.match_phrase("body", "lill track"))


# Documents whose body token sequence contains lill followed by track.
MATCH_PHRASE_BODY_SQL = f"""
SELECT doc_id FROM doc_snapshot
WHERE contains(' ' || array_to_string({TOKENS_BODY}, ' ') || ' ', ' lill track ')
"""


def most_common_first_name_token(docs: DataFrame) -> str | None:
    """The first token of the most documents' author names (ties: the smaller string)."""
    first = F.try_element_at(T.tokens(F.col("author.name")), F.lit(1))
    row = (
        docs.select(first.alias("tok")).filter(F.col("tok").isNotNull())
        .groupBy("tok").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("tok")).limit(1).first()
    )
    return row["tok"] if row else None


def match_nested_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word match on the author's name, addressed as 'author.name'."""
    coll = doc_collection(spark, base_dir)
    tok = most_common_first_name_token(coll.df)
    if tok is None:
        return coll.df.limit(0).select("doc_id", F.col("author.name").alias("name"))
    pred = C.filter_predicate(coll, C.BoolQuery(must=(C.match("author.name", tok),)))
    return coll.df.filter(pred).select("doc_id", F.col("author.name").alias("name"))


# Documents whose author name has the most common first name token.
MATCH_NESTED_FIELD_SQL = """
WITH a AS (SELECT doc_id, author.name AS name,
                  regexp_extract_all(lower(coalesce(author.name, '')), '[\\p{L}\\p{N}]+') AS toks
           FROM doc_snapshot),
top AS (SELECT toks[1] AS tok FROM a WHERE len(toks) > 0 GROUP BY tok ORDER BY count(*) DESC, tok LIMIT 1)
SELECT doc_id, name FROM a, top WHERE list_contains(toks, top.tok)
"""


def multi_match_title_body(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents where title or body shares a token with 'track boot'."""
    return _ids(doc_collection(spark, base_dir), C.multi_match(" title,body", "track boot"))


# Documents with track or boot in title or body.
MULTI_MATCH_SQL = f"""
SELECT doc_id FROM doc_snapshot
WHERE list_has_any({TOKENS_TITLE}, ['track', 'boot']) OR list_has_any({TOKENS_BODY}, ['track', 'boot'])
"""


def query_string_body(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search box '+lill -boot haith' on the body."""
    return _ids(doc_collection(spark, base_dir), C.query_string("body", "+lill -boot haith"))


# Body has lill and not boot; haith is optional beside a required word.
QUERY_STRING_SQL = f"""
SELECT doc_id FROM doc_snapshot
WHERE list_contains({TOKENS_BODY}, 'lill') AND NOT list_contains({TOKENS_BODY}, 'boot')
"""


def bool_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """should: title match 'track' or body prefix 'tau'; must_not: status 'draft'."""
    coll = doc_collection(spark, base_dir)
    q = C.BoolQuery(
        should=(C.match("title", "track"), C.prefix("body", "tau")),
        must_not=(C.term("status", "draft"),),
    )
    return coll.df.filter(C.filter_predicate(coll, q)).select("doc_id")


# At least one should condition holds and status is not 'draft' (nulls kept).
BOOL_QUERY_SQL = f"""
SELECT doc_id FROM doc_snapshot
WHERE (list_contains({TOKENS_TITLE}, 'track')
       OR len(list_filter({TOKENS_BODY}, lambda x: starts_with(x, 'tau'))) > 0)
  AND NOT coalesce(lower(status) = 'draft', false)
"""


def nested_bool_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bodies with 'lill' that are English and much viewed, or published (so written) without 'track' in the title; no English 'bo...' texts."""
    coll = doc_collection(spark, base_dir)
    english = C.term("lang", "en")
    viewed = C.BoolQuery(must=(english, C.range_("views", "1000#")))
    published = C.BoolQuery(must=(C.Condition("status", "published", case_sensitive=True),), must_not=(C.match("title", "track"),))
    query = C.BoolQuery(
        must=(C.match("body", "lill"), C.BoolQuery(should=(viewed, published))),
        must_not=(C.BoolQuery(must=(english, C.prefix("body", "bo"))),))
    return coll.df.where(C.filter_predicate(coll, query)).select("doc_id")


# The same groups as plain logic; a missing value fails its condition.
NESTED_BOOL_QUERY_SQL = f"""
SELECT doc_id FROM doc_snapshot
WHERE list_contains({TOKENS_BODY}, 'lill')
  AND ((coalesce(lower(lang) = 'en', false) AND coalesce(views > 1000, false))
       OR (coalesce(status = 'published', false) AND NOT list_contains({TOKENS_TITLE}, 'track')))
  AND NOT (coalesce(lower(lang) = 'en', false) AND len(list_filter({TOKENS_BODY}, lambda x: starts_with(x, 'bo'))) > 0)
"""


def match_all_override(spark: SparkSession, base_dir: str) -> DataFrame:
    """A match_all anywhere in the request returns every document with score 1.0."""
    req = SearchRequest(query=C.BoolQuery(must=(C.match("body", "lill"),), must_not=(C.match_all(),)))
    res = search(doc_collection(spark, base_dir), req)
    return res.hits.select("doc_id", F.col("_score").alias("score"))


# Every document, score 1.0.
MATCH_ALL_SQL = "SELECT doc_id, 1.0::DOUBLE AS score FROM doc_snapshot"


def shared_value_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request value 'Track' fills the conditions that carry no value of their own."""
    coll = doc_collection(spark, base_dir)
    q = C.fill_shared_value(
        C.BoolQuery(should=(C.match("title"), C.term("body"), C.prefix("status", "pub"))), "Track"
    )
    return coll.df.filter(C.filter_predicate(coll, q)).select("doc_id")


# title has track, body has track, or lower(status) starts with pub.
SHARED_VALUE_SEARCH_SQL = f"""
SELECT doc_id FROM doc_snapshot
WHERE list_contains({TOKENS_TITLE}, 'track') OR list_contains({TOKENS_BODY}, 'track')
   OR coalesce(starts_with(lower(status), 'pub'), false)
"""


# ---------------------------------------------------------------------------
# Sorting and paging


def custom_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """A caller-written SQL predicate with sort (views desc, doc_id) and page 2 of 20."""
    req = SearchRequest(
        predicate="views >= 1000 AND status IS NOT NULL",
        orders=(SortKey("views", True), SortKey("doc_id")),
        page=Page(2, 20),
    )
    return search(doc_collection(spark, base_dir), req).page_rows().select("rank", "doc_id", "views")


# Ranks 21-40 of the predicate's hits by views desc, doc_id.
CUSTOM_QUERY_SQL = """
WITH r AS (SELECT CAST(row_number() OVER (ORDER BY views DESC NULLS LAST, doc_id) AS INTEGER) AS rank, doc_id, views
           FROM doc_snapshot WHERE views >= 1000 AND status IS NOT NULL)
SELECT rank, doc_id, views FROM r WHERE rank BETWEEN 21 AND 40
"""


def sort_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document ranked by views desc then created_at asc, nulls last, doc_id breaking ties."""
    coll = doc_collection(spark, base_dir)
    order = sort_columns(coll, [SortKey("views", True), SortKey(None), SortKey("created_at")])
    return global_rank(coll.df.select("doc_id", "views", "created_at", "index_name", "doc_type"), order).select(
        "rank", "doc_id"
    )


# Rank of every document by views desc, created_at asc, doc_id.
SORT_SQL = """
SELECT row_number() OVER (ORDER BY views DESC NULLS LAST, created_at ASC NULLS LAST, doc_id) AS rank, doc_id
FROM doc_snapshot
"""


def sort_by_array_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document ranked by its greatest tag (descending), then doc_id."""
    coll = doc_collection(spark, base_dir)
    order = sort_columns(coll, [SortKey("tags", True)])
    ranked = global_rank(coll.df.select("doc_id", "tags", "index_name", "doc_type"), order)
    return ranked.select("rank", "doc_id", F.array_max("tags").alias("top_tag"))


# Rank by greatest tag descending (binary order), empty or null tags last, then doc_id.
SORT_BY_ARRAY_FIELD_SQL = """
WITH t AS (SELECT doc_id, list_max(tags) AS top_tag FROM doc_snapshot)
SELECT row_number() OVER (ORDER BY top_tag COLLATE "binary" DESC NULLS LAST, doc_id) AS rank, doc_id, top_tag FROM t
"""


def paginate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page 3 (default size 20) of all documents by price desc, doc_id."""
    req = SearchRequest(query=C.BoolQuery(must=(C.match_all(),)), orders=(SortKey("price", True),),
                        page=Page(3, None))
    page = search(doc_collection(spark, base_dir), req, ranked=False).page_rows()
    return page.select(F.col("rank").cast("bigint").alias("rank"), "doc_id", "price")


# Ranks 41-60 by price desc nulls last, doc_id.
PAGINATE_SQL = """
WITH r AS (SELECT row_number() OVER (ORDER BY price DESC NULLS LAST, doc_id) AS rank, doc_id, price FROM doc_snapshot)
SELECT rank, doc_id, price FROM r WHERE rank BETWEEN 41 AND 60
"""


def _boot_request(page: Page) -> SearchRequest:
    return SearchRequest(query=C.BoolQuery(must=(C.term("body", "boot"),)), orders=(SortKey("doc_id"),), page=page)


def hits_with_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page 2 (size 10) of the 'boot' hits by doc_id, each row with the total hit count."""
    res = search(doc_collection(spark, base_dir), _boot_request(Page(2, 10)))
    return res.page_with_total().select("rank", "doc_id", "total_hits")


# Ranks 11-20 of the boot hits by doc_id with the total.
HITS_WITH_TOTAL_SQL = f"""
WITH h AS (SELECT doc_id FROM doc_snapshot WHERE list_contains({TOKENS_BODY}, 'boot')),
r AS (SELECT CAST(row_number() OVER (ORDER BY doc_id) AS INTEGER) AS rank, doc_id FROM h)
SELECT rank, doc_id, (SELECT count(*) FROM h) AS total_hits FROM r WHERE rank BETWEEN 11 AND 20
"""


def page_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page number, size, total hits and total pages of page 2 (size 10) of the 'boot' hits."""
    return search(doc_collection(spark, base_dir), _boot_request(Page(2, 10))).summary()


# One summary row for page 2 of size 10 over the boot hits.
PAGE_SUMMARY_SQL = f"""
WITH h AS (SELECT doc_id FROM doc_snapshot WHERE list_contains({TOKENS_BODY}, 'boot'))
SELECT 2 AS page_num, 10 AS page_size, count(*) AS total_hits, CAST(ceil(count(*) / 10.0) AS BIGINT) AS total_pages FROM h
"""


def multi_search_three(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three requests in one call, each with its own conditions, sort and page."""
    reqs = [
        SearchRequest(query=C.BoolQuery(must=(C.term("body", "lill"),)), orders=(SortKey("doc_id"),), page=Page(1, 5)),
        SearchRequest(query=C.BoolQuery(must=(C.term("status", "hidden"),)),
                      orders=(SortKey("views", True), SortKey("doc_id")), page=Page(2, 3)),
        SearchRequest(query=C.BoolQuery(must=(C.prefix("title", "tr"),)), orders=(SortKey("doc_id"),), page=Page(1, 4)),
    ]
    out = multi_search(doc_collection(spark, base_dir), reqs)
    return out.select(F.col("request").cast("int").alias("request"), "rank", "doc_id")


# The three pages, tagged by request.
MULTI_SEARCH_SQL = f"""
WITH r1 AS (SELECT row_number() OVER (ORDER BY doc_id) AS rank, doc_id FROM doc_snapshot
            WHERE list_contains({TOKENS_BODY}, 'lill')),
r2 AS (SELECT row_number() OVER (ORDER BY views DESC NULLS LAST, doc_id) AS rank, doc_id FROM doc_snapshot
       WHERE lower(status) = 'hidden'),
r3 AS (SELECT row_number() OVER (ORDER BY doc_id) AS rank, doc_id FROM doc_snapshot
       WHERE len(list_filter({TOKENS_TITLE}, lambda x: starts_with(x, 'tr'))) > 0)
SELECT 1 AS request, CAST(rank AS INTEGER) AS rank, doc_id FROM r1 WHERE rank <= 5
UNION ALL SELECT 2, CAST(rank AS INTEGER), doc_id FROM r2 WHERE rank BETWEEN 4 AND 6
UNION ALL SELECT 3, CAST(rank AS INTEGER), doc_id FROM r3 WHERE rank <= 4
"""


def continue_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next 20 documents for two readers who each go on from the last hit they saw."""
    order, page = (SortKey("lang"), SortKey("views", True), SortKey("doc_id")), Page(1, 20)
    seen = [{"lang": "en", "views": 500, "doc_id": 7000000001500}, {"lang": "fr", "views": None, "doc_id": 7000000001500}]
    requests = [SearchRequest(query=C.BoolQuery(must=(C.match_all(),)), orders=order, page=page, after=last) for last in seen]
    return multi_search(doc_collection(spark, base_dir), requests).select(
        F.col("request").alias("reader"), F.col("rank").alias("place"), "doc_id", "lang", "views")


# What follows each reader's place, by the order's rules written out.
CONTINUE_SEARCH_SQL = """
WITH h AS (
  SELECT 1 AS reader, doc_id, lang, views FROM doc_snapshot
  WHERE lang IS NULL OR lang > 'en' OR (lang = 'en' AND (views IS NULL OR views < 500 OR (views = 500 AND doc_id > 7000000001500)))
  UNION ALL
  SELECT 2, doc_id, lang, views FROM doc_snapshot
  WHERE lang IS NULL OR lang > 'fr' OR (lang = 'fr' AND views IS NULL AND doc_id > 7000000001500)),
r AS (SELECT reader, CAST(row_number() OVER (PARTITION BY reader ORDER BY lang NULLS LAST, views DESC NULLS LAST, doc_id) AS INTEGER) AS place,
             doc_id, lang, views FROM h)
SELECT reader, place, doc_id, lang, views FROM r WHERE place <= 20
"""


def scroll_export(spark: SparkSession, base_dir: str, page_size: int = 1000) -> DataFrame:
    """All 'boot' hits by doc_id, cut into consecutive pages of ``page_size``.

    Instead of re-running the search with growing offsets (quadratic), the
    hits are ranked once in a distributed sort and the page of each hit is
    computed from its rank.
    """
    coll = doc_collection(spark, base_dir)
    pred = C.filter_predicate(coll, C.BoolQuery(must=(C.term("body", "boot"),)))
    hits = coll.df.filter(pred).select("doc_id", "index_name", "doc_type")
    ranked = global_rank(hits, [F.col("doc_id").asc(), F.col("index_name").asc(), F.col("doc_type").asc()])
    return ranked.select(
        (F.floor((F.col("rank") - 1) / page_size) + 1).cast("int").alias("page_num"),
        (((F.col("rank") - 1) % page_size) + 1).cast("int").alias("rank_in_page"),
        "doc_id",
    )


# Pages of 1000 boot hits by doc_id.
SCROLL_EXPORT_SQL = f"""
WITH r AS (SELECT row_number() OVER (ORDER BY doc_id) AS rank, doc_id FROM doc_snapshot
           WHERE list_contains({TOKENS_BODY}, 'boot'))
SELECT CAST((rank - 1) // 1000 + 1 AS INTEGER) AS page_num, CAST((rank - 1) % 1000 + 1 AS INTEGER) AS rank_in_page, doc_id
FROM r
"""


# ---------------------------------------------------------------------------
# Result shaping


def highlight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles matching 'track loost' with the matched words wrapped in <em> tags."""
    coll = doc_collection(spark, base_dir)
    found = search(coll, SearchRequest(
        query=C.BoolQuery(must=(C.match("title", "track loost"),)),
        highlight=Highlight("title", "<em>", "</em>", into="title_hl"),
    ), ranked=False)
    return found.highlighted(found.hits).select("doc_id", "title_hl")


def highlighted_result_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page 1 (size 20) of 'track' title hits by views desc, titles highlighted with <b>."""
    req = SearchRequest(
        query=C.BoolQuery(must=(C.term("title", "track"),)),
        orders=(SortKey("views", True),),
        page=Page(1, 20),
        highlight=Highlight("title", into="title_hl"),
    )
    page = search(doc_collection(spark, base_dir), req).page_rows()
    return page.select("rank", "doc_id", "views", "title_hl")


def scan_two_collections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents of the collections 'forum' and 'wiki', tagged by collection."""
    coll = scan_collections(doc_collection(spark, base_dir), ["forum", "wiki"])
    return coll.df.select("doc_id", "index_name", "doc_type")


# Rows of forum and wiki.
SCAN_COLLECTIONS_SQL = "SELECT doc_id, index_name, doc_type FROM doc_snapshot WHERE index_name IN ('forum', 'wiki')"


def scan_two_doc_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents of type 'story' or 'page', across all collections."""
    coll = scan_doc_types(doc_collection(spark, base_dir), ["story", "page"])
    return coll.df.select("doc_id", "index_name", "doc_type")


# Rows of type story or page.
SCAN_DOC_TYPES_SQL = "SELECT doc_id, index_name, doc_type FROM doc_snapshot WHERE doc_type IN ('story', 'page')"

# The record type hits are bound to.
RECORD_TYPE = StructType([
    StructField("doc_id", LongType()),
    StructField("title", StringType()),
    StructField("views", DoubleType()),
    StructField("created_on", DateType()),
    StructField("rating", DoubleType()),
])


def typed_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document bound to (doc_id, title, views double, created_on date, rating double)."""
    docs = tables.documents(spark, base_dir).withColumn("created_on", F.col("created_at"))
    return results.typed_projection(docs, RECORD_TYPE)


# Documents bound to the record type; created_on is the UTC date.
TYPED_PROJECTION_SQL = """
SELECT doc_id, title, CAST(views AS DOUBLE) AS views, CAST(timezone('UTC', created_at) AS DATE) AS created_on,
       CAST(NULL AS DOUBLE) AS rating
FROM doc_snapshot
"""


def json_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog documents as JSON (doc_id, title, price, views), whole prices as integers."""
    docs = tables.documents(spark, base_dir).filter(F.col("index_name") == "catalog")
    doc = results.json_document({
        "doc_id": F.col("doc_id"),
        "title": F.col("title"),
        "views": F.col("views"),
    }, {"price": F.col("price")})
    return docs.select("doc_id", doc.alias("json"))


def export_collection_json(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every document as a JSON line, written to a new folder and read back.

    Each written line is ``{"_index", "_type", "_id", "_source"}``; the
    returned frame has ``doc_id`` and the source object as ``json``.
    """
    docs = tables.documents(spark, base_dir)
    source = results.json_document({
        "title": F.col("title"), "body": F.col("body"), "lang": F.col("lang"), "status": F.col("status"),
        "tags": F.col("tags"), "views": F.col("views"),
        "author": F.col("author"), "created_at": F.col("created_at"),
    }, {"price": F.col("price")})
    out = out_dir or new_location(spark, "export_json")
    place = F.to_json(F.struct(F.col("index_name").alias("_index"), F.col("doc_type").alias("_type"), F.col("doc_id").alias("_id")))
    envelope = F.concat(F.substring(place, F.lit(1), F.length(place) - 1), F.lit(',"_source":'), source, F.lit("}"))
    docs.select(envelope.alias("value")).write.mode("errorifexists").text(out)
    back = spark.read.text(out)
    return back.select(
        F.get_json_object("value", "$._id").cast("bigint").alias("doc_id"),
        F.get_json_object("value", "$._source").alias("json"),
    )


# ---------------------------------------------------------------------------
# Lookups


def get_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document wiki / page / 7000000000001."""
    return lookups.get_by_id(tables.documents(spark, base_dir), "wiki", "page", 7000000000001)


# The row with key (wiki, page, 7000000000001).
GET_BY_ID_SQL = """
SELECT * FROM doc_snapshot WHERE index_name = 'wiki' AND doc_type = 'page' AND doc_id = 7000000000001
"""

# Requested ids in order: a hit, a negative id, a repeat and an id absent from the snapshot.
MULTI_GET_IDS = [7000000000001, -5, 7000000000001, 7000009999999]


def multi_get(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four ids from 'wiki' (any type) in request order, repeats kept, misses dropped."""
    docs = tables.documents(spark, base_dir)
    return lookups.multi_get(docs, "wiki", None, MULTI_GET_IDS).select("position", "doc_id", "doc_type", "title")


# Positions of the requested ids found in wiki.
MULTI_GET_SQL = """
WITH ids AS (SELECT * FROM (VALUES (0, 7000000000001), (1, -5), (2, 7000000000001), (3, 7000009999999)) v(position, doc_id))
SELECT CAST(ids.position AS INTEGER) AS position, d.doc_id, d.doc_type, d.title
FROM ids JOIN doc_snapshot d ON d.doc_id = ids.doc_id AND d.index_name = 'wiki'
"""


def multi_get_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged lookup resolved against the snapshot, one row per found position."""
    log = tables.read_table(spark, base_dir, "get_requests")
    return lookups.resolve_lookup_log(log, tables.documents(spark, base_dir))


_LOOKUP_POSITIONS_SQL = """
WITH p AS (SELECT request_id, index_name, doc_type AS req_type,
                  CAST(generate_subscripts(ids, 1) - 1 AS INTEGER) AS position, unnest(ids) AS doc_id
           FROM get_requests)
"""

# Found positions of the lookup log.
MULTI_GET_LOG_SQL = _LOOKUP_POSITIONS_SQL + """
SELECT p.request_id, p.position, p.doc_id, d.doc_type, d.title, d.status
FROM p JOIN doc_snapshot d ON d.doc_id = p.doc_id AND d.index_name = p.index_name
 AND (p.req_type IS NULL OR p.req_type = d.doc_type)
"""


def lookups_of_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged lookup that asked for the wiki page 7000000000001."""
    log = tables.read_table(spark, base_dir, "get_requests")
    asked = (F.col("index_name") == "wiki") & (F.col("doc_type").isNull() | (F.col("doc_type") == "page"))
    return log.where(asked & F.array_contains("ids", F.lit(7000000000001))).select("request_id", "requested_at", F.size("ids").alias("n_ids"))


# Lookups whose ids hold the page.
LOOKUPS_OF_DOCUMENT_SQL = """
SELECT request_id, requested_at, CAST(len(ids) AS INTEGER) AS n_ids FROM get_requests
WHERE index_name = 'wiki' AND (doc_type IS NULL OR doc_type = 'page') AND list_contains(ids, 7000000000001)
"""


def get_log_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged lookup position that found no document."""
    log = tables.read_table(spark, base_dir, "get_requests")
    return lookups.lookup_log_misses(log, tables.documents(spark, base_dir))


# Missed positions of the lookup log.
GET_LOG_MISSES_SQL = _LOOKUP_POSITIONS_SQL + """
SELECT p.request_id, p.position, p.doc_id FROM p
WHERE NOT EXISTS (SELECT 1 FROM doc_snapshot d WHERE d.doc_id = p.doc_id AND d.index_name = p.index_name
                  AND (p.req_type IS NULL OR p.req_type = d.doc_type))
"""


# ---------------------------------------------------------------------------
# Corpus


def count_by_index_and_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents per collection and document type."""
    return corpus.count_by_index_and_type(tables.documents(spark, base_dir))


# Rows per (index_name, doc_type).
COUNT_BY_INDEX_AND_TYPE_SQL = "SELECT index_name, doc_type, count(*) AS n_docs FROM doc_snapshot GROUP BY ALL"


def analyze_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and first five tokens of every body."""
    return corpus.analyze_text(tables.documents(spark, base_dir))


# Token count and first five body tokens.
ANALYZE_TEXT_SQL = f"""
SELECT doc_id, CAST(len({TOKENS_BODY}) AS INTEGER) AS n_tokens, {TOKENS_BODY}[1:5] AS first_tokens FROM doc_snapshot
"""


def build_token_index(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tokenise titles and bodies once and save the token table for later searches.

    The table is written partitioned by field, so a search on one field reads
    only that field's tokens.
    """
    out = out_dir or new_location(spark, "token_index")
    corpus.token_table(tables.documents(spark, base_dir)).write.mode("errorifexists").partitionBy("field").parquet(out)
    return spark.read.parquet(out).select("doc_id", "field", "tokens", "n_tokens")


# Tokens of title and body per document.
BUILD_TOKEN_INDEX_SQL = f"""
SELECT doc_id, 'title' AS field, {TOKENS_TITLE} AS tokens, CAST(len({TOKENS_TITLE}) AS INTEGER) AS n_tokens FROM doc_snapshot
UNION ALL
SELECT doc_id, 'body', {TOKENS_BODY}, CAST(len({TOKENS_BODY}) AS INTEGER) FROM doc_snapshot
"""


def corpus_term_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per index and text field: df of every token, document count and mean length."""
    return corpus.corpus_term_stats(corpus.token_table(tables.documents(spark, base_dir)))


# df, n_docs and avg_len per (index, field, token).
CORPUS_TERM_STATS_SQL = f"""
WITH t AS (SELECT index_name, 'title' AS field, {TOKENS_TITLE} AS toks FROM doc_snapshot
           UNION ALL SELECT index_name, 'body', {TOKENS_BODY} FROM doc_snapshot),
ne AS (SELECT * FROM t WHERE len(toks) > 0),
tot AS (SELECT index_name, field, count(*) AS n_docs, avg(len(toks)) AS avg_len FROM ne GROUP BY ALL),
df AS (SELECT index_name, field, token, count(*) AS df
       FROM (SELECT index_name, field, unnest(list_distinct(toks)) AS token FROM ne) GROUP BY ALL)
SELECT df.index_name, df.field, df.token, df.df, tot.n_docs, tot.avg_len FROM df JOIN tot USING (index_name, field)
"""


def approx_hit_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of documents whose body has the token 'loost'."""
    coll = doc_collection(spark, base_dir)
    return corpus.hit_count(coll.df, C.filter_predicate(coll, C.BoolQuery(must=(C.term("body", "loost"),))))


# Documents with token loost in the body.
APPROX_HIT_TOTAL_SQL = f"""
SELECT CAST(count(*) AS DOUBLE) AS n_hits_estimate FROM doc_snapshot WHERE list_contains({TOKENS_BODY}, 'loost')
"""


def approx_term_doc_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Body tokens found in at least 1% of documents, with their document frequency."""
    return corpus.frequent_tokens(tables.documents(spark, base_dir), "body", 0.01)


# Body tokens with df of at least 1% of documents.
APPROX_TERM_DOC_FREQUENCY_SQL = f"""
WITH t AS (SELECT unnest(list_distinct({TOKENS_BODY})) AS token FROM doc_snapshot)
SELECT token, CAST(count(*) AS DOUBLE) AS df_estimate FROM t GROUP BY token
HAVING count(*) >= 0.01 * (SELECT count(*) FROM doc_snapshot)
"""
