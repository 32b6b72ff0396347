"""Running a search request: targets, conditions, ranking, sorting and paging.

The plan of one search is: scan (with the collection and type filters
pushed to Parquet) -> predicate -> score -> top-k. With no explicit sort,
hits come best first by BM25, which needs one extra aggregate for the corpus
statistics; with an explicit sort no score is computed. Paging is
``orderBy(...).offset(o).limit(n)``, which Spark runs as a per-task top-k
(``TakeOrderedAndProject``) rather than a full sort. Ranks are attached
after the limit, on at most ``offset + size`` rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seekframe.functions import text as T
from seekframe.operators import conditions as C
from seekframe.operators.ranking import corpus_stats
from seekframe.sources.collections import Collection, scan_collections, scan_doc_types

# Hits per page when paging is on but no valid size is given.
DEFAULT_PAGE_SIZE = 20
# Hits returned when paging is off.
DEFAULT_RESULT_SIZE = 10
# Tags wrapped around highlighted words by default.
DEFAULT_PRE_TAG = "<b>"
DEFAULT_POST_TAG = "</b>"


@dataclass(frozen=True)
class SortKey:
    """One sort key; ascending unless ``descending``. Missing values go last."""

    name: str | None
    descending: bool = False

    @staticmethod
    def parse(name: str | None, direction: str | None) -> "SortKey":
        """Read a direction string: ``asc`` / ``desc`` in any case, null for ascending."""
        if direction is None:
            return SortKey(name, False)
        d = direction.lower()
        if d not in ("asc", "desc"):
            raise C.RequestError(f"unknown sort direction {direction!r}")
        return SortKey(name, d == "desc")


@dataclass(frozen=True)
class Page:
    """Pages count from 1. A null or 0 page is the first; a null or
    non-positive size is the default of 20; a negative page is refused."""

    page_num: int | None = None
    page_size: int | None = None
    enable: bool = True

    def number(self) -> int:
        n = self.page_num
        if n is None or n == 0:
            return 1
        if n < 0:
            raise C.RequestError(f"page number {n} is negative")
        return int(n)

    def size(self) -> int:
        s = self.page_size
        return DEFAULT_PAGE_SIZE if s is None or s <= 0 else int(s)

    def offset(self) -> int:
        return (self.number() - 1) * self.size()


@dataclass(frozen=True)
class Highlight:
    """Wrap the words of text field ``field`` that the search looks for in tags.

    The tagged text takes the field's place, or goes to a new column ``into``.
    """

    field: str
    pre_tag: str = DEFAULT_PRE_TAG
    post_tag: str = DEFAULT_POST_TAG
    into: str | None = None


@dataclass(frozen=True)
class SearchRequest:
    """An immutable search request.

    Either ``query`` (three condition lists) or ``predicate`` (a caller-written
    Spark SQL predicate or ``Column``, which replaces the condition lists) is
    given. ``value`` is the shared value of conditions that carry none.

    ``after`` reads on from a hit: a dict of that hit's sort fields and key
    columns. Only hits that come later in a sorted search are then found, so the
    next page costs the same however deep it lies.
    """

    query: C.BoolQuery | None = None
    predicate: Any = None
    value: Any = None
    index_names: tuple = ()
    doc_types: tuple = ()
    orders: tuple = ()
    page: Page | None = None
    highlight: Highlight | None = None
    after: dict | None = None


@dataclass
class SearchResult:
    """Matching documents (with ``_score``) and the ordering used for ranks."""

    hits: DataFrame
    order: list
    offset: int
    size: int
    paged: bool
    page: Page | None
    known_total: int | None = None
    highlight: Highlight | None = None
    query: C.BoolQuery | None = None
    # Which documents are hits, their scores and their sort keys, as columns of the searched table.
    matches: Column | None = None
    score: Column | None = None
    keys: tuple = ()

    def tagged_field(self) -> tuple[str, Column] | None:
        """The column that highlighting replaces or adds, and its value.

        A caller-written predicate names no words, so its texts stay as they are.
        """
        h = self.highlight
        if h is None:
            return None
        tagged = T.highlight(F.col(h.field), C.matched_tokens(self.query or C.BoolQuery(), h.field), h.pre_tag, h.post_tag)
        outer, _, inner = h.field.partition(".")
        if h.into is None and inner:
            return outer, F.col(outer).withField(inner, tagged)
        return h.into or h.field, tagged

    def highlighted(self, rows: DataFrame) -> DataFrame:
        """``rows`` of this search with the request's highlighting, if it asks for any."""
        field = self.tagged_field()
        return rows if field is None else rows.withColumn(*field)

    def page_rows(self) -> DataFrame:
        """The requested page, highlighted, with ``rank`` = 1-based place in the full order."""
        top = self.hits.orderBy(*self.order)
        if self.offset:
            top = top.offset(self.offset)
        top = top.limit(self.size)
        w = Window.orderBy(*self.order)
        return self.highlighted(top.withColumn("rank", (F.row_number().over(w) + F.lit(self.offset)).cast("int")))

    def page_with_total(self) -> DataFrame:
        """The requested page with ``rank`` and ``total_hits``, from one pass over the documents.

        The hits of each scan task are counted and ranked together; what is left to
        merge is one page per task. Select few columns: those of all hits are shuffled.
        """
        task = Window.partitionBy("_task")
        first = (
            self.hits.withColumn("_task", F.spark_partition_id())
            .withColumns({"_hits": F.count(F.lit(1)).over(task), "_place": F.row_number().over(task.orderBy(*self.order))})
            .where(F.col("_place") <= self.offset + self.size)
        )
        total = F.sum(F.when(F.col("_place") == 1, F.col("_hits"))).over(Window.partitionBy())
        ranked = first.withColumns({"total_hits": total, "rank": F.row_number().over(Window.orderBy(*self.order))})
        page = ranked.where(F.col("rank").between(self.offset + 1, self.offset + self.size))
        return self.highlighted(page.drop("_task", "_hits", "_place"))

    def total(self) -> int:
        """Number of hits before paging (a distributed count, or the one taken
        while the ranking statistics were computed)."""
        if self.known_total is not None:
            return self.known_total
        return self.hits.count()

    def summary(self) -> DataFrame:
        """One row: page number, page size, total hits and total pages (rounded up)."""
        num = self.page.number() if self.paged else 1
        total = F.count(F.lit(1))
        return self.hits.agg(
            F.lit(num).cast("int").alias("page_num"),
            F.lit(self.size).cast("int").alias("page_size"),
            total.alias("total_hits"),
            F.floor((total + F.lit(self.size - 1)) / F.lit(self.size)).cast("bigint").alias("total_pages"),
        )


def sort_keys(coll: Collection, orders) -> list[tuple[str, Column, bool]]:
    """Field, value and direction (True for descending) of the request's sort keys, ending with the document key.

    Keys with no name are skipped. An array field sorts by its least element
    ascending and its greatest descending.
    """
    out = []
    for key in orders:
        if key.name is None:
            continue
        c = F.col(key.name)
        if _is_array(coll, key.name):
            c = F.array_max(c) if key.descending else F.array_min(c)
        out.append((key.name, c, key.descending))
    return out + [(k, F.col(k), False) for k in _key_order(coll)]


def _in_order(keys) -> list[Column]:
    """Sort expressions; missing values go last either way."""
    return [c.desc_nulls_last() if descending else c.asc_nulls_last() for _, c, descending in keys]


def sort_columns(coll: Collection, orders) -> list[Column]:
    """Sort expressions for the request's keys, ending with the document key."""
    return _in_order(sort_keys(coll, orders))


def follows(keys, last: dict) -> Column:
    """Whether a document comes after the hit ``last`` in the order of ``keys``.

    ``last`` holds the hit's stored values. Keys that it does not name are left out of the comparison,
    so it should name the document key too. No document needs to have these values any more.
    """
    found, same, first = F.lit(False), F.lit(True), None
    for name, c, descending in keys:
        if name not in last:
            continue
        value = last[name]
        if isinstance(value, (list, tuple)):
            value = (max if descending else min)((v for v in value if v is not None), default=None)
        wanted = F.lit(value)
        later = F.lit(False) if value is None else c.isNull() | ((c < wanted) if descending else (c > wanted))
        found, same = found | (same & later), same & c.eqNullSafe(wanted)
        if first is None:
            # Said once more for the first key alone, which the scan can use to skip row groups.
            first = c.isNull() if value is None else c.isNull() | ((c <= wanted) if descending else (c >= wanted))
    if first is None:
        raise C.RequestError("reading on needs the sort fields of the last hit")
    return first & F.coalesce(found, F.lit(False))


def _is_array(coll: Collection, name: str) -> bool:
    from pyspark.sql.types import ArrayType

    return isinstance(coll.data_type(name), ArrayType)


def _key_order(coll: Collection) -> list[str]:
    # doc_id first: it is nearly unique, so later key columns rarely matter.
    key = list(coll.key)
    if "doc_id" in key:
        key.remove("doc_id")
        key = ["doc_id"] + key
    return key


def targets(coll: Collection, req: SearchRequest) -> Collection:
    coll = scan_collections(coll, list(req.index_names or ()))
    return scan_doc_types(coll, list(req.doc_types or ()))


def search(coll: Collection, req: SearchRequest, ranked: bool | None = None, stats: dict | None = None) -> SearchResult:
    """Plan one search. ``ranked`` forces (or skips) BM25 scores; by default
    scores are computed only when the request has no sort key. ``stats`` are saved
    statistics of the collection (see ``ranking.saved_stats``), which spare the pass that gathers them."""
    coll = targets(coll, req)
    if req.highlight is not None and not coll.is_text(req.highlight.field):
        raise C.RequestError(f"{req.highlight.field!r} is no text field, so it has no words to highlight")
    query = None
    named_orders = [o for o in req.orders if o.name is not None]
    if ranked is None:
        ranked = not named_orders
    df = coll.df
    known_total = None
    if req.predicate is not None:
        pred = req.predicate if isinstance(req.predicate, Column) else F.expr(req.predicate)
        pred = F.coalesce(pred, F.lit(False))
        score = F.lit(1.0)
    else:
        if req.query is None:
            raise C.RequestError("a search needs conditions or a predicate")
        if req.query.has_match_all():
            pred, score = F.lit(True), F.lit(1.0)
        else:
            query = C.fill_shared_value(req.query, req.value)
            if ranked:
                needs = C.ScoreNeeds()
                plain_pred, _ = C.compile_bool(C.Compiler(coll, None, needs), query)
                if stats is None:
                    # One pass gives the corpus statistics and the hit count.
                    stats = corpus_stats(df, needs, {"hits": F.count(F.when(plain_pred, F.lit(1)))})
                    known_total = stats["extra"]["hits"]
            if ranked and needs.terms:
                # Tokenise each scored field once per row; the score reads the
                # saved array many times (term counts, lengths).
                df = T.with_tokens(df, needs.fields())
                coll = coll.with_df(df)
            pred, score = C.compile_bool(C.Compiler(coll, stats if ranked else None), query)
            if not ranked:
                score = F.lit(None).cast("double")
    if named_orders:
        keys = sort_keys(coll, named_orders)
    else:
        keys = [("_score", F.round(F.col("_score"), 6), True), *sort_keys(coll, ())]
    if req.after is not None:
        if not named_orders:
            raise C.RequestError("only a sorted search can be read on from a hit")
        pred, known_total = pred & follows(keys, req.after), None
    score = score.cast("double")
    aside = [T.token_column(f) for f in coll.text_fields]
    hits = df.filter(pred).withColumn("_score", score).drop(*aside)
    page = req.page if req.page is not None and req.page.enable else None
    if page is not None:
        offset, size = page.offset(), page.size()
    else:
        offset, size = 0, DEFAULT_RESULT_SIZE
    return SearchResult(hits, _in_order(keys), offset, size, page is not None, page, known_total,
                        req.highlight, query, pred, score, tuple(keys))


def _targeted(coll: Collection, req: SearchRequest) -> Column:
    """Whether a document lies in the collections and types that a request names."""
    inside = F.lit(True)
    for column, names in ((coll.index_column, req.index_names), (coll.type_column, req.doc_types)):
        if names:
            inside = inside & F.coalesce(F.col(column).isin(sorted(set(names))), F.lit(False))
    return inside


def multi_search(coll: Collection, requests: list[SearchRequest]) -> DataFrame:
    """Run several requests; every page is kept, tagged with ``request`` (1-based).

    All pages come from one scan: a document is tagged with each request that it
    matches, every task keeps its first hits per request, and only those are
    merged. A request without a sort key adds the pass that gathers its statistics.
    """
    if not requests:
        raise C.RequestError("multi_search needs at least one request")
    coll = coll.with_df(T.with_tokens(coll.df, [f for f in coll.text_fields if _has_field(coll, f)]))
    results = [search(coll, req) for req in requests]
    number = F.col("request")
    tags = F.array(*[
        F.struct(F.lit(i).alias("request"), F.when(_targeted(coll, req) & r.matches, r.score).alias("_score"),
                 (_targeted(coll, req) & r.matches).alias("_hit"))
        for i, (req, r) in enumerate(zip(requests, results, strict=True), start=1)])
    hits = coll.df.select("*", F.inline(F.filter(tags, lambda t: t["_hit"]))).drop("_hit", *[T.token_column(f) for f in coll.text_fields])
    # Requests sort by different fields: each has sort columns of its own, null for the hits of the others.
    order = [c for i, r in enumerate(results, start=1) for c in _in_order((n, F.when(number == i, k), d) for n, k, d in r.keys)]
    ranked = hits.withColumn("rank", F.row_number().over(Window.partitionBy("request").orderBy(*order)))
    pages = ranked.where(F.col("rank") <= max(r.offset + r.size for r in results))
    wanted = F.lit(False)
    for i, r in enumerate(results, start=1):
        wanted = wanted | ((number == i) & F.col("rank").between(r.offset + 1, r.offset + r.size))
    pages = pages.where(wanted)
    for i, r in enumerate(results, start=1):
        if r.highlight is not None:
            name, tagged = r.tagged_field()
            before = F.col(name) if name in pages.columns else F.lit(None)
            pages = pages.withColumn(name, F.when(number == i, tagged).otherwise(before))
    return pages


def _has_field(coll: Collection, name: str) -> bool:
    return name.partition(".")[0] in coll.df.columns
