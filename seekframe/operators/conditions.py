"""Search conditions and their boolean combination.

A :class:`Condition` is a plain value: a field, an optional value and a
query type. Compiling it against a :class:`Collection` gives a predicate
``Column`` and, for relevance ranking, a score ``Column``. Conditions on a
null field never hold: every predicate is wrapped in ``coalesce(p, false)``,
so ``must_not`` keeps rows whose field is null.

Matching rules by field kind:

* text fields are compared token by token (see :mod:`seekframe.functions.text`);
* keyword strings have one token, the whole value lower-cased (not trimmed);
* arrays hold when any element holds;
* other types compare the typed value (query values are cast to the column's type,
  and a value that is none of that type is refused when the request is planned).

Strings are compared in lower case on both sides, except by regular expressions
and by case-sensitive conditions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, TimestampType

from seekframe.functions import text as T
from seekframe.sources.collections import Collection

QUERY_TYPES = (
    "term",
    "match",
    "match_phrase",
    "multi_match",
    "query_string",
    "prefix",
    "match_all",
    "wildcard",
    "regexp",
    "range",
)


class RequestError(ValueError):
    """A search request that the store refuses."""


@dataclass(frozen=True)
class Condition:
    """One search condition: field name, optional value and query type.

    ``query_type`` defaults to ``term``. A condition without a value takes the
    request's shared value. For ``multi_match`` the field names are
    comma-separated; for ``range`` the value is ``"lo#hi"``. With
    ``case_sensitive`` keywords are compared as they are written; text fields are
    tokens in lower case and refuse it.
    """

    field: str | None
    value: Any = None
    query_type: str = "term"
    case_sensitive: bool = False

    def __post_init__(self):
        qt = self.query_type if self.query_type is not None else "term"
        if qt not in QUERY_TYPES:
            raise RequestError(f"unknown query type {qt!r}")
        object.__setattr__(self, "query_type", qt)


def term(field: str, value=None) -> Condition:
    return Condition(field, value, "term")


def match(field: str, value=None) -> Condition:
    return Condition(field, value, "match")


def match_phrase(field: str, value=None) -> Condition:
    return Condition(field, value, "match_phrase")


def multi_match(fields: str, value=None) -> Condition:
    return Condition(fields, value, "multi_match")


def query_string(default_field: str, value=None) -> Condition:
    return Condition(default_field, value, "query_string")


def prefix(field: str, value=None) -> Condition:
    return Condition(field, value, "prefix")


def wildcard(field: str, value=None) -> Condition:
    return Condition(field, value, "wildcard")


def regexp(field: str, value=None) -> Condition:
    return Condition(field, value, "regexp")


def range_(field: str, value=None) -> Condition:
    return Condition(field, value, "range")


def match_all() -> Condition:
    return Condition(None, None, "match_all")


@dataclass(frozen=True)
class BoolQuery:
    """Three condition lists. must: all hold. must_not: none holds.

    should: at least one holds when there is no must; beside a must it only
    adds score. With only must_not, every other document is a hit. The lists
    hold conditions or further ``BoolQuery`` values.
    """

    must: tuple = ()
    should: tuple = ()
    must_not: tuple = ()

    def all_conditions(self):
        return list(self.must) + list(self.should) + list(self.must_not)

    def has_match_all(self) -> bool:
        """Whether match_all is one of the query's own conditions; a nested one only holds for its part."""
        return any(isinstance(c, Condition) and c.query_type == "match_all" for c in self.all_conditions())


# ---------------------------------------------------------------------------
# Statistics needed by relevance scoring


@dataclass
class ScoreNeeds:
    """(field, token) pairs whose document frequency a score needs."""

    terms: set = field(default_factory=set)

    def add(self, fld: str, toks):
        for t in toks:
            self.terms.add((fld, t))

    def fields(self):
        return sorted({f for f, _ in self.terms})


@dataclass(frozen=True)
class Compiled:
    predicate: Column
    # Score of the condition when it holds; None means a constant 1.0.
    score: Any = None


def _col(name: str) -> Column:
    return F.col(name)


def _fold(value) -> str:
    return str(value).lower()


def _typed_literal(coll: Collection, dtype: DataType, raw: str) -> Column:
    """A query value cast to a column's type; times are read in UTC. A value that does not fit is refused."""
    if isinstance(dtype, StringType):
        return F.lit(raw)
    kind = dtype.simpleString()
    if coll.df.sparkSession.sql(f"SELECT try_cast(:raw AS {kind}) IS NULL AS bad", {"raw": raw}).first()["bad"]:
        raise RequestError(f"{raw!r} is no value of type {kind}")
    if isinstance(dtype, TimestampType):
        ntz = F.lit(raw).cast("timestamp_ntz")
        return F.convert_timezone(F.lit("UTC"), F.current_timezone(), ntz).cast("timestamp")
    return F.lit(raw).cast(dtype)


def parse_range(value) -> tuple[str | None, str | None]:
    """Split ``"lo#hi"``; an empty side is unbounded, anything but two parts is refused."""
    if value is None:
        raise RequestError("range needs a value")
    parts = str(value).split("#")
    if len(parts) != 2:
        raise RequestError(f"range value {value!r} must have exactly two '#'-separated parts")
    lo, hi = parts
    return (lo if lo != "" else None, hi if hi != "" else None)


#: Search-box syntax that is not supported: groups, ranges, fuzziness, boosts, escapes, operators, open quotes.
_QS_REFUSED = re.compile(r'[~^()\[\]{}<>\\":]|^(?:&&|\|\||!|/)')
_QS_ITEM = re.compile(r'([+-]?)(?:([^\s:"]+):)?("[^"]*"|\S+)')


def parse_query_string(text: str):
    """Split a search-box string into (sign, field or None, item) triples.

    An item is a word, a wildcard word or a ``"quoted phrase"``; ``+`` marks
    it required, ``-`` excluded. AND, OR and NOT are ordinary words. Any
    other syntax is refused.
    """
    items = []
    for m in _QS_ITEM.finditer(text or ""):
        sign, fld, item = m.group(1), m.group(2), m.group(3)
        if item in ("+", "-"):
            continue
        if not (len(item) >= 2 and item[0] == item[-1] == '"') and _QS_REFUSED.search(item):
            raise RequestError(f"unsupported query string syntax in {item!r}")
        items.append((sign, fld, item))
    return items


def field_names(names: str) -> list[str]:
    """The fields of a multi_match condition."""
    return [n.strip() for n in str(names).split(",") if n.strip()]


def query_string_to_bool(default_field: str, text: str) -> BoolQuery:
    must, should, must_not = [], [], []
    for sign, fld, item in parse_query_string(text):
        target = fld or default_field
        if item.startswith('"') and item.endswith('"') and len(item) >= 2:
            cond = Condition(target, item[1:-1], "match_phrase")
        elif "*" in item or "?" in item:
            cond = Condition(target, item, "wildcard")
        else:
            cond = Condition(target, item, "match")
        {"+": must, "-": must_not, "": should}[sign].append(cond)
    return BoolQuery(tuple(must), tuple(should), tuple(must_not))


class Compiler:
    """Compiles conditions against one collection.

    When ``stats`` is given (a mapping with ``n_docs``, ``avg_len`` and
    ``df`` per field, see :mod:`seekframe.operators.ranking`), text
    conditions get BM25 scores; otherwise every condition scores 1.0.
    """

    def __init__(self, coll: Collection, stats: dict | None = None, needs: ScoreNeeds | None = None):
        self.coll = coll
        self.stats = stats
        self.needs = needs

    # -- helpers ---------------------------------------------------------
    def _tokens(self, name: str) -> Column:
        saved = T.token_column(name)
        if saved in self.coll.df.columns:
            return F.col(saved)
        return T.tokens(_col(name))

    def _bm25_terms(self, name: str, toks: list[str]) -> Column | None:
        if self.needs is not None:
            self.needs.add(name, toks)
        if self.stats is None:
            return None
        from seekframe.operators.ranking import bm25_term_score

        ftoks = self._tokens(name)
        parts = [bm25_term_score(ftoks, t, self.stats, name) for t in toks]
        return sum(parts[1:], parts[0]) if parts else F.lit(0.0)

    def _bm25_phrase(self, name: str, toks: list[str]) -> Column | None:
        if self.needs is not None:
            self.needs.add(name, toks)
        if self.stats is None:
            return None
        from seekframe.operators.ranking import bm25_phrase_score

        return bm25_phrase_score(self._tokens(name), toks, self.stats, name)

    def _each_value(self, name: str, test) -> Column:
        """Apply ``test`` to a value, or to any element of an array."""
        if isinstance(self.coll.data_type(name), ArrayType):
            return F.exists(_col(name), test)
        return test(_col(name))

    def _value_type(self, name: str) -> DataType:
        """The type of a column's values: of its elements if it is an array."""
        dtype = self.coll.data_type(name)
        return dtype.elementType if isinstance(dtype, ArrayType) else dtype

    def _folding(self, name: str, cased: bool) -> tuple[Callable[[Any], str], Callable[[Column], Column]]:
        """How to bring query values and column values to the form in which they are compared."""
        if cased or not isinstance(self._value_type(name), StringType):
            return str, lambda c: c
        return _fold, F.lower

    # -- conditions --------------------------------------------------------
    def compile(self, cond: Condition | BoolQuery) -> Compiled:
        if isinstance(cond, BoolQuery):
            return Compiled(*compile_bool(self, cond))
        qt = cond.query_type
        if qt == "match_all":
            return Compiled(F.lit(True), None)
        if cond.value is None:
            raise RequestError(f"{qt} condition on {cond.field!r} has no value")
        if not cond.case_sensitive:
            return getattr(self, "_" + qt)(cond.field, cond.value)
        if qt in ("multi_match", "query_string") or self.coll.is_text(cond.field):
            raise RequestError(f"{qt} on {cond.field!r} cannot be case-sensitive: text is compared in lower case")
        if qt == "regexp":  # compares the values as they are in any case
            return self._regexp(cond.field, cond.value)
        return getattr(self, "_" + qt)(cond.field, cond.value, cased=True)

    def _term(self, name, value, cased=False) -> Compiled:
        if self.coll.is_text(name):
            v = _fold(value)
            return Compiled(F.array_contains(self._tokens(name), F.lit(v)), self._bm25_terms(name, [v]))
        of_query, of_column = self._folding(name, cased)
        wanted = _typed_literal(self.coll, self._value_type(name), of_query(value))
        return Compiled(self._each_value(name, lambda c: of_column(c) == wanted))

    def _match(self, name, value, cased=False) -> Compiled:
        if not self.coll.is_text(name):
            return self._term(name, value, cased)
        qtoks = T.query_tokens(value)
        if not qtoks:
            return Compiled(F.lit(False))
        wanted = F.array(*[F.lit(t) for t in dict.fromkeys(qtoks)])
        return Compiled(F.arrays_overlap(self._tokens(name), wanted), self._bm25_terms(name, qtoks))

    def _match_phrase(self, name, value, cased=False) -> Compiled:
        if not self.coll.is_text(name):
            return self._term(name, value, cased)
        qtoks = T.query_tokens(value)
        if not qtoks:
            return Compiled(F.lit(False))
        needle = " " + " ".join(qtoks) + " "
        pred = F.instr(T.padded_join(self._tokens(name)), needle) > 0
        return Compiled(pred, self._bm25_phrase(name, qtoks))

    def _multi_match(self, names, value) -> Compiled:
        fields = field_names(names)
        if not fields:
            raise RequestError("multi_match needs at least one field")
        parts = [self._match(f, value) for f in fields]
        pred = F.lit(False)
        for p in parts:
            pred = pred | F.coalesce(p.predicate, F.lit(False))
        if self.stats is None:
            return Compiled(pred)
        scores = [
            F.when(F.coalesce(p.predicate, F.lit(False)), p.score if p.score is not None else F.lit(1.0)).otherwise(0.0)
            for p in parts
        ]
        return Compiled(pred, F.greatest(*scores) if len(scores) > 1 else scores[0])

    def _query_string(self, name, value) -> Compiled:
        bq = query_string_to_bool(name, str(value))
        if not bq.all_conditions():
            return Compiled(F.lit(False))
        pred, score = compile_bool(self, bq)
        return Compiled(pred, score if self.stats is not None else None)

    def _prefix(self, name, value, cased=False) -> Compiled:
        if self.coll.is_text(name):
            return Compiled(F.exists(self._tokens(name), lambda t: t.startswith(F.lit(_fold(value)))))
        of_query, of_column = self._folding(name, cased)
        return Compiled(self._each_value(name, lambda c: of_column(c).startswith(F.lit(of_query(value)))))

    def _wildcard(self, name, value, cased=False) -> Compiled:
        if self.coll.is_text(name):
            return Compiled(F.exists(self._tokens(name), lambda t: t.like(T.wildcard_to_like(_fold(value)))))
        of_query, of_column = self._folding(name, cased)
        return Compiled(self._each_value(name, lambda c: of_column(c).like(T.wildcard_to_like(of_query(value)))))

    def _regexp(self, name, value) -> Compiled:
        pattern = T.whole_match_regex(str(value))
        if self.coll.is_text(name):
            return Compiled(F.exists(self._tokens(name), lambda t: t.rlike(pattern)))
        return Compiled(self._each_value(name, lambda c: c.rlike(pattern)))

    def _range(self, name, value, cased=False) -> Compiled:
        of_query, of_column = self._folding(name, cased)
        lo, hi = (None if bound is None else _typed_literal(self.coll, self._value_type(name), of_query(bound))
                  for bound in parse_range(value))

        def inside(c: Column) -> Column:
            held = c.isNotNull()
            if lo is not None:
                held = held & (of_column(c) > lo)
            if hi is not None:
                held = held & (of_column(c) < hi)
            return held

        return Compiled(self._each_value(name, inside))


def _holds(p: Column) -> Column:
    return F.coalesce(p, F.lit(False))


def compile_bool(compiler: Compiler, query: BoolQuery) -> tuple[Column, Column]:
    """Predicate and score of a boolean combination of conditions.

    Scores of the must and should conditions that hold add up; must_not adds
    no score. A ``BoolQuery`` may appear wherever a condition may, so queries
    nest (query strings compile through here).
    """
    must = [compiler.compile(c) for c in query.must]
    should = [compiler.compile(c) for c in query.should]
    must_not = [compiler.compile(c) for c in query.must_not]
    if not (must or should or must_not):
        raise RequestError("a search needs at least one condition")
    pred = F.lit(True)
    for m in must:
        pred = pred & _holds(m.predicate)
    if should and not must:
        any_should = F.lit(False)
        for s in should:
            any_should = any_should | _holds(s.predicate)
        pred = pred & any_should
    for n in must_not:
        pred = pred & ~_holds(n.predicate)
    score = F.lit(0.0)
    for c in must + should:
        s = c.score if c.score is not None else F.lit(1.0)
        score = score + F.when(_holds(c.predicate), s).otherwise(F.lit(0.0))
    return pred, score


def fill_shared_value(query: BoolQuery, value) -> BoolQuery:
    """Give every condition without a value the request's shared value.

    A condition never inherits another condition's value. A value-less
    condition (other than match_all) with no shared value is refused.
    """

    def fill(conds):
        out = []
        for c in conds:
            if isinstance(c, BoolQuery):
                out.append(fill_shared_value(c, value))
                continue
            if c.value is None and c.query_type != "match_all":
                if value is None:
                    raise RequestError(f"{c.query_type} condition on {c.field!r} has no value")
                c = replace(c, value=value)
            out.append(c)
        return tuple(out)

    return BoolQuery(fill(query.must), fill(query.should), fill(query.must_not))


def filter_predicate(coll: Collection, query: BoolQuery) -> Column:
    """Predicate of a query with no scoring; match_all is honoured as a condition."""
    pred, _ = compile_bool(Compiler(coll), query)
    return pred


def matched_tokens(query: BoolQuery, name: str) -> Callable[[Column], Column]:
    """A test for the tokens of text field ``name`` that the query's must and should conditions look for."""
    words: set[str] = set()
    tests: list[Callable[[Column], Column]] = []
    for c in (*query.must, *query.should):
        if isinstance(c, BoolQuery):
            tests.append(matched_tokens(c, name))
        elif c.query_type == "query_string":
            tests.append(matched_tokens(query_string_to_bool(c.field, str(c.value)), name))
        elif c.query_type == "multi_match":
            words.update(T.query_tokens(c.value) if name in field_names(c.field) else ())
        elif c.field != name:
            continue
        elif c.query_type == "term":
            words.add(_fold(c.value))
        elif c.query_type in ("match", "match_phrase"):
            words.update(T.query_tokens(c.value))
        elif c.query_type == "prefix":
            tests.append(lambda t, start=_fold(c.value): t.startswith(F.lit(start)))
        elif c.query_type == "wildcard":
            tests.append(lambda t, like=T.wildcard_to_like(_fold(c.value)): t.like(like))
        elif c.query_type == "regexp":
            tests.append(lambda t, pattern=T.whole_match_regex(str(c.value)): t.rlike(pattern))

    def test(token: Column) -> Column:
        found = token.isin(sorted(words)) if words else F.lit(False)
        for t in tests:
            found = found | t(token)
        return found

    return test
