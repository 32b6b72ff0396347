"""BM25 relevance scoring.

Scores use BM25 with k1 = 1.2, b = 0.75 and a non-negative idf::

    idf(t)      = ln(1 + (N - df(t) + 0.5) / (df(t) + 0.5))
    score(t, d) = idf(t) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))

``N``, ``df`` and ``avgdl`` are per field, over the searched documents that
have at least one token in it, before the query's conditions filter them.
They come from one aggregate over the documents (partial aggregation on each
partition, a tiny final merge) and are used as literals in the score
expression, so scoring stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekframe.functions import text as T

K1 = 1.2
B = 0.75


def corpus_stats(df: DataFrame, needs, extra: dict | None = None) -> dict:
    """Per-field document count, average length and document frequencies.

    ``needs`` lists the (field, token) pairs a query scores. The result is a
    small dict: three numbers per field plus one per query token. ``extra``
    names further aggregate columns computed in the same pass (their values
    are returned under ``"extra"``).
    """
    fields = needs.fields()
    extra = extra or {}
    if not fields and not extra:
        return {}
    aggs = [c.alias(name) for name, c in extra.items()]
    names = {}
    # Tokenise each field once per row in a projection, unless its tokens are saved;
    # the aggregate then reads the arrays several times without re-running the expression.
    df = T.with_tokens(df, fields)
    for i, f in enumerate(fields):
        toks = F.col(T.token_column(f))
        n = F.size(toks)
        aggs.append(F.count(F.when(n > 0, F.lit(1))).alias(f"n_{i}"))
        aggs.append(F.avg(F.when(n > 0, n)).alias(f"avg_{i}"))
        for j, t in enumerate(sorted(tok for fld, tok in needs.terms if fld == f)):
            alias = f"df_{i}_{j}"
            names[alias] = (f, t)
            aggs.append(F.count(F.when(F.array_contains(toks, F.lit(t)), F.lit(1))).alias(alias))
    row = df.agg(*aggs).first()
    stats = {"extra": {name: row[name] for name in extra}} if extra else {}
    for i, f in enumerate(fields):
        stats[f] = {"n_docs": row[f"n_{i}"], "avg_len": row[f"avg_{i}"], "df": {}}
    for alias, (f, t) in names.items():
        stats[f]["df"][t] = row[alias]
    return stats


def saved_stats(frequencies: DataFrame, lengths: DataFrame, needs) -> dict:
    """The statistics of :func:`corpus_stats` from saved tables (see ``corpus.token_frequencies`` and ``corpus.token_lengths``)."""
    fields = needs.fields()
    stats = {r["field"]: {"n_docs": r["n_docs"], "avg_len": r["avg_len"], "df": {}}
             for r in lengths.where(F.col("field").isin(fields)).collect()}
    # One row per word of the query.
    for f in fields:
        words = sorted(t for name, t in needs.terms if name == f)
        for r in frequencies.where((F.col("field") == f) & F.col("token").isin(words)).collect():
            stats[f]["df"][r["token"]] = r["df"]
    return stats


def idf(n_docs: int, df: int) -> float:
    return math.log(1.0 + (n_docs - df + 0.5) / (df + 0.5))


def _length_norm(toks: Column, avg_len) -> Column:
    dl = F.size(toks).cast("double")
    avg = float(avg_len) if avg_len else 1.0
    return F.lit(K1) * (F.lit(1.0 - B) + F.lit(B) * dl / F.lit(avg))


def bm25_term_score(toks: Column, token: str, stats: dict, fld: str) -> Column:
    """BM25 contribution of one query token to a document's score."""
    s = stats.get(fld)
    if not s or not s["n_docs"]:
        return F.lit(0.0)
    w = idf(s["n_docs"], s["df"].get(token, 0))
    tf = T.term_frequency(toks, token).cast("double")
    return F.lit(w) * tf * F.lit(K1 + 1.0) / (tf + _length_norm(toks, s["avg_len"]))


def bm25_phrase_score(toks: Column, words: list[str], stats: dict, fld: str) -> Column:
    """A phrase scores like one term whose idf is the sum of its words' idf
    and whose frequency is the number of (possibly overlapping) occurrences."""
    s = stats.get(fld)
    if not s or not s["n_docs"]:
        return F.lit(0.0)
    w = sum(idf(s["n_docs"], s["df"].get(t, 0)) for t in words)
    tf = T.phrase_frequency(toks, words).cast("double")
    return F.lit(w) * tf * F.lit(K1 + 1.0) / (tf + _length_norm(toks, s["avg_len"]))
