"""Text analysis expressions: tokens, token statistics, patterns and highlighting.

A text is analysed by lower-casing it and taking every maximal run of
Unicode letters or digits (general categories L and N), in order. Nothing
else is normalised: a combining accent splits a word, and apostrophes,
hyphens and the dot of ``3.14`` separate tokens. All functions here return
Spark ``Column`` expressions, so the work stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters or digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

_TOKEN_RE = regex.compile(TOKEN_PATTERN)


def query_tokens(value) -> list[str]:
    """Tokens of a query value, analysed the same way as stored text."""
    if value is None:
        return []
    return _TOKEN_RE.findall(str(value).lower())


def tokens(c) -> Column:
    """Array of the tokens of a text column; null or empty text gives []."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(
        F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def token_column(name: str) -> str:
    """Where a table keeps the tokens of text field ``name``."""
    return "_tokens_" + name.replace(".", "_")


def with_tokens(docs: DataFrame, fields: Iterable[str]) -> DataFrame:
    """``docs`` with the tokens of each text field beside it, unless they are there already.

    A collection that was saved like this is searched by its tokens, and the
    texts are read only where a search returns them.
    """
    new = {token_column(f): tokens(F.col(f)) for f in fields if token_column(f) not in docs.columns}
    return docs.withColumns(new) if new else docs


def term_frequency(toks: Column, token: str) -> Column:
    """Number of times ``token`` occurs in a token array, without exploding it."""
    return F.size(toks) - F.size(F.array_remove(toks, F.lit(token)))


def padded_join(toks: Column) -> Column:
    """Tokens joined by single spaces with a space on each side.

    Tokens never contain spaces, so a phrase of tokens ``w1 .. wn`` occurs
    contiguously exactly when `` w1 .. wn `` is a substring of this text.
    """
    return F.concat(F.lit(" "), F.array_join(toks, " "), F.lit(" "))


def phrase_frequency(toks: Column, words: list[str]) -> Column:
    """Occurrences of a phrase in a token array, overlapping ones included."""
    n = len(words)
    if n == 0:
        return F.lit(0)
    phrase = F.array(*[F.lit(w) for w in words])
    starts = F.sequence(F.lit(1), F.size(toks) - F.lit(n - 1))
    return F.when(F.size(toks) < n, F.lit(0)).otherwise(
        F.size(F.filter(starts, lambda i: F.slice(toks, i, n) == phrase))
    )


def wildcard_to_like(pattern: str) -> str:
    """Turn a wildcard pattern (``*`` any run, ``?`` one character) into LIKE syntax.

    Every other character stands for itself, so LIKE's own ``%``, ``_`` and
    the escape character are escaped first.
    """
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in ("%", "_", "\\"):
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def whole_match_regex(pattern: str) -> str:
    """Anchor a regular expression so that it must match a value as a whole."""
    return r"\A(?:" + pattern + r")\z"


def highlight(c, words: list[str] | Callable[[Column], Column], pre_tag: str = "<b>", post_tag: str = "</b>") -> Column:
    """Return the text with every token whose lower-case form is in ``words``, or passes that test, tagged.

    The text is cut into alternating non-token and token runs; matched token
    runs are wrapped in the tags with their original case, and everything
    else (spaces, punctuation, case) is kept, so removing the tags restores
    the text. A null text stays null.
    """
    c = F.col(c) if isinstance(c, str) else c
    wanted = words if callable(words) else lambda token: token.isin(list(words))
    pieces = F.regexp_extract_all(c, F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"), 0)
    tagged = F.transform(
        pieces,
        lambda p: F.when(
            wanted(F.lower(p)),
            F.concat(F.lit(pre_tag), p, F.lit(post_tag)),
        ).otherwise(p),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(tagged, ""))
