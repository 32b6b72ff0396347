"""The main text of web pages, by the distribution of text over their blocks.

Markup is stripped to one line of text per block. The lengths of the lines are
summed over a sliding window; text begins where the sums surge and ends where they
dive, and everything between is kept. Text inside links does not count, so that
lists of links make no surge.

What the page itself marks as menu, advert, form, comment and the like is left out,
unless most of the page's text stands there: then the mark is on a wrapper of the main
text. Where a page marks its article and most text is in it, every line of it counts in
full, and other lines count if they are as long as the article's.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.llm.rows import map_batches, table

#: Lines in the sliding window, and the characters in it that make a surge.
WINDOW, SURGE = 3, 60

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|object|math|head|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)", re.I | re.S)
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no article text; a header inside an article belongs to it.
ASIDE = frozenset("aside button dialog footer form menu nav select".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""\shidden(?=[\s=>]|$)|display\s*:\s*none""", re.I)
#: Names of such elements; has-sidebar and the like say what is beside or inside a text.
ASIDE_NAME = re.compile(
    r"(?!(?:has|with|without|no|is|show)[_-])(?:widget|(?:.*[_-])?(?:ads?|advert\w*|alert|banner|breadcrumbs?|complementary|consent|"
    r"contentinfo|comments?|comment-?list|cookies?|dialog|disqus\w*|disclaimer|footer|gdpr|login|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notices?|notification|pagination|popup|promo\w*|related|replies|reply|respond|search|share|sharing|"
    r"sidebar|signup|social|sponsor\w*|subscribe|toolbar))(?:[_-]|$)", re.I)
#: Share of the page's text from which a marked element is a wrapper of the main text.
WRAPPER = 0.8
#: Elements that end without an end tag where one of the first kind begins, unless one of the second kind is between.
SIBLINGS = {tag: (frozenset(same.split()), frozenset(inside.split())) for tags, same, inside in (
    ("li", "li", "ul ol menu"), ("dt dd", "dt dd", "dl"), ("td th", "td th", "tr table"), ("tr", "tr", "table"),
    ("thead tbody tfoot", "thead tbody tfoot", "table"), ("option", "option", "select"), ("a", "a", "table td th")) for tag in tags.split()}
PARAGRAPH = frozenset("p"), BLOCKS - {"p"}


class Open(NamedTuple):
    """An element that has not ended, and what holds for the text in it."""

    tag: str
    names: frozenset[str] = frozenset()
    article: bool = False
    link: bool = False


class Piece(NamedTuple):
    """Text between two tags, the number of its line, and the element it is in."""

    line: int
    text: str
    within: Open


@lru_cache(4096)
def aside_names(attributes: str) -> frozenset[str]:
    """The names in a tag's attributes that mark menus, adverts and the like."""
    names = {name.lower() for value in NAMED.findall(attributes) for name in value.strip("\"'").split() if ASIDE_NAME.match(name)}
    return frozenset(names | {"hidden"} if HIDDEN.search(attributes) else names)


def closed(stack: list[Open], tags: frozenset[str], inside: frozenset[str]) -> None:
    """End the innermost open element of ``tags`` and all in it, if no element of ``inside`` is around the place first."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in tags:
            del stack[i:]
            return
        if stack[i].tag in inside:
            return


def pieces(page: str) -> list[Piece]:
    """All text of the page outside scripts and the like."""
    found, stack, line, at = [], [Open("")], 0, 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            found.append(Piece(line, page[at : m.start()], stack[-1]))
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            line += 1
        if m["end"]:
            closed(stack, frozenset((tag,)), frozenset() if tag in BLOCKS else BLOCKS)
            continue
        if tag in SIBLINGS:
            closed(stack, *SIBLINGS[tag])
        elif tag in BLOCKS and tag != "br":
            closed(stack, *PARAGRAPH)
        if tag in EMPTY or tag in ("html", "body"):
            continue
        around = stack[-1]
        names = around.names | aside_names(m["attributes"])
        if tag in ASIDE or tag == "header" and not around.article:
            names |= {f"<{tag}>"}
        stack.append(Open(tag, names, around.article or tag in ("article", "main"), around.link or tag == "a"))
    found.append(Piece(line, page[at:], stack[-1]))
    return found


def outside_links(piece: Piece) -> int:
    return 0 if piece.within.link else len(piece.text.strip())


def wrappers(found: list[Piece]) -> set[str]:
    """Names of menus, adverts and the like that are around most of the page's text, or of its article if that is most of it."""
    total, marked, by_name, marked_by_name = 0, 0, Counter(), Counter()
    for piece in found:
        n = outside_links(piece)
        total += n
        marked += n * piece.within.article
        for name in piece.within.names:
            by_name[name] += n
            marked_by_name[name] += n * piece.within.article
    if marked >= total / 2:
        total, by_name = marked, marked_by_name
    else:
        by_name = {name: n for name, n in by_name.items() if name[0] != "<" or name == "<form>" or marked_by_name[name]}
    return {name for name, n in by_name.items() if n >= WRAPPER * total > 0}


def lines(page: str) -> list[tuple[str, int, bool]]:
    """Each block's text, the length of it outside links, and whether it is in a marked article."""
    found = pieces(page)
    around, result = wrappers(found), []
    parts, outside, article, now = [], 0, False, 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            result.append((text, min(outside, len(text)), article))

    for piece in found:
        if piece.within.names <= around:
            if piece.line != now:
                flush()
                parts, outside, now = [], 0, piece.line
            parts.append(piece.text)
            outside += outside_links(piece)
            article = piece.within.article
    flush()
    return result


def between_surges(lengths: list[int], surge: int, window: int = WINDOW) -> np.ndarray:
    """Which lines lie between a surge of the windowed sums and the next dive to nothing."""
    kept = np.zeros(len(lengths), dtype=bool)
    sums = np.convolve(lengths, np.ones(window, dtype=int))[window - 1 :] if lengths else kept
    inside = False
    for i, total in enumerate(sums):
        if inside:
            inside = total > 0
        else:
            inside = total >= surge and lengths[i] > 0
        kept[i] = inside
    return kept


def main_text(page: str | None) -> str:
    """The page's main text: its blocks in order, joined by spaces; empty if there is none."""
    found = lines(page or "")
    marked = [len(text) for text, _, article in found if article]
    if marked and sum(marked) >= sum(n for _, n, article in found if not article):
        least = max(SURGE, sum(marked) / len(marked))
        lengths, surge = [len(text) if article else n * (n >= least) for text, n, article in found], 1
        kept = between_surges(lengths, surge) & (np.array(lengths) > 0)
    else:
        lengths = [n for _, n, _ in found]
        kept = between_surges(lengths, min(SURGE, max(lengths, default=0)))
    return " ".join(text for (text, _, _), k in zip(found, kept, strict=True) if k)


def extract(pages: DataFrame, html_col: str = "html", into: str = "main_text") -> DataFrame:
    """Add column ``into`` with each page's main text, in place of any column of that name; null pages give empty texts."""

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(**{into: pd.Series([main_text(page) for page in batch[html_col]], dtype=object)})[names]

    schema = pages.drop(into).schema.add(into, "string")
    names = schema.names
    return map_batches(pages, texts, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its main text and that text's length."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return extract(pages, into="text").select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
