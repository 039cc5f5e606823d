"""The main text of web pages as the region with the highest score.

A page is a sequence of words, which score above zero, and tags, which score
below it, the more so the more typical a tag is of what surrounds articles.  One
pass finds the contiguous region with the highest sum.  Parts marked as
something else than the article count for little, and never hide it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>",
    re.IGNORECASE | re.DOTALL,
)
# Elements that hold no text of an article, unless they are around all of it.
ASIDE = set("nav header footer aside form menu button select dialog head".split())
# Those of them that are no text even where a page has little else.
NEVER_TEXT = set("nav footer menu button select head".split())
# Words of class, id or role that mark such parts in other elements.
ASIDE_MARKS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies footer header masthead menu nav navbar navigation newsletter notice popup promo promoted related reply replies "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
BLOCKS = set("a blockquote dd div dl dt figure h1 h2 h3 h4 h5 h6 li ol p pre section table tbody td th thead tr ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

DEFAULT_WEIGHTS = {"": 1.0}
DEFAULT_TAG = -0.1
LEAST_PENALTY = -0.05
MOST_PENALTY = -1.0
# A tag seen so often weighs half of what its counts say.
FEW_TAGS = 50
# What a word in a marked part counts against one outside.
MARKED_SHARE = 0.05

PLAIN, MARKED, REMOVED = range(3)


@dataclass
class _Element:
    """An element by the places of its start tag and end, with its words."""

    name: str
    attributes: str
    start: int
    words: int
    end: int = 0

    def around(self, other: _Element) -> bool:
        return self.start <= other.start and other.end <= self.end


def _read(html: str) -> tuple[list[tuple[str, str]], list[_Element], int]:
    """Tags as ``(name, "")`` and text as ``("", text)`` in page order, elements
    by their start, and the number of words.  An end tag closes whatever is open
    inside its element, and one without a start is ignored."""
    tokens, elements, open_, names = [], [], [], Counter()
    words = at = 0

    def close() -> str:
        element = open_.pop()
        names[element.name] -= 1
        element.end, element.words = len(tokens), words - element.words
        return element.name

    for found in TOKEN.finditer(html):
        if found.start() > at:
            tokens.append(("", unescape(html[at : found.start()])))
            words += len(tokens[-1][1].split())
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        if found["end"]:
            if names[name]:
                while close() != name:
                    pass
        elif name not in VOID:
            open_.append(_Element(name, found["attributes"], len(tokens), words))
            elements.append(open_[-1])
            names[name] += 1
        tokens.append((name, ""))
    if at < len(html):
        tokens.append(("", unescape(html[at:])))
        words += len(tokens[-1][1].split())
    while open_:
        close()
    return tokens, elements, words


def _kind(element: _Element, article: _Element | None, words: int) -> int:
    """Whether an element is marked as no part of the article, or removed.

    What is around the article is neither, nor is what holds most words of the
    page, unless it is beside an article.  Headers in an article are its titles.
    """
    if element.name in ("html", "body", "article", "main") or (article and element.around(article)):
        return PLAIN
    within = article is not None and article.around(element)
    if (within or not article) and 2 * element.words > words and element.name not in NEVER_TEXT:
        return PLAIN
    if element.name in ASIDE:
        return PLAIN if within and element.name == "header" else REMOVED
    if not element.attributes:
        return PLAIN
    marks = set(re.split(r"[^a-z]+", " ".join("".join(m) for m in MARKS.findall(element.attributes)).lower()))
    if within or marks & {"article", "entry", "post", "story"}:
        marks -= {"header"}
    return MARKED if marks & ASIDE_MARKS else PLAIN


def page_tokens(html: str) -> list[tuple[str, str, bool, bool]]:
    """Tags as ``(name, "", ...)`` and text as ``("", text, ...)`` in page order,
    without removed parts; the last values tell whether a token is in the article
    and whether it is in a marked part.  The article is the ``article`` or
    ``main`` element with the most words."""
    tokens, elements, words = _read(html)
    article = max((e for e in elements if e.name in ("article", "main")), key=lambda e: e.words, default=None)
    kinds, ends = [PLAIN] * len(tokens), [0, 0, 0]
    for element in elements:
        if element.start < ends[REMOVED]:
            continue
        kind = _kind(element, article, words)
        if kind and element.start >= ends[kind]:
            kinds[element.start : element.end] = [kind] * (element.end - element.start)
            ends[kind] = element.end
    start, end = (article.start, article.end) if article else (0, 0)
    return [(*token, start <= at < end, kind == MARKED) for at, (token, kind) in enumerate(zip(tokens, kinds)) if kind != REMOVED]


def _best_region(tokens: list[tuple[str, str, bool, bool]], weights: dict[str, float]) -> tuple[float, list[tuple[str, str, bool, bool]]]:
    """The highest sum and its tokens; of equally good regions the first counts."""
    best, best_span, total, start = 0.0, (0, 0), 0.0, 0
    for at, (name, text, _, _) in enumerate(tokens):
        total += weights.get(name, DEFAULT_TAG) if name else weights[""] * len(text.split())
        if total <= 0:
            total, start = 0.0, at + 1
        elif total > best:
            best, best_span = total, (start, at + 1)
    return best, tokens[slice(*best_span)]


def main_text(html: str | None, weights: dict[str, float] = DEFAULT_WEIGHTS) -> str:
    """Text blocks of the best region, one a line; empty if a page has no words.

    Character references are decoded, and white space inside a block is one
    space.  Marked parts are the text where they have far more words than the
    rest and no article is found there.
    """
    tokens = page_tokens(html or "")
    best, region = _best_region([t for t in tokens if not t[3]], weights)
    if not any(text and within for _, text, within, _ in region):
        marked, other = _best_region([t for t in tokens if t[3]], weights)
        region = other if MARKED_SHARE * marked > best else region
    blocks, block = [], []
    for name, text, _, _ in region:
        if not name:
            block.append(text)
        elif name == "br":
            block.append(" ")
        elif name not in INLINE:
            blocks.append(block)
            block = []
    lines = (" ".join("".join(b).split()) for b in [*blocks, block])
    return "\n".join(line for line in lines if line)


def learn_weights(pages: DataFrame, html_col: str = "html", max_pages: int = 500, max_chars: int = 200_000) -> dict[str, float]:
    """Weights of words (under the empty name) and tags from labelled pages.

    Pages that mark their article with an ``article`` element are the labels.
    Up to ``max_pages`` of them, of ``max_chars`` characters at most and picked
    by a hash, are counted, without the parts that are left out of scoring anyway.
    A tag weighs the logarithm of how much more often it occurs inside articles
    than around them, between a small penalty and that of one word, and the less
    the fewer were seen.  Tags that were not seen and pages without labels have
    default weights.
    """
    labelled = pages.select(F.col(html_col).alias("html")).where(F.col("html").contains("<article") & (F.length("html") <= max_chars))
    inside, outside = Counter(), Counter()
    # Hashes are sorted first, so that no task sends more pages than are used.
    hashes = labelled.select(F.xxhash64("html").alias("hash")).orderBy("hash").limit(max_pages)
    last = hashes.agg(F.max("hash")).first()[0]
    for row in labelled.where(F.xxhash64("html") <= F.lit(last)).dropDuplicates(["html"]).limit(max_pages).collect():
        for name, _, within, marked in page_tokens(row[0]):
            if name and not marked:
                (inside if within else outside)[name] += 1
    weights = DEFAULT_WEIGHTS | dict.fromkeys(BLOCKS, DEFAULT_TAG)
    for name in inside | outside:
        share = (inside[name] + 1) / (inside.total() + 1), (outside[name] + 1) / (outside.total() + 1)
        seen = inside[name] + outside[name]
        weights[name] = float(min(LEAST_PENALTY, max(MOST_PENALTY, np.log(share[0] / share[1])) * seen / (seen + FEW_TAGS)))
    return weights


def main_text_column(html: Column | str, weights: dict[str, float]) -> Column:
    """``main_text`` of a column; null pages give an empty text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: main_text(page, weights))

    return extract(html)
