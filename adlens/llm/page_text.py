"""Main text of web pages, without the template of their site.

A site repeats its menus, headers and notices on many pages. Element subtrees
are hashed, Spark counts on how many pages of a host each hash occurs, and
subtrees that recur are deleted. Elements whose name or class says that they
aren't main text go at once. Where a page marks an article, that is a hint:
within it only containers can recur, as paragraphs that several articles share
are text, and an article with half of the page's text is never template.
"""

from __future__ import annotations

import html
import re
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.storage import stored

LEAST_PAGES = 4  # of a host that share a subtree before it counts as template

DEEPEST = 256  # open elements; what is nested deeper counts as part of the one around it

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)|<[!?/][^>]*(?:>|\Z)", re.S)
_ATTRIBUTES = re.compile(r"""((?:"[^"]*"|'[^']*'|[^>"'])*+)>""")
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Elements that hold no main text.
DROPPED = frozenset((
    "head script style noscript template nav footer aside button select textarea iframe object svg canvas dialog menu").split())
#: Their content is plain characters up to the end tag.
RAW = frozenset("script style textarea title".split())
#: Whole names in a class, id or role that mark what isn't main text.
DROPPED_NAMES = frozenset((
    "ad ads advert advertisement advertising banner sponsored promo cookie cookies consent notice popup modal sidebar menu navbar "
    "nav navigation breadcrumb breadcrumbs header footer comment comments disqus share sharing social newsletter subscribe related "
    "contentinfo complementary search site-header site-footer site-nav main-nav main-menu nav-menu cookie-banner cookie-notice "
    "cookie-consent ad-banner ad-container share-buttons social-links related-posts related-articles").split())
#: Those that mark the main text.
MAIN_NAMES = frozenset("main main-content".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others begin and end a block.
INLINE = frozenset((
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img").split())
#: Elements whose end tag may be missing: each ends where one of these begins, unless a new list or table has begun since.
ENDED_BY = {
    "p": frozenset((
        "address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav "
        "ol p pre section table ul").split()),
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"}, "tr": {"tr", "tbody", "tfoot"}, "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"},
}
ENDERS = frozenset().union(*ENDED_BY.values())
AROUND = frozenset("table ul ol dl".split())
#: Elements of a page's head; any other one ends it.
OF_HEAD = frozenset("head title meta link base script style noscript template".split())
#: Elements that can be template within an article.
CONTAINERS = frozenset("article main section div center ul ol dl table details fieldset figure".split())


class _Element(NamedTuple):
    name: str
    dropped: bool
    named: bool
    article: bool
    first_block: int


class _Subtree(NamedTuple):
    """An element's blocks of text, from ``first`` up to ``end``."""

    name: str
    named: bool  # as what isn't main text
    article: bool
    in_article: bool
    first: int
    end: int


class Block(NamedTuple):
    """Text and the keys of the subtrees around it that can be template."""

    text: str
    subtrees: list[int]


def _main_article(texts: list[str], elements: list[_Subtree]) -> _Subtree | None:
    before = [0, *accumulate(map(len, texts))]
    return max((x for x in elements if x.article), key=lambda x: (x.name == "article", before[x.end] - before[x.first]), default=None)


def _without_named(texts: list[str], elements: list[_Subtree]) -> tuple[list[str], list[_Subtree]]:
    """Less the elements that a name marks, unless they hold the page's main article or all there is.

    Some sites put whole pages into a form, so one with half of the text stays too.
    """
    article, kept = _main_article(texts, elements), [True] * len(texts)
    before = [0, *accumulate(map(len, texts))]
    for x in elements:
        holds_page = x.name == "form" and 2 * (before[x.end] - before[x.first]) > before[-1] and not article
        if x.named and not holds_page and not (article and x.first <= article.first and article.end <= x.end):
            kept[x.first:x.end] = [False] * (x.end - x.first)
    if not any(kept):
        return texts, elements
    place = [0, *accumulate(kept)]
    moved = [x._replace(first=place[x.first], end=place[x.end]) for x in elements]
    return [text for text, stays in zip(texts, kept) if stays], [x for x in moved if x.first < x.end]


def _blocks(texts: list[str], elements: list[_Subtree]) -> list[Block]:
    texts, elements = _without_named(texts, elements)
    blocks = [Block(text, []) for text in texts]
    before = [0, *accumulate(map(len, texts))]
    article = _main_article(texts, elements)
    if article and 2 * (before[article.end] - before[article.first]) < before[-1]:
        article = None  # a teaser beside the main text
    for x in elements:
        holds_article = article and x.first <= article.first and article.end <= x.end
        if x.name in ("html", "body") or holds_article or (x.in_article and x.name not in CONTAINERS):
            continue
        key = xxhash.xxh64_intdigest("\n".join([x.name, *texts[x.first:x.end]])) - (1 << 63)
        for block in blocks[x.first:x.end]:
            block.subtrees.append(key)
    return blocks


def parse(source: str | None) -> list[Block]:
    """Cut a page into blocks, in page order. Tags may be missing, unclosed or cut off."""
    source = source or ""
    texts, elements, open_elements, line, at = [], [], [], [], 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text and not any(x.dropped for x in open_elements):
            texts.append(text)

    def close() -> None:
        end_block()
        element = open_elements.pop()
        if element.first_block < len(texts):
            in_article = any(x.article for x in open_elements)
            elements.append(_Subtree(element.name, element.named, element.article, in_article, element.first_block, len(texts)))

    def end_unclosed(name: str) -> None:
        """End the outermost element since the last list or table that ``name`` ends, with all it holds."""
        last = None
        for place in range(len(open_elements) - 1, -1, -1):
            if open_elements[place].name in AROUND:
                break
            if name in ENDED_BY.get(open_elements[place].name, ()):
                last = place
        while last is not None and len(open_elements) > last:
            close()

    quotes_close = True
    while match := _MARKUP.search(source, at):
        line.append(source[at:match.start()])
        at, attributes = match.end(), ""
        if match[2]:
            rest = _ATTRIBUTES.match(source, at) if quotes_close else None
            quotes_close = rest is not None  # a quote that never closes leaves the later ones without meaning
            end = rest.end() - 1 if rest else source.find(">", at)
            attributes, at = (source[at:end], end + 1) if end >= 0 else ("", len(source))
        ends, name = match[1], (match[2] or "").lower()
        if not name or name in INLINE:
            continue
        if name in EMPTY:
            end_block()
        elif ends:
            if any(x.name == name for x in open_elements):
                while open_elements[-1].name != name:
                    close()
                close()
        else:
            end_block()
            if name not in OF_HEAD and any(x.name == "head" for x in open_elements[:3]):
                while open_elements[-1].name != "head":
                    close()
                close()
            if name in ENDERS:
                end_unclosed(name)
            if len(open_elements) >= DEEPEST and name not in RAW:
                continue
            names = {word for _, value in _marks(attributes) for word in value.lower().split()}
            article = name in ("article", "main") or bool(names & MAIN_NAMES)
            named = name == "form" or (bool(names & DROPPED_NAMES) and not article and name not in ("html", "body"))
            dropped = name in DROPPED or (name == "header" and not any(x.article for x in open_elements))
            open_elements.append(_Element(name, dropped, named, article, len(texts)))
            if name in RAW:
                end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(source, at)
                line.append("" if open_elements[-1].dropped else source[at:end.start() if end else None])
                at = end.end() if end else len(source)
                close()
    line.append(source[at:])
    end_block()
    while open_elements:
        close()
    return _blocks(texts, elements)


def _marks(attributes: str) -> list[tuple[str, str]]:
    return [(name.lower(), value.strip("\"'")) for name, value in _NAMES.findall(attributes)] if "=" in attributes else []


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html).

    White space within a block becomes one space, and blocks are joined by one.
    Null and empty pages have an empty text. Pages without a url share a host.
    Pages of one host with equal text count once as evidence of a template. Repeated rows have
    the same text each; other columns are ignored; no rows give none.
    """
    @F.pandas_udf("array<struct<text:string,subtrees:array<long>>>")
    def parsed(sources: pd.Series) -> pd.Series:
        return pd.Series([[block._asdict() for block in parse(source)] for source in sources], dtype=object)

    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    read = stored(pages.select(
        "page_id", "url", host.alias("host"), F.xxhash64("page_id", "url", "html").alias("row_key"), parsed("html").alias("blocks")), "pages")
    read = read.withColumn("page_key", F.xxhash64("blocks.text"))

    per_page = read.select("host", "page_key", F.explode(F.array_distinct(F.flatten("blocks.subtrees"))).alias("subtree")).distinct()
    template = per_page.groupBy("host", "subtree").agg(F.count("*").alias("seen")).where(F.col("seen") >= LEAST_PAGES)

    subtrees = read.select("row_key", "host", F.explode(F.array_distinct(F.flatten("blocks.subtrees"))).alias("subtree"))
    deleted = subtrees.join(template, ["host", "subtree"]).groupBy("row_key").agg(F.collect_set("subtree").alias("deleted"))
    kept = F.filter("blocks", lambda b: ~F.arrays_overlap(b["subtrees"], F.coalesce("deleted", F.array().cast("array<bigint>"))))
    # Pages without a subtree that could be template need no join.
    can_recur = F.exists("blocks", lambda b: F.size(b["subtrees"]) > 0)
    joined = read.where(can_recur).join(deleted, "row_key", "left").select("page_id", "url", kept.alias("blocks"))
    return joined.union(read.where(~can_recur).select("page_id", "url", "blocks")).select(
        "page_id", "url", F.array_join("blocks.text", " ").alias("text"))
