"""Main text of web pages, with the help of their site's style tree.

All pages of a host are merged into one tree: a node stands for elements at the
same path of tags and classes.  A node's importance is the entropy of what its
elements look like (the tags inside them) and of what they say (their text),
relative to the most it could be for that many elements.  Menus, notices and
other parts that a site repeats have little entropy; articles have much.  Pages
that show the same count once, however often they were fetched.  A
page's text is then read without the branches of low importance.

Tags and classes that usually stand beside an article, such as `nav` or `ad`,
lower an element's importance.  They decide alone only where a site has too few
pages to tell, and never about an element that holds the page's body or article.

Only counts per host and path are gathered, and a page needs just the lists of
its host's unimportant paths and of those that are important in spite of their
names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.stored import stored

LOW_IMPORTANCE = 0.1
LEAST_ELEMENTS = 20  # a node with fewer elements is never called unimportant
BESIDE = 0.125  # weight of an element whose tag or class says that it stands beside the article
PRESENTATION = 0.1  # weight of an element's looks; the rest is its text's

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""", re.DOTALL
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements without an end tag, whose content is not markup, that run inside a
# line of text, that show no text, and that usually stand beside the article.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
NOT_TEXT = frozenset("script style textarea title head noscript template svg math iframe object canvas audio video".split())
ASIDE = frozenset("nav footer aside form button select dialog menu".split())
PAGE = frozenset("html body main article".split())
# Words in classes, ids and roles of adverts, and of all parts around an article.
ADVERT = frozenset("ad ads advert adverts advertisement advertising promo sponsor sponsored".split())
AROUND = ADVERT | frozenset(
    "banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer masthead menu modal nav navbar navigation newsletter notice popup "
    "related search share sharing sidebar social subscribe toolbar widget".split()
)
# Elements that end an open element of the kinds listed, and where that stops.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
HOLDS = frozenset("ul ol dl table div section article main body td th li blockquote".split())


@dataclass
class Element:
    tag: str
    path: str
    dropped: bool
    article: bool
    beside: bool  # by its own tag or class
    holds: bool = False  # the page's body, main part or an article
    looks: list[str] = field(default_factory=list)
    text: list[str] = field(default_factory=list)


@dataclass
class Block:
    """A stretch of text without a line or block boundary in it."""

    text: str
    article: bool
    around: tuple[Element, ...]  # outermost first


def _names(attributes: str) -> str:
    return re.sub(r"[0-9]+", "", " ".join("".join(n) for n in NAMES.findall(attributes)))


def _words(attributes: str) -> list[str]:
    """The words of an element's classes, id and role."""
    return [w.lower() for w in WORD.findall(_names(attributes))] if attributes else []


def read_page(html: str) -> tuple[list[Block], list[Element]]:
    """The visible text blocks of a page, and all elements of the tree.  Missing end tags are supplied as browsers do."""
    root = Element("", "", False, False, False)
    stack, elements, blocks, pending = [root], [], [], []

    def flush() -> None:
        if pending:
            text = " ".join(unescape("".join(pending)).split())
            pending.clear()
            if text and not stack[-1].dropped:
                blocks.append(Block(text, stack[-1].article, tuple(stack[1:])))
                for element in stack[1:]:
                    element.text.append(text)

    def close(depth: int) -> None:
        flush()
        elements.extend(stack[depth:])
        del stack[depth:]

    at = 0
    while match := TAG.search(html, at):
        if match.start() > at:
            pending.append(html[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        # An inline element is part of its line, unless it is an advert.
        inline = tag in INLINE
        if not tag or inline and not (stack[-1].tag == tag if match[1] else ADVERT.intersection(_words(match[3]))):
            continue
        if match[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                close(depth)
            else:
                flush()
            continue
        flush()
        if tag in VOID:
            continue
        ends = ENDS.get(tag, {"p"})
        for i in range(len(stack) - 1, 0, -1):
            if inline:
                break
            if stack[i].tag in ends:
                close(i)
                break
            if stack[i].tag in HOLDS and tag not in ("tr", "td", "th") or stack[i].tag == "table":
                break
        up = stack[-1]
        names = _names(match[3])
        article = up.article or tag in ("article", "main")
        named = tag in ASIDE or (tag == "header" and not article) or bool(AROUND.intersection(_words(match[3])))
        dropped = up.dropped or tag in NOT_TEXT or bool(HIDDEN.search(match[3]))
        up.looks.append(tag)
        if tag in PAGE:
            for element in stack:
                element.holds = True
        stack.append(Element(tag, f"{up.path}/{tag}.{names}" if names else f"{up.path}/{tag}", dropped, article, named and tag not in PAGE))
        if tag in RAW:
            end = re.compile(rf"</{tag}[^>]*>|\Z", re.IGNORECASE).search(html, at)
            at = end.end()
            close(len(stack) - 1)
    pending.append(html[at:])
    close(1)
    return blocks, elements


def main_text(html: str | None, unimportant: set[str], important: set[str] = frozenset()) -> str:
    """The page's article as one line: the text in its article or main element,
    or all its text where it marks none, without unimportant branches.

    Elements beside the article by their names stay if their path is in
    `important` or if they hold an article.  Articles in such elements may be
    mere teasers, so they do not rule out the text around them.
    """
    blocks, _ = read_page(html or "")
    marked = any(b.article and not any(e.beside for e in b.around) for b in blocks)

    def stays(element: Element) -> bool:
        return element.path not in unimportant and (not element.beside or element.holds or element.path in important)

    return " ".join(b.text for b in blocks if (b.article or not marked) and all(map(stays, b.around)))


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page and kind of element: how many the page has.  `page` is the same
    for all pages that show the same."""
    kinds = {
        "host": pa.string(), "page": pa.int64(), "path": pa.string(), "beside": pa.bool_(), "looks": pa.int64(), "says": pa.int64(),
        "n": pa.int64(),
    }
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            rows = []
            for host, html in set(zip(part.column("host").to_pylist(), part.column("html").to_pylist(), strict=True)):
                blocks, elements = read_page(html or "")
                counts = Counter(
                    (e.path, e.beside, _digest(" ".join(e.looks)), _digest("\n".join(e.text)))
                    for e in elements
                    if e.text and e.tag not in PAGE
                )
                page = _digest("\n".join([str(sorted(counts.items())), *(b.text for b in blocks)]))
                rows += [(host, page, *kind, n) for kind, n in counts.items()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))


def site_style_tree(pages: DataFrame) -> DataFrame:
    """host, path, beside, elements, importance: the merged tree of every host.
    `beside` tells elements that stand beside an article by their tag or class;
    their importance is not lowered yet.  `pages` has host and html."""
    elements = pages.mapInArrow(_elements, "host string, page long, path string, beside boolean, looks long, says long, n long")

    def entropy(column: str, name: str) -> DataFrame:
        """Relative entropy of a column per node, from the counts of its values."""
        n = F.sum("count")
        bits = F.ln(n) - F.sum(F.col("count") * F.ln("count")) / n
        counts = both.groupBy("host", "path", "beside", column).agg(F.sum("count").alias("count"))
        return counts.groupBy("host", "path", "beside").agg(n.alias("elements"), F.when(n > 1, bits / F.ln(n)).otherwise(1.0).alias(name))

    both = stored(elements.distinct().groupBy("host", "path", "beside", "looks", "says").agg(F.sum("n").alias("count")), "page-elements")
    weighed = F.col("presentation") * PRESENTATION + F.col("content") * (1 - PRESENTATION)
    return (
        entropy("says", "content")
        .join(entropy("looks", "presentation").drop("elements"), ["host", "path", "beside"])
        .select("host", "path", "beside", "elements", weighed.alias("importance"))
    )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            texts = [
                main_text(html, set(low or ()), set(high or ()))
                for html, low, high in zip(*(part.column(c).to_pylist() for c in ("html", "low", "high")), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per row of `pages`: page_id, url, text and n_chars (code points).

    Text inside a block has single blanks, and blocks are joined by one.  NULL
    and empty pages have empty text.  A page whose url is NULL or names no host
    is read without a style tree.  Other columns of `pages` are not read.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    tree = site_style_tree(hosted.where(F.col("host").isNotNull()).select("host", "html"))
    low = F.col("importance") < LOW_IMPORTANCE
    high = F.col("beside") & (F.col("importance") * BESIDE >= LOW_IMPORTANCE)
    told = tree.where((F.col("elements") >= LEAST_ELEMENTS) & (low | high))
    lists = [F.collect_list(F.when(which, F.col("path"))).alias(name) for name, which in (("low", low), ("high", high))]
    # Stored, so that the join is planned by the lists' real size.
    paths = stored(told.groupBy("host").agg(*lists), "told-paths")
    kinds = dict(pages.dtypes)
    return (
        hosted.join(paths, "host", "left")
        .select("page_id", "url", "html", "low", "high")
        .mapInArrow(_extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )
