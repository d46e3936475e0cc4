"""Main text of web pages, without page furniture and what a site repeats from page to page."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens._workers import ship_package
from pagelens.llm.common import stored

#: Elements whose text is never part of the article.
_DROPPED = set("head script style noscript template iframe svg object canvas nav footer aside form button select textarea dialog menu".split())
#: Whole names in an element's class, id or role that mark it as page furniture.
_FURNITURE = set(
    "ad ads advert adverts advertisement banner sponsor sponsored promo sidebar complementary menu nav navbar navigation breadcrumb"
    " breadcrumbs footer contentinfo cookie cookies consent notice notices alert popup modal newsletter subscribe share sharing"
    " social related comment comments disqus search".split()
)
#: Last parts of names that mark furniture outside articles, as in ``site-footer``.
_PARTS = set("ad ads banner sidebar menu nav navbar navigation breadcrumb breadcrumbs footer popup modal newsletter".split())
#: Names of readers' comments, such as ``reader-reactions`` and ``comment-list``.
_REMARKS = re.compile(r"(?:^|[-_])(?:comments?|reactions|replies)(?:[-_](?:area|box|container|form|list|section|thread|wrap|wrapper))?$")
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Flowing text: the same quote, heading or list item on many pages is still content.
_PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th tr tbody thead figure figcaption".split())
_MAIN = {"article", "main"}
#: Elements that are never template by themselves.
_WHOLE = _INLINE | _MAIN | _PROSE | {"html", "body"}
_FLOWING = _INLINE | _PROSE
#: Inside an article, blocks of fewer words are labels such as "Summary", which articles share.
_LABEL = 4
#: What an open element ends when the key's tag starts.
_ENDED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|textarea|title|noscript|iframe)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|$)"
    r"|<[/!?a-z][^>]*+(?:>|$)",
    re.S | re.I,
)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


def _is_furniture(names: set[str], main: bool) -> bool:
    """Whether an element with these class names, id or role is no content; inside an article only whole names tell."""
    if names & _FURNITURE or any(map(_REMARKS.search, names)):
        return True
    return not main and any(re.split("[-_]", name)[-1] in _PARTS for name in names)


class _Element:
    __slots__ = ("tag", "dropped", "main", "start", "hash")

    def __init__(self, tag: str, dropped: bool, main: bool, start: int):
        self.tag, self.dropped, self.main, self.start = tag, dropped, main, start
        self.hash = xxhash.xxh64(tag)


def parse_page(html: str) -> list[tuple[str, list[int]]]:
    """The page's text in order, as runs with the hashes of the elements around them that may be template.

    A run ends where such an element, or furniture, starts or ends. If the page
    has an ``article`` or ``main`` element with text, only what is inside counts.
    """
    runs: list[list] = []  # text, is inside main, hashes
    stack = [_Element("html", False, False, 0)]
    fresh = True

    def add(text: str) -> None:
        nonlocal fresh
        if stack[-1].dropped:
            return
        stack[-1].hash.update(text)
        if fresh:
            runs.append([text, stack[-1].main, []])
            fresh = False
        else:
            runs[-1][0] += text

    def close() -> None:
        nonlocal fresh
        e = stack.pop()
        if e.dropped:
            return
        stack[-1].hash.update(e.hash.digest())
        if e.tag not in _WHOLE and not (e.main and sum(len(run[0].split()) for run in runs[e.start :]) < _LABEL):
            value = e.hash.intdigest() - (1 << 63)
            for run in runs[e.start :]:
                run[2].append(value)
            fresh = True

    def open_(tag: str, attributes: str) -> None:
        nonlocal fresh
        up = stack[-1]
        names = {name for m in _MARKS.findall(attributes) for name in "".join(m).lower().split()} if attributes else set()
        main = up.main or tag in _MAIN
        marked = bool(names) and tag not in _MAIN | {"html", "body"} and _is_furniture(names, main)
        dropped = up.dropped or tag in _DROPPED or marked or (tag == "header" and not main)
        if tag not in _FLOWING or main != up.main or dropped != up.dropped:
            fresh = True
        stack.append(_Element(tag, dropped, main, len(runs)))

    at = 0
    for m in _TOKEN.finditer(html):
        if m.start() > at:
            add(unescape(html[at : m.start()]))
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            add(" ")
        if m[2]:
            if any(e.tag == tag for e in stack[1:]):
                while stack[-1].tag != tag:
                    close()
                close()
        elif tag not in _VOID:
            ends = _ENDED.get(tag, set())
            if tag not in _INLINE:  # a paragraph ends where the next block starts
                ends = ends | {"p"}
            inside = len(stack)
            while inside > 1 and stack[inside - 1].tag in _INLINE | ends and stack[inside - 1].tag not in ends:
                inside -= 1
            if inside > 1 and stack[inside - 1].tag in ends:
                while len(stack) >= inside:
                    close()
            if tag == "body" or (stack[-1].tag == "head" and tag not in {"title", "style", "script", "noscript", "template"}):
                while len(stack) > 1 and any(e.tag == "head" for e in stack):
                    close()
            open_(tag, m[4])
            if tag not in _INLINE:
                add(" ")
    add(unescape(html[at:]))
    while len(stack) > 1:
        close()
    only_main = any(run[1] and run[0].strip() for run in runs)
    return [(text, hashes) for text, main, hashes in runs if main or not only_main]


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url", page_id: str = "page_id", least: int = 10) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments go by their tags, and by the names in their class, id and role.
    Blocks are hashed with all they hold, and one found on at least ``least``
    pages of a host is template and goes too. Articles, flowing text (which
    sites quote and syndicate) and short labels inside an article are never
    template. Pages with the same text count as one, so copies of a page don't
    make a template of its story.
    White space becomes single spaces; character references are decoded.

    A null or empty page has an empty text. Pages without a host in their
    address count as one host. Repeated rows stay.
    """
    ship_package()

    def parsed(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            runs = [parse_page(h or "") for h in frame["html"]]
            yield pd.DataFrame(
                {
                    "page_id": frame["page_id"],
                    "url": frame["url"],
                    "page": [_digest(h or "") for h in frame["html"]],
                    "body": [_digest(" ".join("".join(t for t, _ in r).split())) for r in runs],
                    "texts": [[t for t, _ in r] for r in runs],
                    "within": [[h for _, h in r] for r in runs],
                }
            )

    kind = pages.schema[page_id].dataType.simpleString()
    source = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    schema = f"page_id {kind}, url string, page long, body long, texts array<string>, within array<array<long>>"
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)).alias("host")
    # Pages are parsed once for their elements and again for their texts, which takes less than storing the texts between.
    runs = source.mapInPandas(parsed, schema).withColumn("host", host)
    held = stored(runs.select("host", "page", "body", F.array_distinct(F.flatten("within")).alias("elements")), "page_elements")
    elements = held.select("host", "page", "body", F.explode("elements").alias("element"))
    seen = elements.groupBy("host", "element").agg(F.count_distinct("body").alias("n")).where(F.col("n") >= least)
    # As stored tables their sizes are known before the joins, so Spark leaves the larger side where it is if it can.
    template = stored(seen.select("host", "element"), "page_templates")
    found = elements.join(template, ["host", "element"], "left_semi")
    gone = stored(found.groupBy("host", "page").agg(F.collect_set("element").alias("gone")), "page_template_elements")
    kept = F.transform(
        F.filter(
            F.arrays_zip("texts", "within"),
            lambda r: ~F.coalesce(F.arrays_overlap(r["within"], F.col("gone")), F.lit(False)),
        ),
        lambda r: r["texts"],
    )
    text = F.trim(F.regexp_replace(F.array_join(kept, " "), r"(?U)\s+", " ")).alias("text")
    return runs.join(gone, ["host", "page"], "left").select("page_id", "url", text).withColumn("n_chars", F.length("text").cast("long"))


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)
