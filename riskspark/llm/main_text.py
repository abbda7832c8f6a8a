"""Main text of web pages.

The page streams through the standard library's HTML parser.  Its events give
lines (one per block element), each with its text and the number of tags seen
on it.  The text-to-tag ratio per line is smoothed with a Gaussian, and lines
above a threshold form clusters.  The content is all articles that hold such
lines or, on a page without article tags, the smallest element around all of them
and the main heading.  All its lines are kept, so a short heading or a one-word
paragraph inside an article isn't lost, while menus, notices, forms, adverts,
reader comments and the like are left out.  An element that is only named like
these, yet holds the page's article, stays.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.session import ship_package
from riskspark.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol option p pre
    section summary table tbody td tfoot th thead title tr ul""".split())
REGIONS = frozenset("article main section div body td".split())
DROPPED_TAGS = frozenset("""aside button canvas dialog footer head iframe menu nav noscript object
    script select style svg template textarea""".split())
DROPPED_ROLES = frozenset("alert banner complementary contentinfo dialog menu navigation search".split())
#: Elements that hold running text; a longer name like "market-share" says nothing about them.
TEXT_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 p pre td".split())
#: Words of a class or id that mark page furniture.
DROPPED_NAMES = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice
    popup promo promoted related share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split())
#: Names that an article's own heading may bear, too.
HEADER_NAMES = frozenset("header masthead banner".split())
#: First words of names like "has-sidebar", which tell what stands elsewhere.
LAYOUT_WORDS = frozenset("has no not with without".split())
CLOSED_BY_NEXT = {"p": BLOCKS, "li": {"li"}, "td": {"td", "tr"}, "tr": {"tr"}, "dt": {"dt", "dd"},
                  "dd": {"dt", "dd"}, "option": {"option"}}
SIGMA = 1.0


def furniture_name(names: str, in_article: bool) -> str:
    """Whether a class or id marks furniture: "whole" if it's a name of its own, "part" if within a longer one, or ""."""
    dropped = DROPPED_NAMES - HEADER_NAMES if in_article else DROPPED_NAMES
    found = ""
    for name in names.lower().split():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        if words and words[0] not in LAYOUT_WORDS and dropped.intersection(words):
            if len(words) == 1:
                return "whole"
            found = "part"
    return found


class LineParser(HTMLParser):
    """Collects lines: text, number of tags, and the regions they lie in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, bool, int, bool]] = []  # tag, dropped, region, inside an article
        self.open = Counter()  # tags in the stack
        self.blocks: list[int] = []  # places of block elements in the stack
        self.parents = [-1]  # of regions; 0 is the page
        self.tags_of_region = ["html"]
        self.furniture = {}  # regions that are named like furniture, and how
        self.headings: set[int] = set()  # numbers of the lines that are main headings
        self.lines: list[tuple[str, int, int]] = []
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.stack[-1][2] if self.stack else 0))
        self.text, self.tags = [], 0

    def pop_to(self, depth: int) -> None:
        closed = [element[0] for element in self.stack[depth:]]
        if self.blocks and self.blocks[-1] >= depth:
            before = len(self.lines)
            self.end_line()
            if len(self.lines) > before and "h1" in closed:
                self.headings.add(before)
            while self.blocks and self.blocks[-1] >= depth:
                self.blocks.pop()
        self.open.subtract(closed)
        del self.stack[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.blocks and tag in CLOSED_BY_NEXT.get(self.stack[self.blocks[-1]][0], ()):
            self.pop_to(self.blocks[-1])
        if tag in BLOCKS:
            self.end_line()
        _, dropped, region, in_article = self.stack[-1] if self.stack else ("", False, 0, False)
        if not dropped:
            self.tags += 1
        if tag in VOID:
            if not dropped:
                self.text.append(" ")
            return
        named_like = ""
        if not dropped and tag not in ("html", "body"):
            named = dict(attrs)
            dropped = (tag in DROPPED_TAGS or tag == "header" and not in_article or "hidden" in named
                       or (named.get("role") or "").lower() in DROPPED_ROLES)
            if tag not in ("article", "main"):
                named_like = furniture_name(f"{named.get('class') or ''} {named.get('id') or ''}", in_article)
                if tag == "form":
                    named_like = "part"  # some sites wrap the whole page in one
                elif named_like == "part" and tag in TEXT_TAGS:
                    named_like = ""
        if (tag in REGIONS or named_like) and not dropped:
            self.parents.append(region)
            self.tags_of_region.append(tag)
            region = len(self.parents) - 1
            if named_like:
                self.furniture[region] = named_like
        if tag in BLOCKS:
            self.blocks.append(len(self.stack))
        self.open[tag] += 1
        self.stack.append((tag, dropped, region, in_article or tag in ("article", "main")))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "iframe", "canvas"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag]:
            return
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] == tag:
                if not self.stack[depth][1]:
                    self.tags += 1
                self.pop_to(depth)
                return

    def handle_data(self, data: str) -> None:
        if not (self.stack and self.stack[-1][1]):
            self.text.append(data)


def content_lines(lines: list[tuple[str, int, int]]) -> np.ndarray:
    """Which lines are in a cluster: many characters per tag, also when smoothed by a Gaussian over the lines."""
    ratios = np.array([len(text) / max(tags, 1) for text, tags, _ in lines])
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * SIGMA**2))
    weight = np.convolve(np.ones(len(ratios)), kernel, "full")[3:-3]
    smoothed = np.convolve(ratios, kernel, "full")[3:-3] / weight
    least = smoothed.mean() - smoothed.std() / 2
    return (smoothed >= least) & (ratios >= least / 2)


def path_to(parser: LineParser, region: int) -> list[int]:
    """The region and all around it, from the page inwards."""
    path = [region]
    while (region := parser.parents[region]) >= 0:
        path.append(region)
    return path[::-1]


def without_furniture(parser: LineParser, paths: list[list[int]]) -> list[int]:
    """Numbers of the lines outside furniture.  Elements around the page's only articles don't count as furniture."""
    def article(path: list[int]) -> int | None:
        return next((r for r in path if parser.tags_of_region[r] in ("article", "main")), None)

    outside = [k for k, path in enumerate(paths) if not parser.furniture.keys() & set(path)]
    if any(article(paths[k]) is not None for k in outside):
        return outside
    weights: dict[int, int] = {}
    for (text, _, _), path in zip(parser.lines, paths):
        # Without articles, the element that directly holds the most text takes their place.
        holder = article(path)
        weights[path[-1] if holder is None else holder] = weights.get(path[-1] if holder is None else holder, 0) + len(text)
    articles = {r: n for r, n in weights.items() if parser.tags_of_region[r] in ("article", "main")}
    around = path_to(parser, max(articles or weights, key=lambda r: (weights[r], -r)))
    if not articles and any(parser.furniture.get(r) == "whole" for r in around):
        return outside  # long comments, say
    furniture = parser.furniture.keys() - set(around)
    return [k for k, path in enumerate(paths) if not furniture & set(path)]


def content_regions(parser: LineParser, lines: list[int], paths: list[list[int]]) -> set[int]:
    """The articles that hold clusters, with those beside them, or, without article tags, the smallest region
    around all clusters."""
    inside = content_lines([parser.lines[k] for k in lines])
    held = [paths[k] for k, high in zip(lines, inside) if high or k in parser.headings]
    articles = {next((r for r in path if parser.tags_of_region[r] in ("article", "main")), None) for path in held}
    if articles := articles - {None}:
        around = {parser.parents[r] for r in articles}
        return {r for r, tag in enumerate(parser.tags_of_region) if r in articles or tag == "article" and parser.parents[r] in around}
    shared = 0
    for level in zip(*held):
        if len(set(level)) > 1:
            break
        shared = level[0]
    return {shared}


def extract(html: str | None) -> str:
    """The main text of one page: its blocks in page order, one per line."""
    parser = LineParser()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    paths = [path_to(parser, region) for _, _, region in parser.lines]
    lines = without_furniture(parser, paths) if paths else []
    if not lines:
        return ""
    chosen = content_regions(parser, lines, paths)
    return "\n".join(parser.lines[k][0] for k in lines if chosen & set(paths[k]))


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add ``text_col`` with the main text of ``html_col``.

    A page that is NULL, empty or has no content gives an empty text.  Other
    columns stay; one that is named like ``text_col`` is replaced.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract_all(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(extract)

    return pages.withColumn(text_col, extract_all(F.col(html_col)))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, as text for a corpus."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
