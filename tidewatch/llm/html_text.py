"""Main text of web pages, without the templates of their sites.

Every element of a page is hashed with all it holds.  Spark counts the pages of each host that have it, and elements
that recur on many pages of a host are templates, which go with the menus, notices and forms that
markup itself names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.arrow import slices
from tidewatch.llm.store import sized, stored
from tidewatch.session import ship_package

#: An element is a template if it is around so many different articles of its host and this share of them.
LEAST_PAGES, LEAST_SHARE = 10, 0.5

#: Markup runs to the end of the page if it never ends.  Quotes only count where a value begins, and no part is read twice.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no markup.
RAW = set("script style textarea title xmp".split())
#: Elements that are not part of an article's text.
ASIDE = RAW | set("head noscript template nav header footer aside form button select iframe object svg menu dialog".split())
#: Words in class, id or role that mark such elements.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header masthead "
    "menu nav navbar navigation newsletter notice notices popup promo related search share sharing sidebar social sponsor sponsored subscribe".split()
)
#: Elements that hold the article, whatever their names say of it.
HOLDERS = {"html", "body", "main", "article"}
#: How surely an element is the page's main text: a ``main`` always is, articles are if they hold half of the page's text.
IN_ARTICLE, IN_MAIN = 1, 2
#: What marks the head of an article, of which only headlines are its text.
HEAD_NAMES = {"header", "masthead"}
HEADLINES = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Names that say what else a page has or lacks, such as ``has-sidebar``.
ABOUT_OTHERS = re.compile(r"(?<!\S)(?:has|with|without|no)[-_]\S*")
#: Elements that run on within a line of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that end when another one of their kind, or of the given kinds, begins.
ENDED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


class Page:
    """One pass over a page: its text blocks, each with the elements around it."""

    def __init__(self, html: str, templates: frozenset[int] = frozenset()):
        self.elements: set[int] = set()
        self.html, self.open = html, []  # (tag, start, whether it is set aside, length of ``blocks``, place)
        self.blocks: list[tuple[str, int]] = []
        self.line: list[str] = []
        self.templates = templates
        self.read()

    def read(self) -> None:
        html, at = self.html, 0
        while match := MARKUP.search(html, at):
            self.text(html[at : match.start()])
            at = match.end()
            ending, tag = match[1], (match[2] or "").lower()
            if not tag:
                continue
            if ending:
                self.end(tag, match.start(), at)
                continue
            for own, by in ENDED_BY.items():
                if self.open and (tag in by if by else tag not in INLINE):
                    self.end(own, match.start(), match.start(), within={"table", "ul", "ol", "dl"} if by else {"button", "td", "th"})
            if tag not in INLINE:
                self.flush()
            if tag in VOID:
                self.text(" " if tag == "br" else "")
                continue
            names = " ".join(filter(None, (x for found in NAMES.findall(match[3]) for x in found))) if match[3] else ""
            above = self.open[-1] if self.open else (None, 0, False, 0, 0)
            own = set() if tag in HOLDERS else set(re.split(r"[^a-z]+", ABOUT_OTHERS.sub("", names.lower())))
            place = max(above[4], {"article": IN_ARTICLE, "main": IN_MAIN}.get(tag, 0))
            marks = ({tag} & ASIDE) | (own & ASIDE_NAMES)
            if marks and above[2] is not True:
                aside = "head" if place and marks <= HEAD_NAMES else True
            else:
                aside = False if above[2] == "head" and tag in HEADLINES else above[2]
            self.open.append((tag, match.start(), aside, len(self.blocks), place))
            if tag in RAW:
                close = re.compile(rf"</{re.escape(tag)}", re.I).search(html, at)
                at = close.start() if close else len(html)
        self.text(html[at:])
        while self.open:
            self.end(self.open[-1][0], len(html), len(html))
        self.flush()

    def text(self, text: str) -> None:
        if text and not (self.open and self.open[-1][2]):
            self.line.append(text)

    def flush(self) -> None:
        """End a block of text."""
        if self.line:
            block = " ".join(unescape("".join(self.line)).split())
            if block:
                self.blocks.append((block, self.open[-1][4] if self.open else 0))
            self.line = []

    def end(self, tag: str, stop: int, after: int, within: set[str] = frozenset()) -> None:
        """Close an element and all that is open in it; nothing happens if it isn't open."""
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                break
            if self.open[depth][0] in within:
                return
        else:
            return
        if tag not in INLINE:
            self.flush()
        while len(self.open) > depth:
            _, start, _, blocks, _ = self.open.pop()
            if tag not in INLINE:
                own = xxhash.xxh64_intdigest(self.html[start:stop]) - 2**63
                self.elements.add(own)
                if own in self.templates:
                    del self.blocks[blocks:]

    def main_text(self) -> str:
        """The blocks of the ``main`` element, else those of articles that hold at least half of the text, else all, in page order."""
        length = lambda blocks: sum(map(len, blocks))
        every = [block for block, _ in self.blocks]
        main = [block for block, place in self.blocks if place == IN_MAIN]
        articles = [block for block, place in self.blocks if place == IN_ARTICLE]
        return "\n".join(main or (articles if 2 * length(articles) >= length(every) else every))


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^.*?://([^/?#]*)", 1)), F.lit(""))


def unused(name: str, table: DataFrame) -> str:
    """``name``, with underscores before it until no column of ``table`` has it."""
    taken = {column.lower() for column in table.columns}
    while name in taken:
        name = "_" + name
    return name


def main_texts(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of every page, to ``pages`` (``url``, ``html``).

    Blocks of text are joined by line ends in page order, with references decoded and white space
    squeezed.  Null and empty pages, and pages without text, have an empty text.  Pages without a host count as one host.
    All rows stay, repeated ones too; an input column named ``text`` is replaced.
    """
    ship_package(pages.sparkSession)
    pages = pages.drop("text")

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                found = []
                for host, html in zip(*(column.to_pylist() for column in part.columns)):
                    page = Page(html or "")
                    article = xxhash.xxh64_intdigest(page.main_text()) - 2**63
                    found += [(host, own, article) for own in [0, *page.elements]]
                columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["host", "element", "article"])

    # copies of an article count once, or its own elements would be templates; element 0 stands for the page itself
    counts = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(elements, "host string, element long, article long")
    counts = stored(counts.distinct().groupBy("host", "element").count().where(F.col("count") >= LEAST_PAGES), "page_elements")
    hosts = counts.where("element = 0").select("host", F.col("count").alias("pages"))
    templates = counts.where("element != 0").join(hosts, "host").where(F.col("count") >= LEAST_SHARE * F.col("pages"))
    templates = stored(templates.groupBy("host").agg(F.collect_list("element").alias("templates")), "page_templates")

    host, own = (unused(name, pages) for name in ("host", "templates"))
    known = sized(templates.select(F.col("host").alias(host), F.col("templates").alias(own)))
    rows = pages.withColumn(host, host_of(F.col("url"))).join(known, host, "left").select(*pages.columns, own)
    names = [*pages.columns, "text"]
    html, known = rows.columns.index("html"), len(pages.columns)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, html):
                texts = [Page(page or "", frozenset(own or ())).main_text() for page, own in zip(part.column(html).to_pylist(), part.column(known).to_pylist())]
                kept = part.columns[:known] + part.columns[known + 1 :]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], names=names)

    return rows.mapInArrow(extract, T.StructType([*pages.schema.fields, T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = main_texts(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
