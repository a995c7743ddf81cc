"""Extract the main text of web pages with a style tree for each site.

Pages of one host share a template.  Their element trees are merged into one
style tree, whose nodes are paths of tags and class names.  A node's importance
joins two entropies over the host's pages: that of its content (pairs of
neighbouring words) and that of its presentation (the elements it stands
among).  What stands on every page alike (menus, notices, slogans) has an
importance near 0 and is removed; what differs from page to page stays.  A node
seen on few pages proves little, so its importance starts high and falls with
the number of pages that repeat it.

Elements whose purpose is stated by tag, role or class name (navigation, page
headers, scripts, forms, adverts, comments and the like) are removed on every
page, unless they hold the page's article.  What a page marks as its article is
kept from removal by importance: a site may well repeat an article.

Defined results: null or empty HTML gives an empty text; pages cut off anywhere
are read up to there, without the unfinished tag; texts of any length are read
whole; repeated rows give equal texts, and count as one page of the style tree;
an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.batches import bound_text_batches
from pricewise.llm.url_rules import url_host
from pricewise.session import materialize

LEAST_IMPORTANCE = 0.3
PRESENTATION_WEIGHT = 0.1  # of a node's importance; the rest is its content's
PRIOR_PAGES = 8  # a node is weighed as if this many more pages had been seen without it

# HTML's own element kinds
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title xmp iframe noembed noframes noscript template".split())
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary "
             "table tbody td tfoot th thead tr ul".split())
REMOVED = RAW | set("head nav footer aside form button select menu dialog svg canvas object audio video search".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
SCOPES = set("ul ol dl table article section div main body".split())
ROLES = set("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
# Words of class names and ids that state a purpose other than the main text
ASIDES = set("ad ads advert adverts advertisement comment comments disqus promo promoted related replies reply sponsored".split())
PURPOSES = ASIDES | set("advertising banner breadcrumb breadcrumbs cookie cookies consent footer masthead menu nav navbar navigation "
                        "newsletter notice notices pagination popup share sharing sidebar signup social sponsor subscribe toolbar "
                        "widget".split())
STATES = set("has with without no is js".split())  # "has-sidebar" tells how an element looks, not what it is
TAG = re.compile(r"<(?:!--(.*?)(?:-->|\Z)|([!?][^>]*)(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^\"'>])*+)(>|\Z))", re.S)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
TELLING = re.compile(r"class|id|role", re.I)
SPACE = re.compile(r"\s+")


@dataclass(slots=True, eq=False)
class Element:
    """An element of a page; ``aside`` marks purposes that an article may have too, such as a reader's comment."""

    tag: str
    name: str
    above: Element | None
    removed: bool = False
    aside: bool = False
    article: bool = False
    below: list[str] = field(default_factory=list)

    def line(self) -> Iterator[Element]:
        """The element and those around it, innermost first."""
        element: Element | None = self
        while element:
            yield element
            element = element.above

    def path(self) -> str:
        return "/".join(e.name for e in self.line())


@dataclass(slots=True)
class Block:
    """A block of text: the element that it stands in, and its pieces with the innermost element of each."""

    element: Element
    pieces: list[tuple[Element, str]]


def read_element(tag: str, attributes: str, above: Element) -> Element:
    """An element with its name in the style tree and what its tag, role, class and id state about it."""
    element = Element(tag, tag, above, removed=tag in REMOVED, article=tag == "article")
    element.removed |= tag == "header" and not any(e.tag in ("article", "main") for e in above.line())
    for key, value in ATTRIBUTE.findall(attributes) if TELLING.search(attributes) or "hidden" in attributes.lower() else ():
        key, words = key.lower(), value.strip("\"'").lower()
        if key == "hidden":
            element.removed = True
        elif key == "role":
            element.removed |= words in ROLES
        elif key in ("class", "id"):
            names = words.split()
            if key == "class" and names:
                element.name = tag + "." + ".".join(sorted(set(names)))
            if tag == "article":
                stated = ASIDES.intersection(names)
            elif tag in ("main", "body", "html"):
                stated = set()
            else:
                parts = [re.split(r"[_-]+", name) for name in names]
                stated = PURPOSES.intersection(part for name in parts if name[0] not in STATES for part in name)
            element.removed |= bool(stated)
            element.aside |= not ASIDES.isdisjoint(stated)
    return element


def read_page(page: str) -> list[Block]:
    """The blocks of text of a page, in order.

    Unclosed elements end where HTML ends them: at the next block of their
    kind, or with the element around them.
    """
    top = Element("", "", None)
    stack = [top]
    blocks: list[Block] = []
    pieces: list[tuple[Element, str]] = []
    at = 0

    def end_block() -> None:
        nonlocal pieces
        if any(text and not text.isspace() for _, text in pieces):
            blocks.append(Block(next(e for e in stack[-1].line() if e.tag in BLOCKS or e is top), pieces))
        pieces = []

    while at < len(page):
        begin = page.find("<", at)
        match = TAG.match(page, begin) if begin >= 0 else None
        if not match:
            if begin >= 0 and page[begin:] in ("<", "</"):  # a tag cut off before its name
                pieces.append((stack[-1], page[at:begin]))
                break
            end = len(page) if begin < 0 else begin + 1
            pieces.append((stack[-1], page[at:end]))
            at = end
            continue
        pieces.append((stack[-1], page[at:begin]))
        at = match.end()
        closing, tag, attributes, ended = match.group(3, 4, 5, 6)
        if not tag or not ended:
            continue
        tag = tag.lower()
        if tag == "br":
            pieces.append((stack[-1], " "))
            continue
        if tag in BLOCKS:
            end_block()
        if closing:
            # an inline element ends within its block
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
                if tag not in BLOCKS and stack[i].tag in BLOCKS:
                    break
            continue
        if tag in VOID:
            continue
        if tag in RAW:
            close = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
            at = close.end() if close else len(page)
            continue
        if tag in BLOCKS:
            ends = CLOSES.get(tag, set()) | {"p"}
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in ends:
                    del stack[i:]
                elif stack[i].tag in SCOPES:
                    break
        elif not attributes and tag not in REMOVED and (stack[-1] is top or stack[-1].tag in BLOCKS):
            continue  # plain inline elements change nothing
        element = read_element(tag, attributes, stack[-1])
        if tag in BLOCKS and stack[-1].below[-1:] != [element.name]:
            stack[-1].below.append(element.name)
        stack.append(element)
    end_block()
    return blocks


def keep_article(blocks: list[Block]) -> None:
    """Take back the removal of the elements around a page's article.

    That is the longest article inside a removed element, if no other article
    stays or all that stays is shorter.  Comments and teasers may be marked as
    articles as well; they don't count.
    """
    lengths: dict[Element, int] = {}
    staying, stays = 0, False
    for block in blocks:
        line = list(block.element.line())
        length = sum(len(text) for _, text in block.pieces)
        if not any(e.removed for e in line):
            staying += length
            stays |= any(e.article for e in line)
            continue
        for i, element in enumerate(line):
            if element.article and not any(e.removed for e in line[:i]) and not any(e.aside for e in line[i:]):
                lengths[element] = lengths.get(element, 0) + length
    if lengths:
        article = max(lengths, key=lengths.__getitem__)
        if not stays or lengths[article] > staying:
            for element in article.line():
                element.removed = False


def page_blocks(page: str | None) -> Iterator[tuple[Element, bool, str]]:
    """(element, inside the article, text) of every block that no element's stated purpose removes, in order."""
    blocks = read_page(page or "")
    keep_article(blocks)
    gone: dict[Element, bool] = {}

    def is_gone(element: Element) -> bool:
        if element not in gone:
            gone[element] = any(e.removed for e in element.line())
        return gone[element]

    for block in blocks:
        text = SPACE.sub(" ", html.unescape("".join(text for element, text in block.pieces if not is_gone(element)))).strip()
        if text:
            yield block.element, any(e.article or e.tag == "main" for e in block.element.line()), text


def node_number(path: str) -> int:
    return xxhash.xxh64_intdigest(path) - (1 << 63)


def word_pairs(texts: list[str]) -> set[int]:
    """Numbers of all pairs of neighbouring words; of the word itself where a text has only one."""
    pairs: set[int] = set()
    for text in texts:
        words = text.split(" ")
        pairs.update(map(node_number, map(" ".join, zip(words, words[1:])) if len(words) > 1 else words))
    return pairs


def style_nodes(pages: DataFrame) -> DataFrame:
    """(host, page, node, layout, words): each node with text outside the article that a page has.

    ``layout`` stands for the elements that the node stands among, ``words``
    for its pairs of words.
    """
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, number, page in zip(*(batch[name].to_pylist() for name in ("host", "page", "html"))):
                texts: dict[str, list[str]] = {}
                layouts: dict[str, str] = {}
                for element, article, text in page_blocks(page):
                    if not article:
                        path = element.path()
                        texts.setdefault(path, []).append(text)
                        layouts[path] = " ".join((element.above or element).below)
                rows += [(host, number, node_number(path), node_number(layouts[path]), list(word_pairs(found)))
                         for path, found in texts.items()]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["host", "page", "node", "layout", "words"])

    found = pages.select("host", "page", "html").mapInArrow(nodes, "host string, page long, node long, layout long, words array<long>")
    return found.dropDuplicates(["host", "page", "node"])


def node_importance(nodes: DataFrame) -> DataFrame:
    """(host, node, pages, content, presentation, importance) of every node of the style trees, from 0 to 1.

    Where n of a node's m pages share a word pair or a layout, log(n) of the
    log(m) that would be possible is lost.  Averages over all pairs and pages
    give the two parts.
    """
    features = nodes.select("host", "node", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("layout"), F.col("layout").alias("number"))),
        F.transform("words", lambda word: F.struct(F.lit(False).alias("layout"), word.alias("number"))))).alias("feature"))
    counts = features.groupBy("host", "node", "feature").agg(F.count(F.lit(1)).alias("n"))
    layout = F.col("feature.layout")

    def lost(kind: Column) -> Column:
        return F.sum(F.when(kind, F.col("n") * F.log("n"))) / F.sum(F.when(kind, F.col("n")))

    possible = F.log(F.col("pages") + PRIOR_PAGES)
    return (counts.groupBy("host", "node")
            .agg(F.sum(F.when(layout, F.col("n"))).alias("pages"), lost(~layout).alias("content"), lost(layout).alias("presentation"))
            .withColumns({name: 1 - F.col(name) / possible for name in ("content", "presentation")})
            .withColumn("importance", (1 - PRESENTATION_WEIGHT) * F.col("content") + PRESENTATION_WEIGHT * F.col("presentation")))


def main_text(page: Column, low: Column) -> Column:
    """The page's main text, its blocks two line ends apart, without the style nodes in ``low``."""
    @F.arrow_udf("string")
    def extracted(pages: pa.Array, lows: pa.Array) -> pa.Array:
        out = []
        for page, low in zip(pages, lows):
            nodes = set(low.as_py() or ())
            out.append("\n\n".join(text for element, article, text in page_blocks(page.as_py())
                                   if article or not nodes or node_number(element.path()) not in nodes))
        return pa.array(out, pa.string())

    return extracted(page, low)


def extract_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for each row of (page_id, url, html).

    A page's list of unimportant nodes is no longer than the page.  The lists
    are written first, so Spark knows their size when it chooses how to join
    them.
    """
    bound_text_batches(spark)
    host = url_host(F.col("url"))
    pages = pages.select("page_id", "url", "html", host.alias("host"), F.xxhash64(host, "html").alias("page"))
    nodes = materialize(spark, style_nodes(pages), "style_nodes")
    low = node_importance(nodes).where(F.col("importance") < LEAST_IMPORTANCE).select("host", "node")
    lists = materialize(spark, nodes.select("host", "page", "node").join(low, ["host", "node"])
                        .groupBy("page").agg(F.collect_set("node").alias("low")), "unimportant_nodes")
    return pages.join(lists, "page", "left").select("page_id", "url", main_text(F.col("html"), F.col("low")).alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page and its length."""
    texts = extract_pages(spark, spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
