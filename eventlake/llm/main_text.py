"""Main text of web pages, with templates deduced from the pages of each host.

A page is read into blocks of text and the elements around them. Elements that are
menus, headers, footers, adverts, forms, comments and the like by their tag or name
go. What remains is compared over all pages of the host: tokens (elements and texts in
their place) that occur equally often on the same pages form an equivalence class.
The class of the page itself and the classes nested in it are the host's template:
its texts are the same on every page and go too, and its elements are the slots that
hold each page's own text.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import checkpointed, ship_package

# Elements without any text of the article.
OUTSIDE = set("head nav footer aside form dialog script style noscript template iframe svg math object canvas audio video "
              "button select option textarea label fieldset menu datalist".split())
# Words in a class, id or role that name such an element.
OUTSIDE_NAMES = set("ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent notice "
                    "alert sidebar complementary navigation nav navbar menu breadcrumb breadcrumbs pagination pager header "
                    "masthead footer contentinfo comment comments disqus respond reply replies share sharing social related "
                    "recommended newsletter subscribe signup login search popup modal dialog toolbar skip hidden".split())
MAIN_NAMES = set("main article content post entry story".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that group blocks, and elements that only begin a new block.
CONTAINERS = OUTSIDE | set("html body main article section header div ul ol dl table center details".split())
BLOCKS = HEADINGS | set("p li dt dd tr pre blockquote address figure figcaption hr caption summary title".split())
EMPTY = {"hr", "br", "img", "meta", "link", "input"}
WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

BROADCAST_BYTES = 32 << 20
TEMPLATE_COPIES = 16


@dataclass(slots=True)
class Element:
    parent: int
    tag: str
    path: str
    outside: bool  # by its tag
    named_outside: bool
    main: bool
    holds_main: bool = False


@dataclass(slots=True)
class Block:
    element: int
    heading: bool
    text: str
    linked: int  # characters of links


class Page(HTMLParser):
    """The blocks of one page; ``open_blocks`` are those that tags and names leave open."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element(-1, "", "", False, False, False)]
        self.blocks: list[Block] = []
        self.stack, self.parts = [0], []
        self.linked = self.links = 0
        self.heading = False
        self.feed(html)
        self.close()
        self._end_block()
        self._judge()

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.links = 1
        elif tag in CONTAINERS:
            self._end_block()
            given = dict(attrs)
            name = " ".join(given.get(a) or "" for a in ("class", "id", "role"))
            words = {w.lower() for w in WORD.findall(name)} if name != "  " else set()
            outside = bool(words & OUTSIDE_NAMES) and tag not in ("html", "body")
            at = self.stack[-1]
            self.elements.append(Element(at, tag, f"{self.elements[at].path}/{tag}.{name.strip()}", tag in OUTSIDE, outside,
                                         not outside and (tag in ("article", "main") or bool(words & MAIN_NAMES))))
            self.stack.append(len(self.elements) - 1)
        elif tag in BLOCKS:
            self._end_block()
            self.heading = tag in HEADINGS
            if tag == "h1":
                self._hold(self.stack[-1])
        elif tag in ("td", "th"):
            self.parts.append(" ")

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = 0
        elif tag in CONTAINERS:
            depth = next((i for i in range(len(self.stack) - 1, 0, -1) if self.elements[self.stack[i]].tag == tag), 0)
            if depth:
                self._end_block()
                del self.stack[depth:]
        elif tag in BLOCKS:
            self._end_block()

    def handle_startendtag(self, tag, attrs):
        # A slash closes only elements that have no content anyway.
        self.handle_starttag(tag, attrs)

    def handle_data(self, data):
        self.parts.append(data)
        self.linked += self.links * len(data)

    def _end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(self.stack[-1], self.heading, text, self.linked))
        self.parts, self.linked, self.heading = [], 0, False

    def _hold(self, at: int):
        while at >= 0 and not self.elements[at].holds_main:
            self.elements[at].holds_main = True
            at = self.elements[at].parent

    def _judge(self):
        """Leave open the blocks inside the article, or all that no tag or name excludes if there is none."""
        for element in self.elements:
            if element.main:
                self._hold(element.parent)
        outside, main = [], []
        for e in self.elements:
            within = e.parent >= 0 and main[e.parent]
            # A name such as "with-sidebar" around the article doesn't exclude it.
            out = (e.outside or (e.named_outside and not e.holds_main) or (e.tag == "header" and not within))
            outside.append(out or (e.parent >= 0 and outside[e.parent]))
            main.append(within or e.main)
        self.open_blocks = [b for b in self.blocks if not outside[b.element]]
        self.has_main = any(main[b.element] for b in self.open_blocks)
        if self.has_main:
            self.open_blocks = [b for b in self.open_blocks if main[b.element]]

    def path(self, block: Block) -> str:
        return self.elements[block.element].path


def token(path: str, text: str = "") -> int:
    return int.from_bytes(hashlib.md5(f"{path}\n{text}".encode("utf-8", "replace")).digest()[:8], "little", signed=True)


def page_tokens(pages: DataFrame) -> DataFrame:
    """(host, mark, token, path, n, chars, linked): the open elements and texts of each page, and the page itself.

    Texts have no path; ``mark`` tells pages apart.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[] for _ in range(7)]
            for host, mark, html in zip(*(batch[c].to_pylist() for c in ("host", "mark", "html"))):
                page = Page(html)
                found = defaultdict(lambda: [0, 0, 0])
                found[""][0] = 1
                texts = defaultdict(int)
                for block in page.open_blocks:
                    path = page.path(block)
                    figures = found[path]
                    figures[0] += path != ""
                    figures[1] += len(block.text)
                    figures[2] += block.linked
                    texts[token(path, block.text)] += 1
                rows = [(token(path), path, *figures) for path, figures in found.items()]
                rows += [(text, None, n, 0, 0) for text, n in texts.items()]
                for row in rows:
                    for column, value in zip(out, (host, mark, *row)):
                        column.append(value)
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)],
                                             ["host", "mark", "token", "path", "n", "chars", "linked"])

    return pages.select("host", "mark", "html").mapInArrow(
        read, "host string, mark long, token long, path string, n long, chars long, linked long")


def templates(pages: DataFrame, min_pages: int, percent: int) -> DataFrame:
    """(host, texts, slots): the template of every host with at least ``min_pages`` pages.

    A token's occurrence vector is how often it stands on each page of the host. Two
    random sums over the vector stand for it, so classes are found by grouping, however
    many pages a host has. Tokens on fewer than ``percent`` percent of the pages are left
    out, so a template is about as large as a page.
    """
    weight = lambda seed: F.sum((F.col("n") * F.pmod(F.xxhash64("mark", F.lit(seed)), F.lit(1 << 31))).cast("decimal(28,0)"))
    tokens = page_tokens(pages).groupBy("host", "token").agg(
        F.first("path", True).alias("path"), F.count("*").alias("pages"), weight(1).alias("v1"), weight(2).alias("v2"),
        F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
    tokens = checkpointed(tokens.where(F.col("pages") >= min_pages))
    hosts = tokens.where("path = ''").select("host", F.col("pages").alias("all_pages"))
    frequent = tokens.join(hosts, "host").where(100 * F.col("pages") >= percent * F.col("all_pages"))
    classes = frequent.groupBy("host", "pages", "v1", "v2").agg(
        F.collect_list(F.struct("token", "path", "chars", "linked")).alias("members"))
    # A class is part of the template if it has an element to hold its texts.
    nested = classes.where(F.exists("members", lambda m: m["path"].isNotNull()))
    members = nested.select("host", F.explode("members").alias("m")).select("host", "m.*")
    return members.groupBy("host").agg(
        F.collect_list(F.when(F.col("path").isNull(), F.col("token"))).alias("texts"),
        F.max(F.when(2 * F.col("linked") <= F.col("chars"), F.col("chars"))).alias("most"),
        F.collect_list(F.when(F.col("path").isNotNull(), F.struct("token", "chars", "linked"))).alias("elements")).select(
        "host", "texts", F.transform(
            F.filter("elements", lambda e: (2 * e["linked"] <= e["chars"]) & (10 * e["chars"] >= F.col("most"))),
            lambda e: e["token"]).alias("slots"))


def own_text(html: str, texts: set[int], slots: set[int]) -> str:
    """The page's text without its template."""
    page = Page(html)
    blocks = page.open_blocks
    if not page.has_main:
        # Without a named article, text stands in the slots; with no template, menus are told by their links.
        blocks = [b for b in blocks if b.heading or (token(page.path(b)) in slots if slots else 2 * b.linked <= len(b.text))]
    if texts:
        own = [b for b in blocks if token(page.path(b), b.text) not in texts]
        # Pages that are copies of each other have no text of their own; theirs isn't a template.
        if 2 * sum(len(b.text) for b in own) >= sum(len(b.text) for b in blocks):
            blocks = own
    return "\n\n".join(b.text for b in blocks)


def extract(pages: DataFrame, keep: list[str], url: str = "url", html: str = "html", min_pages: int = 10,
            percent: int = 80) -> DataFrame:
    """The columns ``keep`` of every page with its main text and that text's length.

    White space inside a block becomes one space, and blocks are joined by an empty line. A
    null or empty page has an empty text. Pages with a null url form a host of their own.
    Repeated rows stay, and each page is read whole, however long it is.
    """
    ship_package(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.struct(*keep).alias("kept"), host.alias("host"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    marked = rows.withColumn("mark", F.xxhash64("kept", "html"))
    found = checkpointed(templates(marked, min_pages, percent).where((F.size("texts") > 0) | (F.size("slots") > 0)))
    size = found.agg(F.sum(8 * (F.size("texts") + F.size("slots")) + F.length("host") + 64)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        joined = rows.join(F.broadcast(found), "host", "left")
    else:
        # A host may have a large share of all pages, so its template is joined in several copies.
        copies = found.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(TEMPLATE_COPIES - 1))))
        spread = rows.withColumn("copy", F.pmod(F.xxhash64("html"), F.lit(TEMPLATE_COPIES)).cast("int"))
        joined = spread.join(copies, ["host", "copy"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("html", "texts", "slots"))
            text = [own_text(html, set(texts or ()), set(slots or ())) for html, texts, slots in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch["kept"], pa.array(text, pa.string())], ["kept", "text"])

    kind = rows.schema["kept"].dataType.simpleString()
    return (joined.select("kept", "html", "texts", "slots").mapInArrow(write, f"kept {kind}, text string")
            .select("kept.*", "text", F.length("text").cast("long").alias("n_chars")))
