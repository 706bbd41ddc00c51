"""Main text of web pages by composite text density.

A page is read into a tree of its block elements; inline markup only adds to
the counts of the block around it.  A block's density is its characters per
tag, lowered the more of them lie in links (Sun, Song and Liao, "DOM based
content extraction via text density", 2011).  The block whose children have the
largest sum of densities is the core of the article.  The lowest density on its
path to the body is the threshold for further parts of the article elsewhere,
be they sections or single paragraphs.
The subtree that spans all parts is returned whole, so short paragraphs stay.

Menus, forms, notices, adverts, reader comments and the like are recognised by
their element, role or class and never count.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chronoledger.sources.tables import read_table

PAGE_SCHEMA = "page_id bigint, url string, text string, n_chars bigint"

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|object|svg|annotation-xml|annotation|select|button)\b[^>]*+>"
    r".*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?/][^>]*+>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"([^\s=>/\"']++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++)))?")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption address details summary fieldset center nav header footer aside form dialog menu".split()
)
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BOILERPLATE = frozenset("nav footer aside form dialog menu".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog".split())
# Class names and ids that mark blocks around an article, alone or put together, as in "cookie-notice".
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "gdpr login menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget rail discussion responses replies".split()
)
# Of these, the ones that as an id may be the anchor of a section in the article itself.
SECTION_TITLES = frozenset("discussion responses replies".split())
# Words that may stand beside them, as in "site-footer", without making it the name of something else.
NEUTRAL_NAMES = frozenset(
    "site global main primary secondary top bottom left right list item items box bar block section area container wrapper slot "
    "form buttons links icons posts articles stories content unit reader readers".split()
)
NEVER_BOILERPLATE = frozenset("html body main article".split())


class Block:
    """A block element with the counts of everything below it."""

    __slots__ = ("tag", "parent", "children", "dropped", "chars", "tags", "link_chars", "link_tags", "density", "total", "in_article")

    def __init__(self, tag: str, parent: Block | None, dropped: bool) -> None:
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.children: list[Block] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0
        self.in_article = tag in ("article", "main") or parent is not None and parent.in_article
        if parent is not None:
            parent.children.append(self)

    def path(self) -> Iterator[Block]:
        node = self
        while node is not None:
            yield node
            node = node.parent


def _is_boilerplate(tag: str, attributes: str, parent: Block) -> bool:
    if tag in NEVER_BOILERPLATE:
        return False
    if tag in BOILERPLATE:
        return True
    if tag == "header" and not parent.in_article:
        return True
    names = BOILERPLATE_NAMES if parent.in_article else BOILERPLATE_NAMES | {"header"}
    for kind, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        kind, value = kind.lower(), "".join(values)
        if kind == "hidden" or kind == "role" and value.lower() in BOILERPLATE_ROLES:
            return True
        if kind in ("class", "id"):
            for name in value.split():
                # The whole name counts: "has-sidebar" or "share-price" is no sidebar and no share button.
                parts = {x.lower() for x in NAME_PART.findall(name)} - NEUTRAL_NAMES
                if parts and parts <= names - (SECTION_TITLES if kind == "id" else set()):
                    return True
    return False


def _keep_articles(blocks: list[Block]) -> None:
    """Settle which blocks are dropped: those marked themselves or inside a marked one.

    A block around the page's article is never dropped, whatever its name.  Only
    where another article stands free are those in marked blocks teasers or comments.
    """
    # Parents come before their children.
    hidden = set()
    for b in blocks:
        if b.dropped or id(b.parent) in hidden:
            hidden.add(id(b))
    articles = [b for b in blocks if b.tag == "article"]
    if any(id(b) not in hidden for b in articles):
        articles = []
    around = set()
    for article in articles + [b for b in blocks if b.tag == "main"]:
        for up in article.path():
            if id(up) in around:
                break
            around.add(id(up))
            up.dropped = False
    for b in blocks:
        b.dropped = b.dropped or b.parent.dropped


def read_blocks(page: str) -> tuple[Block, list[tuple[Block, str]]]:
    """The tree of blocks and, in page order, each run of text with the block that holds it."""
    root = node = Block("body", None, False)
    blocks: list[Block] = []
    runs: list[tuple[Block, str]] = []
    text: list[str] = []
    in_link = False
    is_open: Counter[str] = Counter()

    def leave(last: Block) -> None:
        """Close the blocks from the current one up to ``last``."""
        nonlocal node
        while node is not last.parent:
            is_open[node.tag] -= 1
            node = node.parent

    def end_run() -> None:
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if joined:
                runs.append((node, joined))

    def add(piece: str) -> None:
        text.append(piece)
        n = len(piece.strip())
        node.chars += n
        if in_link:
            node.link_chars += n

    at = 0
    # Closes a tag that the page breaks off in; without any ">" ahead, looking for one from each "<" would take long.
    page += ">"
    for m in TOKEN.finditer(page):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        tag = m[3] and m[3].lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
            node.tags += 1
        elif tag == "hr":
            end_run()
        elif tag not in BLOCKS:
            if not m[2]:
                node.tags += 1
            if tag == "a":
                in_link = not m[2]
                node.link_tags += in_link
        elif m[2]:
            end_run()
            in_link = False
            if tag in ("html", "body"):
                continue
            if is_open[tag]:
                leave(next(up for up in node.path() if up.tag == tag))
        elif tag not in ("html", "body"):
            end_run()
            in_link = False
            closes = SELF_CLOSING.get(tag, {"p"})
            if tag in SELF_CLOSING and tag != "p":
                # An open item ends where the next one of its list or row begins.
                for up in node.path():
                    if up.tag in closes and up.parent is not None:
                        leave(up)
                        if tag != "tr" or up.tag == "tr":
                            break
                    elif up.tag not in ("p", *closes):
                        break
            elif node.tag == "p":
                leave(node)
            is_open[tag] += 1
            node = Block(tag, node, _is_boilerplate(tag, m[4], node))
            blocks.append(node)
    add(page[at:-1])
    end_run()
    _keep_articles(blocks)
    return root, [(holder, run) for holder, run in runs if not holder.dropped]


def measure(root: Block) -> list[Block]:
    """Fill in the counts, densities and sums of the blocks that can hold content; returns them, parents first."""
    nodes = [root]
    for node in nodes:
        nodes += [c for c in node.children if not c.dropped]
    for node in reversed(nodes):
        for c in node.children:
            if not c.dropped:
                node.chars += c.chars
                node.tags += c.tags + 1
                node.link_chars += c.link_chars
                node.link_tags += c.link_tags
    linked = root.link_chars / max(1, root.chars)
    for node in nodes:
        c, t, lc, lt = node.chars, max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
        if c:
            base = math.log(c * node.link_chars / max(1, c - node.link_chars) + linked * c + math.e)
            node.density = c / t * max(0.0, math.log(c * t / (lc * lt) + 1) / math.log(base + 1))
    for node in nodes:
        node.total = sum(c.density for c in node.children if not c.dropped)
    return nodes


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, joined by an empty line; empty without any."""
    if not page:
        return ""
    root, runs = read_blocks(page)
    if not runs:
        return ""
    nodes = measure(root)
    core = max(nodes, key=lambda n: n.total)
    threshold = min(n.density for n in core.path())
    way = list(core.path())
    # How far up the way from the core to the body each block hangs.
    place = {id(node): i for i, node in enumerate(way)}
    farthest = 0
    for node in nodes:
        if id(node) not in place:
            place[id(node)] = place[id(node.parent)]
            # Any block as dense as the way to the core is another part of the article, a single paragraph too.
            if node.density >= threshold:
                farthest = max(farthest, place[id(node)])
    chosen = way[farthest]
    chosen = next((up for up in chosen.path() if up.tag == "article"), chosen)
    within = {id(chosen)}
    for node in nodes:
        if node.parent is not None and id(node.parent) in within:
            within.add(id(node))
    return "\n\n".join(run for holder, run in runs if id(holder) in within) or "\n\n".join(run for _, run in runs)


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages``.

    A null or empty page, or one without content, has an empty text.  Repeated
    rows are extracted alike; an empty table gives an empty result.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, PAGE_SCHEMA)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_pages(read_table(spark, root, "pages"))
