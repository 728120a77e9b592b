"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered by the share of them in links.
Articles are runs of dense blocks, so the element whose blocks have the largest sum of
densities holds the article, or most of it. Blocks elsewhere join it by their density against the
sparsest element on the path from the body to it. <article> and <main> tags count little, as
pages also use them for teasers and for parts of an article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import groupby
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame

from .words import text_blocks

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>?|<(?=/?[a-zA-Z])[^>]*\Z|[^<]+|<""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section table tbody td tfoot th thead tr ul""".split())
# Elements that never belong to an article, by tag and by a word of their class, id or role.
LEFT_OUT = set("nav footer aside form button select dialog head".split())
LEFT_OUT_NAMES = set("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer header menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar
    social sponsor sponsored subscribe widget""".split())
# An open element of the first kind ends where one of the second kind starts.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "tr": {"tr"}}

MARKED = 1.2  # the density sum of an <article> or <main> counts so many times
JOINING = 0.5  # of the sparsest density on the path, for blocks elsewhere; parts of an article differ that much


class Element:
    """An element with the counts of its whole subtree; ``parts`` are texts and elements in order."""

    __slots__ = ("tag", "parts", "chars", "tags", "link_chars", "link_tags", "density", "total", "left_out", "block")

    def __init__(self, tag: str, left_out: bool = False):
        self.tag, self.left_out = tag, left_out
        self.block = tag in BLOCKS  # or holds a block
        self.parts: list[str | Element] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def parse(html: str) -> Element:
    """The tree under the body; unclosed and stray tags are treated as browsers mostly do."""
    root = Element("body")
    path = [root]
    for token in TOKEN.finditer(html):
        tag = token[3]
        if tag is None:
            text = token[0]
            if token[1] is None and (text[0] != "<" or text == "<"):
                path[-1].parts.append(text)
            continue
        tag = tag.lower()
        if token[2]:
            at = next((i for i in range(len(path) - 1, 0, -1) if path[i].tag == tag), 0)
            if at and not (tag not in BLOCKS and any(p.tag in BLOCKS for p in path[at + 1:])):
                del path[at:]
            continue
        if tag in ("html", "body"):
            continue
        for i in range(len(path) - 1, 0, -1):
            if tag in ENDED_BY.get(path[i].tag, ()):
                del path[i:]
                break
            if path[i].tag in BLOCKS:
                break
        names = {w for m in NAMES.finditer(token[4]) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
        inside = any(p.tag in ("article", "main") for p in path)
        left_out = tag in LEFT_OUT or bool(names & LEFT_OUT_NAMES) or tag == "header" and not inside
        element = Element(tag, left_out)
        path[-1].parts.append(element)
        if tag not in VOID and not token[4].endswith("/"):
            path.append(element)
    return root


def _elements(root: Element) -> list[Element]:
    """All kept elements, parents first."""
    found = [root]
    for element in found:
        found.extend(p for p in element.parts if isinstance(p, Element) and not p.left_out)
    return found


def _wrap_loose_text(root: Element) -> None:
    """Give text that stands beside blocks a block of its own, so that it is measured like them."""
    for element in reversed(_elements(root)):
        blocks_inside = [isinstance(p, Element) and p.block and not p.left_out for p in element.parts]
        if any(blocks_inside):
            element.block = True
            parts: list[str | Element] = []
            for is_block, run in groupby(zip(blocks_inside, element.parts), key=lambda x: x[0]):
                loose = [p for _, p in run]
                if not is_block and any(isinstance(p, Element) or p.strip() for p in loose):
                    wrapped = Element("p")
                    wrapped.parts = loose
                    loose = [wrapped]
                parts += loose
            element.parts = parts


def measure(root: Element) -> list[Element]:
    """Fill in the densities; returns all kept elements, parents first."""
    _wrap_loose_text(root)
    elements = _elements(root)
    for element in reversed(elements):
        for part in element.parts:
            if isinstance(part, str):
                element.chars += len(part.strip())
            elif not part.left_out:
                element.chars += part.chars
                element.tags += part.tags + 1
                element.link_chars += part.link_chars
                element.link_tags += part.link_tags + (part.tag == "a")
        if element.tag == "a":
            element.link_chars = element.chars
    linked = root.link_chars / max(root.chars, 1)
    for element in elements:
        chars, tags = element.chars, max(element.tags, 1)
        if chars:
            link_chars, link_tags = max(element.link_chars, 1), max(element.link_tags, 1)
            base = log(chars / max(chars - element.link_chars, 1) * element.link_chars + linked * chars + e)
            element.density = chars / tags * max(log(max(chars / link_chars * tags / link_tags, 1)), 0) / base
    for element in elements:
        element.total = sum(p.density for p in element.parts if isinstance(p, Element) and p.block) or element.density
    return elements


def article(root: Element) -> list[Element]:
    """The elements that hold the article, in page order."""
    elements = measure(root)
    parent = {id(p): x for x in elements for p in x.parts if isinstance(p, Element)}
    best = max((x for x in elements if x.block), key=lambda x: x.total * (MARKED if x.tag in ("article", "main") else 1))
    way = [best]
    while id(way[-1]) in parent:
        way.append(parent[id(way[-1])])
    threshold = JOINING * min(x.density for x in way)
    chosen, queue = [], [root]
    on_way = {id(x) for x in way[1:]}
    while queue:
        element = queue.pop(0)
        if id(element) in on_way:
            queue = [p for p in element.parts if isinstance(p, Element) and not p.left_out] + queue
        elif element is best or element.block and element.density >= threshold > 0:
            chosen.append(element)
    return chosen


def blocks(element: Element) -> list[str]:
    """Texts of the blocks of an element, white space made single."""
    found, run = [], []
    stack: list[str | Element | None] = [element]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            run.append(part)
        elif part is None or part.tag in BLOCKS:  # None: a block ends here
            found.append("".join(run))
            run = []
        elif part.tag == "br":
            run.append(" ")
        if isinstance(part, Element) and not part.left_out:
            if part.tag in BLOCKS:
                stack.append(None)
            stack.extend(reversed(part.parts))
    return [t for t in (" ".join(unescape(x).split()) for x in [*found, "".join(run)]) if t]


def main_text(html: str | None) -> str:
    """The article's blocks, joined by blank lines; empty if there is none."""
    return "\n\n".join(t for x in article(parse(html or "")) for t in blocks(x))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Columns ``page_id``, ``url``, ``text`` and ``n_chars`` for every page.

    The whole ``html`` is read. Null, empty or text-free pages give an empty text. Menus,
    headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are left out by tag, class, id or role before densities count. Other columns are ignored.
    """
    def extracted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in text_blocks(frames, "html"):
            texts = [main_text(h if isinstance(h, str) else None) for h in block["html"]]
            yield pd.DataFrame({"page_id": block["page_id"].to_numpy(), "url": block["url"].to_numpy(),
                                "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(extracted, "page_id long, url string, text string, n_chars long")
