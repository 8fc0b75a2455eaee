"""The main text of web pages, chosen by tag-path ratios.

Every text node belongs to the path of tags from the root down to it. Over all
nodes of a path the text length and the punctuation are summed and divided by the
number of nodes, each ratio is smoothed with the paths next to it in the page, and
the fused score keeps the paths above a threshold. What surrounds an article by
its very tag, class or id (menus, footers, adverts, comments ...) scores nothing.
An element that holds the page's longest article, or without one most of the text,
surrounds nothing, whatever it is called, nor does one inside an article whose name
only contains such a word (``social-policy``) and whose texts are about as long as the
article's others. The content is then every block inside
the smallest region that holds the chosen paths, and without an article or main
element also the headings and texts next to it, up to a list or link, so a short
heading or paragraph of the article is not lost.

Defined results: a NULL or empty page, and one without main text, gives the empty
text. White space inside a block becomes one space; a block break is a line feed.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<|[^<]+""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?]")

# Elements whose content is not text of the page.
RAW = frozenset("script style noscript template iframe svg textarea title select".split())
_RAW_ENDS = {tag: re.compile(f"</{tag}[^>]*>", re.I) for tag in RAW}
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that surround an article.
AROUND = frozenset("nav header footer aside form button dialog menu head".split())
# Those that never hold an article without an article or main element.
NO_WRAPPERS = AROUND - {"form", "header"}
# Words in class, id or role that name what surrounds an article.
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie "
    "cookies disqus footer masthead menu nav navbar navigation newsletter notice popup promo "
    "related reply replies reviews share sharing sidebar social sponsor sponsored subscribe widget".split())
# Those of them whose texts read like an article.
READS_ALIKE = frozenset("comment comments cookie cookies disqus newsletter related reply replies reviews".split())
# Before one of these words they only say what a page has beside its article.
_MENTIONS = frozenset("has no with without".split())
# Elements that end a block of text before and after them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split())
_ENDS_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_REGIONS = frozenset("article main".split())
_NO_NEIGHBOURS = frozenset("a li td th dt dd".split())


@dataclass
class _Element:
    tag: str
    path: str
    parent: _Element | None
    around: bool
    unsure: bool = False
    length: int = 0
    blocks: int = 0


@dataclass
class _Block:
    element: _Element
    parts: list[str] = field(default_factory=list)

    @property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def _surrounds(tag: str, attributes: str, inside: str) -> tuple[bool, bool]:
    """Whether an element surrounds the article, and whether only a part of its name says so."""
    if tag in ("html", "body"):
        return False, False
    named = " ".join(" ".join(found) for found in _NAMES.findall(attributes)).lower()
    tokens = [own for token in named.split() if _MENTIONS.isdisjoint(own := _WORD.findall(token))]
    words = AROUND_WORDS.intersection(word for own in tokens for word in own)
    # An article's own header holds its headline.
    if tag in AROUND and not (tag == "header" and "/article" in inside):
        return True, False
    sure = any(len(own) == 1 and own[0] in words for own in tokens) or not words.isdisjoint(READS_ALIKE)
    return bool(words), bool(words) and not sure


def _close(current: _Element, tags: set[str], until: frozenset | set) -> _Element:
    """The parent of the nearest open element among ``tags``, if none of ``until`` is nearer."""
    node = current
    while node.parent is not None and node.tag not in until:
        if node.tag in tags:
            return node.parent
        node = node.parent
    return current


def blocks_of(page: str) -> list[_Block]:
    """The blocks of text in page order, each with the element that holds it."""
    current = _Element("", "", None, False)
    elements, blocks, block, at = [], [], None, 0
    while at < len(page):
        found = _TOKEN.match(page, at)
        tag, at = (found[2] or "").lower(), found.end()
        if not tag:
            if not found[0].startswith(("<!", "<?")):
                if block is None:
                    block = _Block(current)
                    blocks.append(block)
                block.parts.append(found[0])
        elif tag in RAW and not found[1]:
            end = _RAW_ENDS[tag].search(page, at)
            at = end.end() if end else len(page)
        elif tag == "br":
            if block:
                block.parts.append(" ")
        else:
            if tag in BLOCKS:
                block = None
            if found[1]:
                current = _close(current, {tag}, set())
            elif tag not in VOID:
                if tag in BLOCKS:
                    current = _close(current, {"p"}, BLOCKS - {"p"})
                if tag in _ENDS_ITSELF:
                    current = _close(current, _ENDS_ITSELF[tag], {"ul", "ol", "dl", "table", "select"})
                current = _Element(tag, f"{current.path}/{tag}", current,
                                   *_surrounds(tag, found[3], current.path))
                elements.append(current)
    _settle_surroundings(elements, blocks)
    return blocks


def _settle_surroundings(elements: list[_Element], blocks: list[_Block]) -> None:
    """Takes the mark off what holds the article, and passes it on to all inside the others."""
    total = 0
    for block in blocks:
        length, node = len(block.text), block.element
        total += length
        while node is not None:
            node.length += length
            node.blocks += length > 0
            node = node.parent
    node = max((x for x in elements if x.tag in _REGIONS and x.length),
               key=lambda x: (not x.around, x.length), default=None)
    if node is None:
        for element in elements:
            element.around = element.around and (element.tag in NO_WRAPPERS or 2 * element.length <= total)
    for element in elements if node is not None else ():
        if element.unsure and not _REGIONS.isdisjoint(element.path.split("/")):
            element.around = 2 * element.length * node.blocks < node.length * element.blocks
    while node is not None:
        node.around = False
        node = node.parent
    for element in elements:  # parents come first
        element.around = element.around or element.parent.around


def _block_element(element: _Element) -> _Element:
    while element.parent is not None and element.tag not in BLOCKS:
        element = element.parent
    return element


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by line feeds."""
    blocks = [(block, _block_element(block.element), text)
              for block in blocks_of(page or "") if (text := block.text)]
    paths: dict[str, list[float]] = {}
    for block, element, text in blocks:
        sums = paths.setdefault(f"{element.path} {element.around}", [0, 0, 0])
        sums[0] += 1
        if not block.element.around:
            sums[1] += len(text)
            sums[2] += len(_PUNCTUATION.findall(text))
    if not any(sums[1] for sums in paths.values()):
        return ""
    nodes, length, marks = np.array(list(paths.values()), float).T
    own = length > 0
    smooth = [np.convolve(np.pad(ratio, 1, "edge"), [0.25, 0.5, 0.25], "valid")
              for ratio in (length / nodes, marks / nodes)]
    score = own * length * smooth[0] * (1 + smooth[1])
    chosen = {path for path, value in zip(paths, score) if value >= 0.1 * score.max()}
    region = None
    for _, element, _ in (b for b in blocks if f"{b[1].path} {b[1].around}" in chosen):
        lineage = []
        node = element.parent if element.tag in ("p", "h1", "h2", "h3", "li", "pre") else element
        while node is not None:
            lineage.append(node)
            node = node.parent
        region = lineage if region is None else [x for x in region if any(x is y for y in lineage)]
    # An article or main element around the region is the better border.
    top = next((x for x in region if x.tag in _REGIONS), region[0])
    inside = []
    for place, (_, element, _) in enumerate(blocks):
        node = element
        while node is not None and node is not top:
            node = node.parent
        if node is top:
            inside.append(place)
    first, last = inside[0], inside[-1]
    if top.tag not in _REGIONS:
        while first and _may_belong(blocks[first - 1][0].element):
            first -= 1
        while last + 1 < len(blocks) and _may_belong(blocks[last + 1][0].element):
            last += 1
    return "\n".join(text for block, _, text in blocks[first:last + 1] if not block.element.around)


def _may_belong(element: _Element) -> bool:
    """Whether a block next to the article does not end it; surroundings are left out later."""
    return element.around or _NO_NEIGHBOURS.isdisjoint(element.path.split("/"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``."""
    @F.pandas_udf("string")
    def extract(batch: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in batch], dtype=object)

    return pages.withColumn("text", extract("html"))
