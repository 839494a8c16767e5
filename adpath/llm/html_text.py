"""Extracts the main text of web pages by a minimum cut.

A page is cut into text blocks. A classifier of markup and wording gives each
block a cost for being called content and one for being called boilerplate. As
articles stand together, blocks next to each other pay for different labels, and
more so if they share their parent elements. The cheapest labelling of the whole
page is the minimum cut of a small flow network: costs are capacities to its two
ends, neighbourhoods are edges between blocks.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_OTHER_MARKUP, _TEXT = r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)", r"([^<]+|<)"
_TOKENS = re.compile(_OTHER_MARKUP + r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|" + _TEXT, re.S)
#: For what follows a quote that never ends: tags end at the next bracket, or with the page.
_TOKENS_WITHOUT_QUOTES = re.compile(_OTHER_MARKUP + r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|" + _TEXT, re.S)
_TAG_START = re.compile(r"</?[a-zA-Z]")
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)(?:hidden|aria-hidden\s*=\s*[\"']?true)(?:[\s=\"']|$)|display\s*:\s*none", re.I)

#: Elements whose content isn't text of the page.
SKIPPED = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "audio", "video", "head", "title", "select", "textarea", "button"}
#: Of these, the content isn't markup either.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stand within a line.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
BOILERPLATE = {"nav", "footer", "aside", "form", "menu", "dialog", "fieldset"}
CONTENT = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Words in class, id and role that name boilerplate wherever they stand in a name, and those that mark an article.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts promo promoted sponsor sponsored cookie cookies consent gdpr popup modal newsletter subscribe "
    "subscription signup login share sharing related recommended recommendations teaser teasers sidebar breadcrumb breadcrumbs pagination "
    "pager menu nav navbar navigation comment comments reply replies respond disqus footer masthead toolbar complementary contentinfo".split()
)
#: Words that may as well be what an article is about. As a whole name, or the last word of one, they are evidence among other.
DOUBTFUL_NAMES = set("banner notice alert overlay social widget widgets discussion search copyright legal disclaimer tags".split())
CONTENT_NAMES = set("article post entry story articlebody maincontent".split())
#: Words for the part of a page that an article is in, which may hold lists of links too.
MAIN_PART_NAMES = {"content", "main"}
#: Elements whose short texts say little by themselves.
CELLS = {"li", "td", "th", "dt", "dd"}
#: A heading over what readers wrote; what follows it in its part of the page isn't the article's.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader |your |leave a |post a )?(?:comments?|repl(?:y|ies)|responses?)|kommentare?|commentaires?|comentarios?)(?: ?\(?\d+\)?)?[:.]?", re.I
)
#: Beyond so many elements between two blocks, their distance no longer matters.
FAR = 50


@dataclass
class Element:
    tag: str
    parent: Element | None
    verdict: int = 0
    doubtful: bool = False
    main_part: bool = False
    holds_article: bool = False
    skipped: bool = False
    depth: int = 0
    #: What all elements around a block say together: evidence, and whether one of them is an article, or surely boilerplate.
    evidence: float = 0.0
    inside: bool = False
    outside: bool = False


@dataclass
class Block:
    parent: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    comment: bool = False


def _opened(tag: str, attributes: str, parent: Element) -> Element:
    element = Element(tag, parent, depth=parent.depth + 1, skipped=parent.skipped or tag in SKIPPED)
    if attributes:
        element.skipped |= bool(_HIDDEN.search(attributes))
        named = [re.findall(r"[a-z]+", name) for m in _NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().split()]
        names = {word for name in named for word in name}
        if tag not in ("html", "body"):
            element.verdict = -1 if names & BOILERPLATE_NAMES else int(bool(names & CONTENT_NAMES))
            element.doubtful = element.verdict == 0 and any(name and name[-1] in DOUBTFUL_NAMES for name in named)
            element.main_part = element.verdict == 0 and bool(names & MAIN_PART_NAMES)
    if tag in BOILERPLATE:
        element.verdict = -1
    elif tag in CONTENT:
        element.verdict = element.verdict or 1
    return element


def page_blocks(page: str) -> list[Block]:
    """Text blocks in page order, white space made single and character references decoded."""
    root = Element("", None)
    elements, number = [root], Counter()
    open_, blocks, links = root, [], 0
    block: Block | None = None
    at, tokens = 0, _TOKENS
    while token := tokens.match(page, at):
        closing, tag, attributes, text = token.groups()
        if text == "<" and tokens is _TOKENS and _TAG_START.match(page, at):
            tokens = _TOKENS_WITHOUT_QUOTES
            continue
        at = token.end()
        if text is not None:
            if not open_.skipped:
                if block is None:
                    block = Block(open_)
                    blocks.append(block)
                block.parts.append(text)
                if links:
                    block.linked += len(text.strip())
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if closing else 1
        if tag in INLINE:
            if tag == "br" and block is not None:
                block.parts.append(" ")
            continue
        block = None
        if closing:
            if number[tag]:
                while open_.tag != tag:
                    number[open_.tag] -= 1
                    open_ = open_.parent
                number[tag] -= 1
                open_, links = open_.parent, 0
        elif tag not in VOID:
            if open_.tag == tag and tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") or open_.tag == "p":
                number[open_.tag] -= 1
                open_ = open_.parent
            open_ = _opened(tag, attributes, open_)
            elements.append(open_)
            number[tag] += 1
            if tag in CONTENT and open_.verdict > 0 or tag == "h1":
                # What an article or its heading lies in isn't boilerplate, whatever its names say
                # (such as "page-with-sidebar"). The heading's own parent may be a banner.
                above = open_.parent if tag != "h1" else open_.parent.parent
                while above is not None and not above.holds_article:
                    above.holds_article = True
                    above = above.parent
            if tag in RAW:
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = end.start() if end else len(page)
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
    for element in elements[1:]:
        _weigh(element)
    blocks = [block for block in blocks if block.text]
    _mark_comments(blocks)
    return blocks


def _weigh(element: Element) -> None:
    """Adds what an element says to what those around it say; they come first."""
    above = element.parent
    element.inside = above.inside or element.verdict > 0
    element.outside = above.outside or element.verdict < 0 and not element.holds_article
    element.main_part |= above.main_part
    element.evidence = above.evidence - (5 if element.doubtful and not element.holds_article else 0)
    if element.tag == "header" and not element.verdict > 0:
        element.evidence -= 3 if above.inside else 6


def _mark_comments(blocks: list[Block]) -> None:
    """What follows a heading such as "3 comments" within the same element is from readers."""
    for i, block in enumerate(blocks):
        if block.parent.tag in HEADINGS and not block.comment and _COMMENTS_HEADING.fullmatch(block.text):
            part, block.comment = block.parent.parent, True
            for later in blocks[i + 1 :]:
                above, steps = later.parent, 0
                while above.depth > part.depth and steps < FAR:
                    above, steps = above.parent, steps + 1
                if above is not part:
                    break
                later.comment = True


def content_odds(block: Block) -> float:
    """Evidence for content (positive) or boilerplate (negative)."""
    around = block.parent
    if around.outside or block.comment:
        return -12.0
    words = block.text.count(" ") + 1
    odds = around.evidence + (6 if around.inside else 3 if around.main_part else 0)
    wording = min(words, 40) / 10 - 0.7 + (0.5 if re.search(r"[.!?…]['\"”»)]?$", block.text) else -0.5)
    # A short item or cell goes with the text around it.
    odds += max(0, wording) if block.parent.tag in CELLS else wording
    odds -= 4 * min(1, block.linked / max(1, len(block.text))) if words < 60 else 0
    if block.parent.tag in HEADINGS | {"p", "blockquote", "pre"}:
        odds += 1
    if re.match(r"(?:©|\(c\) |copyright\b|all rights reserved)", block.text, re.I):
        odds -= 5
    return odds


def _closeness(a: Block, b: Block) -> float:
    """Cost of labelling neighbours apart, less with every element that only one of them is in."""
    x, y, steps = a.parent, b.parent, 0
    while x is not y and steps < FAR:
        if x.depth >= y.depth:
            x, steps = x.parent, steps + 1
        else:
            y, steps = y.parent, steps + 1
    return 0.8 / (1 + max(0, steps - 2))


def minimum_cut(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels that cost least: |odds| for a label against them, an edge's weight where its ends differ.

    Flow starts at blocks with positive odds and ends at those with negative; blocks
    that it can still reach when no more gets through are on the content side.
    """
    rest, near = list(odds), [[] for _ in odds]
    for a, b, weight in edges:
        near[a].append([b, weight, len(near[b])])
        near[b].append([a, weight, len(near[a]) - 1])
    while True:
        level = [0 if r > 1e-9 else -1 for r in rest]
        queue, met = deque(i for i, r in enumerate(rest) if r > 1e-9), False
        while queue:
            i = queue.popleft()
            met |= rest[i] < -1e-9
            for j, room, _ in near[i]:
                if room > 1e-9 and level[j] < 0:
                    level[j] = level[i] + 1
                    queue.append(j)
        if not met:
            return [x >= 0 for x in level]
        turn = [0] * len(rest)
        for start in [i for i, x in enumerate(level) if x == 0]:
            path: list[tuple[int, list]] = []
            i = start
            while rest[start] > 1e-9:
                if rest[i] < -1e-9:
                    flow = min([rest[start], -rest[i], *(edge[1] for _, edge in path)])
                    rest[start] -= flow
                    rest[i] += flow
                    for k, edge in path:
                        edge[1] -= flow
                        near[edge[0]][edge[2]][1] += flow
                    path, i = [], start
                    continue
                while turn[i] < len(near[i]):
                    edge = near[i][turn[i]]
                    if edge[1] > 1e-9 and level[edge[0]] == level[i] + 1:
                        break
                    turn[i] += 1
                if turn[i] < len(near[i]):
                    path.append((i, edge))
                    i = edge[0]
                elif path:
                    i, _ = path.pop()
                    turn[i] += 1
                else:
                    break


def main_text(page: str | None) -> str:
    """The article of a page, a line per block; empty if there is none."""
    blocks = page_blocks(page or "")
    edges = [(i, i + 1, _closeness(blocks[i], blocks[i + 1])) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        # Blocks under one element belong together, also with something in between.
        group = id(block.parent.parent or block.parent)
        if last.get(group, i - 1) != i - 1:
            edges.append((last[group], i, 0.4))
        last[group] = i
    labels = minimum_cut([content_odds(b) for b in blocks], edges)
    return "\n".join(block.text for block, content in zip(blocks, labels) if content)


@F.pandas_udf(StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(page) for page in pages], dtype=object)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Adds ``text`` and ``n_chars`` (its code points), replacing columns of these names.

    Needs ``html``. All rows stay; a null or empty page, or one without an article,
    has an empty text.
    """
    return pages.withColumn("text", _main_texts("html")).withColumn("n_chars", F.char_length("text").cast("long"))
