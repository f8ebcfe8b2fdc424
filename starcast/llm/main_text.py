"""Extracting the main text of web pages by a minimum cut.

A page is read as a row of text blocks.  A linear classifier over a block's share of
linked text, length and end gives the costs of calling it content or boilerplate.  The
elements around blocks are nodes of the same graph: those whose tag or class
names tell what they are have costs of their own, the others have none.  Blocks pay for
differing from the nearest telling element, from their parent and from the
blocks beside them.  So a short paragraph stays with its article, and a long sentence in an advert goes.

The labelling of least total cost is a minimum cut between two terminals, found by
maximum flow.  Nodes that cost more than all their neighbours could pay are
settled before the flow is computed.

Defined results: a null or empty page has an empty text.  Markup that isn't
closed, or is closed twice, is read as browsers do, as far as blocks go.  Time and
memory grow in proportion to a page's length.  Each row is read by itself, repeated ones too.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starcast.llm.storage import job_dir

TAG = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
                 r"""|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)([^>]*+)>|<[!?][^>]*+>""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
WORD = re.compile("[a-z]+")
#: Class names that say what a page has or does, not what the element is.
PROPERTY = re.compile(r"(?:has|with|without|no|is|show|hide)[-_].*|.*[-_](?:enabled|disabled|open|closed|visible|hidden|on|off)")

#: Elements whose text is never shown as part of a page.
HIDDEN = frozenset("script style noscript template title textarea select option button svg iframe object".split())
#: A value without quotes at the end of a tag; a slash there belongs to it and doesn't close the element.
BARE_VALUE = re.compile(r"""=\s*[^\s"'>]+$""")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub "
                   "sup time tt u var wbr br img".split())
#: Elements and words in class names that mark content, and those that mark the rest of a page.
CONTENT_TAGS = frozenset("article main".split())
OTHER_TAGS = frozenset("nav footer aside form menu dialog header".split())
CONTENT_WORDS = frozenset("article content main post entry story body text".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo promoted related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "teaser toolbar widget alert disclaimer".split())

#: What the text itself tells: the cost of a text of links only as content, and of a long text as boilerplate.
LINK_COST, LENGTH_COST = 4.0, 0.5
#: What different labels cost: of a block and the nearest telling element around it, of a block and its parent, of neighbours.
ELEMENT_COST, PARENT_COST, NEIGHBOUR_COST = 6.0, 1.0, 0.6


@dataclass
class Block:
    parent: int
    #: The nearest element around it that tells content (positive) from the rest of a page (negative); 0 if there is none.
    telling: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def telling_of(tag: str, attributes: str, around: int, number: int) -> int:
    """``number`` if the element marks content, ``-number`` if it marks the rest of a page, or else what is around it."""
    if tag in OTHER_TAGS and not (tag == "header" and around > 0):
        return -number
    names = {n for m in NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()}
    if tag in CONTENT_TAGS:  # comments and teasers can be articles, too
        return around if around < 0 else -number if names & OTHER_WORDS else number
    words = {w for n in names if not PROPERTY.fullmatch(n) for w in WORD.findall(n)}
    if words & OTHER_WORDS and tag not in ("body", "html"):
        return -number
    return number if words & CONTENT_WORDS and around == 0 else around


def read_blocks(html: str) -> list[Block]:
    """The page's text blocks in order."""
    stack: list[tuple[str, int, int]] = [("", 0, 0)]  # element, number, telling element
    blocks, block, numbers, links, at = [], None, 0, 0, 0
    end = html.rfind(">") + 1  # no tag ends after it
    if (comment := html.find("<!--", end)) >= 0:
        html = html[:comment]
    while True:
        m = TAG.search(html, at, end) if at < end else None
        if text := html[at : m.start() if m else len(html)]:
            if block is None:
                block = Block(stack[-1][1], stack[-1][2])
                blocks.append(block)
            block.parts.append(text)
            block.linked += len(text) if links else 0
        if m is None:
            return blocks
        at = m.end()
        if at == end and html.startswith("<!--", m.start()) and not m[0].endswith("-->"):
            return blocks
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        closing, attributes = (m[1] or m[4]) == "/", m[3] or m[6] or ""
        if tag in INLINE:
            links += (tag == "a") * (-1 if closing and links else not closing)
            if tag == "br" and block is not None:
                block.parts.append(" ")
            continue
        if tag == "svg" and attributes.endswith("/") and not BARE_VALUE.search(attributes):
            continue
        if tag in HIDDEN and not closing:
            if tag != "option":
                close = re.compile(f"</{tag}", re.IGNORECASE | re.ASCII).search(html, at)
                at = close.start() if close else len(html)
            continue
        block, links = None, 0
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in VOID:
            if tag in ("p", "li", "tr", "td", "dt", "dd") and stack[-1][0] == tag:
                stack.pop()
            numbers += 1
            # Paragraphs count as children of what holds them.
            own = stack[-1][1] if tag in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6") else numbers
            stack.append((tag, own, telling_of(tag, attributes, stack[-1][2], numbers)))


def content_cost(block: Block, text: str) -> float:
    """What calling the block boilerplate costs more than calling it content, judged by its text."""
    linked = min(1.0, block.linked / max(1, sum(map(len, block.parts))))
    return (- LINK_COST * linked + LENGTH_COST * (math.log2(1 + len(text)) - 5)
            + (0.5 if text[-1] in ".!?…" else -0.5))


def cheapest_labels(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for content: the cut of least cost, where ``costs`` tie to the terminals and ``edges`` to each other."""
    near: list[dict[int, float]] = [{} for _ in costs]
    for a, b, cost in edges:
        near[a][b] = near[a].get(b, 0.0) + cost
        near[b][a] = near[b].get(a, 0.0) + cost
    costs, labels = list(costs), [None] * len(costs)
    waiting = list(range(len(costs)))
    while waiting:  # settle blocks that no neighbours can turn, and pass their pull on
        i = waiting.pop()
        if labels[i] is None and abs(costs[i]) >= sum(near[i].values()):
            labels[i] = costs[i] > 0
            for j, cost in near[i].items():
                costs[j] += cost if labels[i] else -cost
                del near[j][i]
                waiting.append(j)
            near[i] = {}
    rest = [i for i, label in enumerate(labels) if label is None]
    if rest:
        content = _source_side({i: costs[i] for i in rest}, near)
        for i in rest:
            labels[i] = i in content
    return labels


def _source_side(costs: dict[int, float], near: list[dict[int, float]]) -> set[int]:
    """The blocks on the content side after a maximum flow (Dinic's method)."""
    source, sink = -1, -2
    room: dict[int, dict[int, float]] = {i: dict(near[i]) for i in costs} | {source: {}, sink: {}}
    for i, cost in costs.items():
        room[source][i], room[i][source] = max(cost, 0.0), 0.0
        room[i][sink], room[sink][i] = max(-cost, 0.0), 0.0
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            i = queue.popleft()
            for j, free in room[i].items():
                if free > 1e-9 and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if sink not in level:
            return set(level)
        onward = {i: iter(room[i]) for i in level}
        path = [source]
        while path:
            i = path[-1]
            if i == sink:
                flow = min(room[a][b] for a, b in zip(path, path[1:]))
                for a, b in zip(path, path[1:]):
                    room[a][b] -= flow
                    room[b][a] += flow
                full = next(k for k, (a, b) in enumerate(zip(path, path[1:])) if room[a][b] <= 1e-9)
                onward[path[full]] = iter(room[path[full]])
                del path[full + 1 :]
                continue
            for j in onward[i]:
                if room[i][j] > 1e-9 and level.get(j) == level[i] + 1:
                    path.append(j)
                    break
            else:
                path.pop()
                level[i] = -9


def main_text(html: str | None) -> str:
    """The page's content: references decoded, white space joined, blocks parted by one space."""
    blocks = [(block, text) for block in read_blocks(html or "")
              if (text := " ".join(unescape("".join(block.parts)).split()))]
    costs = [content_cost(block, text) for block, text in blocks]
    edges = [(i - 1, i, NEIGHBOUR_COST) for i in range(1, len(blocks))]
    # Elements are nodes of the graph, too.  A telling one holds out against all its blocks together.
    elements: dict[tuple[str, int], int] = {}
    for i, (block, _) in enumerate(blocks):
        for kind, number, cost in (("telling", block.telling, ELEMENT_COST), ("parent", block.parent, PARENT_COST)):
            if number:
                at = elements.setdefault((kind, number), len(blocks) + len(elements))
                if at == len(costs):
                    costs.append(0.0)
                costs[at] += (kind == "telling") * (cost if number > 0 else -cost)
                edges.append((at, i, cost))
    labels = cheapest_labels(costs, edges)
    return " ".join(text for (_, text), label in zip(blocks, labels) if label)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html)."""
    job_dir(pages.sparkSession, "main-text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch["html"]], pa.string())
            yield pa.record_batch([batch["page_id"], batch["url"], texts], names=["page_id", "url", "text"])

    schema = StructType([pages.schema["page_id"], pages.schema["url"], *StructType.fromDDL("text string").fields])
    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)
