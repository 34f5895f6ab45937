"""Main text of web pages by minimum-cut labelling of their blocks.

A page is cut into blocks of text.  A linear classifier gives each block a cost
for calling it article text and one for calling it boilerplate: these are the
capacities of its edges to the two terminals of a graph.  Blocks that follow
each other, and blocks of the same parent element, are joined by edges whose
capacity is the price of labelling them differently.  The minimum cut is the
cheapest labelling of the whole page, so a one-word paragraph stays with the
article around it and a long advert does not pull its surroundings along.
"""

from __future__ import annotations

import re
from collections import deque
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

UNSEEN = {"head", "title", "script", "style", "noscript", "template", "svg", "iframe", "object"}
#: What can stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CONTENT_TAGS = {"article", "main"}
BOILERPLATE_TAGS = set("nav footer aside menu dialog button select textarea".split())


def naming(words: str) -> re.Pattern:
    return re.compile(rf"(?:^|[^a-z])(?:{words})(?:$|[^a-z])")


#: Words in a class, id or role that name parts of a page other than its article.
BOILERPLATE_NAMES = naming(
    r"ads?|advert\w*|sponsor\w*|cookies?|consent|popup|modal|newsletter|subscribe|social|share|sharing|breadcrumbs?"
    r"|footer|masthead|comments?|replies|respond|disqus|login|pagination|contentinfo|complementary"
)
#: Words that name such parts as well as layouts and sections of an article.
UNCLEAR_NAMES = naming(r"promo\w*|banner|notice|related|recommend\w*|sidebar|widget|menu|nav\w*|search")
#: Names that tell what an element has around or in it, not what it is.
LAYOUT_NAMES = re.compile(r"\b(?:has|with|without|no)-[\w-]+")

#: The classifier: what each property adds to the log-odds that a block is article text.
WEIGHTS = {"bias": -0.5, "content": 3.0, "boilerplate": -8.0, "unclear": -3.5, "linked": -3.0, "word": 0.1, "sentence": 0.5}
MAX_COUNTED_WORDS = 30
#: Prices of labelling two neighbours differently.
NEXT_EDGE, SIBLING_EDGE = 0.5, 1.0


class Blocks(HTMLParser):
    """Collects the visible blocks of a page as [text, characters in links, parent, inside the article, parts].

    Parts are the elements around a block that are named like boilerplate; ``clear``
    tells by their number whether the name leaves no doubt.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[list] = []
        self.elements = 0
        self.clear: list[bool] = []
        # Open elements: tag, number, unseen, inside the article, parts, inside a link.
        self.open: list[tuple] = [("", 0, False, False, (), False)]
        self.ended = True

    def end_head(self) -> None:
        if self.open[-1][0] == "head":
            self.handle_endtag("head")

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag not in INLINE:
            if tag == "br":
                self.handle_data(" ")
                return
            self.ended = True
        if tag in VOID:
            return
        if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and self.open[-1][0] == tag:
            self.open.pop()
        _, number, unseen, content, parts, linked = self.open[-1]
        if tag not in INLINE:
            self.elements += 1
            number = self.elements
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        names = "" if tag in ("html", "body") else LAYOUT_NAMES.sub("", names)
        clear = tag in BOILERPLATE_TAGS or tag == "header" and not content or bool(BOILERPLATE_NAMES.search(names))
        if clear or tag == "form" or UNCLEAR_NAMES.search(names):
            parts += (len(self.clear),)
            self.clear.append(clear)
        self.open.append((
            tag, number, unseen or tag in UNSEEN, content or tag in CONTENT_TAGS, parts, linked or tag == "a",
        ))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.ended = True
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        _, _, unseen, content, parts, linked = self.open[-1]
        if unseen:
            return
        if self.ended:
            if not data.strip():
                return
            block = next(x for x in reversed(self.open) if x[0] not in INLINE)
            parent = self.open[self.open.index(block) - 1][1] if len(self.open) > 1 else 0
            self.found.append([[], 0, parent, content, parts])
            self.ended = False
        self.found[-1][0].append(data)
        self.found[-1][1] += linked * len(data.strip())


def places(found: list[list], lengths: list[int], clear: list[bool]) -> list[float]:
    """What the place of each block adds to its log-odds.

    An element with an unclear name is no part of its own if it holds more than
    half of the text and no article lies outside it: then it is the page.
    """
    inside, articles = [0] * len(clear), [0] * len(clear)
    total = article = 0
    for (*_, content, parts), length in zip(found, lengths):
        if any(clear[part] for part in parts):
            continue
        total, article = total + length, article + length * content
        for part in parts:
            inside[part] += length
            articles[part] += length * content
    page = [2 * n > total and of == article for n, of in zip(inside, articles)]
    out = []
    for *_, content, parts in found:
        weights = [
            WEIGHTS["boilerplate" if clear[part] or not content else "unclear"] for part in parts if clear[part] or not page[part]
        ]
        out.append(WEIGHTS["content"] * content + sum(sorted(weights)[:2]))
    return out


def log_odds(text: str, linked: int, place: float) -> float:
    """How likely a block is article text: its place, length, links and punctuation."""
    return (
        WEIGHTS["bias"]
        + place
        + WEIGHTS["linked"] * linked / len(text)
        + WEIGHTS["word"] * min(text.count(" ") + 1, MAX_COUNTED_WORDS)
        + WEIGHTS["sentence"] * text.endswith((".", "!", "?", "…", ":", '"', "”"))
    )


def minimum_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The labelling that maximises the gains of nodes labelled true less the prices of edges it cuts.

    Pushes flow along shortest paths from nodes with a gain to nodes with a
    loss until none is left; a node is true if it can still be reached.
    """
    n = len(gains)
    source, sink = n, n + 1
    to, room, near = [], [], [[] for _ in range(n + 2)]

    def join(a: int, b: int, there: float, back: float) -> None:
        for x, y, capacity in ((a, b, there), (b, a, back)):
            near[x].append(len(to))
            to.append(y)
            room.append(capacity)

    for node, gain in enumerate(gains):
        join(*((source, node) if gain > 0 else (node, sink)), abs(gain), 0.0)
    for a, b, price in edges:
        join(a, b, price, price)
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for e in near[node]:
                if room[e] > 1e-9 and to[e] not in level:
                    level[to[e]] = level[node] + 1
                    queue.append(to[e])
        if sink not in level:
            return [node in level for node in range(n)]
        tried, path, node = [0] * (n + 2), [], source
        while True:
            if node == sink:
                least = min(room[e] for e in path)
                for e in path:
                    room[e] -= least
                    room[e ^ 1] += least
                cut = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                node = to[path[cut] ^ 1]
                del path[cut:]
            elif tried[node] < len(near[node]):
                e = near[node][tried[node]]
                if room[e] > 1e-9 and level.get(to[e]) == level[node] + 1:
                    path.append(e)
                    node = to[e]
                else:
                    tried[node] += 1
            elif path:
                node = to[path.pop() ^ 1]
                tried[node] += 1
            else:
                break


def page_text(html: str | None) -> str:
    """The article text of one page, its blocks joined by a space; empty for null, empty or bare pages."""
    if not html:
        return ""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    texts = [" ".join("".join(parts).split()) for parts, *_ in parser.found]
    around = places(parser.found, list(map(len, texts)), parser.clear)
    gains = [log_odds(text, found[1], place) for text, found, place in zip(texts, parser.found, around)]
    edges = [(k - 1, k, NEXT_EDGE) for k in range(1, len(texts))]
    latest: dict[int, int] = {}
    for k, (_, _, parent, *_) in enumerate(parser.found):
        if parent in latest:
            edges.append((latest[parent], k, SIBLING_EDGE))
        latest[parent] = k
    return " ".join(text for text, kept in zip(texts, minimum_cut(gains, edges)) if kept)


def main_text(html: Column) -> Column:
    """The article text of each page: no menus, headers, footers, adverts, notices, forms or comments.

    Character references are decoded and white space inside a block becomes
    one space.  Pages are labelled one by one and whole, however long.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([page_text(page.as_py()) for page in pages], pa.string())

    return F.arrow_udf(extract, "string")(html)
