"""Main text of web pages by minimum-cut labelling.

A page is a sequence of text blocks. A small linear classifier scores each block from its
enclosing elements, links and wording: positive for the article, negative for boilerplate. The
scores are capacities to the two terminals of a graph; neighbouring blocks, more so within one
element, are joined by smoothness edges. The minimum cut labels all blocks at once, so a doubtful
block follows its surroundings while clear ones stand on their own.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Comments, declarations, elements without readable text, tags, and a tag cut off at the end.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<svg\b[^>]*/>"
    r"|<(script|style|template|noscript|title|svg|iframe|object|textarea|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/a-z][^>]*\Z""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
WORDS = re.compile(r"[a-z]+")

#: Elements inside a line of text; all others end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements that hold blocks and tell where they belong.
CONTAINERS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav ol section table ul".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
#: Words in class, id and role that name boilerplate or the article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer disqus footer login menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo promotion related reply replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
ARTICLE_NAMES = frozenset("article content entry main post story".split())
#: First words of classes that say what an article is about, not what the element is.
TOPIC_NAMES = frozenset("cat category format label status tag topic type".split())

#: Weights of the classifier, in the units of the smoothness edges.
IN_BOILERPLATE, IN_ARTICLE = -9.0, 4.0
ALL_LINKS, LONG, SENTENCE, TINY = -3.0, 1.5, 0.5, -1.0
NEXT_TO, SAME_PARENT = 0.5, 0.75
#: Less than this is rounding.
LEAST_FLOW = 1e-9


@dataclass
class Block:
    text: str
    score: float
    parent: int


@dataclass
class Container:
    """An element, how many of its names stand for boilerplate and for an article, and its text's length."""

    tag: str
    boilerplate: int
    article: int
    parent: int
    size: int = 0

    def is_boilerplate(self, page: int) -> bool:
        """By tag, or by most of its names; if they are even, by holding little of the page."""
        if self.tag in BOILERPLATE_TAGS or self.boilerplate > self.article:
            return True
        return self.boilerplate > 0 and self.boilerplate == self.article and 2 * self.size <= page

    def is_article(self) -> bool:
        return self.tag in ("article", "main") or self.article > 0


def _name_counts(attributes: str) -> tuple[int, int]:
    """How many class names, ids and roles stand for boilerplate and how many for an article."""
    boilerplate = article = 0
    for name in " ".join(x.strip("\"'") for x in NAMES.findall(attributes)).lower().split():
        words = WORDS.findall(name)
        if words and words[0] not in TOPIC_NAMES:
            if not BOILERPLATE_NAMES.isdisjoint(words):
                boilerplate += 1
            elif not ARTICLE_NAMES.isdisjoint(words):
                article += 1
    return boilerplate, article


def _container_scores(containers: list[Container]) -> list[float]:
    """The scores that elements give to the blocks in them; the first element is the page.

    What holds most of the page's text is no part beside the article, whatever it is called: a
    form, or an element around the longest article, gives no score then.
    """
    for x in reversed(containers[1:]):
        containers[x.parent].size += x.size
    page = containers[0].size
    boilerplate = [x.is_boilerplate(page) for x in containers]
    articles = [i for i, x in enumerate(containers) if x.is_article() and not boilerplate[i]]
    around, i = set(), max(articles, key=lambda i: containers[i].size, default=0)
    while i:
        i = containers[i].parent
        around.add(i)
    scores = [0.0]
    for i, x in enumerate(containers[1:], 1):
        outer = scores[x.parent]
        may_wrap = x.tag == "form" or (x.tag not in BOILERPLATE_TAGS and i in around)
        if x.boilerplate:
            may_wrap = may_wrap and i in around
        wraps_page = may_wrap and 2 * x.size > page
        if boilerplate[i] and not wraps_page or (x.tag == "header" and outer < IN_ARTICLE):
            outer = min(outer, 0.0) + IN_BOILERPLATE
        elif outer == 0 and x.is_article() and not boilerplate[i]:
            outer = IN_ARTICLE
        scores.append(outer)
    return scores


def blocks(page: str) -> list[Block]:
    """The text blocks of a page with their scores, in page order."""
    found: list[Block] = []
    containers = [Container("", 0, 0, 0)]
    stack = [("", 0)]
    parts: list[str] = []
    linked = links = end = 0

    def close():
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            words = text.count(" ") + 1
            score = ALL_LINKS * min(1.0, linked / len(text))
            score += LONG if words >= 15 else TINY if words < 4 else 0.0
            found.append(Block(text, score + SENTENCE * (text[-1] in ".!?…。"), stack[-1][1]))
            containers[stack[-1][1]].size += len(text)
        parts.clear()
        linked = 0

    def add(text: str):
        nonlocal linked
        if text:
            parts.append(html.unescape(text))
            linked += len(text) if links else 0

    for match in MARKUP.finditer(page):
        add(page[end : match.start()])
        end = match.end()
        tag = match[3] and match[3].lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                links = not match[2]
            continue
        close()
        if tag not in CONTAINERS:
            continue
        if not match[2]:
            # The classes of a body tell of the whole page.
            names = _name_counts(match[4]) if match[4] and tag != "body" else (0, 0)
            stack.append((tag, len(containers)))
            containers.append(Container(tag, *names, stack[-2][1]))
        elif any(x[0] == tag for x in stack):
            while stack.pop()[0] != tag:
                pass
    add(page[end:])
    close()
    scores = _container_scores(containers)
    for block in found:
        block.score += scores[block.parent]
    return found


def article_side(scores: list[float], edges: dict[int, dict[int, float]]) -> list[bool]:
    """The minimum cut between positive and negative scores: True on the positive side.

    ``edges`` holds capacities in both directions and is used up. Flow goes from blocks with
    score to spare to blocks that lack it, in phases: each fills all shortest ways at once.
    """
    spare, around = list(scores), [list(edges[i]) for i in range(len(scores))]
    while True:
        level = {i: 0 for i, s in enumerate(spare) if s > LEAST_FLOW}
        sources, queue, lacking = list(level), deque(level), False
        while queue:
            i = queue.popleft()
            for j, room in edges[i].items():
                if room > LEAST_FLOW and j not in level:
                    level[j] = level[i] + 1
                    lacking = lacking or spare[j] < -LEAST_FLOW
                    queue.append(j)
        if not lacking:
            return [i in level for i in range(len(scores))]
        tried = [0] * len(scores)
        for source in sources:
            path = [source]
            while path and spare[source] > LEAST_FLOW:
                i = path[-1]
                if spare[i] < -LEAST_FLOW:
                    steps = list(zip(path, path[1:]))
                    flow = min(spare[source], -spare[i], *(edges[a][b] for a, b in steps))
                    spare[source] -= flow
                    spare[i] += flow
                    for a, b in steps:
                        edges[a][b] -= flow
                        edges[b][a] += flow
                    path = [source]
                elif tried[i] == len(around[i]):
                    path.pop()
                    if path:
                        tried[path[-1]] += 1
                else:
                    j = around[i][tried[i]]
                    if edges[i][j] > LEAST_FLOW and level[j] == level[i] + 1:
                        path.append(j)
                    else:
                        tried[i] += 1


def main_text(page: str) -> str:
    """The article's blocks, one a line."""
    found = blocks(page)
    edges: dict[int, dict[int, float]] = {i: {} for i in range(len(found))}
    latest: dict[int, int] = {}
    for i, block in enumerate(found):
        sibling = latest.get(block.parent)
        for j, weight in ((i - 1, NEXT_TO), (sibling, SAME_PARENT)):
            if j is not None and j >= 0:
                edges[i][j] = edges[j][i] = edges[i].get(j, 0.0) + weight
        latest[block.parent] = i
    article = article_side([b.score for b in found], edges)
    return "\n".join(b.text for b, keep in zip(found, article) if keep)


def extract_text(page: str | Column) -> Column:
    """The main text of each whole page; empty for NULL and for pages without an article.

    Character references are decoded, white space within a block becomes one space.
    """

    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return run(F.coalesce(F.col(page) if isinstance(page, str) else page, F.lit("")))


def extract_pages(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """All columns of ``pages`` but the markup, which gives way to the main text.

    One row per input row; repeated rows and NULL keys are kept as they are.
    """
    others = [F.col(c) for c in pages.columns if c not in (html_col, text_col)]
    return pages.select(*others, extract_text(html_col).alias(text_col))
