"""Main text of web pages by a minimum cut between content and boilerplate.

A page's blocks of text are the nodes of a small graph. A linear classifier
gives each block a cost for either label, which become the capacities to the
two terminals. Blocks that follow each other or share a parent element are
joined by edges that cost something to cut. The minimum cut labels all blocks
at once.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.frames import pick

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+(?:>|\Z)""", re.S)
#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template iframe svg title textarea select button object canvas head annotation annotation-xml".split())
#: Those that hold raw text: only their own end tag, or the end of the page, ends them.
RAW = frozenset("script style textarea title iframe".split())
#: Elements that run inside a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr"
                   " math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Weight that an element gives to the text in it: positive for content.
ELEMENTS = {"article": 8, "main": 6, "h1": 1, "nav": -20, "header": -14, "footer": -20, "aside": -20, "menu": -20, "dialog": -20}
FORM = -20
#: Words from which on a text counts as long.
LONG = 40
#: The same for words in its class, id and role.
_GOOD = re.compile(r"(?<![a-z])(?:article|content|entry|main|post|story|text)(?:body|text|content)?(?![a-z])")
_BAD = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav\w*|newsletter|notice"
    r"|pager|pagination|popup|promo\w*|recommend\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])"
)
#: Names that tell what a page has or lacks elsewhere, such as ``has-sidebar``, or its subject, such as ``category-social``.
_ABOUT = re.compile(r"(?<![\w-])(?:has|no|with|without|category|tag|topic)[-_][\w-]*")
#: Elements that an article consists of or stands beside: a form around one of them wraps the page.
WRAPPED = frozenset("article main nav h1".split())
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


_CLOSING = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({"|".join(sorted(RAW))})(?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<!/)>.*?(?:</\1\s*>|\Z)"""
    rf"""|<(/?)({"|".join(sorted(HIDDEN - RAW))})(?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""", re.S | re.I)


def _closed(page: str) -> dict[int, int]:
    """Where the content of each hidden element starts and its end tag stops; self-closed and unclosed ones are absent."""
    found: dict[int, int] = {}
    still_open: dict[str, list[int]] = {}
    for mark in _CLOSING.finditer(page):
        if mark[3]:
            starts = still_open.setdefault(mark[3].lower(), [])
            if not mark[2]:
                if page[mark.end() - 2] != "/":
                    starts.append(mark.end())
            elif starts:
                found[starts.pop()] = mark.end()
    return found


def blocks(page: str) -> list[tuple[str, float, int, int]]:
    """Text blocks in page order: text, weight of the elements around, parent element, letters in links."""
    found: list[tuple[str, float, int, int]] = []
    stack: list[tuple[str, float, int]] = [("", 0.0, 0)]
    parts: list[str] = []
    linked, in_link, elements, at = 0, False, 0, 0
    closed, still_open = _closed(page), Counter()
    form, forms, wrappers = 0, [], {0}

    def flush() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            found.append((text, stack[-1][1], stack[-1][2], min(linked, len(text))))
            forms.append(form)
        parts.clear()
        linked = 0

    while mark := _MARKUP.search(page, at):
        if at < mark.start():
            parts.append(page[at:mark.start()])
            linked += in_link * (mark.start() - at)
        at, name = mark.end(), (mark[2] or "").lower()
        if not name:
            continue
        if name in HIDDEN:
            if not mark[1] and name in RAW:
                end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif not mark[1]:
                at = closed.get(at, at)
            continue
        if name in INLINE:
            in_link = not mark[1] if name == "a" else in_link
            parts.append(" " if name == "br" else "")
            continue
        flush()
        if name == "form":
            form = 0 if mark[1] else elements + 1
        elif name in WRAPPED:
            wrappers.add(form)
        if mark[1]:
            if still_open[name]:
                closing = ""
                while closing != name:
                    closing = stack.pop()[0]
                    still_open[closing] -= 1
        elif name not in VOID:
            if name == stack[-1][0] == "p" or name == stack[-1][0] == "li":
                still_open[stack.pop()[0]] -= 1
            # The names of html and body describe the whole page, not its text.
            names = _ABOUT.sub("", " ".join(_NAMED.findall(mark[3])).lower()) if mark[3] and name not in ("html", "body") else ""
            # An article's own names mostly tell its subject.
            bad = any(map(_BAD.fullmatch, names.replace('"', " ").replace("'", " ").split())) if name == "article" else _BAD.search(names)
            weight = ELEMENTS.get(name, 0) - (20 if bad else -4 if _GOOD.search(names) else 0)
            elements += 1
            # Paragraphs belong to the element that holds them.
            parent = stack[-1][2] if name in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre") and not names else elements
            around = _titled(stack) if name in ("h1", "h2") and still_open["header"] else stack[-1][1]
            stack.append((name, around + weight, parent))
            still_open[name] += 1
    parts.append(page[at:])
    flush()
    return [(text, weight + (0 if own in wrappers else FORM), parent, links) for (text, weight, parent, links), own in zip(found, forms)]


def _titled(stack: list[tuple[str, float, int]]) -> float:
    """Weight around a heading: that of the article if it stands in the article's own header."""
    for name, weight, _ in reversed(stack):
        if name == "article":
            return weight
        if name not in ("header", "hgroup", "div"):
            break
    return stack[-1][1]


def _share(found: list[tuple[str, float, int, int]]) -> float:
    """How long the page's longest text outside boilerplate and links is, as a share of ``LONG`` words."""
    words = (text.count(" ") + 1 for text, weight, _, linked in found if weight >= 0 and 2 * linked < len(text))
    return min(max(words, default=LONG), LONG) / LONG


def _score(text: str, weight: float, linked: int, share: float) -> float:
    """The classifier: above 0 for content. What counts as a short text follows ``share``, so short pages keep theirs."""
    return weight + min(text.count(" ") + 1, LONG) / 10 - 1.5 * share - 6 * linked / len(text)


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label each node content (True) or not so that the costs of labels and of cut edges are least.

    A node labelled against its score costs the score's size; an edge costs its
    weight when its ends differ. Solved as a maximum flow from nodes above 0 to
    those below: each turn measures all distances once and then fills every
    shortest path, so the time hardly grows faster than the page.
    """
    n, least = len(scores), 1e-9
    supply, demand = [max(s, 0.0) for s in scores], [max(-s, 0.0) for s in scores]
    # Edge e leads to ends[e], and e ^ 1 leads back.
    ends, room, leaving = [], [], [[] for _ in range(n)]
    for a, b, weight in edges:
        leaving[a].append(len(ends))
        leaving[b].append(len(ends) + 1)
        ends += (b, a)
        room += (weight, weight)
    while True:
        layer = sources = [i for i in range(n) if supply[i] > least]
        distance = [-1] * n
        for i in sources:
            distance[i] = 0
        far = 0
        while layer and not any(demand[i] > least for i in layer):
            far += 1
            reached = []
            for i in layer:
                for e in leaving[i]:
                    if room[e] > least and distance[ends[e]] < 0:
                        distance[ends[e]] = far
                        reached.append(ends[e])
            layer = reached
        if not layer:
            return [d >= 0 for d in distance]
        untried = [len(out) for out in leaving]
        for source in sources:
            path, at = [], source
            while supply[source] > least:
                if distance[at] == far and demand[at] > least:
                    flow = min([supply[source], demand[at], *[room[e] for e in path]])
                    supply[source] -= flow
                    demand[at] -= flow
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    path, at = [], source
                elif untried[at] and distance[at] < far:
                    e = leaving[at][untried[at] - 1]
                    if room[e] > least and distance[ends[e]] == distance[at] + 1:
                        path.append(e)
                        at = ends[e]
                    else:
                        untried[at] -= 1
                elif path:
                    at = ends[path.pop() ^ 1]
                    untried[at] -= 1
                else:
                    break


def main_text(page: str | None) -> str:
    """The content blocks of a page, one a line; empty for null and for pages without any."""
    found = blocks(page or "")
    # Neighbours with one parent and one leaning act as one node with their summed score.
    groups: list[list] = []
    share = _share(found)
    for text, weight, parent, linked in found:
        score = _score(text, weight, linked, share)
        if groups and groups[-1][1] == parent and (groups[-1][0] > 0) == (score > 0):
            groups[-1][0] += score
            groups[-1][2].append(text)
        else:
            groups.append([score, parent, [text]])
    edges, last = [], {}
    for i, (_, parent, _) in enumerate(groups):
        if i:
            edges.append((i - 1, i, 0.5 * share))
        if parent in last:
            edges.append((last[parent], i, 4.0))
        last[parent] = i
    kept = minimum_cut([g[0] for g in groups], edges)
    return "\n".join(text for group, content in zip(groups, kept) if content for text in group[2])


def extract_text(pages: DataFrame, id: str = "page_id", page: str = "html") -> DataFrame:
    """``id``, ``url`` and ``text``, the main text of every page.

    Null and empty pages have an empty text. Repeated rows each give a row, an
    empty table gives an empty one, and other columns are ignored.
    """

    @F.pandas_udf("string")
    def extracted(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in column], dtype=object)

    return pick(pages, **{id: id, "url": "url", "html": page}).select(id, "url", extracted("html").alias("text"))
