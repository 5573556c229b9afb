"""The main text of web pages.

A page is cut into flat blocks of text at its block-level tags.  A decision
tree tells content from boilerplate by a block's words, by the share of them in
links, by the same of the blocks before and after, and by whether its innermost
telling container is an article or page furniture such as a menu.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from stockledger.llm.trees import Trees, decision_tree

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*+(?:>|\Z)", re.S)
# Elements whose content is never text of the page.
_SKIPPED = {"script", "style", "noscript", "template", "svg", "math", "title", "textarea", "select", "button",
            "iframe", "object", "audio", "video", "canvas"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
           "i", "img", "ins", "kbd", "label", "mark", "nobr", "output", "picture", "q", "rp", "rt", "ruby", "s", "samp", "small",
           "source", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that may lack an end tag: what else ends them, and where the search for them stops.
_ITEM, _ENTRY, _CELL, _ROW = ({"li"}, {"ul", "ol", "menu"}), ({"dt", "dd"}, {"dl"}), ({"td", "th"}, {"tr", "table"}), ({"tr"}, {"table"})
_UNCLOSED = {"li": _ITEM, "dt": _ENTRY, "dd": _ENTRY, "td": _CELL, "th": _CELL, "tr": _ROW}

_FURNITURE = {"nav", "footer", "aside", "dialog", "menu"}
_FURNITURE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "commentlist",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus", "footer", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promoted", "related", "replies", "search",
    "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
_ARTICLE_NAMES = {"article", "content", "entry", "main", "post", "story"}
# Words that say where or how large an element is, not what it holds.
_PLAIN_NAMES = {"area", "bar", "block", "body", "bottom", "box", "container", "inner", "left", "links", "list", "outer", "primary",
                "right", "secondary", "section", "site", "slot", "text", "thread", "top", "unit", "wrap", "wrapper"}
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>]++)))?")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Labelled blocks to learn from.  Words and share of words in links of the
# block, of the one before and of the one after; the container (a article,
# f furniture, - neither); 1 for content.
LABELLED_BLOCKS = """
1 0 0 0 60 0 a 1
2 0 40 0 35 0 a 1
3 0 0 0 3 0 a 1
4 0 5 0 0 0 a 1
8 0 0 0 120 0 a 1
9 .3 45 0 80 0 a 1
12 0 2 1 30 0 a 1
25 .1 1 1 2 1 a 1
40 .2 60 0 4 0 a 1
5 1 70 0 50 0 a 1
90 0 12 0 0 0 a 1
150 .05 3 0 9 0 a 1
400 0 1 0 1 0 a 1
7 .5 30 0 20 0 a 1
2 1 3 1 2 1 a 0
4 1 2 1 5 1 a 0
3 1 3 1 4 1 a 0
6 1 5 1 4 1 a 0
1 1 0 0 1 1 f 0
1 1 1 1 2 1 f 0
2 1 2 1 40 0 f 0
5 0 1 1 30 0 f 0
9 0 80 0 0 0 f 0
14 0 90 0 6 0 f 0
30 0 2 1 70 0 f 0
45 0 100 0 0 0 f 0
80 0 50 0 20 0 f 0
120 .1 0 0 200 0 f 0
200 0 90 0 60 0 f 0
350 0 10 0 10 0 f 0
25 .4 20 0 0 0 f 0
3 0 45 0 50 0 f 0
40 0 0 0 60 0 - 1
55 .1 40 0 30 0 - 1
90 0 3 1 5 1 - 1
200 .05 4 0 80 0 - 1
18 0 60 0 45 0 - 1
22 .1 90 0 3 0 - 1
30 0 6 0 25 0 - 1
6 0 50 0 80 0 - 1
7 0 35 0 60 0 - 1
4 0 45 0 70 0 - 1
2 0 1 1 40 0 - 1
3 0 1 1 17 0 - 1
5 0 2 1 60 0 - 1
8 0 1 1 25 0 - 1
12 0 3 1 90 0 - 1
1 1 1 1 1 1 - 0
3 1 40 0 2 1 - 0
5 .8 6 .9 4 1 - 0
12 .9 8 1 10 1 - 0
30 .8 5 1 20 .7 - 0
4 0 1 1 2 1 - 0
6 0 2 1 0 0 - 0
3 0 0 0 4 1 - 0
8 0 3 1 5 0 - 0
5 0 6 0 4 0 - 0
60 .7 5 1 7 1 - 0
"""


@cache
def block_tree() -> Trees:
    """The decision tree learnt from LABELLED_BLOCKS."""
    rows = [line.split() for line in LABELLED_BLOCKS.split("\n") if line]
    table = np.array([[*map(float, r[:6]), r[6] == "a", r[6] == "f"] for r in rows])
    return decision_tree(table, np.array([float(r[7]) for r in rows]), depth=6)


def _named(attributes: dict[str, str]) -> set[str]:
    """Which of furniture, article, header and comment the element's class, id or role name.

    A name counts as a whole: ``comments-area`` names comments, but
    ``comments-open`` and ``content-sidebar-wrap`` name no furniture.
    """
    found = set()
    for name in " ".join(attributes.get(a, "") for a in ("class", "id", "role")).split():
        telling = {part.lower() for part in _NAME_PARTS.findall(name)} - _PLAIN_NAMES
        if telling and telling <= _FURNITURE_NAMES:
            found.add("furniture")
            if telling & {"comment", "commentlist", "comments", "replies"}:
                found.add("comment")
        elif telling and telling <= _ARTICLE_NAMES:
            found.add("article")
        elif telling == {"header"}:
            found.add("header")
    return found


def _container(name: str, attributes: dict[str, str], above: str) -> str:
    """What an element's text belongs to.

    a an article, f page furniture, o a form, - none of these.  Whatever lies
    in furniture is furniture, articles too: they are comments or teasers.  A
    form may hold the whole page, and then an article in it is one.
    """
    if name == "main":
        return "a"
    if above == "f" or name in _FURNITURE:
        return "f"
    named = _named(attributes) if attributes and name not in ("body", "html") else set()
    if name == "article":
        return "f" if "comment" in named else "a"
    if name == "form":
        return "o"
    if "furniture" in named:
        return "f"
    if name == "header" or "header" in named:  # an article has a heading of its own
        return "a" if above == "a" else "f"
    return "a" if "article" in named and above == "-" else above


def page_blocks(page: str) -> list[tuple[str, int, int, str]]:
    """(text, words, words in links, container) of each block that has text."""
    blocks: list[tuple[str, int, int, str]] = []
    opened: list[tuple[str, str]] = []
    depth: Counter[str] = Counter()  # how many elements of each name are open
    text: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block():
        nonlocal linked
        if whole := " ".join("".join(text).split()):
            n = whole.count(" ") + 1
            blocks.append((whole, n, min(linked, n), opened[-1][1] if opened else "-"))
        text.clear()
        linked = 0

    def close(name: str):
        while depth[name]:
            last = opened.pop()[0]
            depth[last] -= 1
            if last == name:
                break

    def take(raw: str):
        nonlocal linked
        if raw:
            text.append(html.unescape(raw))
            if in_link:
                linked += len(text[-1].split())

    while tag := _MARKUP.search(page, at):
        take(page[at:tag.start()])
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if not name:
            continue
        if name in _SKIPPED:
            if not closing and not tag[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*+>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        attributes = {} if closing or not tag[3] else {
            m[1].lower(): m[2] or m[3] or m[4] or "" for m in reversed([*_ATTRIBUTE.finditer(tag[3])])}
        if name == "a":
            in_link = "href" in attributes
        elif name == "br":
            text.append(" ")
        if name in _INLINE or name in _VOID and name != "hr":
            continue
        end_block()
        if closing:
            close(name)
            continue
        if opened and opened[-1][0] == "p":
            close("p")
        if name in _UNCLOSED:
            ended, within = _UNCLOSED[name]
            nearest = next((n for n, _ in reversed(opened) if n in ended or n in within), None) if any(depth[n] for n in ended) else None
            if nearest in ended:
                close(nearest)
        if name != "hr":
            opened.append((name, _container(name, attributes, opened[-1][1] if opened else "-")))
            depth[name] += 1
    take(page[at:])
    end_block()
    return blocks


@F.arrow_udf(T.StringType())
def main_text(pages: pa.Array) -> pa.Array:
    """The content blocks of each page, one a line."""
    found = [page_blocks(p or "") for p in pages.to_pylist()]
    rows = [np.zeros((0, 8))]
    for blocks in found:
        if blocks:
            own = np.array([[n, linked / n, c == "a", c in "fo"] for _, n, linked, c in blocks], float)
            edge = np.zeros((1, 2))
            rows.append(np.hstack([own[:, :2], np.vstack([edge, own[:-1, :2]]), np.vstack([own[1:, :2], edge]), own[:, 2:]]))
    content = iter(block_tree().score(np.vstack(rows)) > 0)
    return pa.array(["\n".join([b[0] for b in blocks if next(content)]) for blocks in found], pa.string())


def extract_text(pages: DataFrame, page: str = "html", column: str = "text") -> DataFrame:
    """Add each page's main text, its blocks in page order, one a line.

    Character references are decoded and white space inside a block is one
    space.  A null or empty page, and one without content, has an empty text.
    """
    return pages.withColumn(column, main_text(page))
