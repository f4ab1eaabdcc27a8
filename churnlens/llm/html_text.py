"""Main text of web pages by tag-path ratios.

Every text node has a path of tags from the root.  Long, punctuated text per
node marks the paths of an article, short text without punctuation those of
menus.  The two ratios are smoothed over neighbouring nodes, multiplied and
compared with their spread over the page; names like "comments" count against
the text in an element, but do not decide alone; the chosen nodes are
the article, with the titles and short paragraphs of the element around them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>""",
    re.IGNORECASE | re.DOTALL)
NAMED = 0.1  # weight of text in elements with such a name
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?…。，、؟]")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong "
                   "sub sup time tt u var".split())
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dd dt pre blockquote td th tr figcaption".split())
ASIDE_TAGS = frozenset("nav footer aside button select label legend menu dialog".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo cookie "
    "cookies disqus footer form header masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "popup promo promoted related replies reply respond search share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget widgets".split())
HEADER_NAMES = frozenset("banner header masthead".split())  # inside an article they hold its title
THREAD_NAMES = frozenset("comment comments disqus replies reply respond".split())
# Start tags that end open elements before them, as far up as the list or table that holds them.
CELLS, LISTS = ({"td", "th"}, {"table"}), {"ul", "ol", "dl", "table"}
ENDS = {"td": CELLS, "th": CELLS, "tr": ({"td", "th", "tr"}, {"table"}), "li": ({"li"}, LISTS),
        "dt": ({"dt", "dd"}, LISTS), "dd": ({"dt", "dd"}, LISTS)}
DEEPEST = 200  # elements nested deeper count as neighbours


class Node(NamedTuple):
    path: tuple[str, ...]  # tags from the root
    places: tuple[int, ...]  # number of each element on the path
    block: int
    text: str
    aside: bool
    named: bool
    thread: int  # number of the outermost element named like reader comments, 0 if none


def is_aside(tag: str, path: list[str]) -> bool:
    """Menus, footers and form controls, by tag."""
    return tag in ASIDE_TAGS or tag == "header" and not {"article", "main"} & set(path)


def aside_names(tag: str, attributes: str, path: list[str]) -> set[str]:
    """Whole classes, ids and roles of a section that say menu, advert or comments; headings and paragraphs have none."""
    if tag in TEXT_BLOCKS or tag in ("html", "body", "main"):
        return set()
    names = ASIDE_NAMES - HEADER_NAMES if {"article", "main"} & set(path) else ASIDE_NAMES
    given = {name for m in NAMES.findall(attributes) for name in "".join(m).lower().split()}
    return given & (THREAD_NAMES if tag == "article" else names)


def still_open(tag: str, path: list[str]) -> int:
    """How many open elements stay open when ``tag`` starts, where end tags were left out."""
    if "head" in path:
        return path.index("head")
    kept = len(path)
    if tag not in INLINE and "p" in path:
        last = kept - 1 - path[::-1].index("p")
        if all(t in INLINE for t in path[last + 1:]):
            kept = last
    ended, holders = ENDS.get(tag, ((), ()))
    for at in reversed(range(kept if ended else 0)):
        if path[at] in holders:
            break
        if path[at] in ended:
            kept = at
    return min(kept, DEEPEST - 1)


def text_nodes(html: str) -> list[Node]:
    """Text nodes in page order; unclosed heads, paragraphs, list items and cells end where HTML ends them."""
    nodes, path, places, asides, named, threads = [], [], [], [], [], []
    block = count = end = 0

    def add(raw: str) -> None:
        if "head" in path and not raw.isspace():
            close(path.index("head"))
        if raw:
            nodes.append(Node(tuple(path), tuple(places), block, unescape(raw), bool(asides and asides[-1]),
                              bool(named and named[-1]), threads[-1] if threads else 0))

    def close(depth: int) -> None:
        del path[depth:], places[depth:], asides[depth:], named[depth:], threads[depth:]

    for match in TOKEN.finditer(html):
        add(html[end:match.start()])
        end = match.end()
        closing, tag, attributes = match.group(2, 3, 4) if match.group(3) else match.group(5, 6, 7)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            add(" ")
        elif tag not in INLINE:
            block += 1
        if tag in VOID:
            continue
        if closing:
            if tag in path:
                close(len(path) - 1 - path[::-1].index(tag))
            continue
        close(still_open(tag, path))
        count += 1
        aside = bool(asides and asides[-1]) or is_aside(tag, path)
        names = aside_names(tag, attributes, path)
        named.append(bool(named and named[-1]) or bool(names))
        threads.append(threads[-1] if threads and threads[-1] else count if names & THREAD_NAMES else 0)
        path.append(tag)
        places.append(count)
        asides.append(aside)
    add(html[end:])
    return nodes


def without_forms(nodes: list[Node]) -> list[Node]:
    """Drop forms, but not one that some web frameworks put around the whole page: it holds most paragraphs."""
    forms = [n.places[n.path.index("form")] if "form" in n.path else 0 for n in nodes]
    sizes: dict[int, int] = defaultdict(int)
    for node, form in zip(nodes, forms):
        if {"p", "article", "main"} & set(node.path):
            sizes[form] += len(node.text.strip())
    frames = {0} | {form for form, size in sizes.items() if 2 * size > sum(sizes.values())}
    return [n for n, form in zip(nodes, forms) if form in frames]


def without_threads(nodes: list[Node]) -> list[Node]:
    """Drop sections named like reader comments that hold articles: each of those is a comment."""
    threads = {n.thread for n in nodes if n.thread and any(
        tag == "article" and place >= n.thread for tag, place in zip(n.path, n.places))}
    return [n for n in nodes if n.thread not in threads]


def smooth(values: np.ndarray) -> np.ndarray:
    """Gaussian mean over each node and two neighbours on either side."""
    weights = np.exp(-np.arange(-2, 3) ** 2 / 2)
    return np.convolve(np.pad(values, 2, mode="edge"), weights / weights.sum(), mode="valid")


def content_nodes(nodes: list[Node]) -> list[Node]:
    """Nodes whose fused ratio exceeds half its spread over the page."""
    sizes, marks, number = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in nodes:
        sizes[node.path] += len(node.text)
        marks[node.path] += len(PUNCTUATION.findall(node.text))
        number[node.path] += 1
    length = smooth(np.array([sizes[n.path] / number[n.path] for n in nodes]))
    stops = smooth(np.array([(marks[n.path] + 1) / number[n.path] for n in nodes]))
    fused = length * stops * np.array([NAMED if n.named else 1.0 for n in nodes])
    return [node for node, ratio in zip(nodes, fused) if ratio >= 0.5 * fused.std()]


def extract_text(html: str) -> str:
    """Blocks of the article, one per line, with single spaces; empty if the page has none."""
    nodes = without_threads(without_forms([n for n in text_nodes(html) if not n.aside]))
    marked = [bool({"article", "main"} & set(n.path)) for n in nodes]
    if any(inside and not n.text.isspace() for n, inside in zip(nodes, marked)):
        # Beside a marked article, a section named like an aside is one.
        nodes = [n for n, inside in zip(nodes, marked) if inside or not n.named]
    visible = [n for n in nodes if not n.text.isspace()]
    if not visible:
        return ""
    chosen = content_nodes(visible)
    kept = set(map(id, chosen))
    # The innermost section around nearly all chosen text, or the article element around that, so
    # that titles and short paragraphs stay.
    inside: dict[int, int] = defaultdict(int)
    for node in chosen:
        around = [p for p, tag in zip(node.places, node.path) if tag in ("article", "main")]
        for place, tag in zip(node.places, node.path):
            if tag not in INLINE | TEXT_BLOCKS and (not around or place <= around[0]):
                inside[place] += len(node.text)
    whole = sum(len(n.text) for n in chosen)
    article = max((place for place, size in inside.items() if size >= 0.9 * whole), default=None)
    # A marked article ends where its element does; elsewhere all chosen text belongs to it.
    bounded = any(article == place and tag in ("article", "main") for n in chosen for place, tag in zip(n.places, n.path))
    blocks: dict[int, list[str]] = defaultdict(list)
    for node in nodes:
        around = article is None or article in node.places
        if id(node) in kept and (around or not bounded) or around and not node.named:
            blocks[node.block].append(node.text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars`` to every page, in place of columns of these names.

    A null page counts as empty and gives an empty text; repeated pages each get
    theirs, and an empty table stays empty.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(extract_text)

    found = pages.withColumn("text", extract(F.coalesce("html", F.lit(""))))
    return found.withColumn("n_chars", F.length("text").cast("long"))
