"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node that is main text or not. Features of the
element and its own text speak for either; a potential couples each node to its
parent. Messages passed from the leaves to the root and back (sum-product) give
each node's exact marginal, and the text of nodes above one half is the result.
The weights maximise the likelihood of labelled pages.

Character references are decoded, white space within a block becomes one space,
and blocks are joined by line breaks in page order.

Defined results: null or empty html, and pages without main text, give an empty
text. Tags may be left out, unclosed or stray: the head ends at the first element that
can't stand in it, and an element without text of its own, such as a button, ends
with the element around it. Rows are independent of each other;
further columns pass through.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridiron.llm.page_parts import labelled_pages

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^'\">]+|\"[^\"]*\"|'[^']*')*+)>", re.S)
NAMED = re.compile(r"(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
RAW = frozenset("script style textarea title".split())  # what they hold is no markup
SILENT = frozenset("head noscript template svg iframe object select button canvas audio video".split())
IN_HEAD = frozenset("head title meta link base script style noscript template".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var math semantics mi mn mo ms mtext mrow msub msup mfrac msqrt".split())
# An opening tag of the first kind ends an open element of the second.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

TAGS = {name: i for i, names in enumerate((
    "nav menu", "header", "footer", "aside", "form fieldset label legend", "h1 h2 h3 h4 h5 h6", "p blockquote pre",
    "ul ol dl", "li dt dd", "article main", "td th", "figure figcaption", "section", "body html")) for name in names.split()}
N_TAGS = 15
# Beginnings of words in class names, ids and roles, by what they announce.
HINTS = ("nav menu breadcrumb crumb pagination toolbar", "header masthead banner topbar", "footer copyright contentinfo legal",
         "sidebar side widget related recommend trending complementary aside", "ad ads advert sponsor promo",
         "cookie consent notice alert popup modal dialog newsletter subscribe signup", "comment reply replies disqus discussion response",
         "share social tag", "form search login", "content article post entry story main body text")
SHORT = frozenset(("ad", "ads", "nav", "side", "tag", "main", "form", "text", "post", "body"))
N_FEATURES = 1 + N_TAGS + len(HINTS) + 6


@lru_cache(maxsize=65536)
def hints(names: str) -> tuple[int, ...]:
    """Kinds of hint in the names of an element; a comment's hint outweighs one of content."""
    words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower())
    found = {kind for kind, starts in enumerate(HINTS) for start in starts.split() for word in words
             if (word == start if start in SHORT else word.startswith(start))}
    return tuple(sorted(found if found == {9} else found - {9}))


@dataclass
class Page:
    """Block elements in page order (parents first) and their runs of text."""

    parent: list[int]
    tag: list[int]
    named: list[tuple[int, ...]]
    label: list[int]
    runs: list[tuple[int, str]]
    linked: list[int]


def parse(html: str) -> Page:
    page = Page([-1], [TAGS["body"]], [()], [0], [], [0])
    open_nodes: list[tuple[str, int]] = [("", 0)]
    text: list[str] = []
    silent, link, at = "", 0, 0
    inside: Counter[str] = Counter()  # elements that are open within the silent one

    def flush() -> None:
        if text:
            joined = "".join(text)
            joined = " ".join((unescape(joined) if "&" in joined else joined).split())
            if joined:
                page.runs.append((open_nodes[-1][1], joined))
            text.clear()

    def add(piece: str) -> None:
        if piece and not silent:
            text.append(piece)
            if link:
                page.linked[open_nodes[-1][1]] += len(piece)

    while match := TOKEN.search(html, at):
        add(html[at:match.start()])
        at = match.end()
        name = match[2]
        if name is None:
            continue
        name, closing = name.lower(), bool(match[1])
        if name in RAW:
            end = None if closing else re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = at if closing else end.end() if end else len(html)
            continue
        if silent == "head" and not closing and name not in IN_HEAD:
            silent = ""
        if silent:
            if not closing:
                inside[name] += name not in VOID
            elif inside[name]:
                inside[name] -= 1
            elif name == silent:
                silent = ""
            elif any(name == opened for opened, _ in open_nodes):
                silent = ""  # the element around it ends
            if silent or name in SILENT:
                continue
        if name in SILENT:
            if not closing and not match[3].endswith("/"):
                silent = name
                inside.clear()
            continue
        if name in VOID:
            if name in ("br", "hr"):
                add(" ")
            continue
        if name in INLINE:
            if name == "a":
                link = 0 if closing else 1
            continue
        flush()
        link = 0
        if closing:
            for i in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[i][0] == name or (name[0] == "h" and name[1:].isdigit() and open_nodes[i][0][1:].isdigit()):
                    del open_nodes[i:]
                    break
            continue
        if open_nodes[-1][0] == "p":
            open_nodes.pop()
        if name in ENDS_OPEN:
            while open_nodes[-1][0] in ENDS_OPEN[name]:
                open_nodes.pop()
        attributes = match[3]
        above = open_nodes[-1][1]
        label = page.label[above]
        named: tuple[int, ...] = ()
        if attributes:
            if "data-" in attributes:
                label = 1 if "data-main" in attributes else 0 if "data-other" in attributes else label
            named = hints(" ".join(a or b or c for a, b, c in NAMED.findall(attributes)))
        page.parent.append(above)
        page.tag.append(TAGS.get(name, N_TAGS - 1))
        page.named.append(named)
        page.label.append(label)
        page.linked.append(0)
        open_nodes.append((name, len(page.parent) - 1))
    if at < len(html):
        add(html[at:])
    flush()
    return page


@dataclass
class Forest:
    """The nodes of many pages, level by level."""

    features: np.ndarray
    parent: np.ndarray
    levels: list[np.ndarray]
    first: np.ndarray

    @classmethod
    def of(cls, pages: list[Page]) -> Forest:
        sizes = [len(p.parent) for p in pages]
        first = np.concatenate([[0], np.cumsum(sizes)]).astype(int)
        parent = np.concatenate([np.where(np.array(p.parent) < 0, -1, np.array(p.parent) + f) for p, f in zip(pages, first)])
        n = len(parent)
        features = np.zeros((n, N_FEATURES))
        features[:, 0] = 1
        features[np.arange(n), 1 + np.concatenate([p.tag for p in pages]).astype(int)] = 1
        length, stops = np.zeros(n), np.zeros(n)
        for page, begin in zip(pages, first):
            for i, named in enumerate(page.named):
                for kind in named:
                    features[begin + i, 1 + N_TAGS + kind] = 1
            for i, run in page.runs:
                length[begin + i] += len(run)
                stops[begin + i] += run[-1] in ".!?…。" or ". " in run
        linked = np.concatenate([p.linked for p in pages])
        text = 1 + N_TAGS + len(HINTS)
        features[:, text] = length > 0
        features[:, text + 1] = length > 25
        features[:, text + 2] = length > 100
        features[:, text + 3] = stops > 0
        features[:, text + 4] = linked > 0.5 * np.maximum(length, 1)
        features[:, text + 5] = np.minimum(np.log1p(length), 8) / 8
        depth = np.zeros(n, int)
        levels, current = [], np.flatnonzero(parent < 0)
        order = np.argsort(parent, kind="stable")
        ordered = parent[order]
        while len(current):
            depth[current] = len(levels)
            levels.append(current)
            a, b = np.searchsorted(ordered, current), np.searchsorted(ordered, current, side="right")
            total = (b - a).sum()
            offsets = np.repeat(a - np.concatenate([[0], np.cumsum(b - a)[:-1]]), b - a)
            current = order[np.arange(total) + offsets]
        return cls(features, parent, levels, first)


def sum_product(forest: Forest, weights: np.ndarray, coupling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log marginals of each node (n, 2) and of each node with its parent (n, 2, 2)."""
    own = np.column_stack([np.zeros(len(forest.features)), forest.features @ weights])
    up, message = own.copy(), np.zeros_like(own)
    for nodes in reversed(forest.levels[1:]):
        message[nodes] = np.logaddexp.reduce(coupling[None] + up[nodes][:, None, :], axis=2)
        np.add.at(up, forest.parent[nodes], message[nodes])
    belief = up.copy()
    pair = np.zeros((len(own), 2, 2))
    for nodes in forest.levels[1:]:
        above = belief[forest.parent[nodes]] - message[nodes]
        pair[nodes] = above[:, :, None] + coupling[None] + up[nodes][:, None, :]
        belief[nodes] = np.logaddexp.reduce(pair[nodes], axis=1)
    total = np.logaddexp.reduce(belief, axis=1)
    return belief - total[:, None], pair - total[:, None, None]


@dataclass(frozen=True)
class PageModel:
    weights: tuple[float, ...]
    coupling: tuple[float, ...]


def fit_pages(pages: Iterable[str], steps: int = 300, rate: float = 0.1) -> PageModel:
    """Maximise the likelihood of labelled pages (see ``page_parts``), by Adam steps."""
    parsed = [parse(page) for page in pages]
    forest = Forest.of(parsed)
    truth = np.concatenate([p.label for p in parsed])
    child = forest.parent >= 0
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[forest.parent[child]], truth[child]), 1)
    values = np.zeros(N_FEATURES + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        node, pair = sum_product(forest, values[:N_FEATURES], values[N_FEATURES:].reshape(2, 2))
        gradient = np.concatenate([forest.features.T @ (truth - np.exp(node[:, 1])),
                                   (seen - np.exp(pair[child]).sum(axis=0)).ravel()]) / len(parsed) - 0.002 * values
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return PageModel(tuple(values[:N_FEATURES].tolist()), tuple(values[N_FEATURES:].tolist()))


def default_model() -> PageModel:
    return fit_pages(labelled_pages())


def extract(pages: list[str | None], model: PageModel) -> list[str]:
    """Main text of each page."""
    if not pages:
        return []
    parsed = [parse(html or "") for html in pages]
    forest = Forest.of(parsed)
    node, _ = sum_product(forest, np.array(model.weights), np.array(model.coupling).reshape(2, 2))
    chosen = node[:, 1] > np.log(0.5)
    return ["\n".join(run for i, run in page.runs if chosen[begin + i]) for page, begin in zip(parsed, forest.first)]


def main_text(html: Column, model: PageModel, pages_at_once: int = 500) -> Column:
    """Main text of each page in ``html``."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            pages = batch.tolist()
            yield pd.Series([t for i in range(0, len(pages), pages_at_once)
                             for t in extract(pages[i:i + pages_at_once], model)], dtype=object)

    return text(html)
