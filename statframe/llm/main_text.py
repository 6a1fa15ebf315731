"""Main text of web pages from a classifier over the nodes of their element tree.

Gradient-boosted trees judge each block element by its text and link density, attribute
words, depth and siblings.  The judgements of one page are then decoded together: on the way
from the root to any leaf the main text may begin once and end once.  So nothing inside a
rejected part of an article comes back, and no part is kept twice.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statframe.llm.arrow import text_blocks
from statframe.llm.layouts import Layouts

TRAINING_PAGES = 600
TREES, DEPTH, RATE, BINS = 60, 4, 0.3, 24

# an unfinished tag is text and ends at the next one, so that no tag is read twice
_ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^'"<>])*+"""
# HTML elements that end an open drawing, as browsers do when </svg> is missing
_ENDS_DRAWING = (
    "b|big|blockquote|body|br|center|code|dd|div|dl|dt|em|embed|h[1-6]|head|hr|i|img|li|listing|menu|meta|nobr|ol|p|pre|ruby|s|small"
    "|span|strong|strike|sub|sup|table|tt|u|ul|var|article|aside|footer|header|main|nav|section"
)
_TAG = re.compile(
    r"<!--(?:.*?-->|.*)|<(script|style|noscript|template|iframe)\b(?:.*?</\1\s*>|.*)"
    r"|<title\b(?:[^<]|<(?!/title\b|/head\b|body\b))*+(?:</title\s*>)?"
    rf"|<svg\b(?:{_ATTRIBUTES}(?<=/)>|{_ATTRIBUTES}>"
    rf"(?:[^<]|<(foreignObject|desc|title)\b{_ATTRIBUTES}(?<!/)>(?:[^<]|<(?!/?\2\b))*+</\2\s*>|<(?!/svg\b|/?(?:{_ENDS_DRAWING})[\s/>]))*+(?:</svg\s*>)?)"
    rf"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)({_ATTRIBUTES})>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NO_BLOCK = frozenset("html head body base link meta".split())  # what a head holds has no text, so its end needn't be known
_CLOSES = {
    "p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split()
)
_KINDS = ["article main", "nav", "header", "footer", "aside", "form button select textarea", "ul ol li", "h1 h2 h3 h4 h5 h6", "p", "div section", "table tr td th"]
_KIND_OF = {tag: i for i, tags in enumerate(_KINDS) for tag in tags.split()}


class Node:
    """A block element: its place in the tree, and its own text as pieces in page order."""

    __slots__ = ("tag", "names", "parent", "children", "depth", "text", "links", "tags", "mark")

    def __init__(self, tag: str, attributes: str, parent: int, depth: int):
        self.tag, self.parent, self.depth = tag, parent, depth
        self.names = [w for m in _NAMES.findall(attributes) for w in re.findall("[a-z]+", "".join(m).lower())] if attributes else []
        self.mark = 1 if "data-main" in attributes else -1 if "data-other" in attributes else 0
        self.children, self.text, self.links, self.tags = 0, 0, 0, 1


def parse(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements of a page in page order, parents first, and its text: (element, text) runs.

    Follows browsers where end tags are missing: a paragraph ends where the next block begins.
    """
    nodes, runs = [Node("body", "", -1, 0)], []
    # open elements, each with its block and the place of that block in the stack
    stack: list[tuple[str, int, int]] = [("body", 0, 0)]
    opened: Counter = Counter()  # open elements by name, inline ones by block and name
    links, at = 0, 0

    def text(part: str) -> None:
        part = unescape(part) if "&" in part else part
        node = nodes[stack[-1][1]]
        size = len(part.strip())
        node.text += size
        node.links += size * (links > 0)
        runs.append((stack[-1][1], part))

    def close(place: int) -> None:
        nonlocal links
        for tag, block, _ in stack[place:]:
            opened[(block, tag) if tag in _INLINE else tag] -= 1
            links -= tag == "a"
        del stack[place:]

    for m in _TAG.finditer(html):
        if m.start() > at:
            text(html[at : m.start()])
        at = m.end()
        tag = (m[4] or "").lower()
        if not tag or tag in _NO_BLOCK:
            continue
        nodes[stack[-1][1]].tags += 1
        if m[3]:
            # an inline element ends inside its block only
            if opened[(stack[-1][1], tag) if tag in _INLINE else tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
            continue
        closed = {"p"} if tag in _ENDS_PARAGRAPH else _CLOSES.get(tag, ())
        block = stack[-1][2]
        if block and stack[block][0] in closed:
            close(block)
        if tag in _EMPTY:
            if tag in ("br", "hr"):
                runs.append((stack[-1][1], " "))
        elif tag in _INLINE:
            links += tag == "a"
            opened[stack[-1][1], tag] += 1
            stack.append((tag, *stack[-1][1:]))
        else:
            parent = stack[-1][1]
            nodes[parent].children += 1
            nodes.append(Node(tag, m[5], parent, nodes[parent].depth + 1))
            opened[tag] += 1
            stack.append((tag, len(nodes) - 1, len(stack)))
    if at < len(html):
        text(html[at:])
    return nodes, runs


def describe(nodes: list[Node], names: dict[str, float]) -> np.ndarray:
    """Features of each node; ``names`` has how much a word in class, id or role speaks for main text."""
    n = len(nodes)
    parent = np.fromiter((x.parent for x in nodes), dtype=np.int64, count=n)
    own = np.array([(x.text, x.links, x.tags) for x in nodes], dtype=float)
    total, before = own.copy(), np.zeros(n)
    best, worst = np.zeros(n), np.zeros(n)
    kinds = np.zeros((n, 2 * len(_KINDS)))
    seen = [0] * n
    for i, x in enumerate(nodes):
        values = [names.get(w, 0.0) for w in x.names]
        best[i], worst[i] = max(values, default=0.0), min(values, default=0.0)
        if x.tag in _KIND_OF:
            kinds[i, _KIND_OF[x.tag]] = 1
        if i:
            before[i] = seen[x.parent]
            seen[x.parent] += 1
            kinds[i, len(_KINDS) :] = np.maximum(kinds[x.parent, len(_KINDS) :], kinds[x.parent, : len(_KINDS)])
    above_best, above_worst = best.copy(), worst.copy()
    for i in range(1, n):
        above_best[i] = max(above_best[i], above_best[parent[i]])
        above_worst[i] = min(above_worst[i], above_worst[parent[i]])
    for i in range(n - 1, 0, -1):
        total[parent[i]] += total[i]
    siblings = np.fromiter((nodes[x.parent].children if i else 1 for i, x in enumerate(nodes)), dtype=float, count=n)
    up = np.maximum(parent, 0)
    columns = [
        np.log1p(total[:, 0]), np.log1p(own[:, 0]), total[:, 0] / total[:, 2], total[:, 1] / (total[:, 0] + 1),
        total[:, 0] / (total[0, 0] + 1), total[:, 0] / (total[up, 0] + 1), np.log1p(total[up, 0]),
        np.fromiter((x.depth for x in nodes), dtype=float, count=n), siblings, before / siblings, best, worst, above_best, above_worst,
    ]
    return np.concatenate([np.stack(columns, axis=1), kinds], axis=1)


class BoostedTrees:
    """Gradient-boosted trees for a yes or no question, with binned features."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) for j in range(x.shape[1])]
        self.start = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        bins, score = self.binned(x), np.full(len(y), self.start)
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-score))
            self.trees.append(self.grow(bins, y - p, p * (1 - p)))
            score += self.apply(self.trees[-1], bins)

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, j], side="left") for j, c in enumerate(self.cuts)], axis=1)

    @staticmethod
    def grow(bins: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One complete binary tree: feature and highest bin on the left of each split, value of each leaf."""
        feature, limit = np.zeros(2**DEPTH - 1, dtype=np.int64), np.full(2**DEPTH - 1, BINS)
        leaf = np.zeros(len(bins), dtype=np.int64)
        for level in range(DEPTH):
            first = 2**level - 1
            most = np.full(2**level, 1e-6)
            for j in range(bins.shape[1]):
                cell = leaf * BINS + bins[:, j]
                g, h = (np.bincount(cell, weights=w, minlength=2**level * BINS).reshape(-1, BINS) for w in (slope, curve))
                gl, hl = g.cumsum(axis=1), h.cumsum(axis=1)
                gr, hr = gl[:, -1:] - gl, hl[:, -1:] - hl
                gain = gl**2 / (hl + 1) + gr**2 / (hr + 1) - gl[:, -1:] ** 2 / (hl[:, -1:] + 1)
                at = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(len(at)), at] > most)
                most[better] = gain[better, at[better]]
                feature[first + better], limit[first + better] = j, at[better]
            leaf = 2 * leaf + (bins[np.arange(len(bins)), feature[first + leaf]] > limit[first + leaf])
        g, h = (np.bincount(leaf, weights=w, minlength=2**DEPTH) for w in (slope, curve))
        return feature, limit, RATE * g / (h + 1)

    @staticmethod
    def apply(tree: tuple[np.ndarray, np.ndarray, np.ndarray], bins: np.ndarray) -> np.ndarray:
        feature, limit, values = tree
        rows, leaf = np.arange(len(bins)), np.zeros(len(bins), dtype=np.int64)
        for level in range(DEPTH):
            at = 2**level - 1 + leaf
            leaf = 2 * leaf + (bins[rows, feature[at]] > limit[at])
        return values[leaf]

    def decide(self, x: np.ndarray) -> np.ndarray:
        """Log odds of yes."""
        bins = self.binned(x)
        return self.start + sum(self.apply(tree, bins) for tree in self.trees)


@lru_cache(maxsize=2)
def page_model(seed: int = 11, pages: int = TRAINING_PAGES) -> tuple[BoostedTrees, dict[str, float]]:
    """Learn from made-up pages: the trees, and what words in class, id and role tell."""
    source = Layouts(seed)
    parsed = [parse(source.page())[0] for _ in range(pages)]
    labels = []
    for nodes in parsed:
        state: list[int] = []
        for x in nodes:
            above = state[x.parent] if state else 0
            state.append(2 if above == 2 or x.mark < 0 else 1 if above == 1 or x.mark > 0 else 0)
        labels.append(np.array(state) == 1)
    # an odd half teaches what attribute words mean, all pages how much to trust them
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for nodes, inside in zip(parsed[::2], labels[::2], strict=True):
        for x, yes in zip(nodes, inside, strict=True):
            counts[bool(yes)].update(set(x.names))
    names = {w: float(np.log((counts[True][w] + 0.5) / (counts[False][w] + 0.5))) for w in counts[True] | counts[False]}
    x = np.concatenate([describe(nodes, names) for nodes in parsed])
    return BoostedTrees(x, np.concatenate(labels).astype(float)), names


def decode(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """The most likely consistent choice of nodes: on each path the main text begins and ends at most once."""
    n = len(nodes)
    value = odds.tolist()
    # best sum of log odds below each node if it lies before, inside or after the main text
    before, inside, after = [-v for v in value], [*value], [-v for v in value]
    for i in range(n - 1, 0, -1):
        up = nodes[i].parent
        before[up] += max(before[i], inside[i])
        inside[up] += max(inside[i], after[i])
        after[up] += after[i]
    state = [1 if inside[0] > before[0] else 0]
    for i in range(1, n):
        above = state[nodes[i].parent]
        if above == 0:
            state.append(1 if inside[i] > before[i] else 0)
        else:
            state.append(1 if above == 1 and inside[i] >= after[i] else 2)
    return [s == 1 for s in state]


def join_text(runs: list[tuple[int, str]], kept: list[bool]) -> str:
    """Text of the kept nodes: white space collapsed, one space between blocks."""
    parts: list[str] = []
    last = -1
    for node, text in runs:
        if kept[node]:
            parts.append(text if node == last else " " + text)
        last = node
    return " ".join("".join(parts).split())


def extract_main_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """(key, text) for each page: the article without what surrounds it, empty if there is none.

    A NULL, empty or text-less page gives an empty text; text without any markup is kept whole.
    Repeated rows and NULL keys are kept as they are, an empty table gives an empty result.
    """

    trees, names = page_model()

    def texts_of(group: list[str]) -> Iterator[str]:
        parsed = [parse(page) for page in group]
        odds = trees.decide(np.concatenate([describe(nodes, names) for nodes, _ in parsed]))
        end = 0
        for nodes, runs in parsed:
            start, end = end, end + len(nodes)
            yield join_text(runs, decode(nodes, odds[start:end]) if len(nodes) > 1 else [True])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text for _, group in text_blocks(batch.column(1).to_pylist()) for text in texts_of(group)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[key, "text"])

    return pages.select(pages[key], pages[html]).mapInArrow(rows, f"`{key}` {pages.schema[key].dataType.simpleString()}, text string")
