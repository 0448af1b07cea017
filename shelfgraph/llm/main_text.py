"""The main text of web pages, found with a probabilistic model of the page tree.

Every element and every block of text is a node of the tree and is main text, other text or, for
elements, both.  How likely each is depends on the node's own features and on its parent.  Messages
passed up and down the tree once give the exact probability for each node, so a short paragraph is
kept for the company it keeps.  The model is trained on pages with known main text.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from importlib import resources
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHER, MAIN, BOTH = range(3)
#: Marks the main text of labelled pages, and other text inside it.
LABEL = "data-part"

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose content is no text of the page.
HIDDEN = frozenset("audio button canvas iframe math noscript object script select style svg template textarea title video".split())
#: Which open elements a new one of the same kind ends.
SIBLINGS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}
#: Varied copies of each labelled page that the model is trained on.
VARIANTS = 12
#: Logarithm of a potential that is all but impossible.
NEVER = -40.0
PAGES_AT_ONCE = 200


class PageTree(HTMLParser):
    """The nodes of a page in page order: parents, features, texts ('' for elements) and labels."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.parents, self.features, self.texts, self.labels = [-1], [["tag page"]], [""], [OTHER]
        self.open, self.names = [0], ["page"]
        self.opened: Counter[str] = Counter()
        self.hidden = ""
        self.pieces: list[str] = []
        self.link, self.linked = False, 0
        self.feed(html)
        self.close()
        self._end_block()

    def _add(self, features: list[str], text: str, label: int) -> None:
        self.parents.append(self.open[-1])
        self.features.append(features)
        self.texts.append(text)
        self.labels.append(label)

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            words, share = text.count(" ") + 1, self.linked / len(text)
            self._add([f"words {min(words.bit_length(), 6)}", f"links {(share > 0.1) + (share > 0.6)}", f"sentence {text[-1] in '.!?:。！？'}",
                       f"rights {'©' in text}"], text, self.labels[self.open[-1]])
        self.pieces, self.linked = [], 0

    def _close_one(self) -> None:
        self.open.pop()
        self.opened[self.names.pop()] -= 1
        self.link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            return
        if tag in HIDDEN:
            self.hidden = tag
        elif tag in ("br", "hr"):
            self.pieces.append(" ")
        elif tag == "a":
            self.link = True
        if tag == "hr" or tag in BLOCKS:
            self._end_block()
        if tag in BLOCKS:
            if self.names[-1] == "p" or self.names[-1] in SIBLINGS.get(tag, "").split():
                self._close_one()
            given = dict(attrs)
            names = " ".join(given.get(a) or "" for a in ("class", "id", "role")).lower()
            label = {"main": MAIN, "other": OTHER}.get(given.get(LABEL) or "", self.labels[self.open[-1]])
            self._add([f"tag {tag}", *(f"name {n}" for n in sorted(set(re.findall(r"[a-z]+", names))))], "", label)
            self.open.append(len(self.parents) - 1)
            self.names.append(tag)
            self.opened[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A slash at the end closes only what is never closed otherwise.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.hidden = "" if tag == self.hidden else self.hidden
        elif tag == "a":
            self.link = False
        elif tag in BLOCKS:
            if self.opened[tag] or tag == "p":
                self._end_block()
            if self.opened[tag]:
                while self.names[-1] != tag:
                    self._close_one()
                self._close_one()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append(data)
            self.linked += len(data) if self.link else 0


class Forest:
    """The trees of several pages as arrays, their nodes ordered by depth."""

    def __init__(self, pages: list[PageTree], known: dict[str, int]) -> None:
        starts = np.cumsum([0, *(len(p.parents) for p in pages)])[:-1]
        parents = np.concatenate([np.array(p.parents) + (0 if i < 0 else i) for p, i in zip(pages, starts, strict=True)])
        depth = np.zeros(len(parents), np.int64)
        parents[starts] = -1
        for i, parent in enumerate(parents.tolist()):
            depth[i] = depth[parent] + 1 if parent >= 0 else 0
        self.order = np.argsort(depth, kind="stable")
        place = np.empty_like(self.order)
        place[self.order] = np.arange(len(place))
        self.parents = np.where(parents < 0, -1, place[parents])[self.order]
        ends = np.cumsum(np.bincount(depth))
        self.levels = [slice(a, b) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        found = [(i, known[f]) for i, f in enumerate(chain.from_iterable(p.features for p in pages)) for f in f if f in known]
        nodes, self.features = np.array(found, np.int64).reshape(-1, 2).T
        self.nodes = place[nodes]
        self.is_text = np.array([bool(t) for p in pages for t in p.texts])[self.order]

    def marginals(self, weights: np.ndarray, steps: np.ndarray, use: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each state of each node, and how often children of elements of state BOTH are expected in each state.

        Messages go up from the deepest level to the roots, then down again.  ``use`` tells which features count.
        """
        nodes, features = (self.nodes, self.features) if use is None else (self.nodes[use], self.features[use])
        inside = np.stack([np.bincount(nodes, weights[features, s], len(self.parents)) for s in range(3)], axis=1)
        inside[self.is_text, BOTH] = NEVER
        sent = np.zeros_like(inside)
        for level in reversed(self.levels):
            sent[level] = np.logaddexp.reduce(steps + inside[level, None, :], axis=2)
            np.add.at(inside, self.parents[level], sent[level])
        expected = np.zeros(3)
        for level in self.levels:
            # What the parent knows from everywhere else.
            rest = inside[self.parents[level]] - sent[level]
            pairs = rest[:, :, None] + steps + inside[level, None, :]
            both = np.logaddexp.reduce(pairs, axis=1)
            total = np.logaddexp.reduce(both, axis=1, keepdims=True)
            expected += np.exp(pairs[:, BOTH] - total).sum(axis=0)
            inside[level] = both - total
        return inside - np.logaddexp.reduce(inside, axis=1, keepdims=True), expected


class TreeModel:
    """Feature and parent-child potentials, fitted so that the labels of ``pages`` are likely given the pages.

    In each of ``rounds`` steps a third of all features is left out at random, so that none is relied on alone.
    """

    def __init__(self, pages: Iterable[str], rounds: int = 400, penalty: float = 0.02) -> None:
        trees = [PageTree(p) for p in pages]
        self.known = {f: i for i, f in enumerate(sorted({f for t in trees for node in t.features for f in node}))}
        forest = Forest(trees, self.known)
        states = np.array([s for t in trees for s in self._states(t)])[forest.order]
        truth = np.eye(3)[states]
        inner = forest.parents >= 0
        seen = truth[inner & (states[forest.parents] == BOTH)].sum(axis=0)
        weights, moves = np.zeros((len(self.known), 3)), np.zeros(3)
        pace, move_pace = np.full_like(weights, 1e-6), np.full(3, 1e-6)
        chance = np.random.default_rng(1)
        for _ in range(rounds):
            use = chance.random(len(forest.nodes)) > 1 / 3
            found, expected = forest.marginals(weights, self._steps(moves), use)
            error = (truth - np.exp(found))[forest.nodes[use]]
            slope = np.stack([np.bincount(forest.features[use], error[:, s], len(weights)) for s in range(3)], axis=1) - penalty * weights
            move_slope = seen - expected - penalty * moves
            pace += slope**2
            move_pace += move_slope**2
            weights += 0.3 * slope / np.sqrt(pace)
            moves += 0.3 * move_slope / np.sqrt(move_pace)
        self.weights, self.steps = weights, self._steps(moves)

    @staticmethod
    def _steps(moves: np.ndarray) -> np.ndarray:
        """Parent-child potentials: all that stands in main text is main text, and likewise for other text."""
        return np.array([[0, NEVER, NEVER], [NEVER, 0, NEVER], moves])

    @staticmethod
    def _states(page: PageTree) -> list[int]:
        """What each node holds: elements take the common label of all texts in them."""
        held: list[set[int]] = [set() for _ in page.parents]
        for i in range(len(held) - 1, -1, -1):
            held[i] = held[i] or {page.labels[i]}
            if i:
                held[page.parents[i]] |= held[i]
        return [BOTH if len(h) > 1 else h.pop() for h in held]

    def main_texts(self, pages: list[str | None]) -> list[str]:
        """Of each page, the blocks that are more likely main text than not, in page order, one a line."""
        trees = [PageTree(html or "") for html in pages]
        if not trees:
            return []
        forest = Forest(trees, self.known)
        is_main = np.empty(len(forest.order), bool)
        is_main[forest.order] = forest.marginals(self.weights, self.steps)[0][:, MAIN] > np.log(0.5)
        flags = iter(is_main.tolist())
        return ["\n".join(text for text, main in zip(tree.texts, islice(flags, len(tree.texts)), strict=True) if main and text) for tree in trees]


def labelled_pages() -> list[str]:
    """Pages of common layouts, invented for training, with ``data-part`` on their main text."""
    folder = resources.files("shelfgraph.llm").joinpath("labelled_pages")
    return [f.read_text(encoding="utf-8") for f in sorted(folder.iterdir(), key=lambda f: f.name) if f.name.endswith(".html")]


def varied_pages(pages: list[str], copies: int = VARIANTS) -> list[str]:
    """``pages``, and ``copies`` of each with longer texts and with menus, adverts, comments and the like in other places."""
    parts = resources.files("shelfgraph.llm").joinpath("labelled_pages", "other_parts.txt").read_text(encoding="utf-8").splitlines()
    choice = random.Random(1)
    varied = list(pages)
    for page in pages * copies:
        times = choice.choice((1, 1, 2, 5))
        for _ in range(2):
            part = re.sub(r"^<\w+", lambda tag: f'{tag[0]} {LABEL}="other"', choice.choice(parts))
            at = choice.choice([m.start() for m in re.finditer("<p>|<h2>|<article|<footer|</body>", page)])
            page = page[:at] + part + page[at:]
        varied.append(re.sub(r"(?s)<p>.*?</p>", lambda p: p[0] * times, page))
    return varied


def main_texts(pages: DataFrame, model: TreeModel | None = None, html_col: str = "html") -> DataFrame:
    """``pages`` with the main text of each page in place of its HTML, and n_chars, its code points.

    The main text is the article without menus, headers, footers, sidebars, notices, adverts, forms and
    comments.  White space inside a block becomes one space; blocks are joined by line feeds.
    ``model`` is by default trained on :func:`labelled_pages`.  Null, empty and textless pages give an empty
    text.  Rows are independent of each other: repeated ones give equal results, and time and memory grow with
    the length of a page.  Columns named text or n_chars are replaced; all others stay.
    """
    model = model or TreeModel(varied_pages(labelled_pages()))
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(at, PAGES_AT_ONCE)
                texts = model.main_texts(part.column("_html").to_pylist())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                                 [*kept, "text", "n_chars"])

    schema = pages.select(*kept).schema.add("text", "string").add("n_chars", "long")
    return pages.select(*kept, F.col(html_col).alias("_html")).mapInArrow(extract, schema)
