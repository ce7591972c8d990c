"""Main text of web pages from a tree-structured graphical model.

Every block element of a page is a variable with three states: frame (holds
both), boilerplate and content.  Potentials tie its state to what the element
looks like and to the state of its parent.  One sum-product pass up the tree and
one down give exact marginals, for all pages of a batch at once, level by level.

The potentials are learned from pages whose markup labels its own parts
(article, nav, footer and the like).  In half of these pages the names are
hidden, so the model also learns to tell the parts by their text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqline.sources.tables import read_table

# Labelled pages to learn from; the one task that trains holds their node features.
TRAINING_PAGES = 1_024
FRAME, BOILERPLATE, CONTENT = 0, 1, 2

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split())
# Elements whose text is never shown as part of a page.
HIDDEN = frozenset("script style noscript template head title iframe object svg math canvas audio video select "
                   "option textarea button datalist".split())
# A start tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "thead": {"tr", "td", "th"}, "tbody": {"tr", "td", "th", "thead", "tbody"},
        "tfoot": {"tr", "td", "th", "tbody"}}
SCOPES = frozenset("ul ol dl menu table body html".split())

BOILERPLATE_TAGS = frozenset("nav aside footer header form menu dialog search fieldset".split())
CONTENT_TAGS = frozenset("article main".split())
# Words in class, id and role that name such parts.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies disqus footer form gdpr header links login masthead menu modal nav navbar navigation "
    "newsletter notice overlay pagination popup promo promotion recommended related replies reply search share sharing "
    "sidebar signup social sponsor sponsored subscribe tags toolbar widget".split())
CONTENT_NAMES = frozenset("article content entry main post story text".split())
FEATURES = ("any", "boilerplate_name", "content_name", "paragraph", "heading", "item", "text", "sentence", "long",
            "longer", "links")
NAMES = [1, 2]

# Where training starts, and what it is drawn to where the pages say nothing:
# parts named as boilerplate are, and nothing inside them is content.
PRIOR_NODES = np.zeros((len(FEATURES), 3))
PRIOR_NODES[1] = [-3, 6, -3]
PRIOR_NODES[2] = [0, -2, 2]
# By parent's state and own state: for plain elements, and for those named as
# boilerplate, which say nothing about the part of the page that holds them.
PRIOR_EDGES = np.array([[[0.0, 0.0, 0.0], [-8.0, 0.0, -8.0], [-4.0, -3.0, 2.0]],
                        [[0.0, 0.0, 0.0], [-8.0, 0.0, -8.0], [0.0, 0.0, 0.0]]])


class PageTree(HTMLParser):
    """The block elements of one page and its text blocks in order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.named = [-1], ["html"], [0]
        self.linked = [0]
        self.blocks: list[tuple[int, str]] = []
        self._open = [("html", 0)]
        self._hidden = self._links = 0
        self._text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            if text:
                self.blocks.append((self._open[-1][1], text))
            self._text = []

    def _close(self, at: int) -> None:
        """Close everything from place ``at`` of the open elements on."""
        if any(tag in BLOCKS for tag, _ in self._open[at:]):
            self._end_block()
        for tag, _ in self._open[at:]:
            self._hidden -= tag in HIDDEN
            self._links -= tag == "a"
        del self._open[at:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self._text.append(" ")
            return
        if tag == "html":
            return
        if tag in BLOCKS:
            self._end_block()
            ends = ENDS.get(tag, ())
            for at in range(len(self._open) - 1, 0, -1):
                open_tag = self._open[at][0]
                if open_tag in ends or open_tag == "p":
                    self._close(at)
                    if open_tag == "p" and not ends:
                        break
                elif open_tag in SCOPES or (open_tag in BLOCKS and not ends):
                    break
            words = re.findall("[a-z]+", " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower())
            named = (BOILERPLATE if tag in BOILERPLATE_TAGS or not BOILERPLATE_NAMES.isdisjoint(words)
                     else CONTENT if tag in CONTENT_TAGS or not CONTENT_NAMES.isdisjoint(words) else FRAME)
            self.parents.append(self._open[-1][1])
            self.tags.append(tag)
            self.named.append(named)
            self.linked.append(0)
            self._open.append((tag, len(self.tags) - 1))
            return
        if tag == "a" and self._links:
            self.handle_endtag("a")
        self._hidden += tag in HIDDEN
        self._links += tag == "a"
        self._open.append((tag, self._open[-1][1]))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] == tag:
                self._close(at)
                return
            if tag not in BLOCKS and self._open[at][0] in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._text.append(data)
            if self._links:
                self.linked[self._open[-1][1]] += len(data)

    def features(self) -> np.ndarray:
        """One row of :data:`FEATURES` for each element."""
        size, sentences = np.zeros(len(self.tags)), np.zeros(len(self.tags))
        for node, text in self.blocks:
            size[node] += len(text)
            sentences[node] += text[-1] in ".!?…。"
        tags = np.array(self.tags)
        named = np.array(self.named)
        return np.stack([np.ones(len(tags)), named == BOILERPLATE, named == CONTENT, tags == "p",
                         np.isin(tags, ["h1", "h2", "h3", "h4", "h5", "h6"]), np.isin(tags, ["li", "dd", "dt"]),
                         size > 0, sentences > 0, size >= 60, size >= 200,
                         np.array(self.linked) > size / 2], axis=1).astype(np.float32)

    def labels(self) -> np.ndarray | None:
        """State of every element as the markup names it; None if it names no article."""
        states = np.zeros(len(self.tags), np.int64)
        if not CONTENT_TAGS.intersection(self.tags):
            return None
        for node, (parent, tag, named) in enumerate(zip(self.parents, self.tags, self.named)):
            above = states[parent] if node else FRAME
            states[node] = (BOILERPLATE if BOILERPLATE in (above, named)
                            else CONTENT if above == CONTENT or tag in CONTENT_TAGS else FRAME)
        return states


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


class Forest:
    """Trees of many pages, with their elements grouped by depth."""

    def __init__(self, parents: list[np.ndarray]):
        starts = np.cumsum([0, *map(len, parents)])
        self.parents = np.concatenate([np.where(p < 0, -1, p + s) for p, s in zip(parents, starts)])
        depth = np.zeros(len(self.parents), np.int64)
        for node in np.flatnonzero(self.parents >= 0):
            depth[node] = depth[self.parents[node]] + 1
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])

    def marginals(self, features: np.ndarray, nodes: np.ndarray,
                  edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each element's states, and of (parent's state, own state).

        Exact: messages go up from the leaves, then down.
        """
        edges = edges[features[:, NAMES[0]].astype(int)]
        nodes = features @ nodes
        belief = nodes.astype(float).copy()
        up = np.zeros_like(belief)
        for level in self.levels[:0:-1]:
            up[level] = _log_sum(belief[level, None, :] + edges[level], 2)
            np.add.at(belief, self.parents[level], up[level])
        pairs = np.zeros((len(belief), 3, 3))
        for level in self.levels[1:]:
            parents = self.parents[level]
            joint = (belief[parents] - up[level])[:, :, None] + edges[level] + belief[level, None, :]
            belief[level] = _log_sum(joint, 1)
            pairs[level] = np.exp(joint - _log_sum(joint.reshape(-1, 9), 1)[:, None, None])
        return np.exp(belief - _log_sum(belief, 1)[:, None]), pairs


def fit_potentials(parents: list[np.ndarray], features: np.ndarray, labels: np.ndarray,
                   steps: int = 200, pull: float = 0.03) -> tuple[np.ndarray, np.ndarray]:
    """Most likely potentials for labelled trees, drawn to the prior ones.

    Adagrad on the exact gradient: observed less expected features and pairs.
    """
    forest = Forest(parents)
    inner = np.flatnonzero(forest.parents >= 0)
    seen_nodes = features.T @ np.eye(3)[labels]
    kinds = features[:, NAMES[0]].astype(int)
    seen_edges = np.zeros_like(PRIOR_EDGES)
    np.add.at(seen_edges, (kinds[inner], labels[forest.parents[inner]], labels[inner]), 1)
    nodes, edges = PRIOR_NODES.copy(), PRIOR_EDGES.copy()
    squares = [np.full_like(nodes, 1e-8), np.full_like(edges, 1e-8)]
    for _ in range(steps):
        states, pairs = forest.marginals(features, nodes, edges)
        expected = np.stack([pairs[kinds == kind].sum(axis=0) for kind in (0, 1)])
        for weights, square, gradient in (
                (nodes, squares[0], (seen_nodes - features.T @ states) / len(labels) - pull * (nodes - PRIOR_NODES)),
                (edges, squares[1], (seen_edges - expected) / len(labels) - pull * (edges - PRIOR_EDGES))):
            square += gradient ** 2
            weights += 0.3 * gradient / np.sqrt(square)
    return nodes, edges


def _nest_boilerplate(parents: np.ndarray, labels: np.ndarray) -> None:
    """Move boilerplate that follows the article into it, as many sites do."""
    article = int(np.argmax(labels == CONTENT))
    if labels[article] == CONTENT:
        after = np.arange(len(labels)) > article
        parents[after & (labels == BOILERPLATE) & (labels[parents] == FRAME)] = article


def _train(pages: pd.DataFrame) -> pd.DataFrame:
    trees = []
    for page_id, html in sorted(zip(pages["page_id"], pages["html"])):
        tree = PageTree(html)
        labels = tree.labels()
        if labels is not None:
            trees.append((np.array(tree.parents), tree.features(), labels))
    nodes, edges = PRIOR_NODES, PRIOR_EDGES
    if trees:
        for _, features, _ in trees[::2]:
            features[:, NAMES] = 0
        for parents, _, labels in trees[1::2]:
            _nest_boilerplate(parents, labels)
        nodes, edges = fit_potentials([t[0] for t in trees], np.concatenate([t[1] for t in trees]),
                                      np.concatenate([t[2] for t in trees]))
    return pd.DataFrame({"place": range(nodes.size + edges.size), "weight": np.concatenate([nodes.ravel(), edges.ravel()])})


def fit_pages(pages: DataFrame, limit: int = TRAINING_PAGES) -> tuple[np.ndarray, np.ndarray]:
    """Learn potentials from at most ``limit`` pages that label an article, chosen by a hash of page_id."""
    chosen = (pages.filter(F.col("page_id").isNotNull() & F.lower("html").rlike("<(?:article|main)[ >]"))
              .select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(limit))
    learned = (pages.select("page_id", "html").filter("html IS NOT NULL").join(F.broadcast(chosen), "page_id")
               .groupBy().applyInPandas(_train, "place int, weight double").toPandas().sort_values("place"))
    if learned.empty:
        return PRIOR_NODES, PRIOR_EDGES
    weights = learned["weight"].to_numpy()
    return weights[:PRIOR_NODES.size].reshape(PRIOR_NODES.shape), weights[PRIOR_NODES.size:].reshape(PRIOR_EDGES.shape)


def main_text(pages: list[str], model: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """Content blocks of each page, one to a line."""
    trees = [PageTree(html) for html in pages]
    if not trees:
        return []
    features = np.concatenate([t.features() for t in trees])
    states, _ = Forest([np.array(t.parents) for t in trees]).marginals(features, *model)
    content = states[:, CONTENT] >= 0.5
    starts = np.cumsum([0, *[len(t.tags) for t in trees]])
    return ["\n".join(text for node, text in tree.blocks if content[start + node])
            for tree, start in zip(trees, starts)]


def extract_pages(pages: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Main text of every page.

    ``pages`` needs page_id, url and html (null: empty); other columns are
    ignored.  Returns one row per input row: page_id, url, text (white space
    within a block is one space, blocks are joined by a line feed; empty if the
    page has no content) and n_chars, its code points.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                texts = main_text([html or "" for html in rows.column("html").to_pylist()], shared.value)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all rows of ``pages``, with a model learned from the same table."""
    pages = read_table(spark, root, "pages")
    return extract_pages(pages, fit_pages(pages))
