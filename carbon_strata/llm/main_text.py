"""Main text extraction from web pages using a random field over each page's DOM tree.

Each node is labelled as main text or boilerplate. Its features provide evidence for the label, a pairwise
potential couples it to its parent, and sum-product message passing over the tree gives its marginal. As a
result, a short line between paragraphs is kept because of its context, while a well-formed sentence in a
menu is dropped.
"""

from collections.abc import Iterable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbon_strata.llm.arrays import to_object_array, lengths_to_offsets, run_starts
from carbon_strata.llm.dom import TEXT, parse
from carbon_strata.llm.ordering import hash_sample
from carbon_strata.llm.page_features import N_FEATURES, node_features
from carbon_strata.llm.random_fields import (
    Edges,
    Graph,
    RandomField,
    fit_field,
    tree_beliefs,
)
from carbon_strata.llm.tasks import Columns, map_chunks

MAX_TRAINING_PAGES = 1_000
_CHUNK_BYTES = 1 << 20


class PageForest:
    """The DOM trees of a batch of pages as one graph. Edges to text and element nodes use separate potentials."""

    def __init__(self, pages: Iterable[str]):
        self._trees = [parse(html) for html in pages]
        self._roots = lengths_to_offsets([len(tree) for tree in self._trees]).astype(
            np.int64
        )
        features = np.array(
            [row for tree in self._trees for row in node_features(tree)], np.uint64
        )
        parent_links = [
            (root + node.parent, node.depth, node.tag == TEXT)
            for root, tree in zip(self._roots.tolist(), self._trees)
            for node in tree
        ]
        parents, depths, edge_types = np.array(parent_links, np.int64).reshape(-1, 3).T
        children = np.lexsort((edge_types, depths))[len(self._trees) :]
        levels = np.split(
            children, np.flatnonzero(run_starts(depths[children], edge_types[children]))
        )[1:]
        edges = [Edges(edge_types[level[0]], parents[level], level) for level in levels]
        self.graph = Graph(features.reshape(-1, N_FEATURES), edges)

    def labels_of(self, main_texts: Iterable[str]) -> np.ndarray:
        """Return node labels: 1 for each text block matching a line of its page's main text, and for its ancestors."""
        labels = np.zeros(self._roots[-1], np.int64)
        for root, tree, main_text in zip(self._roots, self._trees, main_texts):
            blocks = {" ".join(line.split()) for line in main_text.split("\n")} - {""}
            for index, node in reversed(list(enumerate(tree, root))):
                labels[index] |= node.text in blocks
                labels[root + node.parent] |= labels[index]
        return labels

    def texts_of(self, mask: np.ndarray) -> list[str]:
        """Return each page's text blocks selected by ``mask``, joined with spaces."""
        return [
            " ".join(
                node.text
                for node in compress(tree, mask[root : root + len(tree)].tolist())
                if node.text
            )
            for root, tree in zip(self._roots, self._trees)
        ]


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> RandomField:
    """Train an extractor on pages with ``html`` and ``main_text`` (one block per line). Nulls are treated as empty.

    Training runs on the driver, using a hash-based sample of at most ``max_pages`` pages.
    """
    pages = labelled_pages.select("html", "main_text").fillna("")
    sample = hash_sample(pages, F.xxhash64("html", "main_text"), max_pages).toArrow()
    forest = PageForest(sample["html"].to_pylist())
    labels = forest.labels_of(sample["main_text"].to_pylist())
    return fit_field(forest.graph, labels, (2, 2), tree_beliefs, steps=120, ridge=0.3)


def extract_main_text(pages: DataFrame, extractor: RandomField) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html`` and its ``n_chars``, in one pass with no shuffle.

    The text consists of the blocks with a content probability above 0.5, in document order, with character
    references decoded and whitespace collapsed. Null or empty pages produce empty text, and long or
    malformed pages are parsed in full. IDs and URLs pass through unchanged, including nulls and
    duplicates. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_extractor = pages.sparkSession.sparkContext.broadcast(extractor)

    def extract(chunk: pa.RecordBatch) -> Columns:
        forest = PageForest(to_object_array(chunk["html"]))
        texts = forest.texts_of(
            broadcast_extractor.value.marginals(forest.graph)[:, 1] > 0.5
        )
        return {
            "page_id": chunk["page_id"],
            "url": chunk["url"],
            "text": texts,
            "n_chars": list(map(len, texts)),
        }

    typed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "nvl(string(html), '') AS html",
    )
    return map_chunks(
        typed_pages,
        extract,
        "page_id long, url string, text string, n_chars long",
        "html",
        _CHUNK_BYTES,
    )
