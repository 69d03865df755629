"""Extract the main text of web pages using gradient-boosted trees over DOM nodes and hierarchical decoding.

The model scores each node with the log odds that its subtree contains main text. Decoding then selects the most
likely consistent set of nodes: every selected node has a selected parent, and every selected element has a
selected child.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm.arrays import chunked_udf, chunks, to_list_array
from wayfold.llm.boosting import BoostedTrees
from wayfold.llm.dom import parse_pages
from wayfold.llm.node_features import DomForest, compute_node_features
from wayfold.llm.page_layouts import labelled_page
from wayfold.operators.skew import ensure_min_partitions

# Training set limits: sampled input pages, synthetic layouts, and nodes per page.
MAX_PAGES = 200
NUM_SYNTHETIC_LAYOUTS = 800
NODES_PER_PAGE = 1000

NUM_TREES = 60


def train_extractor(
    pages: DataFrame,
    max_pages: int = MAX_PAGES,
    num_layouts: int = NUM_SYNTHETIC_LAYOUTS,
) -> BoostedTrees:
    """Train the model on synthetic layouts and a deterministic sample of at most ``max_pages`` rows with ``html``.

    A sampled page is used if it is labeled with ``dom.LABEL_ATTRIBUTE`` or if its markup is unambiguous: a single
    article element containing a headline and only plain text blocks. ``pages`` may be empty.
    """

    def generate_synthetic_pages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"html": list(map(labelled_page, batch["id"].to_pylist()))})
            for batch in batches
        )

    html_hash = F.xxhash64("html")
    # Downsample first to keep most pages out of the sort.
    fraction = 2 * max_pages / max(pages.count(), 1)
    sample_df = (
        pages.select(_sanitized_html().alias("html"))
        .where(html_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(html_hash)
        .limit(max_pages)
    )
    training_df = sample_df.union(
        pages.sparkSession.range(num_layouts).mapInArrow(
            generate_synthetic_pages, "html string"
        )
    )
    table = training_df.mapInArrow(
        _extract_training_examples, "features array<float>, main boolean"
    ).toArrow()
    if not len(table):
        raise ValueError("No page has usable labels, so some layouts are needed.")
    features = pc.list_flatten(table["features"]).to_numpy().reshape(len(table), -1)
    return BoostedTrees.fit(features, table["main"].to_numpy(), NUM_TREES)


def extract_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a ``text`` column with the main text of each row's full ``html``, one block per line in document order.

    Character references are decoded, and whitespace within a block is collapsed to a single space. The text is
    empty for null pages and pages without main text. No shuffle is required.
    """

    def extract_main_texts(htmls: pa.Array) -> pa.Array:
        nodes = parse_pages(htmls.to_pylist())
        is_text = (nodes.kind == "text").to_numpy()
        margins = model.margins(compute_node_features(nodes, DomForest(nodes)))
        main_nodes = nodes[
            is_text & decode(nodes.parent.tolist(), is_text.tolist(), margins.tolist())
        ]
        return pc.binary_join(
            to_list_array(
                main_nodes.page.to_numpy(),
                len(htmls),
                pa.array(main_nodes.text, pa.string()),
            ),
            "\n",
        )

    return ensure_min_partitions(pages).withColumn(
        "text", chunked_udf(extract_main_texts, "string")(_sanitized_html())
    )


def decode(
    parents: Sequence[int], is_text: Sequence[bool], margins: Sequence[float]
) -> np.ndarray:
    """Return a mask of the consistent node selection that maximizes the sum of margins.

    Parents must precede their children, and a root is its own parent.
    """
    scores = [-math.inf] * len(parents)
    positive_child_sums = [0.0] * len(parents)
    best_child = [None] * len(parents)
    for node, parent in reversed(list(enumerate(parents))):
        if is_text[node]:
            scores[node] = margins[node]
        elif best_child[node] is not None:
            scores[node] = (
                margins[node]
                + positive_child_sums[node]
                + min(scores[best_child[node]], 0)
            )
        if parent != node:
            positive_child_sums[parent] += max(scores[node], 0)
            if best_child[parent] is None or scores[node] >= scores[best_child[parent]]:
                best_child[parent] = node
    selected = [score > 0 for score in scores]
    for node, parent in enumerate(parents):
        selected[node] = selected[parent] and (
            selected[node] or best_child[parent] == node
        )
    return np.array(selected, bool)


def _sanitized_html() -> Column:
    return F.make_valid_utf8(F.coalesce("html", F.lit("")))


def _extract_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the features and label of every node containing text, for pages with explicit or inferred labels."""
    for chunk in chunks(batches, "html"):
        nodes = parse_pages(chunk["html"].to_pylist())
        forest = DomForest(nodes)
        is_text = (nodes.kind == "text").to_numpy()
        explicit_labels = is_text & nodes.label.to_numpy()
        inferred_labels = is_text & _in_plain_article(nodes, forest)
        main_text_counts = forest.below(
            np.where(
                forest.below(explicit_labels)[forest.roots],
                explicit_labels,
                inferred_labels,
            )
        )
        is_usable = (main_text_counts[forest.roots] > 0) & (forest.below(is_text) > 0)
        is_usable &= forest.ends[forest.roots] - forest.roots <= NODES_PER_PAGE
        features = compute_node_features(nodes, forest)[is_usable]
        feature_vectors = pa.FixedSizeListArray.from_arrays(
            features.ravel(), features.shape[1]
        ).cast(pa.list_(pa.float32()))
        yield pa.record_batch(
            {"features": feature_vectors, "main": main_text_counts[is_usable] > 0}
        )


def _in_plain_article(nodes: pd.DataFrame, forest: DomForest) -> np.ndarray:
    is_article = (nodes.kind == "article").to_numpy()
    maybe_boilerplate = (
        nodes.kind.isin(["box", "header", "furniture"])
        | nodes.furniture
        | (nodes.link_chars > 0)
    ).to_numpy()
    is_plain = (forest.below(maybe_boilerplate) == 0) & (
        forest.below((nodes.kind == "headline").to_numpy()) > 0
    )
    is_main_article = (
        is_article & is_plain & (forest.below(is_article)[forest.roots] == 1)
    )
    return is_main_article[forest.nearest(is_main_article)]
