"""DOM node features for the tree-based model: subtree text density, attributes, depth and siblings."""

from __future__ import annotations

import numpy as np
import pandas as pd

from wayfold.llm.arrays import sizes_to_offsets
from wayfold.llm.dom import BLOCK_KINDS


class DomForest:
    """Vectorized aggregations and searches over ``parse_pages`` nodes. Pass count is at most logarithmic in depth."""

    def __init__(self, nodes: pd.DataFrame):
        self.parents = nodes.parent.to_numpy()
        self.numbers = np.arange(len(nodes))
        last_child = self.numbers.copy()
        np.maximum.at(last_child, self.parents, self.numbers)
        self.ends, self.roots = _find_roots(last_child) + 1, _find_roots(self.parents)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nodes that precede each node on its page."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self.roots]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by ``mask``, or its root if there is none."""
        return _find_roots(np.where(mask, self.numbers, self.parents))

    def of_children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's children."""
        return np.bincount(
            self.parents, values * (self.parents != self.numbers), len(values)
        )

    def neighbours(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous and next siblings among the nodes selected by ``mask``, or -1 where there is none."""
        children = np.flatnonzero(mask & (self.parents != self.numbers))
        children = children[np.argsort(self.parents[children], kind="stable")]
        pairs = np.flatnonzero(np.diff(self.parents[children]) == 0)
        prev_sibling, next_sibling = np.full((2, len(mask)), -1)
        prev_sibling[children[pairs + 1]], next_sibling[children[pairs]] = (
            children[pairs],
            children[pairs + 1],
        )
        return prev_sibling, next_sibling


def compute_node_features(nodes: pd.DataFrame, forest: DomForest) -> np.ndarray:
    """Return a feature matrix with one row per node."""
    parents = forest.parents
    depth = nodes.depth.to_numpy()
    codes = pd.Categorical(nodes.kind, ["text", *BLOCK_KINDS])
    is_kind = {kind: codes.codes == code for code, kind in enumerate(codes.categories)}
    own_chars = nodes.text.str.len().to_numpy()
    own_link_chars = nodes.link_chars.to_numpy()
    chars = forest.below(own_chars)
    num_blocks = forest.below(is_kind["text"])
    density = _safe_ratio(chars, num_blocks)
    link_density = _safe_ratio(forest.below(own_link_chars), chars)
    page_fraction = _safe_ratio(chars, chars[forest.roots])
    # Text nodes use the features of their enclosing element.
    element = np.where(is_kind["text"], parents, forest.numbers)
    container = parents[element]
    controls = forest.below(nodes.controls.to_numpy())
    features = [
        is_kind["text"],
        *[is_kind[kind][element] for kind in BLOCK_KINDS],
        *[
            chars,
            num_blocks,
            density,
            link_density,
            page_fraction,
            controls[element],
            controls[container],
        ],
        *[depth, _safe_ratio(forest.before(own_chars), chars[forest.roots])],
        *[
            forest.of_children(chars > 0)[container],
            density[container],
            link_density[container],
            page_fraction[container],
        ],
    ]

    for adjacent in forest.neighbours(chars > 0):
        sibling, metrics = adjacent[element], (
            chars,
            link_density,
            is_kind["box"],
            is_kind["headline"],
        )
        features += [np.where(sibling >= 0, metric[sibling], -1) for metric in metrics]

    # An article has text blocks as direct children, whereas a comment list nests them in wrapper elements.
    is_flat = (forest.of_children(own_chars) == chars) & (chars > 0)
    direct_chars = forest.of_children(
        (is_flat | is_kind["text"]) * chars * (1 - link_density)
    )
    num_children = forest.of_children(chars > 0)
    child_metrics = [
        _safe_ratio(direct_chars, _max_per_page(forest, direct_chars)),
        _safe_ratio(forest.of_children(is_flat), num_children),
        _safe_ratio(forest.of_children(is_kind["box"] & (chars > 0)), num_children),
        forest.of_children(is_kind["headline"]),
    ]
    features += [
        metric[node_ids]
        for metric in child_metrics
        for node_ids in (element, container)
    ]

    is_boilerplate = is_kind["furniture"] | nodes.furniture.to_numpy()
    is_content = (is_kind["article"] | nodes.content.to_numpy()) & ~is_boilerplate
    has_headline = forest.below(is_kind["headline"]) > 0
    has_content = forest.below(is_content) > 0
    for mask in (is_boilerplate, is_kind["header"], is_content):
        ancestor = forest.nearest(mask)
        features += [
            np.where(mask[ancestor], metric[ancestor], -1)
            for metric in (page_fraction, has_headline, has_content)
        ]

    paragraph_chars = forest.of_children(
        np.where(is_kind["paragraph"], chars * (1 - link_density), 0)
    )
    has_most_text = (paragraph_chars > 0) & (
        paragraph_chars == _max_per_page(forest, paragraph_chars)
    )
    box_depth = (
        forest.before(is_kind["box"])
        - _count_closed_before(forest, is_kind["box"])
        + is_kind["box"]
    )
    for landmark in (is_kind["headline"], has_most_text):
        common_ancestor = forest.nearest(forest.below(landmark) > 0)
        features += [
            depth[element] - depth[common_ancestor],
            box_depth - box_depth[common_ancestor],
            page_fraction[common_ancestor],
            link_density[common_ancestor],
        ]
        features += [
            forest.before(landmark),
            forest.below(landmark)[forest.roots] - forest.before(landmark),
        ]
    return np.column_stack([*features, has_content[forest.roots]]).astype(np.float32)


def _max_per_page(forest: DomForest, values: np.ndarray) -> np.ndarray:
    return pd.Series(values).groupby(forest.roots).transform("max").to_numpy()


def _count_closed_before(forest: DomForest, mask: np.ndarray) -> np.ndarray:
    """Count the elements selected by ``mask`` that close before each node on the same page."""
    closed = np.cumsum(np.bincount(forest.ends[mask], minlength=len(mask) + 1))[:-1]
    return closed - closed[forest.roots]


def _find_roots(pointers: np.ndarray) -> np.ndarray:
    """Resolve each pointer chain to its root, a node that points to itself, using pointer jumping."""
    while ((next_pointers := pointers[pointers]) != pointers).any():
        pointers = next_pointers
    return pointers


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
