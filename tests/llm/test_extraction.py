"""Tests for main-text extraction on pages outside the model's training set. All pages defined here are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text
from tests.support import assert_rows
from wayfold.llm import jobs
from wayfold.llm.boosting import BoostedTrees
from wayfold.llm.dom import parse_pages
from wayfold.llm.extraction import decode, extract_text, train_extractor
from wayfold.llm.node_features import DomForest
from wayfold.llm.page_layouts import labelled_page

TITLE = generate_text(1, 6)
FIRST = generate_text(2, 70)
SECOND = generate_text(3, 45)
OTHER = generate_text(4, 55)
MENU = "<ul>" + "<li><a href='/x'>Section</a>" * 4 + "</ul>"
LAYOUTS = [
    f"<header><p>The Daily</p><nav>{MENU}</nav></header><main><article><h1>{TITLE}</h1><p>{FIRST}</p>"
    f"<div class='ad-slot'>Buy now</div><p>{SECOND}</p></article><section id='comments'><h2>Replies</h2>"
    f"<article><p>{OTHER}</p></article></section></main><aside><p>{OTHER}</p></aside><footer>Imprint</footer>",
    f"<div class='cookieBanner'><p>{OTHER}</p></div><div class='page has-sidebar'><div class='entry'><h1>{TITLE}</h1>"
    f"<div class='entry-content'><p>{FIRST}<p>{SECOND}</div><div class='share'>Share this</div></div>"
    f"<div class='sidebar'><p>{OTHER}</p></div></div><form><p>Get our letter</p><input></form>",
    f"<div class='x1'>{MENU}</div><div class='x2'><h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p></div><div class='x3'>"
    + f"<div><div><a href='/u'>reader</a></div><p>{OTHER}</p></div>" * 3
    + "</div><div class='x4'>Copyright</div>",
    f"<table><tr><td>{MENU}<td><h1>{TITLE}</h1>{FIRST}<br><br>{SECOND}</table><div id='footer'>Copyright</div>",
]


@pytest.fixture(scope="module")
def texts_of(corpus):
    def create_pages_df(html_pages):
        return corpus(list(enumerate(html_pages))).selectExpr("*", "text AS html")

    model = train_extractor(create_pages_df([]))
    return lambda html_pages: [
        row.text
        for row in sorted(extract_text(create_pages_df(html_pages), model).collect())
    ]


def extract_article_text(page):
    blocks = re.split(
        r"</?(?:p|h1|br)>",
        page.split("<article>")[1].split("</article>")[0].replace("<b>", ""),
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_sample_pages_match_reference(spark, larger_sample_dir, sample_rows):
    pages = sample_rows("pages", ["page_id", "url", "html"], larger_sample_dir)
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert_rows(jobs.page_texts(spark, larger_sample_dir), expected)


def test_hand_written_layouts(texts_of):
    assert texts_of(LAYOUTS) == [f"{TITLE}\n{FIRST}\n{SECOND}"] * len(LAYOUTS)


def test_held_out_layouts(texts_of):
    pages = [labelled_page(seed) for seed in range(10_000, 10_300)]
    nodes = parse_pages(pages)
    expected = (
        nodes[nodes.label & (nodes.kind == "text")].groupby("page").text.agg("\n".join)
    )
    assert (expected == texts_of(pages)).mean() >= 0.93


def test_edge_case_pages(texts_of):
    article = f"<article><h1>{TITLE}</h1><p>{FIRST}</p></article>"
    no_content_pages = [
        None,
        "",
        " ",
        "<script>let p = '<p>no</p>'</script>",
        f"<nav>{MENU}</nav>",
        "</div></p><!-- open",
    ]
    long_article = article.replace("</article>", f"<p>{SECOND}" * 3000)
    actual = texts_of(
        [*no_content_pages, article, article, "<div>" * 5000 + article, long_article]
    )
    assert actual[:-1] == [""] * len(no_content_pages) + [f"{TITLE}\n{FIRST}"] * 3
    assert actual[-1].split("\n") == [TITLE, FIRST, *[SECOND] * 3000]


def test_text_blocks_are_unescaped_and_normalized():
    page = (
        "<title>no</title><p> a\n &amp;<b>b</b>&#233;&nbsp;<i hidden><i>no</i>no</i>c"
    )
    page += "<p hidden>no<p>d<br>e<div>f</div>g"
    nodes = parse_pages([page])
    assert nodes[nodes.kind == "text"].text.tolist() == ["a &bé c", "d", "e", "f", "g"]


def test_neighbours_are_nearest_non_empty_siblings():
    nodes = parse_pages(["<p>a</p><div></div><p>b</p>", "<p>c</p>"])
    forest = DomForest(nodes)
    prev_siblings, next_siblings = forest.neighbours(
        forest.below(nodes.text.str.len().to_numpy()) > 0
    )
    assert prev_siblings.tolist() == [-1, -1, -1, -1, 1, -1, -1, -1, -1]
    assert next_siblings.tolist() == [-1, 4, -1, -1, -1, -1, -1, -1, -1]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 7), st.integers(-5, 5), st.booleans()),
        min_size=1,
        max_size=8,
    )
)
def test_decode_finds_optimal_consistent_labeling(node_specs):
    parents = [parent % max(node, 1) for node, (parent, _, _) in enumerate(node_specs)]
    children = [
        [child for child in range(1, len(node_specs)) if parents[child] == node]
        for node in range(len(node_specs))
    ]
    margins = [spec[1] for spec in node_specs]
    is_text = [
        spec[2] and not child_ids for spec, child_ids in zip(node_specs, children)
    ]

    def is_consistent(keep_mask):
        has_content = [
            is_text_node or any(keep_mask[child] for child in child_ids)
            for is_text_node, child_ids in zip(is_text, children)
        ]
        return all(
            keep_mask[parents[node]] and has_content[node]
            for node in np.flatnonzero(keep_mask)
        )

    decoded = decode(parents, is_text, margins)
    valid_masks = filter(is_consistent, product([False, True], repeat=len(node_specs)))
    assert is_consistent(decoded) and np.dot(decoded, margins) == max(
        np.dot(keep_mask, margins) for keep_mask in valid_masks
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4), np.float32)
    target = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    assert (
        (BoostedTrees.fit(features[:2000], target[:2000]).margins(features[2000:]) > 0)
        == target[2000:]
    ).mean() > 0.96
