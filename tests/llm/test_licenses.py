"""Tests that compare license phrase and template matching with plain Python set operations."""

import random
import re

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower
from tests.support import assert_rows
from wayfold.llm import jobs
from wayfold.llm.containment import containment_join
from wayfold.llm.licenses import PHRASES, scan_licenses


def find_phrase_positions(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    tokenized_phrases = [(label, phrase.split()) for label, phrase in PHRASES]
    positions = [
        (i, label)
        for i in range(len(words))
        for label, tokens in tokenized_phrases
        if words[i : i + len(tokens)] == tokens
    ]
    return len(words), positions


def test_sample_documents_match_reference(spark, sample_dir, sample_rows):
    expected = []
    for doc_id, text in sample_rows():
        word_count, positions = find_phrase_positions(text)
        starts, phrase_labels = [start for start, _ in positions] or [None], {
            label for _, label in positions
        }
        literal_notices = {
            "cc-by-nc": "CC BY-NC",
            "all-rights-reserved": "All rights reserved",
        }
        all_labels = phrase_labels | {
            label for label, notice in literal_notices.items() if notice in text
        }
        label_strings = [
            ",".join(sorted(labels)) for labels in (phrase_labels, all_labels)
        ]
        expected.append(
            (
                doc_id,
                word_count,
                len(positions),
                starts[0],
                starts[-1],
                *label_strings,
                float(bool(all_labels)),
            )
        )
    assert_rows(jobs.license_labels(spark, sample_dir), expected)


def test_detects_notices_among_edge_case_rows(corpus):
    cases = {
        " * Redistribution and use in source and binary\n * forms, with or without changes, are permitted\n"
        " * provided that the following conditions are met": {"bsd": 18 / 20},
        "MIT-License; cc by CC BY-SA": {"mit": 1, "cc-by": 1, "cc-by-sa": 1},
        "the GNU Lesser General Public License": {"lgpl": 1},
        "all rights\n # \nreserved, MIT\n\nlicense": {},
        "reserved rights for all; submit license, mité license; Apache": {},
        "License": {},
    }
    rows = [*EDGE_CASE_ROWS, *enumerate(cases)]
    results = scan_licenses(corpus(rows)).collect()
    positions = [
        (row.doc_id, row.n_words, list(map(tuple, row.places))) for row in results
    ]
    assert_rows(
        positions, [(doc_id, *find_phrase_positions(text)) for doc_id, text in rows]
    )
    expected = {
        doc_id: matches for doc_id, matches in enumerate(cases.values()) if matches
    }
    assert {row.doc_id: dict(row.matches) for row in results if row.matches} == expected


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    templates, blocks = (
        [
            set(rng.choices(range(30), range(1, 31), k=rng.randint(*size_range)))
            for _ in range(count)
        ]
        for count, size_range in ((25, (4, 14)), (300, (0, 45)))
    )
    blocks_df = spark.createDataFrame(
        list(enumerate(map(list, blocks))), "block bigint, tokens array<bigint>"
    )
    containment_scores = [
        (
            block_id,
            template_id,
            len(block_tokens & template_tokens) / len(template_tokens),
        )
        for block_id, block_tokens in enumerate(blocks)
        for template_id, template_tokens in enumerate(templates)
    ]
    assert_rows(
        containment_join(blocks_df, templates, threshold),
        [pair for pair in containment_scores if pair[2] >= threshold],
    )


def test_accepts_empty_input_and_rejects_single_word_template(corpus):
    assert scan_licenses(corpus([])).isEmpty()
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(corpus([]), [("short", "word")])
