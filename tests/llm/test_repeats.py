"""Tests for repeated substring removal against a brute-force sliding-window count."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows
from wayfold.llm import jobs
from wayfold.llm.repeats import remove_repeats
from wayfold.llm.run_length_index import RunLengthIndex


def brute_force_remove_repeats(rows, length):
    """Yield the document ID, original bytes, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(data[start : start + length]) for start in range(len(data) - length + 1)]
        for data in texts
    ]
    counts = Counter(window for doc_hashes in window_hashes for window in doc_hashes)
    for (doc_id, _), data, doc_hashes in zip(rows, texts, window_hashes):
        removed = np.zeros(len(data), bool)
        for start in (
            start for start, window in enumerate(doc_hashes) if counts[window] > 1
        ):
            removed[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, data, spans, np.frombuffer(data, np.uint8)[~removed].tobytes()


def assert_matches_brute_force(docs_df, rows, length):
    actual = [
        (row.doc_id, list(map(list, row.removed)), row.kept)
        for row in remove_repeats(docs_df, length).collect()
    ]
    assert_rows(
        actual,
        [
            (doc_id, spans, remaining)
            for doc_id, _, spans, remaining in brute_force_remove_repeats(rows, length)
        ],
    )


def test_sample_documents_match_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, data, spans, remaining in brute_force_remove_repeats(
            sample_rows(), 400
        )
    ]
    assert_rows(jobs.repeated_strings(spark, sample_dir), expected)


def test_handles_edge_cases_boundary_lengths_and_overlaps(corpus):
    letters = "".join(random.Random(0).choices("abcdefgh", k=3000))
    texts = [
        *[f"{delimiter}{letters[:399]}{delimiter}" for delimiter in "12"],
        *[f"{delimiter}{letters[500:900]}{delimiter}" for delimiter in "34"],
        letters[1000:1300],
        letters[1300:1600],
        letters[1000:1600],
        "x" * 400,
        "y" * 401,
        "é" * 5000,
        *[
            f"<{(letters[2000 + period : 2000 + 2 * period] * 99)[: 400 + period]}>"
            for period in range(7, 320, 13)
        ],
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    assert_matches_brute_force(corpus(rows), rows, 400)


def test_splits_skewed_anchor_groups(corpus, as_if_huge, monkeypatch):
    monkeypatch.setattr("wayfold.llm.repeats.ANCHOR_BYTES", 600)
    monkeypatch.setattr("wayfold.llm.repeats.STRETCH_WINDOWS", 100)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 12)} {generate_text(0, 14)} {generate_text(doc_id + 100, 9)}",
        )
        for doc_id in range(1, 60)
    ]
    rows += rows[:3]
    assert_matches_brute_force(corpus(rows), rows, 48)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 97, 255]), min_size=1, max_size=30).map(bytes),
        min_size=1,
        max_size=6,
    )
)
def test_matching_statistics(strings):
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    prefix_counts = Counter(
        suffix[:end] for suffix in suffixes for end in range(1, len(suffix) + 1)
    )
    expected = [
        sum(prefix_counts[suffix[:end]] > 1 for end in range(1, len(suffix) + 1))
        for suffix in suffixes
    ]
    index = RunLengthIndex(
        np.frombuffer(b"".join(strings), np.uint8), np.cumsum([0, *map(len, strings)])
    )
    assert index.matching_statistics(np.arange(len(strings))).tolist() == expected


def test_duplicates_do_not_increase_run_count():
    text = np.frombuffer(generate_text(0, 200).encode(), np.uint8)
    single_index, duplicated_index = (
        RunLengthIndex(np.tile(text, copies), np.arange(copies + 1) * len(text))
        for copies in (1, 50)
    )
    assert len(duplicated_index.symbols) == len(single_index.symbols)


def test_handles_empty_input_and_rejects_zero_length(corpus):
    assert remove_repeats(corpus([])).isEmpty()
    with pytest.raises(ValueError, match="length"):
        remove_repeats(corpus([]), 0)
