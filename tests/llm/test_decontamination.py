"""Tests that benchmark items are detected regardless of case and punctuation, with no false positives."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows
from wayfold.llm import jobs
from wayfold.llm.decontamination import (
    HammingIndex,
    drop_contaminated,
    find_contamination,
)


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F\xA0-\xBF -⁯]+", (text or "").lower()
    )


def shingles(words, size):
    return list(zip(*[words[offset:] for offset in range(size)]))


def brute_force_matches(rows, items):
    """Yield each document-item pair's best similarity over all item-sized windows, if it is at least 0.8."""
    item_words = {item_id: reference_tokenize(text) for item_id, text in items}
    item_bags = {
        item_id: Counter(shingles(words, min(5, len(words))))
        for item_id, words in item_words.items()
        if words
    }
    item_freq = Counter(shingle for bag in item_bags.values() for shingle in bag)

    def idf_weight(bag):
        return sum(
            math.ceil(16 * math.log2(1 + len(item_bags) / (item_freq[shingle] or 1)))
            for shingle in bag.elements()
        )

    for doc_id, text in rows:
        shingles_by_size = {
            size: shingles(reference_tokenize(text), size)
            for size in {len(shingle) for shingle in item_freq}
        }
        for item_id, bag in item_bags.items():
            doc_shingles, window_size = (
                shingles_by_size[len(next(iter(bag)))],
                bag.total(),
            )
            if not bag.keys().isdisjoint(doc_shingles):
                starts = range(max(len(doc_shingles) - window_size, 0) + 1)
                windows = (
                    Counter(doc_shingles[start : start + window_size])
                    for start in starts
                )
                best_score = max(
                    (
                        2
                        * idf_weight(bag & window)
                        / (idf_weight(bag) + idf_weight(window))
                        for window in windows
                    ),
                    default=0,
                )
                if best_score >= 0.8:
                    yield doc_id, item_id, best_score


def test_sample_documents_match_reference(spark, sample_dir, sample_rows):
    rows = jobs.benchmark_leaks(spark, sample_dir).collect()
    expected = list(
        brute_force_matches(
            sample_rows(), sample_rows("benchmark", ["item_id", "text"])
        )
    )
    actual = [
        (row.doc_id, int(item))
        for row in rows
        if row.contaminated
        for item in row["items"].split(",")
    ]
    assert expected and len(rows) == len(sample_rows())
    assert_rows(actual, [match[:2] for match in expected])


def test_detects_modified_items_among_edge_case_rows(corpus, as_if_huge, monkeypatch):
    monkeypatch.setattr("wayfold.llm.decontamination.SHINGLES_PER_PART", 70)
    long_item = generate_text(21, 60)
    short_item = generate_text(22, 14)
    items = [
        (1, long_item),
        (1, long_item),
        (2, short_item),
        (3, "Zebra crossing"),
        (4, None),
        (5, "?!"),
    ]
    items.append((None, f"{short_item} {generate_text(23, 40)}"))
    edited_words = long_item.split()
    edited_words[30] = "changed"
    texts = [
        f"{generate_text(31, 7)} {long_item} {generate_text(32, 50)} {long_item}",
        "“" + short_item.upper().replace(" ", ",\n") + "”",
        f"{generate_text(33, 9)} {' '.join(edited_words)} {generate_text(34, 9)}",
        f"{generate_text(21, 30)} {generate_text(35, 60)}",
        " ".join(reversed(long_item.split())),
        "a ZEBRA-crossing",
        "zebra",
        f"crossing {short_item} {generate_text(23, 40)}",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    benchmark_df = corpus(items).withColumnRenamed("doc_id", "item_id")
    results = find_contamination(corpus(rows), benchmark_df).collect()
    assert_rows([row[:2] for row in results], rows)
    actual = [
        (row.doc_id, match.item_id, match.similarity)
        for row in results
        for match in row.matches
    ]
    assert_rows(actual, brute_force_matches(rows, items))
    match_starts = {
        row.doc_id: row.matches[0].first_word for row in results if row.contaminated
    }
    assert match_starts == {0: 7, 1: 0, 2: 9, 5: 1, 7: 1}


def test_text_shorter_than_item_is_scored_as_single_window(corpus):
    words = generate_text(41, 60).split()
    items = [(1, " ".join(words))]
    rows = [
        (doc_id, " ".join(excerpt))
        for doc_id, excerpt in enumerate(
            [words[:-1], words[4:], words[:25], words[25:]]
        )
    ]
    results = find_contamination(
        corpus(rows), corpus(items).withColumnRenamed("doc_id", "item_id")
    ).collect()
    actual = [
        (row.doc_id, match.item_id, match.similarity)
        for row in results
        for match in row.matches
    ]
    assert_rows(actual, brute_force_matches(rows, items))
    assert {row.doc_id for row in results if row.contaminated} == {0, 1}


def test_duplicate_item_ids_yield_one_match_per_id(corpus):
    first_text = generate_text(42, 20)
    second_text = generate_text(43, 20)
    benchmark_df = corpus(
        [
            (7, second_text),
            (7, first_text),
            (None, second_text),
            (None, f"{first_text} more"),
        ]
    )
    result_df = find_contamination(
        corpus([(1, f"{first_text} {second_text}")]),
        benchmark_df.withColumnRenamed("doc_id", "item_id"),
    )
    assert_rows(result_df.first().matches, [(None, 20, 1.0), (7, 0, 1.0)])


@pytest.mark.parametrize("operator", [find_contamination, drop_contaminated])
def test_plan_has_single_udf_evaluation_and_no_shuffle(
    spark, corpus, as_if_huge, capsys, operator
):
    docs = spark.range(100).selectExpr("id AS doc_id", "CAST(id AS string) AS text")
    operator(docs, corpus([(1, "42")]).withColumnRenamed("doc_id", "item_id")).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("radius", [0, 3, 15])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    queries = fingerprints ^ np.packbits(
        rng.random(200 * 64) < (radius + 0.5) / 64
    ).view(np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(HammingIndex(fingerprints, radius).search(queries), expected)


def test_empty_tables(corpus):
    docs = corpus([(1, "some text")])
    empty_df = corpus([])
    assert (
        drop_contaminated(
            docs, empty_df.withColumnRenamed("doc_id", "item_id")
        ).collect()
        == docs.collect()
    )
    assert find_contamination(
        empty_df, docs.withColumnRenamed("doc_id", "item_id")
    ).isEmpty()
