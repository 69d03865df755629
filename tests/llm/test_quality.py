"""Tests that check text statistics against a pure Python reference and learned rules against held-out labels."""

from collections import Counter

import numpy as np
import pandas as pd

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, split_words
from tests.support import assert_rows
from wayfold.llm import jobs
from wayfold.llm.decision_lists import evaluate_rule, learn_rules
from wayfold.llm.quality import evaluate_quality, filter_by_quality, learn_quality_rules
from wayfold.llm.tables import read_corpus_table, read_texts

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*[words[offset:] for offset in range(8)]))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_sample_documents_match_reference(spark, sample_dir, sample_rows):
    rows = jobs.quality_verdicts(spark, sample_dir).collect()
    assert_rows(
        [row[:7] for row in rows],
        [(doc_id, *expected_statistics(text)) for doc_id, text in sample_rows()],
    )
    assert all(
        row.kept == (not row.base_failed and row.rejected_by is None) for row in rows
    )


def test_edge_case_rows_without_labels(spark, corpus):
    eight_words = "a b c d e f g h"
    texts = [
        "x\nx\r\nx\n \n \n\nx",
        "x",
        "<é>|" * 3,
        "w " * 8,
        "w " * 9,
        eight_words,
        eight_words,
    ]
    texts += [
        f"{eight_words} i {generate_text(3, filler_length)} {eight_words} i"
        for filler_length in (41, 42)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    rules = learn_quality_rules(
        corpus(rows), spark.sql("SELECT 1L AS doc_id, CAST(NULL AS int) AS quality")
    )
    assert rules == []
    expected = [(doc_id, *expected_statistics(text)) for doc_id, text in rows]
    assert_rows(evaluate_quality(corpus(rows), rules).select(*BASE_COLUMNS), expected)


def test_held_out_accuracy(spark, larger_sample_dir):
    docs = read_texts(spark, larger_sample_dir)
    labels = read_corpus_table(spark, larger_sample_dir, "labels")
    rules = learn_quality_rules(docs, labels.where("doc_id % 3 != 0"))
    # The fixed rules reject very short texts regardless of label, so evaluate the learned rules on the remaining rows.
    held_out_df = (
        evaluate_quality(docs, rules)
        .where("NOT base_failed")
        .join(labels.where("doc_id % 3 = 0"), "doc_id")
    )
    held_out_df = held_out_df.toArrow().to_pandas()
    assert (
        (held_out_df.kept == held_out_df.quality).mean()
        >= 0.99
        > held_out_df.quality.mean()
    )


def test_learns_conjunctions_from_noisy_labels_and_no_rules_from_random_labels():
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((4000, 4)), columns=list("abcd"))
    true_labels = (
        (features.a > 0.7) & (features.b <= 0.4) | (features.c > 0.95)
    ).to_numpy()
    rules = learn_rules(features[:3000], true_labels[:3000] ^ (rng.random(3000) < 0.02))
    predicted = np.any([evaluate_rule(rule, features[3000:]) for rule in rules], axis=0)
    assert (predicted == true_labels[3000:]).mean() > 0.985
    assert [{condition.feature for condition in rule} for rule in rules[:2]] == [
        {"a", "b"},
        {"c"},
    ]
    assert learn_rules(features, rng.random(4000) < 0.1) == []


def test_empty_input(spark, corpus):
    empty_df = corpus([])
    filtered_df = filter_by_quality(
        empty_df,
        learn_quality_rules(empty_df, spark.sql("SELECT 1L AS doc_id, 0 AS quality")),
    )
    assert filtered_df.isEmpty() and filtered_df.columns == empty_df.columns
