"""Tests that compare language model scores with a dictionary-based Kneser-Ney reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, generate_text, split_words
from tests.support import assert_rows
from wayfold.llm import jobs
from wayfold.llm.language_model import fit_model, score_documents

START, END = "text start", "text end"


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        raw_counts = Counter(
            ngram
            for text in texts
            for full_ngram in self.grams(text)
            for ngram in self.endings(full_ngram)
        )
        self.words = Counter(
            {ngram[0]: count for ngram, count in raw_counts.items() if len(ngram) == 1}
        )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.adjusted = {
            ngram: continuation_counts[ngram] or count
            for ngram, count in raw_counts.items()
        }
        self.discounts = {size: self.discounts_of(size) for size in range(1, order + 1)}
        self.followers = defaultdict(list)
        for ngram, count in self.adjusted.items():
            self.followers[ngram[:-1]].append(count)
        self.totals = cache(self.context_totals)

    def grams(self, text):
        tokens = (START, *split_words(ascii_lower(text)), END)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def endings(self, ngram):
        return [ngram[start:] for start in range(len(ngram))]

    def discounts_of(self, size):
        count_of_counts = Counter(
            count for ngram, count in self.adjusted.items() if len(ngram) == size
        )
        if all(count_of_counts[count] for count in range(1, 5)):
            scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            estimates = [
                count
                - (count + 1)
                * scale
                * count_of_counts[count + 1]
                / count_of_counts[count]
                for count in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    def context_totals(self, context):
        counts = self.followers[context]
        return sum(counts), sum(
            self.discounts[len(context) + 1][min(count, 3)] for count in counts
        )

    def chance(self, ngram):
        lower_order_prob = (
            self.chance(ngram[1:]) if ngram[1:] else 1 / (len(self.words) + 1)
        )
        (total, discount_mass), count = self.totals(ngram[:-1]), self.adjusted.get(
            ngram, 0
        )
        return (
            (
                count
                - self.discounts[len(ngram)][min(count, 3)]
                + discount_mass * lower_order_prob
            )
            / total
            if total
            else lower_order_prob
        )

    def scores(self, text):
        counts = [self.words[ngram[-1]] for ngram in self.grams(text)]
        smoothed_total = self.words.total() + 0.5 * (len(self.words) + 1)
        unigram_log_prob = sum(
            math.log10((count + 0.5) / smoothed_total) for count in counts
        )
        log_prob = sum(math.log10(self.chance(ngram)) for ngram in self.grams(text))
        return len(counts), sum(map(bool, counts)), unigram_log_prob, log_prob


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNey(["a b c a b d", "b c", "", "a b c"], 3)
    for context in [
        (START,),
        (START, "a"),
        ("a", "b"),
        ("unseen", "b"),
        ("c", "unseen"),
    ]:
        assert sum(
            model.chance((*context, word)) for word in [*model.words, "unknown"]
        ) == pytest.approx(1)


def test_sample_documents_match_reference(spark, sample_dir, sample_rows):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in sample_rows()
    }
    reference = ReferenceKneserNey(
        [text for doc_id, text in sample_rows() if not is_held_out[doc_id]], 3
    )
    doc_scores = [(doc_id, reference.scores(text)) for doc_id, text in sample_rows()]
    expected = [
        (doc_id, is_held_out[doc_id], *scores[:2], reference.words.total(), *scores[2:])
        for doc_id, scores in doc_scores
    ]
    assert_rows(
        jobs.language_model_scores(spark, sample_dir).drop("perplexity"), expected
    )


@pytest.mark.parametrize(("order", "routed"), [(1, False), (4, False), (2, True)])
def test_edge_case_rows_across_multiple_shards(corpus, monkeypatch, order, routed):
    monkeypatch.setattr("wayfold.llm.language_model.TEXT_PER_SHARD", 60_000)
    if routed:
        monkeypatch.setattr("wayfold.llm.hash_arrays.MAPPED_BYTES", 0)
        monkeypatch.setattr("wayfold.llm.hash_arrays.BITS_PER_SHUFFLE", 2)
        monkeypatch.setattr("wayfold.llm.hash_arrays.KEYS_AT_ONCE", 1000)
        monkeypatch.setattr("wayfold.llm.language_model.CHUNK_BYTES", 100_000)
    rows = [*EDGE_CASE_ROWS, (1, f"never seen {generate_text(1, 50)}")]
    scored_df = score_documents(corpus(rows), fit_model(corpus(EDGE_CASE_ROWS), order))
    reference = ReferenceKneserNey([text for _, text in EDGE_CASE_ROWS], order)
    assert_rows(
        scored_df.drop("perplexity"),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
    )


def test_memory_mapped_small_levels_with_shuffled_lookups_for_large_levels(
    corpus, monkeypatch
):
    monkeypatch.setattr("wayfold.llm.language_model.TEXT_PER_SHARD", 500)
    monkeypatch.setattr("wayfold.llm.language_model.CHUNK_BYTES", 2000)
    rows = [
        (None, None),
        *[(doc_id, generate_text(doc_id % 30, 100)) for doc_id in range(40)],
    ]
    model = fit_model(corpus(rows[:28]))
    reference = ReferenceKneserNey([text for _, text in rows[:28]], 3)
    monkeypatch.setattr(
        "wayfold.llm.hash_arrays.MAPPED_BYTES", model.levels[0].table.size
    )
    scored_df = score_documents(corpus(rows), model)
    assert_rows(
        scored_df.drop("perplexity"),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
    )
    assert score_documents(corpus([]), model).isEmpty()


def test_empty_input(corpus):
    model = fit_model(corpus([]), 2)
    assert score_documents(corpus([]), model).isEmpty()
    assert_rows(
        score_documents(corpus([(1, "two words")]), model), [(1, 3, 0, 0.0, 0.0, 1.0)]
    )
