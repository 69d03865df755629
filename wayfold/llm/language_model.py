"""An interpolated, modified Kneser-Ney n-gram model (Chen and Goodman), with no pruning.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Each order is counted
in one pass over the corpus, starting with the highest. Each occurrence of an n-gram with count c adds 1/c
to the lower-order n-grams it contains, which sums to one per distinct n-gram and avoids a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.llm.arrays import combine_hashes, hash_values, expand_ranges
from wayfold.llm.frames import text_bytes
from wayfold.llm.hash_arrays import (
    ShardedHashTable,
    Lookup,
    build_table,
    map_with_lookups,
)
from wayfold.llm.words import Words
from wayfold.operators.skew import ensure_min_partitions
from wayfold.workspace import create_scratch_dir, scratch_scope

NGRAM_ORDER = 3
# Maximum bytes of training text per shard, for each n-gram order.
TEXT_PER_SHARD = 6 * 2**20
CHUNK_BYTES = 3 * 2**20
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Row layout for an n-gram. The adjusted count is the number of distinct preceding words, or the raw count if no
# longer n-gram ends with it. Next come the sum of its successors' adjusted counts, how many of those counts are
# 1, 2 and 3+, and its raw count. The highest order stores a single count, which is both the first and last column.
_ADJUSTED = 0
_FOLLOWING = 1
_FOLLOWERS = slice(2, 5)
_PLAIN = -1
_WIDTH = 6


@dataclass(frozen=True)
class NGramLevel:
    """The n-gram table for one order, with its count-of-counts for adjusted counts 1 to 4 and its totals."""

    table: ShardedHashTable
    count_of_counts: Sequence[int]
    distinct: int
    adjusted: int
    tokens: int

    @property
    def discounts(self) -> np.ndarray:
        """The discounts for adjusted counts of 0, 1, 2 and 3+."""
        num_ngrams = dict(enumerate(self.count_of_counts, 1))
        if all(self.count_of_counts):
            scale = num_ngrams[1] / (num_ngrams[1] + 2 * num_ngrams[2])
            estimates = [
                count - (count + 1) * scale * num_ngrams[count + 1] / num_ngrams[count]
                for count in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0.0, *estimates])
        return np.array([0.0, *FALLBACK_DISCOUNTS])


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model with one level per order, unigrams first. Its files last until the Spark application ends."""

    levels: Sequence[NGramLevel]

    def score_chunk(
        self, chunk: pa.RecordBatch, lookups: Sequence[Lookup]
    ) -> pa.RecordBatch:
        """Score a chunk of documents, given one lookup per level."""
        ngrams = _NGrams(chunk["text"], len(self.levels))
        unigrams = self.levels[0]
        rows = lookups[0](ngrams.keys[0])
        raw_counts = rows[:, _PLAIN].copy()
        probs = self._unigram_chances(rows[:, _ADJUSTED])
        for context_len, level in enumerate(self.levels[1:], 1):
            context_total = np.roll(rows[:, _FOLLOWING], 1)
            backoff_mass = np.roll(rows[:, _FOLLOWERS] @ level.discounts[1:], 1)
            rows = lookups[context_len](ngrams.keys[context_len])
            numerator = (
                _apply_discounts(rows[:, _ADJUSTED], level) + backoff_mass * probs
            )
            np.divide(
                numerator,
                context_total,
                out=probs,
                where=(ngrams.places >= context_len) & (context_total > 0),
            )
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": ngrams.sum_per_text(np.ones_like(ngrams.places)),
                "n_known": ngrams.sum_per_text((raw_counts > 0).astype(np.int64)),
                "base_score": ngrams.sum_per_text(
                    np.log10(
                        (raw_counts + 0.5)
                        / (unigrams.tokens + 0.5 * (unigrams.distinct + 1))
                    )
                ),
                "score": ngrams.sum_per_text(np.log10(probs)),
            }
        )

    def _unigram_chances(self, adjusted_counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities, spreading the discounted mass evenly over known tokens and the unknown one."""
        unigrams = self.levels[0]
        if not unigrams.tokens:
            return np.ones(len(adjusted_counts))
        n1, n2 = unigrams.count_of_counts[:2]
        backoff_mass = unigrams.discounts[1:] @ [n1, n2, unigrams.distinct - n1 - n2]
        return (
            _apply_discounts(adjusted_counts, unigrams)
            + backoff_mass / (unigrams.distinct + 1)
        ) / unigrams.adjusted


def fit_model(docs: DataFrame, order: int = NGRAM_ORDER) -> KneserNeyModel:
    """Fit a model on all rows, including duplicates. If the input is empty, every token has probability 1."""
    if order < 1:
        raise ValueError("The order must be at least 1.")
    texts = docs.select(text_bytes().alias("text"))
    total_bytes = texts.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    shard_bits = (math.ceil(total_bytes / TEXT_PER_SHARD) - 1).bit_length()
    levels: list[NGramLevel] = []
    for length in range(order, 0, -1):
        levels.insert(
            0,
            _count_ngrams(
                ensure_min_partitions(texts),
                length,
                shard_bits,
                [level.table for level in levels[:1]],
            ),
        )
    return KneserNeyModel(levels)


def score_documents(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``score`` (log10 probability) and ``perplexity`` for each row.

    ``base_score`` is a baseline: the log10 probability under a unigram model with add-0.5 smoothing. Both models
    map all out-of-vocabulary words to a single token. A null or empty text consists of only the end token.
    """
    order = len(model.levels)
    tables = [level.table for level in model.levels]
    scored = map_with_lookups(
        ensure_min_partitions(
            docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
        ),
        tables,
        lambda chunk: _NGrams(chunk["text"], order).keys,
        model.score_chunk,
        "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double",
        CHUNK_BYTES,
    )
    return scored.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


class _NGrams:
    """Texts tokenized as a start token, words and an end token. ``places`` holds positions from the start token.

    ``keys[n - 1]`` holds the hash of the n-gram ending at each token, and is valid from position ``n - 1`` onward.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = Words(texts, ascii_lower=True)
        self.places = expand_ranges(0, words.counts + 2)[1]
        self.marks = words.bounds[:-1] + 2 * np.arange(len(texts))
        # These sentinels contain a space, so they can never match a real word.
        start_token, end_token = hash_values(pa.array([b"text start", b"text end"]))
        tokens = np.full(len(self.places), end_token)
        tokens[self.marks], tokens[np.arange(len(words)) + 2 * words.owners + 1] = (
            start_token,
            words.hashes,
        )
        self.keys = [tokens]
        for _ in range(1, order):
            self.keys.append(combine_hashes(np.roll(self.keys[-1], 1), tokens))

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text's tokens, excluding the start token."""
        values[self.marks] = 0
        return np.add.reduceat(values, self.marks)


def _apply_discounts(adjusted_counts: np.ndarray, level: NGramLevel) -> np.ndarray:
    return adjusted_counts - level.discounts.take(
        adjusted_counts.astype(np.int64), mode="clip"
    )


def _count_ngrams(
    texts: DataFrame,
    length: int,
    shard_bits: int,
    higher_order_tables: Sequence[ShardedHashTable],
) -> NGramLevel:
    """Count the n-grams of the given length, using the table for the next higher order if there is one."""
    table = ShardedHashTable(
        create_scratch_dir(texts.sparkSession),
        shard_bits,
        _WIDTH if higher_order_tables else 1,
    )

    def count_chunk(chunk: pa.RecordBatch, lookups: Sequence[Lookup]) -> pa.RecordBatch:
        ngrams = _NGrams(chunk["text"], length + len(higher_order_tables))
        is_token = ngrams.places > 0
        counts = [is_token]
        if higher_order_tables:
            higher_rows = lookups[0](ngrams.keys[length])
            has_predecessor = ngrams.places >= length
            weights = np.divide(
                1,
                higher_rows[:, _PLAIN],
                out=np.zeros(len(higher_rows)),
                where=has_predecessor,
            )
            next_weights = np.roll(weights, -1)
            next_adjusted = np.roll(higher_rows[:, _ADJUSTED], -1)
            successor_stats = (
                next_adjusted,
                next_adjusted == 1,
                next_adjusted == 2,
                next_adjusted > 2,
            )
            counts = [
                np.where(has_predecessor, weights, is_token),
                *[next_weights * stat for stat in successor_stats],
                is_token,
            ]
        is_valid = ngrams.places >= length - 1
        return table.blocks(
            ngrams.keys[length - 1][is_valid],
            (values[is_valid] for values in counts),
            int(ngrams.keys[0].sum()),
        )

    def summarize(rows: np.ndarray) -> list[int]:
        count_of_counts = np.bincount(
            np.minimum(rows[:, _ADJUSTED], 5).astype(np.int64), minlength=6
        )
        return [
            *count_of_counts[1:5],
            count_of_counts[1:].sum(),
            rows[:, _ADJUSTED].sum(),
            rows[:, _PLAIN].sum(),
        ]

    def extract_keys(chunk: pa.RecordBatch) -> Sequence[np.ndarray]:
        return _NGrams(chunk["text"], length + 1).keys[-1:]

    with scratch_scope():
        blocks = map_with_lookups(
            texts,
            higher_order_tables,
            extract_keys,
            count_chunk,
            table.BLOCKS,
            CHUNK_BYTES,
        )
        built_table, summary = build_table(table, blocks, summarize)
    return NGramLevel(built_table, summary[:4], *summary[4:])
