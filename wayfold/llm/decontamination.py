"""Detect benchmark items in documents using SimHash over item-sized sliding windows.

For every item length, each window of that many words gets a weighted SimHash. A multi-index over blocks of
the item fingerprints returns all candidates within a Hamming radius, which are then verified by the exact
weighted similarity of their word shingles. A text shorter than an item is treated as one window. Case and
punctuation are ignored. Texts are matched map-side, so no join back to the documents is needed.

Shingles are weighted by inverse document frequency across items. An out-of-vocabulary shingle gets the
maximum weight in the similarity but is excluded from the fingerprint, where it would only add noise. Windows
with too little in-vocabulary weight to reach the threshold are skipped, which does not affect recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm.arrays import (
    sizes_to_offsets,
    chunk_slices,
    chunked_udf,
    chunks,
    to_list_array,
    to_struct_array,
    expand_ranges,
)
from wayfold.llm.frames import pack_row, repartition_texts, stored, unpack_row
from wayfold.llm.words import NON_ALPHANUMERIC_BYTES, Words
from wayfold.operators.skew import join_skewed
from wayfold.session import broadcast_with_code

FINGERPRINT_BITS = 64
# The benchmark is broadcast in shards of about this many shingles, with one pass over the corpus per shard.
SHINGLES_PER_PART = 2_000_000
# Limits the number of shingles expanded at a time during fingerprinting and verification.
SHINGLE_BATCH_SIZE = 50_000
# Non-ASCII punctuation and whitespace from the Latin-1, General Punctuation and CJK blocks.
UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

_MATCHES_TYPE = "array<struct<item_id: bigint, first_word: bigint, similarity: double>>"


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a window to a benchmark item.

    Similarity is the weighted Dice coefficient: twice the weight of the shared shingles divided by the total
    weight of both. An item shorter than a shingle must match exactly, and an item with no words never matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 15


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Match documents against ``(item_id, text)`` benchmark items, adding ``contaminated`` and ``matches`` columns.

    Each item id yields at most one match ``(item_id, first_word, similarity)``: its most similar window, with
    ties going to the earliest. Null and empty texts have no matches. Duplicate rows are matched independently.
    """
    sorted_matches_sql = "sort_array(transform(matches, m -> struct(m.item_id, -m.similarity, m.first_word, m AS match))).match"
    best_matches = F.expr(
        "filter(ranked, (m, place) -> place = 0 OR NOT m.item_id <=> get(ranked, place - 1).item_id)"
    )
    ranked_df = _with_matches(docs, benchmark, matching).withColumn(
        "ranked", F.expr(sorted_matches_sql)
    )
    return unpack_row(
        ranked_df, contaminated=F.size("ranked") > 0, matches=best_matches
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that contain no benchmark item, unchanged."""
    return unpack_row(
        _with_matches(docs, benchmark, matching).where(F.size("matches") == 0)
    )


class HammingIndex:
    """Multi-index for finding all fingerprints within a Hamming radius.

    For any pair within the radius, at least one of the ``radius // 2 + 1`` blocks differs by at most one bit.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.prints = fingerprints
        self.radius = radius
        self.blocks = []
        num_blocks = radius // 2 + 1
        for start, end in pairwise(
            FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)
        ):
            mask = np.uint64((1 << end) - (1 << start))
            bit_flips = np.array(
                [0, *[1 << bit for bit in range(start, end)]], np.uint64
            )
            order = np.argsort(fingerprints & mask)
            self.blocks.append((mask, bit_flips, order, fingerprints[order] & mask))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the radius."""
        pairs = []
        for mask, bit_flips, order, sorted_keys in self.blocks:
            probes = ((queries & mask)[:, None] ^ bit_flips).ravel()
            starts = np.searchsorted(sorted_keys, probes)
            probe_idx, positions = expand_ranges(
                starts, np.searchsorted(sorted_keys, probes, "right") - starts
            )
            query_idx = probe_idx // len(bit_flips)
            candidate_idx = order[positions]
            within_radius = (
                np.bitwise_count(queries[query_idx] ^ self.prints[candidate_idx])
                <= self.radius
            )
            pairs.append(
                query_idx[within_radius] * len(self.prints)
                + candidate_idx[within_radius]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.prints))


@dataclass(frozen=True)
class _WeightedShingles:
    """A sequence of weighted shingles. ``votes`` holds the SimHash weights, which are zero if out of vocabulary."""

    hashes: np.ndarray
    weights: np.ndarray
    votes: np.ndarray

    def fingerprints(self, starts: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Compute the weighted SimHash of each window, given its start and its length in shingles."""
        simhashes = np.empty(len(starts), np.uint64)
        offsets = np.arange(spans.max())
        for batch in chunk_slices(
            np.full(len(starts), len(offsets)), SHINGLE_BATCH_SIZE
        ):
            in_window = offsets < spans[batch, None]
            positions = starts[batch, None] + offsets * in_window
            bits = np.unpackbits(self.hashes[positions].view(np.uint8), axis=1).reshape(
                -1, len(offsets), FINGERPRINT_BITS
            )
            votes = (self.votes[positions] * in_window).astype(np.float64)
            majority_bits = 2 * (votes[:, None, :] @ bits)[:, 0] > votes.sum(
                axis=1, keepdims=True
            )
            simhashes[batch] = np.packbits(majority_bits).view(np.uint64)
        return simhashes

    def bags(self, starts: np.ndarray, spans: np.ndarray) -> pd.Series:
        """Sum the shingle weights, grouped by window index and shingle hash."""
        window_idx, positions = expand_ranges(starts, spans)
        return (
            pd.Series(self.weights[positions])
            .groupby([window_idx, self.hashes[positions]])
            .sum()
        )


class _WindowSelector:
    """Selects candidate windows to fingerprint, given a batch of shingles and the text index of each."""

    def __init__(
        self, shingles: _WeightedShingles, text_idx: np.ndarray, threshold: float
    ):
        self.owners, self.threshold = text_idx, threshold
        self.weights = sizes_to_offsets(shingles.weights)
        self.votes = sizes_to_offsets(shingles.votes)
        _, self.text_starts, self.text_spans = np.unique(
            text_idx, return_index=True, return_counts=True
        )

    def promising(
        self, span: int, min_item_weight: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and spans of windows that could match an item of the given span and minimum weight."""
        full_starts = np.flatnonzero(
            self._may_match(slice(None, -span), slice(span, None), min_item_weight)
        )
        full_starts = full_starts[
            self.owners[full_starts] == self.owners[full_starts + span - 1]
        ]
        short_mask = self._may_match(
            self.text_starts, self.text_starts + self.text_spans, min_item_weight
        )
        short_mask &= self.text_spans < span
        return np.append(full_starts, self.text_starts[short_mask]), np.append(
            np.full(len(full_starts), span), self.text_spans[short_mask]
        )

    def weight(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the total shingle weight of each window."""
        return self.weights[ends] - self.weights[starts]

    def _may_match(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice, min_item_weight: int
    ) -> np.ndarray:
        return (
            2
            * (self.votes[ends] - self.votes[starts])
            / (self.weight(starts, ends) + min_item_weight)
            >= self.threshold
        )


class _BenchmarkIndex:
    """One shard of the benchmark, indexed by item length."""

    def __init__(self, shingles: pa.Table, matching: MatchConfig, oov_weight: int):
        shingles = shingles.sort_by([("item", "ascending"), ("place", "ascending")])
        hashes = shingles["hash"].to_numpy().view(np.uint64)
        weights = shingles["weight"].to_numpy()
        self.matching = matching
        self.rarest_weight = oov_weight
        self.shingles = _WeightedShingles(hashes, weights, weights)
        self.vocabulary = pd.Series(weights).groupby(hashes).first()
        self.starts = np.flatnonzero(shingles["place"].to_numpy() == 0)
        self.ids = shingles["item_id"].take(self.starts).combine_chunks()
        self.weights, self.spans = np.add.reduceat(weights, self.starts), np.diff(
            self.starts, append=len(weights)
        )
        self.by_shape: dict[int, dict[int, tuple[np.ndarray, HammingIndex]]] = {}
        shapes = shingles.select(["size", "span"]).take(self.starts).to_pandas()
        for (size, span), items in shapes.groupby(["size", "span"]).indices.items():
            index = HammingIndex(
                self.shingles.fingerprints(self.starts[items], self.spans[items]),
                matching.radius,
            )
            self.by_shape.setdefault(size, {})[span] = items, index

    def matches(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's most similar window per matching item, with ties going to the earliest."""
        words = _words(texts)

        def select_best(
            first_word: np.ndarray, item_idx: np.ndarray, similarity: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            order = np.lexsort((first_word, -similarity))
            best_idx = order[
                np.unique(
                    (words.owners[first_word] * len(self.ids) + item_idx)[order],
                    return_index=True,
                )[1]
            ]
            return first_word[best_idx], item_idx[best_idx], similarity[best_idx]

        empty_batch = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        first_word, item_idx, similarity = select_best(
            *map(
                np.concatenate,
                zip(empty_batch, *starmap(select_best, self._verified(words))),
            )
        )
        text_idx = words.owners[first_word]
        fields = {
            "first_word": first_word - words.bounds[text_idx],
            "similarity": similarity,
        }
        return to_list_array(
            text_idx,
            len(texts),
            to_struct_array(item_id=self.ids.take(item_idx), **fields),
        )

    def _verified(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all matching windows in batches of (first word position, item index, similarity) arrays."""
        for size, by_span in self.by_shape.items():
            positions, shingles = self._shingles_of(words, size)
            selector = _WindowSelector(
                shingles, words.owners[positions], self.matching.threshold
            )
            for span, (items, index) in by_span.items():
                starts, spans = selector.promising(span, self.weights[items].min())
                if not len(starts):
                    continue
                for batch in chunk_slices(
                    np.full(len(starts), span + len(items)), SHINGLE_BATCH_SIZE
                ):
                    window_idx, candidate_idx = index.search(
                        shingles.fingerprints(starts[batch], spans[batch])
                    )
                    for pair_batch in chunk_slices(
                        np.full(len(window_idx), span), SHINGLE_BATCH_SIZE
                    ):
                        start = starts[batch][window_idx[pair_batch]]
                        length = spans[batch][window_idx[pair_batch]]
                        item_idx = items[candidate_idx[pair_batch]]
                        item_bags = self.shingles.bags(
                            self.starts[item_idx], self.spans[item_idx]
                        )
                        shared_weight = _intersection_weight(
                            shingles.bags(start, length), item_bags
                        )
                        similarity = (
                            2
                            * shared_weight
                            / (
                                selector.weight(start, start + length)
                                + self.weights[item_idx]
                            )
                        )
                        is_match = similarity >= self.matching.threshold
                        yield positions[start[is_match]], item_idx[
                            is_match
                        ], similarity[is_match]

    def _shingles_of(
        self, words: Words, size: int
    ) -> tuple[np.ndarray, _WeightedShingles]:
        """Return the start positions and weighted shingles of texts that share a shingle with the benchmark."""
        positions = words.window_starts(size)
        hashes = words.window_hashes(size)[positions]
        text_idx = words.owners[positions]
        vocab_idx = self.vocabulary.index.get_indexer(hashes)
        has_overlap = (
            np.bincount(text_idx[vocab_idx >= 0], minlength=len(words.counts))[text_idx]
            > 0
        )
        positions = positions[has_overlap]
        hashes = hashes[has_overlap]
        vocab_idx = vocab_idx[has_overlap]
        votes = np.where(vocab_idx >= 0, self.vocabulary.to_numpy()[vocab_idx], 0)
        return positions, _WeightedShingles(
            hashes, np.where(vocab_idx >= 0, votes, self.rarest_weight), votes
        )


def _intersection_weight(windows: pd.Series, items: pd.Series) -> np.ndarray:
    return (
        np.minimum(windows, items.reindex(windows.index, fill_value=0))
        .groupby(level=0)
        .sum()
        .to_numpy()
    )


def _words(texts: pa.Array) -> Words:
    return Words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), UNICODE_PUNCTUATION_PATTERN, " "
        ),
        NON_ALPHANUMERIC_BYTES,
    )


def _to_valid_utf8(column: str) -> Column:
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Pack the rows and add ``matches``, with one entry per distinct matching item.

    A worker holds only one benchmark shard at a time.
    """
    matched_df = pack_row(
        repartition_texts(docs), F.array().cast(_MATCHES_TYPE).alias("matches")
    )
    index_broadcast = None
    for index in _build_benchmark_indexes(benchmark, matching):
        if index_broadcast is not None:
            matched_df = stored(matched_df)
            index_broadcast.destroy()
        index_broadcast = broadcast_with_code(docs.sparkSession, index)
        # Mark the UDF nondeterministic so that a filter on the matches can't push it below the repartition.
        match_udf = chunked_udf(
            partial(_find_matches, index_broadcast), _MATCHES_TYPE
        ).asNondeterministic()
        matched_df = matched_df.withColumn(
            "matches", F.concat("matches", match_udf(_to_valid_utf8("row.text")))
        )
    return matched_df


def _find_matches(items: Broadcast, texts: pa.Array) -> pa.Array:
    return items.value.matches(texts)


def _build_benchmark_indexes(
    benchmark: DataFrame, matching: MatchConfig
) -> Iterator[_BenchmarkIndex]:
    """Yield one index per benchmark shard, with shingle weights computed over the whole benchmark."""
    shingles_df = _explode_item_shingles(benchmark, matching.shingle_words)
    num_shingles, num_items = shingles_df.agg(
        F.count("*"), F.count_if(F.col("place") == 0)
    ).first()
    # Use integer weights so that their sums are exact.
    weight = F.ceil(16 * F.log2(1 + num_items / F.count_distinct("item"))).alias(
        "weight"
    )
    weighted_df = stored(
        join_skewed(shingles_df, shingles_df.groupBy("hash").agg(weight), ["hash"])
    )
    num_shards = math.ceil(num_shingles / SHINGLES_PER_PART)
    for shard in range(num_shards):
        table = weighted_df.where(F.pmod("item", F.lit(num_shards)) == shard).toArrow()
        if len(table):
            yield _BenchmarkIndex(
                table, matching, math.ceil(16 * math.log2(1 + num_items))
            )


def _explode_item_shingles(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per shingle of each distinct item.

    ``size`` is the shingle length in words, ``place`` its position in the item and ``span`` the item's shingle count.
    """

    def generate_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            words = _words(chunk["text"])
            for size in range(1, shingle_words + 1):
                spans = np.where(
                    np.minimum(words.counts, shingle_words) == size,
                    words.counts - size + 1,
                    0,
                )
                item_idx, positions = expand_ranges(0, spans)
                yield pa.record_batch(
                    {
                        "item": chunk["item"].take(item_idx),
                        "item_id": chunk["item_id"].take(item_idx),
                        "size": np.full(len(item_idx), size),
                        "span": spans[item_idx],
                        "place": positions,
                        "hash": words.window_hashes(size)[
                            words.bounds[item_idx] + positions
                        ].view(np.int64),
                    }
                )

    items_df = benchmark.select(
        F.col("item_id").cast("bigint"), _to_valid_utf8("text").alias("text")
    ).distinct()
    schema = "item bigint, item_id bigint, size bigint, span bigint, place bigint, hash bigint"
    return stored(
        items_df.withColumn("item", F.xxhash64("item_id", "text")).mapInArrow(
            generate_shingles, schema
        )
    )
