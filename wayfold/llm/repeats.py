"""Remove long repeated substrings from a corpus using run-length indexes.

A single index over the whole corpus would not fit in memory, so windows of ``min_length`` bytes are partitioned
such that identical windows are co-located. A window's anchor (minimizer) is the minimum hash of the shorter
substrings inside it, and consecutive windows with the same anchor form a segment. Then:

- Identical segments are counted before any text is shuffled. All their windows are repeats, and only one
  representative is processed further.
- An anchor that occurs only once in the corpus cannot be part of a repeat.
- The distinct segments of every other anchor go into a run-length index, whose matching statistics locate repeats.
- An anchor with too much text for one index has its segments split again using longer anchors. The longest
  anchor is the window itself, so no group remains oversized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.llm.arrays import (
    GOLDEN_RATIO_64,
    chunk_slices,
    chunks,
    flatten_bytes,
    hash_ranges,
    find_run_starts,
    expand_ranges,
)
from wayfold.llm.frames import (
    ROW_KEY,
    pack_row,
    row_key_columns,
    stored,
    text_bytes,
    unpack_row,
)
from wayfold.llm.run_length_index import RunLengthIndex
from wayfold.llm.spans import merge_spans, replace_spans
from wayfold.operators.skew import join_skewed, bloom_prefilter, ensure_min_partitions

MIN_LENGTH = 400
# Maximum bytes of text indexed per anchor. A single index holds up to three times this much in total.
ANCHOR_BYTES = 2**19
# Longer texts are split into overlapping chunks of this many windows.
STRETCH_WINDOWS = 2**18

# ``offset`` is a chunk's position in its document. A segment's ``start`` and ``end`` are relative to it.
_CHUNK_KEY = [*ROW_KEY, "offset"]
_VARIANT_KEY = ["anchor", "digest"]
_RANGE_EXPRS = [*ROW_KEY, "offset + start AS start", "offset + end AS end"]


def remove_repeats(docs_df: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Add each text's ``removed`` byte spans and its ``kept`` bytes, which may be cut mid-character.

    A byte is removed if it is covered by a substring of ``min_length`` bytes that also occurs elsewhere in the
    input, in the same document or another. All occurrences are removed, and duplicate rows count as repeats.
    """
    if not 2 <= min_length <= 2**16:
        raise ValueError("The length of a repeat must be from 2 to 65,536 bytes.")
    spans_df = merge_spans(_find_repeated_ranges(docs_df, min_length), ROW_KEY)
    joined_df = join_skewed(
        pack_row(docs_df, *row_key_columns()),
        stored(spans_df),
        ROW_KEY,
        "left",
        stored=True,
    )
    return unpack_row(
        joined_df,
        removed=F.coalesce("spans", F.array()),
        kept=replace_spans(text_bytes("row.text"), F.col("spans")),
    )


def _find_repeated_ranges(docs_df: DataFrame, min_length: int) -> DataFrame:
    texts_df = ensure_min_partitions(
        docs_df.select(*row_key_columns(), text_bytes().alias("data"))
    ).filter(F.length("data") >= min_length)
    offsets = F.expr(
        f"explode(sequence(0L, length(data) - {min_length}, {STRETCH_WINDOWS}))"
    )
    chunks_df = texts_df.withColumn("offset", offsets).selectExpr(
        *_CHUNK_KEY,
        "1L AS copies",
        f"substr(data, offset + 1, {STRETCH_WINDOWS + min_length - 1}) AS data",
    )
    range_dfs = []
    for anchor_length in sorted(
        {math.ceil(min_length * fraction) for fraction in (1 / 4, 15 / 16, 1)}
    ):
        segments_df = stored(_split_into_segments(chunks_df, min_length, anchor_length))
        first_occurrence = F.min(F.struct(*_CHUNK_KEY, "start", "end", "recurs")).alias(
            "first"
        )
        variants_df = segments_df.groupBy(*_VARIANT_KEY).agg(
            F.sum("copies").alias("total"), first_occurrence
        )
        variants_df = stored(variants_df.select(*_VARIANT_KEY, "total", "first.*"))
        duplicate_keys_df = variants_df.filter("total > 1").select(
            *_VARIANT_KEY, "total"
        )
        prefiltered_df = bloom_prefilter(segments_df, duplicate_keys_df, _VARIANT_KEY)
        range_dfs.append(
            join_skewed(
                prefiltered_df,
                duplicate_keys_df,
                _VARIANT_KEY,
                counted_in="total",
                stored=True,
            ).selectExpr(*_RANGE_EXPRS)
        )

        candidates_df = stored(_select_candidate_segments(variants_df, chunks_df))
        is_oversized = (F.col("anchor_bytes") > ANCHOR_BYTES) & F.lit(
            anchor_length < min_length
        )
        total_bytes, num_oversized = candidates_df.agg(
            F.sum(F.col("end") - F.col("start")), F.count_if(is_oversized)
        ).first()
        if total_bytes:
            range_dfs.append(
                _find_indexed_matches(
                    candidates_df.filter(~is_oversized),
                    math.ceil(total_bytes / ANCHOR_BYTES),
                    min_length,
                )
            )
        if not num_oversized:
            break
        chunks_df = candidates_df.filter(is_oversized).selectExpr(
            *ROW_KEY, "offset + start AS offset", "total AS copies", "data"
        )
    return reduce(DataFrame.union, range_dfs)


def _split_into_segments(
    chunks_df: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Return each segment's position, anchor and digest, and whether the anchor ``recurs`` within it."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "data", STRETCH_WINDOWS):
            data, bounds = flatten_bytes(batch["data"])
            row_idx, starts, ends, anchors, anchor_recurs = _compute_segments(
                data, bounds, min_length, anchor_length
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(row_idx)
                        for name in (*_CHUNK_KEY, "copies")
                    },
                    "start": starts - bounds[row_idx],
                    "end": ends - bounds[row_idx],
                    "anchor": anchors.view(np.int64),
                    "digest": hash_ranges(data, starts, ends).view(np.int64),
                    "recurs": anchor_recurs,
                }
            )

    bigint_fields = ", ".join(
        f"{name} bigint"
        for name in (*_CHUNK_KEY, "copies", "start", "end", *_VARIANT_KEY)
    )
    return chunks_df.mapInArrow(segment_batches, f"{bigint_fields}, recurs boolean")


def _compute_segments(
    data: np.ndarray, bounds: np.ndarray, min_length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    hashes = _rolling_hashes(data, anchor_length)
    min_hashes, width = hashes, 1
    while step := min(width, min_length - anchor_length + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    run_bounds = np.unique(
        np.concatenate(
            [find_run_starts(min_hashes), bounds[:-1], bounds[1:] - min_length + 1]
        )
    )
    row_idx = np.searchsorted(bounds, run_bounds[:-1], "right") - 1
    within_text = run_bounds[:-1] + min_length <= bounds[row_idx + 1]
    # Periodic text keeps the same anchor indefinitely, so split long runs of windows into several segments.
    run_idx, segment_idx = expand_ranges(
        0, np.where(within_text, -(-np.diff(run_bounds) // min_length), 0)
    )
    starts = run_bounds[run_idx] + segment_idx * min_length
    window_counts = np.minimum(run_bounds[run_idx + 1] - starts, min_length)

    # Two windows in the same segment can only be equal if the anchor occurs in it at least twice.
    hash_counts = window_counts + min_length - anchor_length
    is_anchor = (
        sliding_window_view(np.pad(hashes, (0, hash_counts.max())), hash_counts.max())[
            starts
        ]
        == min_hashes[starts, None]
    )
    anchor_recurs = np.count_nonzero(is_anchor, axis=1) > 1
    return (
        row_idx[run_idx],
        starts,
        starts + window_counts + min_length - 1,
        min_hashes[starts],
        anchor_recurs,
    )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return the polynomial hash of the ``length`` bytes at each position. Collisions only affect performance."""
    powers = np.cumprod(np.full(len(data), GOLDEN_RATIO_64, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(data) - length + 1, pow(GOLDEN_RATIO_64, -1, 2**64), np.uint64)
    )
    prefix_sums = np.cumulative_sum(data * powers, include_initial=True)
    return (prefix_sums[length:] - prefix_sums[:-length]) * inverse_powers


def _select_candidate_segments(
    variants_df: DataFrame, chunks_df: DataFrame
) -> DataFrame:
    """Return the distinct segments, with their ``data``, of every anchor that may still have undetected repeats."""
    anchor_stats_df = variants_df.groupBy("anchor").agg(
        F.count("*").alias("variants"),
        F.expr("sum(end - start + 1) AS anchor_bytes"),
        F.expr("min(total) = 1 AND (count(*) > 1 OR bool_or(recurs)) AS undecided"),
    )
    candidates_df = join_skewed(
        variants_df,
        stored(anchor_stats_df.filter("undecided")),
        ["anchor"],
        counted_in="variants",
        stored=True,
    )
    segment_cols = [*_VARIANT_KEY, "anchor_bytes", "total", "start", "end"]
    per_chunk_df = stored(
        candidates_df.groupBy(*_CHUNK_KEY).agg(
            F.collect_list(F.struct(*segment_cols)).alias("segments")
        )
    )
    prefiltered_df = bloom_prefilter(chunks_df, per_chunk_df, _CHUNK_KEY)
    joined_df = join_skewed(
        prefiltered_df, per_chunk_df, _CHUNK_KEY, stored=True
    ).select(*_CHUNK_KEY, "data", F.inline("segments"))
    return joined_df.withColumn(
        "data", F.expr("substr(data, start + 1, end - start)")
    ).dropDuplicates(_VARIANT_KEY)


def _find_indexed_matches(
    segments_df: DataFrame, num_buckets: int, min_length: int
) -> DataFrame:
    """Return the byte ranges covered by repeated windows in segments that occur only once."""

    def find_bucket_matches(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("anchor")
        anchor_bounds = np.append(
            find_run_starts(bucket["anchor"].to_numpy()), len(bucket)
        )
        anchor_slices = chunk_slices(
            bucket["anchor_bytes"].to_numpy()[anchor_bounds[:-1]], 2 * ANCHOR_BYTES
        )
        tables = (
            bucket[anchor_bounds[anchor_slice.start] : anchor_bounds[anchor_slice.stop]]
            for anchor_slice in anchor_slices
        )
        return pa.concat_tables(
            _find_long_matches(table, min_length) for table in tables
        )

    bucketed_df = segments_df.withColumn(
        "bucket", F.pmod(F.xxhash64("anchor"), F.lit(num_buckets))
    )
    schema = ", ".join(f"{name} bigint" for name in (*_CHUNK_KEY, "start", "end"))
    return (
        bucketed_df.groupBy("bucket")
        .applyInArrow(find_bucket_matches, schema)
        .selectExpr(*_RANGE_EXPRS)
    )


def _find_long_matches(segments: pa.Table, min_length: int) -> pa.Table:
    data, bounds = flatten_bytes(segments["data"].combine_chunks())
    match_lengths = RunLengthIndex(data, bounds).matching_statistics(
        np.flatnonzero(segments["total"].to_numpy() == 1)
    )
    run_starts, run_ends = (
        np.flatnonzero(np.diff(match_lengths >= min_length, prepend=False))
        .reshape(-1, 2)
        .T
    )
    row_idx = np.searchsorted(bounds, run_starts, "right") - 1
    shift = segments["start"].to_numpy()[row_idx] - bounds[row_idx]
    key_columns = {name: segments[name].take(row_idx) for name in _CHUNK_KEY}
    return pa.table(
        {
            **key_columns,
            "start": run_starts + shift,
            "end": run_ends - 1 + min_length + shift,
        }
    )
