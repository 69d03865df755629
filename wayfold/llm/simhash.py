"""Near-duplicate detection using SimHash and deletion-variant signatures.

Each fingerprint is split into enough segments that any two fingerprints within the maximum Hamming distance
have a segment differing by at most one bit. Each segment is indexed once per bit, with that bit as a wildcard.
Similar fingerprints therefore share a signature, so an equi-join finds candidate pairs whose distance is then verified.
"""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm.arrays import sizes_to_offsets, chunked_udf, hash_values, expand_ranges
from wayfold.llm.frames import (
    ROW_KEY,
    pack_row,
    row_key_columns,
    repartition_texts,
    stored,
    text_bytes,
    unpack_row,
)
from wayfold.llm.words import Words
from wayfold.operators.graph.components import connected_components
from wayfold.operators.ranking import top_n_per_group
from wayfold.operators.skew import join_skewed

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Fingerprints sharing a signature are compared pairwise only in buckets up to this size.
MAX_BUCKET_SIZE = 16

_LOWEST_BIT_OF_EACH_BYTE = 0x0101010101010101


def compute_simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of UTF-8 bytes: a bit is set if it is set in over half the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        words = Words(texts, ascii_lower=True)
        fingerprints = np.zeros(len(texts), np.uint64)
        shingle_sizes = np.minimum(words.counts, shingle_words)
        for size in np.unique(shingle_sizes[shingle_sizes > 0]):
            text_indices = np.flatnonzero(shingle_sizes == size)
            shingle_counts = words.counts[text_indices] - size + 1
            _, starts = expand_ranges(words.bounds[text_indices], shingle_counts)
            shingles = pc.binary_join_element_wise(
                *[words.values.take(starts + offset) for offset in range(size)], b" "
            )
            fingerprints[text_indices] = _bitwise_majority(
                hash_values(shingles), shingle_counts
            )
        return pa.array(fingerprints.view(np.int64))

    return chunked_udf(hash_batch, "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row.

    Fingerprints within ``max_distance`` bits are connected, and ``component_id`` is the lowest id in the connected
    component. It is null only if every id in the component is null. Texts with no words are not special-cased.
    """
    grouped_df = _assign_groups(docs, shingle_words, max_distance)
    return grouped_df.selectExpr(
        "doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the lowest id, nulls last."""
    duplicates_df = _assign_groups(docs, shingle_words, max_distance).filter(
        "members > 1"
    )
    keep_flag = F.expr(
        "bool_or(doc_id <=> first.doc_id AND key_hash = first.key_hash) AS stays"
    )
    flags_df = stored(
        duplicates_df.groupBy(*ROW_KEY).agg(keep_flag, F.count("*").alias("repeats"))
    )
    flagged_df = join_skewed(
        pack_row(docs, *row_key_columns()),
        flags_df,
        ROW_KEY,
        "left",
        counted_in="repeats",
        stored=True,
    )
    deduped_df = flagged_df.filter("stays IS NULL OR stays AND repeats = 1")
    if not flags_df.filter("stays AND repeats > 1").isEmpty():
        deduped_df = deduped_df.union(
            top_n_per_group(
                flagged_df.filter("stays AND repeats > 1"),
                ROW_KEY,
                [F.col("row").cast("string")],
            )
        )
    return unpack_row(deduped_df)


def build_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build ``(src, dst)`` edges so that all distinct ``fingerprint`` values within ``max_distance`` are connected."""
    if not 0 <= max_distance <= 4:
        raise ValueError("The distance must be from 0 to 4 bits.")
    signatures = fingerprints.select(
        "fingerprint", F.explode(_signatures(max_distance)).alias("signature")
    )
    buckets = stored(
        signatures.groupBy("signature")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    bucket_members = stored(
        join_skewed(signatures, buckets, ["signature"], counted_in="size", stored=True)
    )
    small_bucket_members = bucket_members.filter(F.col("size") <= MAX_BUCKET_SIZE)
    candidate_pairs = small_bucket_members.selectExpr(
        "signature", "fingerprint AS src"
    ).join(
        small_bucket_members.selectExpr("signature", "fingerprint AS dst"), "signature"
    )
    verified_edges = candidate_pairs.filter(
        f"src < dst AND bit_count(src ^ dst) <= {max_distance}"
    ).select("src", "dst")
    large_bucket_members = (
        bucket_members.filter(F.col("size") > MAX_BUCKET_SIZE)
        .select("fingerprint")
        .distinct()
    )
    return stored(
        verified_edges.union(
            _build_midpoint_edges(large_bucket_members, max_distance)
        ).distinct()
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's key and fingerprint, with its group's size (``members``) and representative (``first``)."""
    df = repartition_texts(docs.select("doc_id", "text"))
    df = stored(
        df.select(
            "doc_id",
            *row_key_columns(),
            compute_simhash(text_bytes(), shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.expr("struct(doc_id IS NULL AS unnamed, doc_id, key_hash)")
    fingerprints = stored(
        df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )

    edges = build_hamming_edges(fingerprints, max_distance)
    components = connected_components(edges).selectExpr(
        "node AS fingerprint", "component"
    )
    duplicates = fingerprints.join(components, "fingerprint", "left").filter(
        "component IS NOT NULL OR copies > 1"
    )
    duplicates = stored(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups = duplicates.groupBy("component").agg(
        F.min("first").alias("first"),
        F.sum("copies").alias("members"),
        F.count("*").alias("prints"),
    )
    labels = join_skewed(
        duplicates.drop("first"), groups, ["component"], counted_in="prints"
    )
    labelled_df = join_skewed(df, labels, ["fingerprint"], "left", counted_in="copies")
    return labelled_df.withColumns(
        {
            "first": F.coalesce("first", sort_key),
            "members": F.coalesce("members", F.lit(1)),
        }
    )


def _signatures(max_distance: int) -> Column:
    """Build one signature per bit: the bit's segment with that bit masked out, tagged with the bit index."""
    num_segments = max_distance // 2 + 1
    masks = [
        (1 << end) - (1 << start) - (1 << wildcard)
        for start, end in pairwise(
            FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
        )
        for wildcard in range(start, end)
    ]
    # A segment of at most half the bits leaves room for the tag. Otherwise, collisions only add candidate pairs.
    tags = [
        bit if bit >= FINGERPRINT_BITS // 2 else bit << (FINGERPRINT_BITS - 8)
        for bit in range(FINGERPRINT_BITS)
    ]
    variants = (
        f"(fingerprint & {_to_signed_int64(mask)}L) ^ {tag}L"
        for mask, tag in zip(masks, tags)
    )
    return F.expr(f"array({', '.join(variants)})")


def _build_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect the fingerprints in oversized buckets exactly, without pairwise comparison.

    Two fingerprints within ``max_distance`` have a midpoint within half that distance of both, rounded down for
    one (the inner radius) and up for the other (the outer radius). Every fingerprint in a midpoint's outer radius
    is within ``max_distance`` of any in its inner radius, so one edge per fingerprint is enough. A Hamming ball
    contains a fixed number of values, which bounds the size of every group.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(outer_radius + 1)
        for bits in combinations(range(FINGERPRINT_BITS), count)
    ]
    exploded_df = fingerprints.selectExpr(
        "*",
        f"explode(array({', '.join(f'{_to_signed_int64(mask)}L' for mask in flip_masks)})) AS flip",
    )
    midpoint_groups = exploded_df.groupBy(F.expr("fingerprint ^ flip")).agg(
        F.expr(f"min(if(bit_count(flip) <= {inner_radius}, fingerprint, NULL)) AS src"),
        F.collect_list("fingerprint").alias("around"),
    )
    return (
        midpoint_groups.filter("size(around) > 1")
        .selectExpr("src", "explode(around) AS dst")
        .filter("src != dst")
    )


def _to_signed_int64(value: int) -> int:
    return value - (value >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


def _bitwise_majority(hashes: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """For each consecutive, non-empty group of hashes, return the bits set in more than half of the group.

    Each uint64 acts as eight 8-bit counters, so hashes are summed in chunks of 255 to avoid overflow.
    """
    chunk_counts = -(-group_sizes // 255)
    group_indices, chunk_indices = expand_ranges(0, chunk_counts)
    starts = sizes_to_offsets(group_sizes)[group_indices] + 255 * chunk_indices
    lanes = [
        np.add.reduceat((hashes >> bit) & _LOWEST_BIT_OF_EACH_BYTE, starts).astype(
            "<u8"
        )
        for bit in range(8)
    ]
    bit_counts = np.stack([lane.view(np.uint8) for lane in lanes], axis=1).reshape(
        -1, FINGERPRINT_BITS
    )
    is_majority = (
        2
        * np.add.reduceat(
            bit_counts, sizes_to_offsets(chunk_counts)[:-1], dtype=np.int64
        )
        > group_sizes[:, None]
    )
    return np.packbits(is_majority, bitorder="little").view("<u8")
