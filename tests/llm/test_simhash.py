"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, generate_text, split_words
from tests.support import assert_rows
from wayfold.llm import jobs
from wayfold.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    find_near_duplicate_groups,
)


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_pairs(fingerprints, max_distance):
    return [
        (left, right)
        for left, right in combinations(set(fingerprints), 2)
        if (left ^ right).bit_count() <= max_distance
    ]


def brute_force_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = find_components(fingerprints, find_near_pairs(fingerprints, 2))
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other_fingerprint in zip(rows, fingerprints)
            if other_fingerprint in groups[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_sample_documents_match_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in brute_force_groups(sample_rows())
    ]
    assert_rows(jobs.near_duplicates(spark, sample_dir), expected)


def test_groups_edge_case_rows_and_transitive_near_duplicates(corpus, as_if_huge):
    rows = [
        *EDGE_CASE_ROWS,
        *[(length, generate_text(0, length)) for length in range(900, 960)],
    ]
    expected = list(brute_force_groups(rows))
    assert len({group_id for _, _, group_id in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )
    actual = find_near_duplicate_groups(corpus(rows)).collect()
    assert_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in actual
        ],
        expected,
    )


def test_keeps_exactly_one_row_per_group(corpus):
    docs_df = corpus(
        [*EDGE_CASE_ROWS, (5, "ONE"), (None, "one"), (9, generate_text(1010, 30))]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -(2**63),
        -8,
        -8,
        -7,
        -6,
        -5,
        -4,
        -3,
        9,
        2**63 - 1,
    ]


@pytest.mark.parametrize("distance", range(4))
def test_hamming_edge_components_match_brute_force(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for cluster_size in [1, 2, 2, 3, 5, 8] * 5 + [400]:
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            for _ in range(cluster_size)
        }
    fingerprints_df = spark.createDataFrame(
        pa.table(
            {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
        )
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in build_hamming_edges(fingerprints_df, distance).collect()
    ]
    assert all((src ^ dst).bit_count() <= distance for src, dst in edges)
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_handles_empty_input(corpus):
    assert drop_near_duplicates(corpus([])).isEmpty()
