"""Tests that shards are balanced by byte size, ordered by key, and preserve every row."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows
from wayfold.llm import jobs
from wayfold.llm.sharding import assign_shards, write_shards


def expected_record_size(text):
    return len((text or "").encode()) + 16


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_sample_documents_are_sharded_evenly(spark, sample_dir, sample_rows):
    rows = jobs.document_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, expected_record_size(text), zlib.crc32(text.encode()), "bytes")
        for doc_id, text in sample_rows()
    ]
    assert_rows([row[:4] for row in rows], expected)
    assert_contiguous_slots(rows)
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(40)
    ]
    assert sum(shard_sizes) == sum(row.size for row in rows)
    assert max(shard_sizes) <= sum(shard_sizes) / 40 + max(row.size for row in rows)


def test_splits_only_oversized_duplicate_groups(corpus):
    texts = [generate_text(0 if i % 3 == 0 else i // 3, 8) for i in range(6000)]
    rows = assign_shards(corpus(list(enumerate(texts))), 8).collect()
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        shard_sizes[row.shard] += expected_record_size(row.text)
        shards_by_text[row.text].add(row.shard)
    assert len(shard_sizes) == 8 and max(shard_sizes.values()) < 1.07 * min(
        shard_sizes.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        generate_text(0, 8)
    ]
    assert_contiguous_slots(rows)


def test_edge_case_rows_are_written_in_key_order(spark, corpus, tmp_path):
    docs_df = corpus(EDGE_CASE_ROWS)
    sharded_df = assign_shards(docs_df, 3, key=F.col("doc_id"), size=F.lit(None))
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    rows = (
        spark.read.parquet(write_shards(sharded_df, str(tmp_path)))
        .orderBy("shard", "slot")
        .collect()
    )
    assert_rows([row[:2] for row in rows], EDGE_CASE_ROWS)
    assert [row.doc_id or 0 for row in rows] == sorted(
        doc_id or 0 for doc_id, _ in EDGE_CASE_ROWS
    )
    assert {(row.shard, row.key) for row in rows} == {
        (0, "mine"),
        (1, "mine"),
        (2, "mine"),
    }
    assert_contiguous_slots(rows)


def test_places_shard_boundary_between_small_and_large_records(corpus):
    size = F.expr("if(doc_id % 2 = 0, 1e12, 1)")
    sharded_df = assign_shards(
        corpus([(doc_id, "same") for doc_id in range(4)]), 2, size=size
    )
    assert_rows(
        sharded_df.select("doc_id", "shard", "slot"),
        [(0, 0, 0), (1, 0, 1), (2, 1, 0), (3, 1, 1)],
    )


def test_handles_empty_input_and_rejects_zero_shards(corpus):
    assert assign_shards(corpus([]), 4).isEmpty()
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(corpus([]), 0)
