"""Tests that sequence packing preserves every token and respects all capacity limits."""

import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_rows
from wayfold.llm import jobs
from wayfold.llm.frames import BATCH_BYTES_SETTING
from wayfold.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from wayfold.llm.tokenizing import Encoder, default_vocabulary_path
from wayfold.session import session_settings


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(default_vocabulary_path())


def expected_pieces(rows, tokenize, max_length):
    for doc_id, text in rows:
        ids = np.array([*tokenize(text), 0], "<u4")
        for piece_index, end in enumerate(sorted(range(len(ids), 0, -max_length))):
            start = max(end - max_length, 0)
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def validate_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        lengths = [piece.length for piece in pieces]
        assert [piece.offset for piece in pieces] == [0, *accumulate(lengths)][:-1]
        assert (
            [sum(lengths), len(lengths), np.square(lengths).sum()] <= capacity.limits
        ).all()
    return sequences


def test_sample_documents_match_reference(spark, sample_dir, sample_rows, ids_of):
    rows = jobs.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_pieces(sample_rows(), ids_of, 2048)
    ]
    assert_rows([row[:5] for row in rows], expected)
    assert (
        len(validate_sequences(rows, SequenceCapacity()))
        <= sum(row.length for row in rows) / 2048 + 2
    )


def test_edge_case_rows_round_trip_across_multiple_pools(corpus, ids_of, monkeypatch):
    monkeypatch.setattr("wayfold.llm.packing.PIECES_PER_POOL", 400)
    capacity = SequenceCapacity(tokens=512, documents=3, attention=300**2)
    packed_df = pack_pieces(
        tokenize_into_pieces(corpus(EDGE_CASE_ROWS), capacity.longest_piece), capacity
    )
    rows = packed_df.collect()
    assert_rows([row[:5] for row in rows], expected_pieces(EDGE_CASE_ROWS, ids_of, 300))
    sequences = validate_sequences(rows, capacity)
    expected = [
        (sequence_id, b"".join(piece.ids for piece in pieces))
        for sequence_id, pieces in sequences.items()
    ]
    assert_rows(assemble_sequences(packed_df).select("sequence_id", "ids"), expected)


def test_packing_is_independent_of_batch_size(spark):
    pieces_df = spark.range(300).selectExpr(
        "id AS doc_id", "0 AS piece", "2000 - 6 * id AS length"
    )
    expected = zip(
        range(300),
        *(
            column.tolist()
            for column in pack_best_fit(2000 - 6 * np.arange(300), SequenceCapacity())
        )
    )
    with session_settings(spark, {BATCH_BYTES_SETTING: "500"}):
        assert_rows(pack_pieces(pieces_df).drop("piece", "length"), expected)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "500"


def test_weights_and_limits_determine_sequence_assignment():
    lengths = np.array([6, 5, 4, 1, 1])
    assert pack_best_fit(lengths, SequenceCapacity(12, 4, weights=(1, 0, 0)))[
        0
    ].tolist() == [0, 0, 1, 0, 1]
    assert pack_best_fit(lengths, SequenceCapacity(12, 2))[0].tolist() == [
        0,
        0,
        1,
        1,
        2,
    ]
    assert pack_best_fit(lengths, SequenceCapacity(12, 4, attention=41))[
        0
    ].tolist() == [0, 1, 1, 0, 0]
    lengths = np.array([10, 4, 4, 1])
    assert pack_best_fit(lengths, SequenceCapacity(12, 4, weights=(1, 0, 0)))[
        0
    ].tolist() == [0, 1, 1, 0]
    assert pack_best_fit(lengths, SequenceCapacity(12, 4, weights=(0, 1, 0)))[
        0
    ].tolist() == [0, 1, 1, 1]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"  \n\n\t\r\x1c\x85\xa0 　aséà1.'😀", "<|endoftext|>"])
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, fragments):
    texts = list(map("".join, fragments))
    ids, offsets = encoder.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = str(Path(default_vocabulary_path()).with_name("word_bpe_49k.json"))
    ids, offsets = Encoder(path).encode(pa.array(["", "Some  Words"]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode("Some  Words", add_special_tokens=False).ids
    )
    assert offsets.tolist() == [0, 0, len(ids)]


def test_accepts_empty_input_and_rejects_oversized_piece(spark, corpus):
    assert pack_pieces(tokenize_into_pieces(corpus([]))).isEmpty()
    with pytest.raises(ValueError, match="at most 2048"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 2049 AS length"))
