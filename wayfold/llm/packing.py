"""Pack documents into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacity limits: tokens, documents and attention cost (the sum of its pieces'
squared lengths). Pieces are processed longest first. Each is assigned to the open sequence that
satisfies all three limits and minimizes the weighted norm of the remaining capacity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from wayfold.llm.arrays import to_binary_array, chunks, find_run_starts, expand_ranges
from wayfold.llm.frames import (
    limit_arrow_batch_size,
    pack_row,
    repartition_texts,
    stored,
    unpack_row,
)
from wayfold.llm.tokenizing import ID_TYPE, Encoder, default_vocabulary_path
from wayfold.session import broadcast_with_code, get_shuffle_partitions

# Pieces are hash-partitioned into pools of roughly this size, and each pool is packed independently.
# This wastes less than one sequence per pool.
PIECES_PER_POOL = 8192
ENCODE_CHUNK_BYTES = 2 * 2**20


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits, and the weight of each limit's unused fraction in the best-fit score."""

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.002, 0.002)

    def __post_init__(self) -> None:
        if self.limits.min() < 1:
            raise ValueError("Every capacity must be at least 1.")

    @property
    def limits(self) -> np.ndarray:
        """The token, document and attention limits. Attention defaults to the cost of one full-length piece."""
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def tokenize_into_pieces(
    docs_df: DataFrame,
    max_length: int = 2048,
    vocabulary_path: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents and return ``(doc_id, piece, start, length, ids)``, one row per piece.

    ``eos_id`` is appended to every document, so null or empty text yields one token. Only documents longer
    than ``max_length`` tokens are split: the first piece holds the remainder and the rest are full length.
    ``ids`` holds little-endian uint32 token ids. Duplicate input rows produce duplicate pieces.
    """
    encoder = broadcast_with_code(
        docs_df.sparkSession, Encoder(vocabulary_path or default_vocabulary_path())
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text", ENCODE_CHUNK_BYTES):
            token_ids, doc_bounds = encoder.value.encode(chunk["text"])
            token_ids = np.insert(token_ids, doc_bounds[1:], eos_id)
            doc_bounds = doc_bounds + np.arange(len(doc_bounds))
            piece_counts = -(-np.diff(doc_bounds) // max_length)
            doc_idx, piece_idx = expand_ranges(0, piece_counts)
            piece_bounds = np.append(
                0,
                doc_bounds[doc_idx + 1]
                - (piece_counts[doc_idx] - 1 - piece_idx) * max_length,
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_bounds[:-1] - doc_bounds[doc_idx],
                    "length": np.diff(piece_bounds),
                    "ids": to_binary_array(token_ids, piece_bounds * ID_TYPE.itemsize),
                }
            )

    texts_df = docs_df.selectExpr(
        "CAST(doc_id AS bigint)", "make_valid_utf8(coalesce(text, '')) AS text"
    )
    return repartition_texts(texts_df).mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: SequenceCapacity = SequenceCapacity()
) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` within it to rows with ``doc_id``, ``piece`` and ``length``.

    Among pieces of equal length, the lowest id is placed first. A null length is treated as 0. Raises
    ValueError if a piece is too long to fit in an empty sequence.
    """
    length_col = F.coalesce("length", F.lit(0)).cast("bigint").alias("length")
    # A unique row id ensures that duplicate rows are also spread across pools.
    pieces_df = stored(
        pack_row(
            pieces_df,
            "doc_id",
            "piece",
            length_col,
            F.monotonically_increasing_id().alias("number"),
        )
    )
    num_pieces, max_length = pieces_df.agg(F.count("*"), F.max("length")).first()
    if num_pieces and max_length > capacity.longest_piece:
        raise ValueError(
            f"A piece has {max_length} tokens, but at most {capacity.longest_piece} fit in a sequence."
        )
    num_pools = max(1, math.ceil(num_pieces / PIECES_PER_POOL))

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, pool_batches in groupby(
            _split_batches_by_pool(batches), lambda batch: batch["pool"][0].as_py()
        ):
            packer = _BestFitPacker(capacity)
            for batch in pool_batches:
                sequence_ids, offsets = packer.place(batch["length"].to_numpy())
                yield pa.record_batch(
                    {
                        "row": batch["row"],
                        "sequence_id": sequence_ids * num_pools + pool_id,
                        "offset": offsets,
                    }
                )

    schema = (
        StructType([pieces_df.schema["row"]])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    pooled_df = pieces_df.withColumn(
        "pool", F.pmod(F.xxhash64("number"), F.lit(num_pools))
    )
    # Pools are small but CPU-intensive, so set the partition count explicitly to prevent AQE coalescing.
    pooled_df = pooled_df.repartition(
        min(2 * num_pools, get_shuffle_partitions(pieces_df.sparkSession)), "pool"
    )
    sorted_df = pooled_df.sortWithinPartitions(
        "pool", F.desc("length"), F.asc_nulls_last("doc_id"), "piece", "number"
    )
    limit_arrow_batch_size(pieces_df.sparkSession)
    packed_df = sorted_df.mapInArrow(pack_pools, schema)
    return unpack_row(
        packed_df, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and each piece's document id and offset."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return their sequence ids and offsets. Ties go to the earlier sequence."""
    return _BestFitPacker(capacity).place(lengths)


class _BestFitPacker:
    """Incremental packer for one pool. It tracks only remaining capacity, so pieces can be streamed in batches."""

    def __init__(self, capacity: SequenceCapacity):
        self.limits = capacity.limits
        self.scale = (np.array(capacity.weights) / capacity.limits)[:, None]
        self.room = np.empty((len(self.limits), 0), np.int64)

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pack the next batch of pieces and return their sequence ids and offsets."""
        remaining = np.hstack(
            [self.room, np.repeat(self.limits[:, None], len(lengths), axis=1)]
        )
        sequence_ids = np.empty_like(lengths)
        offsets = np.empty_like(lengths)
        num_open = self.room.shape[1]
        for piece_idx, demand in enumerate(
            np.column_stack([lengths, np.ones_like(lengths), lengths**2])
        ):
            candidates = (remaining[0, :num_open] >= demand[0]).nonzero()[0]
            sequence_id = num_open
            if len(candidates):
                residuals = remaining[:, candidates] - demand[:, None]
                norms = np.where(
                    residuals.min(axis=0) >= 0,
                    np.square(residuals * self.scale).sum(axis=0),
                    np.inf,
                )
                if norms[best_idx := norms.argmin()] < np.inf:
                    sequence_id = candidates[best_idx]
            sequence_ids[piece_idx], offsets[piece_idx] = (
                sequence_id,
                self.limits[0] - remaining[0, sequence_id],
            )
            remaining[:, sequence_id] -= demand
            num_open = max(num_open, sequence_id + 1)
        self.room = remaining[:, :num_open]
        return sequence_ids, offsets


def _split_batches_by_pool(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[start:end]
            for start, end in pairwise(
                [*find_run_starts(batch["pool"].to_numpy()), len(batch)]
            )
        )
