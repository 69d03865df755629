"""Hash tables from 64-bit keys to rows of counts, aggregated in Spark and stored as memory-mappable sorted arrays.

A table is a directory of shards, partitioned by the low bits of the hash. Each entry is one 64-bit integer: the
hash, with its lowest bits replaced by an index into the shard's dictionary of distinct rows. Shard size is fixed,
so the probability of a hash collision stays around 1 in 10**9 or lower regardless of table size.
"""

from __future__ import annotations

import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, partial, reduce
from itertools import pairwise
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.llm.arrays import combine_hashes, chunk_slices, chunks, find_run_starts
from wayfold.llm.frames import SHUFFLE_CLEANUP_SETTINGS, stored
from wayfold.llm.parcels import deserialize_chunk, materialize_chunks
from wayfold.session import session_settings

# Byte budget for tables that every worker memory-maps in full. Lookups in the remaining tables use a shuffle.
MAPPED_BYTES = 16 * 2**30
# A task serving lookups memory-maps one section at a time: a group of shards of up to roughly this many bytes.
SECTION_BYTES = 2**29
KEYS_AT_ONCE = 500_000
# The keys are larger than the texts, so they are shuffled in waves, each freeing its shuffle files before the next.
NUM_TASK_WAVES = 4
# Number of shard ID bits resolved per shuffle. More shards require additional shuffles, each of
# which re-aggregates, so that blocks stay large and a hot key never overloads a single task.
BITS_PER_SHUFFLE = 8

Lookup = Callable[[np.ndarray], np.ndarray]

# A lookup request from one chunk to one section, or the corresponding response.
_MESSAGE_SCHEMA = (
    "parcel bigint, table bigint, section bigint, rows bigint, block binary"
)
_ROUTING_KEY = ["table", "section"]


@dataclass(frozen=True)
class ShardedHashTable:
    """Table metadata: its location, the log2 of its shard count, and the number of counts per row."""

    folder: str
    shard_bits: int
    width: int
    size: int = 0

    BLOCKS = "address bigint, keys binary, counts binary, rows bigint"

    def blocks(
        self, keys: np.ndarray, counts: np.ndarray, address: int, shift: int = 0
    ) -> pa.RecordBatch:
        """Sum counts by key and partition them into compressed ``BLOCKS`` by the next bits of their shard ID.

        ``counts`` has one row per count type and one column per key. The initial ``address`` can be arbitrary.
        """
        keys, rows = _sum_by_key(keys, counts)
        mask = (1 << min(BITS_PER_SHUFFLE, self.shard_bits - shift)) - 1
        base_address = address & ((1 << self.shard_bits) - 1) & ~(mask << shift)
        groups = list(_group_indices(keys >> shift & mask))
        return pa.record_batch(
            {
                "address": pa.array(
                    [base_address | bucket << shift for bucket, _ in groups], pa.int64()
                ),
                "keys": pa.array(
                    [_encode_keys(keys[indices]) for _, indices in groups], pa.binary()
                ),
                "counts": pa.array(
                    [_compress(rows.take(indices, axis=0)) for _, indices in groups],
                    pa.binary(),
                ),
                "rows": pa.array([len(indices) for _, indices in groups], pa.int64()),
            }
        )

    def lookup(self) -> Lookup:
        """Return a function mapping keys to rows, with zeros for missing keys. Shards are memory-mapped lazily."""
        shards: dict[int, _Shard] = {}

        def lookup_rows(keys: np.ndarray) -> np.ndarray:
            rows = np.empty((len(keys), self.width))
            positions = np.empty(len(keys), np.int64)
            offset = 0
            for shard_id, indices in _group_indices(
                keys & ((1 << self.shard_bits) - 1)
            ):
                if shard_id not in shards:
                    shards[shard_id] = _Shard(self.path(shard_id), self.width)
                rows[offset : offset + len(indices)] = shards[shard_id].find(
                    keys[indices]
                )
                positions[indices], offset = np.arange(
                    offset, offset + len(indices)
                ), offset + len(indices)
            return rows.take(positions, axis=0)

        return lookup_rows

    def by_section(self, keys: np.ndarray, min_sections: int) -> dict[int, np.ndarray]:
        """Return sorted distinct keys in section order, using at least ``min_sections`` if there are enough shards."""
        bits = min(
            (max(math.ceil(self.size / SECTION_BYTES), min_sections) - 1).bit_length(),
            self.shard_bits,
        )
        keys = np.sort(keys)
        keys = keys[find_run_starts(keys)]
        return {
            section: keys[indices]
            for section, indices in _group_indices(keys & ((1 << bits) - 1))
        }

    def path(self, shard_id: int) -> str:
        """Return the file path of a shard."""
        return f"{self.folder}/shard-{shard_id:08d}.arrow"

    def opened(self, blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Decode blocks and return their concatenated keys and counts."""
        keys = [np.empty(0, np.uint64)]
        counts = [np.empty(0)]
        for block in blocks.drop_null().to_pylist():
            keys.append(_decode_keys(block["keys"], block["rows"]))
            counts.append(
                _decompress(block["counts"], 8 * block["rows"] * self.width).view(
                    np.float64
                )
            )
        return np.concatenate(keys), np.concatenate(counts).reshape(-1, self.width).T


def build_table(
    table: ShardedHashTable,
    blocks: DataFrame,
    summarize: Callable[[np.ndarray], Sequence[int]],
) -> tuple[ShardedHashTable, list[int]]:
    """Sum blocks by key and write the rounded counts. Return the table and ``summarize`` totals across shards."""

    def make_reaggregator(shift: int) -> Callable[[pa.Table], pa.Table]:
        return lambda group: pa.table(
            table.blocks(*table.opened(group), group["address"][0].as_py(), shift)
        )

    def write_group(group: pa.Table) -> pa.Table:
        keys, rows = _sum_by_key(*table.opened(group))
        rows = np.rint(rows, out=rows)
        stats = [
            _write_shard(table.path(group["address"][0].as_py()), keys, rows),
            *summarize(rows),
        ]
        return pa.table(
            {"figure": np.arange(len(stats)), "value": np.array(stats, np.int64)}
        )

    for shift in range(BITS_PER_SHUFFLE, table.shard_bits, BITS_PER_SHUFFLE):
        blocks = blocks.groupBy("address").applyInArrow(
            make_reaggregator(shift), table.BLOCKS
        )
    all_shards = blocks.sparkSession.range(1 << table.shard_bits).toDF("address")
    shards = blocks.unionByName(all_shards, allowMissingColumns=True).groupBy("address")
    with session_settings(blocks.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        totals = (
            shards.applyInArrow(write_group, "figure bigint, value bigint")
            .groupBy("figure")
            .sum("value")
            .collect()
        )
    size, *summary = (total for _, total in sorted(totals))
    return replace(table, size=size), summary


def map_with_lookups(
    texts: DataFrame,
    tables: Sequence[ShardedHashTable],
    extract_keys: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    process_chunk: Callable[[pa.RecordBatch, Sequence[Lookup]], pa.RecordBatch],
    schema: str,
    chunk_bytes: int,
) -> DataFrame:
    """Apply ``process_chunk`` to chunks of rows with a binary ``text`` column, passing one lookup per table.

    Small tables on a mounted file system are memory-mapped by the tasks that read the texts. For every other table,
    a chunk sends each section one compressed block of the distinct keys from ``extract_keys`` and receives their
    rows in the same order. A hot key is therefore shuffled only once per chunk, and responses contain no keys.
    """
    remote_ids = _select_remote_tables(tables)
    min_sections = 4 * texts.sparkSession.sparkContext.defaultParallelism

    def process_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = [table.lookup() for table in tables]
        return (
            process_chunk(chunk, lookups)
            for chunk in chunks(batches, "text", chunk_bytes)
        )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, payload in zip(
                batch["parcel"].to_pylist(), batch["contents"]
            ):
                keys = extract_keys(deserialize_chunk(payload))
                yield pa.RecordBatch.from_pylist(
                    [
                        dict(
                            parcel=chunk_id,
                            table=table_id,
                            section=section,
                            rows=len(section_keys),
                            block=_encode_keys(section_keys),
                        )
                        for table_id in remote_ids
                        for section, section_keys in tables[table_id]
                        .by_section(keys[table_id], min_sections)
                        .items()
                    ]
                )

    def process_with_responses(
        serialized_chunk: pa.Table, responses: pa.Table
    ) -> pa.Table:
        chunk = deserialize_chunk(serialized_chunk["contents"][0])
        keys = extract_keys(chunk)
        lookups = [table.lookup() for table in tables]
        for table_id in remote_ids:
            requested_keys = tables[table_id].by_section(keys[table_id], min_sections)
            table_mask = responses["table"].to_numpy() == table_id
            lookups[table_id] = _make_response_lookup(
                requested_keys, responses.filter(table_mask), tables[table_id].width
            )
        return pa.table(process_chunk(chunk, lookups))

    def fetch_responses(wave: DataFrame) -> DataFrame:
        requests = (
            wave.mapInArrow(build_requests, _MESSAGE_SCHEMA)
            .repartition(*_ROUTING_KEY)
            .sortWithinPartitions(*_ROUTING_KEY)
        )
        return stored(
            requests.mapInArrow(
                partial(_serve_lookup_requests, tables), _MESSAGE_SCHEMA
            )
        )

    if not remote_ids:
        return texts.mapInArrow(process_locally, schema)
    chunks_df = materialize_chunks(texts, chunk_bytes)
    waves = [
        chunks_df.where(f"pmod(hash(parcel), {NUM_TASK_WAVES}) = {wave}")
        for wave in range(NUM_TASK_WAVES)
    ]
    responses = reduce(DataFrame.union, map(fetch_responses, waves))
    return (
        chunks_df.groupBy("parcel")
        .cogroup(responses.groupBy("parcel"))
        .applyInArrow(process_with_responses, schema)
    )


def _select_remote_tables(tables: Sequence[ShardedHashTable]) -> list[int]:
    """Return the indices of tables that workers can't memory-map in full. The smallest tables get the budget first."""
    remaining_bytes, remote_ids = MAPPED_BYTES, []
    for table_id, table in sorted(enumerate(tables), key=lambda entry: entry[1].size):
        if table.size <= remaining_bytes and isinstance(
            _resolve_filesystem(table.folder)[0], fs.LocalFileSystem
        ):
            remaining_bytes -= table.size
        else:
            remote_ids.append(table_id)
    return remote_ids


def _serve_lookup_requests(
    tables: Sequence[ShardedHashTable], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the keys in each request with their rows. Requests are expected to be sorted by table and section."""
    get_lookup = lru_cache(maxsize=1)(
        lambda table_id, section: tables[table_id].lookup()
    )
    for batch in batches:
        routing_keys = (
            batch["section"].to_numpy() * len(tables) + batch["table"].to_numpy()
        )
        slice_starts = [
            row_slice.start
            for row_slice in chunk_slices(batch["rows"].to_numpy(), KEYS_AT_ONCE)
        ]
        for start, end in pairwise(
            [*np.union1d(find_run_starts(routing_keys), slice_starts), len(batch)]
        ):
            requests = batch[start:end].to_pylist()
            keys = [
                _decode_keys(request["block"], request["rows"]) for request in requests
            ]
            rows = get_lookup(requests[0]["table"], requests[0]["section"])(
                np.concatenate(keys)
            ).astype(np.uint64)
            blocks = map(
                _encode_numbers,
                np.split(rows, np.cumsum([len(request_keys) for request_keys in keys])),
            )
            yield pa.RecordBatch.from_pylist(
                [request | {"block": block} for request, block in zip(requests, blocks)]
            )


def _make_response_lookup(
    requested_keys: dict[int, np.ndarray], responses: pa.Table, width: int
) -> Lookup:
    blocks = dict(zip(responses["section"].to_pylist(), responses["block"].to_pylist()))
    values = [
        _decode_numbers(blocks[section], len(keys) * width)
        for section, keys in requested_keys.items()
    ]
    rows = np.concatenate(values, dtype=np.float64).reshape(-1, width)
    index = pd.Index(np.concatenate(list(requested_keys.values())))
    return lambda keys: rows.take(index.get_indexer(keys), axis=0)


class _Shard:
    """A memory-mapped shard file: the sorted entries, an index on their high bits, and the distinct rows."""

    def __init__(self, location: str, width: int):
        file_system, path = _resolve_filesystem(location)
        if isinstance(file_system, fs.LocalFileSystem):
            arrays = _memory_map_batch(path)
        else:
            with file_system.open_input_stream(
                path
            ) as remote_file, tempfile.NamedTemporaryFile() as local_copy:
                shutil.copyfileobj(remote_file, local_copy)
                local_copy.flush()
                arrays = _memory_map_batch(local_copy.name)
        self.entries, self.directory, rows = (
            column.values.to_numpy() for column in arrays
        )
        self.rows = rows.reshape(-1, width)
        self.steps = int(
            np.diff(self.directory, append=len(self.entries)).max()
        ).bit_length()

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the row for each key using a vectorized binary search."""
        code_mask = _code_mask(len(self.rows))
        prefixes = keys & ~code_mask
        positions = self.directory.take(
            (keys >> (65 - len(self.directory).bit_length())).view(np.int64)
        ).astype(np.int64)
        for power in reversed(range(self.steps)):
            positions += (
                self.entries.take(positions + (2**power - 1), mode="clip") < prefixes
            ) * 2**power
        codes = self.entries.take(positions, mode="clip") ^ prefixes
        return self.rows.take((codes * (codes <= code_mask)).view(np.int64), axis=0)


def _write_shard(location: str, keys: np.ndarray, rows: np.ndarray) -> int:
    """Write sorted keys with their rows and return the size in bytes. Idempotent, so retries are safe."""
    row_hashes = np.zeros(len(keys), np.uint64)
    for counts in rows.T:
        row_hashes = combine_hashes(row_hashes, counts.astype(np.uint64))
    codes, distinct_hashes = pd.factorize(row_hashes)
    # Row 0 is all zeros and is reserved for missing keys.
    distinct_rows = np.zeros((len(distinct_hashes) + 1, rows.shape[1]))
    representative_indices = np.empty(len(distinct_hashes), np.int64)
    representative_indices[codes] = np.arange(len(codes))
    distinct_rows[1:] = rows[representative_indices]
    key_mask = ~_code_mask(len(distinct_rows))
    entries = np.append(keys & key_mask | (codes + 1).astype(np.uint64), key_mask)
    bits = max(1, len(keys).bit_length() - 4)
    directory = np.searchsorted(
        entries, np.arange(1 << bits, dtype=np.uint64) << (64 - bits)
    ).astype(np.int32)

    arrays = {"entries": entries, "directory": directory, "rows": distinct_rows.ravel()}
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    file_system, path = _resolve_filesystem(location)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)
    file_system.move(temp_path, path)
    return batch.nbytes


def _code_mask(num_rows: int) -> np.uint64:
    return np.uint64((1 << (num_rows - 1).bit_length()) - 1)


def _memory_map_batch(path: str) -> pa.RecordBatch:
    with pa.memory_map(path) as source:
        return pa.ipc.open_file(source).get_batch(0)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(location).scheme in ("", "file"):
        return fs.LocalFileSystem(), urlsplit(location).path
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _group_indices(numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value in an array of small integers, along with its indices in ascending order."""
    numbers = numbers.astype(np.min_scalar_type(numbers.max(initial=0)))
    order = np.argsort(numbers, kind="stable")
    for start, end in pairwise([*find_run_starts(numbers[order]), len(order)]):
        yield int(numbers[order[start]]), order[start:end]


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and one row of summed counts per key."""
    # sort is much faster than argsort, so presort with indices packed into the low bits, leaving argsort little work.
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    order = order[np.argsort(keys[order], kind="stable")]
    sorted_keys = keys[order]
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = np.cumsum(np.diff(sorted_keys, prepend=sorted_keys[:1]) != 0)
    sums = [np.bincount(group_ids, weights) for weights in counts]
    return sorted_keys[find_run_starts(sorted_keys)], np.stack(
        sums, axis=1, dtype=np.float64
    )


def _encode_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and compress sorted keys."""
    return _encode_numbers(np.diff(keys, prepend=np.uint64(0)))


def _decode_keys(block: bytes, count: int) -> np.ndarray:
    return np.cumsum(_decode_numbers(block, count))


def _encode_numbers(numbers: np.ndarray) -> bytes:
    """Compress 64-bit integers using byte stream splitting, which makes their many leading zero bytes contiguous."""
    return _compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T))


def _decode_numbers(block: bytes, count: int) -> np.ndarray:
    return (
        np.ascontiguousarray(_decompress(block, 8 * count).reshape(8, -1).T)
        .view(np.uint64)
        .ravel()
    )


def _compress(array: np.ndarray) -> bytes:
    return pa.compress(array, "zstd", asbytes=True)


def _decompress(block: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(block, size, "zstd", asbytes=True), np.uint8)
