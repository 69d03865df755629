"""Vectorized helpers that process text batches as flat NumPy arrays to avoid per-byte or per-word Python loops."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Target chunk size for text processing. A single text is never split, even if it is larger.
CHUNK_BYTES = 2**20
HASH_SEED = 42
# 2**64 divided by the golden ratio: an odd multiplier with good bit mixing.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def chunk_slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence into slices whose total size exceeds ``target_size`` by at most their last element."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*find_run_starts(sizes_to_offsets(sizes)[:-1] // target_size), len(sizes)]
        )
    ]


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of about ``target_bytes`` of ``column``, which must not contain nulls."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in chunk_slices(
                pc.binary_length(batch[column]).to_numpy(), target_bytes
            )
        )


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to one chunk of texts at a time. Other columns stay in the JVM."""

    def apply(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts})
        return pa.concat_arrays(
            [func(chunk["text"]) for chunk in chunks([batch], "text")]
        )

    return F.arrow_udf(apply, return_type)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length arrays, one per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    parent_indices: np.ndarray, num_lists: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each binary value, bit-compatible with Spark's ``xxhash64``."""
    hashes = map(
        xxhash.xxh64_intdigest, values.to_numpy(zero_copy_only=False), repeat(HASH_SEED)
    )
    return np.fromiter(hashes, np.uint64, len(values))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the XXH64 hash of each byte range. Ranges may overlap."""
    byte_slices = map(
        memoryview(data).__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, byte_slices, repeat(HASH_SEED)),
        np.uint64,
        len(starts),
    )


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = first * np.uint64(GOLDEN_RATIO_64) + second
    mixed ^= mixed >> 32
    mixed *= np.uint64(GOLDEN_RATIO_64)
    return mixed ^ (mixed >> 29)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two parallel arrays: the range index and the position of each element."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values between each pair of consecutive offsets."""
    return np.diff(sizes_to_offsets(values)[offsets])
