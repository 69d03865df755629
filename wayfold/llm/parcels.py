"""Serialize chunks of texts as single compressed rows, for jobs that need to re-read exactly the same chunk."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.llm.arrays import chunks
from wayfold.llm.frames import stored
from wayfold.session import session_settings

# By default Parquet buffers 100 rows before checking the page size, and it reads a whole row group at once.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 * 2**20),
}


def materialize_chunks(texts_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return one ``(contents, parcel)`` row per chunk of input rows. ``text`` must be non-null.

    The result is materialized, so each chunk's id (``parcel``) and rows are stable across downstream task retries.
    """

    def serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for chunk in chunks(batches, "text", chunk_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
                writer.write(chunk)
            yield pa.record_batch({"contents": [sink.getvalue().to_pybytes()]})

    with session_settings(texts_df.sparkSession, LARGE_ROW_PARQUET_OPTIONS):
        return stored(
            texts_df.mapInArrow(serialize_chunks, "contents binary").withColumn(
                "parcel", F.monotonically_increasing_id()
            )
        )


def deserialize_chunk(contents: pa.Scalar) -> pa.RecordBatch:
    """Deserialize a chunk's Arrow IPC bytes into a record batch."""
    return pa.ipc.open_stream(contents.as_buffer()).read_next_batch()
