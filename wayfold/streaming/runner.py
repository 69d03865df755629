"""Utilities for reading input tables as streams and running streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfold.session import session_settings
from wayfold.sources.results import SnapshotTable
from wayfold.sources.tables import (
    TABLE_COLUMN_TYPES,
    InputError,
    read_table,
    get_table_path,
)
from wayfold.workspace import get_file_fingerprint, scratch_scope

# Target number of micro-batches for a backlog. More are used if a batch would exceed MAX_FILES_PER_BATCH.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
MIN_ROWS_PER_FILE = 20_000

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler, checkpoint location and ``result`` reader."""

    rows: DataFrame
    handle: Callable[[DataFrame, int], object]
    checkpoint: str
    result: Callable[[], DataFrame]

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. Arguments are passed to ``DataStreamWriter.trigger``."""
        spark = self.rows.sparkSession
        writer = self.rows.writeStream.outputMode("update").option(
            "checkpointLocation", self.checkpoint
        )
        writer = writer.trigger(**trigger_options) if trigger_options else writer
        with session_settings(spark, _get_state_store_defaults(spark)):
            return writer.foreachBatch(self._run_batch).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.handle(batch_df, batch_id)


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str],
    work_dir: str,
) -> DataFrame:
    """Read an input table as a stream with its declared schema, limiting the files per trigger.

    A directory is streamed in place regardless of its file count, so later runs pick up new files.
    A single-file table is split once into ``work_dir`` and must not change afterwards.
    """
    df = read_table(spark, data_dir, table_name, *columns)
    source_path = get_table_path(data_dir, table_name)
    split_table = SnapshotTable(spark, work_dir, f"_split_{table_name}")
    fingerprint = get_file_fingerprint(spark, source_path)
    if split_table.versions() and fingerprint not in split_table.versions():
        raise InputError(
            f"The file {source_path} has changed since this stream began. Use a new output folder, "
            "and deliver a table that grows as a folder of files."
        )
    if fingerprint is not None:
        if not split_table.versions():
            rows_per_batch = df.count() / BACKLOG_BATCHES
            files_per_batch = min(
                spark.sparkContext.defaultParallelism,
                1 + rows_per_batch // MIN_ROWS_PER_FILE,
            )
            split_table.replace(
                df,
                version=fingerprint,
                maxRecordsPerFile=math.ceil(rows_per_batch / files_per_batch),
            )
        source_path = split_table.versions()[fingerprint]
        df = split_table.read()
    schema = ", ".join(
        f"{name} {TABLE_COLUMN_TYPES[table_name][name]}" for name in columns
    )
    max_files_per_trigger = min(
        max(math.ceil(len(df.inputFiles()) / BACKLOG_BATCHES), 1), MAX_FILES_PER_BATCH
    )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_path)
    )


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], *value_columns: str
) -> DataFrame:
    """Emit each key once, in its first micro-batch, with the minimum of each value column in that batch.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas an aggregation
    combines them before the shuffle. A key is new if all its rows have the same batch timestamp.
    """
    aggregated_df = (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.expr("min(_batch_time) = max(_batch_time) AS _new"),
            *[F.min(name).alias(name) for name in value_columns],
        )
    )
    return aggregated_df.filter("_new").drop("_new")


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for the state store settings that are not already set on the session."""
    defaults = dict(STATE_STORE_CONFIG)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition has its own state store, and Spark's default count is too high for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
