"""Helpers for joining results back to input rows without column name collisions, and for materializing steps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators.skew import ensure_min_partitions
from wayfold.session import session_settings
from wayfold.workspace import (
    materialize,
    read_parquet_dirs,
    create_scratch_dir,
    scratch_scope,
)

# Composite join key. Both columns are non-null, and keys are equal only for rows with the same id and text.
ROW_KEY = ["key_id", "key_hash"]

# Without this setting, shuffle files stay on executor disks until their plan is garbage-collected.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Spark defaults to 64 MB per batch, and each task holds several copies off-heap.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def row_key_columns() -> list[Column]:
    """Return the expressions for a document's ``ROW_KEY`` columns."""
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(0)).alias("key_id"),
        F.xxhash64("text", doc_id).alias("key_hash"),
    ]


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def pack_row(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return df.select(F.struct("*").alias("row"), *extra_cols)


def unpack_row(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results`` as columns, replacing any with the same name."""
    row = F.col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return packed_df.select(row.alias("row")).select("row.*")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a size.

    The setting is not restored afterwards because Spark reads it only when a query executes.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def repartition_texts(docs: DataFrame) -> DataFrame:
    """Prepare documents for Python UDFs by limiting the Arrow batch size and partitioning across all cores."""
    limit_arrow_batch_size(docs.sparkSession)
    return ensure_min_partitions(docs)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared directory, clean up its upstream shuffle files, and read it back."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return materialize(df)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a step's result like ``stored``, then delete the step's intermediate tables."""
    output_dir = create_scratch_dir(spark)
    with scratch_scope(), session_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        result_df = step()
        result_df.write.parquet(output_dir, mode="append")
    return read_parquet_dirs(spark, [output_dir], result_df.schema)
