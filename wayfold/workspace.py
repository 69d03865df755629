"""Utilities for storing intermediate tables in the cluster's shared directory.

Writing Parquet there truncates lineage. Losing an executor then requires retrying only its running
tasks, and Spark plans downstream joins from actual file sizes instead of estimates.
"""

from __future__ import annotations

import tempfile
import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_scoped_resources: ContextVar[list | None] = ContextVar("made_in_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wayfold-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/wayfold-results/{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a unique scratch directory that is deleted when the application exits, and return its path."""
    scratch_dir = f"{get_shared_dir(spark)}/wayfold-scratch/{uuid.uuid4().hex}"
    file_system, path = _get_fs_and_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if (resources := _scoped_resources.get()) is not None:
        resources.append((file_system, path))
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so they don't accumulate in long-running jobs."""
    resources: list = []
    token = _scoped_resources.set(resources)
    try:
        yield
    finally:
        _scoped_resources.reset(token)
        for file_system, path in resources:
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def write_scratch(rows: DataFrame, partition_by: str | None = None) -> str:
    """Write a DataFrame as Parquet to a new scratch directory and return its path."""
    scratch_dir = create_scratch_dir(rows.sparkSession)
    rows.write.option(SUCCESS_MARKER_OPTION, "false").parquet(
        scratch_dir, mode="append", partitionBy=partition_by
    )
    return scratch_dir


def read_parquet_dirs(
    spark: SparkSession,
    directories: Sequence[str],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read Parquet directories into one DataFrame. ``directories`` may be empty if a schema is given."""
    if not directories:
        return spark.createDataFrame([], schema).limit(0)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*directories)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, so it is computed only once."""
    return read_parquet_dirs(rows.sparkSession, [write_scratch(rows)], rows.schema)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory on any Hadoop file system, or ``[]`` if it doesn't exist."""
    file_system, path = _get_fs_and_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def path_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def get_file_fingerprint(spark: SparkSession, location: str) -> int | None:
    """Return a checksum of a file's size and modification time, or ``None`` for a directory."""
    file_system, path = _get_fs_and_path(spark, location)
    status = file_system.getFileStatus(path)
    return (
        zlib.crc32(f"{status.getLen()} {status.getModificationTime()}".encode())
        if status.isFile()
        else None
    )


def create_dir(spark: SparkSession, directory: str) -> None:
    """Create a directory and any missing parents."""
    file_system, path = _get_fs_and_path(spark, directory)
    file_system.mkdirs(path)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
