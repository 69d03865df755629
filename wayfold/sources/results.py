"""Versioned result tables with atomic, idempotent writes.

Every write goes to a new version folder under the table's path, and is committed only once Spark has
written its ``_SUCCESS`` marker. Readers never see partial results, an interrupted run leaves the previous
version intact, and rewriting a version doesn't duplicate its rows. Nothing is ever deleted.
"""

from __future__ import annotations

import re
from collections.abc import Container, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayfold.functions.columns import named
from wayfold.operators.skew import bloom_prefilter
from wayfold.sources.tables import InputError
from wayfold.workspace import (
    SUCCESS_MARKER_OPTION,
    list_dir,
    create_dir,
    resolve_output_dir,
    path_exists,
    read_parquet_dirs,
)

# Compact the table into a full snapshot after this many upserts, to bound the number of folders merged on read.
UPSERTS_PER_REWRITE = 16

_SNAPSHOT_SUFFIX = "-whole"
_VERSION_FOLDER_PATTERN = re.compile(rf"v(\d+)-try(\d+)(?:{_SNAPSHOT_SUFFIX})?")

# Reports are TSV files with a header. Their schema is stored alongside them as an empty Parquet table.
_REPORT_CSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "escape": '"',
    "nullValue": "\N{EM DASH}",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_REPORT_SCHEMA_PATH = "_types/columns"

Schema = StructType | str | None


class _VersionedTable:
    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        name: str,
        schema: Schema = None,
    ):
        self.spark = spark
        self.path = f"{resolve_output_dir(spark, output_dir)}/{name}"
        self.schema = schema
        self._complete: set[str] = set()

    def versions(self, before: int | None = None) -> dict[int, str]:
        """Map each committed version to its folder, oldest first."""
        attempts = [
            (version, folder)
            for version, _, folder in self._attempts()
            if before is None or version < before
        ]
        unchecked = {folder for _, folder in attempts} - self._complete
        self._complete |= {
            folder
            for folder in unchecked
            if path_exists(self.spark, f"{folder}/_SUCCESS")
        }
        return {
            version: folder for version, folder in attempts if folder in self._complete
        }

    def _attempts(self) -> list[tuple[int, int, str]]:
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch, list_dir(self.spark, self.path)
        )
        return sorted(
            (int(match[1]), int(match[2]), f"{self.path}/{match[0]}")
            for match in matches
            if match
        )

    def _new_folder(self, version: int | None = None) -> str:
        attempts = self._attempts()
        if version is None:
            version = attempts[-1][0] + 1 if attempts else 0
        next_attempt = max(
            (
                attempt + 1
                for attempt_version, attempt, _ in attempts
                if attempt_version == version
            ),
            default=0,
        )
        return f"{self.path}/v{version:08d}-try{next_attempt}"

    def _write(
        self, rows: DataFrame, folder: str, file_format: str = "parquet", **options
    ) -> None:
        writer = rows.write.option(SUCCESS_MARKER_OPTION, "true")
        writer.save(folder, format=file_format, mode="append", **options)

    def _read(self, folders: Sequence[str], schema: Schema) -> DataFrame:
        if not folders and schema is None:
            raise InputError(f"Nothing has been written to {self.path} yet.")
        return read_parquet_dirs(self.spark, folders, schema)


class SnapshotTable(_VersionedTable):
    """A table whose latest version replaces all earlier ones."""

    def replace(
        self,
        rows: DataFrame,
        file_format: str = "parquet",
        version: int | None = None,
        **options,
    ) -> str:
        """Write the given version (by default the next one) and return its folder."""
        folder = self._new_folder(version)
        self._write(rows, folder, file_format, **options)
        return folder

    def replace_with_report(self, rows: DataFrame) -> str:
        """Write the next version as a TSV report and return its folder."""
        folder = self._new_folder()
        self._write(rows.limit(0), f"{folder}/{_REPORT_SCHEMA_PATH}")
        self._write(rows, folder, "csv", extension="txt", **_REPORT_CSV_OPTIONS)
        return folder

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version of a Parquet table, or the latest version below ``before``."""
        return self._read(list(self.versions(before).values())[-1:], self.schema)


class PartitionedTable(_VersionedTable):
    """A table partitioned by one column, where each partition is overwritten independently."""

    def replace(
        self, rows: DataFrame, column: str, values: Sequence[object] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows``, and those in ``values`` even if they are now empty."""
        folder = self._new_folder()
        for value in values:
            create_dir(self.spark, f"{folder}/for={value}")
        self._write(
            rows.withColumn("for", F.col(column)).hint("rebalance", "for"),
            folder,
            partitionBy="for",
        )

    def read(self) -> DataFrame:
        """Read the latest version of every partition."""
        latest_partitions = {
            name: f"{folder}/{name}"
            for folder in self.versions().values()
            for name in list_dir(self.spark, folder)
            if name.startswith("for=")
        }
        return self._read(list(latest_partitions.values()), self.schema)


class AppendTable(_VersionedTable):
    """An append-only table made up of numbered batches."""

    def append(self, rows: DataFrame, batch: int) -> DataFrame:
        """Write one batch and read it back."""
        folder = self._new_folder(batch)
        self._write(rows, folder)
        self.schema = rows.schema
        return self._read([folder], self.schema)

    def read(self, batches: Container[int] | None = None) -> DataFrame:
        """Read all rows, or only those of the given batches."""
        folders = [
            folder
            for batch, folder in self.versions().items()
            if batches is None or batch in batches
        ]
        return self._read(folders, self.schema)


class UpsertTable(_VersionedTable):
    """A keyed merge-on-read table. Each batch writes only changed rows, and reads return the latest row per key."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        name: str,
        keys: Sequence[str],
        schema: str | None = None,
    ):
        super().__init__(spark, output_dir, name, schema)
        self.keys = list(keys)

    def upsert(self, rows: DataFrame, batch: int | None = None) -> None:
        """Upsert rows, which must be unique by key, as the given batch (by default the next one)."""
        if batch is None:
            batch = max(self.versions(), default=-1) + 1
        rows = rows.withColumn("_batch", F.lit(batch).cast("bigint"))
        folder = self._new_folder(batch)
        previous_folders = self._live_folders(batch)
        if len(previous_folders) >= UPSERTS_PER_REWRITE:
            rows = self._newest(self._stored(previous_folders).unionByName(rows))
            folder = folder + _SNAPSHOT_SUFFIX
        self._write(rows, folder)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally limited to batches below ``before`` and to the keys in ``only``."""
        folders = self._live_folders(before)
        rows = self._stored(folders)
        columns = rows.drop("_batch").columns
        if only is not None:
            rows = bloom_prefilter(rows, only, self.keys)
            rows = rows.join(
                only,
                [rows[key].eqNullSafe(only[key]) for key in self.keys],
                "left_semi",
            )
        return (self._newest(rows) if len(folders) > 1 else rows).select(*columns)

    def _live_folders(self, before: int | None) -> list[str]:
        folders = list(self.versions(before).values())
        last_snapshot_index = max(
            (
                index
                for index, folder in enumerate(folders)
                if folder.endswith(_SNAPSHOT_SUFFIX)
            ),
            default=0,
        )
        return folders[last_snapshot_index:]

    def _stored(self, folders: Sequence[str]) -> DataFrame:
        return self._read(folders, self.schema and f"{self.schema}, _batch bigint")

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_values = [
            F.expr(f"max_by({name}, _batch) AS {name}")
            for name in rows.columns
            if name not in self.keys
        ]
        return rows.groupBy(*self.keys).agg(*latest_values)


def write_result(
    rows: DataFrame, output_dir: str | None, name: str, split_by: str | None = None
) -> DataFrame:
    """Write rows to the table ``name``, replacing any previous result, and read them back.

    If ``split_by`` is given, the output is partitioned by that column in a single pass.
    """
    spark = rows.sparkSession
    folder = SnapshotTable(spark, output_dir, name).replace(rows, partitionBy=split_by)
    return read_parquet_dirs(spark, [folder], rows.schema).select(
        *map(named, rows.columns)
    )


def get_result_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return the folder of a table's latest committed version, for reading it with external tools."""
    table = SnapshotTable(spark, output_dir, name)
    if not table.versions():
        raise InputError(f"Nothing has been written to {table.path} yet.")
    return max(table.versions().items())[1]


def read_result(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the latest committed result for ``name``, whether it is Parquet, a TSV report or plain text."""
    folder = get_result_path(spark, output_dir, name)
    if path_exists(spark, f"{folder}/{_REPORT_SCHEMA_PATH}"):
        return _read_report(
            spark, folder, spark.read.parquet(f"{folder}/{_REPORT_SCHEMA_PATH}").schema
        )
    is_text = any(file.endswith(".txt") for file in list_dir(spark, folder))
    return spark.read.load(folder, "text" if is_text else "parquet")


def write_text_report(rows: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write rows as a human-readable TSV report with a header, and read them back."""
    spark = rows.sparkSession
    return _read_report(
        spark,
        SnapshotTable(spark, output_dir, name).replace_with_report(rows),
        rows.schema,
    )


def _read_report(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return spark.read.csv(folder, schema=schema, multiLine=True, **_REPORT_CSV_OPTIONS)
