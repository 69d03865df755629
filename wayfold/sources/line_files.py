"""Read text files with a header line by line, and restore such files from an archive table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators.skew import join_skewed
from wayfold.sources.results import SnapshotTable

# Longer files are restored in multiple parts, so that a single task never has to write a whole large file.
LINES_PER_PART = 1_000_000
# Appended to a restored file's folder name, so that partition discovery never infers it as a number or null.
FOLDER_SUFFIX = ".parts"


def restore_files(lines: DataFrame, output_dir: str | None, name: str) -> str:
    """Write archived lines ``(file_name, line_no, line_text)`` as files, and return their folder.

    Each file is written as a folder of parts, and every part begins with the file's header.
    """
    parts = lines.withColumns(
        {
            "source": F.concat("file_name", F.lit(FOLDER_SUFFIX)),
            "part": F.expr(f"line_no DIV {LINES_PER_PART}"),
        }
    )
    first_lines = parts.filter("line_no = 1").select("source", "line_text")
    headers = join_skewed(
        parts.select("source", "part").distinct(), first_lines, ["source"], "left"
    )
    headers = headers.fillna({"line_text": ""}).withColumn("line_no", F.lit(1))
    rows = parts.filter("line_no != 1").select(*headers.columns).unionByName(headers)
    sorted_rows = (
        rows.repartition("source", "part")
        .sortWithinPartitions("source", "part", "line_no")
        .drop("line_no")
    )
    return SnapshotTable(lines.sparkSession, output_dir, name).replace(
        sorted_rows, "text", partitionBy=["source", "part"]
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the header and all non-blank lines of every file under a path as ``line_text``.

    Each row also has its ``file_name``, the ``file_path`` it was read from, an ``is_header`` flag,
    and ``place``, a sort key that preserves line order within the file.
    """
    lines = spark.read.text(path, lineSep="\n")
    file_name_sql = "_metadata.file_name"
    part_sql = "0"
    text_sql = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    if {"source", "part"} <= set(lines.columns):
        file_name_sql = f"left(source, length(source) - {len(FOLDER_SUFFIX)})"
        part_sql = "part"
        text_sql = "value"
    block_id = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    is_block_start = F.arrow_udf(
        _differs_from_previous, "boolean"
    ).asNondeterministic()(block_id)
    indexed_lines = lines.withColumn("opens_block", is_block_start).selectExpr(
        f"{file_name_sql} AS file_name",
        "_metadata.file_path",
        "opens_block AND _metadata.file_block_start = 0 AS is_header",
        f"array({part_sql}, _metadata.file_block_start, monotonically_increasing_id()) AS place",
        f"{text_sql} AS line_text",
    )
    return indexed_lines.filter("is_header OR trim(line_text) != ''")


def _differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    # Spark doesn't expose line numbers for text files, but a task reads each file block sequentially.
    previous = None
    for batch in batches:
        values = batch.to_numpy()
        yield pa.array(np.append(values[0] != previous, values[1:] != values[:-1]))
        previous = values[-1]
