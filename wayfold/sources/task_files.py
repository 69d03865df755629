"""Read and parse task bundles: three text files holding a dependency question, task names and relations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators.skew import ensure_min_partitions

# File names in a bundle folder, keyed by the column that holds their contents.
BUNDLE_FILES = {
    "question_text": "question.txt",
    "task_ids_text": "task_ids.txt",
    "relations_text": "relations.txt",
}
# Line labels in the question file, keyed by item kind.
QUESTION_LABELS = {"start": "starting task", "goal": "goal task"}
NEWLINE_PATTERN = r"\r?\n"


def read_bundle_folders(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per folder at or under ``path`` that contains a bundle file, using its path as ``bundle_id``."""
    glob_pattern = "{" + ",".join(BUNDLE_FILES.values()) + "}"
    files = spark.read.text(
        path, wholetext=True, pathGlobFilter=glob_pattern, recursiveFileLookup=True
    ).select(
        F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("bundle_id"),
        "_metadata.file_name",
        "value",
    )
    text_columns = [
        F.max(F.when(files.file_name == name, files.value)).alias(column)
        for column, name in BUNDLE_FILES.items()
    ]
    return files.groupBy("bundle_id").agg(*text_columns)


def parse_bundles(bundles: DataFrame) -> DataFrame:
    """Parse each bundle into its ``bundle_id`` and ``items``, an array of (kind, item, next_item) structs.

    The kind is ``task``, ``edge``, ``start`` or ``goal``, or ``bad`` for a malformed line.
    """
    tasks = _parse_name_list("task", F.coalesce("task_ids_text", F.lit("")))
    edges = F.transform(_split_lines("relations_text"), _parse_relation_line)
    question_items = F.flatten(
        F.transform(_split_lines("question_text"), _parse_question_line)
    )
    return ensure_min_partitions(bundles).select(
        "bundle_id", F.concat(tasks, edges, question_items).alias("items")
    )


def explode_bundle_items(parsed_bundles: DataFrame) -> DataFrame:
    """Explode parsed bundles into one row per distinct item."""
    return (
        parsed_bundles.selectExpr("bundle_id", "inline_outer(items)")
        .filter("kind IS NOT NULL")
        .distinct()
    )


def _split_and_trim(text: Column, separator: str) -> Column:
    return F.array_remove(
        F.transform(F.split(text, separator), lambda token: F.trim(token)), ""
    )


def _split_lines(column: str) -> Column:
    return _split_and_trim(F.coalesce(column, F.lit("")), NEWLINE_PATTERN)


def _build_item(kind: str, item: Column, next_item: Column | None = None) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        item.alias("item"),
        F.lit(next_item).cast("string").alias("next_item"),
    )


def _parse_name_list(kind: str, names: Column) -> Column:
    return F.transform(
        _split_and_trim(names, f",|{NEWLINE_PATTERN}"),
        lambda name: _build_item(kind, name),
    )


def _parse_relation_line(line: Column) -> Column:
    has_single_arrow = F.length(line) - F.length(F.replace(line, F.lit("->"))) == 2
    is_valid = has_single_arrow & ~line.startswith("->") & ~line.endswith("->")
    src, dst = (F.trim(F.substring_index(line, "->", side)) for side in (1, -1))
    return F.when(is_valid, _build_item("edge", src, dst)).otherwise(
        _build_item("bad", line)
    )


def _parse_question_line(line: Column) -> Column:
    names = F.substr(line, F.instr(line, ":") + 1)
    label_matches = [
        F.when(line.rlike(rf"(?i)\A{label} *:"), _parse_name_list(kind, names))
        for kind, label in QUESTION_LABELS.items()
    ]
    return F.coalesce(*label_matches, F.array(_build_item("bad", line)))
