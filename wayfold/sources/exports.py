"""Reader for CSV request logs with varying schemas, where each file is parsed using its own header."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.functions.columns import with_columns_evaluated_once
from wayfold.functions.parsing import split_csv_line
from wayfold.operators.skew import join_skewed
from wayfold.sources.line_files import read_lines
from wayfold.sources.tables import InputError
from wayfold.workspace import materialize

# Required columns, mapped to their CSV header names.
REQUEST_HEADERS = {"ts": "TimeSt", "lat": "Latitude", "lon": "Longitude"}
# Limit on distinct extra columns across all files; a wider merged schema would be unusable.
MAX_COLUMNS = 2000


class ExportFiles:
    """The CSV exports under a path. A file is accepted if its header has each of ``REQUEST_HEADERS`` exactly once.

    Header names are stripped of quotes, surrounding spaces and a leading BOM, and matched ignoring ASCII case.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.lines = read_lines(spark, path)
        header_names = split_csv_line(
            F.regexp_replace("line_text", r"\A\uFEFF", ""), trimmed=True
        )
        headers = with_columns_evaluated_once(
            self.lines.filter("is_header"), names=header_names
        )
        # Identify a column by its name and occurrence index, since a header can contain duplicate names.
        occurrence_sql = (
            "size(filter(slice(names, 1, place), earlier -> earlier = name))"
        )
        columns = F.expr(
            f"transform(names, (name, place) -> struct(place, struct(name, {occurrence_sql} AS repeat) AS id))"
        )
        required_positions = [
            F.filter(columns, _name_matches(header))["place"].alias(f"{column}_places")
            for column, header in REQUEST_HEADERS.items()
        ]
        extra_columns = F.filter(
            columns,
            lambda column: ~_name_matches("|".join(REQUEST_HEADERS.values()))(column),
        )
        header_errors = [
            F.expr(
                f"CASE size({column}_places) WHEN 0 THEN 'lacks {name}' WHEN 1 THEN NULL ELSE 'repeats {name}' END"
            )
            for column, name in REQUEST_HEADERS.items()
        ]
        header = F.col("line_text").alias("header")
        layouts = headers.select(
            "file_path",
            "file_name",
            header,
            *required_positions,
            extra_columns.alias("others"),
        )
        self.layouts = materialize(
            layouts.withColumn("reason", F.concat_ws(", ", *header_errors))
        )
        self.accepted = self.layouts.filter("reason = ''").drop(
            "file_name", "header", "reason"
        )

    def rejected(self) -> DataFrame:
        """Return each rejected file with its header and rejection reason."""
        return (
            self.layouts.filter("reason != ''")
            .select("file_name", "header", "reason")
            .distinct()
        )

    def sightings(self) -> DataFrame:
        """Return untrimmed ``ts``, ``lat`` and ``lon`` for each accepted file's data lines; null if empty or missing."""
        return self._requests().select(*REQUEST_HEADERS)

    def with_all_columns(self, reserved: Iterable[str] = ()) -> DataFrame:
        """Return the required columns, ``file_name``, ``other_fields`` and every file's extra columns as strings.

        ``other_fields`` lists a line's non-null extra fields as name=value, joined by "|". A column whose
        name is empty, ``reserved`` or already used gets a numeric suffix. Fields beyond the header are ignored.
        """
        column_ids = (
            self.accepted.select(F.inline("others.id")).distinct().take(MAX_COLUMNS + 1)
        )
        if len(column_ids) > MAX_COLUMNS:
            raise InputError(
                f"The request files have over {MAX_COLUMNS} different columns between them."
            )
        base_columns = [*REQUEST_HEADERS, "file_name", "other_fields"]
        used_names = {name.lower() for name in (*base_columns, *reserved)}
        extra_columns = []
        for name, occurrence in sorted(column_ids):
            candidates = chain(
                [name], (f"{name or 'unnamed'}_{suffix}" for suffix in count(1))
            )
            alias = next(
                candidate
                for candidate in candidates
                if candidate and candidate.lower() not in used_names
            )
            used_names.add(alias.lower())
            column_id = F.struct(
                F.lit(name).alias("name"), F.lit(occurrence).alias("repeat")
            )
            index = F.array_position("others.id", column_id).cast("int") - 1
            extra_columns.append(_get_field(F.get("others.place", index)).alias(alias))
        pairs = F.transform(
            "others",
            lambda column: F.concat(
                column["id"]["name"], F.lit("="), _get_field(column["place"])
            ),
        )
        return (
            self._requests()
            .withColumn("other_fields", F.array_join(pairs, "|"))
            .select(*base_columns, *extra_columns)
        )

    def _requests(self) -> DataFrame:
        lines = self.lines.filter("NOT is_header").select(
            "file_path", "file_name", "line_text"
        )
        lines = join_skewed(lines, self.accepted, ["file_path"], stored=True)
        parsed = with_columns_evaluated_once(lines, fields=split_csv_line("line_text"))
        return parsed.withColumns(
            {
                column: _get_field(F.get(f"{column}_places", 0))
                for column in REQUEST_HEADERS
            }
        )


def _name_matches(pattern: str) -> Callable[[Column], Column]:
    return lambda column: column["id"]["name"].rlike(rf"(?i)\A(?:{pattern})\z")


def _get_field(index: Column) -> Column:
    value = F.get("fields", index)
    return F.when(value != "", value)
