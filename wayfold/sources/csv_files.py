"""Readers for request logs and POI lists stored as CSV files.

Each line is parsed independently, so an unclosed quote or other malformed input never affects the next line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.functions.columns import with_columns_evaluated_once
from wayfold.functions.parsing import split_csv_line, poi_coordinate, whole_number
from wayfold.operators.ranking import with_running_total
from wayfold.operators.skew import join_skewed
from wayfold.sources.line_files import read_lines
from wayfold.workspace import materialize

REQUEST_FIELDS = ("request_id", "ts", "device_id", "city", "lat", "lon")
POI_FIELDS = ("poi_id", "poi_lat", "poi_lon")


def scan_requests(spark: SparkSession, path: str) -> DataFrame:
    """Parse the request files under a path into one row per line, with a ``status`` and typed fields.

    The status is ``bad_shape`` if the line doesn't have exactly six fields, ``bad_id`` if its id is not
    an integer, and otherwise ``ok``. Valid rows have parsed fields, with timestamps and coordinates left
    as raw strings; invalid rows keep their ``line_text`` instead.
    """
    lines = _read_fields(spark, path, REQUEST_FIELDS)
    status = (
        F.when(F.col("fields").isNull(), "bad_shape")
        .when(whole_number("fields.request_id").isNull(), "bad_id")
        .otherwise("ok")
    )
    validated = lines.withColumn("status", status).selectExpr(
        "file_name",
        "status",
        "if(status = 'ok', fields, NULL) AS fields",
        "if(status = 'ok', NULL, line_text) AS line_text",
    )
    flattened = validated.select("file_name", "status", "fields.*", "line_text")
    return flattened.withColumns(
        {name: whole_number(name) for name in ("request_id", "device_id")}
    )


def scan_pois(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse a manually maintained file into POIs numbered in file order, and rejected lines with a ``reason``."""
    lines = _read_fields(spark, path, POI_FIELDS, trimmed=True)
    lines = lines.select(
        "line_text", F.struct("file_name", "place").alias("place"), "fields", "fields.*"
    )
    parse_error = F.expr(
        "CASE WHEN fields IS NULL THEN 'bad_shape' WHEN poi_id IS NULL THEN 'no_id' END"
    )
    lines = materialize(
        lines.withColumn("poi_id", F.expr("nullif(trim(poi_id), '')")).withColumn(
            "fault", parse_error
        )
    )
    first_occurrences = (
        lines.filter("fault IS NULL")
        .groupBy("poi_id")
        .agg(F.min("place").alias("first_place"))
    )
    validated = join_skewed(lines, first_occurrences, ["poi_id"], "left")
    validated = validated.withColumn(
        "reason",
        F.expr("coalesce(fault, if(place > first_place, 'repeated_id', NULL))"),
    )
    accepted = with_running_total(
        validated.filter("reason IS NULL"), "number", ["place"]
    ).select(
        "poi_id",
        (F.col("number") - 1).alias("poi_order"),
        poi_coordinate("poi_lat").alias("poi_lat"),
        poi_coordinate("poi_lon").alias("poi_lon"),
    )
    return accepted, validated.filter("reason IS NOT NULL").select(
        "line_text", "reason"
    )


def _read_fields(
    spark: SparkSession, path: str, field_names: Sequence[str], trimmed: bool = False
) -> DataFrame:
    """Parse data lines into a ``fields`` struct, which is null on a field count mismatch. Empty fields become null."""
    lines = with_columns_evaluated_once(
        read_lines(spark, path).filter("NOT is_header"),
        texts=split_csv_line("line_text", trimmed),
    )
    fields_sql = ", ".join(
        f"nullif(get(texts, {index}), '') AS {name}"
        for index, name in enumerate(field_names)
    )
    return lines.withColumn(
        "fields",
        F.expr(f"if(size(texts) = {len(field_names)}, struct({fields_sql}), NULL)"),
    )
