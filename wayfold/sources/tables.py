"""Input table schemas, and readers that validate and cast their columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_POI_COLUMN_TYPES = {
    "poi_id": "string",
    "poi_order": "bigint",
    "poi_lat": "string",
    "poi_lon": "string",
}
_LINE_COLUMN_TYPES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

TABLE_COLUMN_TYPES = {
    "requests": {
        "request_id": "bigint",
        "ts": "string",
        "lat": "string",
        "lon": "string",
        "device_id": "bigint",
        "city": "string",
        "agent": "string",
        "logged_at": "timestamp_ntz",
    },
    "request_lines": _LINE_COLUMN_TYPES,
    "export_lines": _LINE_COLUMN_TYPES,
    "pois": _POI_COLUMN_TYPES,
    "poi_lines": {"line_no": "bigint", "line_text": "string"},
    "poi_catalog": _POI_COLUMN_TYPES,
    "poi_changes": {
        "change_id": "bigint",
        "poi_id": "string",
        "change_kind": "string",
        "poi_lat": "string",
        "poi_lon": "string",
        "changed_at": "timestamp_ntz",
    },
    "task_list": {"task_id": "bigint"},
    "task_edges": {"src": "bigint", "dst": "bigint"},
    "task_jobs": {
        "job_id": "bigint",
        "start_id": "bigint",
        "goal_id": "bigint",
        "asked_at": "timestamp_ntz",
    },
    "task_runs": {
        "run_event_id": "bigint",
        "task_id": "bigint",
        "run_state": "string",
        "event_at": "timestamp_ntz",
    },
    "task_bundles": {
        "bundle_id": "bigint",
        "question_text": "string",
        "task_ids_text": "string",
        "relations_text": "string",
    },
}


class InputError(ValueError):
    """Raised when an input is missing, lacks a required column, or arrives out of order."""


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table (by default all declared columns), cast to their declared types."""
    column_types = TABLE_COLUMN_TYPES[table]
    return read_columns(
        spark,
        data_dir,
        table,
        {column: column_types[column] for column in columns or column_types},
    )


def read_columns(
    spark: SparkSession, data_dir: str, table: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read columns of any table, cast to the given SQL types."""
    path = get_table_path(data_dir, table)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        raise InputError(
            f"Input table '{table}' is missing or unreadable at {path}."
        ) from error
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise InputError(
            f"Input table '{table}' at {path} lacks the column(s) {', '.join(missing)}."
        )
    return df.selectExpr(
        *[
            f"CAST({column} AS {sql_type}) AS {column}"
            for column, sql_type in columns.items()
        ]
    )
