"""Test helpers for writing small input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wayfold.sources.tables import TABLE_COLUMN_TYPES, get_table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Lowered thresholds that make small test inputs exercise the large-scale code paths.
TINY_LIMITS = {
    "wayfold.operators.skew.BROADCAST_ROWS": -1,
    "wayfold.operators.skew.ROWS_PER_SALT": 8,
    "wayfold.operators.labelling.SHORT_LIST_POIS": 0,
    "wayfold.operators.nearest.tiles.POIS_PER_TILE": 4,
    "wayfold.operators.nearest.tiles.POSITIONS_PER_GROUP": 20,
    "wayfold.operators.graph.propagation.BROADCAST_EDGES": -1,
    "wayfold.operators.graph.propagation.FEW_ACTIVE_ROWS": 8,
    "wayfold.operators.graph.ordering.LOCAL_LINKS": 6,
    "wayfold.operators.graph.components.EDGES_PER_CHUNK": 16,
    "wayfold.operators.graph.traversal.HUB_DEGREE": 3,
    "wayfold.operators.graph.planning.FEW_STARTS": 1,
    "wayfold.sources.line_files.LINES_PER_PART": 7,
}
NO_AUTO_TUNING_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
}


def to_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Convert rows to an Arrow table with the input table's declared schema."""
    schema = pa.schema(
        {
            name: ARROW_TYPES[dtype]
            for name, dtype in TABLE_COLUMN_TYPES[table_name].items()
        }
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, and short rows are padded with nulls."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_COLUMN_TYPES:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, ())),
            get_table_path(str(data_dir), table_name),
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as conn:
        # Disable spilling: a query that exceeds the memory limit is a bug and should fail rather than fill the disk.
        conn.execute("SET memory_limit = '4GB'")
        conn.execute("SET max_temp_directory_size = '0B'")
        for table_name in TABLE_COLUMN_TYPES:
            conn.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{get_table_path(data_dir, table_name)}'"
            )
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the input tables in `data_dir` and return its rows."""
    return run_sql(data_dir, sql)[1]


def assert_rows(result: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual = result.collect() if isinstance(result, DataFrame) else result
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame's columns and rows match the result of a DuckDB query."""
    columns, rows = run_sql(data_dir, sql)
    assert result.columns == columns
    assert_rows(result, rows)


def _sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
