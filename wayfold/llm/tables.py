"""Schemas and readers for the input tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfold.sources.tables import read_columns

CORPUS_COLUMNS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table, defaulting to all columns in its schema."""
    schema = CORPUS_COLUMNS[table]
    return read_columns(
        spark, data_dir, table, {column: schema[column] for column in columns or schema}
    )


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the id and text of every document."""
    return read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
