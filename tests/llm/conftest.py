"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CLASHING_COLUMNS
from wayfold.sources.tables import get_table_path


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a factory that builds a documents DataFrame from ``(doc_id, text)`` rows, plus extra columns that operators must tolerate."""

    def create_docs_df(rows):
        ids, texts = zip(*rows) if rows else ((), ())
        table = pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
        extra_columns = [F.lit("mine").alias(name) for name in CLASHING_COLUMNS]
        return spark.createDataFrame(table).select(
            "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("tags")
        )

    return create_docs_df


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return a function that reads selected columns of a sample table as a list of tuples."""

    def read_rows(table="documents", columns=("doc_id", "text"), data_dir=sample_dir):
        return list(
            zip(
                *pq.read_table(get_table_path(data_dir, table), columns=list(columns))
                .to_pydict()
                .values()
            )
        )

    return read_rows
