"""End-to-end tests that every stage's changes propagate to the packed sequences."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from wayfold.llm.frames import stored
from wayfold.llm.tokenizing import default_vocabulary_path
from wayfold.sources.tables import get_table_path

BENCHMARK_ITEM = generate_text(500, 25)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id + 100, 40 + doc_id)) for doc_id in range(12)
]
LOW_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id + 100, 45).replace(" ", "$$$ "))
    for doc_id in range(20, 32)
]
# The password below is a dummy test value.
SPECIAL_CASE_DOCS = [
    (40, CLEAN_DOCS[0][1].replace(" ", "\n")),
    (41, f"{generate_text(41, 30)} {BENCHMARK_ITEM}"),
    (42, f"{generate_text(42, 30)} password=madeup1"),
]


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "labels": (
            [
                (doc_id, int(doc_id < 20))
                for doc_id, _ in CLEAN_DOCS[:9] + LOW_QUALITY_DOCS[:9]
            ],
            "doc_id bigint, quality int",
        ),
        "benchmark": ([(1, BENCHMARK_ITEM)], "item_id bigint, text string"),
        "documents": (
            [],
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        ),
    }
    for name, rows_and_schema in tables.items():
        spark.createDataFrame(*rows_and_schema).write.parquet(
            get_table_path(data_dir, name)
        )
    return data_dir


def test_applies_all_stages_with_edge_case_rows(spark, corpus, tables_dir):
    docs = corpus(
        [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *SPECIAL_CASE_DOCS, *EDGE_CASE_ROWS]
    ).withColumn("n_chars", F.length("text"))
    expected_dtypes, dropped_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, stored(stage(spark, docs, tables_dir))
        assert docs.dtypes == expected_dtypes
        dropped_ids.append(
            {
                row.doc_id
                for row in input_docs.select("doc_id")
                .exceptAll(docs.select("doc_id"))
                .collect()
            }
        )
    assert dropped_ids == [{*range(20, 32), *range(-5, 0), None}, {40, -7}, {41}, set()]
    assert docs.filter("n_chars != length(text)").isEmpty()

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, tables_dir).collect()
    assert {piece.doc_id for piece in pieces} == {row.doc_id for row in docs.collect()}
    token_ids = next(
        np.frombuffer(piece.ids, "<u4")[:-1] for piece in pieces if piece.doc_id == 42
    )
    assert (
        Tokenizer.from_file(default_vocabulary_path()).decode(token_ids.tolist())
        == f"{generate_text(42, 30)} [REDACTED]"
    )


def test_empty_input(spark, tables_dir):
    assert corpus_pipeline.run(spark, tables_dir).isEmpty()
