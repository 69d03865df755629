"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the
full output of the previous stage. Every stage except the last preserves its input columns.

    spark-submit --conf spark.checkpoint.dir=<shared directory> corpus_pipeline.py <tables> <results>
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.llm import decontamination, packing, quality, secret_scans, simhash
from wayfold.llm.frames import materialize_step
from wayfold.llm.tables import read_corpus_table
from wayfold.session import build_session
from wayfold.sources.results import write_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a fixed rule (including null and empty texts) or a rule learned from ``labels``."""
    return quality.filter_by_quality(
        docs,
        quality.learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels")),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row of each cluster linked by SimHash (3-word shingles, Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and update ``n_chars``. No rows are dropped."""
    redacted_df = secret_scans.SecretLedger(spark).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    is_redacted = F.col("text").contains(secret_scans.REDACTION)
    return redacted_df.withColumn(
        "n_chars", F.when(is_redacted, text_length).otherwise(F.col("n_chars"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a 2048-token sequence."""
    capacity = packing.SequenceCapacity()
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(docs, capacity.longest_piece), capacity
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the training sequences."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("results", help="folder for the table training_sequences")
    args = parser.parse_args()
    pieces_df = run(build_session("wayfold corpus pipeline"), args.tables)
    write_result(
        packing.assemble_sequences(pieces_df), args.results, "training_sequences"
    )


if __name__ == "__main__":
    main()
