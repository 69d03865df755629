"""Jobs that run each operator over its full input table and return results small enough to store and compare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.llm import (
    decontamination,
    extraction,
    language_model,
    licenses,
    packing,
    quality,
    repeats,
    secret_scans,
    sharding,
    simhash,
)
from wayfold.llm.frames import text_bytes
from wayfold.llm.tables import read_corpus_table, read_texts

NUM_SHARDS = 40
# Selects the 20% of documents held out from language model training.
HOLDOUT_PREDICATE = "crc32(CAST(doc_id AS string)) % 5 <=> 1"


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards of nearly equal byte size."""
    sharded = sharding.assign_shards(
        read_texts(spark, data_dir).select(
            "doc_id",
            sharding.record_size().alias("size"),
            F.crc32(text_bytes()).alias("text_crc32"),
            F.xxhash64(text_bytes()).alias("key"),
        ),
        NUM_SHARDS,
        key=F.col("key"),
        size=F.col("size"),
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each piece."""
    capacity = packing.SequenceCapacity()
    pieces = packing.tokenize_into_pieces(
        read_texts(spark, data_dir), capacity.longest_piece
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and summarize the removed and remaining text per document."""
    return repeats.remove_repeats(read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0L) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "CAST(size(removed) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the number of matched items and the highest similarity."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read_texts(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "contaminated",
        "CAST(size(matches) AS bigint) AS n_items",
        "coalesce(array_max(matches.similarity), 0D) AS similarity",
        "array_join(CAST(matches.item_id AS array<string>), ',') AS items",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ID in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes and its highest template containment score."""
    return licenses.scan_licenses(read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(places) AS bigint) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(places.label, matches.label)), ',') AS labels",
        "if(size(places) > 0, 1D, coalesce(array_max(matches.containment), 0D)) AS score",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Count and locate the secrets in each document. If ``ledger_dir`` is set, reruns scan incrementally."""

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda x: x.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in secret_scans.BASE_RULES]
    scanned = secret_scans.SecretLedger(spark, ledger_dir).scan(
        read_texts(spark, data_dir)
    )
    return scanned.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Kneser-Ney trigram model trained on 80% of the corpus."""
    docs = read_texts(spark, data_dir)
    model = language_model.fit_model(docs.filter(f"NOT ({HOLDOUT_PREDICATE})"))
    return language_model.score_documents(docs, model).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.levels[0].tokens}L AS train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per document and apply both the fixed rules and rules learned from the labels."""
    docs = read_texts(spark, data_dir)
    rules = quality.learn_quality_rules(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.evaluate_quality(docs, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extraction.extract_text(pages, extraction.train_extractor(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS bigint) AS n_chars"
    )
