"""Quality filtering using text statistics, two base rules, and a decision list learned from labelled documents."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm.arrays import (
    to_binary_array,
    combine_hashes,
    chunked_udf,
    hash_values,
    to_struct_array,
    segment_sums,
)
from wayfold.llm.decision_lists import Rule, first_matching_rule, learn_rules
from wayfold.llm.frames import pack_row, repartition_texts, text_bytes, unpack_row
from wayfold.llm.words import Words, bytes_isin

BASE_REJECT_PREDICATE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
REPEAT_WINDOW = 8
# Maximum number of labelled documents used to learn rules.
MAX_EXAMPLES = 20_000

# Maps each statistic name to the characters it counts.
COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_upper": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".!?",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_repeat_words",
    "n_stutters",
    "n_lines",
    "n_dup_lines",
    *COUNTED_CHARACTERS,
)
# Features available to rules besides the word count, as (numerator, denominator). The ratios are independent
# of text length, so rules learned from typical documents generalize to very long ones.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "stops_per_word": ("n_stops", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of ``STATISTICS`` for a column of UTF-8 bytes. Words are split on ASCII whitespace.

    ``word_chars`` counts code points. Lines without words are ignored, and ``n_dup_lines`` counts lines that
    duplicate an earlier one. ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once
    in the text, and ``n_stutters`` counts words identical to the previous word.
    """
    return chunked_udf(
        _compute_batch_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )(text)


def learn_quality_rules(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules that reject documents similar to those with ``quality`` 0 in ``labels_df``.

    Rules are fitted on a deterministic sample of at most ``max_examples`` labelled rows, excluding rows the
    base rules already reject. Null labels are ignored, and the lowest label is used if an id has several.
    Returns an empty list if there are no labels.
    """
    targets_df = (
        labels_df.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("bad"))
    )
    matched_df = targets_df.join(docs_df.select("doc_id").distinct(), "doc_id")
    sample_df = matched_df.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    examples_df = repartition_texts(docs_df.select("doc_id", "text")).join(
        F.broadcast(sample_df), "doc_id"
    )
    examples_df = examples_df.select(
        "bad", F.xxhash64("doc_id", "text").alias("draw"), _statistics_columns()
    )
    feature_cols = [column.alias(name) for name, column in _feature_columns().items()]
    train_df = (
        examples_df.where(f"NOT ({BASE_REJECT_PREDICATE})")
        .orderBy("draw")
        .limit(max_examples)
    )
    train_pdf = train_df.select("bad", *feature_cols).toArrow().to_pandas()
    return learn_rules(train_pdf.drop(columns="bad"), train_pdf.bad.to_numpy(bool))


def evaluate_quality(docs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``STATISTICS`` columns, ``base_failed``, ``rejected_by`` (the first matching learned rule) and ``kept``.

    ``base_failed`` flags texts with fewer than 20 words (including nulls) or more than 30% repeated words.
    """
    evaluated_df = _apply_quality_rules(docs_df, rules)
    return unpack_row(
        evaluated_df, **{name: F.col(name) for name in evaluated_df.columns[1:]}
    )


def filter_by_quality(docs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged. No join is required."""
    return unpack_row(_apply_quality_rules(docs_df, rules).where("kept"))


def _apply_quality_rules(docs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rule_cols = {
        "base_failed": F.expr(BASE_REJECT_PREDICATE),
        "rejected_by": first_matching_rule(rules, _feature_columns()),
    }
    evaluated_df = pack_row(
        repartition_texts(docs_df), _statistics_columns()
    ).withColumns(rule_cols)
    return evaluated_df.withColumn(
        "kept", F.expr("NOT base_failed AND rejected_by IS NULL")
    )


def _statistics_columns() -> Column:
    # Wrap the UDF in a generator so that it is evaluated once, however many filters reference the statistics.
    return F.inline(F.array(compute_text_statistics(text_bytes())))


def _feature_columns() -> dict[str, Column]:
    ratios = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {**ratios, "n_words": F.col("n_words")}


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    words = Words(texts)

    def count_bytes_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.byte_bounds))

    stats = {
        name: count_bytes_per_text(bytes_isin(words.data, chars.encode()))
        for name, chars in COUNTED_CHARACTERS.items()
    }
    stats["n_words"] = words.counts
    stats["word_chars"] = segment_sums(
        words.lengths, words.bounds
    ) - count_bytes_per_text(words.data >> 6 == 0b10)
    stats["n_repeat_words"] = segment_sums(_in_repeated_window(words), words.bounds)
    bigram_starts = words.window_starts(2)
    repeated_word_idx = bigram_starts[
        words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
    ]
    stats["n_stutters"] = np.bincount(
        words.owners[repeated_word_idx], minlength=len(texts)
    )
    stats["n_lines"], stats["n_dup_lines"] = _count_lines(words)
    return to_struct_array(**{name: stats[name] for name in STATISTICS})


def _flag_duplicates(
    hashes: np.ndarray, text_idx: np.ndarray, first_too: bool = False
) -> np.ndarray:
    """Return a mask of duplicate hashes within each text. First occurrences are flagged only if ``first_too``."""
    keys = pd.Series(combine_hashes(text_idx.astype(np.uint64), hashes))
    return keys.duplicated(keep=False if first_too else "first").to_numpy()


def _in_repeated_window(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    repeated_starts = starts[
        _flag_duplicates(
            words.window_hashes(REPEAT_WINDOW)[starts],
            words.owners[starts],
            first_too=True,
        )
    ]
    is_covered = np.zeros(len(words), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    newline_positions = np.flatnonzero(words.data == ord("\n"))
    # Each newline becomes its own segment, which is then dropped like any other line without words.
    line_bounds = np.unique(
        np.concatenate([words.byte_bounds, newline_positions, newline_positions + 1])
    )
    first_word_idx = np.searchsorted(words.starts, line_bounds)
    nonblank_lines = np.flatnonzero(np.diff(first_word_idx))
    text_idx = words.owners[first_word_idx[nonblank_lines]]
    is_duplicate = _flag_duplicates(
        hash_values(to_binary_array(words.data, line_bounds).take(nonblank_lines)),
        text_idx,
    )
    return tuple(
        np.bincount(indices, minlength=len(words.counts))
        for indices in (text_idx, text_idx[is_duplicate])
    )
