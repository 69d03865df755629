"""Detect license notices in documents using a set-similarity join between text blocks and notice templates.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A block is a paragraph
ending at a line with no words, so a notice can be line-wrapped or inside a comment. Blocks and templates
are tokenized into word bigrams, which ordinary prose is unlikely to match by chance.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm.arrays import chunked_udf, to_list_array, to_struct_array
from wayfold.llm.containment import containment_join
from wayfold.llm.frames import stored, text_bytes
from wayfold.llm.words import NON_ALPHANUMERIC_BYTES, Words
from wayfold.operators.skew import ensure_min_partitions

CONTAINMENT_THRESHOLD = 0.8

# (label, name) pairs for four license families. Every occurrence is reported.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
# (label, text) pairs of distinctive excerpts from well-known licenses and their notices.
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("all-rights-reserved", "All rights reserved"),
)

Notices = Sequence[tuple[str, str]]

_SCAN_SCHEMA = "n_words bigint, places array<struct<word: bigint, phrase: bigint>>, blocks array<array<bigint>>"


def scan_licenses(
    docs: DataFrame,
    templates: Notices = TEMPLATES,
    phrases: Notices = PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return ``(doc_id, n_words, places, matches)`` for every row. Both arrays are empty for null or empty text.

    ``places`` lists ``(word, label)`` for each exact phrase match, where ``word`` is a zero-based word offset.
    ``matches`` lists ``(label, containment)`` with the highest containment per label, wherever a block contains
    at least ``threshold`` of a template or phrase. Every notice must have at least two words.
    """
    notices = [*phrases, *templates]
    scanner = _LicenseScanner([text for _, text in notices], len(phrases))
    labels = F.lit([label for label, _ in notices])
    scanned = ensure_min_partitions(docs.select("doc_id", "text")).withColumn(
        "scan", chunked_udf(scanner.scan, _SCAN_SCHEMA)(text_bytes())
    )
    scanned = stored(
        scanned.select(
            "doc_id", "scan.*", F.monotonically_increasing_id().alias("number")
        )
    )

    pairs = containment_join(
        scanned.selectExpr("number", "explode(blocks) AS tokens"),
        scanner.token_sets,
        threshold,
    )
    pairs = pairs.withColumn("label", labels[F.col("template")])
    best_per_label = pairs.groupBy("number", "label").agg(
        F.max("containment").alias("containment")
    )
    matches = best_per_label.groupBy("number").agg(
        F.expr("sort_array(collect_list(struct(label, containment))) AS matches")
    )

    def add_label(occurrence: Column) -> Column:
        return F.struct(
            occurrence.word.alias("word"), labels[occurrence.phrase].alias("label")
        )

    return scanned.join(matches, "number", "left").select(
        "doc_id",
        "n_words",
        F.transform("places", add_label).alias("places"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


class _LicenseScanner:
    """Extracts phrase positions from texts, along with each block's bigrams that appear in any notice."""

    def __init__(self, notices: Sequence[str], phrase_count: int):
        words = Words(
            pa.array(notices, pa.string()), NON_ALPHANUMERIC_BYTES, ascii_lower=True
        )
        if not len(notices) or words.counts.min() < 2:
            raise ValueError(
                "There must be a notice, and each needs at least two words."
            )
        self.vocabulary = words.coded.dictionary
        # Word IDs start at 1; 0 is reserved for words that don't appear in any notice.
        word_ids = words.coded.indices.to_numpy().astype(np.int64) + 1
        encoded_notices = [word_ids[start:end] for start, end in pairwise(words.bounds)]
        bigrams = [self._pairs(notice[:-1], notice[1:]) for notice in encoded_notices]
        self.phrases = encoded_notices[:phrase_count]
        self.tokens = pd.Index(np.unique(np.concatenate(bigrams)))
        self.token_sets = [
            set(self.tokens.get_indexer(notice).tolist()) for notice in bigrams
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the word count, phrase positions and block token sets of each text."""
        words = Words(texts, NON_ALPHANUMERIC_BYTES, ascii_lower=True)
        word_ids = (
            pc.index_in(words.values, self.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
            + 1
        )
        occurrences = self._places(words, word_ids)
        blocks = self._blocks(words, word_ids)
        return to_struct_array(n_words=words.counts, places=occurrences, blocks=blocks)

    def _pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first * (len(self.vocabulary) + 1) + second

    def _places(self, words: Words, word_ids: np.ndarray) -> pa.Array:
        occurrences = [np.empty((0, 2), np.int64)]
        for phrase_id, phrase in enumerate(self.phrases):
            starts = np.flatnonzero(word_ids == phrase[0])
            starts = starts[
                starts + len(phrase) <= words.bounds[words.owners[starts] + 1]
            ]
            starts = starts[
                (word_ids[starts[:, None] + np.arange(len(phrase))] == phrase).all(
                    axis=1
                )
            ]
            occurrences.append(
                np.column_stack([starts, np.full(len(starts), phrase_id)])
            )
        starts, phrase_ids = np.unique(np.concatenate(occurrences), axis=0).T
        doc_indices = words.owners[starts]
        return to_list_array(
            doc_indices,
            len(words.counts),
            to_struct_array(word=starts - words.bounds[doc_indices], phrase=phrase_ids),
        )

    def _blocks(self, words: Words, word_ids: np.ndarray) -> pa.Array:
        line_starts = np.searchsorted(
            words.starts, np.flatnonzero(words.data == ord("\n"))
        )
        block_starts = np.union1d(
            words.bounds, line_starts[1:][line_starts[1:] == line_starts[:-1]]
        )
        starts = np.flatnonzero((word_ids[:-1] > 0) & (word_ids[1:] > 0))
        tokens = self.tokens.get_indexer(
            self._pairs(word_ids[starts], word_ids[starts + 1])
        )
        block_ids = np.searchsorted(block_starts, starts, "right") - 1
        is_valid = (tokens >= 0) & (starts + 1 < block_starts[block_ids + 1])
        block_ids, tokens = np.divmod(
            np.unique(block_ids[is_valid] * len(self.tokens) + tokens[is_valid]),
            len(self.tokens),
        )
        matched_blocks, dense_ids = np.unique(block_ids, return_inverse=True)
        token_sets = to_list_array(dense_ids, len(matched_blocks), tokens)
        return to_list_array(
            words.owners[block_starts[matched_blocks]], len(words.counts), token_sets
        )
