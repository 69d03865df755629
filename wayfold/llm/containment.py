"""Exact containment join between token sets, using prefix, length and positional filters."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Limits the size of the token counts collected to the driver and of the broadcast index.
MAX_TEMPLATE_TOKENS = 200_000


def containment_join(
    blocks_df: DataFrame, templates: Sequence[Collection[int]], threshold: float
) -> DataFrame:
    """Return (row, template) pairs where the row contains at least a ``threshold`` fraction of the template's tokens.

    The ``tokens`` column must hold zero-based token IDs that are distinct within a row and occur in some template.
    The result has the other input columns, the ``template`` index and the ``containment``. The input is scanned twice.

    Each set is sorted by ascending token frequency across all rows. Any pair with enough overlap must then
    share a token in the prefixes of both sets, so only the prefixes are joined.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    if not all(templates) or not 0 < sum(map(len, templates)) <= MAX_TEMPLATE_TOKENS:
        raise ValueError(
            f"Each template needs a token, and all together at most {MAX_TEMPLATE_TOKENS}."
        )
    token_counts = dict(
        blocks_df.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    vocabulary = range(max(map(max, templates)) + 1)
    tokens_by_frequency = sorted(
        vocabulary, key=lambda token: token_counts.get(token, 0)
    )
    token_ranks = sorted(vocabulary, key=tokens_by_frequency.__getitem__)

    ranked_templates = [
        sorted({token_ranks[token] for token in template}) for template in templates
    ]
    min_overlaps = [
        max(1, math.ceil(round(threshold * len(template), 9)))
        for template in ranked_templates
    ]
    template_sets = {
        "template": range(len(ranked_templates)),
        "_wanted": pa.array(ranked_templates, pa.list_(pa.int32())),
        "_needed": min_overlaps,
    }
    template_sets = blocks_df.sparkSession.createDataFrame(pa.table(template_sets))
    prefixes_df = template_sets.selectExpr(
        "template",
        "_needed",
        "size(_wanted) AS _size",
        "posexplode(slice(_wanted, 1, size(_wanted) - _needed + 1)) AS (_there, _token)",
    )

    rank_lookup = F.from_json(F.lit(str(token_ranks)), "array<int>")
    probes_df = blocks_df.filter(F.size("tokens") >= min(min_overlaps)).select(
        "*",
        F.explode(
            F.array(
                F.sort_array(F.transform("tokens", lambda token: rank_lookup[token]))
            )
        ).alias("_held"),
    )
    probes_df = probes_df.selectExpr(
        "*",
        f"posexplode(slice(_held, 1, size(_held) - {min(min_overlaps) - 1})) AS (_here, _token)",
    )
    length_filter = "size(_held) >= _needed"
    positional_filter = "least(size(_held) - _here, _size - _there) >= _needed"
    candidates_df = probes_df.join(F.broadcast(prefixes_df), "_token").filter(
        f"{length_filter} AND {positional_filter}"
    )
    # Verify each pair only at its first common token, which deduplicates pairs without a shuffle.
    unique_pairs_df = candidates_df.join(
        F.broadcast(template_sets.drop("_needed")), "template"
    ).filter("NOT arrays_overlap(slice(_held, 1, _here), _wanted)")
    verified_df = unique_pairs_df.withColumn(
        "_common", F.size(F.array_intersect("_held", "_wanted"))
    ).filter("_common >= _needed")
    return verified_df.select(
        *blocks_df.drop("tokens").columns,
        "template",
        F.expr("_common / _size AS containment"),
    )
