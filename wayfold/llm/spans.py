"""Byte ranges of texts: merging them, and cutting them out. Built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def merge_spans(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per text, with its ``(start, end)`` ranges as sorted ``spans`` that neither overlap nor touch."""
    in_order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = ranges.withColumn("opens", F.col("start") > reached).withColumn(
        "span", F.count_if("opens").over(in_order)
    )
    merged = numbered.groupBy(*keys, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return merged.groupBy(*keys).agg(spans.cast(SPANS_TYPE).alias("spans"))


def replace_spans(data: Column, spans: Column, filler: str = "") -> Column:
    """Binary data with each of the merged ``spans`` replaced by ``filler``."""
    starts = F.array_prepend(spans["end"], 0)

    def around_spans(whole: Column) -> Column:
        ends = F.array_append(spans["start"], F.length(whole))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substr(whole, start + 1, end - start).cast("string"),
        )

    # As the element of an array, the data is worked out once rather than once per span.
    kept = F.transform(F.array(data), around_spans)[0]
    return F.when(
        F.size(spans) > 0, F.array_join(kept, filler).cast("binary")
    ).otherwise(data)
