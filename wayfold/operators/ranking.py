"""Exact ranks and quantiles, computed without sorting a whole group in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.functions.columns import ColumnOrName
from wayfold.workspace import materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int = 1,
) -> DataFrame:
    """Return the first ``n`` rows of each group. Null keys form their own group.

    Spark applies the group limit within each input partition before the shuffle, so a hot key shuffles
    only ``n`` rows per partition. Putting the key hash first lets both sorts compare numbers
    instead of long strings with common prefixes.
    """
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    return (
        df.withColumn("_place", F.row_number().over(window))
        .filter(f"_place <= {n}")
        .drop("_place")
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add the inclusive running total of ``weight`` within each group, or the row number if no weight is given.

    Rows are range-partitioned. Each partition is summed independently and then offset by the totals
    of the preceding partitions.
    """
    increment = F.col(weight) if weight else F.lit(1)
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    totals_df = partitioned_df.groupBy(*keys, "_slice").agg(
        F.sum(increment).alias("_total")
    )
    if keys:
        offset = F.sum("_total").over(
            Window.partitionBy(*keys).orderBy("_slice")
        ) - F.col("_total")
        with_offset_df = partitioned_df.join(
            totals_df.select(*keys, "_slice", offset.alias("_shift")), [*keys, "_slice"]
        )
    else:
        with_offset_df = partitioned_df.withColumn(
            "_shift", _slice_offset(dict(totals_df.collect()))
        )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_offset_df.select(
        *df.columns,
        (F.col("_shift") + F.sum(increment).over(running_window)).alias(output_col),
    )


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float]:
    """Return linearly interpolated quantiles of a column's non-null values, or an empty list if it has none."""
    values_df = df.select(column).dropna()
    count = values_df.count()
    if not count:
        return []
    positions = [probability * (count - 1) for probability in probabilities]
    ranks = {round_fn(pos) for pos in positions for round_fn in (math.floor, math.ceil)}
    cumulative_df = with_running_total(
        values_df.groupBy(column).agg(F.count("*").alias("_tied")),
        "_end",
        [column],
        weight="_tied",
    )
    matches = cumulative_df.filter(
        " OR ".join(f"{rank} BETWEEN _end - _tied AND _end - 1" for rank in ranks)
    ).collect()
    value_by_rank = {
        rank: value
        for rank in ranks
        for value, tie_count, end in matches
        if end - tie_count <= rank < end
    }
    return [
        value_by_rank[math.floor(pos)]
        + pos % 1 * (value_by_rank[math.ceil(pos)] - value_by_rank[math.floor(pos)])
        for pos in positions
    ]


def _slice_offset(partition_totals: dict[int, int]) -> Column:
    offsets = accumulate(
        (
            partition_totals.get(index, 0)
            for index in range(max(partition_totals, default=0))
        ),
        initial=0,
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]")
