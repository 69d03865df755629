"""Size-balanced sharding using sample-based range partitioning.

Records are ordered by (key, id). Quantile splitters from a size-weighted sample partition this order
into ranges much smaller than a shard. Exact range sizes are then computed, oversized ranges are
resampled and split again, and adjacent ranges are combined into shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.llm.frames import pack_row, stored, text_bytes, unpack_row
from wayfold.sources.results import SnapshotTable

# Per-record overhead in bytes, excluding the text.
RECORD_OVERHEAD = 16
RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 16
# Limits the splitters and samples collected to the driver. High shard counts get fewer ranges per shard (at least 4).
MAX_RANGES = 250_000

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_POSITION_DTYPE = np.dtype([("key", np.int64), ("tie", np.int64)])


def record_size() -> Column:
    """Return the size of a document's text in bytes, plus the record overhead."""
    return (F.length(text_bytes()) + RECORD_OVERHEAD).cast("bigint")


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add each record's ``shard`` and consecutive ``slot`` within it, both zero-based and ordered by (key, doc_id).

    ``key`` is an integer and defaults to a hash of the text, which shuffles the corpus and keeps identical
    texts adjacent. Records with the same key share a shard unless they overflow a range (a few percent of
    a shard). A shard's total ``size`` deviates from the mean by at most one such range or one record.
    A null key or id is treated as 0, and a size that is null or below 1 as 1. Rows with the same key and id
    always share a shard.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    packed_df = pack_row(
        df,
        F.coalesce(F.xxhash64(text_bytes()) if key is None else key, F.lit(0))
        .cast("bigint")
        .alias("key"),
        F.coalesce("doc_id", F.lit(0)).cast("bigint").alias("tie"),
        F.greatest(record_size() if size is None else size, F.lit(1))
        .cast("bigint")
        .alias("size"),
    )
    positions = stored(packed_df.drop("row"))
    total_size = positions.agg(F.sum("size")).first()[0] or 1
    num_ranges = max(min(num_shards * RANGES_PER_SHARD, MAX_RANGES), 4 * num_shards)
    splitters, ranges = _compute_balanced_ranges(positions, total_size / num_ranges)

    ranges["shard"] = (
        (ranges["size"].cumsum() - ranges["size"] / 2) * num_shards // total_size
    ).astype("int32")
    ranges["first_slot"] = ranges.groupby("shard")["rows"].cumsum() - ranges["rows"]
    shard_lookup = df.sparkSession.createDataFrame(
        pa.table(ranges[["range", "shard", "first_slot"]])
    )
    row_number = F.row_number().over(Window.partitionBy("range").orderBy("key", "tie"))
    numbered_df = (
        _with_range(packed_df, splitters)
        .withColumn("place", row_number)
        .join(F.broadcast(shard_lookup), "range", "left")
    )
    return unpack_row(
        numbered_df, shard=F.col("shard"), slot=F.col("first_slot") + F.col("place") - 1
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str | None, name: str = "shards"
) -> str:
    """Write the output of ``assign_shards`` partitioned by shard and sorted by slot, and return the parent directory."""
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "slot")
    return SnapshotTable(sharded_df.sparkSession, output_dir, name).replace(
        sorted_df, partitionBy="shard"
    )


def _compute_balanced_ranges(
    positions: DataFrame, target_size: float
) -> tuple[np.ndarray, pd.DataFrame]:
    """Return splitters and per-range statistics such that no splittable range exceeds twice the target size."""
    splitters = _compute_quantile_splitters(
        positions.selectExpr("*", "0 AS range", "true AS many_keys"), target_size, 0
    )
    seed = 0
    while True:
        splitters, seed = np.unique(splitters), seed + 1
        bucketed_df = _with_range(positions, splitters)
        stats_df = bucketed_df.groupBy("range").agg(
            F.sum("size").alias("size"),
            F.count("*").alias("rows"),
            F.expr("min(key) < max(key) AS many_keys"),
            F.expr("min(tie) < max(tie) AS many_ties"),
        )
        ranges = stats_df.toArrow().sort_by("range").to_pandas()
        oversized = ranges[
            (ranges["size"] > 2 * target_size) & (ranges.many_keys | ranges.many_ties)
        ]
        if oversized.empty:
            return splitters, ranges
        oversized_df = positions.sparkSession.createDataFrame(
            pa.table(dict(oversized[["range", "many_keys"]].items()))
        )
        grouped = bucketed_df.join(F.broadcast(oversized_df), "range").groupBy(
            "range", "many_keys", "key", "tie"
        )
        new_splitters = _compute_quantile_splitters(
            grouped.agg(F.sum("size").alias("size")), target_size, seed
        )
        splitters = np.concatenate([splitters, new_splitters])


def _compute_quantile_splitters(
    positions: DataFrame, target_size: float, seed: int
) -> np.ndarray:
    """Use a size-weighted sample to estimate splitters that divide each range into parts of about the target size.

    A range with ``many_keys`` is split only between keys. A key or position that exceeds the target size
    on its own gets a splitter on both sides.
    """
    bytes_per_sample = target_size / SAMPLES_PER_RANGE
    uniform_hash = F.xxhash64(F.lit(seed), "key", "tie") / 2.0**64 + 0.5
    sampled_df = positions.where(uniform_hash * bytes_per_sample <= F.col("size"))
    sample = sampled_df.groupBy(
        "range", "many_keys", "key", F.expr(f"if(many_keys, {_LOWEST}L, tie) AS tie")
    ).agg(F.sum(F.greatest("size", F.lit(bytes_per_sample))).alias("weight"))
    sample = sample.toArrow().to_pandas().sort_values(["key", "tie"])
    part_index = (
        sample.groupby("range").weight.cumsum() - sample.weight / 2
    ) // target_size
    is_heavy = sample.weight > target_size
    upper_bounds = [
        (key + 1, _LOWEST) if many_keys or tie == _HIGHEST else (key, tie + 1)
        for many_keys, key, tie in sample.loc[
            is_heavy, ["many_keys", "key", "tie"]
        ].itertuples(index=False)
    ]
    lower_bounds = sample.loc[
        is_heavy | (part_index.diff() != 0), ["key", "tie"]
    ].itertuples(index=False, name=None)
    return np.array(
        [
            *lower_bounds,
            *[position for position in upper_bounds if position[0] <= _HIGHEST],
        ],
        _POSITION_DTYPE,
    )


def _with_range(df: DataFrame, splitters: np.ndarray) -> DataFrame:
    broadcast_splitters = df.sparkSession.sparkContext.broadcast(splitters)

    @F.arrow_udf("bigint")
    def find_range_index(keys: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        positions = np.rec.fromarrays(
            [keys.to_numpy(), tiebreakers.to_numpy()], dtype=_POSITION_DTYPE
        )
        return pa.array(
            np.searchsorted(broadcast_splitters.value, positions, side="right")
        )

    return df.withColumn("range", find_range_index("key", "tie"))
