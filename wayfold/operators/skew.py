"""Skew-tolerant joins for tables in which a few hot keys account for many of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from wayfold.functions.columns import named
from wayfold.session import get_shuffle_partitions
from wayfold.workspace import materialize

# Broadcast thresholds for a join side: its row count, and the total bytes in its variable-length columns.
BROADCAST_ROWS = 250_000
BROADCAST_BYTES = 32 * 2**20
# A key with more rows than this is salted into buckets of about this size.
ROWS_PER_SALT = 50_000
# Caps the broadcast list of hot keys. Any key past the cap has under 1/10,000 of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000
# Expected number of sampled rows for a key right at the hot-key threshold.
SAMPLE_HITS = 50
# The Bloom filter consists of blocks of 64-bit words. Each key sets one bit in every word of its block, and
# this many keys per block gives a false positive rate of about 1%.
WORDS_PER_BLOCK = 7
KEYS_PER_BLOCK = 44
# Bounds on the size of the broadcast filter. It reaches its maximum, about 15 MB, at 11 million keys.
MIN_FILTER_BLOCKS = 2**12
MAX_FILTER_BLOCKS = 2**18


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys of a table and the number of salt buckets for each.

    Keys are identified by hash, so nulls need no special handling and a collision only salts an extra key.
    Salting affects the partitioning of a join, never its result.
    """

    keys: Sequence[str]
    salts: DataFrame | None

    @classmethod
    def counted(
        cls, counts_df: DataFrame, keys: Sequence[str], row_count: Column
    ) -> HotKeys:
        """Detect hot keys from a DataFrame with one row per key, using ``row_count`` as the key's frequency."""
        spark = counts_df.sparkSession
        num_salts = F.least(
            F.ceil(row_count / ROWS_PER_SALT), F.lit(4 * get_shuffle_partitions(spark))
        )
        hot_keys_df = counts_df.filter(row_count > ROWS_PER_SALT).select(
            F.xxhash64(*keys), num_salts.alias("salts")
        )
        salts_by_hash = dict(hot_keys_df.orderBy(F.desc("salts")).take(MAX_HOT_KEYS))
        table = pa.table(
            {"_hot": list(salts_by_hash), "_salts": list(salts_by_hash.values())}
        )
        return cls(keys, spark.createDataFrame(table) if salts_by_hash else None)

    @classmethod
    def sampled(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys from a sample, to avoid shuffling all keys."""
        fraction = min(1.0, SAMPLE_HITS / ROWS_PER_SALT)
        counts_df = (
            df.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(*keys)
            .agg(F.count("*").alias("_hits"))
        )
        return cls.counted(counts_df, keys, F.col("_hits") / fraction)

    def __bool__(self) -> bool:
        return self.salts is not None

    def scatter(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row one of its key's salts. The assignment is deterministic across task retries."""
        hashable_cols = [
            named(name)
            for name, dtype in df.dtypes
            if not dtype.startswith(("struct", "map"))
        ]
        return self._salted(
            df,
            salt_col,
            F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), "_salts"),
        )

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once for every salt of its key."""
        return self._salted(df, salt_col, F.expr("explode(sequence(0, _salts - 1))"))

    def flag(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key is hot."""
        return (
            self._salted(df, flag_col, F.col("_salts") > 1)
            if self
            else df.withColumn(flag_col, F.lit(False))
        )

    def _salted(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        if not self:
            return df
        joined_df = df.join(
            F.broadcast(self.salts), F.xxhash64(*self.keys) == F.col("_hot"), "left"
        )
        return (
            joined_df.fillna({"_salts": 1})
            .withColumn(output_col, value)
            .drop("_hot", "_salts")
        )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame to check whether it is within the broadcast row and byte thresholds."""
    variable_length_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    string_cols = [
        named(field.name).cast("string")
        for field in df.schema
        if isinstance(field.dataType, variable_length_types)
    ]
    row_count, size_bytes = df.agg(
        F.count("*"), F.sum(F.octet_length(F.concat_ws("", *string_cols)))
    ).first()
    return row_count <= BROADCAST_ROWS and (size_bytes or 0) <= BROADCAST_BYTES


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    counted_in: str | None = None,
    match_nulls: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with one row per join key.

    The lookup is materialized, unless ``stored`` says it already is, and its size is checked. A small
    lookup is broadcast; otherwise the hot keys are salted. ``counted_in`` names a lookup column with
    each key's row count, which avoids an extra scan to detect hot keys. With ``match_nulls``,
    the join uses null-safe equality.
    """
    lookup_df = lookup_df if stored else materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return _join_on_keys(df, F.broadcast(lookup_df), keys, how, match_nulls)
    hot_keys = (
        HotKeys.counted(lookup_df, keys, F.col(counted_in))
        if counted_in
        else HotKeys.sampled(df, keys)
    )
    salt_cols = ["_salt"] if hot_keys else []
    df = hot_keys.scatter(df, "_salt")
    lookup_df = hot_keys.replicate(lookup_df, "_salt")
    return _join_on_keys(df, lookup_df, [*keys, *salt_cols], how, match_nulls).drop(
        *salt_cols
    )


def join_many_to_many(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], stored: bool = False
) -> DataFrame:
    """Inner join two DataFrames that may have hot keys on either or both sides.

    ``left_df`` should be cheap to scan twice. ``right_df`` is materialized unless ``stored`` says it already is.
    """
    right_df = right_df if stored else materialize(right_df)
    if fits_broadcast(right_df):
        return left_df.join(F.broadcast(right_df), list(keys))
    left_hot_keys = HotKeys.sampled(left_df, keys)
    right_hot_keys = HotKeys.sampled(right_df, keys)
    salt_cols = [
        salt_col
        for salt_col, hot_keys in (
            ("_left_salt", left_hot_keys),
            ("_right_salt", right_hot_keys),
        )
        if hot_keys
    ]
    left_df = right_hot_keys.replicate(
        left_hot_keys.scatter(left_df, "_left_salt"), "_right_salt"
    )
    right_df = left_hot_keys.replicate(
        right_hot_keys.scatter(right_df, "_right_salt"), "_left_salt"
    )
    return left_df.join(right_df, [*keys, *salt_cols]).drop(*salt_cols)


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Bloom-filter ``df``, without shuffling it, to rows whose keys (including nulls) may be in ``keys_df``.

    Use this before joining a large table to a much smaller ``keys_df``, which is scanned twice. The filter uses
    about ten bits per row of ``keys_df``; once it reaches its maximum size, more keys raise the false positive rate.
    """
    num_blocks = min(
        max(keys_df.count() // KEYS_PER_BLOCK, MIN_FILTER_BLOCKS), MAX_FILTER_BLOCKS
    )
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    block_id = F.pmod("_key_hash", F.lit(num_blocks))
    bit_masks = {
        f"_word{i}": f"shiftleft(1L, (_key_hash >> {58 - 6 * i}) & 63)"
        for i in range(WORDS_PER_BLOCK)
    }
    word_aggs = [
        F.expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()
    ]
    blocks_df = (
        keys_df.select(key_hash).groupBy(block_id.alias("_block")).agg(*word_aggs)
    )
    might_contain = (block_id == F.col("_block")) & F.expr(
        " AND ".join(f"({word} & {mask}) != 0" for word, mask in bit_masks.items())
    )
    return (
        df.select("*", key_hash)
        .join(F.broadcast(blocks_df), might_contain)
        .drop("_key_hash", "_block", *bit_masks)
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that has fewer partitions than cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def _join_on_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
) -> DataFrame:
    if not match_nulls:
        return df.join(lookup_df, list(keys), how)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
