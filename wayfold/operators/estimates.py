"""Approximate aggregations based on sketches and samples of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.cleaning import LOCATION_KEYS
from wayfold.operators.ranking import top_n_per_group
from wayfold.operators.skew import join_skewed
from wayfold.workspace import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Log2 of the number of HyperLogLog buckets, for a standard error of about 1%.
SKETCH_PRECISION = 13
LOCATION_BUCKETS = 1 << 14
# Samples are drawn from about 2 * sample size + this many candidates. The probability of too few is below 1e-30.
SAMPLE_MARGIN = 100


def estimate_distance_quantiles(
    labelled: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Compute each POI's request count and approximate distance quantiles, accurate to within ``rank_error``."""
    poi_stats = (
        labelled.filter("poi_id IS NOT NULL")
        .groupBy("poi_id")
        .agg(
            F.count("*").alias("request_count"),
            F.percentile_approx(
                "distance", list(QUANTILES.values()), int(1 / rank_error)
            ).alias("quantiles"),
        )
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    return poi_stats.selectExpr("poi_id", "request_count", *quantile_exprs)


def build_reach_sketches(labelled: DataFrame) -> DataFrame:
    """Build row counts and mergeable HyperLogLog sketches of devices and raw locations, per POI and log date."""
    grouped = labelled.filter("poi_id IS NOT NULL").groupBy(
        "poi_id", F.col("logged_at").cast("date").alias("log_date")
    )
    return grouped.agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("device_id", SKETCH_PRECISION).alias("devices"),
        F.hll_sketch_agg(F.xxhash64(*LOCATION_KEYS), SKETCH_PRECISION).alias(
            "locations"
        ),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct devices and locations per POI, for each day and overall (``all``)."""
    periods = sketches.selectExpr(
        "*", "explode(array(CAST(log_date AS string), 'all')) AS period"
    )
    return periods.groupBy("poi_id", "period").agg(
        F.sum("row_count").alias("row_count"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("devices", "locations")
        ],
    )


def find_hot_locations(requests: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the raw locations that account for at least ``min_share`` of the rows with a location, with row counts.

    The first scan counts rows per hash bucket. A location can be hot only if its bucket is, and at most
    ``1 / min_share`` buckets are, so the second scan shuffles only a small fraction of the distinct locations.
    """
    bucketed = (
        requests.select(*LOCATION_KEYS)
        .dropna()
        .withColumn("bucket", F.pmod(F.xxhash64(*LOCATION_KEYS), LOCATION_BUCKETS))
    )
    bucket_counts = materialize(bucketed.groupBy("bucket").count())
    is_hot = F.col("count") >= min_share * (
        bucket_counts.agg(F.sum("count")).first()[0] or 0
    )
    candidates = bucketed.join(
        F.broadcast(bucket_counts.filter(is_hot)), "bucket", "left_semi"
    )
    return (
        candidates.groupBy(*LOCATION_KEYS)
        .count()
        .filter(is_hot)
        .withColumnRenamed("count", "row_estimate")
    )


def sample_per_poi(labelled: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Sample each POI's requests uniformly, adding a ``weight`` for the number of requests each row represents.

    The requests with the lowest id hashes are selected, so the sample is deterministic. Rows are prefiltered
    by a hash threshold derived from the POI's request count, so only a few hundred per POI are sorted.
    """
    requests = materialize(
        labelled.filter("poi_id IS NOT NULL").select("poi_id", "request_id", "distance")
    )
    with_counts = join_skewed(
        requests, requests.groupBy("poi_id").count(), ["poi_id"], counted_in="count"
    )
    uniform_hash = F.xxhash64(F.lit(seed), "request_id") / 2.0**64 + 0.5
    candidates = with_counts.filter(
        uniform_hash * F.col("count") <= 2 * size + SAMPLE_MARGIN
    )
    sampled = top_n_per_group(
        candidates, ["poi_id"], [uniform_hash, "request_id"], size
    )
    return sampled.selectExpr(
        *requests.columns, f"count / least(count, {size:d}) AS weight"
    )
