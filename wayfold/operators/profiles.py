"""Per-POI request counts and distance statistics, computed from labelled requests."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfold.functions.geometry import circle_density
from wayfold.operators.cleaning import (
    TIME_LOCATION_KEYS,
    TIME_KEYS,
    count_by_policy,
    count_by_time_location,
    keep_first,
)
from wayfold.operators.labelling import (
    label_by_great_circle,
    label_requests,
    label_with_runner_up,
    filter_located_pois,
)
from wayfold.operators.ranking import with_running_total
from wayfold.operators.skew import join_skewed
from wayfold.workspace import materialize

MOMENTS_SCHEMA = "request_count bigint, avg_distance double, squared_deviations double, radius double"
PROFILE_MEASURES = [
    "avg_distance",
    "stddev_distance",
    "radius",
    "request_count",
    "density",
]
COUNTED_POLICIES = ["none", "keep_first", "drop_suspicious"]
# Bins per doubling of distance in the log-scale histogram that narrows the search for an exact quantile.
BINS_PER_DOUBLING = 16


def compute_distance_moments(
    labelled_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute mergeable distance moments for each POI that has requests, in a single aggregation."""
    return (
        labelled_df.filter("poi_id IS NOT NULL")
        .groupBy(*group_cols, "poi_id")
        .agg(
            F.count("*").alias("request_count"),
            F.avg("distance").alias("avg_distance"),
            F.expr("var_pop(distance) * count(*) AS squared_deviations"),
            F.max("distance").alias("radius"),
        )
    )


def merge_moments(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge two DataFrames of distance moments, each with at most one row per key.

    Uses the pairwise variance update of Chan, Golub and LeVeque, which avoids the catastrophic
    cancellation of a naive sum of squares.
    """
    mean_correction_sql = "pow(max(avg_distance) - min(avg_distance), 2) * min(request_count) * max(request_count)"
    return (
        left_df.unionByName(right_df)
        .groupBy(*keys)
        .agg(
            F.sum("request_count").alias("request_count"),
            F.expr(
                "sum(avg_distance * request_count) / sum(request_count) AS avg_distance"
            ),
            F.expr(
                f"sum(squared_deviations) + {mean_correction_sql} / sum(request_count) AS squared_deviations"
            ),
            F.max("radius").alias("radius"),
        )
    )


def add_derived_measures(moments_df: DataFrame) -> DataFrame:
    """Add sample standard deviation and density columns to distance moments."""
    stddev = F.expr("sqrt(try_divide(squared_deviations, request_count - 1))")
    return moments_df.withColumns(
        {
            "stddev_distance": stddev,
            "density": circle_density("request_count", "radius"),
        }
    )


def profile_pois(labelled_df: DataFrame, pois_df: DataFrame) -> DataFrame:
    """Return one profile row per POI. All measures are null for a POI with no requests."""
    profiles_df = pois_df.join(
        add_derived_measures(compute_distance_moments(labelled_df)), "poi_id", "left"
    )
    return profiles_df.select("poi_id", "poi_lat", "poi_lon", *PROFILE_MEASURES)


def profile_by_policy(requests_df: DataFrame, pois_df: DataFrame) -> DataFrame:
    """Profile every POI under each cleaning policy, labelling each location once for all four policies."""
    locations_df = label_requests(count_by_policy(requests_df), pois_df)
    locations_df = materialize(
        locations_df.select(
            "request_id", *TIME_KEYS, *COUNTED_POLICIES, "poi_id", "distance"
        )
    )
    weighted_df = locations_df.unpivot(
        ["poi_id", "distance"], COUNTED_POLICIES, "policy", "weight"
    ).unionByName(
        keep_first(locations_df, TIME_KEYS).selectExpr(
            "poi_id", "distance", "'chained' AS policy", "1L AS weight"
        )
    )
    stats_df = (
        weighted_df.filter("weight > 0")
        .groupBy("policy", "poi_id")
        .agg(
            F.sum("weight").alias("request_count"),
            F.expr("sum(weight * distance) / sum(weight) AS avg_distance"),
            F.max("distance").alias("radius"),
        )
    )
    all_pairs_df = pois_df.select(
        F.explode(F.lit([*COUNTED_POLICIES, "chained"])).alias("policy"), "poi_id"
    )
    return all_pairs_df.join(stats_df, all_pairs_df.columns, "left").withColumn(
        "density", circle_density("request_count", "radius")
    )


def profile_by_great_circle(labelled_df: DataFrame, pois_df: DataFrame) -> DataFrame:
    """Profile POIs by great-circle distance in kilometres, counting requests reassigned from another planar label."""
    planar_df = labelled_df.selectExpr(
        "latitude", "longitude", "poi_id AS planar_poi_id"
    )
    return (
        label_by_great_circle(planar_df, pois_df)
        .filter("poi_id IS NOT NULL")
        .groupBy("poi_id")
        .agg(
            F.count("*").alias("request_count"),
            F.avg("distance").alias("avg_km"),
            F.max("distance").alias("radius_km"),
            circle_density(F.count("*"), F.max("distance")).alias("density_km2"),
            F.expr("count_if(poi_id != planar_poi_id) AS moved_in"),
        )
    )


def compute_trimmed_profiles(
    labelled_df: DataFrame, quantile: Fraction = Fraction(19, 20)
) -> DataFrame:
    """Profile each POI using only the requests within the exact ``quantile`` of its distances.

    A histogram locates the bin that contains the quantile, so only that bin needs sorting.
    """
    bin_sql = f"if(distance > 0, floor(log2(distance) * {BINS_PER_DOUBLING}), {-(2**31)}) AS bin"
    distances_df = materialize(
        labelled_df.filter("poi_id IS NOT NULL").selectExpr(
            "poi_id", "distance", bin_sql
        )
    )
    agg_exprs = [F.count("*").alias("requests"), F.sum("distance").alias("total")]
    # Window partitions stay small: the range of a double bounds the number of bins per POI.
    poi_window = Window.partitionBy("poi_id")
    preceding_window = poi_window.orderBy("bin").rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram_df = (
        distances_df.groupBy("poi_id", "bin")
        .agg(*agg_exprs)
        .select(
            "poi_id",
            "bin",
            F.col("requests").alias("bin_requests"),
            F.sum("requests").over(poi_window).alias("request_count"),
            F.coalesce(F.sum("requests").over(preceding_window), F.lit(0)).alias(
                "nearer_requests"
            ),
            F.coalesce(F.sum("total").over(preceding_window), F.lit(0)).alias(
                "nearer_total"
            ),
        )
    )
    rank_in_bin_sql = f"(request_count * {quantile.numerator} + {quantile.denominator - 1}) DIV {quantile.denominator} - nearer_requests"
    cutoff_bins_df = histogram_df.withColumn("wanted", F.expr(rank_in_bin_sql)).filter(
        "wanted BETWEEN 1 AND bin_requests"
    )
    candidates_df = (
        join_skewed(distances_df, cutoff_bins_df, ["poi_id", "bin"])
        .groupBy(*cutoff_bins_df.columns, "distance")
        .agg(*agg_exprs)
    )
    cumulative_df = with_running_total(
        candidates_df, "so_far", ["distance"], ["poi_id"], weight="requests"
    )
    trimmed_df = (
        cumulative_df.filter("so_far - requests < wanted")
        .groupBy("poi_id", "request_count")
        .agg(
            F.max("distance").alias("core_radius"),
            F.expr("max(nearer_requests + so_far) AS core_count"),
            F.expr(
                "(max(nearer_total) + sum(total)) / max(nearer_requests + so_far) AS core_avg_distance"
            ),
        )
    )
    return trimmed_df.withColumn(
        "core_density", circle_density("core_count", "core_radius")
    )


def find_farthest_requests(labelled_df: DataFrame) -> DataFrame:
    """Return each POI's farthest requests, including ties, without shuffling all its requests to one task."""
    distances_df = _materialize_distances(labelled_df)
    radii_df = distances_df.groupBy("poi_id").agg(F.max("distance").alias("distance"))
    return join_skewed(distances_df, radii_df, radii_df.columns, "left_semi").select(
        *distances_df.columns
    )


def find_distance_outliers(
    labelled_df: DataFrame, z_threshold: float = 3.0
) -> DataFrame:
    """Return the requests more than ``z_threshold`` standard deviations above their POI's mean distance."""
    distances_df = _materialize_distances(labelled_df)
    stats_df = distances_df.groupBy("poi_id").agg(
        F.count("*").alias("requests"),
        F.avg("distance").alias("mean"),
        F.expr(
            "if(min(distance) < max(distance), stddev_samp(distance), NULL) AS spread"
        ),
    )
    scored_df = join_skewed(
        distances_df, stats_df, ["poi_id"], counted_in="requests"
    ).selectExpr(
        "request_id",
        "poi_id",
        "distance",
        "try_divide(distance - mean, spread) AS z_score",
    )
    return scored_df.filter(F.col("z_score") > z_threshold)


def find_shadowed_pois(pois_df: DataFrame) -> DataFrame:
    """Return the POIs that can never be assigned a request, each with the first POI at the same coordinates."""
    located_df = filter_located_pois(pois_df)
    position_cols = ["poi_lat", "poi_lon"]
    first_pois_df = located_df.groupBy(*position_cols).agg(
        F.expr("min(struct(poi_order, poi_id)).poi_id AS shadowed_by"),
        F.count("*").alias("sharing"),
    )
    colocated_df = join_skewed(
        located_df,
        first_pois_df.filter("sharing > 1"),
        position_cols,
        counted_in="sharing",
    )
    return colocated_df.filter("poi_id != shadowed_by").select("poi_id", "shadowed_by")


def find_idle_pois(labelled_df: DataFrame, pois_df: DataFrame) -> DataFrame:
    """Return the POIs with no requests, each with a ``cause``: unreadable, shadowed or no_requests."""
    idle_df = pois_df.join(
        labelled_df.select("poi_id").distinct(), "poi_id", "left_anti"
    )
    return idle_df.join(find_shadowed_pois(pois_df), "poi_id", "left").selectExpr(
        "poi_id",
        "poi_lat",
        "poi_lon",
        """CASE WHEN poi_lat IS NULL OR poi_lon IS NULL THEN 'unreadable'
                WHEN shadowed_by IS NOT NULL THEN 'shadowed' ELSE 'no_requests' END AS cause""",
    )


def compute_closure_impact(points_df: DataFrame, pois_df: DataFrame) -> DataFrame:
    """Count each POI's requests by the POI they would move to if it closed, with the average extra distance."""
    nearest_two_df = label_with_runner_up(
        points_df.select("latitude", "longitude"), pois_df
    ).filter("next_poi_id IS NOT NULL")
    return nearest_two_df.groupBy("poi_id", "next_poi_id").agg(
        F.count("*").alias("request_count"),
        F.expr("avg(next_distance - distance) AS avg_extra_distance"),
    )


def compute_suspicious_share(requests_df: DataFrame, pois_df: DataFrame) -> DataFrame:
    """Compute each POI's raw row count, its suspicious row, group and device counts, and its suspicious share."""
    labelled_df = label_requests(count_by_time_location(requests_df), pois_df).filter(
        "poi_id IS NOT NULL"
    )
    # Only duplicated time-location keys are joined back, so aggregate the rest per POI before materializing.
    duplicate_keys = [
        F.expr(f"if(row_count > 1, {key}, NULL) AS {key}") for key in TIME_LOCATION_KEYS
    ]
    grouped = labelled_df.groupBy(
        "poi_id", F.expr("row_count > 1 AS repeated"), *duplicate_keys
    )
    counts_df = materialize(grouped.agg(F.sum("row_count").alias("rows")))
    duplicates_df = counts_df.filter("repeated")
    suspicious_df = join_skewed(
        requests_df,
        duplicates_df,
        TIME_LOCATION_KEYS,
        counted_in="rows",
        match_nulls=True,
        stored=True,
    )
    device_counts_df = suspicious_df.groupBy("poi_id").agg(
        F.count_distinct("device_id").alias("devices")
    )
    totals_df = counts_df.groupBy("poi_id").agg(
        F.sum("rows").alias("row_count"),
        F.expr("sum(if(repeated, rows, 0)) AS suspicious_rows"),
        F.count_if("repeated").alias("suspicious_groups"),
    )
    return totals_df.join(device_counts_df, "poi_id", "left").selectExpr(
        *totals_df.columns,
        "coalesce(devices, 0) AS suspicious_devices",
        "suspicious_rows / row_count AS suspicious_share",
    )


def _materialize_distances(labelled_df: DataFrame) -> DataFrame:
    return materialize(
        labelled_df.filter("poi_id IS NOT NULL").select(
            "poi_id", "request_id", "distance"
        )
    )
