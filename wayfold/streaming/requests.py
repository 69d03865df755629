"""Streaming jobs that maintain tables derived from the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions.parsing import device_time
from wayfold.operators.cleaning import TIME_LOCATION_KEYS
from wayfold.operators.labelling import PoiIndex, label_points, with_position
from wayfold.operators.profiles import (
    MOMENTS_SCHEMA,
    compute_distance_moments,
    merge_moments,
    add_derived_measures,
)
from wayfold.operators.scoring import DensityScale
from wayfold.sources.results import AppendTable, SnapshotTable, UpsertTable
from wayfold.streaming.runner import StreamJob, deduplicate_stream
from wayfold.workspace import materialize

LABEL_SCHEMA = "request_id bigint, poi_id string, distance double"
HOURLY_SCHEMA = f"poi_id string, hour_start timestamp_ntz, {MOMENTS_SCHEMA}"
TIME_LOCATION_SCHEMA = "ts string, lat string, lon string"
PROFILE_SCHEMA = f"poi_id string, {MOMENTS_SCHEMA}, stddev_distance double, density double, density_scaled double"
PROFILE_COLUMNS = [
    "poi_id",
    "request_count",
    "avg_distance",
    "stddev_distance",
    "radius",
    "density",
    "density_scaled",
]
# Maximum amounts by which a request's device time may lag or lead its logged_at time.
MAX_EVENT_DELAY = "INTERVAL 2 HOURS"
MAX_CLOCK_SKEW = "INTERVAL 10 MINUTES"


def build_label_stream(
    requests: DataFrame, index: PoiIndex, output_dir: str
) -> StreamJob:
    """Build a job that appends each request's nearest POI and distance to ``request_labels``."""
    labels_table = AppendTable(
        requests.sparkSession, output_dir, "request_labels", LABEL_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        labels_table.append(
            label_points(batch_df, index).select("request_id", "poi_id", "distance"),
            batch_id,
        )

    points_df = with_position(requests).select("request_id", "latitude", "longitude")
    return StreamJob(
        points_df, process_batch, f"{labels_table.path}/_checkpoint", labels_table.read
    )


def build_deduplication_stream(requests: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that appends the first occurrence of each time and location key to ``first_sightings``."""
    sightings_table = AppendTable(
        requests.sparkSession,
        output_dir,
        "first_sightings",
        f"{TIME_LOCATION_SCHEMA}, request_id bigint",
    )
    deduplicated_df = deduplicate_stream(requests, TIME_LOCATION_KEYS, "request_id")
    return StreamJob(
        deduplicated_df,
        sightings_table.append,
        f"{sightings_table.path}/_checkpoint",
        sightings_table.read,
    )


def build_suspicious_group_stream(requests: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that upserts duplicated time and location keys into ``suspicious_groups`` as their counts grow."""
    groups_df = requests.groupBy(*TIME_LOCATION_KEYS).agg(
        F.min("request_id").alias("first_request_id"),
        F.count("*").alias("row_count"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
    )
    duplicates_df = groups_df.filter("row_count > 1").selectExpr(
        "first_request_id", "* EXCEPT (first_request_id)"
    )
    alerts_table = UpsertTable(
        requests.sparkSession,
        output_dir,
        "suspicious_groups",
        TIME_LOCATION_KEYS,
        duplicates_df.schema.toDDL(),
    )
    return StreamJob(
        duplicates_df,
        alerts_table.upsert,
        f"{alerts_table.path}/_checkpoint",
        alerts_table.read,
    )


def build_profile_stream(
    requests: DataFrame, index: PoiIndex, output_dir: str
) -> StreamJob:
    """Build a job that maintains ``live_profiles`` from requests deduplicated by time and location.

    Each micro-batch's distance moments are merged into the stored ones. All scores are then
    recomputed, because a single POI can change the bounds of the density scale.
    """
    profiles_table = SnapshotTable(
        requests.sparkSession, output_dir, "live_profiles", PROFILE_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        moments_df = compute_distance_moments(
            label_points(with_position(batch_df), index)
        )
        stored_df = profiles_table.read(before=batch_id)
        merged_df = materialize(
            add_derived_measures(
                merge_moments(
                    moments_df, stored_df.select(*moments_df.columns), ["poi_id"]
                )
            )
        )
        profiles_table.replace(
            DensityScale.fit(merged_df).transform(merged_df).select(*stored_df.columns),
            version=batch_id,
        )

    def read_result() -> DataFrame:
        return profiles_table.read().select(*PROFILE_COLUMNS)

    return StreamJob(
        deduplicate_stream(requests, TIME_LOCATION_KEYS),
        process_batch,
        f"{profiles_table.path}/_checkpoint",
        read_result,
    )


def build_hourly_traffic_stream(
    requests: DataFrame, index: PoiIndex, output_dir: str
) -> StreamJob:
    """Build a job that upserts aggregates per POI and device-time hour into ``hourly_traffic``.

    Requests are deduplicated by ID. A request whose device time is unparseable, or too far from its
    own ``logged_at``, is appended to ``untimely_requests`` instead, regardless of arrival order.
    """
    spark = requests.sparkSession
    hourly_table = UpsertTable(
        spark, output_dir, "hourly_traffic", ["poi_id", "hour_start"], HOURLY_SCHEMA
    )
    untimely_table = AppendTable(spark, output_dir, "untimely_requests")
    fault_expr = f"""CASE WHEN sent_at IS NULL THEN 'unreadable' WHEN sent_at < logged_at - {MAX_EVENT_DELAY} THEN 'late'
                     WHEN sent_at > logged_at + {MAX_CLOCK_SKEW} THEN 'early' END AS fault"""
    hour_start_expr = "make_timestamp_ntz(year(sent_at), month(sent_at), day(sent_at), hour(sent_at), 0, 0) AS hour_start"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = materialize(
            batch_df.withColumn("sent_at", device_time("ts")).selectExpr(
                "*", fault_expr
            )
        )
        untimely_table.append(flagged_df.filter("fault IS NOT NULL"), batch_id)
        valid_df = with_position(flagged_df.filter("fault IS NULL")).selectExpr(
            "latitude", "longitude", hour_start_expr
        )
        moments_df = materialize(
            compute_distance_moments(label_points(valid_df, index), ["hour_start"])
        )
        hourly_table.upsert(
            merge_moments(
                moments_df,
                hourly_table.read(before=batch_id, only=moments_df),
                hourly_table.keys,
            ),
            batch_id,
        )

    def read_result() -> DataFrame:
        return hourly_table.read().drop("squared_deviations")

    deduplicated_df = deduplicate_stream(
        requests, ["request_id"], *TIME_LOCATION_KEYS, "logged_at"
    )
    return StreamJob(
        deduplicated_df, process_batch, f"{hourly_table.path}/_checkpoint", read_result
    )
