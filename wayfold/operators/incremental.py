"""Incremental daily loads of cleaned requests and POI profiles."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators.cleaning import LOCATION_KEYS, TIME_KEYS, keep_first
from wayfold.operators.labelling import (
    POI_DETAIL_COLUMNS,
    PoiIndex,
    label_points,
    with_position,
)
from wayfold.operators.profiles import (
    MOMENTS_SCHEMA,
    compute_distance_moments,
    merge_moments,
    add_derived_measures,
)
from wayfold.operators.skew import bloom_prefilter
from wayfold.sources.results import AppendTable, PartitionedTable, SnapshotTable
from wayfold.sources.tables import InputError
from wayfold.workspace import (
    materialize,
    read_parquet_dirs,
    scratch_scope,
    write_scratch,
)

BATCH_ID_FORMAT = "%Y%m%d"
PROFILE_SCHEMA = f"load_date date, poi_id string, {MOMENTS_SCHEMA}, stddev_distance double, density double"


class DailyLoader:
    """Loads three tables in date-keyed batches: seen location keys, deduplicated requests and profiles.

    Loads are idempotent, since each reads only its own day and previously committed batches. Profiles
    are upserted by merging the day's moments into the latest stored ones. They are written last and
    act as the commit marker for the load.
    """

    def __init__(self, spark: SparkSession, output_dir: str, index: PoiIndex):
        self.index = index
        self.locations = AppendTable(spark, output_dir, "taken_locations")
        self.requests = AppendTable(spark, output_dir, "loaded_requests")
        self.profiles = AppendTable(
            spark, output_dir, "loaded_profiles", PROFILE_SCHEMA
        )
        self.offered = PartitionedTable(
            spark, output_dir, "offered_requests", "request_id bigint, day date"
        )
        self.late = SnapshotTable(spark, output_dir, "late_requests")

    def catch_up(self, requests_df: DataFrame, end_date: date | None = None) -> None:
        """Load all pending days up to and including ``end_date``, leaving later days for a future run.

        Committed days are never reloaded. Their late-arriving requests are stored in ``late_requests``.
        """
        spark = requests_df.sparkSession
        committed_days = self.finished_days()
        dated_df = requests_df.withColumn("day", F.col("logged_at").cast("date"))
        self._report_late(dated_df.filter(F.col("day").isin(committed_days)))
        pending_df = dated_df.filter(
            ~F.col("day").isin(committed_days)
            & (F.col("day") <= (end_date or date.max))
        )
        # Partition the log by day in a single scan so that each load reads only its own partition.
        staging_dir = write_scratch(pending_df, partition_by="day")
        staged_df = read_parquet_dirs(spark, [staging_dir], pending_df.schema)
        pending_days = sorted(
            day for (day,) in staged_df.select("day").distinct().collect()
        )
        if pending_days:
            self.offered.replace(staged_df.select("request_id", "day"), "day")
        for day in pending_days:
            with scratch_scope():
                self.load(
                    day,
                    read_parquet_dirs(
                        spark, [f"{staging_dir}/day={day}"], requests_df.schema
                    ),
                )

    def finished_days(self) -> list[date]:
        """Return the dates of all committed loads, in order."""
        return [
            datetime.strptime(f"{batch_id:08d}", BATCH_ID_FORMAT).date()
            for batch_id in self.profiles.versions()
        ]

    def load(self, day: date, requests_df: DataFrame) -> None:
        """Deduplicate and load one day's raw requests. Records stored by earlier loads take precedence."""
        batch_id = int(day.strftime(BATCH_ID_FORMAT))
        committed_ids = list(self.profiles.versions())
        if batch_id in committed_ids:
            return
        if committed_ids and batch_id < committed_ids[-1]:
            raise InputError(
                f"Can't load {day}: the later day {self.finished_days()[-1]} is loaded already."
            )

        location_deduped_df = keep_first(requests_df, LOCATION_KEYS)
        if committed_ids:
            location_deduped_df = _null_safe_anti_join(
                location_deduped_df,
                bloom_prefilter(
                    self.locations.read(committed_ids), requests_df, LOCATION_KEYS
                ),
                LOCATION_KEYS,
            )
        location_deduped_df = materialize(location_deduped_df)
        self.locations.append(location_deduped_df.select(*LOCATION_KEYS), batch_id)
        deduped_df = keep_first(location_deduped_df, TIME_KEYS)
        if committed_ids:
            deduped_df = _null_safe_anti_join(
                deduped_df,
                bloom_prefilter(
                    self.requests.read(committed_ids), location_deduped_df, TIME_KEYS
                ),
                TIME_KEYS,
            )
        labelled_df = self.requests.append(
            label_points(with_position(deduped_df), self.index).drop(
                *POI_DETAIL_COLUMNS
            ),
            batch_id,
        )

        moments_df = compute_distance_moments(labelled_df)
        if committed_ids:
            moments_df = merge_moments(
                moments_df,
                self.profiles.read(committed_ids[-1:]).select(*moments_df.columns),
                ["poi_id"],
            )
        self.profiles.append(
            add_derived_measures(moments_df).withColumn("load_date", F.lit(day)),
            batch_id,
        )

    def history(self) -> DataFrame:
        """Return each POI's profile as of every committed load."""
        return self.profiles.read().select(
            "load_date",
            "poi_id",
            "request_count",
            "avg_distance",
            "stddev_distance",
            "radius",
            "density",
        )

    def _report_late(self, committed_days_df: DataFrame) -> None:
        """Record late-arriving requests. Days are compared by ID checksum, so only changed days are shuffled."""
        checksum_aggs = [
            F.count("*"),
            F.sum(F.xxhash64("request_id").cast("decimal(38, 0)")),
        ]
        current_df, previous_df = (
            df.groupBy("day").agg(*checksum_aggs)
            for df in (committed_days_df, self.offered.read())
        )
        is_changed_day = F.col("day").isin(
            [row.day for row in current_df.subtract(previous_df).collect()]
        )
        late_df = committed_days_df.filter(is_changed_day).join(
            self.offered.read().filter(is_changed_day), "request_id", "left_anti"
        )
        if not self.late.versions() or late_df.count() != self.late.read().count():
            self.late.replace(late_df)


def _null_safe_anti_join(
    df: DataFrame, existing_df: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    return df.join(
        existing_df,
        [df[key].eqNullSafe(existing_df[key]) for key in join_keys],
        "left_anti",
    )
