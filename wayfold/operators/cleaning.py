"""Deduplication and data quality checks for request logs.

Timestamps and coordinates are compared as raw strings, so ``1.5`` and ``1.50`` differ, and comparisons
are null-safe. The lowest request id is kept, which makes results independent of row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions.columns import ColumnOrName, with_columns_evaluated_once
from wayfold.functions.geometry import on_globe
from wayfold.functions.parsing import device_time, request_coordinate
from wayfold.operators.ranking import top_n_per_group
from wayfold.operators.skew import join_skewed
from wayfold.workspace import materialize

LOCATION_KEYS = ("lat", "lon")
TIME_KEYS = ("ts",)
TIME_LOCATION_KEYS = (*TIME_KEYS, *LOCATION_KEYS)
DEFAULT_DEDUP_ORDER = ("request_id",)


def keep_first(
    requests: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName] = DEFAULT_DEDUP_ORDER,
) -> DataFrame:
    """Deduplicate requests on ``keys``, keeping the first row by ``order``."""
    return top_n_per_group(requests, keys, order)


def clean_requests(
    requests: DataFrame,
    partition_by: Sequence[str] = (),
    order: Sequence[ColumnOrName] = DEFAULT_DEDUP_ORDER,
) -> DataFrame:
    """Apply the standard cleanup: deduplicate by location, then deduplicate the remaining rows by timestamp.

    Each group of the ``partition_by`` columns is cleaned independently.
    """
    return keep_first(
        keep_first(requests, [*partition_by, *LOCATION_KEYS], order),
        [*partition_by, *TIME_KEYS],
        order,
    )


def count_by_time_location(requests: DataFrame) -> DataFrame:
    """Count rows per timestamp and location, including exact duplicates."""
    return requests.groupBy(*TIME_LOCATION_KEYS).agg(F.count("*").alias("row_count"))


def flag_suspicious(requests: DataFrame) -> DataFrame:
    """Add a ``suspicious`` column that is true if another row has the same timestamp and location."""
    return _add_suspicious_flag(requests, requests)


def audit_cleaning(requests: DataFrame) -> DataFrame:
    """Return each request's standard cleanup outcome, the request that superseded it, and its ``suspicious`` flag."""
    location_stats = requests.groupBy(F.xxhash64(*LOCATION_KEYS), *LOCATION_KEYS).agg(
        F.min("request_id").alias("location_winner"),
        F.min_by("ts", "request_id").alias("ts"),
        F.count("*").alias("rows"),
    )
    location_stats = materialize(
        location_stats.select(*TIME_LOCATION_KEYS, "location_winner", "rows")
    )
    time_stats = location_stats.groupBy(*TIME_KEYS).agg(
        F.min("location_winner").alias("time_winner"), F.count("*").alias("rivals")
    )
    # Join only the duplicated keys; a request with a unique key is never dropped on that key.
    duplicate_locations = location_stats.filter("rows > 1").drop(*TIME_KEYS)
    audited = join_skewed(
        requests, time_stats.filter("rivals > 1"), TIME_KEYS, "left", match_nulls=True
    )
    audited = join_skewed(
        audited,
        duplicate_locations,
        LOCATION_KEYS,
        "left",
        counted_in="rows",
        match_nulls=True,
        stored=True,
    )
    audited = _add_suspicious_flag(audited, requests)
    return audited.selectExpr(
        "request_id",
        """CASE WHEN location_winner < request_id THEN 'same_location'
                WHEN time_winner < request_id THEN 'same_time' ELSE 'kept' END AS outcome""",
        """CASE WHEN location_winner < request_id THEN location_winner
                WHEN time_winner < request_id THEN time_winner END AS lost_to""",
        "suspicious",
    ).distinct()


def count_by_policy(requests: DataFrame) -> DataFrame:
    """Return each raw location's first request and the number of rows retained under each cleaning policy.

    The columns ``none``, ``keep_first`` and ``drop_suspicious`` hold those counts. The standard
    cleanup keeps the first request only if it also survives deduplication by timestamp.
    """
    time_location_counts = requests.groupBy(*TIME_LOCATION_KEYS).agg(
        F.count("*").alias("row_count"), F.min("request_id").alias("first_id")
    )
    return time_location_counts.groupBy(*LOCATION_KEYS).agg(
        F.min("first_id").alias("request_id"),
        F.min_by("ts", "first_id").alias("ts"),
        F.sum("row_count").alias("none"),
        F.count("*").alias("keep_first"),
        F.expr("count_if(row_count = 1)").alias("drop_suspicious"),
    )


def daily_quality(requests: DataFrame, late_after_minutes: int = 60) -> DataFrame:
    """Count rows, distinct requests, and requests failing each data quality check, per log date."""
    parsed = with_columns_evaluated_once(
        requests,
        sent_at=device_time("ts"),
        latitude=request_coordinate("lat"),
        longitude=request_coordinate("lon"),
    )
    has_coordinates = F.expr("latitude IS NOT NULL AND longitude IS NOT NULL")
    issue_flags = {
        "bad_time": F.expr("sent_at IS NULL"),
        "late": F.expr(
            f"logged_at > sent_at + INTERVAL {late_after_minutes:d} MINUTES"
        ),
        "bad_position": ~has_coordinates,
        "out_of_range": has_coordinates & ~on_globe("latitude", "longitude"),
    }
    flagged = parsed.withColumns(
        {"log_date": F.col("logged_at").cast("date"), **issue_flags}
    )
    distinct_requests = flagged.groupBy("request_id", "log_date", *issue_flags).count()
    return distinct_requests.groupBy("log_date").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("request_count"),
        *[F.count_if(flag).alias(flag) for flag in issue_flags],
    )


def get_lowest_id_requests(requests: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` distinct requests with the lowest ids, using top-k scans instead of a shuffle."""
    ids = remaining = requests.select("request_id")
    lowest_ids: list[int] = []
    while len(lowest_ids) < count:
        # Duplicates count toward the limit, so a scan may return fewer distinct ids than needed.
        batch_ids = sorted(
            {row.request_id for row in remaining.orderBy("request_id").take(4 * count)}
        )
        if not batch_ids:
            break
        lowest_ids += batch_ids
        remaining = ids.filter(F.col("request_id") > lowest_ids[-1])
    return (
        requests.filter(F.col("request_id").isin(lowest_ids[:count]))
        .distinct()
        .orderBy("request_id")
        .limit(count)
    )


def _add_suspicious_flag(df: DataFrame, requests: DataFrame) -> DataFrame:
    duplicate_keys = count_by_time_location(requests).filter("row_count > 1")
    joined = join_skewed(
        df,
        duplicate_keys,
        TIME_LOCATION_KEYS,
        "left",
        counted_in="row_count",
        match_nulls=True,
    )
    return joined.select(
        *df.columns, F.col("row_count").isNotNull().alias("suspicious")
    )
