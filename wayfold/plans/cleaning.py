"""Jobs that inspect and clean the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfold.functions.parsing import request_coordinate
from wayfold.operators import cleaning
from wayfold.plans.inputs import load_requests
from wayfold.sources.results import write_result
from wayfold.sources.tables import read_table

PREVIEW_ROWS = 20


def preview_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty requests with the lowest IDs as a deterministic preview."""
    return cleaning.get_lowest_id_requests(
        read_table(spark, data_dir, "requests"), PREVIEW_ROWS
    )


def parse_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's coordinates at the precision used for labelling. Unparseable values become null."""
    requests_df = read_table(
        spark, data_dir, "requests", "request_id", *cleaning.LOCATION_KEYS
    )
    return requests_df.withColumns(
        {axis: request_coordinate(axis) for axis in cleaning.LOCATION_KEYS}
    ).dropDuplicates(["request_id"])


def request_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's duplicates, unparseable timestamps and positions, out-of-range positions and late arrivals."""
    return cleaning.daily_quality(load_requests(spark, data_dir, "logged_at"))


def dedup_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first request for each location, regardless of timestamp."""
    return cleaning.keep_first(
        read_table(spark, data_dir, "requests"), cleaning.LOCATION_KEYS
    )


def dedup_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first request for each timestamp, regardless of location."""
    return cleaning.keep_first(
        read_table(spark, data_dir, "requests"), cleaning.TIME_KEYS
    )


def clean_chained(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the standard cleaning (deduplicate by location, then by timestamp) and write the result."""
    return write_result(
        cleaning.clean_requests(read_table(spark, data_dir, "requests")),
        output_dir,
        "clean_chained",
    )


def clean_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on timestamp and location together, which preserves return visits."""
    return cleaning.keep_first(
        read_table(spark, data_dir, "requests"), cleaning.TIME_LOCATION_KEYS
    )


def clean_drop_suspicious(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every row with a duplicated timestamp and location, and write and return the remaining rows."""
    flagged_df = cleaning.flag_suspicious(read_table(spark, data_dir, "requests"))
    classified_df = flagged_df.selectExpr(
        "* EXCEPT (suspicious)", "if(suspicious, 'quarantined', 'kept') AS rows"
    )
    return (
        write_result(classified_df, output_dir, "clean_drop_suspicious", "rows")
        .filter("rows = 'kept'")
        .drop("rows")
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the standard cleaning keeps each request and, if not, which request it duplicates."""
    return cleaning.audit_cleaning(load_requests(spark, data_dir))
