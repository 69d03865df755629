"""Jobs that ingest text files: request logs, POI lists and task bundles."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.functions.columns import named
from wayfold.operators import scoring
from wayfold.operators.cleaning import TIME_LOCATION_KEYS, clean_requests
from wayfold.operators.graph.bundles import order_bundles, route_bundles
from wayfold.operators.labelling import label_requests
from wayfold.operators.profiles import profile_pois
from wayfold.session import run_concurrently
from wayfold.sources import csv_files
from wayfold.sources.exports import ExportFiles
from wayfold.sources.line_files import restore_files
from wayfold.sources.results import write_result
from wayfold.sources.tables import InputError, read_table
from wayfold.sources.task_files import (
    explode_bundle_items,
    parse_bundles,
    read_bundle_folders,
)
from wayfold.workspace import resolve_output_dir

LABEL_COLUMNS = ("poi_id", "distance")


def scan_requests_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived request files into a typed table and quarantine malformed lines.

    Valid rows go to the ``status=ok`` partition. Other lines keep their raw text and are partitioned by rejection reason.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    requests_dir = restore_files(
        read_table(spark, data_dir, "request_lines"), output_dir, "request_files"
    )
    return write_result(
        csv_files.scan_requests(spark, requests_dir),
        output_dir,
        "file_requests",
        "status",
    ).drop("line_text")


def scan_pois_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived POI file, preserving its order to break distance ties, and report rejected lines."""
    output_dir = resolve_output_dir(spark, output_dir)
    lines = read_table(spark, data_dir, "poi_lines").withColumn(
        "file_name", F.lit("pois.csv")
    )
    return _load_pois(spark, restore_files(lines, output_dir, "poi_files"), output_dir)


def files_to_poi_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and write the popularity report from the archived request and POI files."""
    output_dir = resolve_output_dir(spark, output_dir)
    loaders = [
        partial(scan, spark, data_dir, output_dir)
        for scan in (scan_requests_csv, scan_pois_csv)
    ]
    lines, pois = run_concurrently(spark, *loaders)
    return _score_and_write(
        lines.filter("status = 'ok'").select("request_id", *TIME_LOCATION_KEYS),
        pois,
        output_dir,
    )


def score_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the popularity report for the archived exports, whose schemas differ, and report rejected files."""
    output_dir = resolve_output_dir(spark, output_dir)
    exports, pois = _load_archived_exports(spark, data_dir, output_dir)
    return _score_and_write(exports.sightings(), pois, output_dir)


def label_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and label the archived exports, preserving all columns, and write the results and POI profiles."""
    output_dir = resolve_output_dir(spark, output_dir)
    return _label_and_write(
        *_load_archived_exports(spark, data_dir, output_dir), output_dir
    )


def score_csv_folder(
    spark: SparkSession, requests_path: str, pois_path: str, output_dir: str
) -> DataFrame:
    """Write the popularity report for a POI file and any CSV logs with TimeSt, Latitude and Longitude columns."""
    exports = _open_user_exports(spark, requests_path, output_dir)
    return _score_and_write(
        exports.sightings(), _load_pois(spark, pois_path, output_dir), output_dir
    )


def label_csv_folder(
    spark: SparkSession, requests_path: str, pois_path: str, output_dir: str
) -> DataFrame:
    """Clean and label CSV logs, preserving all columns, and write the results and POI profiles.

    The logs must have TimeSt, Latitude and Longitude columns.
    """
    return _label_and_write(
        _open_user_exports(spark, requests_path, output_dir),
        _load_pois(spark, pois_path, output_dir),
        output_dir,
    )


def scan_task_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the submitted bundles into tables of tasks, edges, starts and goals, and quarantine malformed lines."""
    items = explode_bundle_items(
        parse_bundles(read_table(spark, data_dir, "task_bundles"))
    )
    return write_result(items, output_dir, "bundle_items", "kind")


def task_files_to_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an execution order for each submitted bundle, or the reason none exists."""
    bundles = parse_bundles(read_table(spark, data_dir, "task_bundles"))
    return write_result(order_bundles(bundles), output_dir, "bundle_orders")


def order_task_folders(
    spark: SparkSession, bundles_path: str, output_dir: str | None = None
) -> DataFrame:
    """Store an execution order for each folder of question.txt, task_ids.txt and relations.txt."""
    bundles = parse_bundles(read_bundle_folders(spark, bundles_path))
    return write_result(order_bundles(bundles), output_dir, "bundle_orders")


def task_files_to_paths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every route from each submitted bundle's starting tasks to its goal, or the reason why there is none."""
    bundles = parse_bundles(read_table(spark, data_dir, "task_bundles"))
    return write_result(route_bundles(bundles), output_dir, "bundle_paths")


def route_task_folders(
    spark: SparkSession, bundles_path: str, output_dir: str | None = None
) -> DataFrame:
    """Store every route from start to goal for each folder of question.txt, task_ids.txt and relations.txt."""
    bundles = parse_bundles(read_bundle_folders(spark, bundles_path))
    return write_result(route_bundles(bundles), output_dir, "bundle_paths")


def _load_pois(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    accepted, rejected = csv_files.scan_pois(spark, path)
    write_result(rejected, output_dir, "rejected_poi_lines")
    return write_result(accepted, output_dir, "file_pois")


def _open_exports(spark: SparkSession, path: str, output_dir: str) -> ExportFiles:
    exports = ExportFiles(spark, path)
    write_result(exports.rejected(), output_dir, "rejected_files")
    return exports


def _load_archived_exports(
    spark: SparkSession, data_dir: str, output_dir: str
) -> tuple[ExportFiles, DataFrame]:
    lines = read_table(spark, data_dir, "export_lines")
    exports, pois = run_concurrently(
        spark,
        lambda: _open_exports(
            spark, restore_files(lines, output_dir, "export_files"), output_dir
        ),
        lambda: scan_pois_csv(spark, data_dir, output_dir),
    )
    return exports, pois


def _open_user_exports(spark: SparkSession, path: str, output_dir: str) -> ExportFiles:
    exports = _open_exports(spark, path, output_dir)
    if exports.accepted.isEmpty() and (rejected := exports.rejected().first()):
        raise InputError(
            f"No request file at {path} can be read: {rejected.file_name} {rejected.reason}."
        )
    return exports


def _clean_exported_requests(requests: DataFrame) -> DataFrame:
    # IDs in source files may be non-unique or missing, so order by all columns to deduplicate deterministically.
    return clean_requests(
        requests, order=[named(name).asc_nulls_last() for name in requests.columns]
    )


def _score_and_write(
    requests: DataFrame, pois: DataFrame, output_dir: str
) -> DataFrame:
    scores = scoring.score_profiles(
        profile_pois(label_requests(_clean_exported_requests(requests), pois), pois)
    )
    return write_result(
        scoring.round_for_display(scores), output_dir, "file_poi_scores"
    )


def _label_and_write(
    exports: ExportFiles, pois: DataFrame, output_dir: str
) -> DataFrame:
    requests = exports.with_all_columns(reserved=LABEL_COLUMNS)
    # Pack the source columns into a struct to avoid name collisions with intermediate columns.
    packed = requests.select(*TIME_LOCATION_KEYS, F.struct("*").alias("whole"))
    cleaned = write_result(
        _clean_exported_requests(packed).select("whole.*"),
        output_dir,
        "cleaned_file_requests",
    )
    labelled = label_requests(
        cleaned.select("lat", "lon", F.struct("*").alias("whole")), pois
    )
    labelled = write_result(
        labelled.select("whole.*", *LABEL_COLUMNS), output_dir, "labelled_file_requests"
    )
    write_result(
        profile_pois(labelled.select(*LABEL_COLUMNS), pois),
        output_dir,
        "file_poi_profile",
    )
    return labelled.select(
        "file_name", *TIME_LOCATION_KEYS, "other_fields", *LABEL_COLUMNS
    )
