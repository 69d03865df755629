"""Incremental maintenance of a persisted POI catalog and the request labels that depend on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.functions.parsing import poi_coordinate
from wayfold.operators.labelling import (
    build_poi_index,
    label_points,
    parse_pois,
    filter_located_pois,
)
from wayfold.operators.proximity import RADIUS_PADDING_FACTOR, MIN_CELL_DEGREES
from wayfold.operators.ranking import top_n_per_group
from wayfold.operators.skew import join_skewed
from wayfold.sources.results import UpsertTable

POI_COLUMNS = ["poi_id", "poi_order", "poi_lat", "poi_lon"]
CATALOG_SCHEMA = (
    "poi_id string, poi_order bigint, poi_lat double, poi_lon double, origin string, "
    "removed boolean, changed_at timestamp_ntz, change_id bigint"
)
LABEL_SCHEMA = (
    "request_id bigint, latitude double, longitude double, "
    "poi_order bigint, poi_id string, poi_lat double, poi_lon double, distance double"
)


def validate_changes(changes: DataFrame) -> DataFrame:
    """Add a ``fault`` column with each change's validation error, or null if it is valid."""
    has_valid_position = (
        poi_coordinate("poi_lat").isNotNull() & poi_coordinate("poi_lon").isNotNull()
    )
    error_reason = (
        F.when(F.col("poi_id").isNull(), "no_poi_id")
        .when(F.col("change_kind") == "remove", None)
        .when(
            F.col("change_kind").isin("add", "move"),
            F.when(~has_valid_position, "bad_position"),
        )
        .otherwise("unknown_kind")
    )
    return changes.withColumn("fault", error_reason)


class VersionedCatalog:
    """A catalog that merges changes idempotently and tolerates out-of-order delivery.

    Each POI records the last change applied to it, and removed POIs are kept as tombstones, so an
    older change that arrives late has no effect.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None, name: str = "catalog"
    ):
        self.table = UpsertTable(spark, output_dir, name, ["poi_id"], CATALOG_SCHEMA)

    def initialise(self, pois: DataFrame) -> None:
        """Write parsed POIs as the initial catalog, unless one already exists."""
        if not self.table.versions():
            status_exprs = "'unchanged' AS origin", "false AS removed"
            null_change_exprs = (
                "CAST(NULL AS timestamp_ntz) AS changed_at",
                "CAST(NULL AS bigint) AS change_id",
            )
            self.table.upsert(
                pois.selectExpr(*POI_COLUMNS, *status_exprs, *null_change_exprs)
            )

    def merge(self, valid_changes: DataFrame) -> None:
        """Upsert each POI's latest change, ordered by time and then id, if it is newer than the last one applied."""
        latest_changes = parse_pois(
            top_n_per_group(
                valid_changes, ["poi_id"], [F.desc("changed_at"), F.desc("change_id")]
            )
        )
        current_df = self.table.read().withColumn(
            "applied", F.struct("changed_at", "change_id")
        )
        current_df = current_df.select("poi_id", "poi_order", "origin", "applied")
        updates = latest_changes.join(current_df, "poi_id", "left").filter(
            "applied IS NULL OR struct(changed_at, change_id) > applied"
        )
        self.table.upsert(
            updates.selectExpr(
                *POI_COLUMNS,
                "if(origin IN ('unchanged', 'updated'), 'updated', 'inserted') AS origin",
                "change_kind = 'remove' AS removed",
                "changed_at",
                "change_id",
            )
        )

    def version(self) -> int:
        """Return the current version, which is the number of merges so far."""
        return max(self.table.versions())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the active POIs and their ``origin`` as of ``version``, defaulting to the latest."""
        df = self.table.read(before=None if version is None else version + 1)
        return df.filter("NOT removed").select(*POI_COLUMNS, "origin")


def get_label_table(
    spark: SparkSession, output_dir: str | None, name: str = "catalog_labels"
) -> UpsertTable:
    """Return the table that stores each request's position and nearest catalog POI."""
    return UpsertTable(spark, output_dir, name, ["request_id"], LABEL_SCHEMA)


def find_changed_labels(
    labels: DataFrame, old_pois: DataFrame, new_pois: DataFrame
) -> DataFrame:
    """Return the new label, old POI and old distance of each request whose nearest POI changed or moved."""
    points = labels.dropna(subset=["latitude", "longitude"]).selectExpr(
        "request_id",
        "latitude",
        "longitude",
        "poi_id AS old_poi_id",
        "distance AS old_distance",
        "array(poi_lat, poi_lon) AS _old_spot",
    )
    relabelled_df = label_points(
        filter_points_near_edits(points, old_pois, new_pois), build_poi_index(new_pois)
    )
    return relabelled_df.filter(
        "NOT (poi_id <=> old_poi_id AND array(poi_lat, poi_lon) <=> _old_spot)"
    ).drop("_old_spot")


def filter_points_near_edits(
    points: DataFrame, old_pois: DataFrame, new_pois: DataFrame
) -> DataFrame:
    """Filter to points whose POI was edited, or that may be at least as close to an added or moved POI.

    Each point is assigned to a cell in a grid whose cell size exceeds its old distance. Each new POI location flags
    its own cell and the eight neighbouring cells in every grid, so it cannot affect points in unflagged cells.
    """
    old_df, new_df = (
        filter_located_pois(pois).select(*POI_COLUMNS) for pois in (old_pois, new_pois)
    )
    stale_pois = old_df.subtract(new_df).selectExpr(
        "poi_id AS old_poi_id", "true AS _gone"
    )
    cell_size = F.expr(
        f"pow(2, floor(log2(greatest(old_distance * {RADIUS_PADDING_FACTOR}D, {MIN_CELL_DEGREES}D))) + 1D)"
    )
    cell_columns = {
        "_side": cell_size,
        "_row": F.expr("floor(latitude / _side)"),
        "_col": F.expr("floor(longitude / _side)"),
    }
    # Safe to collect: the exponent range of a double bounds the number of distinct cell sizes.
    cell_sizes = F.lit(
        [row[0] for row in points.select(cell_size).distinct().collect()]
    ).cast("array<double>")
    affected_cells = new_df.subtract(old_df).withColumn("_side", F.explode(cell_sizes))
    for index_col, coord_col in (("_row", "poi_lat"), ("_col", "poi_lon")):
        neighbour_indices = (
            F.floor(F.col(coord_col) / F.col("_side") + offset) for offset in (-1, 0, 1)
        )
        affected_cells = affected_cells.withColumn(
            index_col, F.explode(F.array(*neighbour_indices))
        )
    affected_cells = affected_cells.selectExpr(
        *cell_columns, "true AS _marked"
    ).distinct()
    flagged_df = join_skewed(
        join_skewed(
            points.withColumns(cell_columns), stale_pois, ["old_poi_id"], "left"
        ),
        affected_cells,
        list(cell_columns),
        "left",
    )
    return flagged_df.filter("_gone OR _marked OR old_poi_id IS NULL").select(
        *points.columns
    )
