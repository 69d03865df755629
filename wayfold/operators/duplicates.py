"""Detection of duplicate catalog POIs by spatial clustering."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions.geometry import planar_distance
from wayfold.operators.graph.components import connected_components
from wayfold.operators.labelling import filter_located_pois
from wayfold.operators.skew import join_skewed
from wayfold.workspace import materialize

# Number of subdivisions per axis when a grid cell is refined.
CELL_SUBDIVISIONS = 4


def find_duplicate_groups(pois: DataFrame, link_distance: float) -> DataFrame:
    """Return POIs transitively linked to others within ``link_distance``, with each group's earliest POI and size.

    To avoid a pairwise self-join, POIs are bucketed into grid cells small enough that all POIs in a
    cell are linked. The groups are the connected components of the linked neighbouring cells.
    """
    cell_size = 2.0 ** math.floor(math.log2(link_distance / 1.5))
    bucketed_pois = materialize(
        filter_located_pois(pois).withColumn("home", _cell_corner(cell_size))
    )
    cells = materialize(
        _summarize_cells(bucketed_pois, cell_size).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    components = connected_components(
        _find_cell_links(bucketed_pois, cells, cell_size, link_distance)
    )
    cell_groups = cells.join(components, "node", "left").selectExpr(
        "cell AS home", "coalesce(component, node) AS group"
    )
    members = materialize(
        join_skewed(bucketed_pois, cell_groups, ["home"]).select(
            "poi_id", "poi_order", "group"
        )
    )
    groups = members.groupBy("group").agg(
        F.expr("min(struct(poi_order, poi_id)).poi_id AS group_poi_id"),
        F.count("*").alias("group_size"),
    )
    duplicates = join_skewed(
        members, groups.filter("group_size > 1"), ["group"], counted_in="group_size"
    )
    return duplicates.select("poi_id", "group_poi_id", "group_size")


def _cell_corner(cell_size: float) -> Column:
    """Return the lower corner of a POI's grid cell. Coordinates too large for sub-cell precision are left unchanged."""
    corner_template = f"if(abs({{0}}) < {cell_size * 2**52:.17e}, floor({{0}} / {cell_size:.17e}) * {cell_size:.17e}, {{0}})"
    return F.expr(
        f"struct({corner_template.format('poi_lat')} AS lat, {corner_template.format('poi_lon')} AS lon)"
    )


def _summarize_cells(
    pois: DataFrame, cell_size: float, *extra_keys: Column
) -> DataFrame:
    """Compute each cell's POI bounding box, its extreme points, and whether those are the cell's only points."""
    points = pois.select(
        *extra_keys, _cell_corner(cell_size).alias("cell"), "poi_lat", "poi_lon"
    ).distinct()
    lat_lon = "struct(poi_lat, poi_lon)"
    lon_lat = "struct(poi_lon, poi_lat)"
    extremes_sql = f"array_distinct(array(min({lat_lon}), max({lat_lon}), min_by({lat_lon}, {lon_lat}), max_by({lat_lon}, {lon_lat})))"
    bbox_sql = f"""struct(min(poi_lat) AS south, max(poi_lat) AS north, min(poi_lon) AS west, max(poi_lon) AS east,
                     {extremes_sql} AS extremes, size({extremes_sql}) = count(*) AS complete) AS box"""
    return points.groupBy(*points.columns[:-2]).agg(F.expr(bbox_sql))


def _find_cell_links(
    pois: DataFrame, cells: DataFrame, cell_size: float, link_distance: float
) -> DataFrame:
    """Return the ``(src, dst)`` pairs of cells that have POIs within ``link_distance`` of each other.

    Two cells are linked if any of their extreme points are, and not linked if their bounding boxes are
    too far apart. The few unresolved pairs are subdivided into finer cells and evaluated again.
    """
    max_offset = math.ceil(link_distance / cell_size)
    grid_offsets = product(range(max_offset + 1), range(-max_offset, max_offset + 1))
    coordinate_offsets = [
        [row * cell_size, col * cell_size]
        for row, col in grid_offsets
        if (row, col) > (0, 0)
    ]
    neighbours = cells.withColumn(
        "step", F.explode(F.lit(coordinate_offsets))
    ).selectExpr(
        "node AS src",
        "cell AS cell_a",
        "box AS a",
        "struct(cell.lat + step[0] AS lat, cell.lon + step[1] AS lon) AS cell_b",
    )
    pairs = neighbours.join(
        cells.selectExpr("node AS dst", "cell AS cell_b", "box AS b"), "cell_b"
    )

    def within_link_distance(left: Column, right: Column) -> Column:
        return (
            planar_distance(left.poi_lat, left.poi_lon, right.poi_lat, right.poi_lon)
            <= link_distance
        )

    is_linked = F.exists(
        "a.extremes",
        lambda left: F.exists(
            "b.extremes", lambda right: within_link_distance(left, right)
        ),
    )
    bbox_distance = F.expr(
        """sqrt(pow(greatest(a.south - b.north, b.south - a.north, 0), 2)
              + pow(greatest(a.west - b.east, b.west - a.east, 0), 2))"""
    )
    links = None
    while True:
        candidates = materialize(
            pairs.filter(bbox_distance <= link_distance).withColumn("linked", is_linked)
        )
        new_links = candidates.filter("linked").select("src", "dst")
        links = new_links if links is None else links.union(new_links)
        unresolved = candidates.filter(
            "NOT linked AND NOT (a.complete AND b.complete)"
        ).drop("a", "b", "linked")
        if unresolved.isEmpty():
            return links
        unresolved = materialize(
            join_skewed(unresolved, new_links.distinct(), ["src", "dst"], "left_anti")
        )
        cells_to_refine = unresolved.selectExpr(
            "explode(array(cell_a, cell_b)) AS home"
        ).distinct()
        pois = materialize(
            join_skewed(
                pois.withColumn("home", _cell_corner(cell_size)),
                cells_to_refine,
                ["home"],
                "left_semi",
            )
        )
        cell_size /= CELL_SUBDIVISIONS
        subcells = _summarize_cells(pois, cell_size, F.col("home"))
        pairs = unresolved
        for side in "ab":
            side_subcells = subcells.selectExpr(
                f"home AS cell_{side}", "cell AS finer", f"box AS {side}"
            )
            pairs = (
                pairs.join(side_subcells, f"cell_{side}")
                .withColumn(f"cell_{side}", F.col("finer"))
                .drop("finer")
            )
