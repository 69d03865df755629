"""Assignment of requests to their nearest point of interest (POI)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions.columns import with_columns_evaluated_once
from wayfold.functions.geometry import on_globe
from wayfold.functions.parsing import poi_coordinate, request_coordinate
from wayfold.operators.nearest.held import BroadcastIndex
from wayfold.operators.nearest.search import SearchSpec
from wayfold.operators.nearest.short_list import GridIndex
from wayfold.operators.nearest.tiles import TiledIndex
from wayfold.operators.ranking import top_n_per_group
from wayfold.operators.skew import fits_broadcast
from wayfold.workspace import materialize

# Up to this many POIs are inlined in the query plan; larger catalogs are broadcast or joined by tile.
SHORT_LIST_POIS = 512
# Great-circle distances within this tolerance are treated as ties.
TIE_TOLERANCE_KM = 1e-6
NULL_ORDER_SENTINEL = 2**63 - 1
# Label columns that duplicate the POI table and need not be stored with each request.
POI_DETAIL_COLUMNS = ("poi_order", "poi_lat", "poi_lon")

PoiIndex = GridIndex | BroadcastIndex | TiledIndex


def with_position(requests_df: DataFrame) -> DataFrame:
    """Add ``latitude`` and ``longitude``, parsed from ``lat`` and ``lon``. Unparseable values become null."""
    return with_columns_evaluated_once(
        requests_df,
        latitude=request_coordinate("lat"),
        longitude=request_coordinate("lon"),
    )


def parse_pois(pois_df: DataFrame) -> DataFrame:
    """Parse ``poi_lat`` and ``poi_lon`` as numbers. Unparseable values become null."""
    parsed_df = with_columns_evaluated_once(
        pois_df, poi_lat=poi_coordinate("poi_lat"), poi_lon=poi_coordinate("poi_lon")
    )
    return parsed_df.select(*pois_df.columns)


def filter_located_pois(pois_df: DataFrame) -> DataFrame:
    """Return the parsed POIs with non-null coordinates."""
    return pois_df.filter("poi_lat IS NOT NULL AND poi_lon IS NOT NULL")


def build_poi_index(pois_df: DataFrame, spec: SearchSpec = SearchSpec()) -> PoiIndex:
    """Build a nearest-neighbour index over parsed POIs, choosing the implementation by catalog size.

    Ties are broken by lowest ``poi_order``. POIs with a null order sort last, by ID.
    """
    poi_structs_df = filter_located_pois(pois_df).selectExpr(
        f"struct(coalesce(poi_order, {NULL_ORDER_SENTINEL}) AS poi_order, poi_id, poi_lat, poi_lon) AS poi"
    )
    head_rows = poi_structs_df.take(SHORT_LIST_POIS + 1)
    if len(head_rows) <= SHORT_LIST_POIS:
        return GridIndex([row.poi for row in head_rows], spec)
    catalog_df = materialize(
        top_n_per_group(
            poi_structs_df, ["poi.poi_lat", "poi.poi_lon"], ["poi"], spec.count
        )
    )
    return (
        BroadcastIndex(catalog_df, spec)
        if fits_broadcast(catalog_df)
        else TiledIndex(catalog_df, spec)
    )


def build_approx_poi_index(
    pois_df: DataFrame, stretch: float = 1.1, cells_per_degree: int = 4096
) -> PoiIndex:
    """Build a cheaper, approximate index that keeps one POI per fine grid cell and terminates searches early.

    The returned POI is within ``stretch`` times the sum of the true nearest distance and one cell diagonal. Index
    size scales with the area covered rather than the POI count, so a dense catalog often needs no shuffle.
    """
    cell_keys = [
        F.rint(F.col(axis) * cells_per_degree) for axis in ("poi_lat", "poi_lon")
    ]
    return build_poi_index(
        top_n_per_group(
            filter_located_pois(pois_df), cell_keys, ["poi_order", "poi_id"]
        ),
        SearchSpec(stretch=stretch),
    )


def label_points(points_df: DataFrame, index: PoiIndex) -> DataFrame:
    """Add the columns of the POI nearest to ``latitude`` and ``longitude``, and the ``distance`` to it.

    All rows are preserved. The new columns are null if coordinates are missing or there are no POIs.
    """
    return _unpack_candidate(
        index.with_candidates(points_df), F.array_min("candidates")
    )


def label_requests(requests_df: DataFrame, pois_df: DataFrame) -> DataFrame:
    """Parse the coordinates of raw requests and label each with the nearest parsed POI."""
    return label_points(with_position(requests_df), build_poi_index(pois_df))


def label_by_great_circle(points_df: DataFrame, pois_df: DataFrame) -> DataFrame:
    """Label by great-circle distance, in kilometres. Points and POIs with invalid coordinates are excluded."""
    index = build_poi_index(
        pois_df.filter(on_globe("poi_lat", "poi_lon")),
        SearchSpec(slack=2 * TIE_TOLERANCE_KM, on_globe=True),
    )
    candidates_df = index.with_candidates(
        points_df.filter(on_globe("latitude", "longitude"))
    )
    candidates_df = candidates_df.withColumn(
        "_least", F.array_min("candidates.distance")
    )
    ties_expr = (
        f"filter(candidates, each -> each.distance <= _least + {TIE_TOLERANCE_KM:e})"
    )
    best_candidate = F.expr(
        f"array_min(transform({ties_expr}, each -> struct(each.poi AS poi, each.distance AS distance)))"
    )
    return _unpack_candidate(candidates_df, best_candidate).drop("_least")


def label_with_runner_up(points_df: DataFrame, pois_df: DataFrame) -> DataFrame:
    """Add ``poi_id`` and ``distance``, plus ``next_poi_id`` and ``next_distance`` for the second-nearest POI."""
    candidates_df = build_poi_index(pois_df, SearchSpec(count=2)).with_candidates(
        points_df
    )
    return with_columns_evaluated_once(
        candidates_df, candidates=F.slice(F.sort_array("candidates"), 1, 2)
    ).selectExpr(
        "* EXCEPT (candidates)",
        "get(candidates, 0).poi.poi_id AS poi_id",
        "get(candidates, 0).distance AS distance",
        "get(candidates, 1).poi.poi_id AS next_poi_id",
        "get(candidates, 1).distance AS next_distance",
    )


def _unpack_candidate(candidates_df: DataFrame, candidate_col: Column) -> DataFrame:
    selected_df = with_columns_evaluated_once(candidates_df, _chosen=candidate_col)
    return selected_df.selectExpr(
        "* EXCEPT (candidates, _chosen)",
        "_chosen.poi.*",
        "_chosen.distance AS distance",
    )
