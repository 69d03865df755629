"""DuckDB reference queries for the expected results of the catalog jobs."""

from wayfold.plans.inputs_sql import (
    CATALOG,
    CLEAN_REQUESTS,
    DISTANCE,
    label_requests_sql,
    parse_pois_sql,
    with_position_sql,
    profile_pois_sql,
)

_LABELLED_WITH_CATALOG = label_requests_sql(CLEAN_REQUESTS, CATALOG)

CATALOG_LABELS = f"SELECT request_id, poi_id, distance FROM ({_LABELLED_WITH_CATALOG})"

POPULARITY_BY_RANK = f"""
    SELECT poi_id, request_count, radius, density, density_rank,
           coalesce(-10 + 20 * (density_rank - 1) / nullif(count(*) OVER () - 1, 0), 0) AS popularity
    FROM (SELECT *, rank() OVER (ORDER BY density) + (count(*) OVER (PARTITION BY density) - 1) / 2 AS density_rank
          FROM ({profile_pois_sql(_LABELLED_WITH_CATALOG)}) WHERE radius > 0)"""

NEARBY_TRAFFIC = f"""
    SELECT poi_id, count(request_id) AS request_count, count(DISTINCT device_id) AS device_count,
           avg({DISTANCE}) AS avg_distance
    FROM ({CATALOG}) LEFT JOIN ({with_position_sql(CLEAN_REQUESTS)}) ON {DISTANCE} <= 2e-3
    WHERE poi_lat IS NOT NULL AND poi_lon IS NOT NULL GROUP BY poi_id"""

SHADOWED_POIS = f"""
    SELECT poi_id, first(poi_id) OVER (PARTITION BY poi_lat, poi_lon ORDER BY poi_order, poi_id) AS shadowed_by
    FROM ({CATALOG}) WHERE poi_lat IS NOT NULL AND poi_lon IS NOT NULL QUALIFY shadowed_by != poi_id"""

DUPLICATE_GROUPS = f"""
    WITH RECURSIVE links AS (
        SELECT member, poi_id AS other
        FROM (SELECT poi_id AS member, poi_lat AS latitude, poi_lon AS longitude FROM ({CATALOG})), ({CATALOG})
        WHERE {DISTANCE} <= 2e-4),
    joined AS (
        SELECT member AS origin, member FROM links UNION SELECT origin, other FROM joined JOIN links USING (member))
    SELECT origin AS poi_id, first(member ORDER BY poi_order, member) AS group_poi_id, count(*) AS group_size
    FROM joined JOIN poi_catalog ON member = poi_catalog.poi_id GROUP BY origin HAVING count(*) > 1"""

MERGED_CATALOG = f"""
    WITH edits AS (
        SELECT * FROM ({parse_pois_sql("poi_changes")})
        WHERE poi_id IS NOT NULL
          AND (change_kind = 'remove' OR change_kind IN ('add', 'move') AND poi_lat IS NOT NULL AND poi_lon IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY poi_id ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT *, 'unchanged' AS origin FROM ({CATALOG}) WHERE poi_id NOT IN (SELECT poi_id FROM edits)
    UNION ALL
    SELECT edits.poi_id, poi_order, edits.poi_lat, edits.poi_lon, if(poi_catalog.poi_id IS NULL, 'inserted', 'updated')
    FROM edits LEFT JOIN poi_catalog ON edits.poi_id = poi_catalog.poi_id WHERE change_kind != 'remove'"""

CHANGED_LABELS = f"""
    SELECT request_id, was.poi_id AS old_poi_id, was.distance AS old_distance,
           fresh.poi_id AS new_poi_id, fresh.distance AS new_distance
    FROM ({_LABELLED_WITH_CATALOG}) was JOIN ({label_requests_sql(CLEAN_REQUESTS, MERGED_CATALOG)}) fresh USING (request_id)
    WHERE was.poi_id IS DISTINCT FROM fresh.poi_id OR was.poi_lat != fresh.poi_lat OR was.poi_lon != fresh.poi_lon"""
