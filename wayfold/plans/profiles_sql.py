"""DuckDB reference queries for the labelling and profile jobs."""

from wayfold.plans.cleaning_sql import FIRST_PER_TIME_LOCATION, NON_DUPLICATE_REQUESTS
from wayfold.plans.inputs_sql import (
    CLEAN_REQUESTS,
    DATED_REQUESTS,
    DENSITY,
    DISTANCE,
    LABELLED_REQUESTS,
    HAS_VALID_COORDINATES,
    POIS,
    REQUESTS,
    clean_requests_sql,
    label_requests_sql,
    profile_pois_sql,
)

REQUEST_LABELS = (
    f"SELECT request_id, poi_id, distance FROM ({label_requests_sql(CLEAN_REQUESTS)})"
)

PROFILES = f"SELECT * EXCLUDE (poi_order) FROM ({POIS}) LEFT JOIN ({profile_pois_sql(LABELLED_REQUESTS)}) USING (poi_id)"

DISTANCE_STATS = f"SELECT poi_id, avg_distance, stddev_distance FROM ({PROFILES})"

RADII = f"SELECT poi_id, radius FROM ({PROFILES})"

REQUEST_COUNTS = f"SELECT poi_id, request_count FROM ({PROFILES})"

FARTHEST_REQUESTS = f"""
    SELECT poi_id, request_id, distance FROM ({LABELLED_REQUESTS})
    QUALIFY distance = max(distance) OVER (PARTITION BY poi_id)"""

DISTANCE_OUTLIERS = f"""
    SELECT request_id, poi_id, distance,
           (distance - avg(distance) OVER poi) / nullif(stddev_samp(distance) OVER poi, 0) AS z_score
    FROM ({LABELLED_REQUESTS}) WINDOW poi AS (PARTITION BY poi_id) QUALIFY z_score > 3"""

IDLE_POIS = f"""
    WITH explained AS (
        SELECT poi_id, poi_lat, poi_lon,
               CASE WHEN poi_lat IS NULL OR poi_lon IS NULL THEN 'unreadable'
                    WHEN poi_order > min(poi_order) OVER (PARTITION BY poi_lat, poi_lon) THEN 'shadowed'
                    ELSE 'no_requests' END AS cause
        FROM ({POIS}))
    SELECT * FROM explained WHERE poi_id NOT IN (SELECT poi_id FROM ({LABELLED_REQUESTS}))"""

TRIMMED_PROFILES = f"""
    WITH ranked AS (
        SELECT poi_id, distance, count(*) OVER (PARTITION BY poi_id) AS request_count,
               rank() OVER (PARTITION BY poi_id ORDER BY distance) AS place
        FROM ({LABELLED_REQUESTS}))
    SELECT poi_id, request_count, max(distance) AS core_radius, count(*) AS core_count,
           avg(distance) AS core_avg_distance, {DENSITY} AS core_density
    FROM ranked WHERE place <= (19 * request_count + 19) // 20 GROUP BY poi_id, request_count"""

PROFILES_ON_GLOBE = f"""
    WITH measured AS (
        SELECT request_id, r.poi_id AS planar_poi_id, p.poi_id, p.poi_order,
               2 * 6371 * asin(sqrt(least(1, pow(sin(radians(p.poi_lat - latitude) / 2), 2)
                   + cos(radians(latitude)) * cos(radians(p.poi_lat))
                   * pow(sin(radians(p.poi_lon - longitude) / 2), 2)))) AS km
        FROM ({LABELLED_REQUESTS}) r, ({POIS}) p
        WHERE {HAS_VALID_COORDINATES} AND abs(p.poi_lat) <= 90 AND abs(p.poi_lon) <= 180
        QUALIFY km <= min(km) OVER (PARTITION BY request_id) + 1e-6),
    chosen AS (
        SELECT *, km AS distance FROM measured
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY poi_order, poi_id) = 1)
    SELECT poi_id, count(*) AS request_count, avg(km) AS avg_km, max(km) AS radius_km, {DENSITY} AS density_km2,
           count(*) FILTER (poi_id != planar_poi_id) AS moved_in
    FROM chosen GROUP BY poi_id"""

_ROWS_BY_POLICY = f"""
    SELECT 'none' AS policy, * FROM requests
    UNION ALL SELECT 'chained', * FROM ({CLEAN_REQUESTS})
    UNION ALL SELECT 'keep_first', * FROM ({FIRST_PER_TIME_LOCATION})
    UNION ALL SELECT 'drop_suspicious', * FROM ({NON_DUPLICATE_REQUESTS})"""

PROFILES_BY_POLICY = f"""
    SELECT policy, poi_id, request_count, avg_distance, radius, density
    FROM (SELECT unnest(['none', 'chained', 'keep_first', 'drop_suspicious']) AS policy, poi_id FROM pois)
    LEFT JOIN ({profile_pois_sql(label_requests_sql(_ROWS_BY_POLICY), "policy,")}) USING (policy, poi_id)"""

SUSPICIOUS_SHARES = f"""
    SELECT poi_id, count(*) AS row_count, count(*) FILTER (suspicious) AS suspicious_rows,
           count(DISTINCT [ts, lat, lon]) FILTER (suspicious) AS suspicious_groups,
           count(DISTINCT device_id) FILTER (suspicious) AS suspicious_devices,
           suspicious_rows / row_count AS suspicious_share
    FROM (SELECT *, count(*) OVER (PARTITION BY ts, lat, lon) > 1 AS suspicious FROM ({label_requests_sql(REQUESTS)}))
    WHERE poi_id IS NOT NULL GROUP BY poi_id"""

CLOSURE_IMPACT = f"""
    SELECT own.poi_id, other.poi_id AS next_poi_id, count(*) AS request_count,
           avg(other.distance - own.distance) AS avg_extra_distance
    FROM ({LABELLED_REQUESTS}) own JOIN ({label_requests_sql(CLEAN_REQUESTS, choice=2)}) other USING (request_id)
    WHERE other.poi_id IS NOT NULL GROUP BY own.poi_id, other.poi_id"""

CIRCLE_OVERLAPS = f"""
    WITH assigned AS ({LABELLED_REQUESTS}),
    circles AS (SELECT poi_id, poi_lat, poi_lon, max(distance) AS radius FROM assigned GROUP BY ALL),
    others AS (
        SELECT poi_id AS other_poi_id, latitude, longitude, count(*) OVER (PARTITION BY poi_id) AS total FROM assigned)
    SELECT poi_id, other_poi_id, count(*) AS covered_requests, count(*) / max(total) AS covered_share
    FROM circles, others WHERE poi_id != other_poi_id AND {DISTANCE} <= radius GROUP BY poi_id, other_poi_id"""

HEAT_MAP = f"""
    WITH placed AS (
        SELECT cells_per_degree, floor(latitude * cells_per_degree)::BIGINT AS cell_row,
               floor(longitude * cells_per_degree)::BIGINT AS cell_col, poi_id, poi_order, distance
        FROM ({LABELLED_REQUESTS}), (SELECT unnest([1, 8, 64])::BIGINT AS cells_per_degree) WHERE {HAS_VALID_COORDINATES}),
    voted AS (SELECT *, count(*) OVER (PARTITION BY cells_per_degree, cell_row, cell_col, poi_id) AS votes FROM placed)
    SELECT cells_per_degree, cell_row, cell_col, count(*) AS request_count, avg(distance) AS avg_distance,
           first(poi_id ORDER BY votes DESC, poi_order, poi_id) AS top_poi_id
    FROM voted GROUP BY ALL"""

HOTSPOTS = f"""
    WITH RECURSIVE placed AS (
        SELECT floor(latitude * 64)::BIGINT AS r, floor(longitude * 64)::BIGINT AS c, latitude, longitude, distance
        FROM ({LABELLED_REQUESTS}) WHERE {HAS_VALID_COORDINATES}),
    dense AS (SELECT r, c FROM placed GROUP BY r, c QUALIFY count(*) * count(*) OVER () >= 3 * sum(count(*)) OVER ()),
    touching AS (
        SELECT [a.r, a.c] AS cell, [b.r, b.c] AS other FROM dense a, dense b
        WHERE abs(a.r - b.r) <= 1 AND abs(a.c - b.c) <= 1),
    joined AS (
        SELECT cell AS lowest, cell FROM touching
        UNION SELECT lowest, other FROM joined JOIN touching USING (cell) WHERE lowest < other)
    SELECT lowest[1] AS cell_row, lowest[2] AS cell_col, count(DISTINCT cell) AS cell_count, count(*) AS request_count,
           avg(latitude) AS centre_lat, avg(longitude) AS centre_lon, avg(distance) AS avg_distance
    FROM placed JOIN (SELECT cell, min(lowest) AS lowest FROM joined GROUP BY cell) ON cell = [r, c] GROUP BY lowest"""

_CUMULATIVE_LOADS = f"""
    SELECT * FROM ({label_requests_sql(clean_requests_sql(DATED_REQUESTS, order="log_date, request_id"))})
    JOIN (SELECT DISTINCT logged_at::DATE AS load_date FROM requests) ON log_date <= load_date"""

PROFILES_AFTER_EACH_LOAD = f"""
    SELECT load_date, poi_id, request_count, avg_distance, stddev_distance, radius, density
    FROM ({profile_pois_sql(_CUMULATIVE_LOADS, "load_date,")})"""
