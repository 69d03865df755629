"""DuckDB reference queries for the exact values that the approximate jobs estimate."""

from wayfold.plans.inputs_sql import (
    DATED_REQUESTS,
    LABELLED_REQUESTS,
    label_requests_sql,
)

SORTED_DISTANCES = f"SELECT poi_id, list(distance ORDER BY distance) FROM ({LABELLED_REQUESTS}) GROUP BY poi_id"

EXACT_REACH = f"""
    SELECT poi_id, coalesce(log_date::VARCHAR, 'all') AS period, count(*) AS row_count,
           count(DISTINCT device_id) AS devices, count(DISTINCT [lat, lon]) AS locations
    FROM ({label_requests_sql(DATED_REQUESTS)}) WHERE poi_id IS NOT NULL GROUP BY GROUPING SETS ((poi_id, log_date), (poi_id))"""

LOCATION_COUNTS = "SELECT lat, lon, count(*) FROM requests WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY lat, lon"
