"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from wayfold.plans.cleaning_sql import FIRST_PER_TIME_LOCATION
from wayfold.plans.graph_sql import GRAPH_CTES, PLAN_CTES
from wayfold.plans.inputs_sql import (
    REQUESTS,
    SENT_AT,
    label_requests_sql,
    profile_pois_sql,
    min_max_scale_sql,
)

ROW_LABELS = (
    f"SELECT request_id, poi_id, distance FROM ({label_requests_sql(REQUESTS)})"
)

DISTINCT_TIME_LOCATIONS = "SELECT DISTINCT ts, lat, lon FROM requests"

DUPLICATE_TIME_LOCATIONS = """
    SELECT min(request_id) AS first_request_id, ts, lat, lon, count(*) AS row_count,
           min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
    FROM requests GROUP BY ts, lat, lon HAVING count(*) > 1"""

LIVE_PROFILES = f"""
    SELECT poi_id, request_count, avg_distance, stddev_distance, radius, density,
           {min_max_scale_sql("density", 10)} AS density_scaled
    FROM ({profile_pois_sql(label_requests_sql(FIRST_PER_TIME_LOCATION))})"""

_ON_TIME_REQUESTS = f"""
    SELECT *, date_trunc('hour', sent_at) AS hour_start FROM (SELECT DISTINCT *, {SENT_AT} AS sent_at FROM requests)
    WHERE sent_at BETWEEN logged_at - INTERVAL 2 HOUR AND logged_at + INTERVAL 10 MINUTE"""

UNTIMELY_REQUEST_IDS = f"SELECT request_id FROM requests EXCEPT SELECT request_id FROM ({_ON_TIME_REQUESTS})"

HOURLY_TRAFFIC = f"""
    SELECT poi_id, hour_start, request_count, avg_distance, radius
    FROM ({profile_pois_sql(label_requests_sql(_ON_TIME_REQUESTS), "hour_start,")})"""

JOB_PLANS = f"""{PLAN_CTES},
    started AS (
        SELECT job_id, goal_id, count(start_id) AS start_count FROM jobs NATURAL LEFT JOIN questions GROUP BY ALL)
    SELECT job_id, goal_id, start_count, count(task_id) AS task_count,
           if(count(task_id) = count(step), coalesce(string_agg(task_id, ',' ORDER BY step), ''), NULL) AS task_order
    FROM started LEFT JOIN ordered USING (job_id, goal_id) GROUP BY job_id, goal_id, start_count"""

TASK_STATUS = f"""{GRAPH_CTES},
    states AS (
        SELECT task_id, bool_or(run_state = 'completed') AS done,
               last(run_state ORDER BY event_at, run_event_id) AS latest
        FROM task_runs WHERE run_state IN ('started', 'completed', 'failed') GROUP BY task_id),
    held AS (
        SELECT dst AS task_id, count(*) AS needs FROM edges LEFT JOIN states ON src = states.task_id
        WHERE done IS NOT TRUE GROUP BY dst)
    SELECT task_id,
           CASE WHEN done THEN 'done' WHEN latest = 'started' THEN 'running'
                WHEN needs IS NULL THEN 'ready' ELSE 'waiting' END AS status,
           coalesce(needs, 0) AS open_prerequisites
    FROM tasks LEFT JOIN states USING (task_id) LEFT JOIN held USING (task_id)"""
