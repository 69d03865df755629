"""DuckDB reference queries for the expected results of the cleaning jobs."""

from wayfold.plans.inputs_sql import (
    DATED_REQUESTS,
    HAS_VALID_COORDINATES,
    REQUESTS,
    SENT_AT,
    clean_requests_sql,
    deduplicate_sql,
    with_position_sql,
)

LOWEST_REQUESTS = "SELECT DISTINCT * FROM requests ORDER BY request_id LIMIT 20"

COORDINATES = f"SELECT DISTINCT request_id, latitude AS lat, longitude AS lon FROM ({with_position_sql(REQUESTS)})"

DAILY_QUALITY = f"""
    SELECT log_date, count(*) AS row_count, count(DISTINCT request_id) AS request_count,
           count(DISTINCT request_id) FILTER (sent_at IS NULL) AS bad_time,
           count(DISTINCT request_id) FILTER (logged_at > sent_at + INTERVAL 1 HOUR) AS late,
           count(DISTINCT request_id) FILTER (latitude + longitude IS NULL) AS bad_position,
           count(DISTINCT request_id) FILTER (latitude + longitude IS NOT NULL AND NOT ({HAS_VALID_COORDINATES})) AS out_of_range
    FROM (SELECT *, {SENT_AT} AS sent_at FROM ({with_position_sql(DATED_REQUESTS)})) GROUP BY log_date"""

FIRST_PER_LOCATION = deduplicate_sql(REQUESTS, "lat, lon")

FIRST_PER_TIME = deduplicate_sql(REQUESTS, "ts")

FIRST_PER_LOCATION_THEN_TIME = clean_requests_sql(REQUESTS)

FIRST_PER_TIME_LOCATION = deduplicate_sql(REQUESTS, "ts, lat, lon")

NON_DUPLICATE_REQUESTS = (
    "SELECT * FROM requests QUALIFY count(*) OVER (PARTITION BY ts, lat, lon) = 1"
)

CLEANING_OUTCOMES = """
    WITH first_pass AS (
        SELECT DISTINCT request_id, ts, min(request_id) OVER (PARTITION BY lat, lon) AS location_winner,
               count(*) OVER (PARTITION BY ts, lat, lon) > 1 AS suspicious
        FROM requests),
    second_pass AS (
        SELECT *, min(request_id) FILTER (request_id = location_winner) OVER (PARTITION BY ts) AS time_winner
        FROM first_pass)
    SELECT request_id,
           CASE WHEN request_id != location_winner THEN 'same_location'
                WHEN request_id != time_winner THEN 'same_time' ELSE 'kept' END AS outcome,
           CASE outcome WHEN 'same_location' THEN location_winner WHEN 'same_time' THEN time_winner END AS lost_to,
           suspicious
    FROM second_pass"""
