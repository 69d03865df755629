"""DuckDB reference queries for the expected output of the scoring jobs."""

from wayfold.plans.inputs_sql import (
    DATED_REQUESTS,
    clean_requests_sql,
    label_requests_sql,
    profile_pois_sql,
    min_max_scale_sql,
)
from wayfold.plans.profiles_sql import PROFILES

SCORABLE_PROFILES = f"SELECT * FROM ({PROFILES}) WHERE density IS NOT NULL"

SCORE_REPORT = f"""
    SELECT poi_id, round(COLUMNS(['poi_lat', 'poi_lon', 'avg_distance', 'stddev_distance', 'radius']), 3),
           request_count, round(COLUMNS('density'), 3)
    FROM (SELECT *, {min_max_scale_sql("density", 10)} AS density_scaled, log10(density) AS log_density,
                 {min_max_scale_sql("log10(density)", 1)} AS log_density_scaled
          FROM ({SCORABLE_PROFILES}))"""

DENSITY_SCORES = f"SELECT poi_id, density, density_scaled FROM ({SCORE_REPORT})"

LOG_DENSITY_SCORES = (
    f"SELECT poi_id, log_density, log_density_scaled FROM ({SCORE_REPORT})"
)

ROBUST_POPULARITY = f"""
    WITH logs AS (SELECT poi_id, log10(density) AS log_density FROM ({SCORABLE_PROFILES})),
    middle AS (
        SELECT quantile_cont(log_density, 0.5) AS centre,
               coalesce(nullif(quantile_cont(log_density, 0.75) - quantile_cont(log_density, 0.25), 0),
                        nullif(stddev_samp(log_density), 0)) AS spread
        FROM logs)
    SELECT poi_id, log_density, coalesce(10 * tanh((log_density - centre) / spread), 0) AS popularity
    FROM logs, middle"""

DENSITY_FINDINGS = f"""
    SELECT poi_id,
           CASE WHEN request_count IS NULL THEN 'idle' WHEN radius = 0 THEN 'zero_radius' ELSE 'usable' END AS status,
           count(density) OVER () AS usable_pois, log10(density / min(density) OVER ()) AS orders_above_sparsest
    FROM ({PROFILES})"""

DAILY_SCORES = f"""
    SELECT log_date, poi_id, request_count, radius, density,
           {min_max_scale_sql("density", 10, "PARTITION BY log_date")} AS density_scaled,
           {min_max_scale_sql("log10(density)", 1, "PARTITION BY log_date")} AS log_density_scaled
    FROM ({profile_pois_sql(label_requests_sql(clean_requests_sql(DATED_REQUESTS, "log_date,")), "log_date,")}) WHERE density IS NOT NULL"""

_SPLIT_REQUESTS = "SELECT *, logged_at::DATE - min(logged_at::DATE) OVER () < 7 AS training FROM requests"

LATER_SCORES_ON_FIRST_WEEK_SCALE = f"""
    WITH periods AS ({profile_pois_sql(label_requests_sql(clean_requests_sql(_SPLIT_REQUESTS, "training,")), "training,")}),
    model AS (SELECT min(density) AS low, max(density) AS high FROM periods WHERE training)
    SELECT poi_id, density,
           CASE WHEN low = high THEN 0 ELSE -10 + 20 * (density - low) / (high - low) END AS density_scaled,
           CASE WHEN low = high THEN 0
                ELSE -1 + 2 * (log10(density) - log10(low)) / (log10(high) - log10(low)) END AS log_density_scaled
    FROM periods, model WHERE NOT training AND density IS NOT NULL"""
