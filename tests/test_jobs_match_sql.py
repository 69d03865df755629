"""Check that every job expressible in SQL matches its DuckDB reference query."""

import pytest

from tests.support import assert_matches_sql
from wayfold.plans import (
    catalog,
    catalog_sql,
    cleaning,
    cleaning_sql,
    graph,
    graph_sql,
    models,
    models_sql,
    profiles,
    profiles_sql,
    scores,
    scores_sql,
    streams,
    streams_sql,
)

SQL_BY_JOB = {
    cleaning.preview_requests: cleaning_sql.LOWEST_REQUESTS,
    cleaning.parse_coordinates: cleaning_sql.COORDINATES,
    cleaning.request_quality_report: cleaning_sql.DAILY_QUALITY,
    cleaning.dedup_by_location: cleaning_sql.FIRST_PER_LOCATION,
    cleaning.dedup_by_time: cleaning_sql.FIRST_PER_TIME,
    cleaning.clean_chained: cleaning_sql.FIRST_PER_LOCATION_THEN_TIME,
    cleaning.clean_keep_first: cleaning_sql.FIRST_PER_TIME_LOCATION,
    cleaning.clean_drop_suspicious: cleaning_sql.NON_DUPLICATE_REQUESTS,
    cleaning.cleaning_audit: cleaning_sql.CLEANING_OUTCOMES,
    profiles.nearest_poi: profiles_sql.REQUEST_LABELS,
    profiles.poi_profile: profiles_sql.PROFILES,
    profiles.poi_distance_stats: profiles_sql.DISTANCE_STATS,
    profiles.poi_radius: profiles_sql.RADII,
    profiles.poi_request_count: profiles_sql.REQUEST_COUNTS,
    profiles.farthest_requests: profiles_sql.FARTHEST_REQUESTS,
    profiles.distance_outliers: profiles_sql.DISTANCE_OUTLIERS,
    profiles.idle_pois: profiles_sql.IDLE_POIS,
    profiles.trimmed_poi_profile: profiles_sql.TRIMMED_PROFILES,
    profiles.great_circle_profile: profiles_sql.PROFILES_ON_GLOBE,
    profiles.profile_by_cleaning_policy: profiles_sql.PROFILES_BY_POLICY,
    profiles.suspicious_share_by_poi: profiles_sql.SUSPICIOUS_SHARES,
    profiles.poi_closure_impact: profiles_sql.CLOSURE_IMPACT,
    profiles.poi_circle_overlaps: profiles_sql.CIRCLE_OVERLAPS,
    profiles.request_density_grid: profiles_sql.HEAT_MAP,
    profiles.request_hotspots: profiles_sql.HOTSPOTS,
    profiles.incremental_profile_refresh: profiles_sql.PROFILES_AFTER_EACH_LOAD,
    scores.active_pois: scores_sql.SCORABLE_PROFILES,
    scores.poi_scores: scores_sql.SCORE_REPORT,
    scores.density_minmax: scores_sql.DENSITY_SCORES,
    scores.density_log_minmax: scores_sql.LOG_DENSITY_SCORES,
    scores.popularity_robust: scores_sql.ROBUST_POPULARITY,
    scores.density_report: scores_sql.DENSITY_FINDINGS,
    scores.daily_poi_scores: scores_sql.DAILY_SCORES,
    scores.density_scaler_model: scores_sql.LATER_SCORES_ON_FIRST_WEEK_SCALE,
    catalog.catalog_nearest_poi: catalog_sql.CATALOG_LABELS,
    catalog.catalog_popularity_ranking: catalog_sql.POPULARITY_BY_RANK,
    catalog.catalog_requests_within_radius: catalog_sql.NEARBY_TRAFFIC,
    catalog.shadowed_pois: catalog_sql.SHADOWED_POIS,
    catalog.catalog_duplicate_groups: catalog_sql.DUPLICATE_GROUPS,
    catalog.catalog_merge_changes: catalog_sql.MERGED_CATALOG,
    catalog.catalog_relabel_changes: catalog_sql.CHANGED_LABELS,
    graph.graph_edges: graph_sql.CHECKED_EDGES,
    graph.graph_successors: graph_sql.SUCCESSORS,
    graph.graph_all_paths: graph_sql.ALL_PATHS,
    graph.graph_dead_ends: graph_sql.DEAD_ENDS,
    graph.graph_shortest_path: graph_sql.SHORTEST_PATHS,
    graph.graph_path_counts: graph_sql.PATH_COUNTS,
    graph.graph_prerequisites: graph_sql.PREREQUISITES,
    graph.graph_pending_tasks: graph_sql.PENDING_TASKS,
    graph.graph_task_order: graph_sql.TASK_ORDER,
    graph.graph_critical_chain: graph_sql.CRITICAL_CHAINS,
    graph.graph_resume_plan: graph_sql.RESUME_PLAN,
    graph.graph_order_violations: graph_sql.ORDER_VIOLATIONS,
    graph.graph_cycles: graph_sql.CYCLE_GROUPS,
    graph.graph_levels: graph_sql.TASK_LEVELS,
    graph.graph_components: graph_sql.COMPONENTS,
    graph.graph_downstream_impact: graph_sql.DOWNSTREAM_IMPACT,
    graph.graph_redundant_edges: graph_sql.REDUNDANT_EDGES,
    streams.stream_label_requests: streams_sql.ROW_LABELS,
    streams.stream_suspicious_groups: streams_sql.DUPLICATE_TIME_LOCATIONS,
    streams.stream_poi_profile: streams_sql.LIVE_PROFILES,
    streams.stream_hourly_poi_traffic: streams_sql.HOURLY_TRAFFIC,
    streams.stream_job_plans: streams_sql.JOB_PLANS,
    streams.stream_ready_tasks: streams_sql.TASK_STATUS,
    models.distance_decay_model: models_sql.DISTANCE_DECAY,
}

# Together, these jobs cover every code path that runs only on very large inputs.
SIZE_DEPENDENT_JOBS = [
    cleaning.cleaning_audit,
    profiles.great_circle_profile,
    profiles.poi_closure_impact,
    profiles.trimmed_poi_profile,
    catalog.catalog_popularity_ranking,
    catalog.catalog_requests_within_radius,
    catalog.catalog_duplicate_groups,
    catalog.catalog_relabel_changes,
    graph.graph_all_paths,
    graph.graph_path_counts,
    graph.graph_task_order,
    graph.graph_critical_chain,
    graph.graph_resume_plan,
    graph.graph_cycles,
    graph.graph_downstream_impact,
]

# These jobs run graph or spatial searches, so their edge cases depend on the input's topology or geometry.
SHAPE_DEPENDENT_JOBS = [
    profiles.great_circle_profile,
    profiles.poi_closure_impact,
    profiles.poi_circle_overlaps,
    catalog.catalog_requests_within_radius,
    catalog.catalog_duplicate_groups,
    catalog.catalog_relabel_changes,
    *[job for job in SQL_BY_JOB if job.__module__ == graph.__name__],
]

# These jobs trigger Spark actions while building their query plan.
EAGER_JOBS = [
    cleaning.preview_requests,
    profiles.poi_circle_overlaps,
    profiles.request_hotspots,
    profiles.incremental_profile_refresh,
    scores.poi_scores,
    scores.popularity_robust,
    scores.density_report,
    scores.daily_poi_scores,
    scores.density_scaler_model,
    catalog.catalog_popularity_ranking,
    catalog.catalog_duplicate_groups,
    graph.graph_task_order,
    graph.graph_cycles,
    streams.stream_poi_profile,
]


def job_name(job):
    return job.__name__


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=job_name)
def test_sample_tables(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, SQL_BY_JOB[job])


@pytest.mark.slow
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=job_name)
def test_edge_case_tables(spark, awkward_dir, job):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, SQL_BY_JOB[job])


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS, ids=job_name)
def test_without_broadcasts(spark, awkward_dir, as_if_huge, job):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, SQL_BY_JOB[job])


@pytest.mark.slow
@pytest.mark.parametrize("job", SHAPE_DEPENDENT_JOBS, ids=job_name)
def test_random_graphs_and_locations(spark, scattered_dir, job):
    assert_matches_sql(job(spark, scattered_dir), scattered_dir, SQL_BY_JOB[job])


@pytest.mark.parametrize("job", EAGER_JOBS, ids=job_name)
def test_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), empty_dir, SQL_BY_JOB[job])
