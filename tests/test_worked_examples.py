"""Tests that check jobs against hand-computed results on small tables. All coordinates are on the equator."""

import math
from datetime import date, datetime

import pytest

from tests.support import assert_rows, write_tables
from wayfold.plans import catalog, cleaning, graph, models, profiles, scores
from wayfold.sources.results import read_result

KM_PER_DEGREE = 6371 * math.pi / 180
EARLY = datetime(2024, 4, 1, 9)
NOON = datetime(2024, 4, 1, 12)
NEXT_WEEK = datetime(2024, 4, 8)
POIS = [("A", 0, "0", "0"), ("B", 1, "0", "10"), ("C", 2, "-0.0", " 1e1")]


def make_request(request_id, lon, ts=None, device=None, logged_at=NOON):
    return (
        request_id,
        ts or f"2024-04-01 11:30:00.{request_id:03d}",
        "0",
        str(lon),
        device,
        None,
        None,
        logged_at,
    )


def expected_density(count, radius):
    return count / (3.14 * radius**2)


# POI A has requests at distances 1, 2 and 8. POI B has one at 4 and three at 3, two of which share a timestamp.
REQUEST_LOG = [
    *[
        make_request(request_id, lon)
        for request_id, lon in enumerate([1, 2, -8, 14, "N/A"])
    ],
    make_request(5, 7, "2024-04-01 10:00:00.000", device=8),
    make_request(6, 7, "2024-04-01 10:00:00.000", device=9),
    make_request(7, 7, "yesterday"),
]
# POI A has 19 requests at distance 1, each formatted differently, and one at 21. POI B has requests at 1 and 2.
CLUSTERED_REQUESTS = [
    make_request(request_id, lon)
    for request_id, lon in enumerate(
        [*[f"{1:.{precision}f}" for precision in range(19)], -21, 11, 12]
    )
]
NEARBY_REQUESTS = [
    make_request(1, 2**-10, device=7),
    make_request(2, -(2**-9), device=7),
    make_request(3, 0.0021, device=8),
]
TASK_TABLES = {
    "task_edges": [(1, 2), (1, 2), (2, 3), (1, 3), (0, 1), (4, 4), (4, 5), (None, 3)],
    "task_list": [(0,), (1,), (1,), (2,), (3,), (5,)],
    "task_jobs": [(10, 1, 3), (11, None, 3), (12, None, 5)],
    "task_runs": [
        (1, 1, "completed", NOON),
        (2, 2, "started", EARLY),
        (3, 3, "started", NOON),
    ],
}
POI_B_STATS_BY_POLICY = {
    "none": (4, 13 / 4),
    "chained": (2, 3.5),
    "keep_first": (3, 10 / 3),
    "drop_suspicious": (2, 3.5),
}

EXAMPLES = {
    cleaning.request_quality_report: (
        [*REQUEST_LOG, REQUEST_LOG[0], make_request(8, 181)],
        [(date(2024, 4, 1), 10, 9, 1, 2, 1, 1)],
    ),
    profiles.distance_outliers: (
        CLUSTERED_REQUESTS,
        [(19, "A", 21.0, 19 / math.sqrt(20))],
    ),
    profiles.trimmed_poi_profile: (
        CLUSTERED_REQUESTS,
        [
            ("A", 20, 1.0, 19, 1.0, expected_density(19, 1)),
            ("B", 2, 2.0, 2, 1.5, expected_density(2, 2)),
        ],
    ),
    profiles.request_hotspots: (CLUSTERED_REQUESTS, [(0, 64, 1, 19, 0.0, 1.0, 1.0)]),
    profiles.great_circle_profile: (
        REQUEST_LOG,
        [
            (
                "A",
                3,
                11 / 3 * KM_PER_DEGREE,
                8 * KM_PER_DEGREE,
                expected_density(3, 8 * KM_PER_DEGREE),
                0,
            ),
            (
                "B",
                2,
                3.5 * KM_PER_DEGREE,
                4 * KM_PER_DEGREE,
                expected_density(2, 4 * KM_PER_DEGREE),
                0,
            ),
        ],
    ),
    profiles.profile_by_cleaning_policy: (
        REQUEST_LOG,
        [
            (policy, *profile)
            for policy, (count, mean) in POI_B_STATS_BY_POLICY.items()
            for profile in [
                ("A", 3, 11 / 3, 8.0, expected_density(3, 8)),
                ("B", count, mean, 4.0, expected_density(count, 4)),
            ]
            + [("C", None, None, None, None)]
        ],
    ),
    profiles.suspicious_share_by_poi: (
        REQUEST_LOG,
        [("A", 3, 0, 0, 0, 0.0), ("B", 4, 2, 1, 2, 0.5)],
    ),
    profiles.poi_closure_impact: (
        REQUEST_LOG,
        [("A", "B", 3, 8.0), ("B", "C", 2, 0.0)],
    ),
    profiles.poi_circle_overlaps: (REQUEST_LOG, [("A", "B", 1, 0.5)]),
    profiles.request_density_grid: (
        CLUSTERED_REQUESTS,
        [
            (zoom, 0, lon * zoom, *cell)
            for zoom in (1, 8, 64)
            for lon, *cell in [
                (1, 19, 1.0, "A"),
                (-21, 1, 21.0, "A"),
                (11, 1, 1.0, "B"),
                (12, 1, 2.0, "B"),
            ]
        ],
    ),
    scores.density_scaler_model: (
        [*REQUEST_LOG, make_request(8, 4, logged_at=NEXT_WEEK)],
        [
            (
                "A",
                expected_density(1, 4),
                -6.0,
                2 * math.log(4 / 3) / math.log(8 / 3) - 1,
            )
        ],
    ),
    models.distance_decay_model: (
        REQUEST_LOG,
        [("A", 3, -2.0, -math.log10(3.14 * 3), 1.0)],
    ),
    catalog.shadowed_pois: ([], [("C", "B")]),
    catalog.catalog_requests_within_radius: (
        NEARBY_REQUESTS,
        [("A", 2, 1, 3 / 2**11), ("B", 0, 0, None), ("C", 0, 0, None)],
    ),
    graph.graph_edges: (
        [],
        [
            *[
                (*edge, True, True, False)
                for edge in [(0, 1, 1), (1, 2, 2), (1, 3, 1), (2, 3, 1)]
            ],
            (4, 4, 1, False, False, True),
            (4, 5, 1, False, True, False),
        ],
    ),
    graph.graph_successors: ([], [(10, 1, 2), (10, 1, 3)]),
    graph.graph_prerequisites: (
        [],
        [
            (12, 5, 4, 1),
            *[(job, 3, *task) for job in (10, 11) for task in [(0, 2), (1, 1), (2, 1)]],
        ],
    ),
    graph.graph_resume_plan: ([], [(2, 2, 0), (3, 2, 1), (4, 1, None), (5, 1, None)]),
    graph.graph_order_violations: ([], [(1, 2, EARLY, NOON), (2, 3, NOON, None)]),
}


@pytest.mark.parametrize("job", EXAMPLES, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, tmp_path, job):
    requests, expected = EXAMPLES[job]
    data_dir = write_tables(
        tmp_path,
        {"requests": requests, "pois": POIS, "poi_catalog": POIS, **TASK_TABLES},
    )
    assert_rows(job(spark, data_dir), expected)


def test_rejected_blocked_and_quarantined_rows_are_persisted(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", {"requests": REQUEST_LOG, **TASK_TABLES})
    output_dir = str(tmp_path / "out")
    for job in (
        graph.graph_edges,
        graph.graph_task_order,
        cleaning.clean_drop_suspicious,
    ):
        job(spark, data_dir, output_dir)
    assert_rows(read_result(spark, output_dir, "rejected_edges"), [(None, 3)])
    assert_rows(read_result(spark, output_dir, "blocked_jobs"), [(12, 5, 2)])
    quarantined_df = read_result(spark, output_dir, "clean_drop_suspicious").filter(
        "rows = 'quarantined'"
    )
    assert_rows(quarantined_df.drop("rows"), REQUEST_LOG[5:7])
