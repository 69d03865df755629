"""Tests for graph operators on worst-case topologies: deep, dense, cyclic or skewed by a high-degree hub."""

import random
import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import to_arrow_table, assert_matches_sql, assert_rows, write_tables
from wayfold.operators.graph import bitsets, planning, routes, structure
from wayfold.operators.graph.components import (
    EDGES_PER_CHUNK,
    _find_roots,
    connected_components,
)
from wayfold.operators.graph.traversal import TaskGraph, reach, reach_through_hubs
from wayfold.plans import graph as graph_jobs
from wayfold.plans import graph_sql
from wayfold.session import session_settings

# Task 0 is a hub with equal in-degree and out-degree. Paths start at it, end at it or pass through it.
HUB_NEIGHBORS = range(1, 30_001)
HUB_PATHS = [
    path for task in HUB_NEIGHBORS for path in [(0, task), (-task, 0), (-task, 0, task)]
]
SKEW_SENSITIVE_JOBS = {
    graph_jobs.graph_all_paths: graph_sql.ALL_PATHS,
    graph_jobs.graph_shortest_path: graph_sql.SHORTEST_PATHS,
    graph_jobs.graph_path_counts: graph_sql.PATH_COUNTS,
    graph_jobs.graph_pending_tasks: graph_sql.PENDING_TASKS,
    graph_jobs.graph_resume_plan: graph_sql.RESUME_PLAN,
    graph_jobs.graph_redundant_edges: graph_sql.REDUNDANT_EDGES,
    graph_jobs.graph_downstream_impact: graph_sql.DOWNSTREAM_IMPACT,
}


@pytest.fixture(scope="module")
def table(spark):
    return lambda name, rows: spark.createDataFrame(
        to_arrow_table(name, rows)
    ).coalesce(2)


@pytest.fixture(scope="module")
def graph_of(table):
    return lambda edges: TaskGraph(table("task_edges", list(edges)))


def make_layered_edges(num_layers, width):
    """Return edges from task 0 through fully connected layers to task 1, forming ``width**num_layers`` paths."""
    layers = [
        [0],
        *[
            range(1000 * layer, 1000 * layer + width)
            for layer in range(1, num_layers + 1)
        ],
        [1],
    ]
    return [
        (src, dst)
        for src_layer, dst_layer in pairwise(layers)
        for src in src_layer
        for dst in dst_layer
    ]


def test_start_task_upstream_of_another_start_is_treated_as_completed(table, graph_of):
    graph = graph_of([(1, 3), (2, 3), (3, 5), (5, 6), (7, 7), (7, 8)])
    jobs = [
        (10, 1, 6),
        (11, 1, 6),
        (11, 3, 6),
        (12, 4, 6),
        (13, 6, 3),
        (14, None, 99),
        (15, None, 8),
        (16, 8, 8),
    ]
    assert_rows(
        planning.build_job_plans(graph, table("task_jobs", jobs)).select(
            "job_id", "task_order"
        ),
        [
            (10, "1,2,3,5,6"),
            (11, "3,5,6"),
            (12, "1,2,3,5,6"),
            (13, ""),
            (14, "99"),
            (15, None),
            (16, "8"),
        ],
    )


def test_paths_stop_at_goal_and_never_revisit_a_task(table, graph_of):
    graph = graph_of(
        [(0, 1), (0, 1), (1, 2), (2, 1), (1, 3), (2, 3), (3, 4), (0, 5), (0, 6), (6, 6)]
    )
    jobs = table("task_jobs", [(1, 0, 3), (1, 0, 3), (2, 9, 9), (3, 9, 3)])
    assert_rows(
        routes.all_paths(graph, jobs).select("job_id", "task_path"),
        [(1, "0>1>3"), (1, "0>1>2>3"), (2, "9")],
    )
    assert_rows(
        routes.find_dead_ends(graph, jobs).select("job_id", "task_path"),
        [(1, "0>5"), (3, "9")],
    )


def test_path_ties_are_broken_by_lowest_numeric_id(table, graph_of):
    graph = graph_of([(0, 10), (0, 9), (10, 2), (9, 30), (2, 1), (30, 1)])
    jobs = table("task_jobs", [(1, 0, 1)])
    assert routes.shortest_paths(graph, jobs).first().task_path == "0>9>30>1"
    assert planning.find_critical_chains(graph, jobs).first().chain == "0>9>30>1"


@pytest.mark.parametrize("local_links", [10**6, 0], ids=["in_one_task", "by_joins"])
def test_path_count_is_null_on_64_bit_overflow(
    table, graph_of, monkeypatch, local_links
):
    monkeypatch.setattr("wayfold.operators.graph.ordering.LOCAL_LINKS", local_links)
    counts = routes.count_paths(
        graph_of(make_layered_edges(21, 8)),
        table("task_jobs", [(1, 0, 1), (2, 1000, 1)]),
    )
    assert_rows(
        counts.drop("start_id", "goal_id"), [(1, 170, None, 22), (2, 162, 2**60, 21)]
    )


def test_path_count_is_null_when_start_is_in_a_cycle(table, graph_of):
    counts = routes.count_paths(
        graph_of([(0, 1), (0, 2), (2, 0)]), table("task_jobs", [(1, 0, 1)])
    )
    assert_rows(counts, [(1, 0, 1, 3, None, None)])


def test_all_paths_prunes_branches_that_cannot_reach_goal(table, graph_of):
    paths = routes.all_paths(
        graph_of([*make_layered_edges(21, 8), (0, 5)]), table("task_jobs", [(1, 0, 5)])
    )
    assert_rows(paths.select("task_path"), [("0>5",)])


def test_dead_end_search_prunes_branches_that_always_reach_goal(table, graph_of):
    paths = routes.find_dead_ends(
        graph_of([*make_layered_edges(21, 8), (1000, 5)]),
        table("task_jobs", [(1, 0, 1)]),
    )
    assert_rows(paths.select("task_path"), [("0>1000>5",)])


@pytest.mark.slow
def test_traversal_has_no_depth_limit(table, graph_of):
    tasks = random.Random(0).sample(range(1000), 111)
    graph = graph_of(pairwise(tasks))
    order = planning.task_order(graph, table("task_jobs", [(1, tasks[0], tasks[-1])]))
    assert [row.task_id for row in order.orderBy("step").collect()] == tasks
    levels = structure.compute_task_levels(graph, table("task_list", []))
    assert_rows(levels, [(task, level, False) for level, task in enumerate(tasks)])


def test_self_loops_inside_a_cycle_do_not_form_separate_groups(graph_of):
    graph = graph_of([(1, 1), (1, 2), (2, 2), (2, 1), (2, 3), (3, 3)])
    assert_rows(structure.find_cyclic_tasks(graph), [(1, 1, 2), (2, 1, 2), (3, 3, 1)])


@pytest.mark.slow
def test_chained_cycles_form_separate_groups(graph_of):
    cycles = [
        range(start, start + size)
        for start, size in zip(range(0, 200, 20), [2, 3, 15, 2, 4, 2, 2, 3, 2, 5])
    ]
    edges = [edge for cycle in cycles for edge in pairwise([*cycle, cycle[0]])]
    edges += [
        edge
        for prev, curr in pairwise(cycles)
        for edge in [(prev[0], -prev[1]), (-prev[1], curr[1])]
    ]
    cyclic_tasks = structure.find_cyclic_tasks(graph_of(edges))
    assert_rows(
        cyclic_tasks,
        [(task, cycle[0], len(cycle)) for cycle in cycles for task in cycle],
    )


def test_downstream_impact_avoids_cross_product_through_hub(table, graph_of):
    degree = 30_000
    graph = graph_of(
        [edge for task in range(1, degree + 1) for edge in [(-task, 0), (0, task)]]
        + [(-1, 1), (-1, 10**6)]
    )
    jobs = table("task_jobs", [(1, None, 1), (2, None, 10**6)])
    impact = structure.compute_downstream_impact(
        graph, table("task_list", []), jobs
    ).filter("task_id BETWEEN -2 AND 1")
    assert_rows(
        impact,
        [
            (-2, 1, degree + 1, 1),
            (-1, 3, degree + 2, 2),
            (0, degree, degree, 1),
            (1, 0, 0, 1),
        ],
    )


def test_reachability_avoids_cross_product_with_hundreds_of_hubs(
    table, graph_of, monkeypatch
):
    monkeypatch.setattr("wayfold.operators.graph.traversal.HUB_DEGREE", 130)
    spokes = [(hub, 1000 * hub + task) for hub in range(1, 301) for task in range(130)]
    graph = graph_of(
        edge for hub, task in spokes for edge in [(-task, hub), (hub, task)]
    )
    goals = graph.rows.filter("src > 0").selectExpr("dst AS origin")
    hub_sets, shared_df, own_df = reach_through_hubs(goals, graph.gathering_hubs)
    assert (hub_sets.count(), shared_df.count(), own_df.count()) == (
        len(spokes),
        len(spokes),
        2 * len(spokes),
    )
    hub_sets, shared_df, own_df = bitsets.compute_downstream_bitsets(
        graph, bitsets.assign_task_bits(graph, table("task_list", []))
    )
    assert (
        hub_sets.count() == len(spokes) + 300
        and shared_df.count() <= 4 * 300
        and own_df.count() <= 3 * len(spokes) + 300
    )


def test_downstream_tasks_are_packed_into_bitset_words(table, graph_of):
    graph = graph_of(make_layered_edges(8, 20))
    _, _, own_df = bitsets.compute_downstream_bitsets(
        graph, bitsets.assign_task_bits(graph, table("task_list", []))
    )
    word_count, task_count = (
        own_df.filter("node = 0").selectExpr("count(*)", "sum(bit_count(bits))").first()
    )
    assert (word_count, task_count) == (3, 162)


def test_redundant_edge_search_stops_at_lowest_prerequisite_level(
    graph_of, monkeypatch
):
    def reach_spy(*args):
        reach_results.append(reach(*args))
        return reach_results[-1]

    reach_results = []
    edges = [*make_layered_edges(10, 8), (3000, 6000)]
    monkeypatch.setattr(structure, "reach", reach_spy)
    assert_rows(structure.find_redundant_edges(graph_of(edges)), [(3000, 6000, 3)])
    assert reach_results[0].count() < 2 * len(edges)


@pytest.fixture(scope="module")
def hub_graph(graph_of):
    return graph_of(edge for task in HUB_NEIGHBORS for edge in [(-task, 0), (0, task)])


@pytest.mark.parametrize("search", [routes.all_paths, routes.shortest_paths])
def test_path_search_on_hub_graph_scales_with_output_size(table, hub_graph, search):
    paths = search(
        hub_graph, table("task_jobs", [(1, path[0], path[-1]) for path in HUB_PATHS])
    )
    assert sorted(paths.toArrow()["task_path"].to_pylist()) == sorted(
        ">".join(map(str, path)) for path in HUB_PATHS
    )


def test_path_counting_on_hub_graph_scales_with_output_size(table, hub_graph):
    counts = routes.count_paths(
        hub_graph, table("task_jobs", [(1, path[0], path[-1]) for path in HUB_PATHS])
    )
    assert_rows(
        counts.groupBy(*counts.columns[3:]).count(),
        [(2, 1, 1, 60_000), (3, 1, 2, 30_000)],
    )


def test_plans_starting_at_or_downstream_of_hub_scale_with_output_size(
    table, hub_graph
):
    jobs = table(
        "task_jobs",
        [
            job
            for task in HUB_NEIGHBORS
            for job in [(1, 0, task), (2, task % 30_000 + 1, task)]
        ],
    )
    order = planning.task_order(hub_graph, jobs).selectExpr(
        "job_id", "task_id = goal_id AS is_goal", "step"
    )
    expected_steps = [(1, False, 1), (1, True, 2), (2, True, 1)]
    assert_rows(
        order.groupBy(*order.columns).count(),
        [(*step, 30_000) for step in expected_steps],
    )
    chains = planning.find_critical_chains(hub_graph, jobs)
    assert_rows(
        chains.groupBy("job_id", "chain_tasks").count(),
        [(1, 2, 30_000), (2, 1, 30_000)],
    )


def test_redundant_edge_search_uses_lookup_instead_of_traversing_hub(graph_of):
    degree = 30_000
    edges = [
        edge
        for task in range(1, degree + 1)
        for edge in [(-task, 0), (0, task), (-task, task)]
    ]
    redundant_edges = structure.find_redundant_edges(
        graph_of([*edges, (10**6, -1), (10**6, 2), (10**6 + 1, 3)])
    )
    assert_rows(
        redundant_edges,
        [*[(-task, task, 2) for task in range(1, degree + 1)], (10**6, 2, 3)],
    )


@pytest.mark.parametrize("job", SKEW_SENSITIVE_JOBS, ids=lambda job: job.__name__)
@pytest.mark.parametrize(
    "seed", [0, *[pytest.param(seed, marks=pytest.mark.slow) for seed in (1, 2)]]
)
def test_jobs_match_sql_with_low_hub_threshold(spark, tmp_path, monkeypatch, seed, job):
    monkeypatch.setattr("wayfold.operators.graph.traversal.HUB_DEGREE", 2 + seed)
    monkeypatch.setattr("wayfold.operators.graph.planning.FEW_STARTS", 1 + seed)
    data_dir = write_tables(tmp_path, generate_edge_case_tables(seed))
    assert_matches_sql(job(spark, data_dir), data_dir, SKEW_SENSITIVE_JOBS[job])


def test_contracting_full_edge_chunk_stays_within_memory_limit():
    src, dst = np.random.default_rng(0).integers(
        0, EDGES_PER_CHUNK // 4, (2, EDGES_PER_CHUNK)
    )
    chunk = pa.Table.from_batches(pa.table({"src": src, "dst": dst}).to_batches(10_000))
    tracemalloc.start()
    try:
        result = _find_roots(chunk, seed=0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 32 * 2**20
    root_by_node = np.full(EDGES_PER_CHUNK, -1)
    root_by_node[result["node"]] = result["root"]
    assert (root_by_node[src] == root_by_node[dst]).all() and root_by_node[
        src
    ].min() >= 0


def test_connected_components_of_long_chains_and_stars(table, spark, monkeypatch):
    monkeypatch.setattr("wayfold.operators.graph.components.EDGES_PER_CHUNK", 200)
    nodes = random.Random(1).sample(range(-(10**12), 10**12), 6000)
    chain, star = nodes[:4000], nodes[4000:]
    edges = table("task_edges", [*pairwise(chain), *[(star[0], leaf) for leaf in star]])
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}
    ):
        components = connected_components(edges)
    expected = [(members, min(members), len(members)) for members in (chain, star)]
    assert_rows(
        components,
        [
            (node, min_id, size)
            for members, min_id, size in expected
            for node in members
        ],
    )
