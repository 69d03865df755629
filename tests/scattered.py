"""Synthetic test data: hundreds of small random graphs and random coordinates across the globe."""

from __future__ import annotations

import random

from tests.awkward import BASE_TIME


def generate_random_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate random rows for the graph tables, the request log and the POI tables."""
    rng = random.Random(seed)
    device_ids = [None, -(2**63), 2**63 - 1, *range(-100, 100)]
    change_kinds = ["add", "move", "remove"]
    return {
        **_generate_graph_tables(rng),
        "requests": [
            (
                n,
                f"t{n}",
                *_random_position(rng),
                rng.choice(device_ids),
                None,
                None,
                BASE_TIME,
            )
            for n in range(6000)
        ],
        "pois": [(f"P{n}", n * 7 % 401, *_random_position(rng)) for n in range(400)],
        "poi_catalog": [
            (f"C{n}", n * 7 % 1201, *_random_position(rng)) for n in range(1200)
        ],
        "poi_changes": [
            (
                n,
                f"C{rng.randrange(2000)}",
                rng.choice(change_kinds),
                *_random_position(rng),
                BASE_TIME,
            )
            for n in range(1500)
        ],
    }


def _generate_graph_tables(rng: random.Random) -> dict[str, list[tuple]]:
    edges, jobs, runs = [], [], []
    for graph_id in range(-200, 200):
        tasks = rng.sample(
            range(100 * graph_id, 100 * graph_id + 100), rng.randint(2, 8)
        )
        for _ in range(rng.randint(1, 2 * len(tasks))):
            forward_edge = sorted(rng.sample(tasks, 2), key=tasks.index)
            edges.append(
                tuple(forward_edge if graph_id % 2 else rng.choices(tasks, k=2))
            )
        for goal in rng.choices(tasks, k=3):
            jobs += [
                (graph_id, start, goal, BASE_TIME)
                for start in rng.choices([None, *tasks], k=rng.randint(1, 2))
            ]
        for task in rng.choices(tasks, k=5):
            runs.append(
                (
                    len(runs),
                    task,
                    rng.choice(["started", "completed", "failed"]),
                    BASE_TIME,
                )
            )
    return {"task_edges": edges, "task_jobs": jobs, "task_runs": runs}


def _random_position(rng: random.Random) -> tuple[str, str]:
    sign = rng.choice([1, -1])
    uniform = rng.uniform(-90, 90), rng.uniform(-180, 180)
    polar = sign * rng.uniform(85, 90), rng.uniform(-180, 180)
    near_antimeridian = rng.uniform(-20, 20), sign * rng.uniform(178, 180)
    grid_aligned = rng.randrange(-90, 91, 15), rng.randrange(-180, 181, 15)
    clustered = f"{rng.gauss(0, 0.002):.4f}", f"{rng.gauss(0, 0.002):.4f}"
    lat, lon = rng.choice([uniform, polar, near_antimeridian, grid_aligned, clustered])
    return str(lat), str(lon)
