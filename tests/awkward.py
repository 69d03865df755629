"""Generators for small input tables with many edge cases. All data is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

BASE_TIME = datetime(2024, 3, 9, 22)
NON_NUMERIC_VALUES = [None, "", " ", "NaN", "-Infinity", "N/A"]
UNPARSABLE_COORDINATES = [
    *NON_NUMERIC_VALUES,
    "4,5",
    "4.5°N",
    "−4.5",
    "4.5f",
    "0x1p2",
    "4.5\n",
    "\t4.5",
    "1e39",
]
EXTREME_COORDINATES = [
    ("999.0", "999.0"),
    ("1e30", "2"),
    ("-3e38", "3e38"),
    ("-89.9", "-179.99"),
    ("0", "-0.0"),
    ("90", "180"),
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2024-02-30 10:00:00.000",
    "2024-03-10T02:30:00.000Z",
    "1970-01-01 00:00:00.000",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for the tables that are not stored as text files, keyed by table name."""
    rng = random.Random(seed)
    catalog = _generate_catalog(rng)
    edges = _generate_edges(rng)
    tasks = sorted({task for edge in edges for task in edge if task is not None})
    return {
        "requests": _requests(rng),
        "pois": _generate_pois(rng),
        "poi_catalog": catalog,
        "poi_changes": _generate_changes(rng, [poi[0] for poi in catalog]),
        "task_edges": edges,
        "task_list": [
            (task,) for task in [*rng.sample(tasks, len(tasks) // 2), 900, 900, 901]
        ],
        "task_jobs": _generate_jobs(rng, tasks),
        "task_runs": _generate_runs(rng, tasks),
    }


def _random_position(rng: random.Random) -> tuple[str | None, str | None]:
    roll = rng.random()
    if roll < 0.3:
        number_format = rng.choice(["{}", " {} ", "{:+}", "{:e}"])
        return number_format.format(rng.randrange(9) / 4), str(rng.randrange(9) / 4)
    if roll < 0.6:
        return f"{rng.gauss(5, 0.0006):.6f}", f"{rng.gauss(-5, 0.0006):.6f}"
    if roll < 0.7:
        return (
            f"{rng.gauss(40, 0.02):.4f}",
            f"{rng.choice([1, -1]) * rng.uniform(179.9, 180):.4f}",
        )
    if roll < 0.76:
        return rng.choice(UNPARSABLE_COORDINATES), rng.choice(["1.5", None])
    return f"{rng.uniform(-8, 8):.3f}", f"{rng.uniform(-8, 8):.3f}"


def _requests(rng: random.Random) -> list[tuple]:
    rows = []
    positions = [
        *EXTREME_COORDINATES,
        ("-30", "60"),
        *[_random_position(rng) for _ in range(500)],
        *[("1.25", "1.5")] * 150,
    ]
    for request_id, position in zip(
        rng.sample(range(-100, 5000), len(positions)), positions
    ):
        logged_at = BASE_TIME + timedelta(
            days=rng.choice([0, 0, 8]), seconds=rng.randrange(7200, 30000)
        )
        delay = rng.choice(
            [0, 1, 3600, 3600.001, 7200, 7200.001, -600, -600.001, 90000]
        )
        sent_at = (logged_at - timedelta(seconds=delay)).isoformat(" ", "milliseconds")
        if len(rows) > len(EXTREME_COORDINATES):
            sent_at = rng.choice(
                [sent_at] * 12
                + [
                    f" {sent_at}",
                    rng.choice(EDGE_CASE_TIMESTAMPS),
                    rows[-1][1],
                    rows[-1][1],
                ]
            )
        rows.append(
            (
                request_id,
                sent_at,
                *position,
                rng.choice([None, *range(12)]),
                "Town",
                None,
                logged_at,
            )
        )
    return rows + rng.sample(rows, 30) + [min(rows)] * 200


def _generate_pois(rng: random.Random) -> list[tuple]:
    grid = [(f" {lat}", f"{lon}.00") for lat in range(3) for lon in range(3)]
    extra_positions = [
        ("-0.0", "0"),
        ("1.0", "1e0"),
        ("40", "179.95"),
        ("5", "-5"),
        ("-30", "60"),
        ("70", "-100"),
        ("95", "10"),
    ]
    return _build_poi_rows(
        rng, "P", [*grid, *extra_positions, (None, "1"), ("NaN", "NaN"), ("1e400", "0")]
    )


def _generate_catalog(rng: random.Random) -> list[tuple]:
    chain = [(f"{-3 + step * 0.00015:.6f}", "7") for step in range(30)]
    outliers = [("1e18", "5"), ("2e18", "5"), ("1e18", "5.0001")]
    return _build_poi_rows(
        rng,
        "C",
        [
            *[_random_position(rng) for _ in range(200)],
            *chain,
            *outliers,
            *[("5", "-5")] * 60,
        ],
    )


def _build_poi_rows(
    rng: random.Random, prefix: str, positions: list[tuple]
) -> list[tuple]:
    sort_keys = rng.sample(range(3 * len(positions)), len(positions))
    return [
        (f"{prefix}{i}", sort_keys[i], *position)
        for i, position in enumerate(positions)
    ]


def _generate_changes(rng: random.Random, existing_ids: list[str]) -> list[tuple]:
    poi_ids = [None, "new", "New", "Ñew", "new2", "new3", *rng.sample(existing_ids, 40)]
    change_types = ["add", "add", "move", "move", "remove", "Remove", None]
    rows = [
        (
            change_id,
            rng.choice(poi_ids),
            rng.choice(change_types),
            *_random_position(rng),
            BASE_TIME + timedelta(minutes=change_id % 3),
        )
        for change_id in rng.sample(range(1000), 120)
    ]
    tied_rows = [
        (1000 + i, poi_id, "add", "-6", "-6", BASE_TIME)
        for i, poi_id in enumerate(["tie_b", "tie_A"])
    ]
    return rows + rows[:10] + tied_rows


def _generate_edges(rng: random.Random) -> list[tuple]:
    cycle_edges = [(80, 80), (81, 82), (82, 81), (82, 83), (83, 84), (84, 85), (85, 84)]
    edges = [(None, 1), (2, None), (None, None), (-5, 0), *cycle_edges]
    for first_id in (1, 21, 2**40):
        workflow = rng.sample(range(first_id, first_id + 14), 14)
        edges += [
            (workflow[i], rng.choice(workflow[i + 2 : i + 7]))
            for i in rng.choices(range(12), k=26)
        ]
        edges += [(0, task) for task in workflow[:7]]
    edges += [(dst, src) for src, dst in rng.sample(edges[11:37], 2)]
    return edges + edges[-5:]


def _generate_jobs(rng: random.Random, tasks: list[int]) -> list[tuple]:
    rows = [
        (1, None, 85),
        (2, 777, 777),
        (3, 0, None),
        (4, 81, 83),
        (4, 81, 82),
        (5, 80, 80),
        (6, 83, 84),
        (7, 777, 1),
    ]
    for job_id in range(10, 60):
        goal = rng.choice(tasks)
        candidate_starts = [
            -5,
            0,
            None,
            *[task for task in tasks if abs(task - goal) < 14],
        ]
        rows += [
            (job_id, start, goal)
            for start in rng.choices(candidate_starts, k=rng.randint(1, 3))
        ]
    return [(*row, BASE_TIME) for row in rows + rows[:6]]


def _generate_runs(rng: random.Random, tasks: list[int]) -> list[tuple]:
    states = [
        "started",
        "started",
        "started",
        "completed",
        "failed",
        "heartbeat",
        "Completed",
        None,
    ]
    rows = [
        (
            event_id,
            rng.choice([None, 999, *tasks]),
            rng.choice(states),
            BASE_TIME + timedelta(seconds=event_id % 4),
        )
        for event_id in rng.sample(range(1000), 160)
    ]
    return rows + rows[:15]
