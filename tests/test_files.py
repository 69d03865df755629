"""Tests for the CSV and task file readers against pure-Python references. All malformed lines are synthetic."""

import csv
import math
import re
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, assert_rows, fetch_sql_rows, write_tables
from wayfold.plans import files, profiles_sql, scores_sql
from wayfold.session import session_settings
from wayfold.sources.results import read_result
from wayfold.sources.tables import InputError

REQUEST_HEADER = "﻿RequestID, TimeSt,DeviceID,City,Latitude,Longitude"
COMPLETE_LINE = '7, 2024-04-01 ,12,"Old ""Docks"", east",45.5,"-73.5"'
REQUEST_LINES = [
    *[COMPLETE_LINE[:end] for end in range(len(COMPLETE_LINE) + 1)],
    REQUEST_HEADER,
    "   ",
    ' +8 ,,x,"", ,',
    "9,a,1,b,1,2,extra",
    "9,a,1,b,1,2,",
    "9;a;1;b;1;2",
    "9223372036854775808,a,1,b,1,2",
    "#10,a,1,b,1,2",
    "11,a\\,1,b\x1fc,1,2",
    '12,a,1,6" Lane,1,2',
    ",,,,,",
    "junk " * 5000,
    "," * 30_000,
    *[
        "\t",
        " \t ",
        "\x1f",
        "\x1a",
        "\r",
        "\x00" * 3,
        "\t13,a,1,b,1,2",
        "14,\ta,1,\x00,1,2\t",
    ],
]
POI_LINES = [
    "POIID , Latitude,  Longitude",
    "P2, 10.5, -20.25",
    " P10 ,10.50,-20.25 ",
    "",
    '  "P3, east" , 30 , "-40.75"',
    "P4,1",
    "P4,1,2,3",
    "P4,tbd,2",
    " ,1,2",
    '" ",1,2',
    "P2,7,7",
    "p2,45,-73",
    "\tP2,3,4",
    "P5,\t5,6\t",
]
SHORT_HEADER = "TimeSt,Latitude,Longitude"
EXPORTS = {
    "a.csv": [
        SHORT_HEADER,
        "t1,10.5,-20",
        "t1,10.5,-20",
        " ",
        "t2,11,-20,extra",
        "t3",
        SHORT_HEADER,
    ],
    "b.csv": [
        '\ufeff"longitude" , distance,," TIMEST",a.b,Latitude,a.b,Distance',
        '-40,007,x,t4,"1,""2""",30,2,',
        "-20,,,t1,,10.5,,",
        '-73,\\,, t5 ,,44,"open',
        "-41,,,t4,,30",
    ],
    "lacking.csv": ["TimeSt,TownLatitude,Longitude", "t6,1,2"],
    "doubled.csv": ["TimeSt,Latitude,Longitude,latitude", "t7,1,2,3"],
    "blank_header.csv": ["", "TimeSt,Latitude,Longitude", "t8,1,2"],
    "header_only.csv": ["Note,Longitude,Latitude,TimeSt"],
}
BUNDLES = [
    (1, "starting task: A\ngoal task: F", "A,B,C,D,E,F", "A->C\nB->C\nC->E\nE->F"),
    (
        2,
        " Goal Task :F \r\n\r\nSTARTING TASK: A, C,",
        "A, B\r\nC,,",
        "A -> C\r\nB->C\r\nC->E\r\nE->F\r\nE->F",
    ),
    (
        3,
        "goal task: a\nowner: x\ngoal task",
        None,
        "A->a\n10->a\n9->a\nÉ->a\nx->\n->y\np->q->r\nno arrow\nb-->a\n->",
    ),
    (4, "goal task: A,B", "A", "A->B"),
    (5, None, None, None),
    (6, "goal task: C", "", "A->B\nB->A\nB->C"),
    (7, "starting task: C\ngoal task: D\ngoal task: D", "", "A->B\nB->A\nB->C\nC->D"),
    (8, "starting task: B\ngoal task: A", "", "A->B"),
    (9, "goal task: x:y", "", "x:y->x:y"),
    (10, "goal task: lone", "", None),
    (
        -11,
        "starting task: A, A, G, Z, 1:A\ngoal task: G",
        "",
        "A->B\nB->A\nB->G\nA->G\nG->A\nB->B\n1:A->B",
    ),
]


@pytest.fixture(scope="module")
def damaged_dir(tmp_path_factory):
    lines_by_file = {
        "log 1+%.csv": REQUEST_LINES,
        "007": REQUEST_LINES[-12:],
        "": [COMPLETE_LINE],
        "header/only.csv": [],
    }
    request_lines = [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate([REQUEST_HEADER, *lines], 1)
    ]
    request_lines += [
        ("blank_header.csv", 1, ""),
        ("blank_header.csv", 2, COMPLETE_LINE),
    ]
    request_lines += [("_no_header.csv", 5, COMPLETE_LINE)]
    poi_lines = list(enumerate(POI_LINES, 1))
    tables = {
        "request_lines": request_lines[::-1],
        "poi_lines": poi_lines[::-1],
        "task_bundles": BUNDLES,
    }
    tables["export_lines"] = [
        (name, *line) for name, lines in EXPORTS.items() for line in enumerate(lines, 1)
    ][::-1]
    return write_tables(tmp_path_factory.mktemp("damaged"), tables)


@pytest.fixture(params=["damaged_dir", "larger_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def parse_int_or_none(text):
    return (
        int(text)
        if re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def parse_float_or_none(text):
    is_valid = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    ) and math.isfinite(float(text))
    return float(text) if is_valid else None


def expected_requests(data_dir):
    for file_name, line in fetch_sql_rows(
        data_dir, "SELECT file_name, line_text FROM request_lines WHERE line_no > 1"
    ):
        fields = (
            next(csv.reader([line.replace("\r", "?")])) if line.strip(" ") else None
        )
        if fields and (len(fields) != 6 or parse_int_or_none(fields[0]) is None):
            yield file_name, "bad_id" if len(fields) == 6 else "bad_shape", *[None] * 6
        elif fields:
            values = [field or None for field in fields]
            yield file_name, "ok", parse_int_or_none(fields[0]), values[
                1
            ], parse_int_or_none(fields[2]), *values[3:]


def expected_pois(data_dir):
    pois = {}
    for (line,) in fetch_sql_rows(
        data_dir, "SELECT line_text FROM poi_lines WHERE line_no > 1 ORDER BY line_no"
    ):
        fields = [
            field.strip(" ")
            for field in next(csv.reader([line], skipinitialspace=True))
        ]
        if len(fields) == 3 and fields[0]:
            pois.setdefault(
                fields[0],
                (
                    fields[0],
                    len(pois),
                    parse_float_or_none(fields[1]),
                    parse_float_or_none(fields[2]),
                ),
            )
    return list(pois.values())


def expected_exports(data_dir):
    """Return the deduplicated requests as (ts, lat, lon, file_name, other_fields) tuples."""
    rows = []
    required_columns = ["timest", "latitude", "longitude"]
    for file_name, line_no, line in fetch_sql_rows(
        data_dir, "FROM export_lines ORDER BY file_name, line_no"
    ):
        if line_no == 1:
            header = [
                field.strip(" ")
                for field in next(
                    csv.reader([line.lstrip("\ufeff")], skipinitialspace=True)
                )
            ]
            lower_header = [field.lower() for field in header]
        elif line.strip(" ") and all(
            lower_header.count(column) == 1 for column in required_columns
        ):
            fields = [field or None for field in next(csv.reader([line]))] + [
                None
            ] * len(header)
            other_fields = [
                "=".join(pair)
                for pair in zip(header, fields)
                if pair[1] and pair[0].lower() not in required_columns
            ]
            rows.append(
                (
                    *[
                        fields[lower_header.index(column)]
                        for column in required_columns
                    ],
                    file_name,
                    "|".join(other_fields),
                )
            )
    for dedup_key in (slice(1, 3), slice(0, 1)):
        rows_desc = sorted(
            rows,
            key=lambda row: [(value is None, value) for value in row],
            reverse=True,
        )
        rows = list({row[dedup_key]: row for row in rows_desc}.values())
    return rows


def pieces(text, separator=r"\r?\n"):
    return [
        token.strip(" ")
        for token in re.split(separator, text or "")
        if token.strip(" ")
    ]


def expected_items(question, task_ids, relations):
    items = {("task", name, None) for name in pieces(task_ids, r",|\r?\n")}
    for line in pieces(relations):
        endpoints = [endpoint.strip(" ") for endpoint in line.split("->")]
        items.add(
            ("edge", *endpoints)
            if len(endpoints) == 2 and all(endpoints)
            else ("bad", line, None)
        )
    for line in pieces(question):
        label, colon, names = line.partition(":")
        kind = colon and {"starting task": "start", "goal task": "goal"}.get(
            label.strip(" ").lower()
        )
        items |= (
            {(kind, name, None) for name in pieces(names, ",")}
            if kind
            else {("bad", line, None)}
        )
    return items


def expected_order(items):
    goals, starts = (
        {name for kind, name, _ in items if kind == target_kind}
        for target_kind in ("goal", "start")
    )
    edges = {(src, dst) for kind, src, dst in items if kind == "edge"}

    def find_ancestors(tasks, ancestors=frozenset()):
        expanded = {src for src, dst in edges if dst in tasks or dst in ancestors}
        return ancestors if expanded == ancestors else find_ancestors(tasks, expanded)

    if len(goals) != 1:
        return "bad_goal", None, None
    remaining, order = (goals | find_ancestors(goals)) - find_ancestors(starts), []
    while ready := remaining - {dst for src, dst in edges if src in remaining}:
        order, remaining = order + sorted(ready), remaining - ready
    return ("cycle", None, None) if remaining else ("ok", len(order), ",".join(order))


def expected_orders(data_dir):
    bundles = fetch_sql_rows(data_dir, "FROM task_bundles")
    return [
        (bundle_id, *expected_order(expected_items(*contents)))
        for bundle_id, *contents in bundles
    ]


def expected_routes(items):
    goals, starts = (
        {name for kind, name, _ in items if kind == target_kind}
        for target_kind in ("goal", "start")
    )
    edges = {(src, dst) for kind, src, dst in items if kind == "edge"}

    def find_routes(path):
        if path[-1] in goals:
            return [("->".join(path), len(path) - 1)]
        return [
            route
            for src, dst in edges
            if src == path[-1] and dst not in path
            for route in find_routes([*path, dst])
        ]

    if len(goals) != 1 or not starts:
        return [("no_start" if len(goals) == 1 else "bad_goal", None, None, None, None)]
    routes = [
        (start, route)
        for start in starts
        for route in find_routes([start]) or [(None, None)]
    ]
    return [
        ("ok" if route[0] else "no_route", start, *goals, *route)
        for start, route in routes
    ]


def test_parses_request_files(spark, data_dir):
    assert_rows(files.scan_requests_csv(spark, data_dir), expected_requests(data_dir))


def test_parses_poi_file(spark, data_dir):
    assert_rows(files.scan_pois_csv(spark, data_dir), expected_pois(data_dir))


def test_large_files_are_reconstructed_in_chunks(spark, damaged_dir, as_if_huge):
    assert_rows(
        files.scan_requests_csv(spark, damaged_dir), expected_requests(damaged_dir)
    )
    assert_rows(files.scan_pois_csv(spark, damaged_dir), expected_pois(damaged_dir))


def test_rejected_lines_are_quarantined_with_reason(spark, damaged_dir, tmp_path):
    files.files_to_poi_scores(spark, damaged_dir, str(tmp_path))
    rejected_df = read_result(spark, str(tmp_path), "file_requests").filter(
        "status != 'ok'"
    )
    quarantined = dict(rejected_df.select("line_text", "status").collect())
    assert (quarantined["9;a;1;b;1;2"], quarantined[",,,,,"]) == ("bad_shape", "bad_id")
    expected_reasons = {
        "P4,1": "bad_shape",
        "P4,1,2,3": "bad_shape",
        "P2,7,7": "repeated_id",
    }
    expected_reasons |= {" ,1,2": "no_id", '" ",1,2': "no_id"}
    assert_rows(
        read_result(spark, str(tmp_path), "rejected_poi_lines"),
        expected_reasons.items(),
    )


def test_scores_from_files_equal_scores_from_tables(spark, larger_sample_dir, tmp_path):
    rows = [
        (row[2], row[3], row[6], row[7])
        for row in expected_requests(larger_sample_dir)
        if row[1] == "ok"
    ]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    tables = {
        "requests": [(request_id, *row[1:]) for request_id, row in enumerate(rows)],
        "pois": [
            (poi_id, order, str(lat), str(lon))
            for poi_id, order, lat, lon in expected_pois(larger_sample_dir)
        ],
    }
    expected = fetch_sql_rows(write_tables(tmp_path, tables), scores_sql.SCORE_REPORT)
    assert_rows(files.files_to_poi_scores(spark, larger_sample_dir), expected)


def test_exports_are_labelled_and_scored_like_tables(spark, data_dir, tmp_path):
    rows = expected_exports(data_dir)
    tables = {
        "requests": [(request_id, *row[:3]) for request_id, row in enumerate(rows)],
        "pois": [
            (poi_id, order, str(lat), str(lon))
            for poi_id, order, lat, lon in expected_pois(data_dir)
        ],
    }
    reference_dir = write_tables(tmp_path / "in", tables)
    output_dir = str(tmp_path / "out")
    labels = fetch_sql_rows(reference_dir, profiles_sql.REQUEST_LABELS)
    expected = [
        (rows[request_id][3], *rows[request_id][:3], rows[request_id][4], *label)
        for request_id, *label in labels
    ]
    assert_rows(files.label_csv_files(spark, data_dir, output_dir), expected)
    assert_matches_sql(
        read_result(spark, output_dir, "file_poi_profile"),
        reference_dir,
        profiles_sql.PROFILES,
    )
    assert_matches_sql(
        files.score_csv_files(spark, data_dir), reference_dir, scores_sql.SCORE_REPORT
    )


def test_csv_folder_preserves_all_columns_and_reports_invalid_files(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    for name, lines in {**EXPORTS, "../pois.csv": POI_LINES}.items():
        (tmp_path / "logs" / name).write_text("\r\n".join(lines), newline="")
    output_dir = str(tmp_path / "out")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        files.label_csv_folder(
            spark, str(tmp_path / "logs"), str(tmp_path / "pois.csv"), output_dir
        )
    cleaned_df, labelled_df = (
        read_result(spark, output_dir, f"{step}_file_requests")
        for step in ("cleaned", "labelled")
    )
    assert cleaned_df.columns[5:] == [
        "unnamed_1",
        "Distance_1",
        "Note",
        "a.b",
        "a.b_1",
        "distance_2",
    ]
    assert (
        labelled_df.columns == [*cleaned_df.columns, "poi_id", "distance"]
        and labelled_df.count() == 6
    )
    assert labelled_df.filter("ts = 't4'").first()[5:] == (
        "x",
        None,
        None,
        '1,"2"',
        "2",
        "007",
        "P3, east",
        0.75,
    )
    expected_reasons = {
        "lacking.csv": "lacks Latitude",
        "doubled.csv": "repeats Latitude",
    }
    expected_reasons["blank_header.csv"] = (
        "lacks TimeSt, lacks Latitude, lacks Longitude"
    )
    assert_rows(
        read_result(spark, output_dir, "rejected_files").drop("header"),
        expected_reasons.items(),
    )


def test_resolves_log_columns_by_header_name(spark, tmp_path):
    log_path = tmp_path / "log.csv"
    pois_path = tmp_path / "pois.csv"
    output_dir = str(tmp_path / "out")
    log_path.write_text(
        "\ufeffLongitude,Country, TimeSt,Latitude\r\n4,CA,t1,3\r\n4,CA,t2,3\r\n21,CA,t3,0\r\n",
        newline="",
    )
    pois_path.write_text(
        "POIID, Latitude,Longitude\r\nP2, 0, 0\r\nP10,0,0\r\n\r\nP3,0, 20", newline=""
    )
    scores_df = files.score_csv_folder(spark, str(log_path), str(pois_path), output_dir)
    scores_df = scores_df.select("poi_id", "request_count", "radius", "density_scaled")
    assert_rows(scores_df, [("P2", 1, 5.0, -10.0), ("P3", 1, 1.0, 10.0)])
    with pytest.raises(InputError, match="lacks TimeSt"):
        files.score_csv_folder(spark, str(pois_path), str(pois_path), output_dir)


def test_parses_task_files(spark, data_dir):
    bundles = fetch_sql_rows(data_dir, "FROM task_bundles")
    expected = [
        (bundle_id, *item)
        for bundle_id, *contents in bundles
        for item in expected_items(*contents)
    ]
    assert_rows(files.scan_task_files(spark, data_dir), expected)


def test_bundle_topological_order_matches_reference(spark, data_dir):
    assert_rows(files.task_files_to_order(spark, data_dir), expected_orders(data_dir))


def test_bundle_routes_match_reference(spark, data_dir):
    bundles = fetch_sql_rows(data_dir, "FROM task_bundles")
    expected = [
        (bundle_id, *route)
        for bundle_id, *contents in bundles
        for route in expected_routes(expected_items(*contents))
    ]
    assert_rows(files.task_files_to_paths(spark, data_dir), expected)


def test_oversized_bundles_use_join_based_topological_sort(
    spark, damaged_dir, monkeypatch
):
    monkeypatch.setattr("wayfold.operators.graph.ordering.LOCAL_LINKS", 0)
    assert_rows(
        files.task_files_to_order(spark, damaged_dir), expected_orders(damaged_dir)
    )


def test_reads_bundles_from_folders(spark, tmp_path):
    for bundle_id, *contents in BUNDLES[:2]:
        (tmp_path / str(bundle_id)).mkdir()
        for name, text in zip(
            ["question.txt", "task_ids.txt", "relations.txt", "notes.txt"],
            [*contents, "F->A"],
        ):
            (tmp_path / str(bundle_id) / name).write_text(text, newline="")
    orders = files.order_task_folders(spark, str(tmp_path)).collect()
    assert {Path(row.bundle_id).name: row.task_order for row in orders} == {
        "1": "A,B,C,E,F",
        "2": "C,E,F",
    }
    routes = files.route_task_folders(spark, str(tmp_path)).collect()
    routes = [(Path(row.bundle_id).name, row.task_path) for row in routes]
    assert_rows(routes, [("1", "A->C->E->F"), ("2", "A->C->E->F"), ("2", "C->E->F")])
