"""Tests for result tables, reruns and the shared storage directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, assert_rows, write_tables
from wayfold.operators.incremental import DailyLoader
from wayfold.plans import profiles, profiles_sql, scores
from wayfold.session import session_settings, clone_session
from wayfold.sources.results import (
    AppendTable,
    UpsertTable,
    read_result,
    write_result,
    write_text_report,
)
from wayfold.sources.tables import InputError
from wayfold.workspace import materialize, path_exists, scratch_scope, get_shared_dir


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_checkpoint_dir():
    assert (
        get_shared_dir(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn", {}))


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    outer_files = materialize(spark.range(3)).inputFiles()
    with scratch_scope():
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert all(path_exists(spark, path) for path in outer_files)
    assert not any(path_exists(spark, path) for path in scoped_files)


def test_session_settings_are_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": "9", "spark.sql.cbo.enabled": "true"}
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_cloned_session_inherits_settings_and_isolates_overrides(spark):
    with session_settings(
        spark, {"spark.sql.cbo.enabled": "true", "fs.example.option": "1"}
    ):
        cloned_session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    conf_keys = [
        "spark.sql.cbo.enabled",
        "fs.example.option",
        "spark.sql.adaptive.enabled",
    ]
    assert [cloned_session.conf.get(key) for key in conf_keys] == ["true", "1", "false"]
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_failed_write_preserves_previous_result(spark, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(InputError, match="Nothing has been written"):
        read_result(spark, output_dir, "numbers")
    write_result(spark.range(2), output_dir, "numbers")
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = spark.range(9).selectExpr(
            "if(id < 8, id, raise_error('made-up failure')) AS id"
        )
        write_result(failing_df, output_dir, "numbers")
    assert_rows(read_result(spark, output_dir, "numbers"), [(0,), (1,)])
    write_result(spark.range(5, 6), output_dir, "numbers")
    assert_rows(read_result(spark, output_dir, "numbers"), [(5,)])


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "numbers")
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows(table.read(), [(0,), (1,)])
    assert_rows(table.read([0]), [(0,)])


def test_upsert_keeps_latest_row_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wayfold.sources.results.UPSERTS_PER_REWRITE", 3)
    table = UpsertTable(spark, str(tmp_path), "pairs", ["key"])
    for key, value in [
        ("'a'", 1),
        ("NULL", 2),
        ("'b'", 3),
        ("'a'", "NULL"),
        ("NULL", 5),
    ]:
        table.upsert(
            spark.sql(f"SELECT string({key}) AS key, bigint({value}) AS value")
        )
    assert_rows(table.read(), [("a", None), ("b", 3), (None, 5)])
    assert_rows(table.read(before=2), [("a", 1), (None, 2)])
    assert_rows(table.read(only=spark.sql("SELECT string(NULL) AS key")), [(None, 5)])
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2


def test_text_report_round_trips_losslessly(spark, tmp_path):
    rows = [(' a\t"b" ', 0.1 + 0.2), ("", None), ("two\nlines", 1e-300), ("#é\\", -0.5)]
    report_df = write_text_report(
        spark.createDataFrame(rows, "id string, x double"), str(tmp_path), "report"
    )
    assert sorted(map(tuple, report_df.collect())) == sorted(rows)


def test_rerunning_a_day_overwrites_only_that_day(
    spark, awkward_dir, empty_dir, tmp_path
):
    day = date(2024, 3, 10)
    all_rows = scores.daily_poi_scores(spark, awkward_dir, str(tmp_path)).collect()
    other_day_rows = [row for row in all_rows if row.log_date != day]
    assert 0 < len(other_day_rows) < len(all_rows)
    assert_rows(
        scores.daily_poi_scores(spark, empty_dir, str(tmp_path), days=[day]),
        other_day_rows,
    )
    assert_rows(
        scores.daily_poi_scores(spark, awkward_dir, str(tmp_path), days=[day]), all_rows
    )


def test_daily_loads_resume_after_failure_and_are_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    tables = generate_edge_case_tables()
    first_day_rows = [row for row in tables["requests"] if row[-1].day == 10]
    first_day_dir = write_tables(
        tmp_path / "in", {**tables, "requests": first_day_rows}
    )
    profiles.incremental_profile_refresh(spark, first_day_dir, output_dir)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("wayfold.operators.incremental.merge_moments", lambda *_: 1 / 0)
        profiles.incremental_profile_refresh(spark, awkward_dir, output_dir)
    resumed_df = profiles.incremental_profile_refresh(spark, awkward_dir, output_dir)
    assert_matches_sql(resumed_df, awkward_dir, profiles_sql.PROFILES_AFTER_EACH_LOAD)

    written_paths = set(Path(output_dir).rglob("*"))
    assert_rows(
        profiles.incremental_profile_refresh(spark, awkward_dir, output_dir),
        resumed_df.collect(),
    )
    assert set(Path(output_dir).rglob("*")) == written_paths
    with pytest.raises(ValueError, match="later day"):
        DailyLoader(spark, output_dir, None).load(date(2024, 3, 11), None)


def test_incomplete_days_are_deferred_and_late_rows_are_reported(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    tables = generate_edge_case_tables()
    on_time_rows = [row for row in tables["requests"] if row[0] % 2]
    late_ids = [
        row[:1]
        for row in tables["requests"]
        if row[-1].day == 10 and row not in on_time_rows
    ]
    histories = []
    for requests, expected_late_ids in (
        (on_time_rows, []),
        (tables["requests"], late_ids),
    ):
        data_dir = write_tables(
            tmp_path / str(len(requests)), {**tables, "requests": requests}
        )
        histories.append(
            profiles.incremental_profile_refresh(
                spark, data_dir, output_dir, date(2024, 3, 10)
            ).collect()
        )
        assert_rows(
            read_result(spark, output_dir, "late_requests").select("request_id"),
            expected_late_ids,
        )
    assert late_ids and {row.load_date.day for row in histories[0]} == {10}
    assert_rows(*histories)
