"""Tests for the CLI and the end-to-end analysis run."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    assert_rows,
    fetch_sql_rows,
    write_tables,
)
from wayfold import cli
from wayfold.plans import cleaning_sql, graph_sql, profiles_sql, scores_sql
from wayfold.plans.full_run import full_analysis_run
from wayfold.sources.results import read_result

EXPECTED_SQL_BY_TABLE = {
    "clean_chained": cleaning_sql.FIRST_PER_LOCATION_THEN_TIME,
    "nearest_poi": profiles_sql.REQUEST_LABELS,
    "poi_profile": profiles_sql.PROFILES,
    "poi_scores": scores_sql.SCORE_REPORT,
    "density_report": scores_sql.DENSITY_FINDINGS,
    "graph_all_paths": graph_sql.ALL_PATHS,
}


def test_rerun_replaces_previous_results(
    spark, sample_dir, awkward_dir, tmp_path, capsys
):
    assert (
        cli.main(
            ["full_analysis_run", "--input", awkward_dir, "--output", str(tmp_path)]
        )
        == 0
    )
    assert (
        f"poi_scores: newest version in {tmp_path}/poi_scores/v00000000-try0"
        in capsys.readouterr().out
    )
    row_counts_df = full_analysis_run(spark, sample_dir, str(tmp_path))
    assert_rows(
        row_counts_df,
        [
            (name, len(fetch_sql_rows(sample_dir, sql)))
            for name, sql in EXPECTED_SQL_BY_TABLE.items()
        ],
    )
    for name, sql in EXPECTED_SQL_BY_TABLE.items():
        stored_df = read_result(spark, str(tmp_path), name)
        actual_df = (
            stored_df.select("request_id", "poi_id", "distance")
            if name == "nearest_poi"
            else stored_df
        )
        assert_matches_sql(actual_df, sample_dir, sql)


def test_cli_writes_result_when_job_has_no_sink(spark, sample_dir, tmp_path):
    assert (
        cli.main(
            [
                "dedup_by_time",
                "--input",
                sample_dir,
                "--output",
                str(tmp_path),
                "--show",
                "0",
            ]
        )
        == 0
    )
    assert_matches_sql(
        read_result(spark, str(tmp_path), "dedup_by_time"),
        sample_dir,
        cleaning_sql.FIRST_PER_TIME,
    )


def test_missing_table_or_column_fails_before_writing(spark, tmp_path, capsys):
    argv = [
        "full_analysis_run",
        "--input",
        str(tmp_path / "in"),
        "--output",
        str(tmp_path / "out"),
    ]
    assert cli.main(argv) == 2
    assert "'requests' is missing" in capsys.readouterr().err

    data_dir = write_tables(tmp_path / "in", {})
    pq.write_table(
        to_arrow_table("task_jobs", []).drop_columns("goal_id"),
        Path(data_dir, "task_jobs.parquet"),
    )
    assert cli.main(argv) == 2
    assert "lacks the column(s) goal_id" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert len(cli.discover_jobs()) > 80 and all(
        name in help_text for name in cli.discover_jobs()
    )
