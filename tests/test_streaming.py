"""Tests that streaming jobs produce the same results after crash recovery or with incremental input."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    assert_rows,
    fetch_sql_rows,
    write_tables,
)
from wayfold.plans import streams, streams_sql
from wayfold.sources.results import AppendTable
from wayfold.sources.tables import InputError, get_table_path
from wayfold.streaming.runner import StreamJob, read_table_stream

SQL_BY_JOB = {
    streams.stream_label_requests: streams_sql.ROW_LABELS,
    streams.stream_suspicious_groups: streams_sql.DUPLICATE_TIME_LOCATIONS,
    streams.stream_poi_profile: streams_sql.LIVE_PROFILES,
    streams.stream_hourly_poi_traffic: streams_sql.HOURLY_TRAFFIC,
    streams.stream_job_plans: streams_sql.JOB_PLANS,
    streams.stream_ready_tasks: streams_sql.TASK_STATUS,
}
SOURCE_TABLE_BY_JOB = {
    streams.stream_job_plans: "task_jobs",
    streams.stream_ready_tasks: "task_runs",
}


@pytest.fixture
def restarted(spark, tmp_path, monkeypatch):
    """Return a runner that crashes a job between a batch's write and checkpoint, then restarts it with more input."""
    tables = generate_edge_case_tables()

    def run_with_restart(job, first_files):
        def crash_after_last_batch(stream):
            def process_batch(batch_df, batch_id):
                stream.handle(batch_df, batch_id)
                if batch_id == first_files - 1:
                    raise RuntimeError("made-up crash")

            StreamJob(
                stream.rows, process_batch, stream.checkpoint, stream.result
            ).start(availableNow=True).awaitTermination()

        def write_parts(parts):
            for part in parts:
                pq.write_table(
                    to_arrow_table(
                        source_table, tables[source_table][part :: first_files + 1]
                    ),
                    source_dir / f"part-{part}.parquet",
                )

        source_table = SOURCE_TABLE_BY_JOB.get(job, "requests")
        source_dir = Path(get_table_path(str(tmp_path / "in"), source_table))
        source_dir.mkdir(parents=True)
        for table in tables.keys() - {source_table}:
            pq.write_table(
                to_arrow_table(table, tables[table]),
                get_table_path(str(source_dir.parent), table),
            )
        write_parts(range(first_files))
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(StreamJob, "catch_up", crash_after_last_batch)
            job(spark, str(source_dir.parent), str(tmp_path / "out"))
        write_parts([first_files])
        return job(spark, str(source_dir.parent), str(tmp_path / "out"))

    return run_with_restart


@pytest.mark.parametrize(
    ("job", "first_files"), list(zip(SQL_BY_JOB, [3, 2, 2, 1, 1, 2]))
)
def test_restart_with_new_files_does_not_lose_or_duplicate_rows(
    restarted, awkward_dir, job, first_files
):
    assert_matches_sql(restarted(job, first_files), awkward_dir, SQL_BY_JOB[job])


@pytest.mark.parametrize("first_files", [1, 2, 3])
def test_deduplicates_by_time_and_location_across_restart(
    restarted, awkward_dir, first_files
):
    output_rows = restarted(streams.stream_clean_requests, first_files).collect()
    assert_rows(
        [row[:3] for row in output_rows],
        fetch_sql_rows(awkward_dir, streams_sql.DISTINCT_TIME_LOCATIONS),
    )
    assert set(map(tuple, output_rows)) <= set(
        fetch_sql_rows(awkward_dir, "SELECT ts, lat, lon, request_id FROM requests")
    )


def test_modified_single_file_source_raises_input_error(spark, tmp_path):
    requests = generate_edge_case_tables()["requests"]
    output_dir = str(tmp_path / "out")
    read_table_stream(
        spark,
        write_tables(tmp_path, {"requests": requests[:9]}),
        "requests",
        ["request_id"],
        output_dir,
    )
    with pytest.raises(InputError, match="has changed"):
        read_table_stream(
            spark,
            write_tables(tmp_path, {"requests": requests}),
            "requests",
            ["request_id"],
            output_dir,
        )


def test_untimely_requests_are_quarantined_exactly_once(spark, awkward_dir, tmp_path):
    streams.stream_hourly_poi_traffic(spark, awkward_dir, str(tmp_path))
    quarantine_table = AppendTable(spark, str(tmp_path), "untimely_requests")
    assert len(quarantine_table.versions()) >= 3
    assert_rows(
        quarantine_table.read().select("request_id"),
        fetch_sql_rows(awkward_dir, streams_sql.UNTIMELY_REQUEST_IDS),
    )


def test_processes_new_files_in_source_dir(spark, awkward_dir, tmp_path):
    requests = generate_edge_case_tables()["requests"]
    source_dir = Path(tmp_path, "in", "requests.parquet")
    source_dir.mkdir(parents=True)
    for new_parts in (range(3), range(3, 5)):
        for part in new_parts:
            pq.write_table(
                to_arrow_table("requests", requests[part::5]),
                source_dir / f"part-{part}.parquet",
            )
        groups_df = streams.stream_suspicious_groups(
            spark, str(source_dir.parent), str(tmp_path / "out")
        )
    assert_matches_sql(groups_df, awkward_dir, streams_sql.DUPLICATE_TIME_LOCATIONS)
