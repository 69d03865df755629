"""Streaming jobs that maintain job plans and task statuses against a static task graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.graph.planning import JOB, build_job_plans
from wayfold.operators.graph.traversal import TaskGraph
from wayfold.operators.skew import join_skewed, bloom_prefilter
from wayfold.sources.results import AppendTable, UpsertTable
from wayfold.streaming.runner import StreamJob
from wayfold.workspace import materialize

PLAN_SCHEMA = "job_id bigint, goal_id bigint, start_count bigint, task_count bigint, task_order string"
LAST_EVENT_TYPE = (
    "struct<event_at: timestamp_ntz, run_event_id: bigint, started: boolean>"
)
STATUS_SCHEMA = f"task_id bigint, status string, open_prerequisites bigint, last_event {LAST_EVENT_TYPE}"
STATUS_EXPR = """CASE WHEN done THEN 'done' WHEN last_event.started THEN 'running'
                 WHEN open_prerequisites = 0 THEN 'ready' ELSE 'waiting' END AS status"""


def build_plan_stream(jobs: DataFrame, graph: TaskGraph, output_dir: str) -> StreamJob:
    """Build a streaming job that upserts plans into ``job_plans``.

    Each job in a micro-batch is replanned from all the start tasks received for it so far.
    """
    starts_table = AppendTable(jobs.sparkSession, output_dir, "job_starts")
    plans_table = UpsertTable(
        jobs.sparkSession, output_dir, "job_plans", JOB, PLAN_SCHEMA
    )
    graph = graph.prepared_for_planning()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_keys_df = (
            starts_table.append(batch_df.distinct(), batch_id).select(*JOB).distinct()
        )
        starts_df = join_skewed(
            bloom_prefilter(starts_table.read(), affected_keys_df, JOB),
            affected_keys_df,
            JOB,
            "left_semi",
        )
        plans_table.upsert(build_job_plans(graph, materialize(starts_df)), batch_id)

    valid_jobs_df = jobs.filter("goal_id IS NOT NULL").select(*JOB, "start_id")
    return StreamJob(
        valid_jobs_df,
        process_batch,
        f"{plans_table.path}/_checkpoint",
        plans_table.read,
    )


def build_status_stream(
    runs: DataFrame, graph: TaskGraph, task_list: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that tracks each task in ``task_status`` as done, running, ready or waiting.

    The table is initialized with every task not yet started. Each micro-batch upserts only the tasks
    it has events for and the direct dependents of newly completed tasks.
    """
    status_table = UpsertTable(
        runs.sparkSession, output_dir, "task_status", ["task_id"], STATUS_SCHEMA
    )
    dependents = graph.forward

    def upsert_statuses(states_df: DataFrame, version: int) -> None:
        status_table.upsert(
            states_df.selectExpr(
                "task_id", STATUS_EXPR, "open_prerequisites", "last_event"
            ),
            version,
        )

    if not status_table.versions():
        in_degrees_df = graph.edges.groupBy(F.col("dst").alias("task_id")).agg(
            F.count("*").alias("open_prerequisites")
        )
        tasks_df = (
            graph.tasks(task_list)
            .join(in_degrees_df, "task_id", "left")
            .fillna({"open_prerequisites": 0})
        )
        upsert_statuses(
            tasks_df.selectExpr(
                "*", "false AS done", f"CAST(NULL AS {LAST_EVENT_TYPE}) AS last_event"
            ),
            0,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = batch_df.groupBy("task_id").agg(
            F.expr("bool_or(run_state = 'completed') AS completed"),
            F.expr(
                "max(struct(event_at, run_event_id, run_state = 'started' AS started)) AS event"
            ),
        )
        events_df = materialize(events_df)
        completed_df = events_df.filter("completed")
        newly_done_df = status_table.read(
            before=batch_id + 1, only=completed_df
        ).filter("status != 'done'")
        newly_done_df = newly_done_df.selectExpr("task_id AS node")
        resolved_counts_df = (
            dependents.follow(newly_done_df)
            .groupBy(F.col("next").alias("task_id"))
            .count()
        )
        changes_df = materialize(events_df.join(resolved_counts_df, "task_id", "full"))
        updated_df = (
            status_table.read(before=batch_id + 1, only=changes_df)
            .join(changes_df, "task_id")
            .selectExpr(
                "task_id",
                "status = 'done' OR completed AS done",
                "open_prerequisites - coalesce(count, 0) AS open_prerequisites",
                "greatest(last_event, event) AS last_event",
            )
        )
        upsert_statuses(updated_df, batch_id + 1)

    def read_result() -> DataFrame:
        return status_table.read().drop("last_event")

    valid_runs_df = runs.filter(
        "task_id IS NOT NULL AND run_state IN ('started', 'completed', 'failed')"
    )
    return StreamJob(
        valid_runs_df, process_batch, f"{status_table.path}/_checkpoint", read_result
    )
