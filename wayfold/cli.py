"""Command-line interface with one subcommand per job in ``wayfold.plans``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wayfold.plans import (
    catalog,
    cleaning,
    estimates,
    files,
    full_run,
    graph,
    models,
    profiles,
    scores,
    streams,
)
from wayfold.session import build_session
from wayfold.sources.results import get_result_path, write_result
from wayfold.sources.tables import InputError
from wayfold.workspace import list_dir

Job = Callable[..., DataFrame]

JOB_MODULES = (
    full_run,
    files,
    cleaning,
    profiles,
    scores,
    catalog,
    graph,
    streams,
    estimates,
    models,
)

# Maps each job parameter to its CLI flag and argparse settings.
OPTIONS = {
    "data_dir": (
        "--input",
        {
            "required": True,
            "help": "folder of the input tables, each named <table>.parquet",
        },
    ),
    "requests_path": (
        "--requests",
        {"required": True, "help": "CSV file or folder of the request log"},
    ),
    "pois_path": ("--pois", {"required": True, "help": "CSV file of the POI list"}),
    "bundles_path": (
        "--bundles",
        {
            "required": True,
            "help": "folder that holds the task files, or folders of them",
        },
    ),
    "output_dir": (
        "--output",
        {"required": True, "help": "folder for the result tables"},
    ),
    "days": (
        "--days",
        {
            "nargs": "+",
            "type": date.fromisoformat,
            "default": (),
            "help": "only these yyyy-mm-dd days",
        },
    ),
    "last_day": (
        "--last-day",
        {
            "type": date.fromisoformat,
            "help": "the last complete day of the log, yyyy-mm-dd",
        },
    ),
    "ledger_dir": (
        "--ledger",
        {"help": "folder that remembers what earlier runs have scanned"},
    ),
}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(jobs_by_name: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="wayfold", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs_by_name.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter, (flag, settings) in OPTIONS.items():
            if (
                parameter == "output_dir"
                or parameter in inspect.signature(job).parameters
            ):
                subparser.add_argument(flag, dest=parameter, **settings)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run the selected job, print a result preview and the output table paths, and return the exit code."""
    jobs_by_name = discover_jobs(modules)
    args = vars(build_parser(jobs_by_name).parse_args(argv))
    job_name = args.pop("job")
    num_preview_rows = args.pop("show")
    try:
        result_df = run_job(jobs_by_name[job_name], **args)
    except InputError as error:
        print(f"wayfold: {error}", file=sys.stderr)
        return 2
    if num_preview_rows:
        result_df.show(num_preview_rows, truncate=False)
    _print_result_folders(result_df.sparkSession, args["output_dir"])
    return 0


def run_job(job: Job, output_dir: str, **job_kwargs) -> DataFrame:
    """Run a job. If it does not write its own output, write its result to a table named after the job."""
    spark = SparkSession.getActiveSession() or build_session(f"wayfold {job.__name__}")
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, output_dir=output_dir, **job_kwargs)
    return write_result(job(spark, **job_kwargs), output_dir, job.__name__)


def _print_result_folders(spark: SparkSession, output_dir: str) -> None:
    for table in list_dir(spark, output_dir):
        if not table.startswith("_"):
            with suppress(InputError):
                print(
                    f"{table}: newest version in {get_result_path(spark, output_dir, table)}"
                )
