"""Command-line interface: `report` for arbitrary input paths, plus one subcommand per job."""

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from camtally.jobs import JOBS, Job
from camtally.operators.roles import ColumnRoles
from camtally.plans.reports.top_items import run_report
from camtally.session import ENVIRONMENTS, build_session
from camtally.sources.sinks import resolve_output_folder, publish
from camtally.sources.workspace import shared_folder


def main(argv: Sequence[str] | None = None) -> None:
    """Run `report` or one of the detection jobs."""
    commands = Commands("camtally")
    _add_report(commands)
    commands.add_jobs(JOBS)
    commands.run(argv)


class Commands:
    """Subcommand registry. Each command is called with a SparkSession and its parsed options."""

    def __init__(self, prog: str):
        self._parser = argparse.ArgumentParser(prog=prog)
        self._commands = self._parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        self, name: str, command: Callable, summary: str
    ) -> argparse.ArgumentParser:
        """Register a subcommand and return its parser."""
        parser = self._commands.add_parser(name, help=summary, description=summary)
        parser.add_argument("--env", choices=ENVIRONMENTS, default="local")
        parser.set_defaults(command=command)
        return parser

    def add_jobs(self, jobs: Mapping[str, Job]) -> None:
        """Register a subcommand for each job, exposing its settings as options."""
        for name, job in sorted(jobs.items()):
            parser = self.add(name, partial(_run_job, job), job.__doc__.splitlines()[0])
            parser.add_argument(
                "--data-dir", required=True, help="folder of the input tables"
            )
            parser.add_argument(
                "--output", required=True, help="folder for the job's results"
            )
            _add_job_options(parser, job)

    def run(self, argv: Sequence[str] | None = None) -> None:
        """Run the selected command in its own SparkSession, which is stopped even on failure."""
        options = vars(self._parser.parse_args(argv))
        command = options.pop("command")
        spark = build_session(options.pop("env"))
        try:
            shared_folder(spark)
            command(spark, **options)
        finally:
            spark.stop()


def _add_report(commands: Commands) -> None:
    parser = commands.add(
        "report", _report, "Rank the pairs of any two Parquet inputs."
    )
    parser.add_argument(
        "--detections", "--file1", required=True, help="Parquet file or folder"
    )
    parser.add_argument(
        "--locations", "--file2", required=True, help="Parquet file or folder"
    )
    parser.add_argument(
        "--output", "--output_path", required=True, help="folder to replace"
    )
    parser.add_argument(
        "--top-x", "--top_x", required=True, type=int, help="ranks to report"
    )
    parser.add_argument(
        "--per-location", action="store_true", help="rank within each location"
    )
    parser.add_argument(
        "--role",
        dest="roles",
        action="append",
        default=[],
        type=_parse_role,
        metavar="ROLE=COLUMN",
        help=f"use another column as one of: {', '.join(vars(ColumnRoles()))}",
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add an option for each parameter of `job` that has a default, except `output`."""
    for name, parameter in inspect.signature(job).parameters.items():
        default = parameter.default
        if default is not parameter.empty and name != "output":
            param_type, *_ = typing.get_args(parameter.annotation) or [
                parameter.annotation
            ]
            converter = date.fromisoformat if param_type is date else param_type
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag, type=converter, default=default, help="default: %(default)s"
            )


def _parse_role(text: str) -> tuple[str, str]:
    role, _, column = text.partition("=")
    if role not in vars(ColumnRoles()) or not column:
        raise argparse.ArgumentTypeError(
            f"expected ROLE=COLUMN with a known role, not {text!r}"
        )
    return role, column


def _report(
    spark: SparkSession,
    detections: str,
    locations: str,
    output: str,
    top_x: int,
    per_location: bool,
    roles: list[tuple[str, str]],
) -> None:
    column_roles = ColumnRoles(**dict(roles))
    run_report(spark, detections, locations, output, top_x, column_roles, per_location)


def _run_job(
    job: Job, spark: SparkSession, data_dir: str, output: str, **settings
) -> None:
    """Run a job, passing it `output` if it accepts one and otherwise writing its result there."""
    output = resolve_output_folder(spark, output, data_dir)
    if "output" in inspect.signature(job).parameters:
        job(spark, data_dir, output, **settings)
    else:
        publish(job(spark, data_dir, **settings), output)
