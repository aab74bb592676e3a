"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import typing
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from propensity.operators.cleaning import Day
from propensity.plans.catalog import JOBS, Job
from propensity.plans.exports import FileFormat
from propensity.session import build_session
from propensity.sources.exports import write_csv, write_json

_OPTION_TYPES = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {"type": str},
    str | None: {"type": str},
    Day: {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[float]: {"type": float, "nargs": "+"},
    Sequence[str]: {"type": str, "nargs": "+"},
    FileFormat: {"choices": typing.get_args(FileFormat)},
}

_WRITERS = {
    "parquet": lambda df, path: df.write.parquet(path),
    "json": write_json,
    "csv": write_csv,
}


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    _spark, *parameters = inspect.signature(job).parameters.values()
    return parameters


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    type_hints = typing.get_type_hints(job)
    for parameter in _get_job_parameters(job):
        required = parameter.default is parameter.empty
        default = None if required else parameter.default
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=required,
            default=default,
            help=None if default is None else f"default: {default}",
            **_OPTION_TYPES[type_hints[parameter.name]],
        )
    result_group = parser.add_argument_group("result")
    result_group.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new folder"
    )
    result_group.add_argument(
        "--format", choices=_WRITERS, default="parquet", help="default: parquet"
    )
    result_group.add_argument(
        "--show", type=int, default=20, help="rows to print without --save"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "propensity", description="Run a job of the delivery study."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(job_parser, job)
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.job]
    return job(
        spark,
        **{
            parameter.name: getattr(args, parameter.name)
            for parameter in _get_job_parameters(job)
        },
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line and save or print its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("propensity").setLevel(logging.INFO)
    result_df = _run_job(build_session(), args)
    if args.save:
        _WRITERS[args.format](result_df, args.save)
    else:
        result_df.show(args.show, truncate=40)
