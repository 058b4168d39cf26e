"""Command-line interface with one subcommand per job and its keyword-only arguments as options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from asklake.jobs import JOBS
from asklake.runtime.session import build_session
from asklake.sources import sinks
from asklake.sources.store import Lake

OPTION_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}

Jobs = Mapping[str, Callable[..., DataFrame]]


def build_parser(
    jobs: Jobs = JOBS, program: str = "asklake"
) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        program, description="Run one job over a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output-dir", help="the folder to write to; else nothing is kept"
        )
        subparser.add_argument(
            "--show", type=int, default=10, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting, which overrides those of this library",
        )
        _add_job_options(subparser, job)
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = f"--{name.replace('_', '-')}"
        option_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[
            0
        ]
        if option_type is bool:
            parser.add_argument(flag, action="store_true")
        elif option_type in OPTION_PARSERS:
            parse = OPTION_PARSERS[option_type]
            default = parameter.default
            parser.add_argument(
                flag, type=parse, default=default, help=f"default: {default}"
            )


def run_job(
    spark: SparkSession,
    job: str,
    data_dir: str,
    output_dir: str | None = None,
    jobs: Jobs = JOBS,
    **options: object,
) -> DataFrame:
    """Run a job by name and return its result.

    Jobs that accept ``output_dir`` write their own output. For other jobs, the result is written
    to ``<job>.parquet`` under ``output_dir``, if given.
    """
    if "output_dir" in inspect.signature(jobs[job]).parameters:
        return jobs[job](spark, data_dir, output_dir, **options)
    result_df = jobs[job](spark, data_dir, **options)
    if not output_dir:
        return result_df
    path = Lake(spark, output_dir).path(f"{job}.parquet")
    sinks.replace_files(result_df, path, "parquet")
    return spark.read.schema(result_df.schema).parquet(path)


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, program: str = "asklake"
) -> None:
    """Parse the arguments, run the selected job and print the first rows of its result."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    num_rows = options.pop("show")
    settings = dict(options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("asklake").setLevel(logging.INFO)
    spark = build_session(f"{program} {options['job']}", settings=settings)
    result_df = run_job(spark, jobs=jobs, **options)
    if num_rows:
        result_df.show(num_rows)
