"""Run any job from the command line: ``python -m forecourt <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from forecourt.jobs import JOBS
from forecourt.session import build_session


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    rows_to_show = options.pop("show")
    output_path = options.pop("save")
    spark = build_session()
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    if rows_to_show:
        result_df.show(rows_to_show)
        print(f"{result_df.count():,} rows")


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Used-car listing analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.add_argument("data_dir", help="folder of the input tables")
        _add_job_options(job_parser, job)
        job_parser.add_argument(
            "--save",
            metavar="PATH",
            help="also write the result to this new Parquet folder",
        )
        job_parser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
    return parser


def _add_job_options(
    job_parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add a CLI option for each job parameter after the Spark session and the data directory."""
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if name == "out_dir" or default is parameter.empty:
            job_parser.add_argument(flag, required=True)
        elif isinstance(default, bool):
            job_parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif isinstance(default, tuple):
            job_parser.add_argument(flag, nargs="+", default=default)
        elif default is None:
            job_parser.add_argument(
                flag, type=int if parameter.annotation == "int | None" else str
            )
        else:
            job_parser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )
