"""Command-line interface: one subcommand per job, with options derived from its parameters."""

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from nightbook.functions.calendar import Holidays
from nightbook.plans import (
    bookings,
    features,
    forecasts,
    occupancy,
    profiling,
    quality,
    refresh,
    reports,
    runs,
    serving,
    streams,
    training,
    updates,
)

_JOB_MODULES = (
    runs,
    bookings,
    reports,
    quality,
    profiling,
    occupancy,
    features,
    serving,
    forecasts,
    training,
    updates,
    refresh,
    streams,
)
_ARG_PARSERS = {date: date.fromisoformat, Holidays: Holidays.parse}

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    if isinstance(annotation, types.UnionType):
        annotation = typing.get_args(annotation)[0]
    if annotation is bool:
        kwargs = {"action": "store_true"}
    elif typing.get_origin(annotation) is typing.Literal:
        kwargs = {"choices": typing.get_args(annotation)}
    elif typing.get_origin(annotation) is Sequence:
        kwargs = {"nargs": "*", "type": typing.get_args(annotation)[0]}
    else:
        kwargs = {"type": _ARG_PARSERS.get(annotation, annotation)}
    flag = f"--{name.replace('_', '-')}"
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True, **kwargs)
    else:
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **kwargs
        )


def _build_parser(program: str, jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description="Run a job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        for param in _get_job_parameters(job):
            if dataclasses.is_dataclass(param.default):
                for field in dataclasses.fields(param.default):
                    default = getattr(param.default, field.name)
                    _add_option(subparser, field.name, field.type, default)
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
    return parser


def _resolve_option_value(param: inspect.Parameter, args: dict[str, Any]) -> Any:
    if not dataclasses.is_dataclass(param.default):
        return args[param.name]
    fields = {
        field.name: args[field.name] for field in dataclasses.fields(param.default)
    }
    return dataclasses.replace(param.default, **fields)


def run(
    program: str, jobs: Mapping[str, Job], argv: Sequence[str] | None = None
) -> None:
    """Run the job selected by ``argv``, then save its result or show the first rows."""
    args = vars(_build_parser(program, jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nightbook").setLevel(logging.INFO)
    job = jobs[args["job"]]
    spark = SparkSession.builder.appName(f"{program} {args['job']}").getOrCreate()
    result_df = job(
        spark,
        **{
            param.name: _resolve_option_value(param, args)
            for param in _get_job_parameters(job)
        },
    )
    if args["save"]:
        result_df.write.parquet(args["save"])
    else:
        result_df.show(50, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the reservation jobs."""
    run("nightbook", discover_jobs(), argv)
