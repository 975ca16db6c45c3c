"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from types import ModuleType, NoneType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from ticketloom.plans import (
    anomalies,
    demand,
    features,
    forecasting,
    ingest,
    policy_trials,
    retraining,
    scenarios,
    segmentation,
    stocking,
    training,
    tuning,
)
from ticketloom.session import build_session
from ticketloom.sources.workspace import Workspace
from ticketloom.streaming import deliveries, profiles, scoring, serving, weekly

Job = Callable[..., DataFrame]

_BATCH_MODULES = (
    ingest,
    features,
    forecasting,
    scenarios,
    demand,
    stocking,
    segmentation,
    anomalies,
)
_STREAMING_MODULES = (profiles, weekly, scoring, deliveries, serving)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find public functions defined in ``modules`` whose first parameters are spark, data_dir."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(
    *_BATCH_MODULES, training, tuning, retraining, policy_trials, *_STREAMING_MODULES
)


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] = JOBS,
) -> None:
    """Run the job specified in ``argv`` and print its result or write it as Parquet."""
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = spark or build_session(args.master)
    job = jobs[args.job]
    job_kwargs = _build_job_kwargs(job, vars(args))
    if getattr(args, "workspace", None) is not None:
        job_kwargs["workspace"] = Workspace(spark, args.workspace, args.run_id)
    result_df = job(spark, args.data, **job_kwargs)
    if args.output is None:
        result_df.show(args.show, truncate=False)
    else:
        result_df.write.parquet(args.output)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ticketloom", description="Retail ticket-sales analytics."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        workspace_param = inspect.signature(job).parameters.get("workspace")
        if workspace_param is not None:
            is_required = workspace_param.default is workspace_param.empty
            subparser.add_argument(
                "--workspace", required=is_required, help="folder for what is kept"
            )
            subparser.add_argument(
                "--run-id", help="reuse it when restarting after a stop"
            )
        subparser.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        for option, annotation, default in _flatten_options(job):
            _add_option(subparser, option, annotation, default)
    return parser


def _get_keyword_params(job: Job) -> list[inspect.Parameter]:
    params = inspect.signature(job).parameters.values()
    return [param for param in params if param.kind is param.KEYWORD_ONLY]


def _flatten_options(job: Job) -> Iterator[tuple[str, Any, Any]]:
    """Yield (name, type, default) per keyword-only parameter, expanding dataclasses into fields."""
    for param in _get_keyword_params(job):
        if dataclasses.is_dataclass(param.default):
            for field in dataclasses.fields(param.default):
                yield field.name, field.type, getattr(param.default, field.name)
        else:
            yield param.name, param.annotation, param.default


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    """Add an option for an int, float, str or a sequence of them. Other types are Python-only."""
    value_types = [t for t in get_args(annotation) or [annotation] if t is not NoneType]
    if value_types in ([int], [float], [str]):
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=value_types[0],
            nargs="+" if get_origin(annotation) is Sequence else None,
            default=argparse.SUPPRESS,
            help=f"default: {default}",
        )


def _build_job_kwargs(job: Job, cli_args: dict[str, Any]) -> dict[str, Any]:
    job_kwargs = {}
    for param in _get_keyword_params(job):
        if dataclasses.is_dataclass(param.default):
            overrides = {
                name: cli_args[name] for name in vars(param.default) if name in cli_args
            }
            job_kwargs[param.name] = dataclasses.replace(param.default, **overrides)
        elif param.name in cli_args:
            job_kwargs[param.name] = cli_args[param.name]
    return job_kwargs
