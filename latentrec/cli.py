"""Command-line interface: one subcommand per job, with its keyword arguments as options."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace
from types import ModuleType

from pyspark.sql import DataFrame

from latentrec.plans import (
    from_files,
    loading,
    monitoring,
    preparation,
    serving,
    training,
    validation,
)
from latentrec.scratch import scratch_scope
from latentrec.session import build_session
from latentrec.streaming import services
from latentrec.streaming.runtime import StreamingJob

_JSON_OPTIONS = {"columns", "weights"}


def _discover_jobs(*modules: ModuleType) -> list[Callable]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``."""
    return [
        function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    ]


BATCH_JOBS = _discover_jobs(
    from_files, loading, preparation, training, validation, serving, monitoring
)
STREAMING_JOBS = _discover_jobs(services)


def build_parser(
    description: str = "Collaborative filtering on Spark.",
    batch_jobs: Sequence[Callable] = BATCH_JOBS,
    streaming_jobs: Sequence[Callable] = STREAMING_JOBS,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("latentrec", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in batch_jobs:
        command = _add_command(subparsers, job, _run_batch)
        command.add_argument(
            "--result", help="write the result to this new folder, not the screen"
        )
    for job in streaming_jobs:
        command = _add_command(subparsers, job, _run_streams)
        command.add_argument(
            "--every", help="keep running, with a batch this often: '1 minute'"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    options = vars((parser or build_parser()).parse_args(argv))
    job = options["job"]
    kwargs = {
        parameter.name: _resolve_argument(parameter, options)
        for parameter in _get_job_parameters(job)
    }
    spark = build_session(f"latentrec {job.__name__}")
    with scratch_scope(spark):
        options["run"](job(spark, **kwargs), options)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _settings_options(parameter: inspect.Parameter) -> dict[str, str]:
    """Map dataclass fields to option names, prefixed unless the parameter is ``settings``."""
    prefix = "" if parameter.name == "settings" else f"{parameter.name}_"
    return {field: prefix + field for field in asdict(parameter.default)}


def _add_command(
    subparsers, job: Callable, runner: Callable
) -> argparse.ArgumentParser:
    doc = inspect.getdoc(job).replace("``", "")
    name = job.__name__.replace("_", "-")
    summary = doc.splitlines()[0].replace("%", "%%")
    command = subparsers.add_parser(name, help=summary, description=doc)
    command.set_defaults(job=job, run=runner)
    for parameter in _get_job_parameters(job):
        if parameter.default is parameter.empty:
            command.add_argument(parameter.name)
        elif is_dataclass(parameter.default):
            for field, option in _settings_options(parameter).items():
                _add_option(command, option, getattr(parameter.default, field))
        else:
            _add_option(command, parameter.name, parameter.default)
    return command


def _add_option(command: argparse.ArgumentParser, name: str, default) -> None:
    if name in _JSON_OPTIONS:
        kwargs = {"type": json.loads, "metavar": "JSON"}
    elif isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"type": type(default[0]), "nargs": "+"}
    else:
        kwargs = {"type": str if default is None else type(default)}
    flag = "--" + name.replace("_", "-")
    command.add_argument(flag, default=default, help="default: %(default)s", **kwargs)


def _resolve_argument(parameter: inspect.Parameter, options: Mapping):
    if is_dataclass(parameter.default):
        fields = {
            field: options[option]
            for field, option in _settings_options(parameter).items()
        }
        return replace(parameter.default, **fields)
    return options[parameter.name]


def _run_batch(result: DataFrame, options: Mapping) -> None:
    if options["result"]:
        result.write.parquet(options["result"])
    else:
        result.show(truncate=40)


def _run_streams(
    streams: StreamingJob | Sequence[StreamingJob], options: Mapping
) -> None:
    streams = [streams] if isinstance(streams, StreamingJob) else streams
    if options["every"] is None:
        for stream in streams:
            stream.catch_up().show(truncate=40)
        return
    for stream in streams:
        stream.start(options["every"])
    streams[0].spark.streams.awaitAnyTermination()
