"""Command-line interface: one subcommand per job, with options derived from the job's signature."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from docforge.operators.responses import BulkResponseError
from docforge.plans import (
    archives,
    document_reports,
    document_tables,
    exports,
    imports,
    other_documents,
    predictions,
    recovery,
    replays,
    response_reports,
    retweets,
    source_reports,
    staged_documents,
    steps,
    updates,
)
from docforge.session import build_session
from docforge.sinks.endpoint import DEFAULT_TIMEOUT_S, HOST_SETTING, Endpoint, Retry
from docforge.sources.database import Database
from docforge.streaming import delivery, documents
from docforge.streaming.runner import Pace

JOB_MODULES = (
    imports,
    source_reports,
    document_tables,
    retweets,
    other_documents,
    document_reports,
    staged_documents,
    exports,
    archives,
    response_reports,
    recovery,
    replays,
    updates,
    predictions,
    documents,
    delivery,
    steps,
)

Job = Callable[..., DataFrame]


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the jobs listed in each module's `__all__`, keyed by subcommand name."""
    return {
        name.replace("_", "-"): getattr(module, name)
        for module in modules
        for name in module.__all__
    }


def _json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _add_endpoint_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("endpoint")
    target = group.add_mutually_exclusive_group()
    target.add_argument(
        "--url", help=f"the search cluster; by default taken from {HOST_SETTING}"
    )
    target.add_argument(
        "--dry-run", action="store_true", help="build and log, but send nothing"
    )
    group.add_argument(
        "--timeout", type=float, default=DEFAULT_TIMEOUT_S, metavar="SECONDS"
    )
    group.add_argument(
        "--max-in-flight", type=int, help="default: one request per core"
    )
    group.add_argument(
        "--max-attempts", type=int, help="retry and go on, instead of stopping"
    )
    group.add_argument(
        "--first-wait", type=float, default=Retry.first_wait_s, metavar="SECONDS"
    )
    group.add_argument("--headers", type=_json_file, default={}, metavar="JSON_FILE")


def _endpoint(spark: SparkSession, options: argparse.Namespace) -> Endpoint | None:
    if options.dry_run:
        return None
    url = options.url or Endpoint.from_session(spark).url
    retry = (
        Retry(options.max_attempts, options.first_wait)
        if options.max_attempts
        else None
    )
    return Endpoint(url, options.timeout, options.max_in_flight, retry, options.headers)


def _add_pace_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("pace")
    group.add_argument(
        "--max-files", type=int, help="files per portion; default: all that wait"
    )
    group.add_argument(
        "--interval", help='keep running, looking for files every, say, "1 minute"'
    )


def _pace(_: SparkSession, options: argparse.Namespace) -> Pace:
    return Pace(options.max_files, options.interval)


def _add_database_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("jdbc_url")
    parser.add_argument(
        "--properties", type=_json_file, default={}, metavar="JSON_FILE"
    )
    parser.add_argument(
        "--consistency", choices=("snapshot", "locks"), default="snapshot"
    )
    parser.add_argument(
        "--geometry-as-text", default=Database.geometry_as_text, metavar="SQL"
    )
    parser.add_argument("--connections", type=int, default=Database.connections)


def _database(_: SparkSession, options: argparse.Namespace) -> Database:
    return Database(
        options.jdbc_url,
        options.properties,
        options.consistency,
        options.geometry_as_text,
        options.connections,
    )


# Job parameters built from multiple CLI options: name -> (add the options, build the value).
_COMPOSITE_PARAMETERS = {
    "endpoint": (_add_endpoint_options, _endpoint),
    "pace": (_add_pace_options, _pace),
    "database": (_add_database_options, _database),
}


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    annotation = parameter.annotation
    default = parameter.default
    flag = f"--{name.replace('_', '-')}"
    if name in _COMPOSITE_PARAMETERS:
        add_options, _ = _COMPOSITE_PARAMETERS[name]
        add_options(parser)
    elif default is parameter.empty:
        parser.add_argument(name)
    elif name == "output":
        parser.add_argument(
            flag, required=True, help="the folder that the job writes to"
        )
    elif annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif get_origin(annotation) is Sequence:
        parser.add_argument(
            flag, nargs="+", default=default, help="default: %(default)s"
        )
    else:
        value_type = (get_args(annotation) or [annotation])[0]
        parser.add_argument(
            flag, type=value_type, default=default, help="default: %(default)s"
        )


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="docforge")
    commands = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for parameter in _get_job_parameters(job):
            _add_parameter(command, parameter)
        command.add_argument(
            "--result", help="store the rows as a new Parquet table here"
        )
        command.set_defaults(job=job)
    return parser


def _resolve_argument(
    spark: SparkSession, options: argparse.Namespace, name: str
) -> object:
    if name not in _COMPOSITE_PARAMETERS:
        return getattr(options, name)
    _, build_value = _COMPOSITE_PARAMETERS[name]
    return build_value(spark, options)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job. Exit with a message on invalid sources or options, or on an endpoint error."""
    options = build_parser(modules).parse_args(argv)
    spark = build_session(f"docforge {options.job.__name__}")
    try:
        arguments = {
            p.name: _resolve_argument(spark, options, p.name)
            for p in _get_job_parameters(options.job)
        }
        result_df = options.job(spark, **arguments)
    except (BulkResponseError, FileExistsError, ValueError) as error:
        raise SystemExit(str(error)) from error
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=80)
