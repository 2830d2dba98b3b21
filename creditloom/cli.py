"""Command-line interface. Each job is a subcommand whose arguments are derived from the job's signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, replace
from typing import Any

from pyspark.sql import DataFrame

from creditloom.jobs import (
    application,
    bureau,
    cards,
    drilldown,
    full_run,
    installments,
    loading,
    matrix,
    modelling,
    pos,
    previous,
    reports,
    review,
    statistics,
    streams,
)
from creditloom.model.settings import PRESETS, TreeSettings
from creditloom.session import build_session

Job = Callable[..., DataFrame]

_MODULES = (
    full_run,
    matrix,
    modelling,
    review,
    application,
    bureau,
    previous,
    pos,
    installments,
    cards,
    statistics,
    drilldown,
    reports,
    loading,
    streams,
)

JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write or print the resulting DataFrame."""
    options = vars(_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    result_path = options.pop("save")
    num_rows = options.pop("show")
    if "preset" in options:
        options["settings"] = _pop_tree_settings(options)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    result = job(build_session(f"creditloom {job.__name__}"), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(num_rows)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "creditloom", description="Credit-risk features and default scoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="store the returned table as Parquet in a new folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="otherwise, print this many rows",
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = _to_cli_flag(parameter.name)
    default = parameter.default
    arg_type = parameter.annotation if parameter.annotation in (int, float) else str
    if default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    elif isinstance(default, TreeSettings):
        group = parser.add_argument_group(
            "tree settings", "a preset, and values that replace the preset's"
        )
        group.add_argument(
            "--preset", choices=PRESETS, default="full", help="default: %(default)s"
        )
        for field in fields(TreeSettings):
            group.add_argument(_to_cli_flag(field.name), type=field.type)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, Mapping):
        as_json = json.dumps(default)
        parser.add_argument(
            flag,
            type=json.loads,
            default=as_json,
            metavar="JSON",
            help="default: %(default)s",
        )
    else:
        parser.add_argument(
            flag, type=arg_type, default=default, help="default: %(default)s"
        )


def _pop_tree_settings(options: dict[str, Any]) -> TreeSettings:
    overrides = {field.name: options.pop(field.name) for field in fields(TreeSettings)}
    preset = PRESETS[options.pop("preset")]
    return replace(
        preset,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
