"""Command-line interface: ``python -m limnery JOB DATA_DIR [options]``.

A job's options are derived from its keyword parameters. Specify a model or transform as ``module:name``.
"""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from limnery import plans, streaming
from limnery.errors import InputError
from limnery.runtime.session import build_session
from limnery.sources.tables import SCHEMAS, Project

JobRegistry = dict[str, Callable[..., DataFrame]]


def jobs() -> JobRegistry:
    """Return all batch and streaming jobs, keyed by name."""
    registry = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            registry |= discover_jobs(importlib.import_module(module_info.name))
    return dict(sorted(registry.items()))


def discover_jobs(module: types.ModuleType) -> JobRegistry:
    """Return the module's public functions whose positional parameters are exactly ``spark`` and ``data_dir``."""
    return {
        name: func
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and name[0] != "_"
        if inspect.getfullargspec(func).args == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None, offered: JobRegistry | None = None) -> None:
    """Run a job from the ``offered`` registry (default: ``jobs()``) and show or save its result."""
    offered = offered or jobs()
    parser = _build_parser(offered)
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("limnery").setLevel(logging.INFO)
    job = offered[options["job"]]
    try:
        result = job(
            build_session(),
            Project(options["data_dir"], dict(options["use"])),
            **_build_kwargs(job, options),
        )
    except (InputError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.exit(1, f"{parser.prog}: {error}\n")
    if options["save"]:
        result.write.parquet(options["save"])
    else:
        result.show(options["show"], truncate=80)


def _build_parser(offered: JobRegistry) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="limnery", description="Spark jobs that prepare training data."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc, allow_abbrev=False
        )
        subparser.add_argument("data_dir", help="the project folder")
        subparser.add_argument(
            "--use",
            type=_override,
            action="append",
            default=[],
            metavar="TABLE=PATH",
            help="read a table from elsewhere, such as an earlier output",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet instead of printing it",
        )
        for parameter in _get_job_parameters(job):
            is_option_group = dataclasses.is_dataclass(parameter.annotation)
            for option in (
                _get_job_parameters(parameter.annotation)
                if is_option_group
                else [parameter]
            ):
                _add_option(subparser, option)
    return parser


def _get_job_parameters(func: Callable) -> list[inspect.Parameter]:
    return [
        param
        for name, param in inspect.signature(func).parameters.items()
        if name not in ("spark", "data_dir")
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = parameter.annotation
    if typing.get_origin(arg_type) in (types.UnionType, typing.Union):
        arg_type = typing.get_args(arg_type)[0]
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if typing.get_origin(arg_type) is Sequence:
        arg_type, kwargs["nargs"] = typing.get_args(arg_type)[0], "+"
    if arg_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"] = (
            arg_type if arg_type in (int, float, str) else pkgutil.resolve_name
        )
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _build_kwargs(func: Callable, options: dict) -> dict:
    return {
        parameter.name: (
            parameter.annotation(**_build_kwargs(parameter.annotation, options))
            if dataclasses.is_dataclass(parameter.annotation)
            else options[parameter.name]
        )
        for parameter in _get_job_parameters(func)
    }


def _override(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with a table out of {', '.join(SCHEMAS)}"
        )
    return table, path
