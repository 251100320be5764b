"""The command line: ``fieldmark project STEP`` for loose files and ``fieldmark job NAME`` for stored tables.

Each command's help text comes from its function's docstring, and its options from the function's parameters.
A config dataclass parameter is expanded into one option per field.
"""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from fieldmark import plans
from fieldmark.project import Project
from fieldmark.session import create_session_builder
from fieldmark.validation import InputError

_OPTION_TYPES = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    float: float,
    bool: bool,
}


def discover_table_jobs() -> dict[str, Callable]:
    """Find the public functions in ``fieldmark.plans`` whose first parameters are ``spark`` and ``data_dir``."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if not module.name.endswith("_sql")
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in _get_public_functions(module).items()
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and function.__module__ == module.__name__
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fieldmark").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession()
        or create_session_builder(options.spark_ui).getOrCreate()
    )
    try:
        project_or_spark = (
            Project(spark, options.folder, options.pictures)
            if "folder" in options
            else spark
        )
        result = options.function(
            project_or_spark, **_build_kwargs(options.function, vars(options))
        )
    except InputError as exc:
        raise SystemExit(f"fieldmark: {exc}") from exc
    if options.save_result:
        result.write.parquet(options.save_result)
        result = spark.read.parquet(options.save_result)
    result.show(truncate=48)


def _get_public_functions(namespace: object) -> dict[str, Callable]:
    return {
        name: f
        for name, f in vars(namespace).items()
        if inspect.isfunction(f) and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fieldmark", description=__doc__.splitlines()[0]
    )
    parser.add_argument(
        "--spark-ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    subparsers = parser.add_subparsers(required=True)
    project_parser = subparsers.add_parser(
        "project", help="run a step on CSV files and picture folders"
    )
    project_parser.add_argument(
        "--folder", required=True, help="where the project's steps keep their outputs"
    )
    project_parser.add_argument("--pictures", help="an existing tree of picture files")
    _add_commands(project_parser, _get_public_functions(Project))
    _add_commands(
        subparsers.add_parser("job", help="run a job on stored Parquet tables"),
        discover_table_jobs(),
    )
    return parser


def _add_commands(
    parser: argparse.ArgumentParser, functions: dict[str, Callable]
) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in functions.items():
        docstring = inspect.getdoc(function)
        command = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        command.set_defaults(function=function)
        _add_options(command, function)
        command.add_argument(
            "--save-result",
            metavar="FOLDER",
            help="a new folder for the whole result, as Parquet",
        )


def _add_options(command: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in inspect.signature(function).parameters.values():
        option_type = _OPTION_TYPES.get(parameter.annotation)
        flag = f"--{parameter.name.replace('_', '-')}"
        if dataclasses.is_dataclass(parameter.default):
            _add_options(command, type(parameter.default))
            command.set_defaults(**dataclasses.asdict(parameter.default))
        elif option_type is bool:
            command.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif option_type and parameter.default is parameter.empty:
            command.add_argument(flag, type=option_type, required=True)
        elif option_type:
            command.add_argument(
                flag,
                type=option_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def _build_kwargs(function: Callable, options: dict) -> dict:
    """Build the keyword arguments for ``function`` from the parsed options, reconstructing config dataclasses."""
    kwargs = {}
    for name, parameter in inspect.signature(function).parameters.items():
        if dataclasses.is_dataclass(parameter.default):
            config_cls = type(parameter.default)
            kwargs[name] = config_cls(**_build_kwargs(config_cls, options))
        elif name in options:
            kwargs[name] = options[name]
    return kwargs
