"""Command-line interface: `fieldstream job <command> <warehouse> ...` and `fieldstream plan <plan> <data folder> ...`.

Options are generated from each function's signature, so the CLI can't drift from the Python API.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from types import ModuleType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from fieldstream import commands
from fieldstream.plans import (
    farms,
    imagery,
    learning,
    live,
    quality,
    reports,
    storage,
    weather,
)
from fieldstream.session import build_session
from fieldstream.sources.warehouse import Warehouse


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


COMMANDS = get_public_functions(commands)
PLANS = get_public_functions(
    weather, quality, reports, storage, imagery, farms, live, learning
)


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict:
    arg_type = parameter.annotation
    required = parameter.default is parameter.empty
    kwargs = (
        {"required": True}
        if required
        else {"default": parameter.default, "help": "default: %(default)s"}
    )
    if isinstance(arg_type, UnionType):
        arg_type = get_args(arg_type)[0]
    if get_origin(arg_type) in (Collection, Sequence):
        arg_type, kwargs["nargs"] = get_args(arg_type)[0], "+"
    if get_origin(arg_type) is Literal:
        return kwargs | {"choices": get_args(arg_type)}
    if arg_type is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    return kwargs | {
        "type": arg_type.fromisoformat if arg_type in (date, datetime) else arg_type
    }


def add_commands(
    parser: argparse.ArgumentParser, functions: dict[str, Callable], path_arg: str
) -> None:
    """Add one subcommand per function. `path_arg` names the positional argument: `warehouse` or `data_dir`."""
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in functions.items():
        command = subparsers.add_parser(
            name.replace("_", "-"), help=function.__doc__, description=function.__doc__
        )
        command.set_defaults(function=function)
        command.add_argument(path_arg)
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name not in ("spark", path_arg):
                command.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    **_get_argument_kwargs(parameter)
                )
        command.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and per plan."""
    parser = argparse.ArgumentParser(prog="fieldstream")
    modes = parser.add_subparsers(required=True)
    add_commands(
        modes.add_parser("job", help="change or read a warehouse"),
        COMMANDS,
        "warehouse",
    )
    add_commands(
        modes.add_parser("plan", help="report on a data folder, which stays unchanged"),
        PLANS,
        "data_dir",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job or plan."""
    run_command(build_parser().parse_args(argv))


def run_command(args: argparse.Namespace) -> None:
    """Call the selected function, and show or write its result."""
    options = dict(vars(args))
    function = options.pop("function")
    output = options.pop("output")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fieldstream").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session()
    warehouse_or_spark = (
        Warehouse(spark, options.pop("warehouse")) if "warehouse" in options else spark
    )
    result: DataFrame | None = function(warehouse_or_spark, **options)
    if result is None:
        return
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
