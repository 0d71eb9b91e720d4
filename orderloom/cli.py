"""Command-line interface: one subcommand per job in :mod:`orderloom.commands`, plus ``query`` to run any query.

Required function parameters become positional arguments, and parameters with defaults become options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from types import ModuleType
from typing import Any, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom import commands
from orderloom.demand import queries as demand
from orderloom.forecast import queries as forecast
from orderloom.listings import queries as listings
from orderloom.session import build_session
from orderloom.sources.snapshots import Snapshot
from orderloom.store import queries as store
from orderloom.streaming import queries as streaming
from orderloom.streaming.batches import await_any_termination
from orderloom.warehouse import queries as warehouse

QUERY_MODULES = (store, warehouse, demand, forecast, streaming, listings)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run one command and return its exit code."""
    options = vars((parser or build_parser()).parse_args(argv))
    function, master, output, num_rows = (
        options.pop(name) for name in ("function", "master", "output", "show")
    )
    spark_conf = {
        name: value
        for name, _, value in (pair.partition("=") for pair in options.pop("conf"))
    }
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        result = function(build_session(master, spark_conf), **options)
        if isinstance(result, StreamingQuery):
            await_any_termination(lambda: [result])
        elif isinstance(result, Snapshot):
            print(describe_snapshot(result))
        elif isinstance(result, str):
            print(result)
        elif isinstance(result, DataFrame) and output:
            result.write.parquet(output)
        elif isinstance(result, DataFrame):
            result.show(num_rows, truncate=60)
    except (AnalysisException, OSError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        return 130
    return result if isinstance(result, int) else 0


def build_parser(
    program: str = "orderloom",
    description: str = "Order analytics on Spark.",
    command_module: ModuleType = commands,
    query_modules: Sequence[ModuleType] = QUERY_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--output",
        help="write a result table to this new Parquet folder instead of printing it",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many rows of a result table to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in _iter_public_functions(command_module):
        _add_command(subparsers.add_parser, function)
    if not query_modules:
        return parser
    query_parser = subparsers.add_parser(
        "query", help="Run a report or a whole job on the tables of a folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for module in query_modules:
        for function in _iter_public_functions(module):
            if (
                inspect.signature(function, eval_str=True).return_annotation
                is DataFrame
            ):
                _add_command(query_subparsers.add_parser, function)
    return parser


def describe_snapshot(snapshot: Snapshot) -> str:
    """Format a snapshot's version, state and table paths for display."""
    lines = [f"{snapshot.location} is at version {snapshot.version}"]
    lines += [f"  {name} = {value}" for name, value in snapshot.state.items()]
    lines += [
        f"  {name}: {' '.join(snapshot.folders(name))}" for name in snapshot.entries
    ]
    return "\n".join(lines)


def _iter_public_functions(module: ModuleType) -> Iterator[Callable]:
    for name, member in vars(module).items():
        if (
            inspect.isfunction(member)
            and member.__module__ == module.__name__
            and not name.startswith("_")
        ):
            yield member


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser], function: Callable
) -> None:
    docstring = inspect.getdoc(function)
    command = add_parser(
        function.__name__.replace("_", "-"),
        help=docstring.splitlines()[0],
        description=docstring,
    )
    command.set_defaults(function=function)
    _, *parameters = inspect.signature(function, eval_str=True).parameters.values()
    for parameter in parameters:
        arg_options = _get_argument_options(parameter.annotation)
        if parameter.default is parameter.empty:
            command.add_argument(parameter.name, **arg_options)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            command.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **arg_options,
            )


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` options for a parameter annotated as ``T``, ``T | None`` or ``Sequence[T]``."""
    if annotation is bool:
        return {"action": "store_true"}
    arg_type = (get_args(annotation) or [annotation])[0]
    nargs_option = {"nargs": "+"} if get_origin(annotation) is Sequence else {}
    return {
        "type": datetime.fromisoformat if arg_type is datetime else arg_type,
        **nargs_option,
    }
