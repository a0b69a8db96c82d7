"""CLI that exposes every public function in a job package's `commands` module as a command.

A function's required parameters become the command's arguments and the rest become options.
Commands that return a DataFrame also accept `--output`; commands that return a streaming query run
until stopped.
"""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module
from types import ModuleType, NoneType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill import jobs
from tallymill.session import build_session
from tallymill.sources.files import FORMATS, write_files
from tallymill.streaming.control import run_until_stopped

CONSOLE_ROWS = 100

# Help text for parameters shared by multiple commands.
_COMMON_OPTION_HELP = {
    "checkpoint": "a folder for the stream's progress; give it again to continue",
    "drain": "end when the input that is there has been used up",
    "interval": "the time between batches",
    "store": "the folder of the stored table and its progress",
}


def get_module_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_job_functions(module_name: str) -> dict[str, Callable]:
    """Collect the public functions from each job package's `module_name` module."""
    functions = {}
    for package in pkgutil.iter_modules(jobs.__path__):
        functions |= get_module_functions(
            import_module(f"{jobs.__name__}.{package.name}.{module_name}")
        )
    return functions


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query against a data directory."""
    queries = discover_job_functions("queries")
    if name not in queries:
        raise SystemExit(f"unknown query {name!r}; see `query --help`")
    return queries[name](spark, data_dir)


def build_parser(
    commands: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build the parser for session options and `commands` (default: all job commands)."""
    commands = commands or {"query": query, **discover_job_functions("commands")}
    parser = argparse.ArgumentParser(
        prog="tallymill", description="Run a job on Spark."
    )
    parser.add_argument(
        "--master", help="where Spark runs; leave it out under spark-submit"
    )
    parser.add_argument(
        "--hive", action="store_true", help="keep the catalog in a Hive metastore"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="NAME=VALUE")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in commands.items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=_summary(command),
            description=inspect.getdoc(command),
            epilog=_format_query_list() if command is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for parameter in _get_command_parameters(command):
            _add_argument(subparser, parameter)
        if inspect.signature(command).return_annotation is DataFrame:
            subparser.add_argument(
                "-o", "--output", help="a new folder or table; default: print"
            )
            subparser.add_argument(
                "--format", choices=[*FORMATS, "table"], default="parquet"
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, then write its DataFrame or await its streaming query."""
    kwargs = {
        param.name: getattr(args, param.name)
        for param in _get_command_parameters(args.command)
    }
    result = args.command(spark, **kwargs)
    if isinstance(result, StreamingQuery):
        run_until_stopped(result)
    elif isinstance(result, DataFrame):
        _write_output(result, args.output, args.format)


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Callable] | None = None
) -> None:
    """Parse the command line, start a session and run the command."""
    args = build_parser(commands).parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    app_name = f"tallymill {args.command.__name__}"
    with build_session(app_name, args.master, args.hive, spark_conf) as spark:
        run(spark, args)


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _format_query_list() -> str:
    entries = (
        f"  {name}: {_summary(func)}"
        for name, func in discover_job_functions("queries").items()
    )
    return "\n".join(["queries:", *entries])


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    """Return a command's parameters, excluding the leading Spark session."""
    return list(inspect.signature(command).parameters.values())[1:]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    required = parameter.default is parameter.empty
    if get_origin(param_type) is UnionType:
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is bool:
        kwargs = {"action": "store_true"}
    elif get_origin(param_type) is Literal:
        kwargs = {"choices": get_args(param_type)}
    elif get_origin(param_type) is Sequence:
        kwargs = {"type": get_args(param_type)[0], "nargs": "+"}
    else:
        kwargs = {"type": param_type}
    kwargs["help"] = _COMMON_OPTION_HELP.get(parameter.name, "")
    if required and parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, **kwargs)
        return
    if not required:
        kwargs["default"] = parameter.default
        kwargs["help"] += " (default: %(default)r)"
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}", required=required, **kwargs
    )


def _write_output(df: DataFrame, target: str | None, target_format: str) -> None:
    if target is None:
        df.show(CONSOLE_ROWS, truncate=False)
    elif target_format == "table":
        df.write.saveAsTable(target, "parquet")
    else:
        write_files(df, target, target_format)
