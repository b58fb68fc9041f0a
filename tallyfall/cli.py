"""Command-line interface for running any query, job, model or stream by name."""

import argparse
import datetime
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyfall import jobs, models, plans, streaming
from tallyfall.errors import TallyfallError
from tallyfall.jobs.waterfall import Load
from tallyfall.schemas import CORRECTIONS, POST_INVOICE, SALES
from tallyfall.session import build_session
from tallyfall.sources import PathOrTables
from tallyfall.sources.catalog import CatalogDatabase
from tallyfall.sources.delimited import write_delimited
from tallyfall.sources.jdbc import JdbcDatabase
from tallyfall.streaming.runner import LiveTable, read_parquet_stream

# Command parameters that take a table source, and those that take a streaming DataFrame for a single table.
_SOURCES = ("data", "finance_data")
_STREAMS = {"sales": SALES, "deductions": POST_INVOICE, "log": CORRECTIONS}

# Read credentials from environment variables to keep them out of the shell history and the process list.
_JDBC_VARIABLES = {"user": "TALLYFALL_JDBC_USER", "password": "TALLYFALL_JDBC_PASSWORD"}


def commands() -> dict[str, Callable]:
    """Return all commands by name: the queries, jobs and models that take ``(spark, data)``, and the streams."""
    registry = {}
    for package in (plans, jobs, models, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, func in vars(import_module(module.name)).items():
                if (
                    inspect.isfunction(func)
                    and func.__module__ == module.name
                    and _is_cli_command(func)
                ):
                    registry[name] = func
    return registry


def _is_cli_command(func: Callable) -> bool:
    signature = inspect.signature(func)
    is_query = (
        list(signature.parameters)[:2] == ["spark", "data"]
        and signature.return_annotation is DataFrame
    )
    return func.__name__.startswith("stream_") or (
        is_query and not func.__name__.startswith("_")
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each command and an option for each of its parameters."""
    parser = argparse.ArgumentParser(
        prog="tallyfall", description="Sales profitability analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, func in commands().items():
        description = inspect.getdoc(func).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in inspect.signature(func).parameters.values():
            if parameter.name != "spark":
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_argparse_kwargs(parameter),
                )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--format",
            choices=("parquet", "csv"),
            default="parquet",
            help="of the saved result",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print when not saving",
        )
    return parser


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    default = parameter.default
    if default is parameter.empty:
        return {"required": True}
    kwargs = {"default": default, "help": "default: %(default)s"}
    if isinstance(default, bool):
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if parameter.name == "loads":
        return kwargs | {
            "nargs": "+",
            "type": _parse_load,
            "help": "each as NUMBER:[FIRST_DAY]:[LAST_DAY][:undated]",
        }
    if isinstance(default, tuple):
        return kwargs | {"nargs": "*", "type": type(default[0]) if default else str}
    return kwargs | {"type": str if default is None else type(default)}


def _parse_load(text: str) -> Load:
    load_number, start_date, end_date = text.removesuffix(":undated").split(":")
    date_bounds = (
        datetime.date.fromisoformat(day) if day else None
        for day in (start_date, end_date)
    )
    return Load(int(load_number), *date_bounds, undated=text.endswith(":undated"))


def open_location(spark: SparkSession, location: str) -> PathOrTables:
    """Resolve ``jdbc:<url>``, ``catalog:<database>``, or a directory or store path to a table source."""
    if location.startswith("jdbc:"):
        credentials = {
            key: os.environ[env_var]
            for key, env_var in _JDBC_VARIABLES.items()
            if env_var in os.environ
        }
        return JdbcDatabase(spark, location, credentials)
    if location.startswith("catalog:"):
        return CatalogDatabase(spark, location.removeprefix("catalog:"))
    return location


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected command with the parsed arguments, waiting for it to finish if it is a stream."""

    def resolve_argument(name: str) -> object:
        if name == "spark":
            return spark
        value = getattr(args, name)
        if name in _STREAMS:
            return read_parquet_stream(spark, value, _STREAMS[name])
        return open_location(spark, value) if name in _SOURCES and value else value

    func = commands()[args.command]
    result = func(
        **{name: resolve_argument(name) for name in inspect.signature(func).parameters}
    )
    return result.drained() if isinstance(result, LiveTable) else result


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print or save its result, and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger = logging.getLogger("tallyfall")
    logger.setLevel(logging.INFO)
    try:
        _show_or_save(
            run(SparkSession.getActiveSession() or build_session(), args), args
        )
    except (TallyfallError, AnalysisException) as error:
        logger.error("%s", error)
        return 1
    return 0


def _show_or_save(df: DataFrame, args: argparse.Namespace) -> None:
    if not args.save:
        df.show(args.show, truncate=False)
    elif args.format == "csv":
        write_delimited(df, args.save)
    else:
        df.write.parquet(args.save)
