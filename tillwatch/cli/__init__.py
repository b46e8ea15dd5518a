"""The command line: one command per job, for a scheduler to call or to run by hand."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.cli.commands import COMMANDS
from tillwatch.cli.options import OPTIONS
from tillwatch.session import create_cluster_session
from tillwatch.sources import scratch
from tillwatch.sources.warehouse import Warehouse

MAX_DISPLAY_ROWS = 24


def build_parser(
    program: str,
    description: str,
    commands: Sequence[Callable],
    option_specs: Mapping[str, dict],
) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per function and an `option_specs` option per parameter."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name == "warehouse":
                subparser.add_argument(
                    "--root", required=True, help="the folder of the tables"
                )
            elif name != "spark":
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **option_specs[name],
                )
        subparser.add_argument(
            "--output", help="a new folder for any rows returned, as Parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    parser: argparse.ArgumentParser | None = None,
) -> None:
    """Run one command. If it returns a DataFrame, write it to `--output` if set, or display it."""
    parser = parser or build_parser("tillwatch", __doc__, COMMANDS, OPTIONS)
    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    output = args.pop("output")
    root = args.pop("root", None)
    spark = spark or create_cluster_session()
    with scratch.scope():
        result = command(spark if root is None else Warehouse(spark, root), **args)
        if isinstance(result, DataFrame) and output:
            result.write.parquet(output)
        elif isinstance(result, DataFrame):
            result.show(MAX_DISPLAY_ROWS, truncate=40)
