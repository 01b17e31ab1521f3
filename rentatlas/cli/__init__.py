"""CLI entry point: ``python -m rentatlas <command> ...``, or ``spark-submit`` with ``rentatlas/__main__.py``."""

import argparse
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from rentatlas.cli import jobs, reports, streams, updates
from rentatlas.cli.options import OPTIONS, Command, CommandContext

_COMMAND_GROUPS = {"update": updates, "report": reports, "stream": streams}
_MAX_DISPLAY_ROWS = 100


def _add_commands(subparsers, commands: Mapping[str, Command]) -> None:
    for name, command in commands.items():
        parser = subparsers.add_parser(
            name, help=command.purpose, description=command.purpose
        )
        parser.set_defaults(run=command.run, app_name=parser.prog)
        for option in command.options.replace(
            "--landing", "--landing --csv-option"
        ).split():
            parser.add_argument(option, **OPTIONS[option])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rentatlas", description="Rental market analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    _add_commands(subparsers, jobs.COMMANDS)
    for name, module in _COMMAND_GROUPS.items():
        group_parser = subparsers.add_parser(
            name, help=module.__doc__, description=module.__doc__
        )
        _add_commands(
            group_parser.add_subparsers(metavar=name, required=True), module.COMMANDS
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the session configured by ``spark-submit`` and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rentatlas").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(args.app_name).getOrCreate()
    if (result := args.run(CommandContext(spark, args))) is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
