"""CLI entry point: ``brandmood <job> ...``, or ``spark-submit brandmood/__main__.py <job> ...``."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from brandmood.cli import models, reports, store, streams
from brandmood.session import build_session

COMMANDS = (*streams.commands, *store.commands, *models.commands, *reports.commands)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="brandmood", description="Brand sentiment and topic analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name,
            help=command.run.__doc__,
            description=command.run.__doc__,
            epilog=command.epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=command.run)
        for flag, kwargs in command.options:
            subparser.add_argument(flag, **kwargs)
    return parser
