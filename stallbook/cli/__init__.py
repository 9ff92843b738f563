"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stallbook.cli import imports, listings, sync, tables, watch
from stallbook.session import build_session
from stallbook.sources.store import ConcurrentWriteError

_LOG_LEVELS = (logging.WARNING, logging.INFO, logging.DEBUG)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. The parsed options expose the selected handler as `run`."""
    parser = argparse.ArgumentParser(
        prog="stallbook", description="Marketplace listing jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (imports, listings, sync, watch, tables):
        module.command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on job errors, or 2 on invalid input."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stallbook").setLevel(
        _LOG_LEVELS[min(options.verbose, len(_LOG_LEVELS) - 1)]
    )
    try:
        return (
            options.run(SparkSession.getActiveSession() or build_session(), options)
            or 0
        )
    except (FileNotFoundError, ValueError) as error:
        print(f"stallbook: {error}", file=sys.stderr)
        return 2
    except ConcurrentWriteError as error:
        print(f"stallbook: {error}; nothing was committed", file=sys.stderr)
        return 1
