"""Command registration, shared CLI options and I/O helpers."""

from argparse import Namespace, RawTextHelpFormatter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stallbook.schemas import EXPORT_FILES, INVENTORY_REPORTS
from stallbook.sources.landing import (
    to_inventory_reports,
    to_export_files,
    read_files,
    read_rows,
)
from stallbook.sync.remote import require_complete

Handler = Callable[[SparkSession, Namespace], int | None]
Option = tuple[str, dict]

_PREVIEW_ROWS = 40


class CommandRegistry:
    """Decorator that registers a function as a subcommand of the same name, using its docstring as help text."""

    def __init__(self):
        self._declared: list[tuple[Handler, tuple[Option, ...]]] = []

    def __call__(self, *options: Option) -> Callable[[Handler], Handler]:
        def register(handler: Handler) -> Handler:
            self._declared.append((handler, options))
            return handler

        return register

    def add_to(self, subparsers) -> None:
        """Add the registered commands to the object returned by `add_subparsers`."""
        for handler, options in self._declared:
            name = handler.__name__.rstrip("_").replace("_", "-")
            parser = subparsers.add_parser(
                name,
                help=handler.__doc__,
                description=handler.__doc__,
                formatter_class=RawTextHelpFormatter,
            )
            for flag, kwargs in options:
                parser.add_argument(flag, **kwargs)
            parser.add_argument(
                "-v",
                "--verbose",
                action="count",
                default=0,
                help="log more; -vv logs all",
            )
            parser.set_defaults(run=handler)


def option(flag: str, help_text: str, **kwargs) -> Option:
    """Define a command-line argument. `kwargs` are passed to `add_argument`."""
    return flag, {"help": help_text, **kwargs}


def flag_option(flag: str, help_text: str) -> Option:
    """Define a boolean flag."""
    return option(flag, help_text, action="store_true")


STORE = option("--store", "folder of the tables", required=True)
INPUT = option("--input", "file or folder to read", required=True)
OUTPUT = option(
    "--output",
    "new folder for the whole result as Parquet; without it, a preview is printed",
)
FILE_FORMAT = option(
    "--format",
    "the files themselves, or Parquet with a row per file",
    choices=("files", "parquet"),
    default="files",
)
ROW_FORMAT = option(
    "--format", "Parquet or JSON Lines", choices=("parquet", "json"), default="parquet"
)


def read_uploads(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read uploads from `--input`, one row per file."""
    if options.format == "files":
        return to_export_files(read_files(spark, options.input))
    return read_rows(spark, options.input, EXPORT_FILES)


def read_reports(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read inventory reports from `--reports`, one row per file. Non-empty raw files are treated as complete."""
    if options.format == "files":
        reports_df = to_inventory_reports(read_files(spark, options.reports))
    else:
        reports_df = read_rows(spark, options.reports, INVENTORY_REPORTS)
    return require_complete(reports_df) if options.require_complete else reports_df


def write_or_preview(df: DataFrame, options: Namespace) -> None:
    """Write the DataFrame to `--output` as Parquet, or print a preview if no output path is set."""
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(_PREVIEW_ROWS, truncate=False)
