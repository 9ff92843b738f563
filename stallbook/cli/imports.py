"""Commands for importing and exporting CSV files."""

from argparse import Namespace

from pyspark.sql import SparkSession

from stallbook.cli.options import (
    FILE_FORMAT,
    INPUT,
    OUTPUT,
    ROW_FORMAT,
    STORE,
    CommandRegistry,
    write_or_preview,
    option,
    read_uploads,
    flag_option,
)
from stallbook.imports import audits, orders, quarantine
from stallbook.imports.job import ImportOptions, ImportResult, import_uploads
from stallbook.imports.layout import STATUS_RULES
from stallbook.imports.rows import ReadOptions
from stallbook.plans import backup
from stallbook.plans.nightly import refresh
from stallbook.schemas import LISTINGS
from stallbook.sources.landing import read_rows
from stallbook.sources.store import Store

command = CommandRegistry()

_EXPORT_FOLDER = option("--folder", "folder of the exports", required=True)


@command(
    INPUT,
    FILE_FORMAT,
    STORE,
    option("--table", "the target table", default=LISTINGS.name),
    flag_option("--force", "also read files that were imported before"),
    flag_option("--dry-run", "report what would be imported, and touch no table"),
    flag_option(
        "--as-marketplace",
        "read every file as a marketplace export, whatever its header",
    ),
    option(
        "--status-rule",
        "where statuses come from, instead of judging by the header",
        choices=STATUS_RULES,
    ),
    flag_option(
        "--lenient-money",
        "read amounts such as $1,200.00 instead of taking them as missing",
    ),
    option("--output", "new folder for the counts per file as Parquet"),
)
def import_(spark: SparkSession, options: Namespace) -> None:
    """Import CSV exports into the listings table."""
    uploads_df = read_uploads(spark, options)
    read_options = ReadOptions(
        options.as_marketplace, options.status_rule, options.lenient_money
    )
    if options.dry_run:
        write_or_preview(audits.dry_run(uploads_df, read_options), options)
        return
    import_options = ImportOptions(
        LISTINGS.named(options.table), read_options, options.force
    )
    result = import_uploads(Store(spark, options.store), uploads_df, import_options)
    _print_import_summary(result)
    if options.output:
        write_or_preview(audits.count_import_outcomes(uploads_df, result), options)


@command(
    STORE,
    option(
        "--corrections",
        "file or folder of rows with file_hash, row_no and all corrected cells",
    ),
    ROW_FORMAT,
    flag_option("--round-down", "round down the counts that are still not whole"),
    option(
        "--table", "the table for which the records were meant", default=LISTINGS.name
    ),
    OUTPUT,
)
def release(spark: SparkSession, options: Namespace) -> None:
    """Correct quarantined records and import them."""
    corrections_df = options.corrections and read_rows(
        spark, options.corrections, quarantine.CORRECTIONS, options.format
    )
    repair_fn = quarantine.round_counts_down if options.round_down else None
    store = Store(spark, options.store)
    table = LISTINGS.named(options.table)
    write_or_preview(
        quarantine.release_records(store, repair_fn, corrections_df, table), options
    )


@command(INPUT, FILE_FORMAT, STORE)
def merge_orders(spark: SparkSession, options: Namespace) -> None:
    """Mark listed items as sold based on order reports."""
    sold = orders.merge_orders(
        Store(spark, options.store), read_uploads(spark, options)
    )
    print(f"sold={sold.count}")


@command(INPUT, FILE_FORMAT, STORE, OUTPUT)
def nightly(spark: SparkSession, options: Namespace) -> None:
    """Import uploads, repair statuses, deduplicate listings and report KPIs."""
    write_or_preview(
        refresh(Store(spark, options.store), read_uploads(spark, options)), options
    )


@command(STORE, _EXPORT_FOLDER)
def export(spark: SparkSession, options: Namespace) -> None:
    """Export all listings with their net profit as CSV."""
    print(
        backup.export_listings(
            Store(spark, options.store).snapshot().require(LISTINGS), options.folder
        )
    )


@command(STORE, _EXPORT_FOLDER)
def restore(spark: SparkSession, options: Namespace) -> None:
    """Import the latest CSV export."""
    _print_import_summary(
        backup.restore_listings(Store(spark, options.store), options.folder)
    )


def _print_import_summary(result: ImportResult) -> None:
    attempted = result.plan.records.count()
    inserted = result.inserted.count
    rejected = result.rejected.count
    print(
        f"new_files={result.new_files.count} attempted={attempted} inserted={inserted}"
        f" ignored={attempted - inserted - rejected} rejected={rejected}"
    )
