"""Commands for running streaming jobs on a landing folder."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from stallbook import schemas
from stallbook.cli.options import (
    FILE_FORMAT,
    INPUT,
    ROW_FORMAT,
    STORE,
    CommandRegistry,
    option,
)
from stallbook.schemas import LISTINGS, Table
from stallbook.sources.landing import to_inventory_reports, watch_files, watch_rows
from stallbook.sources.store import Store
from stallbook.streaming import ingest, kpis, monitors, pending

command = CommandRegistry()

_STREAM_OPTIONS = (
    INPUT,
    STORE,
    option(
        "--every",
        'keep running at this interval, such as "1 minute"; without it, stop once drained',
    ),
    option("--files-per-batch", "the most files to take at a time", type=int),
)


def _read_input_stream(
    spark: SparkSession, options: Namespace, table: Table
) -> DataFrame:
    if options.format == "files":
        return watch_files(spark, options.input, options.files_per_batch)
    return watch_rows(
        spark, options.input, table, options.format, options.files_per_batch
    )


@command(*_STREAM_OPTIONS, FILE_FORMAT)
def watch_uploads(spark: SparkSession, options: Namespace) -> None:
    """Import export files as they arrive."""
    store = Store(spark, options.store)
    if options.format == "files":
        query = ingest.watch_folder(
            store, options.input, options.every, files_per_batch=options.files_per_batch
        )
    else:
        query = ingest.watch_uploads(
            store,
            _read_input_stream(spark, options, schemas.EXPORT_FILES),
            options.every,
        )
    query.awaitTermination()


@command(*_STREAM_OPTIONS, ROW_FORMAT)
def watch_offers(spark: SparkSession, options: Namespace) -> None:
    """Update the offers table as responses arrive."""
    responses_df = _read_input_stream(spark, options, schemas.OFFER_RESPONSES)
    ingest.watch_offers(
        Store(spark, options.store), responses_df, options.every
    ).awaitTermination()


@command(*_STREAM_OPTIONS, ROW_FORMAT)
def watch_kpis(spark: SparkSession, options: Namespace) -> None:
    """Update per-category KPIs as edits arrive."""
    store = Store(spark, options.store)
    edits_df = _read_input_stream(spark, options, schemas.LISTING_EDITS)
    kpis.watch_kpis(
        store, store.snapshot().require(LISTINGS), edits_df, options.every
    ).awaitTermination()


@command(*_STREAM_OPTIONS, FILE_FORMAT)
def watch_reports(spark: SparkSession, options: Namespace) -> None:
    """Update pending sync actions as inventory reports arrive."""
    store = Store(spark, options.store)
    input_df = _read_input_stream(spark, options, schemas.INVENTORY_REPORTS)
    reports_df = (
        to_inventory_reports(input_df) if options.format == "files" else input_df
    )
    pending.watch_reports(
        store, store.snapshot().require(LISTINGS), reports_df, options.every
    ).awaitTermination()


@command(*_STREAM_OPTIONS, ROW_FORMAT)
def watch_error_rates(spark: SparkSession, options: Namespace) -> None:
    """Track the error rate of marketplace calls over a one-hour sliding window."""
    store = Store(spark, options.store)
    results_df = _read_input_stream(spark, options, schemas.PUSH_RESULTS)
    monitors.watch_error_rates(store, results_df, options.every).awaitTermination()


@command(*_STREAM_OPTIONS, ROW_FORMAT)
def watch_runs(spark: SparkSession, options: Namespace) -> None:
    """Track the state of each run as its events arrive."""
    events_df = _read_input_stream(spark, options, schemas.RUN_EVENTS)
    monitors.watch_runs(
        Store(spark, options.store), events_df, options.every
    ).awaitTermination()
