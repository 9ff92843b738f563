"""Marketplace integration commands: sync, push, offers and the run log."""

import pkgutil
from argparse import Namespace
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.cli.options import (
    FILE_FORMAT,
    INPUT,
    OUTPUT,
    ROW_FORMAT,
    STORE,
    CommandRegistry,
    write_or_preview,
    option,
    read_reports,
    flag_option,
)
from stallbook.offers.job import upsert_responses
from stallbook.runs import log
from stallbook.runs.rollups import publish_rollups
from stallbook.schemas import (
    LISTINGS,
    OFFER_RESPONSES,
    PUSH_RESULTS,
    RUN_EVENTS,
    SYNC_RUNS,
)
from stallbook.session import cached
from stallbook.sources.landing import read_rows
from stallbook.sources.store import Store
from stallbook.sync import items, outbox, remote, view
from stallbook.sync.adapters import Adapters
from stallbook.sync.adoption import adopt_items
from stallbook.sync.job import SyncOptions, run_sync
from stallbook.sync.mirror import update_mirror
from stallbook.sync.outcomes import action_counts

command = CommandRegistry()

_REPORTS = option("--reports", "file or folder of the inventory reports", required=True)
_REQUIRE_COMPLETE = flag_option(
    "--require-complete", "fail unless every report was downloaded"
)
_DELETES = flag_option(
    "--deletes", "also act on items that are only on the marketplace"
)
_LOG_DIR = option("--log-dir", "folder for the artifacts; by default the store's logs")


def _function_option(flag: str, help_text: str):
    return option(flag, help_text, type=pkgutil.resolve_name, metavar="MODULE:FUNCTION")


def _resolve_log_dir(store: Store, options: Namespace) -> str:
    return options.log_dir or f"{store.root}/logs"


def _publish_view(store: Store) -> None:
    snapshot = store.snapshot()
    if snapshot.has(LISTINGS):
        view.publish_view(snapshot.read(LISTINGS))


@command(
    STORE,
    option("--reports", "file or folder of the inventory reports"),
    FILE_FORMAT,
    _REQUIRE_COMPLETE,
    option("--items-csv", "item CSV to sync instead of the listings, if it exists"),
    option("--items-table", "catalog table or view to sync instead of the listings"),
    flag_option("--dry-run", "neither read nor call the marketplace"),
    flag_option("--offline", "take the marketplace as empty"),
    _DELETES,
    option(
        "--since", "sync only items changed on or after this day", metavar="YYYY-MM-DD"
    ),
    option("--summary-csv", "file for the one-row summary"),
    option(
        "--key-columns",
        "columns that identify an item, best first",
        nargs="+",
        default=items.KEY_COLUMNS,
    ),
    _LOG_DIR,
    _function_option("--load-local", "loader of the local items"),
    _function_option("--load-remote", "loader of the marketplace's items"),
    _function_option("--upsert", "function that adds or updates one item"),
    _function_option("--delete", "function that deletes one item"),
)
def sync(spark: SparkSession, options: Namespace) -> int:
    """Reconcile the local items with the marketplace's inventory."""
    if not (
        options.reports or options.load_remote or options.dry_run or options.offline
    ):
        raise ValueError(
            "Give --reports or --load-remote, or choose --dry-run or --offline"
        )
    store = Store(spark, options.store)
    adapters = _adapters(store, options)
    sync_options = SyncOptions(
        **{field.name: getattr(options, field.name) for field in fields(SyncOptions)}
    )
    run_id = (
        None
        if options.dry_run
        else log.begin_run(store, adapters.names()["load_local"])
    )
    run = run_sync(spark, adapters, _resolve_log_dir(store, options), sync_options)
    if run_id is not None:
        log.end_run(
            store,
            run_id,
            items_seen=run.summary.local_rows_kept or 0,
            notes=run.summary.log_line(),
        )
    print(run.summary.log_line(), run.folder, sep="\n")
    return int(run.summary.failed)


def _adapters(store: Store, options: Namespace) -> Adapters:
    def stored_listings() -> DataFrame:
        return items.listing_items(
            items.read_validated_listings(store.snapshot(), options.key_columns)
        )

    def downloaded_reports() -> DataFrame:
        return remote.report_items(read_reports(store.spark, options))

    def item_list() -> DataFrame:
        _publish_view(store)
        sources = options.items_csv, options.items_table
        return items.load_items(
            store.spark,
            *sources,
            required=options.deletes,
            key_columns=options.key_columns,
        )

    load_local = (
        item_list if options.items_csv or options.items_table else stored_listings
    )
    return Adapters(
        options.load_local or load_local,
        options.load_remote or downloaded_reports,
        options.upsert,
        options.delete,
    )


@command(
    STORE,
    _REPORTS,
    FILE_FORMAT,
    _REQUIRE_COMPLETE,
    _DELETES,
    option("--feed-folder", "folder in which to deliver bulk feeds"),
    _function_option("--send", "function that sends one request, instead of feeds"),
    option(
        "--wave-size",
        "requests between two commits",
        type=int,
        default=outbox.WAVE_SIZE,
    ),
)
def push(spark: SparkSession, options: Namespace) -> int:
    """Push sync changes to the marketplace, resuming any interrupted push."""
    if bool(options.send) == bool(options.feed_folder):
        raise ValueError("Give either --feed-folder or --send")
    store = Store(spark, options.store)
    if options.send:
        connector = outbox.call_connector(options.send, f"{store.root}/_push_journal")
    else:
        connector = outbox.feed_connector(options.feed_folder)
    input_dfs = items.read_validated_listings(store.snapshot()), read_reports(
        spark, options
    )
    pushed_df = outbox.push_changes(
        store, *input_dfs, connector, options.deletes, options.wave_size
    )
    counts = pushed_df.agg(*action_counts()).first().asDict()
    print(*(f"{action}={count}" for action, count in counts.items()))
    return int(counts["errors"] > 0)


@command(STORE, _REPORTS, FILE_FORMAT, _REQUIRE_COMPLETE)
def mirror(spark: SparkSession, options: Namespace) -> None:
    """Merge sync changes into the local mirror of the marketplace's inventory."""
    store = Store(spark, options.store)
    changes = update_mirror(
        store,
        items.read_validated_listings(store.snapshot()),
        read_reports(spark, options),
    )
    print(f"changed={changes.count}")


@command(STORE, _REPORTS, FILE_FORMAT, _REQUIRE_COMPLETE)
def adopt(spark: SparkSession, options: Namespace) -> None:
    """Link or insert listings for items that exist only on the marketplace."""
    result = adopt_items(Store(spark, options.store), read_reports(spark, options))
    print(
        f"linked={result.linked.count} inserted={result.inserted.count} left_out={result.left_out}"
    )


@command(STORE)
def create_view(spark: SparkSession, options: Namespace) -> None:
    """Register the sync view in the store, exposing one last-modified timestamp per listing."""
    view.create_view(Store(spark, options.store))


@command(
    STORE,
    option("--name", "table or view to check", default=view.SYNC_VIEW),
    option(
        "--since",
        "first day that counts as recent",
        type=date.fromisoformat,
        required=True,
    ),
    OUTPUT,
)
def verify_view(spark: SparkSession, options: Namespace) -> int:
    """Check that a sync source exists and has usable last-modified timestamps."""
    view.restore_view(Store(spark, options.store))
    with cached(view.profile_view(spark, options.since, options.name)) as profile_df:
        write_or_preview(profile_df, options)
        stats = profile_df.first()
    return int(not stats.view_exists or stats.with_updated_at == 0 < stats.total_rows)


@command(INPUT, ROW_FORMAT, STORE)
def upsert_offers(spark: SparkSession, options: Namespace) -> None:
    """Upsert offer responses into the offers table."""
    responses_df = read_rows(spark, options.input, OFFER_RESPONSES, options.format)
    result = upsert_responses(Store(spark, options.store), responses_df)
    print(
        f"merged={result.merged.count} added={result.added.count} failed={result.failed.count}"
    )


@command(INPUT, ROW_FORMAT, STORE)
def record_runs(spark: SparkSession, options: Namespace) -> None:
    """Update the run log from begin and end events."""
    events_df = read_rows(spark, options.input, RUN_EVENTS, options.format)
    print(f"changed={log.record_events(Store(spark, options.store), events_df).count}")


@command(INPUT, ROW_FORMAT, STORE, _LOG_DIR, OUTPUT)
def rollups(spark: SparkSession, options: Namespace) -> None:
    """Publish action rollups and log lines for logged runs from the connector's push results."""
    store = Store(spark, options.store)
    results_df = read_rows(spark, options.input, PUSH_RESULTS, options.format)
    write_or_preview(
        publish_rollups(
            store.read(SYNC_RUNS), results_df, _resolve_log_dir(store, options)
        ),
        options,
    )
