"""Run syncs and sync audits on a data directory. Artifacts and tables are written to the shared directory."""

import logging
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from stallbook.functions.times import utc_midnight
from stallbook.schemas import INVENTORY_REPORTS, LISTINGS, LOCAL_ITEMS, Table
from stallbook.session import checkpointed, new_scratch_path
from stallbook.sources.datasets import load, stored_columns, create_scratch_store
from stallbook.sync import audits, preflight, remote, view
from stallbook.sync.adapters import Adapters
from stallbook.sync.adoption import adopt_items
from stallbook.sync.artifacts import SUMMARY_SCHEMA
from stallbook.sync.items import (
    ID_COLUMNS,
    KEY_COLUMNS,
    change_time,
    item_key,
    listing_items,
    load_items,
    existing_columns,
    require_key_column,
    with_normalized_ids,
)
from stallbook.sync.job import MODES, SyncOptions, run_sync
from stallbook.sync.mirror import MIRROR, update_mirror
from stallbook.sync.outbox import feed_connector, push_changes

logger = logging.getLogger(__name__)

SINCE = date(2025, 10, 1)
RUN_TIME = datetime(2026, 1, 1, tzinfo=UTC)


def _load_listings_and_reports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _load_validated_table(spark, data_dir, LISTINGS), load(
        spark, data_dir, INVENTORY_REPORTS
    )


def _load_validated_table(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    df = load(spark, data_dir, table)
    require_key_column(
        stored_columns(spark, data_dir, table), existing_columns(df, KEY_COLUMNS)
    )
    return df


def _load_listing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_items(_load_validated_table(spark, data_dir, LISTINGS))


def _load_report_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return remote.report_items(load(spark, data_dir, INVENTORY_REPORTS))


def _load_complete_report_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return remote.complete_report_items(load(spark, data_dir, INVENTORY_REPORTS))


def _load_local_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_validated_table(spark, data_dir, LOCAL_ITEMS).withColumn(
        "ordinal", col("line_no")
    )


def _sync(
    spark: SparkSession,
    data_dir: str,
    options: SyncOptions,
    load_remote=_load_report_items,
) -> DataFrame:
    adapters = Adapters(
        partial(_load_listing_items, spark, data_dir),
        partial(load_remote, spark, data_dir),
    )
    return run_sync(spark, adapters, new_scratch_path(spark, "logs"), options).actions


def sync_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the add, update, skip and delete actions that reconcile the marketplace with the listings."""
    return _sync(spark, data_dir, MODES["full"])


def sync_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a sync without reading the marketplace; every local key is skipped."""
    return _sync(spark, data_dir, MODES["dry_run"])


def sync_since(spark: SparkSession, data_dir: str, since: date = SINCE) -> DataFrame:
    """Incrementally sync listings changed on or after `since`, without treating older ones as deleted."""
    return _sync(spark, data_dir, SyncOptions(deletes=True, since=since.isoformat()))


def sync_from_view(
    spark: SparkSession, data_dir: str, since: date = SINCE
) -> DataFrame:
    """Dry-run an incremental sync that loads its local items from the published view by name."""
    view.publish_view(load(spark, data_dir, LISTINGS))
    adapters = Adapters(partial(load_items, spark, table_name=view.SYNC_VIEW))
    options = SyncOptions(dry_run=True, since=since.isoformat())
    return run_sync(spark, adapters, new_scratch_path(spark, "logs"), options).actions


def sync_load_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync only if every inventory report was downloaded; otherwise return a single error action."""
    return _sync(spark, data_dir, MODES["full"], _load_complete_report_items)


def sync_custom_adapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the local items through the preflight adapters, recording each failure as a separate action."""
    loaders = partial(_load_local_items, spark, data_dir), partial(
        _load_report_items, spark, data_dir
    )
    adapters = Adapters(*loaders, upsert=preflight.push_item, delete=preflight.end_item)
    return run_sync(
        spark, adapters, new_scratch_path(spark, "logs"), MODES["full"]
    ).actions


def sync_mode_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sync in each mode, parsing the reports once, and return the union of the summary CSVs."""

    @cache
    def parsed_reports() -> DataFrame:
        return checkpointed(_load_report_items(spark, data_dir))

    adapters = Adapters(partial(_load_listing_items, spark, data_dir), parsed_reports)
    log_dir = new_scratch_path(spark, "logs")
    summaries = []
    for mode, options in MODES.items():
        path = f"{log_dir}/summaries/{mode}.csv"
        run_sync(spark, adapters, log_dir, replace(options, summary_csv=path))
        summaries.append(
            spark.read.csv(path, SUMMARY_SCHEMA, header=True).select(
                lit(mode).alias("mode"), "*"
            )
        )
    return reduce(DataFrame.union, summaries)


def push_remote_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a sync's inserts, updates and deletes as bulk feeds, and return the outcome for each key."""
    connector = feed_connector(new_scratch_path(spark, "feeds"))
    return push_changes(
        create_scratch_store(spark, data_dir),
        *_load_listings_and_reports(spark, data_dir),
        connector,
        deletes=True,
    )


def sync_remote_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a sync's changes into the marketplace inventory mirror and return its rows."""
    store = create_scratch_store(spark, data_dir)
    update_mirror(store, *_load_listings_and_reports(spark, data_dir))
    return store.read(MIRROR)


def adopt_remote_items(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Link or insert listings for remote-only items and return them, with `stored_id` set for linked listings."""
    result = adopt_items(
        create_scratch_store(spark, data_dir, LISTINGS),
        load(spark, data_dir, INVENTORY_REPORTS),
        run_time,
    )
    logger.info(
        "Linked %d, inserted %d, left out %d",
        result.linked.count,
        result.inserted.count,
        result.left_out,
    )
    linked = result.linked.rows.select(col("id").alias("stored_id"), "*")
    return linked.unionByName(result.inserted.rows, allowMissingColumns=True)


def sync_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields that differ for each item that a sync would update."""
    return audits.field_changes(*_load_listings_and_reports(spark, data_dir))


def sync_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys shared by multiple rows, which a sync deduplicates to one row each."""
    return audits.key_collisions(*_load_listings_and_reports(spark, data_dir))


def sync_rematch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that a sync would add and delete even though they are the same product."""
    return audits.rematch(*_load_listings_and_reports(spark, data_dir))


def approx_sync_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many items a sync would add and delete."""
    return audits.estimate_size(*_load_listings_and_reports(spark, data_dir))


def sync_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sync view, with one change timestamp per listing, and return its rows."""
    return view.publish_view(load(spark, data_dir, LISTINGS))


def sync_view_profile(
    spark: SparkSession, data_dir: str, since: date = SINCE
) -> DataFrame:
    """Publish the sync view and profile it to check for usable change timestamps."""
    view.publish_view(load(spark, data_dir, LISTINGS))
    return view.profile_view(spark, since)


def remote_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all downloaded inventory reports into typed item rows."""
    return remote.parse_numbered_items(load(spark, data_dir, INVENTORY_REPORTS)).drop(
        "fetched_at"
    )


def remote_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest marketplace item for each key."""
    return remote.get_latest_items(load(spark, data_dir, INVENTORY_REPORTS))


def report_task_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, result URL and outcome of each report task."""
    results = remote.with_task_results(load(spark, data_dir, INVENTORY_REPORTS))
    return results.select(
        "report_id", "task_id", "task_status", "result_url", "outcome"
    )


def local_item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized id, id source and sync join key of each local item."""
    identifiers = load(spark, data_dir, LOCAL_ITEMS).select(
        "line_no", *ID_COLUMNS, "sku"
    )
    items = with_normalized_ids(identifiers, ["line_no"])
    return items.select(
        "line_no",
        col("id").alias("normal_id"),
        "id_source",
        item_key(items).alias("item_key"),
    )


def local_item_times(
    spark: SparkSession, data_dir: str, since: date = SINCE
) -> DataFrame:
    """Return each local item's change timestamp, its source field, and whether it is on or after `since`."""
    items = load(spark, data_dir, LOCAL_ITEMS)
    times = items.select("line_no", change_time(items).alias("found")).select(
        "line_no", "found.*"
    )
    return times.withColumn(
        "is_recent", coalesce(col("changed_at") >= utc_midnight(since), lit(False))
    )
