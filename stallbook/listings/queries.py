"""Listing update, repair and search jobs. Jobs write to a scratch store, never to the input data directory."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from stallbook.listings import duplicates, history, quality
from stallbook.listings.bulk import BulkAction, apply_to_selection
from stallbook.listings.edits import TRACED_LISTINGS, apply_edits, apply_forms
from stallbook.listings.maintenance import (
    delete_ids,
    flagged,
    remove_duplicates,
    repair_statuses,
)
from stallbook.listings.search import ListingFilter, label, label_id, search
from stallbook.schemas import LISTING_EDITS, LISTINGS
from stallbook.sources.datasets import load, create_scratch_store

logger = logging.getLogger(__name__)

RUN_TIME = datetime(2026, 1, 1, tzinfo=UTC)
SAVED_SEARCH = ListingFilter(
    ("listed", "draft"), category="DÉCOR|^tools|electronics", sku="^[a-d][0-9]-|lot"
)
HOUSEKEEPING = (
    BulkAction(
        "relist", ListingFilter(("archived", "returned"), category="DÉCOR|^tools")
    ),
    BulkAction(
        "metrics",
        ListingFilter(("listed", "draft")),
        {"views": 10, "watchers": 1, "market_fees": 1.25},
    ),
    BulkAction(
        "sold",
        ListingFilter(("listed",), category="home", sku="lot"),
        {
            "sold_price": 9.5,
            "shipping_cost_buyer": 0,
            "buyer_username": "lot_buyer",
            "sold_date": "2025-12-31",
        },
    ),
    BulkAction("delete", ListingFilter(("draft", "archived"), sku="^misc")),
)


def _get_listings_after_action(
    spark: SparkSession, data_dir: str, action: str
) -> DataFrame:
    store = create_scratch_store(spark, data_dir, LISTINGS)
    apply_edits(store, load(spark, data_dir, LISTING_EDITS), [action])
    return store.read(LISTINGS)


def add_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert manually entered listings and return them with their originating `edit_id`."""
    store = create_scratch_store(spark, data_dir, LISTINGS)
    return apply_edits(store, load(spark, data_dir, LISTING_EDITS), ["add"]).added.rows


def edit_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply form edits and return all listings with an `outcome` of "edited", "refused" or "untouched"."""
    store = create_scratch_store(spark, data_dir, LISTINGS)
    result = apply_forms(store, load(spark, data_dir, LISTING_EDITS))
    edited = result.changed.rows.select("id", lit("edited").alias("outcome"))
    refused = result.refused.rows.select("id", lit("refused").alias("outcome"))
    return (
        store.read(LISTINGS)
        .join(edited.union(refused), "id", "left")
        .fillna("untouched", "outcome")
    )


def bulk_update_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increment views, watchers and bids from the edit log, set fees and costs, and return all listings."""
    return _get_listings_after_action(spark, data_dir, "metrics")


def mark_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply sales from the edit log and return all listings."""
    return _get_listings_after_action(spark, data_dir, "sold")


def relist_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply relists from the edit log, incrementing `relist_count`, and return all listings."""
    return _get_listings_after_action(spark, data_dir, "relist")


def delete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deletes from the edit log and return the remaining listings."""
    store = create_scratch_store(spark, data_dir, LISTINGS)
    deletes = load(spark, data_dir, LISTING_EDITS).filter(col("action") == "delete")
    deleted_count = delete_ids(store, deletes.select(col("listing_id").alias("id")))
    logger.info("Deleted %d listings", deleted_count)
    return store.read(LISTINGS)


def replay_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full edit log in event order and return all listings with lineage columns."""
    store = create_scratch_store(spark, data_dir, LISTINGS)
    apply_edits(store, load(spark, data_dir, LISTING_EDITS))
    stored_id = when(col("edit_id").isNull(), col("id")).alias("stored_id")
    return store.read(TRACED_LISTINGS).select(
        stored_id, col("edit_id").alias("added_by"), *LISTINGS.columns
    )


def bulk_actions_by_filter(
    spark: SparkSession,
    data_dir: str,
    actions: Sequence[BulkAction] = HOUSEKEEPING,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply bulk actions in order and return the remaining listings with the `actions` applied to each."""
    store = create_scratch_store(spark, data_dir, LISTINGS)
    selections = []
    for step, action in enumerate(actions):
        selected = apply_to_selection(store, action, at=run_time)
        logger.info("The action %s selected %d listings", action.name, selected.count)
        selections.append(
            selected.rows.select(
                "id", lit(step).alias("step"), lit(action.name).alias("name")
            )
        )
    action_names = sort_array(collect_list(struct("step", "name")))["name"]
    applied = (
        reduce(DataFrame.union, selections)
        .groupBy("id")
        .agg(action_names.alias("actions"))
    )
    return (
        store.read(LISTINGS)
        .join(applied, "id", "left")
        .withColumn("actions", coalesce("actions", array()))
    )


def fix_statuses(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Repair sold or missing statuses that have no sale data, and return all listings with a `repaired` flag."""
    store = create_scratch_store(spark, data_dir, LISTINGS)
    repaired = repair_statuses(store, run_time)
    return flagged(store.read(LISTINGS), repaired.rows, "repaired")


def dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings and return the remaining rows with the number of duplicates removed for each."""
    store = create_scratch_store(spark, data_dir, LISTINGS)
    result = remove_duplicates(store)
    logger.info(
        "Removed %d duplicates; %d listings remain", result.removed, result.remaining
    )
    return (
        store.read(LISTINGS).join(result.survivors, "id", "left").fillna(0, "removed")
    )


def listing_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's status history with validity intervals (SCD Type 2)."""
    return history.build_status_history(
        load(spark, data_dir, LISTINGS), load(spark, data_dir, LISTING_EDITS)
    )


def listing_search(
    spark: SparkSession, data_dir: str, listing_filter: ListingFilter = SAVED_SEARCH
) -> DataFrame:
    """Return listings matching the filter, newest first, with their net profit."""
    return search(load(spark, data_dir, LISTINGS), listing_filter)


def listing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's pick-list label and the id parsed from it."""
    labels = load(spark, data_dir, LISTINGS).select("id", label().alias("label"))
    return labels.withColumn("label_id", label_id("label"))


def listing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that fail each data quality check."""
    return quality.build_quality_report(load(spark, data_dir, LISTINGS))


def listing_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings linked by shared item ids or SKUs to track items across relabelling and relisting."""
    return duplicates.find_identity_groups(load(spark, data_dir, LISTINGS))


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of active listings with near-duplicate titles."""
    return duplicates.find_near_duplicates(load(spark, data_dir, LISTINGS))
