"""Idempotent repair operations for the listings table. Each writes only the rows it changes."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from stallbook.functions.status import has_status, has_no_sale
from stallbook.functions.text import is_blank
from stallbook.functions.times import format_run_time
from stallbook.operators.skew import lookup_join
from stallbook.schemas import BUSINESS_KEY, LISTINGS
from stallbook.session import checkpointed
from stallbook.sources.store import Store, WriteResult, rebalance_partitions


@dataclass(frozen=True)
class DedupeResult:
    """Deduplication result. `survivors` holds the retained `id` and `removed` count for each duplicate group."""

    survivors: DataFrame
    removed: int
    remaining: int


def repair_statuses(store: Store, run_time: datetime | None = None) -> WriteResult:
    """Reset a sold or blank status to listed for listings with no recorded sale."""
    with store.transaction() as transaction:
        invalid_listings = transaction.require(LISTINGS).filter(
            (has_status("sold") | is_blank("status")) & has_no_sale()
        )
        updates = {
            "status": lit("listed"),
            "last_updated": lit(format_run_time(run_time)),
        }
        return transaction.merge(
            LISTINGS, rebalance_partitions(invalid_listings.withColumns(updates))
        )


def remove_duplicates(store: Store) -> DedupeResult:
    """Deduplicate listings by item ID and SKU, keeping the lowest id. Unlike in imports, nulls compare equal.

    Only keys and ids are shuffled, never full rows, and only once as long as there are few duplicate keys.
    """
    with store.transaction() as transaction:
        # Wrap the join key in a struct to make the join null-safe.
        listing_keys = transaction.require(LISTINGS).select(
            "id", struct(*BUSINESS_KEY).alias("key")
        )
        groups = listing_keys.groupBy("key").agg(
            F.min("id").alias("kept"), (count("*") - 1).alias("removed")
        )
        duplicate_groups = checkpointed(groups.filter(col("removed") > 0))
        duplicates = lookup_join(
            listing_keys, duplicate_groups.drop("removed"), ["key"]
        ).filter(col("id") != col("kept"))
        removed_count = transaction.delete(LISTINGS, duplicates).count
    return DedupeResult(
        duplicate_groups.select(col("kept").alias("id"), "removed"),
        removed_count,
        listing_keys.count() - removed_count,
    )


def delete_ids(store: Store, ids: DataFrame) -> int:
    """Delete the listings whose `id` is in `ids` and return the number deleted. Unknown ids are ignored."""
    with store.transaction() as transaction:
        matched = transaction.require(LISTINGS).join(
            ids.select("id").distinct(), "id", "left_semi"
        )
        return transaction.delete(LISTINGS, matched).count


def flagged(
    listings: DataFrame, selected_ids: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` marking the listings in `selected_ids`, which must be unique by `id`."""
    return listings.join(
        selected_ids.select("id", lit(True).alias(flag_column)), "id", "left"
    ).fillna(False, flag_column)
