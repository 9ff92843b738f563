"""Import remote-only items into the listings, so that a sync with deletes enabled does not remove them."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from stallbook.functions.conditions import not_null
from stallbook.functions.status import normalized_status
from stallbook.functions.text import is_blank
from stallbook.functions.times import format_utc_iso
from stallbook.imports.rows import unmapped_field_defaults, fill_missing_sku
from stallbook.operators.keyed import prune_to_batch_keys
from stallbook.operators.ordering import number_rows
from stallbook.schemas import LISTINGS
from stallbook.session import checkpointed
from stallbook.sources.store import Store, WriteResult, rebalance_partitions
from stallbook.sync.audits import get_unmatched_items, rematch_unmatched_items
from stallbook.sync.items import read_validated_listings
from stallbook.sync.reconcile import index_items, build_listing_index, join_indexes
from stallbook.sync.remote import REPORT_HEADERS, report_items


@dataclass(frozen=True)
class AdoptionResult:
    """The linked listings, the inserted listings, and the count of items skipped for lacking a marketplace ID."""

    linked: WriteResult
    inserted: WriteResult
    left_out: int


def adopt_items(
    store: Store, reports: DataFrame, run_time: datetime | None = None
) -> AdoptionResult:
    """Link or insert a listing for each remote-only item with an ID, in one commit and with no marketplace calls.

    A matching listing (see `rematch`) is linked if its marketplace ID is blank or differs only by a trailing
    `.0`. All other items are inserted as new listings. Both sides are fully read before the first write.
    """
    updated_at = format_utc_iso(lit(run_time or datetime.now(UTC)))
    with store.transaction() as transaction:
        listings = read_validated_listings(transaction)
        pairs = join_indexes(
            build_listing_index(listings),
            index_items(report_items(reports), list(REPORT_HEADERS)),
        )
        unmatched = checkpointed(get_unmatched_items(pairs))
        remote_only = unmatched.filter(isnull("listing_id")).select("remote.*")
        items_with_id = remote_only.filter(not_null("market_item_id"))

        matches = rematch_unmatched_items(unmatched).selectExpr(
            "listing_id AS id", "remote_key AS number", "matched_by"
        )
        matches = checkpointed(
            matches.join(
                items_with_id.selectExpr("market_item_id AS number"),
                "number",
                "left_semi",
            )
        )
        to_link = prune_to_batch_keys(listings, matches, ["id"]).join(matches, "id")
        to_link = to_link.filter(
            (col("matched_by") == "decimal_suffix") | is_blank("market_item_id")
        )
        to_link = to_link.withColumns(
            {"market_item_id": col("number"), "last_updated": updated_at}
        )
        linked = transaction.merge(
            LISTINGS, rebalance_partitions(to_link.select(LISTINGS.columns))
        )

        unlinked = items_with_id.join(
            linked.rows.select("market_item_id"), "market_item_id", "left_anti"
        )
        overrides = {
            "status": normalized_status("status"),
            "quantity": col("available_quantity"),
            "last_updated": updated_at,
        }
        values = {
            name: value
            for name, value in unmapped_field_defaults().items()
            if name not in unlinked.columns
        } | overrides
        to_insert = number_rows(
            unlinked, ["market_item_id"], "id", after=transaction.highest_id(LISTINGS)
        )
        inserted = transaction.append(
            LISTINGS,
            fill_missing_sku(to_insert.withColumns(values)).select(LISTINGS.columns),
        )
    return AdoptionResult(
        linked, inserted, remote_only.filter(isnull("market_item_id")).count()
    )
