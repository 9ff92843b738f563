"""Maintain a mirror table of the marketplace inventory by applying each sync's changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from stallbook.functions.conditions import not_null
from stallbook.schemas import LISTINGS, LONG, TEXT, Table, record
from stallbook.sources.store import Store, WriteResult
from stallbook.sync.items import COMPARED_FIELDS
from stallbook.sync.reconcile import (
    index_items,
    build_listing_index,
    join_indexes,
    with_action,
)
from stallbook.sync.remote import report_items

_QUANTITIES = ("sold_quantity", "available_quantity")
_FIELDS = (*COMPARED_FIELDS, *_QUANTITIES)

MIRROR = Table(
    "remote_mirror",
    record(
        item_key=TEXT,
        **LISTINGS.types(*COMPARED_FIELDS),
        **dict.fromkeys(_QUANTITIES, LONG),
    ),
    key=("item_key",),
)


def update_mirror(store: Store, listings: DataFrame, reports: DataFrame) -> WriteResult:
    """Merge a sync's inserts, updates and deletes into the mirror in one commit, and return them.

    A missing mirror is initialized from the reports. Updates use the listing's values and preserve the quantities.
    """
    with store.transaction() as transaction:
        if not transaction.has(MIRROR):
            latest = index_items(report_items(reports), _FIELDS).filter(
                not_null("item_key")
            )
            transaction.append(MIRROR, latest.select("item_key", "item.*"))
        mirror = transaction.read(MIRROR).select(
            "item_key", struct(*_FIELDS).alias("item")
        )
        changes = with_action(
            join_indexes(build_listing_index(listings), mirror)
        ).filter(col("action") != "skipped")
        value_columns = [f"local.{name}" for name in COMPARED_FIELDS] + [
            f"remote.{name}" for name in _QUANTITIES
        ]
        merge_source = changes.select("item_key", *value_columns, "action")
        return transaction.merge(
            MIRROR, merge_source, deleted=col("action") == "deleted"
        )
