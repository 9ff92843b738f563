"""Pending sync actions, updated incrementally as inventory reports arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stallbook.functions.conditions import not_null
from stallbook.operators.keyed import prune_to_batch_keys
from stallbook.schemas import LISTINGS, TEXT, Table, record
from stallbook.sources.store import Store
from stallbook.streaming.sink import start_job
from stallbook.sync.items import COMPARED_FIELDS, listing_items
from stallbook.sync.outcomes import ACTION_SCHEMA, action_columns
from stallbook.sync.reconcile import index_items, planned_actions
from stallbook.sync.remote import report_items

PENDING_ACTIONS = Table("pending_actions", ACTION_SCHEMA, key=("id",))
# Snapshot of the local items, deduplicated by key on the first run.
WATCHED_ITEMS = Table(
    "watched_items",
    record(item_key=TEXT, local=record(**LISTINGS.types(*COMPARED_FIELDS))),
)


def watch_reports(
    store: Store, listings: DataFrame, reports: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Compare the latest report record per key with the listings, and store differences as pending actions.

    Every local key starts as a pending add. Streaming state holds the latest record per key, so a
    late-arriving report only affects keys that have no newer record.
    """
    with store.transaction() as transaction:
        if not transaction.has(WATCHED_ITEMS):
            local_index = index_items(listing_items(listings), COMPARED_FIELDS)
            local = transaction.append(
                WATCHED_ITEMS,
                local_index.select("item_key", col("item").alias("local")),
            ).rows
            transaction.append(
                PENDING_ACTIONS,
                local.select(action_columns(col("item_key"), "added", "upsert")),
            )

    def reconcile_batch(remote: DataFrame) -> None:
        with store.transaction() as transaction:
            local = prune_to_batch_keys(
                transaction.read(WATCHED_ITEMS), remote, ["item_key"]
            )
            actions = planned_actions(remote.join(local, "item_key", "left"))
            transaction.merge(
                PENDING_ACTIONS, actions, deleted=col("action") == "skipped"
            )

    remote_index = index_items(
        report_items(reports).filter(not_null("item_key")), COMPARED_FIELDS
    )
    remote = remote_index.select("item_key", col("item").alias("remote"))
    return start_job(remote, store, PENDING_ACTIONS.name, reconcile_batch, every)
