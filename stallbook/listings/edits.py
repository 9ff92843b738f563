"""Apply the edit log to the listings table: adds, form edits, metrics, sales, relists and deletes."""

import time
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from stallbook.functions.conditions import not_null
from stallbook.functions.times import format_utc_iso
from stallbook.listings.effects import ACTIONS, EDIT_ORDER, EditEffects, cleaned_form
from stallbook.operators.keyed import broadcast_if_small, prune_to_batch_keys
from stallbook.operators.ordering import number_rows
from stallbook.operators.skew import lookup_join, salted_join
from stallbook.schemas import (
    BUSINESS_KEY,
    LISTING_EDITS,
    LISTING_VALUES,
    LISTINGS,
    LONG,
    TEXT,
    Table,
    record,
)
from stallbook.session import checkpointed
from stallbook.sources.store import Store, Transaction, WriteResult

# Every applied or rejected edit. Serves as an audit trail and makes reruns idempotent.
# Here and below, `run` is the run's start timestamp in nanoseconds.
APPLIED_EDITS = Table(
    "applied_edits", record(**LISTING_EDITS.types(), run=LONG), key=("edit_id",)
)
REFUSED_EDITS = Table(
    "refused_edits",
    record(id=LONG, market_item_id=TEXT, sku=TEXT, last_updated=TEXT, run=LONG),
)
# Snapshot of each edited listing before its first edit, used to replay late-arriving edits in event order.
UNEDITED_LISTINGS = Table(
    "unedited_listings", record(**LISTINGS.types(), run=LONG), LISTINGS.key
)
# Listings with the `edit_id` that added them. It is null for listings from other sources and for rewritten rows.
TRACED_LISTINGS = Table(
    LISTINGS.name, record(**LISTINGS.types(), edit_id=LONG), LISTINGS.key
)

# Amounts that are not on the form and default to 0 for manually added listings.
_INITIAL_AMOUNT_COLUMNS = (
    "shipping_cost_buyer",
    "shipping_cost_seller",
    "market_fees",
    "tax_collected",
)


@dataclass(frozen=True)
class EditResult:
    """Write results of a run. A field is None if the run's actions cannot produce it.

    changed: the updated listings, with `is_deleted`.
    added: the new listings, with their `edit_id`.
    refused: the ids whose form edit was rejected, with the requested business key.
    """

    changed: WriteResult | None = None
    added: WriteResult | None = None
    refused: WriteResult | None = None


def build_edited_listings(
    listings: DataFrame, edits: DataFrame, actions: Collection[str] = ACTIONS
) -> DataFrame:
    """Return the final state of the affected listings, with `is_deleted`. `edits` must be deduplicated."""
    edits = edits.filter(col("action").isin(*actions) & (col("action") != "add"))
    edits = edits.withColumnRenamed("listing_id", "id").filter(not_null("id"))
    targets = prune_to_batch_keys(listings, edits, ["id"])
    after_last_form = True
    if "edit" in actions and {"metrics", "relist"} & set(actions):
        sort_key = struct(*EDIT_ORDER)
        latest_forms = (
            edits.filter(col("action") == "edit")
            .groupBy("id")
            .agg(F.max(sort_key).alias("last_form"))
        )
        edits = salted_join(edits, latest_forms, ["id"], "left")
        after_last_form = col("last_form").isNull() | (sort_key > col("last_form"))
    effects = EditEffects(actions)
    aggregated = edits.groupBy("id").agg(
        *effects.aggregates(after_last_form), F.max("edited_at").alias("edited_at")
    )
    updated = targets.join(aggregated, "id").withColumns(
        effects.results() | {"last_updated": format_utc_iso("edited_at")}
    )
    return updated.select(*LISTINGS.columns, "is_deleted")


def build_added_listings(edits: DataFrame, max_id: int) -> DataFrame:
    """Build a listing for each add, with sequential ids after `max_id`. `edits` must be deduplicated."""
    add_edits = edits.filter(col("action") == "add").select(*EDIT_ORDER, "form")
    values = {
        name: lit(None).cast(data_type)
        for name, data_type in LISTINGS.types(*LISTING_VALUES).items()
    }
    values |= dict.fromkeys(_INITIAL_AMOUNT_COLUMNS, lit(0.0)) | cleaned_form()
    values["last_updated"] = format_utc_iso("edited_at")
    numbered = number_rows(add_edits, EDIT_ORDER, "id", after=max_id)
    return numbered.withColumns(values).select("edit_id", *LISTINGS.columns)


def apply_edits(
    store: Store, edit_log: DataFrame, actions: Collection[str] = ACTIONS
) -> EditResult:
    """Apply unprocessed edits for the given actions in event order, in a single commit.

    Edits to unknown listings are ignored. Late-arriving edits are replayed in event order, so the result does not
    depend on how the log is split into runs. Form edits are never rejected here; use `apply_forms` to enforce
    business key uniqueness.
    """
    if unknown_actions := set(actions) - set(ACTIONS):
        raise ValueError(f"Unknown edit actions: {sorted(unknown_actions)}")
    changed = added = None
    with store.transaction() as transaction:
        run = _EditRun(transaction, edit_log, actions)
        if set(actions) != {"add"}:
            changed = run.save(run.edited())
        if "add" in actions:
            added = transaction.append(
                LISTINGS,
                build_added_listings(run.edits, transaction.highest_id(LISTINGS)),
            )
    return EditResult(changed, added)


def apply_forms(store: Store, edit_log: DataFrame) -> EditResult:
    """Apply each listing's latest form edit, unless its new SKU would create a duplicate business key.

    If several forms request the same unused key, the listing with the lowest id gets it.
    """
    with store.transaction() as transaction:
        run = _EditRun(transaction, edit_log, ["edit"])
        edited = checkpointed(run.edited())
        rejected = transaction.append(
            REFUSED_EDITS,
            _find_key_conflicts(edited, run.listings).withColumns(run.mark),
        )
        changed = run.save(edited.join(rejected.rows.select("id"), "id", "left_anti"))
    return EditResult(changed, refused=rejected)


def _find_key_conflicts(edited: DataFrame, listings: DataFrame) -> DataFrame:
    requested_keys = edited.select("id", *BUSINESS_KEY, "last_updated").filter(
        not_null(*BUSINESS_KEY)
    )
    existing_keys = prune_to_batch_keys(
        listings.select("id", *BUSINESS_KEY), requested_keys, BUSINESS_KEY
    )
    key_changes = requested_keys.join(existing_keys, ["id", *BUSINESS_KEY], "left_anti")
    min_id_per_key = key_changes.groupBy(*BUSINESS_KEY).agg(F.min("id").alias("id"))
    accepted = min_id_per_key.join(
        existing_keys.select(*BUSINESS_KEY).distinct(), list(BUSINESS_KEY), "left_anti"
    )
    return key_changes.join(accepted.select("id"), "id", "left_anti")


class _EditRun:
    """State of a single run: its pending edits and the stored edit history."""

    def __init__(
        self, transaction: Transaction, edit_log: DataFrame, actions: Collection[str]
    ):
        self._transaction = transaction
        self._actions = actions
        self._earlier = transaction.read(APPLIED_EDITS)
        self._unedited = transaction.read(UNEDITED_LISTINGS)
        self.listings = transaction.read(LISTINGS)
        self.mark = {"run": lit(time.time_ns())}
        selected_edits = edit_log.select(LISTING_EDITS.columns).filter(
            col("action").isin(*actions)
        )
        pending = transaction.unseen(APPLIED_EDITS, selected_edits).withColumns(
            self.mark
        )
        self.edits = transaction.append(APPLIED_EDITS, pending).rows

    def edited(self) -> DataFrame:
        """Run `build_edited_listings` on the pending edits, replaying late-arriving edits in event order."""
        if (
            not self._transaction.has(UNEDITED_LISTINGS)
            or (late_listings := self._late_listings()).isEmpty()
        ):
            return build_edited_listings(self.listings, self.edits, self._actions)
        in_order_edits = lookup_join(
            self.edits, late_listings, ["listing_id"], "left_anti"
        )
        return build_edited_listings(
            self.listings, in_order_edits, self._actions
        ).union(self._refolded(late_listings))

    def save(self, edited: DataFrame) -> WriteResult:
        """Merge the edited listings and snapshot the previous state of those edited for the first time."""
        changed = self._transaction.merge(LISTINGS, edited, deleted=col("is_deleted"))
        snapshot_ids = changed.rows.filter(~col("is_deleted")).select("id")
        if self._transaction.has(UNEDITED_LISTINGS):
            snapshot_ids = checkpointed(
                snapshot_ids.join(
                    prune_to_batch_keys(self._unedited, snapshot_ids, ["id"]),
                    "id",
                    "left_anti",
                )
            )
        snapshots = self.listings.join(
            broadcast_if_small(snapshot_ids), "id", "left_semi"
        )
        self._transaction.append(UNEDITED_LISTINGS, snapshots.withColumns(self.mark))
        return changed

    def _late_listings(self) -> DataFrame:
        sort_key = struct(*EDIT_ORDER)
        first_pending = self.edits.groupBy("listing_id").agg(
            F.min(sort_key).alias("first")
        )
        history = prune_to_batch_keys(self._earlier, self.edits, ["listing_id"])
        last_applied = history.groupBy("listing_id").agg(F.max(sort_key).alias("last"))
        snapshots = prune_to_batch_keys(
            self._unedited.selectExpr("id AS listing_id", "run AS since"),
            self.edits,
            ["listing_id"],
        )
        late_listings = (
            first_pending.join(last_applied, "listing_id")
            .filter(col("first") < col("last"))
            .join(snapshots, "listing_id")
        )
        return checkpointed(late_listings.select("listing_id", "since"))

    def _refolded(self, late_listings: DataFrame) -> DataFrame:
        """Replay each listing's history with and without the pending edits, and apply the difference.

        This preserves values that other jobs have since written to columns these edits do not affect.
        """
        history = (
            lookup_join(self._earlier, late_listings, ["listing_id"])
            .filter("run >= since")
            .drop("since")
        )
        rejected = self._transaction.read(REFUSED_EDITS).selectExpr(
            "id AS listing_id", "run"
        )
        history = checkpointed(
            history.join(rejected, ["listing_id", "run"], "left_anti")
        )
        full_history = history.unionByName(
            lookup_join(self.edits, late_listings, ["listing_id"], "left_semi")
        )
        targets = prune_to_batch_keys(
            self.listings, late_listings.selectExpr("listing_id AS id"), ["id"]
        )
        for name, edits in {"old": history, "new": full_history}.items():
            targets = targets.join(
                build_edited_listings(self._unedited, edits).select(
                    "id", struct("*").alias(name)
                ),
                "id",
            )
        value_exprs = [
            f"if(old.{name} <=> new.{name}, {name}, new.{name}) AS {name}"
            for name in LISTING_VALUES
        ]
        return targets.selectExpr("id", *value_exprs, "new.is_deleted")
